"""Jobs that write: reruns, retries, strict failures and empty inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from barworks.operators import incremental as inc
from barworks.plans import incremental as inc_plan
from barworks.plans import load as load_plan
from barworks.plans import refresh as refresh_plan
from barworks.plans.staging import StagingTable
from barworks.schemas import RAW_COLUMNS
from barworks.sources import tables
from tests.compare import _close, _sort_key, rows_of


def test_incremental_load_rerun_adds_nothing(spark, sf_small, tmp_path):
    lines = tables.bar_extracts(spark, sf_small)
    staging = StagingTable(spark, str(tmp_path / "staging"), base=tables.staged_bars(spark, sf_small))
    first = inc_plan.incremental_load(spark, lines, staging, str(tmp_path / "w1"))
    n = first.count()
    assert n > 0
    assert len(staging.committed_batches()) == 1
    again = inc_plan.incremental_load(spark, lines, staging, str(tmp_path / "w2"))
    assert again.count() == 0
    assert len(staging.committed_batches()) == 1


def test_incremental_retry_reuses_first_watermarks(spark, sf_small, tmp_path):
    lines = tables.bar_extracts(spark, sf_small)
    base = tables.staged_bars(spark, sf_small)
    staging = StagingTable(spark, str(tmp_path / "staging"), base=base)
    first = rows_of(inc_plan.incremental_load(spark, lines, staging, str(tmp_path / "w")))
    # A retry of the same batch folder returns the rows first computed.
    other = StagingTable(spark, str(tmp_path / "staging2"), base=base)
    retry = rows_of(inc_plan.incremental_load(spark, lines, other, str(tmp_path / "w")))
    assert sorted(map(repr, first)) == sorted(map(repr, retry))


def test_append_missing_twice_appends_once(spark, sf_small, tmp_path):
    lines = tables.bar_extracts(spark, sf_small)
    staging = StagingTable(spark, str(tmp_path / "staging"), base=tables.staged_bars(spark, sf_small))
    added = inc_plan.append_missing(spark, lines, staging, str(tmp_path / "a1")).count()
    assert added > 0
    assert inc_plan.append_missing(spark, lines, staging, str(tmp_path / "a2")).count() == 0
    assert inc.missing_keys_to_append(lines, staging.read()).count() == 0


def test_upsert_is_idempotent(spark, sf_small):
    lines = tables.bar_extracts(spark, sf_small)
    staged = tables.staged_bars(spark, sf_small)
    merged = inc.upsert(lines, staged)
    as_staged = merged.select("symbol", "date", *[c for c in merged.columns if c.startswith("daily_")],
                              F.lit(0).cast("long").alias("batch_id"), F.col("version_at").alias("loaded_at"))
    for c in RAW_COLUMNS:
        if c not in as_staged.columns:
            as_staged = as_staged.withColumn(c, F.lit(None).cast("string"))
    again = inc.upsert(lines, as_staged.select(*staged.columns))
    key = ["symbol", "date", "daily_close", "version_at"]
    assert sorted(map(repr, rows_of(merged.select(*key)))) == sorted(map(repr, rows_of(again.select(*key))))
    staged_keys = staged.filter("date is not null and symbol is not null and symbol <> ''").select("symbol", "date")
    assert staged_keys.join(merged, ["symbol", "date"], "left_anti").count() == 0


def test_gate_mode_stages_nothing_on_failure(spark, sf_small, tmp_path):
    responses = tables.api_responses(spark, sf_small)
    staging = StagingTable(spark, str(tmp_path / "staging"), base=tables.staged_bars(spark, sf_small))
    from barworks.operators.incremental import symbol_watermarks
    from barworks.operators.payloads import read_for_load
    from barworks.operators.quality import quality_gate
    checked = load_plan.load_candidates(read_for_load(responses, symbol_watermarks(staging.read())))
    gate = quality_gate(checked.withColumn("_b", F.lit(1)), ["_b"]).first()
    if gate is None or gate.passed:
        pytest.skip("this batch passes every rule")
    with pytest.raises(load_plan.QualityGateError):
        load_plan.load_to_staging(spark, responses, staging, str(tmp_path / "w"), quarantine_mode=False)
    assert staging.committed_batches() == []


def test_load_appends_then_rerun_adds_nothing(spark, sf_small, tmp_path):
    responses = tables.api_responses(spark, sf_small)
    staging = StagingTable(spark, str(tmp_path / "staging"), base=tables.staged_bars(spark, sf_small))
    first = load_plan.load_to_staging(spark, responses, staging, str(tmp_path / "w1"),
                                      refresh_root=str(tmp_path / "agg"), loaded_at=dt.datetime(2030, 1, 1))
    assert first.batch_id is not None and first.refreshed
    assert staging.batch(first.batch_id).count() == first.accepted.count()
    second = load_plan.load_to_staging(spark, responses, staging, str(tmp_path / "w2"))
    assert second.accepted.count() == 0 and second.batch_id is None
    manifest = {r.table_name: r.rows for r in refresh_plan.refresh_manifest(spark, first.refreshed).collect()}
    assert set(manifest) == {"current_bars", *refresh_plan.AGGREGATE_TABLES}


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_changed_refresh_equals_full_rebuild(spark, request, folder, tmp_path):
    d = request.getfixturevalue(folder)
    lines = tables.bar_extracts(spark, d)
    staging = StagingTable(spark, str(tmp_path / "staging"), base=tables.staged_bars(spark, d))
    before = refresh_plan.refresh_aggregates(spark, staging.read(), str(tmp_path / "full0"))
    run = lines.agg(F.max("extract_run")).first()[0]
    batch_id = staging.append(lines.filter(F.col("extract_run") == run), loaded_at=dt.datetime(2031, 1, 1))
    batch = staging.batch(batch_id)
    full = refresh_plan.refresh_aggregates(spark, staging.read(), str(tmp_path / "full1"))
    changed = refresh_plan.refresh_changed(spark, before, batch, str(tmp_path / "inc"))
    for name in ["current_bars", *refresh_plan.AGGREGATE_TABLES, refresh_plan.VOLUME_BARS_TABLE]:
        want = refresh_plan.published_table(spark, full, name)
        got = refresh_plan.published_table(spark, changed, name).select(*want.columns)
        a = sorted(rows_of(got), key=_sort_key)
        b = sorted(rows_of(want), key=_sort_key)
        assert len(a) == len(b), name
        for x, y in zip(a, b):
            assert all(_close(u, v) for u, v in zip(x, y)), (name, x, y)


def test_load_with_previous_refresh_matches_full_rebuild(spark, sf_small, tmp_path):
    responses = tables.api_responses(spark, sf_small)
    staging = StagingTable(spark, str(tmp_path / "staging"), base=tables.staged_bars(spark, sf_small))
    before = refresh_plan.refresh_aggregates(spark, staging.read(), str(tmp_path / "agg0"))
    result = load_plan.load_to_staging(spark, responses, staging, str(tmp_path / "w"),
                                       refresh_root=str(tmp_path / "agg1"), previous_refresh=before)
    full = refresh_plan.refresh_aggregates(spark, staging.read(), str(tmp_path / "agg2"))
    for name in ["market_summary", "symbol_summary"]:
        got = refresh_plan.published_table(spark, result.refreshed, name)
        want = refresh_plan.published_table(spark, full, name).select(*got.columns)
        a, b = sorted(rows_of(got), key=_sort_key), sorted(rows_of(want), key=_sort_key)
        assert len(a) == len(b)
        assert all(all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b))
