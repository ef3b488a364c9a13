"""Physical plans keep the properties the jobs rely on at scale."""

from barworks.jobs import extracts, payloads, staged
from barworks.operators.bars import current_bars
from barworks.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_parsing_stays_in_the_jvm(spark, sf_small):
    for df in [payloads.flatten_payload_series(spark, sf_small), payloads.validate_payloads(spark, sf_small),
               payloads.payload_value_faults(spark, sf_small)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_quality_gate_scans_lines_once(spark, sf_small):
    plan = _plan(extracts.dq_gate(spark, sf_small))
    assert plan.count("FileScan parquet") == 1


def test_latest_version_pick_thins_copies_before_the_shuffle(spark, sf_small):
    plan = _plan(current_bars(tables.staged_bars(spark, sf_small)))
    assert "WindowGroupLimit" in plan


def test_global_watermark_filter_is_pushed_into_the_scan(spark, sf_small):
    plan = _plan(extracts.new_bars_global(spark, sf_small))
    assert "PushedFilters: [IsNotNull(date), GreaterThan(date,ScalarSubquery" in plan


def test_pruned_scan_for_narrow_reports(spark, sf_small):
    plan = _plan(staged.watermark_global(spark, sf_small))
    assert "ReadSchema: struct<date:date>" in plan


def test_each_body_is_parsed_once(spark, sf_small):
    from barworks.operators import payloads as pl
    responses = tables.api_responses(spark, sf_small)
    for df in [payloads.payload_returns_by_symbol(spark, sf_small), pl.keyed(pl.payload_bars(responses)),
               pl.value_faults(responses), pl.metadata(responses), pl.symbol_mismatches(responses)]:
        plan = _plan(df)
        assert plan.count("from_json(StructField") <= 1
        assert plan.count("jsonObjectKeys") == 1


def test_daily_load_parses_each_body_in_one_write(spark, sf_small, tmp_path):
    from barworks.operators.incremental import symbol_watermarks
    from barworks.operators.payloads import read_for_load
    from barworks.plans.load import load_to_staging
    from barworks.plans.staging import StagingTable

    responses = tables.api_responses(spark, sf_small)
    staged = tables.staged_bars(spark, sf_small)
    plan = _plan(read_for_load(responses, symbol_watermarks(staged)))
    assert plan.count("from_json(StructField") == 1
    staging = StagingTable(spark, str(tmp_path / "staging"), base=staged)
    result = load_to_staging(spark, responses, staging, str(tmp_path / "work"))
    for table in (result.accepted, result.quarantined, result.failures):
        assert "api_responses" not in _plan(table)
