"""Streaming jobs over extract files landing over time, stopped and restarted."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from barworks.jobs import streams
from barworks.schemas import EXTRACT_LINE_SCHEMA
from barworks.streaming import jobs as sj
from barworks.streaming.common import file_stream
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def run_files(sf_small, tmp_path_factory):
    """One parquet file per extract run, in delivery order."""
    table = pq.read_table(os.path.join(sf_small, "bar_extracts.parquet"))
    df = table.to_pandas()
    order = df.groupby("extract_run")["extracted_at"].max().sort_values(kind="stable")
    folder = tmp_path_factory.mktemp("runs")
    files = []
    for i, run in enumerate(order.index):
        part = table.filter(pc.equal(table.column("extract_run"), run))
        path = folder / f"run-{i:04d}.parquet"
        pq.write_table(part, path)
        files.append(path)
    return files


def _land(files, landing, start, stop):
    landing.mkdir(exist_ok=True)
    for i, f in enumerate(files[start:stop], start):
        target = landing / f.name
        target.write_bytes(f.read_bytes())
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _stream(spark, landing):
    return file_stream(spark, str(landing), EXTRACT_LINE_SCHEMA, max_files_per_trigger=1)


def test_append_new_keys_survives_restart(spark, sf_small, run_files, tmp_path):
    from barworks.sources import tables
    staged = tables.staged_bars(spark, sf_small)
    landing = tmp_path / "landing"
    half = len(run_files) // 2
    _land(run_files, landing, 0, half)
    sj.append_new_keys(spark, _stream(spark, landing), staged, str(tmp_path / "out"), str(tmp_path / "ck"))
    _land(run_files, landing, half, len(run_files))
    out = sj.append_new_keys(spark, _stream(spark, landing), staged, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert_same_rows(out, sf_small, streams.STREAM_APPEND_NEW_KEYS_SQL)


def test_quality_counts_survive_restart(spark, sf_small, run_files, tmp_path):
    landing = tmp_path / "landing"
    _land(run_files, landing, 0, 2)
    sj.quality_counts(spark, _stream(spark, landing), str(tmp_path / "out"), str(tmp_path / "ck"))
    _land(run_files, landing, 2, len(run_files))
    out = sj.quality_counts(spark, _stream(spark, landing), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert_same_rows(out, sf_small, streams.STREAM_QUALITY_COUNTS_SQL)


def test_replayed_batch_is_not_written_twice(spark, tmp_path):
    from barworks.streaming.common import publish_batch
    df = spark.range(3)
    assert publish_batch(spark, df, str(tmp_path / "t"), 0)
    assert not publish_batch(spark, df, str(tmp_path / "t"), 0)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3


def test_ingest_stream_equals_sequential_loads(spark, sf_small, tmp_path):
    """Responses landing as three files equal three loads run one after the
    other, each against the watermarks its predecessors left."""
    import datetime as dt

    from barworks.plans.staging import StagingTable
    from barworks.schemas import API_RESPONSE_SCHEMA, RAW_COLUMNS
    from barworks.sources import tables
    from tests import plain_reading as ref
    from tests.test_loads import _rules

    table = pq.read_table(os.path.join(sf_small, "api_responses.parquet")).sort_by("received_at")
    landing = tmp_path / "landing"
    landing.mkdir()
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    batches = []
    for i in range(3):
        part = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        path = landing / f"part-{i}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        batches.append(part.to_pylist())

    staged = tables.staged_bars(spark, sf_small)
    wm = {}
    for r in staged.select("symbol", "date").collect():
        if r.symbol is not None and r.date is not None:
            wm[r.symbol] = max(wm.get(r.symbol, r.date), r.date)
    expected_rows, expected_dropped = [], {}
    for rows in batches:
        newest = {}
        for r in rows:
            if ref.usable_doc(r) is None:
                continue
            k = r["request_symbol"]
            if k not in newest or (r["received_at"], r["response_id"]) > (newest[k]["received_at"], newest[k]["response_id"]):
                newest[k] = r
        bars = [bar for r in newest.values() for _, _, bar in ref.bars(r)]
        cands = []
        for bar in bars:
            w = wm.get(bar["symbol"], dt.date(2000, 1, 1))
            if bar["date"] is None:
                continue
            if bar["date"] > w:
                cands.append(bar)
            else:
                expected_dropped[bar["symbol"]] = expected_dropped.get(bar["symbol"], 0) + 1
        accepted = [b for b, broken in zip(cands, _rules(cands)) if not broken]
        for b in accepted:
            expected_rows.append(tuple(b[c] for c in RAW_COLUMNS))
            if b["symbol"] is not None:
                wm[b["symbol"]] = max(wm.get(b["symbol"], b["date"]), b["date"])

    stream = file_stream(spark, str(landing), API_RESPONSE_SCHEMA, max_files_per_trigger=1)
    staging = StagingTable(spark, str(tmp_path / "staging"), base=staged)
    sj.ingest_payloads(spark, stream, staging, str(tmp_path / "work"), str(tmp_path / "ck"))
    got = staging.appended().select(*RAW_COLUMNS)
    from tests.compare import _close, _norm, _sort_key, rows_of
    g = sorted(rows_of(got), key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected_rows], key=_sort_key)
    assert len(g) == len(e)
    assert all(all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(g, e))
    dropped = {r.symbol: r.dropped_bars for r in sj.dropped_counts(spark, str(tmp_path / "work")).collect()}
    assert dropped == expected_dropped


def test_latest_bar_per_symbol_survives_restart(spark, sf_small, tmp_path):
    """Responses landing in two phases, with a restart between them, give
    each symbol's latest bar as if read at once."""
    from barworks.schemas import API_RESPONSE_SCHEMA
    from tests import plain_reading as ref
    from tests.compare import _close, _norm, _sort_key, rows_of

    table = pq.read_table(os.path.join(sf_small, "api_responses.parquet")).sort_by("received_at")
    landing = tmp_path / "landing"
    landing.mkdir()
    n = table.num_rows
    parts = [table.slice(0, n // 2), table.slice(n // 2, n - n // 2)]

    def land(i):
        path = landing / f"part-{i}.parquet"
        pq.write_table(parts[i], path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    def run():
        stream = file_stream(spark, str(landing), API_RESPONSE_SCHEMA, max_files_per_trigger=1)
        return sj.latest_bar_per_symbol(spark, stream, str(tmp_path / "table"), str(tmp_path / "ck"))

    land(0)
    run()
    land(1)
    got = rows_of(run())

    best = {}
    for r in table.to_pylist():
        for pos, _, bar in ref.bars(r):
            if bar["date"] is None or bar["symbol"] in (None, ""):
                continue
            rank = (bar["date"], r["received_at"], r["response_id"], pos)
            if bar["symbol"] not in best or rank > best[bar["symbol"]][0]:
                best[bar["symbol"]] = (rank, bar)
    want = [tuple(_norm(v) for v in (s, b["date"], b["daily_close"], b["daily_volume"], b["response_id"]))
            for s, (_, b) in best.items()]
    got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want)
    assert all(all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(got, want))


def test_ingest_with_refresh_keeps_aggregates_current(spark, sf_small, tmp_path):
    """Each micro-batch refreshes its own symbols; the last refresh equals a
    full rebuild of the final staging table."""
    from barworks.plans import refresh as refresh_plan
    from barworks.plans.staging import StagingTable
    from barworks.schemas import API_RESPONSE_SCHEMA
    from barworks.sources import tables
    from tests.compare import _close, _sort_key, rows_of

    table = pq.read_table(os.path.join(sf_small, "api_responses.parquet")).sort_by("received_at")
    landing = tmp_path / "landing"
    landing.mkdir()
    n = table.num_rows
    for i, (a, b) in enumerate([(0, n // 2), (n // 2, n)]):
        path = landing / f"part-{i}.parquet"
        pq.write_table(table.slice(a, b - a), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    staging = StagingTable(spark, str(tmp_path / "staging"), base=tables.staged_bars(spark, sf_small))
    stream = file_stream(spark, str(landing), API_RESPONSE_SCHEMA, max_files_per_trigger=1)
    sj.ingest_payloads(spark, stream, staging, str(tmp_path / "work"), str(tmp_path / "ck"),
                       refresh_root=str(tmp_path / "agg"))
    last = refresh_plan.latest_refresh(spark, str(tmp_path / "agg"))
    full = refresh_plan.refresh_aggregates(spark, staging.read(), str(tmp_path / "full"))
    for name in ["current_bars", "market_summary", "daily_trend"]:
        got = refresh_plan.published_table(spark, last, name)
        want = refresh_plan.published_table(spark, full, name).select(*got.columns)
        a, b = sorted(rows_of(got), key=_sort_key), sorted(rows_of(want), key=_sort_key)
        assert len(a) == len(b), name
        assert all(all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b)), name
