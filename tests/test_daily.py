"""The daily run against the recorded service, the calls behind it and the
aggregate rows it changes, each re-computed in plain Python or SQL."""

import collections
import datetime as dt
import urllib.request

import duckdb
import pytest
from pyspark.sql import functions as F

from barworks.jobs import staged
from barworks.plans import refresh
from barworks.plans.daily import run_daily_refresh
from barworks.plans.staging import StagingTable
from barworks.sources import service, tables
from tests import plain_reading as ref
from tests.compare import _close, _norm, _sort_key, rows_of
from tests.test_loads import DEFAULT, _rules, _staged_watermarks

FOLDERS = ["sf_small", "odd"]


def plain_answers(spark, d):
    latest = {}
    for r in tables.service_recordings(spark, d).filter("output_size = 'full'").orderBy("recording_id").collect():
        latest[r.request_symbol] = r
    return {s: latest.get(s) for s in {r.symbol for r in tables.listings(spark, d).collect()}}


def test_stored_calls_are_not_sent_again(spark, tmp_path):
    listings = spark.createDataFrame([(k, f"S{k % 7}") for k in range(9)], "symbol_id long, symbol string")
    log = tmp_path / "calls"
    log.mkdir()

    def transport(symbol, size):  # a made-up service that fails once for S3
        first = not (log / "S3").exists()
        (log / symbol).open("a").write("x")
        if symbol == "S3" and first:
            raise ConnectionError("made-up failure")
        return 200, "{}"

    requests = service.requests_for(listings)
    for _ in range(2):
        try:
            service.fetch_once(requests, service.live_service(transport, 1), str(tmp_path / "run"), calls_per_step=2)
        except Exception as error:
            assert "made-up failure" in str(error)
    answers = service.fetch_once(requests, service.live_service(transport, 1), str(tmp_path / "run"), calls_per_step=2)
    assert sorted(r.request_symbol for r in answers.collect()) == [f"S{k}" for k in range(7)]
    calls = {p.name: len(p.read_text()) for p in log.iterdir()}
    step_of_failed = {s for s, n in calls.items() if n > 1}
    assert "S3" in step_of_failed and len(step_of_failed) < 7


def test_request_names_symbol_size_and_key(monkeypatch):
    seen = []

    class Answer:
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *_):
            pass

        def read(self):
            return "é".encode()

    monkeypatch.setenv("SERVICE_KEY", "made-up key")
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: seen.append(url) or Answer())
    assert service.http_transport("https://prices.example/query", "SERVICE_KEY")("A B.X", "full") == (200, "é")
    assert seen == ["https://prices.example/query?function=TIME_SERIES_DAILY&symbol=A+B.X&outputsize=full"
                    "&apikey=made-up+key"]


def plain_ledger(answers, watermarks):
    candidates = []
    for symbol, answer in answers.items():
        row = answer and answer.asDict() | {"response_id": symbol}
        if row and ref.usable_doc(row) is not None:
            candidates += [(symbol, bar) for _, _, bar in ref.bars(row)
                           if bar["date"] is not None and bar["date"] > watermarks.get(bar["symbol"], DEFAULT)]
    broken = _rules([bar for _, bar in candidates])
    counts = collections.defaultdict(lambda: [0, 0, None])
    for (symbol, bar), rules in zip(candidates, broken):
        c = counts[symbol]
        c[bool(rules)] += 1
        if not rules:
            c[2] = max(c[2] or bar["date"], bar["date"])
    return {s: tuple(counts[s]) for s in answers}


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_run_accounts_for_every_listing(spark, request, folder, tmp_path):
    d = request.getfixturevalue(folder)
    answers = plain_answers(spark, d)
    want = plain_ledger(answers, _staged_watermarks(spark, d))
    staging = StagingTable(spark, str(tmp_path / "staging"), base=tables.staged_bars(spark, d))
    before = staging.read().count()
    recorded = service.recorded_service(tables.service_recordings(spark, d))

    def run(name, **more):
        return run_daily_refresh(spark, tables.listings(spark, d), recorded, staging, str(tmp_path / name),
                                 str(tmp_path / "aggregates"), **more)

    first = run("monday")
    ledger = {r.symbol: r for r in first.outcomes.collect()}
    assert {s: tuple(r)[2:] for s, r in ledger.items()} == want
    assert all((ledger[s].outcome == "no_answer") == (a is None) for s, a in answers.items())
    grown = staging.read().count()
    assert grown - before == sum(n for n, _, _ in want.values()) > 0
    assert run("monday").outcomes.count() == len(want) and staging.read().count() == grown
    again = {r.symbol: r for r in run("tuesday", previous_refresh=first.load.refreshed).outcomes.collect()}
    assert all(again[s].outcome == r.outcome and again[s].new_bars == 0 for s, r in ledger.items())
    assert staging.read().count() == grown
    # Returns continue the staged closes.
    bars = first.new_bars.orderBy("symbol", "date").select("symbol", "date", "daily_close", "daily_return").collect()
    for a, b in zip(bars, bars[1:]):
        if a.symbol == b.symbol:
            assert b.daily_return == pytest.approx(b.daily_close - a.daily_close, nan_ok=True)


SQL = {"market_summary": staged.MARKET_SUMMARY_SQL, "weekly_bars": staged.WEEKLY_BARS_SQL,
       "monthly_bars": staged.MONTHLY_BARS_SQL, "yearly_bars": staged.YEARLY_BARS_SQL,
       "symbol_summary": staged.SYMBOL_SUMMARY_SQL, "daily_trend": staged.DAILY_TREND_SQL}


def plain_changes(d):
    """Differences of the six tables between staging without and with its latest batch."""
    states = []
    newest = "(SELECT batch_id FROM read_parquet('{0}') ORDER BY loaded_at DESC, batch_id DESC LIMIT 1)"
    for rule in (f"WHERE batch_id <> {newest}", ""):
        con = duckdb.connect()
        path = f"{d}/staged_bars.parquet"
        con.execute(f"CREATE VIEW staged_bars AS SELECT * FROM read_parquet('{path}') {rule.format(path)}")
        tables_now = {}
        for name, sql in SQL.items():
            found = con.execute(sql)
            columns = [c[0] for c in found.description]
            keys = refresh.TABLE_KEYS[name]
            for row in found.fetchall():
                cells = dict(zip(columns, map(_norm, row)))
                tables_now[name, cells.get("symbol"), cells.get("date", cells.get("period_start"))] = [
                    v for c, v in cells.items() if c not in keys]
        states.append(tables_now)
    old, new = states
    for key in old.keys() | new.keys():
        if key not in old or key not in new:
            yield *key, "inserted" if key in new else "deleted"
        elif not all(_close(a, b) for a, b in zip(old[key], new[key])):
            yield *key, "updated"


def test_untouched_buckets_are_kept(spark, sf_small, tmp_path):
    bars = tables.staged_bars(spark, sf_small)
    before = refresh.refresh_aggregates(spark, bars, str(tmp_path), buckets=6)
    symbol = bars.filter("daily_close > 0 AND symbol <> ''").orderBy("symbol", "date").first()
    new = symbol.asDict() | {"batch_id": 10**9, "loaded_at": dt.datetime(2040, 1, 1), "daily_close": 12345.0}
    batch = spark.createDataFrame([new], bars.schema)
    after = refresh.refresh_changed(spark, before, batch, str(tmp_path))
    kept = [p for p in refresh._parts(spark, after) if p[2].startswith(before)]
    written = [p for p in refresh._parts(spark, after) if p[0] == "daily_trend" and p[2].startswith(after)]
    assert kept and len(written) == 1
    full = refresh.refresh_aggregates(spark, bars.unionByName(batch), str(tmp_path / "full"), buckets=6)
    for name in SQL:
        want = refresh.published_table(spark, full, name)
        got = rows_of(refresh.published_table(spark, after, name).select(*want.columns))
        pairs = zip(sorted(got, key=_sort_key), sorted(rows_of(want), key=_sort_key), strict=True)
        assert all(_close(x, y) for a, b in pairs for x, y in zip(a, b, strict=True)), name
    # Staging a batch that repeats current bars changes no aggregate.
    same = refresh.refresh_changed(spark, after, batch.withColumn("batch_id", F.lit(10**9 + 1).cast("long")), str(tmp_path))
    assert refresh.published_changes(spark, same).count() == 0
