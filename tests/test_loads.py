"""Loading jobs against straightforward sequential re-computations."""

import datetime as dt
import math

import pytest

from barworks.jobs import extracts, staged, streams
from barworks.sources import tables
from tests import plain_reading as ref
from tests.compare import _close, _norm, _sort_key, duck_rows, rows_of

FOLDERS = ["sf_small", "odd"]
DEFAULT = dt.date(2000, 1, 1)


def _same(got, expected):
    got = sorted(got, key=_sort_key)
    expected = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert all(_close(x, y) for x, y in zip(g, e)), (g, e)


def _isnan(v):
    return isinstance(v, float) and math.isnan(v)


def _gt(a, b):
    """Spark's a > b: NaN above every number, NULL never true."""
    if a is None or b is None:
        return False
    if _isnan(a):
        return not _isnan(b)
    if _isnan(b):
        return False
    return a > b


def _staged_watermarks(spark, d):
    wm = {}
    for r in tables.staged_bars(spark, d).select("symbol", "date").collect():
        if r.symbol is not None and r.date is not None:
            wm[r.symbol] = max(wm.get(r.symbol, r.date), r.date)
    return wm


def _rules(rows):
    """Broken rule names per row of one batch, in rule order."""
    groups = {}
    for r in rows:
        key = (r["date"], r["symbol"] or None)
        groups[key] = groups.get(key, 0) + 1
    out = []
    for r in rows:
        broken = []
        if r["date"] is None:
            broken.append("missing_date")
        if r["daily_close"] is None:
            broken.append("missing_close")
        if r["symbol"] in (None, ""):
            broken.append("missing_symbol")
        if groups[(r["date"], r["symbol"] or None)] > 1:
            broken.append("duplicate_key")
        if _gt(0.0, r["daily_open"]) or _gt(0.0, r["daily_close"]):
            broken.append("negative_price")
        if _gt(r["daily_low"], r["daily_close"]) or _gt(r["daily_close"], r["daily_high"]):
            broken.append("close_out_of_range")
        out.append(broken)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_dq_quarantine_lists_every_broken_row(spark, request, folder):
    d = request.getfixturevalue(folder)
    lines = [r.asDict() for r in tables.bar_extracts(spark, d).collect()]
    by_run = {}
    for r in lines:
        by_run.setdefault(r["extract_run"], []).append(r)
    expected = []
    for rows in by_run.values():
        for r, broken in zip(rows, _rules(rows)):
            if broken:
                expected.append((r["extract_run"], r["line_no"], r["date"], r["symbol"], r["daily_close"], broken))
    _same(rows_of(extracts.dq_quarantine(spark, d)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_latest_bar_per_symbol(spark, request, folder):
    d = request.getfixturevalue(folder)
    best = {}
    for r in tables.api_responses(spark, d).collect():
        r = r.asDict()
        for pos, _, bar in ref.bars(r):
            if bar["date"] is None or bar["symbol"] in (None, ""):
                continue
            rank = (bar["date"], r["received_at"], r["response_id"], pos)
            if bar["symbol"] not in best or rank > best[bar["symbol"]][0]:
                best[bar["symbol"]] = (rank, bar)
    expected = [(s, b["date"], b["daily_close"], b["daily_volume"], b["response_id"]) for s, (_, b) in best.items()]
    _same(rows_of(streams.stream_latest_bar_per_symbol(spark, d)), expected)


def test_approx_distinct_symbols_within_bound(spark, sf_small):
    _, exact = duck_rows(sf_small, """SELECT date, count(*), count(DISTINCT symbol) FILTER (WHERE symbol <> '')
                                      FROM bar_extracts WHERE date IS NOT NULL GROUP BY date""")
    got = {r.date: (r.lines, r.symbols_estimate) for r in extracts.approx_distinct_symbols_by_date(spark, sf_small).collect()}
    assert len(got) == len(exact)
    for day, lines, n in exact:
        est_lines, est = got[day]
        assert est_lines == lines
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    exact_rank = next(i for i, v in enumerate(values, 1) if i >= q * n)
    ranks = [i for i, v in enumerate(values, 1) if v == got]
    assert ranks, got
    assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_approx_close_quantiles_within_bound(spark, sf_small):
    closes = {}
    for r in staged.current_staged_bars(spark, sf_small).select("symbol", "daily_close").collect():
        closes.setdefault(r.symbol, []).append(r.daily_close)
    got = staged.approx_close_quantiles_by_symbol(spark, sf_small).collect()
    assert {r.symbol for r in got} == set(closes)
    for r in got:
        assert r.bars == len(closes[r.symbol])
        _rank_ok(closes[r.symbol], r.median_close, 0.5)
        _rank_ok(closes[r.symbol], r.p90_close, 0.9)


def test_approx_return_median_within_bound(spark, sf_small):
    rets = {}
    for r in staged.daily_trend(spark, sf_small).select("date", "pct_return").collect():
        if r.pct_return is not None:
            rets.setdefault(r.date, []).append(r.pct_return)
    got = staged.approx_return_median_by_date(spark, sf_small).collect()
    assert {r.date for r in got} == set(rets)
    for r in got:
        assert r.returns == len(rets[r.date])
        _rank_ok(rets[r.date], r.median_return, 0.5)
