"""Response parsing jobs against a plain-Python reading of the same rows."""

import datetime as dt
import math

import pytest

from barworks.jobs import payloads as jobs
from barworks.operators import payloads as pl
from barworks.schemas import API_RESPONSE_SCHEMA, RAW_COLUMNS
from barworks.sources import tables
from tests import plain_reading as ref
from tests.compare import _close, _norm, _sort_key, rows_of

FOLDERS = ["sf_small", "odd"]


def _responses(spark, tables_dir):
    return [r.asDict() for r in tables.api_responses(spark, tables_dir).collect()]


def _same(got, expected):
    got = sorted(got, key=_sort_key)
    expected = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert all(_close(x, y) for x, y in zip(g, e)), (g, e)


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = [(r["response_id"], r["request_symbol"], *ref.status(r)) for r in _responses(spark, d)]
    _same(rows_of(jobs.validate_payloads(spark, d)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = []
    for r in _responses(spark, d):
        for _, _, bar in ref.bars(r):
            expected.append(tuple(bar[c] for c in ["response_id"] + RAW_COLUMNS))
    _same(rows_of(jobs.flatten_payload_series(spark, d)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_metadata(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = []
    for r in _responses(spark, d):
        if r["status_code"] != 200:
            continue
        ok, doc = ref.parse(r["body"])
        if not ok or not isinstance(doc, ref.Obj):
            continue
        m = ref.meta_values(doc)
        expected.append((r["response_id"], m["description"], m["symbol"], m["last_refreshed"],
                         m["output_size"], m["time_zone"], doc.has(ref.SERIES)))
    _same(rows_of(jobs.payload_metadata(spark, d)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_value_faults(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = [f for r in _responses(spark, d) for f in ref.faults(r)]
    _same(rows_of(jobs.payload_value_faults(spark, d)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_symbol_mismatch(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = []
    for r in _responses(spark, d):
        if r["status_code"] != 200:
            continue
        ok, doc = ref.parse(r["body"])
        if not ok or not isinstance(doc, ref.Obj):
            continue
        meta = doc.get(ref.META)
        if not isinstance(meta, ref.Obj) or not meta.has("2. Symbol"):
            continue
        stated = meta.get("2. Symbol")
        if stated != r["request_symbol"]:
            case_only = stated is not None and stated.strip().upper() == r["request_symbol"].strip().upper()
            expected.append((r["response_id"], r["request_symbol"], stated, case_only))
    _same(rows_of(jobs.symbol_mismatch_payloads(spark, d)), expected)


def _usable_latest(rows):
    best = {}
    for r in rows:
        doc = ref.usable_doc(r)
        if doc is None:
            continue
        k = r["request_symbol"]
        if k not in best or (r["received_at"], r["response_id"]) > (best[k][0]["received_at"], best[k][0]["response_id"]):
            best[k] = (r, len(doc.get(ref.SERIES)))
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_payload(spark, request, folder):
    d = request.getfixturevalue(folder)
    best = _usable_latest(_responses(spark, d))
    expected = [(k, r["response_id"], r["received_at"], n) for k, (r, n) in best.items()]
    _same(rows_of(jobs.latest_payload_per_symbol(spark, d)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_returns(spark, request, folder):
    d = request.getfixturevalue(folder)
    cutoff = dt.date(2023, 1, 1)
    chosen = {}
    for r in _responses(spark, d):
        for pos, _, bar in ref.bars(r):
            if bar["date"] is None or bar["date"] <= cutoff or bar["symbol"] in (None, ""):
                continue
            rank = (r["received_at"], r["response_id"], pos)
            k = (bar["symbol"], bar["date"])
            if k not in chosen or rank > chosen[k][0]:
                chosen[k] = (rank, bar)
    by_symbol = {}
    for (sym, day), (_, bar) in chosen.items():
        by_symbol.setdefault(sym, []).append((day, bar))
    expected = []
    for sym, items in by_symbol.items():
        items.sort(key=lambda x: x[0])
        prev = None
        for day, bar in items:
            c = bar["daily_close"]
            ret = None if prev is None or c is None or prev is None else c - prev
            expected.append((sym, day, bar["response_id"], c, ret))
            prev = c
    _same(rows_of(jobs.payload_returns_by_symbol(spark, d)), expected)


# Made-up bodies for the edge cases of the service format (not real responses).
EDGE_BODIES = [
    (1, 500, "upstream error"),
    (2, 200, None),
    (3, 200, ""),
    (4, 200, '{"Meta Data": {"2. Symbol": "AAA"}, "Time Series (Daily)": {"2024-01-02": {"4. close": "1"}'),
    (5, 200, '{"a": 1} trailing'),
    (6, 200, '{"Note": "rate limited"}'),
    (7, 200, "[1, 2]"),
    (8, 200, '{"Time Series (Daily)": {}}'),
    (9, 200, '{"Meta Data": {"2. Symbol": " aaa"}, "Time Series (Daily)": {'
             '"2024-1-2": {"1. open": "10", "2. high": "12", "3. low": "9", "4. close": "11", "5. volume": "3000000000"},'
             '"2024-02-30": {"1. open": "abc", "4. close": null, "5. volume": "1234.5"},'
             '"2024-1-2": {"4. close": "-", "5. volume": "7"},'
             '"2024-01-03": {"2. high": " 12.5"}}}'),
]


def _edge_frame(spark):
    rows = [(i, "AAA", 1, "full", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, i), s, b)
            for i, s, b in EDGE_BODIES]
    return spark.createDataFrame(rows, API_RESPONSE_SCHEMA)


def test_validate_edge_cases(spark):
    got = {r.response_id: (r.status, r.series_size) for r in pl.validate(_edge_frame(spark)).collect()}
    assert got == {1: ("http_error", None), 2: ("malformed_json", None), 3: ("malformed_json", None),
                   4: ("malformed_json", None), 5: ("malformed_json", None), 6: ("missing_series", None),
                   7: ("missing_series", None), 8: ("ok", 0), 9: ("ok", 4)}


def test_flatten_edge_cases(spark):
    got = [r.asDict() for r in pl.payload_bars(_edge_frame(spark)).orderBy("response_id", "_pos").collect()]
    assert [g["response_id"] for g in got] == [9, 9, 9, 9]
    first, bad, repeat, spaced = got
    assert first["date"] == dt.date(2024, 1, 2) and first["daily_volume"] == 3000000000
    assert first["symbol"] == " aaa" and first["output_size"] == "N/A" and first["last_refreshed"] == ""
    assert bad["date"] is None and bad["daily_open"] is None and bad["daily_close"] is None
    assert bad["daily_high"] == 0.0 and bad["daily_volume"] is None
    assert repeat["date"] == dt.date(2024, 1, 2) and repeat["daily_close"] is None and repeat["daily_volume"] == 7
    assert repeat["daily_open"] == 0.0
    assert spaced["daily_high"] is None


def test_value_fault_edge_cases(spark):
    got = sorted((r.date_key, r.field, r.raw_value) for r in pl.value_faults(_edge_frame(spark)).collect())
    assert got == sorted([
        ("2024-02-30", "date", "2024-02-30"), ("2024-02-30", "1. open", "abc"),
        ("2024-02-30", "4. close", None), ("2024-02-30", "5. volume", "1234.5"),
        ("2024-1-2", "4. close", "-"), ("2024-01-03", "2. high", " 12.5"),
    ])


def test_returns_sum_to_last_minus_first(spark, sf_small):
    df = jobs.payload_returns_by_symbol(spark, sf_small).toPandas()
    for _, g in df.groupby("symbol"):
        g = g.sort_values("date")
        if g["daily_close"].isna().any() or g["daily_close"].apply(lambda v: math.isnan(v)).any():
            continue
        total = g["daily_return"].dropna().sum()
        assert math.isclose(total, g["daily_close"].iloc[-1] - g["daily_close"].iloc[0], abs_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_response_failure_summary(spark, request, folder):
    d = request.getfixturevalue(folder)
    per = {}
    for r in _responses(spark, d):
        st, _ = ref.status(r)
        e = per.setdefault(r["request_symbol"], {"calls": 0, "ok": 0, "http_error": 0, "malformed_json": 0,
                                                 "missing_series": 0, "last_ok": None, "latest": None})
        e["calls"] += 1
        e[st] += 1
        if st == "ok" and (e["last_ok"] is None or r["received_at"] > e["last_ok"]):
            e["last_ok"] = r["received_at"]
        if e["latest"] is None or (r["received_at"], r["response_id"]) > e["latest"][0]:
            e["latest"] = ((r["received_at"], r["response_id"]), st)
    expected = [(k, e["calls"], e["ok"], e["http_error"], e["malformed_json"], e["missing_series"], e["last_ok"],
                 e["latest"][1]) for k, e in per.items()]
    _same(rows_of(jobs.response_failure_summary(spark, d)), expected)


def test_repeated_response_counts_as_often_as_it_occurs(spark):
    responses = _edge_frame(spark)
    summary = pl.response_failure_summary(responses.union(responses))
    assert summary.agg({"calls": "sum"}).first()[0] == 2 * responses.count()
