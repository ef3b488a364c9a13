"""Operator edge cases on small rows built in the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barworks.operators import bars, quality

D = dt.date

# The one result the original pipeline logged: 20 bars of four symbols in
# request-list order, with its cross-symbol daily_return and our per-symbol
# return next to it.
GOLDEN = [
    (D(2023, 1, 2), "MBG.DEX", 2, 63.78, None, None),
    (D(2023, 1, 3), "TSCO.LON", 0, 229.0, 165.22, None),
    (D(2023, 1, 3), "IBM", 1, 141.55, -87.44999999999999, None),
    (D(2023, 1, 3), "MBG.DEX", 2, 64.05, -77.50000000000001, 0.27),
    (D(2023, 1, 3), "SHOP.TRT", 3, 48.79, -15.259999999999998, None),
    (D(2023, 1, 4), "TSCO.LON", 0, 235.0, 186.21, 6.0),
    (D(2023, 1, 4), "IBM", 1, 142.6, -92.4, 1.05),
    (D(2023, 1, 4), "MBG.DEX", 2, 65.86, -76.74, 1.81),
    (D(2023, 1, 4), "SHOP.TRT", 3, 50.61, -15.25, 1.82),
    (D(2023, 1, 5), "TSCO.LON", 0, 238.5, 187.89, 3.5),
    (D(2023, 1, 5), "IBM", 1, 141.11, -97.38999999999999, -1.49),
    (D(2023, 1, 5), "MBG.DEX", 2, 66.41, -74.70000000000002, 0.55),
    (D(2023, 1, 5), "SHOP.TRT", 3, 48.83, -17.58, -1.78),
    (D(2023, 1, 6), "TSCO.LON", 0, 241.4, 192.57, 2.9),
    (D(2023, 1, 6), "IBM", 1, 143.7, -97.70000000000002, 2.59),
    (D(2023, 1, 6), "MBG.DEX", 2, 66.46, -77.24, 0.05),
    (D(2023, 1, 6), "SHOP.TRT", 3, 49.56, -16.89999999999999, 0.73),
    (D(2023, 1, 9), "TSCO.LON", 0, 243.2, 193.64, 1.8),
    (D(2023, 1, 9), "IBM", 1, 143.55, -99.64999999999998, -0.15),
    (D(2023, 1, 9), "MBG.DEX", 2, 67.32, -76.23000000000002, 0.86),
]


def _golden_frame(spark):
    rows = [(d, s, c) for d, s, _, c, _, _ in GOLDEN]
    return spark.createDataFrame(rows, "date date, symbol string, daily_close double").repartition(7)


def test_table_wide_return_matches_logged_values_exactly(spark):
    positions = spark.createDataFrame([(s, p) for _, s, p, _, _, _ in GOLDEN], "symbol string, list_position long")
    out = bars.with_table_wide_return(_golden_frame(spark), positions.distinct())
    got = {(r.date, r.symbol): r.daily_return for r in out.collect()}
    for d, s, _, _, w1, _ in GOLDEN:
        assert got[(d, s)] == w1


def test_symbol_return_on_golden_rows(spark):
    got = {(r.date, r.symbol): r.daily_return for r in bars.with_symbol_return(_golden_frame(spark)).collect()}
    for d, s, _, _, _, r1 in GOLDEN:
        if r1 is None:
            assert got[(d, s)] is None
        else:
            assert got[(d, s)] == pytest.approx(r1, abs=1e-9)


NAN = float("nan")
# Variations of one valid bar (open 10, high 12, low 9, close 11) and the
# rule counts each must give: missing, duplicate, negative, out of range.
QUALITY_CASES = [
    ("close = high", [dict(daily_close=12.0)], (0, 0, 0, 0), None),
    ("all zero", [dict(daily_open=0.0, daily_high=0.0, daily_low=0.0, daily_close=0.0)], (0, 0, 0, 0), None),
    ("open above high", [dict(daily_open=99.0)], (0, 0, 0, 0), None),
    ("low -1", [dict(daily_low=-1.0)], (0, 0, 0, 0), None),
    ("low NULL", [dict(daily_low=None)], (0, 0, 0, 0), None),
    ("low NULL, close 13", [dict(daily_low=None, daily_close=13.0)], (0, 0, 0, 1), "close_out_of_range"),
    ("close NaN", [dict(daily_close=NAN)], (0, 0, 0, 1), "close_out_of_range"),
    ("close NULL", [dict(daily_close=None)], (1, 0, 0, 0), "missing_close"),
    ("close -1", [dict(daily_close=-1.0)], (0, 0, 1, 1), "negative_price"),
    ("three copies", [{}, {}, {}], (0, 1, 0, 0), "duplicate_key"),
]


@pytest.mark.parametrize("name,changes,counts,failed", QUALITY_CASES, ids=[c[0] for c in QUALITY_CASES])
def test_quality_rules_on_edge_bars(spark, name, changes, counts, failed):
    base = dict(batch=1, date=D(2024, 1, 2), symbol="AAA", daily_open=10.0, daily_high=12.0,
                daily_low=9.0, daily_close=11.0)
    rows = [{**base, **c} for c in changes]
    schema = "batch long, date date, symbol string, daily_open double, daily_high double, daily_low double, daily_close double"
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    wide = quality.rule_counts(df, ["batch"]).first()
    nulls = wide["missing_date"] + wide["missing_close"] + wide["missing_symbol"]
    assert (nulls, wide["duplicate_key"], wide["negative_price"], wide["close_out_of_range"]) == counts
    gate = quality.quality_gate(df, ["batch"]).first()
    assert gate.passed == (failed is None)
    assert gate.failed_rule == failed


def test_empty_batch_passes_the_gate(spark):
    schema = "batch long, date date, symbol string, daily_open double, daily_high double, daily_low double, daily_close double"
    df = spark.createDataFrame([], schema)
    assert quality.quality_gate(df, ["batch"]).count() == 0
    total = quality.quality_report(df.withColumn("batch", F.lit(1)), ["batch"]).count()
    assert total == 0


def test_current_bars_picks_latest_load(spark):
    t = dt.datetime
    rows = [
        (1, D(2024, 1, 2), 1.0, 1.0, 1.0, 5.0, 10, "A", t(2024, 1, 3)),
        (2, D(2024, 1, 2), 1.0, 1.0, 1.0, 6.0, 10, "A", t(2024, 1, 4)),
        (3, D(2024, 1, 2), 1.0, 1.0, 1.0, 4.0, 10, "A", t(2024, 1, 4)),
        (4, D(2024, 1, 3), 1.0, 1.0, 1.0, NAN, 10, "A", t(2024, 1, 4)),
        (5, D(2024, 1, 3), 1.0, 1.0, 1.0, 2.0, 10, "a", t(2024, 1, 4)),
        (6, None, 1.0, 1.0, 1.0, 2.0, 10, "A", t(2024, 1, 4)),
        (7, D(2024, 1, 3), 1.0, 1.0, 1.0, 2.0, 10, "", t(2024, 1, 4)),
    ]
    schema = ("batch_id long, date date, daily_open double, daily_high double, daily_low double, "
              "daily_close double, daily_volume long, symbol string, loaded_at timestamp_ntz")
    out = {(r.symbol, r.date): r.batch_id for r in bars.current_bars(spark.createDataFrame(rows, schema)).collect()}
    assert out == {("A", D(2024, 1, 2)): 3, ("a", D(2024, 1, 3)): 5}


def test_off_calendar_bars_flags_weekend_bar(spark):
    from barworks.operators.audit import off_calendar_bars
    current = spark.createDataFrame(
        [("AAA", D(2024, 1, 5), 1.0, 1), ("AAA", D(2024, 1, 6), 2.0, 1), ("ZZZ", D(2024, 1, 6), 3.0, 1),
         ("BBB", D(2024, 1, 7), 4.0, 2)],
        "symbol string, date date, daily_close double, batch_id long")
    listings = spark.createDataFrame([(1, "AAA", "NAX"), (2, "BBB", "SUN"), (3, "AAA", "SUN")],
                                     "symbol_id long, symbol string, exchange_code string")
    exchanges = spark.createDataFrame([("NAX", [1, 2, 3, 4, 5]), ("SUN", [1, 2, 3, 4, 5, 7])],
                                      "exchange_code string, trading_weekdays array<int>")
    got = [(r.symbol, r.date, r.exchange_code, r.iso_weekday) for r in
           off_calendar_bars(current, listings, exchanges).collect()]
    assert got == [("AAA", D(2024, 1, 6), "NAX", 6)]
