"""Exchange indexes and deepest falls on small made-up prices."""

from datetime import date, timedelta

import pytest

from barworks.operators import trends


def bars(spark, closes):
    rows = [(s, date(2024, 1, 1) + timedelta(i), c) for s, cs in closes.items() for i, c in enumerate(cs)
            if c is not None]
    return spark.createDataFrame(rows, "symbol string, date date, daily_close double")


def test_falls_end_where_the_high_is_reached_again(spark):
    found = {r["symbol"]: r for r in trends.deepest_falls(bars(spark, {
        "A": [10.0, 8.0, 10.0, 5.0, 9.0, 10.0, 11.0], "UP": [1.0, 1.0, 2.0], "OPEN": [4.0, 3.0, 1.0, 1.0],
        "ODD": [0.0, -1.0, float("inf"), float("nan")]})).collect()}
    day = [date(2024, 1, 1) + timedelta(i) for i in range(7)]
    assert tuple(found["A"])[1:] == (50.0, day[2], 10.0, day[3], 5.0, day[5])
    assert tuple(found["UP"])[1:] == (0.0, None, None, None, None, None)
    assert tuple(found["OPEN"])[1:] == (75.0, day[0], 4.0, day[2], 1.0, None)
    assert "ODD" not in found


@pytest.mark.parametrize("scale", [1.0, 250.0])
def test_index_follows_growth_whatever_the_price_level(spark, scale):
    prices = bars(spark, {"A": [10.0, 11.0, None, 22.0], "B": [scale, 1.3 * scale, None, None], "C": [None, None, 5.0],
                          "GQX": [1.0, 9.0, 9.0, 9.0], "UNLISTED": [1.0, 5.0]})
    listed = spark.createDataFrame([(1, "A", "X"), (2, "B", "X"), (3, "B", "Y"), (4, "C", "X"), (5, "GQX", "X")],
                                   "symbol_id long, symbol string, exchange_code string")
    levels = trends.exchange_index(prices, listed).orderBy("date").collect()
    assert {r["exchange_code"] for r in levels} == {"X"}
    assert [r["members"] for r in levels] == [0, 2, 0, 1]
    assert [r["index_level"] for r in levels] == pytest.approx([100, 120, 120, 240])
