"""The price history equals a plain choice among all versions of each bar."""

import math

import pytest

from barworks.plans import price_history as plan
from barworks.schemas import MEASURE_COLUMNS
from barworks.sources import tables
from tests import plain_reading

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
RANKED = ["daily_close", "daily_open", "daily_high", "daily_low", "daily_volume"]


def plain(symbol):
    return (symbol or "").strip(" ").translate(LOWER)


def sound(bar):
    prices = [bar[c] for c in RANKED[:4]]
    return (bar["date"] is not None and all(p is not None and 0 < p < math.inf for p in prices)
            and bar["daily_low"] <= bar["daily_close"] <= bar["daily_high"])


def expected(responses, lines, staged, listings):
    versions = [(r, r["extracted_at"]) for r in lines] + [(r, r["loaded_at"]) for r in staged]
    for row in responses:
        last = {bar["date"]: bar for _, _, bar in plain_reading.bars(row)}
        versions += [(bar, row["received_at"]) for bar in last.values()]
    owners = {}
    for r in sorted(listings, key=lambda r: r["symbol_id"], reverse=True):
        owners[plain(r["symbol"])] = r
    best, dated = {}, set()
    for bar, at in versions:
        owner = owners.get(plain(bar["symbol"])) if plain(bar["symbol"]) else None
        if owner is None:
            continue
        key = owner["symbol_id"], owner["symbol"], bar["date"]
        dated.add(key)
        rank = (at, *((bar[c] is not None, bar[c] or 0) for c in RANKED))
        if sound(bar) and (key not in best or rank > best[key][0]):
            best[key] = rank, (*(bar[c] for c in MEASURE_COLUMNS), at)
    return {k: v for k, (_, v) in best.items()}, dated - best.keys()


@pytest.mark.parametrize("folder,small", [("sf_small", True), ("odd", True), ("odd", False)])
def test_history_is_the_newest_sound_version(spark, request, tmp_path, folder, small):
    tables_dir = request.getfixturevalue(folder)
    sources = [read(spark, tables_dir) for read in (tables.api_responses, tables.bar_extracts, tables.staged_bars)]
    listings = tables.listings(spark, tables_dir)
    built = plan.build_price_history(plan.all_versions(*sources), listings, str(tmp_path), small)
    want, unsound = expected(*([r.asDict() for r in t.collect()] for t in (*sources, listings)))
    rows = built.bars.collect()
    assert len(rows) == len(want) > 0
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want
    missing = [tuple(r)[:3] for r in built.unsound.collect()]
    assert len(missing) == len(set(missing)) and set(missing) == unsound


def test_copies_change_nothing_and_an_empty_history_has_columns(spark, tmp_path):
    import datetime as dt
    day, at = dt.date(2024, 1, 2), dt.datetime(2024, 1, 3)
    # Made up for the test: one listing, a sound bar and a newer one without a price.
    versions = spark.createDataFrame([(" ab ", day, 1.0, 3.0, 1.0, 2.0, 5, at), ("AB", day, 1.0, 3.0, 0.0, 2.0, 5, at + dt.timedelta(1))],
                                     "symbol string, date date, daily_open double, daily_high double, daily_low double, "
                                     "daily_close double, daily_volume long, version_at timestamp_ntz")
    listings = spark.createDataFrame([(7, "Ab"), (9, "ab")], "symbol_id long, symbol string")
    once = plan.build_price_history(versions, listings, f"{tmp_path}/once")
    twice = plan.build_price_history(versions.union(versions), listings, f"{tmp_path}/twice")
    assert once.bars.collect() == twice.bars.collect() == [(7, "Ab", day, 1.0, 3.0, 1.0, 2.0, 5, at)]
    none = plan.build_price_history(versions.limit(0), listings, f"{tmp_path}/none")
    assert none.bars.columns == plan.HISTORY_COLUMNS and none.bars.count() == none.unsound.count() == 0
