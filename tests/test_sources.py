"""Sources: the service fetch with a fake transport, and the staging table."""

import datetime as dt
import json

from pyspark.sql import functions as F

from barworks.operators import payloads as pl
from barworks.plans.staging import StagingTable
from barworks.sources import service
from barworks.schemas import RAW_COLUMNS, RAW_BAR_SCHEMA


def _fake_transport(symbol, size):
    # Made-up service behaviour for the test: one symbol is rate limited,
    # the others get a two-day series.
    if symbol == "BAD":
        return 429, "rate limited"
    body = {"Meta Data": {"2. Symbol": symbol, "4. Output Size": size},
            "Time Series (Daily)": {"2024-01-03": {"4. close": "2.5"}, "2024-01-02": {"4. close": "2.0"}}}
    return 200, json.dumps(body)


def test_fetch_calls_once_per_listing_and_parses(spark, tmp_path):
    listings = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "BAD")], "symbol_id long, symbol string")
    fetched = service.fetch(service.requests_for(listings, "compact"), _fake_transport, partitions=3)
    service.save_responses(fetched, str(tmp_path / "responses"))
    stored = spark.read.parquet(str(tmp_path / "responses"))
    assert stored.count() == 3
    assert stored.select("response_id").distinct().count() == 3
    status = {r.request_symbol: r.status for r in pl.validate(stored).collect()}
    assert status == {"AAA": "ok", "BBB": "ok", "BAD": "http_error"}
    bars = pl.flatten(stored).filter(F.col("symbol") == "AAA").orderBy("date").collect()
    assert [(b.date, b.daily_close, b.daily_open, b.output_size) for b in bars] == [
        (dt.date(2024, 1, 2), 2.0, 0.0, "compact"), (dt.date(2024, 1, 3), 2.5, 0.0, "compact")]


def _bars(spark, n, symbol="AAA"):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0, 2.0, 0.5, 1.5, 100, "", "Compact", "UTC", "", symbol)
            for i in range(n)]
    return spark.createDataFrame(rows, RAW_BAR_SCHEMA)


def test_staging_append_is_one_batch_and_ids_grow(spark, tmp_path):
    staging = StagingTable(spark, str(tmp_path / "staging"))
    first = staging.append(_bars(spark, 3), loaded_at=dt.datetime(2024, 1, 5))
    second = staging.append(_bars(spark, 2, "BBB"), loaded_at=dt.datetime(2024, 1, 6))
    assert (first, second) == (1, 2)
    got = staging.read().groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [(r.batch_id, r["count"]) for r in got] == [(1, 3), (2, 2)]
    assert staging.read().columns == ["batch_id"] + RAW_COLUMNS + ["loaded_at"]


def test_failed_append_leaves_no_batch(spark, tmp_path):
    staging = StagingTable(spark, str(tmp_path / "staging"))
    bad = _bars(spark, 3).withColumn("daily_close", F.raise_error(F.lit("disk full")).cast("double"))
    try:
        staging.append(bad)
    except Exception:
        pass
    assert staging.committed_batches() == []
    assert staging.read().count() == 0


def test_replacing_a_folder_keeps_the_old_one(spark, tmp_path):
    from barworks.sources.publish import publish_replacing, write_once
    target = str(tmp_path / "out")
    publish_replacing(spark, lambda f: spark.range(3).write.mode("error").parquet(f), target)
    publish_replacing(spark, lambda f: spark.range(5).write.mode("error").parquet(f), target)
    assert spark.read.parquet(target).count() == 5
    kept = [p for p in tmp_path.iterdir() if p.name.startswith("out.replaced-")]
    assert len(kept) == 1 and spark.read.parquet(str(kept[0])).count() == 3
    first = write_once(spark.range(2), str(tmp_path / "once"))
    again = write_once(spark.range(9), str(tmp_path / "once"))
    assert first.count() == again.count() == 2
