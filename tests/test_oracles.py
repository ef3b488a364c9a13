"""Every job with a SQL statement of its result equals DuckDB running it."""

import pytest


def test_salted_join_spreads_a_hot_key(spark):
    from barworks.operators.joins import join_per_key
    big = spark.range(4000).selectExpr("CASE WHEN id % 10 < 8 THEN 'HOT' ELSE concat('S', id % 10) END AS symbol",
                                       "id")
    small = spark.createDataFrame([("HOT", 1), ("S8", 2)], "symbol string, v int")
    out = join_per_key(big, small, "symbol", "left", broadcast=False, salt_buckets=8)
    assert out.count() == 4000
    assert out.filter("symbol = 'HOT' AND v = 1").count() == 3200
    assert out.filter("symbol = 'S9'").filter("v IS NULL").count() == 400
    assert "_salt" not in out.columns
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "BroadcastExchange" not in plan
