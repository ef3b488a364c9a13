"""Approximate aggregates for cheap monitoring at scale.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) both aggregate partially on the map side, so their state
per group is a fixed-size sketch whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.columns import present_text
from barworks.operators.bars import with_pct_return

# Relative standard deviation of the distinct-count sketch (2^14 registers).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def distinct_symbols_by_date(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    dated = lines.filter(F.col("date").isNotNull())
    return (dated.groupBy("date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct(F.when(present_text("symbol"), F.col("symbol")), rsd)
                  .alias("symbols_estimate")))


def close_quantiles_by_symbol(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("daily_close", [0.5, 0.9], accuracy)
    return (current.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("bars"), q.alias("_q"))
            .select("symbol", "bars", F.col("_q")[0].alias("median_close"), F.col("_q")[1].alias("p90_close")))


def return_median_by_date(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    r = with_pct_return(current).filter(F.col("pct_return").isNotNull())
    return (r.groupBy("date")
            .agg(F.count(F.lit(1)).alias("returns"),
                 F.percentile_approx("pct_return", 0.5, accuracy).alias("median_return")))
