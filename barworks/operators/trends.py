"""How markets and symbols develop over longer times: exchange indexes and
the deepest fall of each price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.columns import pick_first
from barworks.operators.aggregates import symbol_exchanges
from barworks.operators.history import INDEX_SYMBOL
from barworks.sources.tables import maybe_broadcast

_PRICED = "daily_close > 0 AND daily_close < double('Infinity')"


def exchange_index(current: DataFrame, listings: DataFrame, index_symbol: str = INDEX_SYMBOL,
                   broadcast_listings: bool = False) -> DataFrame:
    """Per exchange and date an index level that starts at 100 and follows
    the mean growth of the exchange's symbols since their previous bars.

    Only growth enters, so prices in different currencies or of different
    size weigh the same.  Bars are reduced to one row for each exchange and
    date, with partial sums, before the levels are chained."""
    by_date = Window.partitionBy("symbol").orderBy("date")
    growth = (current.filter(_PRICED).filter(F.col("symbol") != index_symbol)
              .select("symbol", "date", (F.col("daily_close") / F.lag("daily_close").over(by_date)).alias("growth")))
    days = (growth.join(maybe_broadcast(symbol_exchanges(listings), broadcast_listings), "symbol")
            .groupBy("exchange_code", "date").agg(F.count("growth").alias("members"), F.avg("growth").alias("growth")))
    # A product of growths is a sum of logarithms; a day without members leaves it as it is.
    so_far = F.sum(F.coalesce(F.ln("growth"), F.lit(0.0))).over(Window.partitionBy("exchange_code").orderBy("date"))
    return days.select("exchange_code", "date", "members", (100 * F.exp(so_far)).alias("index_level"))


def deepest_falls(current: DataFrame) -> DataFrame:
    """Per symbol its deepest fall from an earlier high, in percent, with the
    high, the low and the first date on which the price was back at the high.

    A symbol that never closed below an earlier close has a fall of 0 and no
    dates.  All windows share one shuffle by symbol; each holds one row for
    each trading day."""
    symbol = Window.partitionBy("symbol")
    by_date = symbol.orderBy("date")
    later = symbol.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    # The date if the close was the highest so far; the next such date ends a fall.
    at_high = F.when(F.col("daily_close") == F.col("peak_close"), F.col("date"))
    rows = (current.filter(_PRICED).select("symbol", "date", "daily_close")
            .withColumn("peak_close", F.max("daily_close").over(by_date))
            .withColumn("_at_high", at_high)
            .withColumn("peak_date", F.max("_at_high").over(by_date))
            .withColumn("recovered_on", F.last("_at_high", ignorenulls=True).over(later))
            .withColumn("_ratio", F.col("daily_close") / F.col("peak_close")))
    lowest = pick_first(rows, ["symbol"], [F.col("_ratio"), F.col("date")])

    def if_fallen(column: str, name: str):
        return F.when(F.col("_ratio") < 1, F.col(column)).alias(name)

    return lowest.select("symbol", (100 * (1 - F.col("_ratio"))).alias("fall_pct"), if_fallen("peak_date", "peak_date"),
                         if_fallen("peak_close", "peak_close"), if_fallen("date", "trough_date"),
                         if_fallen("daily_close", "trough_close"), if_fallen("recovered_on", "recovered_on"))
