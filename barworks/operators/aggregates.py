"""Published aggregate tables, all computed from current bars.

Prices are per share in each listing's own currency, so no aggregate adds
or averages prices across symbols; only volumes and counts cross symbols.
Every aggregation here is a plain ``groupBy`` and gets Spark's map-side
partial aggregation, so a hot symbol or date costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.columns import count_where
from barworks.operators.bars import with_moving_average, with_pct_return, with_symbol_return
from barworks.sources.tables import maybe_broadcast

PERIOD_UNITS = {"week": "week", "month": "month", "year": "year"}


def market_summary(current: DataFrame) -> DataFrame:
    """Per date: symbols traded, total volume, and rose / fell / unchanged /
    first bars by each symbol's own daily return."""
    r = F.col("daily_return")
    return (with_symbol_return(current)
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("symbols"),
                 F.sum("daily_volume").alias("total_volume"),
                 count_where(r > 0).alias("rose"),
                 count_where(r < 0).alias("fell"),
                 count_where(r == 0).alias("unchanged"),
                 count_where(r.isNull()).alias("first_bars")))


def period_bars(current: DataFrame, period: str) -> DataFrame:
    """Roll daily bars up to weekly (Monday start), monthly or yearly bars."""
    if period not in PERIOD_UNITS:
        raise ValueError(f"period must be one of {sorted(PERIOD_UNITS)}")
    return (current.withColumn("period_start", F.trunc("date", PERIOD_UNITS[period]))
            .groupBy("symbol", "period_start")
            .agg(F.min_by("daily_open", "date").alias("open"),
                 F.max("daily_high").alias("high"),
                 F.min("daily_low").alias("low"),
                 F.max_by("daily_close", "date").alias("close"),
                 F.sum("daily_volume").alias("volume"),
                 F.count(F.lit(1)).alias("days")))


def symbol_summary(current: DataFrame) -> DataFrame:
    return (current.groupBy("symbol")
            .agg(F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"),
                 F.avg("daily_close").alias("mean_close"),
                 F.max_by("daily_close", "date").alias("last_close"),
                 F.sum("daily_volume").alias("total_volume")))


def daily_trend(current: DataFrame, n: int = 5) -> DataFrame:
    """Percentage return and the moving average of the latest ``n`` closes."""
    out = with_moving_average(with_pct_return(current), n)
    return out.select("symbol", "date", "daily_close", "pct_return", "moving_avg", "window_bars")


def top_movers(current: DataFrame, k: int = 10) -> DataFrame:
    """Each date's ``k`` strongest gainers and losers by percentage return.

    Closes must be above 0 on both days; equal returns are ranked by symbol.
    Spark keeps ``k`` rows a task for each date before it shuffles them."""
    previous = F.lag("daily_close").over(Window.partitionBy("symbol").orderBy("date"))
    moved = (with_pct_return(current).withColumn("_previous", previous)
             .filter("daily_close > 0 AND _previous > 0 AND pct_return <> 0")
             .withColumn("direction", F.when(F.col("pct_return") > 0, "up").otherwise("down")))
    strongest = Window.partitionBy("date", "direction").orderBy(F.abs("pct_return").desc(), "symbol")
    return (moved.withColumn("rank", F.row_number().over(strongest)).filter(F.col("rank") <= k)
            .select("date", "direction", "rank", "symbol", "daily_close", "pct_return"))


def symbol_exchanges(listings: DataFrame) -> DataFrame:
    """symbol -> exchange of the listing with the smallest symbol_id."""
    return listings.groupBy("symbol").agg(F.min_by("exchange_code", "symbol_id").alias("exchange_code"))


def exchange_daily_activity(current: DataFrame, listings: DataFrame, exchanges: DataFrame,
                            broadcast_dims: bool = False) -> DataFrame:
    """Per (exchange, date): symbols with a bar and their total volume.

    Bars whose symbol has no listing are left out.  The symbol->exchange map
    (at most one row per listing) and the exchanges table are broadcast when
    the caller has proved them small (``broadcast_dims``); otherwise AQE
    chooses the joins from measured sizes.
    """
    ex = maybe_broadcast(exchanges.select("exchange_code", "exchange_name", "currency"), broadcast_dims)
    return (current.join(maybe_broadcast(symbol_exchanges(listings), broadcast_dims), "symbol", "inner")
            .groupBy("exchange_code", "date")
            .agg(F.count(F.lit(1)).alias("symbols"), F.sum("daily_volume").alias("total_volume"))
            .join(ex, "exchange_code", "left")
            .select("exchange_code", "date", "exchange_name", "currency", "symbols", "total_volume"))


def mean_volume_by_exchange(staged: DataFrame, listings: DataFrame, broadcast_dims: bool = False) -> DataFrame:
    """Mean daily volume per exchange over every staged row as loaded.

    Rows are first reduced to one partial (count, exact decimal sum) per
    symbol, so the join to listings sees one row per symbol instead of one
    per bar; unmatched and NULL symbols fall under a NULL exchange.
    """
    per_symbol = (staged.groupBy("symbol")
                  .agg(F.count("daily_volume").alias("_n"),
                       F.sum(F.col("daily_volume").cast("decimal(38,0)")).alias("_s")))
    return (per_symbol.join(maybe_broadcast(symbol_exchanges(listings), broadcast_dims), "symbol", "left")
            .groupBy("exchange_code")
            .agg(F.sum("_n").alias("bars"), F.sum("_s").alias("_total"))
            .select("exchange_code", F.col("bars").cast("bigint").alias("bars"),
                    F.when(F.col("bars") > 0, (F.col("_total") / F.col("bars")).cast("double"))
                     .alias("mean_volume")))
