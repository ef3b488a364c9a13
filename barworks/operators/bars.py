"""Current bar versions, daily returns and export order.

Staging is append-only, so one (symbol, date) can be held by several loads.
``current_bars`` keeps the latest version of every key; every published
aggregate starts from it.  Symbols are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.columns import has_bar_key, pick_first
from barworks.operators.sequence import blocked_lag
from barworks.sources.tables import maybe_broadcast
from barworks.schemas import MEASURE_COLUMNS

CURRENT_COLUMNS = ["symbol", "date"] + MEASURE_COLUMNS + ["batch_id", "loaded_at"]


def latest_versions(staged: DataFrame) -> DataFrame:
    """One row per staged (symbol, date): the latest load wins.

    Ties on load time go to the larger batch id, then to the smallest
    close, open, high, low and volume (NULL last, NaN above numbers).  The
    latest of earlier picks and new rows is the latest of all."""
    keyed = staged.filter(has_bar_key()).select(*CURRENT_COLUMNS)
    order = [F.col("loaded_at").desc(), F.col("batch_id").desc()] + [
        F.col(c).asc_nulls_last() for c in ["daily_close", "daily_open", "daily_high", "daily_low", "daily_volume"]
    ]
    return pick_first(keyed, ["symbol", "date"], order)


def has_close() -> Column:
    return F.col("daily_close").isNotNull() & ~F.isnan("daily_close")


def current_bars(staged: DataFrame) -> DataFrame:
    """The latest version of every staged bar; keys whose latest close is
    NULL or NaN are dropped."""
    return latest_versions(staged).filter(has_close())


def with_symbol_return(bars: DataFrame, out: str = "daily_return", value: str = "daily_close") -> DataFrame:
    """``value`` minus the same symbol's previous ``value`` by date.

    The window is partitioned by symbol; on current bars a symbol holds one
    row per trading day, so a partition is bounded by the calendar.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    return bars.withColumn(out, F.col(value) - F.lag(value).over(w))


def with_pct_return(bars: DataFrame, out: str = "pct_return") -> DataFrame:
    """100 * (close - previous close) / previous close per symbol.

    NULL on the first row and after a zero close (``try_divide``).
    """
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("daily_close").over(w)
    return bars.withColumn(out, F.try_divide(F.lit(100.0) * (F.col("daily_close") - prev), prev))


def with_moving_average(bars: DataFrame, n: int = 5) -> DataFrame:
    if n < 1:
        raise ValueError("n must be at least 1")
    frame = Window.partitionBy("symbol").orderBy("date").rowsBetween(1 - n, 0)
    return (bars.withColumn("moving_avg", F.avg("daily_close").over(frame))
                .withColumn("window_bars", F.count(F.lit(1)).over(frame).cast("int")))


def symbol_positions(listings: DataFrame) -> DataFrame:
    """symbol -> smallest symbol_id among listings with that exact symbol."""
    return listings.groupBy("symbol").agg(F.min("symbol_id").alias("list_position"))


def with_table_wide_return(bars: DataFrame, positions: DataFrame, broadcast_positions: bool = False) -> DataFrame:
    """Close minus the previous row's close across all symbols.

    Order: date, then list position (unlisted symbols after listed ones),
    then symbol.  Computed as a blocked lag with one block per date, so no
    task ever holds more than one date's bars.
    """
    ranked = (bars.join(maybe_broadcast(positions, broadcast_positions), "symbol", "left")
                  .withColumn("_unlisted", F.col("list_position").isNull()))
    with_prev = blocked_lag(ranked, "daily_close", [], "date",
                            ["_unlisted", "list_position", "symbol"], out="_prev_close")
    return (with_prev.withColumn("daily_return", F.col("daily_close") - F.col("_prev_close"))
                     .drop("_prev_close", "_unlisted"))


def with_export_position(bars: DataFrame) -> DataFrame:
    """Add ``position``: 1-based rank by (date, symbol) in code-point order.

    Computed as (rows on earlier dates) + (rank within the date): the
    per-date counts are one row per date, and each date's rows are ranked in
    their own window partition, so the ordering never funnels into one task.
    """
    per_date = bars.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_date.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(F.col("date").alias("_o_date"), "_offset")
    w = Window.partitionBy("date").orderBy(F.col("symbol"))
    ranked = bars.withColumn("_rank", F.row_number().over(w))
    return (ranked.join(offsets, ranked["date"] == offsets["_o_date"], "left")
                  .withColumn("position", (F.col("_offset") + F.col("_rank")).cast("bigint"))
                  .drop("_o_date", "_offset", "_rank"))


def export_preview(bars: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` bars by (date, symbol): a top-n, planned as a
    per-partition take-ordered followed by one small merge."""
    top = bars.orderBy(F.col("date").asc(), F.col("symbol").asc()).limit(n)
    w = Window.orderBy(F.col("date").asc(), F.col("symbol").asc())
    return top.withColumn("position", F.row_number().over(w).cast("bigint"))
