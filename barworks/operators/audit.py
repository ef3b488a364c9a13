"""Audits of the raw extract lines and of the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.columns import has_bar_key, present_text
from barworks.schemas import RAW_COLUMNS
from barworks.sources.tables import maybe_broadcast


def extract_run_manifest(lines: DataFrame) -> DataFrame:
    """Per extract run: lines, distinct lines, symbols, date range, time."""
    return (lines.groupBy("extract_run")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("line_no").alias("distinct_lines"),
                 F.count_distinct(F.when(present_text("symbol"), F.col("symbol"))).alias("symbols"),
                 F.min("date").alias("min_date"),
                 F.max("date").alias("max_date"),
                 F.max("extracted_at").alias("extracted_at"))
            .withColumn("repeated_lines", F.col("lines") - F.col("distinct_lines")))


def revised_bar_keys(lines: DataFrame) -> DataFrame:
    """(symbol, date) keys delivered with more than one distinct close."""
    order = F.struct("extracted_at", "extract_run", "line_no")
    return (lines.filter(has_bar_key())
            .groupBy("symbol", "date")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("daily_close").alias("distinct_closes"),
                 F.min_by("daily_close", order).alias("first_close"),
                 F.max_by("daily_close", order).alias("last_close"))
            .filter(F.col("distinct_closes") > 1))


def repeated_bar_keys(staged: DataFrame) -> DataFrame:
    """Keys held more than once in staging, grouped exactly as stored."""
    return (staged.groupBy("symbol", "date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("batch_id").alias("batches"),
                 F.count_distinct("daily_close").alias("distinct_closes"))
            .filter(F.col("rows") > 1))


def reloaded_batches(staged: DataFrame) -> DataFrame:
    """Per batch: how many rows repeat a row of an earlier, different batch.

    Identical rows are collapsed first to one (row content, batch, load
    time) tuple with a count, with map-side combining, so a row copied many
    times costs one tuple per batch.  Within each content the earliest
    (load time, batch) and the earliest time of any other batch give, for
    every tuple, the earliest load of that content by a different batch.
    """
    tuples = staged.groupBy(*RAW_COLUMNS, "batch_id", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    content = Window.partitionBy(*RAW_COLUMNS)
    first = F.min(F.struct("loaded_at", "batch_id")).over(content)
    tuples = tuples.withColumn("_first", first)
    tuples = tuples.withColumn(
        "_second_min",
        F.min(F.when(F.col("batch_id") != F.col("_first.batch_id"), F.col("loaded_at"))).over(content))
    other_min = (F.when(F.col("batch_id") == F.col("_first.batch_id"), F.col("_second_min"))
                  .otherwise(F.col("_first.loaded_at")))
    repeated = F.coalesce(other_min < F.col("loaded_at"), F.lit(False))
    out = (tuples.groupBy("batch_id")
           .agg(F.max("loaded_at").alias("loaded_at"),
                F.sum("_n").alias("rows"),
                F.sum(F.when(repeated, F.col("_n")).otherwise(F.lit(0))).alias("repeated_rows")))
    return out.select("batch_id", "loaded_at", F.col("rows").cast("bigint").alias("rows"),
                      F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
                      (F.col("rows") == F.col("repeated_rows")).alias("fully_reloaded"))


def symbols_never_loaded(listings: DataFrame, staged: DataFrame) -> DataFrame:
    """Listings whose exact symbol has no dated staged row."""
    loaded = staged.filter(F.col("date").isNotNull()).select("symbol").distinct()
    return (listings.join(loaded, "symbol", "left_anti")
            .select("symbol_id", "symbol", "exchange_code", "listed_on", "delisted_on"))


def volume_overflow(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("daily_volume") > F.lit(2147483647))
            .select("extract_run", "line_no", "symbol", "date", "daily_volume"))


def stale_symbols(current: DataFrame, listings: DataFrame, broadcast_dims: bool = False) -> DataFrame:
    """Listed, not delisted symbols whose latest current bar is older than
    their exchange's latest bar, or that have none: their refresh stopped
    while the exchange kept trading.

    The exchange's latest date comes from bars attributed through listings
    (smallest symbol_id per symbol); both sides are one row per symbol or
    exchange before they meet."""
    per_symbol = current.groupBy("symbol").agg(F.max("date").alias("last_date"))
    attributed = listings.groupBy("symbol").agg(F.min_by("exchange_code", "symbol_id").alias("_ex"))
    per_exchange = (per_symbol.join(maybe_broadcast(attributed, broadcast_dims), "symbol", "inner")
                    .groupBy(F.col("_ex").alias("exchange_code"))
                    .agg(F.max("last_date").alias("exchange_last_date")))
    active = listings.filter(F.col("delisted_on").isNull()).select("symbol_id", "symbol", "exchange_code")
    out = (active.join(per_symbol, "symbol", "left")
           .join(per_exchange, "exchange_code", "left")
           .filter(F.col("last_date").isNull() | (F.col("last_date") < F.col("exchange_last_date"))))
    return out.select("symbol_id", "symbol", "exchange_code", "last_date", "exchange_last_date",
                      F.datediff("exchange_last_date", "last_date").alias("days_behind"))


def off_calendar_bars(current: DataFrame, listings: DataFrame, exchanges: DataFrame,
                      broadcast_dims: bool = False) -> DataFrame:
    """Current bars dated on an ISO weekday their exchange has no sessions
    on (for example a Saturday bar on a Monday-to-Friday exchange).

    Bars reach their exchange through the listing with the smallest
    symbol_id for the exact symbol; bars of unlisted symbols or unknown
    exchanges are not checked."""
    attributed = listings.groupBy("symbol").agg(F.min_by("exchange_code", "symbol_id").alias("exchange_code"))
    cal = exchanges.select("exchange_code", "trading_weekdays")
    iso_day = (F.weekday("date") + 1).cast("int")
    return (current.join(maybe_broadcast(attributed, broadcast_dims), "symbol", "inner")
            .join(maybe_broadcast(cal, broadcast_dims), "exchange_code", "inner")
            .withColumn("iso_weekday", iso_day)
            .filter(~F.array_contains("trading_weekdays", F.col("iso_weekday")))
            .select("symbol", "date", "exchange_code", "iso_weekday", "daily_close", "batch_id"))
