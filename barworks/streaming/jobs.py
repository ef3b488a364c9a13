"""Streaming jobs over stored responses and extract lines.

Every job reads a file stream, keeps its progress in a checkpoint folder and
writes through an idempotent micro-batch sink, so it can be stopped and
restarted without losing or repeating rows.  Results that must not depend on
how the stream is cut into micro-batches are kept either as Spark streaming
state (running counts, latest bar per symbol) or in the sink table itself
(keys already appended, the staging watermarks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.columns import has_bar_key, pick_first
from barworks.operators import quality
from barworks.operators.incremental import symbol_watermarks
from barworks.operators.payloads import keyed, payload_bars
from barworks.plans import load as load_plan
from barworks.plans.refresh import latest_refresh
from barworks.plans.staging import StagingTable
from barworks.sources.publish import list_subfolders, write_once
from barworks.plans.transform import TRANSFORMED_SCHEMA, with_run_return
from barworks.schemas import RAW_COLUMNS
from barworks.sources.files import CSV_FILES, read_raw_csv
from barworks.streaming.common import publish_batch, run_available


def _batches(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in list_subfolders(spark, root) if n.startswith("batch="))


def quality_counts(spark: SparkSession, lines: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Running totals of the row-level quality rules over a line stream.

    The totals are streaming state in the checkpoint; each micro-batch
    publishes the running totals, and the latest published batch is the
    result."""
    totals = quality.row_rule_totals(lines)

    def sink(df: DataFrame, batch_id: int) -> None:
        publish_batch(spark, df, out_root, batch_id)

    run_available(totals.writeStream.outputMode("complete").foreachBatch(sink)
                  .option("checkpointLocation", checkpoint))
    done = _batches(spark, out_root)
    if not done:
        zero = spark.range(1).select(*[F.lit(0).cast("bigint").alias(r) for r in quality.ROW_RULES])
        return quality.stack_row_rules(zero)
    return quality.stack_row_rules(spark.read.parquet(f"{out_root}/batch={done[-1]}"))


def latest_bar_per_symbol(spark: SparkSession, responses: DataFrame, table_root: str,
                          checkpoint: str) -> DataFrame:
    """Keep each symbol's latest bar as responses arrive.

    The latest bar is a streaming ``max`` over (date, received_at,
    response_id, position in body): state holds one row per symbol, and
    each micro-batch's changed symbols are merged into the table by key."""
    bars = keyed(payload_bars(responses))
    best = bars.groupBy("symbol").agg(F.max(F.struct(
        "date", "received_at", "response_id", "_pos", "daily_close", "daily_volume")).alias("b"))
    updates_cols = [F.col("symbol"), F.col("b.date").alias("date"), F.col("b.daily_close").alias("daily_close"),
                    F.col("b.daily_volume").alias("daily_volume"), F.col("b.response_id").alias("response_id")]

    def sink(df: DataFrame, batch_id: int) -> None:
        updates = df.select(*updates_cols)
        done = _batches(spark, table_root)
        if done and done[-1] >= batch_id:
            return
        if done:
            previous = spark.read.parquet(f"{table_root}/batch={done[-1]}")
            updates = previous.join(updates.select("symbol"), "symbol", "left_anti").unionByName(updates)
        publish_batch(spark, updates, table_root, batch_id)

    run_available(best.writeStream.outputMode("update").foreachBatch(sink)
                  .option("checkpointLocation", checkpoint))
    done = _batches(spark, table_root)
    schema = "symbol string, date date, daily_close double, daily_volume bigint, response_id bigint"
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table_root}/batch={done[-1]}")


def append_new_keys(spark: SparkSession, lines: DataFrame, staged: DataFrame, target_root: str,
                    checkpoint: str) -> DataFrame:
    """Insert-only append: each new (symbol, date) takes its first line in
    delivery order (extracted_at, extract_run, line_no); keys already staged
    or appended are ignored."""
    cols = ["extract_run", "line_no"] + RAW_COLUMNS
    # The staged keys are reduced to one narrow table once per stream, not
    # re-aggregated from staging in every micro-batch.
    keys_path = f"{target_root.rstrip('/')}/_staged_keys"
    staged_keys = write_once(staged.filter(has_bar_key()).select("symbol", "date").distinct(), keys_path)

    def sink(df: DataFrame, batch_id: int) -> None:
        first = pick_first(df.filter(has_bar_key()), ["symbol", "date"],
                           [F.col("extracted_at").asc(), F.col("extract_run").asc(), F.col("line_no").asc()])
        fresh = first.join(staged_keys, ["symbol", "date"], "left_anti")
        done = [b for b in _batches(spark, target_root) if b < batch_id]
        if done:
            appended = spark.read.parquet(*[f"{target_root}/batch={b}" for b in done]).select("symbol", "date")
            fresh = fresh.join(appended, ["symbol", "date"], "left_anti")
        publish_batch(spark, fresh.select(*cols), target_root, batch_id)

    run_available(lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))
    done = _batches(spark, target_root)
    if not done:
        return spark.createDataFrame([], lines.select(*cols).schema)
    return spark.read.parquet(*[f"{target_root}/batch={b}" for b in done]).select(*cols)


def transform_files(spark: SparkSession, lines: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Run the transform job on each micro-batch of extract files (a file
    holds whole runs) and write each batch's rows once as CSV."""

    def sink(df: DataFrame, batch_id: int) -> None:
        out = with_run_return(df.select("extract_run", "line_no", *RAW_COLUMNS))
        publish_batch(spark, out, out_root, batch_id, fmt="csv", header=True, **CSV_FILES)

    run_available(lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))
    done = _batches(spark, out_root)
    if not done:
        return spark.createDataFrame([], TRANSFORMED_SCHEMA)
    return read_raw_csv(spark, [f"{out_root}/batch={b}" for b in done], TRANSFORMED_SCHEMA, keep_empty=True)


def ingest_payloads(spark: SparkSession, responses: DataFrame, staging: StagingTable, work_root: str,
                    checkpoint: str, refresh_root: str | None = None) -> None:
    """Run the whole daily load for each micro-batch of responses.

    Watermarks come from a per-symbol table of the staging table as it stood
    when the stream started (written once) combined with the rows this
    stream appended since, so a micro-batch never rescans all of staging.
    A replayed micro-batch reuses the rows it accepted first and finds the
    batch it committed, so it appends nothing twice.  With ``refresh_root`` each micro-batch
    refreshes the aggregates for its own symbols, starting from the newest
    published refresh (the first one is a full rebuild)."""
    base = staging.base if staging.base is not None else staging.appended()
    initial = write_once(symbol_watermarks(base), f"{work_root.rstrip('/')}/_initial_watermarks")

    def sink(df: DataFrame, batch_id: int) -> None:
        added = symbol_watermarks(staging.appended())
        wms = (initial.unionByName(added)
               .groupBy("symbol").agg(F.max("watermark").alias("watermark")))
        previous = latest_refresh(spark, refresh_root) if refresh_root else None
        load_plan.load_to_staging(spark, df, staging, f"{work_root}/batch={batch_id}",
                                  quarantine_mode=True, refresh_root=refresh_root, record_dropped=True,
                                  watermarks=wms, previous_refresh=previous)

    run_available(responses.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


def dropped_counts(spark: SparkSession, work_root: str) -> DataFrame:
    """Per symbol, bars the streaming load dropped as dated on or before the
    symbol's running watermark, summed over micro-batches."""
    done = _batches(spark, work_root)
    if not done:
        return spark.createDataFrame([], "symbol string, dropped_bars bigint")
    parts = spark.read.parquet(*[f"{work_root}/batch={b}/dropped" for b in done])
    return parts.groupBy("symbol").agg(F.sum("dropped_bars").cast("bigint").alias("dropped_bars"))
