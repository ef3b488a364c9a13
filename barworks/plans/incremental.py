"""Incremental loads of extract lines into staging.

Each job computes the rows it adds, writes them once under its own work
folder, and appends that written copy to staging in one commit.  Because the
selection is defined against staging (keys it lacks, dates past a
watermark), a rerun after a successful append selects nothing.  A retry, with
the same work folder, reuses the written copy, i.e. the watermarks first
computed for the batch, and appends it only if no attempt has yet.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.operators import incremental as inc
from barworks.plans.staging import StagingTable
from barworks.sources.publish import VersionedTable, publish_replacing, write_once
from barworks.sources.tables import fits_broadcast, maybe_broadcast
from barworks.schemas import MEASURE_COLUMNS, RAW_COLUMNS

INCREMENTAL_COLUMNS = ["symbol", "date", "extract_run", "line_no"] + MEASURE_COLUMNS + ["daily_return"]


def _write_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a previous attempt already did."""
    return write_once(df, path)


def written_watermarks(spark: SparkSession, staged: DataFrame, path: str) -> tuple[DataFrame, bool]:
    """Per-symbol watermarks computed once and written, with whether their
    row count (read from Parquet footers) is proven small enough to
    broadcast.

    Joining the large, symbol-skewed line table to a broadcast watermark
    table needs no shuffle of the lines at all; above the bound the joins
    are salted."""
    wms = write_once(inc.symbol_watermarks(staged), path)
    small = fits_broadcast(wms)
    return maybe_broadcast(wms, small), small


def incremental_load(spark: SparkSession, lines: DataFrame, staging: StagingTable, work_dir: str,
                     loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Per-symbol incremental load with returns that continue staging.

    The watermarks are written under the work folder with the batch, so a
    retry of the batch reuses them."""
    staged = staging.read()
    wms, small = written_watermarks(spark, staged, f"{work_dir.rstrip('/')}/watermarks")
    kept = inc.latest_line_per_key(inc.new_after_symbol_watermark(lines, staged, wms, small))
    with_returns = inc.continue_returns(kept, staged, wms, small).select(*INCREMENTAL_COLUMNS, *[
        c for c in RAW_COLUMNS if c not in INCREMENTAL_COLUMNS])
    batch = _write_once(spark, with_returns, f"{work_dir.rstrip('/')}/batch")
    if not batch.isEmpty():
        staging.append_once(batch, work_dir, loaded_at)
    return batch.select(*INCREMENTAL_COLUMNS)


def append_missing(spark: SparkSession, lines: DataFrame, staging: StagingTable, work_dir: str,
                   loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Append one line per key that staging lacks; a rerun appends nothing."""
    rows = inc.missing_keys_to_append(lines, staging.read()).select("extract_run", "line_no", *RAW_COLUMNS)
    batch = _write_once(spark, rows, f"{work_dir.rstrip('/')}/batch")
    if not batch.isEmpty():
        staging.append_once(batch, work_dir, loaded_at)
    return batch


def backfill(spark: SparkSession, lines: DataFrame, staging: StagingTable, work_dir: str) -> DataFrame:
    """Replay every extract run against staging, one staging batch per run.

    The loaded lines of all runs come from one distributed computation (see
    ``backfill_loads``) and are written once; each run's batch is then
    published in run order.  Runs whose batch is already published are
    skipped, so a restart resumes at the first run not yet applied.
    """
    loads = inc.backfill_loads(lines, staging.read())
    # One row per run: its position in run order.
    runs = (lines.groupBy("extract_run").agg(F.max("extracted_at").alias("loaded_at"))
            .withColumn("batch_no", F.row_number().over(Window.orderBy("loaded_at", "extract_run"))))
    planned = loads.join(runs, "extract_run", "inner").select(
        "batch_no", "loaded_at", "extract_run", "line_no", *RAW_COLUMNS)
    written = _write_once(spark, planned, f"{work_dir.rstrip('/')}/loads")
    order = [r["batch_no"] for r in written.select("batch_no").distinct().orderBy("batch_no").collect()]
    staging.append_batches(written, order, work_dir)
    return written.select("symbol", "date", "extract_run", "line_no", "daily_close")


def write_if_nonempty(batch: DataFrame, target: str) -> bool:
    """Replace ``target`` with ``batch`` only when the batch has rows (the
    old folder is renamed aside, not deleted)."""
    if batch.isEmpty():
        return False
    publish_replacing(batch.sparkSession, lambda folder: batch.write.mode("error").parquet(folder), target)
    return True


def upsert_staging(lines: DataFrame, staged: DataFrame, table: VersionedTable) -> DataFrame:
    """Merge delivered lines into staging and make the result the current
    version of ``table``, which is returned."""
    table.replace(inc.upsert(lines, staged))
    return table.read()
