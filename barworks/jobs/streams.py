"""Streaming jobs over the input tables, each run to completion.

Each job streams a table's files, checkpoints under a fresh folder in the
session's shared checkpoint directory and returns its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.plans.staging import StagingTable
from barworks.session import scratch_path
from barworks.sources import tables
from barworks.streaming import jobs as sj
from barworks.streaming.common import file_stream


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = tables.table_path(tables_dir, name)
    return file_stream(spark, path, spark.read.parquet(path).schema)


# Row-level rule totals over all lines.
STREAM_QUALITY_COUNTS_SQL = """WITH t AS (SELECT
  count(*) FILTER (WHERE date IS NULL) AS a, count(*) FILTER (WHERE daily_close IS NULL) AS b,
  count(*) FILTER (WHERE symbol IS NULL OR symbol = '') AS c,
  count(*) FILTER (WHERE daily_open < 0 OR daily_close < 0) AS d,
  count(*) FILTER (WHERE daily_close < daily_low OR daily_close > daily_high) AS e FROM bar_extracts)
SELECT 'missing_date' AS rule, 1 AS rule_order, a AS violations FROM t UNION ALL
SELECT 'missing_close', 2, b FROM t UNION ALL SELECT 'missing_symbol', 3, c FROM t UNION ALL
SELECT 'negative_price', 4, d FROM t UNION ALL SELECT 'close_out_of_range', 5, e FROM t"""


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of row-level rule violations over streamed lines."""
    root = scratch_path(spark, "stream-quality")
    return sj.quality_counts(spark, _stream(spark, tables_dir, "bar_extracts"), root + "/out", root + "/checkpoint")


def stream_latest_bar_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest bar, kept up to date from streamed responses."""
    root = scratch_path(spark, "stream-latest")
    return sj.latest_bar_per_symbol(spark, _stream(spark, tables_dir, "api_responses"), root + "/table",
                                    root + "/checkpoint")


# First delivered line of every key staging lacks.
STREAM_APPEND_NEW_KEYS_SQL = """SELECT extract_run, line_no, date, daily_open, daily_high, daily_low, daily_close,
  daily_volume, last_refreshed, output_size, time_zone, description, symbol FROM (
  SELECT b.*, row_number() OVER (PARTITION BY b.symbol, b.date ORDER BY b.extracted_at, b.extract_run, b.line_no) rn
  FROM bar_extracts b
  WHERE b.date IS NOT NULL AND b.symbol IS NOT NULL AND b.symbol <> ''
    AND NOT EXISTS (SELECT 1 FROM staged_bars s WHERE s.symbol = b.symbol AND s.date = b.date)) v
WHERE rn = 1"""


def stream_append_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only append of streamed lines whose key staging lacks."""
    root = scratch_path(spark, "stream-append")
    return sj.append_new_keys(spark, _stream(spark, tables_dir, "bar_extracts"),
                              tables.staged_bars(spark, tables_dir), root + "/appended", root + "/checkpoint")


def stream_transform_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transform job applied to extract files as they land."""
    root = scratch_path(spark, "stream-transform")
    return sj.transform_files(spark, _stream(spark, tables_dir, "bar_extracts"), root + "/out", root + "/checkpoint")


def stream_ingest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily load run on every micro-batch of streamed responses,
    aggregate refresh included; returns the rows appended to staging, with
    their batch ids."""
    root = scratch_path(spark, "stream-ingest")
    staging = StagingTable(spark, root + "/staging", base=tables.staged_bars(spark, tables_dir))
    sj.ingest_payloads(spark, _stream(spark, tables_dir, "api_responses"), staging, root + "/work",
                       root + "/checkpoint", refresh_root=root + "/aggregates")
    return staging.appended()


def stream_dropped_late_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, bars the streaming load dropped as not newer than the
    symbol's running watermark."""
    root = scratch_path(spark, "stream-dropped")
    staging = StagingTable(spark, root + "/staging", base=tables.staged_bars(spark, tables_dir))
    sj.ingest_payloads(spark, _stream(spark, tables_dir, "api_responses"), staging, root + "/work",
                       root + "/checkpoint")
    return sj.dropped_counts(spark, root + "/work")
