"""Reading the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder that the caller passes in.  Reads are lazy: filters and column
selections applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses, spread out for parsing when the scan is small."""
    return spread_for_heavy_rows(read_table(spark, tables_dir, "api_responses"))


def service_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "service_recordings")


def bar_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_extracts")


def staged_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_bars")


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exchanges")


# Largest dimension table (rows) that jobs broadcast; listings-derived maps
# hold at most one row per listing, a few dozen bytes each.
MAX_BROADCAST_ROWS = 500_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Prove a dimension table small enough to broadcast by counting it.

    On a plain Parquet table the count is served from file footers.  When
    the table is larger, callers join without a hint and AQE picks the join
    from measured sizes (sort-merge with skew splitting beyond the broadcast
    threshold)."""
    return df.count() <= max_rows


def maybe_broadcast(df: DataFrame, allowed: bool) -> DataFrame:
    return F.broadcast(df) if allowed else df


def spread_for_heavy_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a small input over the cluster before CPU-heavy per-row work.

    A few-megabyte Parquet file is one split, so parsing its JSON bodies
    would run on a single core.  When the scan has fewer partitions than the
    cluster's default parallelism, rows are redistributed round-robin first;
    a large input already has enough splits and is left as it is, with no
    extra shuffle.
    """
    try:
        spark = df.sparkSession
        # At most as many partitions as a shuffle of this session would use:
        # enough to occupy the cores without thousands of tiny tasks on a
        # large cluster.
        shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        target = min_partitions or min(spark.sparkContext.defaultParallelism, shuffle)
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan as it is.
        return df
    if current >= target:
        return df
    return df.repartition(target)
