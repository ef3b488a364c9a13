"""Stream sources and idempotent micro-batch sinks.

Micro-batch writers publish each batch under a folder named after its batch
id, written to a hidden folder first and renamed into place.  When a batch
is replayed after a failure (Structured Streaming's at-least-once
``foreachBatch`` guarantee), an already published batch is skipped, which
makes the sink exactly-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barworks.sources.publish import path_exists, rename


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """A streaming DataFrame over a folder of files, or over one file.

    A single-file table is streamed through a glob with its folder as the
    base path, since the file source lists folders."""
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith("." + fmt) and "*" not in path:
        folder, name = path.rstrip("/").rsplit("/", 1)
        stem = name[: -len(fmt) - 1]
        # A glob that only this table's name matches.
        return reader.option("basePath", folder).load(f"{folder}/{{{stem}}}.{fmt}")
    return reader.load(path)


def publish_batch(spark: SparkSession, df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                  **options) -> bool:
    """Write one micro-batch under ``root/batch=<id>`` exactly once."""
    target = f"{root.rstrip('/')}/batch={batch_id}"
    if path_exists(spark, target):
        return False
    tmp = f"{root.rstrip('/')}/_incoming-{uuid.uuid4().hex}"
    df.write.mode("error").format(fmt).options(**options).save(tmp)
    rename(spark, tmp, target)
    return True


def run_available(writer) -> None:
    """Start a stream writer that processes what is available now, and wait."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
