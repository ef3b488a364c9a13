"""Relational staging over JDBC.

Credentials travel in the connection properties, never in the URL, so they
stay out of query plans and logs (Spark redacts option values matching
``spark.redaction.regex``, which covers passwords).  A Spark JDBC write
commits once per partition; ``single_transaction`` writes through one
partition so that the append is one transaction, at the cost of
parallelism - use it for batch-sized appends only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batchsize: int = 10_000, single_transaction: bool = False) -> None:
    """Append ``df`` to ``table``, matching columns by name."""
    out = df.coalesce(1) if single_transaction else df
    (out.write.mode("append")
     .option("batchsize", batchsize)
     .option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, properties=properties))


def read_jdbc(spark: SparkSession, url: str, properties: dict[str, str], table: str | None = None,
              query: str | None = None, **options) -> DataFrame:
    """Read a table, or push a query (for example a MAX) into the database."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).options(**properties).options(**options)
    reader = reader.option("dbtable", table) if table else reader.option("query", query)
    return reader.load()


def staged_watermark_jdbc(spark: SparkSession, url: str, properties: dict[str, str], table: str) -> DataFrame:
    """The staging table's latest date, computed inside the database."""
    return read_jdbc(spark, url, properties,
                     query=f'SELECT MAX("date") AS "watermark" FROM {table}')
