"""Column expressions and keys shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.session import scratch_path
from barworks.sources.tables import fits_broadcast, maybe_broadcast

# ASCII white space, which separates words.
SPACES = r"[ \t-\r]+"
# Columns that identify a document while it is processed.
KEY = ["_key_id", "_key_text"]
# Tables written in this run, with their folders.
_made: dict[int, tuple[DataFrame, str]] = {}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words of a text; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def with_key(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the columns ``KEY``: the id and a digest of the text.

    Rows that repeat both are one document; rows that share only the id, or
    have none, stay apart."""
    return docs.withColumns({KEY[0]: F.col(doc_id), KEY[1]: F.xxhash64(F.coalesce(F.col(text), F.lit("")))})


def same_key(left: DataFrame, right: DataFrame) -> Column:
    return left[KEY[0]].eqNullSafe(right[KEY[0]]) & (left[KEY[1]] == right[KEY[1]])


def attach(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the other columns of ``found``, which has one row for
    each ``KEY`` at most; nulls where it has none."""
    right = found.withColumnsRenamed({k: k + "_found" for k in KEY})
    on = (docs[KEY[0]].eqNullSafe(right[KEY[0] + "_found"])) & (docs[KEY[1]] == right[KEY[1] + "_found"])
    return docs.join(right, on, "left").drop(*(k + "_found" for k in KEY))


def having(docs: DataFrame, keys: DataFrame, among: bool = True) -> DataFrame:
    """The rows of ``docs`` whose ``KEY`` is among ``keys``, or is not.

    ``keys`` are counted, so give a written table: if few enough they are
    broadcast, and no text is shuffled."""
    right = maybe_broadcast(keys.select(*(F.col(k).alias(k + "_wanted") for k in KEY)), fits_broadcast(keys))
    on = docs[KEY[0]].eqNullSafe(right[KEY[0] + "_wanted"]) & (docs[KEY[1]] == right[KEY[1] + "_wanted"])
    return docs.join(right, on, "left_semi" if among else "left_anti")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back, so that
    later steps neither compute it again nor depend on an executor."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _made[id(table)] = (table, path)
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`written` made and that nothing
    reads any more."""
    _, path = _made.pop(id(table))
    folder = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
