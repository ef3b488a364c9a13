"""Prepares a document corpus for training, stage by stage.

Documents in no known language go first, then runs of lines that earlier
documents have, near duplicates and documents with benchmark items; what is
left is encoded as tokens.  Each stage's result is a Parquet table that the
next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm import bpe, decontamination, language_id, line_dedup, near_duplicates
from barworks.llm.columns import KEY, attach, same_key, with_key, written
from barworks.llm.queries import word_tokenizer
from barworks.sources.tables import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.identify(docs, language_id.fit(docs)).filter("kept").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have; a document
    of which nothing is left goes."""
    cut = line_dedup.remove_repeated_lines(docs).filter("n_removed = 0 OR n_removed < n_lines")
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", size.cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_duplicates.group(docs).filter("kept").select(*KEY, "kept").distinct()
    return attach(with_key(docs), kept).filter("kept").dropDuplicates(KEY).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    found = written(decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(*KEY).distinct(),
                    "contaminated")
    keyed = with_key(docs)
    return keyed.join(found, same_key(keyed, found), "left_anti").select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the text they decode to."""
    # Written first, so that no task needs two Python workers with a vocabulary each.
    encoded = written(bpe.encode(docs, word_tokenizer()).drop("text"), "encoded")
    return bpe.decode(encoded, word_tokenizer()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language identification", in_known_language),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
