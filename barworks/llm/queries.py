"""Corpus jobs ``(spark, tables_dir) -> DataFrame``: each applies one operator
to a whole table and returns its result as plain, comparable columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm import (alignment, bpe, decontamination, html_extraction, language_id, line_dedup, mixing,
                          near_duplicates, quality_rules, repeated_bytes, unit_dedup, whitening)
from barworks.llm.columns import KEY, written
from barworks.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def word_tokenizer() -> str:
    """The word-based tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text
    that they decode to, to compare tokenizer runs without storing them."""
    # Written first, so that no task needs two Python workers with a vocabulary each.
    encoded = written(bpe.encode(documents(spark, tables_dir), word_tokenizer()).drop("text"), "encoded")
    decoded = bpe.decode(encoded, word_tokenizer())
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: text measures, the rules' joint verdict and whether to keep it."""
    measured = written(quality_rules.measure(documents(spark, tables_dir)).drop("text"), "measures")
    judged = quality_rules.judge(measured, quality_rules.fit(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "p_good")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that earlier ones have."""
    return line_dedup.remove_repeated_lines(documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that contain benchmark items, with the items found."""
    items = read_table(spark, tables_dir, "benchmark")
    return decontamination.contaminated(documents(spark, tables_dir), items).select(
        "doc_id", "item_id", "similarity", "first_word")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the group of near duplicates it belongs to, by word pairs."""
    return near_duplicates.group(documents(spark, tables_dir), shingle_words=2).drop(*KEY)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its language, from text, declaration and source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return language_id.identify(docs, language_id.fit(docs)).select("doc_id", "language", "p_language", "kept")


def repeated_unit_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that an earlier one has, and their offsets."""
    return unit_dedup.remove_repeated_units(documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_extraction.extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how much of it occurs elsewhere, and a digest of the rest."""
    cut = repeated_bytes.remove_repeated_bytes(documents(spark, tables_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("rest", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the main components of all, one row for each."""
    vectors = whitening.usable(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    model = whitening.fit(vectors)
    shares = F.array(*(F.lit(float(e)) for e in (model.explained if model else [])))
    rows = whitening.whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                       "deviation", "whitened", F.get(shares, "place").cast("double").alias("explained"),
                       F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how the tokens of two tokenizers match, with a digest of
    the matched groups."""
    byte_bpe, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align(documents(spark, tables_dir), byte_bpe, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = written(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned")
    return alignment.rate_links(aligned, pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "n_best", "count_sum",
        "groups_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many of its words the mix of all sources takes."""
    mix = mixing.mix(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    taken = mix.pieces.groupBy(F.col("source").alias("_source"), F.col("start").alias("_start")).agg(
        F.sum("n_words").alias("taken"))
    docs = mix.documents
    # Documents without words share their place with the next one.
    same = docs["source"].eqNullSafe(taken["_source"]) & (docs["start"] == taken["_start"]) & (docs["size"] > 0)
    return docs.join(taken, same, "left").select(
        F.col(KEY[0]).alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
