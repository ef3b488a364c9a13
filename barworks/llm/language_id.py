"""Tells the language of documents by weighing all evidence together.

The text speaks through its byte trigrams.  The language that the document
declares, and what its host, the host's address suffix and the whole corpus
mostly publish, act as evidence of their own: each counts as much as it has
proved reliable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from barworks.llm.arrow import append_columns, slices, text_bytes
from barworks.sources.tables import fits_broadcast, maybe_broadcast

BUCKETS = 1 << 14
UNKNOWN = "und"
# Neighbouring trigrams repeat each other's evidence, so each counts in part.
TRIGRAM_WEIGHT = 0.2
# How often a declared language is right.
DECLARED_RIGHT = 0.9
# Documents that a suffix or host must have to outweigh the level above it.
PRIOR_STRENGTH = 20.0
# Documents that must declare a language for its texts to be modelled, and the
# number of models, the most declared first.  A declaration of any other
# language is taken at its word, since no text can speak against it.
LEAST_DOCUMENTS = 5
MOST_LANGUAGES = 1000
# What a language's trigrams are smoothed with: so many of the whole corpus, or
# this share of its own number if that is more.  With the share, a large
# language bears a few foreign words as well as a rare one does.
SMOOTHING = 1000
SMOOTHING_SHARE = 0.05


@dataclass
class TextModel:
    """Log-probabilities of trigram buckets: a row for each language, then one
    for texts in none of them, and a last column for what is no evidence."""

    languages: list[str]
    weights: np.ndarray


# Bytes of letters (all beyond ASCII count as such) and the spaces between words.
_LETTERS = np.array([chr(b).isalpha() or b == 32 or b > 127 for b in range(256)])


def _trigrams(body: np.ndarray) -> np.ndarray:
    """The bucket of each trigram; ``BUCKETS`` where digits or signs, which
    tell nothing about a language, take part."""
    words = np.concatenate([_LETTERS[body], [True, True]])
    low = np.where((body >= 65) & (body <= 90), body + 32, body).astype(np.uint32)
    low = np.concatenate([low, np.full(2, 32, np.uint32)])
    codes = ((low[:-2] * 0x9E3779B1 ^ low[1:-1] * 0x85EBCA6B ^ low[2:] * 0xC2B2AE35) >> 15) % BUCKETS
    return np.where(words[:-2] & words[1:-1] & words[2:], codes, BUCKETS)


def _claim(declared: str) -> Column:
    """The declared language without its region: "en" for "en-GB"."""
    return F.lower(F.substring_index(F.trim(F.col(declared)), "-", 1))


def fit(docs: DataFrame, declared: str = "lang", text: str = "text") -> TextModel:
    """Trigram statistics of every document that declares a language."""
    labelled = docs.select(_claim(declared).alias("language"), F.col(text).alias("text")).filter(
        f"language NOT IN ('', '{UNKNOWN}') AND text <> ''")
    sizes = (labelled.groupBy("language").count().filter(F.col("count") >= LEAST_DOCUMENTS)
             .orderBy(F.desc("count"), "language").limit(MOST_LANGUAGES).collect())
    languages = sorted(r.language for r in sizes)
    places = {language: i for i, language in enumerate(languages)}

    def count(batches):
        sums = np.zeros((len(languages), BUCKETS), np.int64)
        for part in slices(batches, "text"):
            body, offsets = text_bytes(part.column("text"))
            codes = np.array([places.get(x, -1) for x in part.column("language").to_pylist()])
            owner = np.repeat(codes, np.diff(offsets))
            seen = _trigrams(body)
            use = (owner >= 0) & (seen < BUCKETS)
            keys = owner[use] * BUCKETS + seen[use]
            sums += np.bincount(keys, minlength=sums.size).reshape(sums.shape)
        language, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(sums[language, bucket])],
                                         ["language", "bucket", "n"])

    # At most one row for each language and bucket reaches the driver.
    rows = (labelled.mapInArrow(count, "language bigint, bucket bigint, n bigint")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), BUCKETS))
    counts[rows["language"], rows["bucket"]] = rows["n"]
    corpus = counts.sum(axis=0) + 0.5
    own = counts.sum(axis=1, keepdims=True)
    added = np.maximum(SMOOTHING, SMOOTHING_SHARE * own)
    weights = np.log((counts + added * corpus / corpus.sum()) / (own + added))
    # The last row is the language that has all trigrams alike.
    weights = np.vstack([weights, np.full(BUCKETS, -np.log(BUCKETS))])
    return TextModel(languages, np.hstack([weights, np.zeros((len(weights), 1))]))


def _with_likelihoods(docs: DataFrame, model: TextModel, text: str) -> DataFrame:
    """Adds the log-likelihood of the text in each language and, last, in none."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score(part: pa.RecordBatch) -> list[pa.Array]:
        body, offsets = text_bytes(part.column(text))
        seen, weights = _trigrams(body), shared.value
        scores = np.empty((len(offsets) - 1, len(weights)))
        for i, row in enumerate(weights):
            sums = np.concatenate([[0.0], np.cumsum(row[seen])])
            scores[:, i] = sums[offsets[1:]] - sums[offsets[:-1]]
        scores *= TRIGRAM_WEIGHT
        ends = np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(scores.ravel()))]

    return append_columns(docs, text, [StructField("_evidence", ArrayType(DoubleType()))], lambda: score)


def _plus(scores: Column, more: Column) -> Column:
    return F.zip_with(scores, more, lambda a, b: a + b)


def _best(scores: Column, names: list[str]) -> Column:
    return F.get(F.lit(names), F.array_position(scores, F.array_max(scores)).cast("int") - 1)


def _priors(judged: DataFrame, names: list[str]) -> DataFrame:
    """Log-priors of each host: its own counts, smoothed by those of its
    suffix, which the whole corpus smooths in turn."""
    counts = [F.count_if(F.col("_first") == name).cast("double") for name in names]
    hosts = judged.groupBy("_suffix", "_host").agg(F.array(*counts).alias("n"))

    def summed(level: str) -> Column:
        return F.array(*(F.sum(F.get(level, F.lit(i))) for i in range(len(names))))

    def smoothed(n: Column, above: Column) -> Column:
        total = F.aggregate(n, F.lit(0.0), lambda a, b: a + b) + PRIOR_STRENGTH
        return F.zip_with(n, above, lambda a, b: (a + PRIOR_STRENGTH * b) / total)

    suffixes = hosts.groupBy("_suffix").agg(summed("n").alias("n_suffix"))
    corpus = suffixes.agg(summed("n_suffix").alias("n_all"))
    even = F.array(*[F.lit(1 / len(names))] * len(names))
    suffixes = suffixes.crossJoin(F.broadcast(corpus)).select(  # one row
        "_suffix", smoothed(F.col("n_suffix"), smoothed(F.col("n_all"), even)).alias("above"))
    return hosts.join(suffixes, "_suffix").select(
        "_host", F.transform(smoothed(F.col("n"), F.col("above")), lambda p: F.log(p)).alias("_prior"))


def identify(docs: DataFrame, model: TextModel, text: str = "text", declared: str | None = "lang",
             address: str | None = "source", least: float = 0.5) -> DataFrame:
    """``docs`` with ``language``, its probability ``p_language`` and ``kept``.

    ``declared`` names the column with the language that a document claims
    (for HTML, see :func:`markup_language`), ``address`` the one with its URL,
    host or source; either may be None or null in a row and then says
    nothing.  A text that is null, or has no letter, gets the language "und"
    and is not kept, nor is one whose best language has a probability under
    ``least`` or is "und".  A declared code of two or three letters that the
    model does not know is believed.  Each row is judged by itself."""
    names = [*model.languages, UNKNOWN]
    host = F.lower(F.regexp_extract(F.col(address), r"^(?:[A-Za-z]+://)?([^/:?#]*)", 1)) if address else F.lit("")
    scored = (_with_likelihoods(docs, model, text).withColumn("_host", F.coalesce(host, F.lit("")))
              .withColumn("_suffix", F.substring_index("_host", ".", -1)))
    if declared:
        claim = _claim(declared)
        scored = scored.withColumn("_believed", F.when(~claim.isin(names) & claim.rlike("^[a-z]{2,3}$"), claim))
        wrong = (1 - DECLARED_RIGHT) / max(1, len(names) - 1)
        said = F.array(*(F.when(claim == n, float(np.log(DECLARED_RIGHT))).otherwise(float(np.log(wrong)))
                         for n in names))
        scored = scored.withColumn("_evidence", F.when(claim.isin(names), _plus(F.col("_evidence"), said))
                                   .otherwise(F.col("_evidence")))
    else:
        scored = scored.withColumn("_believed", F.lit(None).cast("string"))
    first = F.when(F.col("_believed").isNull(), _best(F.col("_evidence"), names))
    priors = _priors(scored.select("_host", "_suffix", first.alias("_first")), names)
    fused = scored.join(maybe_broadcast(priors, fits_broadcast(docs.select(host.alias("h")).distinct())), "_host")
    fused = fused.withColumn("_evidence", _plus(F.col("_evidence"), F.col("_prior")))
    top = F.array_max("_evidence")
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    chance = 1 / F.aggregate("_evidence", F.lit(0.0), lambda total, s: total + F.exp(s - top))
    told = F.coalesce("_believed", _best(F.col("_evidence"), names))
    sure = F.when(F.col("_believed").isNull(), chance).otherwise(DECLARED_RIGHT)
    return (fused.withColumns({"language": F.when(lettered, told).otherwise(UNKNOWN),
                               "p_language": F.when(lettered, sure).otherwise(0.0)})
            .withColumn("kept", (F.col("language") != UNKNOWN) & (F.col("p_language") >= least))
            .drop("_evidence", "_prior", "_host", "_suffix", "_believed"))


def markup_language(html: Column) -> Column:
    """The language that a page's ``<html>`` element declares, or null."""
    found = F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]+)""", 1)
    return F.when(found != "", F.lower(found))
