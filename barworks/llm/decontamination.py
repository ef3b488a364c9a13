"""Finds documents that contain items of a benchmark.

A window of a document with the item's length counts as the item if their
five-word shingles, weighted by how often each occurs, are similar enough.
Such a window must share shingles with the item, so only windows laid by a
shared shingle are compared: the search misses none, and what the window and
the item share is then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.columns import KEY, let, with_key, words, written
from barworks.sources.tables import fits_broadcast, maybe_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8


def shingles(text: Column) -> Column:
    """Hashes of all five-word windows in order, upper and lower case alike;
    none for texts of fewer words."""
    def hashes(w: Column) -> Column:
        size = F.greatest(F.lit(0), F.size(w) - SHINGLE_WORDS + 1)
        return F.slice(F.transform(w, lambda word, i: F.xxhash64(
            word, *(F.get(w, i + k) for k in range(1, SHINGLE_WORDS)))), F.lit(1), size)

    return let(words(F.lower(text)), hashes)


def contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                 text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Returns the document's ``KEY`` and id, the item's id, the similarity of
    the best window and its first word's position (from 0).  Texts that are
    null, empty or shorter than five words match nothing, in either table.
    Rows with equal ids and texts are one document or one item.  Only the id
    and text columns are read, whatever others there are."""
    lists = (items.select(F.col(item_id).alias("item_id"), shingles(F.col(text)).alias("_item"))
             .filter(F.size("_item") > 0).distinct().withColumn("size", F.size("_item")))
    places = lists.select("item_id", "size", F.xxhash64("_item").alias("version"), F.posexplode("_item").alias("at", "shingle"))
    weights = places.groupBy("item_id", "version", "shingle").agg(F.count("*").alias("weight"))
    places = maybe_broadcast(places.join(weights, ["item_id", "version", "shingle"]), fits_broadcast(items, 20_000))
    # Exploded rows stay narrow, and the outer form is used since for the
    # plain one Spark adds a filter that hashes every text again.
    spread = (with_key(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
              .select(*KEY, shingles(F.col("text")).alias("_doc"))
              .select(*KEY, F.size("_doc").alias("length"), F.posexplode_outer("_doc").alias("place", "shingle")))
    shared = written(spread.join(places, "shingle").withColumn("block", F.floor(F.col("place") / F.col("size"))), "shared")
    # A window reaches from its block of places into the next one at most.
    match = [*KEY, "item_id", "version"]
    windows = (shared.withColumn("start", F.greatest(F.lit(0), F.col("place") - F.col("at")))
               .select(*match, "size", "length", "start").distinct()
               .withColumn("block", F.explode(F.array(F.floor(F.col("start") / F.col("size")),
                                                      F.floor(F.col("start") / F.col("size")) + 1))))
    hits = shared.select(*match, "block", "place", "shingle", "weight").distinct()
    keys = [windows[k].eqNullSafe(hits[k]) for k in [*match, "block"]]
    inside = (F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + F.col("size"))
    pairs = windows.join(hits, keys).filter(inside).select(
        *(windows[k] for k in match), "size", "length", "start", "shingle", "weight")
    window = [*match, "size", "length", "start"]
    common = (pairs.groupBy(*window, "shingle").agg(F.least(F.count("*"), F.first("weight")).alias("weight"))
              .groupBy(*window).agg(F.sum("weight").alias("common")))
    held = F.least(F.col("size"), F.col("length") - F.col("start"))
    alike = common.withColumn("similarity", F.col("common") / (held + F.col("size") - F.col("common")))
    best = (alike.filter(F.col("similarity") >= similarity).groupBy(*KEY, "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("at"))).alias("_best")))
    return best.select(*KEY, F.col(KEY[0]).alias("doc_id"), "item_id", "_best.similarity",
                       (-F.col("_best.at")).alias("first_word"))
