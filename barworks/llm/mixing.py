"""A training mix of sources in chosen shares.

The words of each source, one document after the other, are cut into blocks
of equal length.  A source's share of the mix is a number of slots.  A keyed
permutation of its block numbers says which block a slot takes, so every
block is taken once before any is taken again, and no table is sorted at
random.  Each slot falls on an output shard by a hash: the counts of a source
over the shards are one multinomial draw, while its total stays on target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.llm.columns import KEY, let, with_key, written
from barworks.sources.tables import fits_broadcast, maybe_broadcast

WORD = r"[^ \t-\r]+"
BLOCK_WORDS = 512
# Slots of an output shard on average.
SHARD_SLOTS = 4096
# Parts that the documents of one source are summed in, and slots made at once.
BUCKETS = 4096
CHUNK = 10_000
ROUNDS = 24


@dataclass
class Mix:
    """``documents``: every row's key, source, ``size`` in words and place
    ``start`` among its source's words, with ``source_size`` and ``target``.
    ``pieces``: what the mix takes, as runs of words of a document in the
    order of ``shard`` and ``position``."""

    documents: DataFrame
    pieces: DataFrame


def permuted(place: Column, size: Column, *key: Column, back: bool = False) -> Column:
    """A pseudorandom permutation of the numbers below ``size``, chosen by
    ``key``; ``back`` undoes it.

    Each round pairs the numbers up and swaps a pair or leaves it, as a hash
    of the pair says, which works for any size."""
    order = range(ROUNDS)[::-1] if back else range(ROUNDS)

    def swap(x: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(step, *key), size) - x, size)
        return let(partner, lambda other: F.when(
            F.xxhash64(F.greatest(x, other), step, *key).bitwiseAND(F.lit(1)) == 1, other).otherwise(x))

    return F.aggregate(F.array(*map(F.lit, order)), place.cast("long"), swap)


def numbered(df: DataFrame, order: Column, name: str) -> DataFrame:
    """``df`` with each row's number in ``order``, from 0; no task sees all rows."""
    placed = written(df.repartitionByRange(order).sortWithinPartitions(order)
                     .withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", 33)
    # One row for each partition.
    firsts = placed.groupBy(part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = firsts.select("_part", (before - F.col("_first")).alias("_move"))
    return (placed.join(F.broadcast(firsts), part == F.col("_part"))
            .withColumn(name, F.col("_place") + F.col("_move")).drop("_place", "_part", "_move"))


def set_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) with a ``target`` for each.

    Sources in order of their names, null last, take the ``weights`` in turn
    and divide ``share`` times all words by them.  A target stops at ``most``
    times its source's size, and what is left over is divided again."""
    name_order = numbered(sources, F.col("source").asc_nulls_last(), "_number")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("_number") % len(weights) + 1).cast("int"))
    table = written(name_order.select("source", "source_size", weight.alias("_weight")), "weights")
    cap = F.col("source_size") * F.lit(float(most))
    stopped, level = -1, 0.0
    while True:
        full = cap <= F.col("_weight") * F.lit(level)
        now = table.agg(F.sum("source_size").alias("words"), F.count_if(full).alias("stopped"),
                        F.sum(F.when(full, cap).otherwise(0.0)).alias("given"),
                        F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).alias("weight")).first()
        if now["stopped"] == stopped or not now["weight"]:
            break
        stopped, level = now["stopped"], (share * now["words"] - now["given"]) / now["weight"]
    target = F.when(full, cap).otherwise(F.col("_weight") * F.lit(level))
    return table.select("source", "source_size", target.alias("target"))


def place_documents(docs: DataFrame, text: str, source: str, doc_id: str) -> DataFrame:
    """Every row's key, source, size and place among the words of its source."""
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sized = written(with_key(docs, doc_id, text).select(*KEY, F.col(source).alias("source"), size.alias("size"),
                                                        F.xxhash64(*KEY).alias("_order")), "sizes")
    # A hot source is summed in many parts, which follow each other.
    bucket = F.pmod("_order", F.lit(BUCKETS)).alias("_bucket")
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = sized.groupBy("source", bucket).agg(F.sum("size").alias("_words")).select(
        F.col("source").alias("_source"), F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    within = (Window.partitionBy("source", "_bucket").orderBy("_order", *KEY, "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    inside = sized.select("*", bucket).withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return (inside.join(buckets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_of")))
            .select(*KEY, "source", "size", (F.col("_before") + F.col("_inside")).alias("start")))


def take_blocks(sources: DataFrame, block: int, seed: int, tasks: int) -> DataFrame:
    """The block that each slot of the mix takes, and how many of its words,
    made by ``tasks`` tasks.

    A source goes through all its blocks, then again in another order, until
    its target is reached; the last block taken is cut there."""
    size, key = F.col("source_size"), [F.col("source"), F.col("_pass"), F.lit(seed)]
    blocks = F.ceil(size / F.lit(block))
    passes = (sources.filter(size > 0).withColumn("_wanted", F.floor("target"))
              .select("source", "source_size", blocks.alias("_blocks"), "_wanted",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("_wanted") / size))).alias("_pass"))
              .withColumn("_wanted", F.least(size, F.col("_wanted") - F.col("_pass") * size))
              .filter(F.col("_wanted") > 0)
              # The source's last block may be short; slots behind it start earlier.
              .withColumn("_short_at", permuted(F.col("_blocks") - 1, F.col("_blocks"), *key, back=True))
              .withColumn("_short_by", F.col("_blocks") * block - size))
    chunks = passes.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_blocks") - 1) / F.lit(CHUNK))))).repartition(tasks, "source", "_pass", "_chunk")
    first = F.col("_chunk") * CHUNK
    slots = chunks.withColumn("_slot", F.explode(F.sequence(first, F.least(first + CHUNK, F.col("_blocks")) - 1)))
    behind = F.when(F.col("_slot") > F.col("_short_at"), F.col("_short_by")).otherwise(0)
    left = F.col("_wanted") - (F.col("_slot") * block - behind)
    return slots.withColumn("_left", left).filter("_left > 0").select(
        F.col("source").alias("_source"), permuted(F.col("_slot"), F.col("_blocks"), *key).alias("_number"),
        F.least(F.lit(block).cast("long"), F.col("_left")).alias("_words"),
        F.xxhash64("_slot", *key).alias("_draw"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        block: int = BLOCK_WORDS, seed: int = 0, text: str = "text", source: str = "source",
        doc_id: str = "doc_id") -> Mix:
    """A mix of ``share`` times the words of ``docs``, divided by source.

    See :func:`set_targets` for the shares.  The same documents and seed give
    the same mix however Spark splits the work.  A null source is a source; a
    null, empty or blank text has no words and gives no pieces; a very long
    one spans many blocks.  Repeated rows are documents of their own, and an
    empty table gives an empty mix.  Other columns are not read."""
    placed = place_documents(docs, text, source, doc_id)
    sources = written(placed.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    sources = written(set_targets(sources, weights, share, most), "targets")
    of = maybe_broadcast(sources.withColumnRenamed("source", "_source"), fits_broadcast(sources))
    placed = written(placed.join(of, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "placed")
    end = F.col("start") + F.col("size")
    parts = placed.filter("size > 0").select(
        *KEY, "source", "start", end.alias("_end"),
        F.explode(F.sequence(F.floor(F.col("start") / F.lit(block)), F.floor((end - 1) / F.lit(block)))).alias("_block"))
    slots = (sources.agg(F.sum("target")).first()[0] or 0) / block
    shards = max(1, round(slots / SHARD_SLOTS))
    # As many rows as the mix has blocks, so they are never broadcast.
    slots = take_blocks(sources, block, seed, max(1, round(slots / CHUNK))).hint("merge")
    opens = F.col("_block") * block
    starts, ends = F.greatest("start", opens), F.least(F.col("_end"), opens + F.col("_words"))
    pieces = (parts.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_number")))
              .filter(ends > starts)
              .select(F.pmod("_draw", F.lit(shards)).alias("shard"), F.col("_draw").alias("position"), *KEY, "source",
                      "start", (starts - F.col("start")).alias("first_word"), (ends - starts).alias("n_words")))
    return Mix(placed, pieces)
