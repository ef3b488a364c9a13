"""Groups near-duplicate documents with MinHash.

Documents whose signatures agree in a whole band are candidates.  Their
signatures are then compared batch by batch, and a pair is dropped as soon as
it is all but certain, given the matches so far, that it is not similar
enough; the rest are verified on the full shingle sets, which are made for
them alone.  Documents with equal sets are one node, so copies cost nothing.

Within a bucket every member meets its hub, the one that shares most buckets
with others.  Members that the hub is not linked to, even through others, meet
the rest of a small bucket.  A large one is divided instead: two members share a
shingle that is rare in the bucket, or else all they have in common is shingles
that most members have, and few that are apart from the hub have enough of those.
So each rare shingle makes a new bucket, and no list of all pairs is made.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from barworks.llm.arrow import append_columns, text_bytes
from barworks.llm.columns import KEY, having, with_key, written
from barworks.llm.graph import components
from barworks.llm.hashing import mix, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
# 32 bands of 5 rows miss a pair of similarity 0.8 three times in a million.
BANDS, ROWS = 32, 5
BATCH = 32
MISS = 1e-6
# Members of a bucket that may all meet each other; after each division, when
# few are left, four times as many.
SMALL = 64
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(part: pa.RecordBatch, text: str, size: int) -> list[np.ndarray]:
    """The distinct hashes of ``size`` neighbouring words of each text, or of
    all its words if there are fewer; empty without words."""
    words, first = word_hashes(*text_bytes(part.column(text)))
    joined = words.copy()
    for k in range(1, size):
        joined[:max(0, len(words) - k)] = mix(joined[:max(0, len(words) - k)] * np.uint64(3) + words[k:])
    sets = []
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= size:
            sets.append(np.unique(joined[start:end - size + 1]))
        else:
            whole = words[start:end]
            for _ in whole[1:]:
                whole = mix(whole[:-1] * np.uint64(3) + whole[1:])
            sets.append(whole)
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each factor the least upper half of the products."""
    least = np.full(len(_FACTORS), np.uint64((1 << 64) - 1))
    for start in range(0, len(shingles), 4096):
        part = mix(shingles[start:start + 4096])[:, None] * _FACTORS
        least = np.minimum(least, part.min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _names(sets: list[np.ndarray]) -> pa.Array:
    """Two sums over a set name it, whatever the order of its members."""
    return pa.array([np.array([s.sum(), mix(s + np.uint64(1)).sum()], np.uint64).tobytes() for s in sets], pa.binary())


def _describe(docs: DataFrame, text: str, size: int) -> DataFrame:
    """Name, size, bands and signature of each text's shingle set.

    Of a signature's values only the last byte is kept: it shows nearly every
    difference, and two that agree by chance only keep a pair in play."""
    fields = [StructField("set_id", BinaryType()), StructField("n_shingles", LongType()),
              StructField("signature", BinaryType()), StructField("bands", ArrayType(LongType()))]

    def describe(part: pa.RecordBatch) -> list[pa.Array]:
        sets = shingle_sets(part, text, size)
        signatures = np.array([signature(s) for s in sets]).reshape(len(sets), BANDS, ROWS)
        bands = np.zeros(signatures.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            bands = mix(bands * np.uint64(3) + signatures[:, :, row])
        return [_names(sets), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s.astype(np.uint8).tobytes() for s in signatures], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                         pa.array(bands.ravel().view(np.int64)))]

    return append_columns(docs, text, fields, lambda: describe).drop(text)


def _full_sets(docs: DataFrame, text: str, size: int) -> DataFrame:
    """Name and members of each text's shingle set."""
    def build(part: pa.RecordBatch) -> list[pa.Array]:
        sets = shingle_sets(part, text, size)
        ends = np.cumsum([0] + [len(s) for s in sets], dtype=np.int32)
        flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        return [_names(sets), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))]

    fields = [StructField("set_id", BinaryType()), StructField("shingles", ArrayType(LongType()))]
    return append_columns(docs, text, fields, lambda: build).select("set_id", "shingles")


def least_matches(compared: int, percent: int, miss: float = MISS) -> int:
    """The fewest equal rows among ``compared`` that keep a pair in play.

    With all similarities equally likely beforehand, the posterior chance of
    ``percent`` or more after m matches is that of at most m successes in
    one trial more."""
    p, chance = percent / 100, 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * p ** m * (1 - p) ** (compared + 1 - m)
        if chance >= miss:
            return m
    return compared


def _plausible(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose signatures do not rule them out."""
    bounds = [(n, least_matches(n, percent)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]

    def prune(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            left, right = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
                           for c in ("signature_a", "signature_b"))
            alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for end, least in bounds:
                matches = matches + (left[alive, end - BATCH:end] == right[alive, end - BATCH:end]).sum(axis=1)
                alive, matches = alive[matches >= least], matches[matches >= least]
            yield from table.select(["a", "b"]).take(pa.array(alive)).to_batches()

    return pairs.mapInArrow(prune, "a binary, b binary")


def _sets_of(wanted: DataFrame, sets: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Name and members of each set whose ``set_id`` is ``wanted``.

    ``sets`` has the ``KEY`` of one text in ``texts`` that it is made from."""
    sources = written(sets.join(wanted.distinct(), "set_id", "left_semi").select(*KEY), "sources")
    return written(_full_sets(having(texts, sources).dropDuplicates(KEY), "text", size), "sets")


def _side(table: DataFrame, name: str, column: str) -> DataFrame:
    return table.select(F.col("set_id").alias(name), F.col(column).alias(f"{column}_{name}"))


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that are similar enough, verified on their full sets."""
    signed = pairs.distinct().join(_side(sets, "a", "signature"), "a").join(_side(sets, "b", "signature"), "b")
    likely = written(_plausible(signed, percent), "likely")
    if likely.isEmpty():
        return likely
    full = _sets_of(likely.select(F.explode(F.array("a", "b")).alias("set_id")), sets, texts, size)
    compared = likely.join(_side(full, "a", "shingles"), "a").join(_side(full, "b", "shingles"), "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    either = F.size("shingles_a") + F.size("shingles_b")
    return compared.select("a", "b", common.alias("common"), either.alias("either")).filter(
        f"100 * common >= {percent} * (either - common)").select("a", "b")


def _with_hubs(members: DataFrame) -> DataFrame:
    """``members`` with the ``hub`` of their bucket."""
    weights = members.groupBy("set_id").agg(F.sum("n").alias("weight"))
    hubs = members.join(weights, "set_id").groupBy("band").agg(F.max(F.struct("weight", "set_id")).alias("hub"))
    return written(members.join(hubs.select("band", F.col("hub.set_id").alias("hub")), "band"), "members")


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, with their group ``own``, of buckets that have ``stray``
    ones, which are not in the hub's group."""
    label = groups.select(F.col("node").alias("set_id"), F.col("component").alias("own"))
    hubs = groups.select(F.col("node").alias("hub"), F.col("component").alias("of_hub"))
    found = (members.filter("n > 2").join(label, "set_id", "left").join(hubs, "hub", "left")
             .withColumn("own", F.coalesce("own", "set_id"))
             .withColumn("stray", F.col("own") != F.coalesce("of_hub", "hub")).drop("of_hub"))
    found = written(found, "labelled")
    return found.join(found.filter("stray").select("band").distinct(), "band", "left_semi")


def _differences(apart: DataFrame, sets: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The size of each member's set, and what it has that its hub lacks."""
    near = written(apart.filter("set_id <> hub").select("hub", "set_id", "own", "stray").distinct(), "near")
    full = _sets_of(near.select(F.explode(F.array("hub", "set_id")).alias("set_id")), sets, texts, size)
    compared = near.join(full, "set_id").join(_side(full, "hub", "shingles"), "hub")
    return written(compared.select("hub", "set_id", "own", "stray", F.size("shingles").alias("size"),
                                   F.array_except("shingles", "shingles_hub").alias("outside")), "differences")


def _divided(found: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs that may be similar, and new buckets for all others: members of
    a hub's bucket that share a shingle which is rare there.

    Shingles are rare if the hub and most members lack them.  Two members that
    share no rare one are a pair only if both have enough of the others."""
    rows = written(found.select("hub", "set_id", "own", "stray", F.explode("outside").alias("shingle")), "outside")
    lists = rows.groupBy("hub", "shingle").agg(F.count("*").alias("n"), F.max("stray").alias("strays"),
                                               (F.min("own") != F.max("own")).alias("mixed"))
    sizes = found.groupBy("hub").agg(F.count("*").alias("members"))
    lists = lists.filter("n > 1").join(sizes, "hub").withColumn("rare", F.expr("2 * n <= members"))
    shared = written(rows.join(lists.filter("NOT rare OR strays AND mixed").drop("strays", "mixed", "members"),
                               ["hub", "shingle"]), "shared")
    often = shared.filter("NOT rare").groupBy("hub", "set_id").agg(F.count("*").alias("often"))
    sized = written(found.join(often, ["hub", "set_id"], "left").select(
        "hub", "set_id", "own", "stray", "size",
        (F.col("size") - F.size("outside") + F.coalesce("often", F.lit(0))).alias("common")), "sized")
    enough = sized.filter(f"100 * common >= {percent} * size")
    left = enough.filter("stray").select("hub", *(F.col(c).alias(c + "_a") for c in ("set_id", "own", "size", "common")))
    pairs = left.join(enough, "hub").filter("own <> own_a AND (NOT stray OR set_id_a < set_id)").filter(
        f"{100 + percent} * least(common, common_a) >= {percent} * (size + size_a)").select(
        F.least("set_id", "set_id_a").alias("a"), F.greatest("set_id", "set_id_a").alias("b"))
    return pairs, _telling(shared.filter("rare"), sized, percent)


def _telling(rare: DataFrame, sized: DataFrame, percent: int) -> DataFrame:
    """Buckets of the members that share a ``rare`` shingle.

    A set shares at least ``percent`` of its shingles with each similar one, so
    if it has too few ``common`` ones, a number of rare ones are among them.
    The rarest of that number has as many less one after it; so each set goes
    without that many of its most frequent, and one with too few goes nowhere."""
    least = F.greatest(F.lit(1), F.ceil((percent * F.col("size") - 100 * F.col("common")) / 100))
    each = Window.partitionBy("hub", "set_id")
    ranked = rare.join(sized.select("hub", "set_id", "size", "common", least.alias("least")), ["hub", "set_id"]).withColumns({
        "place": F.row_number().over(each.orderBy("n", "shingle")), "all": F.count("*").over(each)})
    members = written(ranked.filter("place <= all - least + 1").select(
        F.xxhash64("hub", "shingle").alias("band"), "set_id", "own", "stray", "size",
        (F.col("common") + F.col("all")).alias("reach")), "telling")
    buckets = members.groupBy("band").agg(F.count("*").alias("n"), F.max("stray").alias("strays"),
                                          (F.min("own") != F.max("own")).alias("mixed"))
    return written(members.join(buckets.filter("strays AND mixed").select("band", "n"), "band"), "divided")


def _across(members: DataFrame, *columns: str, unless: str = "false") -> DataFrame:
    """Pairs of a stray and a member of another group in each bucket, but not
    those for which ``unless`` holds, given ``columns`` of both."""
    strays = members.filter("stray").select("band", *(F.col(c).alias(c + "_a") for c in ("set_id", "own", *columns)))
    return strays.join(members, "band").filter(
        f"own <> own_a AND (NOT stray OR set_id_a < set_id) AND NOT coalesce({unless}, false)").select(
        F.least("set_id_a", "set_id").alias("a"), F.greatest("set_id_a", "set_id").alias("b"))


def group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
          percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: ``KEY``, ``doc_id``, ``n_shingles``, the least id
    of its group as ``component_id``, and ``kept``, true for that document.

    Documents are linked if they share at least ``percent`` of the shingles
    that either has; groups are what links connect.  Texts that are null or
    have no words are linked to nothing and kept.  Rows that repeat an id and
    text are one document, so they are kept or not together; a document
    without an id is kept unless its group has one that has.  Only the id and
    text columns are read."""
    keyed = with_key(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    texts = keyed.select(*KEY, "text")
    described = written(_describe(keyed, "text", shingle_words), "signatures")
    bands = described.filter("n_shingles > 0").select("set_id", F.explode("bands").alias("band")).distinct()
    buckets = written(bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "buckets")
    members = _with_hubs(written(bands.join(buckets, "band"), "members"))
    sets = written(described.select("set_id", "signature", *KEY)
                   .join(members.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")
    links, most = None, SMALL
    while True:
        pairs = members.filter("set_id <> hub").select(F.col("hub").alias("a"), F.col("set_id").alias("b"))
        more = written(_links(pairs, sets, texts, shingle_words, percent), "links")
        links = more if links is None else links.union(more)
        groups = written(components(links), "groups")
        apart = written(_apart(members, groups), "apart")
        if apart.isEmpty():
            break
        small, large = apart.filter(f"n <= {most} AND set_id <> hub"), apart.filter(f"n > {most}")
        if large.isEmpty():
            pairs, rest = _across(small), None
        else:
            found = _differences(large, sets, texts, shingle_words)
            pairs, divided = _divided(found, percent)
            # Two members of one large bucket's hub are compared there.
            home = found.groupBy("set_id").agg(F.max("hub").alias("home"))
            few = divided.filter(f"n <= {4 * most}")
            pairs = pairs.union(_across(small.join(home, "set_id", "left"), "home", unless="home = home_a")).union(
                _across(few, "size", "reach", unless=f"{100 + percent} * least(reach, reach_a) < {percent} * (size + size_a)"))
            rest = divided.filter(f"n > {4 * most}").select("band", "set_id", "n")
        more = written(_links(pairs, sets, texts, shingle_words, percent), "links")
        links = links.union(more)
        if rest is None or rest.isEmpty():
            if not more.isEmpty():
                groups = written(components(links), "groups")
            break
        members = _with_hubs(rest)
        most *= 4
    named = described.select(*KEY, "doc_id", "n_shingles", "set_id").join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    least = named.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = named.join(least, "component", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select(*KEY, "doc_id", "n_shingles", own.alias("component_id"),
                         F.col("doc_id").eqNullSafe(own).alias("kept"))
