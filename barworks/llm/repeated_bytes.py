"""Removes every stretch of bytes that occurs anywhere else in the corpus.

A stretch of ``length`` bytes is judged by its anchor, the gram within it that
has the least hash: equal stretches have equal anchors, so only stretches
whose anchor occurs twice need a closer look.  Neighbouring stretches with the
same anchor form a segment.  Segments that are equal as a whole settle most
cases; where an anchor stands in different surroundings, one copy of each
distinct segment is compared piece by piece.  Neighbouring stretches have a core
in common, so they are compared one by one only where their core occurs twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from barworks.llm.arrow import append_columns, slices, text_bytes
from barworks.llm.columns import KEY, attach, discard, having, with_key, written
from barworks.llm.hashing import Spans, mix

LENGTH = 200
GRAM = 50
# Stretches that share a core, as a part of their length.
BLOCK = 1 / 8
_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, in linear time."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def segments(body: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each segment its text, first start within it, number of starts,
    bytes from there to the anchor, anchor hash and hash as a whole."""
    gram = min(GRAM, length)
    if len(body) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    spans = Spans(body)
    starts = np.arange(len(body) - gram + 1)
    grams = spans.hash(starts, starts + gram)
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    anchors = (window_minimum(order, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchors)]
    inside = np.arange(len(anchors)) + length <= offsets[1:][owner]
    places = np.flatnonzero(inside)
    if not len(places):
        return segments(body[:0], offsets[:1], length)
    same = (np.diff(places) == 1) & (np.diff(anchors[places]) == 0) & (np.diff(owner[places]) == 0)
    first = places[np.concatenate([[True], ~same])]
    last = places[np.concatenate([~same, [True]])]
    anchor = anchors[first]
    whole = mix(spans.hash(first, last + length) + (anchor - first).astype(np.uint64))
    return owner[first], first - offsets[owner[first]], last - first + 1, anchor - first, grams[anchor], whole


def _all_segments(docs: DataFrame, length: int) -> DataFrame:
    key_type = docs.schema[KEY[0]].dataType.simpleString()

    def cut(batches):
        for part in slices(batches, "text"):
            owner, start, n, reach, anchor, whole = segments(*text_bytes(part.column("text")), length)
            yield pa.RecordBatch.from_arrays(
                [part.column(k).take(pa.array(owner)) for k in KEY]
                + [pa.array(start), pa.array(n), pa.array(reach), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                [*KEY, "start", "n", "reach", "anchor", "whole"])

    return docs.mapInArrow(cut, f"{KEY[0]} {key_type}, {KEY[1]} bigint, start bigint, n bigint, "
                                "reach bigint, anchor bigint, whole bigint")


def _repeated_stretches(docs: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """The places of stretches, within distinct segments of one anchor, that
    occur twice among these.

    A block holds the stretches of a segment that begin at neighbouring
    distances from the anchor; its core is what all stretches at these
    distances cover."""
    width = max(1, int(length * BLOCK))

    def hashes(batches):
        for part in slices(batches, "text"):
            body, offsets = text_bytes(part.column("text"))
            spans, column = Spans(body), part.column("segments")
            owner = np.repeat(np.arange(part.num_rows), column.value_lengths().to_numpy(zero_copy_only=False))
            anchor, whole, start, n, reach = (c.to_numpy(zero_copy_only=False) for c in column.flatten().flatten())
            segment = np.repeat(np.arange(len(n)), n)
            places = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            begins = (start + offsets[owner])[segment] + places
            block = (reach[segment] - places) // width
            first = np.flatnonzero(np.diff(segment, prepend=-1) | np.diff(block, prepend=-1))
            core = (begins + reach[segment] - places - block * width)[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[segment[first]]), pa.array(whole[segment[first]]), pa.array(places[first]),
                 pa.array(spans.hash(core, core + length - width + 1).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.append(first, len(places)).astype(np.int32)),
                                          pa.array(spans.hash(begins, begins + length).view(np.int64)))],
                ["anchor", "whole", "first", "core", "stretches"])

    # Texts and their segments meet in one grouping, so that a text is shuffled once.
    one = kinds.select("one.*", F.struct("anchor", "whole", "one.start", "one.n", "one.reach").alias("segment"))
    keys = written(one.select(*KEY).distinct(), "wanted")
    texts = (having(docs, keys).select(*KEY, "text").unionByName(one.select(*KEY, "segment"), allowMissingColumns=True)
             .groupBy(*KEY).agg(F.max("text").alias("text"), F.collect_list("segment").alias("segments")))
    blocks = texts.select("text", "segments").mapInArrow(
        hashes, "anchor bigint, whole bigint, first bigint, core bigint, stretches array<bigint>")
    likely = blocks.withColumn("n", F.expr("count(*) OVER (PARTITION BY anchor, core)")).filter("n > 1")
    stretches = likely.select("anchor", "whole", "first", F.posexplode("stretches").alias("place", "stretch")).select(
        "anchor", "whole", (F.col("first") + F.col("place")).alias("place"), "stretch")
    return stretches.withColumn("n", F.expr("count(*) OVER (PARTITION BY anchor, stretch)")).filter("n > 1")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per ``KEY`` the ``starts`` and ``ends`` of the byte spans of ``docs``
    (``KEY``, ``text``) that stretches found elsewhere cover; spans may overlap."""
    cut = written(_all_segments(docs, length), "segments")
    anchors = cut.groupBy("anchor").agg(F.count("*").alias("copies"), (F.min("whole") != F.max("whole")).alias("mixed"))
    shared = written(cut.join(anchors.filter("copies > 1").drop("copies"), "anchor"), "shared")
    discard(cut)
    kinds = written(shared.filter("mixed").groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct(*KEY, "start", "n", "reach")).alias("one")), "kinds")
    # Only distinct segments are left here, so copies cannot pile up in a window.
    places = _repeated_stretches(docs, kinds, length).groupBy("anchor", "whole").agg(F.collect_list("place").alias("places"))
    partly = (shared.filter("mixed").join(kinds.filter("copies = 1").select("anchor", "whole"), ["anchor", "whole"])
              .join(places, ["anchor", "whole"])
              .select(*KEY, F.explode("places").alias("place"), "start")
              .select(*KEY, (F.col("start") + F.col("place")).alias("start"), F.lit(1).cast("long").alias("n")))
    fully = shared.join(kinds.filter("copies = 1").select("anchor", "whole"), ["anchor", "whole"], "left_anti")
    return (fully.select(*KEY, "start", "n").union(partly).groupBy(*KEY)
            .agg(F.collect_list(F.col("start").cast("int")).alias("starts"),
                 F.collect_list((F.col("start") + F.col("n") - 1 + length).cast("int")).alias("ends")))


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes``, the ``removed`` byte spans ``[start, end)``
    of each UTF-8 text and the ``rest`` of its bytes.

    A byte is removed if a string of ``length`` bytes around it also starts
    anywhere else: in another row, even one that repeats id and text, or in
    the same text.  No copy is spared.  Null texts count as empty, and texts
    shorter than ``length`` stay whole."""
    keyed = with_key(docs, doc_id, text)
    spans = repeated_spans(keyed.select(*KEY, F.col(text).alias("text")), length)

    def cut(part: pa.RecordBatch) -> list[pa.Array]:
        sizes, removed, rest = [], [], []
        texts = part.column(text).fill_null("").cast(pa.binary()).to_pylist()
        for body, starts, ends in zip(texts, part.column("_starts"), part.column("_ends")):
            edges = np.zeros(len(body) + 1, np.int64)
            if starts.is_valid:
                np.add.at(edges, starts.values.to_numpy(), 1)
                np.add.at(edges, ends.values.to_numpy(), -1)
            gone = np.concatenate([[False], np.cumsum(edges) > 0])
            bounds = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
            sizes.append(len(body))
            removed.append([{"start": int(a), "end": int(b)} for a, b in bounds])
            rest.append(np.frombuffer(body, np.uint8)[~gone[1:-1]].tobytes())
        return [pa.array(sizes, pa.int64()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(rest, pa.binary())]

    fields = [StructField("n_bytes", LongType()), StructField("removed", _SPANS), StructField("rest", BinaryType())]
    spans = written(spans.withColumnsRenamed({"starts": "_starts", "ends": "_ends"}), "spans")
    # Documents that keep all their bytes are not shuffled.
    joined = attach(having(keyed, spans), spans).unionByName(
        having(keyed, spans, among=False), allowMissingColumns=True)
    return append_columns(joined, text, fields, lambda: cut).drop("_starts", "_ends", *KEY)
