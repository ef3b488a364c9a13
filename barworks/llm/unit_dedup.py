"""Removes passages that another document already has, keeping track of where
they stood.

A text is read as units: sentences, or lines or paragraphs.  A unit that occurs
earlier is a sign of copying only together with its neighbours: what goes are
runs of such units that have enough words.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from barworks.llm.arrow import append_columns, slices
from barworks.llm.columns import KEY, attach, with_key, written

# What stands between units.
SENTENCES, LINES, PARAGRAPHS = r"\s*\n\s*|(?<=[.!?])\s+", r"\n", r"\n\n"
# Shorter units, such as "Yes." or a date, count as repeated only if the unit before them is the same, too.
MIN_WORDS = 5
# Words of a run of repeated units that is removed.
RUN_WORDS = 30


def units(docs: DataFrame, separator: str = SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """Each unit of ``docs`` (``KEY``, ``text``) that has words: its place, its
    character offsets in the text, where the next begins, its words, and a
    digest that ignores case and spacing."""
    between = re.compile(separator)

    def cut(batches):
        for part in slices(batches, "text"):
            found = []
            for one, two, text in zip(*(part.column(c).to_pylist() for c in [*KEY, "text"])):
                text, start, place, before = text or "", 0, 0, ""
                ends = [m.span() for m in between.finditer(text)]
                for end, after in [*ends, (len(text), len(text))]:
                    words = text[start:end].lower().split()
                    if words:
                        unit = " ".join(words)
                        known = unit if len(words) >= min_words else before + "\n" + unit
                        digest = blake2b(known.encode(), digest_size=16).digest()
                        found.append((one, two, place, start, end, after, len(words), digest))
                        place, before = place + 1, unit
                    start = after
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 8, types)], names)

    key = docs.schema[KEY[0]]
    names = [*KEY, "place", "start", "end", "next", "n_words", "digest"]
    types = [{"bigint": pa.int64(), "int": pa.int32()}.get(key.dataType.simpleString(), pa.string()),
             *[pa.int64()] * 6, pa.binary()]
    return docs.mapInArrow(cut, f"{KEY[0]} {key.dataType.simpleString()}, {KEY[1]} bigint, place bigint, "
                                "start bigint, end bigint, next bigint, n_words bigint, digest binary")


def _without_runs(text: str, repeated: list[dict], run_words: int) -> tuple[str, list[dict], int]:
    """The text without its long runs of repeated units, their offsets, and
    the number of units in them."""
    rest, runs, removed, start = [], [], 0, 0
    for _, run in groupby(enumerate(repeated), lambda item: item[1]["place"] - item[0]):
        run = [unit for _, unit in run]
        if sum(unit["n_words"] for unit in run) >= run_words:
            rest.append(text[start:run[0]["start"]])
            start, removed = run[-1]["next"], removed + len(run)
            runs.append({"start": run[0]["start"], "end": run[-1]["end"]})
    if runs and start == len(text):  # nothing follows the last separator
        return "".join(rest).rstrip(), runs, removed
    return "".join([*rest, text[start:]]), runs, removed


def remove_repeated_units(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", separator: str = SENTENCES,
                          min_words: int = MIN_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` without the passages that occur before, in the order of ids
    and then of places in the text.

    A passage is a run of repeated units with ``run_words`` words or more.
    Adds ``removed``, the character offsets ``[start, end)`` that the passages
    had in the original text, and ``n_removed``, the number of their units.
    Null and empty texts stay as they are, and an empty table stays empty; a
    very long text is only more units.  Documents without an id come last.
    Rows with equal ids and texts are one document and get the same result.
    Ids are integers or strings."""
    keyed = with_key(docs, doc_id, text)
    cut = units(keyed.select(*KEY, F.col(text).alias("text")), separator, min_words)
    rank = F.struct(F.col(KEY[0]).isNull().alias("last"), *KEY, "place")
    # Written, so that Spark can split the join where very many texts share a unit.
    firsts = written(cut.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
                     .filter("n > 1").drop("n"), "first-units")
    repeated = (cut.join(firsts, "digest").filter(rank != F.col("first")).groupBy(*KEY)
                .agg(F.array_sort(F.collect_set(F.struct("place", "start", "end", "next", "n_words"))).alias("_repeated")))

    def make():
        def rest(part: pa.RecordBatch) -> list[pa.Array]:
            rows = [_without_runs(t, found, run_words) if found else (t, [], 0)
                    for t, found in zip(part.column(text).to_pylist(), part.column("_repeated").to_pylist())]
            texts, runs, counts = zip(*rows)
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            return [pa.array(texts, pa.string()), pa.array(runs, pa.list_(span)), pa.array(counts, pa.int64())]

        return rest

    spans = docs.sparkSession.createDataFrame([], "removed array<struct<start:bigint,end:bigint>>").schema
    fields = [StructField(text, StringType()), *spans.fields, StructField("n_removed", LongType())]
    return append_columns(attach(keyed, repeated), text, fields, make).drop("_repeated", *KEY)
