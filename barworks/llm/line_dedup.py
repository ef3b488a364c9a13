"""Removes lines that an earlier document, or an earlier part of the same
one, already has.

Every long line is a fingerprint, and so is every pair of neighbouring lines,
which makes short lines count where they recur together.  All but the first
occurrence of a fingerprint in the corpus are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.columns import KEY, attach, let, with_key, written
from barworks.sources.tables import fits_broadcast, maybe_broadcast

# A line of five words counts by itself, as does one of so many characters,
# since some scripts put no spaces between words.  "Yes." or a date says
# nothing about copying.
FIVE_WORDS = r"^[ \t-\r]*+(?:[^ \t-\r]++[ \t-\r]++){4}[^ \t-\r]"
LONG_CHARS = 50


def _fingerprints(lines: Column) -> Column:
    """First line (from 1), number of lines and digest of each long line and
    each pair of neighbours; the digest of others is null."""
    def print_of(i: Column, size: int, digest: Column) -> Column:
        return F.struct((i + 1).alias("line"), F.lit(size).alias("size"), digest.alias("digest"))

    alone = F.transform(lines, lambda x, i: print_of(i, 1, F.when(x["long"], x["digest"])))
    pairs = F.transform(lines, lambda x, i: print_of(
        i, 2, F.unhex(F.md5(F.concat(x["digest"], F.get(lines, i + 1)["digest"])))))
    return F.concat(alone, pairs)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per ``KEY`` of ``docs`` (columns ``KEY`` and ``text``) the numbers of
    its lines to delete, counted from 1 over the lines that are not blank."""
    solid = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    lines = written(docs.select(*KEY, F.transform(solid, lambda line: F.struct(
        F.unhex(F.md5(line)).alias("digest"),
        ((F.length(line) >= LONG_CHARS) | line.rlike(FIVE_WORDS)).alias("long"))).alias("lines")), "lines")
    # The outer form of explode: for the plain one Spark adds a filter that does the work twice.
    prints = (lines.select(*KEY, F.explode_outer(_fingerprints(F.col("lines"))).alias("f")).select(*KEY, "f.*")
              .filter("digest IS NOT NULL"))
    # Ids rank documents, smallest first and nulls last; digests of texts break ties.
    place = F.struct(F.col(KEY[0]).isNull().alias("last"), *KEY, "line")
    # Written, so that a very common line can be split over tasks in the join.
    firsts = written(prints.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("latest"))
                     .filter("first <> latest").drop("latest"), "first-lines")
    return (prints.join(maybe_broadcast(firsts, fits_broadcast(firsts)), "digest").filter(place != F.col("first"))
            .groupBy(*KEY).agg(F.collect_set(F.struct("line", "size")).alias("runs"))
            .select(*KEY, F.array_distinct(F.flatten(F.transform(
                "runs", lambda r: F.sequence(r["line"], r["line"] + r["size"] - 1)))).alias("removed")))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the later copies of repeated lines deleted.

    Adds ``n_lines`` and ``n_removed`` (lines that are not blank).  Every
    repeated long line and every repeated run of two or more lines is found;
    a short line that recurs by itself stays.
    "Earlier" means a smaller id, or an earlier line of the same text; null
    ids come last.  A null text stays null and an empty one empty.  Rows with
    equal ids and texts are one document and get the same result."""
    keyed = with_key(docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))), doc_id, text)
    found = repeated_lines(keyed.select(*KEY, F.col("_text").alias("text")))
    joined = attach(keyed, found.withColumnRenamed("removed", "_removed"))

    def rest(lines: Column) -> Column:
        blank = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: ~F.get(lines, i - 1).rlike(r"[^ \t-\r]"))
        solid = F.array_except(F.sequence(F.lit(1), F.size(lines)), blank)
        gone = F.transform(F.col("_removed"), lambda i: F.get(solid, i - 1))
        kept = F.array_except(F.sequence(F.lit(1), F.size(lines)), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i - 1)), "\n")

    count = F.size(F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
    return joined.withColumns({
        "n_lines": count.cast("long"), "n_removed": F.coalesce(F.size("_removed"), F.lit(0)).cast("long"),
        text: F.when(F.col("_removed").isNull(), F.col(text)).otherwise(let(F.split("_text", "\n"), rest)),
    }).drop("_text", "_removed", *KEY)
