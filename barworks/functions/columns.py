"""Column predicates and row picks shared by the operators.

Spark compares doubles the way the bar rules need: NaN equals NaN and is
greater than every number, and a comparison with NULL is NULL (no violation
inside a filter).  The helpers below only add the NULL / '' handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_text(c: str | Column) -> Column:
    """True when a text value is NULL or the empty string."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def present_text(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def has_bar_key(date: str = "date", symbol: str = "symbol") -> Column:
    """A usable bar key: a date and a symbol that is neither NULL nor ''."""
    return col(date).isNotNull() & present_text(symbol)


def symbol_or_null(c: str | Column = "symbol") -> Column:
    """'' and NULL both mean a missing symbol."""
    return F.nullif(col(c), F.lit(""))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def pick_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first in ``order``.

    Written as ``row_number() = 1`` so that Spark plans a partial
    window-group limit before the shuffle: repeated copies of a hot key are
    thinned out map-side instead of all landing in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Keep the rows where ``cond`` is true, evaluating ``cond`` once.

    A plain ``filter`` on a column computed by an expensive expression (JSON
    parsing) is pushed below the projection that computes it, and Spark then
    evaluates the expression twice: once in the filter, once in the
    projection.  Exploding a one-element array that is NULL when the
    condition fails keeps the evaluation in a single projection.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in df.columns])))))
