"""Joining a large, key-skewed table to a per-key table.

Broadcasting the per-key side is the fast path, used only when its size is
proven.  Beyond that bound a plain shuffle join would send every row of a
hot key (one symbol can hold a large share of the lines) to one task, so
the large side is salted instead: each row gets a salt from a hash of its
own columns, and the per-key side is repeated once per salt value.  A hot
key is then spread over ``salt_buckets`` tasks, and every large-side row
still meets each matching per-key row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 32


def join_per_key(big: DataFrame, small: DataFrame, key: str, how: str, broadcast: bool,
                 salt_buckets: int = SALT_BUCKETS, salt_columns: list[str] | None = None) -> DataFrame:
    """``big.join(small, key, how)`` for ``how`` in inner, left, left_semi
    and left_anti, broadcast when allowed and salted otherwise."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if broadcast:
        return big.join(F.broadcast(small), key, how)
    cols = salt_columns or big.columns
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salt_buckets)))
    repeated = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                                F.lit(salt_buckets - 1).cast("bigint"))))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")
