"""Data-quality rules for bar batches.

Six rules, always reported in this order:

1. missing_date        date is NULL
2. missing_close       daily_close is NULL
3. missing_symbol      symbol is NULL or ''
4. duplicate_key       (date, symbol) held by more than one row of the batch;
                       NULL dates group together, '' counts as a NULL symbol
5. negative_price      daily_open or daily_close below 0
6. close_out_of_range  daily_close below daily_low or above daily_high

Spark's double comparison already treats NaN as greater than every number,
and a comparison with NULL is never a violation.  A batch is whatever the
``batch`` columns name (an extract run, a load, or the whole table).

Every report needs a single scan: rows are first grouped by
(batch, date, symbol) carrying the per-row rule counts, and the per-batch
totals are summed from those groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.columns import missing_text, symbol_or_null

RULES = [
    "missing_date",
    "missing_close",
    "missing_symbol",
    "duplicate_key",
    "negative_price",
    "close_out_of_range",
]
ROW_RULES = [r for r in RULES if r != "duplicate_key"]


def rule_conditions() -> dict[str, Column]:
    """Row-level rule predicates, never NULL."""
    close, low, high, opn = (F.col(c) for c in ["daily_close", "daily_low", "daily_high", "daily_open"])
    conds = {
        "missing_date": F.col("date").isNull(),
        "missing_close": close.isNull(),
        "missing_symbol": missing_text("symbol"),
        "negative_price": (opn < 0) | (close < 0),
        "close_out_of_range": (close < low) | (close > high),
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in conds.items()}


def _key_groups(bars: DataFrame, batch: list[str]) -> DataFrame:
    """One row per (batch, date, symbol-or-NULL) with row and rule counts."""
    conds = rule_conditions()
    return (bars.withColumn("_sym", symbol_or_null("symbol"))
            .groupBy(*batch, "date", "_sym")
            .agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(conds[r]).alias(r) for r in ROW_RULES]))


def row_rule_counts(bars: DataFrame, batch: list[str]) -> DataFrame:
    """One row per batch with the violations of each row-level rule; needs no
    grouping by bar key."""
    conds = rule_conditions()
    return bars.groupBy(*batch).agg(*[F.count_if(conds[r]).alias(r) for r in ROW_RULES])


def rule_counts(bars: DataFrame, batch: list[str]) -> DataFrame:
    """Wide table: one row per batch, one violation column per rule, plus
    ``rows`` and ``duplicate_rows`` (rows in duplicated key groups)."""
    groups = _key_groups(bars, batch)
    dup = F.col("_rows") > 1
    return groups.groupBy(*batch).agg(
        F.sum("_rows").alias("rows"),
        *[F.sum(r).alias(r) for r in ROW_RULES],
        F.count_if(dup).alias("duplicate_key"),
        F.coalesce(F.sum(F.when(dup, F.col("_rows"))), F.lit(0)).alias("duplicate_rows"),
    )


def quality_report(bars: DataFrame, batch: list[str]) -> DataFrame:
    """Long form: six rows per batch with ``rule``, ``rule_order`` and
    ``violations`` (groups, not rows, for duplicate_key)."""
    wide = rule_counts(bars, batch)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(i + 1).alias("rule_order"),
                 F.col(r).cast("bigint").alias("violations"))
        for i, r in enumerate(RULES)
    ]))
    return wide.select(*batch, stacked)


def quality_gate(bars: DataFrame, batch: list[str]) -> DataFrame:
    """Pass/fail per batch, naming the first failing rule in rule order."""
    wide = rule_counts(bars, batch)
    failed = None
    count = None
    for r in reversed(RULES):
        failed = F.when(F.col(r) > 0, F.lit(r)) if failed is None else F.when(F.col(r) > 0, F.lit(r)).otherwise(failed)
        count = F.when(F.col(r) > 0, F.col(r)) if count is None else F.when(F.col(r) > 0, F.col(r)).otherwise(count)
    return wide.select(*batch,
                       failed.isNull().alias("passed"),
                       failed.alias("failed_rule"),
                       F.coalesce(count, F.lit(0)).cast("bigint").alias("violations"))


def with_broken_rules(bars: DataFrame, batch: list[str]) -> DataFrame:
    """Add ``broken_rules``: the names of the rules each row breaks.

    Duplicate keys are found by aggregating (batch, date, symbol) counts and
    joining back only the groups with more than one row, so an enormous key
    group never has to sit in one window partition.
    """
    dup_keys = (bars.withColumn("_sym", symbol_or_null("symbol"))
                .groupBy(*batch, "date", "_sym").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1)
                .select(*[F.col(b).alias(f"_d_{b}") for b in batch],
                        F.col("date").alias("_d_date"), F.col("_sym").alias("_d_sym"),
                        F.lit(True).alias("_dup")))
    keyed = bars.withColumn("_sym", symbol_or_null("symbol"))
    cond = ([keyed[b] == dup_keys[f"_d_{b}"] for b in batch]
            + [keyed["date"].eqNullSafe(dup_keys["_d_date"]), keyed["_sym"].eqNullSafe(dup_keys["_d_sym"])])
    joined = keyed.join(dup_keys, cond, "left")
    conds = rule_conditions()
    conds["duplicate_key"] = F.coalesce(F.col("_dup"), F.lit(False))
    names = F.array_compact(F.array(*[F.when(conds[r], F.lit(r)) for r in RULES]))
    return (joined.withColumn("broken_rules", names)
            .drop("_sym", "_dup", "_d_date", "_d_sym", *[f"_d_{b}" for b in batch]))


def quarantine(bars: DataFrame, batch: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split a batch into (passing rows, rule-breaking rows with broken_rules)."""
    flagged = with_broken_rules(bars, batch)
    bad = flagged.filter(F.size("broken_rules") > 0)
    good = flagged.filter(F.size("broken_rules") == 0).drop("broken_rules")
    return good, bad


def row_rule_totals(bars: DataFrame) -> DataFrame:
    """Running-total friendly form: one row, one column per row-level rule."""
    conds = rule_conditions()
    return bars.agg(*[F.count_if(conds[r]).alias(r) for r in ROW_RULES])


def stack_row_rules(wide: DataFrame) -> DataFrame:
    stacked = F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(i + 1).alias("rule_order"),
                 F.col(r).cast("bigint").alias("violations"))
        for i, r in enumerate(ROW_RULES)
    ]))
    return wide.select(stacked)
