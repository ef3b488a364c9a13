"""Watermarks and incremental selection of new bars.

The original loader kept one table-wide watermark, which silently loses the
bars of any symbol whose history ends earlier than the newest symbol's.
The per-symbol forms here keep one watermark per exact symbol text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.columns import has_bar_key, pick_first, present_text
from barworks.operators.joins import join_per_key
from barworks.schemas import DEFAULT_WATERMARK, MEASURE_COLUMNS

def line_order():
    """Latest delivery first: extracted_at, then extract_run, then line_no."""
    return [F.col("extracted_at").desc(), F.col("extract_run").desc(), F.col("line_no").desc()]


def global_watermark(staged: DataFrame) -> DataFrame:
    """One row: the latest staged date, or the default when there is none.

    A global MAX with no filter; with parquet aggregate pushdown the scan
    reads only file footers."""
    return staged.agg(F.coalesce(F.max("date"), F.lit(DEFAULT_WATERMARK)).alias("watermark"))


def symbol_watermarks(staged: DataFrame) -> DataFrame:
    """symbol -> latest non-NULL staged date, for symbols that have one."""
    return (staged.filter(F.col("date").isNotNull() & F.col("symbol").isNotNull())
            .groupBy("symbol").agg(F.max("date").alias("watermark")))


def watermark_table(staged: DataFrame, listings: DataFrame) -> DataFrame:
    """Every listed or staged symbol with its watermark and where it is known."""
    staged_syms = (staged.filter(present_text("symbol"))
                   .groupBy("symbol")
                   .agg(F.max("date").alias("_wm")))
    listed = listings.select("symbol").distinct().withColumn("listed", F.lit(True))
    both = staged_syms.join(listed, "symbol", "full")
    return both.select(
        "symbol",
        F.coalesce(F.col("_wm"), F.lit(DEFAULT_WATERMARK)).alias("watermark"),
        F.col("_wm").isNotNull().alias("staged"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


def new_after_global(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines dated after the single table-wide watermark (a scalar
    subquery, evaluated once and pushed into the line scan)."""
    wm = global_watermark(staged).scalar()
    return lines.filter(F.col("date").isNotNull() & (F.col("date") > wm))


def with_symbol_watermark(lines: DataFrame, staged: DataFrame, watermarks: DataFrame | None = None,
                          small: bool | None = None) -> DataFrame:
    """Add each line's symbol watermark (default date for unknown symbols).

    ``watermarks`` (symbol, watermark) may be passed in already computed,
    for example written once; ``small`` says whether its size was proven
    small enough to broadcast.  Without that proof the join is salted, so a
    hot symbol's lines spread over many tasks (see ``operators.joins``)."""
    if watermarks is None:
        watermarks = symbol_watermarks(staged)
    if small is None:
        joined = lines.join(watermarks, "symbol", "left")
    else:
        joined = join_per_key(lines, watermarks, "symbol", "left", broadcast=small)
    return joined.withColumn("watermark", F.coalesce(F.col("watermark"), F.lit(DEFAULT_WATERMARK)))


def new_after_symbol_watermark(lines: DataFrame, staged: DataFrame,
                               watermarks: DataFrame | None = None, small: bool | None = None) -> DataFrame:
    """Lines with a usable key dated after their own symbol's watermark."""
    keyed = lines.filter(has_bar_key())
    return with_symbol_watermark(keyed, staged, watermarks, small).filter(F.col("date") > F.col("watermark")).drop("watermark")


def latest_line_per_key(lines: DataFrame) -> DataFrame:
    """Per (symbol, date): the latest extracted line (then run, then line)."""
    return pick_first(lines, ["symbol", "date"], line_order())


def staged_keys(staged: DataFrame) -> DataFrame:
    return staged.filter(has_bar_key()).select("symbol", "date").distinct()


def missing_keys_to_append(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines whose key staging lacks, one per key: an idempotent append set."""
    candidates = lines.filter(has_bar_key()).join(staged_keys(staged), ["symbol", "date"], "left_anti")
    return latest_line_per_key(candidates)


def staged_close_choice(staged: DataFrame) -> DataFrame:
    """The staged version of each key used for comparisons: latest load,
    then largest batch, then smallest close (NULL last)."""
    order = [F.col("loaded_at").desc(), F.col("batch_id").desc(), F.col("daily_close").asc_nulls_last()]
    return pick_first(staged.filter(has_bar_key()), ["symbol", "date"], order)


def upsert(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge delivered lines into staging by (symbol, date); newest wins.

    At equal times a delivered line beats a staged row.  Returns one row per
    key of either table with the winner's measures, source and version time.
    """
    cols = ["symbol", "date"] + MEASURE_COLUMNS
    from_lines = lines.filter(has_bar_key()).select(
        *cols, F.lit("extract").alias("source"), F.col("extracted_at").alias("version_at"),
        F.lit(1).alias("_is_line"), "extract_run", "line_no", F.lit(None).cast("bigint").alias("batch_id"))
    from_staged = staged.filter(has_bar_key()).select(
        *cols, F.lit("staged").alias("source"), F.col("loaded_at").alias("version_at"),
        F.lit(0).alias("_is_line"), F.lit(None).cast("bigint").alias("extract_run"),
        F.lit(None).cast("bigint").alias("line_no"), "batch_id")
    order = [F.col("version_at").desc(), F.col("_is_line").desc(), F.col("extract_run").desc_nulls_last(),
             F.col("line_no").desc_nulls_last(), F.col("batch_id").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ["daily_close", "daily_open", "daily_high", "daily_low", "daily_volume"]]
    merged = pick_first(from_lines.unionByName(from_staged), ["symbol", "date"], order)
    return merged.select(*cols, "source", "version_at")


def late_lines(lines: DataFrame, staged: DataFrame, watermarks: DataFrame | None = None,
               small: bool | None = None) -> DataFrame:
    """Lines at or before their symbol's watermark that still carry news:
    keys staging lacks ('missing') or closes that differ ('corrected')."""
    if watermarks is None:
        watermarks = symbol_watermarks(staged)
    keyed = lines.filter(has_bar_key())
    if small is None:
        with_wm = keyed.join(watermarks, "symbol", "inner")
    else:
        with_wm = join_per_key(keyed, watermarks, "symbol", "inner", broadcast=small)
    old = with_wm.filter(F.col("date") <= F.col("watermark")).drop("watermark")
    choice = staged_close_choice(staged).select(
        F.col("symbol").alias("_s_symbol"), F.col("date").alias("_s_date"),
        F.col("daily_close").alias("staged_close"), F.lit(True).alias("_has_staged"))
    joined = old.join(choice, (old["symbol"] == choice["_s_symbol"]) & (old["date"] == choice["_s_date"]), "left")
    kind = (F.when(F.col("_has_staged").isNull(), F.lit("missing"))
             .when(~F.col("daily_close").eqNullSafe(F.col("staged_close")), F.lit("corrected")))
    return (joined.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("extract_run", "line_no", "symbol", "date", "daily_close", "staged_close", "kind"))


def continue_returns(kept: DataFrame, staged: DataFrame, wms: DataFrame | None = None,
                     small: bool | None = None) -> DataFrame:
    """Per-symbol close differences over newly kept keys that continue the
    staged history: a symbol's first new key is compared with its staged bar
    on the watermark date.  ``wms`` are the watermarks that ``kept`` was
    selected by, if they are at hand; ``small`` says whether they are proven
    small enough to broadcast, else the join with staging is salted."""
    wms = symbol_watermarks(staged) if wms is None else wms
    joined = staged.join(wms, "symbol") if small is None else join_per_key(staged, wms, "symbol", "inner", broadcast=small)
    seeds_all = joined.filter(F.col("date") == F.col("watermark"))
    order = [F.col("loaded_at").desc(), F.col("batch_id").desc(), F.col("daily_close").asc_nulls_last()]
    seeds = (pick_first(seeds_all, ["symbol", "date"], order)
             .join(kept.select("symbol").distinct(), "symbol", "left_semi")
             .select("symbol", "date", "daily_close", F.lit(True).alias("_seed")))
    rows = kept.withColumn("_seed", F.lit(False))
    both = rows.unionByName(seeds, allowMissingColumns=True)
    w = Window.partitionBy("symbol").orderBy("date")
    return (both.withColumn("daily_return", F.col("daily_close") - F.lag("daily_close").over(w))
            .filter(~F.col("_seed")).drop("_seed"))


def backfill_loads(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines that a replay of every extract run, in order, would load.

    Runs are applied in order of extracted_at then extract_run, each loading
    lines dated after its symbol's watermark as advanced by earlier runs.  A
    run that loads nothing for a symbol holds no date above the watermark,
    so the watermark before run k is simply
    max(staged watermark, every earlier run's latest date for the symbol):
    a running max over one summary row per (symbol, run) instead of one
    Spark job per run.
    """
    keyed = lines.filter(has_bar_key())
    runs = lines.groupBy("extract_run").agg(F.max("extracted_at").alias("_run_at"))
    per_run = (keyed.groupBy("symbol", "extract_run").agg(F.max("date").alias("_run_max"))
               .join(runs, "extract_run", "inner"))
    w = (Window.partitionBy("symbol").orderBy("_run_at", "extract_run")
         .rowsBetween(Window.unboundedPreceding, -1))
    per_run = per_run.withColumn("_earlier_max", F.max("_run_max").over(w))
    wms = symbol_watermarks(staged)
    per_run = (per_run.join(wms, "symbol", "left")
               .withColumn("_wm_before", F.greatest(
                   F.coalesce(F.col("watermark"), F.lit(DEFAULT_WATERMARK)),
                   F.coalesce(F.col("_earlier_max"), F.lit(DEFAULT_WATERMARK))))
               .select("symbol", "extract_run", "_wm_before"))
    loaded = (keyed.join(per_run, ["symbol", "extract_run"], "inner")
              .filter(F.col("date") > F.col("_wm_before")).drop("_wm_before"))
    return pick_first(loaded, ["extract_run", "symbol", "date"], [F.col("line_no").desc()])
