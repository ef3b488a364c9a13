"""The published aggregate tables: rebuilt from staging, or brought up to date
with one batch.

Every table with a symbol is stored in buckets of symbols.  A published
refresh is a folder ``refresh-<time>`` with a list of the bucket folders that
make up each table; a refresh for one batch writes only the buckets that hold
the batch's symbols and lists the others where earlier refreshes left them.  A
refresh is built in a hidden folder and published by one rename, so readers
see a whole set of tables or the one before.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.columns import count_where, has_bar_key
from barworks.operators import aggregates as agg
from barworks.operators.bars import CURRENT_COLUMNS, has_close, latest_versions, with_symbol_return
from barworks.plans.concurrent import run_all
from barworks.schemas import STAGED_BAR_SCHEMA
from barworks.sources.publish import list_subfolders, rename, write_once
from barworks.sources.tables import fits_broadcast, maybe_broadcast

# The columns that tell the rows of each table apart.
TABLE_KEYS = {
    "market_summary": ["date"],
    "weekly_bars": ["symbol", "period_start"],
    "monthly_bars": ["symbol", "period_start"],
    "yearly_bars": ["symbol", "period_start"],
    "symbol_summary": ["symbol"],
    "daily_trend": ["symbol", "date"],
}
AGGREGATE_TABLES = list(TABLE_KEYS)
SYMBOL_TABLES = [name for name, keys in TABLE_KEYS.items() if "symbol" in keys]
# Latest versions without a close: no aggregate counts them, but they hide older ones.
UNCLOSED_TABLE = "unclosed_bars"
# Per date, how many current bars carry a volume: lets a later refresh tell
# a zero total from an all-NULL one when it adjusts the market summary.
VOLUME_BARS_TABLE = "market_volume_bars"
# Staged rows that a bucket of symbols holds on average, at most.
BUCKET_ROWS = 2_000_000
# Means depend on the order in which their values are added.
MEANS = ["mean_close", "moving_avg", "pct_return"]
MEAN_TOLERANCE = 1e-9
PARTS_SCHEMA = "table_name string, bucket int, path string, buckets int"


def build_aggregates(current: DataFrame, trend_n: int = 5) -> dict[str, DataFrame]:
    return {
        "market_summary": agg.market_summary(current),
        "weekly_bars": agg.period_bars(current, "week"),
        "monthly_bars": agg.period_bars(current, "month"),
        "yearly_bars": agg.period_bars(current, "year"),
        "symbol_summary": agg.symbol_summary(current),
        "daily_trend": agg.daily_trend(current, trend_n),
    }


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")


class _Refresh:
    """One refresh while it is built: its hidden folder and its final name."""

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self.published = f"{self.root}/refresh-{stamp}"
        self.building = f"{self.root}/_building-{uuid.uuid4().hex}"

    def write(self, tables: dict[str, DataFrame]) -> None:
        run_all([lambda df=df, name=name: self._write(name, df) for name, df in tables.items()])

    def _write(self, name: str, table: DataFrame) -> None:
        # Tables without symbols have a row per date and are one bucket.
        bucket = _bucket(self.buckets) if "symbol" in table.columns else F.lit(0)
        (table.withColumn("bucket", bucket).repartition("bucket")
         .write.mode("error").partitionBy("bucket").parquet(f"{self.building}/{name}"))

    def read(self, name: str) -> DataFrame:
        """A table that this refresh has written, as it stands so far."""
        folder = f"{self.building}/{name}"
        return _read_parts(self.spark, name, [f"{folder}/{part}" for part in list_subfolders(self.spark, folder)
                                              if part.startswith("bucket=")])

    def publish(self, names: list[str], kept: list[tuple] = ()) -> str:
        """List the parts written for ``names`` next to the ``kept`` ones of
        earlier refreshes, and make the folder visible."""
        parts = list(kept)
        for name in names:
            for folder in list_subfolders(self.spark, f"{self.building}/{name}"):
                if folder.startswith("bucket="):
                    parts.append((name, int(folder.split("=")[1]), f"{self.published}/{name}/{folder}", self.buckets))
        if not parts:  # an empty set of tables still has its number of buckets
            parts.append(("", 0, "", self.buckets))
        self.spark.createDataFrame(parts, PARTS_SCHEMA).coalesce(1).write.parquet(f"{self.building}/parts")
        rename(self.spark, self.building, self.published)
        return self.published


def _read_parts(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    if paths:
        return spark.read.parquet(*paths)
    current = spark.createDataFrame([], STAGED_BAR_SCHEMA).select(*CURRENT_COLUMNS)
    empty = build_aggregates(current) | {VOLUME_BARS_TABLE: _volume_bars(current)}
    return spark.createDataFrame([], empty.get(name, current).schema)


def _parts(spark: SparkSession, published: str) -> list[tuple]:
    """A refresh's bucket folders; their number is bounded by the buckets."""
    return [tuple(r) for r in spark.read.schema(PARTS_SCHEMA).parquet(f"{published.rstrip('/')}/parts").collect()]


def published_table(spark: SparkSession, published: str, name: str) -> DataFrame:
    """One table of a published refresh, wherever its buckets lie."""
    return _read_parts(spark, name, [path for table, _, path, _ in _parts(spark, published) if table == name])


def _volume_bars(current: DataFrame) -> DataFrame:
    return current.groupBy("date").agg(F.count("daily_volume").alias("volume_bars"))


def refresh_aggregates(spark: SparkSession, staged: DataFrame, root: str, trend_n: int = 5,
                       buckets: int | None = None) -> str:
    """Write current bars and every aggregate table; returns the published folder."""
    new = _Refresh(spark, root, buckets or 1 + staged.count() // BUCKET_ROWS)
    versions = write_once(latest_versions(staged), f"{new.building}/_versions")
    new.write({"current_bars": versions.filter(has_close()), UNCLOSED_TABLE: versions.filter(~has_close())})
    current = new.read("current_bars")
    new.write(build_aggregates(current, trend_n) | {VOLUME_BARS_TABLE: _volume_bars(current)})
    return new.publish(["current_bars", UNCLOSED_TABLE, *AGGREGATE_TABLES, VOLUME_BARS_TABLE])


def _market_contributions(bars: DataFrame) -> DataFrame:
    """Per date, what a set of symbols' current bars add to the summary."""
    r = F.col("daily_return")
    return (with_symbol_return(bars).groupBy("date")
            .agg(F.count(F.lit(1)).alias("symbols"),
                 F.coalesce(F.sum("daily_volume"), F.lit(0)).alias("volume"),
                 F.count("daily_volume").alias("volume_bars"),
                 count_where(r > 0).alias("rose"),
                 count_where(r < 0).alias("fell"),
                 count_where(r == 0).alias("unchanged"),
                 count_where(r.isNull()).alias("first_bars")))


def _adjusted_market(base: DataFrame, old: DataFrame, fresh: DataFrame) -> DataFrame:
    """The market summary ``base`` less what the bars ``old`` gave it, plus
    what ``fresh`` give, with ``volume_bars``."""
    counts = ["symbols", "volume_bars", "rose", "fell", "unchanged", "first_bars"]
    parts = base.select("date", *counts, F.coalesce(F.col("total_volume"), F.lit(0)).alias("volume"))
    for bars, sign in ((old, -1), (fresh, 1)):
        parts = parts.unionByName(_market_contributions(bars).select(
            "date", *[(F.col(c) * sign).alias(c) for c in [*counts, "volume"]]))
    summed = parts.groupBy("date").agg(*[F.sum(c).cast("bigint").alias(c) for c in [*counts, "volume"]])
    return summed.filter("symbols > 0").withColumn("total_volume", F.when(F.col("volume_bars") > 0, F.col("volume")))


def changed_rows(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of an aggregate table that were inserted, updated or deleted
    between two versions: (table_name, symbol, date, change)."""
    keys = TABLE_KEYS[name]
    values = [c for c in new.columns if c not in keys]
    before, after = (df.select(*keys, F.struct(*values).alias(side)) for df, side in ((old, "_old"), (new, "_new")))

    def same(c: str) -> Column:
        a, b = F.col("_old")[c], F.col("_new")[c]
        if c not in MEANS:
            return a.eqNullSafe(b)
        near = F.abs(a - b) <= MEAN_TOLERANCE * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))

    equal = F.lit(True)
    for c in values:
        equal = equal & same(c)
    change = (F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted")
              .when(~equal, "updated"))
    dated = [k for k in keys if k != "symbol"]
    return (before.join(after, keys, "full").withColumn("change", change).filter("change IS NOT NULL")
            .select(F.lit(name).alias("table_name"),
                    (F.col("symbol") if "symbol" in keys else F.lit(None).cast("string")).alias("symbol"),
                    (F.col(dated[0]) if dated else F.lit(None).cast("date")).alias("date"), "change"))


def refresh_changed(spark: SparkSession, previous: str, batch: DataFrame, root: str, trend_n: int = 5) -> str:
    """Publish what ``refresh_aggregates`` would give after ``batch`` (staged
    rows) was appended to the staging table of the ``previous`` refresh.

    Neither staging nor the buckets without symbols of the batch are read.
    Current bars are chosen among those of the previous refresh and the
    batch; the per-symbol tables follow from them, and the market summary is
    the previous one less the changed symbols' old share plus their new one.
    Applying one batch twice changes nothing.  ``published_changes`` lists the
    aggregate rows that differ from the previous refresh."""
    parts = _parts(spark, previous)
    new = _Refresh(spark, root, parts[0][3])
    keyed = batch.filter(has_bar_key())
    changed = write_once(keyed.select("symbol").distinct(), f"{new.building}/_changed_symbols")
    touched = {r[0] for r in changed.select(_bucket(new.buckets)).distinct().collect()}
    changed = maybe_broadcast(changed, fits_broadcast(changed))
    bucketed = ["current_bars", UNCLOSED_TABLE, *SYMBOL_TABLES]

    def before(name: str) -> DataFrame:
        """A table of the previous refresh, as far as the batch touches it."""
        return _read_parts(spark, name, [path for table, bucket, path, _ in parts
                                         if table == name and (name not in bucketed or bucket in touched)])

    def replaced(name: str, rows: DataFrame) -> DataFrame:
        return before(name).join(changed, "symbol", "left_anti").unionByName(rows)

    old = before("current_bars").join(changed, "symbol", "left_semi")
    known = old.unionByName(before(UNCLOSED_TABLE).join(changed, "symbol", "left_semi"))
    versions = write_once(latest_versions(known.unionByName(keyed.select(*CURRENT_COLUMNS))), f"{new.building}/_versions")
    fresh = versions.filter(has_close())
    rebuilt = build_aggregates(fresh, trend_n)
    base = before("market_summary").join(before(VOLUME_BARS_TABLE), "date")
    market = write_once(_adjusted_market(base, old, fresh), f"{new.building}/_market")
    new.write({name: replaced(name, rebuilt[name]) for name in SYMBOL_TABLES} | {
        "current_bars": replaced("current_bars", fresh),
        UNCLOSED_TABLE: replaced(UNCLOSED_TABLE, versions.filter(~has_close())),
        "market_summary": market.select(*rebuilt["market_summary"].columns),
        VOLUME_BARS_TABLE: market.select("date", "volume_bars")})
    changes = changed_rows("market_summary", before("market_summary"), new.read("market_summary"))
    for name in SYMBOL_TABLES:
        pair = (table.join(changed, "symbol", "left_semi") for table in (before(name), new.read(name)))
        changes = changes.unionByName(changed_rows(name, *pair))
    changes.write.parquet(f"{new.building}/changes")
    kept = [part for part in parts if part[0] in bucketed and part[1] not in touched]
    return new.publish([*bucketed, "market_summary", VOLUME_BARS_TABLE], kept)


def published_changes(spark: SparkSession, published: str) -> DataFrame:
    """The aggregate rows that a refresh for one batch changed."""
    return spark.read.parquet(f"{published.rstrip('/')}/changes")


def latest_refresh(spark: SparkSession, root: str) -> str | None:
    """The newest published refresh under ``root``, if any."""
    names = sorted(n for n in list_subfolders(spark, root) if n.startswith("refresh-"))
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def refresh_manifest(spark: SparkSession, published: str) -> DataFrame:
    """Row count of every table of a published refresh."""
    parts = []
    for name in ["current_bars"] + AGGREGATE_TABLES:
        parts.append(published_table(spark, published, name).groupBy()
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
