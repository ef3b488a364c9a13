"""Writers and readers that share folders: batch ids taken by others, new raw
files, replaced tables, and CSV files read by several tasks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barworks.plans import staging as staging_module
from barworks.plans.incremental import backfill
from barworks.plans.staging import StagingTable
from barworks.schemas import RAW_BAR_SCHEMA
from barworks.sources import tables
from barworks.sources.publish import VersionedTable
from tests.compare import _sort_key, rows_of


def test_backfill_loses_no_batch_to_another_writer(spark, sf_small, tmp_path, monkeypatch):
    lines, base = tables.bar_extracts(spark, sf_small), tables.staged_bars(spark, sf_small)
    staging = StagingTable(spark, str(tmp_path / "staging"), base=base)
    other = StagingTable(spark, str(tmp_path / "staging"), base=base)
    take, free, foreign = staging._take_id, staging.next_batch_id(), []

    def overtaken(folder, batch_id):
        if not foreign:  # another writer takes the id that this batch was to get
            foreign.append(other.append(base.limit(2)))
        return take(folder, batch_id)

    monkeypatch.setattr(staging, "next_batch_id", lambda: free)
    monkeypatch.setattr(staging, "_take_id", overtaken)
    loaded = backfill(spark, lines, staging, str(tmp_path / "work"))
    assert foreign == [free]
    added = staging.appended().filter(F.col("batch_id") != foreign[0])
    key = ["symbol", "date", "daily_close"]
    assert sorted(rows_of(added.select(key)), key=_sort_key) == sorted(rows_of(loaded.select(key)), key=_sort_key)
    count = staging.read().count()
    backfill(spark, lines, staging, str(tmp_path / "work"))
    assert staging.read().count() == count


def test_two_attempts_at_once_append_one_batch(spark, sf_small, tmp_path):
    bars = tables.staged_bars(spark, sf_small).limit(3)
    first, second = (StagingTable(spark, str(tmp_path / "staging")) for _ in range(2))
    write = first._write

    def slow_write(*args):  # the second attempt overtakes the first
        folder = write(*args)
        second.append_once(bars, str(tmp_path / "work"))
        return folder

    first._write = slow_write
    assert first.append_once(bars, str(tmp_path / "work")) == 1
    assert first.read().count() == 3


ODD_FIELDS = ["plain", "two\nlines", 'a "quoted" word', "back\\slash", 'ends with \\"', "", None, " spaces ", "a,b", "\n\n",
              "é" * 50, "carriage\rreturn"]


def test_readers_see_the_old_or_the_new_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.version() == 0
    table.replace(spark.range(3))
    table.replace(table.read().union(spark.range(2)))
    assert table.read().count() == 5
    with pytest.raises(Exception, match="broken"):
        table.replace(spark.range(2).select(F.raise_error(F.lit("broken")).cast("long").alias("id")))
    assert table.read().count() == 5


def test_many_batches_are_committed_without_looking_through_all(spark, tmp_path, monkeypatch):
    rows = spark.range(60).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_BAR_SCHEMA if f.name != "daily_volume"],
        F.col("id").alias("daily_volume"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("loaded_at"),
        (F.col("id") % 20).alias("batch_no"))
    table, listings = StagingTable(spark, str(tmp_path / "staging")), []
    for name in ("find", "list_subfolders"):
        def counted(*args, listing=getattr(staging_module, name)):
            listings.append(args)
            return listing(*args)
        monkeypatch.setattr(staging_module, name, counted)
    assert table.append_batches(rows, list(range(20)), str(tmp_path / "work")) == list(range(1, 21))
    assert len(listings) < 5
    assert table.append_batches(rows, list(range(20)), str(tmp_path / "work")) == []
    assert table.appended().groupBy("batch_id").count().filter("count = 3").count() == 20
