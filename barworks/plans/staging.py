"""The staging table: an append-only Parquet table of raw bars by batch.

Layout: ``<root>/batch_id=<n>/part-*.parquet``.  A batch is written to a
hidden ``_incoming-*`` folder (Spark skips names starting with ``_``) and
then renamed into place, so readers see either the whole batch or none of
it; a failed write leaves only a hidden folder behind.  A staging table can
start from an existing table (``base``), which is never modified.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.schemas import RAW_COLUMNS, STAGED_BAR_SCHEMA
from barworks.sources.publish import find, list_subfolders, path_exists, rename, touch, write_once

# Rows in one file of a batch that is written together with others.
BATCH_FILE_ROWS = 500_000


def write_split(df: DataFrame, outcome, root: str, names: tuple[str, str] = ("passed", "quarantine")) -> dict:
    """Write the rows of ``df`` into two tables with one job.

    ``outcome`` is a boolean column (true for the second name).  The rows
    are evaluated once and written as two partitions of ``root``; returns
    name -> DataFrame, empty (with the right columns) when a side has no
    rows."""
    spark = df.sparkSession
    labelled = df.withColumn("outcome", F.when(outcome, F.lit(names[1])).otherwise(F.lit(names[0])))
    if not path_exists(spark, root):
        # A retry finds the split already published and reuses it.
        incoming = f"{root.rstrip('/')}.incoming-{uuid.uuid4().hex}"
        labelled.write.mode("error").partitionBy("outcome").parquet(incoming)
        rename(spark, incoming, root)
    out = {}
    for name in names:
        path = f"{root.rstrip('/')}/outcome={name}"
        if path_exists(spark, path):
            out[name] = spark.read.parquet(path)
        else:
            out[name] = spark.createDataFrame([], df.schema)
    return out


class StagingTable:
    """Append-only bar staging with all-or-nothing batch commits."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def committed_batches(self) -> list[int]:
        out = []
        for name in list_subfolders(self.spark, self.root):
            if name.startswith("batch_id="):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def appended(self) -> DataFrame:
        if not self.committed_batches():
            return self.spark.createDataFrame([], STAGED_BAR_SCHEMA)
        return self.spark.read.schema(STAGED_BAR_SCHEMA).parquet(self.root).select(*STAGED_BAR_SCHEMA.names)

    def read(self) -> DataFrame:
        added = self.appended()
        if self.base is None:
            return added
        return self.base.select(*STAGED_BAR_SCHEMA.names).unionByName(added)

    def next_batch_id(self) -> int:
        """One more than every batch id in use (base and committed)."""
        return max([self._base_top, *self.committed_batches()]) + 1

    @cached_property
    def _base_top(self) -> int:
        """The largest batch id of the base, which never changes; 0 without one."""
        top = None if self.base is None else self.base.agg(F.max("batch_id")).first()[0]
        return top or 0

    def append(self, bars: DataFrame, batch_id: int | None = None,
               loaded_at: _dt.datetime | None = None) -> int:
        """Append the raw columns of ``bars`` as one new batch, matched by
        name; returns the batch id.  Nothing is visible unless every row was
        written.  A given id that is taken is an error; without one, the
        next free id is used, also when another writer takes ids meanwhile."""
        if batch_id is not None and batch_id in self.committed_batches():
            raise ValueError(f"batch {batch_id} is already committed")
        return self._take_id(self._write(bars, loaded_at), batch_id)

    def append_once(self, bars: DataFrame, work_dir: str, loaded_at: _dt.datetime | None = None) -> int:
        """Append ``bars`` as the one batch of ``work_dir``.

        The work folder holds a token that the committed batch carries too,
        so a retry after a successful append, or a second attempt at the same
        time, finds that batch, appends nothing and returns its id."""
        token = self._token(work_dir)
        return self._commit_once(token, lambda: self._write(bars, loaded_at))

    def _token(self, work_dir: str) -> str:
        path = f"{work_dir.rstrip('/')}/batch_token"
        return write_once(self.spark.range(1).select(F.lit(uuid.uuid4().hex).alias("token")), path).first()[0]

    def _committed(self, token: str) -> int | None:
        found = find(self.spark, f"{self.root}/batch_id=*/_batch-{token}")
        return int(found[0].split("batch_id=")[1].split("/")[0]) if found else None

    def _commit_once(self, token: str, write: Callable[[], str]) -> int:
        """Commit the folder that ``write`` makes unless ``token`` is committed.

        The folder first takes the token's own name, which only one attempt
        can, and then the next free batch id."""
        done = self._committed(token)
        if done is not None:
            return done
        ready = f"{self.root}/_ready-{token}"
        if not path_exists(self.spark, ready):
            incoming = write()
            touch(self.spark, f"{incoming}/_batch-{token}")
            try:
                rename(self.spark, incoming, ready)
            except FileExistsError:
                pass  # another attempt was first
            # It may even have committed, which set the name free again.
            done = self._committed(token)
            if done is not None:
                return done
        try:
            return self._take_id(ready, None)
        except Py4JJavaError:
            done = self._committed(token)
            if done is None:
                raise
            return done

    def _write(self, bars: DataFrame, loaded_at: _dt.datetime | None) -> str:
        """Write the raw columns of ``bars`` into a hidden folder."""
        if loaded_at is None:
            loaded_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        # Through text, so the wall-clock time is kept whatever the session zone.
        stamp = F.lit(loaded_at.isoformat(sep=" ")).cast(T.TimestampNTZType())
        incoming = f"{self.root}/_incoming-{uuid.uuid4().hex}"
        bars.select(*RAW_COLUMNS).withColumn("loaded_at", stamp).write.mode("error").parquet(incoming)
        return incoming

    def _take_id(self, folder: str, batch_id: int | None) -> int:
        """Make a written folder visible under the given or next free id."""
        fixed, batch_id = batch_id is not None, batch_id or self.next_batch_id()
        while True:
            try:
                rename(self.spark, folder, f"{self.root}/batch_id={batch_id}")
                return batch_id
            except FileExistsError:
                if fixed:
                    raise
                batch_id += 1

    def append_batches(self, rows: DataFrame, order: list[int], work_dir: str) -> list[int]:
        """Append many batches with one write job, committing them in order.

        ``rows`` carries ``batch_no`` and ``loaded_at`` next to the raw
        columns.  All batches are written at once into a hidden folder that
        belongs to ``work_dir``; each is then moved from there to the next
        free id in the given order, so batch k is visible before batch k+1.
        A batch can be moved only once: a restart, or another attempt at the
        same time, commits those that are still there, and ids that other
        writers take meanwhile do not matter.  Committing a batch takes the
        same time however many there are.  Returns the ids that this call
        committed, in order."""
        written = f"{self.root}/_batches-{self._token(work_dir)}"
        if not path_exists(self.spark, written):
            # One file for a usual batch; a large one is written by several tasks.
            sizes = rows.groupBy("batch_no").agg(F.ceil(F.count("*") / F.lit(BATCH_FILE_ROWS)).alias("_files"))
            part = F.pmod(F.xxhash64("symbol", "date"), F.col("_files"))
            incoming = f"{self.root}/_incoming-{uuid.uuid4().hex}"
            (rows.join(F.broadcast(sizes), "batch_no").repartition("batch_no", part)
             .select(*RAW_COLUMNS, "loaded_at", "batch_no")
             .write.mode("error").partitionBy("batch_no").parquet(incoming))
            try:
                rename(self.spark, incoming, written)
            except FileExistsError:
                pass  # another attempt was first
        waiting, ids, free = set(list_subfolders(self.spark, written)), [], self.next_batch_id()
        for folder in [f"batch_no={b}" for b in order]:
            while folder in waiting:
                try:
                    ids.append(self._take_id(f"{written}/{folder}", free))
                    waiting.remove(folder)
                except FileExistsError:
                    pass  # another writer took this id
                except (FileNotFoundError, Py4JJavaError):
                    if path_exists(self.spark, f"{written}/{folder}"):
                        raise
                    break  # another attempt committed the batch
                free += 1
        return ids

    def batch(self, batch_id: int) -> DataFrame:
        return self.read().filter(F.col("batch_id") == F.lit(batch_id))
