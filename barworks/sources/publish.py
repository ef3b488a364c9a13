"""Publishing folders without deleting anything.

Writers never overwrite in place: Spark's overwrite mode deletes the
target's old files first, and a failed write then leaves nothing behind.
Instead a result is written to a fresh sibling folder and renamed into
place; a folder it replaces is renamed aside and kept.  Paths are Hadoop
paths, so this works on any file system Spark writes to.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Callable
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Hadoop's Path; finding a class takes longer than most calls to it."""
    return jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    p = _path_class(spark.sparkContext._jvm)(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Give ``src`` the name ``dst``; FileExistsError if that is taken.

    The file system must rename folders in one step, as HDFS and local disks
    do and plain object stores do not."""
    fs, s = _fs(spark, src)
    if fs.getScheme() == "file" and os.path.exists(local := s.toUri().getPath()):
        _rename_local(local, _path_class(spark.sparkContext._jvm)(dst).toUri().getPath())
        return
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    # FileSystem.rename would move the folder into an existing one instead.
    context = hadoop.FileContext.getFileContext(fs.makeQualified(d).toUri(), sc._jsc.hadoopConfiguration())
    no_options = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(s), fs.makeQualified(d), no_options)
    except Py4JJavaError as error:
        if fs.exists(d):
            raise FileExistsError(dst) from error
        raise


def _rename_local(src: str, dst: str) -> None:
    """Rename a folder or file on a local disk in one step.

    Hadoop starts several processes for each rename there, which counts when
    thousands of batches are published.  Like Hadoop's, it takes a file's
    checksum along."""
    if os.path.lexists(dst):
        raise FileExistsError(dst)
    os.makedirs(os.path.dirname(dst), exist_ok=True)
    try:
        os.rename(src, dst)
    except OSError as error:
        if os.path.lexists(dst):
            raise FileExistsError(dst) from error
        raise
    sums = [os.path.join(os.path.dirname(p), f".{os.path.basename(p)}.crc") for p in (src, dst)]
    if os.path.isfile(sums[0]):
        os.rename(*sums)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _fs(spark, path)
    fs.create(p).close()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    fs, p = _fs(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def publish_replacing(spark: SparkSession, write: Callable[[str], None], target: str) -> None:
    """Write with ``write(folder)`` into a fresh folder, then make it
    ``target``.  An existing ``target`` is renamed aside to
    ``<target>.replaced-<time>`` and kept."""
    target = target.rstrip("/")
    incoming = f"{target}.incoming-{uuid.uuid4().hex}"
    write(incoming)
    if path_exists(spark, target):
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        rename(spark, target, f"{target}.replaced-{stamp}")
    rename(spark, incoming, target)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` unless a previous attempt already
    published it there; returns the published copy.  A retry therefore
    reuses the first result instead of recomputing it."""
    spark = df.sparkSession
    path = path.rstrip("/")
    if not path_exists(spark, path):
        incoming = f"{path}.incoming-{uuid.uuid4().hex}"
        df.write.mode("error").parquet(incoming)
        try:
            rename(spark, incoming, path)
        except FileExistsError:
            pass  # another attempt published it meanwhile
    return spark.read.parquet(path)


class VersionedTable:
    """A table that is replaced as a whole.

    Its versions are the folders ``version-<n>``, and the largest number is
    the table.  A version gets its name in one step when all its rows are
    written, so readers see the old rows or the new ones.  Older versions stay
    for those who still read them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def version(self) -> int:
        """The number of the current version; 0 before the first."""
        return max((int(name.split("-")[1]) for name in list_subfolders(self.spark, self.root)
                    if name.startswith("version-")), default=0)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/version-{self.version()}")

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` and make it the table; it may read the version before.
        FileExistsError if another writer replaced that meanwhile."""
        number = self.version() + 1
        incoming = f"{self.root}/_incoming-{uuid.uuid4().hex}"
        df.write.mode("error").parquet(incoming)
        rename(self.spark, incoming, f"{self.root}/version-{number}")
        return number
