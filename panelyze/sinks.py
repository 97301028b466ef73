"""Writing tables safely: load-once, growing, dated, versioned and bucketed tables.

Paths go through the Hadoop FileSystem of the session, so the same code works
on HDFS, object stores and local disks. Nothing here deletes data it was given.

Every write goes to a new folder of its own, and a small file ``commit-N``, written
last, names the folders that count. So nothing is renamed, which object stores cannot do
in one step, and a stopped write leaves a folder that no reader ever looks at. Writing
version N again after a failure is idempotent, which is what micro-batch and resumable
jobs need for exactly-once results.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write."""
    return exists(spark, path.rstrip("/") + "/" + SUCCESS)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a pointer) through the Hadoop API."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def load_once(df: DataFrame, path: str, partition_by: list[str] | None = None, gather: bool = True) -> bool:
    """Store ``df`` as the table at ``path`` unless one is there already.

    Returns True when it wrote, False when it skipped (and logs the skip). A load that
    was stopped half-way does not count as a table.
    """
    table = VersionedTable(df.sparkSession, path)
    if table.latest_version() is not None:
        log.warning("table %s already present; load skipped", path)
        return False
    table.write(df, 1, partition_by, gather)
    return True


def move_aside(spark: SparkSession, path: str, parking: str) -> bool:
    """Rename ``path`` to ``parking`` if it exists; used to replace a folder
    without deleting what was in it."""
    fs, src = _fs(spark, path)
    if not fs.exists(src):
        return False
    _, dst = _fs(spark, parking)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {path} aside to {parking}")
    return True


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the actions run inside the block, then restore them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_tasks(spark: SparkSession, wanted: int) -> int:
    """Number of write tasks for ``wanted`` output groups: one per group, at most
    the session's shuffle partition count."""
    try:
        limit = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        limit = spark.sparkContext.defaultParallelism
    return max(1, min(wanted, limit))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


class VersionedTable:
    """A table kept as a series of complete versions under one folder.

    Each attempt to write version N goes to its own folder; the file
    ``commit-N`` then names the attempt that won. A crashed attempt leaves an
    unreferenced folder and is simply written again; nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        # A file without content is one that a stopped writer had only opened.
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile() and s.getLen() > 0]
        return sorted(int(n.split("-", 1)[1]) for n in names if n.startswith("commit-"))

    def latest_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def location(self, version: int) -> str:
        folder = read_text(self.spark, f"{self.path}/commit-{version:08d}").strip()
        return f"{self.path}/{folder}"

    def read(self, version: int | None = None, schema=None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.location(version))

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None, gather: bool = True) -> None:
        """Write ``df`` as ``version`` and commit it. A version that is already
        committed stays as it is, so replaying a step changes nothing."""
        if version in self.versions():
            return
        folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        _write(df, f"{self.path}/{folder}", partition_by, gather)
        self.commit(version, folder)

    def commit(self, version: int, text: str) -> None:
        write_file(self.spark, f"{self.path}/commit-{version:08d}", text)


def _write(df: DataFrame, path: str, partition_by: list[str] | None, gather: bool = True) -> None:
    """Write to a new folder. Rows of one partition value are gathered first, so that each
    gets a few well-sized files; adaptive execution splits a skewed value over tasks. Without
    ``gather`` every task writes its own files, which suits large tasks with few values."""
    if partition_by and gather:
        df = df.hint("rebalance", *partition_by)
    write_folders(df, path, partition_by or [])


def write_folders(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write to a new folder with one below it for each partition value. A task holds files of
    several values open at once, where Spark would otherwise sort all its rows first. Tables of
    single values take up much of the disk, so files are packed tighter than by default."""
    with session_conf(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "8"}):
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path, compression="zstd")


class GrowingTable(VersionedTable):
    """A table of deliveries (pages, files, archives) that stores each of them once.

    Every batch holds the rows of the deliveries that no batch before it had, together
    with their keys; both count from the same commit. Deliveries that give no rows are
    remembered too and never opened again.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        super().__init__(spark, path)
        self.key = key

    def _batches(self, part: str, schema: T.StructType, versions: list[int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.path}/{part}/batch=" + read_text(self.spark, f"{self.path}/commit-{v:08d}") for v in versions]
        full = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
        return self.spark.read.schema(full).option("basePath", f"{self.path}/{part}").parquet(*folders).select(*schema.names)

    def add(self, deliveries: DataFrame, rows_of: Callable[[DataFrame], DataFrame], partition_by: list[str] | None = None,
            gather: bool = True) -> bool:
        """Store ``rows_of`` the deliveries that are new. Returns False, and writes
        nothing, if there are none. ``deliveries`` is one listing of its files, so what
        lands meanwhile is left to the next run as a whole."""
        versions, fresh = self.versions(), deliveries
        if versions:
            held = self._batches("keys", deliveries.select(*self.key).schema, versions)
            fresh = deliveries.join(held, self.key, "left_anti")
        if fresh.select(*self.key).isEmpty():
            log.warning("nothing new for table %s; load skipped", self.path)
            return False
        batch = f"{(versions or [0])[-1] + 1:08d}-{uuid.uuid4().hex[:12]}"
        _write(rows_of(fresh), f"{self.path}/rows/batch={batch}", partition_by, gather)
        _write(fresh.select(*self.key).distinct(), f"{self.path}/keys/batch={batch}", None)
        self.commit((versions or [0])[-1] + 1, batch)
        return True

    def rows(self, schema: T.StructType, versions: list[int] | None = None) -> DataFrame:
        """The rows of all batches, or of some; none if nothing was stored yet."""
        return self._batches("rows", schema, self.versions() if versions is None else versions)


class DatedTable(VersionedTable):
    """A table with a folder per date. Writing some dates anew leaves the folders of all
    others as they are."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column

    def _folders(self) -> dict[str, str]:
        version = self.latest_version()
        return json.loads(read_text(self.spark, f"{self.path}/commit-{version:08d}")) if version else {}

    def replace(self, df: DataFrame, dates: list[dt.date]) -> None:
        """Store ``df``, whose rows all belong to ``dates``, in place of what these held."""
        attempt = f"attempt={uuid.uuid4().hex[:12]}"
        _write(df, f"{self.path}/{attempt}", [self.column])
        written = {name.partition("=")[2] for name in list_subdirs(self.spark, f"{self.path}/{attempt}") if "=" in name}
        folders = self._folders() | {date.isoformat(): attempt if date.isoformat() in written else "" for date in dates}
        self.commit((self.latest_version() or 0) + 1, json.dumps(folders))

    def rows(self, schema: T.StructType) -> DataFrame:
        """The rows of all dates."""
        folders = [f"{self.path}/{attempt}/{self.column}={date}" for date, attempt in self._folders().items() if attempt]
        if not folders:
            return self.spark.createDataFrame([], schema)
        full = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])
        return self.spark.read.schema(full).option("basePath", self.path).parquet(*folders).select(*schema.names)


class BucketedTable(VersionedTable):
    """A versioned table split into hash buckets of its key, where a merge
    rewrites only the buckets its incoming rows fall into.

    A version's commit file is a manifest naming one folder per bucket; buckets
    a merge does not touch keep the folder of the previous version, so a small
    micro-batch rewrites a few buckets, not the whole table. Folders are never deleted or rewritten in place.
    """

    BUCKET = "_bucket"
    PART = "_part"

    def __init__(self, spark: SparkSession, path: str, key: list[str], buckets: int = 64):
        super().__init__(spark, path)
        self.key = key
        self.buckets = buckets

    def bucket_of(self, df: DataFrame) -> DataFrame:
        from pyspark.sql import functions as F
        return df.withColumn(self.BUCKET, F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))

    def _parts(self) -> int:
        """A multiple of the number of buckets, so that each part lies in one bucket."""
        return self.buckets * max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self.buckets)

    def part_of(self, df: DataFrame) -> DataFrame:
        """Number the parts of buckets that rows fall into. Rows that keep this column through
        ``deal`` and a grouping by it are written where they are, without being sent again."""
        from pyspark.sql import functions as F
        return df.withColumn(self.PART, F.pmod(F.xxhash64(*self.key), F.lit(self._parts())).cast("int"))

    def deal(self, df: DataFrame) -> DataFrame:
        """Send each part to a task of its own."""
        from pyspark.sql import functions as F
        return df.repartitionById(self._parts(), F.col(self.PART))

    def manifest(self, version: int) -> dict[int, str]:
        text = read_text(self.spark, f"{self.path}/commit-{version:08d}").strip()
        return {int(k): v for k, v in json.loads(text).items()}

    def read(self, version: int | None = None, schema=None, buckets: list[int] | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        folders = self.manifest(version)
        chosen = [folders[b] for b in sorted(folders) if buckets is None or b in buckets]
        if not chosen:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*chosen)

    def merge(self, incoming: DataFrame, merge_fn, version: int, schema) -> None:
        """Commit ``version``: for every bucket the incoming rows touch, the result
        of ``merge_fn(stored rows of those buckets, incoming rows)``; other
        buckets carry over. A committed version is left as it is. ``incoming`` has one
        row per key, so the first version holds its rows as they are."""
        if version in self.versions():
            return
        earlier = [v for v in self.versions() if v < version]
        attempt = f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        if not earlier:
            self._write_buckets(self.bucket_of(incoming), attempt, self.buckets)
            self._commit_buckets(version, self._written(attempt))
            return
        from pyspark import StorageLevel
        # The incoming rows are used twice (bucket list, then merge); keep them
        # rather than computing them again. Lost blocks are rebuilt from lineage.
        tagged = self.bucket_of(incoming).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Only bucket numbers reach the driver, at most ``buckets`` of them.
            touched = sorted(r[0] for r in tagged.select(self.BUCKET).distinct().collect())
            stored = self.read(earlier[-1], schema, touched)
            if stored is None:
                stored = self.spark.createDataFrame([], schema)
            self._write_buckets(self.bucket_of(merge_fn(stored, tagged.drop(self.BUCKET, self.PART))), attempt, len(touched))
        finally:
            tagged.unpersist()
        others = {b: folder for b, folder in self.manifest(earlier[-1]).items() if b not in touched}
        self._commit_buckets(version, others | self._written(attempt))

    def _written(self, attempt: str) -> dict[int, str]:
        """The folders of the buckets that got rows; a merge may leave none in a bucket."""
        names = [name for name in list_subdirs(self.spark, attempt) if name.startswith(f"{self.BUCKET}=")]
        return {int(name.partition("=")[2]): f"{attempt}/{name}" for name in names}

    def _write_buckets(self, rows: DataFrame, attempt: str, count: int) -> None:
        """One write task per bucket (up to the shuffle partition count), so bucket files
        are written in parallel. Coalescing is off for this write: it would fold a small
        merge into one task that writes every bucket file in turn. Skew splitting stays on,
        so a bucket holding much of the table is still written by many tasks. Rows dealt by
        ``deal`` stay in their tasks."""
        if self.PART in rows.columns:
            write_folders(rows.drop(self.PART), attempt, [self.BUCKET])
            return
        with session_conf(self.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            write_folders(rows.hint("rebalance", write_tasks(self.spark, count), self.BUCKET), attempt, [self.BUCKET])

    def _commit_buckets(self, version: int, folders: dict[int, str]) -> None:
        self.commit(version, json.dumps({str(k): v for k, v in folders.items()}))
