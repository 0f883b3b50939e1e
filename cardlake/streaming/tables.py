"""Versioned tables written one version per batch.

Without a transactional table format, a table that is merged batch by batch
is kept as a folder of versions.  Version ``n`` is written to its own folder
``v=<n>-<attempt>`` and counts once Spark's job commit has written its
``_SUCCESS`` marker.  Writing version ``n`` again when a committed copy
exists does nothing, which makes replaying a micro-batch after a failure a
no-op; an attempt that died before committing is ignored by readers.  No
file is ever deleted.

Two read models sit on top:

* ``KeyedChangelog``: each version holds the rows one batch changed; the
  table is the latest row per key over all versions (merge on read).  A
  batch costs a write proportional to the batch, not to the table.  Versions are
  folded in levels: every ``FOLD`` versions into one run, every ``FOLD`` runs into a
  longer one.  A fold reads and writes only the keys that changed in its versions,
  so a row is rewritten once for each level, and readers open fewer than ``FOLD``
  folders of each.
* ``Snapshots``: each version is the whole table; the newest version is
  current.  Suited to small tables.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.dedupe import latest_per_key

VERSION = "__version"
FOLD = 50
_FOLDER = re.compile(r"^(?:v=(\d+)|run=(\d+)-(\d+))-[0-9a-f]+$")


class Run(NamedTuple):
    """A folder with the changes of the versions ``first`` to ``last``."""

    first: int
    last: int
    path: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class VersionedTable:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _runs(self, spark: SparkSession) -> list[Run]:
        """All folders by their names, finished or not, in one listing."""
        fs, root = _fs(spark, self.root)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        found = [(name, _FOLDER.match(name)) for name in names]
        return sorted(Run(int(m[1] or m[2] or 0), int(m[1] or m[3] or 0), f"{self.root}/{name}") for name, m in found if m)

    def _finished(self, spark: SparkSession, run: Run) -> bool:
        fs, marker = _fs(spark, f"{run.path}/_SUCCESS")
        return fs.exists(marker)

    def has(self, spark: SparkSession, first: int, last: int | None = None) -> bool:
        """Whether a version, or a run of exactly these versions, is committed."""
        wanted = (first, first if last is None else last)
        return any(run[:2] == wanted and self._finished(spark, run) for run in self._runs(spark))

    def committed(self, spark: SparkSession) -> dict[int, str]:
        """Committed versions: number -> folder (one folder per number)."""
        found: dict[int, str] = {}
        for run in self._runs(spark):
            if run.first == run.last and run.first not in found and self._finished(spark, run):
                found[run.first] = run.path
        return found

    def pieces(self, spark: SparkSession, first: int = 0, last: int | None = None) -> list[Run]:
        """The fewest committed folders that together hold each version from
        ``first`` to ``last`` once.  Only folders that may be used are looked into."""
        inside = [run for run in self._runs(spark) if run.first >= first and (last is None or run.last <= last)]
        chosen: list[Run] = []
        for run in sorted(inside, key=lambda run: run.first - run.last):
            if all(run.last < other.first or run.first > other.last for other in chosen) and self._finished(spark, run):
                chosen.append(run)
        return chosen

    def write_version(self, df: DataFrame, version: int, partition_by: Sequence[str] = ()) -> bool:
        """Write ``df`` as version ``version``; False when it was already committed."""
        spark = df.sparkSession
        if self.has(spark, version):
            return False
        fs, sink_log = _fs(spark, f"{self.root}/_spark_metadata")
        if fs.exists(sink_log):
            raise ValueError(f"{self.root} was written by Spark's file sink, whose log would hide new versions")
        folder = f"{self.root}/v={version:012d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return True

    def read(self, spark: SparkSession, schema, upto: int | None = None, first: int = 0) -> DataFrame:
        """The rows of every committed version from ``first`` to ``upto``, in one scan,
        with a ``__version`` column (of a folded row, the last version of its run)."""
        folders = [run.path for run in self.pieces(spark, first, upto)]
        if not folders:
            return spark.createDataFrame([], schema).withColumn(VERSION, F.lit(0).cast("long"))
        rows = spark.read.schema(schema).parquet(*folders)
        version = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:v=|run=\d+-)(\d+)-[0-9a-f]+/", 1)
        return rows.withColumn(VERSION, version.cast("long"))

    def latest(self, spark: SparkSession) -> Run | None:
        """The newest committed version."""
        single = (run for run in reversed(self._runs(spark)) if run.first == run.last)
        return next((run for run in single if self._finished(spark, run)), None)


class KeyedChangelog(VersionedTable):
    """Rows changed per batch; the table is the latest row per key."""

    def __init__(self, root: str, keys: Sequence[str], ts: str, tiebreak: Sequence[str] = ()):
        super().__init__(root)
        self.keys, self.ts, self.tiebreak = list(keys), ts, list(tiebreak)

    def reduce(self, rows: DataFrame) -> DataFrame:
        """Keep one row per key of a batch before writing it."""
        return latest_per_key(rows, self.keys, self.ts, self.tiebreak)

    def merge(self, rows: DataFrame, version: int, schema=None, fold: int = FOLD) -> bool:
        """Write a batch's rows as ``version``; False if it was there already.  With
        a ``schema``, also fold the levels that this version completes."""
        written = self.write_version(self.reduce(rows), version)
        size = fold
        while schema is not None and (version + 1) % size == 0:
            self.compact(rows.sparkSession, schema, version + 1 - size, version)
            size *= fold
        return written

    def current(self, spark: SparkSession, schema, upto: int | None = None, first: int = 0) -> DataFrame:
        versions = self.read(spark, schema, upto, first)
        return latest_per_key(versions, self.keys, self.ts, self.tiebreak).drop(VERSION)

    def compact(self, spark: SparkSession, schema, first: int = 0, last: int | None = None) -> bool:
        """Fold the versions from ``first`` to ``last`` (by default all) into one
        run; False when there is nothing to fold."""
        if last is None:
            newest = self.latest(spark)
            last = newest.last if newest else -1
        if last <= first or self.has(spark, first, last):
            return False
        run = f"{self.root}/run={first:012d}-{last:012d}-{uuid.uuid4().hex[:12]}"
        self.current(spark, schema, last, first).write.mode("errorifexists").parquet(run)
        return True


class Snapshots(VersionedTable):
    """Each version is the whole table; the newest is current."""

    def current(self, spark: SparkSession, schema) -> DataFrame:
        newest = self.latest(spark)
        if newest is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(newest.path)
