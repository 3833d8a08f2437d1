"""A folder of versioned Parquet tables with all-or-nothing runs.

Plain Parquet has no transactions, so a table here is a directory of
immutable versions `v=<n>.run=<id>`. A run writes new versions of the tables
it changes and then creates one marker file `_commits/run=<id>`. Readers take,
per table, the greatest version whose run has a marker and whose Spark job
finished (`_SUCCESS`). A run that dies before its marker therefore leaves
every table, and so every high-water mark, exactly as before, and a retry
simply writes higher versions. Nothing is rewritten in place or deleted.

Append-only raw tables are directories of load runs `load_run=<id>`. Writing
a run overwrites only that run's directory, so a replayed or retried run
replaces its own rows instead of adding them twice.

Large tables can be date-partitioned: a version then holds only the
partitions its run rewrote, plus a small manifest naming, for every
partition of the table, the version folder that holds it (earlier versions'
folders are immutable, so they are referenced, not copied) and the table's
high-water mark. An incremental run therefore rewrites the dates it touches,
not the table.

Paths go through Hadoop's FileSystem, so the same code serves a local
folder, HDFS or an object store with a Hadoop connector.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_DIR = re.compile(r"^v=(\d+)\.run=(\d+)$")
_RUN_DIR = re.compile(r"^load_run=(\d+)$")
COMMITS = "_commits"
MANIFEST = "_manifest.json"


class TableStore:
    """Versioned core tables and run-partitioned raw tables under `root`."""

    def __init__(self, spark: SparkSession, root: str, pending: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pending = pending

    def including(self, run_id: int) -> TableStore:
        """The store as it will be once `run_id` commits; others still see it without."""
        return TableStore(self.spark, self.root, run_id)

    # ---------------------------------------------------------------- paths
    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _fs(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _children(self, *parts: str) -> list[str]:
        fs, path = self._fs(), self._path(*parts)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path)]

    def _done(self, *parts: str) -> bool:
        return bool(self._fs().exists(self._path(*parts, "_SUCCESS")))

    def ensure_folder(self, *parts: str) -> None:
        self._fs().mkdirs(self._path(*parts))

    def path_of(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def full_path(self, *parts: str) -> str:
        """A path with its file system, as catalogs show it."""
        return self._fs().makeQualified(self._path(*parts)).toString()

    def read_json(self, *parts: str) -> dict | None:
        """A small JSON file of the store, None if there is none."""
        fs, file = self._fs(), self._path(*parts)
        if not fs.exists(file):
            return None
        stream = fs.open(file)
        try:
            java = self.spark._jvm.java
            reader = java.io.BufferedReader(java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads("\n".join(iter(reader.readLine, None)))
        finally:
            stream.close()

    def write_json(self, content: dict | None, *parts: str) -> None:
        out = self._fs().create(self._path(*parts), True)
        try:
            out.write(bytearray(json.dumps(content), "utf-8"))
        finally:
            out.close()

    # ------------------------------------------------------------------ runs
    def committed_runs(self) -> set[int]:
        committed = {int(c.split("=", 1)[1]) for c in self._children(COMMITS) if c.startswith("run=")}
        return committed if self.pending is None else committed | {self.pending}

    def commit(self, run_id: int) -> None:
        """Make every version written by `run_id` visible at once."""
        fs = self._fs()
        marker = self._path(COMMITS, f"run={run_id}")
        if fs.exists(marker):
            return
        fs.mkdirs(self._path(COMMITS))
        fs.create(marker, False).close()

    # ------------------------------------------------------- versioned tables
    def _versions(self, name: str) -> list[tuple[int, int, str]]:
        out = []
        for child in self._children(name):
            m = _VERSION_DIR.match(child)
            if m:
                out.append((int(m.group(1)), int(m.group(2)), child))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        """Folder of the table's current version, None if it has none.

        A version is current once its run committed and its write finished
        (Spark's `_SUCCESS`, or the manifest of a partitioned version).
        """
        committed = self.committed_runs()
        fs = self._fs()
        for _, run, child in reversed(self._versions(name)):
            if run in committed and (self._done(name, child) and (
                    not self._is_partitioned_folder(name, child) or fs.exists(self._path(name, child, MANIFEST)))):
                return self.path_of(name, child)
        return None

    def _is_partitioned_folder(self, name: str, child: str) -> bool:
        return any("=" in c for c in self._children(name, child) if not c.startswith("_"))

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of a table; an empty frame of `schema` if it has none."""
        path = self.current_path(name)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        if self.manifest(name) is not None:
            return self.read_partitions(name, schema or self.spark.read.parquet(path).schema)
        return self.spark.read.parquet(path)

    def write_version(self, name: str, run_id: int, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write `df` as the table's next version; it is visible once `run_id` commits."""
        taken = self._versions(name)
        number = (taken[-1][0] + 1) if taken else 1
        path = self.path_of(name, f"v={number}.run={run_id}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        _micros_timestamps(self.spark)
        writer.parquet(path)
        return path

    # --------------------------------------------------- partitioned versions
    def manifest(self, name: str) -> dict | None:
        """The current version's manifest of a partitioned table, None if it has none."""
        path = self.current_path(name)
        if path is None:
            return None
        return self.read_json(name, path.rsplit("/", 1)[1], MANIFEST)

    def read_partitions(self, name: str, schema: T.StructType, values: list[str] | None = None) -> DataFrame:
        """Rows of a partitioned table, all partitions or only `values` (partition folder names)."""
        m = self.manifest(name)
        if m is None:
            return self.spark.createDataFrame([], schema)
        parts = m["partitions"]
        wanted = parts if values is None else {v: parts[v] for v in values if v in parts}
        if not wanted:
            return self.spark.createDataFrame([], schema)
        paths = [self.path_of(name, rel) for rel in wanted.values()]
        return self.spark.read.schema(schema).parquet(*paths)

    def write_partitioned_version(
        self,
        name: str,
        run_id: int,
        rows: DataFrame,
        partition_col: str,
        replaced: list[str] | None,
    ) -> str:
        """Write `rows` (with `partition_col`) as the table's next version.

        `replaced` lists the partition folder names the rows replace; every
        other partition of the current version is kept by reference. None
        replaces the whole table. A replaced partition with no new rows
        disappears, so a row that moved leaves no stale copy behind. The
        table's mark is the greatest `_loaded_at` it holds.
        """
        kept_from = (self.manifest(name) or {}) if replaced is not None else {}
        previous = kept_from.get("partitions", {})
        taken = self._versions(name)
        number = (taken[-1][0] + 1) if taken else 1
        folder = f"v={number}.run={run_id}"
        path = self.path_of(name, folder)
        _micros_timestamps(self.spark)
        # Range-partition on the partition column (then the rest of the row) so
        # each task writes files for one or two partitions, and a large
        # partition is still split over several tasks.
        spread = rows.repartitionByRange(partition_col, *[c for c in rows.columns if c != partition_col][:2])
        spread.write.mode("errorifexists").partitionBy(partition_col).parquet(path)
        written = [c for c in self._children(name, folder) if c.startswith(f"{partition_col}=")]
        keep = {k: v for k, v in previous.items() if k not in set(replaced or [])}
        keep.update({c: f"{folder}/{c}" for c in written})
        newest = self.spark.read.schema(rows.schema).parquet(path).agg(F.max(F.unix_micros("_loaded_at"))).first()[0]
        mark_micros = max((m for m in (newest, kept_from.get("mark_micros")) if m is not None), default=None)
        manifest = {"partition_col": partition_col, "partitions": dict(sorted(keep.items())), "mark_micros": mark_micros}
        self.write_json(manifest, name, folder, MANIFEST)
        return path

    # ------------------------------------------------------ run-partitioned raw
    def append_run(self, name: str, run_id: int, df: DataFrame) -> None:
        """Write one load run of a raw table, replacing that run if it was written before."""
        _micros_timestamps(self.spark)
        df.write.mode("overwrite").parquet(self.path_of(name, f"load_run={run_id}"))

    def raw_runs(self, name: str) -> list[int]:
        """Load runs of a raw table whose write finished."""
        runs = []
        for child in self._children(name):
            m = _RUN_DIR.match(child)
            if m and self._done(name, child):
                runs.append(int(m.group(1)))
        return sorted(runs)

    def read_raw(self, name: str, schema: T.StructType, without: set[int] = frozenset()) -> DataFrame:
        """All finished load runs of a raw table (an empty frame if none), but for those in `without`."""
        runs = [run for run in self.raw_runs(name) if run not in without]
        if not runs:
            return self.spark.createDataFrame([], schema)
        paths = [self.path_of(name, f"load_run={r}") for r in runs]
        reader = self.spark.read.schema(schema).option("basePath", self.path_of(name))
        return reader.parquet(*paths).select(*schema.fieldNames())


def _micros_timestamps(spark: SparkSession) -> None:
    """Store timestamps as INT64 microseconds so Parquet statistics can skip
    row groups on load-time filters."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
