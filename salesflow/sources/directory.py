"""Reading an inbox folder of CSV files into the inbox relations, and moving files out of it.

The folder is listed through Hadoop's file system, which shows every file:
also empty ones and names that start with `_` or `.`, which Spark's own
listings leave out. Lines come from the `text` source split on `\\n` only (a
carriage return stays on its line, as the parser expects). As that source skips
hidden names too, such files are read from a copy under another name.
A line's number is its file's lines before its split (a small table with one
row per split, prefixed per file) plus its position inside the split, taken
from `monotonically_increasing_id`, which numbers the rows a task reads
consecutively. No step gathers a whole file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.session import work_folder


def _folder(spark: SparkSession, folder: str):
    """A folder's Hadoop path and file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, folder: str) -> dict[str, tuple[int, int]]:
    """Size and modification time in milliseconds of every file directly in `folder`, by name."""
    path, fs = _folder(spark, folder)
    return {s.getPath().getName(): (s.getLen(), s.getModificationTime()) for s in fs.listStatus(path) if s.isFile()}


def list_inbox_directory(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, size_bytes, modified_at) of every file directly in `folder`."""
    rows = [(name, size, modified) for name, (size, modified) in list_files(spark, folder).items()]
    listing = spark.createDataFrame(rows, "file_name string, size_bytes bigint, modified bigint")
    return listing.select("file_name", "size_bytes", F.timestamp_millis("modified").alias("modified_at"))


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(folder)
    rows = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
    )
    blocks = rows.groupBy("__path", "__block").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    numbered = rows.join(blocks.select("__path", "__block", "__before", "__first"), ["__path", "__block"])
    name = F.regexp_extract(F.url_decode(F.replace(F.col("__path"), F.lit("+"), F.lit("%2B"))), r"([^/]+)$", 1)
    return numbered.select(
        name.alias("file_name"),
        (F.col("__before") + F.col("__id") - F.col("__first") + 1).alias("line_no"),
        "line",
    )


def read_inbox_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of every file directly in `folder`."""
    lines = _read_lines(spark, folder)
    hidden = sorted(name for name in list_files(spark, folder) if name.startswith(("_", ".")))
    if not hidden:
        return lines
    source, fs = _folder(spark, folder)
    target, target_fs = _folder(spark, work_folder(spark, "hidden-files"))
    new_path, copy = spark._jvm.org.apache.hadoop.fs.Path, spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    target_fs.mkdirs(target)
    for k, name in enumerate(hidden):
        copy(fs, new_path(source, name), target_fs, new_path(target, f"copy-{k}"), False, spark._jsc.hadoopConfiguration())
    names = spark.createDataFrame([(f"copy-{k}", name) for k, name in enumerate(hidden)], "copy string, original string")
    copies = _read_lines(spark, target.toString()).join(names, F.col("file_name") == F.col("copy"))
    return lines.unionByName(copies.select(F.col("original").alias("file_name"), "line_no", "line"))


def read_inbox_directory(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The inbox relations (files, lines) of a folder of CSV files."""
    return list_inbox_directory(spark, folder), read_inbox_lines(spark, folder)


def archive_files(spark: SparkSession, folder: str, processed: str, names: list[str]) -> list[str]:
    """Move the named files from the inbox folder into `processed`; returns those moved.

    Called only after a load's rows are written, so a crash before this step
    leaves the files in place to be loaded again (the core upsert absorbs the
    repeat). Files are moved, never deleted; an existing file of the same
    name in `processed` is kept and the inbox file gets a numbered name.
    """
    source, fs = _folder(spark, folder)
    target, _ = _folder(spark, processed)
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(target)
    moved = []
    for name in names:
        old, new, n = path(source, name), path(target, name), 0
        while fs.exists(new):
            n += 1
            new = path(target, f"{name}.{n}")
        if fs.exists(old) and fs.rename(old, new):
            moved.append(name)
    return moved
