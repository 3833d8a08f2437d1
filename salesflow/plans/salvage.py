"""Getting the good records out of inbox files that fail to load.

One broken record keeps a whole file from loading. Here its other records are
appended to the raw tables and the broken ones are set aside line by line, as
received, for repair. Only then does the file leave the inbox.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.materialize import CheckpointTables, keep_as_is
from salesflow.plans import runs, views
from salesflow.plans.ingest import with_lineage
from salesflow.schemas import RAW_SALES_COLUMNS, RAW_STORES_COLUMNS
from salesflow.sources.inbox import bind_fields, read_records

QUARANTINE = "quarantined_lines"
QUARANTINE_SCHEMA = "file_name string, entity string, record_no bigint, line_no bigint, line string"
REPORT_SCHEMA = "file_name string, entity string, record_no bigint, field_count int, outcome string"


class Salvage(NamedTuple):
    """files: names of the failed files; loaded: their good records, bound to columns;
    quarantined: the lines of their broken records; report: one row per data record."""

    files: DataFrame
    loaded: DataFrame
    quarantined: DataFrame
    report: DataFrame


def salvage_records(files: DataFrame, lines: DataFrame, keep: Callable[[DataFrame], DataFrame] = keep_as_is) -> Salvage:
    """Part the records of failed files into good and broken ones.

    A record is broken if it has more fields than its header or layout, or a
    quoted field that never closes. Such a record may be the rest of a large
    file, so its fields are counted line by line and its lines stay apart. A
    header that never closes is set aside too, as record 0.
    """
    read = read_records(files, lines, keep)
    failed = keep(read.routed.where("__failed"))
    closed = read.data.join(failed.select("file_name", F.col("width").alias("__width")), "file_name").withColumn("field_count", F.size("__fields"))
    good = closed.where("field_count <= __width").drop("__width")
    unclosed = read.unclosed.groupBy("file_name", "record_index").agg((F.sum("commas") + 1).cast("int").alias("field_count")).join(
        failed.select("file_name", "entity", "has_header"), "file_name")
    unclosed = unclosed.withColumn("record_no", F.col("record_index") - F.col("has_header").cast("int"))
    columns = ["file_name", "entity", "record_no", "record_index", "field_count"]
    broken = keep(closed.where("field_count > __width").select(*columns).unionByName(unclosed.select(*columns)))
    quarantined = read.lines.select("file_name", "line_no", "record_index").join(broken, ["file_name", "record_index"]).join(
        lines, ["file_name", "line_no"]).select("file_name", "entity", F.col("record_no").cast("long").alias("record_no"), "line_no", "line")
    report = good.select(*columns, F.lit("loaded").alias("outcome")).unionByName(
        broken.where("record_no > 0").withColumn("outcome", F.lit("quarantined")))
    return Salvage(failed.select("file_name"), bind_fields(good, failed), quarantined, report.select(
        "file_name", "entity", F.col("record_no").cast("long").alias("record_no"), "field_count", "outcome"))


def salvage_failed_files(wh: runs.Warehouse, loaded_at_micros: int) -> DataFrame:
    """Load the good records of the inbox's failed files, quarantine the others, and archive the files.

    Files that load, or that a load skips, stay in the inbox untouched. A run
    that stops before the end leaves the files there, for the next one.
    Returns one row per data record: file_name, entity, record_no, field_count
    and outcome (loaded or quarantined).
    """
    run = runs.run_id_of(loaded_at_micros)
    if run in wh.store.committed_runs():
        raise ValueError("another run has this load time, and its rows would be replaced")
    files, lines = wh.inbox_files(), wh.inbox_lines()
    with CheckpointTables(wh.spark, "salvage") as keep:
        found = salvage_records(files, lines, keep)
        stamped = keep(with_lineage(found.loaded, loaded_at_micros))
        wh.store.append_run("raw_sales", run, stamped.where("entity = 'sales'").select(*RAW_SALES_COLUMNS))
        wh.store.append_run("raw_stores", run, stamped.where("entity = 'stores'").select(*RAW_STORES_COLUMNS))
        wh.store.append_run(QUARANTINE, run, found.quarantined)
        views.show_load(wh.store, run)
        report = wh.store.write_version("salvage_report", run, found.report)
        runs.write_inbox(wh, run, files.join(found.files, "file_name", "left_anti"))
        wh.store.commit(run)
    return wh.spark.read.schema(REPORT_SCHEMA).parquet(report)
