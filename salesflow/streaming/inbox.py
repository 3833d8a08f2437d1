"""Loading inbox files as a stream of arriving files.

The stream delivers, per arriving file, its rows (file_name, size_bytes,
modified_at, line_no, line; a file without lines has one row with NULL
line_no). Each micro-batch is loaded exactly as a batch load would be:
routed, parsed, validated for layout, stamped with lineage and appended to
raw sales and raw stores, then the loaded files are archived. Raw rows go
to a directory per micro-batch that a replay overwrites, and the batch's load
time is stored, so a replayed micro-batch rewrites the same rows instead of
adding them again. The checkpoint makes a restart
resume with the files not yet loaded.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesflow.plans.ingest import with_lineage
from salesflow.schemas import RAW_SALES_COLUMNS, RAW_STORES_COLUMNS
from salesflow.sources.inbox import parse_inbox
from salesflow.operators.materialize import CheckpointTables
from salesflow.sources.store import TableStore

INBOX_ROW_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ARCHIVE_TABLE = "archived_files"
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("_loaded_at", T.TimestampType()),
])

# Raw load runs written by the stream are numbered from here by batch id.
STREAM_RUN_BASE = 4_000_000


LOAD_TIMES = "stream_load_times"
LOAD_TIMES_SCHEMA = T.StructType([T.StructField("run", T.LongType()), T.StructField("loaded_at", T.LongType())])


def load_time(store: TableStore, run: int) -> int:
    """The load time of a micro-batch in microseconds, later than all before it.

    It is stored before the batch's rows, so a replayed batch gets it again.
    File times don't serve: an old file may arrive after newer ones have been
    merged, and its rows would then lie before the core tables' mark.
    """
    if run not in store.raw_runs(LOAD_TIMES):
        last = store.read_raw(LOAD_TIMES, LOAD_TIMES_SCHEMA).agg(F.max("loaded_at")).first()[0]
        now = max(time.time_ns() // 1000, (last or 0) + 1)
        store.append_run(LOAD_TIMES, run, store.spark.createDataFrame([(run, now)], LOAD_TIMES_SCHEMA))
    return store.read_raw(LOAD_TIMES, LOAD_TIMES_SCHEMA).where(F.col("run") == run).first()["loaded_at"]


def load_files(files: DataFrame, lines: DataFrame, run: int, store: TableStore, keep: CheckpointTables) -> DataFrame:
    """Append the records of a micro-batch's files to the raw tables; what became of each file."""
    loaded_at = load_time(store, run)
    parsed, outcomes = parse_inbox(files, lines, keep)
    parsed, outcomes = keep(parsed), keep(outcomes)
    stamped = with_lineage(parsed, loaded_at)
    store.append_run("raw_sales", run, stamped.where(F.col("entity") == "sales").select(*RAW_SALES_COLUMNS))
    store.append_run("raw_stores", run, stamped.where(F.col("entity") == "stores").select(*RAW_STORES_COLUMNS))
    return outcomes.withColumn("_loaded_at", F.timestamp_micros(F.lit(loaded_at)))


def load_micro_batch(batch: DataFrame, batch_id: int, store: TableStore) -> None:
    with CheckpointTables(store.spark, "inbox-batch") as keep:
        rows = keep(batch)
        files = rows.select("file_name", "size_bytes", "modified_at").dropDuplicates(["file_name"])
        lines = rows.where(F.col("line_no").isNotNull()).select("file_name", "line_no", "line")
        if files.isEmpty():
            return
        outcomes = load_files(files, lines, STREAM_RUN_BASE + batch_id, store, keep)
        archived = outcomes.where(F.col("status") == "loaded").select("file_name", "status", "_loaded_at")
        store.append_run(ARCHIVE_TABLE, STREAM_RUN_BASE + batch_id, archived)


def start_inbox_stream(inbox_rows: DataFrame, store: TableStore, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    writer = inbox_rows.writeStream.foreachBatch(lambda b, i: load_micro_batch(b, i, store)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def remaining_inbox(store: TableStore, files: DataFrame) -> DataFrame:
    """Inbox files the stream has not loaded (failed, skipped, not yet arrived)."""
    archived = store.read_raw(ARCHIVE_TABLE, ARCHIVE_SCHEMA).select("file_name")
    return files.join(archived, "file_name", "left_anti")
