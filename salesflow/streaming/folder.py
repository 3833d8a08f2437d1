"""Loading an inbox folder as a stream of arriving files, each arrival exactly once.

Spark's own file stream never takes in a name twice and skips hidden and empty
files. Here every look at the folder logs its new files, and the log is the
stream: an arrival is a file that isn't logged yet with its size and
modification time, or that was moved away before and is back. So a file sent
again under an old name, changed or not, arrives again.

A micro-batch stores its raw rows first, then what became of each file, then
moves the loaded files away, and last notes that they moved. When it is stopped
in between and runs again, it rewrites the same rows or only finishes moving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators.materialize import CheckpointTables
from salesflow.sources.directory import archive_files, list_files, read_inbox_lines
from salesflow.sources.store import TableStore
from salesflow.streaming.inbox import STREAM_RUN_BASE, load_files

ARRIVALS, OUTCOMES, MOVED = "folder_arrivals", "folder_outcomes", "folder_moved"
_FILE = [T.StructField("file_name", T.StringType()), T.StructField("size_bytes", T.LongType()), T.StructField("modified", T.LongType())]
_NAMES = [field.name for field in _FILE]
ARRIVALS_SCHEMA = T.StructType([T.StructField("arrival", T.LongType()), *_FILE])
OUTCOMES_SCHEMA = T.StructType([*ARRIVALS_SCHEMA.fields, T.StructField("status", T.StringType()), T.StructField("rows_loaded", T.LongType())])


def _present(store: TableStore, inbox: str) -> DataFrame:
    rows = [(name, *about) for name, about in list_files(store.spark, inbox).items()]
    return store.spark.createDataFrame(rows, T.StructType(_FILE))


def note_arrivals(store: TableStore, inbox: str) -> int | None:
    """Log the folder's new files under the next arrival number, which is returned; None if there are none."""
    moved = store.read_raw(MOVED, ARRIVALS_SCHEMA).select("arrival", "file_name")
    waiting = store.read_raw(ARRIVALS, ARRIVALS_SCHEMA).join(moved, ["arrival", "file_name"], "left_anti")
    new = _present(store, inbox).join(waiting.select(*_NAMES), _NAMES, "left_anti")
    number = max(store.raw_runs(ARRIVALS), default=0) + 1
    if new.isEmpty():
        return None
    store.append_run(ARRIVALS, number, new.select(F.lit(number).cast("long").alias("arrival"), *_NAMES).coalesce(1))
    return number


def load_arrivals(batch: DataFrame, batch_id: int, store: TableStore, inbox: str, processed: str) -> None:
    """Load the batch's files as they were logged; a file changed since then is a later arrival."""
    run = STREAM_RUN_BASE + batch_id
    if run not in store.raw_runs(OUTCOMES):
        with CheckpointTables(store.spark, "arrivals") as keep:
            arrived = keep(batch.select(*ARRIVALS_SCHEMA.fieldNames()).join(_present(store, inbox), _NAMES, "left_semi"))
            files = arrived.select("file_name", "size_bytes", F.timestamp_millis("modified").alias("modified_at"))
            lines = keep(read_inbox_lines(store.spark, inbox).join(F.broadcast(files.select("file_name")), "file_name", "left_semi"))
            status = load_files(files, lines, run, store, keep).select("file_name", "status", "rows_loaded")
            outcomes = arrived.join(status, "file_name", "left").withColumn("status", F.coalesce("status", F.lit("ignored")))
            store.append_run(OUTCOMES, run, outcomes.select(*OUTCOMES_SCHEMA.fieldNames()))
    loaded = store.spark.read.schema(OUTCOMES_SCHEMA).parquet(store.path_of(OUTCOMES, f"load_run={run}")).where("status = 'loaded'")
    present = list_files(store.spark, inbox)
    # One row per file of the batch, all listed in the folder before.
    names = [r.file_name for r in loaded.collect() if present.get(r.file_name) == (r.size_bytes, r.modified)]
    archive_files(store.spark, inbox, processed, names)
    store.append_run(MOVED, run, loaded.select(*ARRIVALS_SCHEMA.fieldNames()))


def start_folder_stream(store: TableStore, inbox: str, processed: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load logged arrivals into the store's raw tables; without `available_now` also those logged later."""
    store.ensure_folder(ARRIVALS)
    arrivals = store.spark.readStream.schema(ARRIVALS_SCHEMA).parquet(store.path_of(ARRIVALS))
    writer = arrivals.writeStream.foreachBatch(lambda batch, number: load_arrivals(batch, number, store, inbox, processed))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def take_in(store: TableStore, inbox: str, processed: str, checkpoint: str) -> int | None:
    """Load everything that has arrived, also what an earlier, stopped call left; the new arrivals' number."""
    number = note_arrivals(store, inbox)
    start_folder_stream(store, inbox, processed, checkpoint).awaitTermination()
    return number
