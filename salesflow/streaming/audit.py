"""The load audit (lines per batch date) maintained by a streaming aggregation.

Spark keeps the running counts per batch date in its state store, under the
query's checkpoint, so a restart neither skips nor double-counts lines. The
result has one row per batch date, so each trigger rewrites the small audit
table in full (complete output mode) as a new committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesflow.functions import utc_date
from salesflow.plans.staging import stage_sales
from salesflow.sources.store import TableStore

AUDIT_TABLE = "batch_audit"
AUDIT_SCHEMA = T.StructType([
    T.StructField("batch_date", T.StringType()),
    T.StructField("total_raw_transactions", T.LongType()),
    T.StructField("valid_transactions", T.LongType()),
    T.StructField("invalid_transactions", T.LongType()),
    T.StructField("processing_date", T.DateType()),
])


def audit_counts(raw_lines: DataFrame) -> DataFrame:
    """Lines per batch date (repeats counted), valid and invalid, last UTC load date."""
    staged = stage_sales(raw_lines)
    return staged.groupBy(F.col("_batch_date").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("total_raw_transactions"),
        F.count_if(F.col("is_valid")).alias("valid_transactions"),
        F.count_if(~F.col("is_valid")).alias("invalid_transactions"),
        F.max(utc_date(F.col("_loaded_at"))).alias("processing_date"),
    )


def start_batch_audit_stream(raw_lines: DataFrame, store: TableStore, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        run = 3_000_000 + batch_id
        store.write_version(AUDIT_TABLE, run, batch.select(*AUDIT_SCHEMA.fieldNames()))
        store.commit(run)

    writer = (
        audit_counts(raw_lines).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def audit_table(store: TableStore) -> DataFrame:
    return store.read(AUDIT_TABLE, AUDIT_SCHEMA)
