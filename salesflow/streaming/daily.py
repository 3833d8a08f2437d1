"""Daily sales totals kept current as raw sales lines stream in.

Each micro-batch merges its valid lines into the keyed state, of which it
keeps only what totals need, and turns the
keys whose winning row changed into signed contributions: minus the old
(date, amount), plus the new one. Those are added to the stored daily
totals, and a date whose last transaction moved away disappears. The changed
keys are logged before the totals are committed: a micro-batch that stopped in
between is compared with the runs before it again, and a committed one is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesflow.sources.store import TableStore
from salesflow.schemas import DELIVERY_ORDER, SALES_KEY
from salesflow.streaming.state import STATE_SCHEMA, changes_of, merge_newest, valid_lines

STATE_TABLE = "daily_sales_state"
TOTALS_TABLE = "daily_sales_totals"

# Totals need a key's date and amount, and the order of deliveries to find its winner.
KEPT_COLUMNS = [*SALES_KEY, *DELIVERY_ORDER, "transaction_time", "amount"]
_WINNER = [STATE_SCHEMA[c] for c in KEPT_COLUMNS if c not in SALES_KEY]
LOG_SCHEMA = T.StructType([
    *[STATE_SCHEMA[c] for c in SALES_KEY],
    T.StructField("__win", T.StructType([*_WINNER, T.StructField("__old", T.BooleanType())])),
    T.StructField("__prev", T.StructType([STATE_SCHEMA["transaction_time"], STATE_SCHEMA["amount"]])),
])

# Runs of this stream are numbered from here, up to the next stream's.
RUN_BASE = 2_000_000

TOTALS_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("total_sales", T.DecimalType(25, 2)),
])


def restate_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply signed per-key changes to per-date totals."""
    minus = changes.where(F.col("old_date").isNotNull()).select(
        F.col("old_date").alias("transaction_date"), F.lit(-1).cast("long").alias("n"), (-F.col("old_amount")).alias("a")
    )
    plus = changes.select(F.col("new_date").alias("transaction_date"), F.lit(1).cast("long").alias("n"),
                          F.col("new_amount").alias("a"))
    current = totals.select("transaction_date", F.col("transactions").alias("n"), F.col("total_sales").alias("a"))
    summed = current.unionByName(minus).unionByName(plus).groupBy("transaction_date").agg(
        F.sum("n").alias("transactions"), F.sum("a").cast(T.DecimalType(25, 2)).alias("total_sales")
    )
    return summed.where(F.col("transactions") > 0)


def start_daily_sales_stream(raw_lines: DataFrame, store: TableStore, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        done = [run for run in store.committed_runs() if RUN_BASE <= run < RUN_BASE + 1_000_000]
        run = max(done, default=RUN_BASE - 1) + 1
        # An earlier attempt that was not committed has this number too, and doesn't count.
        state = store.read_raw(STATE_TABLE, LOG_SCHEMA, without={run}).select(*SALES_KEY, *[f"__win.{f.name}" for f in _WINNER])
        merged = merge_newest(state, valid_lines(batch), KEPT_COLUMNS)
        store.append_run(STATE_TABLE, run, merged.where(~F.col("__win.__old")))
        changed = store.spark.read.schema(LOG_SCHEMA).parquet(store.path_of(STATE_TABLE, f"load_run={run}"))
        store.write_version(TOTALS_TABLE, run, restate_totals(store.read(TOTALS_TABLE, TOTALS_SCHEMA), changes_of(changed)))
        store.commit(run)
    writer = raw_lines.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_totals(store: TableStore) -> DataFrame:
    return store.read(TOTALS_TABLE, TOTALS_SCHEMA)
