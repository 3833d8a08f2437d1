"""Keyed "newest delivery wins" state for streamed sales lines.

The state holds the winner of each (store_token, transaction_id): the row
with the greatest (_loaded_at, _source_file, _source_row), so the result
does not depend on how lines were cut into micro-batches, and merging the
same micro-batch twice changes nothing. A key already in the state keeps its
first `_batch_date`, as an incremental upsert does.

It is stored as a log: a micro-batch adds the rows that it brings, as a run of
its own, and whoever reads the state takes each key's newest row. So a
micro-batch writes what it changes, not the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.plans.staging import valid_sales
from salesflow.schemas import DELIVERY_ORDER, FACT_SALES_COLUMNS, FACT_SALES_SCHEMA, SALES_KEY
from salesflow.sources.store import TableStore

STATE_COLUMNS = FACT_SALES_COLUMNS + ["_source_row"]
STATE_SCHEMA = T.StructType(FACT_SALES_SCHEMA.fields + [T.StructField("_source_row", T.LongType())])


def valid_lines(raw_lines: DataFrame) -> DataFrame:
    """Valid staged sales lines with the state's columns."""
    return valid_sales(raw_lines).select(*STATE_COLUMNS)


def merge_newest(state: DataFrame, lines: DataFrame, columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """Per key, the winning row of state plus lines and the key's previous row.

    `state` may hold several rows of a key, of which the newest counts. Feed the
    result to `state_of` for the new state and to `changes_of` for the keys
    whose winner changed; persist it when both are needed.
    """
    tagged = state.select(*columns, F.lit(True).alias("__old")).unionByName(
        lines.select(*columns, F.lit(False).alias("__old"))
    )
    payload = [c for c in columns if c not in SALES_KEY]
    previous = [c for c in ("_batch_date", "transaction_time", "amount") if c in columns]
    order = F.struct(*DELIVERY_ORDER)
    return tagged.groupBy(*SALES_KEY).agg(
        F.max_by(F.struct(*payload, "__old"), order).alias("__win"),
        F.max_by(F.struct(*previous), F.when(F.col("__old"), order)).alias("__prev"),
    )


def state_of(merged: DataFrame) -> DataFrame:
    """The new state: each key's winner, keeping the batch date it was first stored with."""
    payload = [c for c in STATE_COLUMNS if c not in SALES_KEY]
    cols = []
    for c in payload:
        if c == "_batch_date":
            cols.append(
                F.when(F.col("__prev").isNotNull(), F.col("__prev._batch_date"))
                .otherwise(F.col("__win._batch_date")).alias(c)
            )
        else:
            cols.append(F.col(f"__win.{c}").alias(c))
    return merged.select(*SALES_KEY, *cols).select(*STATE_COLUMNS)


def changes_of(merged: DataFrame) -> DataFrame:
    """Keys whose winner changed: old and new transaction date and amount (old NULL for a new key)."""
    return merged.where(~F.col("__win.__old")).select(
        *SALES_KEY,
        F.to_date("__prev.transaction_time").alias("old_date"),
        F.col("__prev.amount").alias("old_amount"),
        F.to_date("__win.transaction_time").alias("new_date"),
        F.col("__win.amount").alias("new_amount"),
    )


LOG_SCHEMA = T.StructType(STATE_SCHEMA.fields + [T.StructField("__run", T.LongType())])


def log_rows(store: TableStore, table: str, rows: DataFrame) -> None:
    """Add rows, one per key, to the stored state as its next run; one whose write stopped halfway is replaced."""
    run = max(store.raw_runs(table), default=-1) + 1
    store.append_run(table, run, rows.select(*STATE_COLUMNS, F.lit(run).cast("long").alias("__run")))


def logged_state(store: TableStore, table: str) -> DataFrame:
    """The stored state: each key's newest row, with the batch date of the run that brought the key."""
    payload = [c for c in STATE_COLUMNS if c not in SALES_KEY]
    return state_of(store.read_raw(table, LOG_SCHEMA).groupBy(*SALES_KEY).agg(
        F.max_by(F.struct(*payload), F.struct(*DELIVERY_ORDER)).alias("__win"),
        F.min_by(F.struct("_batch_date"), "__run").alias("__prev"),
    ))
