"""Taking one bad load back out of raw and core sales.

Load runs stay where they were written; a short list of retracted loads, stored
with the tables, keeps them from being read. What the warehouse started from
holds many loads in one table, which is written again without the bad one's
lines. Each transaction that the load had changed goes back to its next-best
version, and only the dates concerned are rewritten. All of this, and the
published names, changes with one commit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.materialize import Materializer
from salesflow.plans import runs, views
from salesflow.plans.core import rebuild_fact_sales
from salesflow.schemas import FACT_SALES_COLUMNS, FACT_SALES_SCHEMA, RAW_SALES_COLUMNS, SALES_KEY

CHANGES_SCHEMA = (
    "store_token string, transaction_id string, action string, retracted_time timestamp_ntz, retracted_amount decimal(15,2), "
    "restored_time timestamp_ntz, restored_amount decimal(15,2), restored_loaded_at timestamp"
)


def _same_key(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in SALES_KEY])


def _leave_out_of_raw(wh: runs.Warehouse, loaded_at_micros: int, run_id: int) -> None:
    """Write the list of retracted loads, and the starting table if it holds lines of this one."""
    views.write_loads(wh.store, views.RETRACTED, run_id, {*views.retracted_loads(wh.store), loaded_at_micros})
    start = wh.raw_sales_start()
    from_load = F.col("_loaded_at") == F.timestamp_micros(F.lit(loaded_at_micros))
    if start is not None and not start.where(from_load).isEmpty():
        wh.store.write_version(views.RAW_SALES_START, run_id, start.where(~from_load).select(*RAW_SALES_COLUMNS))


def retract_load(wh: runs.Warehouse, loaded_at_micros: int, run_id: int) -> DataFrame:
    """Take the sales loaded at this moment out of raw and core sales.

    Returns a row per transaction whose current version came from the load:
    `restored` with the version that took its place, or `removed` if no other
    valid one ever arrived. Other transactions stay as they are, a load that
    was retracted before changes nothing, and later transforms don't bring it
    back. A run that is stopped leaves both tables as they were.
    """
    from_load = F.col("_loaded_at") == F.timestamp_micros(F.lit(loaded_at_micros))
    with Materializer() as keep:
        gone = keep(wh.fact_sales().where(from_load))
        _leave_out_of_raw(wh, loaded_at_micros, run_id)
        after = runs.Warehouse(wh.store.including(run_id), wh.base)
        raw = after.sales_history()
        back = keep(rebuild_fact_sales(raw.join(gone.select(*SALES_KEY), _same_key(raw, gone), "left_semi")))
        # One row per calendar day.
        days = [r[0] for r in gone.union(back.select(*gone.columns)).select(F.to_date("transaction_time")).distinct().collect()]
        folders = None if wh.store.manifest("fact_sales") is None else [runs.date_folder(day) for day in days]
        current = wh.fact_sales() if folders is None else wh.store.read_partitions("fact_sales", FACT_SALES_SCHEMA, folders)
        if days:
            runs.write_fact(wh, run_id, current.where(~from_load).select(*FACT_SALES_COLUMNS).union(back.select(*FACT_SALES_COLUMNS)), folders)
        now = [back[k].alias(f"__{k}") for k in SALES_KEY] + [back["transaction_time"].alias("restored_time"), back["amount"].alias("restored_amount"), back["_loaded_at"].alias("restored_loaded_at")]
        new = back.select(*now)
        changes = gone.join(new, reduce(lambda a, b: a & b, [gone[k].eqNullSafe(new[f"__{k}"]) for k in SALES_KEY]), "left").select(
            *SALES_KEY, F.when(F.col("restored_loaded_at").isNull(), "removed").otherwise("restored").alias("action"),
            F.col("transaction_time").alias("retracted_time"), F.col("amount").alias("retracted_amount"), "restored_time", "restored_amount", "restored_loaded_at")
        stored = wh.store.write_version("retraction_changes", run_id, changes)
        with views.republishing(after.store, wh.base):
            wh.store.commit(run_id)
    return wh.spark.read.schema(CHANGES_SCHEMA).parquet(stored)
