"""Moving old raw sales lines, which daily runs no longer need, into an archive.

The raw table only ever grows. A line can go once the sales fact holds its
load and the load audit no longer shows its batch date. Archived lines stay
part of the history that rebuilds and retractions read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.plans import runs, views
from salesflow.plans.core import mark_literal
from salesflow.plans.reports import latest_batches
from salesflow.schemas import RAW_SALES_COLUMNS, RAW_SALES_SCHEMA

COUNTS_SCHEMA = "_loaded_at timestamp, archived_rows bigint, kept_rows bigint"


def _no_longer_needed(raw: DataFrame, mark_micros: int | None, cutoff_micros: int) -> Column:
    """Loaded before the cutoff, merged into the fact, and of a batch date that the load audit doesn't show."""
    if mark_micros is None:
        return F.lit(False)
    shown = [r.batch_date for r in latest_batches(raw).collect()]  # forty at most
    audited = reduce(lambda a, b: a | b, [F.col("_batch_date").eqNullSafe(F.lit(day)) for day in shown], F.lit(False))
    return (F.col("_loaded_at") < mark_literal(cutoff_micros)) & (F.col("_loaded_at") <= mark_literal(mark_micros)) & ~audited


def archive_raw_history(wh: runs.Warehouse, cutoff_micros: int, run_id: int) -> DataFrame:
    """Move old raw sales lines to the archive; per load time, how many lines moved and stayed.

    Loads that lose lines are written again without them, other loads stay
    where they are. Archive and raw table change together with the run's
    commit, so a run that stops loses no line and moves none.
    """
    raw = wh.raw_sales()
    goes = _no_longer_needed(raw, runs.fact_mark_micros(wh), cutoff_micros)
    counts = wh.store.write_version("archive_counts", run_id, raw.groupBy("_loaded_at").agg(
        F.count_if(goes).alias("archived_rows"), F.count_if(~goes).alias("kept_rows")).coalesce(1))
    result = wh.spark.read.schema(COUNTS_SCHEMA).parquet(counts)
    # One number per load run that loses lines.
    touched = {r[0] for r in result.where("archived_rows > 0").select(F.unix_micros("_loaded_at")).collect()}
    if not touched:
        return result
    wh.store.append_run(views.ARCHIVE, run_id, raw.where(goes).select(*RAW_SALES_COLUMNS))
    moved = (touched & set(wh.store.raw_runs("raw_sales"))) - set(views.unread_loads(wh.store))
    start = [wh.raw_sales_start()] if wh.raw_sales_start() is not None else []
    if moved:
        start.append(wh.store.read_raw("raw_sales", RAW_SALES_SCHEMA, set(wh.store.raw_runs("raw_sales")) - moved))
    left = reduce(DataFrame.unionByName, start).where(~goes)
    wh.store.write_version(views.RAW_SALES_START, run_id, left.select(*RAW_SALES_COLUMNS))
    views.write_loads(wh.store, views.REWRITTEN, run_id, {*views.loads_in(wh.store, views.REWRITTEN), *moved})
    with views.republishing(wh.store.including(run_id), wh.base):
        wh.store.commit(run_id)
    return result
