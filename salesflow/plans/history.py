"""How keys change over time: store versions, corrections, merges and drift
between a full rebuild and the run-by-run incremental build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.latest import earliest_run_order, latest_per_key
from salesflow.plans.core import (
    dedup_sales,
    dedup_stores,
    high_water_mark_micros,
    mark_literal,
    merge_sales,
    merge_stores,
    rebuild_fact_sales,
    sales_delta,
    stores_delta,
)
from salesflow.plans.staging import stage_sales, valid_sales, valid_stores
from salesflow.schemas import AMOUNT_TYPE, DIM_STORES_COLUMNS, FACT_SALES_COLUMNS, SALES_KEY

DELIVERY = ["_loaded_at", "_source_file", "_source_row"]


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], prefix: str):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[prefix + k]) for k in keys])


def store_history_scd2(raw_stores: DataFrame) -> DataFrame:
    """Dated versions of each store's (group, name), consecutive equal rows merged."""
    rows = valid_stores(raw_stores).dropDuplicates(DELIVERY)
    w = Window.partitionBy("store_token").orderBy(*DELIVERY)
    prev_group, prev_name = F.lag("store_group").over(w), F.lag("store_name").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~(F.col("store_group").eqNullSafe(prev_group) & F.col("store_name").eqNullSafe(prev_name))
    starts = rows.withColumn("__changed", changed).where("__changed")
    wv = Window.partitionBy("store_token").orderBy(*DELIVERY)
    versions = starts.select(
        "store_token",
        F.row_number().over(wv).cast("int").alias("version"),
        "store_group", "store_name",
        F.col("_loaded_at").alias("valid_from"),
        F.lead("_loaded_at").over(wv).alias("valid_to"),
    )
    # Load times are never NULL, so only the last version has no successor.
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def correction_history(raw_sales: DataFrame) -> DataFrame:
    """Per transaction delivered at least twice: deliveries, valid ones, first and latest valid amount."""
    staged = stage_sales(raw_sales.dropDuplicates(DELIVERY))
    order = F.when(F.col("is_valid"), F.struct(*DELIVERY))
    valid_pair = F.struct("amount", F.to_date("transaction_time").alias("day"))
    per_key = staged.groupBy(*SALES_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("is_valid").alias("valid_deliveries"),
        F.min_by(valid_pair, order).alias("__first"),
        F.max_by(valid_pair, order).alias("__latest"),
    )
    return per_key.where(F.col("deliveries") >= 2).select(
        *SALES_KEY, "deliveries", "valid_deliveries",
        F.col("__first.amount").alias("first_amount"),
        F.col("__latest.amount").alias("latest_amount"),
        F.when(F.col("valid_deliveries") > 0, F.col("__first.day") != F.col("__latest.day")).alias("date_changed"),
    )


def backfill_by_run(raw_sales: DataFrame) -> DataFrame:
    """The sales fact as a run-by-run incremental build would leave it.

    Replaying every load run in `_loaded_at` order through the upsert yields,
    for every key, the overall latest valid delivery, except `_batch_date`,
    which an update never touches: it is the batch date of the key's winner
    in the first run that delivered a valid row for it. That closed form is
    one aggregate instead of one merge per historical run.
    """
    return _latest_with_first_batch(raw_sales).select(
        *[F.col("__first_batch").alias(c) if c == "_batch_date" else F.col(c) for c in FACT_SALES_COLUMNS])


def _latest_with_first_batch(raw_sales: DataFrame) -> DataFrame:
    """Each key's latest valid line, with the batch date its first run gave it."""
    values = [c for c in FACT_SALES_COLUMNS if c not in SALES_KEY]
    picked = valid_sales(raw_sales).groupBy(*SALES_KEY).agg(
        F.max_by(F.struct(*values), F.struct(*DELIVERY)).alias("__latest"),
        F.max_by(F.struct("_batch_date"), earliest_run_order()).alias("__first"),
    )
    return picked.select(*SALES_KEY, "__latest.*", F.col("__first._batch_date").alias("__first_batch"))


def rebuild_drift(raw_sales: DataFrame) -> DataFrame:
    """Keys whose batch date differs between a full rebuild and a run-by-run build."""
    return _latest_with_first_batch(raw_sales).where(~F.col("_batch_date").eqNullSafe(F.col("__first_batch"))).select(
        *SALES_KEY, F.col("_batch_date").alias("rebuild_batch_date"), F.col("__first_batch").alias("incremental_batch_date"))


def report_restatements(raw_sales: DataFrame) -> DataFrame:
    """How each date's sales moved with every load: one row per date and load that changed it.

    Of one load only a key's latest line counts, so a key has at most one
    version a load. Each version adds its sale to its date and takes the one
    before off the date that held it. `restatement` numbers a date's changes
    from 0, its first figures.
    """
    p = "_loaded_at"
    versions = latest_per_key(valid_sales(raw_sales), [*SALES_KEY, p], ["_source_file", "_source_row"])
    sale = F.struct(F.to_date("transaction_time").alias("transaction_date"), F.lit(1).alias("__n"), F.col("amount").alias("__amount"))
    before = F.lag("__sale").over(Window.partitionBy(*SALES_KEY).orderBy(p))
    undone = F.when(F.col("__before").isNotNull(), F.struct(
        F.col("__before.transaction_date"), F.lit(-1).alias("__n"), (-F.col("__before.__amount")).cast(AMOUNT_TYPE).alias("__amount")))
    moves = versions.select(*SALES_KEY, p, sale.alias("__sale")).withColumn("__before", before).select(
        p, F.explode(F.array_compact(F.array("__sale", undone))).alias("__move")).select(p, "__move.*")
    changes = moves.groupBy("transaction_date", p).agg(
        F.sum("__n").alias("__n"), F.sum("__amount").cast("decimal(25,2)").alias("sales_change")
    ).where("__n != 0 OR sales_change != 0")
    by_load = Window.partitionBy("transaction_date").orderBy(p)
    return changes.select(
        "transaction_date", p, (F.row_number().over(by_load) - 1).alias("restatement"),
        F.sum("__n").over(by_load).alias("transactions"),
        F.sum("sales_change").over(by_load).cast("decimal(25,2)").alias("total_sales"), "sales_change",
    )


def date_moves(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Keys whose calendar date changes in the next incremental run, with both dates and amounts."""
    delta = sales_delta(raw_sales, high_water_mark_micros(fact))
    p = "__o_"
    old = fact.select(*[F.col(k).alias(p + k) for k in SALES_KEY], "transaction_time", "amount")
    old = old.select(*[p + k for k in SALES_KEY],
                     F.to_date("transaction_time").alias("old_date"), F.col("amount").alias("old_amount"))
    new = delta.select(*SALES_KEY, F.to_date("transaction_time").alias("new_date"), F.col("amount").alias("new_amount"))
    joined = new.join(old, _null_safe(new, old, SALES_KEY, p), "inner")
    return joined.where(F.col("old_date") != F.col("new_date")).select(
        *SALES_KEY, "old_date", "new_date", "old_amount", "new_amount"
    )


def dim_store_changes(raw_stores: DataFrame, dim: DataFrame) -> DataFrame:
    """Stores the next incremental run inserts, renames or regroups."""
    delta = stores_delta(raw_stores, high_water_mark_micros(dim))
    old = dim.select(
        F.col("store_token").alias("__o_store_token"),
        F.col("store_name").alias("old_name"), F.col("store_group").alias("old_group"), F.lit(True).alias("__known"),
    )
    joined = delta.join(old, delta["store_token"].eqNullSafe(old["__o_store_token"]), "left")
    known = F.coalesce(F.col("__known"), F.lit(False))
    renamed = ~F.col("store_name").eqNullSafe(F.col("old_name"))
    regrouped = ~F.col("store_group").eqNullSafe(F.col("old_group"))
    change = (
        F.when(~known, "inserted")
        .when(renamed & regrouped, "both")
        .when(renamed, "renamed")
        .when(regrouped, "regrouped")
    )
    return joined.select(
        "store_token", change.alias("change"), "old_name", F.col("store_name").alias("new_name"),
        "old_group", F.col("store_group").alias("new_group"),
    ).where(F.col("change").isNotNull())


def merge_upsert_sales(fact: DataFrame, raw_sales: DataFrame, since_micros: int) -> DataFrame:
    """Upsert the deduplicated raw rows loaded at or after `since` into the fact, with each key's op."""
    recent = raw_sales.where(F.col("_loaded_at") >= mark_literal(since_micros))
    delta = dedup_sales(recent).select(*FACT_SALES_COLUMNS)
    return merge_sales(fact, delta, op_col="op")


def merge_upsert_stores(dim: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Upsert the deduplicated store history into the dimension, with each token's op."""
    delta = dedup_stores(raw_stores).select(*DIM_STORES_COLUMNS)
    return merge_stores(dim, delta, op_col="op")


def guard_deltas(raw_sales: DataFrame) -> dict[str, DataFrame]:
    """Four candidate deltas for the schema guard: as stored, with an added
    column, with user_role missing and with amount retyped as text."""
    delta = latest_per_key(valid_sales(raw_sales), SALES_KEY).select(*FACT_SALES_COLUMNS)
    return {
        "unchanged": delta,
        "added": delta.withColumn("source_id", F.lit(None).cast("string")),
        "missing": delta.drop("user_role"),
        "retyped": delta.withColumn("amount", F.col("amount").cast("string")),
    }


__all__ = [
    "backfill_by_run",
    "correction_history",
    "date_moves",
    "dim_store_changes",
    "merge_upsert_sales",
    "merge_upsert_stores",
    "rebuild_drift",
    "rebuild_fact_sales",
    "report_restatements",
    "store_history_scd2",
]
