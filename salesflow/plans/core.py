"""Core tables: the latest valid version of every store and transaction.

Full refreshes rebuild from the whole raw history; incremental runs take the
raw rows loaded strictly after the table's high-water mark, deduplicate them
and upsert them. Invalid rows are filtered before deduplication, so a newer
invalid delivery never displaces an older valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.latest import latest_per_key
from salesflow.operators.merge import upsert
from salesflow.operators.schema_guard import assert_same_columns
from salesflow.plans.staging import stage_sales, valid_sales, valid_stores
from salesflow.schemas import (
    DIM_STORES_COLUMNS,
    FACT_SALES_COLUMNS,
    SALES_KEY,
    SALES_UPDATE_COLUMNS,
    STORES_KEY,
    STORES_UPDATE_COLUMNS,
)


def dedup_sales(raw_sales: DataFrame) -> DataFrame:
    """Latest valid delivery per (store_token, transaction_id), with `versions`."""
    return latest_per_key(valid_sales(raw_sales), SALES_KEY, count_as="versions").select(
        *FACT_SALES_COLUMNS, "_source_row", "versions"
    )


def dedup_stores(raw_stores: DataFrame) -> DataFrame:
    """Latest valid delivery per store_token, with `versions`."""
    return latest_per_key(valid_stores(raw_stores), STORES_KEY, count_as="versions").select(
        *DIM_STORES_COLUMNS, "_source_row", "versions"
    )


def rebuild_fact_sales(raw_sales: DataFrame) -> DataFrame:
    """The sales fact rebuilt from the whole raw history."""
    return latest_per_key(valid_sales(raw_sales), SALES_KEY).select(*FACT_SALES_COLUMNS)


def rebuild_dim_stores(raw_stores: DataFrame) -> DataFrame:
    """The store dimension rebuilt from the whole raw history."""
    return latest_per_key(valid_stores(raw_stores), STORES_KEY).select(*DIM_STORES_COLUMNS)


def high_water_mark_micros(table: DataFrame) -> int | None:
    """Greatest `_loaded_at` of a table in epoch microseconds, None when empty.

    Only this one number reaches the Spark driver; it is kept as an integer so no
    time-zone conversion happens on the way.
    """
    return table.agg(F.max(F.unix_micros("_loaded_at")).alias("m")).first()["m"]


def loaded_after(df: DataFrame, mark_micros: int | None) -> DataFrame:
    """Rows loaded strictly after the mark; a missing mark admits every row.

    The mark is a literal, so the comparison reaches the Parquet scan.
    """
    if mark_micros is None:
        return df
    return df.where(F.col("_loaded_at") > mark_literal(mark_micros))


def loaded_before(df: DataFrame, end_micros: int) -> DataFrame:
    """Rows loaded before a moment, which reaches the scan as a literal."""
    return df.where(F.col("_loaded_at") < mark_literal(end_micros))


def mark_literal(mark_micros: int) -> Column:
    """A TIMESTAMP literal for an epoch-microsecond mark (constant-folded)."""
    return F.timestamp_micros(F.lit(mark_micros))


def incremental_delta(raw_sales: DataFrame, mark_micros: int | None) -> DataFrame:
    """Valid staged sales rows loaded after the mark, repeats kept."""
    staged = stage_sales(loaded_after(raw_sales, mark_micros))
    return staged.where("is_valid").drop("is_valid")


def sales_delta(raw_sales: DataFrame, mark_micros: int | None) -> DataFrame:
    """The deduplicated sales delta of an incremental run."""
    return latest_per_key(incremental_delta(raw_sales, mark_micros), SALES_KEY).select(*FACT_SALES_COLUMNS)


def stores_delta(raw_stores: DataFrame, mark_micros: int | None) -> DataFrame:
    """The deduplicated store delta of an incremental run."""
    return latest_per_key(valid_stores(loaded_after(raw_stores, mark_micros)), STORES_KEY).select(
        *DIM_STORES_COLUMNS
    )


def merge_sales(fact: DataFrame, delta: DataFrame, op_col: str | None = None) -> DataFrame:
    """Upsert a deduplicated sales delta; refuses a delta whose columns changed."""
    assert_same_columns(delta.schema, fact.schema)
    return upsert(
        fact.select(*FACT_SALES_COLUMNS), delta.select(*FACT_SALES_COLUMNS), SALES_KEY,
        SALES_UPDATE_COLUMNS, op_col=op_col,
    )


def merge_stores(dim: DataFrame, delta: DataFrame, op_col: str | None = None) -> DataFrame:
    """Upsert a deduplicated store delta; refuses a delta whose columns changed."""
    assert_same_columns(delta.schema, dim.schema)
    return upsert(
        dim.select(*DIM_STORES_COLUMNS), delta.select(*DIM_STORES_COLUMNS), STORES_KEY,
        STORES_UPDATE_COLUMNS, op_col=op_col,
    )


def incremental_fact_sales(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """The sales fact after one incremental run over `raw_sales`."""
    return merge_sales(fact, sales_delta(raw_sales, high_water_mark_micros(fact)))


def incremental_dim_stores(raw_stores: DataFrame, dim: DataFrame) -> DataFrame:
    """The store dimension after one incremental run over `raw_stores`."""
    return merge_stores(dim, stores_delta(raw_stores, high_water_mark_micros(dim)))
