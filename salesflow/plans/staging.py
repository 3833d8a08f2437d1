"""Staging: parse and flag every raw row, dropping none.

Each text is parsed once and the validity flag is derived from the parsed
values, so the core tables and the load audit share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions import parse_amount, parse_timestamp, valid_sale, valid_store_name

STG_SALES_COLUMNS = [
    "store_token", "transaction_id", "receipt_token", "user_role",
    "_batch_date", "_loaded_at", "_source_file", "_source_row",
    "transaction_time", "amount", "is_valid",
]
STG_STORES_COLUMNS = [
    "store_group", "store_token", "store_name",
    "_batch_date", "_loaded_at", "_source_file", "_source_row", "is_valid",
]


def stage_sales(raw_sales: DataFrame) -> DataFrame:
    """One row per raw sales row with parsed time and amount and `is_valid`."""
    parsed = raw_sales.select(
        "store_token", "transaction_id", "receipt_token", "user_role",
        "_batch_date", "_loaded_at", "_source_file", "_source_row",
        parse_timestamp(F.col("transaction_time")).alias("transaction_time"),
        parse_amount(F.col("amount")).alias("amount"),
    )
    return parsed.withColumn("is_valid", valid_sale(F.col("transaction_time"), F.col("amount")))


def stage_stores(raw_stores: DataFrame) -> DataFrame:
    """One row per raw store row with `is_valid` from the store-name rule."""
    return raw_stores.select(
        "store_group", "store_token", "store_name",
        "_batch_date", "_loaded_at", "_source_file", "_source_row",
        valid_store_name(F.col("store_name")).alias("is_valid"),
    )


def valid_sales(raw_sales: DataFrame) -> DataFrame:
    """Staged sales rows that are valid, without the flag."""
    return stage_sales(raw_sales).where("is_valid").drop("is_valid")


def valid_stores(raw_stores: DataFrame) -> DataFrame:
    """Staged store rows whose name is valid, without the flag."""
    return stage_stores(raw_stores).where("is_valid").drop("is_valid")
