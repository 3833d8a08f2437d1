"""Small hand-built raw and core rows for the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from salesflow.schemas import DIM_STORES_SCHEMA, FACT_SALES_SCHEMA, RAW_SALES_SCHEMA, RAW_STORES_SCHEMA

UTC = dt.timezone.utc


def at(day: int, hour: int = 2, month: int = 1) -> dt.datetime:
    """A load time in 2024 (naive UTC; the tests run with TZ=UTC)."""
    return dt.datetime(2024, month, day, hour)


def raw_sales(spark, rows):
    """rows: (store, txn, receipt, time_text, amount_text, role, batch, loaded_at, file, row)."""
    return spark.createDataFrame(rows, RAW_SALES_SCHEMA)


def raw_stores(spark, rows):
    """rows: (group, token, name, batch, loaded_at, file, row)."""
    return spark.createDataFrame(rows, RAW_STORES_SCHEMA)


def fact(spark, rows):
    return spark.createDataFrame(rows, FACT_SALES_SCHEMA)


def dim(spark, rows):
    return spark.createDataFrame(rows, DIM_STORES_SCHEMA)


def sale(store, txn, time_text, amount_text, loaded, file="sales_20240101.csv", row=1, receipt="R1", role="cashier",
         batch="20240101"):
    return (store, txn, receipt, time_text, amount_text, role, batch, loaded, file, row)
