"""Data checks on the core tables.

Each check counts violations; zero means it passes. The NULL checks of a
table share one scan and one aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Required (NOT NULL) columns of the store dimension and the sales fact.
DIM_REQUIRED = ["store_token", "store_name"]
FACT_REQUIRED = ["store_token", "transaction_id", "transaction_time", "amount", "user_role"]


def null_counts(table: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column with the number of rows where it is NULL (one scan)."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stacked}) as (column_name, null_rows)"),
    )


def check_not_null(stores: DataFrame, sales: DataFrame) -> DataFrame:
    """NULL counts of the dimension's and the fact's required columns."""
    return null_counts(stores, "current_stores", DIM_REQUIRED).unionByName(
        null_counts(sales, "current_sales", FACT_REQUIRED)
    )


def duplicated_values(table: DataFrame, columns: list[str], skip_nulls: bool) -> DataFrame:
    """Values (or combinations) of `columns` that occur in more than one row, with `n`."""
    rows = table
    if skip_nulls:
        rows = rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_unique(stores: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Store tokens occurring more than once in the dimension and in raw store history."""
    return duplicated_values(stores, ["store_token"], True).select(
        F.lit("current_stores").alias("table_name"), "store_token", "n"
    ).unionByName(
        duplicated_values(raw_stores, ["store_token"], True).select(
            F.lit("landed_stores").alias("table_name"), "store_token", "n"
        )
    )


def check_unique_combination(sales: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """(store, transaction) pairs occurring more than once in the fact and in raw sales."""
    cols = ["store_token", "transaction_id"]
    return duplicated_values(sales, cols, False).select(
        F.lit("current_sales").alias("table_name"), *cols, "n"
    ).unionByName(
        duplicated_values(raw_sales, cols, False).select(F.lit("landed_sales").alias("table_name"), *cols, "n")
    )


def quality_suite(stores: DataFrame, sales: DataFrame) -> DataFrame:
    """The nine checks with their failure counts and pass flags."""

    def not_null(table: DataFrame, model: str, cols: list[str]) -> DataFrame:
        return null_counts(table, model, cols).select(
            F.col("table_name").alias("model"), F.lit("not_null").alias("check_name"),
            F.col("column_name").alias("columns"), F.col("null_rows").alias("failures"),
        )

    def unique(table: DataFrame, model: str, cols: list[str], check: str, skip_nulls: bool) -> DataFrame:
        dups = duplicated_values(table, cols, skip_nulls).agg(F.count(F.lit(1)).alias("failures"))
        return dups.select(
            F.lit(model).alias("model"), F.lit(check).alias("check_name"),
            F.lit(",".join(cols)).alias("columns"), "failures",
        )

    parts = [
        not_null(stores, "current_stores", DIM_REQUIRED),
        unique(stores, "current_stores", ["store_token"], "unique", True),
        not_null(sales, "current_sales", FACT_REQUIRED),
        unique(sales, "current_sales", ["store_token", "transaction_id"], "unique_combination", False),
    ]
    suite = reduce(DataFrame.unionByName, parts)
    return suite.withColumn("passed", F.col("failures") == 0)
