"""The three reports and the aggregates they are built from.

Daily figures come from one aggregate per (date, store): the per-date sums,
counts and distinct store counts are rolled up from it, so the fact table is
scanned and shuffled once. "Latest N dates" lists are bounded by N, which is
what makes their broadcast safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions import month_start, rounded_average, utc_date
from salesflow.operators.ranking import rank_within, sales_order
from salesflow.plans.staging import stage_sales
from salesflow.schemas import BATCH_REPORT_DATES, SALES_REPORT_DATES, TOP_STORES_DATES, TOP_STORES_PER_DATE

SUM_TYPE = T.DecimalType(25, 2)


def with_transaction_date(fact: DataFrame) -> DataFrame:
    return fact.withColumn("transaction_date", F.to_date("transaction_time"))


def _snapshot(as_of: dt.date | str | None):
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


# ---------------------------------------------------------------- batch audit

def batch_counts(raw_sales: DataFrame) -> DataFrame:
    """Total, valid and invalid raw sales lines per batch date, with the last processing date.

    Counts every raw line, repeats and reloads included, before any
    deduplication; a NULL batch date forms one group.
    """
    staged = stage_sales(raw_sales)
    return staged.groupBy(F.col("_batch_date").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("total_raw_transactions"),
        F.count_if(F.col("is_valid")).alias("valid_transactions"),
        F.count_if(~F.col("is_valid")).alias("invalid_transactions"),
        F.max(utc_date(F.col("_loaded_at"))).alias("processing_date"),
    )


def latest_batches(raw_sales: DataFrame, n: int = BATCH_REPORT_DATES) -> DataFrame:
    """The n greatest batch dates in string order, NULL (undated loads) first."""
    dates = raw_sales.select(F.col("_batch_date").alias("batch_date")).distinct()
    top = dates.orderBy(F.col("batch_date").desc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("batch_date").desc_nulls_first())
    return top.withColumn("position", F.row_number().over(w))


def report_batch_processing(
    raw_sales: DataFrame, as_of: dt.date | str | None = None, n: int = BATCH_REPORT_DATES
) -> DataFrame:
    """Load audit for the n latest batch dates (NULL first), newest first."""
    counts = batch_counts(raw_sales)
    top = counts.orderBy(F.col("batch_date").desc_nulls_first()).limit(n)
    return top.select(
        _snapshot(as_of).alias("snapshot_date"),
        "batch_date", "total_raw_transactions", "valid_transactions", "invalid_transactions",
        "processing_date",
    ).orderBy(F.col("batch_date").desc_nulls_first())


# ---------------------------------------------------------------- daily sales

def daily_store_sales(fact: DataFrame) -> DataFrame:
    """Net sales and transaction count per (date, store); a NULL token is one group."""
    return with_transaction_date(fact).groupBy("transaction_date", "store_token").agg(
        F.sum("amount").cast(SUM_TYPE).alias("store_total_sales"),
        F.count(F.lit(1)).alias("transactions"),
    )


def daily_from_store_sales(per_store: DataFrame) -> DataFrame:
    """Roll per-store daily figures up to one row per date.

    There is one row per (date, store), so counting non-NULL tokens counts
    distinct stores exactly.
    """
    return per_store.groupBy("transaction_date").agg(
        F.count("store_token").alias("num_stores"),
        F.sum("store_total_sales").cast(SUM_TYPE).alias("total_sales"),
        F.sum("transactions").alias("transactions"),
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Net sales, transaction count and average amount per calendar date."""
    daily = with_transaction_date(fact).groupBy("transaction_date").agg(
        F.sum("amount").cast(SUM_TYPE).alias("total_sales"), F.count(F.lit(1)).alias("transactions")
    )
    return daily.select(
        "transaction_date", "transactions", "total_sales",
        rounded_average(F.col("total_sales"), F.col("transactions")).alias("avg_sales"),
    )


def daily_distinct_stores(fact: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL store tokens per date."""
    return daily_from_store_sales(daily_store_sales(fact)).select("transaction_date", "num_stores")


def distinct_dates(fact: DataFrame) -> DataFrame:
    """Every date with sales, with its first and last transaction time."""
    return with_transaction_date(fact).groupBy("transaction_date").agg(
        F.min("transaction_time").alias("first_time"), F.max("transaction_time").alias("last_time")
    )


def latest_dates(fact: DataFrame, n: int = SALES_REPORT_DATES) -> DataFrame:
    """The n latest dates that have sales, newest first, with their position."""
    dates = with_transaction_date(fact).select("transaction_date").distinct()
    top = dates.orderBy(F.col("transaction_date").desc()).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.col("transaction_date").desc())))


def _on_latest_dates(fact: DataFrame, n: int) -> DataFrame:
    """Fact rows of the n latest dates with sales, with `transaction_date`.

    The date list holds at most n rows, so broadcasting it is safe.
    """
    dates = latest_dates(fact, n).select("transaction_date")
    return with_transaction_date(fact).join(F.broadcast(dates), "transaction_date", "left_semi")


def month_running_total(daily: DataFrame) -> DataFrame:
    """Add the running total of `total_sales` within each calendar month."""
    w = (
        Window.partitionBy(month_start(F.col("transaction_date")))
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_accumulated_sales", F.sum("total_sales").over(w).cast(T.DecimalType(35, 2)))


def rank_stores_per_day(fact: DataFrame, keep_top: int | None = None) -> DataFrame:
    """Position of every store on every date by net sales, no shared positions."""
    ranked = rank_within(daily_store_sales(fact), ["transaction_date"], sales_order(), keep_top=keep_top)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_store_per_day(fact: DataFrame) -> DataFrame:
    """The best-selling store of each date (ties: smallest token, NULL last)."""
    return rank_stores_per_day(fact, keep_top=1).select("transaction_date", "store_token", "store_total_sales")


def top_k_per_day(fact: DataFrame, k: int = TOP_STORES_PER_DATE) -> DataFrame:
    """The k best-selling stores of every date."""
    return rank_stores_per_day(fact, keep_top=k).select("transaction_date", "rank", "store_token", "store_total_sales")


def report_sales_by_date(
    fact: DataFrame, as_of: dt.date | str | None = None, n: int = SALES_REPORT_DATES
) -> DataFrame:
    """Daily figures for the n latest dates with sales, newest first.

    The running month total covers only the dates shown, so the oldest month
    in the report may be partial.
    """
    per_store = daily_store_sales(_on_latest_dates(fact, n).drop("transaction_date"))
    daily = month_running_total(daily_from_store_sales(per_store))
    top = rank_within(per_store, ["transaction_date"], sales_order(), keep_top=1).select(
        "transaction_date", F.col("store_token").alias("top_store_token")
    )
    out = daily.join(top, "transaction_date", "left")
    return out.select(
        _snapshot(as_of).alias("snapshot_date"),
        "transaction_date",
        "num_stores",
        "total_sales",
        rounded_average(F.col("total_sales"), F.col("transactions")).alias("avg_sales"),
        "month_accumulated_sales",
        "top_store_token",
    ).orderBy(F.col("transaction_date").desc())


def report_top_stores(
    fact: DataFrame,
    dim: DataFrame,
    as_of: dt.date | str | None = None,
    n_dates: int = TOP_STORES_DATES,
    k: int = TOP_STORES_PER_DATE,
) -> DataFrame:
    """The k best stores of each of the n latest dates, with current names.

    Stores are ranked before the dimension join, so an unknown store leaves a
    gap in the ranks rather than promoting the next one. The ranked list has
    at most n_dates * k rows, so it is the broadcast side.
    """
    per_store = daily_store_sales(_on_latest_dates(fact, n_dates).drop("transaction_date"))
    ranked = rank_within(per_store, ["transaction_date"], sales_order(), keep_top=k)
    named = F.broadcast(ranked).join(dim.select("store_token", "store_name"), "store_token", "inner")
    return named.select(
        _snapshot(as_of).alias("snapshot_date"),
        "transaction_date",
        F.col("rank").cast("int").alias("rank"),
        "store_total_sales",
        "store_token",
        "store_name",
    ).orderBy(F.col("transaction_date").desc(), F.col("rank"))
