"""The approximate queries stay within their stated error bounds on every test scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesflow import jobs
from salesflow.plans import reports


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_stores_within_five_percent(spark, folders, scale):
    exact = {r.transaction_date: r.num_stores for r in jobs.daily_distinct_stores(spark, folders[scale]).collect()}
    counts = {r.transaction_date: r.transactions for r in jobs.daily_sales(spark, folders[scale]).collect()}
    got = jobs.approx_distinct_stores_daily(spark, folders[scale]).collect()
    assert {r.transaction_date for r in got} == set(exact)
    for r in got:
        assert abs(r.num_stores_estimate - exact[r.transaction_date]) <= max(0.05 * exact[r.transaction_date], 1)
        assert r.transactions == counts[r.transaction_date]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_within_rank_error(spark, folders, scale):
    fact = spark.read.parquet(f"{folders[scale]}/current_sales.parquet")
    amounts = {}
    for r in reports.with_transaction_date(fact).select("transaction_date", "amount").collect():
        amounts.setdefault(r.transaction_date, []).append(r.amount)
    for r in jobs.approx_amount_quantiles(spark, folders[scale]).collect():
        values = sorted(amounts[r.transaction_date])
        n = len(values)
        assert r.transactions == n
        for q, got in [(0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)]:
            # Ranks within q*n +- 0.01*n, widened by one rank because ranks are whole numbers.
            ranks = [k for k in range(1, n + 1) if abs(k - q * n) <= 0.01 * n + 1]
            assert got in {values[k - 1] for k in ranks}, (q, got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_heavy_stores_listing_rules(spark, folders, scale):
    raw = spark.read.parquet(f"{folders[scale]}/landed_sales.parquet")
    n = raw.count()
    exact = {r.store_token: r["count"] for r in raw.where(F.col("store_token").isNotNull()).groupBy("store_token").count().collect()}
    got = {r.store_token: r.estimated_rows for r in jobs.approx_heavy_stores(spark, folders[scale]).collect()}
    for token, rows in exact.items():
        if rows >= 0.02 * n:
            assert token in got
    for token, est in got.items():
        assert exact[token] >= 0.01 * n
        assert exact[token] <= est <= exact[token] + 0.01 * n
