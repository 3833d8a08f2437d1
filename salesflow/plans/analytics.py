"""Analyses of the core sales table beyond the three reports.

Every one is a grouped aggregate or a window over already-aggregated rows
(store-days, store-months, weeks), so partial aggregation shrinks hot stores
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions import month_start, parse_amount, parse_timestamp, rounded_average, utc_date, valid_sale, week_start
from salesflow.operators.latest import latest_per_key
from salesflow.operators.running import global_running_sum
from salesflow.plans.history import store_history_scd2
from salesflow.plans.reports import SUM_TYPE, daily_store_sales, with_transaction_date
from salesflow.schemas import DELIVERY_ORDER, SALES_KEY

# The roles the partner documents, in the order of the pivot's columns.
KNOWN_ROLES = ["cashier", "manager", "supervisor"]

# Items a frequent-items sketch tracks: its counts err by about 1 in 4,000 lines at most.
SKETCH_ITEMS = 10_000


def _sum_amount(col: str = "amount", alias: str = "total_sales"):
    return F.sum(col).cast(SUM_TYPE).alias(alias)


def refund_summary(fact: DataFrame) -> DataFrame:
    """Per store: sale and refund rows, gross sales, refunds, net sales and refund rate."""
    zero = F.lit(0).cast(SUM_TYPE)
    agg = fact.groupBy("store_token").agg(
        F.count_if(F.col("amount") > 0).alias("sale_rows"),
        F.count_if(F.col("amount") < 0).alias("refund_rows"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))).cast(SUM_TYPE), zero).alias("gross_sales"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))).cast(SUM_TYPE), zero).alias("refunds"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "store_token", "sale_rows", "refund_rows", "gross_sales", "refunds",
        (F.col("gross_sales") + F.col("refunds")).cast(SUM_TYPE).alias("net_sales"),
        (F.col("refund_rows") / F.col("rows")).cast("double").alias("refund_rate"),
    )


def store_monthly_sales(fact: DataFrame) -> DataFrame:
    """Per store and calendar month: transactions, net sales and active days."""
    dated = with_transaction_date(fact)
    return dated.groupBy("store_token", month_start(F.col("transaction_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        _sum_amount(),
        F.count_distinct("transaction_date").alias("active_days"),
    )


def role_sales_mix(fact: DataFrame) -> DataFrame:
    """Per user role as stored: transactions, net sales and share of all net sales."""
    per_role = fact.groupBy("user_role").agg(F.count(F.lit(1)).alias("transactions"), _sum_amount())
    # The grand total is an uncorrelated scalar subquery, computed once.
    grand = fact.agg(F.sum("amount")).scalar()
    return per_role.select(
        "user_role", "transactions", "total_sales",
        F.when(grand != 0, F.col("total_sales").cast("double") / grand.cast("double")).alias("sales_share"),
    )


def hourly_sales_profile(fact: DataFrame) -> DataFrame:
    """Per wall-clock hour of day: transactions, net sales and average amount."""
    per_hour = fact.groupBy(F.hour("transaction_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"), _sum_amount()
    )
    return per_hour.select(
        "hour", "transactions", "total_sales",
        rounded_average(F.col("total_sales"), F.col("transactions")).alias("avg_amount"),
    )


def store_sales_pareto(fact: DataFrame) -> DataFrame:
    """Stores ranked by net sales with the cumulative share of all net sales."""
    per_store = fact.groupBy("store_token").agg(_sum_amount())
    order = [F.col("total_sales").desc(), F.col("store_token").asc_nulls_last()]
    ranked = global_running_sum(per_store, order, "total_sales", rank_col="rank", running_col="__running")
    grand = fact.agg(F.sum("amount")).scalar()
    return ranked.select(
        "store_token", "rank", "total_sales",
        F.when(grand != 0, F.col("__running").cast("double") / grand.cast("double")).alias("cumulative_share"),
    )


def _grouped_sales(fact: DataFrame, dim: DataFrame, *by: Column) -> DataFrame:
    """Sales summed per store and `by`, with the group of an exactly matching dimension row (NULL if none).

    Lines are summed before the join, so a large store arrives as a few rows.
    """
    sums = fact.groupBy("store_token", *by).agg(F.count(F.lit(1)).alias("__n"), F.sum("amount").alias("__amount"))
    return sums.join(dim.select("store_token", "store_group"), "store_token", "left")


def _resummed() -> list[Column]:
    """Count and total of rows that `_grouped_sales` has summed; 0 transactions for no rows."""
    return [F.coalesce(F.sum("__n"), F.lit(0)).alias("transactions"), F.sum("__amount").cast(SUM_TYPE).alias("total_sales")]


def store_group_rollup(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Net sales per store, per store group and in total (ROLLUP)."""
    rolled = _grouped_sales(fact, dim).rollup("store_group", "store_token").agg(F.grouping_id().alias("__gid"), *_resummed())
    level = F.when(F.col("__gid") == 0, "store").when(F.col("__gid") == 1, "group").otherwise("total")
    return rolled.select(level.alias("level"), "store_group", "store_token", "transactions", "total_sales")


def sales_cube(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Net sales for every subset of (month, user role, store group) (CUBE)."""
    rows = _grouped_sales(fact, dim, month_start(F.to_date("transaction_time")).alias("month"), F.col("user_role"))
    cubed = rows.cube("month", "user_role", "store_group").agg(F.grouping_id().cast("int").alias("grouping_id"), *_resummed())
    return cubed.select("grouping_id", "month", "user_role", "store_group", "transactions", "total_sales")


def daily_sales_by_role_pivot(fact: DataFrame) -> DataFrame:
    """One row per date with net sales split into columns by user role."""
    bucket = F.when(F.col("user_role").isin(*KNOWN_ROLES), F.col("user_role")).otherwise(F.lit("other"))
    pivoted = (
        with_transaction_date(fact)
        .withColumn("__role", bucket)
        .groupBy("transaction_date")
        .pivot("__role", KNOWN_ROLES + ["other"])
        .agg(F.sum("amount").cast(SUM_TYPE))
    )
    return pivoted.select(
        "transaction_date", *[F.col(r).alias(f"{r}_sales") for r in KNOWN_ROLES + ["other"]]
    )


def store_inactivity_gaps(fact: DataFrame, min_gap_days: int = 7) -> DataFrame:
    """Stretches of more than `min_gap_days` between a store's consecutive sale dates."""
    days = with_transaction_date(fact).where(F.col("store_token").isNotNull()).select(
        "store_token", "transaction_date"
    ).distinct()
    w = Window.partitionBy("store_token").orderBy("transaction_date")
    paired = days.withColumn("gap_end", F.lead("transaction_date").over(w))
    gaps = paired.select(
        "store_token",
        F.col("transaction_date").alias("gap_start"),
        "gap_end",
        F.datediff("gap_end", "transaction_date").alias("gap_days"),
    )
    return gaps.where(F.col("gap_days") > min_gap_days)


def week_over_week_growth(fact: DataFrame) -> DataFrame:
    """Weekly net sales (Monday weeks) and growth against the previous week."""
    weekly = with_transaction_date(fact).groupBy(week_start(F.col("transaction_date")).alias("week_start")).agg(
        _sum_amount()
    )
    prior = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), F.col("total_sales").alias("prior_sales")
    )
    joined = weekly.join(prior, "week_start", "left")
    growth = F.when(
        F.col("prior_sales").isNotNull() & (F.col("prior_sales") != 0),
        (F.col("total_sales") - F.col("prior_sales")).cast("double") / F.col("prior_sales").cast("double"),
    )
    return joined.select("week_start", "total_sales", "prior_sales", growth.alias("growth"))


def store_sales_anomalies(
    fact: DataFrame, baseline_days: int = 28, min_baseline_days: int = 7, z_threshold: float = 3.0
) -> DataFrame:
    """Store-days whose net sales lie more than `z_threshold` deviations from the store's recent days.

    The baseline is the store's daily totals on the preceding `baseline_days`
    calendar days (days without sales are absent, not zero).
    """
    daily = daily_store_sales(fact).where(F.col("store_token").isNotNull())
    day_no = F.unix_date("transaction_date")
    w = Window.partitionBy("store_token").orderBy(day_no).rangeBetween(-baseline_days, -1)
    value = F.col("store_total_sales").cast("double")
    stats = daily.select(
        "store_token", "transaction_date", "store_total_sales",
        F.count(value).over(w).alias("__n"),
        F.avg(value).over(w).alias("baseline_mean"),
        F.stddev_samp(value).over(w).alias("baseline_sd"),
    )
    scored = stats.withColumn("z", (F.col("store_total_sales").cast("double") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return scored.where(
        (F.col("__n") >= min_baseline_days) & (F.col("baseline_sd") > 0) & (F.abs("z") > z_threshold)
    ).select("store_token", "transaction_date", "store_total_sales", "baseline_mean", "baseline_sd", "z")


def store_sessions(fact: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Busy sessions per store: runs of sales less than `gap_minutes` apart.

    Sessions are first built per store and date, so a store with a third of
    all rows is spread over its dates; what continues across midnight is then
    joined over the far fewer session rows. Session windows that merely touch
    are merged, so the window gap is one microsecond (the timestamps'
    precision) short of `gap_minutes`: sales exactly `gap_minutes` apart fall
    in separate sessions.
    """
    rows = fact.where(F.col("store_token").isNotNull())
    gap = gap_minutes * 60 * 1_000_000
    daily = rows.groupBy("store_token", F.to_date("transaction_time").alias("__date"), F.session_window("transaction_time", f"{gap - 1} microseconds")).agg(
        F.min("transaction_time").alias("session_start"),
        F.max("transaction_time").alias("session_end"),
        F.count(F.lit(1)).alias("__n"),
        F.sum("amount").alias("__amount"),
    )
    order = Window.partitionBy("store_token").orderBy("session_start")
    apart = F.col("session_start") >= F.lag("session_end").over(order) + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    numbered = daily.withColumn("__new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("__session", F.sum("__new").over(order))
    sessions = numbered.groupBy("store_token", "__session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *_resummed()
    )
    return sessions.select("store_token", "session_start", "session_end", "transactions", "total_sales")


def store_day_coverage(fact: DataFrame) -> DataFrame:
    """Per store, dates with sales against all dates from its first to its last, to find missing days."""
    days = with_transaction_date(fact.where(F.col("store_token").isNotNull())).select("store_token", "transaction_date").distinct()
    found = days.groupBy("store_token").agg(
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.count("transaction_date").alias("days_with_sales"),
    )
    expected = (F.date_diff("last_date", "first_date") + 1).cast("long")
    return found.withColumn("expected_days", expected).select(
        "store_token", "first_date", "last_date", "expected_days", "days_with_sales",
        (F.col("expected_days") - F.col("days_with_sales")).alias("missing_days"),
        (F.col("days_with_sales") / F.col("expected_days")).alias("coverage"),
    )


def join_store_name(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Net sales per known store over the whole table, with its current name and group."""
    per_store = fact.groupBy("store_token").agg(_sum_amount(), F.count(F.lit(1)).alias("transactions"))
    named = per_store.join(dim.select("store_token", "store_name", "store_group"), "store_token", "inner")
    return named.select("store_token", "store_name", "store_group", "total_sales", "transactions")


def orphan_sales(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Sales per store token that has no exactly equal token in the dimension.

    The fact is reduced to one row per token before the anti join, so the
    join sees stores, not sales lines.
    """
    per_store = with_transaction_date(fact).groupBy("store_token").agg(
        F.count(F.lit(1)).alias("transactions"),
        _sum_amount(),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return per_store.join(dim.select("store_token"), "store_token", "left_anti")


def stores_without_sales(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension stores with no sale under exactly their token."""
    sold = fact.select("store_token").where(F.col("store_token").isNotNull()).distinct()
    return dim.join(sold, "store_token", "left_anti").select("store_token", "store_name", "store_group", "_loaded_at")


def receipt_reuse(fact: DataFrame) -> DataFrame:
    """Receipt tokens carried by two or more transactions."""
    per_receipt = fact.where(F.col("receipt_token").isNotNull()).groupBy("receipt_token").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("store_token").alias("stores"),
        _sum_amount(alias="total_amount"),
    )
    return per_receipt.where(F.col("transactions") >= 2)


def approx_distinct_stores_daily(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct stores per date, with the exact row count."""
    return with_transaction_date(fact).groupBy("transaction_date").agg(
        F.approx_count_distinct("store_token", relative_error).cast("double").alias("num_stores_estimate"),
        F.count(F.lit(1)).alias("transactions"),
    )


def approx_amount_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per date (rank error 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per_day = with_transaction_date(fact).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), q.alias("__q")
    )
    amt = T.DecimalType(15, 2)
    return per_day.select(
        "transaction_date", "transactions",
        F.col("__q")[0].cast(amt).alias("p50_amount"),
        F.col("__q")[1].cast(amt).alias("p90_amount"),
        F.col("__q")[2].cast(amt).alias("p99_amount"),
    )


def heavy_stores(raw_sales: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Store tokens carrying at least `min_share` of all raw sales lines, with estimated line counts.

    One pass with a frequent-items sketch of bounded size, merged across
    partitions. An estimate is never below the true count, and above it by
    far less than a hundredth of all lines.
    """
    most = int(1 / min_share) + 1
    sketch = F.expr(f"approx_top_k(store_token, {most}, {SKETCH_ITEMS}) FILTER (WHERE store_token IS NOT NULL)")
    found = raw_sales.agg(F.count(F.lit(1)).alias("__lines"), sketch.alias("__top"))
    return found.select("__lines", F.inline("__top")).where(F.col("count") >= F.col("__lines") * F.lit(min_share)).select(
        F.col("item").alias("store_token"), F.col("count").alias("estimated_rows"))


def daily_sales_in_zone(raw_sales: DataFrame, time_zone: str = "America/New_York") -> DataFrame:
    """Daily sales whose dates are those of `time_zone`, for times sent with an offset.

    Times without an offset are local already. `moved_in` counts the sales
    that the offset puts on another date than the text shows.
    """
    lines = raw_sales.select(
        *SALES_KEY, *DELIVERY_ORDER, F.regexp_extract("transaction_time", r"(Z|[+-]\d{2}:\d{2})\s*$", 1).alias("__offset"),
        parse_timestamp(F.col("transaction_time")).alias("transaction_time"), parse_amount(F.col("amount")).alias("amount"))
    latest = latest_per_key(lines.where(valid_sale(F.col("transaction_time"), F.col("amount"))), SALES_KEY)
    offset, sent = F.col("__offset"), F.to_date("transaction_time")
    part = lambda start: F.substring(offset, start, 2).try_cast("int")
    minutes = F.when(offset == "Z", 0).otherwise((part(2) * 60 + part(5)) * F.when(offset.startswith("-"), -1).otherwise(1))
    utc = F.col("transaction_time") - F.make_dt_interval(mins=minutes)
    there = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)
    dated = latest.select(F.when(offset == "", sent).otherwise(F.to_date(there)).alias("transaction_date"), sent.alias("__sent"), "amount")
    return dated.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), _sum_amount(alias="total_sales"),
        F.count_if(F.col("transaction_date") != F.col("__sent")).alias("moved_in"))


def group_sales_as_sold(fact: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Monthly sales per store group, each sale credited to its store's group on that day.

    Sales are summed per store and date before they meet the store's dated
    versions, so the sort per store holds its days, not its sales. Sales from
    before a store's first version take that version's group.
    """
    version = F.struct("store_group")
    versions = store_history_scd2(raw_stores).where("store_token IS NOT NULL").groupBy(
        "store_token", utc_date(F.col("valid_from")).alias("__day")
    ).agg(F.max_by(version, "version").alias("__last"), F.min_by(version, "version").alias("__first"))
    days = with_transaction_date(fact).groupBy("store_token", F.col("transaction_date").alias("__day")).agg(
        F.count(F.lit(1)).alias("transactions"), _sum_amount(alias="total_sales"))
    of_store = Window.partitionBy("store_token")
    so_far = of_store.orderBy("__day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    all_days = of_store.orderBy("__day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sold_as = F.coalesce(F.last("__last", ignorenulls=True).over(so_far), F.first("__first", ignorenulls=True).over(all_days))
    both = days.unionByName(versions, allowMissingColumns=True).withColumn("__version", sold_as)
    return both.where("transactions IS NOT NULL").groupBy(
        month_start(F.col("__day")).alias("month"), F.col("__version.store_group").alias("store_group")
    ).agg(F.sum("transactions").alias("transactions"), F.sum("total_sales").cast("decimal(25,2)").alias("total_sales"))


def duplicate_receipts_same_day(fact: DataFrame) -> DataFrame:
    """Receipt tokens used by more than one transaction of one store on one date,
    the likelier sign of a double-posted sale than reuse across stores or days."""
    dated = with_transaction_date(fact).where(
        F.col("receipt_token").isNotNull() & F.col("store_token").isNotNull()
    )
    per_receipt = dated.groupBy("store_token", "transaction_date", "receipt_token").agg(
        F.count(F.lit(1)).alias("transactions"), _sum_amount(alias="total_amount")
    )
    return per_receipt.where(F.col("transactions") >= 2)
