"""What has arrived, what is waiting, and what loading it would change.

Both jobs only read: the inbox is parsed as a load would parse it, and
nothing is appended, moved or merged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.latest import latest_per_key, pick_per_key
from salesflow.operators.materialize import keep_as_is
from salesflow.plans.core import high_water_mark_micros, sales_delta
from salesflow.plans.ingest import with_lineage
from salesflow.plans.reports import SUM_TYPE
from salesflow.plans.staging import stage_sales
from salesflow.schemas import SALES_KEY
from salesflow.sources.inbox import parse_inbox

Keep = Callable[[DataFrame], DataFrame]

# What a correction can change in a stored sale.
SALE_VALUES = ["receipt_token", "transaction_time", "amount", "user_role"]


def calendar_date(batch_date: Column) -> Column:
    """The date written as YYYYMMDD, NULL if there is no such day."""
    dashed = F.regexp_replace(batch_date, r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return F.when(batch_date.rlike(r"^[0-9]{8}\z"), dashed.try_cast("date"))


def _sales_files(outcomes: DataFrame) -> DataFrame:
    return outcomes.where((F.col("status") == "loaded") & (F.col("entity") == "sales"))


def delivery_calendar(raw_sales: DataFrame, files: DataFrame, lines: DataFrame, keep: Keep = keep_as_is) -> DataFrame:
    """Every date from the first to the last daily sales file: did its file land, does it wait, or is it missing?

    A file belongs to the date in its name; files without a real date play no
    part. Each file counts once a date however often it was loaded.
    """
    landed = raw_sales.select(calendar_date(F.col("_batch_date")).alias("delivery_date"), "_source_file").distinct()
    waiting = _sales_files(parse_inbox(files, lines, keep)[1]).select(calendar_date(F.col("batch_date")).alias("delivery_date"))
    sent = landed.select("delivery_date", F.lit(1).alias("landed"), F.lit(0).alias("waiting")).unionAll(
        waiting.select("delivery_date", F.lit(0), F.lit(1)))
    counts = sent.where(F.col("delivery_date").isNotNull()).groupBy("delivery_date").agg(
        F.sum("landed").alias("landed_files"), F.sum("waiting").alias("waiting_files"))
    days = counts.agg(F.sequence(F.min("delivery_date"), F.max("delivery_date")).alias("days")).select(
        F.explode("days").alias("delivery_date"))
    status = F.when(F.col("landed_files") > 0, "landed").when(F.col("waiting_files") > 0, "waiting").otherwise("missing")
    return days.join(counts, "delivery_date", "left").na.fill(0, ["landed_files", "waiting_files"]).withColumn("status", status)


def preview_load(raw_sales: DataFrame, fact: DataFrame, files: DataFrame, lines: DataFrame, keep: Keep = keep_as_is) -> DataFrame:
    """Per waiting sales file, what its records would add to, change in or leave as it is in the sales fact.

    The fact is taken as the next transform would leave it without this load.
    Of several valid records for one transaction the latest counts, the others
    are superseded. `sales_change` is what the load adds to total sales.
    """
    parsed, outcomes = parse_inbox(files, lines, keep)
    waiting = _sales_files(outcomes).select("file_name")
    # All of these records would share one load time, so any value orders them alike.
    records = keep(stage_sales(with_lineage(parsed.where(F.col("entity") == "sales"), 0)))
    totals = records.groupBy(F.col("_source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("is_valid")).alias("invalid"))

    new = keep(latest_per_key(records.where("is_valid"), SALES_KEY).select(*SALES_KEY, *SALE_VALUES, "_source_file"))
    stored = fact.select(*SALES_KEY, *SALE_VALUES, F.lit(0).alias("__newer")).unionByName(
        sales_delta(raw_sales, high_water_mark_micros(fact)).select(*SALES_KEY, *SALE_VALUES, F.lit(1).alias("__newer")))
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in SALES_KEY])
    keys = new.select(*[F.col(k).alias(f"__{k}") for k in SALES_KEY])
    concerned = stored.join(keys, same_key, "left_semi")
    before = pick_per_key(concerned, SALES_KEY, F.col("__newer")).select(
        *[F.col(k).alias(f"__{k}") for k in SALES_KEY], F.struct(*SALE_VALUES).alias("before"))
    compared = new.join(before, same_key, "left")
    added = F.col("before").isNull()
    changed = ~added & ~F.struct(*SALE_VALUES).eqNullSafe(F.col("before"))
    effects = compared.groupBy(F.col("_source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("winners"), F.count_if(added).alias("added"), F.count_if(changed).alias("changed"),
        F.sum(F.when(added, F.col("amount")).when(changed, F.col("amount") - F.col("before.amount"))).alias("sales_change"))
    out = waiting.join(totals, "file_name", "left").join(effects, "file_name", "left").na.fill(0)
    return out.select(
        "file_name", "records", "invalid", (F.col("records") - F.col("invalid") - F.col("winners")).alias("superseded"),
        "added", "changed", (F.col("winners") - F.col("added") - F.col("changed")).alias("unchanged"),
        F.coalesce("sales_change", F.lit(0)).cast(SUM_TYPE).alias("sales_change"))
