"""Audits of the raw history: parsing outcomes, invalid lines, replays,
re-deliveries, key spellings, arrival lag and reconciliation with core."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import parse_amount, parse_timestamp, valid_store_name
from salesflow.plans.staging import stage_sales, valid_sales
from salesflow.schemas import SALES_KEY

DELIVERY = ["_loaded_at", "_source_file", "_source_row"]


def parsed_timestamps(raw_sales: DataFrame) -> DataFrame:
    """Each distinct transaction time text with its parsed value."""
    texts = raw_sales.select(F.col("transaction_time").alias("transaction_time_text")).where(
        F.col("transaction_time_text").isNotNull()
    ).distinct()
    return texts.withColumn("parsed", parse_timestamp(F.col("transaction_time_text")))


def parsed_amounts(raw_sales: DataFrame) -> DataFrame:
    """Each distinct amount text with its parsed value."""
    texts = raw_sales.select(F.col("amount").alias("amount_text")).where(
        F.col("amount_text").isNotNull()
    ).distinct()
    return texts.withColumn("parsed", parse_amount(F.col("amount_text")))


def store_name_validity(raw_stores: DataFrame) -> DataFrame:
    """Each distinct store name (NULL included) with its length and validity."""
    names = raw_stores.select("store_name").distinct()
    return names.select(
        "store_name", F.length("store_name").cast("int").alias("length"),
        valid_store_name(F.col("store_name")).alias("is_valid"),
    )


def deliveries(raw_sales: DataFrame) -> DataFrame:
    """Raw sales with exact repeats collapsed: rows equal in load time, file
    and row are copies of one delivery."""
    return raw_sales.dropDuplicates(DELIVERY)


def validate_sale(raw_sales: DataFrame) -> DataFrame:
    """Per delivered line: whether its time parses, its amount parses, and both."""
    lines = deliveries(raw_sales.select(*DELIVERY, "transaction_time", "amount"))
    t = parse_timestamp(F.col("transaction_time")).isNotNull()
    a = parse_amount(F.col("amount")).isNotNull()
    return lines.select(*DELIVERY, t.alias("time_ok"), a.alias("amount_ok"), (t & a).alias("is_valid"))


def _flags(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.withColumns({
        "__time_ok": parse_timestamp(F.col("transaction_time")).isNotNull(),
        "__amount_ok": parse_amount(F.col("amount")).isNotNull(),
    })


def _invalid_reason() -> Column:
    """Why a flagged line is invalid, NULL if it is valid."""
    t, a = F.col("__time_ok"), F.col("__amount_ok")
    return F.when(~t & a, "bad_time").when(t & ~a, "bad_amount").when(~t & ~a, "bad_both")


def invalid_reasons_by_file(raw_sales: DataFrame) -> DataFrame:
    """Per loaded sales file and load: total lines and how many failed, and why."""
    flagged = _flags(raw_sales)
    t, a = F.col("__time_ok"), F.col("__amount_ok")
    return flagged.groupBy("_source_file", "_loaded_at").agg(
        F.first("_batch_date", ignorenulls=True).alias("_batch_date"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~t & a).alias("bad_time_only"),
        F.count_if(t & ~a).alias("bad_amount_only"),
        F.count_if(~t & ~a).alias("bad_both"),
        F.count_if(t & a).alias("valid_rows"),
    ).select(
        "_source_file", "_loaded_at", "_batch_date", "total_rows",
        "bad_time_only", "bad_amount_only", "bad_both", "valid_rows",
    )


def invalid_sales_extract(raw_sales: DataFrame) -> DataFrame:
    """Every invalid delivered line with its reason, texts copied unchanged."""
    return _flags(deliveries(raw_sales)).withColumn("reason", _invalid_reason()).where("reason IS NOT NULL").select(
        *DELIVERY, "_batch_date", "store_token", "transaction_id", "transaction_time", "amount", "reason",
    )


def sales_to_resend(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Transactions that no report counts because only invalid lines of them ever arrived.

    One row per transaction with how often it was sent and what its latest
    line said. A single valid line, however old or new, takes it off the list.
    """
    lines = _flags(deliveries(raw_sales)).withColumn("reason", _invalid_reason())
    sent = lines.groupBy(*SALES_KEY).agg(
        F.count(F.lit(1)).alias("lines_sent"), F.count_if(F.col("reason").isNull()).alias("__valid"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max_by(F.struct("_loaded_at", "_source_file", "transaction_time", "amount", "reason"), F.struct(*DELIVERY)).alias("__last"),
    ).where("__valid = 0")
    counted = fact.select(*[F.col(k).alias(f"__{k}") for k in SALES_KEY])
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in SALES_KEY])
    return sent.join(counted, same_key, "left_anti").select(
        *SALES_KEY, "lines_sent", "first_loaded_at", F.col("__last._loaded_at").alias("last_loaded_at"),
        F.col("__last._source_file").alias("source_file"), "__last.transaction_time", "__last.amount", "__last.reason")


def invalid_rate_alert(raw_sales: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Batch dates whose share of invalid lines is above `threshold`."""
    flagged = stage_sales(raw_sales)
    per_batch = flagged.groupBy(F.col("_batch_date").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(~F.col("is_valid")).alias("invalid_rows")
    )
    rate = (F.col("invalid_rows") / F.col("total_rows")).cast("double")
    return per_batch.withColumn("invalid_rate", rate).where(F.col("invalid_rate") > threshold)


def _field_rules() -> dict[str, dict[str, Column | None]]:
    """Per entity and field, when a value keeps the documented format (None: any text does)."""
    text = F.col
    return {
        "sales": {
            "store_token": None,
            "transaction_id": None,
            "receipt_token": text("receipt_token").rlike(r"^[A-Za-z0-9]{5,30}\z"),
            "transaction_time": parse_timestamp(text("transaction_time")).isNotNull(),
            "amount": parse_amount(text("amount")).isNotNull(),
            "user_role": text("user_role").isin("cashier", "manager", "supervisor"),
        },
        "stores": {
            "store_group": text("store_group").rlike(r"^[0-9A-F]{8}\z"),
            "store_token": None,
            "store_name": valid_store_name(text("store_name")),
        },
    }


def field_quality_by_batch(raw_sales: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Per entity, batch date and field: rows, missing values and values that break the field's format.

    Each table is counted once, all fields side by side; the few counted rows
    are then split into one row per field.
    """
    def counted(raw: DataFrame, entity: str) -> DataFrame:
        rules = _field_rules()[entity]
        broken = lambda name, keeps: F.count_if(F.col(name).isNotNull() & ~keeps) if keeps is not None else F.lit(0).cast("long")
        counts = raw.groupBy(F.col("_batch_date").alias("batch_date")).agg(F.count(F.lit(1)).alias("total_rows"), *[
            F.struct(F.lit(name).alias("field"), F.count_if(F.col(name).isNull()).alias("missing"),
                     broken(name, keeps).alias("malformed")).alias(f"__{name}") for name, keeps in rules.items()])
        return counts.select(F.lit(entity).alias("entity"), "batch_date", "total_rows",
                             F.inline(F.array(*[f"__{name}" for name in rules])))

    both = counted(raw_sales, "sales").unionByName(counted(raw_stores, "stores"))
    return both.select("entity", "batch_date", "field", "total_rows", "missing", "malformed",
                       ((F.col("missing") + F.col("malformed")) / F.col("total_rows")).alias("failure_rate"))


def replayed_rows(raw_sales: DataFrame) -> DataFrame:
    """Lines appended more than once by the same run (same load time, file and row)."""
    return raw_sales.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def redelivered_files(raw_sales: DataFrame, raw_stores: DataFrame, inbox_files: DataFrame) -> DataFrame:
    """Files loaded by more than one run, or landed before and waiting in the inbox again."""
    inbox = inbox_files.select(F.col("file_name").alias("source_file")).distinct().withColumn(
        "__in_inbox", F.lit(True)
    )

    def per_file(raw: DataFrame, name: str) -> DataFrame:
        loads = raw.groupBy(F.col("_source_file").alias("source_file")).agg(
            F.count_distinct("_loaded_at").alias("loads"), F.max("_loaded_at").alias("last_loaded_at")
        )
        joined = loads.join(inbox, "source_file", "left")
        in_inbox = F.coalesce(F.col("__in_inbox"), F.lit(False))
        return joined.select(
            F.lit(name).alias("table_name"), "source_file", "loads", "last_loaded_at", in_inbox.alias("in_inbox")
        ).where((F.col("loads") >= 2) | F.col("in_inbox"))

    return per_file(raw_sales, "landed_sales").unionByName(per_file(raw_stores, "landed_stores"))


def token_case_conflicts(raw_sales: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Store tokens sent in spellings that differ only by case or surrounding space."""
    def spelled(raw: DataFrame, sales_rows, store_rows) -> DataFrame:
        return raw.where(F.col("store_token").isNotNull()).groupBy("store_token").agg(
            F.count(F.lit(1)).alias("__rows")
        ).select(
            "store_token",
            F.lower(F.regexp_replace("store_token", r"^\s+|\s+$", "")).alias("normalized_token"),
            (F.col("__rows") if sales_rows else F.lit(0).cast("long")).alias("sales_rows"),
            (F.col("__rows") if store_rows else F.lit(0).cast("long")).alias("store_rows"),
        )

    both = spelled(raw_sales, True, False).unionByName(spelled(raw_stores, False, True))
    per_norm = both.groupBy("normalized_token").agg(
        F.count_distinct("store_token").alias("spellings"),
        F.sum("sales_rows").alias("sales_rows"),
        F.sum("store_rows").alias("store_rows"),
    )
    return per_norm.where(F.col("spellings") >= 2)


def late_arrival_lag(raw_sales: DataFrame) -> DataFrame:
    """How many days after the sale each valid line arrived, as a distribution.

    Only lines whose batch date is a real yyyyMMdd calendar date count.
    """
    staged = valid_sales(raw_sales)
    batch_day = F.when(
        F.col("_batch_date").rlike(r"^[0-9]{8}$"),
        F.to_date(F.try_to_timestamp(F.col("_batch_date"), F.lit("yyyyMMdd"))),
    )
    lag = F.datediff(batch_day, F.to_date("transaction_time")).cast("int")
    lagged = staged.select(lag.alias("lag_days")).where(F.col("lag_days").isNotNull())
    per_lag = lagged.groupBy("lag_days").agg(F.count(F.lit(1)).alias("rows"))
    total = lagged.agg(F.count(F.lit(1))).scalar()
    return per_lag.withColumn("share", (F.col("rows") / total).cast("double"))


def data_freshness(raw_sales: DataFrame, raw_stores: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Latest load, latest batch date and size of each raw and core table."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.max("_loaded_at").alias("latest_loaded_at"),
            F.max("_batch_date").alias("latest_batch_date"),
            F.count(F.lit(1)).alias("rows"),
        ).select(F.lit(name).alias("table_name"), "latest_loaded_at", "latest_batch_date", "rows")

    return (
        one(raw_sales, "landed_sales")
        .unionByName(one(raw_stores, "landed_stores"))
        .unionByName(one(sales, "current_sales"))
        .unionByName(one(stores, "current_stores"))
    )


def raw_core_reconciliation(raw_sales: DataFrame) -> DataFrame:
    """Per batch date: raw lines, valid lines, distinct valid keys and rebuilt core rows.

    Lines are first summed up by batch date and key. A key's core row belongs
    to the batch date that holds its latest valid line.
    """
    latest = F.max(F.when(F.col("is_valid"), F.struct(*DELIVERY)))
    per_key = stage_sales(raw_sales).groupBy("_batch_date", *SALES_KEY).agg(
        F.count(F.lit(1)).alias("__rows"), F.count_if("is_valid").alias("__valid"), latest.alias("__latest"))
    newest = F.max("__latest").over(Window.partitionBy(*SALES_KEY))
    return per_key.withColumn("__is_core", F.col("__latest") == newest).groupBy(F.col("_batch_date").alias("batch_date")).agg(
        F.sum("__rows").alias("raw_rows"), F.sum("__valid").alias("valid_rows"),
        F.count_if(F.col("__valid") > 0).alias("valid_keys"), F.count_if("__is_core").alias("core_rows"))


def write_invalid_sales_extract(extract: DataFrame, path: str) -> None:
    """Write the invalid-line extract as a Parquet table partitioned by batch date.

    Each batch date's lines land in their own folder (undated lines in the
    NULL partition), so the partner can be sent one batch at a time and a
    reader filtering on a batch date only opens that folder.
    """
    extract.write.mode("overwrite").partitionBy("_batch_date").parquet(path)
    # Read it back with spark.sql.sources.partitionColumnTypeInference.enabled
    # off (or a schema) to keep batch dates as text.
