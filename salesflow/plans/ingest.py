"""Loading the inbox into the raw tables.

A load parses every candidate file of the inbox in one distributed pass
(never one job per file), stamps lineage on each record and reports every
file's outcome: loaded, failed (a record with more fields than its header or
layout; such a file writes nothing) or skipped (its name names no entity).
A failed or skipped file never stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions import extract_batch_date
from salesflow.plans.core import mark_literal
from salesflow.schemas import RAW_SALES_COLUMNS, RAW_STORES_COLUMNS
from collections.abc import Callable

from salesflow.operators.materialize import keep_as_is
from salesflow.sources.inbox import inbox_listing, parse_inbox

Keep = Callable[[DataFrame], DataFrame]


def with_lineage(parsed: DataFrame, loaded_at_micros: int) -> DataFrame:
    """Stamp parsed records with batch date (from the file name), load time, file and position."""
    return parsed.withColumns({
        "_batch_date": extract_batch_date(F.col("file_name")),
        "_loaded_at": mark_literal(loaded_at_micros),
        "_source_file": F.col("file_name"),
        "_source_row": F.col("record_no"),
    })


def load_records(
    files: DataFrame, lines: DataFrame, loaded_at_micros: int, keep: Keep = keep_as_is
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(raw sales rows, raw stores rows, per-file outcomes) of loading the inbox once."""
    parsed, outcomes = parse_inbox(files, lines, keep)
    stamped = with_lineage(parsed, loaded_at_micros)
    sales = stamped.where(F.col("entity") == "sales").select(*RAW_SALES_COLUMNS)
    stores = stamped.where(F.col("entity") == "stores").select(*RAW_STORES_COLUMNS)
    return sales, stores, outcomes


def load_outcomes(files: DataFrame, lines: DataFrame, keep: Keep = keep_as_is) -> DataFrame:
    """One row per candidate file: file_name, entity, status, rows_loaded."""
    _, outcomes = parse_inbox(files, lines, keep)
    return outcomes.select("file_name", "entity", "status", "rows_loaded")


def add_lineage(files: DataFrame, lines: DataFrame, loaded_at_micros: int, keep: Keep = keep_as_is) -> DataFrame:
    """Lineage of every record a load appends: file, position, entity, batch date, load time."""
    parsed, _ = parse_inbox(files, lines, keep)
    return with_lineage(parsed, loaded_at_micros).select(
        "_source_file", "_source_row", "entity", "_batch_date", "_loaded_at"
    )


def union_batches(
    raw_sales: DataFrame, files: DataFrame, lines: DataFrame, loaded_at_micros: int, keep: Keep = keep_as_is
) -> DataFrame:
    """Raw sales after a load: the history plus this run's sales records, duplicates kept."""
    sales, _, _ = load_records(files, lines, loaded_at_micros, keep)
    return raw_sales.select(*RAW_SALES_COLUMNS).unionByName(sales)


def seven_column_layout(files: DataFrame, lines: DataFrame, keep: Keep = keep_as_is) -> DataFrame:
    """Records of loadable sales files laid out with source_id (dropped) before user_role."""
    parsed, outcomes = parse_inbox(files, lines, keep)
    seven = outcomes.where((F.col("status") == "loaded") & (F.col("entity") == "sales") & F.col("source_id_layout"))
    return parsed.join(seven.select("file_name"), "file_name", "left_semi").select(
        "file_name", "record_no", "store_token", "transaction_id", "receipt_token", "transaction_time",
        "amount", "user_role",
    )


def ingest_outcomes(files: DataFrame, lines: DataFrame, keep: Keep = keep_as_is) -> DataFrame:
    """One row tallying a load: files found, loaded, failed, skipped and records loaded."""
    _, outcomes = parse_inbox(files, lines, keep)
    return outcomes.agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status") == "failed").alias("files_failed"),
        F.count_if(F.col("status") == "skipped").alias("files_skipped"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("records_loaded"),
    )


def remaining_inbox(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The inbox after a run: every file except those loaded."""
    loaded = outcomes.where(F.col("status") == "loaded").select("file_name")
    return files.join(loaded, "file_name", "left_anti")


def archive_loaded_files(files: DataFrame, lines: DataFrame, keep: Keep = keep_as_is) -> DataFrame:
    """Files left in the inbox after one load (file_name, size_bytes)."""
    _, outcomes = parse_inbox(files, lines, keep)
    return remaining_inbox(files, outcomes).select("file_name", "size_bytes")


__all__ = [
    "add_lineage",
    "archive_loaded_files",
    "inbox_listing",
    "ingest_outcomes",
    "load_outcomes",
    "load_records",
    "remaining_inbox",
    "seven_column_layout",
    "union_batches",
]


def inbox_backlog(files: DataFrame, lines: DataFrame, keep: Keep = keep_as_is) -> DataFrame:
    """Every file in the inbox with what a load would do with it and how long it has waited.

    status is `loaded`, `failed` or `skipped` for candidate files, `ignored`
    for names a load does not consider; age_hours counts from the file's
    modification to the newest modification in the inbox.
    """
    _, outcomes = parse_inbox(files, lines, keep)
    newest = files.agg(F.max("modified_at")).scalar()
    joined = files.join(outcomes.select("file_name", "entity", "status", "rows_loaded"), "file_name", "left")
    age = (F.unix_micros(newest) - F.unix_micros("modified_at")) / F.lit(3_600_000_000)
    return joined.select(
        "file_name", "size_bytes", "modified_at", "entity",
        F.coalesce(F.col("status"), F.lit("ignored")).alias("status"), "rows_loaded",
        age.cast("double").alias("age_hours"),
    )
