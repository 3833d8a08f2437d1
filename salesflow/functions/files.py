"""Facts a load derives from a file's name and first line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_batch_date(file_name: Column) -> Column:
    """Leftmost run of eight ASCII digits in a file name, else NULL.

    The value stays a string; it is not checked as a calendar date.
    """
    return F.regexp_substr(file_name, F.lit(r"[0-9]{8}"))


def route_file_type(file_name: Column) -> Column:
    """`stores`, `sales` or NULL, decided from the lower-cased name.

    The store test comes first, so `store_sales_...` files hold stores.
    """
    lowered = F.lower(file_name)
    return F.when(lowered.contains("store"), F.lit("stores")).when(lowered.contains("sale"), F.lit("sales"))


def is_csv_candidate(file_name: Column) -> Column:
    """True for names a load considers: ending in lower-case `.csv`."""
    return F.coalesce(file_name.endswith(".csv"), F.lit(False))


def is_header_line(first_line: Column) -> Column:
    """True when a file's first line, lower-cased, names a key column."""
    lowered = F.lower(first_line)
    return F.coalesce(lowered.contains("store_token") | lowered.contains("transaction_id"), F.lit(False))
