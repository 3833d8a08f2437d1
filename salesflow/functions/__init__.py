"""Column expressions shared by the pipeline.

All of them are built from Spark's own functions, so they run inside whole
stage code generation and never leave the JVM.
"""

from salesflow.functions.dates import month_start, rounded_average, utc_date, week_start
from salesflow.functions.files import extract_batch_date, is_csv_candidate, is_header_line, route_file_type
from salesflow.functions.parsing import parse_amount, parse_timestamp
from salesflow.functions.validation import valid_sale, valid_store_name

__all__ = [
    "extract_batch_date",
    "is_csv_candidate",
    "is_header_line",
    "month_start",
    "parse_amount",
    "parse_timestamp",
    "rounded_average",
    "route_file_type",
    "utc_date",
    "valid_sale",
    "valid_store_name",
    "week_start",
]
