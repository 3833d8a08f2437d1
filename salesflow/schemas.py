"""Column layouts, keys and update lists of the feed's relations."""

from __future__ import annotations

from pyspark.sql import types as T

LINEAGE = ["_batch_date", "_loaded_at", "_source_file"]

# Business columns of the partner's files, in the order of the specification.
SALES_FIELDS = ["store_token", "transaction_id", "receipt_token", "transaction_time", "amount", "user_role"]
STORES_FIELDS = ["store_group", "store_token", "store_name"]

RAW_SALES_COLUMNS = SALES_FIELDS + LINEAGE + ["_source_row"]
RAW_STORES_COLUMNS = STORES_FIELDS + LINEAGE + ["_source_row"]

SALES_KEY = ["store_token", "transaction_id"]
STORES_KEY = ["store_token"]

# Columns a later delivery overwrites on a matched key. _batch_date is not
# listed: a matched row keeps the batch date it was first inserted with.
SALES_UPDATE_COLUMNS = ["receipt_token", "transaction_time", "amount", "user_role", "_loaded_at", "_source_file"]
STORES_UPDATE_COLUMNS = ["store_group", "store_name", "_loaded_at", "_source_file"]

# Ordering that decides which delivery of a key is the latest.
DELIVERY_ORDER = ["_loaded_at", "_source_file", "_source_row"]

FACT_SALES_COLUMNS = [
    "store_token", "transaction_id", "receipt_token", "transaction_time", "amount", "user_role",
    "_batch_date", "_loaded_at", "_source_file",
]
DIM_STORES_COLUMNS = ["store_group", "store_token", "store_name", "_batch_date", "_loaded_at", "_source_file"]

AMOUNT_TYPE = T.DecimalType(15, 2)

RAW_SALES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SALES_FIELDS]
    + [
        T.StructField("_batch_date", T.StringType()),
        T.StructField("_loaded_at", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_source_row", T.LongType()),
    ]
)
RAW_STORES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STORES_FIELDS]
    + [
        T.StructField("_batch_date", T.StringType()),
        T.StructField("_loaded_at", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_source_row", T.LongType()),
    ]
)
FACT_SALES_SCHEMA = T.StructType([
    T.StructField("store_token", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("receipt_token", T.StringType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
    T.StructField("amount", AMOUNT_TYPE),
    T.StructField("user_role", T.StringType()),
    T.StructField("_batch_date", T.StringType()),
    T.StructField("_loaded_at", T.TimestampType()),
    T.StructField("_source_file", T.StringType()),
])
DIM_STORES_SCHEMA = T.StructType([
    T.StructField("store_group", T.StringType()),
    T.StructField("store_token", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("_batch_date", T.StringType()),
    T.StructField("_loaded_at", T.TimestampType()),
    T.StructField("_source_file", T.StringType()),
])

# The reports' row limits.
BATCH_REPORT_DATES = 40
SALES_REPORT_DATES = 40
TOP_STORES_DATES = 10
TOP_STORES_PER_DATE = 5
