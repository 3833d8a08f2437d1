"""DuckDB reference SQL for the audits of the raw history."""

from salesflow.plans.duckdb_fragments import (
    FACT_COLUMNS,
    LATEST_ORDER,
    STAGED_SALES,
    name_ok,
    parse_money,
    parse_time,
)

PARSE_TIMESTAMP_SQL = f"""
SELECT t AS transaction_time_text, {parse_time('t')} AS parsed
FROM (SELECT DISTINCT transaction_time AS t FROM landed_sales WHERE transaction_time IS NOT NULL)
"""

PARSE_AMOUNT_SQL = f"""
SELECT a AS amount_text, {parse_money('a')} AS parsed
FROM (SELECT DISTINCT amount AS a FROM landed_sales WHERE amount IS NOT NULL)
"""

VALIDATE_STORE_NAME_SQL = f"""
SELECT store_name, CAST(length(store_name) AS INT) AS length, {name_ok('store_name')} AS is_valid
FROM (SELECT DISTINCT store_name FROM landed_stores)
"""

_DELIVERIES = """deliveries AS (SELECT DISTINCT ON (_loaded_at, _source_file, _source_row) * FROM landed_sales)"""

VALIDATE_SALE_SQL = f"""
WITH {_DELIVERIES}
SELECT _loaded_at, _source_file, _source_row, time_ok, amount_ok, time_ok AND amount_ok AS is_valid
FROM (SELECT *, {parse_time('transaction_time')} IS NOT NULL AS time_ok,
             {parse_money('amount')} IS NOT NULL AS amount_ok FROM deliveries)
"""

INVALID_REASONS_BY_FILE_SQL = f"""
WITH f AS (SELECT *, {parse_time('transaction_time')} IS NOT NULL AS t, {parse_money('amount')} IS NOT NULL AS a
           FROM landed_sales)
SELECT _source_file, _loaded_at, max(_batch_date) AS _batch_date, count(*) AS total_rows,
       count_if(NOT t AND a) AS bad_time_only, count_if(t AND NOT a) AS bad_amount_only,
       count_if(NOT t AND NOT a) AS bad_both, count_if(t AND a) AS valid_rows
FROM f GROUP BY _source_file, _loaded_at
"""

INVALID_SALES_EXTRACT_SQL = f"""
WITH {_DELIVERIES},
f AS (SELECT *, {parse_time('transaction_time')} IS NOT NULL AS t, {parse_money('amount')} IS NOT NULL AS a
      FROM deliveries)
SELECT _loaded_at, _source_file, _source_row, _batch_date, store_token, transaction_id, transaction_time, amount,
       CASE WHEN NOT t AND a THEN 'bad_time' WHEN t AND NOT a THEN 'bad_amount' ELSE 'bad_both' END AS reason
FROM f WHERE NOT (t AND a)
"""

SALES_TO_RESEND_SQL = f"""
WITH {_DELIVERIES},
f AS (SELECT *, {parse_time('transaction_time')} IS NOT NULL AS t, {parse_money('amount')} IS NOT NULL AS a,
             row_number() OVER (PARTITION BY store_token, transaction_id ORDER BY {LATEST_ORDER}) AS age,
             count(*) OVER (PARTITION BY store_token, transaction_id) AS lines_sent,
             min(_loaded_at) OVER (PARTITION BY store_token, transaction_id) AS first_loaded_at
      FROM deliveries)
SELECT store_token, transaction_id, lines_sent, first_loaded_at, _loaded_at AS last_loaded_at, _source_file AS source_file,
       transaction_time, amount, CASE WHEN t THEN 'bad_amount' WHEN a THEN 'bad_time' ELSE 'bad_both' END AS reason
FROM f
WHERE age = 1
  AND NOT EXISTS (SELECT 1 FROM f v WHERE v.t AND v.a AND v.store_token IS NOT DISTINCT FROM f.store_token
                                      AND v.transaction_id IS NOT DISTINCT FROM f.transaction_id)
  AND NOT EXISTS (SELECT 1 FROM current_sales c WHERE c.store_token IS NOT DISTINCT FROM f.store_token
                                                  AND c.transaction_id IS NOT DISTINCT FROM f.transaction_id)
"""

INVALID_RATE_ALERT_SQL = f"""
WITH {STAGED_SALES},
g AS (SELECT _batch_date AS batch_date, count(*) AS total_rows, count_if(NOT is_valid) AS invalid_rows
      FROM stg_sales GROUP BY _batch_date)
SELECT batch_date, total_rows, invalid_rows, invalid_rows / total_rows AS invalid_rate
FROM g WHERE invalid_rows / total_rows > 0.05
"""

REPLAYED_ROWS_SQL = """
SELECT _loaded_at, _source_file, _source_row, count(*) AS copies
FROM landed_sales GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

REDELIVERED_FILES_SQL = """
WITH l AS (
  SELECT 'landed_sales' AS table_name, _source_file AS source_file, count(DISTINCT _loaded_at) AS loads,
         max(_loaded_at) AS last_loaded_at FROM landed_sales GROUP BY _source_file
  UNION ALL
  SELECT 'landed_stores', _source_file, count(DISTINCT _loaded_at), max(_loaded_at) FROM landed_stores GROUP BY _source_file
)
SELECT table_name, source_file, loads, last_loaded_at,
       EXISTS (SELECT 1 FROM inbox_files i WHERE i.file_name = l.source_file) AS in_inbox
FROM l
WHERE loads >= 2 OR EXISTS (SELECT 1 FROM inbox_files i WHERE i.file_name = l.source_file)
"""

TOKEN_CASE_CONFLICTS_SQL = r"""
WITH t AS (
  SELECT store_token, 1 AS s, 0 AS r FROM landed_sales WHERE store_token IS NOT NULL
  UNION ALL
  SELECT store_token, 0, 1 FROM landed_stores WHERE store_token IS NOT NULL
)
SELECT lower(regexp_replace(store_token, '^\s+|\s+$', '', 'g')) AS normalized_token,
       count(DISTINCT store_token) AS spellings, sum(s) AS sales_rows, sum(r) AS store_rows
FROM t GROUP BY 1 HAVING count(DISTINCT store_token) >= 2
"""

LATE_ARRIVAL_LAG_SQL = f"""
WITH {STAGED_SALES},
l AS (SELECT CAST(try_strptime(_batch_date, '%Y%m%d') AS DATE) - CAST(transaction_time AS DATE) AS lag_days
      FROM stg_sales
      WHERE is_valid AND regexp_matches(_batch_date, '^[0-9]{{8}}$') AND try_strptime(_batch_date, '%Y%m%d') IS NOT NULL)
SELECT CAST(lag_days AS INT) AS lag_days, count(*) AS rows, count(*) / (SELECT count(*) FROM l) AS share
FROM l GROUP BY 1
"""

DATA_FRESHNESS_SQL = """
SELECT 'landed_sales' AS table_name, max(_loaded_at) AS latest_loaded_at, max(_batch_date) AS latest_batch_date,
       count(*) AS rows FROM landed_sales
UNION ALL SELECT 'landed_stores', max(_loaded_at), max(_batch_date), count(*) FROM landed_stores
UNION ALL SELECT 'current_sales', max(_loaded_at), max(_batch_date), count(*) FROM current_sales
UNION ALL SELECT 'current_stores', max(_loaded_at), max(_batch_date), count(*) FROM current_stores
"""

RAW_CORE_RECONCILIATION_SQL = f"""
WITH {STAGED_SALES},
core AS (
  SELECT {FACT_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY store_token, transaction_id ORDER BY {LATEST_ORDER}) AS rn
    FROM stg_sales WHERE is_valid) WHERE rn = 1
),
r AS (SELECT _batch_date, count(*) AS raw_rows, count_if(is_valid) AS valid_rows FROM stg_sales GROUP BY 1),
k AS (SELECT _batch_date, count(*) AS valid_keys FROM (
        SELECT DISTINCT _batch_date, store_token, transaction_id FROM stg_sales WHERE is_valid) GROUP BY 1),
c AS (SELECT _batch_date, count(*) AS core_rows FROM core GROUP BY 1)
SELECT r._batch_date AS batch_date, r.raw_rows, r.valid_rows, coalesce(k.valid_keys, 0) AS valid_keys,
       coalesce(c.core_rows, 0) AS core_rows
FROM r LEFT JOIN k ON k._batch_date IS NOT DISTINCT FROM r._batch_date
       LEFT JOIN c ON c._batch_date IS NOT DISTINCT FROM r._batch_date
"""


def _field_quality(entity: str, table: str, field: str, keeps: str) -> str:
    return f"""SELECT '{entity}' AS entity, _batch_date AS batch_date, '{field}' AS field, count(*) AS total_rows,
  count(*) FILTER (WHERE {field} IS NULL) AS missing,
  count(*) FILTER (WHERE {field} IS NOT NULL AND NOT ({keeps})) AS malformed,
  count(*) FILTER (WHERE {field} IS NULL OR NOT ({keeps})) / count(*) AS failure_rate
FROM {table} GROUP BY _batch_date"""


FIELD_QUALITY_BY_BATCH_SQL = " UNION ALL ".join([
    _field_quality("sales", "landed_sales", "store_token", "true"),
    _field_quality("sales", "landed_sales", "transaction_id", "true"),
    _field_quality("sales", "landed_sales", "receipt_token", "regexp_full_match(receipt_token, '[A-Za-z0-9]{5,30}')"),
    _field_quality("sales", "landed_sales", "transaction_time", f"{parse_time('transaction_time')} IS NOT NULL"),
    _field_quality("sales", "landed_sales", "amount", f"{parse_money('amount')} IS NOT NULL"),
    _field_quality("sales", "landed_sales", "user_role", "user_role IN ('cashier', 'manager', 'supervisor')"),
    _field_quality("stores", "landed_stores", "store_group", "regexp_full_match(store_group, '[0-9A-F]{8}')"),
    _field_quality("stores", "landed_stores", "store_token", "true"),
    _field_quality("stores", "landed_stores", "store_name", name_ok("store_name")),
])
