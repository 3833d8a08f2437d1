"""Shared pieces of the DuckDB reference SQL that states what the queries return.

The reference SQL runs in DuckDB over the same Parquet tables, registered as
views under their table names. It is written independently of the Spark
plans, in plain SQL, so the tests can compare the two row for row.
"""

from __future__ import annotations


def trimmed(x: str) -> str:
    """Text without surrounding white space."""
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def parse_time(x: str) -> str:
    """Accepted time shapes to a wall-clock TIMESTAMP, else NULL (hours above 23 rejected)."""
    s = trimmed(x)
    return rf"""(CASE
  WHEN regexp_matches({s}, '^\d{{8}}T\d{{6}}(\.\d{{1,9}})?$') AND CAST(substr({s}, 10, 2) AS INT) <= 23
    THEN TRY_CAST(regexp_replace({s}, '^(\d{{4}})(\d{{2}})(\d{{2}})T(\d{{2}})(\d{{2}})(\d{{2}})(\.\d{{1,6}})?\d*$', '\1-\2-\3 \4:\5:\6\7') AS TIMESTAMP)
  WHEN regexp_matches({s}, '^\d{{4}}-\d{{2}}-\d{{2}}$')
    THEN TRY_CAST({s} AS TIMESTAMP)
  WHEN regexp_matches({s}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?(Z|[+-]\d{{2}}:\d{{2}})?$')
       AND CAST(substr({s}, 12, 2) AS INT) <= 23
    THEN TRY_CAST(regexp_replace({s}, '^(\d{{4}}-\d{{2}}-\d{{2}})[T ](\d{{2}}:\d{{2}})(:\d{{2}})?(\.\d{{1,6}})?\d*(Z|[+-]\d{{2}}:\d{{2}})?$', '\1 \2\3\4') AS TIMESTAMP)
END)"""


def parse_money(x: str) -> str:
    """Amount text to DECIMAL(15,2): `$` and `,` removed, then a plain number, else NULL."""
    s = trimmed(f"regexp_replace({x}, '[$,]', '', 'g')")
    return rf"(CASE WHEN regexp_matches({s}, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST({s} AS DECIMAL(15,2)) END)"


def name_ok(x: str) -> str:
    """Store name present, not only spaces, under 200 characters."""
    return f"(CASE WHEN {x} IS NULL THEN false WHEN regexp_matches({x}, '^ *$') THEN false WHEN length({x}) >= 200 THEN false ELSE true END)"


def utc_day(x: str) -> str:
    """UTC calendar date of a TIMESTAMPTZ."""
    return f"CAST(({x} AT TIME ZONE 'UTC') AS DATE)"


def avg6(total: str, n: str) -> str:
    """total / n rounded half away from zero to six decimals, exactly."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    micros = f"(sign({cents}) * ((2 * abs({cents}) * 10000 + ({n})) // (2 * ({n}))))"
    return f"CAST(CAST({micros} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(19,6))"


def money_sum(x: str) -> str:
    return f"CAST(sum({x}) AS DECIMAL(25,2))"


def staged_sales(source: str = "landed_sales") -> str:
    """CTEs staged_sales and stg_sales (parsed, flagged) over a raw sales relation."""
    return f"""staged_sales AS (
  SELECT store_token, transaction_id, receipt_token, user_role,
         _batch_date, _loaded_at, _source_file, _source_row,
         {parse_time('transaction_time')} AS transaction_time,
         {parse_money('amount')} AS amount
  FROM {source}
), stg_sales AS (
  SELECT *, (transaction_time IS NOT NULL AND amount IS NOT NULL) AS is_valid FROM staged_sales
)"""


def staged_stores(source: str = "landed_stores") -> str:
    """CTE stg_stores (flagged) over a raw stores relation."""
    return f"""stg_stores AS (
  SELECT store_group, store_token, store_name, _batch_date, _loaded_at, _source_file, _source_row,
         {name_ok('store_name')} AS is_valid
  FROM {source}
)"""


STAGED_SALES = staged_sales()
STAGED_STORES = staged_stores()

FACT_COLUMNS = "store_token, transaction_id, receipt_token, transaction_time, amount, user_role, _batch_date, _loaded_at, _source_file"
DIM_COLUMNS = "store_group, store_token, store_name, _batch_date, _loaded_at, _source_file"

LATEST_ORDER = "_loaded_at DESC, _source_file DESC, _source_row DESC"

# Rebuilt fact: latest valid delivery per key (NULL keys match each other).
REBUILT_FACT = f"""rebuilt_fact AS (
  SELECT {FACT_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY store_token, transaction_id ORDER BY {LATEST_ORDER}) AS rn
    FROM stg_sales WHERE is_valid) WHERE rn = 1
)"""

# Sales delta of an incremental run over current_sales.
SALES_DELTA = f"""sales_delta AS (
  SELECT {FACT_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY store_token, transaction_id ORDER BY {LATEST_ORDER}) AS rn
    FROM stg_sales
    WHERE is_valid AND ((SELECT max(_loaded_at) FROM current_sales) IS NULL
                        OR _loaded_at > (SELECT max(_loaded_at) FROM current_sales))) WHERE rn = 1
)"""

MERGED_FACT = f"""merged_fact AS (
  SELECT t.* FROM current_sales t
  WHERE NOT EXISTS (SELECT 1 FROM sales_delta d
                    WHERE d.store_token IS NOT DISTINCT FROM t.store_token
                      AND d.transaction_id IS NOT DISTINCT FROM t.transaction_id)
  UNION ALL
  SELECT d.store_token, d.transaction_id, d.receipt_token, d.transaction_time, d.amount, d.user_role,
         CASE WHEN t.matched THEN t._batch_date ELSE d._batch_date END, d._loaded_at, d._source_file
  FROM sales_delta d LEFT JOIN (SELECT *, true AS matched FROM current_sales) t
    ON d.store_token IS NOT DISTINCT FROM t.store_token AND d.transaction_id IS NOT DISTINCT FROM t.transaction_id
)"""

STORES_DELTA = f"""stores_delta AS (
  SELECT {DIM_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY store_token ORDER BY {LATEST_ORDER}) AS rn
    FROM stg_stores
    WHERE is_valid AND ((SELECT max(_loaded_at) FROM current_stores) IS NULL
                        OR _loaded_at > (SELECT max(_loaded_at) FROM current_stores))) WHERE rn = 1
)"""

MERGED_DIM = f"""merged_dim AS (
  SELECT t.* FROM current_stores t
  WHERE NOT EXISTS (SELECT 1 FROM stores_delta d WHERE d.store_token IS NOT DISTINCT FROM t.store_token)
  UNION ALL
  SELECT d.store_group, d.store_token, d.store_name,
         CASE WHEN t.matched THEN t._batch_date ELSE d._batch_date END, d._loaded_at, d._source_file
  FROM stores_delta d LEFT JOIN (SELECT *, true AS matched FROM current_stores) t
    ON d.store_token IS NOT DISTINCT FROM t.store_token
)"""

# Per (date, store) sums of the core sales table.
DAILY_STORE = f"""daily_store AS (
  SELECT CAST(transaction_time AS DATE) AS transaction_date, store_token,
         {money_sum('amount')} AS store_total_sales, count(*) AS transactions
  FROM current_sales GROUP BY 1, 2
)"""

RANKED_STORES = """ranked_stores AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY transaction_date
                ORDER BY store_total_sales DESC, store_token ASC NULLS LAST) AS INT) AS rank
  FROM daily_store
)"""
