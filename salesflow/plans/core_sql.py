"""DuckDB reference SQL for staging and the core tables."""

from salesflow.plans.duckdb_fragments import (
    DIM_COLUMNS,
    FACT_COLUMNS,
    LATEST_ORDER,
    MERGED_DIM,
    MERGED_FACT,
    REBUILT_FACT,
    SALES_DELTA,
    STAGED_SALES,
    STAGED_STORES,
    STORES_DELTA,
)

STAGE_SALES_SQL = f"""
WITH {STAGED_SALES}
SELECT store_token, transaction_id, receipt_token, user_role, _batch_date, _loaded_at, _source_file, _source_row,
       transaction_time, amount, is_valid
FROM stg_sales
"""

STAGE_STORES_SQL = f"""
WITH {STAGED_STORES} SELECT * FROM stg_stores
"""

REBUILD_FACT_SALES_SQL = f"""
WITH {STAGED_SALES}, {REBUILT_FACT} SELECT * FROM rebuilt_fact
"""

REBUILD_DIM_STORES_SQL = f"""
WITH {STAGED_STORES}
SELECT {DIM_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY store_token ORDER BY {LATEST_ORDER}) AS rn
  FROM stg_stores WHERE is_valid) WHERE rn = 1
"""

DEDUP_SALES_SQL = f"""
WITH {STAGED_SALES}
SELECT {FACT_COLUMNS}, _source_row, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY store_token, transaction_id ORDER BY {LATEST_ORDER}) AS rn,
         count(*) OVER (PARTITION BY store_token, transaction_id) AS versions
  FROM stg_sales WHERE is_valid) WHERE rn = 1
"""

DEDUP_STORES_SQL = f"""
WITH {STAGED_STORES}
SELECT {DIM_COLUMNS}, _source_row, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY store_token ORDER BY {LATEST_ORDER}) AS rn,
         count(*) OVER (PARTITION BY store_token) AS versions
  FROM stg_stores WHERE is_valid) WHERE rn = 1
"""

HIGH_WATER_MARK_SQL = """
SELECT 'current_sales' AS table_name, max(_loaded_at) AS mark,
       count(*) FILTER (WHERE _loaded_at = (SELECT max(_loaded_at) FROM current_sales)) AS rows_at_mark
FROM current_sales
UNION ALL
SELECT 'current_stores', max(_loaded_at),
       count(*) FILTER (WHERE _loaded_at = (SELECT max(_loaded_at) FROM current_stores))
FROM current_stores
"""

INCREMENTAL_DELTA_SQL = f"""
WITH {STAGED_SALES}
SELECT store_token, transaction_id, receipt_token, user_role, _batch_date, _loaded_at, _source_file, _source_row,
       transaction_time, amount
FROM stg_sales
WHERE is_valid AND ((SELECT max(_loaded_at) FROM current_sales) IS NULL
                    OR _loaded_at > (SELECT max(_loaded_at) FROM current_sales))
"""

INCREMENTAL_FACT_SALES_SQL = f"""
WITH {STAGED_SALES}, {SALES_DELTA}, {MERGED_FACT} SELECT * FROM merged_fact
"""

INCREMENTAL_DIM_STORES_SQL = f"""
WITH {STAGED_STORES}, {STORES_DELTA}, {MERGED_DIM} SELECT * FROM merged_dim
"""

RETRACT_LOAD_SQL = f"""
WITH before AS (WITH {STAGED_SALES}, {REBUILT_FACT} SELECT * FROM rebuilt_fact),
after AS (
  WITH kept AS (SELECT * FROM landed_sales WHERE _loaded_at <> (SELECT max(_loaded_at) FROM landed_sales)),
  {STAGED_SALES.replace("landed_sales", "kept")}, {REBUILT_FACT}
  SELECT * FROM rebuilt_fact)
SELECT b.store_token, b.transaction_id, CASE WHEN a._loaded_at IS NULL THEN 'removed' ELSE 'restored' END AS action,
       b.transaction_time AS retracted_time, b.amount AS retracted_amount,
       a.transaction_time AS restored_time, a.amount AS restored_amount, a._loaded_at AS restored_loaded_at
FROM before b LEFT JOIN after a
  ON b.store_token IS NOT DISTINCT FROM a.store_token AND b.transaction_id IS NOT DISTINCT FROM a.transaction_id
WHERE b._loaded_at = (SELECT max(_loaded_at) FROM landed_sales)
"""
