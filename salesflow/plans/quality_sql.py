"""DuckDB reference SQL for the data checks."""

CHECK_NOT_NULL_SQL = """
SELECT 'current_stores' AS table_name, 'store_token' AS column_name, count_if(store_token IS NULL) AS null_rows FROM current_stores
UNION ALL SELECT 'current_stores', 'store_name', count_if(store_name IS NULL) FROM current_stores
UNION ALL SELECT 'current_sales', 'store_token', count_if(store_token IS NULL) FROM current_sales
UNION ALL SELECT 'current_sales', 'transaction_id', count_if(transaction_id IS NULL) FROM current_sales
UNION ALL SELECT 'current_sales', 'transaction_time', count_if(transaction_time IS NULL) FROM current_sales
UNION ALL SELECT 'current_sales', 'amount', count_if(amount IS NULL) FROM current_sales
UNION ALL SELECT 'current_sales', 'user_role', count_if(user_role IS NULL) FROM current_sales
"""

CHECK_UNIQUE_SQL = """
SELECT 'current_stores' AS table_name, store_token, count(*) AS n FROM current_stores
WHERE store_token IS NOT NULL GROUP BY store_token HAVING count(*) > 1
UNION ALL
SELECT 'landed_stores', store_token, count(*) FROM landed_stores
WHERE store_token IS NOT NULL GROUP BY store_token HAVING count(*) > 1
"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT 'current_sales' AS table_name, store_token, transaction_id, count(*) AS n FROM current_sales
GROUP BY store_token, transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'landed_sales', store_token, transaction_id, count(*) FROM landed_sales
GROUP BY store_token, transaction_id HAVING count(*) > 1
"""

QUALITY_SUITE_SQL = """
WITH c AS (
  SELECT 'current_stores' AS model, 'not_null' AS check_name, 'store_token' AS columns,
         count_if(store_token IS NULL) AS failures FROM current_stores
  UNION ALL SELECT 'current_stores', 'not_null', 'store_name', count_if(store_name IS NULL) FROM current_stores
  UNION ALL SELECT 'current_stores', 'unique', 'store_token', count(*) FROM (
    SELECT store_token FROM current_stores WHERE store_token IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'current_sales', 'not_null', 'store_token', count_if(store_token IS NULL) FROM current_sales
  UNION ALL SELECT 'current_sales', 'not_null', 'transaction_id', count_if(transaction_id IS NULL) FROM current_sales
  UNION ALL SELECT 'current_sales', 'not_null', 'transaction_time', count_if(transaction_time IS NULL) FROM current_sales
  UNION ALL SELECT 'current_sales', 'not_null', 'amount', count_if(amount IS NULL) FROM current_sales
  UNION ALL SELECT 'current_sales', 'not_null', 'user_role', count_if(user_role IS NULL) FROM current_sales
  UNION ALL SELECT 'current_sales', 'unique_combination', 'store_token,transaction_id', count(*) FROM (
    SELECT store_token, transaction_id FROM current_sales GROUP BY 1, 2 HAVING count(*) > 1)
)
SELECT model, check_name, columns, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
"""
