"""DuckDB reference SQL for the reports and their building blocks."""

from salesflow.plans.duckdb_fragments import (
    DAILY_STORE,
    RANKED_STORES,
    STAGED_SALES,
    avg6,
    money_sum,
    utc_day,
)

BATCH_COUNTS_SQL = f"""
WITH {STAGED_SALES}
SELECT _batch_date AS batch_date,
       CAST(count(*) AS BIGINT) AS total_raw_transactions,
       CAST(count_if(is_valid) AS BIGINT) AS valid_transactions,
       CAST(count_if(NOT is_valid) AS BIGINT) AS invalid_transactions,
       max({utc_day('_loaded_at')}) AS processing_date
FROM stg_sales GROUP BY _batch_date
"""

REPORT_BATCH_PROCESSING_SQL = f"""
WITH counts AS ({BATCH_COUNTS_SQL})
SELECT current_date AS snapshot_date, * FROM counts
ORDER BY batch_date DESC NULLS FIRST LIMIT 40
"""

LATEST_BATCHES_SQL = """
SELECT batch_date, CAST(row_number() OVER (ORDER BY batch_date DESC NULLS FIRST) AS INT) AS position
FROM (SELECT DISTINCT _batch_date AS batch_date FROM landed_sales)
ORDER BY batch_date DESC NULLS FIRST LIMIT 40
"""

DAILY_SALES_SQL = f"""
SELECT CAST(transaction_time AS DATE) AS transaction_date, count(*) AS transactions,
       {money_sum('amount')} AS total_sales, {avg6('sum(amount)', 'count(*)')} AS avg_sales
FROM current_sales GROUP BY 1
"""

DAILY_DISTINCT_STORES_SQL = """
SELECT CAST(transaction_time AS DATE) AS transaction_date, count(DISTINCT store_token) AS num_stores
FROM current_sales GROUP BY 1
"""

DAILY_STORE_SALES_SQL = f"""
WITH {DAILY_STORE} SELECT * FROM daily_store
"""

MONTH_RUNNING_TOTAL_SQL = f"""
WITH d AS (SELECT CAST(transaction_time AS DATE) AS transaction_date, {money_sum('amount')} AS total_sales
           FROM current_sales GROUP BY 1)
SELECT transaction_date, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY date_trunc('month', transaction_date) ORDER BY transaction_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(35,2)) AS month_accumulated_sales
FROM d
"""

RANK_STORES_PER_DAY_SQL = f"""
WITH {DAILY_STORE}, {RANKED_STORES}
SELECT transaction_date, store_token, store_total_sales, rank FROM ranked_stores
"""

TOP_STORE_PER_DAY_SQL = f"""
WITH {DAILY_STORE}, {RANKED_STORES}
SELECT transaction_date, store_token, store_total_sales FROM ranked_stores WHERE rank = 1
"""

TOP_K_PER_DAY_SQL = f"""
WITH {DAILY_STORE}, {RANKED_STORES}
SELECT transaction_date, rank, store_token, store_total_sales FROM ranked_stores WHERE rank <= 5
"""

LATEST_DATES_SQL = """
SELECT transaction_date, CAST(row_number() OVER (ORDER BY transaction_date DESC) AS INT) AS position
FROM (SELECT DISTINCT CAST(transaction_time AS DATE) AS transaction_date FROM current_sales)
ORDER BY transaction_date DESC LIMIT 40
"""

DISTINCT_DATES_SQL = """
SELECT CAST(transaction_time AS DATE) AS transaction_date, min(transaction_time) AS first_time,
       max(transaction_time) AS last_time
FROM current_sales GROUP BY 1
"""

REPORT_SALES_BY_DATE_SQL = f"""
WITH {DAILY_STORE}, {RANKED_STORES},
daily AS (
  SELECT CAST(transaction_time AS DATE) AS transaction_date, count(DISTINCT store_token) AS num_stores,
         {money_sum('amount')} AS total_sales, {avg6('sum(amount)', 'count(*)')} AS avg_sales
  FROM current_sales GROUP BY 1 ORDER BY 1 DESC LIMIT 40
)
SELECT current_date AS snapshot_date, d.transaction_date, d.num_stores, d.total_sales, d.avg_sales,
       CAST(sum(d.total_sales) OVER (PARTITION BY date_trunc('month', d.transaction_date) ORDER BY d.transaction_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(35,2)) AS month_accumulated_sales,
       r.store_token AS top_store_token
FROM daily d LEFT JOIN ranked_stores r ON r.transaction_date = d.transaction_date AND r.rank = 1
ORDER BY d.transaction_date DESC
"""

REPORT_TOP_STORES_SQL = f"""
WITH {DAILY_STORE}, {RANKED_STORES},
dates AS (SELECT DISTINCT transaction_date FROM daily_store ORDER BY 1 DESC LIMIT 10)
SELECT current_date AS snapshot_date, r.transaction_date, r.rank, r.store_total_sales, r.store_token, s.store_name
FROM ranked_stores r JOIN dates USING (transaction_date) JOIN current_stores s ON s.store_token = r.store_token
WHERE r.rank <= 5
ORDER BY r.transaction_date DESC, r.rank
"""
