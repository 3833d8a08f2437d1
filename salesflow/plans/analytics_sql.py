"""DuckDB reference SQL for the analyses of the core sales table."""

from salesflow.plans.duckdb_fragments import DAILY_STORE, LATEST_ORDER, avg6, money_sum, parse_money, parse_time, utc_day
from salesflow.plans.history_sql import STORE_HISTORY_SCD2_SQL

REFUND_SUMMARY_SQL = """
SELECT store_token,
       count_if(amount > 0) AS sale_rows, count_if(amount < 0) AS refund_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(25,2)) AS gross_sales,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(25,2)) AS refunds,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) + coalesce(sum(amount) FILTER (WHERE amount < 0), 0)
            AS DECIMAL(25,2)) AS net_sales,
       count_if(amount < 0) / count(*) AS refund_rate
FROM current_sales GROUP BY store_token
"""

STORE_MONTHLY_SALES_SQL = f"""
SELECT store_token, CAST(date_trunc('month', transaction_time) AS DATE) AS month, count(*) AS transactions,
       {money_sum('amount')} AS total_sales, count(DISTINCT CAST(transaction_time AS DATE)) AS active_days
FROM current_sales GROUP BY 1, 2
"""

ROLE_SALES_MIX_SQL = f"""
WITH r AS (SELECT user_role, count(*) AS transactions, {money_sum('amount')} AS total_sales
           FROM current_sales GROUP BY user_role),
g AS (SELECT sum(amount) AS grand FROM current_sales)
SELECT user_role, transactions, total_sales,
       CASE WHEN g.grand <> 0 THEN CAST(total_sales AS DOUBLE) / CAST(g.grand AS DOUBLE) END AS sales_share
FROM r, g
"""

HOURLY_SALES_PROFILE_SQL = f"""
SELECT CAST(hour(transaction_time) AS INT) AS hour, count(*) AS transactions,
       {money_sum('amount')} AS total_sales, {avg6('sum(amount)', 'count(*)')} AS avg_amount
FROM current_sales GROUP BY 1
"""

STORE_SALES_PARETO_SQL = f"""
WITH s AS (SELECT store_token, {money_sum('amount')} AS total_sales FROM current_sales GROUP BY store_token),
o AS (SELECT *, CAST(row_number() OVER (ORDER BY total_sales DESC, store_token ASC NULLS LAST) AS INT) AS rank,
             sum(total_sales) OVER (ORDER BY total_sales DESC, store_token ASC NULLS LAST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM s),
g AS (SELECT sum(amount) AS grand FROM current_sales)
SELECT store_token, rank, total_sales,
       CASE WHEN g.grand <> 0 THEN CAST(running AS DOUBLE) / CAST(g.grand AS DOUBLE) END AS cumulative_share
FROM o, g
"""

_WITH_GROUP = """sg AS (SELECT s.*, d.store_group FROM current_sales s LEFT JOIN current_stores d ON d.store_token = s.store_token)"""

STORE_GROUP_ROLLUP_SQL = f"""
WITH {_WITH_GROUP}
SELECT 'store' AS level, store_group, store_token, count(*) AS transactions, {money_sum('amount')} AS total_sales
FROM sg GROUP BY store_group, store_token
UNION ALL
SELECT 'group', store_group, NULL, count(*), {money_sum('amount')} FROM sg GROUP BY store_group
UNION ALL
SELECT 'total', NULL, NULL, count(*), {money_sum('amount')} FROM sg
"""

SALES_CUBE_SQL = f"""
WITH {_WITH_GROUP}
SELECT CAST(grouping(m, user_role, store_group) AS INT) AS grouping_id, m AS month, user_role, store_group,
       count(*) AS transactions, {money_sum('amount')} AS total_sales
FROM (SELECT *, CAST(date_trunc('month', transaction_time) AS DATE) AS m FROM sg)
GROUP BY CUBE (m, user_role, store_group)
"""

DAILY_SALES_BY_ROLE_PIVOT_SQL = """
SELECT CAST(transaction_time AS DATE) AS transaction_date,
       CAST(sum(amount) FILTER (WHERE user_role = 'cashier') AS DECIMAL(25,2)) AS cashier_sales,
       CAST(sum(amount) FILTER (WHERE user_role = 'manager') AS DECIMAL(25,2)) AS manager_sales,
       CAST(sum(amount) FILTER (WHERE user_role = 'supervisor') AS DECIMAL(25,2)) AS supervisor_sales,
       CAST(sum(amount) FILTER (WHERE user_role IS NULL OR user_role NOT IN ('cashier', 'manager', 'supervisor'))
            AS DECIMAL(25,2)) AS other_sales
FROM current_sales GROUP BY 1
"""

STORE_INACTIVITY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT store_token, CAST(transaction_time AS DATE) AS day FROM current_sales
           WHERE store_token IS NOT NULL),
p AS (SELECT store_token, day AS gap_start, lead(day) OVER (PARTITION BY store_token ORDER BY day) AS gap_end FROM d)
SELECT store_token, gap_start, gap_end, CAST(gap_end - gap_start AS INT) AS gap_days
FROM p WHERE gap_end - gap_start > 7
"""

WEEK_OVER_WEEK_GROWTH_SQL = f"""
WITH w AS (SELECT CAST(date_trunc('week', transaction_time) AS DATE) AS week_start, {money_sum('amount')} AS total_sales
           FROM current_sales GROUP BY 1)
SELECT w.week_start, w.total_sales, p.total_sales AS prior_sales,
       CASE WHEN p.total_sales <> 0 THEN CAST(w.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END
         AS growth
FROM w LEFT JOIN w p ON p.week_start = w.week_start - INTERVAL 7 DAY
"""

STORE_SALES_ANOMALIES_SQL = f"""
WITH {DAILY_STORE},
b AS (
  SELECT a.store_token, a.transaction_date, a.store_total_sales,
         count(h.store_total_sales) AS n, avg(CAST(h.store_total_sales AS DOUBLE)) AS baseline_mean,
         stddev_samp(CAST(h.store_total_sales AS DOUBLE)) AS baseline_sd
  FROM daily_store a JOIN daily_store h
    ON h.store_token = a.store_token
   AND h.transaction_date BETWEEN a.transaction_date - INTERVAL 28 DAY AND a.transaction_date - INTERVAL 1 DAY
  WHERE a.store_token IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT store_token, transaction_date, store_total_sales, baseline_mean, baseline_sd,
       (CAST(store_total_sales AS DOUBLE) - baseline_mean) / baseline_sd AS z
FROM b
WHERE n >= 7 AND baseline_sd > 0 AND abs((CAST(store_total_sales AS DOUBLE) - baseline_mean) / baseline_sd) > 3
"""

STORE_SESSIONS_SQL = f"""
WITH o AS (
  SELECT store_token, transaction_time, amount,
         CASE WHEN lag(transaction_time) OVER w IS NULL
                OR transaction_time - lag(transaction_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM current_sales WHERE store_token IS NOT NULL
  WINDOW w AS (PARTITION BY store_token ORDER BY transaction_time)
),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY store_token ORDER BY transaction_time, new_session DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM o)
SELECT store_token, min(transaction_time) AS session_start, max(transaction_time) AS session_end,
       count(*) AS transactions, {money_sum('amount')} AS total_sales
FROM s GROUP BY store_token, session_no
"""

JOIN_STORE_NAME_SQL = f"""
WITH s AS (SELECT store_token, {money_sum('amount')} AS total_sales, count(*) AS transactions
           FROM current_sales GROUP BY store_token)
SELECT s.store_token, d.store_name, d.store_group, s.total_sales, s.transactions
FROM s JOIN current_stores d ON d.store_token = s.store_token
"""

ORPHAN_SALES_SQL = f"""
SELECT store_token, count(*) AS transactions, {money_sum('amount')} AS total_sales,
       min(CAST(transaction_time AS DATE)) AS first_date, max(CAST(transaction_time AS DATE)) AS last_date
FROM current_sales s
WHERE NOT EXISTS (SELECT 1 FROM current_stores d WHERE d.store_token = s.store_token)
GROUP BY store_token
"""

STORES_WITHOUT_SALES_SQL = """
SELECT store_token, store_name, store_group, _loaded_at FROM current_stores d
WHERE NOT EXISTS (SELECT 1 FROM current_sales s WHERE s.store_token = d.store_token)
"""

RECEIPT_REUSE_SQL = f"""
SELECT receipt_token, count(*) AS transactions, count(DISTINCT store_token) AS stores,
       {money_sum('amount')} AS total_amount
FROM current_sales WHERE receipt_token IS NOT NULL
GROUP BY receipt_token HAVING count(*) >= 2
"""

DUPLICATE_RECEIPTS_SAME_DAY_SQL = f"""
SELECT store_token, CAST(transaction_time AS DATE) AS transaction_date, receipt_token, count(*) AS transactions,
       {money_sum('amount')} AS total_amount
FROM current_sales WHERE receipt_token IS NOT NULL AND store_token IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

STORE_DAY_COVERAGE_SQL = """
SELECT store_token, min(d) AS first_date, max(d) AS last_date, max(d) - min(d) + 1 AS expected_days,
       count(DISTINCT d) AS days_with_sales, max(d) - min(d) + 1 - count(DISTINCT d) AS missing_days,
       count(DISTINCT d) / (max(d) - min(d) + 1) AS coverage
FROM (SELECT store_token, CAST(transaction_time AS DATE) AS d FROM current_sales WHERE store_token IS NOT NULL)
GROUP BY store_token
"""

DAILY_SALES_IN_ZONE_SQL = f"""
WITH lines AS (
  SELECT *, trim(transaction_time, E' \\t\\n\\r\\x0B\\x0C') AS text, {parse_time('transaction_time')} AS wall, {parse_money('amount')} AS money
  FROM landed_sales),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY store_token, transaction_id ORDER BY {LATEST_ORDER}) AS rn
  FROM lines WHERE wall IS NOT NULL AND money IS NOT NULL),
dated AS (
  SELECT money, CAST(wall AS DATE) AS sent,
         CAST(CASE WHEN text LIKE '%Z' THEN wall AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York'
                   WHEN text SIMILAR TO '.*[+-][0-9][0-9]:[0-9][0-9]'
                   THEN (wall - CAST(text[-6] || '1' AS INT) * to_minutes(60 * CAST(text[-5:-4] AS INT) + CAST(text[-2:] AS INT)))
                        AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York'
                   ELSE wall END AS DATE) AS day
  FROM latest WHERE rn = 1)
SELECT day AS transaction_date, count(*) AS transactions, {money_sum('money')} AS total_sales, count_if(day != sent) AS moved_in
FROM dated GROUP BY day
"""

GROUP_SALES_AS_SOLD_SQL = f"""
WITH versions AS ({STORE_HISTORY_SCD2_SQL}),
sold AS (
  SELECT transaction_time, amount,
         (SELECT max(v.version) FROM versions v
          WHERE v.store_token = s.store_token AND {utc_day('v.valid_from')} <= CAST(s.transaction_time AS DATE)) AS version,
         store_token
  FROM current_sales s)
SELECT CAST(date_trunc('month', transaction_time) AS DATE) AS month, v.store_group, count(*) AS transactions, {money_sum('amount')} AS total_sales
FROM sold s LEFT JOIN versions v ON v.store_token = s.store_token AND v.version = coalesce(s.version, 1)
GROUP BY 1, 2
"""
