"""DuckDB reference SQL for the delivery calendar and the preview of a load."""

from salesflow.plans.duckdb_fragments import MERGED_FACT, SALES_DELTA, STAGED_SALES, parse_money, parse_time
from salesflow.sources.inbox_sql import PARSED_INBOX

_DAY = "CAST(try_strptime({}, '%Y%m%d') AS DATE)"

DELIVERY_CALENDAR_SQL = f"""
WITH {PARSED_INBOX},
landed AS (SELECT {_DAY.format('_batch_date')} AS d, count(DISTINCT _source_file) AS n FROM landed_sales GROUP BY 1),
waiting AS (SELECT {_DAY.format('f.batch_date')} AS d, count(*) AS n FROM outcomes o JOIN files f USING (file_name)
            WHERE o.status = 'loaded' AND o.entity = 'sales' GROUP BY 1),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT d FROM landed UNION ALL SELECT d FROM waiting)),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span WHERE lo IS NOT NULL)
SELECT d AS delivery_date, coalesce(l.n, 0) AS landed_files, coalesce(w.n, 0) AS waiting_files,
       CASE WHEN l.n > 0 THEN 'landed' WHEN w.n > 0 THEN 'waiting' ELSE 'missing' END AS status
FROM days LEFT JOIN landed l USING (d) LEFT JOIN waiting w USING (d)
"""

PREVIEW_LOAD_SQL = f"""
WITH {PARSED_INBOX}, {STAGED_SALES}, {SALES_DELTA}, {MERGED_FACT},
waiting AS (SELECT file_name FROM outcomes WHERE status = 'loaded' AND entity = 'sales'),
typed AS (SELECT file_name, record_no, store_token, transaction_id, receipt_token, user_role,
                 {parse_time('transaction_time')} AS transaction_time, {parse_money('amount')} AS amount
          FROM parsed WHERE entity = 'sales'),
ranked AS (SELECT *, transaction_time IS NOT NULL AND amount IS NOT NULL AS ok,
                  row_number() OVER (PARTITION BY store_token, transaction_id, transaction_time IS NOT NULL AND amount IS NOT NULL
                                     ORDER BY file_name DESC, record_no DESC) AS age FROM typed),
judged AS (
  SELECT r.file_name, r.amount, m.amount AS old_amount,
         CASE WHEN NOT r.ok THEN 'invalid' WHEN r.age > 1 THEN 'superseded' WHEN m.hit IS NULL THEN 'added'
              WHEN r.receipt_token IS DISTINCT FROM m.receipt_token OR r.transaction_time IS DISTINCT FROM m.transaction_time
                OR r.amount IS DISTINCT FROM m.amount OR r.user_role IS DISTINCT FROM m.user_role THEN 'changed'
              ELSE 'unchanged' END AS effect
  FROM ranked r LEFT JOIN (SELECT *, true AS hit FROM merged_fact) m
    ON r.store_token IS NOT DISTINCT FROM m.store_token AND r.transaction_id IS NOT DISTINCT FROM m.transaction_id)
SELECT file_name, count(effect) AS records, count(*) FILTER (effect = 'invalid') AS invalid, count(*) FILTER (effect = 'superseded') AS superseded,
       count(*) FILTER (effect = 'added') AS added, count(*) FILTER (effect = 'changed') AS changed, count(*) FILTER (effect = 'unchanged') AS unchanged,
       CAST(coalesce(sum(CASE effect WHEN 'added' THEN amount WHEN 'changed' THEN amount - old_amount END), 0) AS DECIMAL(25,2)) AS sales_change
FROM waiting LEFT JOIN judged USING (file_name) GROUP BY file_name
"""
