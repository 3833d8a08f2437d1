"""DuckDB reference SQL for key history: merges, corrections, versions and drift."""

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
    money_sum,
    parse_money,
    parse_time,
)

# The batch date a run-by-run build keeps: that of the key's winner in the
# earliest run (load time) that delivered a valid row for it.
_FIRST_RUN_BATCH = """first_run AS (
  SELECT store_token, transaction_id, _batch_date AS first_batch FROM (
    SELECT *, row_number() OVER (PARTITION BY store_token, transaction_id
                                 ORDER BY _loaded_at ASC, _source_file DESC, _source_row DESC) AS rn
    FROM stg_sales WHERE is_valid) WHERE rn = 1
)"""

BACKFILL_BY_RUN_SQL = f"""
WITH {STAGED_SALES}, {REBUILT_FACT}, {_FIRST_RUN_BATCH}
SELECT r.store_token, r.transaction_id, r.receipt_token, r.transaction_time, r.amount, r.user_role,
       f.first_batch AS _batch_date, r._loaded_at, r._source_file
FROM rebuilt_fact r JOIN first_run f
  ON f.store_token IS NOT DISTINCT FROM r.store_token AND f.transaction_id IS NOT DISTINCT FROM r.transaction_id
"""

REBUILD_DRIFT_SQL = f"""
WITH {STAGED_SALES}, {REBUILT_FACT}, {_FIRST_RUN_BATCH}
SELECT r.store_token, r.transaction_id, r._batch_date AS rebuild_batch_date, f.first_batch AS incremental_batch_date
FROM rebuilt_fact r JOIN first_run f
  ON f.store_token IS NOT DISTINCT FROM r.store_token AND f.transaction_id IS NOT DISTINCT FROM r.transaction_id
WHERE r._batch_date IS DISTINCT FROM f.first_batch
"""

DATE_MOVES_SQL = f"""
WITH {STAGED_SALES}, {SALES_DELTA}
SELECT d.store_token, d.transaction_id, CAST(t.transaction_time AS DATE) AS old_date,
       CAST(d.transaction_time AS DATE) AS new_date, t.amount AS old_amount, d.amount AS new_amount
FROM sales_delta d JOIN current_sales t
  ON d.store_token IS NOT DISTINCT FROM t.store_token AND d.transaction_id IS NOT DISTINCT FROM t.transaction_id
WHERE CAST(t.transaction_time AS DATE) <> CAST(d.transaction_time AS DATE)
"""

DIM_STORE_CHANGES_SQL = f"""
WITH {STAGED_STORES}, {STORES_DELTA}, {MERGED_DIM},
cmp AS (
  SELECT n.store_token, o.known,
         o.store_name AS old_name, n.store_name AS new_name, o.store_group AS old_group, n.store_group AS new_group
  FROM merged_dim n LEFT JOIN (SELECT *, true AS known FROM current_stores) o
    ON o.store_token IS NOT DISTINCT FROM n.store_token
)
SELECT store_token,
       CASE WHEN known IS NULL THEN 'inserted'
            WHEN new_name IS DISTINCT FROM old_name AND new_group IS DISTINCT FROM old_group THEN 'both'
            WHEN new_name IS DISTINCT FROM old_name THEN 'renamed'
            ELSE 'regrouped' END AS change,
       old_name, new_name, old_group, new_group
FROM cmp
WHERE known IS NULL OR new_name IS DISTINCT FROM old_name OR new_group IS DISTINCT FROM old_group
"""

MERGE_UPSERT_SALES_SQL = f"""
WITH {STAGED_SALES},
sales_delta AS (
  SELECT {FACT_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY store_token, transaction_id ORDER BY {LATEST_ORDER}) AS rn
    FROM stg_sales WHERE is_valid AND _loaded_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00') WHERE rn = 1
)
SELECT t.*, 'unchanged' AS op FROM current_sales t
WHERE NOT EXISTS (SELECT 1 FROM sales_delta d WHERE d.store_token IS NOT DISTINCT FROM t.store_token
                    AND d.transaction_id IS NOT DISTINCT FROM t.transaction_id)
UNION ALL
SELECT d.store_token, d.transaction_id, d.receipt_token, d.transaction_time, d.amount, d.user_role,
       CASE WHEN t.matched THEN t._batch_date ELSE d._batch_date END, d._loaded_at, d._source_file,
       CASE WHEN t.matched THEN 'updated' ELSE 'inserted' END
FROM sales_delta d LEFT JOIN (SELECT *, true AS matched FROM current_sales) t
  ON d.store_token IS NOT DISTINCT FROM t.store_token AND d.transaction_id IS NOT DISTINCT FROM t.transaction_id
"""

MERGE_UPSERT_STORES_SQL = f"""
WITH {STAGED_STORES},
stores_delta AS (
  SELECT {DIM_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY store_token ORDER BY {LATEST_ORDER}) AS rn
    FROM stg_stores WHERE is_valid) WHERE rn = 1
)
SELECT t.*, 'unchanged' AS op FROM current_stores t
WHERE NOT EXISTS (SELECT 1 FROM stores_delta d WHERE d.store_token IS NOT DISTINCT FROM t.store_token)
UNION ALL
SELECT d.store_group, d.store_token, d.store_name,
       CASE WHEN t.matched THEN t._batch_date ELSE d._batch_date END, d._loaded_at, d._source_file,
       CASE WHEN t.matched THEN 'updated' ELSE 'inserted' END
FROM stores_delta d LEFT JOIN (SELECT *, true AS matched FROM current_stores) t
  ON d.store_token IS NOT DISTINCT FROM t.store_token
"""

CORRECTION_HISTORY_SQL = f"""
WITH deliveries AS (
  SELECT DISTINCT ON (_loaded_at, _source_file, _source_row) * FROM landed_sales
), staged_sales AS (
  SELECT store_token, transaction_id, _loaded_at, _source_file, _source_row,
         {parse_time('transaction_time')} AS transaction_time, {parse_money('amount')} AS amount FROM deliveries
), s AS (SELECT *, transaction_time IS NOT NULL AND amount IS NOT NULL AS is_valid FROM staged_sales),
k AS (
  SELECT store_token, transaction_id, count(*) AS deliveries, count_if(is_valid) AS valid_deliveries,
         arg_min(struct_pack(a := amount, d := CAST(transaction_time AS DATE)),
                 struct_pack(l := _loaded_at, f := _source_file, r := _source_row)) FILTER (WHERE is_valid) AS first_v,
         arg_max(struct_pack(a := amount, d := CAST(transaction_time AS DATE)),
                 struct_pack(l := _loaded_at, f := _source_file, r := _source_row)) FILTER (WHERE is_valid) AS last_v
  FROM s GROUP BY store_token, transaction_id
)
SELECT store_token, transaction_id, CAST(deliveries AS BIGINT) AS deliveries,
       CAST(valid_deliveries AS BIGINT) AS valid_deliveries,
       first_v.a AS first_amount, last_v.a AS latest_amount,
       CASE WHEN valid_deliveries > 0 THEN first_v.d <> last_v.d END AS date_changed
FROM k WHERE deliveries >= 2
"""

STORE_HISTORY_SCD2_SQL = f"""
WITH {STAGED_STORES},
rows AS (SELECT DISTINCT ON (_loaded_at, _source_file, _source_row) * FROM stg_stores WHERE is_valid),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN true
                 WHEN store_group IS NOT DISTINCT FROM lag(store_group) OVER w
                  AND store_name IS NOT DISTINCT FROM lag(store_name) OVER w THEN false
                 ELSE true END AS starts
  FROM rows WINDOW w AS (PARTITION BY store_token ORDER BY _loaded_at, _source_file, _source_row)
),
v AS (
  SELECT store_token,
         CAST(row_number() OVER (PARTITION BY store_token ORDER BY _loaded_at, _source_file, _source_row) AS INT) AS version,
         store_group, store_name, _loaded_at AS valid_from,
         lead(_loaded_at) OVER (PARTITION BY store_token ORDER BY _loaded_at, _source_file, _source_row) AS valid_to
  FROM marked WHERE starts
)
SELECT *, valid_to IS NULL AS is_current FROM v
"""

# The whole table as it stood after every load, compared with the load before.
REPORT_RESTATEMENTS_SQL = f"""
WITH {STAGED_SALES},
loads AS (SELECT DISTINCT _loaded_at AS moment FROM landed_sales),
state AS (
  SELECT moment, CAST(transaction_time AS DATE) AS day, count(*) AS n, {money_sum('amount')} AS total
  FROM (SELECT l.moment, s.*, row_number() OVER (PARTITION BY l.moment, store_token, transaction_id ORDER BY {LATEST_ORDER}) AS rn
        FROM loads l JOIN stg_sales s ON s._loaded_at <= l.moment WHERE s.is_valid)
  WHERE rn = 1 GROUP BY 1, 2),
every AS (
  SELECT l.moment, d.day, coalesce(n, 0) AS n, coalesce(total, 0) AS total
  FROM loads l CROSS JOIN (SELECT DISTINCT day FROM state) d LEFT JOIN state s ON s.moment = l.moment AND s.day = d.day),
compared AS (
  SELECT *, coalesce(lag(n) OVER w, 0) AS n0, coalesce(lag(total) OVER w, 0) AS total0
  FROM every WINDOW w AS (PARTITION BY day ORDER BY moment))
SELECT day AS transaction_date, moment AS _loaded_at, row_number() OVER (PARTITION BY day ORDER BY moment) - 1 AS restatement,
       n AS transactions, total AS total_sales, total - total0 AS sales_change
FROM compared WHERE n != n0 OR total != total0
"""
