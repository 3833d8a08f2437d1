"""DuckDB reference SQL for the what runs leave: relation sizes, archived lines and past reports."""

from salesflow.plans.duckdb_fragments import (
    MERGED_DIM,
    MERGED_FACT,
    REBUILT_FACT,
    SALES_DELTA,
    STORES_DELTA,
    staged_sales,
    staged_stores,
)
from salesflow.plans.reports_sql import REPORT_SALES_BY_DATE_SQL
from salesflow.sources.inbox_sql import PARSED_INBOX

# Report sizes over merged_fact / merged_dim and the staged raw sales.
_REPORT_SIZES = """
SELECT 'rpt_batch_processing', least(40, (SELECT count(*) FROM (SELECT DISTINCT _batch_date FROM stg_sales)))
UNION ALL
SELECT 'rpt_sales_by_date', least(40, (SELECT count(DISTINCT CAST(transaction_time AS DATE)) FROM merged_fact))
UNION ALL
SELECT 'rpt_top_stores', (
  SELECT count(*) FROM (
    SELECT d, store_token, row_number() OVER (PARTITION BY d ORDER BY s DESC, store_token ASC NULLS LAST) AS rank
    FROM (SELECT CAST(transaction_time AS DATE) AS d, store_token, sum(amount) AS s FROM merged_fact GROUP BY 1, 2)
    WHERE d IN (SELECT DISTINCT CAST(transaction_time AS DATE) FROM merged_fact ORDER BY 1 DESC LIMIT 10)
  ) r JOIN merged_dim m ON m.store_token = r.store_token WHERE r.rank <= 5)"""

TRANSFORM_ALL_SQL = f"""
WITH {staged_sales()}, {staged_stores()}, {SALES_DELTA}, {MERGED_FACT}, {STORES_DELTA}, {MERGED_DIM}
SELECT 'stg_stores' AS relation, count(*) AS row_count FROM landed_stores
UNION ALL SELECT 'stg_sales', count(*) FROM landed_sales
UNION ALL SELECT 'dim_stores', count(*) FROM merged_dim
UNION ALL SELECT 'fact_sales', count(*) FROM merged_fact
UNION ALL {_REPORT_SIZES}
"""

_LOAD_TIME = """(SELECT max(m) + INTERVAL 1 HOUR FROM (
    SELECT max(modified_at) AS m FROM inbox_files UNION ALL SELECT max(_loaded_at) FROM landed_sales
    UNION ALL SELECT max(_loaded_at) FROM landed_stores))"""


def raw_after_load(load_time: str) -> str:
    """CTEs raw_sales_all and raw_stores_all: the landed history plus the inbox loaded at `load_time`."""
    return f"""{PARSED_INBOX},
raw_sales_all AS (
  SELECT store_token, transaction_id, receipt_token, transaction_time, amount, user_role,
         _batch_date, _loaded_at, _source_file, _source_row FROM landed_sales
  UNION ALL
  SELECT store_token, transaction_id, receipt_token, transaction_time, amount, user_role,
         nullif(regexp_extract(file_name, '[0-9]{{8}}'), ''), {load_time}, file_name, record_no
  FROM parsed WHERE entity = 'sales'
), raw_stores_all AS (
  SELECT store_group, store_token, store_name, _batch_date, _loaded_at, _source_file, _source_row FROM landed_stores
  UNION ALL
  SELECT store_group, store_token, store_name,
         nullif(regexp_extract(file_name, '[0-9]{{8}}'), ''), {load_time}, file_name, record_no
  FROM parsed WHERE entity = 'stores'
)"""


DAILY_RUN_SQL = f"""
WITH {raw_after_load(_LOAD_TIME)}, {staged_sales('raw_sales_all')}, {staged_stores('raw_stores_all')},
{SALES_DELTA}, {MERGED_FACT}, {STORES_DELTA}, {MERGED_DIM}
SELECT 'raw_sales' AS relation, count(*) AS row_count FROM raw_sales_all
UNION ALL SELECT 'raw_stores', count(*) FROM raw_stores_all
UNION ALL SELECT 'dim_stores', count(*) FROM merged_dim
UNION ALL SELECT 'fact_sales', count(*) FROM merged_fact
UNION ALL {_REPORT_SIZES}
"""

ARCHIVE_RAW_HISTORY_SQL = """
WITH shown AS (SELECT DISTINCT _batch_date AS day FROM landed_sales ORDER BY day DESC NULLS FIRST LIMIT 40),
judged AS (
  SELECT _loaded_at, _loaded_at < TIMESTAMPTZ '2024-04-15 00:00:00+00'
         AND coalesce(_loaded_at <= (SELECT max(_loaded_at) FROM current_sales), false)
         AND NOT EXISTS (SELECT 1 FROM shown WHERE day IS NOT DISTINCT FROM _batch_date) AS goes
  FROM landed_sales)
SELECT _loaded_at, count(*) FILTER (goes) AS archived_rows, count(*) FILTER (NOT goes) AS kept_rows FROM judged GROUP BY 1
"""

# The present report over a fact rebuilt from what had been loaded by the end of the day.
PAST_DAY_REPORTS_SQL = f"""
WITH known AS (SELECT * FROM landed_sales WHERE _loaded_at < TIMESTAMPTZ '2024-04-16 00:00:00+00'),
{staged_sales('known')}, {REBUILT_FACT}, current_sales AS (SELECT * FROM rebuilt_fact)
SELECT DATE '2024-04-15' AS snapshot_date, * EXCLUDE (snapshot_date) FROM ({REPORT_SALES_BY_DATE_SQL})
"""
