"""Every query that SQL can state, compared row for row with its DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from salesflow import jobs
from salesflow.plans import analytics_sql, arrivals_sql, audit_sql, core_sql, history_sql, quality_sql, reports_sql, runs_sql
from salesflow.sources import inbox_sql
from tests.conftest import assert_same_rows

# sf0.01 is slower; set SALESFLOW_TEST_SCALES=sf0.001,odd,sf0.01 to include it.
SCALES = os.environ.get("SALESFLOW_TEST_SCALES", "sf0.001,odd").split(",")

CASES = [
    (jobs.parse_timestamp, audit_sql.PARSE_TIMESTAMP_SQL),
    (jobs.parse_amount, audit_sql.PARSE_AMOUNT_SQL),
    (jobs.validate_sale, audit_sql.VALIDATE_SALE_SQL),
    (jobs.validate_store_name, audit_sql.VALIDATE_STORE_NAME_SQL),
    (jobs.stage_sales, core_sql.STAGE_SALES_SQL),
    (jobs.stage_stores, core_sql.STAGE_STORES_SQL),
    (jobs.inbox_listing, inbox_sql.INBOX_LISTING_SQL),
    (jobs.route_file_type, inbox_sql.ROUTE_FILE_TYPE_SQL),
    (jobs.extract_batch_date, inbox_sql.EXTRACT_BATCH_DATE_SQL),
    (jobs.detect_header, inbox_sql.DETECT_HEADER_SQL),
    (jobs.normalize_columns, inbox_sql.NORMALIZE_COLUMNS_SQL),
    (jobs.parse_inbox_records, inbox_sql.PARSE_INBOX_RECORDS_SQL),
    (jobs.seven_column_layout, inbox_sql.SEVEN_COLUMN_LAYOUT_SQL),
    (jobs.load_inbox, inbox_sql.LOAD_INBOX_SQL),
    (jobs.ingest_outcomes, inbox_sql.INGEST_OUTCOMES_SQL),
    (jobs.add_lineage, inbox_sql.ADD_LINEAGE_SQL),
    (jobs.union_batches, inbox_sql.UNION_BATCHES_SQL),
    (jobs.archive_loaded_files, inbox_sql.ARCHIVE_LOADED_FILES_SQL),
    (jobs.retract_load, core_sql.RETRACT_LOAD_SQL),
    (jobs.rebuild_fact_sales, core_sql.REBUILD_FACT_SALES_SQL),
    (jobs.rebuild_dim_stores, core_sql.REBUILD_DIM_STORES_SQL),
    (jobs.dedup_sales, core_sql.DEDUP_SALES_SQL),
    (jobs.dedup_stores, core_sql.DEDUP_STORES_SQL),
    (jobs.high_water_mark, core_sql.HIGH_WATER_MARK_SQL),
    (jobs.incremental_delta, core_sql.INCREMENTAL_DELTA_SQL),
    (jobs.incremental_fact_sales, core_sql.INCREMENTAL_FACT_SALES_SQL),
    (jobs.incremental_dim_stores, core_sql.INCREMENTAL_DIM_STORES_SQL),
    (jobs.merge_upsert_sales, history_sql.MERGE_UPSERT_SALES_SQL),
    (jobs.merge_upsert_stores, history_sql.MERGE_UPSERT_STORES_SQL),
    (jobs.backfill_by_run, history_sql.BACKFILL_BY_RUN_SQL),
    (jobs.rebuild_drift, history_sql.REBUILD_DRIFT_SQL),
    (jobs.report_restatements, history_sql.REPORT_RESTATEMENTS_SQL),
    (jobs.daily_sales_in_zone, analytics_sql.DAILY_SALES_IN_ZONE_SQL),
    (jobs.group_sales_as_sold, analytics_sql.GROUP_SALES_AS_SOLD_SQL),
    (jobs.field_quality_by_batch, audit_sql.FIELD_QUALITY_BY_BATCH_SQL),
    (jobs.date_moves, history_sql.DATE_MOVES_SQL),
    (jobs.dim_store_changes, history_sql.DIM_STORE_CHANGES_SQL),
    (jobs.correction_history, history_sql.CORRECTION_HISTORY_SQL),
    (jobs.store_history_scd2, history_sql.STORE_HISTORY_SCD2_SQL),
    (jobs.report_batch_processing, reports_sql.REPORT_BATCH_PROCESSING_SQL),
    (jobs.report_sales_by_date, reports_sql.REPORT_SALES_BY_DATE_SQL),
    (jobs.report_top_stores, reports_sql.REPORT_TOP_STORES_SQL),
    (jobs.batch_counts, reports_sql.BATCH_COUNTS_SQL),
    (jobs.latest_batches, reports_sql.LATEST_BATCHES_SQL),
    (jobs.daily_sales, reports_sql.DAILY_SALES_SQL),
    (jobs.daily_distinct_stores, reports_sql.DAILY_DISTINCT_STORES_SQL),
    (jobs.daily_store_sales, reports_sql.DAILY_STORE_SALES_SQL),
    (jobs.month_running_total, reports_sql.MONTH_RUNNING_TOTAL_SQL),
    (jobs.top_store_per_day, reports_sql.TOP_STORE_PER_DAY_SQL),
    (jobs.rank_stores_per_day, reports_sql.RANK_STORES_PER_DAY_SQL),
    (jobs.top_k_per_day, reports_sql.TOP_K_PER_DAY_SQL),
    (jobs.latest_dates, reports_sql.LATEST_DATES_SQL),
    (jobs.distinct_dates, reports_sql.DISTINCT_DATES_SQL),
    (jobs.store_day_coverage, analytics_sql.STORE_DAY_COVERAGE_SQL),
    (jobs.refund_summary, analytics_sql.REFUND_SUMMARY_SQL),
    (jobs.store_monthly_sales, analytics_sql.STORE_MONTHLY_SALES_SQL),
    (jobs.role_sales_mix, analytics_sql.ROLE_SALES_MIX_SQL),
    (jobs.hourly_sales_profile, analytics_sql.HOURLY_SALES_PROFILE_SQL),
    (jobs.store_sales_pareto, analytics_sql.STORE_SALES_PARETO_SQL),
    (jobs.store_group_rollup, analytics_sql.STORE_GROUP_ROLLUP_SQL),
    (jobs.sales_cube, analytics_sql.SALES_CUBE_SQL),
    (jobs.daily_sales_by_role_pivot, analytics_sql.DAILY_SALES_BY_ROLE_PIVOT_SQL),
    (jobs.store_inactivity_gaps, analytics_sql.STORE_INACTIVITY_GAPS_SQL),
    (jobs.week_over_week_growth, analytics_sql.WEEK_OVER_WEEK_GROWTH_SQL),
    (jobs.store_sales_anomalies, analytics_sql.STORE_SALES_ANOMALIES_SQL),
    (jobs.store_sessions, analytics_sql.STORE_SESSIONS_SQL),
    (jobs.join_store_name, analytics_sql.JOIN_STORE_NAME_SQL),
    (jobs.orphan_sales, analytics_sql.ORPHAN_SALES_SQL),
    (jobs.stores_without_sales, analytics_sql.STORES_WITHOUT_SALES_SQL),
    (jobs.receipt_reuse, analytics_sql.RECEIPT_REUSE_SQL),
    (jobs.quality_suite, quality_sql.QUALITY_SUITE_SQL),
    (jobs.check_not_null, quality_sql.CHECK_NOT_NULL_SQL),
    (jobs.check_unique, quality_sql.CHECK_UNIQUE_SQL),
    (jobs.check_unique_combination, quality_sql.CHECK_UNIQUE_COMBINATION_SQL),
    (jobs.raw_core_reconciliation, audit_sql.RAW_CORE_RECONCILIATION_SQL),
    (jobs.data_freshness, audit_sql.DATA_FRESHNESS_SQL),
    (jobs.redelivered_files, audit_sql.REDELIVERED_FILES_SQL),
    (jobs.late_arrival_lag, audit_sql.LATE_ARRIVAL_LAG_SQL),
    (jobs.invalid_reasons_by_file, audit_sql.INVALID_REASONS_BY_FILE_SQL),
    (jobs.invalid_rate_alert, audit_sql.INVALID_RATE_ALERT_SQL),
    (jobs.invalid_sales_extract, audit_sql.INVALID_SALES_EXTRACT_SQL),
    (jobs.sales_to_resend, audit_sql.SALES_TO_RESEND_SQL),
    (jobs.delivery_calendar, arrivals_sql.DELIVERY_CALENDAR_SQL),
    (jobs.preview_load, arrivals_sql.PREVIEW_LOAD_SQL),
    (jobs.salvage_failed_files, inbox_sql.SALVAGE_FAILED_FILES_SQL),
    (jobs.archive_raw_history, runs_sql.ARCHIVE_RAW_HISTORY_SQL),
    (jobs.past_day_reports, runs_sql.PAST_DAY_REPORTS_SQL),
    (jobs.token_case_conflicts, audit_sql.TOKEN_CASE_CONFLICTS_SQL),
    (jobs.replayed_rows, audit_sql.REPLAYED_ROWS_SQL),
    (jobs.inbox_backlog, inbox_sql.INBOX_BACKLOG_SQL),
    (jobs.duplicate_receipts_same_day, analytics_sql.DUPLICATE_RECEIPTS_SAME_DAY_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folders, scale, job, sql):
    assert_same_rows(job(spark, folders[scale]), folders[scale], sql)
