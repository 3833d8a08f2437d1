"""Ready-to-run jobs: each reads the tables it needs from a folder of Parquet
tables (`<folder>/<table>.parquet`) and returns its result as a DataFrame.

These are the entry points a scheduler or notebook calls, one per report,
check or pipeline step. Parameters default to the pipeline's standard
settings (40 audit and sales dates, 10 dates of top 5 stores, a 5% invalid
alert threshold ...). Jobs that write keep their tables under a fresh folder
below `spark.checkpoint.dir`, the shared folder every executor can reach.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.plans import analytics, archiving, arrivals, audit, core, history, ingest, past, quality, reports, retraction, runs, salvage, staging, views
from salesflow.operators.materialize import CheckpointTables
from salesflow.session import work_folder
from salesflow.sources import inbox
from salesflow.sources.tables import read_table

# Start of the window merged by merge_upsert_sales: loads on or after 2024-04-15 00:00 UTC.
MERGE_WINDOW_START_MICROS = 1_713_139_200_000_000

# Raw lines loaded before 2024-04-15 00:00 UTC may go to the archive.
ARCHIVE_CUTOFF_MICROS = 1_713_139_200_000_000


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _inbox(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, folder, "inbox_files"), _t(spark, folder, "inbox_lines")


def _staged(spark: SparkSession) -> CheckpointTables:
    """Parsing reads its records several times; write them once to the checkpoint folder."""
    return CheckpointTables(spark, "inbox-parse")


def default_load_time_micros(spark: SparkSession, folder: str) -> int:
    """Load time used when none is given: one hour after the latest moment the
    tables know of (inbox modification times and landed load times)."""
    files = _t(spark, folder, "inbox_files").agg(F.max(F.unix_micros("modified_at")).alias("m"))
    sales = _t(spark, folder, "landed_sales").agg(F.max(F.unix_micros("_loaded_at")).alias("m"))
    stores = _t(spark, folder, "landed_stores").agg(F.max(F.unix_micros("_loaded_at")).alias("m"))
    latest = files.unionByName(sales).unionByName(stores).agg(F.max("m").alias("m")).first()["m"] or 0
    return latest + 3_600_000_000


# The run that fills a warehouse made for one job.
FIRST_RUN = 1


def _new_warehouse(spark: SparkSession, purpose: str, **base: DataFrame) -> runs.Warehouse:
    """A warehouse in a fresh folder that starts from `base`, tables left where they are."""
    return runs.Warehouse.at(spark, work_folder(spark, purpose), base)


# ------------------------------------------------------------------ parsing
def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return audit.parsed_timestamps(_t(spark, folder, "landed_sales"))


def parse_amount(spark: SparkSession, folder: str) -> DataFrame:
    return audit.parsed_amounts(_t(spark, folder, "landed_sales"))


def validate_sale(spark: SparkSession, folder: str) -> DataFrame:
    return audit.validate_sale(_t(spark, folder, "landed_sales"))


def validate_store_name(spark: SparkSession, folder: str) -> DataFrame:
    return audit.store_name_validity(_t(spark, folder, "landed_stores"))


def stage_sales(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_sales(_t(spark, folder, "landed_sales"))


def stage_stores(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_stores(_t(spark, folder, "landed_stores"))


# ------------------------------------------------------------------- inbox
def inbox_listing(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.inbox_listing(_t(spark, folder, "inbox_files"))


def route_file_type(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.route_files(_t(spark, folder, "inbox_files"))


def extract_batch_date(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.batch_dates(_t(spark, folder, "inbox_files"))


def detect_header(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.detect_headers(_t(spark, folder, "inbox_files"), _t(spark, folder, "inbox_lines"))


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.header_columns(_t(spark, folder, "inbox_files"), _t(spark, folder, "inbox_lines"))


def parse_inbox_records(spark: SparkSession, folder: str) -> DataFrame:
    records, _ = inbox.parse_inbox(*_inbox(spark, folder), _staged(spark))
    return records


def seven_column_layout(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.seven_column_layout(*_inbox(spark, folder), _staged(spark))


def _loaded_inbox(spark: SparkSession, folder: str) -> tuple[runs.Warehouse, DataFrame]:
    files, lines = _inbox(spark, folder)
    wh = _new_warehouse(spark, "load", inbox_files=files, inbox_lines=lines)
    newest = files.agg(F.max(F.unix_micros("modified_at"))).first()[0] or 0
    return wh, runs.run_load(wh, newest + 3_600_000_000)


def load_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's inbox into a new warehouse; what became of each file."""
    return _loaded_inbox(spark, folder)[1]


def ingest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_outcomes(*_inbox(spark, folder), _staged(spark))


def add_lineage(spark: SparkSession, folder: str, loaded_at_micros: int | None = None) -> DataFrame:
    at = loaded_at_micros if loaded_at_micros is not None else default_load_time_micros(spark, folder)
    return ingest.add_lineage(*_inbox(spark, folder), at, _staged(spark))


def union_batches(spark: SparkSession, folder: str, loaded_at_micros: int | None = None) -> DataFrame:
    at = loaded_at_micros if loaded_at_micros is not None else default_load_time_micros(spark, folder)
    return ingest.union_batches(_t(spark, folder, "landed_sales"), *_inbox(spark, folder), at, _staged(spark))


def inbox_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.inbox_backlog(*_inbox(spark, folder), _staged(spark))


def delivery_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.delivery_calendar(_t(spark, folder, "landed_sales"), *_inbox(spark, folder), _staged(spark))


def preview_load(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.preview_load(_t(spark, folder, "landed_sales"), _t(spark, folder, "current_sales"), *_inbox(spark, folder), _staged(spark))


def archive_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's inbox into a new warehouse; the files then left in the inbox."""
    return _loaded_inbox(spark, folder)[0].inbox_files().select("file_name", "size_bytes")


# -------------------------------------------------------------------- core
def rebuild_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales fact of a new warehouse from the folder's whole raw history."""
    wh = _new_warehouse(spark, "rebuild")
    runs.write_fact(wh, FIRST_RUN, core.rebuild_fact_sales(_t(spark, folder, "landed_sales")))
    wh.store.commit(FIRST_RUN)
    return wh.fact_sales()


def rebuild_dim_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store dimension of a new warehouse from the folder's whole raw history."""
    wh = _new_warehouse(spark, "rebuild")
    wh.store.write_version("dim_stores", FIRST_RUN, core.rebuild_dim_stores(_t(spark, folder, "landed_stores")))
    wh.store.commit(FIRST_RUN)
    return wh.dim_stores()


def dedup_sales(spark: SparkSession, folder: str) -> DataFrame:
    return core.dedup_sales(_t(spark, folder, "landed_sales"))


def dedup_stores(spark: SparkSession, folder: str) -> DataFrame:
    return core.dedup_stores(_t(spark, folder, "landed_stores"))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    def mark(name: str) -> DataFrame:
        t = _t(spark, folder, name)
        m = t.agg(F.max("_loaded_at")).scalar()
        return t.agg(
            F.max("_loaded_at").alias("mark"), F.count_if(F.col("_loaded_at") == m).alias("rows_at_mark")
        ).select(F.lit(name).alias("table_name"), "mark", "rows_at_mark")

    return mark("current_sales").unionByName(mark("current_stores"))


def incremental_delta(spark: SparkSession, folder: str) -> DataFrame:
    fact = _t(spark, folder, "current_sales")
    return core.incremental_delta(_t(spark, folder, "landed_sales"), core.high_water_mark_micros(fact))


def incremental_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly loaded lines into the folder's sales fact, stored in a new warehouse."""
    wh = _new_warehouse(spark, "increment", raw_sales=_t(spark, folder, "landed_sales"), fact_sales=_t(spark, folder, "current_sales"))
    runs.update_sales(wh, FIRST_RUN)
    wh.store.commit(FIRST_RUN)
    return wh.fact_sales()


def incremental_dim_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly loaded stores into the folder's dimension, stored in a new warehouse."""
    wh = _new_warehouse(spark, "increment", raw_stores=_t(spark, folder, "landed_stores"), dim_stores=_t(spark, folder, "current_stores"))
    runs.update_stores(wh, FIRST_RUN)
    wh.store.commit(FIRST_RUN)
    return wh.dim_stores()


def merge_upsert_sales(spark: SparkSession, folder: str, since_micros: int = MERGE_WINDOW_START_MICROS) -> DataFrame:
    return history.merge_upsert_sales(_t(spark, folder, "current_sales"), _t(spark, folder, "landed_sales"), since_micros)


def merge_upsert_stores(spark: SparkSession, folder: str) -> DataFrame:
    return history.merge_upsert_stores(_t(spark, folder, "current_stores"), _t(spark, folder, "landed_stores"))


def schema_change_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Try to merge four deltas into the folder's sales fact; which were refused, and why."""
    wh = _new_warehouse(spark, "guard", fact_sales=_t(spark, folder, "current_sales"))
    return runs.try_deltas(wh, history.guard_deltas(_t(spark, folder, "landed_sales")))


def backfill_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return history.backfill_by_run(_t(spark, folder, "landed_sales"))


def rebuild_drift(spark: SparkSession, folder: str) -> DataFrame:
    return history.rebuild_drift(_t(spark, folder, "landed_sales"))


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return history.report_restatements(_t(spark, folder, "landed_sales"))


def date_moves(spark: SparkSession, folder: str) -> DataFrame:
    return history.date_moves(_t(spark, folder, "landed_sales"), _t(spark, folder, "current_sales"))


def dim_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.dim_store_changes(_t(spark, folder, "landed_stores"), _t(spark, folder, "current_stores"))


def correction_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.correction_history(_t(spark, folder, "landed_sales"))


def store_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return history.store_history_scd2(_t(spark, folder, "landed_stores"))


# ----------------------------------------------------------------- reports
def report_batch_processing(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    return reports.report_batch_processing(_t(spark, folder, "landed_sales"), as_of)


def report_sales_by_date(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    return reports.report_sales_by_date(_t(spark, folder, "current_sales"), as_of)


def report_top_stores(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    return reports.report_top_stores(_t(spark, folder, "current_sales"), _t(spark, folder, "current_stores"), as_of)


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.batch_counts(_t(spark, folder, "landed_sales"))


def latest_batches(spark: SparkSession, folder: str, n: int = 40) -> DataFrame:
    return reports.latest_batches(_t(spark, folder, "landed_sales"), n)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_sales(_t(spark, folder, "current_sales"))


def daily_distinct_stores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_distinct_stores(_t(spark, folder, "current_sales"))


def daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_store_sales(_t(spark, folder, "current_sales"))


def month_running_total(spark: SparkSession, folder: str) -> DataFrame:
    daily = reports.daily_sales(_t(spark, folder, "current_sales"))
    return reports.month_running_total(daily).select("transaction_date", "total_sales", "month_accumulated_sales")


def top_store_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_store_per_day(_t(spark, folder, "current_sales"))


def rank_stores_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank_stores_per_day(_t(spark, folder, "current_sales")).select(
        "transaction_date", "store_token", "store_total_sales", "rank"
    )


def top_k_per_day(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return reports.top_k_per_day(_t(spark, folder, "current_sales"), k)


def latest_dates(spark: SparkSession, folder: str, n: int = 40) -> DataFrame:
    return reports.latest_dates(_t(spark, folder, "current_sales"), n)


def distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_dates(_t(spark, folder, "current_sales"))


# ---------------------------------------------------------------- analytics
def refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.refund_summary(_t(spark, folder, "current_sales"))


def store_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_monthly_sales(_t(spark, folder, "current_sales"))


def role_sales_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.role_sales_mix(_t(spark, folder, "current_sales"))


def hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_sales_profile(_t(spark, folder, "current_sales"))


def store_sales_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_sales_pareto(_t(spark, folder, "current_sales"))


def store_group_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_group_rollup(_t(spark, folder, "current_sales"), _t(spark, folder, "current_stores"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_cube(_t(spark, folder, "current_sales"), _t(spark, folder, "current_stores"))


def daily_sales_by_role_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_sales_by_role_pivot(_t(spark, folder, "current_sales"))


def store_inactivity_gaps(spark: SparkSession, folder: str, min_gap_days: int = 7) -> DataFrame:
    return analytics.store_inactivity_gaps(_t(spark, folder, "current_sales"), min_gap_days)


def store_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_day_coverage(_t(spark, folder, "current_sales"))


def week_over_week_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.week_over_week_growth(_t(spark, folder, "current_sales"))


def store_sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_sales_anomalies(_t(spark, folder, "current_sales"))


def store_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    return analytics.store_sessions(_t(spark, folder, "current_sales"), gap_minutes)


def join_store_name(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.join_store_name(_t(spark, folder, "current_sales"), _t(spark, folder, "current_stores"))


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.orphan_sales(_t(spark, folder, "current_sales"), _t(spark, folder, "current_stores"))


def stores_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stores_without_sales(_t(spark, folder, "current_stores"), _t(spark, folder, "current_sales"))


def receipt_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.receipt_reuse(_t(spark, folder, "current_sales"))


def daily_sales_in_zone(spark: SparkSession, folder: str, time_zone: str = "America/New_York") -> DataFrame:
    return analytics.daily_sales_in_zone(_t(spark, folder, "landed_sales"), time_zone)


def group_sales_as_sold(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.group_sales_as_sold(_t(spark, folder, "current_sales"), _t(spark, folder, "landed_stores"))


def duplicate_receipts_same_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.duplicate_receipts_same_day(_t(spark, folder, "current_sales"))


def approx_distinct_stores_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_stores_daily(_t(spark, folder, "current_sales"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_amount_quantiles(_t(spark, folder, "current_sales"))


def approx_heavy_stores(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.heavy_stores(_t(spark, folder, "landed_sales"))


# ------------------------------------------------------------------ quality
def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_suite(_t(spark, folder, "current_stores"), _t(spark, folder, "current_sales"))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_t(spark, folder, "current_stores"), _t(spark, folder, "current_sales"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_t(spark, folder, "current_stores"), _t(spark, folder, "landed_stores"))


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_combination(_t(spark, folder, "current_sales"), _t(spark, folder, "landed_sales"))


# -------------------------------------------------------------------- audit
def raw_core_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audit.raw_core_reconciliation(_t(spark, folder, "landed_sales"))


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return audit.data_freshness(
        _t(spark, folder, "landed_sales"), _t(spark, folder, "landed_stores"),
        _t(spark, folder, "current_sales"), _t(spark, folder, "current_stores"),
    )


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return audit.redelivered_files(
        _t(spark, folder, "landed_sales"), _t(spark, folder, "landed_stores"), _t(spark, folder, "inbox_files")
    )


def late_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_arrival_lag(_t(spark, folder, "landed_sales"))


def invalid_reasons_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return audit.invalid_reasons_by_file(_t(spark, folder, "landed_sales"))


def invalid_rate_alert(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    return audit.invalid_rate_alert(_t(spark, folder, "landed_sales"), threshold)


def invalid_sales_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the invalid lines as a table partitioned by batch date, and read it."""
    extract = audit.invalid_sales_extract(_t(spark, folder, "landed_sales"))
    path = work_folder(spark, "invalid-sales")
    audit.write_invalid_sales_extract(extract, path)
    return spark.read.schema(extract.schema).parquet(path).select(*extract.columns)


def sales_to_resend(spark: SparkSession, folder: str) -> DataFrame:
    return audit.sales_to_resend(_t(spark, folder, "landed_sales"), _t(spark, folder, "current_sales"))


def token_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.token_case_conflicts(_t(spark, folder, "landed_sales"), _t(spark, folder, "landed_stores"))


def field_quality_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return audit.field_quality_by_batch(_t(spark, folder, "landed_sales"), _t(spark, folder, "landed_stores"))


def replayed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audit.replayed_rows(_t(spark, folder, "landed_sales"))


# --------------------------------------------------------------------- runs
def _warehouse_from(spark: SparkSession, folder: str, purpose: str) -> runs.Warehouse:
    """A new warehouse that starts from the folder's raw and core tables, left where they are."""
    return _new_warehouse(
        spark, purpose, raw_sales=_t(spark, folder, "landed_sales"), raw_stores=_t(spark, folder, "landed_stores"),
        fact_sales=_t(spark, folder, "current_sales"), dim_stores=_t(spark, folder, "current_stores"))


def transform_all(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Run the transform over the folder's raw and core tables in a new warehouse; relation sizes."""
    wh = _warehouse_from(spark, folder, "transform")
    relations = runs.transform_all(wh, default_load_time_micros(spark, folder), as_of, publish=True)
    return runs.relation_sizes(spark, relations)


def daily_run(spark: SparkSession, folder: str, as_of: dt.date | str | None = None,
              loaded_at_micros: int | None = None) -> DataFrame:
    """Load the folder's inbox into a new warehouse, transform if anything loaded; relation sizes."""
    wh = _warehouse_from(spark, folder, "daily")
    wh.base.update(inbox_files=_t(spark, folder, "inbox_files"), inbox_lines=_t(spark, folder, "inbox_lines"))
    at = loaded_at_micros if loaded_at_micros is not None else default_load_time_micros(spark, folder)
    _, relations = runs.daily_run(wh, at, as_of, publish=True)
    sizes = {n: relations[n] for n in ["raw_sales", "raw_stores", "dim_stores", "fact_sales",
                                       "rpt_batch_processing", "rpt_sales_by_date", "rpt_top_stores"]
             if n in relations}
    rows = [(n, df.count()) for n, df in sizes.items()]
    return spark.createDataFrame(rows, "relation string, row_count bigint")


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the folder's tables in a new warehouse, publish it and list the catalog."""
    wh = _warehouse_from(spark, folder, "publish")
    runs.transform_all(wh, default_load_time_micros(spark, folder), publish=True)
    return views.published_relations(spark)


def reopen_published(spark: SparkSession, folder: str) -> DataFrame:
    """Transform and publish, forget every name as a new session would, and open them again from the warehouse."""
    wh = _warehouse_from(spark, folder, "reopen")
    runs.transform_all(wh, default_load_time_micros(spark, folder), publish=True)
    views.withdraw(spark)
    views.reopen(runs.Warehouse.at(spark, wh.store.root).store)
    names = [(r.namespace, r.relation) for r in views.published_relations(spark).collect()]
    rows = [(ns, name, spark.table(f"{ns}.{name}").count()) for ns, name in names]
    return spark.createDataFrame(rows, "namespace string, relation string, row_count bigint")


def audit_after_load(spark: SparkSession, folder: str, loaded_at_micros: int = 1_715_133_600_000_000,
                     as_of: dt.date | str = "2024-05-08") -> DataFrame:
    """Publish the folder's raw sales, load its inbox without a transform, and read the published load audit."""
    files, lines = _inbox(spark, folder)
    wh = _new_warehouse(spark, "audit", raw_sales=_t(spark, folder, "landed_sales"), inbox_files=files, inbox_lines=lines)
    views.publish_views(wh.store, wh.base, as_of)
    runs.run_load(wh, loaded_at_micros)
    return spark.table("reporting.rpt_batch_processing")


def interrupted_transform(spark: SparkSession, folder: str, stop_in: str = "rpt_sales_by_date") -> DataFrame:
    """A drill: what readers see by name before, after an interrupt in `stop_in`, and after the next transform."""
    wh = _warehouse_from(spark, folder, "drill")
    wh.adopt(fact_sales=wh.fact_sales(), dim_stores=wh.dim_stores())
    views.publish_views(wh.store, wh.base)
    at, rows = default_load_time_micros(spark, folder), []

    def interrupt(name: str) -> None:
        if name == stop_in:
            raise KeyboardInterrupt(f"stopped while building {name}")

    def look(phase: str) -> None:
        loaded = F.max(F.date_from_unix_date(F.floor(F.unix_micros("_loaded_at") / 86_400_000_000).cast("int")))
        for name, latest in [("core.dim_stores", loaded), ("core.fact_sales", loaded),
                             ("reporting.rpt_sales_by_date", F.max("transaction_date")), ("reporting.rpt_top_stores", F.max("transaction_date"))]:
            rows.append((phase, name.split(".")[1], *spark.table(name).agg(F.count(F.lit(1)), latest).first()))

    look("before")
    try:
        runs.transform_all(wh, at, publish=True, on_step=interrupt)
    except KeyboardInterrupt:
        look("stopped")
    runs.transform_all(wh, at + 1, publish=True)
    look("finished")
    return spark.createDataFrame(rows, "phase string, relation string, row_count bigint, latest date")


def retract_load(spark: SparkSession, folder: str, bad_load_micros: int | None = None) -> DataFrame:
    """Take one load, by default the latest, out of the folder's raw sales and the fact built from them."""
    landed = _t(spark, folder, "landed_sales")
    wh = _new_warehouse(spark, "retract", raw_sales=landed)
    runs.write_fact(wh, FIRST_RUN, core.rebuild_fact_sales(landed))
    wh.store.commit(FIRST_RUN)
    bad = bad_load_micros if bad_load_micros is not None else core.high_water_mark_micros(landed)
    return retraction.retract_load(wh, bad or 0, FIRST_RUN + 1)


def salvage_failed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the good records of the folder's failed inbox files into a new warehouse; what became of each record."""
    files, lines = _inbox(spark, folder)
    wh = _new_warehouse(spark, "salvage", inbox_files=files, inbox_lines=lines)
    return salvage.salvage_failed_files(wh, default_load_time_micros(spark, folder))


def past_day_reports(spark: SparkSession, folder: str, as_of: dt.date | str = "2024-04-15") -> DataFrame:
    """Publish the reports as they stood on a past day; the sales report, read by name."""
    wh = _new_warehouse(spark, "past", raw_sales=_t(spark, folder, "landed_sales"), raw_stores=_t(spark, folder, "landed_stores"))
    return spark.table(f"{past.publish_past_reports(wh, as_of, FIRST_RUN)}.rpt_sales_by_date")


def archive_raw_history(spark: SparkSession, folder: str, cutoff_micros: int = ARCHIVE_CUTOFF_MICROS) -> DataFrame:
    """Move the folder's old raw sales lines to the archive of a new warehouse; lines moved and kept per load."""
    wh = _new_warehouse(spark, "archive", raw_sales=_t(spark, folder, "landed_sales"), fact_sales=_t(spark, folder, "current_sales"))
    return archiving.archive_raw_history(wh, cutoff_micros, FIRST_RUN)
