"""The pipeline's runs over a warehouse folder: load, transform, daily run.

A warehouse is a TableStore holding the raw tables (one directory per load
run), the core tables (versions made visible by a run commit) and the inbox
(its files and lines, also versioned, so archiving a file is part of the
same commit as the rows it produced).

* `run_load` parses the inbox once, appends this run's sales and stores
  records, and archives the loaded files. Rows are appended before the
  archive, so a crash in between loads the files again next time; the core
  upsert absorbs the repeat because the copies are identical and older.
* `transform_all` merges the raw rows loaded after each core table's mark,
  writes both core tables, computes the reports, publishes, and commits both
  tables together as its last step. A run stopped before that changes nothing.
* `daily_run` loads, then transforms only if at least one file loaded.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.schema_guard import SchemaChangeError, assert_same_columns
from salesflow.plans import reports, views
from salesflow.plans.core import (
    high_water_mark_micros,
    rebuild_dim_stores,
    rebuild_fact_sales,
    merge_sales,
    merge_stores,
    sales_delta,
    stores_delta,
)
from salesflow.plans.ingest import remaining_inbox
from salesflow.plans.staging import stage_sales, stage_stores
from salesflow.schemas import (
    SALES_KEY,
    SALES_REPORT_DATES,
    TOP_STORES_DATES,
    DIM_STORES_SCHEMA,
    FACT_SALES_SCHEMA,
    RAW_SALES_COLUMNS,
    RAW_SALES_SCHEMA,
    RAW_STORES_COLUMNS,
    RAW_STORES_SCHEMA,
)
from salesflow.sources.directory import archive_files, list_inbox_directory, read_inbox_lines
from salesflow.sources.inbox import parse_inbox
from salesflow.sources.store import TableStore
from salesflow.operators.materialize import CheckpointTables, Materializer
from salesflow.plans.ingest import with_lineage

log = logging.getLogger(__name__)

INBOX_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])
INBOX_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
OUTCOMES_SCHEMA = "file_name string, entity string, status string, rows_loaded bigint"

# A run that changes the inbox or core tables is committed under its run id;
# this id marks the adoption of existing tables into a new warehouse.
ADOPTION_RUN = 0


@dataclass
class Warehouse:
    """Raw, core and inbox tables of one deployment, stored under one folder.

    `base` may name existing tables the warehouse starts from without copying
    them (keys raw_sales, raw_stores, fact_sales, dim_stores, inbox_files,
    inbox_lines): raw tables read as the base plus the load runs written
    since, the others as their latest committed version, else the base.
    """

    store: TableStore
    base: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None) -> "Warehouse":
        return cls(TableStore(spark, root), dict(base or {}))

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def _raw(self, name: str, schema: T.StructType) -> DataFrame:
        runs_written = self.store.read_raw(name, schema)
        if name in self.base:
            return self.base[name].select(*schema.fieldNames()).unionByName(runs_written)
        return runs_written

    def _versioned(self, name: str, schema: T.StructType) -> DataFrame:
        if self.store.exists(name) or name not in self.base:
            return self.store.read(name, schema)
        return self.base[name].select(*schema.fieldNames())

    def raw_sales(self) -> DataFrame:
        start, left_out = self.raw_sales_start(), {ADOPTION_RUN, *views.unread_loads(self.store)}
        runs_written = self.store.read_raw("raw_sales", RAW_SALES_SCHEMA, left_out)
        return runs_written if start is None else start.unionByName(runs_written)

    def raw_sales_start(self) -> DataFrame | None:
        """The raw sales that the warehouse started from, None if there were none."""
        columns = RAW_SALES_SCHEMA.fieldNames()
        if self.store.exists(views.RAW_SALES_START):
            return self.store.read(views.RAW_SALES_START).select(*columns)
        parts = [self.base["raw_sales"].select(*columns)] if "raw_sales" in self.base else []
        if ADOPTION_RUN in self.store.raw_runs("raw_sales"):
            parts.append(self.spark.read.schema(RAW_SALES_SCHEMA).parquet(self.store.path_of("raw_sales", f"load_run={ADOPTION_RUN}")))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def sales_archive(self) -> DataFrame:
        """Raw sales lines that were moved to the archive, without loads taken back since."""
        unfinished = set(self.store.raw_runs(views.ARCHIVE)) - self.store.committed_runs()
        lines = self.store.read_raw(views.ARCHIVE, RAW_SALES_SCHEMA, unfinished)
        return lines.where(~F.unix_micros("_loaded_at").isin(views.retracted_loads(self.store)))

    def sales_history(self) -> DataFrame:
        """Every raw sales line there is, archived ones included."""
        return self.raw_sales().unionByName(self.sales_archive())

    def raw_stores(self) -> DataFrame:
        return self._raw("raw_stores", RAW_STORES_SCHEMA)

    def fact_sales(self) -> DataFrame:
        return self._versioned("fact_sales", FACT_SALES_SCHEMA)

    def dim_stores(self) -> DataFrame:
        return self._versioned("dim_stores", DIM_STORES_SCHEMA)

    def inbox_files(self) -> DataFrame:
        return self._versioned("inbox_files", INBOX_FILES_SCHEMA)

    def inbox_lines(self) -> DataFrame:
        return self._versioned("inbox_lines", INBOX_LINES_SCHEMA)

    def adopt(
        self,
        raw_sales: DataFrame | None = None,
        raw_stores: DataFrame | None = None,
        fact_sales: DataFrame | None = None,
        dim_stores: DataFrame | None = None,
        inbox_files: DataFrame | None = None,
        inbox_lines: DataFrame | None = None,
    ) -> None:
        """Take over existing tables as the warehouse's starting state (one copy)."""
        s = self.store
        if raw_sales is not None:
            s.append_run("raw_sales", ADOPTION_RUN, raw_sales.select(*RAW_SALES_COLUMNS))
        if raw_stores is not None:
            s.append_run("raw_stores", ADOPTION_RUN, raw_stores.select(*RAW_STORES_COLUMNS))
        if fact_sales is not None:
            write_fact(self, ADOPTION_RUN, fact_sales)
        for name, df, schema in [
            ("dim_stores", dim_stores, DIM_STORES_SCHEMA),
            ("inbox_files", inbox_files, INBOX_FILES_SCHEMA),
            ("inbox_lines", inbox_lines, INBOX_LINES_SCHEMA),
        ]:
            if df is not None:
                s.write_version(name, ADOPTION_RUN, df.select(*schema.fieldNames()))
        s.commit(ADOPTION_RUN)


# The fact table is stored partitioned by the calendar date of its sales.
FACT_PARTITION = "transaction_date"


def date_folder(day: dt.date | None) -> str:
    return f"{FACT_PARTITION}={day.isoformat() if day is not None else '__HIVE_DEFAULT_PARTITION__'}"


def _with_fact_date(df: DataFrame) -> DataFrame:
    return df.withColumn(FACT_PARTITION, F.to_date("transaction_time"))


def write_fact(wh: "Warehouse", run_id: int, fact: DataFrame, folders: list[str] | None = None) -> None:
    """Write the sales fact by date: the partitions in `folders`, or all of it."""
    wh.store.write_partitioned_version("fact_sales", run_id, _with_fact_date(fact.select(*FACT_SALES_SCHEMA.fieldNames())),
                                       FACT_PARTITION, folders)


def fact_mark_micros(wh: "Warehouse") -> int | None:
    """The fact's high-water mark: from its manifest when stored, else computed."""
    m = wh.store.manifest("fact_sales")
    if m is not None:
        return m["mark_micros"]
    return high_water_mark_micros(wh.fact_sales())


def merge_fact_by_date(wh: "Warehouse", run_id: int, delta: DataFrame) -> None:
    """Upsert a deduplicated sales delta, rewriting only the dates it touches.

    The touched dates are the delta's own dates plus the current dates of the
    keys it updates (found by a scan of the key and time columns only). They
    number at most the calendar days covered, so they are collected; those
    partitions are read, merged and written, and every other partition is
    kept by reference. A date left without rows disappears. A delta whose
    columns differ from the table's is refused before anything is written.
    """
    assert_same_columns(delta.schema, FACT_SALES_SCHEMA)
    if wh.store.manifest("fact_sales") is None:
        write_fact(wh, run_id, merge_sales(wh.fact_sales(), delta))
        return
    current = _with_fact_date(wh.fact_sales().select(*SALES_KEY, "transaction_time"))
    keys = delta.select(*[F.col(k).alias(f"__k_{k}") for k in SALES_KEY])
    on = reduce(lambda a, b: a & b, [current[k].eqNullSafe(keys[f"__k_{k}"]) for k in SALES_KEY])
    old_dates = current.join(keys, on, "left_semi").select(FACT_PARTITION)
    new_dates = _with_fact_date(delta).select(FACT_PARTITION)
    touched = sorted(
        {r[0] for r in old_dates.union(new_dates).distinct().collect()}, key=lambda d: (d is None, d)
    )
    folders = [date_folder(d) for d in touched]
    target = wh.store.read_partitions("fact_sales", FACT_SALES_SCHEMA, folders)
    merged = merge_sales(target, delta)
    write_fact(wh, run_id, merged, folders)


def recent_fact(wh: "Warehouse", dates: int) -> DataFrame:
    """The fact rows of its `dates` latest dates with sales.

    With a manifest the latest dates are read off its partition names, so
    only those partitions are scanned; otherwise the whole fact is returned
    (the reports then find the dates themselves).
    """
    manifest = wh.store.manifest("fact_sales")
    if manifest is None:
        return wh.fact_sales()
    prefix = f"{FACT_PARTITION}="
    dated = sorted(
        (k for k in manifest["partitions"] if k.startswith(prefix) and k[len(prefix):][:1].isdigit()), reverse=True
    )
    return wh.store.read_partitions("fact_sales", FACT_SALES_SCHEMA, dated[:dates])


def run_id_of(loaded_at_micros: int) -> int:
    """Runs are identified by their load time, one value per run."""
    return loaded_at_micros


def run_load(
    wh: Warehouse,
    loaded_at_micros: int,
    only_files: list[str] | None = None,
    archive: bool = True,
    inbox: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Load the inbox: append raw rows, then archive the loaded files.

    Returns the per-file outcomes (file_name, entity, status, rows_loaded) as
    stored with the run. Published raw tables show the new rows at once. `only_files` and
    `archive=False` restrict the run to some files or stop it before
    archiving, as an operator does when replaying part of a load by hand.
    `inbox` gives (files, lines) read from elsewhere, such as a folder of
    CSV files; the caller then archives those files itself.
    """
    run = run_id_of(loaded_at_micros)
    files, lines = inbox if inbox is not None else (wh.inbox_files(), wh.inbox_lines())
    if only_files is not None:
        files = files.where(F.col("file_name").isin(only_files))
        lines = lines.where(F.col("file_name").isin(only_files))
    with CheckpointTables(wh.spark, "inbox-load") as keep:
        parsed, outcomes = parse_inbox(files, lines, keep)
        parsed, outcomes = keep(parsed), keep(outcomes)
        stamped = with_lineage(parsed, loaded_at_micros)
        wh.store.append_run("raw_sales", run, stamped.where(F.col("entity") == "sales").select(*RAW_SALES_COLUMNS))
        wh.store.append_run("raw_stores", run, stamped.where(F.col("entity") == "stores").select(*RAW_STORES_COLUMNS))
        views.show_load(wh.store, run)
        report = wh.store.write_version("load_outcomes", run, outcomes.select("file_name", "entity", "status", "rows_loaded"))
        result = wh.spark.read.schema(OUTCOMES_SCHEMA).parquet(report)
        if archive and inbox is None:
            write_inbox(wh, run, remaining_inbox(wh.inbox_files(), result))
            wh.store.commit(run)
    return result


def write_inbox(wh: Warehouse, run_id: int, files: DataFrame) -> None:
    """Keep only these of the inbox's files, with their lines, once the run commits."""
    lines = wh.inbox_lines().join(files.select("file_name"), "file_name", "left_semi")
    wh.store.write_version("inbox_files", run_id, files)
    wh.store.write_version("inbox_lines", run_id, lines)


def load_folder(wh: Warehouse, loaded_at_micros: int, inbox: str, processed: str) -> DataFrame:
    """Load an inbox folder's CSV files, then move each loaded file to `processed`.

    One row per file that lay in the folder: file_name, status (loaded,
    failed, skipped, or ignored if its name doesn't end in `.csv`),
    rows_loaded, the folder it lies in now (inbox or processed) and size_bytes.
    Files move only after all rows are stored.
    """
    files = list_inbox_directory(wh.spark, inbox)
    outcomes = run_load(wh, loaded_at_micros, inbox=(files, read_inbox_lines(wh.spark, inbox)))
    # One name per file of the folder, which was listed here anyway.
    moved = archive_files(wh.spark, inbox, processed, [r.file_name for r in outcomes.where("status = 'loaded'").select("file_name").collect()])
    where = wh.spark.createDataFrame([(name, "processed") for name in moved], "file_name string, folder string")
    return files.join(outcomes, "file_name", "left").join(where, "file_name", "left").select(
        "file_name", F.coalesce("status", F.lit("ignored")).alias("status"), "rows_loaded", F.coalesce("folder", F.lit("inbox")).alias("folder"), "size_bytes")


RELATIONS = [
    "stg_stores", "stg_sales", "dim_stores", "fact_sales",
    "rpt_batch_processing", "rpt_sales_by_date", "rpt_top_stores",
]


REPORTS = [name for name in RELATIONS if name.startswith("rpt_")]


def update_stores(wh: Warehouse, run_id: int) -> None:
    """Write the store dimension with the raw rows loaded after its mark merged in."""
    dim = wh.dim_stores()
    wh.store.write_version("dim_stores", run_id, merge_stores(dim, stores_delta(wh.raw_stores(), high_water_mark_micros(dim))))


def update_sales(wh: Warehouse, run_id: int) -> None:
    """Write the sales fact with the raw rows loaded after its mark merged in."""
    with Materializer() as keep:
        merge_fact_by_date(wh, run_id, keep(sales_delta(wh.raw_sales(), fact_mark_micros(wh))))


def try_deltas(wh: Warehouse, deltas: dict[str, DataFrame]) -> DataFrame:
    """Merge each delta into the sales fact, if its columns allow it.

    One row per delta: delta_name, passes, and difference, the columns for
    which it was refused. A refused delta writes nothing.
    """
    rows = []
    for run_id, (name, delta) in enumerate(deltas.items(), 1):
        try:
            merge_fact_by_date(wh, run_id, delta)
            wh.store.commit(run_id)
            rows.append((name, True, None))
        except SchemaChangeError as refused:
            rows.append((name, False, ",".join(refused.differences)))
    return wh.spark.createDataFrame(rows, "delta_name string, passes boolean, difference string")


def transform_all(
    wh: Warehouse,
    run_micros: int,
    as_of: dt.date | str | None = None,
    publish: bool = False,
    on_step: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Stage, merge both core tables, build the reports, publish, and commit it all at once.

    Returns every relation by name, the reports computed over the merged
    tables. The new tables are committed last. Until then everyone else reads
    the earlier tables, and a run stopped at any step, also by an interrupt,
    leaves tables, marks and published names as they were. `on_step` is called
    with each relation's name before it is built, to follow a run; what it
    raises stops the run.
    """
    follow = on_step or (lambda name: log.info("building %s", name))
    follow("dim_stores")
    update_stores(wh, run_micros)
    follow("fact_sales")
    update_sales(wh, run_micros)
    merged = Warehouse(wh.store.including(run_micros), wh.base)
    relations = _relations(merged, wh.raw_sales(), wh.raw_stores(), as_of)
    for name in REPORTS:
        follow(name)
        relations[name] = _held(relations[name])
    with views.publishing(merged.store, wh.base, as_of) if publish else nullcontext():
        wh.store.commit(run_micros)
    return relations


def _held(report: DataFrame) -> DataFrame:
    """A report's rows, computed now; reports have some ten rows at most."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def _relations(wh: Warehouse, raw_sales: DataFrame, raw_stores: DataFrame, as_of: dt.date | str | None) -> dict[str, DataFrame]:
    dim, fact = wh.dim_stores(), wh.fact_sales()
    return {
        "stg_stores": stage_stores(raw_stores),
        "stg_sales": stage_sales(raw_sales),
        "dim_stores": dim,
        "fact_sales": fact,
        **build_reports(wh, as_of, raw_sales),
    }


def build_reports(wh: Warehouse, as_of: dt.date | str | None, raw_sales: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three reports over the warehouse's tables, by name."""
    return {
        "rpt_batch_processing": reports.report_batch_processing(wh.raw_sales() if raw_sales is None else raw_sales, as_of),
        "rpt_sales_by_date": reports.report_sales_by_date(recent_fact(wh, SALES_REPORT_DATES), as_of),
        "rpt_top_stores": reports.report_top_stores(recent_fact(wh, TOP_STORES_DATES), wh.dim_stores(), as_of),
    }


def rebuild_core(wh: Warehouse, run_id: int) -> None:
    """Full refresh: replace both core tables by rebuilds from the whole raw history.

    Both new versions become current together when the run commits.
    """
    wh.store.write_version("dim_stores", run_id, rebuild_dim_stores(wh.raw_stores()))
    write_fact(wh, run_id, rebuild_fact_sales(wh.sales_history()))
    wh.store.commit(run_id)


def relation_sizes(spark: SparkSession, relations: dict[str, DataFrame]) -> DataFrame:
    """One row per relation with its row count (one small count job each)."""
    rows = [(name, relations[name].count()) for name in RELATIONS if name in relations]
    return spark.createDataFrame(rows, "relation string, row_count bigint")


def daily_run(
    wh: Warehouse,
    loaded_at_micros: int,
    as_of: dt.date | str | None = None,
    inbox: tuple[DataFrame, DataFrame] | None = None,
    publish: bool = False,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load the inbox; if any file loaded, transform. Returns (outcomes, relations)."""
    outcomes = run_load(wh, loaded_at_micros, inbox=inbox)
    found, loaded = outcomes.agg(F.count(F.lit(1)), F.count_if(F.col("status") == "loaded")).first()
    log.info("files found: %d, loaded: %d", found, loaded)
    relations: dict[str, DataFrame] = {"raw_sales": wh.raw_sales(), "raw_stores": wh.raw_stores()}
    if loaded > 0:
        relations.update(transform_all(wh, loaded_at_micros + 1, as_of, publish))
    else:
        relations.update({"dim_stores": wh.dim_stores(), "fact_sales": wh.fact_sales()})
    return outcomes, relations
