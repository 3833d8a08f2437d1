"""Publishing the pipeline's relations by name in four namespaces.

raw and core hold tables over the warehouse's files; staging and reporting
hold views, so reading them computes the relation at read time over the
current tables. View bodies are Spark SQL built from the same parsing rules
and limits as the DataFrame plans, so the two cannot drift apart unnoticed
(the tests compare them).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from salesflow.functions.parsing import parse_amount_sql, parse_timestamp_sql
from salesflow.functions.validation import MAX_STORE_NAME_CHARS
from salesflow.schemas import (
    BATCH_REPORT_DATES,
    DIM_STORES_SCHEMA,
    FACT_SALES_SCHEMA,
    RAW_SALES_SCHEMA,
    RAW_STORES_SCHEMA,
    SALES_REPORT_DATES,
    TOP_STORES_DATES,
    TOP_STORES_PER_DATE,
)
from salesflow.sources.store import TableStore

NAMESPACES = ["raw", "staging", "core", "reporting"]
RAW_TABLES = {"raw_sales": RAW_SALES_SCHEMA, "raw_stores": RAW_STORES_SCHEMA}

# Notes which files outside the store its published raw tables include.
PUBLISHED = "_published.json"

# Loads taken back; loads whose remaining lines were written again; those lines with what the warehouse started from; archived lines.
RETRACTED, REWRITTEN, RAW_SALES_START, ARCHIVE = "retracted_loads", "rewritten_loads", "raw_sales_without_retracted", "raw_sales_archive"

# Tables are built under names with the first ending; what they replace keeps the second until all is done.
_NEXT, _BEFORE = "__next", "__before"

STG_SALES_SQL = f"""
SELECT store_token, transaction_id, receipt_token, user_role,
       _batch_date, _loaded_at, _source_file, _source_row,
       transaction_time, amount,
       transaction_time IS NOT NULL AND amount IS NOT NULL AS is_valid
FROM (
  SELECT store_token, transaction_id, receipt_token, user_role,
         _batch_date, _loaded_at, _source_file, _source_row,
         {parse_timestamp_sql('transaction_time')} AS transaction_time,
         {parse_amount_sql('amount')} AS amount
  FROM raw.raw_sales
)
"""

STG_STORES_SQL = f"""
SELECT store_group, store_token, store_name, _batch_date, _loaded_at, _source_file, _source_row,
       CASE WHEN store_name IS NULL THEN false
            WHEN store_name RLIKE '^ *\\\\z' THEN false
            WHEN char_length(store_name) >= {MAX_STORE_NAME_CHARS} THEN false
            ELSE true END AS is_valid
FROM raw.raw_stores
"""

RPT_BATCH_PROCESSING_SQL = f"""
SELECT current_date() AS snapshot_date, batch_date, total_raw_transactions,
       valid_transactions, invalid_transactions, processing_date
FROM (
  SELECT _batch_date AS batch_date,
         count(*) AS total_raw_transactions,
         count_if(is_valid) AS valid_transactions,
         count_if(NOT is_valid) AS invalid_transactions,
         max(date_from_unix_date(CAST(floor(unix_micros(_loaded_at) / 86400000000D) AS INT))) AS processing_date
  FROM staging.stg_sales
  GROUP BY _batch_date
  ORDER BY batch_date DESC NULLS FIRST
  LIMIT {BATCH_REPORT_DATES}
)
ORDER BY batch_date DESC NULLS FIRST
"""


def _per_store_on_latest(n: int) -> str:
    return f"""
per_store AS (
  SELECT transaction_date, store_token, CAST(sum(amount) AS DECIMAL(25,2)) AS store_total_sales, count(*) AS transactions
  FROM core.fact_sales
  WHERE transaction_date >= (
    SELECT min(d) FROM (SELECT DISTINCT transaction_date AS d FROM core.fact_sales
                        WHERE transaction_date IS NOT NULL ORDER BY d DESC LIMIT {n}))
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_date
                               ORDER BY store_total_sales DESC, store_token ASC NULLS LAST) AS rank
  FROM per_store
)"""


RPT_SALES_BY_DATE_SQL = f"""
WITH {_per_store_on_latest(SALES_REPORT_DATES)},
daily AS (
  SELECT transaction_date, count(store_token) AS num_stores,
         CAST(sum(store_total_sales) AS DECIMAL(25,2)) AS total_sales, sum(transactions) AS transactions
  FROM per_store GROUP BY transaction_date
)
SELECT current_date() AS snapshot_date, d.transaction_date, d.num_stores, d.total_sales,
       CAST(d.total_sales / d.transactions AS DECIMAL(19,6)) AS avg_sales,
       CAST(sum(d.total_sales) OVER (PARTITION BY trunc(d.transaction_date, 'MM') ORDER BY d.transaction_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(35,2)) AS month_accumulated_sales,
       r.store_token AS top_store_token
FROM daily d LEFT JOIN ranked r ON d.transaction_date = r.transaction_date AND r.rank = 1
ORDER BY d.transaction_date DESC
"""

RPT_TOP_STORES_SQL = f"""
WITH {_per_store_on_latest(TOP_STORES_DATES)}
SELECT current_date() AS snapshot_date, r.transaction_date, CAST(r.rank AS INT) AS rank,
       r.store_total_sales, r.store_token, s.store_name
FROM ranked r JOIN core.dim_stores s ON r.store_token = s.store_token
WHERE r.rank <= {TOP_STORES_PER_DATE}
ORDER BY r.transaction_date DESC, rank
"""

VIEWS = {
    ("staging", "stg_sales"): STG_SALES_SQL,
    ("staging", "stg_stores"): STG_STORES_SQL,
    ("reporting", "rpt_batch_processing"): RPT_BATCH_PROCESSING_SQL,
    ("reporting", "rpt_sales_by_date"): RPT_SALES_BY_DATE_SQL,
    ("reporting", "rpt_top_stores"): RPT_TOP_STORES_SQL,
}


def _ddl_columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _drop(spark: SparkSession, qualified: str) -> None:
    """Drop a published table or view (an external table's files stay)."""
    if not spark.catalog.tableExists(qualified):
        return
    kind = spark.catalog.getTable(qualified).tableType
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {qualified}")


def _add_partitions(spark: SparkSession, table: str, folders: dict[str, str]) -> None:
    """Add partitions to a table: their values as SQL, and the folder of each."""
    specs = [f"PARTITION ({value}) LOCATION '{folder}'" for value, folder in folders.items()]
    for i in range(0, len(specs), 500):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(specs[i:i + 500]))


def _create_fact(store: TableStore, table: str) -> None:
    """A catalog table over the fact, with its partitions where the manifest says."""
    manifest = store.manifest("fact_sales") or {"partitions": {}}
    store.ensure_folder("fact_sales")
    store.spark.sql(
        f"CREATE TABLE {table} ({_ddl_columns(FACT_SALES_SCHEMA)}, transaction_date DATE) USING parquet "
        f"PARTITIONED BY (transaction_date) LOCATION '{store.path_of('fact_sales')}'"
    )
    value = lambda folder: "NULL" if folder.endswith("=__HIVE_DEFAULT_PARTITION__") else f"DATE'{folder.split('=', 1)[1]}'"
    _add_partitions(store.spark, table, {
        f"transaction_date = {value(folder)}": store.path_of("fact_sales", rel) for folder, rel in manifest["partitions"].items()})


def loads_in(store: TableStore, name: str) -> list[int]:
    """Load times, in microseconds, on a stored list of loads."""
    return [r.loaded_at for r in store.read(name).collect()] if store.exists(name) else []


def write_loads(store: TableStore, name: str, run_id: int, loads: set[int]) -> None:
    """Store a list of load times, visible once the run commits."""
    store.write_version(name, run_id, store.spark.createDataFrame([(at,) for at in sorted(loads)], "loaded_at bigint").coalesce(1))


def retracted_loads(store: TableStore) -> list[int]:
    """Load times of the sales loads that were taken back."""
    return loads_in(store, RETRACTED)


def unread_loads(store: TableStore) -> list[int]:
    """Load times of the sales loads that aren't read where they were first written."""
    return [*retracted_loads(store), *loads_in(store, REWRITTEN)]


def _create_raw(store: TableStore, table: str, name: str, schema, base: list[str]) -> None:
    """A catalog table over the finished load runs, and over `base`, files the warehouse started from."""
    store.ensure_folder(name)
    store.spark.sql(
        f"CREATE TABLE {table} ({_ddl_columns(schema)}, load_run BIGINT) USING parquet "
        f"PARTITIONED BY (load_run) LOCATION '{store.path_of(name)}'"
    )
    left_out = unread_loads(store) if name == "raw_sales" else []
    if name == "raw_sales" and store.exists(RAW_SALES_START):
        base, left_out = [store.current_path(RAW_SALES_START)], [0, *left_out]
    folders = {f"load_run = {run}": store.path_of(name, f"load_run={run}") for run in store.raw_runs(name) if run not in left_out}
    folders |= {f"load_run = {-i}": path for i, path in enumerate(base, 1)}
    _add_partitions(store.spark, table, folders)


def _folders(store: TableStore, name: str, table: DataFrame) -> list[str]:
    """Folders that hold exactly a table's files.

    A catalog partition is a whole folder, so a table whose files lie among
    others is copied into the store, once.
    """
    by_folder: dict[str, set[str]] = {}
    for file in table.inputFiles():
        by_folder.setdefault(file.rsplit("/", 1)[0], set()).add(file)
    if all(set(store.spark.read.parquet(folder).inputFiles()) == files for folder, files in by_folder.items()):
        return sorted(by_folder)
    start = f"{name}_start"
    if not store.raw_runs(start):
        store.append_run(start, 0, table.select(*RAW_TABLES[name].fieldNames()))
    return [store.path_of(start, "load_run=0")]


TABLES = [*(("raw", name) for name in RAW_TABLES), ("core", "fact_sales"), ("core", "dim_stores")]
NAMES = [f"{ns}.{name}" for ns, name in [*TABLES, *VIEWS]]


def _rename(spark: SparkSession, name: str, to: str) -> None:
    kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
    spark.sql(f"ALTER {kind} {name} RENAME TO {to}")


def _put_back(spark: SparkSession) -> None:
    """Give every replaced relation its name again, as after a run that was stopped while switching names."""
    for name in NAMES:
        if spark.catalog.tableExists(name + _BEFORE):
            _drop(spark, name)
            _rename(spark, name + _BEFORE, name)


@contextmanager
def _switched(store: TableStore, published: dict) -> Iterator[None]:
    """Point all names at this store for good if the block ends well; else, even on an interrupt, as they were.

    Tables with all their partitions are ready before the first name changes.
    """
    spark = store.spark
    today = f"DATE'{published['as_of']}'" if published["as_of"] else "current_date()"
    missing = [ns for ns in NAMESPACES if not spark.catalog.databaseExists(ns)]
    replaced: list[str] = []
    try:
        for ns in missing:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{store.path_of('_catalog', ns + '.db')}'")
        _put_back(spark)
        for ns, name in TABLES:
            _drop(spark, f"{ns}.{name}{_NEXT}")
        for name, schema in RAW_TABLES.items():
            _create_raw(store, f"raw.{name}{_NEXT}", name, schema, published["raw"].get(name, []))
        _create_fact(store, f"core.fact_sales{_NEXT}")
        stores = store.current_path("dim_stores") or store.path_of("dim_stores")
        store.ensure_folder("dim_stores")
        spark.sql(f"CREATE TABLE core.dim_stores{_NEXT} ({_ddl_columns(DIM_STORES_SCHEMA)}) USING parquet LOCATION '{stores}'")
        for name in NAMES:
            replaced.append(name)
            if spark.catalog.tableExists(name):
                _rename(spark, name, name + _BEFORE)
            if spark.catalog.tableExists(name + _NEXT):
                _rename(spark, name + _NEXT, name)
            else:
                body = VIEWS[tuple(name.split("."))]
                spark.sql(f"CREATE VIEW {name} AS {body.replace('current_date()', today)}")
        yield
    except BaseException:
        for name in NAMES:
            _drop(spark, name + _NEXT)
            if name in replaced and not spark.catalog.tableExists(name + _BEFORE):
                _drop(spark, name)
        _put_back(spark)
        for ns in missing:
            spark.sql(f"DROP DATABASE IF EXISTS {ns}")
        raise
    for name in NAMES:
        _drop(spark, name + _BEFORE)


@contextmanager
def publishing(store: TableStore, base: dict[str, DataFrame] | None = None, as_of: dt.date | str | None = None) -> Iterator[None]:
    """`publish_views`, taken back if the block inside fails or is interrupted."""
    raw = {name: _folders(store, name, base[name]) for name in RAW_TABLES if name in (base or {})}
    before, now = store.read_json(PUBLISHED), {"raw": raw, "as_of": str(as_of) if as_of else None}
    with _switched(store, now):
        try:
            store.write_json(now, PUBLISHED)
            yield
        except BaseException:
            store.write_json(before, PUBLISHED)
            raise


def publish_views(store: TableStore, base: dict[str, DataFrame] | None = None, as_of: dt.date | str | None = None) -> None:
    """(Re)create the four namespaces, the raw and core tables and the views.

    Raw tables lie over the warehouse's load runs and over `base`, the tables
    it started from. Core tables point at their current
    committed version. Re-publishing replaces every definition, never
    duplicates it. Where the files lie is noted in the store, so that `reopen`
    can bring the names back in a session with another catalog. Reports show
    the date they are read as their snapshot date, or `as_of` if given.
    """
    with publishing(store, base, as_of):
        pass


def reopen(store: TableStore) -> None:
    """Make everything published from this store readable by name, running no transform."""
    published = store.read_json(PUBLISHED)
    if published is None:
        raise FileNotFoundError(f"nothing was published from {store.root}")
    with _switched(store, published):
        pass


def withdraw(spark: SparkSession) -> None:
    """Forget the published names; the files stay."""
    for name in reversed(NAMES):
        _drop(spark, name)


def published_as_of(store: TableStore) -> str | None:
    """The date that the published reports show, None for the day they are read."""
    return (store.read_json(PUBLISHED) or {}).get("as_of")


def is_published(store: TableStore) -> bool:
    """Whether this session's catalog names this store's raw tables."""
    spark, table = store.spark, "raw.raw_sales"
    if not spark.catalog.tableExists(table):
        return False
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return about is not None and about["data_type"] == store.full_path("raw_sales")


@contextmanager
def republishing(store: TableStore, base: dict[str, DataFrame] | None = None) -> Iterator[None]:
    """`publishing` with the date shown so far, if this store's names are published; else nothing."""
    with publishing(store, base, published_as_of(store)) if is_published(store) else nullcontext():
        yield


def show_load(store: TableStore, run: int) -> None:
    """Add a load's rows to the published raw tables, if this store's are published."""
    if is_published(store):
        for name in RAW_TABLES:
            _add_partitions(store.spark, f"raw.{name}", {f"load_run = {run}": store.path_of(name, f"load_run={run}")})
            store.spark.catalog.refreshTable(f"raw.{name}")


def published_relations(spark: SparkSession) -> DataFrame:
    """The catalog's listing of the four namespaces: namespace, relation, kind."""
    rows = []
    for ns in NAMESPACES:
        if not spark.catalog.databaseExists(ns):
            continue
        for t in spark.catalog.listTables(ns):
            if t.isTemporary:
                continue
            kind = "view" if t.tableType == "VIEW" else "table"
            rows.append((ns, t.name, kind))
    return spark.createDataFrame(rows, "namespace string, relation string, kind string")
