"""The reports as they stood on a past business day.

Only raw rows loaded up to that day's end (UTC) count. Both core tables are
rebuilt from them in a folder of their own, and the three reports are stored
and named beside the present ones, in a namespace that carries the day. The
warehouse's own tables and reports aren't touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.plans import runs
from salesflow.plans.core import loaded_before
from salesflow.sources.store import TableStore

_DAY_MICROS = 86_400_000_000


def namespace_of(as_of: dt.date | str) -> str:
    """The namespace that holds a past day's reports, such as reporting_20240415."""
    return f"reporting_{dt.date.fromisoformat(str(as_of)):%Y%m%d}"


def publish_past_reports(wh: runs.Warehouse, as_of: dt.date | str, run_id: int) -> str:
    """Build and name the three reports of a past day; returns their namespace.

    Publishing a day again replaces its reports once the new ones are stored.
    """
    day = dt.date.fromisoformat(str(as_of))
    end = ((day - dt.date(1970, 1, 1)).days + 1) * _DAY_MICROS
    then = runs.Warehouse.at(wh.spark, wh.store.path_of("past", f"{day}.run={run_id}"), {
        "raw_sales": loaded_before(wh.sales_history(), end), "raw_stores": loaded_before(wh.raw_stores(), end)})
    runs.rebuild_core(then, run_id)
    reports = runs.build_reports(then, day)
    for name, report in reports.items():
        # Forty rows at most.
        wh.store.write_version(f"{namespace_of(day)}_{name}", run_id, report.coalesce(1))
    wh.store.commit(run_id)
    name_past_reports(wh.store, day)
    return namespace_of(day)


def name_past_reports(store: TableStore, as_of: dt.date | str) -> None:
    """Make a past day's stored reports readable by name, as in a later session."""
    spark, namespace = store.spark, namespace_of(as_of)
    paths = {name: store.current_path(f"{namespace}_{name}") for name in runs.REPORTS}
    if None in paths.values():
        raise FileNotFoundError(f"no reports of {as_of} are stored under {store.root}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{store.path_of('_catalog', namespace + '.db')}'")
    for name, path in paths.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT * FROM parquet.`{path}`")
