"""What users see by name: after loads, failed publishing, and in later sessions."""

from __future__ import annotations

import datetime as dt

import pytest

from salesflow.plans import runs, views
from salesflow.sources.store import TableStore
from tests.builders import at, raw_sales, sale
from tests.test_runs import fresh_root, warehouse

LOAD_TIME = int(dt.datetime(2024, 1, 16, 2, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_a_load_shows_in_the_published_audit_at_once(spark):
    wh = warehouse(spark)
    runs.transform_all(wh, 10, publish=True)
    core = spark.table("core.fact_sales").count()
    runs.run_load(wh, LOAD_TIME)
    assert spark.table("raw.raw_sales").count() == wh.raw_sales().count() > 2
    audit = {r.batch_date: r.total_raw_transactions for r in spark.table("reporting.rpt_batch_processing").collect()}
    assert sum(audit.values()) == wh.raw_sales().count() and "20240115" in audit
    assert spark.table("core.fact_sales").count() == core


STEPS = ["dim_stores", "fact_sales", "rpt_batch_processing", "rpt_sales_by_date", "rpt_top_stores", "publish tables", "publish views", "commit"]


def stop_at(step, error, wh, monkeypatch):
    """Make a run end with `error` when it comes to `step`."""

    def stop(*_):
        raise error("made up for the test")

    if step == "publish tables":
        monkeypatch.setattr(views, "_create_fact", stop)
    if step == "publish views":
        monkeypatch.setitem(views.VIEWS, ("reporting", "rpt_top_stores"), "SELECT nothing FROM nowhere" if error is ValueError else None)
    if step == "commit":
        monkeypatch.setattr(wh.store, "commit", stop)
    return lambda name: stop() if name == step else None


def seen(spark, wh):
    """Everything a reader or the next run can see."""
    names = [f"{r.namespace}.{r.relation}" for r in views.published_relations(spark).collect()]
    by_name = {name: sorted(map(str, spark.table(name).collect())) for name in names}
    return by_name, wh.fact_sales().count(), wh.dim_stores().count(), runs.fact_mark_micros(wh), wh.store.read_json(views.PUBLISHED)


@pytest.mark.parametrize("step, error", [*((step, KeyboardInterrupt) for step in STEPS), ("rpt_top_stores", ValueError), ("publish views", ValueError)])
def test_a_stopped_transform_changes_nothing(spark, monkeypatch, step, error):
    wh = warehouse(spark)
    runs.transform_all(wh, 10, as_of="2024-01-12", publish=True)
    before = seen(spark, wh)
    wh.store.append_run("raw_sales", 99, raw_sales(spark, [sale("S9", "T9", "20240112T100000", "$2.00", at(13))]))
    with pytest.raises(BaseException) as stopped:
        runs.transform_all(wh, 11, as_of="2024-01-13", publish=True, on_step=stop_at(step, error, wh, monkeypatch))
    assert not isinstance(stopped.value, AssertionError)
    assert seen(spark, wh) == before
    monkeypatch.undo()
    runs.transform_all(wh, 12, as_of="2024-01-13", publish=True)
    assert spark.table("core.fact_sales").count() == 3 == wh.fact_sales().count()
    assert {r.snapshot_date for r in spark.table("reporting.rpt_sales_by_date").collect()} == {dt.date(2024, 1, 13)}


@pytest.mark.parametrize("step", ["rpt_top_stores", "publish views", "commit"])
def test_a_stopped_first_publish_leaves_no_name(spark, monkeypatch, step):
    views.withdraw(spark)
    for namespace in views.NAMESPACES:
        spark.sql(f"DROP DATABASE IF EXISTS {namespace}")
    wh = warehouse(spark)
    with pytest.raises(BaseException):
        runs.transform_all(wh, 10, publish=True, on_step=stop_at(step, KeyboardInterrupt, wh, monkeypatch))
    assert not [ns for ns in views.NAMESPACES if spark.catalog.databaseExists(ns)]
    assert not wh.store.exists("dim_stores") and not wh.store.exists("fact_sales")
    with pytest.raises(FileNotFoundError):
        views.reopen(wh.store)


def test_the_next_publish_mends_names_left_half_switched(spark):
    """As after a run whose process died while it switched names in a lasting catalog."""
    wh = warehouse(spark)
    runs.transform_all(wh, 10, publish=True)
    before = seen(spark, wh)
    spark.sql("ALTER TABLE core.fact_sales RENAME TO core.fact_sales__before")
    spark.sql("CREATE TABLE core.dim_stores__next (x INT) USING parquet")
    views.reopen(wh.store)
    assert seen(spark, wh) == before


def test_published_names_reopen_without_a_transform(spark):
    wh = warehouse(spark)
    runs.transform_all(wh, 10, publish=True)
    names = [f"{r.namespace}.{r.relation}" for r in views.published_relations(spark).collect()]
    first = {name: sorted(map(str, spark.table(name).collect())) for name in names}
    for _ in range(2):
        views.withdraw(spark)
        assert views.published_relations(spark).count() == 0
        views.reopen(TableStore(spark, wh.store.root))
        assert {name: sorted(map(str, spark.table(name).collect())) for name in names} == first
    assert len(names) == 9
    with pytest.raises(FileNotFoundError, match="nothing was published"):
        views.reopen(TableStore(spark, fresh_root()))


def test_sales_without_a_date_are_published_too(spark):
    wh = warehouse(spark)
    fact = runs.transform_all(wh, 10)["fact_sales"]
    undated = fact.limit(1).selectExpr(*["CAST(NULL AS TIMESTAMP_NTZ) AS transaction_time" if c == "transaction_time" else c for c in fact.columns])
    runs.write_fact(wh, 11, fact.unionByName(undated))
    wh.store.commit(11)
    views.publish_views(wh.store)
    assert spark.table("core.fact_sales").count() == 3
    assert spark.table("core.fact_sales").where("transaction_date IS NULL").count() == 1
