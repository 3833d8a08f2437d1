"""Stored tables and runs: atomic commits, replays, reruns and published views."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow.plans import runs, views
from salesflow.sources.store import TableStore
from tests.builders import at, raw_sales, raw_stores, sale
from tests.test_inbox import inbox_frames


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="salesflow-test-")


def test_uncommitted_versions_stay_invisible(spark):
    store = TableStore(spark, fresh_root())
    store.write_version("t", 1, spark.range(3))
    store.commit(1)
    store.write_version("t", 2, spark.range(10))
    assert store.read("t").count() == 3
    store.commit(2)
    assert store.read("t").count() == 10


def test_a_replayed_raw_run_replaces_itself(spark):
    store = TableStore(spark, fresh_root())
    rows = raw_sales(spark, [sale("S1", "T1", "20240101T100000", "$1.00", at(2))])
    store.append_run("raw_sales", 7, rows)
    store.append_run("raw_sales", 7, rows)
    from salesflow.schemas import RAW_SALES_SCHEMA

    assert store.read_raw("raw_sales", RAW_SALES_SCHEMA).count() == 1


def warehouse(spark):
    wh = runs.Warehouse.at(spark, fresh_root())
    files, lines = inbox_frames(spark)
    wh.adopt(
        raw_sales=raw_sales(spark, [
            sale("S1", "T1", "20240110T100000", "$1.00", at(11)),
            sale("S1", "T50", "20240105T100000", "$50.00", at(11), row=2),
        ]),
        raw_stores=raw_stores(spark, [("0000AAAA", "S1", "Elm", "20240110", at(11), "stores_20240110.csv", 1)]),
        inbox_files=files, inbox_lines=lines,
    )
    return wh


def test_daily_run_loads_transforms_and_reruns_idempotently(spark):
    wh = warehouse(spark)
    load_at = int(dt.datetime(2024, 1, 16, 2, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    outcomes, relations = runs.daily_run(wh, load_at, as_of="2024-01-16")
    assert outcomes.where(F.col("status") == "loaded").count() == 9
    fact = {(r.store_token, r.transaction_id): r for r in wh.fact_sales().collect()}
    assert fact[("S1", "T2")].amount == Decimal("1234.50")
    assert relations["rpt_sales_by_date"].count() >= 1
    left = {r.file_name for r in wh.inbox_files().collect()}
    assert left == {"sales_20240115_e.csv", "data.csv", "Sales_20240115.CSV", "notes.txt"}
    before = sorted(map(tuple, wh.fact_sales().collect()))
    outcomes2, relations2 = runs.daily_run(wh, load_at + 3_600_000_000)
    assert outcomes2.where(F.col("status") == "loaded").count() == 0
    assert "rpt_sales_by_date" not in relations2
    assert sorted(map(tuple, wh.fact_sales().collect())) == before


def test_a_failed_transform_leaves_both_tables_as_they_were(spark, monkeypatch):
    wh = warehouse(spark)
    runs.transform_all(wh, 10)
    dim_before, fact_before = wh.store.current_path("dim_stores"), wh.store.current_path("fact_sales")
    extra = raw_sales(spark, [sale("S1", "T1", "20240112T100000", "$2.00", at(13))])
    wh.store.append_run("raw_sales", 99, extra)
    real = wh.store.write_partitioned_version

    def failing(*args, **kwargs):
        raise RuntimeError("simulated executor loss during the fact write")

    monkeypatch.setattr(wh.store, "write_partitioned_version", failing)
    with pytest.raises(RuntimeError):
        runs.transform_all(wh, 11)
    assert wh.store.current_path("dim_stores") == dim_before
    assert wh.store.current_path("fact_sales") == fact_before
    monkeypatch.setattr(wh.store, "write_partitioned_version", real)
    runs.transform_all(wh, 12)
    fact = {(r.store_token, r.transaction_id): r for r in wh.fact_sales().collect()}
    assert fact[("S1", "T1")].amount == Decimal("2.00")


def test_a_moved_transaction_leaves_no_stale_copy(spark):
    wh = warehouse(spark)
    runs.transform_all(wh, 10)
    wh.store.append_run("raw_sales", 99, raw_sales(spark, [sale("S1", "T50", "20240111T100000", "$50.00", at(13))]))
    relations = runs.transform_all(wh, 11)
    rows = wh.fact_sales().where(F.col("transaction_id") == "T50").collect()
    assert len(rows) == 1 and rows[0].transaction_time.day == 11
    dates = {r.transaction_date for r in relations["rpt_sales_by_date"].collect()}
    assert dt.date(2024, 1, 5) not in dates


def test_published_views_match_the_plans(spark):
    wh = warehouse(spark)
    relations = runs.transform_all(wh, 10)
    views.publish_views(wh.store)
    views.publish_views(wh.store)
    listing = {(r.namespace, r.relation, r.kind) for r in views.published_relations(spark).collect()}
    assert {("raw", "raw_sales", "table"), ("core", "fact_sales", "table"), ("staging", "stg_sales", "view"),
            ("reporting", "rpt_top_stores", "view")} <= listing
    for ns, name in [("staging", "stg_sales"), ("staging", "stg_stores"), ("reporting", "rpt_sales_by_date"),
                     ("reporting", "rpt_top_stores"), ("reporting", "rpt_batch_processing")]:
        view = spark.table(f"{ns}.{name}")
        assert sorted(map(tuple, view.collect()), key=repr) == sorted(map(tuple, relations[name].collect()), key=repr), name


def test_full_refresh_replaces_the_core_tables(spark):
    wh = warehouse(spark)
    runs.transform_all(wh, 10)
    wh.store.append_run("raw_sales", 99, raw_sales(spark, [sale("S1", "T1", "INVALID_TIME", "$2.00", at(13))]))
    runs.rebuild_core(wh, 11)
    fact = {(r.store_token, r.transaction_id): r for r in wh.fact_sales().collect()}
    assert set(fact) == {("S1", "T1"), ("S1", "T50")} and fact[("S1", "T1")].amount == Decimal("1.00")
    assert {r.store_token for r in wh.dim_stores().collect()} == {"S1"}


def test_invalid_extract_is_partitioned_by_batch_date(spark):
    from salesflow.plans import audit

    raw = raw_sales(spark, [
        sale("S1", "T1", "INVALID_TIME", "$1.00", at(2), batch="20240101"),
        sale("S1", "T2", "20240101T100000", "NOT_A_NUMBER", at(2), batch=None, file="sales.csv"),
        sale("S1", "T3", "20240101T100000", "$1.00", at(2), batch="20240102"),
    ])
    path = fresh_root() + "/extract"
    audit.write_invalid_sales_extract(audit.invalid_sales_extract(raw), path)
    import os

    folders = sorted(d for d in os.listdir(path) if d.startswith("_batch_date="))
    assert folders == ["_batch_date=20240101", "_batch_date=__HIVE_DEFAULT_PARTITION__"]
    back = {r.transaction_id: r.reason for r in spark.read.parquet(path).collect()}
    assert back == {"T1": "bad_time", "T2": "bad_amount"}


def test_incremental_run_rewrites_only_touched_dates(spark):
    wh = warehouse(spark)
    wh.store.append_run("raw_sales", 5, raw_sales(spark, [
        sale("S2", "T60", "20240103T100000", "$3.00", at(12)),
        sale("S2", "T61", "20240104T100000", "$4.00", at(12), row=2),
    ]))
    runs.transform_all(wh, 10)
    first = wh.store.manifest("fact_sales")
    assert set(first["partitions"]) == {f"transaction_date=2024-01-{d:02d}" for d in (3, 4, 5, 10)}
    wh.store.append_run("raw_sales", 99, raw_sales(spark, [
        sale("S1", "T50", "20240111T100000", "$50.00", at(13)),
        sale("S2", "T62", "20240111T120000", "$6.00", at(13), row=2),
    ]))
    runs.transform_all(wh, 11)
    second = wh.store.manifest("fact_sales")
    assert set(second["partitions"]) == {f"transaction_date=2024-01-{d:02d}" for d in (3, 4, 10, 11)}
    for kept in ("transaction_date=2024-01-03", "transaction_date=2024-01-04", "transaction_date=2024-01-10"):
        assert second["partitions"][kept] == first["partitions"][kept]
    assert second["partitions"]["transaction_date=2024-01-11"].split("/")[0] != \
        first["partitions"]["transaction_date=2024-01-10"].split("/")[0]
    assert second["mark_micros"] > first["mark_micros"]
    assert wh.fact_sales().count() == 5


def test_a_resent_file_doubles_raw_but_not_core(spark):
    wh = runs.Warehouse.at(spark, fresh_root())
    files, lines = inbox_frames(spark)
    one = (files.where(F.col("file_name") == "sales_20240115_c.csv"),
           lines.where(F.col("file_name") == "sales_20240115_c.csv"))
    runs.daily_run(wh, 1_705_400_000_000_000, inbox=one)
    core_rows = wh.fact_sales().count()
    runs.daily_run(wh, 1_705_500_000_000_000, inbox=one)
    assert wh.raw_sales().count() == 4 and wh.fact_sales().count() == core_rows == 2


def test_a_null_key_sent_twice_is_one_row_and_fails_the_check(spark):
    from salesflow.plans import quality

    wh = runs.Warehouse.at(spark, fresh_root())
    wh.store.append_run("raw_sales", 1, raw_sales(spark, [sale(None, "T1", "20240101T100000", "$1.00", at(2))]))
    runs.transform_all(wh, 10)
    wh.store.append_run("raw_sales", 2, raw_sales(spark, [sale(None, "T1", "20240101T100000", "$2.00", at(3))]))
    runs.transform_all(wh, 11)
    rows = wh.fact_sales().collect()
    assert len(rows) == 1 and rows[0].amount == Decimal("2.00")
    suite = {(r.check_name, r.columns): r.failures for r in quality.quality_suite(wh.dim_stores(), wh.fact_sales()).collect()}
    assert suite[("not_null", "store_token")] == 1


def test_a_failed_report_leaves_the_core_tables_as_they_were(spark, monkeypatch):
    wh = warehouse(spark)
    before = wh.fact_sales().count(), runs.fact_mark_micros(wh)

    def broken(*_):
        raise ValueError("made up for the test")

    monkeypatch.setattr(runs.reports, "report_top_stores", broken)
    with pytest.raises(ValueError):
        runs.transform_all(wh, 10)
    assert (wh.fact_sales().count(), runs.fact_mark_micros(wh)) == before
    monkeypatch.undo()
    runs.transform_all(wh, 20)
    assert wh.fact_sales().count() == 2
