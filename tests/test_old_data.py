"""Archived raw lines and reports of past days."""

from __future__ import annotations

import datetime as dt

import pytest

from salesflow.plans import archiving, core, past, reports, retraction, runs
from tests.builders import at, raw_sales, raw_stores, sale
from tests.test_retraction import micros, rows
from tests.test_runs import fresh_root


def day_lines(spark, day):
    """One new sale, a repeat of its line, and a correction of the first day's sale."""
    new = sale("S1", f"T{day}", f"202401{day:02}T100000", f"${day}.00", at(day), batch=f"202401{day:02}", file=f"sales_{day:02}.csv")
    return raw_sales(spark, [new, new, sale("S1", "T0", f"202401{day:02}T110000", "$1.00", at(day), row=2, batch=None if day == 3 else "20240101")])


@pytest.fixture
def filled(spark, monkeypatch):
    """Days 1 and 2 in the table the warehouse started from, 3 to 5 as loads; the audit shows the undated and the latest batch."""
    monkeypatch.setattr(archiving, "latest_batches", lambda raw: reports.latest_batches(raw, 2))
    wh = runs.Warehouse.at(spark, fresh_root())
    wh.adopt(raw_sales=day_lines(spark, 1).union(day_lines(spark, 2)))
    for day in [3, 4]:
        wh.store.append_run("raw_sales", micros(day), day_lines(spark, day))
    runs.transform_all(wh, 10, publish=True)
    wh.store.append_run("raw_sales", micros(5), day_lines(spark, 5))
    return wh


def test_only_lines_that_no_run_needs_move(spark, filled):
    history, audit = rows(filled.raw_sales()), rows(reports.report_batch_processing(filled.raw_sales(), n=2))
    delta = rows(core.sales_delta(filled.raw_sales(), runs.fact_mark_micros(filled)))
    got = {r._loaded_at.day: (r.archived_rows, r.kept_rows) for r in archiving.archive_raw_history(filled, micros(4), 11).collect()}
    assert got == {1: (3, 0), 2: (3, 0), 3: (2, 1), 4: (0, 3), 5: (0, 3)}
    assert filled.raw_sales().count() == 7 == spark.table("raw.raw_sales").count()
    assert rows(filled.sales_history()) == history
    assert rows(reports.report_batch_processing(filled.raw_sales(), n=2)) == audit
    assert rows(core.sales_delta(filled.raw_sales(), runs.fact_mark_micros(filled))) == delta
    assert archiving.archive_raw_history(filled, micros(4), 12).selectExpr("sum(archived_rows)").first()[0] == 0
    # The version that a retraction brings back may lie in the archive.
    runs.transform_all(filled, 13)
    for day, run in [(5, 14), (4, 15)]:
        retraction.retract_load(filled, micros(day), run)
    assert [str(r._loaded_at.day) for r in filled.fact_sales().where("transaction_id = 'T0'").collect()] == ["3"]


def test_a_stopped_archiving_moves_nothing(spark, filled, monkeypatch):
    before = rows(filled.raw_sales())

    def stop(*_):
        raise KeyboardInterrupt("made up for the test")

    monkeypatch.setattr(filled.store, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        archiving.archive_raw_history(filled, micros(4), 11)
    assert rows(filled.raw_sales()) == before == rows(filled.sales_history())


def test_reports_of_a_past_day_stand_beside_the_present_ones(spark, filled):
    stores = [("0000AAAA", "S1", name, "20240101", at(day), "stores.csv", 1) for day, name in [(2, "Elm"), (4, "Oak")]]
    filled.store.append_run("raw_stores", 9, raw_stores(spark, stores))
    present, fact = rows(spark.table("reporting.rpt_sales_by_date")), rows(filled.fact_sales())
    namespace = past.publish_past_reports(filled, "2024-01-02", 20)
    assert namespace == "reporting_20240102"
    sales = spark.table(f"{namespace}.rpt_sales_by_date").collect()
    assert sorted((r.transaction_date.day, str(r.total_sales)) for r in sales) == [(1, "1.00"), (2, "3.00")]
    assert {r.store_name for r in spark.table(f"{namespace}.rpt_top_stores").collect()} == {"Elm"}
    for name in runs.REPORTS:
        assert {r.snapshot_date for r in spark.table(f"{namespace}.{name}").collect()} == {dt.date(2024, 1, 2)}
    assert (rows(spark.table("reporting.rpt_sales_by_date")), rows(filled.fact_sales())) == (present, fact)
