"""Missing deliveries, previews of a load and sales to ask for again, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesflow.plans import arrivals, audit, core, runs
from tests.builders import at, fact, raw_sales, sale
from tests.test_runs import fresh_root

# Made up for the tests.
WAITING = {
    "sales_20240104.csv": ["S1,T1,R1,20240101T100000,$5.00,cashier", "S1,T2,R1,20240101T100000,$2.00,cashier", "S1,T9,R1,never,$1.00,cashier"],
    "sales_20240105.csv": ["S1,T3,R1,20240104T100000,$7.00,cashier", "S1,T1,R1,20240101T100000,$6.00,cashier"],
    "sales_20240106_empty.csv": [],
    "sales_20240230.csv": [",T4,,20240104T100000,-$1.50,"],
    "sales_20240109.csv": ["1,2,3,4,5,6,7,8"],
    "stores_20240120.csv": ["0000AAAA,S1,Elm"],
}


def inbox(spark):
    files = spark.createDataFrame([(name, 1, at(7)) for name in WAITING], "file_name string, size_bytes bigint, modified_at timestamp")
    lines = [(name, i, text) for name, texts in WAITING.items() for i, text in enumerate(texts, 1)]
    return files, spark.createDataFrame(lines, "file_name string, line_no bigint, line string")


def landed(spark):
    return raw_sales(spark, [
        sale("S1", "T1", "20240101T100000", "$1.00", at(2)),
        sale("S1", "T2", "20240101T100000", "$1.00", at(2), row=2),
        sale("S1", "T2", "20240101T100000", "$2.00", at(3), file="sales_20240101_again.csv"),
        sale("S1", "T8", "20240101T100000", "$1.00", at(3), file="sales_undated.csv", batch=None),
    ])


def stored(spark):
    return core.rebuild_fact_sales(landed(spark).where("_source_file = 'sales_20240101.csv'"))


def test_every_date_of_the_calendar_has_a_status(spark):
    got = {r.delivery_date.day: (r.landed_files, r.waiting_files, r.status) for r in arrivals.delivery_calendar(landed(spark), *inbox(spark)).collect()}
    assert got == {1: (2, 0, "landed"), 2: (0, 0, "missing"), 3: (0, 0, "missing"), 4: (0, 1, "waiting"), 5: (0, 1, "waiting"), 6: (0, 1, "waiting")}


def test_without_dated_files_the_calendar_is_empty(spark):
    files, lines = inbox(spark)
    assert arrivals.delivery_calendar(landed(spark).limit(0), files.limit(0), lines.limit(0)).count() == 0


def test_a_preview_foretells_the_load(spark):
    rows = arrivals.preview_load(landed(spark), stored(spark), *inbox(spark)).collect()
    got = {r.file_name: (r.records, r.invalid, r.superseded, r.added, r.changed, r.unchanged, str(r.sales_change)) for r in rows}
    assert got == {
        "sales_20240104.csv": (3, 1, 1, 0, 0, 1, "0.00"),
        "sales_20240105.csv": (2, 0, 0, 1, 1, 0, "12.00"),
        "sales_20240106_empty.csv": (0, 0, 0, 0, 0, 0, "0.00"),
        "sales_20240230.csv": (1, 0, 0, 1, 0, 0, "-1.50"),
    }
    files, lines = inbox(spark)
    totals = []
    for load in [False, True]:
        wh = runs.Warehouse.at(spark, fresh_root(), {"raw_sales": landed(spark), "fact_sales": stored(spark), "inbox_files": files, "inbox_lines": lines})
        if load:
            runs.run_load(wh, int(dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)
        runs.transform_all(wh, 10**16)
        totals.append(wh.fact_sales().selectExpr("count(*)", "sum(amount)").first())
    assert totals[1][0] - totals[0][0] == sum(r.added for r in rows)
    assert totals[1][1] - totals[0][1] == sum((r.sales_change for r in rows), Decimal(0))


def test_only_sales_without_any_valid_line_are_asked_for_again(spark):
    lines = [
        sale("S1", "T1", "never", "$1.00", at(2)), sale("S1", "T1", "never", "$1.00", at(2)), sale("S1", "T1", "20240101T100000", "much", at(3)),
        sale("S1", "T2", "never", "$1.00", at(3), row=2), sale("S1", "T2", "20240101T100000", "$1.00", at(2), row=2),
        sale(None, None, None, None, at(2), row=3), sale("s1", "T1", "never", "$1.00", at(2), row=4), sale("S3", "T3", "never", "$1", at(2), row=5),
    ]
    held = fact(spark, [("S3", "T3", "R1", dt.datetime(2024, 1, 1), Decimal("1.00"), None, None, at(1), "sales_20231231.csv")])
    got = {(r.store_token, r.transaction_id): (r.lines_sent, r.first_loaded_at.day, r.last_loaded_at.day, r.transaction_time, r.amount, r.reason)
           for r in audit.sales_to_resend(raw_sales(spark, lines), held).collect()}
    assert got == {("S1", "T1"): (2, 2, 3, "20240101T100000", "much", "bad_amount"), (None, None): (1, 2, 2, None, None, "bad_both"),
                   ("s1", "T1"): (1, 2, 2, "never", "$1.00", "bad_time")}
