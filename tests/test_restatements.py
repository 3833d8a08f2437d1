"""Worked examples of the analyses that follow figures, zones and groups over time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesflow.plans import analytics, audit, history
from tests.builders import at, fact, raw_sales, raw_stores, sale

D = dt.date


def test_restatements_follow_a_sale_that_moves(spark):
    raw = raw_sales(spark, [
        sale("S1", "T1", "20240101T100000", "$5.00", at(2)),
        sale("S1", "T2", "20240101T110000", "$1.00", at(2), row=2),
        sale("S1", "T2", "20240101T110000", "$1.00", at(2), row=2),
        sale("S1", "T2", "20240102T110000", "$3.00", at(3)),
        sale("S1", "T1", "20240101T100000", "$5.00", at(4)),
        sale("S1", "T1", "20240102T100000", "$5.00", at(5)),
        sale("S1", "T1", "no time", "$9.00", at(6)),
    ])
    got = {(r.transaction_date, r._loaded_at): (r.restatement, r.transactions, r.total_sales, r.sales_change)
           for r in history.report_restatements(raw).collect()}
    assert got == {
        (D(2024, 1, 1), at(2)): (0, 2, Decimal(6), Decimal(6)),
        (D(2024, 1, 1), at(3)): (1, 1, Decimal(5), Decimal(-1)),
        (D(2024, 1, 2), at(3)): (0, 1, Decimal(3), Decimal(3)),
        (D(2024, 1, 1), at(5)): (2, 0, Decimal(0), Decimal(-5)),
        (D(2024, 1, 2), at(5)): (1, 2, Decimal(8), Decimal(5)),
    }


def test_offsets_put_sales_on_local_dates(spark):
    raw = raw_sales(spark, [
        sale("S1", "T1", "2024-07-02T03:59:00Z", "$1.00", at(3)),
        sale("S1", "T2", " 2024-07-02T04:00:00Z ", "$2.00", at(3), row=2),
        sale("S1", "T3", "2024-01-02T04:30:00Z", "$4.00", at(3), row=3),
        sale("S1", "T4", "2024-01-02T10:00:00+05:30", "$8.00", at(3), row=4),
        sale("S1", "T5", "2024-01-01T22:00:00-08:00", "$16.00", at(3), row=5),
        sale("S1", "T6", "2024-01-02", "$32.00", at(3), row=6),
    ])
    got = {r.transaction_date: (r.transactions, r.total_sales, r.moved_in) for r in analytics.daily_sales_in_zone(raw).collect()}
    assert got == {
        D(2024, 7, 1): (1, Decimal(1), 1), D(2024, 7, 2): (1, Decimal(2), 0),
        D(2024, 1, 1): (2, Decimal(12), 2), D(2024, 1, 2): (2, Decimal(48), 1),
    }


def test_sales_keep_the_group_of_their_day(spark):
    stores = raw_stores(spark, [
        ("AAAA0001", "S1", "Elm", "20240110", at(10), "stores.csv", 1),
        ("AAAA0002", "S1", "Elm", "20240110", at(10, 5), "stores.csv", 1),
        ("AAAA0003", "S1", "Elm", "20240120", at(20), "stores.csv", 1),
        (None, "S2", "Oak", "20240110", at(10), "stores.csv", 2),
    ])
    sold = lambda store, txn, day: (store, txn, "R", dt.datetime(2024, 1, day, 12), Decimal(1), "cashier", "20240101", at(28), "sales.csv")
    rows = fact(spark, [sold("S1", "T1", 5), sold("S1", "T2", 10), sold("S1", "T3", 19), sold("S1", "T4", 20),
                        sold("S2", "T5", 12), sold("S3", "T6", 12), sold(None, "T7", 12)])
    got = {r.store_group: r.transactions for r in analytics.group_sales_as_sold(rows, stores).collect()}
    assert got == {"AAAA0001": 1, "AAAA0002": 2, "AAAA0003": 1, None: 3}


def test_field_quality_counts_missing_and_malformed(spark):
    sales = raw_sales(spark, [
        sale("S1", "T1", "20240101T100000", "$1.00", at(2), receipt="R1234"),
        sale("S1", None, "soon", None, at(2), row=2, receipt="R1234\n", role="Cashier"),
    ])
    stores = raw_stores(spark, [("0000aaaa", "S1", "  ", None, at(2), "stores.csv", 1)])
    got = {(r.entity, r.field): (r.missing, r.malformed, r.failure_rate) for r in audit.field_quality_by_batch(sales, stores).collect()}
    assert got == {
        ("sales", "store_token"): (0, 0, 0.0), ("sales", "transaction_id"): (1, 0, 0.5), ("sales", "receipt_token"): (0, 1, 0.5),
        ("sales", "transaction_time"): (0, 1, 0.5), ("sales", "amount"): (1, 0, 0.5), ("sales", "user_role"): (0, 1, 0.5),
        ("stores", "store_group"): (0, 1, 1.0), ("stores", "store_token"): (0, 0, 0.0), ("stores", "store_name"): (0, 1, 1.0),
    }
