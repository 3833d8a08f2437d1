"""The nine checks pass on clean core tables and each fails on seeded bad rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesflow.plans import quality
from tests.builders import at, dim, fact

DAY = dt.datetime(2024, 1, 5, 12)


def suite(stores, sales):
    return {(r.model, r.check_name, r.columns): r.failures for r in quality.quality_suite(stores, sales).collect()}


def test_each_check_fails_on_its_bad_rows(spark):
    good_dim = [("G", "S1", "Elm", "x", at(1), "s.csv"), ("G", "S2", "Oak", "x", at(1), "s.csv")]
    good_fact = [("S1", "T1", "R", DAY, Decimal("1.00"), "cashier", "x", at(1), "f.csv")]
    clean = suite(dim(spark, good_dim), fact(spark, good_fact))
    assert len(clean) == 9 and set(clean.values()) == {0}

    bad_dim = good_dim + [("G", None, "Pine", "x", at(1), "s.csv"), ("G", "S2", None, "x", at(1), "s.csv")]
    bad_fact = good_fact + [
        (None, "T2", "R", DAY, Decimal("1.00"), "cashier", "x", at(1), "f.csv"),
        ("S1", None, "R", DAY, Decimal("1.00"), "cashier", "x", at(1), "f.csv"),
        ("S1", "T3", "R", None, Decimal("1.00"), "cashier", "x", at(1), "f.csv"),
        ("S1", "T4", "R", DAY, None, "cashier", "x", at(1), "f.csv"),
        ("S1", "T5", "R", DAY, Decimal("1.00"), None, "x", at(1), "f.csv"),
        ("S1", "T1", "R", DAY, Decimal("2.00"), "cashier", "x", at(1), "f.csv"),
    ]
    failed = suite(dim(spark, bad_dim), fact(spark, bad_fact))
    assert set(failed.values()) == {1}
    nulls = {(r.table_name, r.column_name): r.null_rows
             for r in quality.check_not_null(dim(spark, bad_dim), fact(spark, bad_fact)).collect()}
    assert nulls[("current_stores", "store_name")] == 1 and nulls[("current_sales", "amount")] == 1
