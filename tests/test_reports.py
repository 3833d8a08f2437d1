"""Report edge cases: partial first month, rank gaps, ties, undated batches, order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesflow.plans import reports
from tests.builders import at, dim, fact, raw_sales, sale


def daily_fact(spark, days, amount="1.00", store="S1"):
    rows = []
    for i, d in enumerate(days):
        rows.append((store, f"T{i}", "R", dt.datetime.combine(d, dt.time(12)), Decimal(amount), "cashier",
                     "20240101", at(1), "f.csv"))
    return fact(spark, rows)


def test_running_month_total_covers_only_the_dates_shown(spark):
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(45)]
    out = reports.report_sales_by_date(daily_fact(spark, days), as_of="2024-03-01").collect()
    assert len(out) == 40
    by_day = {r.transaction_date: r for r in out}
    assert by_day[dt.date(2024, 1, 6)].month_accumulated_sales == Decimal("1.00")
    assert by_day[dt.date(2024, 1, 31)].month_accumulated_sales == Decimal("26.00")
    assert by_day[dt.date(2024, 2, 14)].month_accumulated_sales == Decimal("14.00")
    assert [r.transaction_date for r in out] == sorted(by_day, reverse=True)
    assert all(r.snapshot_date == dt.date(2024, 3, 1) for r in out)


def test_missing_store_leaves_a_gap_in_the_ranks(spark):
    day = dt.datetime(2024, 1, 5, 12)
    rows = [(f"S{i}", "T", "R", day, Decimal(100 - i), "cashier", "20240105", at(6), "f.csv") for i in range(6)]
    names = dim(spark, [("G", f"S{i}", f"Store {i}", "20240101", at(1), "s.csv") for i in range(1, 6)])
    out = reports.report_top_stores(fact(spark, rows), names, as_of="2024-01-06").collect()
    assert [r.rank for r in out] == [2, 3, 4, 5]
    daily = reports.report_sales_by_date(fact(spark, rows)).collect()
    assert daily[0].top_store_token == "S0" and daily[0].num_stores == 6


def test_equal_totals_rank_the_lower_token_first_and_null_last(spark):
    day = dt.datetime(2024, 1, 5, 12)
    rows = [(t, "T", "R", day, Decimal("5.00"), "cashier", "20240105", at(6), "f.csv") for t in ["b", None, "a", "B"]]
    ranked = reports.rank_stores_per_day(fact(spark, rows)).orderBy("rank").collect()
    assert [r.store_token for r in ranked] == ["B", "a", "b", None]


def test_undated_batches_come_first_in_the_audit(spark):
    raw = raw_sales(spark, [
        sale("S1", "T1", "20240101T100000", "$1.00", at(2), batch="20240101"),
        sale("S1", "T2", "INVALID_TIME", "$1.00", at(2), batch=None, file="sales.csv"),
        sale("S1", "T3", "20240101T100000", "$1.00", at(3), batch="20240102"),
    ])
    out = reports.report_batch_processing(raw, as_of="2024-01-05").collect()
    assert [r.batch_date for r in out] == [None, "20240102", "20240101"]
    assert out[0].invalid_transactions == 1 and out[0].valid_transactions == 0
    assert all(r.valid_transactions + r.invalid_transactions == r.total_raw_transactions for r in out)


def test_average_rounds_half_away_from_zero(spark):
    day = dt.datetime(2024, 1, 5, 12)
    amounts = ["0.01", "0.01", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00"]
    rows = [("S", f"T{i}", "R", day, Decimal(a), "cashier", "x", at(6), "f") for i, a in enumerate(amounts)]
    neg = [("S", f"N{i}", "R", day + dt.timedelta(days=1), -Decimal(a), "cashier", "x", at(6), "f")
           for i, a in enumerate(amounts)]
    out = {r.transaction_date.day: r.avg_sales for r in reports.daily_sales(fact(spark, rows + neg)).collect()}
    assert out[5] == Decimal("0.002500") and out[6] == Decimal("-0.002500")


def test_sessions_split_at_exactly_the_gap(spark):
    from salesflow.plans import analytics

    base = dt.datetime(2024, 1, 5, 23, 40)
    # Gaps: just under 30 min, just under, exactly 30 min (new session), just under.
    offsets = [0, 1799.999999, 3599.999998, 5399.999998, 7199.999997]
    rows = [("S1", f"T{i}", "R", base + dt.timedelta(seconds=o), Decimal("1.00"), "cashier", "x", at(6), "f")
            for i, o in enumerate(offsets)]
    rows.append((None, "TN", "R", base, Decimal("1.00"), "cashier", "x", at(6), "f"))
    out = sorted((r.session_start, r.transactions) for r in analytics.store_sessions(fact(spark, rows)).collect())
    assert [n for _, n in out] == [3, 2]
    assert out[1][0] == base + dt.timedelta(seconds=5399.999998)
