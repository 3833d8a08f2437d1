"""Properties over generated raw sales feeds (keys, times and amounts made up for the tests)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesflow.operators import upsert
from salesflow.plans import core, history, reports
from salesflow.schemas import FACT_SALES_COLUMNS, SALES_KEY, SALES_UPDATE_COLUMNS
from tests.builders import fact, raw_sales

STORES = ["S1", "s1", " S1", "S2", None]
TXNS = ["T1", "T2", "T3", None]
TIMES = ["20240101T100000", "2024-01-02 09:30", "2024-01-03T10:00:00Z", "20240230T100000", "INVALID_TIME", None,
         "20240104T235959.999999"]
AMOUNTS = ["$1.00", "-$2.50", "1e1", "NOT_A_NUMBER", "(5.00)", None, "$1,000.00"]
RUNS = [dt.datetime(2024, 1, 5, 2), dt.datetime(2024, 1, 6, 2), dt.datetime(2024, 1, 7, 2)]
FILES = ["sales_20240104.csv", "sales_20240105.csv", "sales.csv"]

delivery = st.tuples(
    st.sampled_from(STORES), st.sampled_from(TXNS), st.sampled_from(["R1", "R2", None]),
    st.sampled_from(TIMES), st.sampled_from(AMOUNTS), st.sampled_from(["cashier", "Manager", None]),
    st.integers(0, 2), st.integers(0, 2), st.booleans(),
)


def feed(spark, deliveries):
    rows, seen = [], set()
    for i, (s, t, r, tm, a, role, run, f, copy) in enumerate(deliveries):
        key = (run, f, i + 1)
        if key in seen:
            continue
        seen.add(key)
        batch = FILES[f][6:14] if FILES[f][6:14].isdigit() else None
        row = (s, t, r, tm, a, role, batch, RUNS[run], FILES[f], i + 1)
        rows.append(row)
        if copy:
            rows.append(row)
    return raw_sales(spark, rows)


def as_set(df, drop=()):
    return sorted(map(tuple, df.drop(*drop).collect()), key=repr)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(delivery, min_size=1, max_size=25))
def test_core_properties(spark, deliveries):
    raw = feed(spark, deliveries)
    counts = reports.batch_counts(raw).collect()
    assert all(r.valid_transactions + r.invalid_transactions == r.total_raw_transactions for r in counts)
    assert sum(r.total_raw_transactions for r in counts) == raw.count()

    rebuilt = core.rebuild_fact_sales(raw)
    keys = [tuple(r) for r in rebuilt.select(*SALES_KEY).collect()]
    assert len(keys) == len(set(keys))
    assert as_set(core.rebuild_fact_sales(raw.repartition(7))) == as_set(rebuilt)

    # Run by run through the incremental merge, with the mark of the table so far.
    table = fact(spark, [])
    for run in RUNS:
        mark = core.high_water_mark_micros(table)
        delta = core.sales_delta(raw.where(F.col("_loaded_at") <= F.lit(run)), mark)
        table = spark.createDataFrame(upsert(table, delta, SALES_KEY, SALES_UPDATE_COLUMNS).collect(), table.schema)
    assert as_set(table, ["_batch_date"]) == as_set(rebuilt, ["_batch_date"])
    assert as_set(table) == as_set(history.backfill_by_run(raw).select(*FACT_SALES_COLUMNS))
