"""Deduplication, incremental upserts, the schema guard and the run-by-run build."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow.operators import SchemaChangeError, upsert
from salesflow.plans import core, history
from salesflow.schemas import FACT_SALES_COLUMNS, SALES_KEY, SALES_UPDATE_COLUMNS
from tests.builders import at, dim, fact, raw_sales, raw_stores, sale


def rows_by_key(df, key=("store_token", "transaction_id")):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_later_line_of_a_file_wins(spark):
    raw = raw_sales(spark, [
        sale("S1", "T1", "20240101T100000", "$1.00", at(2), row=1),
        sale("S1", "T1", "20240101T100000", "$2.00", at(2), row=2),
    ])
    out = rows_by_key(core.rebuild_fact_sales(raw))
    assert out[("S1", "T1")].amount == Decimal("2.00")


def test_one_transaction_under_two_stores_gives_two_rows(spark):
    raw = raw_sales(spark, [
        sale("S1", "T1", "20240101T100000", "$1.00", at(2)),
        sale("S2", "T1", "20240101T100000", "$1.00", at(2), row=2),
    ])
    assert core.rebuild_fact_sales(raw).count() == 2


def test_newer_invalid_line_never_displaces_older_valid_one(spark):
    raw = raw_sales(spark, [
        sale("S1", "T1", "20240101T100000", "$1.00", at(2)),
        sale("S1", "T1", "INVALID_TIME", "$9.00", at(3)),
    ])
    out = rows_by_key(core.rebuild_fact_sales(raw))
    assert out[("S1", "T1")].amount == Decimal("1.00")


def test_null_keys_collapse_into_one_row(spark):
    raw = raw_sales(spark, [
        sale(None, "T1", "20240101T100000", "$1.00", at(2)),
        sale(None, "T1", "20240101T100000", "$3.00", at(3)),
        sale(None, None, "20240101T100000", "$5.00", at(3), row=2),
    ])
    out = rows_by_key(core.rebuild_fact_sales(raw))
    assert out[(None, "T1")].amount == Decimal("3.00")
    assert (None, None) in out and len(out) == 2


def test_case_and_spaces_make_distinct_keys(spark):
    raw = raw_sales(spark, [
        sale("s1", "T1", "20240101T100000", "$1.00", at(2)),
        sale("S1", "T1", "20240101T100000", "$1.00", at(2), row=2),
        sale(" S1", "T1", "20240101T100000", "$1.00", at(2), row=3),
    ])
    assert core.rebuild_fact_sales(raw).count() == 3


def test_empty_target_admits_every_valid_row(spark):
    raw = raw_sales(spark, [sale("S1", "T1", "20240101T100000", "$1.00", at(2))])
    out = core.incremental_fact_sales(raw, fact(spark, []))
    assert out.count() == 1


def test_row_loaded_exactly_at_the_mark_is_not_merged(spark):
    target = fact(spark, [("S1", "T1", "R", None, Decimal("1.00"), "cashier", "20240101", at(2), "f.csv")])
    target = target.withColumn("transaction_time", F.to_timestamp_ntz(F.lit("2024-01-01 10:00:00")))
    raw = raw_sales(spark, [
        sale("S1", "T1", "20240101T100000", "$5.00", at(2), file="g.csv"),
        sale("S2", "T2", "20240101T100000", "$7.00", at(2), file="g.csv"),
    ])
    out = rows_by_key(core.incremental_fact_sales(raw, target))
    assert out[("S1", "T1")].amount == Decimal("1.00") and ("S2", "T2") not in out


def test_update_keeps_first_batch_date_and_may_set_null(spark):
    target = core.rebuild_fact_sales(raw_sales(spark, [
        sale("S1", "T1", "20240101T100000", "$1.00", at(2), receipt="R1", batch="20240101"),
    ]))
    raw = raw_sales(spark, [sale("S1", "T1", "20240105T100000", "$4.00", at(6), receipt=None, batch="20240105")])
    out = rows_by_key(core.incremental_fact_sales(raw, target))[("S1", "T1")]
    assert out.receipt_token is None and out.amount == Decimal("4.00") and out._batch_date == "20240101"
    assert out.transaction_time.day == 5


def test_schema_guard_refuses_changed_columns(spark):
    target = fact(spark, [])
    delta = target.withColumn("amount", F.col("amount").cast("string"))
    with pytest.raises(SchemaChangeError) as err:
        core.merge_sales(target, delta)
    assert err.value.differences == ["amount"]
    with pytest.raises(SchemaChangeError):
        core.merge_sales(target, target.drop("user_role"))
    with pytest.raises(SchemaChangeError):
        core.merge_sales(target, target.withColumn("source_id", F.lit("x")))


def test_schema_guard_report(spark, folders):
    from salesflow import jobs

    got = {r.delta_name: (r.passes, r.difference) for r in jobs.schema_change_guard(spark, folders["sf0.001"]).collect()}
    assert got == {
        "unchanged": (True, None), "added": (False, "source_id"),
        "missing": (False, "user_role"), "retyped": (False, "amount"),
    }


def test_store_dimension_keeps_valid_older_name(spark):
    raw = raw_stores(spark, [
        ("0000AAAA", "S1", "Elm Mart", "20240101", at(2), "stores_20240101.csv", 1),
        ("0000AAAA", "S1", "   ", "20240102", at(3), "stores_20240102.csv", 1),
        ("0000BBBB", "S2", "A" * 200, "20240102", at(3), "stores_20240102.csv", 2),
    ])
    out = {r.store_token: r for r in core.rebuild_dim_stores(raw).collect()}
    assert out["S1"].store_name == "Elm Mart" and "S2" not in out


def test_merge_with_op_marks_rows(spark):
    target = dim(spark, [("G1", "S1", "Old", "20240101", at(2), "a.csv"), ("G1", "S2", "Keep", "20240101", at(2), "a.csv")])
    delta = dim(spark, [("G2", "S1", "New", "20240109", at(9), "b.csv"), ("G2", None, "Null key", "20240109", at(9), "b.csv")])
    out = {r.store_token: r for r in core.merge_stores(target, delta, op_col="op").collect()}
    assert out["S1"].op == "updated" and out["S1"].store_name == "New" and out["S1"]._batch_date == "20240101"
    assert out["S2"].op == "unchanged" and out[None].op == "inserted"


def test_upsert_reads_target_and_delta_once(spark):
    target = dim(spark, [("G1", "S1", "Old", "20240101", at(2), "a.csv")])
    delta = dim(spark, [("G2", "S1", "New", "20240109", at(9), "b.csv")])
    merged = upsert(target, delta, ["store_token"], ["store_group", "store_name", "_loaded_at", "_source_file"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1 and plan.count("Scan ") == 2
    assert merged.count() == 1


def replay_runs(spark, raw):
    """Brute force: apply the incremental run to each load run in order."""
    table = fact(spark, [])
    for (run,) in raw.select("_loaded_at").distinct().orderBy("_loaded_at").collect():
        rows = raw.where(F.col("_loaded_at") == F.lit(run))
        delta = core.sales_delta(rows, None)
        merged = upsert(table, delta, SALES_KEY, SALES_UPDATE_COLUMNS).collect()
        table = spark.createDataFrame(merged, table.schema)
    return table


def test_backfill_equals_replaying_every_run(spark):
    raw = raw_sales(spark, [
        sale("S1", "T1", "20240101T100000", "$1.00", at(2), batch="20240101", file="a.csv"),
        sale("S1", "T1", "20240102T100000", "$2.00", at(3), batch="20240102", file="b.csv"),
        sale("S1", "T1", "20240102T100000", "$3.00", at(3), batch="20240103", file="c.csv"),
        sale("S1", "T2", "INVALID_TIME", "$2.00", at(2), batch="20240101", file="a.csv", row=2),
        sale("S1", "T2", "20240103T100000", "$2.00", at(4), batch="20240104", file="d.csv"),
        sale(None, "T3", "20240103T100000", "$2.00", at(4), batch=None, file="sales.csv"),
        sale(None, "T3", "20240103T100000", "$8.00", at(5), batch="20240105", file="e.csv"),
    ])
    expected = {k: tuple(r) for k, r in rows_by_key(replay_runs(spark, raw)).items()}
    got = {k: tuple(r) for k, r in rows_by_key(history.backfill_by_run(raw)).items()}
    assert got == expected
    assert got[("S1", "T1")][FACT_SALES_COLUMNS.index("_batch_date")] == "20240101"
    assert got[("S1", "T1")][FACT_SALES_COLUMNS.index("amount")] == Decimal("3.00")
    drift = {(r.store_token, r.transaction_id) for r in history.rebuild_drift(raw).collect()}
    assert drift == {("S1", "T1"), (None, "T3")}


def test_sessions_across_midnight_and_exactly_the_gap(spark):
    from salesflow.plans import analytics

    times = ["2024-01-01 23:50:00", "2024-01-02 00:10:00", "2024-01-02 00:40:00", "2024-01-02 01:09:59"]
    rows = spark.createDataFrame([("S1", t, 1) for t in times], "store_token string, t string, amount int")
    rows = rows.select("store_token", F.col("t").cast("timestamp_ntz").alias("transaction_time"), F.col("amount").cast("decimal(15,2)"))
    got = sorted((str(r.session_start), r.transactions) for r in analytics.store_sessions(rows).collect())
    assert got == [("2024-01-01 23:50:00", 2), ("2024-01-02 00:40:00", 2)]
