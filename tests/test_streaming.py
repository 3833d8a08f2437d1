"""Streaming state: results do not depend on micro-batch cuts, and replays change nothing."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from salesflow.plans import core, reports
from salesflow.schemas import RAW_SALES_SCHEMA
from salesflow.sources.store import TableStore
from salesflow.streaming import audit, daily
from salesflow.streaming.state import STATE_SCHEMA, changes_of, merge_newest, state_of, valid_lines
from tests.builders import at, raw_sales, sale

LINES = [
    sale("S1", "T1", "20240101T100000", "$1.00", at(2), file="a.csv", row=1),
    sale("S1", "T1", "20240101T100000", "$2.00", at(2), file="a.csv", row=2),
    sale("S1", "T2", "20240101T110000", "$5.00", at(2), file="a.csv", row=3),
    sale("S1", "T2", "20240103T110000", "$6.00", at(4), file="b.csv", row=1),
    sale("S1", "T3", "INVALID_TIME", "$6.00", at(4), file="b.csv", row=2),
    sale(None, "T4", "20240102T110000", "$7.00", at(3), file="c.csv", row=1),
]


def fold(spark, batches):
    state = spark.createDataFrame([], STATE_SCHEMA)
    for batch in batches:
        merged = merge_newest(state, valid_lines(raw_sales(spark, batch)))
        state = spark.createDataFrame(state_of(merged).collect(), STATE_SCHEMA)
    return sorted(map(tuple, state.drop("_source_row").collect()), key=repr)


def test_state_ignores_batch_cuts_order_and_replays(spark):
    one = fold(spark, [LINES])
    assert fold(spark, [[x] for x in LINES]) == one
    assert fold(spark, [[x] for x in reversed(LINES)]) == one
    assert fold(spark, [LINES[:3], LINES[:3], LINES[3:], LINES]) == one
    rebuilt = sorted(map(tuple, core.rebuild_fact_sales(raw_sales(spark, LINES)).collect()), key=repr)
    assert one == rebuilt


def test_changes_restate_the_old_date(spark):
    first = merge_newest(spark.createDataFrame([], STATE_SCHEMA), valid_lines(raw_sales(spark, LINES[:3])))
    state = spark.createDataFrame(state_of(first).collect(), STATE_SCHEMA)
    changed = merge_newest(state, valid_lines(raw_sales(spark, LINES[3:4])))
    rows = changes_of(changed).collect()
    assert len(rows) == 1 and rows[0].old_date.day == 1 and rows[0].new_date.day == 3
    totals = daily.restate_totals(
        spark.createDataFrame([], daily.TOTALS_SCHEMA).unionByName(
            reports.daily_sales(core.rebuild_fact_sales(raw_sales(spark, LINES[:3]))).select(
                "transaction_date", "transactions", "total_sales")),
        changes_of(changed),
    )
    got = {r.transaction_date.day: (r.transactions, r.total_sales) for r in totals.collect()}
    assert got == {1: (1, Decimal("2.00")), 3: (1, Decimal("6.00"))}


def test_streams_restart_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="salesflow-stream-")
    store = TableStore(spark, root)
    source = f"{root}/source"
    raw = raw_sales(spark, LINES)
    raw.where("_loaded_at <= timestamp'2024-01-02 02:00:00'").write.parquet(source + "/p1")
    for step, part in enumerate(["p1", "p2"]):
        if part == "p2":
            raw.where("_loaded_at > timestamp'2024-01-02 02:00:00'").write.parquet(source + "/p2")
        stream = spark.readStream.schema(RAW_SALES_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
        daily.start_daily_sales_stream(stream, store, f"{root}/ck-daily").awaitTermination()
        stream = spark.readStream.schema(RAW_SALES_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
        audit.start_batch_audit_stream(stream, store, f"{root}/ck-audit").awaitTermination()
    expected_daily = reports.daily_sales(core.rebuild_fact_sales(raw)).select("transaction_date", "transactions",
                                                                               "total_sales")
    assert sorted(map(tuple, daily.daily_totals(store).collect())) == sorted(map(tuple, expected_daily.collect()))
    expected_audit = reports.batch_counts(raw)
    assert sorted(map(tuple, audit.audit_table(store).collect()), key=repr) == \
        sorted(map(tuple, expected_audit.collect()), key=repr)


def stream_lines(spark, source, lines, start):
    """Let lines arrive as a new file, and run the stream that `start` begins until it has taken them in."""
    raw_sales(spark, lines).coalesce(1).write.mode("append").parquet(source)
    start(spark.readStream.schema(RAW_SALES_SCHEMA).parquet(source)).awaitTermination()


def stored_rows(spark, store, table):
    return spark.read.option("recursiveFileLookup", "true").parquet(store.path_of(table)).count()


DAY = [sale("S1", f"T{k}", "20240101T100000", "$1.00", at(2), file="a.csv", row=k) for k in range(50)]
CORRECTED = sale("S1", "T7", "20240101T100000", "$3.00", at(4), file="b.csv", row=1)


def test_daily_totals_store_changed_keys_and_finish_a_stopped_batch(spark, tmp_path):
    class Stopping(TableStore):
        def commit(self, run_id):
            raise RuntimeError("stopped before the commit")

    store = TableStore(spark, f"{tmp_path}/store")
    begin = lambda into, checkpoint="checkpoint": lambda lines: daily.start_daily_sales_stream(lines, into, f"{tmp_path}/{checkpoint}")
    totals = lambda: [(r.transactions, r.total_sales) for r in daily.daily_totals(store).collect()]
    stream_lines(spark, f"{tmp_path}/source", DAY, begin(store))
    with pytest.raises(StreamingQueryException):
        stream_lines(spark, f"{tmp_path}/source", [CORRECTED], begin(Stopping(spark, store.root)))
    assert totals() == [(50, Decimal("50.00"))]
    begin(store)(spark.readStream.schema(RAW_SALES_SCHEMA).parquet(f"{tmp_path}/source")).awaitTermination()
    assert totals() == [(50, Decimal("52.00"))]
    assert stored_rows(spark, store, daily.STATE_TABLE) == len(DAY) + 1
    # All lines again, as after the loss of a checkpoint.
    begin(store, "other")(spark.readStream.schema(RAW_SALES_SCHEMA).parquet(f"{tmp_path}/source")).awaitTermination()
    assert totals() == [(50, Decimal("52.00"))]
