"""Good records of failed files are loaded, broken ones set aside as received (all lines made up for the tests)."""

from __future__ import annotations

import pytest

from salesflow.plans import runs, salvage
from tests.builders import at
from tests.test_runs import fresh_root

HEAD = "store_token,transaction_id,receipt_token,transaction_time,amount,user_role"
FILES = {
    "sales_20240101_wide.csv": [HEAD, "S1,T1,R1,20240101T100000,$1.00,cashier", "", "S1,T2,R1,1,2,3,4", 'S1,"T', '3",R1,never,$1', "a,b,c,d,e,f,g,\"h", 'i"\r'],
    "sales_20240102_open.csv": ["S2,T1,R1,20240101T100000,$1.00,cashier", 'S2,"x,', 'y",z,"never, closed', '""', "S2,T3,R1,20240101T100000,$1.00,cashier"],
    "stores_20240101_header.csv": ['store_group,"store_token', "0000AAAA,S1,Elm"],
    "stores_20240102.csv": ["0000AAAA,S1,Elm", "0000AAAA,S2,Oak,extra"],
    "sales_20240103_good.csv": ["S3,T1,R1,20240101T100000,$1.00,cashier"],
    "other.csv": ["1,2,3,4,5,6,7,8,9"],
}


def warehouse(spark):
    files = spark.createDataFrame([(name, 1, at(7)) for name in FILES], runs.INBOX_FILES_SCHEMA)
    lines = [(name, i, text) for name, texts in FILES.items() for i, text in enumerate(texts, 1)]
    return runs.Warehouse.at(spark, fresh_root(), {"inbox_files": files, "inbox_lines": spark.createDataFrame(lines, runs.INBOX_LINES_SCHEMA)})


def test_every_record_is_loaded_or_set_aside(spark):
    wh = warehouse(spark)
    got = {(r.file_name, r.record_no): (r.field_count, r.outcome) for r in salvage.salvage_failed_files(wh, 50).collect()}
    assert got == {
        ("sales_20240101_wide.csv", 1): (6, "loaded"), ("sales_20240101_wide.csv", 2): (7, "quarantined"),
        ("sales_20240101_wide.csv", 3): (5, "loaded"), ("sales_20240101_wide.csv", 4): (8, "quarantined"),
        ("sales_20240102_open.csv", 1): (6, "loaded"), ("sales_20240102_open.csv", 2): (4, "quarantined"),
        ("stores_20240102.csv", 1): (3, "loaded"), ("stores_20240102.csv", 2): (4, "quarantined"),
    }
    sales = {(r._source_file, r._source_row): (r.store_token, r.transaction_id, r.user_role, r._batch_date) for r in wh.raw_sales().collect()}
    assert sales == {("sales_20240101_wide.csv", 1): ("S1", "T1", "cashier", "20240101"), ("sales_20240101_wide.csv", 3): ("S1", "T\n3", None, "20240101"),
                     ("sales_20240102_open.csv", 1): ("S2", "T1", "cashier", "20240102")}
    assert [(r.store_token, r._source_row) for r in wh.raw_stores().collect()] == [("S1", 1)]
    aside = wh.store.read_raw(salvage.QUARANTINE, spark.createDataFrame([], salvage.QUARANTINE_SCHEMA).schema).collect()
    assert sorted((r.file_name, r.record_no, r.line_no) for r in aside) == [
        ("sales_20240101_wide.csv", 2, 4), ("sales_20240101_wide.csv", 4, 7), ("sales_20240101_wide.csv", 4, 8),
        ("sales_20240102_open.csv", 2, 2), ("sales_20240102_open.csv", 2, 3), ("sales_20240102_open.csv", 2, 4), ("sales_20240102_open.csv", 2, 5),
        ("stores_20240101_header.csv", 0, 1), ("stores_20240101_header.csv", 0, 2), ("stores_20240102.csv", 2, 2)]
    assert all(r.line == FILES[r.file_name][r.line_no - 1] for r in aside)
    assert sorted(r.file_name for r in wh.inbox_files().collect()) == ["other.csv", "sales_20240103_good.csv"]
    assert salvage.salvage_failed_files(wh, 51).count() == 0
    with pytest.raises(ValueError):
        salvage.salvage_failed_files(wh, 50)
