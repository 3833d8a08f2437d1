"""Parsing an inbox: layouts, headers, quoting, failures and outcomes.

File names, tokens and store names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesflow.plans import ingest
from salesflow.sources import inbox

SALES_HEAD = "store_token,transaction_id,receipt_token,transaction_time,amount,user_role"

FILES = {
    "sales_20240115_a.csv": [SALES_HEAD, "S1,T1,R1,20240114T100000,$1.00,cashier"],
    "sales_20240115_b.csv": ["S1,T2,R2,20240114T100000,\"$1,234.50\",manager"],
    "sales_20240115_c.csv": ["S1,T3,R3,20240114T100000,$3.00,SRC-1,supervisor", "S1,T4,R4,20240114T100000,$4.00,SRC-2,cashier"],
    "sales_20240115_d.csv": ["AMOUNT , Transaction_ID,STORE_TOKEN\r", "$5.00,T5,S1\r", "\r"],
    "sales_20240115_e.csv": [SALES_HEAD, "S1,T6,R6,20240114T100000,$6.00,cashier,EXTRA", "S1,T7,R7"],
    "sales_20240115_f.csv": [SALES_HEAD, "S1,T8,R8", ""],
    "sales 20240116.csv": ["S9,T9,R9,20240115T100000,$9.00,cashier"],
    "stores_20240115.csv": ["store_group,store_token,store_name", '00001234,S1,"Elm ""Mart"", Ltd', 'Branch"', "0000ABCD,S2,NA"],
    "store_sales_20240115.csv": [SALES_HEAD, "S3,T10,R10,20240114T100000,$1.00,cashier"],
    "data.csv": ["S1,T11,R11,20240114T100000,$1.00,cashier"],
    "Sales_20240115.CSV": [SALES_HEAD, "S1,T12,R12,20240114T100000,$1.00,cashier"],
    "sales_20240115_empty.csv": [],
    "notes.txt": ["made-up note"],
}


def inbox_frames(spark):
    files = spark.createDataFrame(
        [(name, sum(len(x) + 1 for x in lines), dt.datetime(2024, 1, 16)) for name, lines in FILES.items()],
        "file_name string, size_bytes bigint, modified_at timestamp",
    )
    lines = spark.createDataFrame(
        [(name, i + 1, text) for name, ls in FILES.items() for i, text in enumerate(ls)],
        "file_name string, line_no bigint, line string",
    )
    return files, lines


def test_outcomes(spark):
    files, lines = inbox_frames(spark)
    out = {r.file_name: (r.entity, r.status, r.rows_loaded) for r in ingest.load_outcomes(files, lines).collect()}
    assert out == {
        "sales_20240115_a.csv": ("sales", "loaded", 1),
        "sales_20240115_b.csv": ("sales", "loaded", 1),
        "sales_20240115_c.csv": ("sales", "loaded", 2),
        "sales_20240115_d.csv": ("sales", "loaded", 1),
        "sales_20240115_e.csv": ("sales", "failed", None),
        "sales_20240115_f.csv": ("sales", "loaded", 1),
        "sales 20240116.csv": ("sales", "loaded", 1),
        "stores_20240115.csv": ("stores", "loaded", 2),
        "store_sales_20240115.csv": ("stores", "loaded", 1),
        "data.csv": (None, "skipped", None),
        "sales_20240115_empty.csv": ("sales", "loaded", 0),
    }
    tally = ingest.ingest_outcomes(files, lines).first()
    assert (tally.files_found, tally.files_loaded, tally.files_failed, tally.files_skipped) == (11, 9, 1, 1)
    assert tally.records_loaded == 10
    left = {r.file_name for r in ingest.archive_loaded_files(files, lines).collect()}
    assert left == {"sales_20240115_e.csv", "data.csv", "Sales_20240115.CSV", "notes.txt"}


def test_records_bind_by_layout_and_header(spark):
    files, lines = inbox_frames(spark)
    records, _ = inbox.parse_inbox(files, lines)
    got = {(r.file_name, r.record_no): r for r in records.collect()}
    b = got[("sales_20240115_b.csv", 1)]
    assert (b.store_token, b.amount, b.user_role) == ("S1", "$1,234.50", "manager")
    c = got[("sales_20240115_c.csv", 2)]
    assert (c.transaction_id, c.user_role) == ("T4", "cashier")
    d = got[("sales_20240115_d.csv", 1)]
    assert (d.store_token, d.transaction_id, d.amount, d.user_role) == ("S1", "T5", "$5.00", None)
    f = got[("sales_20240115_f.csv", 1)]
    assert (f.receipt_token, f.transaction_time) == ("R8", None)
    s = got[("stores_20240115.csv", 1)]
    assert (s.store_group, s.store_name) == ("00001234", 'Elm "Mart", Ltd\nBranch')
    assert got[("stores_20240115.csv", 2)].store_name == "NA"
    x = got[("store_sales_20240115.csv", 1)]
    assert (x.entity, x.store_token, x.store_name, x.transaction_id) == ("stores", "S3", None, None)


def test_lineage_keeps_the_name_and_takes_its_date(spark):
    files, lines = inbox_frames(spark)
    loaded_at = 1_705_400_000_000_000
    sales, stores, _ = ingest.load_records(files, lines, loaded_at)
    row = sales.where(F.col("_source_file") == "sales 20240116.csv").first()
    assert (row._batch_date, row._source_row) == ("20240116", 1)
    assert int(row._loaded_at.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) == loaded_at
    assert stores.count() == 3


def test_seven_column_layout_and_header_names(spark):
    files, lines = inbox_frames(spark)
    seven = {(r.file_name, r.record_no) for r in ingest.seven_column_layout(files, lines).collect()}
    assert seven == {("sales_20240115_c.csv", 1), ("sales_20240115_c.csv", 2)}
    names = {(r.file_name, r.position): (r.column_name, r.bound_to)
             for r in inbox.header_columns(files, lines).collect()}
    assert names[("sales_20240115_d.csv", 1)] == ("amount", "amount")
    assert names[("sales_20240115_d.csv", 3)] == ("store_token", "store_token")


def test_records_spanning_chunks(spark, monkeypatch):
    monkeypatch.setattr(inbox, "CHUNK_LINES", 2)
    lines = ["0000AAAA,S1,\"one", "two", "three\"", "", "0000AAAA,S2,plain", "0000AAAA,S3,\"x", "y\""]
    files = spark.createDataFrame([("stores_20240101.csv", 1, dt.datetime(2024, 1, 2))],
                                  "file_name string, size_bytes bigint, modified_at timestamp")
    frame = spark.createDataFrame([("stores_20240101.csv", i + 1, t) for i, t in enumerate(lines)],
                                  "file_name string, line_no bigint, line string")
    records, outcomes = inbox.parse_inbox(files, frame)
    got = {r.record_no: r.store_name for r in records.collect()}
    assert got == {1: "one\ntwo\nthree", 2: "plain", 3: "x\ny"}
    assert outcomes.first().rows_loaded == 3


def parsed(spark, texts):
    files = spark.createDataFrame([(n, 1, dt.datetime(2024, 1, 3)) for n in texts],
                                  "file_name string, size_bytes bigint, modified_at timestamp")
    lines = spark.createDataFrame([(n, i + 1, t) for n, ts in texts.items() for i, t in enumerate(ts)],
                                  "file_name string, line_no bigint, line string")
    records, outcomes = inbox.parse_inbox(files, lines)
    return {r.store_name for r in records.collect()}, {r.file_name: r.status for r in outcomes.collect()}


def test_a_quote_left_open_fails_its_file_alone(spark):
    names, status = parsed(spark, {
        "stores_20240101.csv": ['0000AAAA,S1,"Elm', "Mart\"", "0000AAAA,S2,Oak"],
        "stores_20240102.csv": ['0000AAAA,S3,"Pine'] + [f"0000AAAA,S{i},Name {i}" for i in range(4, 9)],
    })
    assert status == {"stores_20240101.csv": "loaded", "stores_20240102.csv": "failed"}
    assert names == {"Elm\nMart", "Oak"}


def test_long_fields_and_quotes_within_text(spark, monkeypatch):
    monkeypatch.setattr(inbox, "CHUNK_LINES", 500)
    many = [f"line {i}" for i in range(1200)]
    names, status = parsed(spark, {
        "stores_20240101.csv": ["0000AAAA,S1," + '"' + 'a""b' * 30_000 + '"', "0000AAAA,S2,Oak"],
        "stores_20240102.csv": ['0000AAAA,S3,"' + many[0], *many[1:-1], many[-1] + '"', "0000AAAA,S4,Elm"],
        "stores_20240103.csv": ['0000AAAA,S5,Pizza 12" Deep', '0000AAAA,S6,"5"" Pie"', "0000AAAA,S7,Ash"],
        "stores_20240104.csv": ["0000AAAA,S8," + "c" * 100_000],
    })
    assert set(status.values()) == {"loaded"}
    assert names == {'a"b' * 30_000, "Oak", "\n".join(many), "Elm", 'Pizza 12" Deep', '5" Pie', "Ash", "c" * 100_000}
