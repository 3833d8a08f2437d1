"""Scalar rules: timestamps, amounts, store names, file names and headers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow.functions import (
    extract_batch_date,
    is_csv_candidate,
    is_header_line,
    parse_amount,
    parse_timestamp,
    route_file_type,
    valid_store_name,
)
from salesflow.functions.parsing import parse_amount_sql, parse_timestamp_sql

T = dt.datetime

TIMESTAMPS = [
    ("20211001T174600.000", T(2021, 10, 1, 17, 46)),
    ("  20211001T174600.000  ", T(2021, 10, 1, 17, 46)),
    ("20211001T174600", T(2021, 10, 1, 17, 46)),
    ("2021-10-01T17:46:00Z", T(2021, 10, 1, 17, 46)),
    ("2021-10-01 17:46:00", T(2021, 10, 1, 17, 46)),
    ("2021-10-01 17:46", T(2021, 10, 1, 17, 46)),
    ("20211001T174600.123456", T(2021, 10, 1, 17, 46, 0, 123456)),
    ("20211001T174600.123456789", T(2021, 10, 1, 17, 46, 0, 123456)),
    ("2021-10-01T23:46:00-05:00", T(2021, 10, 1, 23, 46)),
    ("2021-10-01T23:46:00+14:00", T(2021, 10, 1, 23, 46)),
    ("2021-10-01", T(2021, 10, 1)),
    ("20240310T023000.000", T(2024, 3, 10, 2, 30)),
    ("20210230T174600.000", None),
    ("2021-10-01 junk", None),
    ("2021", None),
    ("2021-10", None),
    ("17:46:00", None),
    ("20211001", None),
    ("1633110360", None),
    ("10/01/2021", None),
    ("INVALID_TIME", None),
    ("2021-10-01 24:00:00", None),
    ("2021-10-01 17:60", None),
    ("", None),
    (None, None),
]

AMOUNTS = [
    ("$63.98", Decimal("63.98")),
    ("$1,234.56", Decimal("1234.56")),
    ("-$5.00", Decimal("-5.00")),
    ("$-5.00", Decimal("-5.00")),
    ("1.005", Decimal("1.01")),
    ("-1.005", Decimal("-1.01")),
    ("1e3", Decimal("1000.00")),
    (".5", Decimal("0.50")),
    ("1,2,3", Decimal("123.00")),
    ("1.234,56", Decimal("1.23")),
    (" $55.35 ", Decimal("55.35")),
    ("9999999999999.99", Decimal("9999999999999.99")),
    ("9999999999999.995", None),
    ("10000000000000", None),
    ("(5.00)", None),
    ("€5", None),
    ("$", None),
    ("NaN", None),
    ("NOT_A_NUMBER", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_parse_the_same_in_every_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMESTAMPS], "t string")
        got = df.select(parse_timestamp(F.col("t")).alias("p"), F.expr(parse_timestamp_sql("t")).alias("q")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for (text, expected), row in zip(TIMESTAMPS, got):
        assert row.p == expected, text
        assert row.q == expected, text


def test_amounts(spark):
    df = spark.createDataFrame([(a,) for a, _ in AMOUNTS], "a string")
    got = df.select(parse_amount(F.col("a")).alias("p"), F.expr(parse_amount_sql("a")).alias("q")).collect()
    for (text, expected), row in zip(AMOUNTS, got):
        assert row.p == expected, text
        assert row.q == expected, text


def test_store_names(spark):
    cases = [
        (None, False), ("", False), ("   ", False), ("\t", True), ("A" * 199, True),
        ("A" * 199 + " ", False), ("A" * 200, False), (" Elm Mart ", True), ("NA", True),
        ("北斗星 Emporium", True), ('Elm "Mart", Ltd\nBranch', True), ("é" * 199, True),
    ]
    df = spark.createDataFrame([(n,) for n, _ in cases], "n string")
    got = [r.v for r in df.select(valid_store_name(F.col("n")).alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_file_names(spark):
    cases = [
        ("stores_20240115.csv", "20240115", "stores", True),
        ("sales_20231225.csv", "20231225", "sales", True),
        ("STORES_20240115.csv", "20240115", "stores", True),
        ("SALES_20240115.csv", "20240115", "sales", True),
        ("store_sales_20240115.csv", "20240115", "stores", True),
        ("sales 20240115.csv", "20240115", "sales", True),
        ("sales_123456789.csv", "12345678", "sales", True),
        ("sales_2024011.csv", None, "sales", True),
        ("stores.csv", None, "stores", True),
        ("invalid_file.txt", None, None, False),
        ("unknown_20240115.csv", "20240115", None, True),
        ("data.csv", None, None, True),
        ("Sales_20240504_004.CSV", "20240504", "sales", False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "f string")
    got = df.select(
        extract_batch_date(F.col("f")).alias("b"), route_file_type(F.col("f")).alias("e"),
        is_csv_candidate(F.col("f")).alias("c"),
    ).collect()
    for case, row in zip(cases, got):
        assert (row.b, row.e, row.c) == case[1:], case[0]


def test_header_lines(spark):
    cases = [
        ("store_token,store_name,city", True),
        ("ST001,Test Store,New York", False),
        ("TRANSACTION_ID,STORE_TOKEN,AMOUNT", True),
        ("", False),
        (None, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "l string")
    got = [r.h for r in df.select(is_header_line(F.col("l")).alias("h")).collect()]
    assert got == [c[1] for c in cases]
