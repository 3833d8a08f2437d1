"""CSV round trip: records written by Python's csv module parse back exactly.

Field texts are random made-up strings over a small alphabet that includes
commas, quotes, spaces and line breaks.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesflow.sources import inbox

field = st.text(alphabet="ab ,\"\n", max_size=6)


@pytest.fixture
def monkeypatch_chunks(monkeypatch):
    monkeypatch.setattr(inbox, "CHUNK_LINES", 3)
    return monkeypatch
record = st.tuples(field, field, field)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=12), st.booleans())
def test_written_records_parse_back(spark, monkeypatch_chunks, records, crlf):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows(records)
    text = buf.getvalue()
    lines = text.split("\n")[:-1]
    if crlf:
        lines = [line + "\r" for line in lines]
    name = "stores_20240101.csv"
    files = spark.createDataFrame([(name, len(text), dt.datetime(2024, 1, 2))],
                                  "file_name string, size_bytes bigint, modified_at timestamp")
    frame = spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(lines)],
                                  "file_name string, line_no bigint, line string")
    parsed, outcomes = inbox.parse_inbox(files, frame)
    expected = [tuple(f if f != "" else None for f in r) for r in records]
    # Each physical line's trailing CR is dropped, so in a CR LF file a line
    # break inside a quoted field also reads back as a bare LF.
    got = [(r.store_group, r.store_token, r.store_name) for r in parsed.orderBy("record_no").collect()]
    assert outcomes.first().status == "loaded"
    assert got == expected

