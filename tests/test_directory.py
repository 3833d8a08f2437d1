"""Reading an inbox folder gives the same relations, and the same load, as the tables."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesflow.plans import ingest, runs
from salesflow.schemas import RAW_SALES_SCHEMA
from salesflow.session import checkpoint_root
from salesflow.sources.directory import read_inbox_directory
from salesflow.sources.store import TableStore
from salesflow.streaming import folder as arrivals
from tests.test_inbox import FILES, inbox_frames


def test_folder_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="salesflow-inbox-")
    for name, lines in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    files, lines = read_inbox_directory(spark, folder)
    want_files, want_lines = inbox_frames(spark)
    assert {r.file_name for r in files.collect()} == set(FILES)
    sizes = {r.file_name: r.size_bytes for r in files.collect()}
    assert sizes["sales 20240116.csv"] == len("S9,T9,R9,20240115T100000,$9.00,cashier\n")
    got = sorted(map(tuple, lines.collect()))
    assert got == sorted(map(tuple, want_lines.collect()))
    a = ingest.load_outcomes(files, lines).collect()
    b = ingest.load_outcomes(want_files, want_lines).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_line_numbers_survive_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="salesflow-split-")
    lines = [f"S{i % 7},T{i},R{i},20240101T10{i % 60:02d}00,${i}.00,cashier" for i in range(1, 400)]
    with open(os.path.join(folder, "sales_20240102.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\r\n" for line in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        _, read = read_inbox_directory(spark, folder)
        assert read.rdd.getNumPartitions() > 5
        got = sorted((r.line_no, r.line) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, line + "\r") for i, line in enumerate(lines)]


def write(folder, files, stamp=None):
    """Files made up for the test, each with one record per given number."""
    os.makedirs(folder, exist_ok=True)
    for name, numbers in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(f"S1,T{n},R{n},20240101T100000,${n}.00,cashier\n" for n in numbers))
        if stamp:
            os.utime(os.path.join(folder, name), (stamp, stamp))


ODD_NAMES = {"_sales_1.csv": [1, 2], "sales a b.csv": [3], "sales_a%20b+c.csv": [4], ".sales.csv": [5], "sales_empty.csv": [], "other.csv": [6], "sales.txt": [7]}


def test_a_folder_load_misses_no_name(spark):
    root = tempfile.mkdtemp(prefix="salesflow-names-")
    inbox, processed = f"{root}/inbox", f"{root}/processed"
    write(inbox, ODD_NAMES)
    sizes = {name: os.path.getsize(f"{inbox}/{name}") for name in ODD_NAMES}
    os.mkdir(f"{inbox}/sales_folder.csv")
    wh = runs.Warehouse.at(spark, f"{root}/warehouse")
    got = {r.file_name: r for r in runs.load_folder(wh, 1_000_000, inbox, processed).collect()}
    status = {n: {"sales.txt": "ignored", "other.csv": "skipped"}.get(n, "loaded") for n in ODD_NAMES}
    assert {n: r.status for n, r in got.items()} == status
    assert {n: r.rows_loaded for n, r in got.items()} == {n: len(ODD_NAMES[n]) if s == "loaded" else None for n, s in status.items()}
    loaded = {n for n, s in status.items() if s == "loaded"}
    assert {n for n in os.listdir(processed) if not n.endswith(".crc")} == loaded == {n for n, r in got.items() if r.folder == "processed"}
    assert {n: os.path.getsize(f"{processed if n in loaded else inbox}/{n}") for n in ODD_NAMES} == sizes == {n: r.size_bytes for n, r in got.items()}
    assert sorted((r._source_file, r.transaction_id, r._source_row) for r in wh.raw_sales().collect()) == sorted(
        (name, f"T{n}", k) for name in loaded for k, n in enumerate(ODD_NAMES[name], 1))
    again = runs.load_folder(wh, 2_000_000, inbox, processed).collect()
    assert {r.file_name: r.folder for r in again} == {n: "inbox" for n in ODD_NAMES if n not in loaded}


def raw_ids(store):
    return sorted(r.transaction_id for r in store.read_raw("raw_sales", RAW_SALES_SCHEMA).collect())


@pytest.mark.parametrize("stopped_in", ["append_run", "archive_files", "moved"])
def test_arrivals_load_exactly_once_across_stops(spark, monkeypatch, stopped_in):
    root = tempfile.mkdtemp(prefix="salesflow-arrivals-")
    inbox, store = f"{root}/inbox", TableStore(spark, f"{root}/warehouse")
    take_in = lambda: arrivals.take_in(store, inbox, f"{root}/processed", f"{root}/checkpoint")
    write(inbox, {"_sales_1.csv": [1, 2], "other.csv": [9]}, stamp=1000)
    assert take_in() == 1 and take_in() is None
    assert raw_ids(store) == ["T1", "T2"]
    write(inbox, {"_sales_1.csv": [1, 2], "sales_2.csv": [3]}, stamp=1000)

    def broken(*args, **_):
        if stopped_in != "append_run" or args[0] == "raw_stores":
            raise RuntimeError("made up for the test")
        return real(*args)

    real = store.append_run
    with monkeypatch.context() as patch:
        if stopped_in == "append_run":
            patch.setattr(store, "append_run", broken)
        elif stopped_in == "archive_files":
            patch.setattr(arrivals, "archive_files", broken)
        else:
            patch.setattr(store, "append_run", lambda name, *args: broken() if name == arrivals.MOVED else real(name, *args))
        with pytest.raises(Exception, match="made up for the test"):
            take_in()
    assert take_in() is None
    assert raw_ids(store) == ["T1", "T1", "T2", "T2", "T3"]
    assert {n for n in os.listdir(inbox) if not n.endswith(".crc")} == {"other.csv"}
    write(inbox, {"other.csv": [9, 10]}, stamp=2000)
    assert take_in() == 3 and raw_ids(store) == ["T1", "T1", "T2", "T2", "T3"]


def test_few_arrivals_take_few_tasks_and_leave_no_intermediates(spark):
    root = tempfile.mkdtemp(prefix="salesflow-few-")
    store = TableStore(spark, f"{root}/warehouse")
    write(f"{root}/inbox", {"sales_1.csv": [1, 2], "sales_2.csv": [3]})
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        arrivals.note_arrivals(store, f"{root}/inbox")
        stream = arrivals.start_folder_stream(store, f"{root}/inbox", f"{root}/processed", f"{root}/checkpoint")
        stream.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(str(stream.runId)) for stage in tracker.getJobInfo(job).stageIds}
    tasks = [info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info]
    assert raw_ids(store) == ["T1", "T2", "T3"]
    assert tasks and max(tasks) < 50
    assert not glob.glob(f"{checkpoint_root(spark)}/salesflow/arrivals-*")
