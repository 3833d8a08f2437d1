"""The command line over a folder inbox: run loads, archives, transforms; check reports."""

from __future__ import annotations

import os
import tempfile

from salesflow.__main__ import main
from salesflow.plans import runs
from tests.test_inbox import FILES


def test_run_then_check(spark, capsys):
    root = tempfile.mkdtemp(prefix="salesflow-cli-")
    inbox, processed, warehouse = (os.path.join(root, d) for d in ("inbox", "processed", "warehouse"))
    os.makedirs(inbox)
    for name, lines in FILES.items():
        with open(os.path.join(inbox, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    assert main(["run", "--warehouse", warehouse, "--inbox", inbox, "--processed", processed]) == 0
    left = set(os.listdir(inbox))
    assert {"sales_20240115_e.csv", "data.csv", "Sales_20240115.CSV", "notes.txt"} <= left
    assert "sales_20240115_a.csv" in set(os.listdir(processed)) and "sales_20240115_a.csv" not in left
    wh = runs.Warehouse.at(spark, warehouse)
    assert wh.fact_sales().count() > 0 and wh.dim_stores().count() == 2
    out = capsys.readouterr().out
    assert "fact_sales" in out and "rpt_top_stores" in out
    assert main(["check", "--warehouse", warehouse]) == 0
    assert "FAIL" not in capsys.readouterr().out
    assert main(["run", "--warehouse", warehouse, "--inbox", inbox, "--processed", processed]) == 0
    assert "loaded 0" in capsys.readouterr().out
