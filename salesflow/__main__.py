"""Command line: load an inbox folder, transform, or both, over a warehouse folder.

    python -m salesflow load      --warehouse W --inbox DIR [--processed DIR]
    python -m salesflow transform --warehouse W [--as-of YYYY-MM-DD]
    python -m salesflow run       --warehouse W --inbox DIR [--processed DIR] [--as-of YYYY-MM-DD]
    python -m salesflow check     --warehouse W

`load` appends the inbox's CSV files to the raw tables and moves each loaded
file to the processed folder (default: `<inbox>/../processed`); failed and
skipped files stay. `transform` merges new raw rows into the core tables,
commits them together and publishes the four namespaces of tables and
views. Published names last beyond the command only in a persistent catalog;
with Spark's in-memory one, `salesflow.plans.views.reopen` brings them back. `run` loads, then transforms only if a file loaded. `check` prints the
nine data checks and exits non-zero if one fails. Run it with spark-submit
(or plain python) so Spark's own settings apply; set spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import os
import sys
import time

from pyspark.sql import SparkSession

from salesflow.plans import quality, runs, views


def _now_micros() -> int:
    return time.time_ns() // 1000


def _load(spark: SparkSession, wh: runs.Warehouse, args, at: int):
    processed = args.processed or os.path.join(os.path.dirname(args.inbox.rstrip("/")), "processed")
    rows = runs.load_folder(wh, at, args.inbox, processed).where("status != 'ignored'").collect()
    loaded = [r.file_name for r in rows if r.status == "loaded"]
    for r in sorted(rows, key=lambda r: r.file_name):
        print(f"{r.status:8s} {r.rows_loaded if r.rows_loaded is not None else '-':>8} {r.file_name}")
    print(f"files found {len(rows)}, loaded {len(loaded)}")
    return loaded


def _transform(spark: SparkSession, wh: runs.Warehouse, args, at: int) -> None:
    relations = runs.transform_all(wh, at, args.as_of, publish=True)
    for row in runs.relation_sizes(spark, relations).collect():
        print(f"{row.relation:22s} {row.row_count}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesflow")
    parser.add_argument("mode", choices=["load", "transform", "run", "check"])
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--inbox")
    parser.add_argument("--processed")
    parser.add_argument("--as-of", dest="as_of")
    args = parser.parse_args(argv)
    if args.mode in ("load", "run") and not args.inbox:
        parser.error("--inbox is required to load")
    spark = SparkSession.builder.appName(f"salesflow-{args.mode}").getOrCreate()
    wh = runs.Warehouse.at(spark, args.warehouse)
    at = _now_micros()
    if args.mode == "load":
        _load(spark, wh, args, at)
    elif args.mode == "transform":
        _transform(spark, wh, args, at)
    elif args.mode == "run":
        if _load(spark, wh, args, at):
            _transform(spark, wh, args, at + 1)
    else:
        suite = quality.quality_suite(wh.dim_stores(), wh.fact_sales())
        rows = suite.collect()
        for r in rows:
            print(f"{'pass' if r.passed else 'FAIL'} {r.model:15s} {r.check_name:19s} {r.columns:30s} {r.failures}")
        return 0 if all(r.passed for r in rows) else 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
