"""The distributed global rank and running total against a single-window brute force."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from salesflow.operators import global_running_sum


def test_matches_an_unpartitioned_window(spark):
    rng = random.Random(7)
    rows = [(f"s{i:03d}" if i % 17 else None, Decimal(rng.choice([5, 7, 7, 9, 100])) / 100) for i in range(300)]
    rows = [r for i, r in enumerate(rows) if r[0] is not None or i == 17]
    df = spark.createDataFrame(rows, "store_token string, total decimal(25,2)")
    order = [F.col("total").desc(), F.col("store_token").asc_nulls_last()]
    got = global_running_sum(df, order, "total", ranges=5).collect()
    w = Window.orderBy(*order)
    expected = df.select("*", F.row_number().over(w).alias("rank"),
                         F.sum("total").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"))
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_more_rows_than_range_bounds_are_sampled_from(spark):
    n = 40_000
    df = spark.range(n, numPartitions=1).select((F.col("id") * 7919 % n).alias("key"), F.lit(1).alias("one"), F.col("id").cast("string").alias("other"))
    got = global_running_sum(df, [F.desc("key")], "one", ranges=4).toPandas()
    assert sorted(got["rank"]) == list(range(1, n + 1))
    assert (got["rank"] == n - got["key"]).all() and (got["running_total"] == got["rank"]).all()
