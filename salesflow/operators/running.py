"""Global position and running total over a total order, without one-task windows.

A window with no PARTITION BY pulls every row into one task. Here the rows
are range-partitioned on the order instead, each range is numbered and
summed on its own, and a small table of per-range totals (one row per
range) supplies the offsets. Spark draws the ranges' bounds from a sample, a
new one each time a plan runs them, so rows are written with their range once
and both steps read that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.materialize import CheckpointTables


def global_running_sum(
    df: DataFrame,
    order_by: Sequence[Column],
    value_col: str,
    rank_col: str = "rank",
    running_col: str = "running_total",
    ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based position and the running sum of `value_col` in `order_by` order.

    `order_by` must be a total order (break ties on a key), so positions are
    deterministic; equal sort keys always share one range. The rows are kept
    under `spark.checkpoint.dir`.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    save = CheckpointTables(df.sparkSession, "running-sum")
    ranged = save(df.repartitionByRange(n, *order_by).withColumn("__range", F.spark_partition_id()))
    w_local = Window.partitionBy("__range").orderBy(*order_by)
    local = ranged.withColumn("__pos", F.row_number().over(w_local)).withColumn(
        "__run", F.sum(value_col).over(w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    totals = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"), F.sum(value_col).alias("__s"))
    w_ranges = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__range",
        F.coalesce(F.sum("__n").over(w_ranges), F.lit(0)).alias("__n_before"),
        F.sum("__s").over(w_ranges).alias("__s_before"),
    )
    # One row per range: a proven size bound for the broadcast.
    joined = local.join(F.broadcast(offsets), "__range")
    run = F.col("__run") + F.coalesce(F.col("__s_before"), F.lit(0))
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("__pos") + F.col("__n_before")).cast("int").alias(rank_col),
        run.alias(running_col),
    )
