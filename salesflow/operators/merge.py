"""Keyed upsert of a deduplicated delta into a table, as one join.

Parquet tables cannot MERGE, so the merge is a full outer join of target and
delta, each read once. Keys match NULL-safely, so a NULL key is a key like any
other. Values are chosen by presence markers, not `coalesce`, because an update
may set a column to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def upsert(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    op_col: str | None = None,
) -> DataFrame:
    """Merge `delta` (one row per key) into `target` (one row per key).

    A key only in the target is unchanged; a key only in the delta is
    inserted with all of its columns; a key in both takes `update_columns`
    from the delta and every other column from the target. The result has
    the target's columns, plus `op_col` (`updated`, `inserted` or
    `unchanged`) when given.
    """
    columns = target.columns
    new = delta.select(*[F.col(c).alias(f"__d_{c}") for c in columns], F.lit(True).alias("__new"))
    old = target.withColumn("__old", F.lit(True))
    on = reduce(lambda a, b: a & b, [old[k].eqNullSafe(new[f"__d_{k}"]) for k in keys])
    is_new, is_old = F.col("__new").isNotNull(), F.col("__old").isNotNull()
    merged = [
        F.when(is_new if c in update_columns else ~is_old, F.col(f"__d_{c}")).otherwise(F.col(c)).alias(c)
        for c in columns
    ]
    if op_col:
        merged.append(F.when(is_new & is_old, "updated").when(is_new, "inserted").otherwise("unchanged").alias(op_col))
    return old.join(new, on, "full").select(*merged)
