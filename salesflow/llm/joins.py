"""Join rows with one value per key, when a few keys may have a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key counts as common if it has over one in this many rows, so there are fewer common keys than this.
SHARES = 10_000


def join_values(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of `total` rows with `values` on `key`, without one task getting all rows of a common key.

    `values` has one row per key, with the number of its rows in column n,
    which isn't returned. Values of common keys are broadcast, and their rows
    stay where they are; the others are shuffled by key.
    """
    is_common = F.col("n") > total / SHARES
    common, others = F.broadcast(values.where(is_common).drop("n")), values.where(~is_common).drop("n")
    return rows.join(common, key).unionByName(rows.join(F.broadcast(common.select(key)), key, "left_anti").join(others, key))
