"""Positions within groups without shared ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str = "rank",
    keep_top: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, 3 ... inside each group; ties are broken by `order_by`.

    With `keep_top`, only the first positions are kept; the filter directly
    after the window lets Spark cut each group before and after the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if keep_top is not None:
        ranked = ranked.where(F.col(rank_col) <= keep_top)
    return ranked


def sales_order(total_col: str = "store_total_sales", token_col: str = "store_token") -> list[Column]:
    """Greatest total first, then token ascending in binary order, NULL token last."""
    return [F.col(total_col).desc(), F.col(token_col).asc_nulls_last()]
