"""Pick one row per key by an ordering, as an aggregate rather than a window.

`max_by` over a struct of the ordering columns is a plain aggregate, so Spark
combines it map-side before the shuffle: a key that carries a third of all
rows is reduced to one candidate per input partition before it moves, and no
task ever sorts a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.schemas import DELIVERY_ORDER


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ordering: Column,
    count_as: str | None = None,
) -> DataFrame:
    """One row per key (NULL keys form one group): the row with the greatest `ordering`.

    The output keeps `df`'s column order; `count_as` adds the number of rows
    that carried the key.
    """
    payload = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*payload), ordering).alias("__winner")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    out = [F.col(c) if c in keys else F.col(f"__winner.{c}").alias(c) for c in df.columns]
    if count_as:
        out.append(F.col(count_as))
    return picked.select(*out)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = DELIVERY_ORDER,
    count_as: str | None = None,
) -> DataFrame:
    """The latest delivery of each key: greatest `order` columns, compared left to right."""
    return pick_per_key(df, keys, F.struct(*order), count_as)


def earliest_run_order() -> Column:
    """An ordering whose greatest row is the latest line of the earliest load run.

    Runs are told apart by `_loaded_at`; inside the run, the greatest
    `_source_file`, then `_source_row` wins, as in an incremental merge of
    that run alone.
    """
    return F.struct((-F.unix_micros("_loaded_at")).alias("run"), F.col("_source_file"), F.col("_source_row"))
