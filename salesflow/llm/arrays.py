"""Sums of equally long arrays over all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PARTIAL_SUMS = 16


def sum_arrays(rows: DataFrame) -> np.ndarray | None:
    """The sum of a column of arrays, None without rows: added up in a few tasks, then here."""
    names = rows.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0) for batch in batches if batch.num_rows), start=0)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total])], names)

    parts = rows.repartition(_PARTIAL_SUMS).mapInArrow(add, rows.schema).toArrow().column(0).to_pylist()
    return np.sum(parts, axis=0) if parts else None
