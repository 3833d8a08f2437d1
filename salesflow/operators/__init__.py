"""Reusable relational operators: latest-per-key, keyed upsert, schema guard,
ranking and distributed running sums."""

from salesflow.operators.latest import latest_per_key
from salesflow.operators.merge import upsert
from salesflow.operators.ranking import rank_within
from salesflow.operators.running import global_running_sum
from salesflow.operators.schema_guard import SchemaChangeError, assert_same_columns, schema_differences

__all__ = [
    "SchemaChangeError",
    "assert_same_columns",
    "global_running_sum",
    "latest_per_key",
    "rank_within",
    "schema_differences",
    "upsert",
]
