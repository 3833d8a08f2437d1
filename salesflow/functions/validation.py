"""Validity rules of staged rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store names of this many characters or more are rejected.
MAX_STORE_NAME_CHARS = 200


def valid_store_name(name: Column) -> Column:
    """False for a NULL name, one made only of spaces, or one of 200+ characters.

    Blankness looks at U+0020 only, so a tab-only name is valid; the length
    counts characters of the untrimmed name. Never NULL.
    """
    return (
        F.when(name.isNull(), F.lit(False))
        .when(name.rlike(r"^ *\z"), F.lit(False))
        .when(F.length(name) >= MAX_STORE_NAME_CHARS, F.lit(False))
        .otherwise(F.lit(True))
    )


def valid_sale(parsed_time: Column, parsed_amount: Column) -> Column:
    """True exactly when both the time and the amount parsed. Never NULL."""
    return parsed_time.isNotNull() & parsed_amount.isNotNull()
