"""Parsing of the partner's transaction time and amount text.

The partner sends both as free text. Anything outside the accepted shapes
becomes NULL rather than an error, so one bad line never fails a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.schemas import AMOUNT_TYPE

_SURROUNDING_SPACE = r"^\s+|\s+$"

# Compact shape: YYYYMMDDTHHMMSS with an optional fraction of 1 to 9 digits.
_COMPACT_SHAPE = r"^\d{8}T\d{6}(\.\d{1,9})?$"
_COMPACT_PARTS = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(\.\d{1,6})?\d*$"

# ISO shape: a date alone, or a date, `T` or one space, HH:MM, optional :SS
# with an optional fraction, and an optional `Z` or +HH:MM / -HH:MM offset.
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?$"
_ISO_PARTS = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d{1,6})?\d*(?:Z|[+-]\d{2}:\d{2})?)?$"

# A signed decimal number with an optional fraction and exponent.
_NUMBER_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_timestamp(text: Column) -> Column:
    """Wall-clock timestamp of a transaction time text, or NULL.

    Offsets are dropped, never applied, and the result is a TIMESTAMP_NTZ, so
    it does not depend on the session time zone (daylight-saving gaps
    included). Fractions keep microseconds; further digits are truncated.
    Calendar checks (no Feb 30, hour below 24) come from the cast itself.
    """
    s = F.regexp_replace(text, _SURROUNDING_SPACE, "")
    normalized = (
        F.when(s.rlike(_COMPACT_SHAPE), F.regexp_replace(s, _COMPACT_PARTS, "$1-$2-$3 $4:$5:$6$7"))
        .when(s.rlike(_ISO_SHAPE), F.trim(F.regexp_replace(s, _ISO_PARTS, "$1 $2$3$4")))
    )
    return normalized.try_cast("timestamp_ntz")


def parse_amount(text: Column) -> Column:
    """Two-decimal amount of an amount text, or NULL.

    Every `$` and `,` is removed wherever it stands, then surrounding white
    space. The rest must be a plain decimal number; it is rounded half away
    from zero to cents and is NULL when it needs more than 13 integer digits.
    """
    s = F.regexp_replace(F.translate(text, "$,", ""), _SURROUNDING_SPACE, "")
    return F.when(s.rlike(_NUMBER_SHAPE), s.try_cast(AMOUNT_TYPE))


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for `text` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_timestamp_sql(column: str) -> str:
    """`parse_timestamp` as Spark SQL text over a column name, for SQL views."""
    s = f"regexp_replace({column}, {sql_literal(_SURROUNDING_SPACE)}, '')"
    return (
        "try_cast(CASE"
        f" WHEN {s} RLIKE {sql_literal(_COMPACT_SHAPE)}"
        f" THEN regexp_replace({s}, {sql_literal(_COMPACT_PARTS)}, {sql_literal('$1-$2-$3 $4:$5:$6$7')})"
        f" WHEN {s} RLIKE {sql_literal(_ISO_SHAPE)}"
        f" THEN trim(regexp_replace({s}, {sql_literal(_ISO_PARTS)}, {sql_literal('$1 $2$3$4')}))"
        " END AS timestamp_ntz)"
    )


def parse_amount_sql(column: str) -> str:
    """`parse_amount` as Spark SQL text over a column name, for SQL views."""
    s = f"regexp_replace(translate({column}, '$,', ''), {sql_literal(_SURROUNDING_SPACE)}, '')"
    return f"CASE WHEN {s} RLIKE {sql_literal(_NUMBER_SHAPE)} THEN try_cast({s} AS decimal(15,2)) END"
