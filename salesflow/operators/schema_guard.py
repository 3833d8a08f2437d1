"""Refuse writes whose columns differ from the stored table's."""

from __future__ import annotations

from pyspark.sql import types as T


class SchemaChangeError(ValueError):
    """A delta's columns differ from its target's; nothing was written."""

    def __init__(self, differences: list[str]):
        self.differences = differences
        super().__init__("delta columns differ from the table's: " + ", ".join(differences))


def _strip_nullability(dt: T.DataType) -> str:
    """Type text without nullability, so NULL-ability never counts as a change."""
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{f.name.lower()}:{_strip_nullability(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{_strip_nullability(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{_strip_nullability(dt.keyType)},{_strip_nullability(dt.valueType)}>"
    return dt.simpleString()


def schema_differences(delta: T.StructType, target: T.StructType) -> list[str]:
    """Sorted lower-case names of columns added, missing or retyped in `delta`.

    Names compare case-insensitively; column order and nullability are ignored.
    """
    d = {f.name.lower(): _strip_nullability(f.dataType) for f in delta.fields}
    t = {f.name.lower(): _strip_nullability(f.dataType) for f in target.fields}
    names = set(d) | set(t)
    return sorted(n for n in names if d.get(n) != t.get(n))


def assert_same_columns(delta: T.StructType, target: T.StructType) -> None:
    """Raise SchemaChangeError when `delta` and `target` differ in columns."""
    diff = schema_differences(delta, target)
    if diff:
        raise SchemaChangeError(diff)
