"""Column-name operations: flattening nested structs and cleaning names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(column: Column, dtype: T.DataType, prefix: str) -> list[Column]:
    if isinstance(dtype, T.StructType):
        out = []
        for field in dtype.fields:
            out += _leaves(column.getField(field.name), field.dataType, f"{prefix}.{field.name}")
        return out
    return [column.alias(prefix)]


def flatten_structs(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace struct columns by one column per leaf, named ``parent.child``.

    Values are untouched; a missing object gives nulls in its leaves. Other
    columns pass through in place.
    """
    chosen = set(columns or df.columns)
    out = []
    for field in df.schema.fields:
        if field.name in chosen and isinstance(field.dataType, T.StructType):
            out += _leaves(F.col(f"`{field.name}`"), field.dataType, field.name)
        else:
            out.append(F.col(f"`{field.name}`"))
    return df.select(*out)


def clean_column_names(df: DataFrame, old: str = ".", new: str = "") -> DataFrame:
    """Replace ``old`` by ``new`` in every column name.

    Raises when two cleaned names collide, ignoring case, because Spark resolves
    names without case and the later column would shadow the earlier one.
    """
    names = [c.replace(old, new) for c in df.columns]
    seen: dict[str, str] = {}
    for original, cleaned in zip(df.columns, names):
        key = cleaned.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {original!r} both become {cleaned!r}")
        seen[key] = original
    return df.toDF(*names)
