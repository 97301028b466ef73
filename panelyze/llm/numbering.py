"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, cell: str, order: list[Column], out: str) -> DataFrame:
    """Add `out`: each row's number within its group, from 0 without gaps, in the order
    of the column `cell` and then of `order`.

    Rows are sorted only within a cell, and cells are lined up by their counts, so a
    group that holds most rows is still numbered by many tasks, as long as its rows
    spread over many cells. Null groups and cells count as values.
    """
    keyed = df.withColumn("_at", F.struct(group, cell))
    sizes = keyed.groupBy("_at").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_at." + group).orderBy("_at." + cell).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_at", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_at").orderBy(*order)) - 1
    return keyed.withColumn("_within", within).join(offsets, "_at").select(
        *df.columns, (F.col("_offset") + F.col("_within")).alias(out))
