"""Running totals that stay parallel when one group is huge.

A plain window running sum puts each group into a single task, so a group with
a third of all rows is processed by one core. Here rows are range-partitioned on
(group, order) so a large group is cut into contiguous slices; each slice gets a
local running sum, and a small table of per-slice totals supplies the offset
that earlier slices of the same group contribute. The sliced rows are stored
once, so the local sums and the slice totals see the same slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelyze.operators.layout import range_slices


def running_sum(df: DataFrame, group: list[str], order: list[Column], value: str, out: str,
                slices: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all rows before it in
    its group, rows ordered by ``order`` (ascending, nulls first).

    ``order`` must make rows of a group unique, as a ROWS frame needs. The group
    travels as one struct key, whose equality treats null fields as equal, so the
    offset join reuses the partitioning of the slice window instead of shuffling
    the rows again.
    """
    keyed = df.withColumn("_group", F.struct(*[F.col(g) for g in group]))
    ranged = range_slices(keyed, [F.col("_group").asc_nulls_first(), *order], slices)
    local_window = (Window.partitionBy("_group", "_slice").orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum(value).over(local_window))
    slice_totals = ranged.groupBy("_group", "_slice").agg(F.sum(value).alias("_slice_total"))
    before = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select("_group", "_slice",
                                  F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, ["_group", "_slice"], "inner")
    value_type = df.schema[value].dataType
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast(value_type)).select(
        *df.columns, out)
