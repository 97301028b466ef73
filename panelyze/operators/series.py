"""Per-series windows: previous observation, consecutive-period changes, gaps.

Series are short (one row per period), so partitioning by the series key spreads
work evenly; a series never grows with the number of areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelyze.functions.cells import percent_change


def with_previous(df: DataFrame, series: list[str], period: str, value: str,
                  consecutive: bool = False) -> DataFrame:
    """Add ``_prev_period`` and ``_prev_value`` from the previous row of the series.

    With ``consecutive`` the previous value only counts when its period is
    exactly one before, so gaps give null.
    """
    window = Window.partitionBy(*series).orderBy(period)
    out = (df.withColumn("_prev_period", F.lag(period).over(window))
           .withColumn("_prev_value", F.lag(value).over(window)))
    if consecutive:
        out = out.withColumn("_prev_value", F.when(F.col("_prev_period") == F.col(period) - 1,
                                                   F.col("_prev_value")))
    return out


def growth(df: DataFrame, series: list[str], period: str, value: str, out: str,
           consecutive: bool = False) -> DataFrame:
    """Percent change from the previous observation of each series (null on the
    first row and on a zero base)."""
    with_prev = with_previous(df, series, period, value, consecutive)
    return with_prev.withColumn(out, percent_change(F.col(value), F.col("_prev_value")))


def gaps(df: DataFrame, series: list[str], period: str) -> DataFrame:
    """One row per missing period strictly inside each series, with the nearest
    observed periods below (``prev_year``) and above (``next_year``)."""
    window = Window.partitionBy(*series).orderBy(period)
    nxt = df.select(*series, period).withColumn("_next", F.lead(period).over(window))
    holes = nxt.where(F.col("_next") > F.col(period) + 1)
    return holes.select(
        *series,
        F.explode(F.sequence(F.col(period) + 1, F.col("_next") - 1)).alias(period),
        F.col(period).alias("prev_year"), F.col("_next").alias("next_year"))
