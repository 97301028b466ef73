"""Ranking within groups and top-k with ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, partition: list[str], order: list[Column], k: int,
                    rank_col: str = "ranking") -> DataFrame:
    """Rows whose ``rank()`` within ``partition`` is at most ``k``; ties share a
    rank and the next rank skips, so a group can return more than k rows.

    The ``rank <= k`` filter lets the optimizer insert a partial group limit before
    the shuffle, so each map task forwards at most k rows (plus ties) per group and
    a hot group never travels whole.
    """
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= k)
