"""Latest-version-per-key selection.

Picking one winning row per key is an aggregation, not a window: ``max_by``
keeps one candidate per key in each map task before the shuffle, so a key that
holds a third of all rows is reduced on the map side instead of landing whole in
one task, and no per-key sort of all rows is needed. The ordering is a struct
compared field by field, so ties are broken deterministically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], payload: list[str],
                   smallest: bool = False) -> DataFrame:
    """One row per ``keys``: the payload of the row whose ``order`` struct is largest
    (smallest when ``smallest``).

    ``order`` fields compare left to right; nulls compare lowest. Null keys form
    their own group.
    """
    pick = F.min_by if smallest else F.max_by
    winner = pick(F.struct(*[F.col(c) for c in payload]), F.struct(*order)).alias("_win")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col("_win").getField(c).alias(c) for c in payload])


def merge_latest(current: DataFrame, incoming: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Upsert ``incoming`` into ``current``: per key the latest row by ``order`` wins.

    The merge is a maximum, so it is commutative, associative and idempotent:
    merging batches in any order or merging one again gives the same table.
    """
    payload = [c for c in current.columns if c not in keys]
    return latest_per_key(current.unionByName(incoming.select(*current.columns)), keys, order, payload)
