"""How rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def range_slices(df: DataFrame, keys: list, slices: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``keys`` into contiguous slices numbered in
    ``_slice`` and store the result in the session's checkpoint folder.

    Range bounds come from a sample taken each time the exchange runs, so two
    branches of one plan over the same range exchange may cut it differently.
    Storing the numbered rows once gives every later branch the same slices.
    """
    from pyspark.sql import functions as F

    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return kept(df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id()))


def kept(df: DataFrame) -> DataFrame:
    """Store the rows in the session's checkpoint folder, so that several later branches of a
    plan read them instead of each working them out."""
    from panelyze.session import shared_root

    spark = df.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/lineage")
    return df.checkpoint(eager=True)
