"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from panelyze.session import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet below the shared root and read it from there.

    Later steps then start from files that outlive lost executors, and Spark plans
    them with the table's real size.
    """
    spark = df.sparkSession
    path = os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, made longer until no column of `df` has it, upper and lower case being one."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
