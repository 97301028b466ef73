"""Results do not depend on how many shuffle partitions a session uses."""

from __future__ import annotations

import os

import pytest
from panelyze.plans import entities, observations, panel


def test_session_conf_restores_settings(spark):
    from panelyze.sinks import session_conf
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    with session_conf(spark, {key: "false", "spark.sql.panelyze.unset.probe": "1"}):
        assert spark.conf.get(key) == "false"
    assert spark.conf.get(key) == before
    assert spark.conf.get("spark.sql.panelyze.unset.probe", None) is None


def test_bucketed_merge_writes_buckets_in_parallel_and_keeps_rows(spark, scratch_dir):
    import glob
    import os

    from pyspark.sql import functions as F

    from panelyze.operators.latest import merge_latest
    from panelyze.sinks import BucketedTable

    # A few thousand small rows: adaptive coalescing would fold them into one task.
    rows = spark.range(4000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))
    table = BucketedTable(spark, os.path.join(scratch_dir, "t"), ["k"], 32)

    def merge(stored, incoming):
        return merge_latest(stored, incoming, ["k"], [F.col("v")])

    table.merge(rows, merge, 1, rows.schema)
    assert table.read(1, rows.schema).count() == 4000
    files = glob.glob(os.path.join(scratch_dir, "t", "v*", "_bucket=*", "*.parquet"))
    # Each task writes its own part number; one task per bucket gives many numbers.
    tasks = {os.path.basename(f).split("-")[1] for f in files}
    assert len(tasks) > 1
    # A second batch updates some keys and rewrites only their buckets.
    update = spark.range(10).select(F.col("id").cast("string").alias("k"), (F.col("id") + 100000).alias("v"))
    table.merge(update, merge, 2, rows.schema)
    merged = table.read(2, rows.schema)
    assert merged.count() == 4000
    assert merged.where(F.col("v") >= 100000).count() == 10


def test_running_sum_matches_plain_window_with_a_hot_group(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from panelyze.operators.prefix import running_sum

    # Enough rows that range bounds come from a partial sample, and one group
    # holding most of them so it is cut into several slices.
    base = spark.range(3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.lit(None)).alias("g"),
        F.col("id").alias("o"), (F.col("id") % 17).alias("v"))
    got = running_sum(base, ["g"], [F.col("o")], "v", "s", slices=6)
    window = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = base.withColumn("s", F.sum("v").over(window))
    assert got.count() == 3000
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
