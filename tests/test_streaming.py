"""Streamed maintenance of the current tables equals the batch merges, whatever
the arrival order and batch size, and survives a stop and restart."""

from __future__ import annotations

import os

from oracle import diff_rows
from pyspark.sql import types as T

from panelyze.plans import loads
from panelyze.streaming import current_tables


def _split(spark, source, table, target, parts, order_col):
    # Cut one source table into several part files, newest rows first.
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    rows = df.orderBy(df[order_col].desc()).collect()
    size = max(1, len(rows) // parts + 1)
    paths = []
    for i in range(0, len(rows), size):
        folder = os.path.join(target, f"chunk-{i:06d}")
        spark.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.parquet(folder)
        paths.extend(os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet"))
    return paths


def _deliver(paths, inbox, table):
    folder = os.path.join(inbox, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for n, path in enumerate(paths):
        os.rename(path, os.path.join(folder, f"part-{os.path.basename(os.path.dirname(path))}-{n}.parquet"))


def test_feed_stream_in_reverse_order_matches_batch_merge(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "odd")
    inbox = os.path.join(scratch_dir, "inbox")
    _deliver(_split(spark, source, "entity_pages", os.path.join(scratch_dir, "staging"), 5, "fetched_at"),
             inbox, "entity_pages")
    streamed = current_tables.entity_feed_stream(spark, inbox, store_dir=os.path.join(scratch_dir, "s"),
                                                 max_files_per_trigger=1)
    batch = loads.entity_dimension_merge(spark, source, store_dir=os.path.join(scratch_dir, "b"))
    assert not diff_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
    bad = loads.page_table(spark, os.path.join(scratch_dir, "s"), "stream_page_quarantine").rows(T.StructType.fromDDL("page_id long"))
    assert bad.count() >= 1


def test_sheet_stream_restarts_without_loss_or_double_application(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "odd")
    staging = os.path.join(scratch_dir, "staging")
    inbox = os.path.join(scratch_dir, "inbox")
    files = _split(spark, source, "indicator_sheets", staging, 4, "load_date")
    store = os.path.join(scratch_dir, "s")
    # First run sees half the files, then the job stops; the rest arrive later.
    _deliver(files[:2], inbox, "indicator_sheets")
    current_tables.sheet_observation_stream(spark, inbox, store_dir=store, max_files_per_trigger=1)
    _deliver(files[2:], inbox, "indicator_sheets")
    streamed = current_tables.sheet_observation_stream(spark, inbox, store_dir=store, max_files_per_trigger=1)
    batch = loads.observation_release_merge(spark, source, store_dir=os.path.join(scratch_dir, "b"))
    assert not diff_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
