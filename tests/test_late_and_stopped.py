"""Nothing is lost when input comes late, a run stops half-way or a stream starts anew."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze import sinks
from panelyze.plans import loads
from panelyze.streaming import current_tables
from tables import page_body, record, ts, write_pages

LATER = [(4, 2, 1, ts(40), page_body(1, [record("A", "a", tier="Low income")]))]


def _pages():
    """Page 3 belongs to the first run but is fetched last of it; page 2 comes before page 1."""
    return [(1, 1, 1, ts(20), page_body(1, [record("A", "a", tier="High income")])),
            (2, 1, 2, ts(10), page_body(2, [record("A", "a", tier="Low income"), record("B", "b")])),
            (3, 1, 3, ts(30), page_body(3, [record("C", "c")]))]


def test_stream_with_new_checkpoint_continues_the_table(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    for n, rows in enumerate((_pages(), LATER)):
        folder = os.path.join(scratch_dir, f"feed-{n}")
        write_pages(spark, folder, rows)
        table = current_tables.entity_feed_stream(spark, folder, store, os.path.join(scratch_dir, f"checkpoint-{n}"))
    assert {(r.id, r.page_id) for r in table.collect()} == {("A", 4), ("B", 2), ("C", 3)}


def test_stop_between_quarantine_and_table_is_made_good(spark, scratch_dir, monkeypatch):
    write_pages(spark, scratch_dir, [*_pages(), (9, 1, 4, ts(50), "[cut off")])
    store, commit = os.path.join(scratch_dir, "store"), sinks.VersionedTable.commit

    def stop_at_staging(table, version, text):
        if table.path.endswith("entity_staging"):
            raise InterruptedError("stopped")
        return commit(table, version, text)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(sinks.VersionedTable, "commit", stop_at_staging)
        loads.entity_feed_load(spark, scratch_dir, store)
    assert loads.page_table(spark, store, "entity_staging").rows(loads.STAGING_SCHEMA).count() == 0
    assert loads.entity_feed_load(spark, scratch_dir, store).count() == 4
    bad = loads.page_table(spark, store, "entity_page_quarantine").rows(T.StructType.fromDDL("page_id long, body string"))
    assert [tuple(r) for r in bad.collect()] == [(9, "[cut off")]


def test_each_snapshot_needs_only_its_own_table(spark, scratch_dir):
    write_pages(spark, scratch_dir, _pages())
    got = loads.snapshot_reread(spark, scratch_dir, os.path.join(scratch_dir, "export"), "2024-05-01")
    assert got.select(F.count("*")).first()[0] == 3
