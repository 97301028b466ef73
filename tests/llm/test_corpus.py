"""Sharding, mixing, URL rules, search and the whole pipeline."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from samples import frame, odd_texts, prose, words

from panelyze.llm import mixing, rules, sharding, tokens, urls


def test_shards(spark):
    texts = odd_texts() + [(i, "t") for i in range(100, 1100)]
    rows = sharding.assign_shards(frame(spark, texts)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {8} and len(moved) < len(rows) / 6
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)


def test_mix(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 90), ("b", 0)], "source string, size long")
    targets = {r.source: (r.source_size, r.target) for r in mixing.source_targets(sizes).collect()}
    # a and the nameless source stop at three times their size; b and c share the rest by 2 to 1
    assert targets["a"] == (10, 30) and targets[None] == (90, 270)
    assert targets["b"][1] == pytest.approx(1300 * 2 / 3) and targets["c"][1] == pytest.approx(1300 / 3)
    documents = frame(spark, odd_texts() + [(i, "w " * (i % 90)) for i in range(100, 1000)])
    rows = mixing.mix_sources(documents).collect()
    taken, longest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.taken == r.size * r.copies and r.taken <= 3 * r.size
        taken[r.target] += r.taken
        longest[r.target] = max(longest[r.target], r.size)
    # a source misses its target by less than its longest document
    assert all(abs(taken[target] - target) < 0.01 * target + longest[target] for target in taken)
    even = frame(spark, [(i, "w " * (i % 90)) for i in range(100, 1000)])
    for target, words_ in mixing.mix_sources(even).groupBy("target").sum("taken").collect():
        assert words_ == pytest.approx(target, rel=0.01)
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix_sources(documents.repartition(5)).collect()))
    mixed = mixing.repeated(documents, mixing.mix_sources(documents))
    copies = {r.doc_id: r.copies for r in rows if r.doc_id is not None}
    got = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == documents.columns and all(got[i] == copies[i] for i in range(100, 1000))


LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://A.Example.ORG/es/1?x=/fr/", "example.org/es/", "block"), ("https://example.org/en/12", "example.org/en/1", "block"),
    ("https://badexample.org/es/", "org/", "allow"), ("http://org/x", "org/", "allow"), ("http://x.org", None, "allow"),
    ("http://x.com/a.org/", None, "allow"), ("ftp://x.com/de/#a", "com/de/", "block"), ("x.com/de/", None, "allow"), (None, None, "allow"),
    ("http://spam-farm.net/x", None, "block"), ("http://x.net/spam-farm", None, "allow"), ("://ü.com/fr/é", "com/fr/", "allow")])
def test_urls(spark, url, rule, verdict):
    row = urls.filter_urls(spark.createDataFrame([(1, url, "h")], "page_id long, url string, host string")).first()
    assert (row.rule, row.verdict) == (rule, verdict)


def test_pipeline(spark, scratch_dir):
    import corpus_pipeline

    texts = odd_texts() + [(i, prose(120, i)) for i in range(200, 240)]
    frame(spark, texts).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(200, 220)], "doc_id long, quality int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, scratch_dir)
        docs.write.parquet(path := os.path.join(scratch_dir, f"stage-{number}"))
        docs = spark.read.parquet(path)
        assert number == 4 or docs.columns == columns
    ids = {r.doc_id for r in docs.collect()}
    assert not ids & {2, 3, 5, 6, 7, 8, 14} and docs.where("size(ids) <> n_tokens").count() == 0
    assert corpus_pipeline.run(spark, scratch_dir).count() == docs.count()
