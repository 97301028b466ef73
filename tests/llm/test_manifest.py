"""Merkle manifests against trees that are built list by list."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from samples import frame, odd_texts

from panelyze.llm import manifest



def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(level, siblings):
    """Hash pairs of (digest, leaves below) until one is left, noting each leaf's siblings."""
    while len(level) > 1:
        runs = [level[at : at + 2] for at in range(0, len(level), 2)]
        for run in runs:
            for own, (_, below) in enumerate(run):
                for leaf in below:
                    siblings[leaf] += [digest for other, (digest, _) in enumerate(run) if other != own]
        level = [(hashed(*[digest for digest, _ in run]), [leaf for _, below in run for leaf in below]) for run in runs]
    return level[0]


def plain_manifest(rows):
    """For each row (group, key, leaf): subroot, root and siblings."""
    siblings, tops = {n: [] for n in range(len(rows))}, []
    subroot = {}
    for group in sorted({row[0] for row in rows}, key=lambda g: (g is not None, (g or "").encode())):
        inside = sorted((n for n, row in enumerate(rows) if row[0] == group), key=lambda n: (rows[n][1] is not None, rows[n][1] or 0, rows[n][2]))
        tops.append(climb([(rows[n][2], [n]) for n in inside], siblings))
        subroot |= dict.fromkeys(inside, tops[-1][0])
    root = climb(tops, siblings)[0]
    return sorted((rows[n][2], subroot[n], root, "".join(siblings[n])) for n in range(len(rows)))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"a": 16, "b": 17, "é": 1, "": 33, None: 300}])
def test_manifest_matches_plain_trees(spark, sizes):
    rows = [(group, n // 2 or None, hashed(f"{group} {n}"), "s") for group, size in sizes.items() for n in range(size)]
    table = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, path string")
    got = manifest.manifest(table.repartition(5), "lang", "doc_id", "leaf")
    together = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    folded = got.select("leaf", "subroot", "root", together, (manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("same")).collect()
    assert all(row.same for row in folded)
    assert sorted(tuple(row)[:4] for row in folded) == plain_manifest(rows)


def test_leaves_tell_null_from_text_and_count_bytes(spark):
    documents = frame(spark, odd_texts())
    for row in documents.select("*", manifest.leaf_digest([F.col(name) for name in manifest.FIELDS]).alias("leaf")).collect():
        values = ["-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}" for name in manifest.FIELDS]
        assert row.leaf == hashed(*values)


def test_one_changed_leaf_leads_elsewhere_and_empty_tables_have_no_rows(spark):
    table = spark.createDataFrame([("a", n, hashed(str(n))) for n in range(5)], "lang string, doc_id long, leaf string")
    got = manifest.manifest(table, "lang", "doc_id", "leaf")
    assert got.where(manifest.fold(F.sha2(F.lit("other"), 256), F.col("path")) == F.col("root")).count() == 0
    assert manifest.manifest(table.limit(0), "lang", "doc_id", "leaf").count() == 0
