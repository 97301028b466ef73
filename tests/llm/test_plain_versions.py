"""Rules, hashes and scores against plain versions; columns with awkward names."""

from __future__ import annotations

import itertools
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from samples import frame, odd_texts, prose

from panelyze.llm import mixing, passages, quality, sharding, similarity, urls


def plain_match(glob, url):
    """Whether a glob fits, by a regular expression of its own."""
    parts = [".*" if part == "**" else "[^/]*" if part == "*" else re.escape(part) for part in re.findall(r"\*\*|.", glob)]
    return re.fullmatch("".join(parts), url, re.DOTALL) is not None


def test_globs_match_like_regular_expressions():
    random = np.random.default_rng(6)
    globs = [rule.glob for rule in urls.RULES] + [*urls.SPAM_HOSTS, "a*b", "**a/**b", "*", "**", "x", "*.a.org/b*"]
    pieces = ["a", "b", "x", ".", "/", "example", ".org", ".com", "/es/", "/en/1", "/fr/", "spam-", "casino", "é", "\n"]
    texts = ["." + "".join(random.choice(pieces, random.integers(0, 40))) for _ in range(1500)] + ["", ".", "." + "a" * 200, ".a.org/" + "b" * 64]
    found = urls.GlobAutomaton(globs).matches([text.encode() for text in texts])
    assert found.tolist() == [[plain_match(glob, text) for glob in globs] for text in texts]


def test_long_urls_are_judged_soon_and_repeated_rows_stay(spark):
    rows = [(1, "http://a.example.org/es/" + "x" * 20_000_000, "r"), (2, "http://b.com/fr/", "r"), (2, "http://b.com/fr/", "r"), (None, None, "r")]
    rows += [(n, f"http://s{n}.org/", "r") for n in range(3, 1000)]
    table, began = spark.createDataFrame(rows, "page_id long, url string, rule string").coalesce(1), time.time()
    got = urls.filter_urls(table).select("page_id", "rule", "verdict").collect()
    assert time.time() - began < 60 and len(got) == len(rows)
    assert sorted(tuple(r) for r in got if r.page_id and r.page_id < 3) == [(1, "example.org/es/", "block"), (2, "com/fr/", "allow"), (2, "com/fr/", "allow")]


def plain_jump(key, shards):
    """The jump hash of one key with whole numbers."""
    shard, jump = -1, 0
    while jump < shards:
        shard = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_shards_follow_the_jump_hash():
    keys = np.random.default_rng(7).integers(-(2**63), 2**63, 2000)
    for shards in (1, 2, 8, 9, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [plain_jump(int(key) % 2**64, shards) for key in keys]


def test_score_equals_the_sum_over_all_pairs():
    random = np.random.default_rng(8)
    texts = ["a b a c", "", "one", "x y z " * 4]
    inputs = quality.inputs_of(pa.array(texts), np.array([7.0, 0, 3, 24]))
    model = quality.FactorisationMachine(random.normal(0, 1, (quality.BUCKETS, 1 + quality.RANK)), random.normal(0, 1, (inputs.other.shape[1], 1 + quality.RANK)))
    scores = model.score(inputs)
    for i, _ in enumerate(texts):
        buckets = inputs.buckets[inputs.first[i] : inputs.first[i + 1]]
        values = [(1 / max(len(buckets), 1) ** 0.5, model.words[b]) for b in buckets] + list(zip(inputs.other[i], model.other, strict=True))
        total = sum(x * row[0] for x, row in values) + sum(x * y * (a[1:] @ b[1:]) for (x, a), (y, b) in itertools.combinations(values, 2))
        assert scores[i] == pytest.approx(1 / (1 + np.exp(-np.clip(total, -30, 30))), rel=1e-6)


def test_stages_keep_columns_that_are_named_like_their_own(spark):
    names = ["_other_id", "_again", "_marked_id", "_MARKS", "_mixed_id", "_copies", "_time"]
    documents = frame(spark, [*odd_texts(), *((i, prose(120, i)) for i in range(200, 210))]).withColumns(
        {name: F.lit(name) for name in names})
    for result in (similarity.one_of_each(documents, similarity.similar_groups(documents)), passages.without_repeated_passages(documents),
                   mixing.repeated(documents, mixing.mix_sources(documents))):
        rows = result.collect()
        assert result.columns == documents.columns and rows and all(row[name] == name for row in rows for name in names)
