"""Similar documents and repeated passages against plain comparisons of all pairs."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from samples import changed, frame, odd_texts, prose, words

from panelyze.llm import passages, similarity
from panelyze.llm.components import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    found = words((text or "").translate(LOWER))
    return frozenset(zip(*(found[i:] for i in range(5)), strict=False)) if len(found) >= 5 else frozenset([tuple(found)] if found else [])


def groups(texts):
    """Smallest id that each id reaches by similarity."""
    sets = {i: shingles(text) for i, text in texts if i is not None}
    reached = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            reached[a] = reached[b] = min(reached[a], reached[b])
    return {i: (len(sets[i]), reached[i]) for i in sets}


def test_similar_documents(spark):
    near = prose(300, 9)  # a chain: neighbours are similar, its ends are not
    texts = odd_texts() + [(100 + i, " ".join(words(near)[i * 10 : i * 10 + 200])) for i in range(8)]
    got = similarity.similar_groups(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == groups(texts)


def test_one_document_of_each_group_stays(spark):
    documents = frame(spark, odd_texts())
    kept = similarity.one_of_each(documents, similarity.similar_groups(documents))
    want = sorted(i for i, (_, first) in groups(odd_texts()).items() if i == first)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == want
    assert kept.columns == documents.columns and kept.where("doc_id is null").count() == 2


def test_bound_never_drops_a_similar_pair():
    random = np.random.default_rng(1)
    left = random.integers(0, 9, (70, similarity.GROUPS))
    right = np.maximum(left + random.integers(-1, 2, left.shape), 0)
    possible = similarity.possible_pairs(left, right)
    shared = np.minimum(left[:, None], right).sum(axis=2)
    assert (possible == similarity.enough(shared, left.sum(axis=1)[:, None] + right.sum(axis=1))).all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def without_repeats(texts):
    """Words that each document loses, by the order of ids."""
    seen, lost = {}, {}
    for i, text in texts:
        found = words(text)
        for at in range(len(found) - 49):
            if i is not None:
                seen[tuple(found[at : at + 50])] = min(i, seen.get(tuple(found[at : at + 50]), i))
    for i, text in texts:
        found = words(text)
        gone = set()
        for at in range(len(found) - 49):
            if i is not None and seen[tuple(found[at : at + 50])] < i:
                gone |= set(range(at, at + 50))
        lost[i, text] = [word for at, word in enumerate(found) if at not in gone]
    return lost


@pytest.mark.parametrize("more", [[], [(i, changed(prose(400, 7), 30 + i)) for i in range(50, 60)]])
def test_repeated_passages(spark, more):
    texts = odd_texts() + more
    got = passages.remove_repeated_passages(frame(spark, texts)).collect()
    want = without_repeats(texts)
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed, words(r.text)) for r in got) == sorted(
        (i or -1, len(words(text)), len(words(text)) - len(want[i, text]), want[i, text]) for i, text in texts)
    cut = passages.without_repeated_passages(frame(spark, texts))
    assert sorted((r.doc_id or -1, words(r.text)) for r in cut.collect()) == sorted((i or -1, want[i, text]) for i, text in texts)
