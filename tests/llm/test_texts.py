"""Token ids, quality rules and scores, and licences of single documents."""

from __future__ import annotations

import base64
import itertools
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from samples import frame, odd_texts, prose, words

from panelyze.llm import licences, quality, rules, tokens
from panelyze.llm.lines import lines_of


def test_token_ids_equal_those_of_the_ranks(spark):
    # Made-up texts with strings that some tokenizers treat as special.
    texts = odd_texts() + [(30, "<|endoftext|> it's 12345  \n\n  x́ ﷺ"), (31, "I'LL don't\t\t\tstop   "), (32, "日本語 текст 🇫🇷")]
    vocabulary = tokens.read_vocabulary()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = tokens.decode_ids(tokens.encode_texts(frame(spark, texts), vocabulary), vocabulary).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.bytes)) for r in got) == Counter(
        (i, tuple(plain.encode_ordinary(text or "")), (text or "").encode()) for i, text in texts)


def counts(text):
    found, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
    triples = Counter(zip(found, found[1:], found[2:], strict=False))
    repeated = {at + i for at in range(len(found) - 2) if triples[tuple(found[at : at + 3])] > 1 for i in range(3)}
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_quality_rules_count_and_fail(spark):
    texts = odd_texts() + [(40, "a b\n\na b\n  \na b \nc | d #\n" * 3)]
    got = rules.judge_quality(frame(spark, texts), rules.LineField(np.zeros(9), np.zeros((2, 2)))).collect()
    want = Counter((i, *counts(text)) for i, text in texts)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) != r.kept for r in got)


def test_viterbi_finds_the_best_labels():
    random = np.random.default_rng(4)
    field = rules.LineField(random.normal(0, 4, 9), random.normal(0, 1, (2, 2)))
    lines = lines_of(pa.array(["A b\n| c #\n12 d\nA b", "x", None, "# #\nlong words here\nY\n\nZ !"]))
    labels, scores = field.decode(lines), lines.features() @ field.weights
    for a, b in itertools.pairwise(lines.first):
        value = lambda path: sum(scores[a:b] * path) + sum(field.moves[m] for m in itertools.pairwise(path))
        assert value(tuple(labels[a:b])) == pytest.approx(max(map(value, itertools.product((0, 1), repeat=b - a))))


def test_chances_equal_those_over_all_labels():
    random = np.random.default_rng(5)
    going, moves = np.array([3, 2, 2, 1]), random.normal(0, 1, (2, 2))
    emission = random.normal(0, 2, going.sum())
    chains = [[0, 3, 5, 7], [1, 4, 6], [2]]
    chance, expected = np.zeros(len(emission)), np.zeros((2, 2))
    for chain in chains:
        paths = list(itertools.product((0, 1), repeat=len(chain)))
        weight = np.exp([emission[chain] @ path + sum(moves[m] for m in itertools.pairwise(path)) for path in paths])
        for path, share in zip(paths, weight / weight.sum(), strict=True):
            chance[chain] += share * np.array(path)
            for move in itertools.pairwise(path):
                expected[move] += share
    got = rules._expected(emission, going, moves)
    assert got[0] == pytest.approx(chance) and got[1] == pytest.approx(expected)


@pytest.mark.parametrize("length", [70, 1500])
def test_quality_rules_learn_from_long_documents(spark, length):
    # Made-up documents of many lines: plain prose, and the same with menus in most lines.
    good = {i: "\n".join(prose(8, 1000 * i + n).replace("\n", " ") for n in range(length)) for i in range(6)}
    menus = {10 + i: "\n".join(line if n % 5 == 0 else f"HOME | LOGIN | PAGE {n} | #{i} >>" for n, line in enumerate(text.split("\n")))
             for i, text in good.items()}
    documents = frame(spark, list((good | menus).items()))
    labels = spark.createDataFrame([(i, int(i < 10)) for i in good | menus], "doc_id long, quality int")
    got = rules.judge_quality(documents, rules.learn_field(documents, labels)).collect()
    assert {r.doc_id for r in got if r.kept} == set(good)


def test_quality_models_on_documents_not_learned_from(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).toPandas().set_index("doc_id").quality
    scores = quality.quality_scores(spark, folder).toPandas().set_index("doc_id").join(labels, how="inner")
    new = scores[scores.held_out]
    assert len(new) > 50 and (new.predicted == new.quality).mean() > 0.95
    verdicts = rules.quality_verdicts(spark, folder).toPandas().set_index("doc_id").join(labels, how="inner")
    judged = verdicts[~verdicts.base_failed]
    assert judged[judged.quality == 1].kept.mean() > 0.98


def test_quality_scores_of_odd_documents(spark):
    documents = frame(spark, odd_texts())
    labels = spark.createDataFrame([(1, 1, 0), (4, 0, 0), (5, 0, None), (None, 1, 1), (6, None, 0)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        got = quality.score_quality(documents, quality.learn_quality(documents, some)).collect()
        assert len(got) == len(odd_texts()) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_licence_notices(spark):
    # Made-up documents: notices among prose, and sentences that only share words with them.
    texts = odd_texts() + [(50, prose(40, 1) + "\nReleased under the MIT License.\nx"), (51, "licensed under the apache license, version 2.0"),
                           (52, "Mit der Zeit kam er mit."), (53, "The public may obtain a copy."), (54, "The driver's license expired.")]
    documents = frame(spark, texts)
    got = licences.scan_licences(documents, licences.learn_licences(frame(spark, [(i, prose(100, i)) for i in range(30)])))
    assert {(r.doc_id, r.line, r.family) for r in got.collect()} == {(50, 4, "MIT"), (51, 0, "Apache")}


@pytest.mark.parametrize("notice, family", [
    ("All rights reserved.", "All rights reserved"), ("Copyright 2020 Some Press. All Rights Reserved", "All rights reserved"),
    ("Licensed under the Eclipse Public License, version 2.0", "unknown"), ("Released under the ISC License", "unknown"),
    ("SPDX-License-Identifier: CC0-1.0", "unknown"), ("This text is dedicated to the public domain.", "unknown"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC"),
    ("All seats are reserved.", None), ("Her fishing licence expired.", None), ("The domain of the king was public.", None)])
def test_every_licence_notice_is_reported(spark, licence_model, notice, family):
    # Made-up documents of one notice or sentence between lines of prose.
    got = licences.scan_licences(frame(spark, [(1, f"{prose(12, 1)}{notice}\n{prose(12, 2)}")]), licence_model).collect()
    assert [(r.line, r.family) for r in got] == ([(1, family)] if family else [])


def test_licence_notices_across_lines(spark, licence_model):
    # Made-up source headers whose notices are broken into lines.
    texts = [(1, "# Some tool\n# Licensed under the Apache\n# License, Version 2.0\n#\nx = 1"),
             (2, "This work is licensed under a\nCreative Commons Attribution-\nShareAlike 4.0 International License"),
             (3, "Released under the MIT License\nAll rights reserved\nLicensed under the Eclipse Public License"),
             (4, "Released under the\n\nHe studied at MIT."), (5, "Released under the\nMIT License"), (5, "All rights\nreserved.")]
    got = licences.scan_licences(frame(spark, texts), licence_model).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in got) == [
        (1, 1, "Apache"), (2, 0, "CC-BY-SA"), (3, 0, "MIT"), (3, 1, "All rights reserved"), (3, 2, "unknown"),
        (5, 0, "All rights reserved"), (5, 0, "MIT")]


def test_usual_words_are_those_of_all_documents(spark):
    # Made-up documents: those of the second source, which come last, use a word of notices.
    texts = [(i, "one two\nthree") for i in range(600)] + [(600 + i, "x " * 600 + "version") for i in range(20)]
    assert licences.usual_words(frame(spark, texts)) == {"version"}
    models = [licences.learn_licences(frame(spark, some), 50) for some in (texts, texts[::-1])]
    assert models[0] == models[1]


@pytest.fixture(scope="module")
def licence_model(spark):
    return licences.learn_licences(frame(spark, [(i, prose(100, i)) for i in range(30)]))
