"""Licence notices in documents, found by a trained paragraph classifier.

A sparse logistic regression over words and word pairs names the licence family of a
paragraph, or none. It is trained here on notices with words left out at random, against
ordinary paragraphs, and calibrated on examples it has not seen. A predicted family counts
only if the paragraph also shares enough with one of that family's notices, its name included.
Other paragraphs that grant or name a licence are reported as of an unknown one.

Scoring runs in Spark's own functions. Words that ordinary paragraphs use too are no features
by themselves, so most paragraphs have no feature at all; their score is that of an empty
paragraph and they are passed over.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.sources.tables import read_table

#: Customary notices of each licence family.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
               "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "This project is licensed under the terms of the MIT license", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD": ["Distributed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-or-later",
            "it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "All rights reserved": ["All rights reserved"],
}
UNKNOWN = "unknown"
#: Words that name a family: a notice with one confirms only paragraphs that have it too.
NAMES = "apache mit bsd gnu gpl mozilla mpl cc commons sa sharealike nc noncommercial".split()
#: What notices of any licence say; a space stands for anything between two words.
SPEAKS = "(?s)" + "|".join([
    r"\b(sub|re)?licen[cs]ed (\w+ ){0,4}under\b", r"\bspdx license identifier\b", r"\bcc0\b", r"\blicen[cs]e\s*:",
    r"\b(released|distributed|redistributed|published|provided|available|covered|governed|shared|used) (\w+ ){0,5}(under|by) (\w+ ){0,12}licen[cs]e\b",
    r"\b(released|dedicated|placed|dedicate) (\w+ ){0,8}(in|into|to) the public domain\b", r"\bpublic domain dedication\b",
    r"\b(public|isc|zlib|artistic|boost software|free documentation) licen[cs]e\b",
    r"\bpermission (\w+ ){0,30}hereby granted\b", r"\bsee (\w+ ){0,6}licen[cs]e (\w+ ){0,3}(for|file)\b"]).replace(" ", r"\W+")
#: Every such notice has one of these words.
SPOKEN = "license licence licensed licenced sublicensed sublicenced relicensed relicenced spdx cc0 domain permission".split()
#: Ordinary sentences with words that notices use.
OTHER_USES = ["The driver had no license with him", "Her fishing licence expired in version two of the form", "Researchers at MIT released a study",
              "The Apache helicopter landed at the base", "The general public may obtain a copy at the desk", "A licence fee is due every year",
              "The source of the river is free of charge to visit", "The attribution of the painting is under review", "Permission was granted to the team"]
ORDINARY = 400  # documents whose paragraphs serve as examples without a licence
SPLIT = "[^a-z0-9]+"
COMMON = 0.002  # share of ordinary paragraphs from which on a word is a usual one
FUNCTION_WORDS = frozenset("a an and any are as at by for from in is it may of or the this to under use with without you".split())
WRAPPED = 3  # lines that a notice may be broken into
CONFIRMED = 0.5  # share of a notice's words and word pairs that a paragraph must have


@dataclass
class LicenceModel:
    families: list[str]
    weights: dict[str, list[float]]  # by word or word pair: one number per family, then for none of them
    telling: list[str]  # words of which every feature and every notice has one
    bias: list[float]


def grams(paragraph: str) -> set[str]:
    """Words and word pairs."""
    words = [word for word in re.split(SPLIT, paragraph.lower()) if word]
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


def noticed() -> set[str]:
    """Words and word pairs of all notices."""
    return set().union(*(grams(notice) for notices in NOTICES.values() for notice in notices))


def train(ordinary: list[str], usual: set[str], copies: int = 40, steps: int = 600, seed: int = 3) -> LicenceModel:
    """Fit by gradient steps that pull small weights to zero, on two thirds of the examples;
    the others set how sure the scores are. Usual words are no features by themselves."""
    random = np.random.default_rng(seed)
    families = list(NOTICES)
    examples = [(" ".join(word for word in notice.split() if random.random() > 0.15 * (copy > 0)), k)
                for k, family in enumerate(families) for notice in NOTICES[family] for copy in range(copies)]
    examples += [(text, len(families)) for text in OTHER_USES * (copies // 4) + ordinary]
    usual = usual | FUNCTION_WORDS
    vocabulary = sorted(gram for gram in noticed() if not usual.issuperset(gram.split()))
    place = {gram: i for i, gram in enumerate(vocabulary)}
    x = np.zeros((len(examples), len(vocabulary)))
    for row, (text, _) in enumerate(examples):
        x[row, [place[gram] for gram in grams(text) if gram in place]] = 1
    y = np.eye(len(families) + 1)[[label for _, label in examples]]
    weight = 1 / np.maximum(y.sum(axis=0), 1) @ y.T  # every class counts alike
    learning = random.random(len(examples)) < 2 / 3
    chance = lambda scores: (e := np.exp(scores - scores.max(axis=1, keepdims=True))) / e.sum(axis=1, keepdims=True)
    w, b = np.zeros((len(vocabulary), y.shape[1])), np.zeros(y.shape[1])
    b[-1] = 3  # nothing known speaks for no licence
    for _ in range(steps):
        error = (y - chance(x @ w + b))[learning] * weight[learning, None]
        w += x[learning].T @ error
        w = np.sign(w) * np.maximum(np.abs(w) - 2e-3, 0)
    loss = lambda sure: -(weight * np.log((chance(sure * (x @ w + b)) * y).sum(axis=1) + 1e-12))[~learning].sum()
    sure = min(np.geomspace(0.25, 8, 21), key=loss)
    weights = {gram: (sure * w[i]).tolist() for gram, i in place.items() if w[i].any()}
    return LicenceModel(families, weights, sorted({word for gram in weights for word in gram.split()} - usual | set(SPOKEN)), (sure * b).tolist())


def learn_licences(documents: DataFrame, size: int = ORDINARY) -> LicenceModel:
    """Train with the paragraphs of a bounded sample of documents, chosen by a hash of their id,
    as ordinary ones, those apart that speak of a licence."""
    chosen = documents.where("text is not null and doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    sample = _ordinary(documents.join(F.broadcast(chosen.distinct()), "doc_id")).orderBy(F.xxhash64("line"), "line").limit(10 * size)
    return train([row.line for row in sample.select(F.substring("line", 1, 1000).alias("line")).collect()], usual_words(documents))


def _ordinary(documents: DataFrame) -> DataFrame:
    lines = documents.select(F.explode(F.split("text", "\n")).alias("line"))
    return lines.where("not lower(line) rlike 'licen[cs]e|copyright|rights reserved'")


def usual_words(documents: DataFrame) -> set[str]:
    """Words of notices that ordinary paragraphs of all documents use too."""
    words = F.array(*(F.lit(gram) for gram in sorted(noticed()) if " " not in gram))
    found = F.array_intersect(F.array_remove(F.split(F.lower("line"), SPLIT), ""), words)
    counts = _ordinary(documents).select(F.explode(F.concat(F.array(F.lit("")), found)).alias("word")).groupBy("word").count()
    counts = {row["word"]: row["count"] for row in counts.collect()}
    paragraphs = counts.pop("", 0)  # each counts once as the empty word
    return {word for word, count in counts.items() if count >= COMMON * paragraphs}


def _constant(value: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def scan_licences(documents: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per licence notice: doc_id, line (from 0, where it starts), family, probability
    (of the class that fits best), agreement (share of its closest notice found) and paragraph.

    A paragraph is a line, or up to three lines that a notice runs across.

    Paragraphs that no notice of a family confirms have the family "unknown" if they speak of
    a licence as notices do, and are left out otherwise, as are null and empty texts. Other
    columns are ignored.
    """
    telling = F.array(*map(F.lit, model.telling))
    line = lambda text: F.struct(text.alias("text"), F.array_remove(F.split(F.lower(text), SPLIT), "").alias("words"))
    texts = documents.select(F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                             F.transform(F.split(text_column, "\n"), line).alias("lines"))
    texts = texts.withColumn("told", F.transform("lines", lambda line: F.arrays_overlap(line["words"], telling))).where(
        F.exists("told", lambda told: told))

    def joined(i: Column, n: int) -> Column:
        """Lines i to i + n - 1 as one paragraph, with the word pairs across their breaks."""
        lines = F.slice("lines", i + 1, n)
        across = F.zip_with(F.slice(lines, 1, n - 1), F.slice(lines, 2, n - 1), lambda a, b: F.concat_ws(
            " ", F.try_element_at(a["words"], F.lit(-1)), F.try_element_at(b["words"], F.lit(1))))
        whole = (i + n <= F.size("lines")) & F.exists(F.slice("told", i + 1, n), lambda told: told)
        return F.when(whole & F.forall(lines, lambda line: F.size(line["words"]) > 0), F.struct(
            i.alias("line"), F.lit(n).alias("n_lines"), F.array_join(F.transform(lines, lambda line: line["text"]), "\n").alias("paragraph"),
            F.flatten(F.transform(lines, lambda line: line["words"])).alias("words"), across.alias("across")))

    paragraphs = F.flatten(F.transform(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.array_compact(
        F.array(*(joined(i, n) for n in range(1, WRAPPED + 1))))))
    words = texts.select("doc_id", "row", F.inline(paragraphs))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    found = words.withColumn("grams", F.array_distinct(F.concat("words", F.slice(pairs, 1, F.greatest(F.size("words") - 1, F.lit(0))))))
    weights = _constant(model.weights, "map<string,array<double>>")
    add = lambda total, gram: F.coalesce(F.zip_with(total, F.element_at(weights, gram), lambda a, b: a + b), total)
    scored = found.withColumn("scores", F.aggregate("grams", _constant(model.bias, "array<double>"), add))
    scored = scored.withColumn("best", F.array_position("scores", F.array_max("scores")))
    total = F.aggregate("scores", F.lit(0.0), lambda total, score: total + F.exp(score - F.array_max("scores")))
    notices = [[sorted(grams(notice)) for notice in NOTICES[family]] for family in model.families] + [[]]
    names = lambda notice: F.array_intersect(notice, F.array(*map(F.lit, NAMES)))
    fits = lambda notice: (F.size(F.array_except(names(notice), "grams")) == 0) & (F.size(F.array_except("across", notice)) == 0)
    shares = F.transform(F.element_at(_constant(notices, "array<array<array<string>>>"), F.col("best").cast("int")),
                         lambda notice: F.when(fits(notice), F.size(F.array_intersect(notice, "grams")) / F.size(notice)).otherwise(0.0))
    family = F.element_at(F.array(*map(F.lit, [*model.families, UNKNOWN])), F.col("best").cast("int"))
    judged = scored.select("row", "n_lines", "doc_id", "line", family.alias("family"), (1 / total).alias("probability"),
                           F.coalesce(F.array_max(shares), F.lit(0.0)).alias("agreement"), "paragraph")
    family = F.when(F.col("agreement") >= CONFIRMED, F.col("family")).when(F.lower("paragraph").rlike(SPEAKS), UNKNOWN)
    return _apart(judged.withColumn("family", family).where("family is not null"))


def _apart(notices: DataFrame) -> DataFrame:
    """Of notices that share lines of a text keep the best: known families before unknown
    ones, then the closest, then the shortest."""
    order = F.when(F.col("family") == UNKNOWN, 0.0).otherwise(-F.col("agreement"))
    columns = ["doc_id", "line", "family", "probability", "agreement", "paragraph"]
    found = notices.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(order.alias("order"), "n_lines", "line", F.struct(*columns).alias("notice")))).alias("found"))
    meets = lambda a, b: (a["line"] < b["line"] + b["n_lines"]) & (b["line"] < a["line"] + a["n_lines"])
    kept = F.aggregate("found", F.slice("found", 1, 0), lambda kept, new: F.when(
        F.exists(kept, lambda old: meets(old, new)), kept).otherwise(F.concat(kept, F.array(new))))
    return found.select(F.inline(F.transform(kept, lambda one: one["notice"])))


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the licence notices of all documents."""
    documents = read_table(spark, source_dir, "documents")
    return scan_licences(documents, learn_licences(documents))
