"""Quality scores from a factorisation machine over words, structure and metadata.

Every word of a text, hashed to one of a fixed number of buckets, every structure
statistic and the document's length is a feature with a weight and a short vector; two
features interact by the product of their vectors. The sum over all pairs follows from
the sum of the vectors and the sum of their squares, so a text is scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.llm.lines import lines_of
from panelyze.llm.words import slices
from panelyze.sources.tables import read_table

BUCKETS = 1 << 14
RANK = 8
SAMPLE = 6000  # labelled documents to learn from


@dataclass
class Inputs:
    """Features of a list of texts: the bucket of every word and a row of other numbers."""

    buckets: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1] - 1
    other: np.ndarray

    def part(self, texts: np.ndarray) -> Inputs:
        counts = np.diff(self.first)[texts]
        first = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(first[-1]) + np.repeat(self.first[:-1][texts] - first[:-1], counts)
        return Inputs(self.buckets[at], first, self.other[texts])


def inputs_of(texts: pa.Array, lengths: np.ndarray) -> Inputs:
    """`lengths` holds the documents' recorded numbers of characters."""
    lines = lines_of(texts)
    words, rows = lines.words, lines.features() * np.maximum(lines.n_words, 1)[:, None]
    shares = np.add.reduceat(rows, lines.first[:-1], axis=0) if len(texts) else rows
    shares /= np.maximum(shares[:, :1], 1)  # means over words; the first stays 1
    sizes = np.log1p(np.stack([lengths, words.counts(), np.diff(lines.first)], axis=1)) / 10
    return Inputs((words.hashes >> np.uint64(50)).astype(np.int32), words.first, np.concatenate([shares, sizes], axis=1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's rows; texts without rows have zeros."""
    out = np.zeros((len(first) - 1, values.shape[1]))
    filled = np.diff(first) > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, first[:-1][filled], axis=0)
    return out


@dataclass
class FactorisationMachine:
    """`words` and `other` hold one row per feature: its weight, then its vector."""

    words: np.ndarray
    other: np.ndarray

    def _parts(self, x: Inputs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scale = 1 / np.sqrt(np.maximum(np.diff(x.first), 1))
        rows = self.words[x.buckets]
        total = _sums(rows, x.first) * scale[:, None] + x.other @ self.other
        squares = _sums(rows[:, 1:] ** 2, x.first) * scale[:, None] ** 2 + x.other**2 @ self.other[:, 1:] ** 2
        return scale, total, total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(axis=1)

    def score(self, x: Inputs) -> np.ndarray:
        """Chance of good quality."""
        return 1 / (1 + np.exp(-np.clip(self._parts(x)[2], -30, 30)))

    def gradients(self, x: Inputs, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scale, total, _ = self._parts(x)
        error = (good - self.score(x)) / len(good)
        text = np.repeat(np.arange(len(good)), np.diff(x.first))
        step = (error * scale)[text]
        pull = total[text] * step[:, None]
        pull[:, 0] = step
        pull[:, 1:] -= self.words[x.buckets, 1:] * (step * scale[text])[:, None]
        words = np.stack([np.bincount(x.buckets, column, minlength=len(self.words)) for column in pull.T], axis=1)
        pull = x.other.T @ (error[:, None] * np.concatenate([np.ones((len(good), 1)), total[:, 1:]], axis=1))
        pull[:, 1:] -= self.other[:, 1:] * (error @ x.other**2)[:, None]
        return words, pull


def train(x: Inputs, good: np.ndarray, epochs: int = 20, batch: int = 500, seed: int = 5) -> FactorisationMachine:
    """Fit by gradient steps that shrink for features already moved far."""
    random = np.random.default_rng(seed)
    start = lambda rows: np.concatenate([np.zeros((rows, 1)), random.normal(0, 0.01, (rows, RANK))], axis=1)
    model = FactorisationMachine(start(BUCKETS), start(x.other.shape[1]))
    moved = [np.full_like(model.words, 1e-6), np.full_like(model.other, 1e-6)]
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(len(good)), -(-len(good) // batch)):
            for values, way, past, speed in zip((model.words, model.other), model.gradients(x.part(chosen), good[chosen]),
                                                moved, (0.02, 0.2), strict=True):
                past += way**2
                values += speed * way / np.sqrt(past) - 1e-5 * values
    return model


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _texts(documents: DataFrame) -> DataFrame:
    length = F.coalesce(F.col("n_chars"), F.length("text"), F.lit(0))
    return documents.select(F.col("doc_id").cast("long"), "text", F.greatest(length, F.lit(0)).cast("double").alias("length"))


def learn_quality(documents: DataFrame, labels: DataFrame, size: int = SAMPLE) -> FactorisationMachine:
    """Train on a bounded sample of labelled documents, none of them held out."""
    usable = labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    rows = _texts(documents).join(F.broadcast(chosen), "doc_id").select("text", "length", "quality").toArrow()
    parts = [inputs_of(part["text"], part["length"].to_numpy()) for part in slices(iter(rows.to_batches()), "text")]
    if not parts:
        return FactorisationMachine(np.zeros((BUCKETS, RANK + 1)), np.zeros((12, RANK + 1)))
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part.first) for part in parts]))])
    x = Inputs(np.concatenate([part.buckets for part in parts]), first, np.concatenate([part.other for part in parts]))
    return train(x, rows["quality"].to_numpy().astype(float))


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    Reads doc_id, text and n_chars. Null texts count as empty and are scored too; without
    any labels to learn from, all scores are 0.5.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = inputs_of(batch["text"], batch["length"].to_numpy())
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": sent.value.score(x)})

    scores = _texts(documents).mapInArrow(score, "doc_id long, score double")
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document by a model trained on the labelled ones that are not held out."""
    documents = read_table(spark, source_dir, "documents")
    return score_quality(documents, learn_quality(documents, read_table(spark, source_dir, "labels")))
