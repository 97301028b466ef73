"""Quality rules: documents that are too short, repeat themselves or are mostly boilerplate go.

A linear-chain conditional random field labels every line as content or boilerplate, and
Viterbi decoding finds the best labels of a whole document. The field is trained here on
documents with quality labels. These don't say which lines are at fault, so training
starts from lines judged one by one and then lets the field choose the faulty lines of
low-quality documents; all lines of good documents are content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.llm.lines import CODE_POINT, SPACES, SYMBOLS, Lines, lines_of
from panelyze.llm.words import slices
from panelyze.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of the words
MIN_CONTENT = 50  # percent of the words
SAMPLE = 4000  # labelled documents to learn from
CHAIN = 1000  # lines from which on a document is learned from in several chains


@dataclass
class LineField:
    """A chain of two labels, 0 content and 1 boilerplate."""

    weights: np.ndarray  # by feature, for boilerplate against content
    moves: np.ndarray  # by previous and next label

    def decode(self, lines: Lines) -> np.ndarray:
        """Best label of every line, for all texts side by side."""
        emission = lines.features() @ self.weights
        counts = np.diff(lines.first)
        order = np.argsort(-counts, kind="stable")  # longest first, so that the texts still going lead
        first, counts = lines.first[:-1][order], counts[order]
        best = np.zeros((len(order), 2))
        came = np.zeros((len(emission), 2), dtype=np.int8)
        for step in range(int(counts.max(initial=0))):
            going = np.searchsorted(-counts, -step)
            at = first[:going] + step
            if step:
                paths = best[:going, :, None] + self.moves
                came[at] = paths.argmax(axis=1)
                best[:going] = paths.max(axis=1)
            best[:going, 1] += emission[at]
        labels = np.zeros(len(emission), dtype=np.int64)
        label = best.argmax(axis=1)
        for step in range(int(counts.max(initial=0)) - 1, -1, -1):
            going = np.searchsorted(-counts, -step)
            at = first[:going] + step
            labels[at] = label[:going]
            label[:going] = came[at, label[:going]]
        return labels


def _expected(emission: np.ndarray, going: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of boilerplate by line, and expected moves between labels.

    The first lines of all chains come first, then the second ones and so on, with the longest
    chains leading; `going` is how many chains have a first line, a second and so on. Only the
    odds of boilerplate against content are carried along a chain.
    """
    odds = np.exp(np.clip(emission, -250, 250))  # beyond that, chances are 0 or 1 anyway
    (stay, fall), (rise, last) = np.exp(moves)
    cuts = np.append(0, np.cumsum(going)).tolist()
    ahead, behind = odds.copy(), np.ones_like(odds)
    spans = [(slice(a, a + c - b), slice(b, c)) for a, b, c in zip(cuts, cuts[1:], cuts[2:], strict=False)]
    for before, now in spans:
        ahead[now] *= (fall + last * ahead[before]) / (stay + rise * ahead[before])
    for before, now in reversed(spans):
        later = odds[now] * behind[now]
        behind[before] = (rise + last * later) / (stay + fall * later)
    both = ahead * behind
    former, later = ahead[_before(going)], (odds * behind)[going[0]:]
    pairs = np.stack([np.full_like(later, stay), fall * later, rise * former, last * former * later])
    return both / (1 + both), (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


def _before(going: np.ndarray) -> np.ndarray:
    """Place of the line before each line that is not the first of its chain."""
    return np.arange(going[0], going.sum()) - np.repeat(going[:-1], going[1:])


def train_field(features: list[np.ndarray], low_quality: np.ndarray, rounds: int = 3, steps: int = 150) -> LineField:
    """Fit the field to documents, each a matrix of its lines' features. Very long documents
    count as several chains."""
    chains = [(rows[at : at + CHAIN], low) for rows, low in zip(features, low_quality, strict=True) for at in range(0, len(rows), CHAIN)]
    chains.sort(key=lambda chain: -len(chain[0]))
    sizes = [len(rows) for rows, _ in chains]
    step = np.concatenate([np.arange(size) for size in sizes])
    order, going = np.argsort(step, kind="stable"), np.bincount(step)
    x = np.concatenate([rows for rows, _ in chains])[order]
    low = np.repeat([bool(low) for _, low in chains], sizes)[order]
    labels = low
    weights, moves = np.zeros(x.shape[1]), np.zeros((2, 2))
    for turn in range(rounds):
        speed = [np.zeros_like(weights), np.zeros_like(moves)]
        seen = np.bincount(2 * labels[_before(going)] + labels[going[0]:], minlength=4).reshape(2, 2)
        for _ in range(steps):
            chance, expected = _expected(x @ weights, going, moves)
            up = (labels - chance) @ x / len(x) - 1e-4 * weights
            across = (seen - expected) / len(x) - 1e-3 * moves
            speed = [0.9 * speed[0] + up, 0.9 * speed[1] + across * (turn > 0)]  # at first, lines stand alone
            weights, moves = weights + 2 * speed[0], moves + 2 * speed[1]
        chance, _ = _expected(x @ weights, going, moves)
        labels = low & (chance > 0.5)
    return LineField(weights, moves)


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Texts and labels of `size` labelled documents, chosen by a hash of their id."""
    chosen = labels.where("quality is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def learn_field(documents: DataFrame, labels: DataFrame, size: int = SAMPLE) -> LineField:
    """Train on a bounded sample of labelled documents."""
    rows = labelled_sample(documents, labels, size).where("text is not null").select("text", "quality").toArrow()
    examples, low_quality = [], []
    for part in slices(iter(rows.to_batches()), "text"):
        lines = lines_of(part["text"])
        features = lines.features()
        for a, b, quality in zip(lines.first, lines.first[1:], part["quality"].to_pylist(), strict=False):
            examples.append(features[a:b])
            low_quality.append(quality == 0)
    if not examples:
        return LineField(np.zeros(9), np.zeros((2, 2)))  # nothing to learn from: all lines are content
    return train_field(examples, np.array(low_quality))


def verdicts(texts: pa.Array, field: LineField) -> dict[str, np.ndarray]:
    """Counts and verdict of every text."""
    lines = lines_of(texts)
    n_words = lines.words.counts()
    repeats = np.diff(np.concatenate([[0], np.cumsum(lines.repeated_word)])[lines.words.first])
    content = lines.per_text(lines.n_words * (field.decode(lines) == 0))
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED * n_words)
    return {"n_words": n_words, "word_chars": lines.per_text(lines.count(CODE_POINT & ~SPACES)),
            "n_symbols": lines.per_text(lines.count(SYMBOLS)), "n_dup_lines": lines.per_text(lines.duplicate),
            "n_repeat_words": repeats, "content_words": content, "base_failed": failed,
            "kept": ~failed & (100 * content >= MIN_CONTENT * n_words)}


def judge_quality(documents: DataFrame, field: LineField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, content_words (in lines decoded as content), base_failed and kept.

    A document is kept if it has 50 words, at most half of them lie in three-word runs
    that it repeats, and at least half of them are content. Null texts count as empty
    and so fail. Other columns are ignored.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"doc_id": batch["doc_id"]} | verdicts(batch["text"], field))

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "content_words long, base_failed boolean, kept boolean")


def keep_good(documents: DataFrame, field: LineField, text_column: str = "text") -> DataFrame:
    """The documents that the quality rules keep, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            yield batch.filter(pa.array(verdicts(batch[text_column], field)["kept"]))

    return documents.mapInArrow(keep, documents.schema)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    documents = read_table(spark, source_dir, "documents")
    return judge_quality(documents, learn_field(documents, read_table(spark, source_dir, "labels")))
