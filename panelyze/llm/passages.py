"""Removal of long passages that an earlier document holds already.

A window of 50 words goes if a document with a smaller id has the same 50 words. Not
every window is shuffled to find these:

* Every window is represented by one of its k-mers, the one with the smallest hash.
  Equal windows choose equal k-mers, so a window can only be repeated if its k-mer is.
  Neighbouring windows that share a k-mer form a run, known by the hash of its words.
* A k-mer that always comes with the same run is settled by the smallest document that
  has it, for all windows of the run at once.
* Where a k-mer comes with different runs, the windows of each are read again from one
  document that has it, and compared with those of the other runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.llm.storage import free_name, stored
from panelyze.llm.words import Words, run_hashes, slices, words_of
from panelyze.sources.tables import read_table

WINDOW = 50
KMER = 19


@dataclass
class Paths:
    """Runs of windows that chose the same k-mer, with one entry per run."""

    text: np.ndarray  # index of the text
    kmer: np.ndarray
    hashes: np.ndarray  # of all words that the run's windows cover
    windows: np.ndarray  # number of windows in the run


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Index of the smallest of `size` consecutive values, the first of equals, for
    every place where so many follow."""
    at, width = np.arange(len(values)), 1
    while width < size:
        step = min(width, size - width)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        width += step
    return at


def paths_of(words: Words, window: int = WINDOW, kmer: int = KMER) -> Paths:
    hashes, first = words.runs(kmer)
    per_window = window - kmer + 1
    windows = np.maximum(words.counts() - window + 1, 0)
    text = np.repeat(np.arange(len(windows)), windows)
    if not len(text):
        return Paths(text, *np.zeros((2, 0), dtype=np.uint64), text)
    within = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    chosen = smallest(hashes, per_window)[first[text] + within]
    begins = np.flatnonzero(np.diff(chosen, prepend=-1))  # k-mers of different texts have different places
    ends = np.append(begins[1:], len(text))
    start = words.first[text[begins]] + within[begins]
    return Paths(text[begins], hashes[chosen[begins]], run_hashes(words.hashes, start, start + (ends - begins) + window - 1),
                 ends - begins)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        paths = paths_of(words_of(batch["text"]))
        yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(paths.text)), "kmer": paths.kmer.view(np.int64),
                               "path": paths.hashes.view(np.int64)})


def _marked(lists: pa.Array, owners: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is in the list of the row that owns it."""
    found = np.zeros(len(hashes), dtype=bool)
    bounds = np.searchsorted(owners, np.arange(len(lists) + 1))
    for row, start, end in zip(range(len(lists)), bounds, bounds[1:], strict=False):
        if lists[row].is_valid and end > start:
            found[start:end] = np.isin(hashes[start:end], lists[row].values.to_numpy().view(np.uint64))
    return found


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows on the listed paths."""
    for batch in slices(batches, "text"):
        words = words_of(batch["text"])
        paths, (windows, _) = paths_of(words), words.runs(WINDOW)
        wanted = np.repeat(_marked(batch["paths"], paths.text, paths.hashes), paths.windows)
        text = np.repeat(paths.text, paths.windows)[wanted]
        yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(text)), "hash": windows[wanted].view(np.int64)})


def cut(texts: pa.Array, marks: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the words of marked paths and windows, and the numbers of words that
    they had and lost."""
    words = words_of(texts)
    paths, (windows, first) = paths_of(words), words.runs(WINDOW)
    of_window = np.repeat(np.arange(len(texts)), np.diff(first))
    gone = np.repeat(_marked(marks, paths.text, paths.hashes), paths.windows) | _marked(marks, of_window, windows)
    start = (np.arange(len(windows)) - first[of_window] + words.first[of_window])[gone]
    removed = _covered(start, start + WINDOW, len(words.starts))
    # a removed word takes the white space after it along
    filled = words.counts() > 0
    until = np.append(words.starts[1:], 0)[: len(words.starts)]
    until[words.first[1:][filled] - 1] = words.bounds[1:][filled]
    keep = ~_covered(words.starts[removed], until[removed], len(words.data))
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.bounds].astype(np.int32)
    kept = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(words.data[keep]))
    lost = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
    return pc.if_else(texts.is_valid(), kept, pa.scalar(None, pa.string())), words.counts(), lost


def _covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Places from 0 to size - 1 that lie in one of the spans."""
    return np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size] > 0


def repeated_marks(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and marks: hashes of the paths and windows of a document that one with a
    smaller id has too. Documents without any have no row."""
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.where("doc_id is not null")
    edges = texts.mapInArrow(_edges, "doc_id long, kmer long, path long")
    repeated = stored(edges.groupBy("kmer").agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last"),
        (F.min("path") != F.max("path")).alias("branches")).where("source < last").drop("last"), "passage-kmers")
    shared = stored(edges.join(repeated, "kmer").where("branches or source < doc_id").drop("kmer"), "passage-edges")

    branching = shared.where("branches").drop("source")
    sources = stored(branching.groupBy("path").agg(F.min("doc_id").alias("source")), "passage-sources")
    settled = shared.where("not branches").select("doc_id", F.col("path").alias("hash")).unionByName(
        branching.join(sources, "path").where("source < doc_id").select("doc_id", F.col("path").alias("hash")))

    read_again = sources.groupBy(F.col("source").alias("doc_id")).agg(F.collect_list("path").alias("paths"))
    windows = stored(texts.join(read_again, "doc_id").mapInArrow(_windows, "doc_id long, hash long"), "passage-windows")
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
    earliest = stored(earliest.where("source < last").drop("last"), "passage-earliest")
    compared = windows.join(earliest, "hash").where("source < doc_id").select("doc_id", "hash")

    return settled.unionByName(compared).groupBy("doc_id").agg(F.collect_set("hash").alias("marks"))


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, text (without repeated passages), n_words (before) and n_removed.

    White space around the words that stay is kept. Null texts stay null; texts of
    fewer than 50 words have no window and stay whole. Rows that share an id count as
    one document, rows without an id are left whole and are no source for others. Other
    columns are ignored.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, n_words, n_removed = cut(batch["text"], batch["marks"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text, "n_words": n_words, "n_removed": n_removed})

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.join(repeated_marks(texts), "doc_id", "left").select("doc_id", "text", "marks").mapInArrow(
        remove, "doc_id long, text string, n_words long, n_removed long")


def without_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with all their columns, repeated passages cut from their texts."""
    names = documents.columns
    place = names.index(text_column)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            columns = batch.columns
            columns[place] = cut(columns[place], columns[-1])[0]
            yield pa.record_batch(columns[:-1], names)

    marked, found = free_name(documents, "_marked_id"), free_name(documents, "_marks")
    marks = repeated_marks(documents, id_column, text_column).select(F.col("doc_id").alias(marked), F.col("marks").alias(found))
    return documents.join(marks, F.col(id_column) == F.col(marked), "left").drop(marked).mapInArrow(remove, documents.schema)


def passage_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the words that each document keeps."""
    kept = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
