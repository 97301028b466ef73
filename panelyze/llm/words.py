"""Words of whole texts and their 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than the six ASCII white-space characters. Hashes
are polynomial over bytes (or over word hashes, for runs of words), taken from
prefix sums, so the cost per byte does not depend on how long a word or run is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every pair of bounds."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, n), out=sums[1:])
    back = _powers(pow(_BASE, -1, 2**64), n + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a list of texts. Text i has the words first[i] to first[i + 1] - 1."""

    data: np.ndarray  # bytes of all texts, one after another
    bounds: np.ndarray  # where each text begins in them, and the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `length` consecutive words of one text, in order, and
        for each text its first run (one value more than there are texts)."""
        per_text = np.maximum(self.counts() - (length - 1), 0)
        first = np.concatenate([[0], np.cumsum(per_text)])
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], per_text)
        return run_hashes(self.hashes, at, at + length), first

    def whole(self) -> np.ndarray:
        """One hash of each text's whole word sequence."""
        return run_hashes(self.hashes, self.first[:-1], self.first[1:])


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; null counts as empty. `lower` folds A-Z first."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, bounds, data = texts.buffers()
    if len(texts) == 0:
        bounds = np.zeros(1, dtype=np.int64)
    else:
        bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, dtype=np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = ASCII_LOWER[data]
    inside = ~SPACE[data]
    edges = np.zeros(len(data) + 1, dtype=bool)  # places where a text begins or ends
    edges[bounds] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edges))
    ends = np.flatnonzero(before & (~after | edges))
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), run_hashes(_BYTE_VALUES[data], starts, ends))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a column's texts take about `size` bytes a piece; a longer
    text stands alone. Keeps the memory of a task apart from how long texts are."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
