"""Lines of whole texts, with the counts that tell prose from page furniture."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelyze.llm.words import Words, mix, run_hashes, words_of

NEWLINE = 0x0A


def byte_set(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


SYMBOLS = byte_set(b"#*$%&|<>")
UPPER = byte_set(bytes(range(65, 91)))
DIGITS = byte_set(b"0123456789")
MARKS = byte_set(b"!?:;=_/\\~^+[]{}")
CODE_POINT = ~byte_set(bytes(range(0x80, 0xC0)))  # first bytes of UTF-8 characters


def repeated_within(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values that belong to texts: whether the same text has the value elsewhere,
    and whether it had it before."""
    keys = mix(values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros((2, len(keys)), dtype=bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again | before, before


@dataclass
class Lines:
    """Lines of a list of texts. Text i has the lines first[i] to first[i + 1] - 1."""

    words: Words
    first: np.ndarray
    text: np.ndarray  # index of each line's text
    n_words: np.ndarray
    duplicate: np.ndarray  # has a word and equals an earlier line of its text
    repeated_word: np.ndarray  # by word: part of three words that the text has twice
    start: np.ndarray  # first byte of each line
    end: np.ndarray

    def count(self, table: np.ndarray) -> np.ndarray:
        """Bytes of each line that the table names, apart from white space."""
        sums = np.concatenate([[0], np.cumsum(table[self.words.data])])
        return sums[self.end] - sums[self.start]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, values, minlength=len(self.first) - 1).astype(np.int64)

    def features(self) -> np.ndarray:
        """One row of numbers from 0 to 1 per line, the first always 1."""
        characters, words = np.maximum(self.count(~SPACES), 1), np.maximum(self.n_words, 1)
        repeats = np.concatenate([[0], np.cumsum(self.repeated_word)])[np.searchsorted(self.words.starts, [self.start, self.end])]
        return np.stack([
            np.ones(len(words)), np.minimum(self.count(SYMBOLS) / words, 1), self.count(UPPER) / characters,
            self.count(DIGITS) / characters, np.minimum(self.count(MARKS) / words, 1), self.duplicate,
            (repeats[1] - repeats[0]) / words, self.n_words <= 3, np.minimum(characters / words / 20, 1)], axis=1)


SPACES = byte_set(b" \t\n\x0b\x0c\r")


def lines_of(texts: pa.Array) -> Lines:
    """Split texts at line feeds. Every text has at least one line; null counts as empty."""
    words = words_of(texts)
    breaks = np.flatnonzero(words.data == NEWLINE)
    cuts = np.sort(np.concatenate([words.bounds[1:] * 2, breaks * 2 + 1]))  # a text's end comes before a break there
    end, broken = cuts >> 1, cuts & 1
    start = np.concatenate([[0], (end + broken)[:-1]]).astype(np.int64) if len(end) else end
    text = np.concatenate([[0], np.cumsum(1 - broken)[:-1]]).astype(np.int64) if len(end) else end
    n_words = np.diff(np.searchsorted(words.starts, [start, end]), axis=0)[0]
    filled = np.flatnonzero(n_words)
    duplicate = np.zeros(len(end), dtype=bool)
    duplicate[filled] = repeated_within(text[filled], run_hashes(words.data.astype(np.uint64) + np.uint64(1), start[filled], end[filled]))[1]
    triples, first = words.runs(3)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    at = (np.arange(len(triples)) - first[owner] + words.first[owner])[repeated_within(owner, triples)[0]]
    cover = np.zeros(len(words.starts) + 3, dtype=np.int64)
    for shift in range(3):
        cover[at + shift] = 1
    return Lines(words, np.searchsorted(text, np.arange(len(texts) + 1)), text, n_words, duplicate,
                 cover[: len(words.starts)] > 0, start, end)
