"""URL filtering by glob rules, all matched at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL, `.host/path`. The characters of all rules
lie side by side in machine words, one bit each, and a bit is set while the rule
matches up to there. One shift and one mask per character of the URL advance all rules
together (Shift-And), and a wildcard is a bit that keeps itself alive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.sources.tables import read_table


PIECE = 64  # characters of each URL that are read between two looks at what is settled


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and the paths that start alike."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))
#: Hosts that sell links or pills, for URLs that no rule fits.
SPAM_HOSTS = ("*spam-**", "*cheap-**", "*casino**", "*-pills**")


class GlobAutomaton:
    """Matches globs against many URLs. `**` stands for any text, `*` for any text
    without a slash, so that a host's wildcard never reaches into the path."""

    def __init__(self, globs: list[str]):
        literals, anything, no_slash, first, last = [], set(), set(), [], []
        for glob in globs:  # bit i of a glob: everything up to its i-th literal has matched
            first.append(len(literals))
            literals.append(None)
            for part in re.findall(rb"(?s)\*\*|.", glob.encode()):
                if part[:1] == b"*":
                    (anything if part == b"**" else no_slash).add(len(literals) - 1)
                else:
                    literals.append(part[0])
            last.append(len(literals) - 1)
        words = -(-len(literals) // 64)
        self.take, self.stay = np.zeros((2, 256, words), dtype=np.uint64)
        self.begin = np.zeros(words, dtype=np.uint64)
        bit = lambda i: (i // 64, np.uint64(1 << (i % 64)))
        for i, literal in enumerate(literals):
            word, mask = bit(i)
            if literal is not None:
                self.take[literal, word] |= mask
            if i in anything or i in no_slash:
                self.stay[:, word] |= mask
            if i in no_slash and i not in anything:
                self.stay[ord("/"), word] &= ~mask
        for i in first:
            word, mask = bit(i)
            self.begin[word] |= mask
        self.ends = [bit(i) for i in last]
        self.settled = np.zeros(words, dtype=np.uint64)  # bits that stay as they are, and lead nowhere else
        for i in anything.intersection(last):
            word, mask = bit(i)
            self.settled[word] |= mask

    def matches(self, urls: list[bytes]) -> np.ndarray:
        """For each URL and glob, whether the whole URL matches it.

        URLs are read a few characters at a time. One whose rules have all failed or
        reached their closing `**` is read no further, however long it is.
        """
        lengths = np.array([len(url) for url in urls], dtype=np.int64)
        state = np.tile(self.begin, (len(urls), 1))
        open_ = np.flatnonzero(lengths)
        for start in range(0, int(lengths.max(initial=0)), PIECE):
            open_ = open_[(lengths[open_] > start) & (state[open_] & ~self.settled).any(axis=1)]
            if not len(open_):
                break
            text = np.frombuffer(b"".join(urls[i][start : start + PIECE].ljust(PIECE, b"\0") for i in open_), dtype=np.uint8).reshape(-1, PIECE)
            now = state[open_]
            for at in range(int(min(PIECE, lengths[open_].max() - start))):
                shifted = now << np.uint64(1)
                shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
                after = (shifted & self.take[text[:, at]]) | (now & self.stay[text[:, at]])
                now = np.where((lengths[open_] > start + at)[:, None], after, now)
            state[open_] = now
        return np.stack([(state[:, word] & mask) != 0 for word, mask in self.ends], axis=1)


def longest_match(url: Column, globs: list[str], priority: list[int]) -> Column:
    """Index of the glob with the highest priority that a canonical URL matches, the
    first of equals, or -1."""
    order = sorted(range(len(globs)), key=lambda i: -priority[i])
    sorted_globs = [globs[i] for i in order]

    @F.pandas_udf("int")
    def match(urls: pd.Series) -> pd.Series:
        automaton, best = GlobAutomaton(sorted_globs), np.full(len(urls), -1)
        texts = [u.encode() for u in urls]
        if texts:
            found = automaton.matches(texts)
            best = np.where(found.any(axis=1), np.array(order)[found.argmax(axis=1)], -1)
        return pd.Series(best)

    return match(url)


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, spam_hosts: tuple[str, ...] = SPAM_HOSTS,
                id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule (the longest that fits, or null) and
    verdict: the rule's, else `block` for a spam host and `allow` for the rest.

    The host is lower-cased; query and fragment are cut off. URLs that are null or have
    no `://` have an empty host and path and are allowed. URLs may be of any length. Repeated
    rows are judged alike and all stay; other columns are ignored.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url_column), parts, i), F.lit(""))
    rows = pages.select(F.col(id_column).alias("page_id"),
                        F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
                        part(2).alias("path"))
    globs = [r.glob for r in rules] + [*spam_hosts]
    priority = [len(r.name) for r in rules] + [0] * len(spam_hosts)
    best = longest_match(F.concat(F.lit("."), "host", "path"), globs, priority)
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("best"))
    return rows.withColumn("best", best).select(
        "page_id", "host", "path", pick([r.name for r in rules] + [None] * len(spam_hosts)).alias("rule"),
        F.coalesce(pick([r.verdict for r in rules] + ["block"] * len(spam_hosts)), F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return filter_urls(read_table(spark, source_dir, "pages"))
