"""Small tables of made-up documents, and plain versions of what jobs compute over them."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

#: Beside the documents' own columns, some whose names the jobs use for results.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size string, shard string, "
          "marks string, page string, copies string, n_words string, score string")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(count: int, seed: int) -> str:
    """Invented words in sentences and lines."""
    pick = random.Random(seed)
    made = ["".join(pick.choice(["ba", "né", "ti", "so", "ru", "ka"]) for _ in range(pick.randint(1, 4))) for _ in range(count)]
    return "".join(word + (".\n" if i % 12 == 11 else " ") for i, word in enumerate(made))


def changed(text: str, every: int) -> str:
    """The text with every so-many-th word replaced."""
    return " ".join("other" if i % every == every - 1 else word for i, word in enumerate(words(text)))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, and rows without text or id."""
    base, other = prose(300, 1), prose(200, 2)
    passage = prose(70, 3)
    return [
        (1, base), (2, base), (2, base), (3, changed(base, 60)), (4, changed(base, 20)), (5, None), (6, ""), (7, " \t\n "),
        (8, "one two"), (9, "ONE two"), (10, "one two three four five"), (11, other + passage), (12, passage + prose(90, 4)),
        (13, passage.upper()), (14, "x " * 400), (15, prose(20_000, 5)), (16, "\x00 　 naïve 😀 " + other), (None, base), (None, None),
        (0, prose(60, 6) + "\r\n\x0b\x0c" + passage[:200]), (17, "a" * 50_000)]


def frame(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    sources = ["b", "a", None]
    return spark.createDataFrame([(i, text, None, sources[n % 3], None if text is None else len(text), "s", "s", "m", "p", "c", "n", "s")
                                  for n, (i, text) in enumerate(texts)], SCHEMA)
