"""Join of documents whose sets of five-word shingles have a Jaccard similarity of 0.8.

Shingles are hashed into groups, and a document's counts by group are a point. Two sets
share at most the sum of the smaller count in each group, so boxes around points bound how
much any of their documents can share. The points form an R-tree whose upper levels are
spread over the cluster:

* Documents with equal sets are one point.
* Points are packed into pages of bounded size. Points that agree on a few smallest
  hashes (see BANDS) go to the same pages, which keeps boxes tight, and only pages with
  such points in common are compared.
* A task takes two pages, packs their points into leaves, drops the pairs of leaves and
  then of points whose bound is too low, and verifies the others by their whole sets.

Linked documents are reported as connected components, so a task returns a star for every
group of copies that it finds, not all of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyze.llm.components import components
from panelyze.llm.lines import repeated_within
from panelyze.llm.storage import free_name, stored
from panelyze.llm.words import Words, mix, slices, words_of
from panelyze.sources.tables import read_table

SHINGLE = 5
GROUPS = 64
LEAF = 16  # points in a leaf
PAGE = 200_000  # shingles in a page, with at least LEAST for each point
LEAST = 400
#: Smallest hashes under 128 orders of all shingles are compared in 48 bands of 6. Two sets
#: with a similarity of 0.8 agree on no band in about 1 of 10**5 cases, with 0.85 in 1 of 10**8.
ORDERS, BANDS, ROWS = 128, 48, 6
_random = np.random.default_rng(8)
_ORDERS = _random.integers(1, 2**32, (ORDERS, 2), dtype=np.uint32) | np.uint32(1)
_BANDS = np.stack([_random.choice(ORDERS, ROWS, replace=False) for _ in range(BANDS)])


def shingles_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, and each text's first. A shorter text is one
    shingle as a whole; one without words has none."""
    hashes, first = words.runs(SHINGLE)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    owner = np.concatenate([np.repeat(np.arange(len(counts)), np.diff(first)), short])
    hashes = np.concatenate([hashes, words.whole()[short]])
    new = ~repeated_within(owner, hashes)[1]
    owner, hashes = owner[new], hashes[new]
    order = np.argsort(owner, kind="stable")
    return hashes[order], np.searchsorted(owner[order], np.arange(len(counts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, two order-free hashes of the set, and band keys of every text."""
    for batch in slices(batches, "text"):
        shingles, first = shingles_of(words_of(batch["text"], lower=True))
        filled = np.flatnonzero(np.diff(first))
        starts = first[:-1][filled]
        sums = np.zeros((2, len(batch)), dtype=np.uint64)
        keys = np.zeros((len(filled), BANDS), dtype=np.uint64)
        if len(filled):
            sums[:, filled] = [np.add.reduceat(mix(shingles + np.uint64(salt)), starts) for salt in (1, 2)]
            low = (shingles >> np.uint64(32)).astype(np.uint32)
            smallest = np.stack([np.minimum.reduceat((low ^ b) * a, starts) for a, b in _ORDERS], axis=1).astype(np.uint64)
            for row in range(ROWS):
                keys = mix(keys * np.uint64(3) + smallest[:, _BANDS[:, row]] + np.uint64(1))
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
        bounds = np.concatenate([[0], np.cumsum(np.diff(first) > 0)]).astype(np.int32) * BANDS
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_shingles": np.diff(first), "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
            "keys": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), keys.ravel().view(np.int64))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        shingles, first = shingles_of(words_of(batch["text"], lower=True))
        sets = [shingles[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
        yield pa.record_batch({"page": batch["page"], "doc_id": batch["doc_id"], "shingles": pa.array(sets, pa.binary())})


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Pack points into leaves by halving them along their widest side."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        part = open_.pop()
        if len(part) <= LEAF:
            done.append(part)
            continue
        side = np.argmax(np.ptp(points[part], axis=0))
        part = part[np.argsort(points[part, side], kind="stable")]
        open_ += [part[: len(part) // 2], part[len(part) // 2 :]]
    return done


def enough(shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether so many shared shingles make a similarity of 0.8; `sizes` adds both sets'."""
    return 100 * shared >= 80 * (sizes - shared)


def possible_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which points of two pages may be similar, by the bound on leaves and then on points.
    Rows of `left` and `right` are counts by group."""
    possible = np.zeros((len(left), len(right)), dtype=bool)
    trees = [leaves(left), leaves(right)]
    tops = [np.array([points[leaf].max(axis=0) for leaf in tree]) for points, tree in zip((left, right), trees, strict=True)]
    least = [np.array([points[leaf].sum(axis=1).min() for leaf in tree]) for points, tree in zip((left, right), trees, strict=True)]
    for i, leaf in enumerate(trees[0]):
        bound = np.minimum(tops[0][i], tops[1]).sum(axis=1)
        for j in np.flatnonzero(enough(bound, least[0][i] + least[1])):
            other = trees[1][j]
            shared = np.minimum(left[leaf][:, None], right[other]).sum(axis=2)
            possible[np.ix_(leaf, other)] = enough(shared, left[leaf].sum(axis=1)[:, None] + right[other].sum(axis=1))
    return possible


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set of one list shares with each of the other."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, len(common), 4096):
        part = common[start : start + 4096]
        rows = []
        for sets in (left, right):
            has = np.zeros((len(sets), len(part)), dtype=np.float32)
            values = np.concatenate(sets)
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[at] == values
            has[np.repeat(np.arange(len(sets)), list(map(len, sets)))[hit], at[hit]] = 1
            rows.append(has)
        shared += rows[0] @ rows[1].T
    return shared.astype(np.int64)


def _compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Links between the documents of two pages, or within one: each document and the
    smallest id that it reaches here."""
    members = rows["members"].combine_chunks()
    pages, points = np.repeat(rows["page"].to_numpy(), members.value_lengths().to_numpy()), members.flatten()
    ids = points.field("doc_id").to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in points.field("shingles").to_pylist()]
    points = np.stack([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets])
    left, right = (np.flatnonzero(pages == k.as_py()) for k in key)
    links = possible_pairs(points[left], points[right])
    rows_, columns = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
    if len(rows_):
        some = np.ix_(rows_, columns)
        shared = shared_counts([sets[left[i]] for i in rows_], [sets[right[i]] for i in columns])
        sizes = points.sum(axis=1)
        links[some] &= enough(shared, sizes[left[rows_]][:, None] + sizes[right[columns]])
    a, b = np.nonzero(links)
    a, b = left[a], right[b]
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        if (root == before).all():
            break
    linked = root != ids
    return pa.table({"a": ids[linked], "b": root[linked]})


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles (size of its set) and component_id, the
    smallest doc_id that it reaches by links.

    A-Z count as a-z. Texts without words, null ones included, are linked with nothing.
    Rows that share an id are one document for the links. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"), "similar-sets")
    same = ["n_shingles", "set_a", "set_b"]
    points = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("point"), F.first("keys").alias("keys")), "similar-points")

    keyed = points.select("point", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("point").alias("home"), F.max("point").alias("last")).where("home < last").drop("last")
    meetings = stored(keyed.join(shared, "key"), "similar-keys")
    homes = meetings.groupBy("point").agg(F.min("home").alias("home"), F.greatest(F.first("n_shingles"), F.lit(LEAST)).alias("weight"))
    parts = homes.groupBy("home").agg(F.ceil(F.sum("weight") / PAGE).alias("parts"))
    page = F.xxhash64("home", F.pmod(F.xxhash64("point"), F.col("parts"))).alias("page")
    paged = stored(homes.join(parts, "home").select("point", page), "similar-pages")

    met = meetings.join(paged, "point").select("key", "page").distinct()
    across = met.withColumnRenamed("page", "left").join(met.withColumnRenamed("page", "right"), "key").where("left < right")
    pairs = across.select("left", "right").union(paged.select("page", "page")).distinct()
    # The points grow with the corpus, so their list is merged with the texts and never sent to all machines.
    sets = texts.join(paged.withColumnRenamed("point", "doc_id").hint("merge"), "doc_id").select("page", "doc_id", "text").mapInArrow(
        _sets, "page long, doc_id long, shingles binary")
    pages = stored(sets.groupBy("page").agg(F.collect_list(F.struct("doc_id", "shingles")).alias("members")), "similar-shingles")
    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("page"))
    links = sides.join(pages, "page").groupBy("left", "right").applyInArrow(_compare, "a long, b long")

    found = stored(components(links), "similar-components")
    groups = points.drop("keys").join(found, F.col("point") == F.col("node"), "left").select(
        *same, F.coalesce("component", "point").alias("component_id"))
    return signed.drop("keys").join(stored(groups, "similar-groups"), same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, groups: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each group, with all its columns. Of rows that
    share an id one stays; rows without an id all stay."""
    other, again = free_name(documents, "_other_id"), free_name(documents, "_again")
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(other))
    rest = documents.join(others, F.col(id_column) == F.col(other), "left_anti")
    number = F.row_number().over(Window.partitionBy(id_column).orderBy(id_column))
    return rest.withColumn(again, number).where(F.col(id_column).isNull() | (F.col(again) == 1)).drop(again)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents by similarity."""
    return similar_groups(read_table(spark, source_dir, "documents"))
