"""A Merkle tree over a table's rows, with a proof for every row.

The rows of each group are leaves, ranked by id. A node covers an interval of leaf ranks,
which alone names it: its parent covers the aligned interval of twice that length, and
the parent's interval without the node's own is its sibling's. So no tree is walked.
Nodes lie in buckets of a few levels, and a row finds its ancestors and their siblings
by one join with the bucket whose interval contains it. The roots of the groups are the
leaves of one more tree, whose root stands for the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyze.llm.storage import stored
from panelyze.operators.layout import range_slices
from panelyze.sources.tables import read_table

LEVELS = 4  # of the tree in one bucket
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, as lowercase hex text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its text; null as `-`."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add `rank`, each row's place in its group by `order` from 0, and `leaves`, the rows
    of the group. Rows are sorted in slices, so a group of any size takes many tasks."""
    keys = [F.col(name).asc_nulls_first() for name in (group, *order)]
    sliced = range_slices(rows.withColumn("_at", F.struct(group)), keys)
    sizes = sliced.groupBy("_at", "_slice").agg(F.count("*").alias("_rows"))
    whole = Window.partitionBy("_at")
    before = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("_at", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
                          F.sum("_rows").over(whole).alias("leaves"))
    within = F.row_number().over(Window.partitionBy("_at", "_slice").orderBy(*keys[1:])) - 1
    return sliced.withColumn("_within", within).join(places, ["_at", "_slice"]).select(
        *rows.columns, (F.col("_offset") + F.col("_within")).alias("rank"), "leaves")


def _parents(nodes: str) -> Column:
    """The digests one level above a list of nodes; a last one without a partner is hashed alone."""
    pairs = F.sequence(F.lit(0), ((F.size(nodes) + 1) / 2).cast("int") - 1)
    return F.transform(pairs, lambda i: digest(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))


def _bucket(nodes: DataFrame, level: int) -> DataFrame:
    """Gather nodes of `level` (tree, leaves, lo, digest) in buckets with their ancestors.

    A bucket has `lo`, the first leaf rank that it covers, and in `nodes` one list of
    digests for each of its levels, by rank. `top` is the node that covers all of it. A
    group whose tree is complete below passes its root upwards unchanged.
    """
    span = 1 << (level + LEVELS)
    buckets = nodes.groupBy("tree", (F.col("lo") - F.col("lo") % span).alias("lo")).agg(
        F.first("leaves").alias("leaves"), F.array_sort(F.collect_list(F.struct("lo", "digest"))).alias("_found"))
    buckets = buckets.withColumn("_0", F.col("_found.digest")).drop("_found")
    for step in range(1, LEVELS + 1):
        below = f"_{step - 1}"
        grows = F.col("leaves") > 1 << (level + step - 1)  # more than one node is left below
        buckets = buckets.withColumn(f"_{step}", F.when(grows, _parents(below)).otherwise(F.col(below)))
    return buckets.select("tree", "lo", "leaves", F.array(*[f"_{step}" for step in range(LEVELS)]).alias("nodes"),
                          F.get(f"_{LEVELS}", F.lit(0)).alias("top"))


def _siblings(level: int) -> Column:
    """What stands before and after a node when it is hashed, from `level` to the top of
    its bucket; `lo` is the first rank that the node covers, `_lo` that of the bucket."""
    steps = []
    for step in range(LEVELS):
        length = 1 << (level + step)
        own = F.col("lo") - F.col("lo") % length
        parent = F.col("lo") - F.col("lo") % (2 * length)
        other = 2 * parent + length - own  # where the parent's interval goes on without the node's
        sibling = F.coalesce(F.get(F.col("nodes")[step], ((other - F.col("_lo")) / length).cast("int")), F.lit(""))
        steps.append(F.when(F.col("leaves") > length, F.struct(
            F.when(other < own, sibling).otherwise("").alias("before"), F.when(other > own, sibling).otherwise("").alias("after"))))
    return F.array_compact(F.array(*steps))


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The buckets of all trees over `leaves` (tree, leaves, rank, digest), lowest levels
    first, and the root of each tree (tree, root)."""
    most = leaves.agg(F.max("leaves")).first()[0] or 1
    buckets, nodes = [], leaves.select("tree", "leaves", F.col("rank").alias("lo"), "digest")
    for level in range(0, max(1, (most - 1).bit_length()), LEVELS):
        buckets.append(stored(_bucket(nodes, level), "merkle"))
        nodes = buckets[-1].select("tree", "leaves", "lo", F.col("top").alias("digest"))
    return buckets, nodes.select("tree", F.col("digest").alias("root"))


def attach(leaves: DataFrame, buckets: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Add to leaves the siblings on their way up, and what `roots` holds for their tree.

    `roots` has a row per tree with `path`, the siblings from its root on. It is joined to
    the one bucket at the top of each tree and handed down from bucket to bucket, so no
    join has all rows of a tree under one key.
    """
    handed = [name for name in roots.columns if name not in ("tree", "path")]
    above = roots.withColumn("lo", F.lit(0).cast("long"))
    for number, bucket in reversed(list(enumerate(buckets))):
        level = number * LEVELS
        held = bucket.join(above, ["tree", "lo"]).select("tree", F.col("lo").alias("_lo"), "nodes", F.col("path").alias("_above"), *handed)
        below = buckets[number - 1].select("tree", "leaves", "lo") if number else leaves.withColumnRenamed("rank", "lo")
        inside = below.withColumn("_lo", F.col("lo") - F.col("lo") % (1 << (level + LEVELS)))
        above = inside.join(held, ["tree", "_lo"]).withColumn("path", F.concat(_siblings(level), "_above")).drop("nodes", "_above", "_lo")
    return above.withColumnRenamed("lo", "rank")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def manifest(rows: DataFrame, group: str, key: str, leaf: str, *others: str) -> DataFrame:
    """Columns `key`, `leaf`, `subroot`, `root`, `path` and `others` for every row.

    `leaf` holds each row's digest. Trees are binary; a last node without a partner is
    hashed alone. Rows without a group share a tree, which comes first, and rows without
    a key come first in theirs; rows that share a key are ordered by their digest. An
    empty table gives no rows.
    """
    ranks = ranked(rows.select(group, key, leaf, *others), group, [key, leaf])
    leaves = stored(ranks.withColumnsRenamed({leaf: "digest"}).withColumn("tree", F.struct(group)), "merkle")
    buckets, roots = grow(leaves)
    tops = stored(ranked(roots.select(F.lit(0).alias("_all"), F.col("tree").alias("_of"), "root"), "_all", ["_of"])
                  .select(F.struct("_all").alias("tree"), "rank", "leaves", F.col("root").alias("digest"), "_of"), "merkle")
    top_buckets, top = grow(tops)
    above = attach(tops, top_buckets, top.withColumn("path", F.array().cast("array<struct<before:string,after:string>>")))
    roots = above.select(F.col("_of").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return attach(leaves, buckets, roots).select(key, F.col("digest").alias(leaf), "subroot", "root", "path", *others)


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, one tree for each language, with a test of every
    proof: about one document in seven is changed first, and must not lead to the root."""
    docs = read_table(spark, source_dir, "documents")
    changed = (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 0) & F.col("n_chars").isNotNull()
    fields = [F.col(name) for name in FIELDS]
    tampered = [F.col(name) + 1 if name == "n_chars" else F.col(name) for name in FIELDS]
    rows = docs.select("lang", "doc_id", leaf_digest(fields).alias("leaf"), F.when(changed, leaf_digest(tampered)).alias("changed_leaf"))
    proofs = manifest(rows, "lang", "doc_id", "leaf", "changed_leaf")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    proofs = proofs.withColumn("folded_root", fold(F.coalesce("changed_leaf", "leaf"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
