"""Vectors as short codes: each part of a vector stands as the number of its nearest entry.

Vectors become whole numbers and are cut into parts of equal length, each with a codebook
of its own. The codebooks are fitted to all vectors by rounds of assignment and averaging.
Blocks of vectors are kept as metric trees, one for each part, built and stored once. A
round passes the codebooks down the trees, where most balls answer with cached sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.llm import balls
from panelyze.llm.storage import stored
from panelyze.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256  # steps between 0 and 1
LARGEST = 1 << 24  # steps; keeps squared distances exact
BLOCK = 4096  # vectors that share trees
SALTS = 32  # parts into which the rows of one label are dealt
FIELDS = {"order": "int", "points": "long", "start": "int", "end": "int", "left": "int", "right": "int", "radius": "double", "sums": "long"}


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """vec_id, label and `steps`, the vector in whole steps, rounded down. Drops rows whose
    vector is null or has a null or non-finite component."""
    steps = F.transform(vector_column, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_column).isNotNull() & finite).select(
        F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), steps.alias("steps"))


def part_trees(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """One row for each block of vectors: their ids and labels, and a tree for each part.
    All vectors must have the same length."""
    label = vectors.schema["label"].dataType.simpleString()
    tree = ",".join(f"{name}:array<{kind}>" for name, kind in FIELDS.items())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                steps = rows["steps"].flatten().to_numpy().reshape(rows.num_rows, -1)
                trees = [vars(balls.grow(part)) for part in np.split(steps, parts, axis=1)]
                fields = []
                for name, kind in FIELDS.items():
                    values = [tree[name].ravel() for tree in trees]
                    bounds = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
                    kind = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}[kind]
                    fields.append(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(values)).cast(kind)))
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.record_batch({"vec_ids": one(rows["vec_id"]), "labels": one(rows["label"]),
                                       "trees": one(pa.StructArray.from_arrays(fields, list(FIELDS)))})

    return vectors.select("vec_id", "label", "steps").mapInArrow(
        build, f"vec_ids array<long>, labels array<{label}>, trees array<struct<{tree}>>")


def _trees(batch: pa.RecordBatch, row: int) -> list[balls.Tree]:
    """The trees in one row of a batch."""
    found = batch["trees"][row].values
    trees = [{name: found.field(name)[part].values.to_numpy() for name in FIELDS} for part in range(len(found))]
    for tree in trees:
        tree["points"], tree["sums"] = tree["points"].reshape(len(tree["order"]), -1), tree["sums"].reshape(len(tree["start"]), -1)
    return [balls.Tree(**tree) for tree in trees]


def fit_codebooks(trees: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after so many rounds. In each, an entry becomes
    the average of its parts, rounded down; one that no part is nearest to stays. Only
    sums for each entry reach the driver."""
    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            count, sums = np.zeros(books.shape[:2], dtype=np.int64), np.zeros_like(books)
            for batch in batches:
                for row in range(batch.num_rows):
                    for part, tree in enumerate(_trees(batch, row)):
                        more, sum_ = balls.totals(tree, books[part])
                        count[part] += more
                        sums[part] += sum_
            place = np.flatnonzero(np.repeat(count.ravel() > 0, books.shape[2]))
            yield pa.record_batch({"place": place, "count": np.repeat(count.ravel(), books.shape[2])[place], "sum": sums.ravel()[place]})

        found = trees.select("trees").mapInArrow(add_up, "place long, count long, sum long")
        codebooks = codebooks.copy()
        for place, total, count in found.groupBy("place").agg(F.sum("sum"), F.sum("count")).collect():
            codebooks.ravel()[place] = total // count
    return codebooks


def encode_vectors(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits for each part) and error, the squared distance
    between a vector and the entries that stand for it."""
    label = trees.schema["labels"].dataType.elementType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, away = zip(*map(balls.assign, _trees(batch, row), codebooks), strict=True)
                text, width = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex(), 2 * len(codes)
                yield pa.record_batch({"vec_id": batch["vec_ids"][row].values, "label": batch["labels"][row].values,
                                       "code": [text[at : at + width] for at in range(0, len(text), width)], "error": sum(away)})

    return trees.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add the error of all rows with the same label, null being one. The rows of a label
    are dealt to many tasks."""
    key, salt = F.struct("label", "_salt"), F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)).cast("int")
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).select(key.alias("_key"), "label_error")
    return codes.withColumn("_salt", salt).withColumn("_key", key).join(sums, "_key").drop("_key", "_salt")


def compress(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (vec_id, label, code, error), and the codebooks they refer to.

    Codebooks start as the vectors with the smallest ids, at most 256. Rows without an id
    come last there, rows that share one are ordered by their vector, and each has a row
    in the result. Shorter vectors are filled up with zeros, and so are all if their
    length is no multiple of `parts`. Components beyond 65,536 count as that. Other
    columns are ignored, and an empty table gives no rows.
    """
    whole = whole_vectors(vectors, id_column, vector_column, label_column)
    length = whole.agg(F.max(F.size("steps"))).first()[0] or 1
    length += -length % parts
    whole = whole.withColumn("steps", F.concat("steps", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("steps"))))
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "steps").limit(entries).select("steps").collect()
    codebooks = np.array([row.steps for row in first], dtype=np.int64).reshape(-1, parts, length // parts).swapaxes(0, 1)
    trees = stored(part_trees(whole, parts), "part-trees")
    codebooks = fit_codebooks(trees, np.ascontiguousarray(codebooks), rounds)
    return encode_vectors(trees, codebooks), codebooks


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compress all embeddings and report the error of each and of each label."""
    codes, codebooks = compress(read_table(spark, source_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_label_error(stored(codes, "vector-codes")).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
