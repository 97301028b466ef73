"""Assignment of documents to shards by jump consistent hashing.

The shard follows from a document's key and the number of shards alone, with no
ring table to keep. When a shard is appended, only the documents that it takes
over move, about one in n + 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.llm.numbering import numbered
from panelyze.sources.tables import read_table

SHARDS = 8
CELLS = 4096  # parts in which the rows of one shard are numbered


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard, from 0 to shards - 1, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.float64)
    while (moving := jump < shards).any():
        shard[moving] = jump[moving].astype(np.int64)
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state >> np.uint64(33)).astype(np.float64) + 1.0)
        jump = np.where(moving, np.floor((shard + 1) * step), jump)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a long column that spreads evenly, such as a hash."""

    @F.pandas_udf("int")
    def of(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(dtype=np.int64), shards))

    return of(key)


def assign_shards(documents: DataFrame, shards: int = SHARDS, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32,
    law (`key`), shard, slot (its place in the shard, from 0 without gaps) and
    grown_shard (its shard once there is one more).

    Null texts count as empty. Rows that share an id, or have none, share a shard but
    have slots of their own. Other columns of the input are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    key = F.xxhash64("doc_id")
    placed = rows.select("*", shard_of(key, shards).alias("shard"), shard_of(key, shards + 1).alias("grown_shard"),
                         F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS)).alias("cell"))
    slots = numbered(placed, "shard", "cell", [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in one of eight shards."""
    return assign_shards(read_table(spark, source_dir, "documents"))
