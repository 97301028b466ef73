"""Files of token ids: bit or byte planes of id blocks, compressed, with a chunk index.

The ids of all documents stand one after another in the order of doc_id. A chunk holds
the ids of whole documents. They are cut into blocks of fixed size, and each block is
transposed: the lowest bytes (or bits) of its ids come first, then the next ones. Such a
plane holds like with like and compresses far better than ids do. The files are Parquet,
so they can lie in any store that Spark reaches. Every column but `blocks` is the index:
it names the documents of a chunk and their places, and is read without the ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelyze.llm.storage import stored
from panelyze.llm.words import slices
from panelyze.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END = 0  # the id that closes each document
CHUNK = 1 << 18  # ids after which a chunk is written; a longer document has its own
BLOCK = 1 << 15  # ids that are transposed together
LEVEL = 3  # of zstandard
TOGETHER = 5000  # words that the tokenizer gets as one text
TEXTS = 1 << 24  # bytes of text that a task encodes at once
WHITE = r"[\t\n\v\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
CHUNKS = "slice int, first long, doc_ids array<long>, lengths array<long>, blocks array<array<binary>>"


def pack(ids: np.ndarray, bits: int = 8) -> list[bytes]:
    """The compressed planes of one block: 4 byte planes, or 32 bit planes for `bits` 1."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = rows.T if bits == 8 else np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1)
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    return [compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def unpack(planes: list[bytes], count: int) -> np.ndarray:
    """The `count` ids of a block; the number of planes tells their kind."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(expand(plane), dtype=np.uint8) for plane in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class Encoder:
    """Encodes many texts at once, each different word once.

    A byte-level vocabulary never joins a character with the space after it, so the ids
    of a text are those of its parts, cut before each space. Texts in which white space
    stands before a space are encoded whole.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)  # bytes of each token
        for token, number in vocabulary.items():
            self.sizes[number] = len(token)  # one character stands for each byte

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype="<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of each text's ids."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, f"{WHITE} ")
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words, bounds = parts.flatten().dictionary_encode(), parts.offsets.to_numpy() - parts.offsets[0].as_py()
        heads = pc.if_else(whole, texts, words.cast(texts.type).take(pa.array(bounds[:-1])))  # no space stands before these
        # Words are encoded many together, and their ids told apart by the bytes they stand
        # for. Only words that end in white space would mix with the next one.
        alone = pc.match_substring_regex(words.dictionary, f"^$|{WHITE}$")
        joined = words.dictionary.filter(pc.invert(alone))
        names = joined.to_pylist()
        runs = self._ids([" " + " ".join(names[at : at + TOGETHER]) for at in range(0, len(names), TOGETHER)])
        single = self._ids([" " + word for word in words.dictionary.filter(alone).to_pylist()] + heads.to_pylist())
        run = np.concatenate([*runs, np.zeros(0, dtype="<u4")])
        ends = np.searchsorted(np.cumsum(self.sizes[run]), np.cumsum(pc.binary_length(joined).to_numpy().astype(np.int64) + 1)) + 1
        starts = np.concatenate([[0], ends, len(run) + np.cumsum([len(ids) for ids in single])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(starts, np.concatenate([run, *single]))
        alone = alone.to_numpy(zero_copy_only=False)
        at = np.where(alone, len(names) + np.cumsum(alone) - 1, np.cumsum(~alone) - 1)[words.indices.to_numpy()]
        at[bounds[:-1]] = len(alone) + np.arange(len(heads))
        before = np.concatenate([[0], np.cumsum(np.diff(starts)[at])])
        return lists.take(pa.array(at)).flatten().to_numpy(), np.diff(before[bounds])


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """The encoder of a task's Python process, kept between tasks."""
    return Encoder(tokenizer)


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def token_chunks(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                 bits: int = 8) -> DataFrame:
    """Rows of token files: the ids of every whole text, each closed by END, in chunks.

    Slices follow each other in the order of ids, rows without an id first; rows that
    share an id are ordered by a hash of their text. Within a slice, `first` is the place
    of a chunk's first id. Null texts count as empty; other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def row(number: int, first: int, docs: list, lengths: list, ids: list) -> pa.RecordBatch:
        held = np.concatenate(ids)
        blocks = [pack(held[at : at + BLOCK], bits) for at in range(0, len(held), BLOCK)]
        kinds = {"slice": pa.int32(), "first": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
                 "blocks": pa.list_(pa.list_(pa.binary()))}
        values = (number, first, [d for part in docs for d in part], np.concatenate(lengths).tolist(), blocks)
        return pa.record_batch([pa.array([value], kind) for value, kind in zip(values, kinds.values(), strict=True)], list(kinds))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first, docs, lengths, ids = encoder(sent.value).encode, 0, [], [], []
        number = 0
        for batch in slices(batches, "text", TEXTS):
            number = batch["slice"][0].as_py()
            found, counts = encode(batch["text"])
            ends = np.cumsum(counts)
            closed = np.insert(found, ends, END)
            start, bounds = 0, np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            while start < len(counts):
                room = CHUNK - sum(map(len, ids))
                end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + room, "right")) - 1)
                docs.append(batch["doc_id"][start:end].to_pylist())
                lengths.append(counts[start:end] + 1)
                ids.append(closed[bounds[start] : bounds[end]])
                start = end
                if start < len(counts) or sum(map(len, ids)) >= CHUNK:
                    yield row(number, first, docs, lengths, ids)
                    first += sum(map(len, ids))
                    docs, lengths, ids = [], [], []
        if ids:
            yield row(number, first, docs, lengths, ids)

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("slice", F.spark_partition_id()).mapInArrow(write, CHUNKS)


def read_documents(chunks: DataFrame) -> DataFrame:
    """One row per document of token files: doc_id, start (ids of all documents before
    it) and ids, its ids as packed little-endian 32-bit integers."""
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = chunks.groupBy("slice").agg(F.sum(length).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each task that wrote the files, so this side is always small.
    offsets = F.broadcast(totals.select("slice", F.coalesce(before, F.lit(0)).alias("offset")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in range(batch.num_rows):
                docs, lengths = batch["doc_ids"][chunk].values, batch["lengths"][chunk].values.to_numpy()
                ends = np.cumsum(lengths)
                left, blocks = int(ends[-1]), batch["blocks"][chunk].as_py()
                ids = np.concatenate([unpack(planes, min(BLOCK, left - at * BLOCK)) for at, planes in enumerate(blocks)])
                bounds = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64))
                packed = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, bounds, pa.py_buffer(ids)])
                starts = batch["start"][chunk].as_py() + ends - lengths
                yield pa.record_batch({"doc_id": docs, "start": pa.array(starts), "ids": packed.cast(pa.binary())})

    placed = chunks.join(offsets, "slice").withColumn("start", F.col("offset") + F.col("first"))
    return placed.select("start", "doc_ids", "lengths", "blocks").mapInArrow(read, "doc_id long, start long, ids binary")


def token_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back, and return each document's
    place, its number of ids and their checksum."""
    chunks = stored(token_chunks(read_table(spark, source_dir, "documents"), read_tokenizer()), "token-files")
    return read_documents(chunks).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                         F.crc32("ids").alias("ids_crc32"))
