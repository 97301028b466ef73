"""Byte-level BPE: texts to token ids and back.

The ranks of a vocabulary file become a sentencepiece BPE model written directly,
without training: each token's bytes stand as printable characters, its score is its
negative rank, and the text is not normalised. Sentencepiece then merges the best pair
first, just as the ranks ask. Texts are cut by the vocabulary's split pattern before.
"""

from __future__ import annotations

import base64
import itertools
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.llm.words import slices
from panelyze.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 400_000  # pre-tokens whose ids a task keeps at hand


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is one, else one past 255."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = itertools.count(256)
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field."""
    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece i is token i; the unknown piece
    that such a model must have comes after them."""
    normal, unknown, bpe = 1, 2, 2
    characters = byte_characters()
    pieces = [_field(1, _field(1, "".join(characters[b] for b in token).encode()) + _field(2, float(-rank)) + _field(3, normal))
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(2, _field(3, bpe) + _field(40, len(tokens)))
    plain = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + trainer + plain


class Codec:
    """Encodes and decodes with one vocabulary, whose ranks run from 0 without gaps."""

    def __init__(self, vocabulary: bytes):
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.tokens = [ranks[i] for i in range(len(ranks))]
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self.split = regex.compile(SPLIT).findall
        self.characters = dict(enumerate(byte_characters()))
        self.ids: dict[str, bytes] = {}  # packed, so that a text's ids are joined at once

    def encode(self, text: str) -> np.ndarray:
        parts = self.split(text)
        new = set(parts).difference(self.ids)
        mapped = [part.encode().decode("latin-1").translate(self.characters) for part in new]
        for part, ids in zip(new, self.model.encode(mapped, num_threads=1), strict=True):
            self.ids[part] = struct.pack(f"={len(ids)}i", *ids)
        packed = b"".join(map(self.ids.__getitem__, parts))
        if len(self.ids) > REMEMBERED:  # frequent pre-tokens came early and stay
            for part in new:
                del self.ids[part]
        return np.frombuffer(packed, dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def codec(vocabulary: bytes) -> Codec:
    """The codec of a task's Python process, kept between tasks."""
    return Codec(vocabulary)


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file in `folder`, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, vocabulary: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id and ids, the token ids of its whole text. Null and
    empty texts have no ids; other columns are ignored."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = codec(sent.value).encode
        for batch in slices(batches, "text"):
            lists = [of(text or "") for text in batch["text"].to_pylist()]
            bounds = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(bounds, np.concatenate(lists))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add `bytes` to rows of doc_id and ids: the UTF-8 text that the ids stand for."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = codec(sent.value).decode
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids, ends = rows["ids"].flatten().to_numpy(), np.cumsum(rows["ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                texts = [of(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
                yield rows.append_column("bytes", pa.array(texts, pa.binary()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, bytes binary")


def token_digests(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of the ids and of the text decoded from them."""
    decoded = decode_ids(encode_texts(documents, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode it again and digest both."""
    return token_digests(read_table(spark, source_dir, "documents"), read_vocabulary())
