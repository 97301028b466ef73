"""Token files: exact round trips, and the ids that the tokenizer gives whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from samples import frame, odd_texts, prose
from tokenizers import Tokenizer

from panelyze.llm import planes

SPACES = ["", " ", "  ", " a", "a ", "a  b", "a \n b", "a\n b", "a\n\n b ", "a　 b", "a 　b", "a\x0b c\x85 d  e", "\n", " \n", "it's  'tis we'll",
          "x" * 3000 + " y", "\x00 \x00", "<|endoftext|> and <|endoftext|>", "é è  ê\r\n ë", "1 22  333 4,5", "tab\tand \ttab", "\x1c \x1d a"]


@pytest.fixture(scope="module")
def whole_texts():
    """Ids of whole texts, each encoded by itself."""
    tokenizer = Tokenizer.from_str(planes.read_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_encoded_once_give_the_ids_of_whole_texts(whole_texts):
    texts = SPACES + [prose(500, 1), None, prose(500, 1) + "  end"]
    ids, counts = planes.encoder(planes.read_tokenizer()).encode(pa.array(texts))
    ends = np.cumsum(counts)
    assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends, strict=False)] == [whole_texts(text) for text in texts]
    ids, counts = planes.encoder(planes.read_tokenizer()).encode(pa.array(["a b", "c d", "e f"]).slice(1, 1))
    assert ids.tolist() == whole_texts("c d") and counts.tolist() == [len(ids)]


@pytest.mark.parametrize("bits", [8, 1])
def test_planes_give_their_block_back(bits):
    random = np.random.default_rng(4)
    for count in (1, 7, 8, 1000, planes.BLOCK):
        ids = random.integers(0, [50_257, 2**32][count % 2], count).astype(np.uint32)
        assert (planes.unpack(planes.pack(ids, bits), count) == ids).all()


@pytest.mark.parametrize("bits", [8, 1])
def test_documents_come_back_from_files_in_order(spark, monkeypatch, whole_texts, bits):
    monkeypatch.setattr(planes, "CHUNK", 2000)
    monkeypatch.setattr(planes, "BLOCK", 600)
    texts = odd_texts() + [(100 + n, text) for n, text in enumerate(SPACES)]
    chunks = planes.token_chunks(frame(spark, texts).repartition(4), planes.read_tokenizer(), bits=bits)
    rows = sorted(planes.read_documents(chunks.checkpoint()).collect(), key=lambda row: row.start)
    found = [(row.doc_id, np.frombuffer(row.ids, dtype="<u4").tolist()) for row in rows]
    assert [row.start for row in rows] == [0, *np.cumsum([len(ids) for _, ids in found])[:-1]]
    assert [doc for doc, _ in found] == sorted((doc for doc, _ in texts), key=lambda doc: (doc is not None, doc or 0))
    key = lambda item: (item[0] or -1, item[1])
    assert sorted(found, key=key) == sorted(((doc, whole_texts(text) + [planes.END]) for doc, text in texts), key=key)


def test_empty_table_has_no_files(spark):
    assert planes.read_documents(planes.token_chunks(frame(spark, odd_texts()).limit(0), planes.read_tokenizer())).count() == 0
