"""Token files and byte-level BPE against the libraries' own encoding."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from quayside.llm import byte_bpe, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
# Made up: odd spacing, control strings, combining marks and split characters.
TEXTS = [None, "", " ", "a", "It's  so\n\n good ", "x\n y\t\tz \n", "日本語 \U0001f600\U0001f600", "é ΣΣ İ",
         "<|endoftext|> a<|startoftext|>b", "a\x00b c", "word " * 3000, "same row", "same row"]


def _library() -> tiktoken.Encoding:
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(RANKS))}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_ids_equal_the_library_and_decode_back():
    codec, library, rng = byte_bpe.load(RANKS), _library(), random.Random(4)
    letters = "aab  \t\n\r\x0b\x85\xa0'sstle1²éü日本\U0001f600.-#Σ"
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(3000)]
    for text in texts:
        ids, borders = codec.encode(pa.array([text], pa.string()))
        assert ids.tolist() == library.encode_ordinary(text), repr(text)
        assert codec.decode(ids, borders) == [text.encode()]


def test_byte_digests(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    library = _library()
    for row in byte_bpe.encoding_digests(docs, RANKS).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_token_table_keeps_order_and_ids(spark, tmp_path):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, "again", "extra"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, WORDS)
    read = sorted(token_files.with_checksum(token_files.read_tokens(spark, path)).collect(), key=lambda r: r["start"])
    tokenizer, place = Tokenizer.from_file(WORDS), 0
    want: dict[int | None, set[tuple[int, int]]] = {}
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.setdefault(doc_id, set()).add((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    for row in read:
        assert row["start"] == place
        assert (row["n_tokens"], row["ids_crc32"]) in want[row["doc_id"]]
        place += row["n_tokens"]
    assert [r["doc_id"] for r in read] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    assert len(read) == len(rows)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encoding_digests(none, RANKS).count() == 0
    token_files.write_tokens(none, str(tmp_path / "none"), WORDS)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
