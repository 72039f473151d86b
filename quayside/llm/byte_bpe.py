"""Byte-level BPE encoding and decoding over Arrow batches.

The tokenizers library works on characters, so every byte is mapped to a
printable character first. Its merges are derived from the rank file: two
neighbours merge when their joined bytes have a rank, lowest rank first. A
text is cut into words with their leading space and runs of white space; the
split pattern never matches across these borders. Decoding looks every id's
bytes up and joins them, so characters split over several ids come back whole.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm.pieces import Encoded, PieceEncoder, byte_characters, model_encoder, piece_lists
from quayside.llm.tables import parts_of, ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that each of two caches of a worker holds, some 150 bytes each.
KNOWN_PIECES = 100_000
WORD_OR_GAP = re.compile(r" ?[^ \t\n\r]+|[ \t\n\r]+(?![^ \t\n\r])|[ \t\n\r]+")


def read_ranks(path: str) -> list[bytes]:
    """Token bytes in rank order from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


def words_and_gaps(texts: pa.StringArray) -> pa.ListArray:
    """Cut texts where the split pattern always has a border: before every
    space, unless it follows another space or ends a text."""
    if pc.any(pc.match_substring_regex(texts, "  |\\x00| $")).as_py():
        return piece_lists([WORD_OR_GAP.findall(t) for t in texts.to_pylist()])
    return pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")


class ByteBPE:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        import regex
        from tokenizers import models

        self.tokens = read_ranks(path)
        shown = byte_characters()
        show = lambda token: "".join(shown[b] for b in token)
        known = set(self.tokens)
        merges = [(show(t[:i]), show(t[i:])) for t in self.tokens for i in range(1, len(t))
                  if t[:i] in known and t[i:] in known]
        model = models.BPE({show(t): i for i, t in enumerate(self.tokens)}, merges, ignore_merges=True)
        parts, find = PieceEncoder(model_encoder(model), KNOWN_PIECES), regex.compile(PATTERN).findall
        self.encoder = PieceEncoder(lambda words: parts.encode(piece_lists([find(w) for w in words])), KNOWN_PIECES)
        self.bytes = _Table(self.tokens)
        self.decimals = _Table([b"%d," % i for i in range(len(self.tokens))])

    def encode(self, texts: pa.StringArray) -> Encoded:
        """All ids in a row, and the borders of the texts."""
        return self.encoder.encode(words_and_gaps(pc.fill_null(texts, "")))

    def decode(self, ids: np.ndarray, borders: np.ndarray) -> list[bytes]:
        return self.bytes.joined(ids, borders)


class _Table:
    """Byte strings by number, joined for runs of numbers."""

    def __init__(self, entries: list[bytes]):
        self.entries = pa.array(entries, pa.large_binary())
        self.lengths = np.array([len(e) for e in entries])

    def joined(self, ids: np.ndarray, borders: np.ndarray) -> list[bytes]:
        data = self.entries.take(pa.array(ids)).buffers()[2] if len(ids) else None
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])[borders]
        return [data[a:b].to_pybytes() if b > a else b"" for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


@cache
def load(path: str) -> ByteBPE:
    return ByteBPE(path)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every document.

    ``decoded`` is the UTF-8 text that the ids stand for, as bytes. Null texts
    count as empty; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(ranks)
        for batch in parts_of(batches, 250):
            ids, borders = codec.encode(batch["text"])
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(ids.astype(np.int32))),
                "decoded": pa.array(codec.decode(ids, borders), pa.binary())})

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")


def encoding_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded bytes)."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, sha = load(ranks), lambda data: hashlib.sha256(data).hexdigest()
        for batch in parts_of(batches, 250):
            ids, borders = codec.encode(batch["text"])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(borders)),
                "ids_sha256": pa.array([sha(d[:-1]) for d in codec.decimals.joined(ids, borders)]),
                "decoded_sha256": pa.array([sha(d) for d in codec.decode(ids, borders)])})

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
