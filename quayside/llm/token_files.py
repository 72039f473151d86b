"""Token files: encoded documents in ORC, in ascending document order.

ORC keeps the ids in run-length encoded integer streams, splits files into
stripes that are read in parallel, and prunes by its row indexes and by a
Bloom filter on the document ids. Documents are range-partitioned, so every
file holds one range; a document's position in the whole token stream is its
offset inside its file plus the ids of all files before it.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.pieces import Encoded, PieceEncoder, model_encoder, piece_lists
from quayside.llm.tables import parts_of, ship_package

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
TEXTS_AT_ONCE = 2_000


# The split pattern of lower-case word tokenizers; white space is dropped.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""


@cache
def word_encoder(path: str) -> PieceEncoder:
    """Encoder for a tokenizer file whose texts are composed (NFC), put in
    lower case and split by ``PATTERN``.

    Names of special tokens inside a word are left to the whole tokenizer.
    """
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    names = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    by_model = model_encoder(tokenizer.model, "</w>")
    find, find_lines = regex.compile(PATTERN).findall, regex.compile(PATTERN + r"|\n").findall

    def lowered(text: str) -> str:
        # a capital sigma has one lower-case form here, wherever it stands
        return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()

    def split(words: list[str]) -> pa.ListArray:
        whole = "\n".join(words)
        if any(n in whole for n in names):
            return piece_lists([[w] if any(n in w for n in names) else find(lowered(w)) for w in words])
        # one search for all words; the line feeds between them come back as pieces
        found = pa.array(find_lines(lowered(whole)), pa.string())
        border = pc.equal(found, "\n")
        ends = np.append(np.flatnonzero(border.to_numpy(zero_copy_only=False)), len(found)) - np.arange(len(words))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), found.filter(pc.invert(border)))

    def encode_parts(parts: list[str]) -> Encoded:
        whole = "\n".join(parts)
        if not any(n in whole for n in names):
            return by_model(parts)
        each = [tokenizer.encode(p, add_special_tokens=False).ids if any(n in p for n in names)
                else by_model([p])[0].tolist() for p in parts]
        return np.array([i for e in each for i in e], dtype=np.int32), np.cumsum([0, *map(len, each)])

    parts = PieceEncoder(encode_parts)
    return PieceEncoder(lambda words: parts.encode(split(words)))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``text`` of all documents and write one ORC table.

    ``tokenizer`` is a file of a word-level tokenizer that treats white space
    as a border only. ``end_id`` closes every document. Null texts count as
    empty, null ids sort first, and rows of equal id are ordered by text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in parts_of(batches, TEXTS_AT_ONCE):
            text = pc.replace_substring(pc.fill_null(batch["text"], ""), "\n", " ")
            ids, ends = encoder.encode(pc.split_pattern(text, " "))
            ids = np.insert(ids, ends[1:], end_id)
            ends = ends + np.arange(len(ends))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "part": pa.array(np.full(len(batch), part, dtype=np.int32)),
                "part_start": pa.array(done + ends[:-1]), "n_tokens": pa.array(np.diff(ends)),
                "ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))})
            done += int(ends[-1])

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("__text"))
    rows.repartitionByRange("doc_id", "__text").sortWithinPartitions("doc_id", "__text").drop("__text").mapInArrow(
        encode, FILE_SCHEMA).write.option("orc.bloom.filter.columns", "doc_id").option(
        "orc.create.index", "true").option("compression", "zstd").orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids``."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    # one row per file
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(F.col("part").alias("__part"), F.coalesce(before, F.lit(0)).alias("__before"))
    return rows.join(F.broadcast(starts), F.col("part") == F.col("__part")).select(
        "doc_id", (F.col("__before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian
    unsigned 32-bit integers."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            ends = ids.offsets.to_numpy()
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": batch["n_tokens"],
                                   "ids_crc32": pa.array(crc, pa.int64())})

    return tokens.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
