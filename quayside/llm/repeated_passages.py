"""Removal of repeated passages, judged on bytes.

A byte goes when a string of ``length`` bytes covers it that also starts
anywhere else. To find these strings without sorting every suffix of the
corpus, each window of ``length`` bytes is led by its smallest gram hash (its
anchor); equal windows have equal anchors. Runs of windows with one anchor
form one stretch of text. Only three cases are left:

* stretches whose text occurs twice are repeated as a whole, which counting
  hashes shows;
* stretches whose anchor occurs nowhere else hold no repeated window;
* the different stretches around one anchor (edges of passages, edited
  copies) are sorted into a Burrows-Wheeler transform. Breadth-first backward
  extension gives common prefixes by increasing length and stops at
  ``length``: what has no value by then is repeated.

An anchor with more different stretches than fit a block has its windows
counted by hash instead, so no group needs to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.tables import KeyFilter, ship_package, store

LENGTH = 200
GRAM = 32
BLOCK_BYTES = 400_000
WIDE_ANCHOR = 20_000
BYTES_AT_ONCE = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@cache
def _letters() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)


class Hashed:
    """Hashes of any stretch of a byte array from its running sums."""

    _powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, data: np.ndarray):
        if len(Hashed._powers[0]) <= len(data):
            inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
            Hashed._powers = tuple(
                np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(data), f, dtype=np.uint64))]) for f in (_STEP, inverse))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_letters()[data] * Hashed._powers[0][:len(data)], dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * Hashed._powers[1][start] + (end - start).astype(np.uint64))


def stretches(data: np.ndarray, borders: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor, over texts laid end to end.

    Returns ``text`` (number), ``start`` (in its text), ``count`` of windows,
    ``anchor`` and ``content`` hashes.
    """
    none = {k: np.zeros(0, np.int64) for k in ("text", "start", "count", "anchor", "content")}
    if len(data) < length:
        return none
    hashed = Hashed(data)
    at = np.arange(len(data) - gram + 1)
    value = hashed(at, at + gram)
    least, place, width, have = value, at.astype(np.int32), length - gram + 1, 1
    while have < width:  # leftmost smallest gram of every window
        step = min(have, width - have)
        left = least[:-step] <= least[step:]
        least, place = np.where(left, least[:-step], least[step:]), np.where(left, place[:-step], place[step:])
        have += step
    sizes = np.diff(borders)
    first = borders[:-1][sizes >= length]
    last = borders[1:][sizes >= length] - length
    if not len(first):
        return none
    begins = np.zeros(len(place) + 1, dtype=bool)
    begins[1:-1] = place[1:] != place[:-1]
    begins[first] = True
    begins[last + 1] = True
    start = np.flatnonzero(begins)
    text = np.searchsorted(borders, start, side="right") - 1
    inside = (start < len(place)) & (start + length <= borders[np.minimum(text + 1, len(borders) - 1)])
    end = np.append(start[1:], len(place))[inside]
    start, text = start[inside], text[inside]
    return {"text": text, "start": start - borders[text], "count": end - start, "anchor": value[place[start]].view(np.int64),
            "content": hashed(start, end + length - 1).view(np.int64)}


def repeated_starts(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the ``length`` symbols from each place also start elsewhere.

    ``data`` ends with a border symbol that may occur elsewhere too. The result
    means nothing for places whose ``length`` symbols include a border.
    """
    n = len(data)
    padded = lambda x, by: np.concatenate([x[by:], np.zeros(min(by, n), x.dtype)])
    key, have = data.astype(np.uint64), 1
    while have < 8:
        key, have = key << np.uint64(8 * have) | padded(key, have), 2 * have
    while True:  # suffix order by ever longer prefixes
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.zeros(n, dtype=np.uint64)
        rank[order] = np.cumsum(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        if have >= length:
            break
        step = min(have, length - have)
        key, have = rank << np.uint64(32) | padded(rank, step), have + step
    row = np.empty(n, dtype=np.int64)
    row[order] = np.arange(n)
    follows = row[np.minimum(order + 1, n - 1)]  # row of the suffix one symbol later
    lead = data[order]
    same = np.flatnonzero(np.concatenate([[False], lead[1:] == lead[:-1]]))
    low, high = np.minimum(follows[same - 1], follows[same]), np.maximum(follows[same - 1], follows[same])
    # Backward extension: neighbours share one symbol more than the least that
    # the rows between their followers share. Within a run of equal preceding
    # symbols that is a single border.
    single = (high == low + 1) & (follows[same] == high)
    extended = np.full(n, -1)
    extended[high[single]] = same[single]
    open_, low, high = same[~single], low[~single], high[~single]
    shorter = np.ones(n, dtype=bool)  # common prefix with the row above is known, so below ``length``
    shorter[same] = False
    new = np.flatnonzero(shorter)
    for _ in range(1, length):
        hit = np.searchsorted(new, high, side="right") > np.searchsorted(new, low, side="right")
        longer = extended[new]
        new = np.concatenate([longer[longer >= 0], open_[hit]])
        open_, low, high = open_[~hit], low[~hit], high[~hit]
        new = np.sort(new[~shorter[new]])
        if not len(new):
            break
        shorter[new] = True
    out = np.zeros(n, dtype=bool)
    equal = np.flatnonzero(~shorter)
    out[order[equal]] = True
    out[order[equal - 1]] = True
    return out


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of batches with their ``text`` as one byte array and its borders."""
    for whole in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(whole["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(whole):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + BYTES_AT_ONCE)))
            batch = whole.slice(first, last - first)
            data = b"".join(t.encode() for t in batch["text"].to_pylist() if t)
            yield batch, np.frombuffer(data, dtype=np.uint8), np.concatenate([[0], ends[first:last] - done])
            first = last


def repeated_ranges(keyed: DataFrame, length: int = LENGTH, wide_anchor: int = WIDE_ANCHOR) -> DataFrame:
    """Ranges of repeated windows: ``text_key``, ``start`` and ``count``.

    ``keyed`` has ``text`` and ``text_key``, a hash of it.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, borders in _texts(batches):
            s = stretches(data, borders, length)
            yield pa.record_batch({
                "text_key": batch["text_key"].take(pa.array(s["text"])), "start": pa.array(s["start"], pa.int32()),
                "count": pa.array(s["count"], pa.int32()), "anchor": pa.array(s["anchor"]), "content": pa.array(s["content"])})

    found = store(keyed.mapInArrow(find, "text_key long, start int, count int, anchor long, content long"), "stretches")
    kinds = found.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "start", "count")).alias("at"))
    kinds = store(kinds.withColumn("kinds", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1 or kinds > 1"), "kinds")
    whole = found.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select("text_key", "start", "count")

    places = kinds.where("kinds > 1").select("anchor", "at.*", (F.col("kinds") > wide_anchor).alias("wide"))
    wanted = places.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "start", "count", "wide")).alias("places"))
    inside = KeyFilter(places.select(F.col("text_key").alias("key")).distinct())

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(inside(batch["text_key"]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(p["anchor"], key, p["start"], p["wide"], text[p["start"]:p["start"] + p["count"] + length - 1])
                   for key, text, own in zip(batch["text_key"].to_pylist(), batch["bytes"].to_pylist(), batch["places"].to_pylist(), strict=True)
                   for p in own]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                list(zip(*out, strict=True)) or [[]] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()), strict=True)],
                names=["anchor", "text_key", "start", "wide", "bytes"])

    texts = keyed.select("text_key", "text").mapInArrow(candidates, "text_key long, text string").dropDuplicates(["text_key"])
    pieces = store(texts.join(wanted, "text_key").select("text_key", F.encode("text", "utf-8").alias("bytes"), "places").mapInArrow(
        cut, "anchor long, text_key long, start int, wide boolean, bytes binary"), "pieces")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, anchor = [], 0, None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "text_key", "start", "bytes")), strict=True):
                if size > BLOCK_BYTES and row[0] != anchor:
                    yield _repeated_in(held, length)
                    held, size = [], 0
                held.append(row)
                size, anchor = size + len(row[3]), row[0]
        if held:
            yield _repeated_in(held, length)

    schema = "text_key long, start int, count int"
    edges = pieces.where("not wide").drop("wide").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(extend, schema)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, data in zip(*(batch[c].to_pylist() for c in ("text_key", "start", "bytes")), strict=True):
                at = np.arange(len(data) - length + 1)
                values = Hashed(np.frombuffer(data, dtype=np.uint8))(at, at + length).view(np.int64)
                yield pa.record_batch({"window": pa.array(values), "text_key": pa.array(np.full(len(at), key)),
                                       "start": pa.array(start + at, pa.int32())})

    counted = pieces.where("wide").mapInArrow(windows, "window long, text_key long, start int")
    again = counted.groupBy("window").count().where("count > 1").select("window")
    hot = counted.join(again, "window").select("text_key", "start", F.lit(1).alias("count"))
    return whole.unionByName(edges).unionByName(hot)


def _repeated_in(rows: list[tuple[int, int, int, bytes]], length: int) -> pa.RecordBatch:
    """Ranges of windows that occur twice in the given stretches."""
    # UTF-8 has no byte 255, so it can stand between stretches
    sizes = np.array([len(r[3]) + 1 for r in rows])
    data = np.frombuffer(b"".join(r[3] + b"\xff" for r in rows), dtype=np.uint8)
    again = repeated_starts(data, length)
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(rows)), sizes)
    place = np.arange(len(data)) - begin[owner]
    again &= place + length < sizes[owner]  # windows do not cross stretches
    edge = np.diff(np.concatenate([[0], (again * (owner + 1)), [0]])) != 0
    cuts = np.flatnonzero(edge)
    first, last = cuts[:-1], cuts[1:]
    run = again[first] if len(first) else np.zeros(0, dtype=bool)
    first, last = first[run], last[run]
    own = owner[first]
    return pa.record_batch({
        "text_key": pa.array(np.array([r[1] for r in rows], dtype=np.int64)[own]),
        "start": pa.array((np.array([r[2] for r in rows])[own] + place[first]).astype(np.int32)),
        "count": pa.array((last - first).astype(np.int32))})


def _kept_parts(docs: DataFrame, own: list[str], length: int, wide_anchor: int, readable: bool = False) -> DataFrame:
    """The columns ``own`` and ``__left``: ``n_removed``, ``n_spans`` and what
    is kept of ``text``. That is bytes, or, if ``readable``, a string without
    characters that a cut left incomplete."""
    ship_package(docs.sparkSession)
    keyed = docs.select(*own, F.xxhash64("text").alias("__key"))
    ranges = repeated_ranges(keyed.select("text", F.col("__key").alias("text_key")), length, wide_anchor)
    by_text = ranges.distinct().groupBy("text_key").agg(F.collect_list(F.struct("start", "count")).alias("__ranges"))

    @F.pandas_udf(f"n_removed long, n_spans long, kept {'string' if readable else 'binary'}")
    def strip(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, ranges, strict=True):
            data = text.encode() if text else b""
            spans = sorted((r["start"], r["start"] + r["count"] + length - 1) for r in ([] if own is None else own))
            kept, end, removed, n = [], 0, 0, 0
            for a, b in spans:
                if a > end or not n:
                    kept.append(data[end:a])
                    n += 1
                    end = a
                removed += max(0, b - end)
                end = max(end, b)
            left = b"".join([*kept, data[end:]])
            out.append((removed, n, left.decode("utf-8", "ignore") if readable else left))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    return keyed.join(by_text, F.col("__key") == F.col("text_key"), "left").select(*own, strip("text", "__ranges").alias("__left"))


def remove_repeated(docs: DataFrame, length: int = LENGTH, wide_anchor: int = WIDE_ANCHOR) -> DataFrame:
    """Add what is left of every text when repeated passages are removed.

    New columns (an input column of the same name is replaced): ``n_bytes`` of
    the text in UTF-8, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_bytes``. Passages are judged on the input, copies in the same text
    and overlaps included; matches never cross texts. Null texts count as
    empty. Repeated rows are copies of each other.
    """
    own = [c for c in docs.columns if c.lower() not in ("n_bytes", "n_removed", "n_spans", "kept_bytes")]
    return _kept_parts(docs, own, length, wide_anchor).select(
        *own, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "__left.n_removed",
        "__left.n_spans", F.col("__left.kept").alias("kept_bytes"))


def drop_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut out of ``text``."""
    rows = docs.select(F.struct(*docs.columns).alias("__row"), "text")
    left = _kept_parts(rows, rows.columns, length, WIDE_ANCHOR, readable=True)
    return left.select(*[F.col("__left.kept").alias(c) if c == "text" else F.col("__row")[c].alias(c) for c in docs.columns])
