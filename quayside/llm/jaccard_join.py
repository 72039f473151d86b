"""N-gram Jaccard join with partition signatures.

Documents are sets of word shingles. Sets of similar size that are similar
enough differ in at most ``k`` shingles. The hashed shingle domain is cut into
partitions on two levels: few enough shingles differ that, in some first-level
partition, all but some of the second-level ones agree. The hash of what a set
holds in such a subset of second-level partitions is a signature that both
sets share. All subsets of the right size are enumerated. Small sets have
three second-level partitions, of which one may differ; large sets, whose
signatures would fill the disks, have one, which gives the fewest signatures.

Sharing a signature only proposes links, and a passage that many documents
share makes many wrong proposals. Sets that share a signature are therefore
compared by parity first: a bit per range of shingles tells whether the set
holds an odd number of them. Two sets differ in at least as many shingles as
in bits, so links never get lost, and the bits take a thirtieth of the space.
What is left is gathered and compared exactly, each set with all that are not
yet reached, so groups of copies never expand into all their pairs. A large
group is cut into chunks and every pair of chunks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.components import connected_components
from quayside.llm.tables import KeyFilter, discard, in_chunks, parts_of, ship_package, store, whole_groups

WORDS = 4
PERCENT = 85
CHUNK_SHINGLES = 2_000_000
CHUNK_SETS = 4_000
MAX_WORDS_KNOWN = 300_000
# Sets that differ in up to so many shingles get second-level partitions.
SUBSET_DIFFERENCE = 32

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                     0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)


class _WordHashes(dict):
    """64-bit hashes of words, computed once each."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, known: _WordHashes, width: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles of a text, A-Z in
    lower case. A text with fewer words is one shingle, one without is empty."""
    words = (text or "").encode().lower().split()
    if len(known) > MAX_WORDS_KNOWN:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    if len(words) < width:
        return _mixed(np.array([(hashes * _FACTORS[:len(words)]).sum() + np.uint64(len(words))])) if words else hashes
    n = len(words) - width + 1
    joined = hashes[:n] * _FACTORS[0]
    for i in range(1, width):
        joined = joined + hashes[i:n + i] * _FACTORS[i]
    return np.unique(_mixed(joined))


def size_bands(percent: int = PERCENT, largest: int = 1 << 40) -> np.ndarray:
    """Upper ends of size bands; linked sets lie in one band or neighbours."""
    ends, low = [], 1
    while low < largest:
        ends.append(low * 100 // percent)
        low = ends[-1] + 1
    return np.array(ends)


def signatures(items: np.ndarray, bands: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Signatures of a set, for its own size band and the next."""
    out, band = [], int(np.searchsorted(bands, len(items)))
    for b in (band, band + 1) if len(items) else ():
        # the largest difference of linked sets of up to this size
        k = int(2 * (100 - percent) * bands[b] // (100 + percent))
        if not k:
            continue  # only equal sets are linked
        place, total = _subsets(items, k) if k <= SUBSET_DIFFERENCE else _partitions(items, k)
        out.append(_mixed(total + place * _FACTORS[6] + np.array([b + 1], dtype=np.uint64) * _FACTORS[7]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _partition_of(items: np.ndarray, parts: int) -> np.ndarray:
    return ((items >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _partitions(items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and sum of every partition, where one without a difference is left."""
    spare = 2 + k // 16
    parts = k + 1 + spare
    part = _partition_of(items, parts)
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    place = part[starts]
    total = np.add.reduceat(items, starts)
    if parts - len(starts) > spare:
        # linked sets agree on over ``spare`` partitions: on one that is
        # not empty, unless both have this many empty ones
        empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), place)
        place, total = np.concatenate([place, empty]), np.concatenate([total, np.zeros(len(empty), np.uint64)])
    return place, total


def _subsets(items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and sum of every two of the three second-level partitions in each
    first-level one. At most ``k // 2`` first-level partitions hold more than
    one difference; in each other one, two second-level partitions agree."""
    spare = 2 + k // 16
    first = k // 2 + 1 + spare
    part = _partition_of(items, 3 * first).astype(np.int64)
    sums, held = np.zeros(3 * first, dtype=np.uint64), np.bincount(part, minlength=3 * first)
    np.add.at(sums, part, items)
    sums, held = sums.reshape(first, 3), held.reshape(first, 3)
    total, empty = sums.sum(axis=1, keepdims=True) - sums, held.sum(axis=1, keepdims=True) == held
    if empty.any(axis=1).sum() <= spare:
        # linked sets agree in over ``spare`` first-level partitions, so also on a subset that is not empty
        return np.flatnonzero(~empty).astype(np.uint64), total[~empty]
    return np.arange(3 * first, dtype=np.uint64), total.ravel()


def parity(items: np.ndarray) -> bytes:
    """Whether each of at least ``2 * len(items)`` ranges holds an odd number of shingles, a bit each."""
    bits = 1 << max(6, (2 * len(items)).bit_length())
    return np.packbits((np.bincount((items & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(bool)).tobytes()


def close_sets(parities: list[bytes], sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For every set the first set that it may be linked with, directly or
    over others, as far as parities tell."""
    width = min(map(len, parities))
    # of two halves of a parity, the exclusive or is the parity of half as many ranges
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(p, dtype=np.uint64).reshape(-1, width // 8)) for p in parities])
    label, left = np.full(len(sizes), -1), np.arange(len(sizes))
    while len(left):
        first = left[0]
        label[first], queue, left = first, [first], left[1:]
        while queue and len(left):
            i = queue.pop()
            apart = np.bitwise_count(bits[left] ^ bits[i]).sum(axis=1, dtype=np.int64)
            close = (100 + percent) * apart <= (100 - percent) * (sizes[left] + sizes[i])
            label[left[close]] = first
            queue += left[close].tolist()
            left = left[~close]
    return label


def reached_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For every set the first set that links lead to, by exact comparison."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    ends = np.cumsum(sizes)
    label, left = np.full(n, -1), np.arange(n)
    indexed = 0
    while len(left):
        first = left[0]
        label[first], queue, left = first, [first], left[1:]
        while queue and len(left):
            if not indexed or len(left) < indexed // 2:
                # list only sets not yet reached by shingle
                open_ = np.zeros(n, dtype=bool)
                open_[left] = True
                own = np.flatnonzero(open_[owner])
                own = own[np.argsort(codes[own], kind="stable")]
                holders, indexed = owner[own], len(left)
                starts = np.searchsorted(codes[own], np.arange(codes.max() + 2))
            i = queue.pop()
            mine = codes[ends[i] - sizes[i]:ends[i]]
            counts = starts[mine + 1] - starts[mine]
            offsets = np.cumsum(counts) - counts
            hits = holders[np.repeat(starts[mine] - offsets, counts) + np.arange(counts.sum())]
            common = np.bincount(hits, minlength=n)[left]
            linked = 100 * common >= percent * (sizes[i] + sizes[left] - common)
            label[left[linked]] = first
            queue += left[linked].tolist()
            left = left[~linked]
    return label


def similar_documents(docs: DataFrame, width: int = WORDS, percent: int = PERCENT,
                      chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document, with
    ``component`` and ``text_key``, hashes that name its component and text.

    Two documents link when their shingle sets have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest ``doc_id`` reachable
    by links, the document itself included. Documents without words have no
    links. Null ids are never a component's smallest unless it has no other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands = size_bands(percent)

    def hashed(batch: pa.RecordBatch, known: _WordHashes) -> tuple[list[np.ndarray], np.ndarray]:
        sets = [shingle_set(t, known, width) for t in batch["text"].to_pylist()]
        node = np.array([_mixed(s.sum(keepdims=True) + np.uint64(len(s)))[0] if len(s) else 0 for s in sets], dtype=np.uint64)
        return sets, node.view(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in parts_of(batches):
            sets, node = hashed(batch, known)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array(node), "parity": pa.array(map(parity, sets), pa.binary())})

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = _WordHashes(), set()
        for batch in parts_of(batches):
            sets, node = hashed(batch, known)
            new = []  # a task lists the signatures of equal sets once
            for i, name in enumerate(node.tolist()):
                if name not in seen:
                    seen.add(name)
                    new.append(i)
            yield pa.record_batch({"node": pa.array(node[new]), "signatures": _lists([signatures(sets[i], bands, percent) for i in new])})

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    described = store(keyed.mapInArrow(
        describe, "doc_id long, text_key long, n_shingles long, node long, parity binary"), "described")
    # signatures take more space than texts, so they are made on the way to their only use and never stored
    proposed = store(_shared_signatures(keyed.select("text").mapInArrow(sign, "node long, signatures array<long>")), "proposed")

    groups = connected_components(_close_links(proposed, described, percent))
    discard(proposed)
    grouped = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    members = store(
        described.groupBy("node").agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"))
        .join(grouped, "node"), "members")
    links = connected_components(_exact_links(keyed, members, width, percent, chunk_shingles))
    discard(members)

    placed = described.drop("parity").join(links, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "component", "text_key")


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of every component: the one with the smallest ``doc_id``
    (null first), then by a hash of its text. Documents without words all stay."""
    linked = similar_documents(docs, width, percent).where("n_shingles > 0")
    first = linked.groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("f")).select(
        F.col("f.doc_id").alias("__id"), F.col("f.text_key").alias("__text"))
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    chosen = keyed.join(first, (F.col("__key") == F.col("__text")) & F.col("doc_id").eqNullSafe(F.col("__id")))
    wordless = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return chosen.dropDuplicates(["__key", "doc_id"]).select(*docs.columns).unionByName(wordless)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    borders = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(borders), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


def _shared_signatures(sets: DataFrame) -> DataFrame:
    """Groups of sets that share a signature: ``group``, ``node`` and the
    group's ``size``. Signatures of the same sets make one group."""
    same = Window.partitionBy("signature")
    rows = sets.select("node", F.explode("signatures").alias("signature")).select(
        "node", F.min("node").over(same).alias("first"), F.max("node").over(same).alias("last"),
        F.count("*").over(same).alias("size"), F.bit_xor("node").over(same).alias("all"))
    return rows.where("first != last").select(
        F.xxhash64("first", "last", "size", "all").alias("group"), "node", "size").dropDuplicates(["group", "node"])


def _close_links(proposed: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Edges between sets of a group that parities don't tell apart."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, "group", "one", "two"):
            yield _close_pairs(rows, starts, percent)

    chunks = F.ceil(F.col("size") / CHUNK_SETS).cast("int")
    dealt = in_chunks(proposed.withColumn("chunks", chunks), "node", ["group", "node"])
    bits = described.where("n_shingles > 0").select("node", "n_shingles", "parity").dropDuplicates(["node"])
    return dealt.join(bits, "node").repartition("group", "one", "two").sortWithinPartitions("group", "one", "two").mapInArrow(
        compare, "a long, b long")


def _close_pairs(rows: pa.Table, starts: np.ndarray, percent: int) -> pa.RecordBatch:
    node, sizes, parities = rows["node"].to_numpy(), rows["n_shingles"].to_numpy(), rows["parity"].to_pylist()
    to = node.copy()
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b > a + 1:
            to[a:b] = node[a:b][close_sets(parities[a:b], sizes[a:b], percent)]
    return pa.record_batch({"a": pa.array(node[node != to]), "b": pa.array(to[node != to])})


def _distinct_sets(keyed: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Shingles (``items``) of the members' texts, one row per text (``key``)
    however many documents hold it; few other texts may be among them."""
    candidate = KeyFilter(members.select(F.col("text_key").alias("key")))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in parts_of(batches):
            chosen = batch.filter(candidate(batch["text_key"]))
            sets = [shingle_set(t, known, width) for t in chosen["text"].to_pylist()]
            yield pa.record_batch({"key": chosen["text_key"], "items": _lists(sets)})

    # copies merge within each task before any shuffle, and the join reuses this one
    return keyed.select("text", "text_key").mapInArrow(shingles, "key long, items array<long>").dropDuplicates(["key"])


def _exact_links(keyed: DataFrame, members: DataFrame, width: int, percent: int, chunk_shingles: int) -> DataFrame:
    """Edges between sets of the proposed groups that exact links connect."""
    items = _distinct_sets(keyed, members, width)
    chunks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / chunk_shingles).cast("int").alias("chunks"))
    pairs = in_chunks(members.join(chunks, "component"), "node", ["component", "node", "text_key"])

    def compare(group: pa.Table) -> pa.Table:
        nodes, rows = np.unique(group["node"].to_numpy(), return_index=True)
        values = group["items"].combine_chunks().take(pa.array(rows))
        del group
        flat, ends = values.values.to_numpy().view(np.uint64), values.offsets.to_numpy()
        label = reached_sets([flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], percent)
        return pa.table({"a": nodes, "b": nodes[label]})

    return pairs.join(items, F.col("text_key") == F.col("key")).select("component", "one", "two", "node", "items").groupBy(
        "component", "one", "two").applyInArrow(compare, "a long, b long")
