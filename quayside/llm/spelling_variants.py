"""Grouping of spelling variants: rare words that are one edit away from a
much more frequent one.

Words that differ by one inserted, deleted or replaced letter share their
first or their last half, so words are gathered by both. A block of words is
indexed by bit slices: for every position and letter, a bit per word tells
whether it has that letter there. All words of a block are looked up at once,
letter by letter. One set holds the words that agree so far, two others those
with one replaced or one additional letter; for the latter, the positions of
the index are shifted by one.

Following each word to its more frequent form leads to the root that a group
of variants shares. As every step multiplies the frequency, it ends soon.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.llm.tables import discard, in_chunks, ship_package, store, whole_groups

LETTERS = r"[A-Za-zÀ-ÿ]+"
BLOCK_WORDS = 1_500
CHUNK_WORDS = 4_000


def words_in(text: Column) -> Column:
    """Runs of Latin letters of a text, A-Z in lower case; none for a null text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))
    return F.transform(found, lambda word: F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def one_edit_pairs(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``words`` whose words are one edit apart, in both orders.

    All words have ``length`` letters or one more. Pairs of two longer words
    are left out.
    """
    letters = words.astype(f"<U{length + 1}").view(np.uint32).reshape(len(words), length + 1)
    known, letters = np.unique(letters, return_inverse=True)
    letters = letters.reshape(len(words), length + 1)
    index = [np.packbits(letters[:, at] == np.arange(len(known))[:, None], axis=1) for at in range(length + 1)]
    short = np.char.str_len(words) == length
    asked = np.flatnonzero(short)
    # which words agree so far with each asked one, have another letter once, or have one more letter
    agree = np.full((len(asked), index[0].shape[1]), 255, dtype=np.uint8)
    replaced, longer = np.zeros_like(agree), np.zeros_like(agree)
    for at in range(length):
        own = letters[asked, at]
        same = index[at][own]
        longer |= agree
        longer &= index[at + 1][own]
        replaced &= same
        replaced |= agree & ~same
        agree &= same
    near = (replaced & np.packbits(short)) | ((longer | agree) & np.packbits(~short))
    a, b = np.nonzero(np.unpackbits(near, axis=1, count=len(words)))
    a = asked[a]
    more = ~short[b]
    return np.concatenate([a, b[more]]), np.concatenate([b, a[more]])


def _nearest_in(rows: pa.Table, group: np.ndarray) -> pa.RecordBatch:
    """Near words found in a block: their number, and the most frequent one."""
    length = rows["length"][0].as_py()
    words, n = np.array(rows["word"].to_pylist()), rows["n"].to_numpy()
    a, b = one_edit_pairs(words, length)
    own, alone = rows["own"].to_numpy(), rows["one"].to_numpy() == rows["two"].to_numpy()
    # every pair counts once: in its own group and pair of chunks, by its last half only if the first half differs
    counts = (group[a] == group[b]) & (alone[a] | (own[a] != own[b]))
    a, b = a[counts], b[counts]
    by_end = rows["by_end"].to_numpy()
    first = words.astype(f"<U{length // 2}") if length > 1 else np.zeros(len(words))
    counts = (by_end[a] == 0) == (first[a] == first[b])
    a, b = a[counts], b[counts]
    rank = np.empty(len(words), dtype=np.int64)
    rank[np.lexsort((words, -n))] = np.arange(len(words))
    order = np.lexsort((rank[b], a))
    a, b = a[order], b[order]
    word, best, n_near = np.unique(a, return_index=True, return_counts=True)
    return pa.record_batch({"word": pa.array(words[word].tolist(), pa.string()), "n_near": pa.array(n_near),
                            "near_n": pa.array(n[b[best]]), "near": pa.array(words[b[best]].tolist(), pa.string())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near``, and ``near_n`` and ``near`` of the most frequent
    near word (the smallest of equals), for words that have near words.

    ``vocabulary`` has distinct ``word``s of two letters or more and their ``n``.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, "length", "by_end", "part", "one", "two"):
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            lengths = rows["length"].to_numpy()[starts[:-1]]
            first = 0
            for i, end in enumerate(starts[1:], 1):  # blocks of whole groups of one length
                if i == len(starts) - 1 or lengths[i] != lengths[i - 1] or starts[i + 1] - starts[first] > BLOCK_WORDS:
                    if end - starts[first] > 1:
                        yield _nearest_in(rows.slice(starts[first], end - starts[first]), group[starts[first]:end])
                    first = i

    ship_package(vocabulary.sparkSession)
    # a pair is searched under the length of its shorter word
    sized = vocabulary.withColumn("length", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    halves = sized.select("word", "n", "length", F.posexplode(F.array(
        F.expr("left(word, int(length / 2))"), F.expr("right(word, int(length / 2))"))).alias("by_end", "half"))
    keyed = halves.select("word", "n", "length", "by_end", F.xxhash64("half").alias("part"))
    keys = ["length", "by_end", "part"]
    chunks = F.ceil(F.count("*").over(Window.partitionBy(*keys)) / CHUNK_WORDS).cast("int")
    dealt = in_chunks(keyed.withColumn("chunks", chunks), "word", ["word", "n", *keys])
    found = dealt.repartition(*keys, "one", "two").sortWithinPartitions(*keys, "one", "two").mapInArrow(
        search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The form that every word is a variant of.

    ``words`` has a row with ``word`` for each occurrence; null words and
    other columns are ignored. Words of at least ``least_length`` letters and
    ``least_count`` occurrences take part. Returns one row each: ``word``;
    ``form``, its most frequent near word if that is ``ratio`` times as
    frequent, else null; ``root``, the last word that forms lead to; ``n``
    occurrences; ``n_near``, the number of near words; ``form_n``.
    """
    counted = words.where(F.length("word") >= max(2, least_length)).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = store(counted.where(F.col("n") >= least_count), "vocabulary")
    form = F.when(F.col("near_n") >= ratio * F.col("n"), F.struct("near", "near_n"))
    forms = store(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", form["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        form["near_n"].alias("form_n")), "forms")
    discard(vocabulary)
    roots = store(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:  # each turn doubles the steps that were followed
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = store(roots.drop("next").join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        discard(roots)
        roots = longer
        if roots.where("next is not null").isEmpty():
            break
    return forms.join(roots.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
