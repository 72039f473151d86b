"""Token counts, spelling variants and conversation tries against the library
or brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm import prefix_trie, spelling_variants, token_counts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_token_counts_equal_the_library():
    library, counter, rng = Tokenizer.from_file(TOKENIZER), token_counts.load(TOKENIZER), random.Random(6)
    odd = [*"aab  \t\n\r\x0b\x85\xa0'''sstmdrevllle1²éü日本\U0001f600.-#Σ!\x1c​́", "<|endoftext|>", "'re", " the", "ing"]
    texts = ["", "a" * 3000, " " * 900 + "x", "日本" * 400, *("".join(rng.choices(odd, k=rng.randint(0, 40))) for _ in range(20_000))]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts).tolist() == want


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(token_counts.TokenCounter, "parts", staticmethod(re.compile(r"(?s).{50,}?(?<=\S)(?=[ \n])|.+").findall))
    monkeypatch.setattr(token_counts, "PART", 50)
    rng = random.Random(1)
    text = "".join(rng.choices(["the", " ", "  ", "\n", "it's", "\x1c", "\x1c ", "ab1", "!", "　"], k=5000))
    assert token_counts.load(TOKENIZER).count([text]).tolist() == [len(Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids)]


def test_token_counts_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "né " * 600, "x"), (3, "né " * 600, "x"), (None, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, token_counts.count_tokens(docs, TOKENIZER).collect()), key=str)
    size = len(Tokenizer.from_file(TOKENIZER).encode("né " * 600).ids)
    assert got == sorted([(1, 0, 0, False), (2, 0, 0, False), (3, 2400, size, True), (3, 2400, size, True), (None, 3, 1, False)], key=str)
    assert token_counts.count_tokens(docs.limit(0), TOKENIZER).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("chunk", [4_000, 7])
def test_variants_equal_comparing_all_words(spark, monkeypatch, chunk):
    monkeypatch.setattr(spelling_variants, "CHUNK_WORDS", chunk)
    rng = random.Random(3)
    words = Counter()
    for _ in range(40):
        base = "".join(rng.choices("abcé", k=rng.randint(2, 11)))
        words[base] += rng.choice([1, 50, 900])
        for _ in range(12):
            at = rng.randrange(len(base))
            base = base[:at] + rng.choice(["", "a", "b", base[at] + "c"]) + base[at + 1:] or "a"
            words[base] += rng.choice([1, 2, 3, 30])
    rows = spark.createDataFrame([*words.items(), (None, 5)], "word string, times int")
    each = rows.select("word", F.explode(F.sequence(F.lit(1), "times")).alias("form"))
    known = {w: n for w, n in words.items() if len(w) >= 5 and n >= 2}
    near = {w: sorted((v for v in known if _one_edit(w, v)), key=lambda v: (-known[v], v)) for w in known}
    form = {w: v[0] for w, v in near.items() if v and known[v[0]] >= 10 * known[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    got = [tuple(r) for r in spelling_variants.spelling_variants(each, least_length=5).collect()]
    assert len(got) == len(want) and {*got} == want
    assert any(root(w) != form.get(w, w) for w in known)
    assert spelling_variants.spelling_variants(each.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = spark.createDataFrame([("Né-À2ab_ÉT Éıx",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(spelling_variants.words_in(F.col("text"))).collect()] == [["né", "À", "ab", "Ét", "É", "x"], [], []]


@pytest.mark.parametrize("block", [1, 4])
def test_trie_equals_brute_force(spark, block):
    rng = random.Random(8)
    talks: dict[int, list[tuple[str, str]]] = {}
    for i in range(120):
        start = list(talks[rng.randrange(i)])[:rng.randint(0, 9)] if i and rng.random() < 0.8 else []
        talks[i * 3] = start + [(rng.choice(["user", "", "tool\nx"]), rng.choice(["", "a b", "one", "x  y\nz"])) for _ in range(rng.randint(0, 6))]
        talks[i * 3 + 1] = list(talks[i * 3])
        talks = {i: v for i, v in enumerate(talks.values())}
    rows = [(c, None if t == 0 else t * 2, role or None, text or None, "own") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "own")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")

    members = defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
    children = Counter(node[:-1] for node in members if node)
    want = Counter()
    for node, own in members.items():
        under = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n)
        want[min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node],
             sum(not children[n] for n in under), saved, hashlib.sha256(ends.encode()).hexdigest()] += 1
    got = prefix_trie.prefix_trie(turns.repartition(3), ids, block).drop("key", "parent").collect()
    assert Counter(map(tuple, got)) == want
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    assert prefix_trie.prefix_trie(turns.limit(0), ids).select("n_convs", "n_leaves").collect() == [(len(talks), 1)]
