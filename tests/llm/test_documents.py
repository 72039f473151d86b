"""Document operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import jaccard_join, license_scan, mixing, quality_rules, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, kept int"


def corpus(seed: int = 2) -> list[tuple]:
    """Made-up texts: copies, edited copies, shared passages, repeated lines,
    nulls, repeated rows and repeated ids, with columns of clashing names."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "É", "né", "x|y", *("".join(rng.choices("abcdefgh", k=5)) for _ in range(300))]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = text(60), text(120)
    texts = [None, "", " \n\t", "one", "two words", base, base, base.upper(), passage + "\n" + passage]
    for _ in range(25):
        words = base.split()
        for _ in range(rng.choice([1, 2, 3, 5, 9])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts += [" ".join(words), text(rng.randint(1, 80)) + " " + passage + rng.choice([" ", "\n"]) + text(30)]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["b", "a", None, "ä"]), "own", 3) for i, t in enumerate(texts)]
    return [*rows, rows[5], (5, "other text of a repeated id", "en", "a", None, None), (None, base, None, "a", None, None)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_base_counts_and_verdicts(docs, rows):
    got = quality_rules.judge_documents(quality_rules.measure_documents(docs)).collect()
    want = Counter()
    for row in rows:
        text = row[1] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
             len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words)] += 1
    assert want == Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                            r["n_repeat_words"], r["base_failed"]) for r in got)
    assert not any(r["kept"] for r in got if r["base_failed"])


def test_keyword_lists_fail(spark):
    # made-up prose and keyword lists; the last ones are held out of the references
    rng = random.Random(4)
    rare = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    rows = []
    for lang, common in quality_rules.COMMON_WORDS.items():
        odds = [1 / (i + 3) for i in range(len(common))]
        prose = [" ".join(rng.choices(common, odds)[0] if rng.random() < 0.25 else rng.choice(rare) for _ in range(200)) for _ in range(40)]
        rows += [(lang, t, i < 20, True) for i, t in enumerate(prose)]
        rows += [(lang, " | ".join(rng.sample(rare, 60)), False, False) for _ in range(5)]
    measured = quality_rules.measure_documents(spark.createDataFrame(rows, "lang string, text string, known boolean, good boolean"))
    references = quality_rules.language_references(measured.where("known"))
    got = quality_rules.judge_documents(measured.where("not known"), references, max_class_distance=1.0).collect()
    assert len(got) == 100
    assert all(r["kept"] == r["good"] for r in got)


def test_mix_meets_targets_and_repeats_itself(docs, rows):
    got = mixing.plan_mix(docs).collect()
    sources = defaultdict(lambda: [0, 0, 0.0, 0])
    by_source = {r["source"] for r in got}
    assert by_source == {r[3] for r in rows}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        own = sources[r["source"]]
        own[0], own[1], own[2], own[3] = own[0] + r["size"], own[1] + r["taken"], r["target"], max(own[3], r["size"])
        assert r["size"] == 0 or r["taken"] % r["size"] == 0
    # within half a document, and half a word as targets are rounded
    assert all(abs(taken - target) <= (largest + 1) / 2 and target <= 2 * size for size, taken, target, largest in sources.values())
    total = 1.5 * sum(s[0] for s in sources.values())
    assert sum(s[2] for s in sources.values()) == pytest.approx(total)
    # sources in code point order, null last, weigh 5, 2, 1, 5; where a target is not capped, they share what is left
    weight = dict(zip(["a", "b", "ä", None], (5, 2, 1, 5), strict=True))
    free = {s: t for s, (size, _, t, _) in sources.items() if t < 2 * size}
    left = total - sum(t for s, (_, _, t, _) in sources.items() if s not in free)
    assert free == {s: pytest.approx(left * weight[s] / sum(weight[f] for f in free)) for s in free}
    assert Counter(map(str, got)) == Counter(map(str, mixing.plan_mix(docs.repartition(5)).collect()))
    mixed = mixing.mix_sources(docs).collect()
    assert sum(len(WORD.findall(r["text"])) for r in mixed) == sum(r["taken"] for r in got)
    assert {r["text"] for r in mixed} <= {r[1] for r in rows}
    assert {(r["shard"] in range(32), r["size"]) for r in mixed} == {(True, "own"), (True, None)}


def test_quotas_are_split_exactly():
    shards = mixing.split_quotas([100, 0, 37, 5], 7, seed=1)
    assert shards.sum(axis=1).tolist() == [100, 0, 37, 5]
    assert np.ptp(shards.sum(axis=0)) <= 1


def test_linked_sets_share_a_signature():
    bands, rng = jaccard_join.size_bands(80), np.random.default_rng(5)
    for n in (*range(2, 60), 150, 400) * 6:
        items = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
        # the most that may change: drop some, replace some
        dropped = int(rng.integers(0, n // 5 + 1))
        swapped = next(s for s in range(n, -1, -1) if 100 * (n - dropped - s) >= 80 * (n + s))
        new = rng.integers(0, 1 << 64, swapped, dtype=np.uint64)
        other = np.unique(np.concatenate([rng.permutation(items)[dropped + swapped:], new]))
        shared = np.intersect1d(jaccard_join.signatures(items, bands, 80), jaccard_join.signatures(other, bands, 80))
        assert len(shared) or np.array_equal(items, other)
        both = jaccard_join.close_sets([*map(jaccard_join.parity, (items, other))], np.array([len(items), len(other)]), 80)
        assert both.tolist() == [0, 0]


@pytest.mark.parametrize("chunk", [4_000_000, 250])
def test_components_of_similar_documents(docs, rows, chunk):
    sets = []
    for row in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(row[1] or "")]
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((row[0], len(s), least[g]) for row, s, g in zip(rows, sets, group, strict=True))
    got = jaccard_join.similar_documents(docs, chunk_shingles=chunk).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == want


def test_copies_are_compared_once(spark):
    # made-up text with many copies and one edited variant
    base = " ".join(f"word{i}" for i in range(100))
    texts = spark.createDataFrame([(base,)] * 60 + [(base + " more",)], "text string").repartition(4)
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    sets = jaccard_join._distinct_sets(keyed, keyed.select("text_key").distinct(), 4).collect()
    assert sorted(len(r["items"]) for r in sets) == [97, 98]


@pytest.mark.parametrize("wide", [20_000, 1])
def test_repeated_passages_go(docs, rows, wide):
    data, length = [(r[1] or "").encode() for r in rows], 200
    often = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = Counter()
    for row, d in zip(rows, data, strict=True):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if often[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        want[row[0], len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()] += 1
    got = repeated_passages.remove_repeated(docs, wide_anchor=wide).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept_bytes"]).hexdigest())
                   for r in got) == want


def test_extension_finds_every_repeated_string():
    rng = random.Random(9)
    for length in (8, 9, 13, 31) * 20:
        text = "".join(rng.choices(rng.choice(["ab", "abcdef"]), k=rng.randint(1, 200))) * rng.randint(1, 2)
        data = text.encode()
        often = Counter(data[i:i + length] for i in range(len(data) - length + 1))
        found = repeated_passages.repeated_starts(np.frombuffer(data + b"\xff", dtype=np.uint8), length)
        assert found[:max(0, len(data) - length + 1)].tolist() == [
            often[data[i:i + length]] > 1 for i in range(len(data) - length + 1)]


def test_licenses(spark):
    model = license_scan.train_license_model(spark)
    # made-up notices around real license names
    texts = {"x\nReleased under the MIT License.\ny": ["MIT"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
             "This work is licensed under the GNU General Public License, version 3.\nLicensed under the Apache License, Version 2.0.":
                 ["Apache-2.0", "GPL-3.0"], "My driving license is lost": [], "": [], None: []}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["licenses"] for r in license_scan.scan_licenses(docs, model).collect()} == texts
    held = [(f, s) for f, s, out in license_scan._variants() if out]
    scanned = license_scan.scan_licenses(spark.createDataFrame(held, "family string, text string"), model).collect()
    wrong = [r for r in scanned if r["licenses"] and r["licenses"] != [r["family"]]]
    assert not wrong
    assert sum((r["licenses"] or ["unknown"]) == [r["family"]] for r in scanned) >= 0.7 * len(scanned)


def test_wrapped_license_headers(spark):
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    code = "\n\nimport os\n"
    texts = {gpl + code: ["GPL-3.0"], mpl + code: ["MPL-2.0"], "# " + gpl.replace("\n", "\n# "): ["GPL-3.0"],
             "/* " + mpl.replace("\n", "\n * ") + " */": ["MPL-2.0"], gpl.replace("version 3", "version 2"): [],
             gpl.replace("GNU General", "GNU Lesser General"): [], "Released under the MIT License.\n" + gpl: ["GPL-3.0", "MIT"]}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["licenses"] for r in license_scan.scan_licenses(docs).collect()} == texts


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.plan_mix(none).count() == 0
    assert quality_rules.passing_documents(none).count() == 0
    assert jaccard_join.drop_similar(none).count() == 0
    assert repeated_passages.drop_repeated(none).count() == 0
