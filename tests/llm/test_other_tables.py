"""Vectors, chats and URLs on small made-up tables."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import chat_format, nearest, queries, url_filter


def test_nearest_vectors_reach_the_true_ones(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 16))
    vectors[100:130] = vectors[40]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5020, [math.nan] * 16), (5040, [1.0, None]), (5060, [1.0, 2.0]), (5080, [2.0, 1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=20).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found.keys() == {*range(0, 3000, 20), 5060, 5080}
    assert found[5060] == [(5080, 4.0)]
    hits = 0
    for q in range(0, 3000, 20):
        scores = vectors @ vectors[q]
        want = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        hits += len({*want} & {i for i, _ in found[q]})
        assert np.allclose([s for _, s in found[q]], [scores[i] for i, _ in found[q]])
    assert hits / (150 * 20) >= 0.9


def test_forest_compares_enough_distinct_vectors():
    vectors = np.random.default_rng(8).standard_normal((2100, 64))
    index = nearest.ForestIndex(vectors, np.arange(2100), nearest.Forest())
    found = index.search(vectors[:100], 20)
    hits = sum(len({*np.argsort(-(vectors @ vectors[i]))[:20]} & {*rows}) for i, (rows, _) in enumerate(found))
    assert hits / (100 * 20) >= 0.95


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest_vectors(none, none).count() == 0


def test_chats_read_back(spark):
    # made up: texts and a role that hold the template's own marks
    rows = [(1, 0, "system", "[/SYS]"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<s>\\</s><\\s>"),
            (2, 0, "assistant", None), (2, 1, "we[ROLE]ird", "[\\INST][\\\\INST]"), (2, None, None, "["), (None, 0, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = chat_format.format_chats(turns).select("conv_id", "valid", chat_format.read_turns(F.col("formatted")).alias("t"), "segments")
    got = {r["conv_id"]: r for r in read.collect()}
    assert [tuple(t) for t in got[1]["t"]] == [r[2:] for r in rows[:3]]
    assert [tuple(t) for t in got[2]["t"]] == [("", "["), ("assistant", ""), ("we[ROLE]ird", "[\\INST][\\\\INST]")]
    assert {k: r["valid"] for k, r in got.items()} == {1: True, 2: False, None: False}
    assert sum(s["loss"] for s in got[1]["segments"]) == 1
    assert chat_format.chat_digests(turns.limit(0)).count() == 0


def test_rules_come_before_the_words(spark):
    # made-up addresses
    urls = {"http://WWW.CheapPills.net/x?y": ("www.cheappills.net", "/x", None, "block"), None: ("", "", None, "allow"),
            "no address": ("", "", None, "allow"), "a://b.example.org/en/12#x": ("b.example.org", "/en/12", "example.org/en/1", "block"),
            "http://x.org/": ("x.org", "/", "org/", "allow"), "http://x.org": ("x.org", "", None, "allow"),
            "http://museum.com/de/a": ("museum.com", "/de/a", "com/de/", "block")}
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, host string")
    counts = spark.createDataFrame([("cheap", 50), ("pills", 60), ("the", 500)], "word string, count long")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, counts).collect()}
    assert got == urls
    assert url_filter.judge_urls(pages.limit(0), counts.limit(0)).count() == 0


def test_joined_names_are_split_without_their_words_in_pages(spark, tmp_path):
    # made-up addresses; no title or path holds the words of the host names
    urls = {"http://www.cheappills.net/a": "block", "http://casinowin.net/b": "block", "http://historymuseum.net/c": "allow"}
    pages = [(i, u, f"<title>{'the old town and the river ' * 50}</title>") for i, u in enumerate(urls)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = queries.url_verdicts(spark, str(tmp_path)).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == dict(enumerate(urls.values()))


def test_one_listed_word_decides(spark):
    # made-up addresses
    weights = url_filter.topic_weights(url_filter.BLOCKED_TOPICS, url_filter.ALLOWED_TOPICS)
    assert min(weights[w] for w in url_filter.BLOCKED_TOPICS) > 1 and max(weights[w] for w in url_filter.ALLOWED_TOPICS) < -1
    urls = {"http://free-bets.net/en": "block", "http://ads-track.net/": "block", "http://city-news.net/win": "allow", "http://a-b.net/": "allow"}
    counts = spark.createDataFrame([("free", 50), ("the", 500)], "word string, count long")
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r["url"]: r["verdict"] for r in url_filter.judge_urls(pages, counts).collect()} == urls
