"""The whole corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = text(60), text(150)
    texts = [None, "", "too short", *[text(120) for _ in range(6)], *[f"{text(80)} {passage} {text(80)}" for _ in range(2)],
             base, base, f"{base} more", "loop " * 200]
    return [(i, t, None, rng.choice(["a", "b", None]), len(t or ""), 5) for i, t in enumerate(texts)]


def test_stages_clean_mix_and_encode(spark, rows, tmp_path):
    docs, kept = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs.collect()
        if name != "encode":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
            assert {r["shard"] for r in kept[name]} == {5}
    assert {r["doc_id"] for r in kept["quality"]} == {*range(3, 14)}
    assert {r["doc_id"] for r in kept["near copies"]} == {*range(3, 12)}
    assert all(r["n_chars"] == len(r["text"]) for r in kept["passages"])
    assert [r["n_chars"] < len(rows[r["doc_id"]][1]) for r in sorted(kept["passages"])] == [False] * 6 + [True] * 2 + [False]
    assert {r["text"] for r in kept["mix"]} <= {r["text"] for r in kept["passages"]}
    assert len(kept["encode"]) == len(kept["mix"]) and all(r["ids"] for r in kept["encode"])


def test_an_empty_table_stays_empty(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
