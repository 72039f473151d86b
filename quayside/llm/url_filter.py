"""URL filters: listed rules first, then a judgement of the words in a URL.

Host names run words together. A unigram Viterbi search splits every distinct
host part into its likeliest words, and multinomial naive Bayes scores these
and the words of the path. The word counts come from the titles and paths of
all pages, with a small share added for the words that the classifier knows,
as pages seldom spell out what they are blocked for; only counts of substrings that occur in some host are joined to
that host, so no dictionary is broadcast.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

MAX_WORD = 20
LISTED_SHARE = 1e-5  # of all counted words, added to each word of the classifier

# Words of labelled example URLs: topics to block and topics to allow. Both
# lists are about equally long, so that one word of either weighs the same.
BLOCKED_TOPICS = """ads adserver adult advert adverts affiliate bet bets betting bingo bonus casino casinos cheap
clickbait crack cracked escort escorts farm gamble gambling jackpot keygen loan loans lottery nude nudes payday pharmacy
phishing pill pills poker popup popups porn porno replica replicas roulette sex sexy slot slots spam spammer torrent
torrents track tracker trackers tracking viagra warez win winner xxx""".split()
ALLOWED_TOPICS = """about academy archive archives art article articles blog blogs book books church city college
community cooking culture docs education events food forum forums garden gardening guide guides health history home
journal kitchen library local magazine maps map museum museums music nature news paper poetry press recipes research
school schools science shop software sport sports story theatre travel university village weather wiki work
workshop""".split()


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains where the path starts so."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without a ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as struct of ``rule`` and ``verdict``."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def topic_weights(blocked: list[str], allowed: list[str], smoothing: float = 0.5) -> dict[str, float]:
    """Naive Bayes log odds (blocked against allowed) per word of the examples.
    Words that no example holds say nothing either way."""
    vocabulary = sorted({*blocked, *allowed})
    chance = lambda w, own: (own.count(w) + smoothing) / (len(own) + smoothing * len(vocabulary))
    return {w: math.log(chance(w, blocked) / chance(w, allowed)) for w in vocabulary}


def word_counts(texts: DataFrame) -> DataFrame:
    """Counts of the words a-z in the column ``text`` of all rows."""
    found = F.regexp_extract_all(F.lower("text"), F.lit(rf"[a-z]{{2,{MAX_WORD}}}"), F.lit(0))
    return texts.select(F.explode(found).alias("word")).groupBy("word").count()


@F.pandas_udf(ArrayType(StringType()))
def likeliest_words(part: pd.Series, words: pd.Series, counts: pd.Series, total: pd.Series) -> pd.Series:
    """Viterbi split of a name, given the counts of its known substrings."""

    def split(name: str, known: dict[str, int], n: int) -> list[str]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - MAX_WORD), end):
                w = name[start:end]
                # an unknown word gets less likely with every letter
                chance = math.log(known[w] / n) if w in known else math.log(1 / n) - 2.3 * len(w)
                options.append((best[start][0] + chance, start))
            best.append(max(options))
        out, end = [], len(name)
        while end:
            out.append(name[best[end][1]:end])
            end = best[end][1]
        return out[::-1]

    rows = zip(part, words, counts, total, strict=True)
    return pd.Series([split(p, dict(zip(np.asarray(w), map(int, c), strict=True)), int(n) + 1) for p, w, c, n in rows])


def segment_hosts(hosts: DataFrame, counts: DataFrame, listed: Iterable[str] = ()) -> DataFrame:
    """Words of every distinct ``host``, as ``host`` and ``host_words``. The
    ``listed`` words are known even where no text holds them."""
    parts = hosts.select("host").distinct().select(
        "host", F.explode(F.array_distinct(F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0)))).alias("part"))
    distinct = parts.select("part").distinct()
    start = F.explode(F.sequence(F.lit(1), F.length("part"))).alias("start")
    pieces = distinct.select("part", start).select(
        "part", F.explode(F.sequence(F.lit(1), F.least(F.lit(MAX_WORD), F.length("part") - F.col("start") + 1))).alias("n"),
        "start").select("part", F.expr("substring(part, start, n)").alias("word")).distinct()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total"))
    added = F.when(F.col("word").isin(*listed), F.greatest(F.lit(1), F.ceil(F.col("total") * LISTED_SHARE))).otherwise(0)
    known = pieces.join(counts, "word", "left").crossJoin(F.broadcast(total)).withColumn(
        "count", F.coalesce("count", F.lit(0)) + added).groupBy("part", "total").agg(
        F.collect_list(F.when(F.col("count") > 0, F.struct("word", "count"))).alias("known"))
    split = known.select("part", likeliest_words("part", F.col("known.word"), F.col("known.count"), "total").alias("words"))
    return parts.join(split, "part").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))


def judge_urls(pages: DataFrame, counts: DataFrame, rules: tuple[Rule, ...] = RULES,
               weights: dict[str, float] | None = None, prior: float = -1.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to every page.

    A fitting rule decides; else a page is blocked when the log odds of its
    host and path words and the ``prior`` sum to more than 0. Null URLs and
    URLs without ``://`` have an empty host and path, fit no rule and are
    allowed. Input columns with the names of new ones are replaced.
    """
    weights = weights or topic_weights(BLOCKED_TOPICS, ALLOWED_TOPICS)
    added = ["host", "path", "rule", "verdict", "score"]
    host, path = url_parts(F.col("url"))
    parsed = pages.select(*[c for c in pages.columns if c.lower() not in added], host.alias("host"), path.alias("path"))
    hosts = segment_hosts(parsed, counts, weights).withColumnRenamed("host", "__host")
    odds = F.create_map(*[x for w, v in weights.items() for x in (F.lit(w), F.lit(v))])
    path_words = F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+"), F.lit(0))
    found = F.concat(F.coalesce("host_words", F.array().cast("array<string>")), path_words)
    score = F.aggregate(found, F.lit(float(prior)), lambda a, w: a + F.coalesce(F.try_element_at(odds, w), F.lit(0.0)))
    judged = parsed.join(hosts, F.col("host") == F.col("__host"), "left").withColumns(
        {"score": score, "__rule": matching_rule(F.col("host"), F.col("path"), rules)})
    method = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.withColumns({"rule": F.col("__rule.rule"), "verdict": F.coalesce("__rule.verdict", method)}).drop(
        "__host", "host_words", "__rule")
