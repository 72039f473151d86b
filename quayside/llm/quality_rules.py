"""Quality rules: distribution divergence from language references.

Two histograms of every document are compared with those of its language by
Jensen-Shannon distance: character classes, and the shares of the language's
common words, without which no running text gets by. Symbol noise, shouting, word lists and endless repetition
move one of them far from running prose. Documents too short for a stable
histogram are not judged by divergence. The references are sums over all
documents of a language, so they follow the corpus.

Everything is a DataFrame expression; only the references (one row per listed
language) are aggregated, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import store
from quayside.llm.text import spaced

# Common words of running text per language, the most common first.
COMMON_WORDS = {
    "en": """the of and to in a is that for it was on with as be by at this from are or an not have he his you i but they
        which we had were has their been its can will all would there if more when who one so no what about out up
        into do than her she him my them some could other time only then your me now also our""".split(),
    "fr": """de la le et les des en un du une à est que pour dans par qui il sur au plus pas ne ce avec se son sa sont ou
        a aux elle été mais nous on cette ses comme vous je ils ont leur fait être y si tout même entre deux sans
        aussi ces après où était bien peut très donc""".split(),
    "de": """der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er
        hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur
        bis mehr durch man sein wurde ich wir kann wenn ihre was""".split(),
    "es": """de la que el en y a los del se las por un para con no una su al es lo como más o pero sus le ha me si sin
        sobre este ya entre cuando todo esta ser son dos también fue había era muy años hasta desde está mi porque
        qué sólo han yo hay vez puede todos así nos ni parte tiene él uno donde""".split(),
}
N_SINGLE = 5  # words with a bin of their own; the others share one

# Character classes counted by pattern, none of them lower-case letters. The
# bytes of characters beyond ASCII form another class, all other characters of
# words the last.
CLASS_PATTERNS = {
    "upper": "[A-Z\u00c0-\u00de]",
    "digit": "[0-9]",
    "stop": "[.,;:!?'\"()-]",
    "symbol": "[#*$%&|<>]",
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_bins", "word_bins"]

MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.22
# A text without any common word lies at 0.32 or more, clean prose mostly below 0.15.
MAX_WORD_DISTANCE = 0.21


def _with_rest(counts: str, whole: str) -> Column:
    """The counts and, as a last bin, what they leave of the whole."""
    counted = F.aggregate(counts, F.lit(0), lambda a, x: a + x)
    return F.concat(counts, F.array(F.greatest(F.lit(0), F.col(whole) - counted)))


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add the counts and histograms of every document.

    New columns (an input column of the same name is replaced): ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``class_bins`` and ``word_bins`` (null for a language not listed). A null
    text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    listed = F.create_map(*[x for lang, common in COMMON_WORDS.items()
                            for x in (F.lit(lang), F.array(*map(F.lit, common[:N_SINGLE])))])
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    common = [F.concat(F.lit(" "), F.col("__listed")[i], F.lit(" ")) for i in range(N_SINGLE)]
    others = F.lit(0)
    for lang, words in COMMON_WORDS.items():
        others = F.when(F.col("lang") == lang, F.size(F.filter("__words", _one_of(words[N_SINGLE:])))).otherwise(others)
    return (
        docs.withColumns({
            "__spaced": F.concat(F.lit(" "), spaced(F.col("text")), F.lit(" ")), "__lines": lines,
            "__listed": listed[F.col("lang")], "__marks": F.regexp_replace(text, "[a-z\u00df-\u00ff \\n]+", ""),
        })
        .withColumns({
            "__words": F.array_remove(F.split("__spaced", " "), ""),
            "word_chars": F.length(F.replace("__spaced", F.lit(" "))),
            "__marked": F.array(*[F.regexp_count("__marks", F.lit(p)) for p in CLASS_PATTERNS.values()],
                                F.octet_length(text) - F.length(text)),
            "__common": F.array(*[
                ((F.length("__spaced") - F.length(F.replace("__spaced", w))) / F.length(w)).cast("int") for w in common]),
        })
        .withColumns({"n_words": F.size("__words"), "__common": F.concat("__common", F.array(others)), "__hashed": F.transform("__words", lambda w: F.xxhash64(w))})
        .withColumn("__pairs", _joined("__hashed", "__hashed", 1))
        .withColumn("__fours", _joined("__pairs", "__pairs", 2))
        .withColumn("__windows", F.slice(_joined("__fours", "__hashed", 4), F.lit(1), F.greatest(F.lit(0), F.col("n_words") - 4)))
        .select(
            *[c for c in docs.columns if c.lower() not in MEASURES],
            F.col("n_words").cast("long"), F.col("word_chars").cast("long"),
            F.col("__marked")[list(CLASS_PATTERNS).index("symbol")].cast("long").alias("n_symbols"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
            _covered(F.col("__windows")).cast("long").alias("n_repeat_words"),
            _with_rest("__marked", "word_chars").alias("class_bins"),
            F.when(F.col("__listed").isNotNull(), _with_rest("__common", "n_words")).alias("word_bins"),
        )
    )


def _one_of(words: list[str]) -> Callable[[Column], Column]:
    return lambda w: w.isin(*words)


def _joined(left: str, right: str, shift: int) -> Column:
    """Hash of every element with the one ``shift`` places on; the last
    ``shift`` elements have no partner and mean nothing."""
    later = F.slice(right, F.lit(shift + 1), F.size(right))
    return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))


def language_references(measured: DataFrame) -> DataFrame:
    """Summed histograms of every listed language over all its documents."""
    summed = lambda bins, n: F.array(*[F.sum(F.col(bins)[i]).cast("double") for i in range(n)])
    return measured.where(F.col("lang").isin(*COMMON_WORDS)).groupBy("lang").agg(
        summed("class_bins", len(CLASS_PATTERNS) + 2).alias("ref_classes"),
        summed("word_bins", N_SINGLE + 2).alias("ref_words"))


def js_distance(bins: str, reference: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of equal length,
    given as array columns; null when either is empty or missing."""
    total = lambda name: F.aggregate(name, F.lit(0.0), lambda a, x: a + x)
    shares = lambda name: F.transform(name, lambda x: x / total(name))
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(shares(bins), shares(reference), lambda p, q: part(p, q) + part(q, p))
    divergence = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2
    return F.when((total(bins) > 0) & (total(reference) > 0), F.sqrt(F.greatest(F.lit(0.0), divergence)))


def judge_documents(measured: DataFrame, references: DataFrame | None = None, min_words: int = MIN_WORDS,
                    max_class_distance: float = MAX_CLASS_DISTANCE,
                    max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Replace the histograms of measured documents by ``base_failed``, the
    distances ``class_distance`` and ``word_distance``, and the verdict ``kept``.

    Documents with fewer than 10 words, or with over a fifth of their words in
    repeated 5-word windows, fail the base rules. Below ``min_words`` words,
    and for languages without a reference, divergence does not decide.
    Repeated rows get equal verdicts.
    """
    references = language_references(measured) if references is None else references
    refs = F.broadcast(references.select(F.col("lang").alias("__lang"), "ref_classes", "ref_words"))
    far = (F.col("class_distance") > max_class_distance) | (F.col("word_distance") > max_word_distance)
    return (
        measured.join(refs, F.col("lang") == F.col("__lang"), "left")
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn("class_distance", js_distance("class_bins", "ref_classes"))
        .withColumn("word_distance", js_distance("word_bins", "ref_words"))
        .withColumn("kept", ~F.col("base_failed") & ~((F.col("n_words") >= min_words) & F.coalesce(far, F.lit(False))))
        .drop("__lang", "ref_classes", "ref_words", "class_bins", "word_bins")
    )


def _covered(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, given one hash per
    window in text order. Texts without a repeated window, nearly all, skip
    the sort."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hits = lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
        lambda x: x["i"]))
    count = lambda at: F.aggregate(
        at, F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(5), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"])
    bind = lambda value, use: F.transform(F.array(value), use)[0]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        bind(placed, lambda s: bind(hits(s), count)))


def passing_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns as given."""
    packed = docs.select("lang", "text", F.struct(*docs.columns).alias("__row"))
    return judge_documents(store(measure_documents(packed).drop("text"), "measured")).where("kept").select("__row.*")
