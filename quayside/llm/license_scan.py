"""License scans: a trained paragraph classifier with template confirmation.

A multinomial logistic regression over word n-grams (one and two words, made
sparse by an L1 penalty) is trained on the license statements below, their
shortened variants, and statements that name no listed license. Its weights
become a column expression. A paragraph gets a family when the probability
reaches the level that kept held-out unknown statements out, and when enough
words of one of the family's templates occur in it. Lines are judged alone
first; what no line states alone may be a notice wrapped over lines, so the
others are judged together with their neighbours. Scanning uses DataFrame
expressions only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Short statements and notices by which texts name their license.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the Apache License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "you can redistribute it under the terms of the GNU General Public License version 3"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0"],
    UNKNOWN: ["All rights reserved", "Licensed under the terms of the agreement", "Driving license required",
              "The license was released in the city", "Permission to enter is granted by the office",
              "This work is under copyright of the author", "a public version of the report is free of charge",
              "the general terms of use of this file", "Released under a custom license", "See the license for details",
              "This software is proprietary", "the software version was released"],
}

# Every known template has one of these; other paragraphs need no scoring.
SIGNAL = r"(?i)licen[sc]|permission\W+is\W+hereby|redistribut"
LEAST_SHARED = 0.7
# Lines before and after that a wrapped notice may reach.
NEIGHBOURS = 4
COMMENT_MARKS = r"^[\s#*/;%!<>-]+"


def _ngrams(text: Column) -> Column:
    """Distinct words and word pairs, in lower case."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:\.[0-9]+)*"), F.lit(0))
    pairs = F.zip_with(found, F.slice(found, F.lit(2), F.greatest(F.size(found), F.lit(1))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(F.concat(found, pairs)))


@dataclass(frozen=True)
class LicenseModel:
    """Weights per n-gram and family, and the least probability to accept."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    threshold: float


def _variants() -> list[tuple[str, str, bool]]:
    """Templates and shortened variants; every fourth variant is held out."""
    out = []
    for family, statements in TEMPLATES.items():
        for statement in statements:
            out.append((family, statement, False))
            parts = statement.split()
            for i in range(len(parts) if len(parts) > 4 else 0):
                out.append((family, " ".join(parts[:i] + parts[i + 1:]), i % 4 == 3))
    return out


def train_license_model(spark: SparkSession, penalty: float = 0.002) -> LicenseModel:
    """Fit the classifier and set its threshold on the held-out variants."""
    families = list(TEMPLATES)
    rows = [(float(families.index(f)), s, held) for f, s, held in _variants()]
    data = spark.createDataFrame(rows, "label double, text string, held boolean").coalesce(1).withColumn(
        "grams", _ngrams(F.col("text"))).cache()
    features = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(data)
    table = features.transform(data)
    model = LogisticRegression(family="multinomial", regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(table.where("not held"))
    weights = model.coefficientMatrix.toArray()
    kept = {g: [round(float(x), 4) for x in weights[:, i]] for i, g in enumerate(features.vocabulary) if weights[:, i].any()}
    fitted = LicenseModel(families, [float(x) for x in model.interceptVector], kept, 0.0)
    unknown = data.where((F.col("label") == families.index(UNKNOWN)) & F.col("held"))
    top = unknown.select(_prediction(F.col("grams"), fitted).alias("p")).where(
        F.col("p.family") != UNKNOWN).agg(F.max("p.probability")).first()[0]
    data.unpersist()
    return LicenseModel(families, fitted.intercepts, kept, max(0.5, (top or 0.0) + 0.01))


def _prediction(grams: Column, model: LicenseModel) -> Column:
    """Likeliest family of a paragraph and its probability."""
    table = F.create_map(*[x for g, w in model.weights.items() for x in (F.lit(g), F.array(*map(F.lit, w)))])
    start = F.array(*map(F.lit, model.intercepts))
    scores = F.aggregate(F.filter(grams, lambda g: g.isin(*model.weights)), start,
                         lambda acc, g: F.zip_with(acc, F.try_element_at(table, g), lambda a, b: a + b))
    bind = lambda value, use: F.transform(F.array(value), use)[0]
    names = F.array(*map(F.lit, model.families))
    return bind(scores, lambda s: F.struct(
        F.element_at(names, F.array_position(s, F.array_max(s)).cast("int")).alias("family"),
        (1 / F.aggregate(s, F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max(s)))).alias("probability")))


def _confirmed(family: Column, grams: Column) -> Column:
    """Whether most n-grams of one of the family's templates occur, and all
    that tell versions and kin apart: numbers, and the GNU GPL from the LGPL."""
    out = F.lit(False)
    for name, statements in TEMPLATES.items():
        if name == UNKNOWN:
            continue
        for statement in statements:
            found = re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", statement.lower())
            own = sorted({*found, *(f"{a} {b}" for a, b in zip(found, found[1:], strict=False))})
            shared = F.size(F.array_intersect(grams, F.array(*map(F.lit, own))))
            telling = [g for g in own if re.fullmatch(r"[0-9.]+|version [0-9.]+|gnu general", g) and g != "version 2.0"]
            told = F.size(F.array_intersect(grams, F.array(*map(F.lit, telling)))) == len(telling) if telling else F.lit(True)
            out = out | ((family == name) & (shared >= LEAST_SHARED * len(own)) & told)
    return out


def scan_licenses(docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """Add ``licenses``, the distinct families that a document states (sorted,
    empty when none), and ``n_license_paragraphs``.

    Paragraphs are the lines of a text, or a notice wrapped over lines without
    a blank one between. Null and empty texts state nothing;
    repeated rows get equal results; input columns of the same names are
    replaced. Paragraphs judged unknown, unsure or unconfirmed do not count.
    """
    model = model or train_license_model(docs.sparkSession)
    bind = lambda value, use: F.transform(F.array(value), use)[0]

    def family(paragraph: Column) -> Column:
        return bind(_ngrams(paragraph), lambda g: bind(_prediction(g, model), lambda p: F.when(
            (p["family"] != UNKNOWN) & (p["probability"] >= model.threshold) & _confirmed(p["family"], g), p["family"])))

    def wrapped(paragraph: Column) -> Column:
        def around(lines: Column) -> Column:
            near = lambda i: F.array_join(F.slice(lines, F.greatest(F.lit(1), i + 1 - NEIGHBOURS), F.lit(2 * NEIGHBOURS + 1)), " ")
            return F.transform(lines, lambda line, i: F.when(
                F.concat_ws(" ", line, F.get(lines, i + 1)).rlike(SIGNAL), family(near(i))))
        return F.array_distinct(F.array_compact(bind(F.split(paragraph, "\n"), around)))

    def stated(lines: Column) -> Column:
        def with_wrapped(alone: Column) -> Column:
            # a line that states a license alone ends the paragraph before it
            rest = F.zip_with(lines, alone, lambda line, f: F.when(f.isNull(), F.regexp_replace(line, COMMENT_MARKS, "")).otherwise(""))
            paragraphs = F.filter(F.split(F.array_join(rest, "\n"), "\n\n+"), lambda p: p.contains("\n") & p.rlike(SIGNAL))
            return F.concat(F.array_compact(alone), F.flatten(F.transform(paragraphs, wrapped)))
        return bind(F.transform(lines, lambda line: F.when(line.rlike(SIGNAL), family(line))), with_wrapped)

    named = F.when(F.col("text").rlike(SIGNAL), bind(F.split("text", "\n"), stated)).otherwise(
        F.array().cast("array<string>"))
    own = [c for c in docs.columns if c.lower() not in ("licenses", "n_license_paragraphs")]
    return docs.withColumn("__named", F.coalesce(named, F.array().cast("array<string>"))).select(
        *own, F.sort_array(F.array_distinct("__named")).alias("licenses"),
        F.size("__named").cast("long").alias("n_license_paragraphs"))
