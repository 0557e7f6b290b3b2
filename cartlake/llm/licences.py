"""Find licence statements in documents and name their family.

A paragraph, a line of a text, becomes a sparse vector of its words and word
pairs. A multinomial logistic regression gives each licence family and an
"unknown" class a probability. The unknown class is learnt from ordinary
paragraphs, and others of them that training hasn't seen set how sure the model
must be. A prediction stands only if the paragraph also holds most of the word
pairs of one of the family's templates. Most paragraphs lack the words without
which no template can agree that far; they need no features and no prediction.

Training and scoring use Spark's own functions and models throughout.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Statements by which texts name their licence.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Licensed under the BSD 3-Clause License",
    ),
    "creative commons": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "mozilla": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "reserved rights": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
}
FAMILIES = sorted(TEMPLATES)
#: What all ordinary paragraphs together weigh in training, where a whole template weighs 8.
ORDINARY_WEIGHT = 3000.0
FEATURES = 1 << 14
MIN_OVERLAP = 0.6
#: Words so frequent that asking for them would leave out few paragraphs.
FREQUENT_WORDS = frozenset("a and any are be by from in is it may not of or the this to under with without you".split())


def _grams(text: Column) -> Column:
    """Distinct words and word pairs; numbers count as one word, so versions don't matter."""
    words = F.filter(F.split(F.regexp_replace(F.lower(text), r"\d+(?:\.\d+)*", " 0 "), r"[^\p{L}0-9]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def needed_words() -> list[str]:
    """Words of which a paragraph must hold one, or it agrees with no template by ``MIN_OVERLAP``.

    For each template, words are taken until the words and pairs without them are
    too few. Long words that several templates share come first, frequent words last.
    """
    split = [re.findall(r"[a-z0]+", re.sub(r"\d+(?:\.\d+)*", " 0 ", t.lower())) for own in TEMPLATES.values() for t in own]
    needed: set[str] = set()
    for words in split:
        grams = {(word,) for word in words} | set(zip(words, words[1:]))
        order = sorted(set(words) - {"0"}, key=lambda word: (
            word in FREQUENT_WORDS, len(word) < 6, word not in needed, -sum(word in other for other in split), -len(word), word))
        left = set(grams)
        for word in order:
            if len(left) < MIN_OVERLAP * len(grams):
                break
            needed.add(word)
            left = {gram for gram in left if word not in gram}
    return sorted(needed)


def _may_agree(text: Column) -> Column:
    """Whether ``text`` holds one of the needed words."""
    lowered, (first, *more) = F.lower(text), needed_words()
    held = lowered.contains(first)
    for word in more:
        held |= lowered.contains(word)
    return held


def paragraphs(documents: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text``: the lines of all texts, numbered from 0."""
    return documents.select(
        F.col("doc_id").cast("long"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("paragraph", "text"))


@dataclass
class LicenceModel:
    """The regression, whose class 0 is unknown, and the probability it must reach."""

    regression: LogisticRegressionModel
    threshold: float


def _with_features(rows: DataFrame) -> DataFrame:
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(rows.withColumn("grams", _grams(F.col("text"))))


def _scored(rows: DataFrame, regression: LogisticRegressionModel) -> DataFrame:
    chances = F.slice(vector_to_array("probability"), 2, len(FAMILIES))
    # Exploding one row into itself keeps later filters from computing all of this a second time.
    scored = regression.transform(rows).select(*rows.columns, F.explode(F.array(chances)).alias("_chances"))
    best = F.array_max("_chances")
    return scored.withColumn("family", F.element_at(
        F.array(*map(F.lit, FAMILIES)), F.array_position("_chances", best).cast("int"))).withColumn("probability", best)


def _overlap_with(family: str) -> Column:
    """The largest share of a template of ``family`` that the row's word pairs hold."""
    shares = [F.size(F.array_intersect("grams", _grams(F.lit(t)))) / F.size(_grams(F.lit(t))) for t in TEMPLATES[family]]
    return F.greatest(F.lit(0.0), *shares)


def _template_overlap() -> Column:
    """The overlap with the row's own family."""
    return F.coalesce(*(F.when(F.col("family") == family, _overlap_with(family)) for family in FAMILIES))


def _ordinary(documents: DataFrame) -> DataFrame:
    """``text`` of every paragraph that the model may be asked about and that names no licence."""
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    asked = paragraphs(documents).where(_may_agree(F.col("text"))).where(
        ~F.arrays_overlap(words, F.array(F.lit("license"), F.lit("licensed"), F.lit("licence"))))
    # Exploding one row into itself keeps the filter from computing the word pairs once per template.
    pairs = asked.select("text", F.explode(F.array(_grams(F.col("text")))).alias("grams"))
    return pairs.where(F.greatest(*map(_overlap_with, FAMILIES)) < MIN_OVERLAP).select("text")


def train_licences(documents: DataFrame) -> LicenceModel:
    """Learn from the templates, whole and in parts, and from all ordinary paragraphs of ``documents``.

    A hash of the text deals the ordinary paragraphs into those that the regression
    sees and those that set the threshold, so copies never stand on both sides.
    """
    spark = documents.sparkSession
    rows = []
    for label, family in enumerate(FAMILIES, 1):
        for template in TEMPLATES[family]:
            parts = template.split()
            rows += [(" ".join(parts[k:]), float(label), 8.0) for k in range(0, max(1, len(parts) // 3))]
    ordinary = _ordinary(documents).persist(StorageLevel.DISK_ONLY)
    try:
        seen = F.xxhash64("text") % 2 == 0
        learnt = ordinary.where(seen)
        weight = ORDINARY_WEIGHT / max(1, learnt.count())
        training = spark.createDataFrame(rows, "text string, label double, weight double").unionByName(
            learnt.select("text", F.lit(0.0).alias("label"), F.lit(weight).alias("weight")))
        regression = LogisticRegression(maxIter=30, regParam=0.001, family="multinomial", weightCol="weight").fit(
            _with_features(training))
        highest = _scored(_with_features(ordinary.where(~seen)), regression).agg(F.max("probability")).first()[0]
    finally:
        ordinary.unpersist()
    return LicenceModel(regression, max(0.5, min(0.95, highest or 0.0)))


def licence_statements(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id, paragraph, family, probability, template_overlap`` for every licence statement in ``documents``.

    ``paragraph`` counts the lines of a text from 0. NULL and empty texts have no
    statements. Repeated rows give theirs each, and a NULL ``doc_id`` is passed on.
    Other columns are ignored.
    """
    scored = _scored(_with_features(paragraphs(documents).where(_may_agree(F.col("text")))), model.regression)
    return scored.where(F.col("probability") >= model.threshold).withColumn("template_overlap", _template_overlap()).where(
        F.col("template_overlap") >= MIN_OVERLAP).select("doc_id", "paragraph", "family", "probability", "template_overlap")
