"""Find licence notices in documents with a trained paragraph classifier.

Logistic regression on hashed word n-grams tells licence families and ordinary prose apart.  A
family counts only above a probability that the corpus' own sentences with such words, but without
a notice, stay under, and a comparison with the family's notices confirms it.  All of these sentences
train and calibrate the classifier.  Everything runs as DataFrame expressions and Spark's own ML stages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from citeweave.operators.frames import RoundStore

UNKNOWN = "unknown"
# Each licence family's full name and its identifier in source files.
NAMES = {
    "Apache": ("Apache License, Version 2.0", "Apache-2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "BSD": ("BSD 3-Clause License", "BSD-3-Clause"),
    "GPL": ("GNU General Public License, version 3", "GPL-3.0-or-later"),
    "LGPL": ("GNU Lesser General Public License, version 3", "LGPL-3.0-or-later"),
    "AGPL": ("GNU Affero General Public License, version 3", "AGPL-3.0-or-later"),
    "MPL": ("Mozilla Public License, version 2.0", "MPL-2.0"),
    "Eclipse": ("Eclipse Public License 2.0", "EPL-2.0"),
    "Unlicense": ("Unlicense", "Unlicense"),
    "CC0": ("CC0 1.0 Universal", "CC0-1.0"),
    "Creative Commons": ("Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
}
# Notices that any licence may have.
FORMS = ("Licensed under the {}.", "Released under the {}.", "This project is licensed under the {}.", "This work is licensed under a {}.",
         "Distributed under the terms of the {}.")
# Public standard notices of single families.
NOTICES = {
    "Apache": ("You may not use this file except in compliance with the License.",),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "BSD": ("Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "GPL": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "You should have received a copy of the GNU General Public License along with this program."),
    "LGPL": ("This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
             "You should have received a copy of the GNU Lesser General Public License along with this library."),
    "AGPL": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
             "You should have received a copy of the GNU Affero General Public License along with this program."),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "Eclipse": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",),
    "Creative Commons": ("Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0."),
}
# Ordinary sentences that use the same words.
PROSE = ("The driver showed his license to the officer.", "The terms of the contract were discussed in public.",
         "She asked for permission to use the source of the quotation.", "A copy of the book is in the general library.",
         "The museum grants free entry to any person under ten.", "Version 2.0 of the plan was released in May.",
         "The new law on copyright was debated for years.", "This program starts at eight and is free of charge.")
BUCKETS = 2**15
CALIBRATION = 0.999       # share of the sentences without a notice that must stay under the probability of one
MIN_SHARED = 0.5          # share of a notice's word pairs that a sentence must hold
# A line break within a sentence: the line has 20 characters or more and no closing mark, and the next one isn't
# blank.  The comment mark that starts the next line goes with it.
WRAP = r"\r?\n(?<=[^\n]{20}\n)(?<![.!?:][ \t]{0,4}\r?\n)[ \t]*(?:(?:[#*;%>]+|//+|--+)[ \t]*)?(?=[^\s#*;%>/-])"
SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"


def _words(text: str) -> Column:
    """Lower-case words with numbers made alike."""
    plain = F.regexp_replace(F.lower(text), r"\d+(\.\d+)*", "0")
    return F.filter(F.split(plain, r"[^\p{L}0]+"), lambda w: w != "")


def _with_grams(paragraphs: DataFrame) -> DataFrame:
    pairs = F.when(F.size("_words") > 1, F.zip_with(F.slice("_words", F.lit(1), F.size("_words") - 1), F.slice("_words", F.lit(2), F.size("_words") - 1),
                                                    lambda a, b: F.concat_ws(" ", a, b))).otherwise(F.array().cast("array<string>"))
    return (paragraphs.withColumn("_words", _words("paragraph")).withColumn("_pairs", F.array_distinct(pairs))
            .withColumn("_grams", F.concat("_words", "_pairs")))


def known_notices() -> list[tuple[str, str]]:
    """Family and text of every notice to learn from."""
    return [(family, text) for family, (name, identifier) in NAMES.items()
            for text in (*(form.format(name) for form in FORMS), f"SPDX-License-Identifier: {identifier}", *NOTICES[family])]


def naming_pairs(notices: list[tuple[str, list[str]]]) -> list[list[str]]:
    """For each notice (family and word pairs), the pairs that no other family's notices hold."""
    families = Counter(pair for _, pair in {(family, pair) for family, pairs in notices for pair in pairs})
    return [[pair for pair in pairs if families[pair] == 1] for _, pairs in notices]


def telling_pairs(notices: list[tuple[str, list[str]]]) -> str:
    """A pattern that fits every lower-case text that a notice can confirm.

    Such a text holds MIN_SHARED of the notice's word pairs, one of its naming pairs among them.  It
    lacks a limited number of pairs, so it also holds one of any larger choice of naming pairs; the
    longest are chosen.
    """
    seconds = defaultdict(set)
    for (_, pairs), naming in zip(notices, naming_pairs(notices)):
        lacking = len(pairs) - math.ceil(MIN_SHARED * len(pairs))
        for pair in sorted(naming, key=lambda p: (-len(p), p))[: lacking + 1]:
            first, second = re.sub(r"(?<!\d)0", r"\\d[\\d.]*", pair).split(" ")
            seconds[first].add(second)
    return r"(?<![\p{L}\d])(?:" + "|".join(
        rf"{first}[^\p{{L}}\d]+(?:{'|'.join(sorted(rest))})" for first, rest in sorted(seconds.items())) + ")"


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """doc_id, position (from 0) and text of every paragraph that isn't blank.

    A line break ends a paragraph unless the line is merely wrapped; wrapped lines are joined.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split(F.regexp_replace("text", WRAP, " "), r"\r?\n")).alias("position", "paragraph"))
            .where(F.trim("paragraph") != ""))


def find_licenses(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Licence notices in all paragraphs of whole texts, judged sentence by sentence.

    Returns one row per notice: doc_id, position (number of the paragraph, from 0), sentence (number
    within it), family, probability, shared (the share of the closest notice's word pairs that the
    sentence holds) and paragraph (the sentence's text).  A notice gives the same family whether it
    stands on one line or is wrapped over several.  Licences of other families aren't reported.  Null
    and empty texts have no notices, nor has an empty table; repeated rows give repeated notices.
    """
    families = [*NAMES, UNKNOWN]
    texts = [*known_notices(), *((UNKNOWN, text) for text in PROSE)]
    known = _with_grams(spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(text).alias("paragraph"), F.lit(float(families.index(family))).alias("label")) for family, text in texts]))))
    notices = [(families[int(row["label"])], row["_pairs"]) for row in known.where(F.col("label") < len(NAMES)).collect()]
    telling = telling_pairs(notices)
    candidates = (paragraphs_of(docs.where(F.lower("text").rlike(telling))).where(F.lower("paragraph").rlike(telling))
                  .select("doc_id", "position", F.posexplode(F.split("paragraph", SENTENCE_END)).alias("sentence", "paragraph"))
                  .where(F.lower("paragraph").rlike(telling)))
    by_family = {name: F.array(*[F.struct(F.array(*map(F.lit, pairs)).alias("pairs"), F.array(*map(F.lit, naming)).alias("naming"))
                                 for (family, pairs), naming in zip(notices, naming_pairs(notices)) if family == name and naming]) for name in NAMES}

    def shared(entries: Column) -> Column:
        return F.array_max(F.transform(entries, lambda notice: F.when(
            F.arrays_overlap(notice["naming"], "_pairs"), F.size(F.array_intersect(notice["pairs"], "_pairs")) / F.size(notice["pairs"]))))

    # written, since training reads them often; those that no family can confirm are the unknown class
    asked = RoundStore(spark, "licence-sentences").put(_with_grams(candidates).withColumn(
        "_possible", F.coalesce(shared(F.flatten(F.array(*by_family.values()))) >= MIN_SHARED, F.lit(False))))
    others = asked.where("not _possible").select("paragraph", "_words", "_pairs", "_grams")
    weight = min(1.0, len(texts) / max(others.count(), 1))       # together they weigh no more than the known texts
    unknown = others.withColumn("label", F.lit(float(len(NAMES)))).withColumn("weight", F.lit(weight))
    tf = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True)
    fit = LogisticRegression(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction",
                             weightCol="weight", regParam=0.003, maxIter=40, family="multinomial")
    model = Pipeline(stages=[tf, fit]).fit(known.withColumn("weight", F.lit(1.0)).unionByName(unknown))

    def best(frame: DataFrame) -> DataFrame:
        share = F.slice(vector_to_array("_probability"), 1, len(NAMES))
        return model.transform(frame).withColumn("probability", F.array_max(share)).withColumn(
            "family", F.get(F.array(*map(F.lit, NAMES)), F.array_position(share, F.array_max(share)).cast("int") - 1))

    usual = best(unknown).agg(F.percentile_approx("probability", CALIBRATION, 100_000)).first()[0] or 0.0
    of_family = F.create_map(*[x for name, entries in by_family.items() for x in (F.lit(name), entries)])[F.col("family")]
    return (best(asked.where("_possible")).where(F.col("probability") > F.lit(max(usual, 0.3))).withColumn("shared", shared(of_family))
            .where(F.col("shared") >= MIN_SHARED).select("doc_id", "position", "sentence", "family", "probability", "shared", "paragraph"))


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice in the documents table."""
    return find_licenses(spark, spark.read.parquet(f"{tables}/documents.parquet"))
