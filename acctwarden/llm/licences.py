"""Licence scans: a trained paragraph classifier, confirmed against notice templates.

Each line of a document is a paragraph.  A sparse multinomial logistic
regression over hashed words and word pairs gives each paragraph a licence
family or ``unknown``.  It learns the families from pieces of the templates
below, alone and amid corpus words, and ``unknown`` from all corpus
paragraphs that are scored and quote no template.
The probability that a family needs is set on held-out paragraphs so that at
most ``FALSE_RATE`` of the unknown ones pass.  A prediction counts only if half
of the notice's word pairs occur in the family's templates.

A paragraph is scored if it shares as many word pairs with the templates as a
confirmation needs at least, so none that could be confirmed is left out.  The path uses DataFrame functions and the JVM
side of Spark's machine learning only.  Null and empty texts and texts without
a notice give no licence; a document with several notices lists all.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwarden.llm.common import read, stored, words

#: Short notices and opening sentences of common licences, by family.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Distributed under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "CC BY 4.0",
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain under CC0 1.0, no license needed.",
        "This is free and unencumbered software released into the public domain.",
    ],
}
FAMILIES = ["unknown", *TEMPLATES]
#: Words of a template that a training piece spans at least.
PIECE = 4
#: A paragraph quotes a template if it holds this many of its word pairs, or more than half of them.
QUOTED = 8
#: Paragraphs whose words surround each template piece in training, at least, where there are as many.
AROUND = 25
FALSE_RATE = 0.001
CONFIRM = 0.5
BUCKETS = 1 << 14


def tokens(text: Column) -> Column:
    """Lower-case words without the punctuation around them."""
    return F.filter(words(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}.-]+|[.-]+(?=\\s|$)", " ")), lambda w: w != "")


def with_grams(df: DataFrame, text: str) -> DataFrame:
    """Add ``tokens``, ``pairs`` of neighbouring words, and ``grams``, both together."""
    pair = lambda w, i: F.concat_ws(" ", w, F.get("tokens", i + 1))
    # As the output of a generator, the words are computed once and not again for each use.
    return (df.withColumn("tokens", F.explode(F.array(tokens(F.col(text)))))
            .withColumn("pairs", F.transform(F.slice("tokens", 1, F.greatest(F.size("tokens") - 1, F.lit(0))), pair))
            .withColumn("grams", F.concat("tokens", "pairs")))


def template_table(spark: SparkSession) -> DataFrame:
    """(family, label, notice) for each template."""
    rows = [(f, FAMILIES.index(f), t) for f, ts in TEMPLATES.items() for t in ts]
    return spark.createDataFrame(rows, "family string, label int, notice string")


def comparable(spark: SparkSession) -> Column:
    """Whether a row's ``pairs`` hold as many of the templates' as a confirmed notice does at least."""
    known = [r[0] for r in with_grams(template_table(spark), "notice").select(F.explode("pairs")).distinct().collect()]
    return F.size(F.filter("pairs", lambda p: p.isin(known))) >= F.greatest(F.lit(1), F.least(F.lit(2), F.size("pairs")))


def paragraphs(docs: DataFrame) -> DataFrame:
    """Each line of ``docs`` (text, ...) that could be confirmed, as ``notice``."""
    lines = docs.withColumn("notice", F.explode(F.split("text", "\n"))).drop("text")
    return with_grams(lines, "notice").where(comparable(docs.sparkSession)).drop("tokens", "pairs", "grams")


def template_pieces(spark: SparkSession) -> DataFrame:
    """(label, notice) of runs of words of the templates."""
    n = F.size("tokens")
    return (with_grams(template_table(spark), "notice")
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(n - PIECE + 1, F.lit(1)))))
            .withColumn("length", F.explode(F.sequence(F.least(F.lit(PIECE), n - F.col("start") + 1), n - F.col("start") + 1)))
            .where("start = 1 or length % 3 = 0")
            .select("label", F.array_join(F.slice("tokens", F.col("start"), F.col("length")), " ").alias("notice")))


def training_rows(lines: DataFrame) -> DataFrame:
    """(label, grams, part, copies) of template pieces and of all ``lines`` (notice) that quote no template."""
    spark = lines.sparkSession
    pieces = [(i, *r) for i, r in enumerate(template_pieces(spark).distinct().orderBy("label", "notice").collect())]
    piece = spark.createDataFrame(pieces, "piece long, label int, notice string")
    notices = with_grams(template_table(spark), "notice").select(F.col("pairs").alias("of"))
    quoted = F.size(F.array_intersect("pairs", "of")) >= F.least(F.lit(QUOTED), F.floor(F.size("of") / 2) + 1)
    other = (with_grams(lines.groupBy("notice").agg(F.count(F.lit(1)).alias("copies")), "notice")
             .join(F.broadcast(notices), quoted, "left_anti").select("notice", "copies"))
    # Plain uses of the tell-tale words.
    plain = spark.createDataFrame([(t, 1) for t in (
        "a driving licence is needed to rent the car", "she lost her license and went home", "the shop sells beer without a licence",
        "the park is in the public domain of the town", "his license was taken by the police", "licensed doctors work in the clinic",
        "ask for permission before you enter", "the licensing office opens at nine")], "notice string, copies long")
    part = F.pmod(F.xxhash64("notice", F.lit(5)), F.lit(5)).alias("part")
    other = stored(other.unionByName(plain).select("*", part))
    # Notices also stand amid other words: each paragraph's words surround some pieces, more of them where paragraphs are few.
    # They stay in the paragraph's part: a held-out paragraph's words are not learned as those of a notice.
    each = min(len(pieces), math.ceil(AROUND * len(pieces) / other.count()))
    turn = F.explode(F.sequence(F.lit(0), F.lit(each - 1)))
    amid = (other.select(F.array_join(F.slice(words(F.col("notice")), 1, 12), " ").alias("around"), F.xxhash64("notice").alias("at"), "part", turn.alias("turn"))
            .withColumn("piece", F.pmod(F.pmod("at", F.lit(len(pieces))) + F.col("turn"), F.lit(len(pieces))))
            .join(F.broadcast(piece), "piece").select("label", F.concat_ws(" ", "around", "notice").alias("notice"), "part"))
    rows = (piece.select("label", "notice", part).unionByName(amid).withColumn("copies", F.lit(1).cast("long"))
            .unionByName(other.select(F.lit(0).alias("label"), "notice", "part", "copies")))
    return with_grams(rows, "notice").select("label", "grams", "copies", "part")


def best_family(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``label`` and ``probability`` of the likeliest family besides unknown."""
    p = vector_to_array("all")
    known = F.slice(p, 2, len(FAMILIES) - 1)
    return (model.transform(df).withColumn("probability", F.array_max(known))
            .withColumn("best", F.array_position(known, F.col("probability")).cast("int")).drop("all", "raw", "features"))


def fit(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and the probability that a family needs, learned from all of ``docs`` (text)."""
    return fit_paragraphs(paragraphs(docs.select("text")))


def fit_paragraphs(lines: DataFrame) -> tuple[PipelineModel, float]:
    rows = stored(training_rows(lines))
    known, unknown = rows.agg(F.sum(F.when(F.col("label") > 0, F.col("copies"))), F.sum(F.when(F.col("label") == 0, F.col("copies")))).first()
    # However large the corpus, its plain paragraphs weigh as much as the notices that stand amid the same words.
    weight = F.when(F.col("label") > 0, F.lit(1.0)).otherwise(F.col("copies") * (known / unknown))
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, probabilityCol="all", rawPredictionCol="raw",
                           predictionCol="predicted", weightCol="weight")]).fit(rows.where("part > 0").withColumn("weight", weight))
    # Rounded, so that the values counted stay few.
    passed = best_family(model, rows.where("part = 0 and label = 0")).agg(
        F.percentile(F.round("probability", 6), F.lit(1 - FALSE_RATE), F.col("copies"))).first()[0]
    return model, min(0.9, max(0.5, passed or 0.0))


def find_licences(docs: DataFrame, model: PipelineModel, needed: float) -> DataFrame:
    """Confirmed notices of ``docs`` (doc_id, text, ...): one row each with family, probability and similarity."""
    return confirmed(paragraphs(docs), model, needed)


def confirmed(lines: DataFrame, model: PipelineModel, needed: float) -> DataFrame:
    """The ``lines`` (notice, ...) that the model and the templates take for a notice."""
    notices = with_grams(lines, "notice")
    known = (with_grams(template_table(lines.sparkSession), "notice").groupBy(F.col("label").alias("best"), "family")
             .agg(F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("known")))
    scored = best_family(model, notices).where(F.col("probability") >= needed)
    # The notice may stand amid other words: only pairs from its first to its last known one are compared.
    hits = F.transform("pairs", lambda p: F.array_contains("known", p).cast("int"))
    compared = (scored.join(F.broadcast(known), "best").withColumn("hits", hits)
                .withColumn("first", F.array_position("hits", F.lit(1)).cast("int"))
                .withColumn("last", F.size("hits") + 1 - F.array_position(F.reverse("hits"), F.lit(1)).cast("int"))
                .where("first > 0"))
    count = F.aggregate("hits", F.lit(0), lambda a, x: a + x)
    return (compared.withColumn("similarity", count / (F.col("last") - F.col("first") + 1))
            .where((F.col("similarity") >= CONFIRM) & (count >= F.least(F.lit(2), F.size("hits"))))
            .drop("tokens", "pairs", "grams", "known", "hits", "first", "last", "best", "predicted"))


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence families named in each document, none for most."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    lines = stored(paragraphs(docs.withColumn("mark", F.xxhash64("text"))))
    found = confirmed(lines, *fit_paragraphs(lines))
    per = found.groupBy(F.col("doc_id").alias("of"), "mark").agg(
        F.array_sort(F.collect_set("family")).alias("licences"), F.max_by("family", "probability").alias("licence"),
        F.max("probability").alias("probability"), F.max("similarity").alias("similarity"))
    ids = docs.select("doc_id", F.xxhash64("text").alias("of_mark"))
    joined = ids.join(per, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("of_mark") == F.col("mark")), "left")
    return joined.select("doc_id", F.coalesce("licence", F.lit("unknown")).alias("licence"),
                         F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "probability", "similarity")
