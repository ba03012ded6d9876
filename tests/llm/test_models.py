"""Toxicity, licences, language model, source mix and vector search on rows made up here."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctwarden.llm import language_model, licences, mixing, toxicity, vector_search
from corpus_rows import sentence


# --------------------------------------------------------------- toxicity

def toxic_rows(rng, n):
    """Made-up insults in every third text."""
    bad = ["grubnok", "vlarfing", "idiot", "snorfwit"]
    rows = []
    for i in range(n):
        w = sentence(rng, rng.randint(20, 60)).split()
        if i % 3 == 0:
            for _ in range(4):
                w.insert(rng.randrange(len(w)), "you " + rng.choice(bad))
        rows.append((i, " ".join(w)))
    return rows


def test_toxic_texts_score_higher_on_held_out_rows(frame, rng):
    docs = frame(toxic_rows(rng, 600))
    labelled = docs.select("doc_id", "text", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(labelled.where("doc_id < 450"))
    got = model.score(labelled.where("doc_id >= 450")).collect()
    right = sum((r["score"] >= toxicity.THRESHOLD) == (r["toxic"] == 1) for r in got)
    assert right >= 0.95 * len(got) and all(0 <= r["score"] <= 1 for r in got)


def test_stage_keeps_columns_of_any_name(frame, rng):
    docs = frame(toxic_rows(rng, 300) + [(900, None), (901, ""), (None, "plain words here")]).withColumn("features", F.lit(1)).withColumn("score", F.lit("x"))
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"), F.lit(1).alias("quality"))
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {900, 901, None} <= ids and len([i for i in ids if i is not None and i < 300 and i % 3 == 0]) <= 5


def test_labels_of_one_kind_or_none(frame):
    docs = frame([(0, "a b"), (1, None)])
    none = docs.selectExpr("doc_id", "text", "0 as toxic").where("doc_id > 5")
    assert {r["score"] for r in toxicity.fit(none).score(docs.select("doc_id", "text")).collect()} == {0.0}
    one = docs.selectExpr("doc_id", "text", "1 as toxic")
    assert {r["score"] for r in toxicity.fit(one).score(docs.select("doc_id", "text")).collect()} == {1.0}


# --------------------------------------------------------------- licences

def test_notices_are_found_and_plain_uses_are_not(frame, rng):
    lines = {0: "Licensed under the Apache License, Version 2.0.", 1: "Released under the MIT License.", 2: "SPDX-License-Identifier: MPL-2.0",
             3: "He renewed his fishing licence at the lake.", 4: None, 5: "", 6: "Licensed under CC BY-NC 4.0."}
    docs = [(i, t and sentence(rng, 20) + "\n" + t + "\n" + sentence(rng, 20)) for i, t in lines.items()]
    docs += [(100 + i, sentence(rng, 30)) for i in range(300)]
    table = frame(docs)
    found = {r["doc_id"]: r["family"] for r in licences.find_licences(table, *licences.fit(table)).collect()}
    assert found == {0: "apache-2.0", 1: "mit", 2: "mpl-2.0", 6: "cc-by-nc"}


def test_notices_without_the_word_licence_are_found(frame, rng):
    lines = {0: "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
             1: "modification, are permitted provided that the following conditions are met:", 2: "Distributed under the GNU GPL v3", 3: "CC BY 4.0",
             4: "Redistribution and use in source and binary forms, with or without"}
    docs = [(i, sentence(rng, 20) + "\n" + t + "\n" + sentence(rng, 20)) for i, t in lines.items()] + [(100 + i, sentence(rng, 30)) for i in range(300)]
    table = frame(docs)
    found = {r["doc_id"]: r["family"] for r in licences.find_licences(table, *licences.fit(table)).collect()}
    assert found == {0: "bsd", 1: "bsd", 2: "gpl", 3: "cc-by", 4: "bsd"}


def test_plain_lines_that_share_words_with_notices_are_not_marked(frame, rng):
    # Made-up lines.
    plain = ["they rented it under the terms of the licence", "the use of this house is free of charge for all guests", "in the name of the law and of the king"]
    docs = [(i, sentence(rng, 5) + " " + plain[i % 3] + " " + sentence(rng, 5)) for i in range(300)] + [(1000, "Released under the MIT License.")]
    table = frame(docs)
    assert [r["doc_id"] for r in licences.find_licences(table, *licences.fit(table)).collect()] == [1000]


def test_every_plain_paragraph_is_learned_from(frame):
    # Made-up lines, more than a drawn part of a corpus would hold.
    docs = [(i, "\n".join(f"they rented house {i} {k} under the terms of the licence" for k in range(250))) for i in range(100)]
    rows = licences.training_rows(licences.paragraphs(frame(docs + docs[:1]).select("text")))
    plain = rows.where("label = 0 and array_contains(grams, 'rented house')").selectExpr("count(1)", "sum(copies)").first()
    assert tuple(plain) == (25_000, 25_250)


# --------------------------------------------------------- language model

def test_base_scores_and_counts(frame, rng):
    texts = {i: sentence(rng, rng.randint(0, 12)).replace("a", "A") for i in range(80)} | {80: None, 81: "  ", 82: "x y z\tz"}
    words = lambda t: [w.decode() for w in (t or "").encode().lower().split()]
    counts = Counter(w for i, t in texts.items() if i % 4 for w in [*words(t), None])
    total, known = sum(counts.values()), len(counts)
    docs = frame(texts.items()).selectExpr("doc_id as id", "doc_id % 4 = 0 as held", "text")
    got = language_model.score_texts(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        tokens = [*words(texts[r["id"]]), None]
        assert r["n_tokens"] == len(tokens) and r["train_tokens"] == total
        assert r["n_known"] == sum(counts[t] > 0 for t in tokens)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + known + 1)) for t in tokens))
        assert r["score"] < 0


def test_texts_like_the_training_ones_score_higher(frame, rng):
    words = sentence(rng, 50).split()
    rows = [(i, " ".join(rng.choice(words) for _ in range(20))) for i in range(200)] + [(1000, sentence(rng, 20)), (1001, " ".join(words[:20]))]
    got = {r["id"]: r["score"] for r in language_model.score_texts(frame(rows).selectExpr("doc_id as id", "doc_id >= 1000 as held", "text")).collect()}
    assert got[1001] > got[1000] + 10


def test_words_in_a_familiar_order_score_higher(frame, rng):
    line = sentence(rng, 30).split()
    rows = [(i, " ".join(line)) for i in range(50)] + [(1000, " ".join(line)), (1001, " ".join(sorted(line))), (1002, None), (1003, " \t")]
    got = {r["id"]: r for r in language_model.score_texts(frame(rows).selectExpr("doc_id as id", "doc_id >= 1000 as held", "text")).collect()}
    assert got[1000]["base_score"] == pytest.approx(got[1001]["base_score"])
    assert got[1000]["score"] > got[1001]["score"] + 10
    assert got[1002]["score"] == got[1003]["score"] < 0 and got[1002]["n_tokens"] == 1


def test_chunks_reach_python_one_at_a_time(frame, rng, monkeypatch):
    at_once, stored = [], language_model.stored

    def noted(df):
        at_once.append(df.sparkSession.conf.get(language_model.ROWS_AT_ONCE))
        return stored(df)

    monkeypatch.setattr(language_model, "stored", noted)
    docs = frame([(i, sentence(rng, 20)) for i in range(20)]).select(F.col("doc_id").alias("id"), F.lit(False).alias("held"), "text")
    assert language_model.score_texts(docs).count() == 20
    assert at_once[1:] == ["1", "1"] and docs.sparkSession.conf.get(language_model.ROWS_AT_ONCE) == at_once[0] != "1"


def test_spark_never_holds_all_answers_of_a_chunk_in_a_row(frame, rng, monkeypatch):
    read_at_once, plans, stored = [], [], language_model.stored

    def noted(df):
        read_at_once.append(df.sparkSession.conf.get("spark.sql.parquet.columnarReaderBatchSize"))
        plans.append(df._jdf.queryExecution().toString())
        return stored(df)

    monkeypatch.setattr(language_model, "stored", noted)
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 1000)
    docs = frame([(i, sentence(rng, 20)) for i in range(60)]).select(F.col("doc_id").alias("id"), F.lit(False).alias("held"), "text")
    assert language_model.score_texts(docs).select("id").distinct().count() == 60
    assert read_at_once == ["64", "1", "1"] and docs.sparkSession.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "4096"
    assert not any("collect_list" in plan for plan in plans)


def test_symbol_probabilities_add_up():
    data = b"some words and some more words\nand others\n" * 50
    for length in language_model.LENGTHS:
        codes = language_model.last_symbols(data) & ((1 << 8 * length) - 1)
        every = ((np.unique(codes >> 8) << 8)[:, None] + np.arange(256)).ravel()
        none = np.zeros(len(every), dtype=np.int32)
        _, (own, left) = language_model.arc_weights([codes, every], [np.ones(len(codes), dtype=np.int32), none], length)
        # What is left over goes to shorter contexts, whose chances add up to one.
        assert np.allclose(own.reshape(-1, 256).sum(axis=1) + left.reshape(-1, 256)[:, 0], 1, atol=1e-4)


def test_rare_spellings_count_in_a_large_corpus(frame, rng):
    rare = [(i, "blorvexina") for i in range(4)]
    rows = rare + [(100 + i, sentence(rng, 1500).translate(str.maketrans("blorvexina", "0123456789"))) for i in range(100)] + [(1000, "blorvexin"), (1001, "nixevrolb")]
    got = {r["id"]: r["score"] for r in language_model.score_texts(frame(rows).selectExpr("doc_id as id", "doc_id >= 1000 as held", "text")).collect()}
    assert got[1000] > got[1001] + 10


def test_spellings_of_a_rarer_script_are_learned(frame, rng):
    # Made-up words; the Latin-script rows hold more than 63 different bytes, all of them more frequent than the Greek ones.
    signs = "".join(map(chr, range(33, 65))) + "abcdefghijklmnopqrstuvwxyz[]{}|~^_`"
    rows = [(i, " ".join("".join(rng.choice(signs) for _ in range(6)) for _ in range(200))) for i in range(50)]
    rows += [(100 + i, "καλημερα") for i in range(20)] + [(1000, "καλημερ"), (1001, "ρεμηλακ")]
    got = {r["id"]: r["score"] for r in language_model.score_texts(frame(rows).selectExpr("doc_id as id", "doc_id >= 1000 as held", "text")).collect()}
    assert got[1000] > got[1001] + 5


def test_language_model_without_rows(frame):
    assert language_model.score_texts(frame([]).selectExpr("doc_id as id", "false as held", "text")).count() == 0
    held = language_model.score_texts(frame([(1, "a b")]).selectExpr("doc_id as id", "true as held", "text")).first()
    assert (held["n_tokens"], held["n_known"], held["train_tokens"]) == (3, 0, 0) and held["score"] < 0


# ------------------------------------------------------------- source mix

def test_mix_reaches_its_targets(spark, rng):
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), sentence(rng, rng.randint(5, 60))) for i in range(3000)] + [(5000, "d", None), (5001, "b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= mixing.REPEATS
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source in target:
        assert target[source] <= 3 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 0.02 * target[source] + 60
    open_ones = [s for s in ("a", "b", "c", None) if target[s] < 3 * size[s] - 1e-6]
    weight = {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    assert len({round(target[s] / weight[s], 3) for s in open_ones}) == 1
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix(docs.repartition(7)).collect()))


def test_multipliers_equal_a_search_by_halves(spark, rng):
    """Heavy-tailed sizes and targets from nearly nothing to the cap, against bisection over single documents."""
    sizes = {s: [int(rng.paretovariate(0.8) * 20) for _ in range(400)] for s in ("grows", "shrinks", "vanishes", "stays", "full", None)}
    share = {"grows": 1.7, "shrinks": 0.4, "vanishes": 0.001, "stays": 1.0, "full": 3.0, None: 2.9}
    cells = spark.createDataFrame([(s, n, k) for s, v in sizes.items() for n, k in Counter(v).items()], "source string, size long, rows long")
    goals = spark.createDataFrame([(s, share[s] * sum(v)) for s, v in sizes.items()], "source string, target double")
    got = {r["source"]: r["multiplier"] for r in mixing.multipliers(cells, goals).collect()}
    assert got.keys() == sizes.keys()
    for source, values in sizes.items():
        x = np.array(values, dtype=float)
        low, high = -10.0, 1.0
        for _ in range(200):
            middle = (low + high) / 2
            mass = (x * np.minimum(3, np.exp(np.minimum(middle * x, 5)))).sum()
            low, high = (middle, high) if mass < share[source] * x.sum() * (1 - 1e-12) else (low, middle)
        rates = [np.minimum(3, np.exp(np.minimum(m * x, 5))) for m in (high, got[source])]
        assert np.allclose(*rates, atol=1e-5), source


def test_mixed_rows_repeat_as_planned(spark, rng):
    rows = [(i, rng.choice("ab"), sentence(rng, 20)) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, source string, text string")
    planned = sum(r["copies"] for r in mixing.mix(docs).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == planned
    assert mixing.mixed_documents(docs.where("doc_id < 0")).count() == 0


# ---------------------------------------------------------- vector search

def test_nearest_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROW_BLOCK", 300)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1000, 24)).round(2)
    vectors[100:140] = vectors[100]  # ties
    bad = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 24), (2003, [float("inf")] * 24)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + bad, "vec_id long, embedding array<float>")
    rows = vector_search.whole_vectors(table, "vec_id", "embedding", 64.0)
    got = {}
    for r in vector_search.top_rows(rows.where("id % 50 = 0"), rows, 10).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = np.floor(vectors.astype(np.float32).astype(np.float64) * 64)
    for q in range(0, 1000, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1000), -scores)) if i != q][:10]
        assert got[q] == {n + 1: (i, int(scores[i])) for n, i in enumerate(order)}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0, 1.0]), (2, [])], "id long, vector array<double>")
    assert sorted((r["query_id"], r["vec_id"]) for r in vector_search.top_rows(table, table, 5).collect()) == [(a, b) for a in range(3) for b in range(3) if a != b]
    assert vector_search.top_rows(table.where("id > 9"), table.where("id > 9"), 5).count() == 0
