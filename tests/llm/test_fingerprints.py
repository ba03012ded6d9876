"""Sketches against exact shingle sets."""

from __future__ import annotations

from pyspark.sql import functions as F

from acctwarden.llm import fingerprints as fp
from corpus_rows import sentence, shingles


def test_estimates_follow_the_exact_values(frame, rng):
    base = sentence(rng, 900)
    w = base.split()
    texts = {0: base, 1: " ".join(w[:600]), 2: " ".join(w[300:]), 3: sentence(rng, 40), 4: None, 5: "", 6: "one two"}
    rows = fp.with_sketch(frame(texts.items()), "text", "s").select("doc_id", "s")
    pairs = rows.crossJoin(rows.select(F.col("doc_id").alias("other"), F.col("s").alias("t")))
    for r in pairs.select("doc_id", "other", fp.resemblance(F.col("s"), F.col("t")).alias("near"),
                          fp.containment(F.col("s"), F.col("t")).alias("inside"),
                          fp.distinct_shingles(F.col("s")).alias("n")).collect():
        a, b = shingles(texts[r["doc_id"]]), shingles(texts[r["other"]])
        assert abs(r["near"] - (len(a & b) / len(a | b) if a | b else 1.0)) < 0.15
        assert abs(r["inside"] - (len(a & b) / len(a) if a else 1.0)) < 0.25
        assert abs(r["n"] - len(a)) <= 0.3 * len(a)


def test_sketches_of_parts_merge(frame, rng):
    a, b = sentence(rng, 300), sentence(rng, 300)
    df = frame([(0, a)]).withColumn("b", F.lit(b))
    df = fp.with_sketch(fp.with_sketch(df, "text", "x"), "b", "y")
    whole = F.slice(F.sort_array(F.array_union("x", "y")), 1, fp.SKETCH)
    assert df.select((fp.merged(F.col("x"), F.col("y")) == whole).alias("same")).first()["same"]


def test_next_row_across_ranges_and_odd_keys(frame):
    rows = [(i, f"text {i}") for i in range(200)] + [(None, "no id"), (5, "again")]
    got = fp.with_next(frame(rows).select("doc_id", "text"), "doc_id", "text", ["text"], "next").collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]), reverse=True)
    expected = {a: b[1] for a, b in zip(order, order[1:] + order[:1])}
    assert {(r["doc_id"], r["text"]): r["next"]["text"] for r in got} == expected


def test_empty_table(frame, tmp_path):
    frame([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert fp.fingerprint_edits(frame([]).sparkSession, str(tmp_path)).count() == 0


def test_edited_texts(frame, tmp_path, rng):
    texts = {i: t for i, t in enumerate([sentence(rng, 30), None, "odd", "", sentence(rng, 7)])}
    frame(texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    import hashlib

    for r in fp.fingerprint_edits(frame([]).sparkSession, str(tmp_path)).collect():
        text, following = texts[r["doc_id"]] or "", texts[(r["doc_id"] - 1) % len(texts)] or ""
        half = len(text) // 2
        assert r["edited_sha256"] == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
        assert r["n_chars"] == len(text) and 0 <= r["near_edited"] <= 1
