"""The quality classifier on documents made up for the test: prose, and prose with a spoiled part."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from acctwarden.llm import quality
from acctwarden.llm.quality import SHAPES, Attention, fit, scored, score_quality
from corpus_rows import sentence


def made_up(rng, n):
    """(doc_id, text, good) with a repeated or shouted passage somewhere in the poor ones."""
    rows = []
    for i in range(n):
        parts = [sentence(rng, rng.randint(20, 200)) for _ in range(rng.randint(1, 5))]
        good = float(rng.random() < 0.7)
        if not good:
            parts[rng.randrange(len(parts))] = "again " * 180 if rng.random() < 0.5 else "BUY!! " * 5 + sentence(rng, 150).upper().replace(" ", "!! ")
        rows.append((i, "\n".join(parts), good))
    return rows


def test_held_out_accuracy(spark, rng):
    schema = "doc_id long, text string, good double"
    model = fit(spark.createDataFrame(made_up(rng, 600), schema), rounds=3)
    got = scored(spark.createDataFrame(made_up(rng, 200), schema), model).collect()
    assert np.mean([(r["score"] >= 0.5) == r["good"] for r in got]) > 0.95


def test_gradient_equals_differences():
    rng = np.random.default_rng(1)
    model = Attention.fresh()
    features, first, good = rng.random((7, quality.FEATURES)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])

    def loss(flat):
        m = Attention.of(flat)
        h, _, _, raw = m.encoded(features)
        total = 0.0
        for a, b, y in zip(first, [*first[1:], len(features)], good):
            share = np.exp(raw[a:b]) / np.exp(raw[a:b]).sum()
            p = quality.sigmoid(share @ h[a:b] @ m.weights["score"] + m.weights["score_bias"])[0]
            total -= np.log(p if y else 1 - p) / len(good)
        return total

    flat = model.flat() + 0.01
    slope = Attention(Attention.of(flat).gradient(features, first, good)).flat()
    assert len(slope) == sum(np.prod(s) for s in SHAPES.values())
    for i in [*rng.integers(0, len(flat), 40), *range(len(flat) - 30, len(flat))]:
        step = np.zeros(len(flat))
        step[i] = 1e-5
        assert slope[i] == pytest.approx((loss(flat + step) - loss(flat - step)) / 2e-5, abs=1e-7)


def test_scores_do_not_depend_on_slices(rng, monkeypatch):
    """Long, empty and missing texts next to each other, also in a slice of a column."""
    texts = [None, "", "word", "é" * 5_000, sentence(rng, 3_000), "", " ", "x" * 10_000, None]
    model = Attention.fresh()
    whole = model.scores(pa.array(texts))
    assert np.isfinite(whole).all() and whole[0] == whole[1] == whole[-1]
    monkeypatch.setattr(quality, "TOGETHER", 3)
    assert model.scores(pa.array(texts)) == pytest.approx(whole)
    assert model.scores(pa.array(["other", *texts])[1:]) == pytest.approx(whole)
    assert [model.scores(pa.array([t]))[0] for t in texts] == pytest.approx(whole)


def test_repeated_words_are_counted():
    text = b"one two two two one"
    line = quality.described(np.frombuffer(text, dtype=np.uint8), np.array([0]), np.array([len(text)]))[0]
    assert line[quality.K ** 2:quality.K ** 2 + 4] == pytest.approx([2 / 5, 3 / 5, 2 / 5, 3 / 10])


def test_whole_table_with_odd_labels(spark, frame, tmp_path):
    """Conflicting, missing and null labels; then labels of one kind only, and none."""
    frame([(i, None if i % 5 else "Some text.") for i in range(40)]).selectExpr("*", "2 as score").write.parquet(str(tmp_path / "documents.parquet"))
    for name, rows in {"mixed": [(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (4, 1), (99, 0)], "good": [(1, 1), (2, 1)], "none": []}.items():
        folder = tmp_path / name
        folder.mkdir()
        (folder / "documents.parquet").symlink_to(tmp_path / "documents.parquet")
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(str(folder / "labels.parquet"))
        got = score_quality(spark, str(folder)).collect()
        assert len(got) == 40 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)
        if name != "mixed":
            assert {r["score"] for r in got} == {{"good": 1.0, "none": 0.5}[name]}
