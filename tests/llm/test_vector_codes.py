"""Vector codes against the plain algorithm in numpy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from acctwarden.llm.vector_codes import compress_embeddings, compressed, restored, spectrum

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(vectors, parts, entries, rounds, scale):
    """Codes, errors and codebooks for rows in order of their ids."""
    whole = np.floor(np.array(vectors, dtype=np.float32).astype(float) * scale).astype(int)
    cut = np.stack(np.split(whole, parts, axis=1))
    books = cut[:, :entries].copy()
    for turn in range(rounds + 1):
        gaps = ((cut[:, :, None] - books[:, None]) ** 2).sum(-1)
        codes = gaps.argmin(-1)
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    if (codes[p] == e).any():
                        books[p, e] = cut[p][codes[p] == e].sum(0) // (codes[p] == e).sum()
    return codes.T.tolist(), gaps.min(-1).sum(0).tolist(), books.tolist()


@pytest.mark.parametrize("length,parts,count", [(8, 8, 40), (24, 8, 60), (20, 4, 9), (16, 2, 120)])
def test_equals_the_plain_algorithm(spark, length, parts, count):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(count, length)).round(1)  # coarse, so that distances tie
    vectors[3] = vectors[5]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    coded, books = compressed(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", "embedding", "label", parts, 16, 3, 8.0)
    codes, errors, wanted = plain(vectors, parts, 16, 3, 8.0)
    got = sorted(coded.collect())
    assert [r["codes"] for r in got] == codes
    assert [r["error"] for r in got] == errors
    assert books.first()[0] == wanted


def test_transform_is_exact_and_sorted_by_sign_changes(spark):
    df = spark.range(8).selectExpr("transform(sequence(0, 7), i -> if(i = id, 1L, 0L)) as x")
    rows = df.select("x", spectrum(df.x, 8).alias("s")).select("x", "s", restored(spectrum(df.x, 8), 8).alias("back")).collect()
    assert all(r["back"] == r["x"] for r in rows)
    functions = np.array([r["s"] for r in rows]).T
    assert [(np.diff(f) != 0).sum() for f in functions] == list(range(8))


def test_whole_table_with_odd_rows(spark, tmp_path):
    """Nulls, missing components, NaN and null labels."""
    rng = np.random.default_rng(1)
    good = [(i, rng.normal(size=16).tolist(), i % 3 or None) for i in range(30)]
    bad = [(100, None, 1), (101, [None] * 16, 1), (102, [float("nan")] * 16, 1), (103, [float("inf")] * 16, None)]
    spark.createDataFrame(good + bad, SCHEMA).selectExpr("*", "1 as part", "'x' as books").write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, errors, books = plain([v for _, v, _ in good], 8, 16, 6, 4096.0)
    numbers = ",".join(str(x) for part in books for entry in part for x in entry)
    got = compress_embeddings(spark, str(tmp_path)).orderBy("vec_id").collect()
    for r, (i, _, label), code, error in zip(got, good, codes, errors, strict=True):
        assert (r["vec_id"], r["code"], r["error"]) == (i, "".join(f"{c:02x}" for c in code), error)
        assert r["label_error"] == sum(e for e, g in zip(errors, good) if g[2] == label)
        assert r["codebooks_sha256"] == hashlib.sha256(numbers.encode()).hexdigest()


def test_empty_table(spark):
    coded, _ = compressed(spark.createDataFrame([], SCHEMA), "vec_id", "embedding", "label")
    assert coded.count() == 0
