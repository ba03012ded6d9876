"""The corpus pipeline over made-up documents, and its stages with columns that clash with their own."""

from __future__ import annotations

import os

import pytest

from acctwarden.llm.mixing import mixed_documents
from acctwarden.llm.near_duplicates import without_near_duplicates
from acctwarden.llm.repeated_passages import without_repeated_passages
from acctwarden.llm.toxicity import without_toxic
from corpus_rows import sentence

CLASHING = ["text_key", "digest", "clean", "plan_row", "plan_copies", "cut_id", "ids", "row", "score", "kept_id"]


def test_stages_keep_columns_of_any_name(frame, rng):
    docs = frame([(i, sentence(rng, 60)) for i in range(12)]).selectExpr("*", *(f"concat('{c}', doc_id) as {c}" for c in CLASHING))
    labels = docs.sparkSession.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    for stage in (lambda d: without_toxic(d, labels, 1.1), without_near_duplicates, without_repeated_passages, mixed_documents):
        got = stage(docs)
        assert got.columns == docs.columns
        rows = {r["doc_id"]: r.asDict() for r in got.collect()}
        assert len(rows) == 12 and all(r[c] == f"{c}{i}" for i, r in rows.items() for c in CLASHING)


def test_whole_pipeline(frame, rng, tmp_path):
    """Copies and near copies go, a shared passage stays once, and what is left decodes to its text."""
    pipeline = pytest.importorskip("corpus_pipeline")
    os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    base, shared = sentence(rng, 100), sentence(rng, 40)
    texts = {i: sentence(rng, 80) for i in range(20)} | {20: base, 21: base, 22: base + " end", 23: f"{sentence(rng, 90)} {shared} x", 24: f"{sentence(rng, 90)} {shared} y"}
    frame(texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    spark = frame([]).sparkSession
    spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = {r["doc_id"]: r for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert rows.keys() == texts.keys() - {21, 22}
    assert shared in rows[23]["text"] and shared[:50] not in rows[24]["text"]
    assert all(r["restored"] and r["ids"] for r in rows.values())
