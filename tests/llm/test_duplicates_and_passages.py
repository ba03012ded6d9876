"""Near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import os

import pytest

from acctwarden.llm import near_duplicates as near
from acctwarden.llm import repeated_passages as passages
from acctwarden.llm.common import discard, stored, stored_by
from acctwarden.llm.components import components
from corpus_rows import sentence, shingles


def edited(rng, text, n):
    w = text.split()
    for i in rng.sample(range(len(w)), n):
        w[i] = "changed" + str(rng.randint(0, 9999))
    return " ".join(w)


def brute_classes(texts):
    names = sorted({t or "" for t in texts})
    sets = {t: shingles(t) for t in names}
    links = {t: {u for u in names if u != t and (len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u]))} for t in names}
    root = {t: t for t in names}
    for _ in names:
        for t in names:
            for u in links[t]:
                root[t] = root[u] = min(root[t], root[u])
    return root, links


def test_classes_equal_brute_force(frame, rng):
    rows = []
    for group in range(12):
        base = sentence(rng, 200)
        rows += [base, base, *(edited(rng, base, k) for k in (1, 2, 3, 30))]
    big = sentence(rng, 150)
    rows += [edited(rng, big, 1) for _ in range(80)] + ["", None, " ", "two words", "two words", "three short words"]
    docs = list(enumerate(rows))
    root, links = brute_classes(rows)
    first = {}
    for i, t in docs:
        first.setdefault(root[t or ""], i)
    got = {r["doc_id"]: r for r in near.duplicate_classes(frame(docs)).collect()}
    assert len(got) == len(docs)
    blank = {i for i, t in docs if not (t or "").strip()}  # blank texts have no shingle to share
    for i, t in docs:
        if i not in blank:
            assert (got[i]["class_id"], got[i]["links"]) == (first[root[t]], len(links[t])), t[:40]
    kept = near.without_near_duplicates(frame(docs))
    assert kept.columns == frame([]).columns
    assert {r["doc_id"] for r in kept.collect()} == {r["class_id"] for r in got.values()}


def test_one_row_stays_of_near_copies_under_null_or_repeated_ids(frame, rng):
    first, second, third = (sentence(rng, 200) for _ in range(3))
    rows = [(None, edited(rng, first, 1)) for _ in range(5)] + [(7, edited(rng, second, 1)) for _ in range(5)]
    rows += [(None, edited(rng, third, 1)), (9, edited(rng, third, 1)), (7, sentence(rng, 50)), (None, sentence(rng, 50))]
    kept = [r["doc_id"] for r in near.without_near_duplicates(frame(rows)).collect()]
    assert sorted(kept, key=repr) == [7, 7, 9, None, None]


def test_blocks_of_a_large_group_lose_no_link(frame, rng, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 16)
    base = sentence(rng, 150)
    texts = [edited(rng, base, 1) for _ in range(90)]
    _, links = brute_classes(texts)
    got = near.duplicate_classes(frame(enumerate(texts))).collect()
    assert {r["class_id"] for r in got} == {0}
    assert {r["doc_id"]: r["links"] for r in got} == {i: len(links[t]) for i, t in enumerate(texts)}


def test_large_buckets_are_gathered_once(frame, rng, monkeypatch):
    base = sentence(rng, 200)
    joins = []

    def noted(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        joins.append(sum("Join Inner, (path" in line for line in plan.split("\n")))
        return stored(df)

    monkeypatch.setattr(near, "stored", noted)
    got = near.similar_texts(frame([(i, edited(rng, base, 1)) for i in range(150)]))
    assert got.count() == 150
    assert sum(joins) == near.DEPTH + near.DEPTH - 1  # small buckets at each depth, large ones before each split


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_rows_stored_by_key_are_joined_where_they_lie(spark):
    step = stored_by(spark.range(100).withColumnRenamed("id", "key"), "key")
    joined = spark.range(50).selectExpr("id * 3 as key").hint("merge").join(step, "key")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(key") == 1
    assert joined.count() == 34
    own = step.inputFiles()[0].removeprefix("file://")
    discard(step)
    assert not os.path.exists(own)


def test_only_own_steps_are_discarded(spark, tmp_path):
    given = str(tmp_path / "step-of-someone-else")
    spark.range(3).write.parquet(given)
    step = stored(spark.read.parquet(given))
    own = step.inputFiles()[0].removeprefix("file://")
    discard([spark.read.parquet(given), step])
    assert spark.read.parquet(given).count() == 3 and not os.path.exists(own)


def brute_cut(docs, length=50):
    """Ids ascending, null last: (removed, spans, kept) by looking up every string."""
    order = sorted(docs, key=lambda d: (d[0] is None, d[0] or 0))
    first, out = {}, []
    for i, t in order:
        data = (t or "").encode()
        for p in range(len(data) - length + 1):
            first.setdefault(data[p:p + length], (i is None, i or 0))
    for i, t in order:
        data = (t or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < (i is None, i or 0):
                gone[p:p + length] = [True] * length
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def passage_rows(rng):
    shared, common = sentence(rng, 60), "é" * 40 + "ü" * 40
    rows = [(i, sentence(rng, 30) + " " + (shared[i:i + 200] if i % 3 else "") + sentence(rng, 20)) for i in range(40)]
    rows += [(50 + i, common + sentence(rng, i)) for i in range(6)] + [(60, "x" * 500), (61, "x" * 49), (62, "x" * 50)]
    return rows + [(70, None), (71, ""), (72, rows[3][1]), (None, rows[4][1]), (None, sentence(rng, 20)), (3, rows[5][1])]


@pytest.mark.parametrize("chunk", [1 << 10, 1 << 20])
def test_cut_equals_brute_force(frame, rng, monkeypatch, chunk):
    monkeypatch.setattr(passages, "CHUNK_BYTES", chunk)
    rows = passage_rows(rng)
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in passages.cut_documents(frame(rows)).collect()]
    assert sorted(got, key=repr) == brute_cut(rows)


def test_shortened_documents_keep_their_columns(frame, rng):
    rows = passage_rows(rng)
    docs = frame(rows)
    got = passages.without_repeated_passages(docs).collect()
    assert len(got) == len(rows) and passages.without_repeated_passages(docs).columns == docs.columns
    assert all(r["n_chars"] == len(r["text"]) and "�" not in r["text"] for r in got)
    expected = {hashlib.md5(k).hexdigest() for _, _, gone, _, k in brute_cut(rows) if not gone}
    assert expected <= {hashlib.md5(r["text"].encode()).hexdigest() for r in got}


def test_empty_tables(frame):
    assert near.duplicate_classes(frame([])).count() == 0
    assert passages.cut_documents(frame([])).count() == 0
    assert passages.without_repeated_passages(frame([])).count() == 0
