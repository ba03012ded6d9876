"""Lookups and changes of a table stored by key."""

from __future__ import annotations

import os
import re

import pytest

from acctwarden.operators import tables
from acctwarden.sources.keyed_store import KeyedStore
from acctwarden.sources.tables import read_table
from compare import rows_of


@pytest.fixture()
def store(spark, sf001, tmp_path):
    name = "stored_" + re.sub(r"\W", "_", tmp_path.name)
    yield KeyedStore(spark, name, str(tmp_path / "tokens"), "token", parts=16, buckets=8).create(read_table(spark, sf001, "tokens"))
    spark.sql(f"DROP TABLE {name}")


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_lookup_leaves_the_table_where_it_lies(spark, sf001, store):
    attempts, plain = read_table(spark, sf001, "attempts"), read_table(spark, sf001, "tokens")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = tables.tokens_by_value(attempts, store.table())
        plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        shuffled = re.findall(r"\) Exchange\nInput[^\n]*", plan)
        assert shuffled and not any("expires_at" in s for s in shuffled)
        assert rows_of(found) == rows_of(tables.tokens_by_value(attempts, plain))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_small_change_rewrites_few_files(spark, sf001, store, tmp_path):
    plain = read_table(spark, sf001, "tokens")
    gone = plain.orderBy("token").limit(3).select("token")
    new = plain.orderBy("token").limit(5).selectExpr("token", "user_id + 1 as user_id", "type", "expires_at", "created_at").join(gone, "token", "left_anti")
    before = files(tmp_path)
    store.apply(new, gone)
    after = files(tmp_path)
    parts = {os.path.dirname(f) for f in before.items() ^ after.items() for f in [f[0]]}
    assert 0 < len(parts) <= 5
    want = plain.join(gone, "token", "left_anti").join(new.select("token"), "token", "left_anti").unionByName(new)
    assert rows_of(store.table()) == rows_of(want.select(*plain.columns))


def test_all_rows_can_go_and_a_new_session_can_attach(spark, store):
    store.apply(removed=store.table())
    assert store.table().count() == 0
    again = KeyedStore(spark, store.name + "_again", store.path, "token", 16, 8)
    again.attach("token STRING, user_id BIGINT, type STRING, expires_at TIMESTAMP, created_at TIMESTAMP")
    again.apply(spark.createDataFrame([("1", 2, "verify_token")], "token string, user_id long, type string").selectExpr(
        "*", "timestamp'2026-03-01' as expires_at", "timestamp'2026-03-01' as created_at"))
    assert [r["token"] for r in again.table().collect()] == ["1"]
    spark.sql(f"DROP TABLE {again.name}")
