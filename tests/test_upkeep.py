"""Upkeep jobs and hot keys.  All accounts, tokens, passwords and requests are made up for these tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from acctwarden.operators import sessions as ss
from acctwarden.operators import tokens as tk
from acctwarden.plans import accounts, reports, upkeep
from acctwarden.sources import schemas
from compare import rows_of

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def users_of(spark):
    return table(spark, "users", [(1, "gone@x.org", "h", "gone", False, T0, T0), (2, "stays@x.org", "h", "stays", True, T0, T0)])


def session_of(spark, user):
    keys = table(spark, "signing_keys", [("access", "made-up", "x", 60), ("refresh", "made-up-too", "x", 60)])
    row = spark.createDataFrame([(1, T0, user, False)], "seq long, ts timestamp, user_id long, is_email_verified boolean")
    return ss.issue_sessions(row, keys).first()["jwt"]


def test_every_token_has_a_fate_and_a_second_run_keeps_all(spark):
    users = users_of(spark)
    tokens = table(spark, "tokens", [(t, u, "verify_token", at, T0) for t, u, at in (
        ("spent", 1, LATER), ("orphan", 9, LATER), ("old", 1, T0), ("edge", 2, dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)), ("live", 2, LATER))])
    attempts = table(spark, "attempts", [(1, T0, 1, "spent", "verify_token"), (1, T0, 1, "spent", "verify_token"), (2, T0, 1, "live", "verify_token")])
    fates = upkeep.token_fates(attempts, tokens, users, "2026-04-01 00:00:00")
    got = {r["token"]: (r["fate"], r["redeemed_seq"]) for r in fates.collect()}
    assert got == {"spent": ("redeemed", 1), "orphan": ("orphaned", None), "old": ("expired", None), "edge": ("kept", None), "live": ("kept", None)}
    again = upkeep.token_fates(attempts, fates.filter("fate = 'kept'").select(*tokens.columns), users, "2026-04-01 00:00:00")
    assert {r["fate"] for r in again.collect()} == {"kept"}


def test_erased_accounts_leave_no_row_behind(spark, tmp_path):
    gone, stays = "Bearer " + session_of(spark, 1), "Bearer " + session_of(spark, 2)
    login, verify = "/api/v1/users/login", "/api/v1/users/verify"
    tables = {
        "users": ([r for r in users_of(spark).collect()], 1),
        "tokens": ([("a", 1, "verify_token", T0, T0), ("b", 2, "verify_token", T0, T0)], 1),
        "attempts": ([(1, T0, 1, "a", "verify_token")] * 2 + [(2, T0, 2, "b", "verify_token")], 2),
        "registrations": ([(1, T0, "gone@x.org", "p", "u"), (2, T0, "Gone@x.org", "p", "u"), (3, T0, None, "p", "u")], 1),
        "logins": ([(1, T0, "gone@x.org", "p"), (2, T0, None, "p")], 1),
        "requests": ([(1, T0, login, None, '{"email":"gone@x.org"'), (2, T0, login, None, '{"email":"gone\\u0040x.org","password":"p"}'),
                      (3, T0, verify, gone, ""), (4, T0, verify, stays, "{}"), (5, T0, login, None, "gone@x.org"), (6, T0, login, None, '{"email":" gone@x.org"}')], 3),
        "verifications": ([(1, T0, gone, "1"), (2, T0, stays, "1"), (3, T0, None, "1"), (4, T0, "Bearer", None), (5, T0, gone.replace(" ", "  "), "1")], 2),
        "presented_tokens": ([(1, T0, "access", gone[7:] + "tampered"), (2, T0, "access", stays[7:]), (3, T0, "access", "junk.junk.junk")], 1),
        "kv_log": ([(n, T0, "get", k, None, None) for n, k in enumerate(("session:1", "otp:1", "session:11", "otp:2", "session:1 "))], 2),
    }
    for name, (rows, _) in tables.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/in/{name}.parquet")
    report = {r["table_name"]: (r["n_removed"], r["n_kept"]) for r in upkeep.erase_accounts(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert report == {name: (n, len(rows) - n) for name, (rows, n) in tables.items()}
    assert sorted(r["seq"] for r in spark.read.parquet(f"{tmp_path}/out/requests.parquet").collect()) == [4, 5, 6]


def test_redacted_log_holds_pseudonyms_only(spark):
    login = "/api/v1/users/login"
    requests = table(spark, "requests", [(1, T0, login, None, '{"email":"Ann@X.org","password":"open sesame"}'), (2, T0, login, "Bearer abc", '{"email":"Ann@X.org"'),
                                         (3, T0, login, "", '{"email":"not an email","password":"open sesame"}')])
    df = upkeep.redact_requests(requests, "made-up secret")
    assert "made-up secret" not in df._jdf.queryExecution().toString()
    got = {r["seq"]: r for r in df.collect()}
    assert got[1]["email_key"] == hmac.new(b"made-up secret", b"Ann@X.org", hashlib.sha256).hexdigest()
    assert (got[1]["email_domain"], got[1]["has_auth"], got[1]["outcome"]) == ("x.org", False, None)
    assert (got[2]["email_key"], got[2]["has_auth"], got[2]["outcome"]) == (None, True, "invalid_body")
    assert got[3]["email_domain"] is None and got[3]["email_key"] and got[3]["has_auth"] is False


def test_claims_that_disagree_with_the_account(spark):
    keys = table(spark, "signing_keys", [("access", "made-up", "x", 60), ("refresh", "made-up-too", "x", 60)])
    users = users_of(spark)
    held = spark.createDataFrame([(n, T0, u, v) for n, (u, v) in enumerate([(1, True), (1, False), (2, False), (2, True), (7, True)])],
                                 "seq long, ts timestamp, user_id long, is_email_verified boolean")
    presented = ss.issue_sessions(held, keys).filter("kind = 'access'").select("seq", F.lit(T0).alias("ts"), "kind", "jwt")
    sent = presented.filter("seq = 2").select("seq", "ts", F.concat(F.lit("bearer "), "jwt").alias("auth_header"), F.lit("1").alias("code"))
    got = reports.session_claim_mismatches(presented, sent, keys, users).select("source", "seq", "verdict")
    assert rows_of(got) == [("presented", 0, "unfounded"), ("presented", 2, "stale"), ("presented", 4, "unknown_account"), ("verify", 2, "stale")]


def test_email_of_a_later_account_is_taken(spark):
    users = table(spark, "users", [(1, "a@x.org", "h", "user", False, LATER, LATER)])
    regs = table(spark, "registrations", [(1, T0, "a@x.org", "long enough", "user"), (2, T0, "b@x.org", "long enough", "user")])
    assert {r["seq"]: r["status"] for r in accounts.register_users(regs, users).outcomes.collect()} == {1: 409, 2: 201}


@pytest.mark.parametrize("job", ["logins", "registrations", "attempts"])
def test_hot_keys_are_split(spark, job):
    """One email or token holds most requests; Spark must be able to divide it among tasks."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        n = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(0))
        rows = spark.range(0, 40_000, numPartitions=8).select(F.col("id").alias("seq"), F.lit(T0).alias("ts"), F.concat(F.lit("u"), n, F.lit("@x.org")).alias("email"),
                                                             F.concat(F.lit("password"), "id").alias("password"), F.lit("user").alias("username"))
        users = users_of(spark)
        if job == "logins":
            df = accounts.resolve_logins(rows, users).outcomes
        elif job == "registrations":
            df = accounts.decide_registrations(rows, users)
        else:
            tokens = table(spark, "tokens", [("u0@x.org", 1, "verify_token", LATER, T0)])
            df = tk.consume_tokens(rows.select("seq", "ts", F.lit(1).cast("long").alias("user_id"), F.col("email").alias("token"), F.lit("verify_token").alias("type")), tokens).outcomes
        assert len(df.collect()) == 40_000
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
