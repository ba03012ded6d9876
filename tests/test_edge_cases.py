"""Edge cases of every rule, on small rows built here."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from acctwarden.functions import validation as V
from acctwarden.operators import changelog, outbox, requests, sessions, tables, tokens
from acctwarden.plans import accounts
from acctwarden.policy import Policy

UTC = timezone.utc
T0 = datetime(2026, 3, 1, 10, 0, 0, tzinfo=UTC)

TOKENS_DDL = "token string, user_id bigint, type string, expires_at timestamp, created_at timestamp"
ATTEMPTS_DDL = "seq bigint, ts timestamp, user_id bigint, token string, type string"
USERS_DDL = ("id bigint, email string, password string, username string, is_email_verified boolean, "
             "created_at timestamp, updated_at timestamp")
KEYS_DDL = "kind string, secret string, issuer string, ttl_seconds bigint"


def by_seq(df, col="status"):
    return {r["seq"]: r[col] for r in df.collect()}


def keys(spark, access="fixture-access-secret", refresh="fixture-refresh-secret", issuer="fixture"):
    # Made-up signing keys for the test.
    return spark.createDataFrame([("access", access, issuer, 3600), ("refresh", refresh, issuer, 604800)],
                                 KEYS_DDL)


def one_token(spark, token="123456", user=1, ttype="verify_token", minutes=15):
    return spark.createDataFrame([(token, user, ttype, T0 + timedelta(minutes=minutes), T0)], TOKENS_DDL)


# ------------------------------------------------------------ redemption

def test_token_valid_at_expiry_instant(spark):
    t = one_token(spark)
    at = T0 + timedelta(minutes=15)
    a = spark.createDataFrame([(1, at, 1, "123456", "verify_token")], ATTEMPTS_DDL)
    assert by_seq(tokens.consume_tokens(a, t).outcomes) == {1: 200}
    late = spark.createDataFrame([(1, at + timedelta(microseconds=1), 1, "123456", "verify_token")], ATTEMPTS_DDL)
    assert by_seq(tokens.consume_tokens(late, t).outcomes) == {1: 404}


def test_wrong_user_owner_owner_again_wrong_user(spark):
    t = one_token(spark)
    a = spark.createDataFrame([
        (1, T0 + timedelta(minutes=1), 2, "123456", "verify_token"),
        (2, T0 + timedelta(minutes=2), 1, "123456", "verify_token"),
        (3, T0 + timedelta(minutes=3), 1, "123456", "verify_token"),
        (4, T0 + timedelta(minutes=4), 2, "123456", "verify_token"),
        (4, T0 + timedelta(minutes=4), 2, "123456", "verify_token"),  # a retried copy
    ], ATTEMPTS_DDL)
    res = tokens.consume_tokens(a, t)
    assert by_seq(res.outcomes) == {1: 400, 2: 200, 3: 404, 4: 404}
    assert res.tokens.count() == 0


def test_expired_and_wrong_user_is_not_found_and_row_stays(spark):
    t = one_token(spark)
    a = spark.createDataFrame([(1, T0 + timedelta(minutes=20), 2, "123456", "verify_token")], ATTEMPTS_DDL)
    res = tokens.consume_tokens(a, t)
    assert by_seq(res.outcomes) == {1: 404}
    assert res.tokens.count() == 1


def test_wrong_type_is_mismatch(spark):
    t = one_token(spark, ttype="reset_token", minutes=5)
    a = spark.createDataFrame([(1, T0 + timedelta(minutes=1), 1, "123456", "verify_token")], ATTEMPTS_DDL)
    assert by_seq(tokens.consume_tokens(a, t).outcomes) == {1: 400}


def test_order_is_event_time_not_arrival(spark):
    t = one_token(spark)
    a = spark.createDataFrame([
        (9, T0 + timedelta(minutes=1), 1, "123456", "verify_token"),
        (5, T0 + timedelta(minutes=2), 1, "123456", "verify_token"),
    ], ATTEMPTS_DDL)
    assert by_seq(tokens.consume_tokens(a, t).outcomes) == {9: 200, 5: 404}


def test_repartitioning_changes_nothing(spark):
    t = spark.createDataFrame([(str(100000 + i), i % 7, "verify_token", T0 + timedelta(minutes=15), T0)
                               for i in range(200)], TOKENS_DDL)
    a = spark.createDataFrame([(i, T0 + timedelta(seconds=i), i % 5, str(100000 + i % 150), "verify_token")
                               for i in range(600)], ATTEMPTS_DDL)
    one = sorted(tokens.consume_tokens(a.coalesce(1), t.coalesce(1)).outcomes.collect())
    many = sorted(tokens.consume_tokens(a.repartition(13), t.repartition(5)).outcomes.collect())
    assert one == many


# ------------------------------------------------------------ validation

def _details(spark, rows, fn):
    df = spark.createDataFrame(rows, "email string, password string, username string")
    return [r[0] for r in df.select(fn(df)).collect()]


def test_username_lengths_and_blank(spark):
    names = ["abc", "abcd", "a" * 50, "a" * 51, "     ", "　　　　　", "  ab  "]
    df = spark.createDataFrame([(n,) for n in names], "u string")
    got = [r[0] is None for r in df.select(V.username_failure(F.col("u"))).collect()]
    assert got == [False, True, True, False, False, False, True]


def test_password_seven_and_eight(spark):
    df = spark.createDataFrame([("1234567",), ("12345678",), (None,)], "p string")
    got = [r[0] is None for r in df.select(V.password_failure(F.col("p"))).collect()]
    assert got == [False, True, False]


def test_all_three_bad_gives_three_details_in_order(spark):
    df = spark.createDataFrame([("nope", "short", "ab")], "email string, password string, username string")
    d = df.select(V.registration_details(F.col("email"), F.col("password"), F.col("username"))).first()[0]
    assert [x["field"] for x in d] == ["username", "email", "password"]
    assert d[1]["message"] == 'Invalid email address: "nope"'


@pytest.mark.parametrize("email,ok", [
    ("a@b.co", True), ("A.B+c@x-y.example.org", True), (" a@b.co", False), ("a@b.co\n", False),
    ("a@b", False), ("a..b@x.co", False), ("a@-x.co", False), ("a@x.c1", False), ("", False),
])
def test_email_rule(spark, email, ok):
    df = spark.createDataFrame([(email,)], "e string")
    assert df.select(V.email_ok(F.col("e"))).first()[0] is ok


@pytest.mark.parametrize("code,ok", [
    ("123456", True), ("1", True), ("12a456", False), ("+12", True), ("-0", True), (" 12", False),
    ("12\n", False), ("１２", False), ("1.5", False), ("", False), (None, False), ("007", True),
])
def test_code_rule(spark, code, ok):
    df = spark.createDataFrame([(code,)], "c string")
    assert df.select(V.code_ok(F.col("c"))).first()[0] is ok


# ---------------------------------------------------------- registration

def test_same_email_twice_then_case_variant(spark):
    users = spark.createDataFrame([], USERS_DDL)
    regs = spark.createDataFrame([
        (1, T0, "new@x.test", "password-1", "person"),
        (2, T0 + timedelta(seconds=1), "new@x.test", "password-1", "person"),
        (3, T0 + timedelta(seconds=2), "New@x.test", "password-1", "person"),
    ], "seq bigint, ts timestamp, email string, password string, username string")
    out = accounts.register_users(regs, users).outcomes
    assert by_seq(out) == {1: 201, 2: 409, 3: 201}
    ids = by_seq(out, "user_id")
    assert ids[1] < ids[3] and ids[2] is None


def test_long_password_leaves_email_free(spark):
    users = spark.createDataFrame([(7, "old@x.test", "test:x", "old", True, T0, T0)], USERS_DDL)
    regs = spark.createDataFrame([
        (1, T0, "new@x.test", "p" * 73, "person"),
        (2, T0 + timedelta(seconds=1), "new@x.test", "password", "person"),
        (3, T0 + timedelta(seconds=2), "new@x.test", "p" * 73, "person"),
        (4, T0 + timedelta(seconds=3), "old@x.test", "password", "person"),
        (5, T0 + timedelta(seconds=4), "new2@x.test", "é" * 37, "person"),  # 37 chars, 74 bytes
    ], "seq bigint, ts timestamp, email string, password string, username string")
    out = accounts.register_users(regs, users).outcomes
    assert by_seq(out) == {1: 500, 2: 201, 3: 409, 4: 409, 5: 500}
    assert by_seq(out, "user_id")[2] == 8


def test_imported_users_are_hashed_and_unverified(spark):
    users = spark.createDataFrame([], USERS_DDL)
    regs = spark.createDataFrame([(1, T0, "n@x.test", "password-1", "<b>&x")],
                                 "seq bigint, ts timestamp, email string, password string, username string")
    row = accounts.imported_users_table(regs, users).first()
    assert row["password"] == "test:" + __import__("hashlib").md5(b"password-1").hexdigest()
    assert row["is_email_verified"] is False and row["created_at"] == row["updated_at"]


# ----------------------------------------------------------------- login

def test_login_outcomes(spark):
    import hashlib

    h = "test:" + hashlib.md5(b"password-1").hexdigest()
    users = spark.createDataFrame([
        (1, "a@x.test", h, "alice", False, T0, T0),
        (2, "late@x.test", h, "later", True, T0 + timedelta(days=1), T0 + timedelta(days=1)),
    ], USERS_DDL)
    logins = spark.createDataFrame([
        (1, T0 + timedelta(hours=1), "nobody@x.test", "password-1"),
        (2, T0 + timedelta(hours=1), "a@x.test", "wrong-password"),
        (3, T0 + timedelta(hours=1), "a@x.test", "password-1"),
        (4, T0 + timedelta(hours=1), "a@x.test", "short"),
        (5, T0 + timedelta(hours=1), "A@x.test", "password-1"),
        (6, T0 + timedelta(hours=1), "late@x.test", "password-1"),
    ], "seq bigint, ts timestamp, email string, password string")
    out = accounts.resolve_logins(logins, users).outcomes
    assert by_seq(out) == {1: 401, 2: 401, 3: 200, 4: 400, 5: 401, 6: 401}
    assert by_seq(out, "is_email_verified")[3] is False


# -------------------------------------------------------------- sessions

FIXTURE_SIG = "ZFtKRO_NGWt4nmvHuoio3gN7jkQrgxrwviea-Q57Z18"


def _issued(spark, verified=False, user=1, ts=datetime(2024, 1, 1, tzinfo=UTC)):
    acc = spark.createDataFrame([(1, ts, user, verified)], "seq bigint, ts timestamp, user_id bigint, "
                                                             "is_email_verified boolean")
    return sessions.issue_sessions(acc, keys(spark))


def test_signature_vector(spark):
    rows = {r["kind"]: r for r in _issued(spark).collect()}
    assert rows["access"]["jwt"].endswith("." + FIXTURE_SIG)
    assert rows["access"]["exp"] == 1704070800 and rows["refresh"]["exp"] == 1704672000
    assert rows["refresh"]["jwt"].endswith(".F3e-iFKM5BPSFjeXIMu0EFOSc0nSNyghkygTf51oEbA")


def test_issued_tokens_pass_audit_and_secret_stays_out_of_plan(spark):
    issued = _issued(spark)
    presented = issued.select("seq", F.lit(datetime(2024, 1, 1, 0, 30, tzinfo=UTC)).alias("ts"), "kind", "jwt")
    audited = sessions.audit_sessions(presented.filter(F.col("kind") == "access"), keys(spark))
    assert audited.first()["valid"] is True
    plan = audited._jdf.queryExecution().toString()
    assert "fixture-access-secret" not in plan


def _audit(spark, jwt_text, ts=datetime(2024, 1, 1, 0, 30, tzinfo=UTC), kind="access", k=None):
    p = spark.createDataFrame([(1, ts, kind, jwt_text)], "seq bigint, ts timestamp, kind string, jwt string")
    return sessions.audit_sessions(p, k or keys(spark)).first()["reason"]


def test_audit_reasons(spark):
    good = {r["kind"]: r["jwt"] for r in _issued(spark).collect()}["access"]
    assert _audit(spark, good) is None
    assert _audit(spark, good, k=keys(spark, access="other-secret")) == "bad_signature"
    assert _audit(spark, good, k=keys(spark, issuer="someone-else")) == "bad_issuer"
    assert _audit(spark, good, ts=datetime(2024, 1, 1, 1, 0, tzinfo=UTC)) == "expired"
    assert _audit(spark, good, ts=datetime(2023, 12, 31, 23, 0, tzinfo=UTC)) == "future_iat"
    assert _audit(spark, good, kind="refresh") == "bad_signature"
    assert _audit(spark, "not-a-token") == "malformed"
    assert _audit(spark, good + "x") in ("malformed", "bad_signature")
    h, p, s = good.split(".")
    none_alg = "eyJhbGciOiJub25lIiwidHlwIjoiSldUIn0"  # {"alg":"none","typ":"JWT"}
    assert _audit(spark, f"{none_alg}.{p}.{s}") == "bad_alg"


def test_authorize_header_forms(spark):
    good = {r["kind"]: r["jwt"] for r in _issued(spark).collect()}["access"]
    ts = datetime(2024, 1, 1, 0, 30, tzinfo=UTC)
    rows = [(1, ts, None), (2, ts, ""), (3, ts, "Bearer"), (4, ts, "Basic x"), (5, ts, "bEaReR " + good),
            (6, ts, "Bearer  " + good), (7, ts, "Bearer " + good)]
    v = spark.createDataFrame(rows, "seq bigint, ts timestamp, auth_header string")
    got = by_seq(sessions.authorize_requests(v, keys(spark)), "outcome")
    assert got == {1: "header_missing", 2: "header_missing", 3: "header_malformed", 4: "header_malformed",
                   5: "ok", 6: "session_invalid", 7: "ok"}
    strict = by_seq(sessions.authorize_requests(v, keys(spark), require_verified=True), "outcome")
    assert strict[7] == "unverified"


def test_verified_claim_does_not_spend_code(spark):
    verified = {r["kind"]: r["jwt"] for r in _issued(spark, verified=True).collect()}["access"]
    unverified = {r["kind"]: r["jwt"] for r in _issued(spark).collect()}["access"]
    t = spark.createDataFrame([("123456", 1, "verify_token", datetime(2024, 1, 1, 0, 40, tzinfo=UTC),
                                datetime(2024, 1, 1, tzinfo=UTC))], TOKENS_DDL)
    users = spark.createDataFrame([(1, "a@x.test", "h", "alice", False, T0, T0)], USERS_DDL)
    v = spark.createDataFrame([
        (1, datetime(2024, 1, 1, 0, 10, tzinfo=UTC), "Bearer " + verified, "123456"),
        (2, datetime(2024, 1, 1, 0, 20, tzinfo=UTC), "Bearer " + unverified, "12a456"),
        (3, datetime(2024, 1, 1, 0, 30, tzinfo=UTC), "Bearer " + unverified, "123456"),
        (4, datetime(2024, 1, 1, 0, 31, tzinfo=UTC), "Bearer " + unverified, "123456"),
    ], "seq bigint, ts timestamp, auth_header string, code string")
    res = accounts.verify_emails(v, t, users, keys(spark))
    assert by_seq(res.outcomes, "outcome") == {1: "already_verified", 2: "validation_failed", 3: "ok",
                                               4: "token_not_found"}
    assert res.tokens.count() == 0
    u = res.users.first()
    assert u["is_email_verified"] is True and u["updated_at"] == datetime(2024, 1, 1, 0, 30)


# ---------------------------------------------------------------- outbox

def test_outbox_link_and_escaping(spark):
    t = one_token(spark, token="123")
    users = spark.createDataFrame([(1, "a@x.test", "h", "<b>&x\"'", False, T0, T0)], USERS_DDL)
    row = outbox.verification_outbox(t, users, Policy(domain="https://example.com//")).first()
    assert row["url"] == "https://example.com/verify/123"
    assert "&lt;b&gt;&amp;x&#34;&#39;" in row["body"] and "<b>" not in row["body"]
    assert "123" in row["body"] and "15" in row["body"] and row["expires_in"] == 15


def test_outbox_skips_unknown_users(spark):
    t = one_token(spark, user=99)
    users = spark.createDataFrame([(1, "a@x.test", "h", "alice", False, T0, T0)], USERS_DDL)
    assert outbox.verification_outbox(t, users).count() == 0


# ------------------------------------------------------------- changelog

KV_DDL = "seq bigint, ts timestamp, op string, key string, value string, ttl_seconds bigint"


def test_expired_set_does_not_bring_back_earlier_value(spark):
    log = spark.createDataFrame([
        (1, T0, "set", "k", "first", None),
        (2, T0 + timedelta(seconds=10), "set", "k", "second", 5),
        (3, T0 + timedelta(seconds=15), "get", "k", None, None),
        (4, T0 + timedelta(seconds=16), "get", "k", None, None),
        (5, T0 + timedelta(seconds=20), "del", "other", None, None),
        (6, T0 + timedelta(seconds=21), "get", "other", None, None),
        (7, T0 + timedelta(seconds=22), "get", "never", None, None),
    ], KV_DDL)
    got = {r["seq"]: (r["hit"], r["value"]) for r in changelog.kv_lookup_asof(log).collect()}
    assert got == {3: (True, "second"), 4: (False, None), 6: (False, None), 7: (False, None)}
    assert changelog.kv_snapshot(log, "2026-03-01 10:00:16").count() == 0
    assert changelog.kv_snapshot(log, "2026-03-01 10:00:15").first()["value"] == "second"


def test_lookup_across_time_buckets(spark):
    log = spark.createDataFrame([
        (1, T0, "set", "k", "v", 0),
        (2, T0 + timedelta(hours=5), "get", "k", None, None),
    ], KV_DDL)
    got = {r["seq"]: r["value"] for r in changelog.kv_lookup_asof(log, bucket_seconds=3600).collect()}
    assert got == {2: "v"}


# -------------------------------------------------------------- parsing

def test_parse_requests_kinds(spark):
    rows = [
        (1, T0, "/api/v1/users/verify", None, '{"code":123456}'),
        (2, T0, "/api/v1/users/verify", None, '{"code":"1234'),
        (3, T0, "/api/v1/users/login", None, '{"EMAIL":"a@x.test","Password":"password-1"}'),
        (4, T0, "/api/v1/users/login", None, '{"email":null,"password":"password-1"}'),
        (5, T0, "/api/v1/users/register", None, '[1,2]'),
        (6, T0, "/api/v1/users/register", None,
         '{"username":true,"email":"a@x.test","password":["x"]}'),
        (7, T0, "/api/v1/users/verify", None, '{"code":"","x":{"deep":1}}'),
    ]
    r = spark.createDataFrame(rows, "seq bigint, ts timestamp, endpoint string, auth_header string, body string")
    got = {x["seq"]: x for x in requests.parse_requests(r).collect()}
    assert got[1]["outcome"] == "wrong_type"
    assert got[1]["message"] == "Field 'code' expects string, got number"
    assert got[2]["outcome"] == "invalid_body"
    assert got[3]["outcome"] is None and got[3]["email"] == "a@x.test"
    assert got[4]["outcome"] == "invalid_body"
    assert got[5]["outcome"] == "invalid_body"
    assert got[6]["message"] == "Field 'username' expects string, got bool"
    assert got[7]["outcome"] == "invalid_body"


# ---------------------------------------------------------- table ops

def test_user_json_document_format(spark):
    users = spark.createDataFrame([
        (1, "a<b>@x.test", "secret-hash", "Jörg & \u2028", True,
         datetime(2026, 3, 1, 10, 0, 0, 250000, tzinfo=UTC), datetime(2026, 3, 1, 10, 0, 0, tzinfo=UTC)),
    ], USERS_DDL)
    doc = tables.user_json_documents(users).first()["doc"]
    assert doc == ('{"id":1,"email":"a\\u003cb\\u003e@x.test","username":"Jörg \\u0026 \\u2028",'
                   '"isEmailVerified":true,"createdAt":"2026-03-01T10:00:00.25Z",'
                   '"updatedAt":"2026-03-01T10:00:00Z"}')
    assert "secret-hash" not in doc


def test_mark_verified_and_deletes(spark):
    users = spark.createDataFrame([(1, "a@x.test", "h", "a", False, T0, T0),
                                   (2, "b@x.test", "h", "b", True, T0, T0)], USERS_DDL)
    keys_df = spark.createDataFrame([(1, T0 + timedelta(hours=1)), (1, T0 + timedelta(hours=2)),
                                     (9, T0)], "user_id bigint, ts timestamp")
    out = {r["id"]: r for r in tables.mark_verified(keys_df, users).collect()}
    assert out[1]["is_email_verified"] and out[1]["updated_at"] == datetime(2026, 3, 1, 12, 0)
    assert out[2]["updated_at"] == datetime(2026, 3, 1, 10, 0)
    t = spark.createDataFrame([("a", 1, "verify_token", T0, T0), ("b", 1, "reset_token", T0, T0),
                               ("c", 3, "verify_token", T0, T0)], TOKENS_DDL)
    assert tables.cascade_delete(t, users).count() == 2
    assert [r["token"] for r in tables.delete_user_tokens(users.filter("id = 1"), t).collect()] == ["c"]
    gone = spark.createDataFrame([("a",), ("zzz",)], "token string")
    once = tables.delete_tokens(gone, t)
    assert sorted(r["token"] for r in tables.delete_tokens(gone, once).collect()) == ["b", "c"]


def test_insert_tokens_rejects_unknown_users_and_repeats(spark):
    users = spark.createDataFrame([(1, "a@x.test", "h", "a", False, T0, T0)], USERS_DDL)
    t = spark.createDataFrame([("a", 1, "verify_token", T0, T0)], TOKENS_DDL)
    a = spark.createDataFrame([
        (1, T0, 1, "a", "verify_token"), (2, T0, 1, "b", "verify_token"),
        (3, T0 + timedelta(seconds=1), 1, "b", "verify_token"), (4, T0, 5, "c", "verify_token"),
    ], ATTEMPTS_DDL)
    out = tables.insert_tokens(a.withColumn("expires_at", a.ts).withColumn("created_at", a.ts), t, users)
    assert sorted(r["token"] for r in out.collect()) == ["a", "b"]


def test_reissue_codes_are_distinct_and_stored(spark):
    from acctwarden.functions.crypto import FixtureCodes

    users = spark.createDataFrame([(i, f"u{i}@x.test", "h", "user", False, T0, T0) for i in range(1, 40)],
                                  USERS_DDL)
    t = spark.createDataFrame([], TOKENS_DDL)
    res = tokens.reissue_codes(users, t, digits=2, generator=FixtureCodes())
    rows = res.issued.collect()
    assert len(rows) == 39
    assert len({r["token"] for r in rows}) == 39
    assert all(len(r["token"]) == 2 and r["token"][0] != "0" for r in rows)
    assert max(r["rounds"] for r in rows) > 1
    assert res.tokens.count() == 39


def test_ordered_positions_are_dense(spark):
    """Most rows share one instant and still get numbers in order."""
    from acctwarden.operators.ordering import ordered_positions

    df = spark.createDataFrame([((i * 7919) % 10_007, T0 + timedelta(seconds=i % 20 * (i % 3 == 0))) for i in range(5_000)],
                               "seq bigint, ts timestamp")
    got = ordered_positions(df.repartition(7)).withColumn("part", F.spark_partition_id()).collect()
    ordered = sorted(got, key=lambda r: (r["ts"], r["seq"]))
    assert [r["pos"] for r in ordered] == list(range(1, 5_001))
    assert len({r["part"] for r in got if r["ts"] == ordered[0]["ts"]}) > 3


def test_insert_users_takes_the_first_free_candidate(spark):
    users = spark.createDataFrame([(7, "a@x.test", "h", "a", False, T0, T0)], USERS_DDL)
    later = T0 + timedelta(seconds=1)
    c = spark.createDataFrame([
        (1, T0, "a@x.test", "secret", "taken"), (2, later, "b@x.test", "secret", "late"), (3, T0, "b@x.test", "secret", "first"),
        (3, T0, "b@x.test", "secret", "first"), (4, T0, None, "secret", "none"), (5, later, "B@x.test", "secret", "other"),
    ], "seq bigint, ts timestamp, email string, password string, username string")
    out = {r["id"]: r for r in tables.insert_users(c, users).collect()}
    assert {i: (r["email"], r["username"]) for i, r in out.items()} == {
        7: ("a@x.test", "a"), 8: ("b@x.test", "first"), 9: ("B@x.test", "other")}
    assert out[8]["password"] == "test:" + hashlib.md5(b"secret").hexdigest() and out[8]["created_at"] == out[8]["updated_at"]
