"""The mixed request log: codes in one order of time, and no secrets in stored steps."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from acctwarden.operators.sessions import issue_sessions
from acctwarden.plans.accounts import process_request_log
from acctwarden.sources import schemas

T0 = datetime(2026, 3, 1, 10, tzinfo=timezone.utc)


class OneCode:
    """Draws the same code every time."""

    deterministic = True

    def code(self, key, digits, round_no=1):
        return F.lit("123456789")

    def uuid(self, key, round_no=1):
        return F.lit("one")


def test_a_redeemed_code_is_stored_again(spark):
    # Made-up accounts, passwords and signing keys for the test.
    keys = spark.createDataFrame([("access", "fixture-a", "fixture", 3600), ("refresh", "fixture-r", "fixture", 604800)],
                                 "kind string, secret string, issuer string, ttl_seconds long")
    users = spark.createDataFrame([(40, "old@x.test", "test:0", "old one", True, T0, T0)], schemas.USERS)
    tokens = spark.createDataFrame([("999", 40, "verify_token", T0, T0)], schemas.TOKENS)
    at = lambda m: T0 + timedelta(minutes=m)
    sessions = issue_sessions(spark.createDataFrame([(i, at(i), 40 + i, False) for i in (1, 2, 3)],
                                                    "seq long, ts timestamp, user_id long, is_email_verified boolean"), keys)
    header = {r["user_id"]: f"Bearer {r['jwt']}" for r in sessions.where("kind = 'access'").collect()}

    def register(seq, name):
        return seq, at(seq), "/api/v1/users/register", None, json.dumps({"email": f"{name}@x.test", "password": f"open-{name}-sesame", "username": f"user {name}"})

    def verify(seq, user):
        return seq, at(seq), "/api/v1/users/verify", header[user], json.dumps({"code": "123456789"})

    log = [register(1, "a"), register(2, "b"), verify(3, 42), verify(4, 41), register(5, "c"), verify(6, 41), verify(7, 43)]
    res = process_request_log(spark.createDataFrame(log, schemas.TABLES["requests"]), users, tokens, keys, generator=OneCode())
    status = {r["seq"]: (r["status"], r["outcome"]) for r in res.outcomes.collect()}
    # b's code collides with a's and is not stored; c's is stored once a has redeemed the first.
    assert status == {1: (201, "created"), 2: (201, "created"), 3: (400, "token_mismatch"), 4: (200, "ok"), 5: (201, "created"),
                      6: (400, "token_mismatch"), 7: (200, "ok")}
    assert [r["token"] for r in res.tokens.collect()] == ["999"]
    res = process_request_log(spark.createDataFrame(log[:6], schemas.TABLES["requests"]), users, tokens, keys, generator=OneCode())
    assert sorted((r["token"], r["user_id"]) for r in res.tokens.collect()) == [("123456789", 43), ("999", 40)]

    folder = spark.sparkContext._jsc.sc().getCheckpointDir().get().removeprefix("file:")
    stored = b"".join(open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(folder) for f in names)
    assert b"b@x.test" in stored
    assert b"sesame" not in stored and header[41].encode() not in stored
