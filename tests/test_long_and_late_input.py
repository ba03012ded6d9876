"""Very long emails, repeated JSON keys, scarce codes and rows that arrive late.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import time

from pyspark.sql import functions as F

from acctwarden.functions import validation as V
from acctwarden.operators import requests as rq
from acctwarden.operators import tokens as tk
from acctwarden.plans import accounts
from acctwarden.sources import schemas
from acctwarden.streaming import jobs
from compare import rows_of

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def test_email_rule_on_long_and_odd_addresses(spark):
    good = ["a@b.co", "a.b-c+d@x-y.example.org", "a-.b@c.de", "x" * 50_000 + "@b.co", ".".join("a" * 25_000) + "@b.co", "a@" + "b." * 25_000 + "co"]
    bad = ["", "a", "a@b", "a@b.c", ".a@b.co", "a.@b.co", "a..b@c.de", "a@-b.co", "a@b-.co", "a@b..co", "a@.b.co", "a@b@c.de", "a@b.co\n", " a@b.co",
           "." * 50_000 + "@b.co", "a@b.c0", "é@b.co", "a@" + "b-" * 25_000 + ".co"]
    df = spark.createDataFrame([(e, True) for e in good] + [(e, False) for e in bad], "email string, ok boolean")
    assert [r["email"][:40] for r in df.where(V.email_ok(F.col("email")) != F.col("ok")).collect()] == []


def test_last_of_repeated_json_keys_wins(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    body = '{"email":"first@x.org","note":1,"email":"last@x.org","note":2,"password":"long enough"}'
    df = spark.createDataFrame([(1, "/api/v1/users/login", body)], "seq long, endpoint string, body string")
    got = rq.parse_requests(df).first()
    assert (got["outcome"], got["email"]) == (None, "last@x.org")


def test_every_code_of_a_small_space_is_given_out(spark):
    users = spark.createDataFrame([(i, f"u{i}@x.org", "h", f"user{i}", False, T0, T0) for i in range(90)], schemas.USERS)
    issue = tk.reissue_codes(users, spark.createDataFrame([], schemas.TOKENS), digits=2)
    assert sorted(r["token"] for r in issue[0].collect()) == [str(c) for c in range(10, 100)]


def test_oldest_login_arriving_last_gets_its_outcome_once(spark, tmp_path):
    users = spark.createDataFrame([(1, "a@x.org", "h", "user", False, T0, T0)], schemas.USERS)
    rows = [(n, T0 + dt.timedelta(days=n), "a@x.org", "wrong password") for n in (3, 4, 5, 6, 4, 1)]
    source, out = str(tmp_path / "logins"), str(tmp_path / "out")
    for row in rows:
        spark.createDataFrame([row], schemas.TABLES["logins"]).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)  # a file source takes the oldest files first
    assert len(glob.glob(f"{source}/*.parquet")) == 6
    jobs.start_login_outcomes(spark, source, users, out, str(tmp_path / "ck"), files_per_trigger=1).awaitTermination()
    want = accounts.resolve_logins(spark.read.parquet(source), users).outcomes
    assert rows_of(spark.read.parquet(f"{out}/outcomes").select(*want.columns)) == rows_of(want)


def test_old_codes_are_mailed_once(spark, tmp_path):
    users = spark.createDataFrame([(1, "a@x.org", "h", "user", False, T0, T0)], schemas.USERS)
    source, out = str(tmp_path / "tokens"), str(tmp_path / "out")
    for code, day in (("111", 9), ("222", 10), ("333", 1), ("111", 9)):
        at = T0 + dt.timedelta(days=day)
        spark.createDataFrame([(code, 1, "verify_token", at, at)], schemas.TOKENS).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)
    jobs.start_outbox(spark, source, users, out, str(tmp_path / "ck"), files_per_trigger=1).awaitTermination()
    assert sorted(r["token"] for r in spark.read.parquet(f"{out}/outbox").collect()) == ["111", "222", "333"]


def test_plain_passwords_stay_out_of_checkpoints(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path / "ck"))
    try:
        rows = [(1, T0, "new@x.org", "open sesame 1", "newcomer"), (2, T0, "bad", "open sesame 2", "newcomer")]
        reg = spark.createDataFrame(rows, schemas.TABLES["registrations"])
        users = spark.createDataFrame([(1, "a@x.org", "h", "user", False, T0, T0)], schemas.USERS)
        res = accounts.register_users(reg, users, materialize=True)
        assert res.users.count() == 2
    finally:
        spark.sparkContext.setCheckpointDir(before)
    files = [f for f in glob.glob(f"{tmp_path}/ck/**/*", recursive=True) if "part-" in f]
    assert files and not any(b"open sesame" in open(f, "rb").read() for f in files)
