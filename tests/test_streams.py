"""Streams equal their batch jobs however the input is split, and survive restarts."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from acctwarden.operators import changelog, tokens
from acctwarden.plans import accounts
from acctwarden.sources.tables import read_table
from acctwarden.streaming import jobs, state, users_table
from compare import rows_of

OUTCOME_COLS = ["seq", "outcome", "status"]


def split_by_time(spark, root, name, folder, parts=3):
    """Write ``name`` as ``parts`` files, each a later range of event time, written in that order.

    A file source takes files oldest first, so later ranges get later
    modification times.
    """
    df = read_table(spark, root, name)
    ts_col = "created_at" if name == "tokens" else "ts"
    micros = df.select(F.unix_micros(ts_col).alias("_m"))
    cuts = micros.approxQuantile("_m", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(parts):
        part = df
        if bounds[i] is not None:
            part = part.filter(F.unix_micros(ts_col) > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.unix_micros(ts_col) <= bounds[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == parts
    return folder


def drain(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def read_out(spark, path):
    return spark.read.parquet(path).drop("batch_id")


def test_login_stream_equals_batch_and_restart_adds_nothing(spark, sf001, tmp_path):
    src = split_by_time(spark, sf001, "logins", str(tmp_path / "logins"))
    users = read_table(spark, sf001, "users")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = drain(jobs.start_login_outcomes(spark, src, users, out, ck, files_per_trigger=1))
    assert len(q.recentProgress) >= 3
    got = read_out(spark, f"{out}/outcomes")
    want = accounts.resolve_logins(read_table(spark, sf001, "logins"), users).outcomes
    assert got.count() == got.select("seq").distinct().count()
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    drain(jobs.start_login_outcomes(spark, src, users, out, ck, files_per_trigger=1))
    assert read_out(spark, f"{out}/outcomes").count() == got.count()


def test_registration_stream_equals_batch(spark, sf001, tmp_path):
    from acctwarden.functions.crypto import FixtureCodes

    src = split_by_time(spark, sf001, "registrations", str(tmp_path / "regs"))
    users, toks, keys = (read_table(spark, sf001, n) for n in ("users", "tokens", "signing_keys"))
    out = str(tmp_path / "out")
    drain(jobs.start_registrations(spark, src, users, toks, keys, out, str(tmp_path / "ck"),
                                   generator=FixtureCodes(), files_per_trigger=1))
    got = read_out(spark, f"{out}/outcomes")
    want = accounts.register_users(read_table(spark, sf001, "registrations"), users).outcomes
    assert rows_of(got.select(*OUTCOME_COLS)) == rows_of(want.select(*OUTCOME_COLS))
    ids = [r[0] for r in got.filter("status = 201").select("user_id").collect()]
    top = users.agg(F.max("id")).first()[0]
    assert len(ids) == len(set(ids)) and min(ids) > top


def test_verification_stream_equals_batch(spark, sf001, tmp_path):
    src = split_by_time(spark, sf001, "verifications", str(tmp_path / "ver"))
    users, toks, keys = (read_table(spark, sf001, n) for n in ("users", "tokens", "signing_keys"))
    out = str(tmp_path / "out")
    drain(jobs.start_verifications(spark, src, toks, users, keys, out, str(tmp_path / "ck"),
                                   files_per_trigger=1))
    got = read_out(spark, f"{out}/outcomes")
    want = accounts.verify_emails(read_table(spark, sf001, "verifications"), toks, users, keys).outcomes
    cols = ["seq", "outcome", "status", "user_id"]
    assert rows_of(got.select(*cols)) == rows_of(want.select(*cols))


def test_token_lifecycle_stream_equals_batch_in_any_order(spark, sf001, tmp_path, monkeypatch):
    """Attempts come out of order and the query stops after each file; no code is redeemed twice."""
    monkeypatch.setattr(state, "FOLD_EVERY", 2)
    attempts, toks = read_table(spark, sf001, "attempts"), read_table(spark, sf001, "tokens")
    src, out = str(tmp_path / "att"), str(tmp_path / "out")
    start = lambda: drain(jobs.start_token_lifecycle(spark, src, toks, out, str(tmp_path / "ck"), watermark="60 days"))
    for i in range(3):
        attempts.filter(F.pmod(F.xxhash64("seq"), F.lit(3)) == i).write.mode("append").parquet(src)
        assert jobs.dropped_late_rows(start()) == 0
    assert read_out(spark, f"{out}/outcomes").count() == 0  # a stop is no end
    jobs.end_input(spark, f"{out}/end")
    start()
    want = tokens.consume_tokens(attempts, toks)
    assert rows_of(read_out(spark, f"{out}/outcomes")) == rows_of(want.outcomes)
    assert rows_of(jobs.lifecycle_tokens(spark, out, toks)) == rows_of(want.tokens.select(*toks.columns))


def test_token_lifecycle_follows_the_watermark(spark, sf001, tmp_path):
    """Most attempts are decided while the input still runs."""
    src = split_by_time(spark, sf001, "attempts", str(tmp_path / "att"))
    toks = read_table(spark, sf001, "tokens")
    out = str(tmp_path / "out")
    start = lambda: drain(jobs.start_token_lifecycle(spark, src, toks, out, str(tmp_path / "ck"), files_per_trigger=1))
    start()
    want = rows_of(tokens.consume_tokens(read_table(spark, sf001, "attempts"), toks).outcomes)
    assert len(want) * 0.9 < read_out(spark, f"{out}/outcomes").count() < len(want)
    jobs.end_input(spark, f"{out}/end")
    start()
    assert rows_of(read_out(spark, f"{out}/outcomes")) == want


def test_current_table_keeps_few_folders(spark, tmp_path):
    """Changes by key over many micro-batches, one of them repeated, against a plain dictionary."""
    start = spark.createDataFrame([(i, "old") for i in range(6)], "id long, value string")
    table = state.CurrentTable(spark, str(tmp_path / "t"), start, "id", fold_every=3)
    want = {i: "old" for i in range(6)}
    assert rows_of(table.current()) == sorted(want.items())
    for n in range(8):
        changed = spark.createDataFrame([(n, f"v{n}"), (n + 10, "new")], start.schema)
        gone = spark.createDataFrame([(n - 1,), (99,)], "id long")
        for _ in range(2 if n in (2, 3) else 1):
            assert dict(rows_of(table.before(n))) == want
            table.apply(n, changed, gone)
        want = {k: v for k, v in (want | {n: f"v{n}", n + 10: "new"}).items() if k != n - 1}
        assert dict(rows_of(table.current())) == want
    assert len(os.listdir(tmp_path / "t")) == 3 + 2


def test_kv_stream_state_equals_snapshot(spark, sf001, tmp_path):
    src = split_by_time(spark, sf001, "kv_log", str(tmp_path / "kv"))
    out = str(tmp_path / "out")
    q = drain(jobs.start_kv_state(spark, src, out, str(tmp_path / "ck"), files_per_trigger=1))
    log = read_table(spark, sf001, "kv_log")
    last = log.agg(F.max("ts")).first()[0]
    got = jobs.kv_state_table(spark, out, last)
    want = changelog.kv_snapshot_at(log, F.lit(last))
    assert rows_of(got) == rows_of(want)
    assert jobs.dropped_late_rows(q) == 0


def test_outbox_stream_mails_each_code_once(spark, sf001, tmp_path):
    from acctwarden.operators import outbox

    src = split_by_time(spark, sf001, "tokens", str(tmp_path / "tok"))
    users = read_table(spark, sf001, "users")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    drain(jobs.start_outbox(spark, src, users, out, ck, files_per_trigger=1))
    drain(jobs.start_outbox(spark, src, users, out, ck, files_per_trigger=1))
    got = read_out(spark, f"{out}/outbox")
    want = outbox.verification_outbox(read_table(spark, sf001, "tokens"), users)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_users_table_stream_equals_batch_in_any_order(spark, sf001, tmp_path, monkeypatch):
    """Both logs come in pieces that each hold rows of all times, with a stop after each piece."""
    monkeypatch.setattr(state, "FOLD_EVERY", 2)
    regs, vers, users, toks, keys = (read_table(spark, sf001, n) for n in ("registrations", "verifications", "users", "tokens", "signing_keys"))
    out, ids = str(tmp_path / "out"), {}
    for i in range(3):
        for name, df in (("regs", regs), ("vers", vers)):
            df.filter(F.pmod(F.xxhash64("seq"), F.lit(3)) == i).write.mode("append").parquet(str(tmp_path / name))
        drain(users_table.start_users_table(spark, str(tmp_path / "regs"), str(tmp_path / "vers"), users, toks, keys, out, str(tmp_path / "ck")))
        now = {r["email"]: r["id"] for r in users_table.streamed_users(spark, out, users).select("email", "id").collect()}
        assert len(set(now.values())) == len(now) and ids.items() <= now.items()
        ids = now
    got = users_table.streamed_users(spark, out, users)
    old = users.select("id")
    verified = accounts.verify_emails(vers, toks, users, keys).users
    assert rows_of(got.join(old, "id", "left_semi").select(*verified.columns)) == rows_of(verified)
    imported = accounts.register_users(regs, users).users.join(old, "id", "left_anti").drop("id")
    created = got.join(old, "id", "left_anti")
    assert rows_of(created.select(*imported.columns)) == rows_of(imported)
    assert created.agg(F.min("id")).first()[0] > users.agg(F.max("id")).first()[0]


def test_failed_login_windows_equal_batch_counts(spark, sf001, tmp_path):
    src = split_by_time(spark, sf001, "logins", str(tmp_path / "logins"))
    users = read_table(spark, sf001, "users")
    out = str(tmp_path / "out")
    start = lambda: drain(jobs.start_failed_login_windows(
        spark, src, users, out, str(tmp_path / "ck"), watermark="15 days", files_per_trigger=1))
    start()
    o = accounts.login_outcomes_with_time(read_table(spark, sf001, "logins"), users).filter(
        "outcome = 'bad_credentials'")
    want = (o.groupBy(F.window("ts", "10 minutes").alias("w"), "email").agg(F.count(F.lit(1)).alias("n_bad"))
            .filter("n_bad >= 3").select("email", F.col("w.start").alias("window_start"),
                                         F.col("w.end").alias("window_end"), "n_bad"))
    before, want_rows = rows_of(spark.read.parquet(f"{out}/windows")), rows_of(want)
    assert before and set(before) < set(want_rows)
    jobs.end_input(spark, f"{out}/end")
    start()
    assert rows_of(spark.read.parquet(f"{out}/windows")) == want_rows


def test_account_stream_equals_mixed_log_batch(spark, sf001, tmp_path):
    from acctwarden.functions.crypto import FixtureCodes

    src = split_by_time(spark, sf001, "requests", str(tmp_path / "req"), parts=2)
    users, toks, keys = (read_table(spark, sf001, n) for n in ("users", "tokens", "signing_keys"))
    out = str(tmp_path / "out")
    drain(jobs.start_accounts(spark, src, users, toks, keys, out, str(tmp_path / "ck"),
                              generator=FixtureCodes(), files_per_trigger=1))
    got = read_out(spark, f"{out}/outcomes")
    want = accounts.process_request_log(read_table(spark, sf001, "requests"), users, toks, keys,
                                        generator=FixtureCodes()).outcomes
    assert rows_of(got.select(*OUTCOME_COLS)) == rows_of(want.select(*OUTCOME_COLS))
    u, t = jobs.account_tables(spark, out, users, toks)
    assert t.count() == t.select("token").distinct().count()
    assert u.count() == users.count() + got.filter("status = 201").count()
