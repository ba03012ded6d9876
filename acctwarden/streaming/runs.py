"""Streaming jobs over a folder of tables: each takes (spark, root).

Each run streams the request table found under ``root`` to the end
(``availableNow``), with its checkpoint and outputs in a new folder below
the session's ``spark.checkpoint.dir``, and returns the final output read
back from the micro-batch sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwarden.sources.tables import read_table
from acctwarden.streaming import jobs, users_table
from acctwarden.streaming.sources import run_folder


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _drain_to_end(spark: SparkSession, start, end: str) -> None:
    """Read the input whole, declare it finished and let the stream decide what was still waiting."""
    _drain(start())
    jobs.end_input(spark, end)
    _drain(start())


def _out(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")


def stream_login_outcomes(spark, root):
    d = run_folder(spark, "login-outcomes")
    _drain(jobs.start_login_outcomes(spark, f"{root}/logins.parquet", read_table(spark, root, "users"),
                                     d, f"{d}/checkpoint"))
    return _out(spark, f"{d}/outcomes")


def stream_failed_login_windows(spark, root):
    d = run_folder(spark, "failed-login-windows")
    _drain_to_end(spark, lambda: jobs.start_failed_login_windows(
        spark, f"{root}/logins.parquet", read_table(spark, root, "users"), d, f"{d}/checkpoint"), f"{d}/end")
    return spark.read.parquet(f"{d}/windows")


def stream_request_quarantine(spark, root):
    d = run_folder(spark, "request-quarantine")
    _drain(jobs.start_request_quarantine(spark, f"{root}/registrations.parquet", d, f"{d}/checkpoint"))
    return _out(spark, f"{d}/quarantine")


def stream_registrations(spark, root):
    d = run_folder(spark, "registrations")
    _drain(jobs.start_registrations(
        spark, f"{root}/registrations.parquet", read_table(spark, root, "users"),
        read_table(spark, root, "tokens"), read_table(spark, root, "signing_keys"), d, f"{d}/checkpoint"))
    return _out(spark, f"{d}/outcomes")


def stream_verifications(spark, root):
    d = run_folder(spark, "verifications")
    _drain(jobs.start_verifications(
        spark, f"{root}/verifications.parquet", read_table(spark, root, "tokens"),
        read_table(spark, root, "users"), read_table(spark, root, "signing_keys"), d, f"{d}/checkpoint"))
    return _out(spark, f"{d}/outcomes")


def stream_outbox(spark, root):
    d = run_folder(spark, "outbox")
    _drain(jobs.start_outbox(spark, f"{root}/tokens.parquet", read_table(spark, root, "users"), d,
                             f"{d}/checkpoint"))
    return _out(spark, f"{d}/outbox")


def stream_kv_state(spark, root):
    d = run_folder(spark, "kv-state")
    _drain(jobs.start_kv_state(spark, f"{root}/kv_log.parquet", d, f"{d}/checkpoint"))
    last_ts = read_table(spark, root, "kv_log").agg(F.max("ts")).first()[0]
    return jobs.kv_state_table(spark, d, last_ts)


def stream_token_lifecycle(spark, root):
    d = run_folder(spark, "token-lifecycle")
    _drain_to_end(spark, lambda: jobs.start_token_lifecycle(
        spark, f"{root}/attempts.parquet", read_table(spark, root, "tokens"), d, f"{d}/checkpoint"), f"{d}/end")
    return _out(spark, f"{d}/outcomes")


def stream_accounts(spark, root):
    d = run_folder(spark, "accounts")
    _drain(jobs.start_accounts(
        spark, f"{root}/requests.parquet", read_table(spark, root, "users"), read_table(spark, root, "tokens"),
        read_table(spark, root, "signing_keys"), d, f"{d}/checkpoint"))
    return _out(spark, f"{d}/outcomes")


def stream_users_table(spark, root):
    d = run_folder(spark, "users-table")
    users = read_table(spark, root, "users")
    _drain(users_table.start_users_table(
        spark, f"{root}/registrations.parquet", f"{root}/verifications.parquet", users, read_table(spark, root, "tokens"),
        read_table(spark, root, "signing_keys"), d, f"{d}/checkpoint"))
    return users_table.streamed_users(spark, d, users)
