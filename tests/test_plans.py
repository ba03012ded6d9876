"""Physical plans: no Python in the batch hot paths, no secrets in plans, pruned scans."""

from __future__ import annotations

import pytest

from acctwarden.plans import runs
from acctwarden.sources.tables import read_table

BATCH_JOBS = ["consume_tokens", "register_users", "resolve_logins", "verify_emails", "audit_sessions",
              "authorize_requests", "issue_sessions", "kv_lookup_asof", "kv_snapshot", "parse_requests",
              "validate_registrations", "daily_outcome_summary", "late_request_rows"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_in_batch_jobs(spark, sf0001, name):
    plan = plan_text(getattr(runs, name)(spark, sf0001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["audit_sessions", "issue_sessions", "verify_emails", "authorize_requests"])
def test_no_signing_secret_in_plans(spark, sf0001, name):
    secrets = [r["secret"] for r in read_table(spark, sf0001, "signing_keys").collect()]
    df = getattr(runs, name)(spark, sf0001)
    text = df._jdf.queryExecution().toString()
    assert not any(s in text for s in secrets)


def test_login_scan_reads_only_needed_user_columns(spark, sf0001):
    plan = plan_text(runs.resolve_logins(spark, sf0001))
    user_scans = [line for line in plan.split("\n") if "users.parquet" in line]
    assert user_scans and all("username" not in line for line in user_scans)


def test_no_plain_password_in_imported_users(spark, sf0001):
    regs = read_table(spark, sf0001, "registrations")
    plain = {r["password"] for r in regs.collect() if r["password"]}
    stored = {r["password"] for r in runs.imported_users_table(spark, sf0001).collect()}
    assert not (plain & stored)
    assert all(p.startswith("test:") for p in stored)


def test_takeover_suspects_shuffle_the_login_log_once(spark, sf001):
    df = runs.account_takeover_suspects(spark, sf001)
    df.collect()
    run = plan_text(df).split("== Initial Plan ==")[0]
    assert sum("logins.parquet" in line for line in run.split("\n")) == 1
