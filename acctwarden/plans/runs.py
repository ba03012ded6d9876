"""Jobs over a folder of tables: each takes (spark, root) and returns its main result.

``root`` holds one Parquet dataset per table (``users.parquet``,
``tokens.parquet``, ...).  Every function reads the whole tables it needs
with their declared schemas and returns a lazy DataFrame; writing is left
to ``sources.write_table`` or the ``write_*`` jobs below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwarden.operators import changelog as kv
from acctwarden.operators import constraints as cs
from acctwarden.operators import outbox as ob
from acctwarden.operators import quality as q
from acctwarden.operators import requests as rq
from acctwarden.operators import sessions as ss
from acctwarden.operators import tables as tb
from acctwarden.operators import tokens as tk
from acctwarden.plans import accounts as ac
from acctwarden.plans import reports as rp
from acctwarden.sources import tables as src
from acctwarden.sources.sinks import write_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [src.read_table(spark, root, n) for n in names]


# ----------------------------------------------------- sources and tables

def scan_table(spark, root):
    return src.scan_table(spark, f"{root}/users.parquet", "users")


def insert_users(spark, root):
    regs, users = _t(spark, root, "registrations", "users")
    return tb.insert_users(regs, users)


def users_by_id(spark, root):
    attempts, users = _t(spark, root, "attempts", "users")
    return tb.users_by_id(attempts, users, key="user_id")


def users_by_email(spark, root):
    logins, users = _t(spark, root, "logins", "users")
    return tb.users_by_email(logins, users)


def tokens_by_value(spark, root):
    attempts, tokens = _t(spark, root, "attempts", "tokens")
    return tb.tokens_by_value(attempts, tokens)


def tokens_by_user(spark, root):
    attempts, tokens = _t(spark, root, "attempts", "tokens")
    return tb.tokens_by_user(attempts, tokens)


def public_users(spark, root):
    (users,) = _t(spark, root, "users")
    return tb.public_users(users)


def user_json_documents(spark, root):
    (users,) = _t(spark, root, "users")
    return tb.user_json_documents(users)


def mark_verified(spark, root):
    attempts, users = _t(spark, root, "attempts", "users")
    return tb.mark_verified(attempts, users)


def delete_tokens(spark, root):
    attempts, tokens = _t(spark, root, "attempts", "tokens")
    return tb.delete_tokens(attempts, tokens)


def delete_user_tokens(spark, root):
    users, tokens = _t(spark, root, "users", "tokens")
    return tb.delete_user_tokens(users.filter("is_email_verified").select("id"), tokens)


def cascade_delete(spark, root):
    tokens, users = _t(spark, root, "tokens", "users")
    return tb.cascade_delete(tokens, users)


def check_user_constraints(spark, root):
    (users,) = _t(spark, root, "users")
    return cs.check_user_constraints(users)


def check_token_constraints(spark, root):
    tokens, users = _t(spark, root, "tokens", "users")
    return cs.check_token_constraints(tokens, users)


# ----------------------------------------------------------------- tokens

def consume_tokens(spark, root):
    attempts, tokens = _t(spark, root, "attempts", "tokens")
    return tk.consume_tokens(attempts, tokens).outcomes


def redemption_outcome_counts(spark, root):
    attempts, tokens = _t(spark, root, "attempts", "tokens")
    return tk.redemption_outcome_counts(attempts, tokens)


def redemption_latency_quantiles(spark, root):
    attempts, tokens = _t(spark, root, "attempts", "tokens")
    return tk.redemption_latency_quantiles(attempts, tokens)


def code_guessing_suspects(spark, root):
    attempts, tokens = _t(spark, root, "attempts", "tokens")
    return tk.code_guessing_suspects(attempts, tokens)


def reissue_codes(spark, root):
    users, tokens = _t(spark, root, "users", "tokens")
    return tk.reissue_codes(users, tokens).issued


def live_tokens_asof(spark, root):
    (tokens,) = _t(spark, root, "tokens")
    return tk.live_tokens_asof(tokens)


def purge_expired_tokens(spark, root):
    (tokens,) = _t(spark, root, "tokens")
    return tk.purge_expired_tokens(tokens)


def token_counts_by_user(spark, root):
    (tokens,) = _t(spark, root, "tokens")
    return tk.token_counts_by_user(tokens)


def unverified_without_live_code(spark, root):
    users, tokens = _t(spark, root, "users", "tokens")
    return tk.unverified_without_live_code(users, tokens)


def verification_outbox(spark, root):
    tokens, users = _t(spark, root, "tokens", "users")
    return ob.verification_outbox(tokens, users)


# --------------------------------------------------------------- sessions

def issue_sessions(spark, root):
    logins, users, keys = _t(spark, root, "logins", "users", "signing_keys")
    return ac.resolve_logins(logins, users, keys).sessions


def audit_sessions(spark, root):
    presented, keys = _t(spark, root, "presented_tokens", "signing_keys")
    return ss.audit_sessions(presented, keys)


def session_audit_summary(spark, root):
    presented, keys = _t(spark, root, "presented_tokens", "signing_keys")
    return ss.session_audit_summary(presented, keys)


def session_token_lifetimes(spark, root):
    (presented,) = _t(spark, root, "presented_tokens")
    return ss.session_token_lifetimes(presented)


def authorize_requests(spark, root):
    verifications, keys = _t(spark, root, "verifications", "signing_keys")
    return ss.authorize_requests(verifications, keys)


# ------------------------------------------------------------ changelog

def kv_snapshot(spark, root):
    (log,) = _t(spark, root, "kv_log")
    return kv.kv_snapshot(log)


def kv_lookup_asof(spark, root):
    (log,) = _t(spark, root, "kv_log")
    return kv.kv_lookup_asof(log)


def kv_compact(spark, root):
    (log,) = _t(spark, root, "kv_log")
    return kv.kv_compact(log)


def kv_hit_rate_daily(spark, root):
    (log,) = _t(spark, root, "kv_log")
    return kv.kv_hit_rate_daily(log)


# ------------------------------------------------------- request cleaning

def parse_requests(spark, root):
    (requests,) = _t(spark, root, "requests")
    return rq.parse_requests(requests)


def validate_registrations(spark, root):
    (regs,) = _t(spark, root, "registrations")
    return q.validate_registrations(regs)


def validate_logins(spark, root):
    (logins,) = _t(spark, root, "logins")
    return q.validate_logins(logins)


def validate_codes(spark, root):
    (ver,) = _t(spark, root, "verifications")
    return q.validate_codes(ver)


def quarantine_invalid(spark, root):
    (regs,) = _t(spark, root, "registrations")
    return q.quarantine_invalid(regs).rejected


def validation_failure_summary(spark, root):
    regs, logins, ver = _t(spark, root, "registrations", "logins", "verifications")
    return q.validation_failure_summary(regs, logins, ver)


def dedupe_requests(spark, root):
    (logins,) = _t(spark, root, "logins")
    return rq.dedupe_requests(logins).requests


def late_request_rows(spark, root):
    (logins,) = _t(spark, root, "logins")
    return rq.late_request_rows(logins)


def classify_errors(spark, root):
    regs, logins, ver, users, tokens, keys = _t(
        spark, root, "registrations", "logins", "verifications", "users", "tokens", "signing_keys")
    return rp.error_table(regs, logins, ver, users, tokens, keys)


# --------------------------------------------------------- account jobs

def register_users(spark, root):
    regs, users = _t(spark, root, "registrations", "users")
    return ac.register_users(regs, users).outcomes


def imported_users_table(spark, root):
    regs, users = _t(spark, root, "registrations", "users")
    return ac.imported_users_table(regs, users)


def registration_outcome_counts(spark, root):
    regs, users = _t(spark, root, "registrations", "users")
    return ac.registration_outcome_counts(regs, users)


def top_conflicting_emails(spark, root):
    regs, users = _t(spark, root, "registrations", "users")
    return ac.top_conflicting_emails(regs, users)


def resolve_logins(spark, root):
    logins, users = _t(spark, root, "logins", "users")
    return ac.resolve_logins(logins, users).outcomes


def verify_emails(spark, root):
    ver, tokens, users, keys = _t(spark, root, "verifications", "tokens", "users", "signing_keys")
    return ac.verify_emails(ver, tokens, users, keys).outcomes


def users_after_verification(spark, root):
    ver, tokens, users, keys = _t(spark, root, "verifications", "tokens", "users", "signing_keys")
    return rp.users_after_verification(ver, tokens, users, keys)


def tokens_after_verification(spark, root):
    ver, tokens, users, keys = _t(spark, root, "verifications", "tokens", "users", "signing_keys")
    return rp.tokens_after_verification(ver, tokens, users, keys)


def process_request_log(spark, root):
    requests, users, tokens, keys = _t(spark, root, "requests", "users", "tokens", "signing_keys")
    return ac.process_request_log(requests, users, tokens, keys).outcomes


# ---------------------------------------------------------------- reports

def email_case_collisions(spark, root):
    (users,) = _t(spark, root, "users")
    return rp.email_case_collisions(users)


def daily_outcome_summary(spark, root):
    regs, logins, ver, users, tokens, keys = _t(
        spark, root, "registrations", "logins", "verifications", "users", "tokens", "signing_keys")
    return rp.daily_outcome_summary(regs, logins, ver, users, tokens, keys)


def failed_login_counts(spark, root):
    logins, users = _t(spark, root, "logins", "users")
    return rp.failed_login_counts(logins, users)


def top_failed_login_emails(spark, root):
    logins, users = _t(spark, root, "logins", "users")
    return rp.top_failed_login_emails(logins, users)


def last_successful_login(spark, root):
    logins, users = _t(spark, root, "logins", "users")
    return rp.last_successful_login(logins, users)


def login_outcome_counts(spark, root):
    logins, users = _t(spark, root, "logins", "users")
    return rp.login_outcome_counts(logins, users)


def verification_outcome_counts(spark, root):
    ver, tokens, keys = _t(spark, root, "verifications", "tokens", "signing_keys")
    return rp.verification_outcome_counts(ver, tokens, keys)


def daily_distinct_login_emails(spark, root):
    (logins,) = _t(spark, root, "logins")
    return rp.daily_distinct_login_emails(logins)


def approx_heavy_login_emails(spark, root):
    (logins,) = _t(spark, root, "logins")
    return rp.approx_heavy_login_emails(logins)


def account_takeover_suspects(spark, root):
    logins, users = _t(spark, root, "logins", "users")
    return rp.account_takeover_suspects(logins, users)


def session_claim_mismatches(spark, root):
    presented, ver, keys, users = _t(spark, root, "presented_tokens", "verifications", "signing_keys", "users")
    return rp.session_claim_mismatches(presented, ver, keys, users)


def signup_funnel_by_month(spark, root):
    users, ver, tokens, keys, logins = _t(spark, root, "users", "verifications", "tokens", "signing_keys", "logins")
    return rp.signup_funnel_by_month(users, ver, tokens, keys, logins)


# ----------------------------------------------------------- write jobs

def write_register_job(spark, root, out, generator=None, hasher=None):
    """Run a bulk import and write every output table below ``out``."""
    regs, users, tokens, keys = _t(spark, root, "registrations", "users", "tokens", "signing_keys")
    res = ac.register_users(regs, users, tokens, keys, hasher=hasher, generator=generator,
                            materialize=True)
    write_table(res.outcomes, f"{out}/outcomes")
    write_table(res.users, f"{out}/users", sort_by=["id"])
    write_table(res.tokens, f"{out}/tokens", sort_by=["token"])
    write_table(res.outbox, f"{out}/outbox")
    write_table(res.sessions, f"{out}/sessions")
    write_table(res.quarantine, f"{out}/quarantine")
    return res


def write_purged_tokens(spark, root, out, cutoff="2026-04-01 00:00:00"):
    """Drop tokens that expired before ``cutoff``, write the next tokens table and return the rows removed."""
    (tokens,) = _t(spark, root, "tokens")
    write_table(tk.purge_expired_tokens(tokens, cutoff), f"{out}/tokens", sort_by=["token"])
    return tokens.count() - spark.read.parquet(f"{out}/tokens").count()


def write_cascaded_tokens(spark, root, out):
    """Enforce the foreign key and write the next tokens table."""
    tokens, users = _t(spark, root, "tokens", "users")
    write_table(tb.cascade_delete(tokens, users), f"{out}/tokens", sort_by=["token"])


def write_reissue_job(spark, root, out, cutoff="2026-04-01 00:00:00", digits=6, generator=None):
    """Reissue codes to unverified accounts without a live code; write codes, tokens and outbox."""
    users, tokens = _t(spark, root, "users", "tokens")
    res = tk.reissue_codes(users, tokens, cutoff, digits, generator)
    write_table(res.issued, f"{out}/codes")
    write_table(res.tokens, f"{out}/tokens", sort_by=["token"])
    codes = res.issued.select("token", F.col("id").alias("user_id")).join(
        users.select(F.col("id").alias("user_id"), "email", "username"), "user_id")
    write_table(ob.outbox_rows(codes), f"{out}/outbox")
    return res


def write_constraint_quarantine(spark, root, out):
    """Write violation reports and violating rows of users and tokens."""
    users, tokens = _t(spark, root, "users", "tokens")
    write_table(cs.check_user_constraints(users), f"{out}/user_violations")
    write_table(cs.user_violations(users), f"{out}/user_quarantine")
    write_table(cs.check_token_constraints(tokens, users), f"{out}/token_violations")
    write_table(cs.token_violations(tokens, users), f"{out}/token_quarantine")


def write_user_documents(spark, root, out):
    """Write one public JSON document per account per line."""
    (users,) = _t(spark, root, "users")
    tb.user_json_documents(users).select("doc").write.mode("overwrite").text(f"{out}/user_documents")


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "DataFrame", "SparkSession")]
