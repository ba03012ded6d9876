"""Account jobs: bulk registration, email verification, login and mixed request logs.

Each job decides a whole table of requests with the meaning of deciding
them one at a time in (ts, seq) order against the stored tables, and
returns every request's outcome plus the next tables.  Reads are
time-aware: an account or token counts for a request only when it was
created at or before the request's ``ts``.
"""

from __future__ import annotations

from collections import namedtuple
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctwarden import policy
from acctwarden.functions import validation as V
from acctwarden.functions.crypto import RandomCodes, TestHasher
from acctwarden.operators import outbox as ob
from acctwarden.operators import requests as rq
from acctwarden.operators import sessions as ss
from acctwarden.operators import tables as tb
from acctwarden.operators import tokens as tk
from acctwarden.operators.code_log import replay_codes
from acctwarden.operators.hot_keys import own_shuffle
from acctwarden.sources.schemas import DETAILS
from acctwarden.sources.sinks import work_dir
from acctwarden.sources.tables import distinct_requests

Registered = namedtuple("Registered", ["outcomes", "users", "tokens", "outbox", "sessions", "quarantine",
                                       "created", "issued", "drawn"], defaults=[None, None, None])
Verified = namedtuple("Verified", ["outcomes", "users", "tokens", "sessions"])
LoggedIn = namedtuple("LoggedIn", ["outcomes", "sessions"])
Processed = namedtuple("Processed", ["outcomes", "users", "tokens", "outbox", "sessions",
                                     "created", "issued", "redeemed", "verified"])

REGISTER, LOGIN, VERIFY = (f"/api/v1/users/{name}" for name in ("register", "login", "verify"))


def _no_details():
    return F.lit(None).cast(DETAILS)


# Shared pieces of the DuckDB SQL below: the field rules of the
# validators, written with RE2 classes (RE2's \s is ASCII only).
_SQL_BLANK = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*"
_SQL_EMAIL = V.EMAIL_PATTERN.replace("'", "''")
_SQL_EMAIL_FAIL = ("CASE WHEN NOT regexp_matches(e, '" + _SQL_EMAIL + "') THEN {'field': 'email', "
                   "'message': 'Invalid email address: \"' || e || '\"'} END")
_SQL_PASSWORD_FAIL = ("CASE WHEN length(p) < 8 THEN {'field': 'password', "
                      "'message': 'Password must be at least 8 characters long'} END")
_SQL_USERNAME_FAIL = ("CASE WHEN regexp_full_match(u, '" + _SQL_BLANK + "') OR length(u) < 4 OR length(u) > 50 "
                      "THEN {'field': 'username', 'message': 'Username must be between 4 and 50 characters'} END")

# Equivalent DuckDB SQL, checked against the job by the tests: every login decided with the test hasher.
DECIDED_LOGINS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, email, password FROM logins),
v AS (SELECT r.*, coalesce(email, '') AS e, coalesce(password, '') AS p FROM r),
d AS (SELECT v.*, list_filter([""" + _SQL_EMAIL_FAIL + ", " + _SQL_PASSWORD_FAIL + """], lambda x: x IS NOT NULL) AS details FROM v),
j AS (SELECT d.*, u.id AS uid, u.password AS upw, u.is_email_verified AS uver
      FROM d LEFT JOIN users u ON u.email = d.email AND u.created_at <= d.ts AND len(d.details) = 0),
o AS (SELECT j.*, CASE WHEN len(details) > 0 THEN 400
                       WHEN uid IS NOT NULL AND strlen(p) <= 72 AND 'test:' || md5(p) = upw THEN 200
                       ELSE 401 END AS status FROM j),
lo AS (SELECT o.*, CASE status WHEN 400 THEN 'validation_failed' WHEN 401 THEN 'bad_credentials'
                               ELSE 'ok' END AS outcome FROM o)
"""

RESOLVE_LOGINS_SQL = DECIDED_LOGINS_SQL + """
SELECT seq, outcome, CAST(status AS INTEGER) AS status,
       CASE status WHEN 400 THEN 'Validation failed' WHEN 401 THEN 'Invalid email or password' END AS message,
       CASE WHEN status = 400 THEN details END AS details,
       CASE WHEN status = 200 THEN uid END AS user_id,
       CASE WHEN status = 200 THEN uver END AS is_email_verified
FROM lo
"""

# Equivalent DuckDB SQL, checked against the job by the tests: the decision of every registration, with new ids.
_DECIDED_REGISTRATIONS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, email, password, username FROM registrations),
v AS (SELECT r.*, coalesce(email, '') AS e, coalesce(password, '') AS p, coalesce(username, '') AS u FROM r),
d AS (SELECT v.*, list_filter([""" + _SQL_USERNAME_FAIL + ", " + _SQL_EMAIL_FAIL + ", " + _SQL_PASSWORD_FAIL + """],
                              lambda x: x IS NOT NULL) AS details FROM v),
ex AS (SELECT DISTINCT email FROM users),
x AS (SELECT d.*, len(details) = 0 AS valid, ex.email IS NOT NULL AS taken,
             strlen(p) > 72 AS too_long
      FROM d LEFT JOIN ex ON ex.email = d.email),
f AS (SELECT email, min((ts, seq)) AS first FROM x WHERE valid AND NOT taken AND NOT too_long GROUP BY email),
s AS (SELECT x.*, CASE WHEN NOT valid THEN 400 WHEN taken THEN 409 WHEN (x.ts, x.seq) = f.first THEN 201
                       WHEN (x.ts, x.seq) > f.first THEN 409 ELSE 500 END AS status
      FROM x LEFT JOIN f ON f.email = x.email)
"""

REGISTER_USERS_SQL = _DECIDED_REGISTRATIONS_SQL + """
SELECT seq,
       CASE status WHEN 201 THEN 'created' WHEN 400 THEN 'validation_failed' WHEN 409 THEN 'email_taken'
            ELSE 'error' END AS outcome,
       CAST(status AS INTEGER) AS status,
       CASE status WHEN 201 THEN NULL WHEN 400 THEN 'Validation failed' WHEN 409 THEN 'User with email already exists'
            ELSE 'Internal Server Error' END AS message,
       CAST(NULL AS VARCHAR) AS code,
       CASE WHEN status = 400 THEN details END AS details,
       CASE WHEN status = 201 THEN (SELECT max(id) FROM users)
            + row_number() OVER (PARTITION BY status = 201 ORDER BY ts, seq) END AS user_id
FROM s
"""

TOP_CONFLICTING_EMAILS_SQL = _DECIDED_REGISTRATIONS_SQL + """
, c AS (SELECT email, count(*) AS n_taken FROM s WHERE status = 409 GROUP BY email)
SELECT CAST(row_number() OVER (ORDER BY n_taken DESC, encode(email) ASC) AS INTEGER) AS rank, email,
       CAST(n_taken AS BIGINT) AS n_taken, email IN (SELECT email FROM users) AS existing
FROM c ORDER BY rank LIMIT 10
"""

REGISTRATION_OUTCOME_COUNTS_SQL = _DECIDED_REGISTRATIONS_SQL + """
SELECT CASE status WHEN 201 THEN 'created' WHEN 400 THEN 'validation_failed' WHEN 409 THEN 'email_taken'
            ELSE 'error' END AS outcome,
       CAST(status AS INTEGER) AS status, CAST(count(*) AS BIGINT) AS n
FROM s GROUP BY status
"""


def _msg(outcome: str):
    return F.lit(policy.OUTCOMES[outcome][1])


# ------------------------------------------------------------- register

def decide_registrations(registrations: DataFrame, users: DataFrame) -> DataFrame:
    """Status of each distinct registration; adds ``status`` and ``details``.

    (1) invalid fields 400; (2) email held by any account, whenever it was
    created, or by an earlier 201 of this batch, 409; (3) password over 72
    bytes 500; (4) else 201.  The winner per email is the earliest eligible
    row, found by a grouped ``min`` rather than a window, so a hot email is
    partially aggregated before the shuffle.
    """
    r = distinct_requests(registrations.select("seq", "ts", "email", "password", "username"))
    return _decide_checked(_checked(r), users)


def _checked(r: DataFrame) -> DataFrame:
    """Add all that the decision needs to know of the fields, so that the password can be hashed before it."""
    r = r.withColumn("details", V.registration_details(F.col("email"), F.col("password"), F.col("username")))
    valid = F.size("details") == 0
    return r.withColumn("_valid", valid).withColumn("_fits", valid & ~V.password_too_long(F.col("password")))


def _decide_checked(r: DataFrame, users: DataFrame) -> DataFrame:
    me = F.struct("ts", "seq")
    # One row per email: its first eligible request and whether an account holds it.
    first = r.groupBy(F.col("email").alias("_email")).agg(F.min(F.when(F.col("_fits"), me)).alias("_first"))
    held = users.select(F.col("email").alias("_email")).distinct().withColumn("_taken", F.lit(True))
    emails = first.join(held, "_email", "left").select(own_shuffle(F.col("_email")).alias("_key"), "_first", "_taken")
    d = r.join(emails, (r["email"] == emails["_key"]) & r["_valid"], "left")
    status = (F.when(~F.col("_valid"), F.lit(400))
              .when(F.coalesce("_taken", F.lit(False)), F.lit(409))
              .when(me == F.col("_first"), F.lit(201))
              .when(F.coalesce(me > F.col("_first"), F.lit(False)), F.lit(409))
              .otherwise(F.lit(500)))
    return d.withColumn("status", status.cast("int")).drop("_key", "_valid", "_fits", "_taken", "_first")


def _register_outcomes(decided: DataFrame, created: DataFrame) -> DataFrame:
    s = F.col("status")
    outcome = (F.when(s == 400, F.lit("validation_failed")).when(s == 409, F.lit("email_taken"))
               .otherwise(F.lit("error")))
    message = (F.when(s == 400, _msg("validation_failed")).when(s == 409, _msg("email_taken"))
               .otherwise(_msg("error")))
    refused = decided.filter(s != 201).select(
        "seq", outcome.alias("outcome"), "status", message.alias("message"),
        F.lit(None).cast("string").alias("code"),
        F.when(s == 400, F.col("details")).otherwise(_no_details()).alias("details"),
        F.lit(None).cast("long").alias("user_id"))
    ok = created.select("seq", F.lit("created").alias("outcome"), F.lit(201).alias("status"),
                        F.lit(None).cast("string").alias("message"),
                        F.lit(None).cast("string").alias("code"), _no_details().alias("details"),
                        F.col("id").alias("user_id"))
    return refused.unionByName(ok)


def register_users(registrations: DataFrame, users: DataFrame, tokens: DataFrame | None = None,
                   signing_keys: DataFrame | None = None, hasher=None, generator=None,
                   pol: policy.Policy = policy.DEFAULT_POLICY, materialize: bool = False) -> Registered:
    """Bulk account import.

    Returns outcomes (seq, outcome, status, message, code, details,
    user_id); the next users table (created accounts hashed, unverified,
    created_at = updated_at = ts); the next tokens table with one verify
    code per created account (a colliding code is mailed but not stored);
    the outbox; unverified access and refresh sessions; the quarantine of
    invalid requests.  With ``materialize`` the decided rows are
    checkpointed so all outputs share one computation and one id draw.
    """
    hasher = hasher or TestHasher()
    decided = decide_registrations(registrations, users)
    # Only hashes of the accepted passwords go further, also into checkpoints.
    decided = decided.withColumn("password", F.when(F.col("status") == 201, hasher.hash(F.col("password"))))
    if materialize:
        work_dir(users.sparkSession)
        decided = decided.checkpoint(eager=True)
    return _registered(decided, users, tokens, signing_keys, generator, pol)


def _registered(decided: DataFrame, users: DataFrame, tokens: DataFrame | None, signing_keys: DataFrame | None,
                generator, pol: policy.Policy) -> Registered:
    """Accounts, codes, mails and sessions of decided registrations whose passwords are hashed."""
    created = tb.next_user_ids(decided.filter(F.col("status") == 201), users)
    outcomes = _register_outcomes(decided, created)
    new_users = created.select(
        "id", "email", "password", "username",
        F.lit(False).alias("is_email_verified"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"))
    users_next = users.select(*tb.USER_COLUMNS).unionByName(new_users)
    quarantine = decided.filter(F.col("status") == 400).select("seq", "ts", "email", "username", "details")
    tokens_next = outbox = sessions = new_tokens = drawn = None
    if tokens is not None:
        requests = created.select("seq", "ts", F.col("id").alias("user_id"),
                                  F.lit(policy.VERIFY_TOKEN).alias("type"))
        drawn = tk.draw_tokens(requests, generator or RandomCodes(), pol.verify_code_digits, pol)
        issued = tk.store_drawn(drawn, tokens)
        tokens_next = issued.tokens
        new_tokens = drawn.join(issued.issued.filter("stored").select("seq"), "seq", "left_semi").select(
            "token", "user_id", "type", "expires_at", F.col("ts").alias("created_at"))
        outbox = ob.outbox_rows(
            drawn.select("seq", "token", "user_id").join(created.select("seq", "email", "username"), "seq"),
            pol)
    if signing_keys is not None:
        sessions = ss.issue_sessions(
            created.select("seq", "ts", F.col("id").alias("user_id"),
                           F.lit(False).alias("is_email_verified")), signing_keys)
    return Registered(outcomes, users_next, tokens_next, outbox, sessions, quarantine, new_users, new_tokens, drawn)


def imported_users_table(registrations: DataFrame, users: DataFrame, hasher=None) -> DataFrame:
    """The users table after a bulk import: existing rows plus every created account."""
    return register_users(registrations, users, hasher=hasher).users


def registration_outcome_counts(registrations: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome counts of a bulk import."""
    d = decide_registrations(registrations, users)
    s = F.col("status")
    outcome = (F.when(s == 201, F.lit("created")).when(s == 400, F.lit("validation_failed"))
               .when(s == 409, F.lit("email_taken")).otherwise(F.lit("error")))
    return d.groupBy(outcome.alias("outcome"), "status").agg(F.count(F.lit(1)).alias("n"))


def top_conflicting_emails(registrations: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Emails most often refused as taken; ``existing`` when an account held the email."""
    d = decide_registrations(registrations, users).filter(F.col("status") == 409)
    per_email = d.groupBy("email").agg(F.count(F.lit(1)).alias("n_taken"))
    top = per_email.orderBy(F.col("n_taken").desc(), F.col("email").asc()).limit(k)
    known = users.select("email").distinct().withColumn("existing", F.lit(True))
    ranked = top.join(known, "email", "left").withColumn(
        "existing", F.coalesce("existing", F.lit(False)))
    return ranked.select(
        F.row_number().over(_rank_window("n_taken", "email")).cast("int").alias("rank"),
        "email", "n_taken", "existing")


def _rank_window(count_col: str, key_col: str):
    from pyspark.sql import Window
    # Applied to at most k rows after the top-k limit.
    return Window.orderBy(F.col(count_col).desc(), F.col(key_col).asc())


# ---------------------------------------------------------------- login

def decide_logins(logins: DataFrame, users: DataFrame, hasher=None) -> DataFrame:
    """Status of each distinct login; adds details, the matched account and its flag.

    ``account_id`` is the account of the email, whatever the outcome;
    ``user_id`` is set on accepted logins only.  Only passwords of rows that matched an account reach the hasher.
    """
    return _decide_logins(distinct_requests(logins.select("seq", "ts", "email", "password")), users, hasher)


def decide_logins_stream(logins: DataFrame, users: DataFrame, hasher=None) -> DataFrame:
    """``decide_logins`` for a stream already deduplicated on seq (stream-static join)."""
    return _decide_logins(logins.select("seq", "ts", "email", "password"), users, hasher)


def _decide_logins(r: DataFrame, users: DataFrame, hasher=None) -> DataFrame:
    hasher = hasher or TestHasher()
    r = r.withColumn("details", V.login_details(F.col("email"), F.col("password"))).withColumn(
        "_valid", F.size("details") == 0)
    # Two accounts can share an email when one was created after the requests
    # began: a login takes the smallest id among those that existed at its time.
    held = F.struct("id", "created_at", "password", "is_email_verified")
    acct = users.groupBy("email").agg(F.sort_array(F.collect_list(held)).alias("_accounts")).select(
        own_shuffle(F.col("email")).alias("_aemail"), "_accounts")
    j = r.join(acct, (r["email"] == acct["_aemail"]) & r["_valid"], "left")
    first = F.get(F.filter("_accounts", lambda a: a["created_at"] <= F.col("ts")), F.lit(0))
    j = j.withColumn("_a", first).withColumns(
        {"_aid": F.col("_a.id"), "_ahash": F.col("_a.password"), "_aver": F.col("_a.is_email_verified")})
    candidate = F.col("_aid").isNotNull() & ~V.password_too_long(F.col("password"))
    # The hasher gets nulls for the other rows: a union of checked and unchecked rows would read and shuffle the log twice.
    d = j.withColumn("_ok", hasher.verify(F.when(candidate, F.col("password")), F.when(candidate, F.col("_ahash"))))
    status = (F.when(~F.col("_valid"), F.lit(400)).when(F.col("_ok"), F.lit(200)).otherwise(F.lit(401)))
    ok = F.col("status") == 200
    return (d.withColumn("status", status.cast("int"))
            .withColumn("user_id", F.when(ok, F.col("_aid")))
            .withColumn("is_email_verified", F.when(ok, F.col("_aver")))
            .withColumnRenamed("_aid", "account_id")
            .drop("_valid", "_aemail", "_accounts", "_a", "_ahash", "_aver", "_ok"))


def _login_outcomes(decided: DataFrame, *kept: str) -> DataFrame:
    s = F.col("status")
    outcome = (F.when(s == 400, F.lit("validation_failed")).when(s == 401, F.lit("bad_credentials"))
               .otherwise(F.lit("ok")))
    message = (F.when(s == 400, _msg("validation_failed")).when(s == 401, _msg("bad_credentials")))
    return decided.select("seq", outcome.alias("outcome"), "status", message.alias("message"),
                          F.when(s == 400, F.col("details")).otherwise(_no_details()).alias("details"),
                          "user_id", "is_email_verified", *kept)


def resolve_logins(logins: DataFrame, users: DataFrame, signing_keys: DataFrame | None = None,
                   hasher=None) -> LoggedIn:
    """Outcome of each login; unknown email and wrong password give the same 401.

    Logins change no table.  With ``signing_keys``, accepted logins get an
    access and a refresh session.
    """
    d = decide_logins(logins, users, hasher)
    outcomes = _login_outcomes(d)
    sessions = None
    if signing_keys is not None:
        sessions = ss.issue_sessions(
            d.filter(F.col("status") == 200).select("seq", "ts", "user_id", "is_email_verified"),
            signing_keys)
    return LoggedIn(outcomes, sessions)


def login_outcomes_with_time(logins: DataFrame, users: DataFrame, hasher=None) -> DataFrame:
    """Login outcomes with ts and email kept, for reports."""
    return _login_outcomes(decide_logins(logins, users, hasher), "ts", "email")


# --------------------------------------------------------------- verify

def decide_verifications(verifications: DataFrame, tokens: DataFrame, signing_keys: DataFrame,
                         pol: policy.Policy = policy.DEFAULT_POLICY) -> DataFrame:
    """Outcome of each distinct verification: authorize, validate, claim test, then redeem.

    Only requests that pass the first three steps reach redemption, so a
    refused request never spends a code.
    """
    v = distinct_requests(verifications.select("seq", "ts", "auth_header", "code"))
    none = F.lit(None).cast("string")
    a = _authorized(v.withColumns({"bind_outcome": none, "bind_message": none}), signing_keys, pol)
    return _verification_outcomes(tk.decide_redemptions(_redemptions(a), tokens))


def _authorized(v: DataFrame, signing_keys: DataFrame, pol: policy.Policy) -> DataFrame:
    """Verifications with ``_pre``, the outcome of those that never reach redemption.

    A fault in binding the body ranks after authorization and validation.  The
    session checks are the costly part and feed both sides of the redemption;
    checkpointing the narrow rows computes them once, and keeps headers out.
    """
    a = ss.authorize(v, signing_keys, pol.require_verified)
    a = a.withColumn("_code_ok", V.code_ok(F.col("code")))
    pre = (F.when(F.col("auth_outcome") != "ok", F.col("auth_outcome"))
           .when(~F.col("_code_ok"), F.lit("validation_failed"))
           .when(F.col("bind_outcome").isNotNull(), F.col("bind_outcome"))
           .when(F.col("auth_verified"), F.lit("already_verified")))
    work_dir(v.sparkSession)
    return a.withColumn("_pre", pre).select("seq", "ts", "code", "auth_user_id", "_pre", "bind_outcome", "bind_message").checkpoint(eager=True)


def _redemptions(a: DataFrame) -> DataFrame:
    """Every request as a redemption; refused ones carry no token, so they match nothing and spend nothing.

    No filter sits on the decoded-session columns, which keeps those expressions evaluated once.
    """
    return a.select("seq", "ts", "_pre", "code", F.col("auth_user_id").alias("user_id"),
                    F.when(F.col("_pre").isNull(), F.col("code")).alias("token"),
                    F.lit(policy.VERIFY_TOKEN).alias("type"), "bind_outcome", "bind_message")


def _verification_outcomes(d: DataFrame) -> DataFrame:
    redeemed = (F.when(F.col("status") == 200, F.lit("ok"))
                .when(F.col("status") == 400, F.lit("token_mismatch"))
                .otherwise(F.lit("token_not_found")))
    d = d.withColumn("outcome", F.coalesce(F.col("_pre"), redeemed))
    status = F.create_map(*[x for k, (s, _) in policy.OUTCOMES.items() for x in (F.lit(k), F.lit(s))])
    message = F.create_map(*[x for k, (_, m) in policy.OUTCOMES.items() if m is not None
                             for x in (F.lit(k), F.lit(m))])
    details = (F.when(F.col("outcome") == "validation_failed", V.details(V.code_failure(F.col("code"))))
               .otherwise(_no_details()))
    unbound = F.coalesce(F.col("outcome") == F.col("bind_outcome"), F.lit(False))
    return d.select("seq", "ts", "outcome", F.when(unbound, F.lit(400)).otherwise(status[F.col("outcome")]).cast("int").alias("status"),
                    F.when(unbound, F.col("bind_message")).otherwise(message[F.col("outcome")]).alias("message"),
                    "user_id", "code", details.alias("details"))


def verify_emails(verifications: DataFrame, tokens: DataFrame, users: DataFrame,
                  signing_keys: DataFrame, pol: policy.Policy = policy.DEFAULT_POLICY) -> Verified:
    """Decide verifications; return outcomes, next users (flagged), next tokens and sessions.

    Redeemed codes leave the tokens table; a user with a success is flagged
    with updated_at the latest success ts; each success gets a verified
    access session.
    """
    d = decide_verifications(verifications, tokens, signing_keys, pol)
    outcomes = d.select("seq", "outcome", "status", "message", "user_id")
    ok = d.filter(F.col("status") == 200)
    tokens_next = tb.delete_tokens(ok.select(F.col("code").alias("token")), tokens)
    users_next = tb.mark_verified(ok.select("user_id", "ts"), users)
    sessions = ss.issue_sessions(
        ok.select("seq", "ts", "user_id", F.lit(True).alias("is_email_verified")), signing_keys
    ).filter(F.col("kind") == "access")
    return Verified(outcomes, users_next, tokens_next, sessions)


# ------------------------------------------------------ mixed request log

def _codes_in_turn(attempts: DataFrame, tokens: DataFrame, drawn: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Redeem and store codes in one order of time, so that a redeemed code can be issued again.

    Returns the attempts with their ``status``, the drawn codes still stored at
    the end, and the codes redeemed and not issued again.  A drawn code that
    equals one stored later is not stored.
    """
    codes = attempts.where("token is not null").select("token").unionByName(drawn.select("token")).distinct()
    held = tokens.join(codes, "token", "left_semi")
    made = held.select("token", F.col("created_at").alias("_made"))
    fresh = drawn.join(made, "token", "left").where("_made is null or _made <= ts").drop("_made")
    # Stored codes have an empty reference and so come first among equal times.
    issues = (held.select(F.lit("").alias("ref"), F.col("created_at").alias("ts"), F.col("token").alias("code"), "user_id", "type", "expires_at")
              .unionByName(fresh.select(F.col("seq").cast("string").alias("ref"), "ts", F.col("token").alias("code"), "user_id", "type", "expires_at")))
    tried = attempts.where("token is not null").select(F.col("seq").alias("ref"), "ts", F.col("token").alias("code"), "user_id", "type")
    events = replay_codes(issues, tried).checkpoint(eager=True)
    found = events.where("event = 'redeem'").select(F.col("ref").cast("long").alias("seq"), F.col("outcome").alias("_redeemed"))
    status = F.when(F.col("_redeemed") == "ok", 200).when(F.col("_redeemed") == "token_mismatch", 400).otherwise(404)
    decided = attempts.join(found, "seq", "left").withColumn("status", status).drop("_redeemed")
    last = (events.where("outcome in ('stored', 'ok')").groupBy(F.col("code").alias("token"))
            .agg(F.max_by(F.struct("event", "ref"), F.struct("ts", "event")).alias("last")))
    new = last.where("last.event = 'issue' and last.ref != ''").select(F.col("last.ref").cast("long").alias("seq"))
    stored = drawn.join(new, "seq", "left_semi").select("token", "user_id", "type", "expires_at", F.col("ts").alias("created_at"))
    return decided, stored, last.where("last.event = 'redeem'").select("token")


def process_request_log(requests: DataFrame, users: DataFrame, tokens: DataFrame,
                        signing_keys: DataFrame, hasher=None, generator=None,
                        pol: policy.Policy = policy.DEFAULT_POLICY) -> Processed:
    """Apply a raw mixed log of register, verify and login requests serially.

    Stages follow the service's handler order: authorization (verify),
    field validation on the body as a form reader sees it, strict binding
    of the JSON body, then the account logic.  Accounts are decided first and
    exist from their ``ts`` on; codes are stored and redeemed in one order of
    time; logins see accounts created by then and a verified flag set by a
    verification at or before their ``ts``.  Equal timestamps across request
    kinds resolve in that fixed order.

    Each kind of request is parsed and decided in a pass of its own, whose
    result is checkpointed: a lost executor recomputes one stage, and neither
    passwords nor authorization headers are written.
    """
    hasher = hasher or TestHasher()
    work_dir(requests.sparkSession)
    endpoint = F.col("endpoint")

    def parsed(path: str, *keep: str) -> DataFrame:
        return rq.parse_requests(requests.filter(endpoint == path), keep=("ts", *keep), lenient=True).withColumnsRenamed(
            {"outcome": "bind_outcome", "message": "bind_message"})

    def refused(df: DataFrame) -> DataFrame:
        failing = F.size("v_details") > 0
        return df.select(
            "seq", F.when(failing, F.lit("validation_failed")).otherwise(F.col("bind_outcome")).alias("outcome"),
            F.lit(400).alias("status"),
            F.when(failing, _msg("validation_failed")).otherwise(F.col("bind_message")).alias("message"),
            F.when(failing, F.col("v_details")).otherwise(_no_details()).alias("details"),
            F.lit(None).cast("long").alias("user_id"))

    sound = (F.size("v_details") == 0) & F.col("bind_outcome").isNull()

    # Registrations.
    reg = _checked(parsed(REGISTER).withColumn(
        "v_details", V.registration_details(F.col("v_email"), F.col("v_password"), F.col("v_username"))))
    reg = reg.withColumn("password", F.when(sound & F.col("_fits"), hasher.hash(F.col("password")))).select(
        "seq", "ts", "email", "username", "password", "details", "_valid", "_fits", "v_details", "bind_outcome", "bind_message").checkpoint(eager=True)
    decided = _decide_checked(reg.filter(sound).drop("v_details", "bind_outcome", "bind_message"), users).checkpoint(eager=True)
    registered = _registered(decided, users, tokens, signing_keys, generator, pol)

    # Verifications, in one order of time with the codes that registrations issue.
    ver = _authorized(parsed(VERIFY, "auth_header").select("seq", "ts", "auth_header", F.col("v_code").alias("code"), "bind_outcome", "bind_message"),
                      signing_keys, pol)
    attempts, stored, spent = _codes_in_turn(_redemptions(ver), tokens, registered.drawn)
    verified = _verification_outcomes(attempts).checkpoint(eager=True)
    ok = verified.filter(F.col("status") == 200)

    # Logins against the accounts that registrations created.
    log = parsed(LOGIN).withColumn("v_details", V.login_details(F.col("v_email"), F.col("v_password")))
    logins = decide_logins(log.filter(sound).select("seq", "ts", "email", "password"), registered.users, hasher).drop("password")
    first_ok = ok.groupBy("user_id").agg(F.min("ts").alias("_first_ok"))
    since = F.coalesce(F.col("_first_ok") <= F.col("ts"), F.lit(False))
    logins = (logins.join(first_ok, "user_id", "left")
              .withColumn("is_email_verified", F.when(F.col("status") == 200, F.col("is_email_verified") | since))
              .drop("_first_ok").checkpoint(eager=True))

    columns = ["seq", "outcome", "status", "message", "details", "user_id"]
    other = requests.filter(~endpoint.isin(*rq.ENDPOINT_FIELDS)).select("seq", "endpoint").distinct().select(
        "seq", F.lit("not_found").alias("outcome"), F.lit(404).alias("status"),
        F.lit("404 page not found").alias("message"), _no_details().alias("details"),
        F.lit(None).cast("long").alias("user_id"), "endpoint")
    parts = [(REGISTER, refused(reg.filter(~sound))), (REGISTER, registered.outcomes), (VERIFY, verified),
             (LOGIN, refused(log.filter(~sound))), (LOGIN, _login_outcomes(logins))]
    outcomes = reduce(DataFrame.unionByName, [df.select(*columns, F.lit(path).alias("endpoint")) for path, df in parts], other)

    changed = spent.unionByName(stored.select("token"))
    tokens_next = tokens.select(*tb.TOKEN_COLUMNS).join(changed, "token", "left_anti").unionByName(stored)
    users_next = tb.mark_verified(ok.select("user_id", "ts"), registered.users)
    login_sessions = ss.issue_sessions(
        logins.filter(F.col("status") == 200).select("seq", "ts", "user_id", "is_email_verified"), signing_keys)
    verify_sessions = ss.issue_sessions(
        ok.select("seq", "ts", "user_id", F.lit(True).alias("is_email_verified")), signing_keys
    ).filter(F.col("kind") == "access")
    sessions = registered.sessions.unionByName(verify_sessions).unionByName(login_sessions)
    return Processed(outcomes, users_next, tokens_next, registered.outbox, sessions, registered.created,
                     stored, spent, ok.select("user_id", "ts"))
