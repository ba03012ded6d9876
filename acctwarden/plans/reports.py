"""Audit reports over decided request logs and the account tables.

All reports are grouped aggregates over job outcomes.  Top-k reports sort
only the per-email aggregate and keep k rows (``TakeOrderedAndProject``);
approximate reports use mergeable sketches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctwarden.functions.timecols import utc_day
from acctwarden.operators.quality import classify_errors
from acctwarden.operators import sessions as ss
from acctwarden.plans import accounts as ac
from acctwarden.sources.sinks import work_dir
from acctwarden.sources.tables import distinct_requests

# Equivalent DuckDB SQL, checked against the job by the tests: email groups that differ only by letter case.
EMAIL_CASE_COLLISIONS_SQL = """
WITH f AS (SELECT id, email, lower(email) AS folded FROM users)
SELECT id, email, folded, CAST(count(*) OVER (PARTITION BY folded) AS BIGINT) AS group_size
FROM f QUALIFY count(*) OVER (PARTITION BY folded) >= 2
"""


_DAY = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"

# Equivalent DuckDB SQL, checked against the job by the tests: daily login outcomes.
LOGIN_OUTCOME_COUNTS_SQL = ac.DECIDED_LOGINS_SQL + """
SELECT """ + _DAY + """ AS day, outcome, CAST(status AS INTEGER) AS status, CAST(count(*) AS BIGINT) AS n
FROM lo GROUP BY ALL
"""

# Equivalent DuckDB SQL, checked against the job by the tests: failures per email and day.
FAILED_LOGIN_COUNTS_SQL = ac.DECIDED_LOGINS_SQL + """
SELECT email, """ + _DAY + """ AS day,
       CAST(count(*) FILTER (WHERE outcome = 'bad_credentials') AS BIGINT) AS n_bad,
       CAST(count(*) FILTER (WHERE outcome = 'ok') AS BIGINT) AS n_ok,
       CAST(count(*) FILTER (WHERE outcome = 'validation_failed') AS BIGINT) AS n_invalid
FROM lo WHERE email IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE outcome = 'bad_credentials') > 0
"""

# Equivalent DuckDB SQL, checked against the job by the tests: the 20 most refused emails.
TOP_FAILED_LOGIN_EMAILS_SQL = ac.DECIDED_LOGINS_SQL + """
, c AS (SELECT email, count(*) AS n_bad FROM lo WHERE outcome = 'bad_credentials' AND email IS NOT NULL
        GROUP BY email)
SELECT CAST(row_number() OVER (ORDER BY n_bad DESC, encode(email) ASC) AS INTEGER) AS rank, email,
       CAST(n_bad AS BIGINT) AS n_bad, email IN (SELECT email FROM users) AS known
FROM c ORDER BY rank LIMIT 20
"""

# Equivalent DuckDB SQL, checked against the job by the tests: latest ok login per account.
LAST_SUCCESSFUL_LOGIN_SQL = ac.DECIDED_LOGINS_SQL + """
, ok AS (SELECT uid AS user_id, max(ts) AS last_ok_ts, count(*) AS n_ok FROM lo WHERE status = 200 GROUP BY uid),
bad AS (SELECT email, count(*) AS n_bad FROM lo WHERE status = 401 GROUP BY email)
SELECT ok.user_id, ok.last_ok_ts, CAST(ok.n_ok AS BIGINT) AS n_ok, CAST(coalesce(bad.n_bad, 0) AS BIGINT) AS n_bad
FROM ok LEFT JOIN users u ON u.id = ok.user_id LEFT JOIN bad ON bad.email = u.email
"""


def email_case_collisions(users: DataFrame) -> DataFrame:
    """Accounts whose lower-cased email is shared with another account."""
    f = users.select("id", "email", F.lower("email").alias("folded"))
    groups = (f.groupBy("folded").agg(F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") >= 2))
    return f.join(groups, "folded").select("id", "email", "folded", "group_size")


def login_outcome_counts(logins: DataFrame, users: DataFrame, hasher=None) -> DataFrame:
    """Per UTC day and outcome: the number of distinct login requests."""
    o = ac.login_outcomes_with_time(logins, users, hasher)
    return (o.groupBy(utc_day(F.col("ts")).alias("day"), "outcome", "status")
            .agg(F.count(F.lit(1)).alias("n")))


def verification_outcome_counts(verifications: DataFrame, tokens: DataFrame,
                                signing_keys: DataFrame) -> DataFrame:
    """Per UTC day and outcome: the number of distinct verification requests.

    Shows how verification traffic splits into redeemed codes, missing or
    spent codes, codes of other users, stale sessions and malformed headers.
    """
    d = ac.decide_verifications(verifications, tokens, signing_keys)
    return (d.groupBy(utc_day(F.col("ts")).alias("day"), "outcome", "status")
            .agg(F.count(F.lit(1)).alias("n")))


def failed_login_counts(logins: DataFrame, users: DataFrame, hasher=None) -> DataFrame:
    """Per email and UTC day with a bad-credentials login: bad, ok and invalid counts."""
    o = ac.login_outcomes_with_time(logins, users, hasher).filter(F.col("email").isNotNull())
    per = o.groupBy("email", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.when(F.col("outcome") == "bad_credentials", F.lit(1))).alias("n_bad"),
        F.count(F.when(F.col("outcome") == "ok", F.lit(1))).alias("n_ok"),
        F.count(F.when(F.col("outcome") == "validation_failed", F.lit(1))).alias("n_invalid"))
    return per.filter(F.col("n_bad") > 0)


def top_failed_login_emails(logins: DataFrame, users: DataFrame, k: int = 20, hasher=None) -> DataFrame:
    """The k emails with the most bad-credentials logins; ``known`` if an account has the email."""
    o = ac.login_outcomes_with_time(logins, users, hasher).filter(
        (F.col("outcome") == "bad_credentials") & F.col("email").isNotNull())
    per = o.groupBy("email").agg(F.count(F.lit(1)).alias("n_bad"))
    top = per.orderBy(F.col("n_bad").desc(), F.col("email").asc()).limit(k)
    known = users.select("email").distinct().withColumn("known", F.lit(True))
    j = top.join(known, "email", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    # The window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.col("n_bad").desc(), F.col("email").asc()))
    return j.select(rank.cast("int").alias("rank"), "email", "n_bad", "known")


def last_successful_login(logins: DataFrame, users: DataFrame, hasher=None) -> DataFrame:
    """Per account with an ok login: its latest ok ts, ok count and bad-credentials count."""
    o = ac.login_outcomes_with_time(logins, users, hasher)
    ok = o.filter(F.col("outcome") == "ok").groupBy("user_id").agg(
        F.max("ts").alias("last_ok_ts"), F.count(F.lit(1)).alias("n_ok"))
    bad = (o.filter(F.col("outcome") == "bad_credentials").groupBy("email")
           .agg(F.count(F.lit(1)).alias("n_bad")))
    emails = users.select(F.col("id").alias("user_id"), "email")
    return (ok.join(emails, "user_id", "left").join(bad, "email", "left")
            .select("user_id", "last_ok_ts", "n_ok", F.coalesce("n_bad", F.lit(0)).alias("n_bad")))


def daily_distinct_login_emails(logins: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: distinct login requests, and a HyperLogLog++ estimate of distinct emails."""
    r = distinct_requests(logins.select("seq", "ts", "email"))
    return (r.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("email", rsd).cast("double").alias("approx_emails")))


def approx_heavy_login_emails(logins: DataFrame, phi: float = 0.01) -> DataFrame:
    """Emails taking at least ``phi`` of all login requests, with their share.

    Counts per email are a partial aggregate, so a hot email is one row per
    partition before the shuffle; the shares are exact, within any error
    bound.
    """
    r = distinct_requests(logins.select("seq", "email"))
    total = r.count()
    if total == 0:
        return r.select("email", F.lit(None).cast("double").alias("est_share")).limit(0)
    per = r.filter(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("_n"))
    return (per.filter(F.col("_n") >= F.lit(phi * total))
            .select("email", (F.col("_n") / F.lit(float(total))).alias("est_share")))


def daily_outcome_summary(registrations: DataFrame, logins: DataFrame, verifications: DataFrame,
                          users: DataFrame, tokens: DataFrame, signing_keys: DataFrame,
                          hasher=None) -> DataFrame:
    """Per UTC day, request kind and status: the number of distinct requests."""
    reg = ac.decide_registrations(registrations, users).select("seq", "ts", "status")
    log = ac.decide_logins(logins, users, hasher).select("seq", "ts", "status")
    ver = ac.decide_verifications(verifications, tokens, signing_keys).select("seq", "ts", "status")
    rows = reduce(DataFrame.unionByName, [
        reg.withColumn("source", F.lit("register")), log.withColumn("source", F.lit("login")),
        ver.withColumn("source", F.lit("verify"))])
    return (rows.groupBy(utc_day(F.col("ts")).alias("day"), "source", "status")
            .agg(F.count(F.lit(1)).alias("n")))


def error_table(registrations: DataFrame, logins: DataFrame, verifications: DataFrame,
                users: DataFrame, tokens: DataFrame, signing_keys: DataFrame, hasher=None) -> DataFrame:
    """One error table from the refusals of the register, login and verify jobs."""
    reg = ac.register_users(registrations, users, hasher=hasher).outcomes
    log = ac.resolve_logins(logins, users, hasher=hasher).outcomes
    ver = ac.decide_verifications(verifications, tokens, signing_keys)
    return classify_errors(("register", reg), ("login", log), ("verify", ver))


def users_after_verification(verifications: DataFrame, tokens: DataFrame, users: DataFrame,
                             signing_keys: DataFrame) -> DataFrame:
    return ac.verify_emails(verifications, tokens, users, signing_keys).users


def tokens_after_verification(verifications: DataFrame, tokens: DataFrame, users: DataFrame,
                              signing_keys: DataFrame) -> DataFrame:
    return ac.verify_emails(verifications, tokens, users, signing_keys).tokens


# Equivalent DuckDB SQL, checked against the job by the tests for logins that follow a run of wrong passwords.
ACCOUNT_TAKEOVER_SUSPECTS_SQL = ac.DECIDED_LOGINS_SQL + """
, k AS (SELECT lo.*, coalesce(sum(CAST(status = 200 AS INT)) OVER (PARTITION BY uid ORDER BY ts, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM lo WHERE uid IS NOT NULL)
SELECT max(seq) FILTER (WHERE status = 200) AS seq, uid AS user_id, max(ts) FILTER (WHERE status = 200) AS ts,
       count(*) FILTER (WHERE status = 401) AS n_failed,
       count(DISTINCT password) FILTER (WHERE status = 401) AS n_passwords,
       min(ts) FILTER (WHERE status = 401) AS first_failed_ts
FROM k GROUP BY uid, run HAVING count(*) FILTER (WHERE status = 200) = 1 AND count(*) FILTER (WHERE status = 401) >= 3
"""


def account_takeover_suspects(logins: DataFrame, users: DataFrame, threshold: int = 3, hasher=None) -> DataFrame:
    """Accepted logins that directly follow at least ``threshold`` wrong passwords on their account.

    A run is named by the number of accepted logins before it.  That number
    is counted within each account and hour and carried on from the hours
    before, so an account under attack is spread over its hours.
    """
    d = ac.decide_logins(logins, users, hasher).filter(F.col("account_id").isNotNull() & (F.col("status") != 400))
    d = d.select("seq", "ts", "password", "account_id", (F.col("status") == 200).alias("ok"),
                 F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).alias("_hour"))
    # The join on the hour would put this filter on one side only; with equal sides the distinct logins are shuffled once.
    d = d.filter(F.col("_hour").isNotNull())
    earlier = (Window.unboundedPreceding, -1)
    count = F.sum(F.col("ok").cast("long"))
    hours = d.groupBy("account_id", "_hour").agg(count.alias("_n")).select(
        "account_id", "_hour", F.sum("_n").over(Window.partitionBy("account_id").orderBy("_hour").rowsBetween(*earlier)).alias("_carry"))
    within = count.over(Window.partitionBy("account_id", "_hour").orderBy("ts", "seq").rowsBetween(*earlier))
    runs = d.withColumn("_within", within).join(hours, ["account_id", "_hour"]).withColumn(
        "_run", F.coalesce("_within", F.lit(0)) + F.coalesce("_carry", F.lit(0)))
    ok, bad = F.col("ok"), ~F.col("ok")
    per_run = runs.groupBy(F.col("account_id").alias("user_id"), "_run").agg(
        F.max(F.when(ok, F.col("seq"))).alias("seq"), F.max(F.when(ok, F.col("ts"))).alias("ts"),
        F.count(F.when(bad, F.lit(1))).alias("n_failed"),
        F.count_distinct(F.when(bad, F.col("password"))).alias("n_passwords"),
        F.min(F.when(bad, F.col("ts"))).alias("first_failed_ts"))
    return per_run.filter(F.col("seq").isNotNull() & (F.col("n_failed") >= threshold)).select(
        "seq", "user_id", "ts", "n_failed", "n_passwords", "first_failed_ts")


def session_claim_mismatches(presented: DataFrame, verifications: DataFrame, signing_keys: DataFrame,
                             users: DataFrame) -> DataFrame:
    """Accepted sessions whose claims disagree with the account as it is stored now.

    ``verdict``: ``unknown_account``; ``stale`` when only the account is
    verified; ``unfounded`` when only the claim says so.
    """
    claims = ("seq", "user_id", F.col("is_email_verified").alias("claimed"))
    shown = ss.audit_sessions(presented, signing_keys).select(F.lit("presented").alias("source"), "valid", *claims)
    sent = ss.authorize_requests(verifications, signing_keys).select(
        F.lit("verify").alias("source"), (F.col("outcome") == "ok").alias("valid"), *claims)
    # Stored before the filter: a filter on the verdicts would repeat the costly session checks.
    work_dir(users.sparkSession)
    sessions = shown.unionByName(sent).checkpoint(eager=True).filter("valid")
    accounts = users.select(F.col("id").alias("user_id"), F.col("is_email_verified").alias("stored"), F.lit(True).alias("_known"))
    verdict = (F.when(F.col("_known").isNull(), F.lit("unknown_account"))
               .when(~F.col("claimed") & F.col("stored"), F.lit("stale"))
               .when(F.col("claimed") & ~F.col("stored"), F.lit("unfounded")))
    return (sessions.join(accounts, "user_id", "left").withColumn("verdict", verdict)
            .filter(F.col("verdict").isNotNull()).select("source", "seq", "user_id", "claimed", "stored", "verdict"))


def signup_funnel_by_month(users: DataFrame, verifications: DataFrame, tokens: DataFrame,
                           signing_keys: DataFrame, logins: DataFrame, hasher=None) -> DataFrame:
    """Per UTC month of signup: accounts made, then verified, then logged in, then back on another day."""
    redeemed = (ac.decide_verifications(verifications, tokens, signing_keys).filter("status = 200")
                .select(F.col("user_id").alias("id")).distinct().withColumn("_redeemed", F.lit(True)))
    days = (ac.decide_logins(logins, users, hasher).filter("status = 200").groupBy(F.col("user_id").alias("id"))
            .agg(F.count_distinct(utc_day(F.col("ts"))).alias("_days")))
    u = users.select("id", "created_at", "is_email_verified").join(redeemed, "id", "left").join(days, "id", "left")
    verified = F.col("is_email_verified") | F.coalesce("_redeemed", F.lit(False))

    def reached(stage):
        return F.count(F.when(stage, F.lit(1)))

    return u.groupBy(F.trunc(utc_day(F.col("created_at")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_accounts"), reached(verified).alias("n_verified"),
        reached(verified & (F.col("_days") >= 1)).alias("n_logged_in"),
        reached(verified & (F.col("_days") >= 2)).alias("n_returned"))
