"""Single-use tokens: redemption, issue, reissue and token-table questions.

Redemption is decided for a whole table of attempts at once with the same
meaning as deciding them one at a time in (ts, seq) order: an attempt
redeems a token when the token is live at its time, it is the owner's with
the right type, and no earlier attempt redeemed it.  The earliest such
attempt per token is found with a grouped ``min`` (map-side partial, so a
hot token costs one row per partition) and attached to the token's row.
Attempts are joined to these rows last, so Spark can split a hot token.
"""

from __future__ import annotations

import secrets
from collections import namedtuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctwarden import policy
from acctwarden.functions.crypto import RandomCodes
from acctwarden.functions.timecols import epoch_seconds, instant, plus_seconds
from acctwarden.operators.hot_keys import own_shuffle
from acctwarden.sources.sinks import work_dir
from acctwarden.sources.tables import distinct_requests

Redemption = namedtuple("Redemption", ["outcomes", "tokens"])
Issue = namedtuple("Issue", ["issued", "tokens"])

# Equivalent DuckDB SQL, checked against the job by the tests: every distinct attempt with its redemption status.
_DECIDED_ATTEMPTS_SQL = """
WITH a AS (SELECT DISTINCT seq, ts, user_id, token, type FROM attempts),
j AS (
  SELECT a.*, t.created_at AS token_created_at,
         coalesce(t.created_at <= a.ts AND a.ts <= t.expires_at, false) AS live,
         coalesce(t.user_id = a.user_id AND t.type = a.type, false) AS mine
  FROM a LEFT JOIN tokens t ON t.token = a.token),
f AS (SELECT token, min((ts, seq)) AS first FROM j WHERE live AND mine GROUP BY token),
d AS (
  SELECT j.*,
         CASE WHEN NOT j.live OR coalesce((j.ts, j.seq) > f.first, false) THEN 404
              WHEN NOT j.mine THEN 400 ELSE 200 END AS status
  FROM j LEFT JOIN f ON f.token = j.token)
"""

# Equivalent DuckDB SQL, checked against the job by the tests for consume_tokens outcomes.
CONSUME_TOKENS_SQL = _DECIDED_ATTEMPTS_SQL + """
SELECT seq,
       CASE status WHEN 200 THEN 'ok' WHEN 400 THEN 'token_mismatch' ELSE 'token_not_found' END AS outcome,
       CAST(status AS INTEGER) AS status,
       CASE status WHEN 200 THEN NULL WHEN 400 THEN 'Token does not match user or type'
            ELSE 'Token not found' END AS message
FROM d
"""

# Equivalent DuckDB SQL, checked against the job by the tests for the outcome counts of all redemption attempts.
REDEMPTION_OUTCOME_COUNTS_SQL = _DECIDED_ATTEMPTS_SQL + """
SELECT CAST(status AS INTEGER) AS status,
       CASE status WHEN 200 THEN 'ok' WHEN 400 THEN 'token_mismatch' ELSE 'token_not_found' END AS outcome,
       CAST(count(*) AS BIGINT) AS n
FROM d GROUP BY status
"""

# Equivalent DuckDB SQL, checked against the job by the tests for users with many attempts at codes that are not live.
CODE_GUESSING_SUSPECTS_SQL = _DECIDED_ATTEMPTS_SQL + """
SELECT user_id,
       CAST(count(*) FILTER (WHERE status = 404) AS BIGINT) AS n_not_found,
       CAST(count(DISTINCT token) FILTER (WHERE status = 404) AS BIGINT) AS n_distinct_codes,
       CAST(count(*) AS BIGINT) AS n_attempts,
       min(ts) FILTER (WHERE status = 404) AS first_ts,
       max(ts) FILTER (WHERE status = 404) AS last_ts
FROM d GROUP BY user_id HAVING count(*) FILTER (WHERE status = 404) >= 5
"""


# Equivalent DuckDB SQL, checked against the job by the tests for the token-table questions at their default cut-offs.
LIVE_TOKENS_ASOF_SQL = """
SELECT *, CAST(floor((epoch_us(expires_at) - epoch_us(TIMESTAMPTZ '2026-03-15 00:00:00+00')) / 1e6) AS BIGINT)
       AS remaining_seconds
FROM tokens WHERE created_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
              AND TIMESTAMPTZ '2026-03-15 00:00:00+00' <= expires_at
"""
PURGE_EXPIRED_TOKENS_SQL = """
SELECT * FROM tokens WHERE expires_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""
TOKEN_COUNTS_BY_USER_SQL = """
SELECT user_id, type, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE created_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
                              AND TIMESTAMPTZ '2026-03-15 00:00:00+00' <= expires_at) AS BIGINT) AS n_live,
       max(expires_at) AS last_expires_at
FROM tokens GROUP BY user_id, type
"""
UNVERIFIED_WITHOUT_LIVE_CODE_SQL = """
WITH c AS (SELECT user_id, count(*) AS n_codes, max(expires_at) AS last_expires_at,
                  bool_or(TIMESTAMPTZ '2026-04-01 00:00:00+00' <= expires_at) AS has_live
           FROM tokens WHERE type = 'verify_token' AND created_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
           GROUP BY user_id)
SELECT u.id, u.email, u.created_at, CAST(coalesce(c.n_codes, 0) AS BIGINT) AS n_codes, c.last_expires_at
FROM users u LEFT JOIN c ON c.user_id = u.id
WHERE NOT u.is_email_verified AND u.created_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND NOT coalesce(c.has_live, false)
"""


def _outcome_of(status: Column) -> tuple[Column, Column]:
    outcome = (F.when(status == 200, F.lit("ok")).when(status == 400, F.lit("token_mismatch"))
               .otherwise(F.lit("token_not_found")))
    message = (F.when(status == 400, F.lit(policy.OUTCOMES["token_mismatch"][1]))
               .when(status == 404, F.lit(policy.OUTCOMES["token_not_found"][1])))
    return outcome, message


def decide_redemptions(attempts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Status of each attempt (one row per attempt; ``seq`` unique).

    ``attempts`` needs seq, ts, user_id, token and type; extra columns are
    kept.  Adds ``status`` (200, 400 or 404) and ``token_created_at``.
    """
    t = tokens.select(
        F.col("token").alias("_tok"), F.col("user_id").alias("_t_user"),
        F.col("type").alias("_t_type"), F.col("created_at").alias("token_created_at"),
        F.col("expires_at").alias("_t_expires"))
    live = F.coalesce(
        (F.col("token_created_at") <= F.col("ts")) & (F.col("ts") <= F.col("_t_expires")), F.lit(False))
    mine = F.coalesce((F.col("user_id") == F.col("_t_user")) & (F.col("type") == F.col("_t_type")),
                      F.lit(False))
    owners = (attempts["token"] == t["_tok"]) & (attempts["user_id"] == t["_t_user"]) & (attempts["type"] == t["_t_type"])
    first = (attempts.join(t, owners).filter(live).groupBy(F.col("_tok").alias("_ftok"))
             .agg(F.min(F.struct("ts", "seq")).alias("_first")))
    # The first redeemer travels with the token, so attempts meet one row per token, last.
    state = t.join(first, t["_tok"] == first["_ftok"], "left").withColumn("_tok", own_shuffle(F.col("_tok"))).drop("_ftok")
    d = attempts.join(state, attempts["token"] == state["_tok"], "left")
    after_first = F.coalesce(F.struct("ts", "seq") > F.col("_first"), F.lit(False))
    status = F.when(~live | after_first, F.lit(404)).when(~mine, F.lit(400)).otherwise(F.lit(200))
    return d.withColumn("status", status.cast("int")).drop("_tok", "_t_user", "_t_type", "_t_expires", "_first")


def consume_tokens(attempts: DataFrame, tokens: DataFrame) -> Redemption:
    """Decide every distinct attempt; return outcomes and the next tokens table.

    Redeemed tokens leave the table; expired tokens stay.
    """
    a = distinct_requests(attempts.select("seq", "ts", "user_id", "token", "type"))
    d = decide_redemptions(a, tokens)
    outcome, message = _outcome_of(F.col("status"))
    outcomes = d.select("seq", outcome.alias("outcome"), "status", message.alias("message"))
    redeemed = d.filter(F.col("status") == 200).select("token")
    return Redemption(outcomes, tokens.join(redeemed, "token", "left_anti"))


def redemption_outcome_counts(attempts: DataFrame, tokens: DataFrame) -> DataFrame:
    """How many attempts succeeded, and why the rest failed: one row per status."""
    outcomes = consume_tokens(attempts, tokens).outcomes
    return (outcomes.groupBy("status", "outcome").agg(F.count(F.lit(1)).alias("n"))
            .select("status", "outcome", "n"))


def redemption_latency_quantiles(attempts: DataFrame, tokens: DataFrame,
                                 probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of seconds from token issue to successful redemption.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    work is one partial aggregate and no sort of the successes.
    """
    a = distinct_requests(attempts.select("seq", "ts", "user_id", "token", "type"))
    ok = decide_redemptions(a, tokens).filter(F.col("status") == 200)
    lat = (F.unix_micros("ts") - F.unix_micros("token_created_at")) / F.lit(1e6)
    agg = ok.agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(lat, list(probabilities), accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return (agg.select("n", F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("latency_s")))
                       .alias("z"))
            .select(F.col("z.p").alias("p"), "n", F.col("z.latency_s").cast("double").alias("latency_s")))


def code_guessing_suspects(attempts: DataFrame, tokens: DataFrame, threshold: int = 5) -> DataFrame:
    """Users with at least ``threshold`` attempts at codes that are missing, expired or spent."""
    a = distinct_requests(attempts.select("seq", "ts", "user_id", "token", "type"))
    d = decide_redemptions(a, tokens)
    nf = F.col("status") == 404
    per_user = d.groupBy("user_id").agg(
        F.count(F.when(nf, F.lit(1))).alias("n_not_found"),
        F.count_distinct(F.when(nf, F.col("token"))).alias("n_distinct_codes"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.min(F.when(nf, F.col("ts"))).alias("first_ts"),
        F.max(F.when(nf, F.col("ts"))).alias("last_ts"))
    return per_user.filter(F.col("n_not_found") >= threshold)


# ----------------------------------------------------------------- issue

def _ttl_seconds(token_type: Column, pol: policy.Policy) -> Column:
    return (F.when(token_type == policy.VERIFY_TOKEN, F.lit(pol.verify_ttl_seconds))
            .otherwise(F.lit(pol.reset_ttl_seconds)))


def draw_tokens(requests: DataFrame, generator=None, digits: int = policy.VERIFY_CODE_DIGITS,
                pol: policy.Policy = policy.DEFAULT_POLICY) -> DataFrame:
    """One fresh value per request of a known type; requests of other types give no row.

    A nondeterministic generator's output is checkpointed here, so every
    later reader sees the same values.
    """
    if not 1 <= digits <= 9:
        raise ValueError("codes have 1 to 9 digits")
    generator = generator or RandomCodes()
    base = requests.select("seq", "ts", "user_id", "type")
    verify = base.filter(F.col("type") == policy.VERIFY_TOKEN).withColumn(
        "token", generator.code(F.col("seq"), digits))
    reset = base.filter(F.col("type") == policy.RESET_TOKEN).withColumn(
        "token", generator.uuid(F.col("seq")))
    drawn = verify.unionByName(reset).withColumn(
        "expires_at", plus_seconds(F.col("ts"), _ttl_seconds(F.col("type"), pol)))
    if not getattr(generator, "deterministic", False):
        work_dir(requests.sparkSession)
        drawn = drawn.checkpoint(eager=True)
    return drawn


def store_drawn(drawn: DataFrame, tokens: DataFrame) -> Issue:
    """Flag which drawn values can be stored and append those to the tokens table.

    A value is stored when no tokens row holds it and no earlier draw in
    (ts, seq) order took it.
    """
    present = tokens.select(F.col("token").alias("_ptok")).dropDuplicates().withColumn(
        "_present", F.lit(True))
    first = drawn.groupBy(F.col("token").alias("_ftok")).agg(F.min(F.struct("ts", "seq")).alias("_first"))
    flagged = (drawn.join(first, drawn["token"] == first["_ftok"], "left").drop("_ftok")
               .join(present, F.col("token") == present["_ptok"], "left").drop("_ptok"))
    stored = (F.col("_present").isNull() & (F.struct("ts", "seq") == F.col("_first")))
    issued = flagged.withColumn("stored", stored).drop("_present", "_first")
    new_rows = issued.filter("stored").select(
        "token", "user_id", "type", "expires_at", F.col("ts").alias("created_at"))
    return Issue(issued.select("seq", "user_id", "type", "token", "expires_at", "stored"),
                 tokens.unionByName(new_rows))


def issue_tokens(requests: DataFrame, tokens: DataFrame, generator=None,
                 digits: int = policy.VERIFY_CODE_DIGITS,
                 pol: policy.Policy = policy.DEFAULT_POLICY) -> Issue:
    """Issue one expiring token per request (seq, ts, user_id, type) and store what can be stored."""
    drawn = draw_tokens(requests, generator, digits, pol)
    return store_drawn(drawn, tokens)


# ---------------------------------------------------------- token table

def _live_at(cutoff: Column) -> Column:
    return (F.col("created_at") <= cutoff) & (cutoff <= F.col("expires_at"))


def live_tokens_asof(tokens: DataFrame, cutoff: str = "2026-03-15 00:00:00") -> DataFrame:
    """Tokens redeemable at ``cutoff``, with whole seconds left until expiry."""
    c = instant(cutoff)
    remaining = F.floor((F.unix_micros("expires_at") - F.unix_micros(c)) / F.lit(1_000_000))
    return tokens.filter(_live_at(c)).withColumn("remaining_seconds", remaining.cast("long"))


def purge_expired_tokens(tokens: DataFrame, cutoff: str = "2026-04-01 00:00:00") -> DataFrame:
    """Drop tokens that expired before ``cutoff``; a token expiring at it stays."""
    return tokens.filter(F.col("expires_at") >= instant(cutoff))


def token_counts_by_user(tokens: DataFrame, cutoff: str = "2026-03-15 00:00:00") -> DataFrame:
    """Per (user_id, type): tokens held, tokens live at ``cutoff`` and the last expiry."""
    c = instant(cutoff)
    return tokens.groupBy("user_id", "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(_live_at(c), F.lit(1))).alias("n_live"),
        F.max("expires_at").alias("last_expires_at"))


def unverified_without_live_code(users: DataFrame, tokens: DataFrame,
                                 cutoff: str = "2026-04-01 00:00:00") -> DataFrame:
    """Unverified accounts at ``cutoff`` none of whose verify codes is live then."""
    c = instant(cutoff)
    per_user = (tokens.filter((F.col("type") == policy.VERIFY_TOKEN) & (F.col("created_at") <= c))
                .groupBy(F.col("user_id").alias("id"))
                .agg(F.count(F.lit(1)).alias("n_codes"),
                     F.max("expires_at").alias("last_expires_at"),
                     F.max(F.when(c <= F.col("expires_at"), F.lit(True))).alias("_has_live")))
    accounts = users.filter(~F.col("is_email_verified") & (F.col("created_at") <= c)).select(
        "id", "email", "created_at")
    return (accounts.join(per_user, "id", "left")
            .filter(F.col("_has_live").isNull())
            .select("id", "email", "created_at",
                    F.coalesce("n_codes", F.lit(0)).cast("long").alias("n_codes"), "last_expires_at"))


def _free_codes(pending: DataFrame, taken: DataFrame, digits: int, free: int, salt: int) -> DataFrame:
    """Pair accounts with codes that nobody holds, within groups of about a thousand free codes."""
    low, groups = 10 ** (digits - 1), max(1, free // 1_000)
    codes = (pending.sparkSession.range(low, 10 * low).select(F.col("id").cast("string").alias("token"))
             .join(taken, "token", "left_anti"))

    def placed(df: DataFrame, key: str) -> DataFrame:
        lot = F.xxhash64(F.col(key), F.lit(salt))
        order = Window.partitionBy("_group").orderBy(F.xxhash64(lot), key)
        return df.withColumn("_group", F.pmod(lot, F.lit(groups))).withColumn("_place", F.row_number().over(order))

    return placed(pending, "id").join(placed(codes, "token"), ["_group", "_place"]).select("id", "token")


def reissue_codes(users: DataFrame, tokens: DataFrame, cutoff: str = "2026-04-01 00:00:00",
                  digits: int = policy.VERIFY_CODE_DIGITS, generator=None,
                  pol: policy.Policy = policy.DEFAULT_POLICY) -> Issue:
    """A new stored code for every unverified account without a live code.

    Codes are drawn in rounds.  A draw equal to a stored value or to a code
    accepted earlier is redrawn next round; when two accounts draw the same
    new value in one round the smaller id keeps it.  Once most codes are
    taken, accounts get free ones instead of drawing.  The loop runs on the
    driver over rounds, never over rows: each round is one distributed job
    and its accepted codes are checkpointed.  Returns rows (id, token,
    expires_at, rounds) and the next tokens table.
    """
    generator = generator or RandomCodes()
    work_dir(users.sparkSession)
    c = instant(cutoff)
    pending = unverified_without_live_code(users, tokens, cutoff).select("id").checkpoint(eager=True)
    n_pending = pending.count()
    space = 9 * 10 ** (digits - 1)
    free = space - tokens.filter(F.length("token") == digits).count()
    if n_pending > free:
        raise ValueError(f"{digits}-digit codes cannot give {n_pending} accounts distinct new codes")
    taken = tokens.select("token")
    accepted = None
    round_no = 0
    while n_pending:
        round_no += 1
        if 2 * free >= space:
            drawn = pending.withColumn("token", generator.code(F.col("id"), digits, round_no))
        else:
            salt = round_no if getattr(generator, "deterministic", False) else secrets.randbits(62)
            drawn = _free_codes(pending, taken, digits, free, salt)
        if not getattr(generator, "deterministic", False):
            drawn = drawn.checkpoint(eager=True)
        fresh = drawn.join(taken, "token", "left_anti")
        winners = fresh.groupBy("token").agg(F.min("id").alias("id")).withColumn(
            "rounds", F.lit(round_no)).checkpoint(eager=True)
        accepted = winners if accepted is None else accepted.unionByName(winners)
        taken = taken.unionByName(winners.select("token"))
        pending = pending.join(winners.select("id"), "id", "left_anti").checkpoint(eager=True)
        left = pending.count()
        free, n_pending = free - (n_pending - left), left
    if accepted is None:
        schema = "id bigint, token string, expires_at timestamp, rounds int"
        empty = users.sparkSession.createDataFrame([], schema)
        return Issue(empty, tokens)
    out = accepted.select("id", "token", plus_seconds(c, pol.verify_ttl_seconds).alias("expires_at"),
                          F.col("rounds").cast("int"))
    new_rows = out.select("token", F.col("id").alias("user_id"), F.lit(policy.VERIFY_TOKEN).alias("type"),
                          "expires_at", c.alias("created_at"))
    return Issue(out, tokens.unionByName(new_rows))


__all__ = [
    "Redemption", "Issue", "decide_redemptions", "consume_tokens", "redemption_outcome_counts",
    "redemption_latency_quantiles", "code_guessing_suspects", "draw_tokens", "store_drawn",
    "issue_tokens", "live_tokens_asof", "purge_expired_tokens",
    "token_counts_by_user", "unverified_without_live_code", "reissue_codes", "epoch_seconds",
]
