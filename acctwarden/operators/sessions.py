"""Signed session tokens: issue, audit and request authorization.

The signing-key table has one row per kind (access, refresh); restricting
it to those kinds bounds it at two rows, so it is broadcast and joined on
``kind``.  Secrets are read from the table and turned into HMAC pads on the
executors; no secret is a literal in any plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctwarden.functions import jwt
from acctwarden.functions.crypto import prepare_keys
from acctwarden.functions.timecols import epoch_seconds
from acctwarden.sources.tables import distinct_requests

KINDS = ("access", "refresh")


def signing_key_table(signing_keys: DataFrame) -> DataFrame:
    """kind, issuer, ttl_seconds and HMAC pads; at most one row per known kind."""
    return prepare_keys(signing_keys.filter(F.col("kind").isin(*KINDS)).select(
        "kind", "secret", "issuer", "ttl_seconds"))


def issue_sessions(accepted: DataFrame, signing_keys: DataFrame) -> DataFrame:
    """An access and a refresh token per accepted row (seq, ts, user_id, is_email_verified)."""
    keys = F.broadcast(signing_key_table(signing_keys))
    rows = accepted.select("seq", "ts", "user_id", "is_email_verified",
                           F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"))
    j = rows.join(keys, "kind")
    iat = epoch_seconds(F.col("ts"))
    j = j.withColumn("iat", iat).withColumn("nbf", iat).withColumn(
        "exp", iat + F.col("ttl_seconds")).withColumn("iss", F.col("issuer"))
    token = jwt.sign(F.col("iss"), F.col("exp"), F.col("nbf"), F.col("iat"), F.col("user_id"),
                     F.col("is_email_verified"), F.col("ipad"), F.col("opad"))
    return j.select("seq", "kind", "user_id", "is_email_verified", "iss", "iat", "nbf", "exp",
                    token.alias("jwt"))


def check_tokens(presented: DataFrame, signing_keys: DataFrame, jwt_col: str = "jwt",
                 kind_col: str = "kind", ts_col: str = "ts") -> DataFrame:
    """Add ``reason`` (first failing check, null when valid) and the token's claims."""
    keys = F.broadcast(signing_key_table(signing_keys).withColumnRenamed("kind", "_kkind"))
    j = presented.join(keys, presented[kind_col] == keys["_kkind"], "left").drop("_kkind")
    j = jwt.with_decoded(j, jwt_col, "_c_")
    j = j.withColumn("reason", jwt.first_failure("_c_", epoch_seconds(F.col(ts_col)), F.col("issuer"),
                                                 F.col("ipad"), F.col("opad")))
    valid = F.col("reason").isNull()
    return j.withColumns({
        "valid": valid,
        "claim_user_id": F.when(valid, F.coalesce(F.col("_c_user_id"), F.lit(0))),
        "claim_verified": F.when(valid, F.coalesce(F.col("_c_is_email_verified"), F.lit(False))),
        "claim_exp": F.when(valid, F.col("_c_exp").cast("long")),
    }).drop(*[c for c in j.columns if c.startswith("_c_")], "issuer", "ttl_seconds", "ipad", "opad")


def audit_sessions(presented: DataFrame, signing_keys: DataFrame) -> DataFrame:
    """Label each distinct presented token valid or not, with its first failing check."""
    p = distinct_requests(presented.select("seq", "ts", "kind", "jwt"))
    c = check_tokens(p, signing_keys)
    return c.select("seq", "kind", "valid", "reason", F.col("claim_user_id").alias("user_id"),
                    F.col("claim_verified").alias("is_email_verified"), F.col("claim_exp").alias("exp"))


def session_audit_summary(presented: DataFrame, signing_keys: DataFrame) -> DataFrame:
    """Counts of presented tokens by kind and verdict ('valid' or the failing check)."""
    a = audit_sessions(presented, signing_keys)
    return (a.groupBy("kind", F.coalesce("reason", F.lit("valid")).alias("verdict"))
            .agg(F.count(F.lit(1)).alias("n")))


def session_token_lifetimes(presented: DataFrame) -> DataFrame:
    """Per kind and lifetime (exp - iat in whole seconds): how many well-formed tokens carry it.

    Tokens signed with a lifetime other than the key's TTL stand out here
    whether or not their signature checks.
    """
    p = distinct_requests(presented.select("seq", "ts", "kind", "jwt"))
    d = jwt.with_decoded(p, "jwt", "_c_")
    lifetime = F.floor(F.col("_c_exp") - F.col("_c_iat")).cast("long")
    return (d.filter(~F.col("_c_malformed") & F.col("_c_exp").isNotNull() & F.col("_c_iat").isNotNull())
            .groupBy("kind", lifetime.alias("lifetime_s")).agg(F.count(F.lit(1)).alias("n")))


def authorize(requests: DataFrame, signing_keys: DataFrame, require_verified: bool = False,
              header_col: str = "auth_header") -> DataFrame:
    """Add ``auth_outcome`` and the session claims for each request row (seq, ts, header).

    Order: header empty; no space, or the part before the first space is
    not 'bearer' in any case; the rest fails the access-token checks at ts;
    unverified when required; else ok.
    """
    h = F.col(header_col)
    cut = F.instr(F.coalesce(h, F.lit("")), " ")
    scheme = F.when(cut > 0, F.substr(h, F.lit(1), cut - 1))
    rest = F.when(cut > 0, F.substr(h, cut + 1, F.lit(1 << 30)))
    missing = h.isNull() | (h == "")
    malformed = (cut == 0) | (F.lower(scheme) != "bearer")
    r = requests.withColumns({"_missing": missing, "_malformed": malformed,
                              "_bearer": F.when(~missing & ~malformed, rest), "_kind": F.lit("access")})
    c = check_tokens(r, signing_keys, jwt_col="_bearer", kind_col="_kind")
    outcome = (F.when(F.col("_missing"), F.lit("header_missing"))
               .when(F.col("_malformed"), F.lit("header_malformed"))
               .when(~F.col("valid"), F.lit("session_invalid")))
    if require_verified:
        outcome = outcome.when(~F.col("claim_verified"), F.lit("unverified"))
    outcome = outcome.otherwise(F.lit("ok"))
    ok = F.col("auth_outcome") == "ok"
    c = c.withColumns({"auth_outcome": outcome})
    return (c.withColumns({"auth_user_id": F.when(ok, F.col("claim_user_id")),
                           "auth_verified": F.when(ok, F.col("claim_verified"))})
            .drop("_missing", "_malformed", "_bearer", "_kind", "reason", "valid",
                  "claim_user_id", "claim_verified", "claim_exp"))


def authorize_requests(verifications: DataFrame, signing_keys: DataFrame,
                       require_verified: bool = False) -> DataFrame:
    """Label each distinct request by its authorization header."""
    r = distinct_requests(verifications.select("seq", "ts", "auth_header"))
    a = authorize(r, signing_keys, require_verified)
    return a.select("seq", F.col("auth_outcome").alias("outcome"),
                    F.when(F.col("auth_outcome") == "ok", F.lit(200)).otherwise(F.lit(401))
                    .cast("int").alias("status"),
                    F.col("auth_user_id").alias("user_id"),
                    F.col("auth_verified").alias("is_email_verified"))
