"""Lookups, inserts, updates and deletes on the users and tokens tables.

Each scalar lookup or update of the service becomes a join with a table of
keys: equality joins for lookups, semi joins for "rows of these keys", anti
joins for deletes.  Every operator returns the next table as a DataFrame;
writing it to a new location is the caller's step (``sources.write_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctwarden.functions.crypto import TestHasher
from acctwarden.functions.text import web_safe_json
from acctwarden.functions.timecols import rfc3339
from acctwarden.operators.ordering import ordered_positions
from acctwarden.sources.tables import distinct_requests

USER_COLUMNS = ["id", "email", "password", "username", "is_email_verified", "created_at", "updated_at"]
TOKEN_COLUMNS = ["token", "user_id", "type", "expires_at", "created_at"]


# Equivalent DuckDB SQL, checked against the job by the tests for the key-table operators, over the stored tables.
USERS_BY_ID_SQL = """
SELECT k.id, u.id IS NOT NULL AS found, u.email, u.username, u.is_email_verified, u.created_at, u.updated_at
FROM (SELECT DISTINCT user_id AS id FROM attempts) k LEFT JOIN users u ON u.id = k.id
"""
USERS_BY_EMAIL_SQL = """
SELECT k.email, u.id IS NOT NULL AS found, u.id, u.username, u.is_email_verified, u.created_at
FROM (SELECT DISTINCT email FROM logins WHERE email IS NOT NULL) k LEFT JOIN users u ON u.email = k.email
"""
TOKENS_BY_VALUE_SQL = """
SELECT k.token, t.token IS NOT NULL AS found, t.user_id, t.type, t.expires_at, t.created_at
FROM (SELECT DISTINCT token FROM attempts) k LEFT JOIN tokens t ON t.token = k.token
"""
TOKENS_BY_USER_SQL = """
SELECT * FROM tokens WHERE user_id IN (SELECT user_id FROM attempts)
"""
DELETE_TOKENS_SQL = """
SELECT * FROM tokens WHERE token NOT IN (SELECT token FROM attempts)
"""
CASCADE_DELETE_SQL = """
SELECT * FROM tokens WHERE user_id IN (SELECT id FROM users)
"""
PUBLIC_USERS_SQL = """
SELECT id, email, username, is_email_verified AS "isEmailVerified", created_at AS "createdAt",
       updated_at AS "updatedAt" FROM users
"""
MARK_VERIFIED_SQL = """
SELECT u.id, u.email, u.password, u.username, u.is_email_verified OR k.ts IS NOT NULL AS is_email_verified,
       u.created_at, coalesce(k.ts, u.updated_at) AS updated_at
FROM users u LEFT JOIN (SELECT user_id, max(ts) AS ts FROM attempts GROUP BY user_id) k ON k.user_id = u.id
"""


# ---------------------------------------------------------------- lookups

def users_by_id(keys: DataFrame, users: DataFrame, key: str = "id") -> DataFrame:
    """One row per distinct key with ``found`` and the account's public columns."""
    k = keys.select(F.col(key).alias("id")).dropDuplicates()
    u = users.select("id", "email", "username", "is_email_verified", "created_at", "updated_at")
    return (k.join(u.withColumn("found", F.lit(True)), "id", "left")
            .select("id", F.coalesce("found", F.lit(False)).alias("found"),
                    "email", "username", "is_email_verified", "created_at", "updated_at"))


def users_by_email(keys: DataFrame, users: DataFrame, key: str = "email") -> DataFrame:
    """One row per distinct non-null email key, matched byte for byte."""
    k = keys.select(F.col(key).alias("email")).filter(F.col("email").isNotNull()).dropDuplicates()
    u = users.select("email", "id", "username", "is_email_verified", "created_at")
    return (k.join(u.withColumn("found", F.lit(True)), "email", "left")
            .select("email", F.coalesce("found", F.lit(False)).alias("found"),
                    "id", "username", "is_email_verified", "created_at"))


def tokens_by_value(keys: DataFrame, tokens: DataFrame, key: str = "token") -> DataFrame:
    """One row per distinct token key with ``found`` and the stored row, expired or not."""
    k = keys.select(F.col(key).alias("token")).dropDuplicates()
    t = tokens.select("token", "user_id", "type", "expires_at", "created_at")
    return (k.join(t.withColumn("found", F.lit(True)), "token", "left")
            .select("token", F.coalesce("found", F.lit(False)).alias("found"),
                    "user_id", "type", "expires_at", "created_at"))


def tokens_by_user(keys: DataFrame, tokens: DataFrame, key: str = "user_id") -> DataFrame:
    """Every token of the given users, all types and expiry states."""
    k = keys.select(F.col(key).alias("user_id")).dropDuplicates()
    return tokens.join(k, "user_id", "left_semi").select(*TOKEN_COLUMNS)


def public_users(users: DataFrame) -> DataFrame:
    """Accounts without the password hash, under their public field names."""
    return users.select("id", "email", "username",
                        F.col("is_email_verified").alias("isEmailVerified"),
                        F.col("created_at").alias("createdAt"),
                        F.col("updated_at").alias("updatedAt"))


def user_json_documents(users: DataFrame) -> DataFrame:
    """The public JSON document of each account, as the service writes it.

    Keys in order id, email, username, isEmailVerified, createdAt,
    updatedAt; RFC 3339 times; <, >, &, U+2028 and U+2029 escaped.
    """
    doc = F.to_json(F.struct(
        F.col("id").alias("id"), F.col("email").alias("email"), F.col("username").alias("username"),
        F.col("is_email_verified").alias("isEmailVerified"),
        rfc3339(F.col("created_at")).alias("createdAt"),
        rfc3339(F.col("updated_at")).alias("updatedAt")), {"ignoreNullFields": "false"})
    return users.select("id", web_safe_json(doc).alias("doc"))


# ----------------------------------------------------------------- writes

def mark_verified(keys: DataFrame, users: DataFrame, key: str = "user_id", ts: str = "ts") -> DataFrame:
    """Flag the given accounts verified, with updated_at the latest key time."""
    latest = keys.groupBy(F.col(key).alias("id")).agg(F.max(ts).alias("_ts"))
    j = users.join(latest, "id", "left")
    hit = F.col("_ts").isNotNull()
    return j.select(
        "id", "email", "password", "username",
        (F.col("is_email_verified") | hit).alias("is_email_verified"), "created_at",
        F.when(hit, F.col("_ts")).otherwise(F.col("updated_at")).alias("updated_at"))


def delete_tokens(keys: DataFrame, tokens: DataFrame, key: str = "token") -> DataFrame:
    """Remove tokens by value; unknown values change nothing."""
    k = keys.select(F.col(key).alias("token"))
    return tokens.join(k, "token", "left_anti").select(*TOKEN_COLUMNS)


def delete_user_tokens(keys: DataFrame, tokens: DataFrame, key: str = "id") -> DataFrame:
    """Remove every token of the given users."""
    k = keys.select(F.col(key).alias("user_id"))
    return tokens.join(k, "user_id", "left_anti").select(*TOKEN_COLUMNS)


def cascade_delete(tokens: DataFrame, users: DataFrame) -> DataFrame:
    """Keep only tokens whose user exists: the foreign key with cascading delete."""
    return tokens.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select(
        *TOKEN_COLUMNS)


def next_user_ids(created: DataFrame, users: DataFrame) -> DataFrame:
    """Give created rows (seq, ts, ...) ids above every existing id, increasing with (ts, seq)."""
    top = users.agg(F.max("id")).first()[0] or 0
    return ordered_positions(created).withColumn("id", F.col("pos") + F.lit(top)).drop("pos")


def insert_users(candidates: DataFrame, users: DataFrame, hasher=None) -> DataFrame:
    """Append candidate accounts (seq, ts, email, password, username) whose email is free.

    A candidate needs all three fields; it is inserted when no account has
    its email and it is the first candidate with that email in (ts, seq)
    order.  Returns the next users table.
    """
    hasher = hasher or TestHasher()
    c = distinct_requests(candidates.select("seq", "ts", "email", "password", "username")).filter(
        F.col("email").isNotNull() & F.col("password").isNotNull() & F.col("username").isNotNull())
    # One row per email before any join, so that a hot email is no hot key.
    winners = _first_of("email", c).join(users.select("email"), "email", "left_anti")
    created = next_user_ids(winners.withColumn("password", hasher.hash(F.col("password"))), users)
    new_rows = created.select(
        "id", "email", "password", "username", F.lit(False).alias("is_email_verified"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return users.select(*USER_COLUMNS).unionByName(new_rows)


def _first_of(key: str, candidates: DataFrame) -> DataFrame:
    """The first candidate in (ts, seq) order for each ``key``, found with a partial aggregate."""
    row = F.struct(*(c for c in candidates.columns if c != key))
    return candidates.groupBy(key).agg(F.min_by(row, F.struct("ts", "seq")).alias("_row")).select(key, "_row.*")


def insert_tokens(candidates: DataFrame, tokens: DataFrame, users: DataFrame) -> DataFrame:
    """Append candidate tokens (seq, ts, token, user_id, type, expires_at, created_at).

    A candidate is stored when its user exists, no token has its value and
    it is the first candidate with that value in (ts, seq) order.
    """
    c = candidates.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    winners = _first_of("token", c).join(tokens.select("token"), "token", "left_anti")
    return tokens.select(*TOKEN_COLUMNS).unionByName(winners.select(*TOKEN_COLUMNS))
