"""Declared schemas of every stored table and request log.

Schemas are declared, never inferred: a Parquet footer or JDBC metadata that
disagrees with them fails the read instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("is_email_verified", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

TOKENS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("expires_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

REGISTRATIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("username", T.StringType()),
])

LOGINS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
])

VERIFICATIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("auth_header", T.StringType()),
    T.StructField("code", T.StringType()),
])

ATTEMPTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("token", T.StringType()),
    T.StructField("type", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("auth_header", T.StringType()),
    T.StructField("body", T.StringType()),
])

KV_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ttl_seconds", T.LongType()),
])

PRESENTED_TOKENS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("jwt", T.StringType()),
])

SIGNING_KEYS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("secret", T.StringType()),
    T.StructField("issuer", T.StringType()),
    T.StructField("ttl_seconds", T.LongType()),
])

DETAILS = T.ArrayType(T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("message", T.StringType()),
]))

TABLES = {
    "users": USERS,
    "tokens": TOKENS,
    "registrations": REGISTRATIONS,
    "logins": LOGINS,
    "verifications": VERIFICATIONS,
    "attempts": ATTEMPTS,
    "requests": REQUESTS,
    "kv_log": KV_LOG,
    "presented_tokens": PRESENTED_TOKENS,
    "signing_keys": SIGNING_KEYS,
}

# Columns with a declared default, used when an older file lacks them.
USER_DEFAULTS = {"is_email_verified": False}
