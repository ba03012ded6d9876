"""Declared constraints that Parquet files do not enforce.

Each check returns one row per violation (rule, subject, n) and, through
``*_violations``, the violating rows for a quarantine side table.  All
counts are grouped aggregates with map-side partial steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctwarden import policy

KNOWN_TOKEN_TYPES = (policy.VERIFY_TOKEN, policy.RESET_TOKEN)


# Equivalent DuckDB SQL, checked against the job by the tests: violations of the tokens table.
CHECK_TOKEN_CONSTRAINTS_SQL = """
SELECT * FROM (
  SELECT 'null_field' AS rule, c AS subject, CAST(n AS BIGINT) AS n FROM (
    SELECT 'token' AS c, count(*) FILTER (WHERE token IS NULL) AS n FROM tokens UNION ALL
    SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM tokens UNION ALL
    SELECT 'type', count(*) FILTER (WHERE type IS NULL) FROM tokens UNION ALL
    SELECT 'expires_at', count(*) FILTER (WHERE expires_at IS NULL) FROM tokens UNION ALL
    SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM tokens) WHERE n > 0
  UNION ALL
  SELECT 'duplicate_token', token, count(*) FROM tokens WHERE token IS NOT NULL GROUP BY token HAVING count(*) >= 2
  UNION ALL
  SELECT 'orphan_user', CAST(user_id AS VARCHAR), count(*) FROM tokens
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
  UNION ALL
  SELECT 'unknown_type', type, count(*) FROM tokens
  WHERE type IS NOT NULL AND type NOT IN ('verify_token', 'reset_token') GROUP BY type
  UNION ALL
  SELECT 'expires_before_created', token, count(*) FROM tokens WHERE expires_at < created_at GROUP BY token)
"""


def _null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("subject"), F.col(c).alias("n")) for c in columns])).alias("s"))
    return (stacked.select(F.lit("null_field").alias("rule"), "s.subject", "s.n")
            .filter(F.col("n") > 0))


def _repeats(df: DataFrame, column: str, rule: str) -> DataFrame:
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2)
            .select(F.lit(rule).alias("rule"), F.col(column).cast("string").alias("subject"), "n"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_user_constraints(users: DataFrame) -> DataFrame:
    """Nulls (except the defaulted verified flag), repeated ids and repeated exact emails."""
    cols = ["id", "email", "password", "username", "created_at", "updated_at"]
    return _union([_null_counts(users, cols), _repeats(users, "id", "duplicate_id"),
                   _repeats(users, "email", "duplicate_email")])


def check_token_constraints(tokens: DataFrame, users: DataFrame) -> DataFrame:
    """Nulls, repeated values, orphaned users, unknown types and expiry before creation."""
    cols = ["token", "user_id", "type", "expires_at", "created_at"]
    orphans = (tokens.filter(F.col("user_id").isNotNull())
               .join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("orphan_user").alias("rule"), F.col("user_id").cast("string").alias("subject"),
                       "n"))
    unknown = (tokens.filter(F.col("type").isNotNull() & ~F.col("type").isin(*KNOWN_TOKEN_TYPES))
               .groupBy("type").agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("unknown_type").alias("rule"), F.col("type").alias("subject"), "n"))
    backwards = (tokens.filter(F.col("expires_at") < F.col("created_at"))
                 .groupBy("token").agg(F.count(F.lit(1)).alias("n"))
                 .select(F.lit("expires_before_created").alias("rule"), F.col("token").alias("subject"), "n"))
    return _union([_null_counts(tokens, cols), _repeats(tokens, "token", "duplicate_token"),
                   orphans, unknown, backwards])


def user_violations(users: DataFrame) -> DataFrame:
    """Rows breaking a users constraint, for the quarantine side table."""
    cols = ["id", "email", "password", "username", "created_at", "updated_at"]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    dup_ids = _repeats(users, "id", "x").select(F.col("subject").cast("long").alias("id"))
    dup_emails = _repeats(users, "email", "x").select(F.col("subject").alias("email"))
    flagged = (users.join(dup_ids.withColumn("_di", F.lit(True)), "id", "left")
               .join(dup_emails.withColumn("_de", F.lit(True)), "email", "left"))
    return flagged.filter(any_null | F.col("_di").isNotNull() | F.col("_de").isNotNull()).drop("_di", "_de")


def token_violations(tokens: DataFrame, users: DataFrame) -> DataFrame:
    """Rows breaking a tokens constraint, for the quarantine side table."""
    cols = ["token", "user_id", "type", "expires_at", "created_at"]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    dups = _repeats(tokens, "token", "x").select(F.col("subject").alias("token"), F.lit(True).alias("_dup"))
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    flagged = tokens.join(dups, "token", "left").join(known, "user_id", "left")
    bad = (any_null | F.col("_dup").isNotNull() | F.col("_known").isNull()
           | ~F.col("type").isin(*KNOWN_TOKEN_TYPES) | (F.col("expires_at") < F.col("created_at")))
    return flagged.filter(bad).drop("_dup", "_known")
