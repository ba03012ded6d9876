"""Upkeep jobs that write whole tables anew: nightly token maintenance, account erasure, log redaction.

Each job takes (spark, root), writes its tables to ``out`` and returns a
report read back from there.  Without ``out`` it takes a new folder below
the shared work folder.  The tables below ``root`` are never changed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwarden.functions import jwt
from acctwarden.functions import validation as V
from acctwarden.functions.crypto import hmac_sha256, prepare_keys
from acctwarden.functions.timecols import instant
from acctwarden.operators import requests as rq
from acctwarden.operators import tokens as tk
from acctwarden.sources.sinks import materialize, work_dir, write_table
from acctwarden.sources.tables import distinct_requests, read_table


def _new_folder(spark: SparkSession, job: str) -> str:
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex}"


# ----------------------------------------------------------------- tokens

def token_fates(attempts: DataFrame, tokens: DataFrame, users: DataFrame, cutoff: str) -> DataFrame:
    """Every token with its ``fate``: redeemed, orphaned, expired before ``cutoff``, or kept."""
    a = distinct_requests(attempts.select("seq", "ts", "user_id", "token", "type"))
    spent = tk.decide_redemptions(a, tokens).filter("status = 200").select(
        "token", F.col("seq").alias("redeemed_seq"), F.col("ts").alias("redeemed_at"))
    owners = users.select(F.col("id").alias("user_id")).distinct().withColumn("_owned", F.lit(True))
    fate = (F.when(F.col("redeemed_seq").isNotNull(), F.lit("redeemed"))
            .when(F.col("_owned").isNull(), F.lit("orphaned"))
            .when(F.col("expires_at") < instant(cutoff), F.lit("expired")).otherwise(F.lit("kept")))
    return (tokens.join(spent, "token", "left").join(owners, "user_id", "left")
            .select(*[tokens[c] for c in tokens.columns], fate.alias("fate"), "redeemed_seq", "redeemed_at"))


def nightly_token_maintenance(spark: SparkSession, root: str, out: str | None = None,
                              cutoff: str = "2026-04-01 00:00:00") -> DataFrame:
    """Apply all redemptions, drop orphaned and expired tokens and write the next tokens table.

    Returns one row per token with its fate and the request that spent it.
    Running the job again on the table it wrote keeps every row.
    """
    out = out or _new_folder(spark, "tokens")
    attempts, tokens, users = (read_table(spark, root, n) for n in ("attempts", "tokens", "users"))
    fates = materialize(token_fates(attempts, tokens, users, cutoff), spark, f"{out}/fates")
    write_table(fates.filter("fate = 'kept'").select(*tokens.columns), f"{out}/tokens.parquet", sort_by=["token"])
    return fates.select("token", "user_id", "type", "fate", "redeemed_seq", "redeemed_at")


# ---------------------------------------------------------------- erasure

def _bearer(header: Column) -> Column:
    """All after the first space of an authorization header."""
    return F.when(F.instr(header, " ") > 0, F.substr(header, F.instr(header, " ") + 1))


def without_accounts(tables: dict[str, DataFrame], accounts: DataFrame) -> dict[str, DataFrame]:
    """Each table without the rows that name one of ``accounts`` (id, email).

    Users go by id, tokens and attempts by user_id, registrations and logins
    by email, session rows by the account their token names, changelog rows
    by their session or code key.  A raw request goes when it names the
    account by session, or by email in a parsed or a quoted string.
    """
    ids, emails = accounts.select(F.col("id").alias("_key")).distinct(), accounts.select(F.col("email").alias("_key")).distinct()
    stored_under = F.explode(F.array(*[F.concat(F.lit(p), F.col("_key").cast("string")) for p in ("session:", "otp:")]))
    by = {"users": ("id", ids), "tokens": ("user_id", ids), "attempts": ("user_id", ids),
          "registrations": ("email", emails), "logins": ("email", emails),
          "verifications": (jwt.named_user(_bearer(F.col("auth_header"))), ids),
          "presented_tokens": (jwt.named_user(F.col("jwt")), ids),
          "kv_log": ("key", ids.select(stored_under.alias("_key")))}
    kept = {}
    for name, table in tables.items():
        if name == "requests":
            # Quoted strings are the pieces between neighbouring quotes; an account's email holds none.
            pieces = F.split("body", '"', -1)
            quoted = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 2, F.lit(0)))
            said = (rq.parse_requests(table).select("seq", F.col("email").alias("_key"))
                    .unionByName(table.select("seq", F.explode(quoted).alias("_key"))).join(emails, "_key", "left_semi").select("seq"))
            signed = table.select("seq", jwt.named_user(_bearer(F.col("auth_header"))).alias("_key")).join(ids, "_key", "left_semi").select("seq")
            kept[name] = table.join(said.unionByName(signed).distinct(), "seq", "left_anti").select(*table.columns)
        else:
            key, gone = by[name]
            named = table.withColumn("_named", F.col(key) if isinstance(key, str) else key)
            kept[name] = named.join(gone, F.col("_named") == F.col("_key"), "left_anti").select(*table.columns)
    return kept


def erase_accounts(spark: SparkSession, root: str, out: str | None = None,
                   created_before: str = "2026-03-01 00:00:00") -> DataFrame:
    """Erase accounts still unverified that were made before ``created_before``, from all tables and logs.

    Writes every table without the rows that name them and returns the
    number of rows removed and kept per table.
    """
    out = out or _new_folder(spark, "erased")
    names = ("users", "tokens", "attempts", "registrations", "logins", "requests", "verifications", "presented_tokens", "kv_log")
    tables = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in names}
    accounts = tables["users"].filter(~F.col("is_email_verified") & (F.col("created_at") < instant(created_before))).select("id", "email")
    counts = []
    for name, kept in without_accounts(tables, accounts).items():
        write_table(kept, f"{out}/{name}.parquet")
        for df, sign in ((tables[name], 0), (spark.read.parquet(f"{out}/{name}.parquet"), 1)):
            counts.append(df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(sign).alias("_kept"), "n"))
    n_kept = F.sum(F.when(F.col("_kept") == 1, F.col("n")).otherwise(0))
    n_all = F.sum(F.when(F.col("_kept") == 0, F.col("n")).otherwise(0))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg((n_all - n_kept).alias("n_removed"), n_kept.alias("n_kept"))


# -------------------------------------------------------------- redaction

def redact_requests(requests: DataFrame, secret: str) -> DataFrame:
    """One row per request without credentials; emails become keyed pseudonyms and their domain.

    The secret travels as data of a one-row table, so no plan shows it.
    """
    spark = requests.sparkSession
    keys = prepare_keys(spark.createDataFrame([("pseudonym", secret)], "_use string, secret string"))
    r = rq.parse_requests(requests, keep=("ts", "auth_header")).withColumn("_use", F.lit("pseudonym"))
    pseudonym = F.lower(F.hex(hmac_sha256(F.col("ipad"), F.col("opad"), F.encode("email", "UTF-8"))))
    return r.join(F.broadcast(keys), "_use", "left").select(
        "seq", "ts", "endpoint", (F.coalesce("auth_header", F.lit("")) != "").alias("has_auth"), "outcome",
        pseudonym.alias("email_key"),
        F.when(V.email_ok(F.col("email")), F.lower(F.substring_index("email", "@", -1))).alias("email_domain"))


def redacted_request_log(spark: SparkSession, root: str, out: str | None = None,
                         secret: str = "fixture-pseudonym-key") -> DataFrame:
    """Write the raw request log in a form that is safe to share with analysts, and return it."""
    out = out or _new_folder(spark, "redacted")
    return materialize(redact_requests(read_table(spark, root, "requests"), secret), spark, f"{out}/requests.parquet")
