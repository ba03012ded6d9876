"""One current users table from registrations and verifications as they stream in.

The table does not depend on how the streams are cut or in which order rows arrive,
so no watermark is needed.  An account belongs to the earliest sound registration
of its email; should an earlier one arrive later, the account takes over its
fields and keeps its id.  A code belongs to the earliest attempt that could redeem
it, and an account was last updated by the latest of its codes' redemptions.

Two ``CurrentTable`` folders hold all that is remembered: the users, with the ``seq``
that created them, and the redeemed codes.  Passwords are hashed before anything is
stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwarden import policy
from acctwarden.functions import validation as V
from acctwarden.functions.crypto import TestHasher
from acctwarden.operators import tables as tb
from acctwarden.plans import accounts as ac
from acctwarden.sources.sinks import work_dir
from acctwarden.streaming.sources import read_stream
from acctwarden.streaming.state import CurrentTable

REGISTRATION = ["seq", "ts", "email", "password", "username"]
VERIFICATION = ["seq", "ts", "auth_header", "code"]


def _users(spark: SparkSession, out: str, users: DataFrame) -> CurrentTable:
    return CurrentTable(spark, f"{out}/users", users.select(*tb.USER_COLUMNS, F.lit(None).cast("long").alias("seq")), "id")


def _redeemed(spark: SparkSession, out: str) -> CurrentTable:
    return CurrentTable(spark, f"{out}/redeemed", spark.createDataFrame([], "token string, user_id long, ts timestamp"), "token")


def accounts_changed(registrations: DataFrame, users: DataFrame, hasher) -> DataFrame:
    """Accounts that registrations create, or whose earliest registration is now known to be another one."""
    sound = ((F.size(V.registration_details(F.col("email"), F.col("password"), F.col("username"))) == 0)
             & ~V.password_too_long(F.col("password")))
    first = (registrations.where(sound).groupBy("email")
             .agg(F.min_by(F.struct("ts", "seq", "password", "username"), F.struct("ts", "seq")).alias("r")).select("email", "r.*"))
    held = users.select("email", F.col("id").alias("held_id"), "created_at", F.col("seq").alias("held_seq"))
    met = first.join(held, "email", "left")
    earlier = F.struct("ts", "seq") < F.struct(F.col("created_at").alias("ts"), F.col("held_seq").alias("seq"))
    won = (met.where(F.col("held_id").isNull() | (F.col("held_seq").isNotNull() & earlier))
           .withColumn("password", hasher.hash(F.col("password"))).drop("created_at", "held_seq").checkpoint(eager=True))
    new = tb.next_user_ids(won.where("held_id is null").drop("held_id"), users)
    rows = new.unionByName(won.where("held_id is not null").withColumnRenamed("held_id", "id"))
    return rows.select("id", "email", "password", "username", F.lit(False).alias("is_email_verified"),
                       F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"), "seq")


def start_users_table(spark: SparkSession, registrations_path: str, verifications_path: str, users: DataFrame, tokens: DataFrame,
                      signing_keys: DataFrame, out: str, checkpoint: str, hasher=None,
                      pol: policy.Policy = policy.DEFAULT_POLICY, files_per_trigger: int | None = None, trigger=None):
    """Keep the users table below ``out``; ``streamed_users`` reads it.

    ``users`` and ``tokens`` are the starting state.  Verifications count for
    starting accounts only, as later ones have no stored codes here.
    """
    work_dir(spark)  # checkpoints need it
    hasher = hasher or TestHasher()
    user_table, redeemed_table = _users(spark, out, users), _redeemed(spark, out)
    registrations = read_stream(spark, registrations_path, "registrations", files_per_trigger).withColumn("kind", F.lit("register"))
    verifications = read_stream(spark, verifications_path, "verifications", files_per_trigger).withColumn("kind", F.lit("verify"))

    def batch(df: DataFrame, batch_id: int) -> None:
        known, redeemed = user_table.before(batch_id), redeemed_table.before(batch_id)
        changed = accounts_changed(df.where("kind = 'register'").select(*REGISTRATION), known, hasher)

        decided = ac.decide_verifications(df.where("kind = 'verify'").select(*VERIFICATION), tokens, signing_keys, pol)
        found = decided.where("status = 200").select(F.col("code").alias("token"), "user_id", "ts")
        before = redeemed.select("token", F.col("ts").alias("before"))
        found = found.join(before, "token", "left").where("before is null or ts < before").drop("before").checkpoint(eager=True)
        redeemed_table.apply(batch_id, found)
        # The codes of the accounts concerned, each at its earliest redemption.
        theirs = redeemed.join(found, "user_id", "left_semi").unionByName(found).groupBy("token", "user_id").agg(F.min("ts").alias("ts"))
        starting = known.where("seq is null")
        verified = tb.mark_verified(theirs, starting.join(theirs.select(F.col("user_id").alias("id")), "id", "left_semi"))
        user_table.apply(batch_id, changed.unionByName(verified, allowMissingColumns=True))

    writer = registrations.unionByName(verifications, allowMissingColumns=True).writeStream
    return writer.option("checkpointLocation", checkpoint).foreachBatch(batch).trigger(**(trigger or {"availableNow": True})).start()


def streamed_users(spark: SparkSession, out: str, users: DataFrame) -> DataFrame:
    """The users table as the streams have left it so far."""
    return _users(spark, out, users).current().select(*tb.USER_COLUMNS)
