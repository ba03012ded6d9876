"""Structured Streaming versions of the account jobs.

Every job reads its request table as a stream with a declared schema and either

* hands each micro-batch to the batch job (``foreachBatch``), writing its
  outputs keyed by batch id so a retry overwrites its own output; requests
  that an earlier batch has decided are left out, however late a row arrives;
  state carried between batches (accounts created, codes spent) is written as
  per-batch deltas that later batches read back, so a restart from the
  checkpoint neither repeats nor loses work; or
* runs a true stateful operator (windowed aggregation,
  ``applyInPandasWithState``) behind a watermark on ``ts``, whose state lives
  in the checkpoint and is evicted by event-time timeouts.

Each ``start_*`` returns the running ``StreamingQuery``; ``trigger`` takes the
usual ``writeStream.trigger`` keywords (``availableNow=True`` to drain what
is there and stop).
"""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from acctwarden import policy
from acctwarden.operators import outbox as ob
from acctwarden.operators import quality as q
from acctwarden.operators import tables as tb
from acctwarden.operators import tokens as tk
from acctwarden.plans import accounts as ac
from acctwarden.sources import schemas
from acctwarden.sources.sinks import work_dir
from acctwarden.streaming.sources import batch_path, read_batches, read_stream, write_batch
from acctwarden.streaming.state import CurrentTable, end_input, in_order, lateness, with_end

DEFAULT_WATERMARK = "4 hours"  # rows arrive up to three hours late

OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("message", T.StringType()),
])
KV_STATE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("set_ts", T.TimestampType()), T.StructField("expires_at", T.TimestampType()),
    T.StructField("live", T.BooleanType()), T.StructField("w_ts", T.TimestampType()),
    T.StructField("w_seq", T.LongType()),
])


def _deduped(stream: DataFrame, watermark: str, ts: str = "ts", key: str = "seq") -> DataFrame:
    return stream.withWatermark(ts, watermark).dropDuplicatesWithinWatermark([key])


def _unseen(df: DataFrame, spark: SparkSession, batch_id: int, *written: str, key: str = "seq") -> DataFrame:
    """The rows of a micro-batch whose ``key`` no earlier one has written to the folders ``written``."""
    schema = T.StructType([df.schema[key]])
    for path in written:
        df = df.join(read_batches(spark, path, schema, before=batch_id).select(key), key, "left_anti")
    return df


def _start(df: DataFrame, checkpoint: str, batch_fn=None, trigger=None, name=None, mode=None, **sink):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if batch_fn is not None:
        w = w.foreachBatch(batch_fn)
        if mode:
            w = w.outputMode(mode)
    else:
        w = w.format(sink.pop("format", "parquet")).option("path", sink.pop("path"))
        w = w.outputMode(sink.pop("mode", "append"))
    return w.trigger(**(trigger or {"availableNow": True})).start()


# --------------------------------------------------------------- logins

def start_login_outcomes(spark: SparkSession, logins_path: str, users: DataFrame, out: str,
                         checkpoint: str, hasher=None, files_per_trigger: int | None = None, trigger=None):
    """Decide streaming logins against a static users table; outcomes per micro-batch."""
    stream = read_stream(spark, logins_path, "logins", files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = _unseen(df, spark, batch_id, f"{out}/outcomes")
        write_batch(ac.resolve_logins(df, users, hasher=hasher).outcomes, f"{out}/outcomes", batch_id)

    return _start(stream, checkpoint, batch, trigger)


def start_failed_login_windows(spark: SparkSession, logins_path: str, users: DataFrame, out: str,
                               checkpoint: str, threshold: int = 3, hasher=None,
                               watermark: str = DEFAULT_WATERMARK,
                               files_per_trigger: int | None = None, trigger=None):
    """Bad-credential bursts per email in ten-minute tumbling windows (append mode).

    The login decision is a stream-static join with ``users``; the window
    count is Spark's stateful aggregation, emitted once the watermark passes
    a window's end and evicted from state then.  ``end_input(spark, f"{out}/end")``
    closes the windows still open once the input has ended.
    """
    stream = with_end(spark, read_stream(spark, logins_path, "logins", files_per_trigger), f"{out}/end")
    stream = _deduped(stream, lateness(watermark))
    decided = ac.decide_logins_stream(stream, users, hasher)
    bad = decided.filter(F.col("status") == 401).filter(F.col("email").isNotNull())
    windows = (bad.groupBy(F.window("ts", "10 minutes").alias("w"), "email")
               .agg(F.count(F.lit(1)).alias("n_bad"))
               .filter(F.col("n_bad") >= threshold)
               .select("email", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "n_bad"))
    return _start(windows, checkpoint, trigger=trigger, path=f"{out}/windows")


# -------------------------------------------------------- registrations

def start_request_quarantine(spark: SparkSession, registrations_path: str, out: str, checkpoint: str,
                             files_per_trigger: int | None = None,
                             trigger=None):
    """Validate streaming registrations; clean rows and rejects go to separate sinks."""
    stream = read_stream(spark, registrations_path, "registrations", files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = _unseen(df, spark, batch_id, f"{out}/clean", f"{out}/quarantine")
        split = q.quarantine_invalid(df)
        write_batch(split.clean, f"{out}/clean", batch_id)
        write_batch(split.rejected, f"{out}/quarantine", batch_id)

    return _start(stream, checkpoint, batch, trigger)


def start_registrations(spark: SparkSession, registrations_path: str, users: DataFrame, tokens: DataFrame,
                        signing_keys: DataFrame, out: str, checkpoint: str, hasher=None, generator=None,
                        pol: policy.Policy = policy.DEFAULT_POLICY, files_per_trigger: int | None = None, trigger=None):
    """Bulk import from a stream; accounts created by earlier batches keep their emails taken.

    Each batch sees the starting users plus the created-account deltas of
    earlier batches, so new ids stay above every id ever given, also after
    a restart (a retried batch overwrites its own delta).
    """
    stream = read_stream(spark, registrations_path, "registrations", files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = _unseen(df, spark, batch_id, f"{out}/outcomes")
        created = read_batches(spark, f"{out}/created", schemas.USERS, before=batch_id).drop("batch_id")
        issued = read_batches(spark, f"{out}/issued", schemas.TOKENS, before=batch_id).drop("batch_id")
        res = ac.register_users(df, users.unionByName(created), tokens.unionByName(issued), signing_keys,
                                hasher, generator, pol, materialize=True)
        write_batch(res.outcomes, f"{out}/outcomes", batch_id)
        write_batch(res.created, f"{out}/created", batch_id)
        write_batch(res.issued, f"{out}/issued", batch_id)
        write_batch(res.outbox, f"{out}/outbox", batch_id)
        write_batch(res.sessions, f"{out}/sessions", batch_id)

    return _start(stream, checkpoint, batch, trigger)


# -------------------------------------------------------- verifications

def start_verifications(spark: SparkSession, verifications_path: str, tokens: DataFrame, users: DataFrame,
                        signing_keys: DataFrame, out: str, checkpoint: str,
                        pol: policy.Policy = policy.DEFAULT_POLICY, files_per_trigger: int | None = None, trigger=None):
    """Decide streaming verifications; a code spent by an earlier batch stays spent."""
    stream = read_stream(spark, verifications_path, "verifications", files_per_trigger)
    spent_schema = T.StructType([T.StructField("token", T.StringType()), T.StructField("user_id", T.LongType()),
                                 T.StructField("ts", T.TimestampType())])

    def batch(df: DataFrame, batch_id: int) -> None:
        df = _unseen(df, spark, batch_id, f"{out}/outcomes")
        spent = read_batches(spark, f"{out}/spent", spent_schema, before=batch_id)
        live_tokens = tokens.join(spent.select("token"), "token", "left_anti")
        d = ac.decide_verifications(df, live_tokens, signing_keys, pol)
        d = d.checkpoint(eager=True)
        write_batch(d.select("seq", "outcome", "status", "message", "user_id"), f"{out}/outcomes", batch_id)
        write_batch(d.filter(F.col("status") == 200).select(F.col("code").alias("token"), "user_id", "ts"),
                    f"{out}/spent", batch_id)

    return _start(stream, checkpoint, batch, trigger)


def verified_tables(spark: SparkSession, out: str, tokens: DataFrame, users: DataFrame):
    """The next tokens and users tables from the spent-code deltas of a verification stream."""
    spent_schema = T.StructType([T.StructField("token", T.StringType()), T.StructField("user_id", T.LongType()),
                                 T.StructField("ts", T.TimestampType())])
    spent = read_batches(spark, f"{out}/spent", spent_schema)
    return (tb.delete_tokens(spent, tokens), tb.mark_verified(spent, users))


# ----------------------------------------------------------------- outbox

def start_outbox(spark: SparkSession, tokens_path: str, users: DataFrame, out: str, checkpoint: str,
                 pol: policy.Policy = policy.DEFAULT_POLICY, files_per_trigger: int | None = None, trigger=None):
    """One mail per newly stored verify code; a token value is mailed once, also across restarts."""
    stream = read_stream(spark, tokens_path, "tokens", files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = _unseen(df.dropDuplicates(["token"]), spark, batch_id, f"{out}/outbox", key="token")
        write_batch(ob.verification_outbox(df, users, pol), f"{out}/outbox", batch_id)

    return _start(stream, checkpoint, batch, trigger)


# --------------------------------------------------------- key-value state

def _kv_apply(key, pdfs, state):
    """Last-writer-wins per key; evicts deletes and expired sets once the watermark passes them."""
    if state.hasTimedOut:
        state.remove()
        return
    best = state.get if state.exists else None
    for pdf in pdfs:
        for row in pdf.itertuples(index=False):
            cand = (row.ts, row.seq, row.op, row.value, row.ttl_seconds)
            if best is None or (cand[0], cand[1]) > (best[0], best[1]):
                best = cand
    if best is None:
        return
    ts, seq, op, value, ttl = best
    ttl = None if ttl is None or pd.isna(ttl) else int(ttl)
    state.update((ts, int(seq), op, value, ttl))
    ts_ms = int(pd.Timestamp(ts).timestamp() * 1000)
    live = op == "set"
    expires = None
    floor = state.getCurrentWatermarkMs() + 1
    if live and ttl is not None and ttl > 0:
        expires = pd.Timestamp(ts) + pd.Timedelta(seconds=ttl)
        state.setTimeoutTimestamp(max(floor, int(expires.timestamp() * 1000) + 1))
    elif not live:
        state.setTimeoutTimestamp(max(floor, ts_ms + 1))
    yield pd.DataFrame([{
        "key": key[0], "value": value if live else None, "set_ts": ts if live else None,
        "expires_at": expires, "live": live, "w_ts": ts, "w_seq": int(seq)}])


def start_kv_state(spark: SparkSession, kv_path: str, out: str, checkpoint: str,
                   watermark: str = DEFAULT_WATERMARK, files_per_trigger: int | None = None, trigger=None):
    """Live key-value state from the changelog stream, one stateful group per key.

    Writes are applied by (ts, seq) whichever batch they arrive in; rows
    older than the watermark are dropped by Spark and counted in the query
    progress (``numRowsDroppedByWatermark``).  Each update emits the key's
    current entry; the state table is the latest emitted row per key.
    """
    stream = _deduped(read_stream(spark, kv_path, "kv_log", files_per_trigger), watermark)
    writes = stream.filter(F.col("op").isin("set", "del")).select("key", "ts", "seq", "op", "value", "ttl_seconds")
    state_schema = T.StructType([
        T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()), T.StructField("value", T.StringType()),
        T.StructField("ttl", T.LongType())])
    applied = writes.groupBy("key").applyInPandasWithState(
        _kv_apply, KV_STATE_SCHEMA, state_schema, "update", GroupStateTimeout.EventTimeTimeout)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out}/changes", batch_id)

    return _start(applied, checkpoint, batch, trigger, mode="update")


def kv_state_table(spark: SparkSession, out: str, at: datetime | None = None) -> DataFrame:
    """The live entries after a key-value stream: the latest emitted row per key, live at ``at``."""
    changes = read_batches(spark, f"{out}/changes", KV_STATE_SCHEMA)
    last = changes.groupBy("key").agg(F.max_by(F.struct(*KV_STATE_SCHEMA.fieldNames()),
                                               F.struct("w_ts", "w_seq")).alias("r")).select("r.*")
    live = F.col("live")
    if at is not None:
        if at.tzinfo is None:
            at = at.replace(tzinfo=timezone.utc)
        live = live & (F.col("expires_at").isNull() | (F.lit(at) <= F.col("expires_at")))
    return last.filter(live).select("key", "value", "set_ts", "expires_at")


# -------------------------------------------------------- token lifecycle

def _lifecycle_table(spark: SparkSession, out: str, tokens: DataFrame) -> CurrentTable:
    return CurrentTable(spark, f"{out}/tokens", tokens.select(*tb.TOKEN_COLUMNS), "token")


def start_token_lifecycle(spark: SparkSession, attempts_path: str, tokens: DataFrame, out: str,
                          checkpoint: str, watermark: str = DEFAULT_WATERMARK,
                          files_per_trigger: int | None = None, trigger=None):
    """Redeem codes once across micro-batches, with the outcomes of ``consume_tokens``.

    Attempts wait until the watermark passes them, so micro-batches follow
    event time and each is decided by the batch job against the tokens that
    earlier ones left.  ``lifecycle_tokens`` reads the current tokens table.
    ``end_input(spark, f"{out}/end")`` releases the last attempts once the
    input has ended.
    """
    stream = with_end(spark, read_stream(spark, attempts_path, "attempts", files_per_trigger), f"{out}/end")
    table = _lifecycle_table(spark, out, tokens)
    work_dir(spark)  # checkpoints need it

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.checkpoint(eager=True)
        write_batch(tk.consume_tokens(df, table.before(batch_id)).outcomes, f"{out}/outcomes", batch_id)
        redeemed = spark.read.schema(OUTCOME_SCHEMA).parquet(batch_path(f"{out}/outcomes", batch_id)).where("status = 200")
        table.apply(batch_id, removed=df.join(redeemed, "seq", "left_semi"))

    return _start(in_order(stream, watermark), checkpoint, batch, trigger)


def lifecycle_tokens(spark: SparkSession, out: str, tokens: DataFrame) -> DataFrame:
    """The tokens table that a redemption stream has left so far."""
    return _lifecycle_table(spark, out, tokens).current()


# ------------------------------------------------------------ mixed log

def start_accounts(spark: SparkSession, requests_path: str, users: DataFrame, tokens: DataFrame,
                   signing_keys: DataFrame, out: str, checkpoint: str, hasher=None, generator=None,
                   pol: policy.Policy = policy.DEFAULT_POLICY, watermark: str = DEFAULT_WATERMARK,
                   files_per_trigger: int | None = None, trigger=None):
    """Keep users, tokens, outcomes and the outbox current from a mixed request stream.

    Each micro-batch runs the mixed-log job against the current tables and
    stores what it changed; ``account_tables`` reads them.  Requests are
    applied in arrival order between batches and in (ts, seq) order within
    one.  Repeats are known by their ``seq`` for as long as a row may be late;
    rows older than the watermark are dropped and counted.  So a micro-batch
    reads as much as an early one, however long the stream has run.
    """
    stream = _deduped(read_stream(spark, requests_path, "requests", files_per_trigger), lateness(watermark))
    user_table, token_table = _account_tables(spark, out, users, tokens)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        u, t = user_table.before(batch_id), token_table.before(batch_id)
        res = ac.process_request_log(df, u, t, signing_keys, hasher, generator, pol)
        write_batch(res.outcomes, f"{out}/outcomes", batch_id)
        write_batch(res.outbox, f"{out}/outbox", batch_id)
        write_batch(res.sessions, f"{out}/sessions", batch_id)
        known = u.join(res.verified.select(F.col("user_id").alias("id")), "id", "left_semi").select(*tb.USER_COLUMNS)
        user_table.apply(batch_id, tb.mark_verified(res.verified, known.unionByName(res.created)))
        token_table.apply(batch_id, res.issued, res.redeemed)
        df.unpersist()

    return _start(stream, checkpoint, batch, trigger)


def _account_tables(spark: SparkSession, out: str, users: DataFrame, tokens: DataFrame) -> tuple[CurrentTable, CurrentTable]:
    return (CurrentTable(spark, f"{out}/users", users.select(*tb.USER_COLUMNS), "id"),
            CurrentTable(spark, f"{out}/tokens", tokens.select(*tb.TOKEN_COLUMNS), "token"))


def account_tables(spark: SparkSession, out: str, users: DataFrame, tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The users and tokens tables as an account stream has left them so far."""
    user_table, token_table = _account_tables(spark, out, users, tokens)
    return user_table.current(), token_table.current()


def dropped_late_rows(query) -> int:
    """Rows a stream's stateful operators dropped as older than the watermark."""
    n = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) if isinstance(p, dict) else p.stateOperators:
            n += (op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict)
                  else op.numRowsDroppedByWatermark)
    return n


__all__ = [
    "start_login_outcomes", "start_failed_login_windows", "start_request_quarantine", "start_registrations",
    "start_verifications", "verified_tables", "start_outbox", "start_kv_state", "kv_state_table",
    "start_token_lifecycle", "lifecycle_tokens", "end_input", "start_accounts", "account_tables", "dropped_late_rows",
]
