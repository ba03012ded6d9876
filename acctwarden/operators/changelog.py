"""Key-value changelog with expiry: snapshot, as-of lookup and compaction.

Writes are 'set' and 'del' rows; the last write per key in (ts, seq) order
wins.  A set lives through ``ts + ttl_seconds`` inclusive, or forever when
the TTL is null, zero or negative.  Latest-per-key is a grouped ``max_by``
with map-side partial aggregation, so a hot key costs one row per
partition before the shuffle.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctwarden.functions.timecols import instant, plus_seconds, utc_day
from acctwarden.sources.tables import distinct_requests

WRITE_OPS = ("set", "del")
#: Files that a stored day of the log is cut into, by key.
DAY_FILES = 64

# Equivalent DuckDB SQL, checked against the job by the tests: the value each get saw.
KV_LOOKUP_ASOF_SQL = """
WITH d AS (SELECT DISTINCT seq, ts, op, key, value, ttl_seconds FROM kv_log),
e AS (
  SELECT seq, ts, op, key,
         last(CASE WHEN op IN ('set', 'del') THEN {'ts': ts, 'op': op, 'value': value, 'ttl': ttl_seconds} END
              IGNORE NULLS) OVER (PARTITION BY key ORDER BY ts, seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM d WHERE op IN ('set', 'del', 'get'))
SELECT seq, key,
       coalesce(w.op = 'set' AND (w.ttl IS NULL OR w.ttl <= 0 OR ts <= w.ts + w.ttl * INTERVAL 1 SECOND), false) AS hit,
       CASE WHEN w.op = 'set' AND (w.ttl IS NULL OR w.ttl <= 0 OR ts <= w.ts + w.ttl * INTERVAL 1 SECOND)
            THEN w.value END AS value
FROM e WHERE op = 'get'
"""

# Equivalent DuckDB SQL, checked against the job by the tests: daily reads and hits.
KV_HIT_RATE_DAILY_SQL = """
WITH d AS (SELECT DISTINCT seq, ts, op, key, value, ttl_seconds FROM kv_log),
e AS (
  SELECT seq, ts, op, key,
         last(CASE WHEN op IN ('set', 'del') THEN {'ts': ts, 'op': op, 'value': value, 'ttl': ttl_seconds} END
              IGNORE NULLS) OVER (PARTITION BY key ORDER BY ts, seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM d WHERE op IN ('set', 'del', 'get')),
g AS (SELECT ts, coalesce(w.op = 'set' AND (w.ttl IS NULL OR w.ttl <= 0
                                            OR ts <= w.ts + w.ttl * INTERVAL 1 SECOND), false) AS hit
      FROM e WHERE op = 'get')
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_gets,
       CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS n_hits,
       count(*) FILTER (WHERE hit) / count(*) AS hit_rate
FROM g GROUP BY ALL
"""

# Equivalent DuckDB SQL, checked against the job by the tests: live entries at 2026-03-16 00:00:00 UTC.
KV_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT seq, ts, op, key, value, ttl_seconds FROM kv_log),
w AS (SELECT key, arg_max({'seq': seq, 'ts': ts, 'op': op, 'value': value, 'ttl': ttl_seconds}, (ts, seq)) AS last
      FROM d WHERE op IN ('set', 'del') AND ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY key)
SELECT key, last.value AS value, last.ts AS set_ts,
       CASE WHEN last.ttl > 0 THEN last.ts + last.ttl * INTERVAL 1 SECOND END AS expires_at
FROM w WHERE last.op = 'set'
  AND (last.ttl IS NULL OR last.ttl <= 0
       OR TIMESTAMPTZ '2026-03-16 00:00:00+00' <= last.ts + last.ttl * INTERVAL 1 SECOND)
"""


# Equivalent DuckDB SQL, checked against the job by the tests: the last write per key.
KV_COMPACT_SQL = """
WITH d AS (SELECT DISTINCT seq, ts, op, key, value, ttl_seconds FROM kv_log WHERE op IN ('set', 'del'))
SELECT key, seq, ts, op, value, ttl_seconds FROM d
QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) = 1
"""


def _writes(kv_log: DataFrame) -> DataFrame:
    return distinct_requests(kv_log.select("seq", "ts", "op", "key", "value", "ttl_seconds")).filter(
        F.col("op").isin(*WRITE_OPS))


def _expires_at(ts: Column, ttl: Column) -> Column:
    return F.when(ttl > 0, plus_seconds(ts, ttl))


def _live(op: Column, ts: Column, ttl: Column, at: Column) -> Column:
    return (op == "set") & (ttl.isNull() | (ttl <= 0) | (at <= plus_seconds(ts, ttl)))


def last_writes(kv_log: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """The last write per key (all its columns), optionally among writes at or before ``cutoff``."""
    w = _writes(kv_log)
    if cutoff is not None:
        w = w.filter(F.col("ts") <= cutoff)
    last = w.groupBy("key").agg(F.max_by(F.struct("seq", "ts", "op", "value", "ttl_seconds"),
                                         F.struct("ts", "seq")).alias("w"))
    return last.select("key", "w.seq", "w.ts", "w.op", "w.value", "w.ttl_seconds")


def kv_snapshot_at(kv_log: DataFrame, cutoff: Column) -> DataFrame:
    last = last_writes(kv_log, cutoff)
    return (last.filter(_live(F.col("op"), F.col("ts"), F.col("ttl_seconds"), cutoff))
            .select("key", "value", F.col("ts").alias("set_ts"),
                    _expires_at(F.col("ts"), F.col("ttl_seconds")).alias("expires_at")))


def kv_snapshot(kv_log: DataFrame, cutoff: str = "2026-03-16 00:00:00") -> DataFrame:
    """Live entries at ``cutoff``; an expired last set does not bring back an earlier value."""
    return kv_snapshot_at(kv_log, instant(cutoff))


def kv_compact(kv_log: DataFrame) -> DataFrame:
    """The last write per key, deletes kept as tombstones and expired sets kept too."""
    return last_writes(kv_log).select("key", "seq", "ts", "op", "value", "ttl_seconds")


def kv_lookup_asof(kv_log: DataFrame, bucket_seconds: int = 3600, keep_ts: bool = False) -> DataFrame:
    """For every get, the value it saw: the last earlier write of its key, if live.

    Windows run per (key, time bucket), so a hot key is spread over its
    buckets; the last write of earlier buckets comes from a per-(key,
    bucket) aggregate, whose rows per key are bounded by the time span.
    """
    d = distinct_requests(kv_log.select("seq", "ts", "op", "key", "value", "ttl_seconds"))
    d = d.filter(F.col("op").isin("set", "del", "get"))
    bucket = F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    is_write = F.col("op").isin(*WRITE_OPS)
    wstruct = F.when(is_write, F.struct(F.col("ts").alias("ts"), F.col("seq").alias("seq"),
                                        F.col("op").alias("op"), F.col("value").alias("value"),
                                        F.col("ttl_seconds").alias("ttl")))
    e = d.withColumn("_b", bucket).withColumn("_w", wstruct)
    within = e.withColumn("_prev", F.last("_w", ignorenulls=True).over(
        Window.partitionBy("key", "_b").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)))
    per_bucket = e.groupBy("key", "_b").agg(
        F.max_by("_w", F.when(is_write, F.struct("ts", "seq"))).alias("_lastw"))
    carry = per_bucket.select("key", "_b", F.last("_lastw", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    gets = within.filter(F.col("op") == "get").join(carry, ["key", "_b"], "left")
    w = F.coalesce(F.col("_prev"), F.col("_carry"))
    hit = F.coalesce(_live(w["op"], w["ts"], w["ttl"], F.col("ts")), F.lit(False))
    extra = ["ts"] if keep_ts else []
    return gets.select("seq", "key", hit.alias("hit"), F.when(hit, w["value"]).alias("value"), *extra)


def kv_hit_rate_daily(kv_log: DataFrame) -> DataFrame:
    """Per UTC day: reads, hits and hit rate."""
    looked = kv_lookup_asof(kv_log, keep_ts=True)
    return (looked.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_gets"), F.count(F.when(F.col("hit"), F.lit(1))).alias("n_hits"))
            .withColumn("hit_rate", F.col("n_hits") / F.col("n_gets")))


# ------------------------------------------------------- stored snapshots

def _days(spark: SparkSession, folder: str) -> list[str]:
    """The days that ``folder`` holds, from the names of its files."""
    return sorted({m.group(1) for f in spark.read.schema("key string").parquet(folder).inputFiles()
                   if (m := re.search(r"/day=(\d{4}-\d{2}-\d{2})/", f))})


def store_daily(kv_log: DataFrame, folder: str) -> None:
    """Store the log by UTC day below ``folder``, and beside it the last write per key at the end of each day.

    Each day is folded from the day before and its own part of the log, one
    job per day, so the log is read twice in all.
    """
    spark = kv_log.sparkSession
    by_day = kv_log.withColumn("day", utc_day(F.col("ts")))
    by_day.repartition("day", F.pmod(F.xxhash64("key"), F.lit(DAY_FILES))).write.partitionBy("day").parquet(f"{folder}/log")
    state = None
    for day in _days(spark, f"{folder}/log"):
        today = spark.read.schema(kv_log.schema).parquet(f"{folder}/log/day={day}")
        last_writes(today if state is None else state.unionByName(today.select(*state.columns))).write.parquet(f"{folder}/last/day={day}")
        state = spark.read.parquet(f"{folder}/last/day={day}")


def kv_snapshot_stored(spark: SparkSession, folder: str, cutoff: str = "2026-03-16 00:00:00") -> DataFrame:
    """``kv_snapshot`` from stored days: reads the end of one day and one day of the log."""
    at = instant(cutoff)
    day = spark.range(1).select(utc_day(at).cast("string")).first()[0]
    days = _days(spark, f"{folder}/log")
    parts = [spark.read.parquet(f"{folder}/last/day={d}") for d in [d for d in days if d < day][-1:]]
    if day in days:
        parts.append(spark.read.parquet(f"{folder}/log/day={day}"))
    columns = ["seq", "ts", "op", "key", "value", "ttl_seconds"]
    empty = spark.createDataFrame([], "seq long, ts timestamp, op string, key string, value string, ttl_seconds long")
    return kv_snapshot_at(reduce(DataFrame.unionByName, (p.select(*columns) for p in parts), empty), at)
