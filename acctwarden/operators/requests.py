"""Raw request logs: body parsing, retry collapse and late-arrival detection."""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctwarden import policy
from acctwarden.sources.tables import distinct_requests

Deduped = namedtuple("Deduped", ["requests", "conflicts"])

ENDPOINT_FIELDS = {
    "/api/v1/users/register": ("email", "password", "username"),
    "/api/v1/users/login": ("email", "password"),
    "/api/v1/users/verify": ("code",),
}
ALL_FIELDS = ("email", "password", "username", "code")


def _last_key_for(keys: Column, field: str) -> Column:
    """The last key equal to ``field`` ignoring case, in body order."""
    target = F.lit(field)
    return F.try_element_at(F.filter(keys, lambda k: F.lower(k) == target), F.lit(-1))

# Equivalent DuckDB SQL, checked against the job by the tests: one row per login request number.
DEDUPE_REQUESTS_SQL = """
WITH v AS (SELECT seq, ts, email, password, count(*) AS c FROM logins GROUP BY ALL),
s AS (SELECT seq, count(*) AS variants, sum(c) AS copies, any_value(ts) AS ts, any_value(email) AS email,
             any_value(password) AS password FROM v GROUP BY seq)
SELECT seq, ts, email, password, CAST(copies AS BIGINT) AS copies FROM s WHERE variants = 1
"""

# Equivalent DuckDB SQL, checked against the job by the tests for late login rows.
LATE_REQUEST_ROWS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts FROM logins),
m AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM r)
SELECT seq, ts, max_before, CAST(epoch_us(max_before) - epoch_us(ts) AS BIGINT) AS lateness_us
FROM m WHERE ts < max_before - INTERVAL 10 MINUTE
"""


def _kind_name(kind: Column) -> Column:
    return (F.when(kind.startswith("DECIMAL") | kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT",
                                                          "FLOAT", "DOUBLE"), F.lit("number"))
            .when(kind == "BOOLEAN", F.lit("bool"))
            .when(kind.startswith("ARRAY"), F.lit("array"))
            .when(kind.startswith("OBJECT"), F.lit("object")))


def parse_requests(requests: DataFrame, keep: tuple[str, ...] = (), lenient: bool = False) -> DataFrame:
    """Typed fields per endpoint from raw JSON bodies.

    A body that is not a JSON object is ``invalid_body``.  Keys match field
    names ignoring case and the last matching key wins.  The first expected
    field, in body order, holding a number, boolean, array or object is
    ``wrong_type``; an expected field absent, null or empty is
    ``invalid_body``.  Field columns carry decoded strings on clean rows.
    ``keep`` columns are carried through; with ``lenient`` the ``v_<field>``
    columns give every scalar member as text, as a form validator reads it.
    """
    r = distinct_requests(requests.select("seq", "endpoint", "body", *keep))
    r = _members(r)
    cols = {}
    for f in ALL_FIELDS:
        expected = F.col("endpoint").isin(*[e for e, fs in ENDPOINT_FIELDS.items() if f in fs])
        kind = _kind_name(F.col(f"_k_{f}"))
        text = F.when(F.col(f"_k_{f}") == "STRING", F.try_variant_get(F.col(f"_v_{f}"), "$", "string"))
        cols[f"_{f}_pos"] = F.when(expected & kind.isNotNull(),
                                   F.array_position(F.col("_keys"), F.col(f"_lk_{f}")))
        cols[f"_{f}_kind"] = kind
        cols[f"_{f}_missing"] = expected & (F.coalesce(text, F.lit("")) == "")
        cols[f"_{f}"] = F.when(expected, text)
    r = r.withColumns(cols)
    wrong = F.array_sort(F.array_compact(F.array(*[
        F.when(F.col(f"_{f}_pos").isNotNull(),
               F.struct(F.col(f"_{f}_pos").alias("pos"), F.lit(f).alias("field"),
                        F.col(f"_{f}_kind").alias("kind"))) for f in ALL_FIELDS])))
    r = r.withColumn("_wrong", F.try_element_at(wrong, F.lit(1)))
    missing = F.lit(False)
    for f in ALL_FIELDS:
        missing = missing | F.col(f"_{f}_missing")
    outcome = (F.when(~F.col("_obj"), F.lit("invalid_body"))
               .when(F.col("_wrong").isNotNull(), F.lit("wrong_type"))
               .when(missing, F.lit("invalid_body")))
    r = r.withColumn("outcome", outcome)
    message = (F.when(F.col("outcome") == "invalid_body", F.lit(policy.OUTCOMES["invalid_body"][1]))
               .when(F.col("outcome") == "wrong_type",
                     F.format_string("Field '%s' expects string, got %s",
                                     F.col("_wrong.field"), F.col("_wrong.kind"))))
    r = r.withColumn("message", message)
    extra = [_lenient_value(f).alias(f"v_{f}") for f in ALL_FIELDS] if lenient else []
    return r.select("seq", "endpoint", *keep, "outcome", "message", *[
        F.when(F.col("outcome").isNull(), F.col(f"_{f}")).alias(f) for f in ALL_FIELDS], *extra)


def _lenient_value(f: str) -> Column:
    kind = F.col(f"_k_{f}")
    scalar = kind.isNotNull() & ~kind.startswith("ARRAY") & ~kind.startswith("OBJECT") & (kind != "VOID")
    return F.when(scalar, F.try_variant_get(F.col(f"_v_{f}"), "$", "string"))


def _members(r: DataFrame) -> DataFrame:
    """Add the body's keys in order, and per field the last matching key, its value and type.

    A body may repeat a key: the session is set to keep the last value instead of refusing it.
    """
    r.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    r = r.withColumns({"_v": F.try_parse_json(F.col("body")), "_keys": F.json_object_keys(F.col("body"))})
    r = r.withColumns({
        "_obj": F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False)),
        "_m": F.try_variant_get(F.col("_v"), "$", "map<string,variant>"),
        **{f"_lk_{f}": _last_key_for(F.col("_keys"), f) for f in ALL_FIELDS}})
    r = r.withColumns({f"_v_{f}": F.try_element_at(F.col("_m"), F.col(f"_lk_{f}")) for f in ALL_FIELDS})
    r = r.withColumns({f"_k_{f}": F.schema_of_variant(F.col(f"_v_{f}")) for f in ALL_FIELDS})
    return r


def dedupe_requests(logins: DataFrame) -> Deduped:
    """One row per seq with its copy count; seqs whose copies disagree go to a side table."""
    variants = logins.groupBy("seq", "ts", "email", "password").agg(F.count(F.lit(1)).alias("_c"))
    per_seq = variants.groupBy("seq").agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_c").alias("copies"),
        F.first("ts").alias("ts"), F.first("email").alias("email"), F.first("password").alias("password"))
    clean = per_seq.filter(F.col("_variants") == 1).select("seq", "ts", "email", "password",
                                                           F.col("copies").cast("long"))
    conflicts = per_seq.filter(F.col("_variants") > 1).select(
        "seq", F.col("_variants").alias("variants"), F.col("copies").cast("long"))
    return Deduped(clean, conflicts)


def running_max_before(df: DataFrame, order: str, value: str, buckets: int | None = None) -> DataFrame:
    """Add ``max_before``: the largest ``value`` among rows with a smaller ``order``.

    Rows are cut into ranges of ``order``; a window per range gives the
    in-range maximum and a prefix maximum over the (small) table of range
    maxima carries earlier ranges in, so no window spans all rows.
    """
    spark = df.sparkSession
    b = buckets or max(1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    if lo is None:
        return df.withColumn("max_before", F.lit(None).cast(df.schema[value].dataType))
    width = max(1, (hi - lo) // b + 1)
    x = df.withColumn("_b", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long"))
    inner = x.withColumn("_in", F.max(value).over(
        Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)))
    tops = x.groupBy("_b").agg(F.max(value).alias("_top"))
    carry = tops.select("_b", F.max("_top").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    return (inner.join(F.broadcast(carry), "_b")
            .withColumn("max_before", F.greatest("_in", "_carry")).drop("_b", "_in", "_carry"))


def late_request_rows(logins: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Requests logged after a request with a later event time, by more than ``delay_minutes``."""
    r = distinct_requests(logins.select("seq", "ts"))
    m = running_max_before(r, "seq", "ts")
    lateness = F.unix_micros("max_before") - F.unix_micros("ts")
    return (m.filter(lateness > F.lit(delay_minutes * 60_000_000))
            .select("seq", "ts", "max_before", lateness.cast("long").alias("lateness_us")))
