"""Replay of short codes that are issued, redeemed and issued again.

Whether a code can be stored depends on what happened to equal codes before: it
collides while an equal one is stored, expired or not, and is free again once that
one is redeemed.  So the events of a code are decided one after another.  Spark
brings them together sorted; a task reads them as a stream and remembers a single
stored code, however many events a code has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ISSUE, REDEEM = "issue", "redeem"
KEPT = ["event", "ref", "ts", "code"]


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcomes of events sorted by code and time."""
    code, stored = None, None
    for batch in batches:
        outcomes = []
        micros = (batch.column(c).cast(pa.int64()).to_pylist() for c in ("ts", "expires_at"))
        rest = (batch.column(c).to_pylist() for c in ("event", "code", "user_id", "type"))
        for ts, expires, event, now, user, kind in zip(*micros, *rest):
            if now != code:
                code, stored = now, None
            if event == ISSUE:
                outcomes.append("collision" if stored else "stored")
                stored = stored or (user, kind, expires)
            elif stored is None or stored[2] < ts:
                outcomes.append("token_not_found")
            elif stored[:2] != (user, kind):
                outcomes.append("token_mismatch")
            else:
                outcomes.append("ok")
                stored = None
        yield pa.RecordBatch.from_arrays([*map(batch.column, KEPT), pa.array(outcomes, pa.string())], [*KEPT, "outcome"])


def replay_codes(issues: DataFrame, redemptions: DataFrame) -> DataFrame:
    """The outcome of every event (event, ref, ts, code, outcome).

    ``issues`` hold (ref, ts, code, user_id, type, expires_at), ``redemptions``
    (ref, ts, code, user_id, type) with a numeric ``ref``.  At equal times issues
    come first, by ``ref``.  An issue is ``stored`` or a ``collision``; a
    redemption is ``ok`` and removes the code, or ends in ``token_not_found`` or
    ``token_mismatch`` and changes nothing.  Events need a code.
    """
    events = (issues.withColumn("event", F.lit(ISSUE)).withColumn("number", F.lit(None).cast("long"))
              .unionByName(redemptions.withColumn("event", F.lit(REDEEM)).withColumn("number", F.col("ref").cast("long"))
                           .withColumn("ref", F.col("ref").cast("string")), allowMissingColumns=True))
    order = ["code", "ts", "event", "number", "ref"]
    return events.repartition("code").sortWithinPartitions(*order).mapInArrow(
        _decide, "event string, ref string, ts timestamp, code string, outcome string")
