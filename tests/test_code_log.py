"""Replayed codes against a plain loop over made-up events."""

from __future__ import annotations

from datetime import datetime, timedelta

from acctwarden.operators.code_log import replay_codes

T0 = datetime(2026, 3, 1)
ISSUES = "ref string, ts timestamp, code string, user_id long, type string, expires_at timestamp"
REDEMPTIONS = "ref long, ts timestamp, code string, user_id long, type string"


def plain(issues, redemptions):
    events = [(ts, 0, 0, ref, "issue", code, user, kind, end) for ref, ts, code, user, kind, end in issues]
    events += [(ts, 1, ref, str(ref), "redeem", code, user, kind, None) for ref, ts, code, user, kind in redemptions]
    stored, out = {}, {}
    for ts, _, _, ref, event, code, user, kind, end in sorted(events, key=lambda e: e[:4]):
        held = stored.get(code)
        if event == "issue":
            out[event, ref] = "collision" if held else "stored"
            stored.setdefault(code, (user, kind, end))
        elif held is None or held[2] < ts:
            out[event, ref] = "token_not_found"
        elif held[:2] != (user, kind):
            out[event, ref] = "token_mismatch"
        else:
            out[event, ref] = "ok"
            del stored[code]
    return out


def test_a_redeemed_code_can_be_issued_again(spark):
    at = lambda m: T0 + timedelta(minutes=m)
    issues = [("a", at(0), "1", 7, "v", at(15)), ("b", at(1), "1", 8, "v", at(16)), ("c", at(3), "1", 8, "v", at(18))]
    redemptions = [(1, at(2), "1", 8, "v"), (2, at(3), "1", 7, "v"), (3, at(3), "1", 8, "v"), (10, at(18), "1", 8, "v"), (9, at(4), "2", 8, "v")]
    got = {(r["event"], r["ref"]): r["outcome"] for r in replay_codes(
        spark.createDataFrame(issues, ISSUES), spark.createDataFrame(redemptions, REDEMPTIONS)).collect()}
    # At minute 3 the issue comes first and collides, then account 7 redeems its code.
    assert got == {("issue", "a"): "stored", ("issue", "b"): "collision", ("issue", "c"): "collision", ("redeem", "1"): "token_mismatch",
                   ("redeem", "2"): "ok", ("redeem", "3"): "token_not_found", ("redeem", "10"): "token_not_found", ("redeem", "9"): "token_not_found"}
    again = [*issues[:2], ("c", at(4), "1", 8, "v", at(18))]
    got = {r["ref"]: r["outcome"] for r in replay_codes(
        spark.createDataFrame(again, ISSUES), spark.createDataFrame(redemptions, REDEMPTIONS)).collect()}
    assert (got["c"], got["10"]) == ("stored", "ok")


def test_equals_a_plain_loop(spark):
    import random

    rng = random.Random(5)
    when = lambda: T0 + timedelta(seconds=rng.randrange(600))
    issues = [(f"t{i}", t := when(), str(rng.randrange(9)), rng.randrange(3), rng.choice("vvr"), t + timedelta(seconds=200)) for i in range(400)]
    redemptions = [(i, when(), str(rng.randrange(9)), rng.randrange(3), "v") for i in range(800)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # codes span several batches
    try:
        got = replay_codes(spark.createDataFrame(issues, ISSUES), spark.createDataFrame(redemptions, REDEMPTIONS)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r["event"], r["ref"]): r["outcome"] for r in got} == plain(issues, redemptions)
