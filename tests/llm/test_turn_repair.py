"""Conversation repair against a search through all edits; every turn here is made up for the test."""

from __future__ import annotations

import hashlib
import itertools

import pytest

from acctwarden.llm import turn_repair
from acctwarden.llm.turn_repair import CLOSING, START, Trails, paths, repair_conversations

EMPTY = hashlib.sha256().hexdigest()
ROLES = {"u": "user", "a": "assistant"}


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def brute(turns):
    """(cost, audit, repaired turns) of the best of all edits, by trying each."""
    faults = faults_of(turns)
    best = None

    def ok(roles):
        body = roles[1:] if roles[:1] == "s" else roles
        return roles == "" or body and body == "ua" * (len(body) // 2)

    def go(i, cost, audit, out):
        nonlocal best
        if best is not None and cost > best[0]:
            return
        for n in range(3):
            for inserted in itertools.product("ua", repeat=n):
                now = out + [(ROLES[r], "") for r in inserted]
                paid, marks = cost + 3 * n, audit + "I" * n
                if i == len(turns):
                    if ok("".join(r[:1] or " " for r, _ in now)) and (best is None or (paid, marks) < best[:2]):
                        best = paid, marks, now
                    continue
                role, text = turns[i]
                go(i + 1, paid + 4, marks + "D", now)
                if faults[i] not in ("blank", "duplicate"):
                    more = 3 * (faults[i] == "truncated")
                    go(i + 1, paid + more, marks + "K", now + [(role, text)])
                    for new in ROLES.values():
                        go(i + 1, paid + more + 3, marks + "R", now + [(new, text)])

    go(0, 0, "", [])
    return best


def made_up(rng, n):
    return [(rng.choice(["user", "assistant", "assistant", "user", "system", ""]), rng.choice(["Yes.", "No!", "cut", " ", f"Line {rng.randint(0, 9)}?"]))
            for _ in range(n)]


@pytest.mark.parametrize("block_bits", [1, 12])
def test_equals_brute_force(spark, rng, monkeypatch, block_bits):
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", block_bits)
    talks = {i: made_up(rng, rng.randint(1, 4)) for i in range(60)}
    rows = [(i, t, role, text, "x") for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    repaired, report = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string"))
    lines = {}
    for r in repaired.orderBy("conv_id", "place", "part").collect():
        lines.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    found = {r["conv_id"]: r for r in report.collect()}
    assert found.keys() == talks.keys()
    for i, turns in talks.items():
        cost, audit, out = brute(turns)
        faults, r = faults_of(turns), found[i]
        assert (r["cost"], r["audit"], lines.get(i, [])) == (cost, audit, out), turns
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert [r["blank"], r["duplicate"], r["truncated"], r["gaps"]] == [*(faults.count(f) for f in ("blank", "duplicate", "truncated")), 0]
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_one_long_conversation_takes_many_blocks(spark, rng, monkeypatch):
    """The edits do not depend on where the blocks are cut."""
    turns = made_up(rng, 900)
    ways = [(c + CLOSING[s][0], steps + CLOSING[s][1]) for s, c, steps in
            ((p["exit"], p["cost"], p["steps"]) for p in paths([(r[:1], f) for (r, _), f in zip(turns, faults_of(turns))], [START]))]
    cost, steps = min(ways)
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", 4)
    _, report = repair_conversations(spark.createDataFrame([(1, 2 * t, *turn) for t, turn in enumerate(turns)], "conv_id long, turn int, role string, text string"))
    r = report.first()
    assert (r["cost"], r["audit"], r["gaps"]) == (cost, steps.replace("u", "").replace("a", ""), 899)


def test_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (2, 5, "user", " \t"), (None, 1, "user", "Hi."), (None, 2, "assistant", "Yes.")]
    repaired, report = repair_conversations(spark.createDataFrame(rows, schema))
    found = {r["conv_id"]: r.asDict() for r in report.collect()}
    assert found[1] | {"repaired_sha256": 0} == dict(conv_id=1, gaps=0, blank=1, duplicate=0, truncated=0, illegal=1, cost=7, audit="DKI", repaired_sha256=0)
    assert (found[2]["audit"], found[2]["repaired_sha256"]) == ("D", EMPTY)
    assert (found[None]["audit"], found[None]["cost"]) == ("KK", 0)
    _, report = repair_conversations(spark.createDataFrame([], schema))
    assert report.count() == 0


def test_equal_hashes_are_verified(monkeypatch):
    """Every sequence gets the same hash, so only the verification tells them apart."""
    monkeypatch.setattr(Trails, "mix", staticmethod(lambda value, step: 0))
    trails, nodes = Trails(), {}
    for steps in itertools.product("DKI", repeat=4):
        node = 0
        for step in steps:
            node = trails.add(node, step)
        nodes[steps] = node
    for a, b in itertools.combinations(nodes, 2):
        assert trails.before(nodes[a], nodes[b]) == (a < b)
