"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  The cheapest edits that lead there are found by a dynamic
program over the turns: keep one, give it the other role, delete it, or insert an
empty one.  Its sequences of edits share their beginnings as linked nodes.  Each
node knows its ancestors 1, 2, 4, ... steps up and a rolling hash of the whole
sequence, so that two equally cheap sequences are compared by searching for the
longest beginning they share; what the hashes call equal is then verified.

Turns are put in order once and cut into blocks of ``BLOCK`` rows, whatever
conversation they belong to.  Each block is solved for every state a conversation
may enter it in, and the blocks of a conversation are joined afterwards.  A
conversation of any length is thus spread over many tasks, and only its edits, a
byte or two for each turn, meet in one.

Turns are ordered by number, missing numbers first, then by role and text.  A null
role or text counts as an empty one, and an empty role fits nowhere.  A null ``conv_id`` is a conversation of its
own.  Columns other than conv_id, turn, role and text are not read.  An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acctwarden.llm.common import SPACE, partitions, stored

BLOCK_BITS = 12
#: Turns that one task solves together.
BLOCK = 1 << BLOCK_BITS
#: Conversations that are handed on together.
TOGETHER = 200
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: What the repaired conversation ends with so far.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: Inserted turns that complete a conversation, and their cost.
CLOSING = {START: (0, ""), SYSTEM: (2 * INSERT, "IuIa"), USER: (INSERT, "Ia"), ASSISTANT: (0, "")}
#: Steps are D (delete), K (keep), and I (insert) or R (new role) with the initial of the role.
STEP = "[DK]|[IR][ua]"
#: The steps of one turn: insertions before it, its own, and at the end those after it.
STEPS_OF_TURN = "(?:I[ua])*(?:[DK]|R[ua])(?:(?:I[ua])+$)?"


class Trails:
    """Sequences of steps as nodes linked to the step before; node 0 is the empty one."""

    def __init__(self) -> None:
        self.step, self.depth, self.hash = [""], [0], [0]
        self.up: list[list[int]] = [[]]  # ancestors 1, 2, 4, ... steps up

    def add(self, node: int, step: str) -> int:
        up = [node]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        self.up.append(up)
        self.step.append(step)
        self.depth.append(self.depth[node] + 1)
        self.hash.append(self.mix(self.hash[node], step))
        return len(self.step) - 1

    @staticmethod
    def mix(value: int, step: str) -> int:
        return (value * 1_000_003 + int.from_bytes(step.encode(), "big")) % ((1 << 61) - 1)

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the steps up to ``a`` sort before those up to ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        differ = None
        if self.hash[x] != self.hash[y]:
            for j in reversed(range(len(self.up[x]))):
                if j < len(self.up[x]) and self.hash[self.up[x][j]] != self.hash[self.up[y][j]]:
                    x, y = self.up[x][j], self.up[y][j]
            differ = x, y
            x, y = self.up[x][0], self.up[y][0]
        while x != y:  # equal hashes; usually the same node
            if self.step[x] != self.step[y]:
                differ = x, y
            x, y = self.up[x][0], self.up[y][0]
        return self.step[differ[0]] < self.step[differ[1]] if differ else self.depth[a] < self.depth[b]

    def text(self, node: int) -> str:
        steps = []
        while node:
            steps.append(self.step[node])
            node = self.up[node][0]
        return "".join(reversed(steps))


def wanted(state: int) -> str:
    """The role that an inserted turn or a new role must have after ``state``."""
    return "a" if state == USER else "u"


@lru_cache(maxsize=None)
def moves(initial: str, fault: str) -> dict[int, list[tuple[int, int, tuple[str, ...]]]]:
    """For each state after a turn the (state before, cost, steps) that lead there at the least cost."""
    best: dict[tuple[int, int], tuple[int, tuple[str, ...]]] = {}
    for source in STATES:
        state, steps, cost = source, (), 0
        for _ in range(3):  # after two insertions the roles repeat
            options = [(state, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                role = wanted(state)
                options.append((FOLLOWS[role, state], REROLE + extra, "R" + role))
                if (initial, state) in FOLLOWS:
                    options.append((FOLLOWS[initial, state], extra, "K"))
            for target, more, step in options:
                found = cost + more, (*steps, step)
                best[source, target] = min(best.get((source, target), found), found)
            role = wanted(state)
            state, steps, cost = FOLLOWS[role, state], (*steps, "I" + role), cost + INSERT
    return {t: [(s, *best[s, t]) for s in STATES if (s, t) in best] for t in STATES}


def paths(turns: list[tuple[str, str]], entries: Iterable[int]) -> list[dict]:
    """The cheapest steps through (initial, fault) pairs from each entry state to each exit state.

    Equally cheap ones are settled by the order of their steps.
    """
    found = []
    for entry in entries:
        trails = Trails()
        reached = {entry: (0, 0)}
        for initial, fault in turns:
            after = {}
            for target, ways in moves(initial, fault).items():
                costs = [(reached[s][0] + cost, reached[s][1], steps) for s, cost, steps in ways if s in reached]
                if not costs:
                    continue
                least = min(c[0] for c in costs)
                winner = None
                for cost, node, steps in costs:
                    if cost == least:
                        for step in steps:
                            node = trails.add(node, step)
                        if winner is None or trails.before(node, winner):
                            winner = node
                after[target] = least, winner
            reached = after
        found += [{"entry": entry, "exit": state, "cost": cost, "steps": trails.text(node)} for state, (cost, node) in reached.items()]
    return found


FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ", ".join(f"{name} long" for name in ("gaps", *FAULTS, "illegal", "cost"))
PART = ("block long, first_place long, low long, high long, numbers long, blank long, duplicate long, truncated long, illegal long, "
        "first_role string, last_role string, paths array<struct<entry:int,exit:int,cost:long,steps:string>>")


def legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def parts_of_block(table: pa.Table) -> list[dict]:
    """One row for each conversation that has turns in a block."""
    table = table.sort_by("place")
    keys, numbers, roles, faults = (table.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))
    places = table.column("place")
    cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        known = [n for n in numbers[a:b] if n is not None]
        rows.append({
            "conv_id": keys[a], "block": places[a].as_py() >> BLOCK_BITS, "first_place": places[a].as_py(),
            "low": min(known, default=None), "high": max(known, default=None), "numbers": len(set(known)),
            **{name: faults[a:b].count(name) for name in FAULTS},
            "illegal": sum(not legal(x, y) for x, y in zip(roles[a:b], roles[a + 1:b])),
            "first_role": roles[a], "last_role": roles[b - 1],
            # Only the first conversation of a block may have begun in an earlier one.
            "paths": paths(list(zip(roles[a:b], faults[a:b])), STATES if a == 0 else (START,)),
        })
    return rows


class Chain(NamedTuple):
    """Steps through several blocks, linked from the last to the first."""

    before: Chain | None
    steps: str

    def sorts_before(self, other: Chain) -> bool:
        """Compare with the steps through the same blocks; the earliest difference decides."""
        a, b, least = self, other, False
        while a is not b:
            if a.steps != b.steps:
                least = a.steps < b.steps
            a, b = a.before, b.before
        return least


def joined(parts: list[dict]) -> dict:
    """The report of one conversation from its parts in order."""
    reached: dict[int, tuple[int, Chain | None]] = {START: (0, None)}
    illegal, numbers, high = 0, 0, None
    for before, part in zip([None, *parts], parts):
        after: dict[int, tuple[int, Chain]] = {}
        for path in part["paths"]:
            if path["entry"] in reached:
                cost, chain = reached[path["entry"]]
                cost, chain = cost + path["cost"], Chain(chain, path["steps"])
                held = after.get(path["exit"])
                if held is None or cost < held[0] or cost == held[0] and chain.sorts_before(held[1]):
                    after[path["exit"]] = cost, chain
        reached = after
        illegal += part["illegal"] + (before is not None and not legal(before["last_role"], part["first_role"]))
        numbers += part["numbers"] - (high is not None and high == part["low"])
        high = part["high"] if part["high"] is not None else high
    best = None
    for state, (cost, chain) in reached.items():
        more, steps = CLOSING[state]
        ended = cost + more, Chain(chain.before, chain.steps + steps)
        if best is None or ended[0] < best[0] or ended[0] == best[0] and ended[1].sorts_before(best[1]):
            best = ended
    cost, chain = best
    steps = []
    while chain is not None:
        steps.append(chain.steps)
        chain = chain.before
    low = min((p["low"] for p in parts if p["low"] is not None), default=None)
    return {"gaps": 0 if high is None else high - low + 1 - numbers, **{name: sum(p[name] for p in parts) for name in FAULTS},
            "illegal": illegal, "cost": cost,
            "edits": [{"first_place": p["first_place"], "steps": s} for p, s in zip(parts, reversed(steps), strict=True)]}


def placed(turns: DataFrame) -> DataFrame:
    """The turns with ``place``, a number that rises along every conversation.

    The partitions are ranges of the whole order, so a long conversation takes several of them.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long"), text("role"), text("text"))
    order = ["conv_id", "turn", "role"]
    ranged = rows.repartitionByRange(partitions(turns.sparkSession), *order, F.left("text", F.lit(64)))
    return stored(ranged.sortWithinPartitions(*order, "text").withColumn("place", F.monotonically_increasing_id()))


def with_faults(turns: DataFrame) -> DataFrame:
    """(place, conv_id, turn, initial, fault) of placed turns; the first fault of a turn counts."""
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = turns.select("place", "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), same.alias("same"), end.alias("end"))
    first = rows.where("end != ''").groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("end").isin(*".!?"), "truncated").otherwise("")
    return rows.join(first, "place", "left").select("place", "conv_id", "turn", "initial", fault.alias("fault"))


def reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of placed turns: its faults, the cost and the steps of its repair."""
    key = StructType([turns.schema["conv_id"]])
    typed = lambda ddl: StructType([*key, *StructType.fromDDL(ddl)])
    part, report = typed(PART), typed(f"{COUNTS}, edits array<struct<first_place:long,steps:string>>")
    part_arrow, report_arrow = to_arrow_schema(part), to_arrow_schema(report)

    def solve(block: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(parts_of_block(block), schema=part_arrow)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in batch.to_pylist())
        talks = ({"conv_id": key, **joined(list(group))} for key, group in groupby(parts, key=lambda row: row["conv_id"]))
        while some := list(islice(talks, TOGETHER)):
            yield pa.RecordBatch.from_pylist(some, schema=report_arrow)

    blocks = with_faults(turns).withColumn("block", F.shiftright("place", BLOCK_BITS)).groupBy("block").applyInArrow(solve, part)
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(join, report)


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, place, part, edit, role, text) of the turns that the repair leaves or inserts, in order of place and part."""
    edits = (found.select(F.explode("edits").alias("e"))
             .select(F.col("e.first_place"), F.posexplode(F.regexp_extract_all("e.steps", F.lit(STEPS_OF_TURN), F.lit(0))).alias("n", "steps"))
             .select((F.col("first_place") + F.col("n")).alias("place"), "steps"))
    rows = turns.join(edits, "place").select("*", F.posexplode(F.regexp_extract_all("steps", F.lit(STEP), F.lit(0))).alias("part", "step"))
    edit, role = F.left("step", F.lit(1)), F.right("step", F.lit(1))
    return rows.where("step != 'D'").select(
        "conv_id", "place", "part", edit.alias("edit"),
        F.when(edit == "K", F.col("role")).when(role == "u", "user").otherwise("assistant").alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))


def text_hashes(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, taken turn by turn without holding the conversation."""
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("repaired_sha256 string")])
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if sha is None or conversation != key:
                    if sha is not None:
                        done.append({"conv_id": key, "repaired_sha256": sha.hexdigest()})
                    key, sha = conversation, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(line.encode())
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if sha is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": key, "repaired_sha256": sha.hexdigest()}], schema=arrow)

    lines = turns.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line").mapInArrow(digest, schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report of each conversation.

    The report counts missing turn numbers (``gaps``), faults and neighbours whose
    roles do not follow each other (``illegal``), and holds the cost of the repair,
    its edits as one initial each (``audit``: Keep, Rerole, Delete, Insert) and the
    hash of the repaired text.
    """
    rows = placed(turns)
    found = stored(reports(rows))
    repaired = repaired_turns(rows, found)
    audit = F.regexp_replace(F.array_join("edits.steps", ""), "[ua]", "")
    empty = hashlib.sha256().hexdigest()
    hashes = text_hashes(repaired).withColumnRenamed("conv_id", "hashed")
    report = (found.join(hashes, F.col("conv_id").eqNullSafe(F.col("hashed")), "left")
              .select("conv_id", "gaps", *FAULTS, "illegal", "cost", audit.alias("audit"), F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256")))
    return repaired, report
