"""Near-duplicate documents: an n-gram Jaccard self-join by chosen paths.

A text is the set of its five-word shingles.  Each run starts with all sets in
one bucket and splits buckets recursively: a set follows every shingle whose
hash, drawn anew for each bucket, falls below ``1 / (similarity * set size)``,
so about one shared shingle carries a similar pair down, and texts that share
only a common passage soon part.  Small buckets are compared by brute force.
Runs repeat until a pair at the threshold is found with the target recall.

Buckets that no split makes small, such as thousands of slightly edited
copies, are compared in blocks of bounded size.  A bucket passes on a spanning
set of its links, not all pairs; a last exact comparison within each class
counts every text's links.  Equal texts are compared once.

Null texts count as empty; empty texts are copies of each other.  A text under
five words has one shingle.  Null ids are kept; a class is named after its
smallest id.  Repeated rows are copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwarden.llm.common import discard, read, runs, stored, stored_by
from acctwarden.llm.components import components
from acctwarden.llm.fingerprints import with_shingles

SIMILARITY = 0.8
RECALL = 0.99
#: Buckets of up to this many texts are compared at once.
SMALL = 64
#: Splits after which a bucket is compared as it is.
DEPTH = 3
#: Texts in one block of a large bucket.
BLOCK = 1_000


def runs_needed(recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met in some bucket with probability ``recall``."""
    survives = 1.0
    for _ in range(depth):  # on average one shared shingle is chosen in each bucket
        survives = 1.0 - math.exp(-survives)
    return math.ceil(math.log(1.0 - recall) / math.log(1.0 - survives))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def split(tries: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each set and depth, the buckets that it would leave (path) and those that it would move on to (next).

    These follow from the set alone, so texts are read once however deep buckets are split.
    """
    starts = np.arange(1, tries + 1, dtype=np.uint64)

    def moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [([], [], [0]) for _ in range(DEPTH)]
            for shingles in batch.column("shingles"):
                tokens, at = shingles.values.to_numpy().view(np.uint64), starts
                rate = 1.0 / (SIMILARITY * max(len(tokens), 1))
                for left, reached, ends in found:
                    drawn = mixed(tokens[None, :] ^ mixed(at)[:, None])
                    row, column = np.nonzero(drawn < np.uint64(min(rate, 1.0) * (2 ** 64 - 2048)))
                    left.append(at[row])
                    at = mixed(drawn[row, column])
                    reached.append(at)
                    ends.append(ends[-1] + len(at))
            if batch.num_rows:
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(x).view(np.int64)) for x in (left, reached)], ["path", "next"])) for left, reached, ends in found]
                yield pa.RecordBatch.from_arrays([batch.column("key"), *lists], ["key", *(f"moves{d}" for d in range(1, DEPTH + 1))])
    return moves


def similar(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Which sets of two tables have the Jaccard similarity asked for, as a matrix."""
    sets = [x.values.to_numpy() for t in (left, right) for x in t.column("shingles")]
    sizes = np.array([len(s) for s in sets])
    n = left.num_rows
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    counts = np.bincount(codes)
    shared = counts[codes] > 1
    codes, owner = np.unique(codes[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    both = np.zeros((n, right.num_rows), dtype=np.float32)
    width = 4096
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, [start, start + width])
        grid = np.zeros((len(sets), width), dtype=np.float32)
        grid[owner[a:b], codes[a:b] - start] = 1
        both += grid[:n] @ grid[n:].T
    return both >= SIMILARITY * (sizes[:n, None] + sizes[None, n:] - both) - 1e-3


def spanning_links(left: pa.Table, right: pa.Table) -> pa.Table:
    """Links that connect what is similar between two blocks: each text and the smallest it is tied to."""
    a, b = [t.column("key").to_pylist() for t in (left, right)]
    if not a or not b:
        return pa.table({"a": pa.array([], pa.binary()), "b": pa.array([], pa.binary())})
    near = similar(left, right)
    names = sorted({*a, *b})
    place = {k: i for i, k in enumerate(names)}
    rows, columns = np.array([place[k] for k in a]), np.array([place[k] for k in b])
    root = np.arange(len(names))
    while True:
        before = root.copy()
        low = np.where(near, root[columns][None, :], len(names)).min(axis=1)
        np.minimum.at(root, rows, low)
        low = np.where(near, root[rows][:, None], len(names)).min(axis=0)
        np.minimum.at(root, columns, low)
        if (root == before).all():
            break
    linked = np.flatnonzero(root != np.arange(len(names)))
    return pa.table({"a": pa.array([names[i] for i in linked], pa.binary()), "b": pa.array([names[root[i]] for i in linked], pa.binary())})


def link_counts(left: pa.Table, right: pa.Table) -> pa.Table:
    """How many texts of the right block each text of the left one is similar to, itself left out."""
    if not left.num_rows or not right.num_rows:
        return pa.table({"key": pa.array([], pa.binary()), "links": pa.array([], pa.int64())})
    own = np.isin(left.column("key").to_pylist(), right.column("key").to_pylist())
    return pa.table({"key": left.column("key"), "links": pa.array(similar(left, right).sum(axis=1) - own, pa.int64())})


def compared(members: DataFrame, sets: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str, mirrored: bool) -> DataFrame:
    """Run ``work`` on each group of ``members`` (group, key, size), large groups by pairs of blocks.

    ``mirrored`` compares each pair of blocks from both sides.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "pair"):
            left, right = (table.filter(pc.equal(table.column("mine"), table.column(c))) for c in ("i", "j"))
            yield from work(left, right).to_batches()
            if mirrored and table.column("i")[0] != table.column("j")[0]:
                yield from work(right, left).to_batches()

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (members.withColumn("blocks", blocks).withColumn("mine", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")).join(sets, "key")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"i": F.least("mine", "other"), "j": F.greatest("mine", "other")}))
    return (placed.select(F.concat_ws(" ", F.hex("group"), "i", "j").alias("pair"), "mine", "i", "j", "key", "shingles")
            .repartition("pair").sortWithinPartitions("pair").mapInArrow(each, schema))


def text_key(text: str = "text"):
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def text_sets(texts: DataFrame) -> DataFrame:
    """(key, shingles) for (key, text)."""
    return with_shingles(texts, "text", "all").select("key", F.array_distinct("all").alias("shingles"))


def still_open(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``members`` of groups that hold texts of more than one known class."""
    roots = members.join(nodes.select(F.col("node").alias("key"), "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = roots.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return members.join(groups.select("group"), "group", "left_semi")


def similar_texts(docs: DataFrame) -> DataFrame:
    """(key, root, links) of the texts that have a similar one; ``docs`` holds text.

    A third of the buckets is compared first.  As runs gather the same texts again,
    most other buckets then hold texts of one class only and need no comparison.
    """
    texts = docs.select(text_key().alias("key"), "text")
    move = "array<struct<path:long,next:long>>"
    moves = stored(text_sets(texts).mapInArrow(split(runs_needed(RECALL, DEPTH)), ", ".join(["key binary", *(f"moves{d} {move}" for d in range(1, DEPTH + 1))])))
    steps = [moves]
    found = large = None
    for depth in range(1, DEPTH + 1):
        now = moves.select("key", F.inline(f"moves{depth}"))
        rows = stored((now if large is None else now.join(large, "path")).select("key", F.col("next").alias("path")).distinct())
        buckets = stored(rows.groupBy("path").agg(F.count(F.lit(1)).alias("size"),
                                                  F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("who")).where("size > 1"))
        steps += [rows, buckets]
        is_large = F.col("size") > (SMALL if depth < DEPTH else float("inf"))
        large = buckets.where(is_large).select("path")
        # Runs often gather the same texts again: one bucket of each kind is enough.
        ready = buckets.where(~is_large).groupBy("size", "who").agg(F.min("path").alias("path")).select("path", "size")
        members = rows.join(ready, "path").select(F.col("path").alias("group"), "key", "size")
        found = members if found is None else found.unionByName(members)
    found = stored(found)
    discard(steps)
    sets = stored_by(text_sets(texts.join(found.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])), "key")
    early = F.pmod(F.xxhash64("group"), F.lit(3)) == 0
    first = components(compared(found.where(early), sets, spanning_links, "a binary, b binary", False))
    rest = stored(still_open(found.where(~early), first))
    links = compared(rest, sets, spanning_links, "a binary, b binary", False)
    nodes = components(links.unionByName(first.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    discard([found, rest, first])
    sizes = nodes.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    classes = nodes.join(sizes, "root").select(F.col("root").alias("group"), F.col("node").alias("key"), "size")
    counts = compared(classes, sets, link_counts, "key binary, links long", True).groupBy("key").agg(F.sum("links").alias("links"))
    done = stored(nodes.select(F.col("node").alias("key"), "root").join(counts, "key"))
    discard([nodes, sets])
    return done


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, key, class_id, class_key, links and class_size.

    ``class_id`` is the smallest id among the documents tied together by copies
    and links, ``class_key`` the smallest key under that id, ``links`` the number of different texts at least as similar as
    asked, ``class_size`` the number of documents.
    """
    ids = stored(docs.select("doc_id", text_key().alias("key")))
    near = similar_texts(docs)
    ids = ids.join(near, "key", "left").withColumn("class", F.coalesce("root", "key")).drop("root")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))  # a null id comes last
    named = ids.groupBy("class").agg(first.alias("first"), F.count(F.lit(1)).alias("class_size"))
    return ids.join(named, "class").select("doc_id", "key", F.col("first.doc_id").alias("class_id"), F.col("first.key").alias("class_key"), F.coalesce("links", F.lit(0)).alias("links"), "class_size")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class and number of similar texts of every document."""
    return duplicate_classes(read(spark, root, "documents")).drop("key", "class_key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id."""
    kept = duplicate_classes(docs).select(F.col("class_id").alias("kept_id"), F.col("class_key").alias("kept_key")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_key"))  # keeps the columns apart
    # The same id may stand beside the same text several times: one row stays.
    return (keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")))
            .dropDuplicates(["kept_id", "kept_key"]).select("row.*"))
