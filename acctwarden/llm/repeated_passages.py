"""Removal of passages that an earlier document holds already, by hashes of fixed-length strings.

Every byte covered by a ``LENGTH``-byte string that also starts in a document
with a smaller id is removed.  Texts are packed in id order into chunks, and
suffixes are compared by their first ``LENGTH`` bytes:

1. A difference cover samples positions so that any two equal strings hold a
   pair of sampled positions at the same offset.  Sampled suffixes are ranked
   first; a suffix without a repeated sample near its start is unique and need
   not be sorted.
2. The remaining suffixes fall into buckets, which are sorted one at a time
   within a task and a share of the buckets in each pass, so that neither
   memory nor shuffle files ever hold all suffixes.

Equal suffixes of a chunk travel once, so a passage that very many documents
share costs one entry for each chunk.  Sort keys are 64-bit hashes of the
compared bytes.

Null texts count as empty, and texts under ``LENGTH`` bytes stay whole.  A null
id comes after all others.  Rows with the same id do not remove each other's
passages; copies under another id go from the larger id.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwarden.llm.common import discard, partitions, read, stored

LENGTH = 50
#: A perfect difference cover: every difference modulo 31 occurs between two of these residues.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Length of the sampled strings, which fit into any repeated string whatever their offset.
SAMPLE = LENGTH - PERIOD + 1
CHUNK_BYTES = 1 << 20
#: Text bytes for each bucket of suffixes.
BUCKET_BYTES = 16 << 20
PASSES = 2
#: Positions hashed together, few enough to stay in the processor's cache.
STRIDE = 1 << 16
BASE = 0x9E3779B97F4A7C15
LAST_ID = (1 << 63) - 1


def power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 1 << 64))


def hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of the ``length`` bytes from each position; the last ones reach beyond the end."""
    out = np.empty(len(data), dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(length, dtype=np.uint8)])
    for start in range(0, len(data), STRIDE):
        n = min(STRIDE, len(data) - start)
        part = padded[start:start + n + length].astype(np.uint64) + np.uint64(1)
        total, done, size, rest = None, 0, 1, length
        while rest:  # pieces of doubling size, joined where the length has a binary one
            if rest & 1:
                piece = part[done:done + n]
                total = piece.copy() if total is None else total * power(size) + piece
                done += size
            rest >>= 1
            if rest:
                part = part[:-size] * power(size) + part[size:]
                size *= 2
        total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        out[start:start + n] = total ^ (total >> np.uint64(32))
    return out


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks (first, ids, lengths, data) from sorted documents; rows of one id stay together."""
    ids: list[int] = []
    texts: list[bytes] = []
    size = 0

    def chunk() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[0]], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
             pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([b"".join(texts)], pa.binary())],
            ["first", "ids", "lengths", "data"])

    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            if size >= CHUNK_BYTES and key != ids[-1]:
                yield chunk()
                ids, texts, size = [], [], 0
            ids.append(key)
            texts.append(text)
            size += len(text)
    if ids:
        yield chunk()


class Texts:
    """One chunk: its bytes, and for each position the text's number and end."""

    def __init__(self, row: dict):
        self.ids = np.asarray(row["ids"], dtype=np.int64)
        self.lengths = np.asarray(row["lengths"], dtype=np.int64)
        self.data = np.frombuffer(row["data"], dtype=np.uint8)
        self.text = np.repeat(np.arange(len(self.ids)), self.lengths)
        self.ends = np.cumsum(self.lengths)

    def inside(self, at: np.ndarray, length: int) -> np.ndarray:
        return at[at + length <= self.ends[self.text[at]]]

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(0, len(self.data), PERIOD)
        at = (starts[:, None] + np.array(COVER)).ravel()
        at = self.inside(at[at < len(self.data)], SAMPLE)
        return at, hashes(self.data, SAMPLE)[at]

    def suffixes(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose next ``PERIOD`` positions hold one of ``near``, and their hashes."""
        edge = np.zeros(len(self.data) + 1, dtype=np.int32)
        np.add.at(edge, np.maximum(near - PERIOD + 1, 0), 1)
        np.add.at(edge, near + 1, -1)
        at = self.inside(np.flatnonzero(np.cumsum(edge[:-1]) > 0), LENGTH)
        return at, hashes(self.data, LENGTH)[at]


def asked(chunk: int, keys: np.ndarray, buckets: int, first: int, last: int, kind: type) -> pa.RecordBatch:
    """Sorted distinct ``keys`` cut into buckets by range, from bucket ``first`` to before ``last``."""
    names = [b for b in range(first, last)]
    cuts = np.searchsorted(keys, np.array([min((b << 64) // buckets, (1 << 64) - 1) for b in [*names, last]], dtype=np.uint64))
    if last == buckets:
        cuts[-1] = len(keys)
    sent = [(b, keys[i:j].astype(kind).tobytes()) for b, i, j in zip(names, cuts, cuts[1:]) if j > i]
    return pa.RecordBatch.from_arrays([pa.array([b for b, _ in sent], pa.int32()), pa.array([chunk] * len(sent), pa.int64()),
                                       pa.array([k for _, k in sent], pa.binary())], ["bucket", "chunk", "keys"])


def answering(kind: type, earlier: bool) -> Callable[[pa.Table], pa.Table]:
    """Sort one bucket: which keys of each chunk another chunk holds too, or one that comes before it."""
    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        parts = [np.frombuffer(k.as_buffer(), dtype=kind) for k in table.column("keys")]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        again = np.concatenate([[False], ranked[1:] == ranked[:-1]])
        if not earlier:
            again[:-1] |= again[1:]
        seen = np.empty(len(keys), dtype=bool)
        seen[order] = again
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        bits = [np.packbits(x).tobytes() for x in np.split(seen, cuts)]
        sizes = pa.array([len(p) for p in parts], pa.int64())
        return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "size": sizes, "seen": pa.array(bits, pa.binary())})
    return answer


ANSWER = "chunk long, bucket int, size long, seen binary"


def with_answers(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each chunk with its answers in bucket order."""
    of = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "size", "seen"))).alias("answers"))
    return chunks.join(of, "chunk", "left")


def seen_keys(answers: list[dict] | None) -> np.ndarray:
    parts = [np.unpackbits(np.frombuffer(a["seen"], dtype=np.uint8), count=a["size"]) for a in answers or []]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, dtype=bool)


def packed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(LAST_ID)).alias("key"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    ordered = rows.repartitionByRange(partitions(docs.sparkSession), "key").sortWithinPartitions("key", "text")
    chunks = stored(ordered.mapInArrow(packed, "first long, ids array<long>, lengths array<long>, data binary"))
    # Chunks hold ranges of ids that do not overlap, so the first id names a chunk and orders it.
    return chunks.withColumnRenamed("first", "chunk")


def repeated_suffixes(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The chunks' candidate positions and, for their distinct suffixes, whether an earlier chunk holds them."""
    size = chunks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = max(partitions(chunks.sparkSession), math.ceil(size / BUCKET_BYTES))

    def ask_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield asked(row["chunk"], np.unique(Texts(row).samples()[1]), buckets, 0, buckets, np.uint32)

    sent = chunks.mapInArrow(ask_samples, "bucket int, chunk long, keys binary")
    ranks = stored(sent.groupBy("bucket").applyInArrow(answering(np.uint32, False), ANSWER))

    def near_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the repeated samples' positions."""
        for batch in batches:
            for row in batch.to_pylist():
                at, keys = Texts(row).samples()
                _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
                near = at[(seen_keys(row["answers"]) | (counts > 1))[inverse]] if len(at) else at
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c]], t) for c, t in (("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("data", pa.binary()))]
                    + [pa.array([near.astype(np.uint32).tobytes()], pa.binary())], ["chunk", "ids", "lengths", "data", "near"])

    marked = stored(with_answers(chunks, ranks).mapInArrow(
        near_samples, "chunk long, ids array<long>, lengths array<long>, data binary, near binary"))

    discard(chunks)  # the marked chunks hold the same texts

    def ask_suffixes(first: int, last: int) -> Callable:
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    keys = Texts(row).suffixes(np.frombuffer(row["near"], dtype=np.uint32).astype(np.int64))[1]
                    low, high = [np.uint64(min((b << 64) // buckets, (1 << 64) - 1)) for b in (first, last)]
                    keys = keys[(keys >= low) & ((keys < high) | (last == buckets))]
                    yield asked(row["chunk"], np.unique(keys), buckets, first, last, np.uint64)
        return ask

    found = None
    for n in range(PASSES):
        sent = marked.mapInArrow(ask_suffixes(n * buckets // PASSES, (n + 1) * buckets // PASSES), "bucket int, chunk long, keys binary")
        one = stored(sent.groupBy("bucket").applyInArrow(answering(np.uint64, True), ANSWER))
        found = one if found is None else found.unionByName(one)
    return marked, found


def removed_bytes(row: dict) -> tuple[Texts, np.ndarray]:
    """A chunk and the mask of the bytes that earlier documents hold."""
    texts = Texts(row)
    at, keys = texts.suffixes(np.frombuffer(row["near"], dtype=np.uint32).astype(np.int64))
    edge = np.zeros(len(texts.data) + 1, dtype=np.int32)
    if len(at):
        _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        owner = texts.ids[texts.text[at]]
        gone = at[seen_keys(row["answers"])[inverse] | (owner > owner[first][inverse])]
        np.add.at(edge, gone, 1)
        np.add.at(edge, gone + LENGTH, -1)
    return texts, np.cumsum(edge[:-1]) > 0


def whole_characters(data: np.ndarray, gone: np.ndarray) -> bytes:
    """The characters of UTF-8 ``data`` that keep all their bytes."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    hit = np.logical_or.reduceat(gone, starts)
    return data[~np.repeat(hit, np.diff(starts, append=len(data)))].tobytes()


def cut_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", characters: bool = False) -> DataFrame:
    """For each row of ``docs``: its key, what it loses and what it keeps.

    ``n_bytes``, ``n_removed`` and ``n_spans`` count bytes and removed runs,
    ``kept`` holds the remaining bytes.  With ``characters`` it leaves out every
    character that loses a byte, and ``digest`` is the MD5 of the text as it was.
    """
    marked, found = repeated_suffixes(packed_texts(docs, key, text))
    kinds = {key: pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary(), "digest": pa.binary()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                texts, gone = removed_bytes(row)
                out = []
                for name, n, end in zip(texts.ids.tolist(), texts.lengths.tolist(), texts.ends.tolist()):
                    mask, data = gone[end - n:end], texts.data[end - n:end]
                    spans = int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum())
                    kept = data.tobytes() if not spans else whole_characters(data, mask) if characters else data[~mask].tobytes()
                    out.append((None if name == LAST_ID else name, n, int(mask.sum()), spans, kept, hashlib.md5(data).digest() if characters else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds.values())], list(kinds))

    return with_answers(marked, found).mapInArrow(
        cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary, digest binary")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with shortened texts; ``n_chars``, if there, is counted anew.

    A text that earlier documents hold completely stays as an empty one.
    """
    cut = (cut_documents(docs, characters=True).select(F.col("doc_id").alias("cut_id"), "digest", F.col("kept").cast("string").alias("clean"))
           .dropDuplicates(["cut_id", "digest"]))  # equal rows lose the same
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")  # keeps the columns apart
    rest = docs.select(others, "doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("cut_digest"))
    joined = rest.join(cut, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("cut_digest") == F.col("digest")))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema["n_chars"].dataType if "n_chars" in docs.columns else "long")}
    return joined.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to earlier ones, and the digest of what it keeps."""
    return cut_documents(read(spark, root, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept", "digest")
