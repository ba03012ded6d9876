"""Token-id files: texts encoded by a tokenizer and packed by a static range asymmetric numeral system.

A token file is a folder of two Parquet tables.  ``table`` holds the shared
frequency of every id.  ``blocks`` holds the ids of about ``BLOCK_IDS`` each, in
document order, compressed with that table.  A block decodes on its own: its ids
are dealt to many interleaved coder states that share one stream of words.
Checkpoints keep these states, so a reader can start in the middle of a block,
and each stretch between two of them has a checksum.

Each document ends with ``END``; null and empty texts consist of it alone.
A special token's name in a text becomes that token, as the tokenizer has it.
Documents lie in ascending order of their key, null keys first, and equal keys in
the order of their texts' hashes.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctwarden.llm.common import discard, partitions, read, spans, stored
from acctwarden.sources.sinks import work_dir, write_table

END = 0
BLOCK_IDS = 1 << 18
#: Coder states of a full block, and the ids that each takes between two checkpoints.
LANES, STRETCH = 1_024, 64
#: Frequencies add up to 2 ** BITS.  A state stays at or above LOW and moves out 32 bits at a time.
BITS, LOW, WORD = 20, np.uint64(1 << 31), np.uint64(32)
#: A Python worker keeps this many encoded words, and as many older ones.
KEPT_WORDS = 150_000
#: Documents that a worker encodes at once.
TOGETHER = 1_000
#: A tokenizer cuts before white space and signs that follow a word, so the parts between encode on their own.
GAP, SIGN, LETTER = 1, 2, 3
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[list(b" \n")] = GAP
KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = SIGN
KINDS[[c for c in range(128) if chr(c).isalpha()]] = LETTER
OTHER_SPACE = re.compile(r"[^\S \n]")
#: One word in the eyes of a byte-level tokenizer, and the signs in it that such a tokenizer spells in another way.
WORD_PART = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
RESPELLED = " ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


# ---------------------------------------------------------------- the coder

class Frequencies:
    """The shared table: for each id its frequency and the start of its range, and the id of every slot."""

    def __init__(self, counts: np.ndarray):
        seen = np.flatnonzero(counts)
        share = counts[seen] / counts.sum()
        kept = np.maximum(1, np.floor(share * ((1 << BITS) - len(seen)))).astype(np.int64)
        kept[np.argmax(kept)] += (1 << BITS) - kept.sum()
        self.of = np.zeros(len(counts), dtype=np.uint64)
        self.of[seen] = kept
        self.start = np.concatenate([[0], np.cumsum(self.of)[:-1]]).astype(np.uint64)
        self.slots = np.repeat(seen, kept).astype(np.int32)


def compress(ids: np.ndarray, table: Frequencies) -> dict:
    """One block: its words, its checkpoints (states and place in the words) and a checksum for each stretch."""
    lanes = max(1, min(LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    grid = np.concatenate([ids, np.full(steps * lanes - len(ids), ids[-1])]).reshape(steps, lanes)
    state = np.full(lanes, LOW)
    words, states, places = [], [], []
    for step in range(steps - 1, -1, -1):
        often = table.of[grid[step]]
        full = state >= often << np.uint64(63 - BITS)
        words.append(state[full].astype(np.uint32))
        state[full] >>= WORD
        times = state // often
        state = (times << np.uint64(BITS)) + (state - times * often) + table.start[grid[step]]
        if step % STRETCH == 0:
            states.append(state.copy())
            places.append(len(words))
    words.reverse()
    before = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    return {"size": len(ids), "lanes": lanes, "words": np.concatenate(words).tobytes(), "states": np.concatenate(states[::-1]).tobytes(),
            "places": [int(before[steps - p]) for p in reversed(places)],
            "checks": [zlib.crc32(grid[a:a + STRETCH].astype("<u4").tobytes()) for a in range(0, steps, STRETCH)]}


def decompress(block: dict, table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to before ``last`` of a block, read from the checkpoint before them on."""
    last, lanes = block["size"] if last is None else last, block["lanes"]
    words, states = np.frombuffer(block["words"], dtype=np.uint32), np.frombuffer(block["states"], dtype=np.uint64).reshape(-1, lanes)
    steps, size = -(-block["size"] // lanes), STRETCH * lanes
    out = []
    for n in range(first // size, -(-last // size)):
        state, at = states[n].copy(), block["places"][n]
        grid = np.empty((min(STRETCH, steps - n * STRETCH), lanes), dtype=np.int32)
        for row in grid:
            slot = state & np.uint64((1 << BITS) - 1)
            row[:] = table.slots[slot]
            state = table.of[row] * (state >> np.uint64(BITS)) + slot - table.start[row]
            low = np.flatnonzero(state < LOW)
            state[low] = state[low] << WORD | words[at:at + len(low)]
            at += len(low)
        if zlib.crc32(grid.astype("<u4").tobytes()) != block["checks"][n]:
            raise ValueError(f"damaged token block: stretch {n} does not match its checksum")
        out.append(grid.ravel())
    skipped = first // size * size
    return np.concatenate(out)[first - skipped:last - skipped] if out else np.zeros(0, dtype=np.int32)


# ------------------------------------------------------------- the tokenizer

def part_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the parts of texts begin; ``data`` holds the texts' bytes and ``starts`` where each text begins."""
    kinds = KINDS[data]
    before, now = kinds[:-1], kinds[1:]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[1:-1] = (now == GAP) & (before != GAP)
    signs = np.flatnonzero((now == SIGN) & ((before == LETTER) | (before == 0))) + 1
    # Letters from À to ÿ take two bytes, the first of which is 0xC3; the signs × and ÷ stand among them.
    accented = (data[signs - 2] == 0xC3) & (data[signs - 1] >= 0x80) & (data[signs - 1] != 0x97) & (data[signs - 1] != 0xB7)
    first[signs[(kinds[signs - 1] == LETTER) | accented & (signs > 1)]] = True
    first[starts] = True
    return np.flatnonzero(first[:-1])


class Encoder(dict):
    """The 32-bit ids of parts of texts, encoded when first asked for.

    Once full, the parts become the older ones.  Those asked for again return, so common words stay.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        cut = self.tokenizer.pre_tokenizer
        by_bytes = isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and self.tokenizer.normalizer is None
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        #: How the model spells the signs of a word; None where words need the whole tokenizer.
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in RESPELLED}) if by_bytes else None
        self.space = spell(" ")[0][0]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            ids = self.word(part) if self.spelling else self.plain(part)
        if len(part) <= 100:  # longer ones are unlikely to come again
            self[part] = ids
        return ids

    def word(self, part: str) -> bytes:
        """The ids of one word straight from the tokenizer's model, as there is nothing to cut; other parts take the whole way."""
        letters = part[1:] if part[0] == " " else part
        if letters.isascii() and letters.isalpha():  # only the space is spelled in another way
            part = letters if letters is part else self.space + letters
        elif WORD_PART.fullmatch(part):
            part = part.translate(self.spelling)
        elif part[0] == "\n" and part[1:].isascii() and part[1:].isalpha():  # one newline is cut from the word after it
            return self["\n"] + self.word(part[1:])
        else:
            return self.plain(part)
        return array("i", [token.id for token in self.model.tokenize(part)]).tobytes()

    def plain(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, for which every different part of them is looked up once.

        A text with a special token's name goes to the tokenizer whole.
        """
        if len(self) > KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        whole = {i: self.plain(t) for i, t in enumerate(texts) if t and (OTHER_SPACE.search(t) or any(name in t for name in self.special))}
        raw = [b"" if i in whole or not t else t.encode() for i, t in enumerate(texts)]
        data, ends = b"".join(raw), np.cumsum([0, *map(len, raw)])
        if not data:
            return [whole.get(i, b"") for i in range(len(texts))]
        cuts = np.append(part_starts(np.frombuffer(data, dtype=np.uint8), ends), len(data))
        parts = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        known, codes = [self[part] for part in parts.dictionary.to_numpy(zero_copy_only=False)], parts.indices.to_numpy()
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        begins, size = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        ids = np.frombuffer(b"".join(known), dtype=np.int32)[spans(begins, size)]
        places = np.append(0, np.cumsum(size))[np.searchsorted(cuts, ends)].tolist()
        return [whole[i] if i in whole else ids[a:b].tobytes() for i, (a, b) in enumerate(zip(places, places[1:]))]

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]


@functools.cache
def encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


# ------------------------------------------------------------------ the files

BLOCK = "part int, before long, keys array<long>, lengths array<long>"
PACKED = "size long, lanes int, words binary, states binary, places array<long>, checks array<long>"


def gathered(tokenizer_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode sorted documents and gather their ids into blocks; ``before`` counts the ids before a block in its part."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        keys, found, size = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()), "keys": pa.array([keys], pa.list_(pa.int64())),
                "lengths": pa.array([[len(f) // 4 for f in found]], pa.list_(pa.int64())),
                "ids": pa.array([b"".join(found)], pa.binary())})

        for some in (batch.slice(at, TOGETHER) for batch in batches for at in range(0, batch.num_rows, TOGETHER)):
            for key, ids in zip(some.column("key").to_pylist(), encoder(tokenizer_file).encode_all(some.column("text").to_pylist())):
                keys.append(key)
                found.append(ids + np.int32(END).tobytes())
                size += len(found[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    before += size
                    keys, found, size = [], [], 0
        if keys:
            yield block()
    return gather


def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's number of each id."""
    total = np.zeros(1, dtype=np.int64)
    for ids in (x for batch in batches for x in batch.column("ids")):
        now = np.bincount(np.frombuffer(ids.as_buffer(), dtype=np.int32), minlength=len(total))
        now[:len(total)] += total
        total = now
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"id": pa.array(seen, pa.int32()), "n": pa.array(total[seen], pa.int64())})


def frequencies(table: DataFrame) -> Frequencies:
    """The shared table from its rows (id, n), one for each id of the vocabulary in use."""
    rows = table.toArrow()
    counts = np.zeros((max(rows.column("id").to_pylist(), default=0)) + 1, dtype=np.int64)
    counts[rows.column("id").to_numpy()] = rows.column("n").to_numpy()
    return Frequencies(counts) if counts.any() else Frequencies(np.ones(1, dtype=np.int64))


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the token file of ``docs`` to the folder ``path``; every executor needs the tokenizer at the same path."""
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange(partitions(spark), "key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    blocks = stored(ordered.mapInArrow(gathered(tokenizer_file), f"{BLOCK}, ids binary"))
    write_table(blocks.select("ids").mapInArrow(count_ids, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")), f"{path}/table")
    shared = spark.sparkContext.broadcast(frequencies(spark.read.parquet(f"{path}/table")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"size": pa.int64(), "lanes": pa.int32(), "words": pa.binary(), "states": pa.binary(), "places": pa.list_(pa.int64()), "checks": pa.list_(pa.int64())}
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1)
                packed = compress(np.frombuffer(row.column("ids")[0].as_buffer(), dtype=np.int32), shared.value)
                yield pa.RecordBatch.from_arrays([*(row.column(c) for c in ("part", "before", "keys", "lengths")), *(pa.array([packed[c]], t) for c, t in kinds.items())],
                                                 ["part", "before", "keys", "lengths", *kinds])

    write_table(blocks.mapInArrow(pack, f"{BLOCK}, {PACKED}"), f"{path}/blocks")
    discard(blocks)


def read_blocks(spark: SparkSession, path: str, turn: Callable[[np.ndarray, np.ndarray], pa.Array], kind: str) -> DataFrame:
    """(key, start, n, value) of each document of a token file; ``value`` is what ``turn`` makes of a block.

    ``turn`` takes the block's ids and where its documents begin, with the end of
    the last one, and returns one value of the SQL type ``kind`` for each document.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    shared = spark.sparkContext.broadcast(frequencies(spark.read.parquet(f"{path}/table")))
    # One row for each part of the file: the ordering window sees no documents.
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + F.col("size")).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                block = batch.slice(n, 1).to_pylist()[0]
                offsets = np.concatenate([[0], np.cumsum(block["lengths"])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["keys"], pa.int64()), pa.array(offsets[:-1] + block["start"] + block["before"], pa.int64()),
                     pa.array(block["lengths"], pa.int64()), turn(decompress(block, shared.value), offsets)], ["key", "start", "n", "value"])

    return blocks.join(F.broadcast(starts), "part").mapInArrow(unpack, f"key long, start long, n long, value {kind}")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, ids) of each document of a token file; ``start`` counts the ids of all documents before it."""
    lists = lambda ids, offsets: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
    return read_blocks(spark, path, lists, "array<int>").select("key", "start", F.col("value").alias("ids"))


def checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The checksum of each document's ids as little-endian unsigned 32-bit integers."""
    data = memoryview(ids.astype("<u4").tobytes())
    return pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.int64())


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token file and report each one's place, length and checksum as read back."""
    path = f"{work_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_blocks(spark, path, checksums, "long").withColumnsRenamed({"key": "doc_id", "n": "n_tokens", "value": "ids_crc32"})
