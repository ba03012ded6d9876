"""Document quality by attention over passages, learned from labels of whole documents.

A label says that a document is good or poor, not which part of it.  Every text is
cut into passages.  Each passage is described by how kinds of characters follow each
other and by how much its words repeat, encoded by a small network, and given a
weight by gated attention (a tanh branch multiplied by a sigmoid one, softmax over the
document).  The weighted mean of the encodings is scored.  All layers are learned
together from the document labels.

The model is fitted on a sample of labelled documents bounded by ``FIT_ROWS``.  They
are dealt to ``WORKERS`` groups that train side by side; after each round their
weights are averaged, so only weights reach the driver.  Scoring reads every whole
text where it lies, without a shuffle, a few thousand passages at a time.

A null or empty text counts as one empty passage.  Labels with a null id or mark are
left out; a document with conflicting labels counts as poor.  With no good or no poor
label the score is the same for all: the share of good labels, or 0.5 without labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from acctwarden.llm.common import read, stored

#: At most about this many labelled documents are used for fitting.
FIT_ROWS = 20_000
WORKERS = 8
ROUNDS = 6
#: Passes over its documents that a group makes in a round.
EPOCHS = 5
DOCUMENTS_PER_STEP = 32
RATE = 0.01
THRESHOLD = 0.3
#: Length of a passage in bytes.
PASSAGE = 1_024
#: Passages described together.
TOGETHER = 2_048

#: Characters told apart; the others are lower-case letters, other ASCII signs and bytes outside ASCII.
KINDS = [" \t", "\n\r\x0b\x0c", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "!?", "|", "#$%&*", "'\"()[]{}<>", "-_", "/:;=@\\"]
KIND = np.full(256, len(KINDS), dtype=np.int64)
KIND[128:] = len(KINDS) + 1
KIND[ord("a"):ord("z") + 1] = len(KINDS) + 2
for _kind, _signs in enumerate(KINDS):
    KIND[list(_signs.encode())] = _kind
K = len(KINDS) + 3
WORD_FEATURES = 6
FEATURES = K * K + WORD_FEATURES
ENCODED, GATES = 24, 12
SHAPES = {"encode": (FEATURES, ENCODED), "encode_bias": (ENCODED,), "value": (ENCODED, GATES), "gate": (ENCODED, GATES),
          "attend": (GATES,), "score": (ENCODED,), "score_bias": (1,)}


def described(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One line of features for each passage; passages follow each other in ``data``."""
    count, sizes = len(starts), ends - starts
    text = data[starts[0]:ends[-1]]
    out = np.zeros((count, FEATURES), dtype=np.float32)
    out[:, -1] = np.log1p(sizes) / np.log(PASSAGE)
    if not len(text):
        return out
    kind, owner = KIND[text], np.repeat(np.arange(count), sizes)
    inner = owner[1:] == owner[:-1]
    pairs = ((owner[:-1] * K + kind[:-1]) * K + kind[1:])[inner]
    out[:, :K * K] = np.sqrt(np.bincount(pairs, minlength=count * K * K).reshape(count, -1) / np.maximum(sizes - 1, 1)[:, None])

    letter = kind > 1
    begins = letter.copy()
    begins[1:] &= ~(letter[:-1] & inner)
    first = np.flatnonzero(begins)
    if len(first):
        length = np.add.reduceat(letter.astype(np.int64), first)
        place = np.arange(len(text)) - first[np.maximum(np.cumsum(begins) - 1, 0)]
        factor = np.random.default_rng(5).integers(1, 1 << 62, 64, dtype=np.uint64)
        word = np.add.reduceat(np.where(letter, (text.astype(np.uint64) + np.uint64(1)) * factor[place % 64], np.uint64(0)), first)
        of = owner[first]
        words = np.maximum(np.bincount(of, minlength=count), 1)
        again = (word[1:] == word[:-1]) & (of[1:] == of[:-1])
        order = np.lexsort((word, of))
        word, sorted_of = word[order], of[order]
        new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (sorted_of[1:] != sorted_of[:-1])]))
        most = np.zeros(count)
        np.maximum.at(most, sorted_of[new], np.diff([*new, len(word)]))
        out[:, K * K] = np.bincount(sorted_of[new], minlength=count) / words
        out[:, K * K + 1] = most / words
        out[:, K * K + 2] = np.bincount(of[1:][again], minlength=count) / words
        out[:, K * K + 3] = np.bincount(of, weights=length, minlength=count) / words / 10
        out[:, K * K + 4] = np.log1p(words) / 5
    return out


def passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document number, features) of the passages of all texts, a bounded number at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    sizes = np.diff(offsets)
    number = np.maximum(-(-sizes // PASSAGE), 1)
    document = np.repeat(np.arange(len(texts)), number)
    starts = offsets[document] + (np.arange(len(document)) - np.repeat(np.cumsum(number) - number, number)) * PASSAGE
    ends = np.minimum(starts + PASSAGE, offsets[document + 1])
    for at in range(0, len(document), TOGETHER):
        part = slice(at, at + TOGETHER)
        yield document[part], described(data, starts[part], ends[part])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class Attention:
    """The network; ``weights`` holds its layers by name."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def fresh(cls, seed: int = 3) -> Attention:
        rng = np.random.default_rng(seed)
        return cls({name: rng.normal(size=shape) / np.sqrt(shape[0]) if len(shape) > 1 or name == "attend" else np.zeros(shape)
                    for name, shape in SHAPES.items()})

    @classmethod
    def of(cls, flat: np.ndarray) -> Attention:
        cuts = np.cumsum([np.prod(s) for s in SHAPES.values()])[:-1]
        return cls({name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(np.asarray(flat), cuts))})

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights[name].ravel() for name in SHAPES])

    def encoded(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encodings, both branches of the gate, and the attention before the softmax."""
        w = self.weights
        h = np.tanh(features @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(h @ w["value"]), sigmoid(h @ w["gate"])
        return h, value, gate, (value * gate) @ w["attend"]

    def gradient(self, features: np.ndarray, first: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss; the passages of a document start at ``first``."""
        w, number = self.weights, np.diff([*first, len(features)])
        spread = lambda per_document: np.repeat(per_document, number, axis=0)
        h, value, gate, raw = self.encoded(features)
        share = np.exp(raw - spread(np.maximum.reduceat(raw, first)))
        share /= spread(np.add.reduceat(share, first))
        bag = np.add.reduceat(share[:, None] * h, first)
        miss = (sigmoid(bag @ w["score"] + w["score_bias"]) - good) / len(good)
        d_bag = spread(miss[:, None] * w["score"])
        d_share = (d_bag * h).sum(axis=1)
        d_raw = share * (d_share - spread(np.add.reduceat(share * d_share, first)))
        d_both = d_raw[:, None] * w["attend"]
        d_value, d_gate = d_both * gate * (1 - value ** 2), d_both * value * gate * (1 - gate)
        d_h = (share[:, None] * d_bag + d_value @ w["value"].T + d_gate @ w["gate"].T) * (1 - h ** 2)
        return {"encode": features.T @ d_h, "encode_bias": d_h.sum(axis=0), "value": h.T @ d_value, "gate": h.T @ d_gate,
                "attend": (value * gate).T @ d_raw, "score": bag.T @ miss, "score_bias": miss.sum(keepdims=True)}

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text; the softmax is built up over the slices of its passages."""
        top = np.full(len(texts), -np.inf)
        total, bag = np.zeros(len(texts)), np.zeros((len(texts), ENCODED))
        for document, features in passages(texts):
            h, _, _, raw = self.encoded(features)
            before = top.copy()
            np.maximum.at(top, document, raw)
            seen = total > 0
            fade = np.exp(before[seen] - top[seen])
            total[seen] *= fade
            bag[seen] *= fade[:, None]
            share = np.exp(raw - top[document])
            np.add.at(total, document, share)
            np.add.at(bag, document, share[:, None] * h)
        return sigmoid(bag / total[:, None] @ self.weights["score"] + self.weights["score_bias"])


def trained(model: Attention, features: np.ndarray, number: np.ndarray, good: np.ndarray, seed: int) -> Attention:
    """``EPOCHS`` passes of gradient steps with adapted rates over documents of ``number`` passages each."""
    rng, starts = np.random.default_rng(seed), np.cumsum(number) - number
    flat, mean, square, step = model.flat(), 0.0, 0.0, 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(good))
        for at in range(0, len(order), DOCUMENTS_PER_STEP):
            some = order[at:at + DOCUMENTS_PER_STEP]
            rows = np.concatenate([np.arange(starts[d], starts[d] + number[d]) for d in some])
            slope = Attention(Attention.of(flat).gradient(features[rows], np.cumsum(number[some]) - number[some], good[some])).flat()
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            flat = flat - RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return Attention.of(flat)


def fit(labelled: DataFrame, rows: int = FIT_ROWS, rounds: int = ROUNDS) -> Attention | float:
    """A model fitted on ``labelled`` (doc_id, text, good), or the only score that one class of labels supports."""
    n = labelled.count()
    lot = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) / 1e6
    group = F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(WORKERS))
    drawn = stored(labelled.where(lot < rows / max(n, rows)).withColumn("group", group))
    share = drawn.agg(F.avg("good")).first()[0]
    if share in (None, 0.0, 1.0):
        return 0.5 if share is None else share
    model = Attention.fresh()
    for turn in range(rounds):
        start = model.flat()

        def train(table: pa.Table) -> pa.Table:
            table = table.sort_by("doc_id")
            parts = list(passages(table.column("text").combine_chunks()))
            number = np.bincount(np.concatenate([d for d, _ in parts]), minlength=table.num_rows)
            done = trained(Attention.of(start), np.concatenate([f for _, f in parts]), number, table.column("good").to_numpy(), turn)
            return pa.table({"n": [table.num_rows], "weights": [done.flat()]})

        found = drawn.groupBy("group").applyInArrow(train, "n long, weights array<double>").orderBy("n", "weights").collect()
        model = Attention.of(np.average([r["weights"] for r in found], axis=0, weights=[r["n"] for r in found]))
    return model


def scored(docs: DataFrame, model: Attention | float) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``score`` from 0 to 1."""
    rest = [f for f in docs.schema if f.name not in ("text", "score")]
    if isinstance(model, float):
        return docs.select(*(f.name for f in rest), F.lit(model).alias("score"))
    flat = model.flat()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = Attention.of(flat)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(ready.scores(batch.column("text")))],
                                             [*(f.name for f in rest), "score"])

    return docs.mapInArrow(score, StructType([*rest, StructField("score", DoubleType())]))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, good) of the documents that have a label."""
    marks = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("double").alias("good"))
    return docs.select("doc_id", "text").join(marks, "doc_id")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model that never sees the labels of held-out ones."""
    held = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = fit(labelled_documents(docs.where(~held), read(spark, root, "labels")))
    return scored(docs, model).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
