"""Language-model scores from a weighted backoff automaton over characters.

Texts are read as lower-case words.  Three kinds of arcs lead through a word.  One
leaves from the state of the word before and is weighted by how often the two
followed each other in training texts.  The next ignores that word and is weighted
by the word's share of all training words.  The last spells the word out, byte by
byte, up to an end mark.  Where several ways exist, each choice counts half, so the
probabilities of all texts add up to at most one.

While spelling, every context of up to ``ORDER - 1`` symbols of a word is a state.
A state's own n-grams are its arcs, with discounted probabilities; its failure arc
leads to the context without the first symbol and carries the probability left over.
The last symbols read determine the state.  A word is spelled alike wherever it
stands, so a chunk of texts spells each distinct word once.

N-grams, words and word pairs are counted over all training texts and none is
dropped: their tables grow with the corpus and stay distributed.  Each chunk of texts
asks for the weights and counts of its distinct n-grams, words and pairs only.  Word
pairs are told apart by 48-bit hashes.  An n-gram's bucket goes by its inner symbols,
so the bucket holds all that follows two of its contexts, the whole one and the one
without the first symbol.  N-grams of ``LENGTHS`` thus cover all contexts but those of
one symbol and none, whose 256 x 256 chances every task gets.

Beside the model's score stands that of an add-one word model over the same counts.
Null texts count as empty: they hold the end mark alone.  Rows with a null id are
training rows.  Without training texts all symbols are equally likely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwarden.llm.common import discard, partitions, read, setting, stored

ORDER = 6
DISCOUNT = 0.6
#: Lengths of the n-grams that chunks ask for.
LENGTHS = (ORDER, ORDER - 2)
END = 10
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
#: Chunks take megabytes each, so Spark reads them and Python gets them one at a time.
ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_READ_AT_ONCE = "spark.sql.parquet.columnarReaderBatchSize"
#: Texts reach Python by the megabyte, however long they are.
BYTES_AT_ONCE = "spark.sql.execution.arrow.maxBytesPerBatch"


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of normalized texts, each closed by the end mark, with the counts of neighbouring symbols in training texts."""
    ids, held, texts, size = [], [], [], 0

    def chunk() -> pa.RecordBatch:
        learned = np.frombuffer(b"\n" + b"".join(t for t, h in zip(texts, held) if not h).replace(b" ", b"\n"), dtype=np.uint8).astype(np.int64)
        counts = np.bincount(learned[:-1] << 8 | learned[1:])
        both = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.bool_())),
                                           pa.array([b"".join(texts)], pa.binary()), pa.array([both], pa.list_(pa.int64())),
                                           pa.array([counts[both]], pa.list_(pa.int64()))], ["ids", "held", "data", "both", "n"])

    for batch in batches:
        for i, h, text in zip(*(batch.column(c).to_pylist() for c in ("id", "held", "text"))):
            texts.append(b" ".join((text or "").encode().lower().split()) + b"\n")
            ids.append(i)
            held.append(h)
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield chunk()
                ids, held, texts, size = [], [], [], 0
    if ids:
        yield chunk()


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def squeezed(values: np.ndarray) -> bytes:
    """``values`` compressed, with their bytes of equal weight side by side."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def unsqueezed(data: bytes, dtype: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8]), np.dtype(dtype).itemsize
    planes = pa.decompress(data[8:], size * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, size).T).view(dtype).ravel()


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values and the place of each value among them."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def in_buckets(bucket: np.ndarray, buckets: int, within: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The order by bucket, then by the distinct values ``within``, and the place of each value in it."""
    bucket = bucket.astype(np.min_scalar_type(buckets))  # numpy sorts short numbers in linear time
    if within is None:
        order = np.argsort(bucket, kind="stable")
    else:
        order = np.argsort(within)
        order = order[np.argsort(bucket[order], kind="stable")]
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return order, places


# ------------------------------------------------------------------ words

class Words(NamedTuple):
    """The words of a chunk.  Distinct words and pairs stand in the order of their buckets."""

    words: list[bytes]
    counts: np.ndarray  # of each distinct word in training texts
    cuts: np.ndarray  # where each bucket begins among the words
    at: np.ndarray  # place of each word of the text among the distinct ones
    pairs: np.ndarray  # hash of each distinct word and its predecessor
    pair_counts: np.ndarray
    pair_cuts: np.ndarray
    pair_at: np.ndarray
    end: int  # place of the end mark, which also precedes the first word of a text
    blank: int  # training texts without words


def chunk_words(data: bytes, held: list[bool], buckets: int) -> Words:
    # Each text ends with a mark and no two spaces meet, so only empty texts and the last mark leave empty words.
    text = pc.split_pattern(pa.array([data.replace(b"\n", b" \n ")], pa.binary()), b" ").flatten()
    coded = text.filter(pc.greater(pc.binary_length(text), 0)).dictionary_encode()
    found = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), b" ")[0].as_py().split(b" ")
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    order, moved = in_buckets(codes % buckets, buckets)
    words, codes, at = [found[i] for i in order], codes[order], moved[coded.indices.to_numpy()]
    end = words.index(b"\n")
    closed = np.flatnonzero(at == end)
    learned = ~np.repeat(np.array(held, dtype=bool), np.diff(closed, prepend=-1))

    pairs, pair_at = distinct(codes[np.concatenate([[end], at[:-1]])] * np.uint64(0x9E3779B97F4A7C15) + codes[at] >> np.uint64(16))
    order, moved = in_buckets(pairs % buckets, buckets, pairs)  # sorted hashes take less room
    pairs, pair_at = pairs[order], moved[pair_at]
    cuts = [np.searchsorted(c % buckets, np.arange(buckets + 1)) for c in (codes, pairs)]
    del text, coded
    pa.default_memory_pool().release_unused()  # splitting took many times the chunk's size
    return Words(words, np.bincount(at[learned], minlength=len(words)), cuts[0], at,
                 pairs, np.bincount(pair_at[learned], minlength=len(pairs)), cuts[1], pair_at, end,
                 int(np.count_nonzero(learned[closed] & (np.diff(closed, prepend=-1) == 1))))


def column_arrays(table: pa.Table, name: str, dtype: type) -> list[np.ndarray]:
    return [unsqueezed(v.as_py(), dtype) for v in table.column(name)]


def answered(table: pa.Table) -> pa.Table:
    """Sum one bucket's counts and send each chunk those of its words and pairs, and the weights of its n-grams."""
    totals: dict[bytes, int] = {}
    sent = [(w.as_py().split(b" ") if len(c) else [], c) for w, c in zip(table.column("words"), column_arrays(table, "counts", np.int64))]
    for words, counts in sent:
        for word, n in zip(words, counts.tolist()):
            totals[word] = totals.get(word, 0) + n
    answers = [squeezed(np.fromiter(map(totals.__getitem__, words), dtype=np.int64, count=len(words))) for words, _ in sent]
    pairs = column_arrays(table, "pairs", np.uint64)
    _, at = distinct(np.concatenate(pairs))
    sums = np.bincount(at, weights=np.concatenate(column_arrays(table, "pair_counts", np.int32))).astype(np.float32)[at]
    of_pairs = [squeezed(x) for x in np.split(sums, np.cumsum([len(p) for p in pairs])[:-1])]
    grams, gram_counts = table.column("grams").to_pylist(), table.column("gram_counts").to_pylist()
    weights = [arc_weights([unsqueezed(g[k], np.int64) for g in grams], [unsqueezed(n[k], np.int32) for n in gram_counts], length)
               for k, length in enumerate(LENGTHS)]
    size = table.num_rows
    return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "counts": pa.array(answers, pa.binary()),
                     "pair_counts": pa.array(of_pairs, pa.binary()),
                     "weights": pa.array([[squeezed(x) for own_left in of for x in own_left] for of in zip(*weights)], pa.list_(pa.binary())),
                     "known": pa.array([sum(n > 0 for n in totals.values())] * size, pa.int64()),
                     "total": pa.array([sum(totals.values())] * size, pa.int64())})


# -------------------------------------------------------------- automaton

class Grams(NamedTuple):
    """The distinct n-grams of one length in a chunk, in the order of their buckets."""

    codes: np.ndarray  # the symbols, the last one in the lowest bits
    counts: np.ndarray  # in training texts
    cuts: np.ndarray  # where each bucket begins
    at: np.ndarray  # place of the n-gram at each symbol, or at each n-gram of the length before


def last_symbols(data: bytes) -> np.ndarray:
    """The ``ORDER`` symbols up to each place.  End marks stand before a text, whatever the chunk holds there."""
    raw = np.frombuffer(data, dtype=np.uint8)
    padded = np.concatenate([np.full(ORDER - 1, END, dtype=np.uint8), raw])
    codes = np.zeros(len(raw), dtype=np.int64)
    for k in range(ORDER):
        codes <<= 8
        codes |= padded[k:k + len(raw)]
    ends = np.flatnonzero(raw == END)
    begins = np.concatenate([[0], ends[:-1] + 1])
    marks = int.from_bytes(bytes([END]) * ORDER)
    for k in range(ORDER - 1):
        own = (1 << 8 * (k + 1)) - 1
        at = begins[begins + k <= ends] + k
        codes[at] = codes[at] & own | marks & ~own
    return codes


def spelled(w: Words) -> tuple[bytes, np.ndarray]:
    """The distinct words, each closed by the end mark, and where each begins.  The end mark's own entry is an empty word."""
    data = b"\n".join([*w.words[:w.end], b"", *w.words[w.end + 1:]]) + b"\n"
    return data, np.concatenate([[0], np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == END)[:-1] + 1])


def chunk_grams(w: Words, buckets: int) -> list[Grams]:
    """The n-grams of each of ``LENGTHS`` in the distinct words, counted as often as training texts hold the words."""
    data, begins = spelled(w)
    often = w.counts.copy()
    often[w.end] = w.blank
    codes, at = distinct(last_symbols(data))
    counts = np.bincount(at, np.repeat(often, np.diff(begins, append=len(data))), minlength=len(codes)).astype(np.int64)
    out: list[Grams] = []
    for length in LENGTHS:
        if out:
            codes, at = distinct(out[-1].codes & ((1 << 8 * length) - 1))
            counts = np.bincount(at, out[-1].counts, minlength=len(codes)).astype(np.int64)
        inner = (codes >> 8 & ((1 << 8 * (length - 2)) - 1)).astype(np.uint64)
        bucket = ((inner * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order, moved = in_buckets(bucket, buckets, codes)
        out.append(Grams(codes[order], counts[order], np.searchsorted(bucket[order], np.arange(buckets + 1)), moved[at]))
    return out


def arcs(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For distinct n-grams, the weight of the arc and that of the failure arc of its state."""
    states, state = distinct(codes >> 8)
    total = np.bincount(state, counts, minlength=len(states))
    kinds = np.bincount(state, counts > 0, minlength=len(states))
    # A context that training texts do not hold passes everything on.
    fail = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[state], fail[state]


def arc_weights(codes: list[np.ndarray], counts: list[np.ndarray], length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each chunk's n-grams, the probability by their two longest contexts and what these leave to shorter ones."""
    grams, at = distinct(np.concatenate(codes))
    n = np.bincount(at, np.concatenate(counts), minlength=len(grams))
    own, left = arcs(grams, n)
    short, place = distinct(grams & ((1 << 8 * (length - 1)) - 1))
    short_own, short_left = arcs(short, np.bincount(place, n, minlength=len(short)))
    own, left = own + left * short_own[place], left * short_left[place]
    cuts = np.cumsum([len(c) for c in codes])[:-1]
    return list(zip(*(np.split(x.astype(np.float32)[at], cuts) for x in (own, left))))


def symbol_chances(chunks: DataFrame) -> np.ndarray:
    """The probability of each symbol after each other one, by contexts of one symbol and none."""
    seen = (chunks.select(F.explode(F.arrays_zip("both", "n")).alias("x")).groupBy(F.col("x.both").alias("both"))
            .agg(F.sum("x.n").alias("n")).collect())
    counts = np.zeros(1 << 16)
    counts[[r["both"] for r in seen]] = [r["n"] for r in seen]
    own, left = arcs(np.arange(1 << 16), counts)
    single = counts.reshape(256, 256).sum(axis=0) + 0.5
    return own + left * np.tile(single / single.sum(), 256)


def traverse(grams: list[Grams], weights: list[tuple[np.ndarray, np.ndarray]], chances: np.ndarray) -> np.ndarray:
    """The log probability of each symbol of the spelled words after those before it."""
    chance = chances[grams[-1].codes & 0xFFFF]
    for of, (own, left) in zip(grams[:0:-1], weights[:0:-1]):
        chance = (own + left * chance)[of.at]
    own, left = weights[0]
    return np.log(own + left * chance)[grams[0].at]


def way_scores(spellings: np.ndarray, shares: np.ndarray, follows: np.ndarray, stops: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The log10 probability of each text, whose words begin at ``starts``.

    For each word, ``spellings`` holds the log probability of its spelling, ``shares``
    its share of the training words, ``follows`` its share of the words that followed
    its predecessor there (not a number where that one is unknown), and ``stops`` the
    probability that the text ends or goes on after it, as it does.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        word = np.logaddexp(spellings, np.log(shares)) - math.log(2)
        after = np.logaddexp(word, np.log(follows)) - math.log(2)
    return np.add.reduceat(np.where(np.isnan(follows), word, after) + np.log(stops), starts) / math.log(10)


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores for ``docs`` (id, held, text) by models of the rows that are not held out."""
    spark = docs.sparkSession
    with setting(spark, BYTES_AT_ONCE, "1m"), setting(spark, ROWS_READ_AT_ONCE, "64"):
        chunks = stored(docs.select("id", "held", "text").mapInArrow(
            packed, "ids array<long>, held array<boolean>, data binary, both array<long>, n array<long>").withColumn("chunk", F.monotonically_increasing_id()))
    size = chunks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = max(partitions(spark), math.ceil(size / BUCKET_BYTES))
    chances = spark.sparkContext.broadcast(symbol_chances(chunks))

    def questions(row: dict) -> pa.RecordBatch:
        w = chunk_words(row["data"], row["held"], buckets)
        grams = chunk_grams(w, buckets)
        cuts = np.stack([w.cuts, w.pair_cuts, *(g.cuts for g in grams)])
        sent = [(b, *map(slice, cuts[:, b], cuts[:, b + 1])) for b in np.flatnonzero((np.diff(cuts) > 0).any(axis=0)).tolist()]
        return pa.RecordBatch.from_arrays(
            [pa.array([b for b, *_ in sent], pa.int32()), pa.array([row["chunk"]] * len(sent), pa.int64()),
             pa.array([b" ".join(w.words[x]) for _, x, *_ in sent], pa.binary()), pa.array([squeezed(w.counts[x]) for _, x, *_ in sent], pa.binary()),
             pa.array([squeezed(w.pairs[y]) for _, _, y, *_ in sent], pa.binary()),
             pa.array([squeezed(w.pair_counts[y].astype(np.int32)) for _, _, y, *_ in sent], pa.binary()),
             pa.array([[squeezed(g.codes[z]) for g, z in zip(grams, of)] for _, _, _, *of in sent], pa.list_(pa.binary())),
             pa.array([[squeezed(g.counts[z].astype(np.int32)) for g, z in zip(grams, of)] for _, _, _, *of in sent], pa.list_(pa.binary()))],
            ["bucket", "chunk", "words", "counts", "pairs", "pair_counts", "grams", "gram_counts"])

    asked = (chunks.select("chunk", "held", "data")
             .mapInArrow(lambda batches: map(questions, rows_of(batches)),
                         "bucket int, chunk long, words binary, counts binary, pairs binary, pair_counts binary, "
                         "grams array<binary>, gram_counts array<binary>")
             .groupBy("bucket").applyInArrow(answered, "chunk long, bucket int, counts binary, pair_counts binary, weights array<binary>, known long, total long"))
    with setting(spark, ROWS_AT_ONCE, "1"), setting(spark, ROWS_READ_AT_ONCE, "1"):
        answers = stored(asked)
    sums = answers.groupBy("bucket").agg(F.max("known").alias("known"), F.max("total").alias("total")).agg(F.sum("known"), F.sum("total")).first()
    known, total = sums[0] or 0, sums[1] or 0

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        held = chunk.column("held").combine_chunks().flatten()
        w = chunk_words(chunk.column("data")[0].as_py(), held.to_pylist(), buckets)
        answers = answers.sort_by("bucket")
        counts = np.concatenate(column_arrays(answers, "counts", np.int64))
        pairs = np.concatenate(column_arrays(answers, "pair_counts", np.float32))
        closes = w.at == w.end
        begins = np.concatenate([[True], closes[:-1]])
        starts = np.flatnonzero(begins)
        base = np.log10((counts + 1) / (total + known + 1))
        # An end mark belongs to the word before it; only an empty text is a mark by itself, which no word arc spans.
        read = ~closes | begins
        words = max(1, total - counts[w.end])
        before = counts[np.concatenate([[w.end], w.at[:-1]])]
        share = np.where(closes, 0.0, counts[w.at] / words)[read]
        follows = np.where(before > 0, np.where(closes, 0.0, pairs[w.pair_at]) / np.maximum(before, 1), np.nan)[read]
        grams = chunk_grams(w, buckets)
        weights = [[np.concatenate([unsqueezed(a[2 * k + i].as_py(), np.float32) for a in answers.column("weights")]) for i in (0, 1)]
                   for k in range(len(LENGTHS))]
        spellings = np.add.reduceat(traverse(grams, weights, chances.value), spelled(w)[1])[w.at][read]
        ends = (counts[w.end] + 0.5) / (max(words, counts[w.end]) + 1)
        # After a word, the next token tells whether the text ends; an empty text has nothing to end.
        stops = np.where(closes, 1.0, np.where(np.append(closes[1:], True), ends, 1 - ends))[read]
        scores = way_scores(spellings, share, follows, stops, np.flatnonzero(begins[read]))
        return pa.Table.from_arrays(
            [chunk.column("ids").combine_chunks().flatten(), held, pa.array(np.diff(starts, append=len(w.at)), pa.int64()),
             pa.array(np.add.reduceat((counts[w.at] > 0).astype(np.int64), starts), pa.int64()), pa.array([total] * len(starts), pa.int64()),
             pa.array(np.add.reduceat(base[w.at], starts), pa.float64()), pa.array(scores, pa.float64())],
            ["id", "held", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # A chunk and its answers meet in Python: Spark only ever handles the answers of one bucket at a time.
    scores = chunks.select("chunk", "ids", "held", "data").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "id long, held boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    with setting(spark, ROWS_AT_ONCE, "1"), setting(spark, ROWS_READ_AT_ONCE, "1"):
        done = stored(scores)
    discard([chunks, answers])
    return done


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all documents by models that never see the held-out seventh."""
    held = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    docs = read(spark, root, "documents").select(F.col("doc_id").alias("id"), held.alias("held"), "text")
    return score_texts(docs).withColumnsRenamed({"id": "doc_id", "held": "held_out"})
