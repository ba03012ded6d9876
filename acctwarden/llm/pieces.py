"""Subword encoding and decoding with a given SentencePiece BPE model, by shared-prefix Viterbi.

A text is cut into marked words: each space becomes the mark that starts the
next word.  No piece of the model reaches over such a start, so words encode on
their own.  The distinct words of a batch are sorted, which puts words with a
common prefix side by side.  The forward pass goes through all of them at once,
sign by sign, and fills one state for each different prefix.

The model ranks merges instead of giving probabilities, so a step's score is 0
or minus infinity: a piece may follow another if merging the two texts together
gives back just these two pieces.  Exactly one path stays open, the one that
the merges produce.  Characters without a piece become their UTF-8 bytes.

Null and empty texts have no pieces.  Decoding restores every text that does
not hold the mark character itself.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from acctwarden.llm.common import read, spans

MARK = "▁"
#: Words that are still unfinished are encoded one by one once there are fewer than this.
FEW = 16
#: Rows encoded together.
TOGETHER = 1_000


class Remembered:
    """A function of whole numbers, called for arrays of them; recent results are kept in a table of fixed size."""

    def __init__(self, work: Callable[[int], int], bits: int = 20):
        self.work, self.shift = work, np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, -1, dtype=np.int64), np.zeros(1 << bits, dtype=np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        found, new = self.values[slots], self.keys[slots] != keys
        if new.any():
            different, place = np.unique(keys[new], return_inverse=True)
            found[new] = np.array([self.work(k) for k in different.tolist()], dtype=np.int64)[place]
            # Of several keys for one slot the last stays, together with its own value.
            last = dict(zip(slots[new].tolist(), np.flatnonzero(new).tolist()))
            at, of = np.array(list(last)), np.array(list(last.values()))
            self.keys[at], self.values[at] = keys[of], found[of]
        return found


class Pieces:
    """The pieces of a model file, encoding sorted words and decoding ids."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.bytes, self.table, self.score, self.ids = {}, [], {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.table.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.table.append(b"")
            else:
                self.table.append(piece.encode())
                self.score[piece], self.ids[piece] = model.get_score(i), i
        self.lengths = np.array([len(t) for t in self.table])
        self.written, self.letters = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(self.table), dtype=np.uint8)
        self.longest = max(map(len, self.ids))
        self.names = {i: p for p, i in self.ids.items()}
        self.merges: dict[int, list[tuple[float, str, str]]] = {}
        #: Stands for no piece: at the start of a word and after a sign that is written as bytes.
        self.none = len(self.table)
        self.sizes = np.ones(self.none + 1, dtype=np.int64)
        self.sizes[list(self.names)] = [len(p) for p in self.names.values()]
        #: The beginnings of pieces, the longest piece that each ends with, and the next one that a piece itself ends with.
        self.begun = sorted({p[:n] for p in self.ids for n in range(len(p) + 1)})
        self.place = {text: i for i, text in enumerate(self.begun)}
        self.ending = np.array([self.last_piece(text) for text in self.begun], dtype=np.int64)
        self.shorter = np.full(self.none + 1, self.none, dtype=np.int64)
        self.shorter[list(self.names)] = [self.last_piece(p[1:]) for p in self.names.values()]
        self.grown, self.follows = Remembered(self.grow), Remembered(self.may_follow)
        self.one_grown, self.one_follows = functools.lru_cache(1 << 17)(self.grow), functools.lru_cache(1 << 17)(self.may_follow)

    def last_piece(self, text: str) -> int:
        """The longest piece that ``text`` ends with."""
        return next((self.ids[text[at:]] for at in range(len(text)) if text[at:] in self.ids), self.none)

    def grow(self, key: int) -> int:
        """The longest beginning of a piece that a beginning and one more sign end with."""
        text = self.begun[key >> 21] + chr(key & (1 << 21) - 1)
        return next(self.place[text[at:]] for at in range(len(text) + 1) if text[at:] in self.place)

    def merged(self, piece: int) -> list[tuple[float, str, str]]:
        """How merges put a piece together, the best first and from the left: the next one's score, the first and the last part."""
        if piece not in self.merges:
            parts, steps = list(self.names[piece]), []
            while True:
                scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                steps.append((max(scores, default=-np.inf), parts[0], parts[-1]))
                if steps[-1][0] == -np.inf:
                    break
                best = scores.index(steps[-1][0])
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            self.merges[piece] = steps if len(parts) == 1 else []
        return self.merges[piece]

    def may_follow(self, key: int) -> bool:
        """Whether the merges of two pieces side by side give back just these two; the first may be none."""
        before, piece = divmod(key, self.none + 1)
        right = self.merged(piece)
        if before == self.none or not right:
            return bool(right)
        left, i, j = self.merged(before), 0, 0
        while left:
            (mine, _, end), (other, start, _) = left[i], right[j]
            across = self.score.get(end + start, -np.inf)
            if across > mine and across >= other:
                return False
            if mine == other == -np.inf:
                return True
            i, j = (i + 1, j) if mine >= other else (i, j + 1)
        return False

    def last_pieces(self, signs: list[int], begun: int, before: list[int]) -> list[int]:
        """The last piece of every prefix of one word from a place on; ``before`` holds those of the shorter prefixes."""
        known, at = [self.none, *before], len(before) + 1
        ending, shorter, sizes, none = self.ending, self.shorter, self.sizes, self.none
        for end, sign in enumerate(signs, at):
            begun = self.one_grown(begun << 21 | sign)
            piece = int(ending[begun])
            while piece != none and not self.one_follows(known[end - sizes[piece]] * (none + 1) + piece):
                piece = int(shorter[piece])
            known.append(piece)
        return known[at:]

    def encode_words(self, text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of sorted words, none of which is empty, and where those of each end; ``text`` holds the words side by side."""
        signs = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        best = np.empty(len(signs), dtype=np.int32)  # the last piece of every prefix
        # Of each different prefix: the beginning of a piece it ends with, and the last pieces of the prefixes before it.
        begun, before = np.array([self.place[""]]), np.full((1, self.longest), self.none, dtype=np.int32)
        at, prefix = starts, np.zeros(len(sizes), dtype=np.int64)
        left = sizes
        while len(at) >= FEW:
            sign, new = signs[at], np.ones(len(at), dtype=bool)
            new[1:] = (prefix[1:] != prefix[:-1]) | (sign[1:] != sign[:-1])
            begun, before = self.grown(begun[prefix[new]] << 21 | sign[new]), before[prefix[new]]
            piece = self.ending[begun]
            open_ = np.flatnonzero(piece != self.none)
            while len(open_):
                now = piece[open_]
                wrong = open_[self.follows(before[open_, self.sizes[now] - 1] * np.int64(self.none + 1) + now) == 0]
                piece[wrong] = self.shorter[piece[wrong]]
                open_ = wrong[piece[wrong] != self.none]
            before = np.concatenate([piece[:, None].astype(np.int32), before[:, :-1]], axis=1)
            prefix = np.cumsum(new) - 1
            best[at] = piece[prefix]
            more = left > 1
            at, prefix, left = at[more] + 1, prefix[more], left[more] - 1
        for here, more, state in zip(at.tolist(), left.tolist(), begun[prefix].tolist()):
            first, end = starts[np.searchsorted(starts, here, side="right") - 1], here + more
            best[here:end] = self.last_pieces(signs[here:end].tolist(), state, best[first:here].tolist())
        used, at, first = np.zeros(len(signs), dtype=bool), starts + sizes - 1, starts
        while len(at):
            used[at] = True
            at = at - self.sizes[best[at]]
            more = at >= first
            at, first = at[more], first[more]
        ids, ends = best[used], np.cumsum(used)[starts + sizes - 1]
        raw = ids == self.none
        if raw.any():
            written = [chr(c).encode() for c in signs[used][raw].tolist()]
            counts = np.ones(len(ids), dtype=np.int64)
            counts[raw] = [len(w) for w in written]
            ids, ends = np.repeat(ids, counts), np.cumsum(counts)[ends - 1]
            ids[ids == self.none] = [self.bytes[b] for b in b"".join(written)]
        return ids, ends

    def encode_sorted(self, words: list[str]) -> Iterator[bytes]:
        """The 32-bit ids of each of the sorted ``words``."""
        ids, ends = self.encode_words("".join(words), np.array([len(w) for w in words], dtype=np.int64))
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            yield ids[start:end].tobytes()

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts and where each text's begin, with the end of the last; each different word is encoded once."""
        raw = [(" " + t.replace(MARK, " ")).encode() if t else b"" for t in texts]
        data, ends = b"".join(raw), np.cumsum([0, *map(len, raw)])
        if not data:
            return np.zeros(0, dtype=np.int32), ends
        cuts = np.append(word_starts(np.frombuffer(data, dtype=np.uint8), ends), len(data))
        words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        order = pc.sort_indices(words.dictionary)
        different = words.dictionary.take(order)
        text = b"".join(different.cast(pa.large_binary()).to_numpy(zero_copy_only=False)).decode()
        ids, after = self.encode_words(text.replace(" ", MARK), pc.utf8_length(different).to_numpy())
        sizes, place = np.diff(after, prepend=0), np.empty(len(order), dtype=np.int64)
        place[order.to_numpy()] = np.arange(len(order))
        codes = place[words.indices.to_numpy()]
        return ids[spans((after - sizes)[codes], sizes[codes])], np.append(0, np.cumsum(sizes[codes]))[np.searchsorted(cuts, ends)]

    def decode(self, ids: np.ndarray) -> str:
        text = self.letters[spans(self.written[ids], self.lengths[ids])].tobytes().decode(errors="replace")
        return text.replace(MARK, " ").removeprefix(" ")


def word_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where words begin: with the spaces before them; newlines stand apart.

    ``data`` holds the texts' bytes and ``starts`` where each text begins.
    """
    first = np.zeros(len(data) + 1, dtype=bool)
    line, space = data == ord("\n"), data == ord(" ")
    first[:-1] = line
    first[1:-1] |= line[:-1] | space[1:] & ~space[:-1]
    first[starts] = True
    return np.flatnonzero(first[:-1])


@functools.cache
def model(model_file: str) -> Pieces:
    return Pieces(model_file)


def encoder(model_file: str, columns: list[str], text: str):
    """A batch function that adds ``ids`` and ``restored``, whether decoding gives the text back."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(model_file)
        for batch in (whole.slice(at, TOGETHER) for whole in batches for at in range(0, whole.num_rows, TOGETHER)):
            texts = batch.column(text).to_pylist()
            codes, offsets = pieces.encode_all(texts)
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(codes, pa.int32()))
            same = pa.array([pieces.decode(codes[a:b]) == (t or "") for a, b, t in zip(offsets, offsets[1:], texts)], pa.bool_())
            yield pa.RecordBatch.from_arrays([*[batch.column(batch.schema.names.index(c)) for c in columns], ids, same], [*columns, "ids", "restored"])
    return encode


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``restored``; every executor needs the model file at the same path.

    Input columns of these two names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("ids", "restored")]
    kept = docs.select(*[f"`{c}`" for c in columns])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "ids array<int>", "restored boolean"])
    return kept.mapInArrow(encoder(model_file, columns, text), schema)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document and whether they decode to its text."""
    return encoded(read(spark, root, "documents").select("doc_id", "text"), default_model()).drop("text")
