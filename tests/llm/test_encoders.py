"""Token files and subword pieces against the plain libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from acctwarden.llm import pieces, token_files
from corpus_rows import sentence

# Texts made up to stress the cuts between words.
ODD = [None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\r\nlines\n\n end ", "no break   here", "it's I'll we've ' s", "1,000.5 x²",
       "<|endoftext|> as text", "ﬁ Å é ß 漢字 🎉", "\x00\x1f control", "." * 300, "ab" * 900, "a \n b \n\n c"]


def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture()
def texts(rng):
    return ODD + [sentence(rng, rng.randint(1, 300)) for _ in range(60)]


def test_token_file_equals_the_library(frame, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizer_dir(), "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    docs = frame(enumerate(texts))
    token_files.write_tokens(docs, file, str(tmp_path / "tokens"))
    got = sorted(token_files.read_tokens(docs.sparkSession, str(tmp_path / "tokens")).collect())
    start = 0
    for (key, at, ids), text in zip(got, texts, strict=True):
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0], repr(text)[:60]
        assert at == start
        start += len(ids)


def test_empty_token_file(frame, tmp_path):
    file = os.path.join(tokenizer_dir(), "byte_bpe_50k.json")
    token_files.write_tokens(frame([]), file, str(tmp_path / "tokens"))
    assert token_files.read_tokens(frame([]).sparkSession, str(tmp_path / "tokens")).count() == 0


@pytest.mark.parametrize("size", [1, 63, 64, 5_000, 1_200_000])
def test_blocks_decode_whole_and_from_the_middle(size):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 50_000).astype(np.int32)
    table = token_files.Frequencies(np.bincount(ids))
    block = token_files.compress(ids, table)
    assert (token_files.decompress(block, table) == ids).all()
    a, b = size // 3, size - size // 5
    assert (token_files.decompress(block, table, a, b) == ids[a:b]).all()


def test_damage_is_noticed():
    ids = np.arange(3_000, dtype=np.int32) % 700
    table = token_files.Frequencies(np.bincount(ids))
    block = token_files.compress(ids, table)
    words = bytearray(block["words"])
    words[len(words) // 2] ^= 1
    with pytest.raises((ValueError, IndexError)):
        token_files.decompress(block | {"words": bytes(words)}, table)


def test_registered_job_reads_back_what_the_library_gives(frame, texts, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
    docs = frame(enumerate(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    start, expected = 0, []
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.tokenize_documents(docs.sparkSession, str(tmp_path))
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, got.collect())) == expected


def test_words_return_after_the_cache_was_full(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "KEPT_WORDS", 3)
    file = os.path.join(tokenizer_dir(), "byte_bpe_50k.json")
    encoder, plain = token_files.Encoder(file), Tokenizer.from_file(file)
    for text in ["one two three four five", "one six seven", "one two eight nine ten", "one four"]:
        assert np.frombuffer(encoder.encode(text), dtype=np.int32).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(encoder) + len(encoder.older) < 12


def test_each_different_part_is_looked_up_once(texts):
    from tokenizers import Tokenizer

    class Counted(token_files.Encoder):
        asked = 0

        def __getitem__(self, part):
            self.asked += 1
            return super().__getitem__(part)

    file = os.path.join(tokenizer_dir(), "byte_bpe_50k.json")
    encoder, plain = Counted(file), Tokenizer.from_file(file)
    encoder.encode_all(["one two, two"] * 200)
    assert encoder.asked == 3
    odd = ["it's x'sy a.b.c é. ÿ, 3×! ÷? ß'll", "Ünï,\n\n a  b \n", "", None, " ", "!é", "a\tb", "x<|endoftext|>y", "漢字, 漢. \u00a0a", *texts]
    got = [np.frombuffer(ids, dtype=np.int32).tolist() for ids in encoder.encode_all(odd)]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in odd]


def test_plain_words_skip_the_way_through_the_whole_tokenizer():
    from tokenizers import Tokenizer

    class Counted(token_files.Encoder):
        whole = ()

        def plain(self, text):
            self.whole += (text,)
            return super().plain(text)

    file = os.path.join(tokenizer_dir(), "byte_bpe_50k.json")
    encoder, plain = Counted(file), Tokenizer.from_file(file)
    text = "First line here\nsecond line\nthird\n\nfourth\n fifth"
    assert np.frombuffer(encoder.encode(text), dtype=np.int32).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sorted(encoder.whole) == ["\n", "\n\nfourth", "\n fifth"]


def test_pieces_equal_the_library_and_decode(frame, texts):
    import sentencepiece

    file = os.path.join(tokenizer_dir(), "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=file)
    for r in pieces.encoded(frame(enumerate(texts)), file).collect():
        assert r["ids"] == plain.encode(r["text"] or ""), repr(r["text"])[:60]
        assert r["restored"]


@pytest.mark.parametrize("few", [1, 16, 1_000_000])
def test_different_words_are_encoded_together_and_once(texts, monkeypatch, few):
    import sentencepiece

    asked = []

    class Counted(pieces.Pieces):
        def encode_words(self, text, sizes):
            asked.append(len(sizes))
            return super().encode_words(text, sizes)

    monkeypatch.setattr(pieces, "FEW", few)
    file = os.path.join(tokenizer_dir(), "piece_bpe_32k.model")
    encoder, plain = Counted(file), sentencepiece.SentencePieceProcessor(model_file=file)
    encoder.encode_all(["one two  two\n"] * 200)
    assert asked == [4]
    odd = [*texts, " \n \n", "a▁b ▁", "\n\na", "漢🎉\U0010ffff ≋≋", None, ""]
    ids, offsets = encoder.encode_all(odd)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [plain.encode(t or "") for t in odd]


def test_one_endless_word():
    """A made-up word without any space takes memory in proportion to its length."""
    import random
    import tracemalloc

    import sentencepiece

    file = os.path.join(tokenizer_dir(), "piece_bpe_32k.model")
    encoder, rng = pieces.Pieces(file), random.Random(3)
    word = pieces.MARK + "".join(rng.choice("abcdefgh漢字") for _ in range(200_000))
    tracemalloc.start()
    (ids,) = encoder.encode_sorted([word])
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert used < 400 * len(word)
    assert encoder.decode(np.frombuffer(ids, dtype=np.int32)) == word[1:]
    short = word[:5_000]
    (ids,) = encoder.encode_sorted([short])
    assert np.frombuffer(ids, dtype=np.int32).tolist() == sentencepiece.SentencePieceProcessor(model_file=file).encode(short[1:])


def test_pieces_keep_clashing_columns_apart(frame):
    file = os.path.join(tokenizer_dir(), "piece_bpe_32k.model")
    docs = frame([(0, "a b")]).selectExpr("*", "1 as ids", "'x' as `odd name`")
    assert pieces.encoded(docs, file).columns == [c for c in docs.columns if c != "ids"] + ["ids", "restored"]
    assert pieces.encoded(frame([]), file).count() == 0
