"""Piecewise encoding equals encoding in one go; decoding digests match the tokenizer's own."""

import hashlib
import random

import pytest

from farebox.llm import bpe_encoding as bpe

# Made-up material that stresses the joins: long runs, contractions, accents, split characters, special tokens.
SCRAPS = ["a", "ab", "the", "tion", "'s", "'ll", "'", "l", "s", " ", "  ", "\n", "7", "42", "!", "...", "!!'", "é",
          "e\u0301", "\u0301", "Σ", "ß", "İ", "日本語", "한국", "😀", "👩‍👩‍👧", "\u200b", "<|endoftext|>", "<|", "|>", "ing"]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(bpe.word_tokenizer_path())


@pytest.mark.parametrize("piece", [7, 40, 300])
def test_joined_pieces_equal_whole(tokenizer, piece):
    rng = random.Random(piece)
    for _ in range(400):
        few = rng.sample(SCRAPS, rng.randint(1, 6)) if rng.random() < 0.6 else SCRAPS
        text = "".join(rng.choice(few) for _ in range(rng.randint(0, 700)))
        assert bpe.encode_long(tokenizer, text, piece) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_word_by_word_equals_whole(tokenizer):
    rng = random.Random(3)
    encoder = bpe.WordEncoder(tokenizer, piece_chars=50, remembered=60)
    for _ in range(500):
        text = "".join(rng.choice([*SCRAPS, " ", "\t", "\x1c", "\u00a0", "\r\n"]) for _ in range(rng.randint(0, 300)))
        assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_one_unbroken_word(tokenizer):
    rng = random.Random(5)
    text = "".join(rng.choice("abcdeinorst") for _ in range(60_000))
    assert bpe.encode_long(tokenizer, text, 1000) == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents(spark, tokenizer):
    texts = ["Hello World's end", "", None, "x" * 200_000, "a b " * 40_000, "Hello World's end", "<|endoftext|> z"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    got = {r["doc_id"]: r for r in bpe.encoding_digests(docs, bpe.word_tokenizer_path()).collect()}
    whole = {r["doc_id"]: r for r in bpe.encode_and_decode(docs, bpe.word_tokenizer_path()).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i]["n_tokens"] == len(ids) and whole[i]["token_ids"] == ids
        assert got[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert whole[i]["decoded"] == decoded
        assert got[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.encode_and_decode(docs.limit(0), bpe.word_tokenizer_path()).count() == 0
