"""Encoding texts with a byte-pair tokenizer, and decoding them again.

Spaces and line ends always separate tokens, so texts are split there and each
distinct word is encoded once. A stretch without spaces that is too long for
one go is halved until its pieces are short enough; the pieces are encoded as
one batch and joined pairwise up the tree. At each join a window around it is encoded anew, and
widened until its tokens agree with a token of the left piece and one of the
right piece. The result is exactly the encoding of the whole text: byte-pair
encoding leaves a sequence as it is when each adjacent pair of tokens is what
their joint text encodes to, and every pair comes from one encoded stretch.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import read_table
from farebox.llm.shingles import in_parts

#: Longest stretch without spaces, in characters, that is encoded in one go.
PIECE_CHARS = 1 << 14
#: Words whose tokens a worker remembers. Beyond that it starts afresh, which costs time only.
REMEMBERED_WORDS = 300_000
#: Characters of the texts that are encoded together.
PART_CHARS = 500_000

Tokens = tuple[list[int], list[tuple[int, int]]]


def load_tokenizer(path: str):
    """The tokenizer in ``path`` without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_long(tokenizer, text: str, piece_chars: int = PIECE_CHARS) -> list[int]:
    """Token ids of a text of any length, equal to encoding it in one go."""
    cuts = [0, len(text)]
    while max(b - a for a, b in zip(cuts, cuts[1:])) > piece_chars:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
    found = tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
    pieces = [_placed(e, a) for e, a in zip(found, cuts)]
    while len(pieces) > 1:
        joined = [_join(tokenizer, text, cuts[i], cuts[i + 1], cuts[i + 2], pieces[i], pieces[i + 1])
                  for i in range(0, len(pieces) - 1, 2)]
        pieces = joined + pieces[len(joined) * 2:]
        cuts = cuts[::2] if len(cuts) % 2 else [*cuts[::2], cuts[-1]]
    return pieces[0][0]


def _placed(encoding, start: int) -> Tokens:
    return encoding.ids, [(a + start, b + start) for a, b in encoding.offsets]


def _whole(spans: list[tuple[int, int]], i: int) -> bool:
    """Whether token i shares no character with its neighbours, as bytes of one character do."""
    a, b = spans[i]
    return (b > a and (i == 0 or spans[i - 1][1] <= a) and (i + 1 == len(spans) or spans[i + 1][0] >= b))


def _join(tokenizer, text: str, start: int, middle: int, end: int, left: Tokens, right: Tokens) -> Tokens:
    reach = 64
    while True:
        a, b = max(start, middle - reach), min(end, middle + reach)
        ids, spans = _placed(tokenizer.encode(text[a:b], add_special_tokens=False), a)
        if a == start and b == end:
            return ids, spans
        i, in_left = (0, 0) if a == start else _agreed(ids, spans, left, a, middle, first=True)
        j, in_right = (len(ids), len(right[0])) if b == end else _agreed(ids, spans, right, middle, b, first=False)
        if i is not None and j is not None and i <= j:
            return (left[0][:in_left] + ids[i:j] + right[0][in_right:],
                    left[1][:in_left] + spans[i:j] + right[1][in_right:])
        reach *= 2


def _agreed(ids, spans, piece: Tokens, low: int, high: int, first: bool) -> tuple[int | None, int | None]:
    """Index, in the window and in the piece, of the outermost token inside (low, high) that both have."""
    own, places = piece
    near = range(len(own) - 1, -1, -1) if first else range(len(own))
    there = {}
    for k in near:
        if (places[k][0] <= low) if first else (places[k][1] >= high):
            break
        if _whole(places, k):
            there[own[k], places[k]] = k
    for i in range(len(ids)) if first else range(len(ids) - 1, -1, -1):
        if low < spans[i][0] and spans[i][1] < high and _whole(spans, i) and (ids[i], spans[i]) in there:
            return i, there[ids[i], spans[i]]
    return None, None


class WordEncoder:
    """Encodes texts word by word for tokenizers that never join tokens over a space or line end.

    Where the tokenizer marks the last token of each word and ignores case,
    new words of plain letters are encoded as one text and parted at the
    marks, and a word with a sign behind it takes the tokens of both.
    """

    def __init__(self, tokenizer, piece_chars: int = PIECE_CHARS, remembered: int = REMEMBERED_WORDS):
        self.tokenizer, self.piece_chars, self.remembered = tokenizer, piece_chars, remembered
        self.known: dict[str, list[int]] = {"": []}
        mark = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.any_case = bool(tokenizer.normalizer) and tokenizer.normalizer.normalize_str("A") == "a"
        self.last = mark and np.array([(tokenizer.id_to_token(i) or "").endswith(mark) for i in range(tokenizer.get_vocab_size())])
        self.signs = {c: self._batch([c])[0] for c in ".,;:!?"} if mark else {}

    def _batch(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)] if texts else []

    def encode(self, text: str) -> list[int]:
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[list[int]]:
        """The token ids of each text. Words that are new in any of them are encoded together."""
        # Special tokens such as <|end|> are told by their case.
        split = [(text.lower() if self.any_case and text.isascii() and "<" not in text else text).replace("\n", " ").split(" ")
                 for text in texts]
        words = set(chain.from_iterable(split))
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self.known = {"": []}
            new = [w for w in words if w]
        known = self.known
        long = [w for w in new if len(w) > self.piece_chars]
        if long:  # used once, not remembered
            known = known | {w: encode_long(self.tokenizer, w, self.piece_chars) for w in long}
        self._learn([w for w in new if len(w) <= self.piece_chars], known)
        for own in split:
            yield list(chain.from_iterable(map(known.__getitem__, own)))

    def _learn(self, new: list[str], known: dict[str, list[int]]) -> None:
        plain, signed, other = set(), [], []
        for word in new:
            letters = word[:-1] if word[-1] in self.signs else word
            if not (self.signs and letters.isascii() and letters.isalpha()):
                other.append(word)
                continue
            if letters is not word:
                signed.append(word)
            if letters not in known:
                plain.add(letters)
        known.update(zip(other, self._batch(other)))
        plain = list(plain)
        for k in range(0, len(plain), 1000):
            part = plain[k:k + 1000]
            ids = self._batch([" ".join(part)])[0]
            ends = (np.flatnonzero(self.last[ids]) + 1).tolist()
            known.update((w, ids[i:j]) for w, i, j in zip(part, [0, *ends], ends))
        known.update((w, known[w[:-1]] + self.signs[w[-1]]) for w in signed)


class Decoder:
    """Turns token ids into texts, and into their decimal numbers joined by spaces."""

    def __init__(self, tokenizer):
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokenizer, self.numbers = tokenizer, [str(i) for i in range(size)]
        # Without a decoder of its own, a tokenizer puts spaces between its tokens.
        self.tokens = None if tokenizer.decoder else [tokenizer.id_to_token(i) for i in range(size)]

    def text(self, ids: list[int]) -> str:
        if self.tokens is None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids))

    def listed(self, ids: list[int]) -> str:
        return " ".join(map(self.numbers.__getitem__, ids))


@lru_cache(maxsize=1)
def _coders(tokenizer_path: str) -> tuple[WordEncoder, Decoder]:
    """What a worker needs; its later tasks use the same, with the words learned so far."""
    tokenizer = load_tokenizer(tokenizer_path)
    return WordEncoder(tokenizer), Decoder(tokenizer)


def _coded(docs: DataFrame, tokenizer_path: str, schema: str, row) -> DataFrame:
    """doc_id and what ``row`` makes of each text's token ids, given a decoder. Results leave a task in small parts."""
    names = [field.split()[0] for field in schema.split(", ")]

    @F.pandas_udf(schema)
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = _coders(tokenizer_path)
        for texts in batches:
            for part in in_parts(texts, PART_CHARS):
                yield pd.DataFrame([row(ids, decoder) for ids in encoder.encode_all(part)], columns=names)

    return docs.select("doc_id", coded(F.coalesce("text", F.lit(""))).alias("coded")).select("doc_id", "coded.*")


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every document and the text they decode to.

    Returns one row per input row: doc_id, token_ids, decoded. Null and empty
    texts have no tokens and decode to an empty text. Repeated rows repeat,
    null ids stay, other columns are ignored, an empty input gives an empty
    result. ``tokenizer_path`` names a file that every executor can open.
    """
    return _coded(docs, tokenizer_path, "token_ids array<int>, decoded string",
                  lambda ids, decoder: (np.array(ids, dtype=np.int32), decoder.text(ids)))


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encode_and_decode`` where only digests leave the tasks.

    Returns doc_id, n_tokens, and the SHA-256 of the ids (decimal, joined by
    spaces) and of the decoded text.
    """
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return _coded(docs, tokenizer_path, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                  lambda ids, decoder: (len(ids), digest(decoder.listed(ids)), digest(decoder.text(ids))))


def word_tokenizer_path() -> str:
    """The lower-casing word-end tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encodings_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoding and its decoded text."""
    return encoding_digests(read_table(spark, folder, "documents"), word_tokenizer_path())
