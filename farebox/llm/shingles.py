"""Words and word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and where each text begins (one more entry at the end).

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    flat = lists.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[real]
    coded = flat.filter(pa.array(real)).dictionary_encode()
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    words = hashes[coded.indices.to_numpy()] if len(owner) else np.zeros(0, np.uint64)
    return words, np.searchsorted(owner, np.arange(len(texts) + 1))


def in_parts(texts: Iterable[str], most_chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of bounded length."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > most_chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


def words_of_each(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """The word hashes of each text, worked out for many texts at once."""
    for part in in_parts(texts):
        words, begin = word_hashes(part)
        yield from (words[a:b] for a, b in zip(begin, begin[1:]))


def shingles_in_order(words: np.ndarray) -> np.ndarray:
    """The hash of every run of five words; of all words where there are fewer."""
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    h = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        h = h * _STEP + words[k:k + n]
    return mix(h)


def shingle_sets(texts: Sequence[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, begin = word_hashes(texts)
    return [np.unique(shingles_in_order(words[a:b])) for a, b in zip(begin, begin[1:])]
