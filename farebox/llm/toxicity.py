"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters, full-width forms and
digits standing for letters cannot hide a word. An Aho-Corasick automaton then
finds every lexicon entry in one pass. The lexicon, whole words and word
beginnings with a weight each, is learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence, Set
from dataclasses import dataclass, field
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import fit_logistic, in_fold, labelled_sample, logistic, outside_fold, read_table

#: Cyrillic and Greek letters, each with the Latin letter it looks like.
LOOKALIKES = dict(zip("авеёікмнорстухѕјԁһαβεικνορτυχ", "abeeikmhopctyxsjdhabeiknoptux"))
#: Digits and signs that stand for letters inside a word.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "i"}
#: Phrases in which a lexicon word is meant literally.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pathetic fallacy")
#: Toxic texts that an entry of the lexicon must occur in.
LEAST_TEXTS = 3

_MAYBE_LETTERS = re.compile(r"[0134578@$!|]+")
_INVISIBLE = re.compile("[­​-‏⁠﻿]")
_APART = re.compile(r"[\W\d_]+")
_STAND_INS = str.maketrans(STAND_INS)
_LOOKALIKES = str.maketrans(LOOKALIKES)
_FOREIGN = re.compile("[Ͱ-ԯ]")


def fold(text: str) -> str:
    """Lower-case words, each between single spaces, with disguises undone."""
    if not text.isascii():
        text = _INVISIBLE.sub("", unicodedata.normalize("NFKC", text))
    text = text.lower()
    if _FOREIGN.search(text):
        text = text.translate(_LOOKALIKES)
    text = _MAYBE_LETTERS.sub(_as_letters, text)
    return f" {_APART.sub(' ', text).strip()} "


def _as_letters(found: re.Match) -> str:
    """Stand-ins touching a letter become letters; a sign also needs one after it, or it is punctuation."""
    text, (a, b) = found.string, found.span()
    after = b < len(text) and text[b].isalpha()
    before = a > 0 and text[a - 1].isalpha()
    return found[0].translate(_STAND_INS) if after or (before and found[0].isdigit()) else found[0]


@dataclass(frozen=True)
class ToxicityModel:
    """Entries with weights (a leading space: starts a word; a trailing one: ends it) and the calibration."""

    entries: tuple[tuple[str, float], ...] = ()
    exceptions: tuple[str, ...] = EXCEPTIONS
    coefficients: tuple[float, ...] = field(default=(-3.0, 1.0, 0.0))

    def measures(self, texts: Sequence[str]) -> np.ndarray:
        """Two measures per text: log of the summed weights, and of that sum for each hundred words."""
        automaton = _automaton(self.entries, self.exceptions)
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            folded = fold(text)
            total = _matched_weight(automaton, folded)
            if total:
                words = folded.count(" ") - 1
                out[i] = math.log1p(total), math.log1p(100 * total / words)
        return out

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        beta = np.array(self.coefficients)
        return logistic(beta[0] + self.measures(texts) @ beta[1:])


@cache
def _automaton(entries: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry, weight in entries:
        automaton.add_word(entry, (len(entry), weight))
    for phrase in exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def _matched_weight(automaton, folded: str) -> float:
    """Sum over matched words of their heaviest entry, leaving out words inside an exception."""
    if not len(automaton):
        return 0.0
    words: dict[int, float] = {}
    excused = []
    for end, (length, weight) in automaton.iter(folded):
        begin = end - length + 1
        if weight is None:
            excused.append((begin, end))
        else:
            words[begin] = max(words.get(begin, 0.0), weight)
    if not excused:
        return sum(words.values())
    begins, ends = zip(*sorted(excused))
    furthest = list(accumulate(ends, max))
    last = [bisect_right(begins, at) - 1 for at in words]
    return sum(w for (at, w), k in zip(words.items(), last) if k < 0 or furthest[k] <= at)


def _entries(text: str, stems: range) -> set[str]:
    found = set()
    for word in set(fold(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in stems if len(word) > n)
    return found


def count_entries(texts: Sequence[str], toxic: np.ndarray, stems: range = range(4, 8),
                  of: Set[str] | None = None) -> tuple[Counter, Counter]:
    """In how many clean and how many toxic texts each word and word beginning occurs; with ``of``, those alone."""
    seen = Counter(), Counter()
    for text, label in zip(texts, toxic):
        found = _entries(text, stems)
        seen[label].update(found if of is None else found & of)
    return seen


def learn_lexicon(seen: tuple[Counter, Counter], texts: np.ndarray,
                  least_odds: float = 4.0) -> tuple[tuple[str, float], ...]:
    """Words and word beginnings that mark toxic texts, with their log odds.

    ``seen`` counts the entries, ``texts`` the clean and the toxic texts. An
    entry must be more frequent in toxic texts than chance allows for the best
    of so many entries (a log-likelihood ratio), with log odds of
    ``least_odds``.
    """
    clean, toxic = np.maximum(texts, 1)
    base = toxic / (clean + toxic)
    often = {entry: t for entry, t in seen[1].items() if t >= LEAST_TEXTS}
    evidence = 2 * math.log(len(often) + 1)
    rated = []
    for entry, t in often.items():
        c = seen[0][entry]
        share = t / (t + c)
        if share <= 2 * base:
            continue
        ratio = 2 * (t * math.log(share / base) + (c * math.log((1 - share) / (1 - base)) if c else 0.0))
        odds = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
        if ratio >= evidence and odds >= least_odds:
            rated.append((-ratio, entry, round(odds, 4)))
    return tuple((entry, odds) for _, entry, odds in sorted(rated))


def fit_toxicity(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS,
                 toxic_texts: int = 3000, clean_texts: int = 6000, longest: int = 50_000) -> ToxicityModel:
    """Learn the lexicon and the calibration from labelled documents (``toxic`` 0/1).

    At most ``toxic_texts`` and ``clean_texts`` labelled documents are used,
    none over ``longest`` characters. For calibration each half is scored
    with the lexicon of the other. Without labels of both kinds no text is
    held toxic.
    """
    texts, y, weight = labelled_sample(docs, labels, "toxic", {1: toxic_texts, 0: clean_texts}, longest)
    if len(set(y)) < 2:
        return ToxicityModel(exceptions=exceptions)
    # Clean texts have most words. Only those that toxic texts often have can enter the lexicon, so no other is kept.
    marked = [text for text, label in zip(texts, y) if label]
    often = {entry for entry, n in count_entries(marked, np.ones(len(marked), int))[1].items() if n >= LEAST_TEXTS}
    seen = [count_entries(texts[half::2], y[half::2], of=often) for half in (0, 1)]
    n = [np.bincount(y[half::2], minlength=2) for half in (0, 1)]
    measures = np.zeros((len(texts), 2))
    for half in (0, 1):
        lexicon = learn_lexicon(seen[1 - half], n[1 - half])
        measures[half::2] = ToxicityModel(lexicon, exceptions).measures(texts[half::2])
    whole = learn_lexicon((seen[0][0] + seen[1][0], seen[0][1] + seen[1][1]), n[0] + n[1])
    return ToxicityModel(whole, exceptions, tuple(float(b) for b in fit_logistic(measures, y, weight)))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) for every row, from its whole text.

    Null and empty texts match nothing and get the lowest score. Repeated
    rows repeat, other columns are ignored, an empty input gives no rows.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return docs.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))


#: Documents from this score on are rejected.
TOXIC_FROM = 0.3
FOLDS, HELD_OUT = 4, 2


def without_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows that score under ``toxic_from``, with all their columns."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()) < toxic_from)

    return docs.filter(clean(F.coalesce("text", F.lit(""))))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, outside_fold(labels, FOLDS, HELD_OUT))
    return toxicity_scores(docs, model).select(
        "doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
