"""Text quality by compression.

One zstandard dictionary is built from good texts and one from bad ones. A
text that the good dictionary compresses better than the bad one resembles
the good texts. Texts are compressed in pieces, as a dictionary helps only near
the start of what is compressed. The difference of the two sizes, divided by
the text's own size, is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import fit_rising, in_fold, labelled_sample, outside_fold, read_table

DICTIONARY_BYTES = 112 * 1024
LEVEL = 3
PIECE_BYTES = 16 * 1024


@dataclass(frozen=True)
class QualityModel:
    """Trained dictionaries for bad and good texts, and the calibration of the size difference."""

    bad: bytes = b""
    good: bytes = b""
    differences_at: tuple[float, ...] = (0.0,)
    good_share: tuple[float, ...] = (0.5,)

    def differences(self, texts: Sequence[str]) -> np.ndarray:
        """(size under the bad dictionary - size under the good one) / size of the text."""
        bad, good = _compressor(self.bad), _compressor(self.good)
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            raw = text.encode("utf-8", "replace")
            pieces = [raw[k:k + PIECE_BYTES] for k in range(0, len(raw), PIECE_BYTES)]
            if pieces:
                out[i] = sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces) / len(raw)
        return out

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        return np.interp(self.differences(texts), self.differences_at, self.good_share)


@cache
def _compressor(dictionary: bytes):
    import zstandard

    plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, **plain)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **plain)


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary trained on the texts; too few of them make a smaller one, or else none."""
    import zstandard

    samples = [t.encode("utf-8", "replace") for t in texts]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    while size >= 1024:
        try:
            return zstandard.train_dictionary(size, samples).as_bytes()
        except zstandard.ZstdError:
            size //= 2
    return b""


def fit_quality(docs: DataFrame, labels: DataFrame, texts_per_class: int = 4000, longest: int = 20_000) -> QualityModel:
    """Build both dictionaries and the calibration from labelled documents (``quality`` 0/1).

    At most ``texts_per_class`` labelled documents of either kind are used,
    none over ``longest`` characters. For calibration each half is measured
    with the dictionaries of the other. Without labels of both kinds every
    text scores 0.5.
    """
    texts, y, weight = labelled_sample(docs, labels, "quality", dict.fromkeys((0, 1), texts_per_class), longest)
    if len(set(y)) < 2:
        return QualityModel()
    pick = lambda label, rows: _dictionary([texts[i] for i in rows if y[i] == label])
    measured = np.zeros(len(texts))
    for part in (0, 1):
        own, other = range(part, len(texts), 2), range(1 - part, len(texts), 2)
        measured[part::2] = QualityModel(pick(0, other), pick(1, other)).differences([texts[i] for i in own])
    every = range(len(texts))
    at, share = fit_rising(measured, y, weight)
    return QualityModel(pick(0, every), pick(1, every), tuple(at.tolist()), tuple(share.tolist()))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) for every row, from its whole text.

    Null and empty texts have no size difference and get the score of one
    that favours neither side. Repeated rows repeat, other columns are
    ignored, an empty input gives no rows.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return docs.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))


#: Documents from this score on count as good.
GOOD_FROM = 0.3
FOLDS, HELD_OUT = 5, 0


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; a fifth of the labels is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, outside_fold(labels, FOLDS, HELD_OUT))
    return quality_scores(docs, model).select(
        "doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
