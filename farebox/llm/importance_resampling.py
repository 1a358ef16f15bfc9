"""Drawing documents so that they resemble a target collection.

Texts are split into words by an untrained pre-tokenizer. Runs of words are
counted in a fixed number of hash buckets, once over all documents and once
over the target texts. A bucket that the target fills more than the documents
do has a gain, and a document weighs as much as the mean gain of its runs.
Random noise that depends on the document's id alone is added to the weight;
the highest sums are drawn, which samples without replacement in proportion to
the weights' exponentials.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.corpus import read_table, stored

#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Features are runs of one to so many words.
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Features whose bucket a task remembers. Beyond that it starts afresh, which costs time only.
REMEMBERED = 200_000


class Buckets(dict):
    """Each feature's bucket: the CRC-32 of its UTF-8 bytes, modulo the number of buckets."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = found = zlib.crc32(feature.encode()) % self.buckets
        return found


def word_splitter():
    """Splits lower-cased texts into words with their offsets."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(WORD), "removed", invert=True)


def ascii_lower(text: str) -> str:
    """The text with A-Z lower-cased and all other characters as they are."""
    return text.lower() if text.isascii() else text.encode().lower().decode()


def runs(words: list[str], longest: int) -> Iterator[str]:
    """All runs of one to ``longest`` words, joined by single spaces."""
    yield from words
    if longest > 1:
        line = " ".join(words)
        ends = list(accumulate(len(w) + 1 for w in words))
        begins = [0, *ends[:-1]]
        for n in range(2, longest + 1):
            yield from (line[a:b - 1] for a, b in zip(begins, ends[n - 1:]))


def text_buckets(table: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """The table with its ``text`` replaced by ``n_words`` and ``buckets``, one entry for each feature."""

    @F.pandas_udf("n_words long, buckets array<int>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        splitter, bucket_of = word_splitter(), Buckets(buckets)
        for texts in batches:
            rows = []
            for text in texts:
                words = [w for w, _ in splitter.pre_tokenize_str(ascii_lower(text))]
                rows.append((len(words), np.array([bucket_of[f] for f in runs(words, longest)], np.int32)))
            yield pd.DataFrame(rows, columns=["n_words", "buckets"])

    others = [c for c in table.columns if c != "text"]
    return table.select(*others, found(F.coalesce("text", F.lit(""))).alias("f")).select(*others, "f.*")


def histogram(filed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features each bucket holds. Every task adds up its own rows before Spark adds up the tasks."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in filed.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def gains(have: np.ndarray, want: np.ndarray) -> np.ndarray:
    """Each bucket's gain: the log ratio of its smoothed shares in thousandths, rounded down."""
    size = len(have)
    all_have, all_want = int(have.sum()) + size, int(want.sum()) + size
    return np.array([math.floor(1000 * math.log(((t + 1) * all_have) / ((s + 1) * all_want)))
                     for s, t in zip(have.tolist(), want.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, so that they resemble the texts of ``target``.

    Returns one row per document: doc_id, n_features, weight, score and rank.
    Drawn documents are ranked from 1 by falling score, ties by doc_id; the
    others' rank is null. Null and empty texts have no features and weight 0.
    Repeated rows are weighed and ranked each for itself; rows without a
    doc_id are left out, other columns are ignored, an empty table of
    documents gives no rows, and an empty target wants rare words.

    Scores are whole numbers in a range that does not grow with the table (a
    few ten thousand values), so ranks come from counts by score, and only
    drawn documents of one score are put in order together.
    """
    filed = stored(text_buckets(docs.filter("doc_id IS NOT NULL").select("doc_id", "text"), longest, buckets), "features")
    gain = gains(histogram(filed, buckets), histogram(text_buckets(target.select("text"), longest, buckets), buckets))

    @F.pandas_udf("long")
    def weight(found: pd.Series) -> pd.Series:
        return pd.Series([int(gain[b].sum()) // len(b) if len(b) else 0 for b in found], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = stored(filed.select("doc_id", F.size("buckets").cast("long").alias("n_features"),
                                 weight("buckets").alias("weight"), (F.col("n_words") >= least_words).alias("eligible"))
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(part)))), "scores")

    counts = scored.filter("eligible").groupBy("score").agg(F.count("*").alias("n"))
    from_the_top = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = counts.select("score", F.coalesce(F.sum("n").over(from_the_top), F.lit(0)).alias("above"))
    wanted = percent * scored.filter("eligible").count() // 100
    rows = scored.join(F.broadcast(above), "score", "left")  # one row for each score
    near = F.col("eligible") & (F.col("above") < wanted)
    in_order = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = rows.filter(near).withColumn("rank", in_order).select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return drawn.unionAll(rows.filter(~near).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight as a neighbour of the benchmark texts; a tenth is drawn."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
