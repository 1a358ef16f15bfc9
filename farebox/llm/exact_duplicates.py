"""Exact deduplication: documents whose texts agree in everything but white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import read_table


def _first_128_bits(sha256: Column) -> Column:
    return F.substring(sha256, 1, 32)


def exact_copies(docs: DataFrame, group_key: Callable[[Column], Column] = _first_128_bits) -> DataFrame:
    """Which document each one is a copy of.

    Texts are equal when they are identical once space, tab, line feed,
    vertical tab, form feed and carriage return are deleted. Documents are
    grouped by a 128-bit hash of that text; the texts inside each hash group
    are then compared byte by byte, and a group in which different texts met
    is split by the texts themselves. Of equal texts the row with the most
    code points in its original text stays, then the smallest ``doc_id``.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256. A null text counts as empty; all empty texts are copies of
    one another. Repeated rows count separately in ``group_size``. Rows
    without a doc_id cannot be named as copies and are left out. An empty
    input gives an empty result; other columns are ignored.

    Only a document's id, hash and length are joined back; texts are shuffled
    once, after each task has merged its own copies, so a text held by a
    large share of all rows travels once per task.
    """
    rows = _hashed(docs, group_key)
    meeting = (rows.groupBy("key", "squeezed").agg(F.lit(1).alias("one"))
               .groupBy("key").agg(F.count("*").alias("texts"))
               .filter("texts > 1").select("key"))
    if meeting.isEmpty():
        rows = rows.select("doc_id", "length", "key", "text_sha256")
        by = ["key"]
    else:
        met = meeting.withColumn("met", F.lit(True))
        rows = (rows.join(met, "key", "left")
                .withColumn("apart", F.when(F.col("met"), F.col("squeezed")).otherwise(F.lit("")))
                .select("doc_id", "length", "key", "apart", "text_sha256"))
        by = ["key", "apart"]
    groups = (rows.groupBy(*by, "length").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
              .groupBy(*by).agg(F.sum("n").alias("group_size"),
                                F.min(F.struct((-F.col("length")).alias("shorter"), "first_id")).alias("best")))
    return rows.join(groups, by).select(
        "doc_id", F.col("best.first_id").alias("keep_id"), "group_size",
        (F.col("doc_id") == F.col("best.first_id")).alias("kept"), "text_sha256")


def _hashed(docs: DataFrame, group_key: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.filter(F.col("doc_id").isNotNull())
            .select("doc_id", F.length(text).alias("length"),
                    F.regexp_replace(text, r"[ \t-\r]+", "").alias("squeezed"))
            .withColumn("text_sha256", F.sha2("squeezed", 256))
            .withColumn("key", group_key(F.col("text_sha256"))))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns. Of repeated rows with one doc_id, one stays."""
    kept = exact_copies(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_copies(read_table(spark, folder, "documents"))


#: What ``copies_of_documents`` returns, for DuckDB.
COPIES_OF_DOCUMENTS_SQL = r"""
WITH rows AS (
  SELECT doc_id, length(coalesce(text, '')) AS length,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
  FROM documents WHERE doc_id IS NOT NULL
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       sha256(squeezed) AS text_sha256
FROM rows
WINDOW best AS (PARTITION BY squeezed ORDER BY length DESC, doc_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""
