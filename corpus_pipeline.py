"""From raw documents to token ids for training: clean, deduplicate, mix, encode.

Each stage takes (spark, docs, folder) and returns what it kept; ``folder``
holds the corpus tables, of which the toxicity stage reads the labels. ``run``
writes each stage's result as Parquet below the session's checkpoint folder,
and the next stage reads it from there, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import bpe_encoding, exact_duplicates, near_duplicates, source_mixing, toxicity
from farebox.llm.corpus import outside_fold, read_table
from farebox.session import scratch_folder

#: Documents that share this percentage of their shingles are one for training.
SIMILAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weighted lexicon does not reject."""
    labels = outside_fold(read_table(spark, folder, "labels"), toxicity.FOLDS, toxicity.HELD_OUT)
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.without_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, percent=SIMILAR_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that no source, language or topic exceeds its share."""
    return source_mixing.draw_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return bpe_encoding.encode_and_decode(docs, bpe_encoding.word_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the encoded documents of the mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
