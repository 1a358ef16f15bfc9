"""Mixing documents to target shares of source, language and topic.

Documents are counted into cells, one for each combination met. Iterative
proportional fitting scales the cells' token weights until every dimension
has its target shares; each document is then kept with the probability its
cell was given.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import read_table
from farebox.session import checkpoint_root

DIMENSIONS = ("source", "lang", "topic")
#: Largest share of all tokens that one source, language or topic may have in the mix.
CEILINGS = {"source": 0.25, "lang": 0.6, "topic": 0.9}
#: Subjects told by their wording, first match first; every other text is prose.
TOPICS = (("licensing", r"(?i)\b(licen[sc]ed? |copyright )"), ("contact", r"@[a-z0-9-]+\.|\+\d \("),
          ("markup", r"[|{}<>]"))
SWEEPS = 6


def topic(text: Column) -> Column:
    """The first of ``TOPICS`` whose pattern the text holds."""
    return F.coalesce(*[F.when(text.rlike(pattern), name) for name, pattern in TOPICS], F.lit("prose"))


def _cells(docs: DataFrame) -> DataFrame:
    """Each document's cell and tokens (words, one at least); a null source or language is a value of its own."""
    text = F.coalesce("text", F.lit(""))
    return docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
        topic(text).alias("topic"), F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1)).cast("long").alias("tokens"))


def capped_shares(cells: DataFrame, dimension: str, ceiling: float) -> DataFrame:
    """Target shares (value, share): today's, with those above ``ceiling`` lowered to it and the rest raised alike.

    No raised share exceeds the ceiling either. With too few values to meet
    it, all get the same share.
    """
    values = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("tokens").alias("tokens"))
    total, n = values.agg(F.sum("tokens"), F.count("*")).first()
    ceiling = max(ceiling, 1 / max(n, 1))
    # No more values than these can reach the ceiling.
    largest = values.orderBy(F.desc("tokens")).limit(int(1 / ceiling) + 1).collect()
    lowered, rest = 0, 1.0
    for row in largest[:n - 1]:
        share = row["tokens"] / total
        if share * (1 - ceiling * lowered) <= ceiling * rest:
            break
        lowered, rest = lowered + 1, rest - share
    raised = (1 - ceiling * lowered) / rest
    return values.select("value", F.least(F.col("tokens") / F.lit(total or 1) * raised, F.lit(ceiling)).alias("share"))


def fit_weights(cells: DataFrame, targets: Mapping[str, DataFrame], sweeps: int = SWEEPS) -> DataFrame:
    """Cells with ``factor``, by which their tokens are scaled to meet the target shares of every dimension.

    ``cells`` has the dimensions and tokens, ``targets`` (value, share) for
    each dimension. A value without a target gets no weight. The sweeps go
    over the table of cells alone, whose size is that of the combinations met,
    and is written to the checkpoint folder after each one.
    """
    checkpoint_root(cells.sparkSession)
    now = cells.withColumn("factor", F.lit(1.0))
    for dimension, shares in targets.items():
        now = now.join(shares.select(F.col("value").alias(dimension), F.col("share").alias(f"{dimension}_share")),
                       dimension, "left").fillna(0.0, [f"{dimension}_share"])
    now = now.checkpoint()
    weight = F.col("factor") * F.col("tokens")
    for _ in range(sweeps):
        for dimension in targets:
            sums = now.groupBy(dimension).agg(F.sum(weight).alias("weight"))
            now = now.join(sums, dimension).withColumn("factor", F.when(
                F.col("weight") > 0, F.col("factor") * F.col(f"{dimension}_share") / F.col("weight")).otherwise(0.0)
            ).drop("weight")
        now = now.checkpoint()
    return now.drop(*[f"{d}_share" for d in targets])


def mix_documents(docs: DataFrame, ceilings: Mapping[str, float] = CEILINGS, seed: int = 17) -> DataFrame:
    """Every document's probability in the mix, and whether it was drawn.

    Returns one row per input row: doc_id, source, lang, topic, tokens,
    probability, drawn. The probabilities are as large as the targets allow:
    the most wanted combination keeps all of its documents. Drawing depends on
    doc_id and ``seed`` alone, so repeated rows and reruns agree. Null sources
    and languages count as the value ``''``, a null text as one token of
    prose. Rows without a doc_id are left out; an empty input gives no rows.
    """
    rows = _cells(docs)
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    fitted = fit_weights(cells, {d: capped_shares(cells, d, ceilings[d]) for d in DIMENSIONS})
    most = fitted.agg(F.max("factor")).first()[0] or 1.0
    same = reduce(lambda x, y: x & y, [rows[d] == fitted[d] for d in DIMENSIONS])
    chance = F.pmod(F.xxhash64(F.lit(seed), rows["doc_id"]), F.lit(1 << 30)) / float(1 << 30)
    return (rows.join(fitted, same)
            .select(rows["doc_id"], *[rows[d] for d in DIMENSIONS], rows["tokens"],
                    (F.col("factor") / most).alias("probability"), chance.alias("chance"))
            .withColumn("drawn", F.col("chance") < F.col("probability")).drop("chance"))


def draw_mix(docs: DataFrame, ceilings: Mapping[str, float] = CEILINGS) -> DataFrame:
    """The documents drawn for the mix, with all their columns."""
    drawn = mix_documents(docs, ceilings).filter("drawn").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probability in the mix."""
    return mix_documents(read_table(spark, folder, "documents"))
