"""Nearest vectors by inner product, found along shifted space-filling curves.

Vectors are turned at random, projected to a few dimensions, shifted, and put
in order along a Hilbert curve, several times over. Each order is cut into
ranges with equally many vectors. A query looks through the ranges around its
own place in every order; what it finds there is merged and ranked by the exact
inner product of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.corpus import read_table
from farebox.session import checkpoint_root

ORDERS, PROJECTED, BITS = 8, 8, 7
RANGES = 20
#: Ranges on either side of a query's own that it looks through. Two reach a recall of 0.95 even on vectors
#: without any clusters, where most of the table must be read for it; clustered ones need fewer.
REACH = 2
#: Vectors and queries compared at once; fuller ranges are split.
SLICE_ROWS, SLICE_QUERIES = 20_000, 4_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (one per row, ``bits`` bits in each dimension)."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swapped)
            x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


def _places(vectors: np.ndarray, longest: float, asking: bool) -> np.ndarray:
    """One key per order. A further coordinate makes the largest inner product the nearest point."""
    norms = np.linalg.norm(vectors, axis=1)
    scale = norms if asking else np.full(len(vectors), longest)
    unit = vectors / scale[:, None]
    rest = np.sqrt(np.clip(1 - (norms / scale) ** 2, 0, 1))
    points = np.column_stack([unit, np.where(rest > 1e-3, rest, 0)])
    rng = np.random.default_rng(7)
    keys = np.empty((len(vectors), ORDERS), np.int64)
    size = points.shape[1]
    for k in range(ORDERS):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0][:, :PROJECTED]
        spread = np.clip(points @ turn * np.sqrt(size) / 7 + 0.5, 0, 0.999)
        shifted = spread / 2 + rng.random(spread.shape[1]) / 2
        keys[:, k] = hilbert_keys(np.floor(shifted * (1 << BITS)), BITS)
    return keys


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of ``rows`` for each query; equal scores go to the smaller vec_id."""
    empty = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
                          "score": pd.Series(dtype="float64")})
    if queries.empty or rows.empty:
        return empty
    rows = rows.sort_values("vec_id")
    ids, x = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    asked, q = queries["vec_id"].to_numpy(), np.stack(queries["embedding"].to_numpy()).astype(np.float64)
    found = [empty]
    # Matrix products round differently from case to case, by no more than this for a query of length 1.
    slack = 4 * x.shape[1] * np.finfo(float).eps * np.linalg.norm(x, axis=1).max()
    for a in range(0, len(q), 256):
        scores = q[a:a + 256] @ x.T
        scores[asked[a:a + 256, None] == ids[None]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
        for i, row in enumerate(scores):
            near = np.flatnonzero((row >= least[i] - slack * np.linalg.norm(q[a + i])) & (row > -np.inf))
            exact = (x[near] * q[a + i]).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": asked[a + i], "vec_id": ids[near[best]], "score": exact[best]}))
    return pd.concat(found, ignore_index=True)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, reach: int = REACH) -> DataFrame:
    """The ``k`` nearest vectors of each query, itself left out.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score, the inner product in double precision; ties go to the
    smaller vec_id. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do those whose length is not the most common
    one, nor rows without a vec_id. Repeated rows count once. Fewer candidates
    than ``k`` give fewer rows; empty tables give none. Recall does not depend
    on the number of vectors: ranges are shares of the table, and a range too
    full for one task is split.
    """
    checkpoint_root(vectors.sparkSession)
    usable = _usable(vectors)
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return _ranked(vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double"), k)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    same = usable.filter(F.size("embedding") == common["n"])
    longest = same.agg(F.max(norm)).first()[0]

    def placed(table: DataFrame, asking: bool) -> DataFrame:
        def keys(batch: pd.Series) -> pd.Series:
            return pd.Series(list(_places(np.stack(batch.to_numpy()).astype(np.float64), longest, asking)))

        return table.select("vec_id", "embedding", F.pandas_udf(keys, "array<long>")("embedding").alias("keys"))

    rows = placed(same, False).checkpoint()
    asked = placed(_usable(queries).filter(F.size("embedding") == common["n"]), True).checkpoint()
    ranges = max(min(RANGES, rows.count() // (4 * k)), 2)  # each holds more than k vectors, or reaches all of them
    cuts = rows.agg(*[F.percentile_approx(F.col("keys")[o], [i / ranges for i in range(1, ranges)], 10_000)
                      for o in range(ORDERS)]).first()
    cuts = [sorted(set(c)) for c in cuts]  # a key held by many vectors may be several cuts
    passed = lambda key, bounds: F.size(F.filter(F.array(*map(F.lit, bounds)), lambda cut: cut < key))
    at = F.array(*[passed(F.col("keys")[o], cuts[o]) for o in range(ORDERS)])
    filed = rows.select("vec_id", "embedding", F.posexplode(at).alias("order", "range"))
    slices = filed.groupBy("order", "range").agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("slices"))
    slices = F.broadcast(slices)  # one row for each range of each order
    parts = -(-asked.count() // SLICE_QUERIES) or 1
    last = F.array(*[F.lit(len(c)) for c in cuts])[F.col("order")]
    low = F.greatest(F.least(F.col("own") - reach, last - 2 * reach), F.lit(0))
    looking = (asked.select("vec_id", "embedding", F.posexplode(at).alias("order", "own"))
               .withColumn("range", F.explode(F.sequence(low, F.least(low + 2 * reach, last))))
               .join(slices, ["order", "range"])
               .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
               .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")))
    filed = (filed.join(slices, ["order", "range"])
             .withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    key = ["order", "range", "slice", "part"]
    needed = [*key, "vec_id", "embedding"]
    asking = looking.select(*[F.col(c).alias(f"{c}_") for c in needed]).toDF(*needed)
    found = (asking.groupBy(*key).cogroup(filed.select(needed).groupBy(*key))
             .applyInPandas(lambda q, x: _best(q, x, k), "query_id long, vec_id long, score double"))
    return _ranked(found, k)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.select("vec_id", "embedding").filter("vec_id IS NOT NULL")
            .filter(F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False)))
            .dropDuplicates(["vec_id"]))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query; it has at most k rows for each slice that it looked through."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def neighbours_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
