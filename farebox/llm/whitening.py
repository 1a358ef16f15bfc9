"""Whitening embeddings: uncorrelated components of equal variance, the largest first.

The covariance is added up over all tasks; only this matrix, whose size is that
of one vector squared, reaches the driver. Its leading eigenvalues are found by
slicing the spectrum. The pivots of an LDL^T factorisation of the shifted matrix
have as many positive signs as there are eigenvalues above the shift, so halving
intervals isolates the eigenvalue of any number. Rayleigh quotient iteration then
converges to it cubically, and two more counts certify that it has that number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import read_table, stored

COMPONENTS = 32
#: Entries are rounded down to whole multiples of one in so many, and moved by OFFSET, before anything is computed.
STEPS, OFFSET = 64, 1_000_000
#: Entries from this size on count as infinite.
TOO_LARGE = 1e12
#: Eigenvalues under this part of the largest are rounding errors; their components have no variance to scale.
LEAST_PART = 1e-10


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.astype(np.float64).copy()
    n = len(a)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of LDL^T of the shifted matrix."""
    above, pivot = 0, 1.0
    tiny = np.finfo(float).tiny ** 0.5
    for a, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = a - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_eigenvectors(matrix: np.ndarray, most: int, least_part: float = LEAST_PART) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    At most ``most``, and none under ``least_part`` of the largest. Equal
    eigenvalues get orthogonal eigenvectors. Raises ArithmeticError if the
    counts do not certify a result.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    if not scale:
        return np.zeros(0), np.zeros((size, 0))
    diagonal, beside = tridiagonal(matrix)
    above = lambda shift: count_above(diagonal, beside, shift)
    close = 1e-13 * scale * size
    rng = np.random.default_rng(12)
    values, vectors = [], np.zeros((size, 0))
    for k in range(min(most, size)):
        # More than k eigenvalues lie above ``low``, at most k above ``high``.
        low, high = -1e-3 * scale, 1.001 * scale
        value, vector = None, None
        while value is None:
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) > k else (low, middle)
            if values and high < least_part * values[0]:
                return np.array(values), vectors
            alone = above(low) == k + 1 and above(high) == k
            if (alone and high - low < 0.1 * abs(high)) or high - low <= close:
                value, vector, error = _iterated(matrix, (low + high) / 2, vectors, rng, close)
                # A neighbour may have drawn the iteration to itself, or held it between both: then halve on.
                if not (error <= close and low - close <= value <= high + close
                        and above(value + close) <= k < above(value - close)):
                    value = None
                    if high - low <= close:
                        # Neighbours this near cannot be told apart: a direction among theirs does as well.
                        value, vector, error = _iterated(matrix, (low + high) / 2, vectors, rng, close, moving=False)
                        if not (error <= 8 * close and low - 8 * close <= value <= high + 8 * close):
                            raise ArithmeticError(f"eigenvalue {k + 1} was isolated but not reached")
        if value < least_part * (values[0] if values else value):
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _iterated(matrix: np.ndarray, shift: float, found: np.ndarray, rng, close: float,
              moving: bool = True) -> tuple[float, np.ndarray, float]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the eigenvectors found before.

    Unless ``moving``, the shift stays where it is, so that no neighbour can draw the iteration away.
    Also returns by how much the matrix turns or stretches the vector otherwise than an eigenvector.
    """
    def at_right_angles(v):
        for _ in range(2):
            v = v - found @ (found.T @ v)
        return v / np.linalg.norm(v)

    def solved(shift, v):
        try:
            return np.linalg.solve(matrix - shift * np.eye(len(matrix)), v)
        except np.linalg.LinAlgError:
            return np.linalg.solve(matrix - (shift + close / 8) * np.eye(len(matrix)), v)

    v = at_right_angles(rng.normal(size=len(matrix)))
    for _ in range(3):  # keeps to the eigenvalue nearest to the shift before the quotient may move
        v = at_right_angles(solved(shift, v))
    value, left = v @ matrix @ v, np.inf
    for _ in range(20):
        error = np.linalg.norm(matrix @ v - value * v)
        if error == 0 or (left <= close and error >= left / 2):  # the first steps may be short
            break
        if error < left:
            left, best = error, (value, v)
        v = at_right_angles(solved(value if moving else shift, v))
        value = v @ matrix @ v
    return (float(value), v, float(error)) if error < left else (float(best[0]), best[1], float(left))


def _added_up(table: DataFrame, column: str, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``of`` the rows' matrix, summed over all rows. Every task adds up its own rows first."""

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                own = of(np.stack(batch[column].to_numpy())).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    sums = table.select(column).mapInPandas(part, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()])


def _covariance(table: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Of vectors with that mean, which is taken off before anything is multiplied."""
    def products(rows):
        apart = rows - mean
        return apart.T @ apart
    return _added_up(table, column, products, "double").reshape(len(mean), len(mean)) / n


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's leading principal components, scaled to variance 1.

    Entries are first rounded down to sixty-fourths. Returns vec_id, whitened
    (one entry for each component), explained (each one's share of the whole
    variance), n (vectors that were fitted), deviation (n squared times the
    squared distance from the mean, exact, decimal) and identity_error
    (largest entry by which the result's covariance differs from the identity).

    Vectors that are null or hold null or non-finite entries (or any of 10^12
    or more) are left out, as are those whose length is not the most common
    one. Repeated rows and rows without a vec_id count each for itself; other
    columns are ignored. With fewer independent directions than
    ``components``, there are only so many; vectors that are all equal have
    none. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, whitened array<double>, explained array<double>, n long, deviation decimal(38,0), identity_error double"
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < TOO_LARGE))
    usable = vectors.select("vec_id", "embedding").filter(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    common = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], schema)
    rows = usable.filter(F.size("embedding") == common["size"]).select("vec_id", F.transform(
        "embedding", lambda v: F.floor(v.cast("double") * STEPS) + OFFSET).alias("x"))
    n, sums = common["count"], [int(s) for s in _added_up(rows, "x", lambda x: x.sum(axis=0), "long")]
    whole = np.array([s // n for s in sums])
    rest = [s % n for s in sums]  # the mean is whole + rest / n
    mean = np.array(rest) / n
    covariance = _covariance(rows.select(F.transform("x", lambda v, i: v - F.lit(whole.tolist())[i]).alias("x")), "x", mean, n)
    values, directions = leading_eigenvectors(covariance, components)
    scaled = directions / np.sqrt(values)
    squares = sum(r * r for r in rest)

    @F.pandas_udf("whitened array<double>, deviation string")
    def projected(batch: pd.Series) -> pd.DataFrame:
        apart = np.stack(batch.to_numpy()) - whole
        exact = apart if np.abs(apart).max(initial=0) < 1 << 25 else apart.astype(object)
        # (n * apart - rest) squared and summed, in whole numbers of any size
        own, mixed = (exact * exact).sum(axis=1).tolist(), [sum(map(int.__mul__, row, rest)) for row in apart.tolist()]
        return pd.DataFrame({"whitened": list((apart - mean) @ scaled),
                             "deviation": [str(n * n * a - 2 * n * b + squares) for a, b in zip(own, mixed)]})

    done = stored(rows.select("vec_id", projected("x").alias("p")).select("vec_id", "p.*"), "whitened")
    error = 0.0
    if len(values):
        centre = _added_up(done, "whitened", lambda w: w.sum(axis=0), "double") / n
        error = float(np.abs(_covariance(done, "whitened", centre, n) - np.eye(len(values))).max())
    explained = F.array(*[F.lit(float(e)) for e in values / np.trace(covariance)]) if len(values) else F.array().cast("array<double>")
    return done.select("vec_id", "whitened", explained.alias("explained"), F.lit(n).cast("long").alias("n"),
                       F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.lit(error).alias("identity_error"))


def components_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each vector and component, numbered from 1. A deviation beyond 64 bits reads NULL."""
    white = whiten(read_table(spark, folder, "embeddings"))
    return (white.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error",
                         F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained",
                    "identity_error"))
