"""Reading the corpus tables, and fitting the small models that score texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(table: DataFrame, label: str) -> DataFrame:
    """The table written as Parquet below the session's checkpoint folder, and read from there."""
    path = scratch_folder(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def outside_fold(labels: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Label rows that a model may learn from: all but those of the held-out fold."""
    return labels.filter(~in_fold(F.col("doc_id"), folds, held_out))


def in_fold(doc_id, folds: int, fold: int):
    """Whether a document belongs to ``fold``: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    per_class: dict[int, int], longest: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, 0/1 labels and weights for fitting a classifier.

    The sample is bounded: at most ``per_class[label]`` documents of each
    class, chosen by a hash of their id so that a rerun picks the same ones,
    and none over ``longest`` characters. Weights restore the classes' true
    shares. Only fitting uses this sample; scoring reads every document.
    """
    known = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for value, most in per_class.items():
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionAll(part)
    texts = docs.select("doc_id", "text").filter(F.length("text").between(1, longest))
    # The chosen ids are bounded by per_class, so sending them to every task is safe.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    y = np.array([r["label"] for r in rows], dtype=np.int64)
    taken = np.maximum(np.bincount(y, minlength=2), 1)
    weights = np.array([totals.get(v, 0) / taken[v] for v in (0, 1)])
    return [r["text"] for r in rows], y, weights[y] if len(y) else np.zeros(0)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Coefficients (intercept first) of a weighted, lightly ridged logistic regression, by Newton steps."""
    a = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(a.shape[1])
    weight = weight / max(weight.sum(), 1e-12)
    penalty = ridge * np.eye(len(beta))
    penalty[0, 0] = 1e-6
    for _ in range(50):
        p = logistic(a @ beta)
        gradient = a.T @ (weight * (y - p)) - penalty @ beta
        hessian = (a * (weight * p * (1 - p))[:, None]).T @ a + penalty
        step = np.linalg.solve(hessian, gradient)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_rising(x: np.ndarray, y: np.ndarray, weight: np.ndarray, bins: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Calibration points (x, probability) of the best non-decreasing curve through binned outcomes.

    Neighbouring bins that would fall are pooled (isotonic regression). Each
    bin is smoothed by one text of the average kind. Interpolate between points.
    """
    order = np.argsort(x, kind="stable")
    base = np.average(y, weights=weight)
    unit = weight.mean()
    pools: list[list[float]] = []
    for rows in np.array_split(order, min(bins, max(len(x) // 10, 1))):
        w = weight[rows].sum()
        pools.append([x[rows].mean() * w, (weight[rows] * y[rows]).sum() + base * unit, w + unit, w])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([p[0] / p[3] for p in pools]), np.array([p[1] / p[2] for p in pools])


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
