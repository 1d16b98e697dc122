"""What the fitted classifiers share: folds, a bounded sample of labelled documents, and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str, modulus: int) -> Column:
    """The CRC-32 of the id as text, modulo ``modulus``: a stable way to split documents into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def in_fold(doc_id: str, modulus: int, remainder: int) -> Column:
    """Whether the document is in the fold; a NULL id is in none."""
    return F.coalesce(id_remainder(doc_id, modulus) == remainder, F.lit(False))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1), without ids whose labels are NULL or disagree."""
    return (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_most"))
        .where("label = _most")
        .select("doc_id", F.col("label").cast("int").alias("label"))
    )


def odds_shift(labels: DataFrame, label: str, sampled: np.ndarray) -> float:
    """What moves a logistic curve fitted to the ``sampled`` labels to the class shares of all known labels."""
    ones, share = int(np.sum(sampled)), known_labels(labels, label).agg(F.avg("label")).first()[0]
    if not 0 < ones < len(sampled) or not 0 < share < 1:
        return 0.0
    return float(np.log(share / (1 - share)) - np.log(ones / (len(sampled) - ones)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_class`` documents of each label.

    Ids are picked by the order of their hashes, so the sample is the same on every run. Labels
    that are NULL, or that disagree for one id, are left out; a repeated document counts once.
    The picked ids are at most ``2 * per_class`` small rows and go to the scan of the documents,
    whose texts are not shuffled.
    """
    known = known_labels(labels, label)
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .groupBy("doc_id")
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"), F.first("label").alias("label"))
        .select("text", "label")
    )


def logistic_curve(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to labels, by Newton's method with smoothed targets."""
    n1, n0 = good.sum(), len(good) - good.sum()
    target = np.where(good == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    b = np.array([0.0, np.log((n1 + 1) / (n0 + 1))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b = b - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * b)
    return float(b[0]), float(b[1])
