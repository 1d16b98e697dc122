"""Document quality by a support vector machine over Naive-Bayes-weighted n-gram indicators.

Features say which n-grams a text has: single words and word pairs, and runs of one to three
word shapes (letter case, digits, punctuation, and whether the word repeats the one before).
Each indicator is scaled by the logarithm of how much likelier it is in good than in poor
documents, and a linear model with squared hinge loss is fitted to them by dual coordinate
descent. A logistic curve fitted on documents kept out of that fit turns margins into
probabilities.

Defined results: an empty or NULL text has no n-grams and gets the score of the bias alone;
repeated rows are scored alike; an empty table gives an empty table; without labelled documents
of both kinds every document scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from orderlens.llm.labelled import id_remainder, in_fold, labelled_sample, logistic_curve, odds_shift
from orderlens.llm.text_arrays import (
    RAW_WORD,
    map_texts,
    ngram_hashes,
    row_numbers,
    span_hashes,
    text_bytes,
    text_slices,
    word_spans,
)

BITS = 18
PER_CLASS = 2000
THRESHOLD = 0.3
HELD_OUT = (5, 0)

# One bit for each kind of byte that a word can hold.
_KIND = np.full(256, 16, np.uint8)
_KIND[[b for b in range(128) if chr(b).islower()]] = 1
_KIND[[b for b in range(128) if chr(b).isupper()]] = 2
_KIND[[b for b in range(128) if chr(b).isdigit()]] = 4
_KIND[[b for b in range(128) if not chr(b).isalnum()]] = 8
_KIND[~RAW_WORD] = 0


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text, and the index of each text's first one."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, RAW_WORD)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    words = span_hashes(data, starts, ends)
    shapes = np.bitwise_or.reduceat(_KIND[data], starts).astype(np.uint64)
    again = np.append(False, words[1:] == words[:-1])
    again[firsts[:-1][firsts[:-1] < len(words)]] = False
    shapes = shapes + np.uint64(32) * again.astype(np.uint64)
    keys = []
    for kind, (tokens, longest) in enumerate(((words, 2), (shapes, 3))):
        for n in range(1, longest + 1):
            h, at = ngram_hashes(tokens + np.uint64(7 * kind), firsts, n)
            keys.append(row_numbers(at) << BITS | (h >> np.uint64(64 - BITS)).astype(np.int64))
    keys = np.concatenate(keys)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys & ((1 << BITS) - 1), np.searchsorted(keys, np.arange(len(texts) + 1) << BITS)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    shift: float = 0.0

    def margins(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        sums = np.bincount(row_numbers(firsts), self.weights[features], minlength=len(firsts) - 1)
        return sums / np.sqrt(np.maximum(np.diff(firsts), 1)) + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*indicators(texts)) + self.shift, -30, 30)))


def log_count_ratios(features: np.ndarray, firsts: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The log of how much likelier each n-gram is in good documents, with one added to every count."""
    of_good = np.repeat(good == 1, np.diff(firsts))
    p, q = (1 + np.bincount(features[x], minlength=1 << BITS) for x in (of_good, ~of_good))
    return np.log((p / p.sum()) / (q / q.sum()))


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], sign: np.ndarray, size: int, cost: float = 1.0, passes: int = 15, seed: int = 3
) -> tuple[np.ndarray, float]:
    """Weights and bias of least norm plus ``cost`` times the squared hinge losses, one dual variable at a time."""
    w, bias, alpha = np.zeros(size), 0.0, np.zeros(len(rows))
    curvature = np.array([v @ v + 1 for _, v in rows]) + 0.5 / cost
    draw = np.random.default_rng(seed)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            at, value = rows[i]
            gradient = sign[i] * (w[at] @ value + bias) - 1 + alpha[i] * 0.5 / cost
            new = max(alpha[i] - gradient / curvature[i], 0.0)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                w[at] += step * value
                bias += step
                alpha[i] = new
    return w, bias


def fit_quality(features: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """The model for documents given as distinct hashed n-grams and labels 1 (good) or 0; a fifth sets the curve."""
    good = np.asarray(good)
    apart = np.arange(len(good)) % 5 == 0
    if min(np.bincount(good[~apart], minlength=2)) == 0:
        return QualityModel(np.zeros(1 << BITS))
    learn = [f for f, a in zip(features, apart) if not a]
    firsts = np.append(0, np.cumsum([len(f) for f in learn]))
    ratio = log_count_ratios(np.concatenate(learn), firsts, good[~apart])
    rows = [(f, ratio[f] / np.sqrt(max(len(f), 1))) for f in learn]
    w, bias = dual_coordinate_descent(rows, np.where(good[~apart] == 1, 1.0, -1.0), 1 << BITS)
    model = QualityModel((w * ratio).astype(np.float32), bias)
    held = [f for f, a in zip(features, apart) if a]
    margins = model.margins(np.concatenate(held), np.append(0, np.cumsum([len(f) for f in held])))
    model.slope, model.shift = logistic_curve(margins, good[apart])
    return model


def train(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """A model fitted to at most ``per_class`` good and as many poor labelled documents.

    Its curve is moved to the class shares of all labels, so that scores don't depend on the sample's shares.
    """
    rows = labelled_sample(documents, labels, "quality", per_class).toArrow()
    rows = rows.sort_by("text")
    features = []
    for texts in text_slices(rows["text"]):
        f, firsts = indicators(texts)
        features += np.split(f.astype(np.int32), firsts[1:-1]) if len(texts) else []
    good = np.asarray(rows["label"], dtype=np.int64)
    model = fit_quality(features, good)
    if model.slope:
        model.shift += odds_shift(labels, "quality", good)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for good) and ``predicted`` (1 from ``threshold`` on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(texts: pa.Array) -> list:
            score = shared.value.probabilities(texts)
            return [score, (score >= threshold).astype(np.int32)]

        return compute

    fields = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
    return map_texts(docs, text, fields, make, docs.columns if keep is None else keep)


def _model(spark: SparkSession, root: str) -> QualityModel:
    labels = spark.read.parquet(f"{root}/labels.parquet")
    modulus, held_out = HELD_OUT
    return train(spark.read.parquet(f"{root}/documents.parquet"), labels.where(id_remainder("doc_id", modulus) != held_out))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document under ``root``, by a model that never saw the held-out fold."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_quality(docs, _model(spark, root), keep=["doc_id"]).select(
        "doc_id", in_fold("doc_id", *HELD_OUT).alias("held_out"), "score", "predicted"
    )


def of_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The rows of ``docs`` whose text the model takes for good; the labelled documents under ``root`` teach it."""
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return score_quality(scored, _model(spark, root), keep=["row"]).where("predicted = 1").select("row.*")
