"""Quality rules: counts every reader can check, and a learned verdict on what they let pass.

The counts (words, characters in words, symbols, repeated lines, words inside repeated runs)
come from whole texts. Two fixed rules on them reject texts that are too short or mostly
repetition. The rest is judged by a logistic regression over hashed word and character n-grams,
fitted to labelled documents, with its probabilities calibrated on documents kept out of the fit.

Words are runs of anything but ASCII white space.

Defined results: an empty or NULL text has no words, all counts 0, and fails the base rules;
repeated rows are judged alike; an empty table gives an empty table; without labelled documents
of both kinds the base rules alone decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from orderlens.llm.labelled import labelled_sample, logistic_curve, odds_shift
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

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
THRESHOLD = 0.3
WORD_BITS, CHAR_BITS = 17, 16
PER_CLASS = 2000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NOT_NEWLINE = np.ones(256, dtype=bool)
_NOT_NEWLINE[10] = False


def _seen_before(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item whether an equal one comes earlier in its text, and whether any equal one is there."""
    keyed = hashes ^ (rows.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    later, any_equal = np.zeros(len(keyed), bool), np.zeros(len(keyed), bool)
    later[order[1:]] = same
    any_equal[order[1:]] = same
    any_equal[order[:-1]] |= same
    return later, any_equal


@dataclass
class Parsed:
    """Bytes, words and their hashes of some texts."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    words: np.ndarray


def parse(texts: pa.Array) -> Parsed:
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, RAW_WORD)
    return Parsed(data, offsets, starts, ends, firsts, span_hashes(data, starts, ends))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def text_counts(p: Parsed) -> dict[str, np.ndarray]:
    """The counts of :data:`COUNTS` for each text."""
    character = (p.data & 0xC0) != 0x80  # the first byte of a code point
    lines, line_ends, line_firsts = word_spans(p.data, p.offsets, _NOT_NEWLINE)
    with_word = np.searchsorted(p.starts, line_ends) > np.searchsorted(p.starts, lines)
    later, _ = _seen_before(span_hashes(p.data, lines, line_ends), row_numbers(line_firsts))
    runs, run_firsts = ngram_hashes(p.words, p.firsts, 3)
    _, repeated = _seen_before(runs, row_numbers(run_firsts))
    begins = np.flatnonzero(repeated) - run_firsts[row_numbers(run_firsts)[repeated]]
    begins = begins + p.firsts[row_numbers(run_firsts)[repeated]]
    covered = np.zeros(len(p.words), bool)
    for k in range(3):
        covered[begins + k] = True
    return {
        "n_words": np.diff(p.firsts).astype(np.int64),
        "word_chars": _per_text(character & RAW_WORD[p.data], p.offsets),
        "n_symbols": _per_text(_SYMBOL[p.data], p.offsets),
        "n_dup_lines": _per_text(later & with_word, line_firsts),
        "n_repeat_words": _per_text(covered, p.firsts),
    }


def ngram_features(p: Parsed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed single words, word pairs and character 3-grams of each text: features, weights, firsts.

    A feature weighs one plus the logarithm of its count, and a text's weights have length one.
    """
    texts = len(p.offsets) - 1
    keys = []
    for n in (1, 2):
        h, at = ngram_hashes(p.words, p.firsts, n)
        keys.append(row_numbers(at) << 20 | (h >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    if len(p.data) > 2:
        three = p.data[:-2].astype(np.uint32) | p.data[1:-1].astype(np.uint32) << 8 | p.data[2:].astype(np.uint32) << 16
        rows = row_numbers(p.offsets)
        inside = rows[:-2] == rows[2:]
        hashed = (three * np.uint32(2654435761)) >> np.uint32(32 - CHAR_BITS)
        keys.append((rows[:-2] << 20 | (hashed.astype(np.int64) + (1 << WORD_BITS)))[inside])
    keys = np.concatenate(keys)
    keys.sort()
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    weights = 1 + np.log(np.diff(np.append(at, len(keys))))
    firsts = np.searchsorted(keys[at], np.arange(texts + 1) << 20)
    norms = np.sqrt(np.bincount(row_numbers(firsts), weights**2, minlength=texts))
    return keys[at] & ((1 << 20) - 1), (weights / np.repeat(norms, np.diff(firsts))).astype(np.float32), firsts


@dataclass
class RulesModel:
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    shift: float = 10.0

    def margins(self, features: np.ndarray, values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return np.bincount(row_numbers(firsts), self.weights[features] * values, minlength=len(firsts) - 1) + self.bias

    def probabilities(self, p: Parsed) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*ngram_features(p)) + self.shift, -30, 30)))


def fit_rules(texts: pa.Array, good: np.ndarray, passes: int = 60, rate: float = 2.0, keep: float = 1e-5) -> RulesModel:
    """Logistic regression by adaptive gradient steps over whole slices; every fifth text sets the curve."""
    size = (1 << WORD_BITS) + (1 << CHAR_BITS)
    model = RulesModel(np.zeros(size))
    if len(set(good.tolist())) < 2:
        return model
    parts, at = [], 0
    for piece in text_slices(texts):
        parts.append((*ngram_features(parse(piece)), good[at : at + len(piece)], np.arange(at, at + len(piece)) % 5 == 0))
        at += len(piece)
    squares, bias_square = np.full(size, 1e-6), 1e-6
    for _ in range(passes):
        for features, values, firsts, label, apart in parts:
            error = 1 / (1 + np.exp(-np.clip(model.margins(features, values, firsts), -30, 30))) - label
            error = np.where(apart, 0, error) / max(1, (~apart).sum())
            g = np.bincount(features, np.repeat(error, np.diff(firsts)) * values, minlength=size) + keep * model.weights
            squares += g * g
            bias_square += error.sum() ** 2
            model.weights -= rate * 0.1 * g / np.sqrt(squares)
            model.bias -= rate * 0.1 * error.sum() / np.sqrt(bias_square)
    apart = np.concatenate([x[4] for x in parts])
    margins = np.concatenate([model.margins(*x[:3]) for x in parts])
    model.slope, model.shift = logistic_curve(margins[apart], good[apart])
    model.weights = model.weights.astype(np.float32)
    return model


def train(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> RulesModel:
    """A model fitted to at most ``per_class`` good and as many poor labelled documents.

    Its curve is moved to the class shares of all labels, so that scores don't depend on the sample's shares.
    """
    rows = labelled_sample(documents, labels, "quality", per_class).toArrow().sort_by("text")
    order = np.random.default_rng(5).permutation(len(rows))
    rows = rows.take(pa.array(order))
    good = np.asarray(rows["label"], dtype=np.int64)
    model = fit_rules(rows["text"].combine_chunks(), good)
    if model.slope:
        model.shift += odds_shift(labels, "quality", good)
    return model


def judge_quality(
    docs: DataFrame, model: RulesModel, text: str = "text", keep: list[str] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` with the counts, ``base_failed``, the calibrated ``score`` and ``kept`` for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(texts: pa.Array) -> list:
            p = parse(texts)
            counts = text_counts(p)
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
            )
            score = shared.value.probabilities(p)
            return [*(counts[c] for c in COUNTS), failed, ~failed & (score >= threshold), score]

        return compute

    fields = [StructField(c, LongType()) for c in COUNTS]
    fields += [StructField("base_failed", BooleanType()), StructField("kept", BooleanType()), StructField("score", DoubleType())]
    return map_texts(docs, text, fields, make, docs.columns if keep is None else keep)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judge_quality(docs, model, keep=["doc_id"])
