"""Toxic documents, found by a bidirectional gated recurrent network over overlapping windows.

Every word enters the network as a hashed word vector and the mean of the vectors of its
hashed character 4-grams, so that spellings never seen in training still look familiar. Two
gated recurrent layers read a window of words in both directions, attention pools their states,
and a logistic unit scores the window. A document is as toxic as its worst window, and the
windows overlap by half and cover the whole text.

The network is fitted in numpy on a bounded, balanced sample of labelled documents. Labels say
nothing about where in a document the toxic words are: each pass therefore learns from the
windows that score highest in each document, plus some drawn at random. A logistic curve fitted
on documents kept out of training turns a worst window's score into a probability.

Defined results: an empty, blank or NULL text has one empty window and gets its low score;
repeated rows are scored alike; an empty table gives an empty table; without labelled documents
of both kinds the network keeps its starting weights and rejects nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from orderlens.llm.labelled import id_remainder, in_fold, labelled_sample, logistic_curve
from orderlens.llm.text_arrays import (
    PLAIN_WORD,
    map_texts,
    ragged_ranges,
    span_hashes,
    text_bytes,
    text_slices,
    word_spans,
)

WINDOW = 32
STEP = WINDOW // 2
BITS = 18  # of the hashed tables of word and character vectors
SIZE = 8  # of a word vector, of a character vector, and of each direction's state
PER_CLASS = 1200
TRAINED = 12_000  # documents read in training, repeats included
FIRST_WINDOWS = 20_000  # tried in each of the first passes
SHOWN = 0.6  # share of the word inputs that a training step sees
LEAST_SEEN = 3  # training documents that must have a word or 4-gram for its vector to count
THRESHOLD = 0.3
HELD_OUT = (4, 2)

_LETTER = np.where(PLAIN_WORD, np.arange(256), 32).astype(np.uint32)


@dataclass
class Words:
    """The distinct words of some texts, and the texts as windows over them."""

    word: np.ndarray  # hashed word per distinct word
    grams: np.ndarray  # hashed character 4-grams of all distinct words
    gram_at: np.ndarray  # where each distinct word's 4-grams begin, and their total
    windows: np.ndarray  # (windows, WINDOW) numbers of distinct words; the last number is padding
    document: np.ndarray  # the text of each window


def read_words(texts: pa.Array) -> Words:
    """Splits lower-cased texts into words and lays overlapping windows over all of them."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    starts, ends, firsts = word_spans(data, offsets, PLAIN_WORD)
    coded = pa.array(span_hashes(data, starts, ends)).dictionary_encode()
    distinct, number = np.asarray(coded.dictionary), np.append(np.asarray(coded.indices), len(coded.dictionary))
    at = np.empty(len(distinct), np.int64)
    at[number[-2::-1]] = np.arange(len(starts))[::-1]

    padded = np.concatenate([[np.uint32(32)], _LETTER[data], np.full(3, 32, np.uint32)])
    four = padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16) | padded[3:] << np.uint32(24)
    many = np.maximum(ends[at] - starts[at] - 1, 1)
    grams = (four[ragged_ranges(starts[at], many)] * np.uint32(2654435761)) >> np.uint32(32 - BITS)

    length = np.diff(firsts)
    count = np.maximum(-(-(length - WINDOW) // STEP), 0) + 1
    document = np.repeat(np.arange(len(length)), count)
    begin = ragged_ranges(np.zeros_like(count), count) * STEP
    begin = np.minimum(begin, np.maximum(length - WINDOW, 0)[document])
    within = begin[:, None] + np.arange(WINDOW)
    cells = np.where(within < length[document][:, None], within + firsts[:-1][document][:, None], len(number) - 1)
    return Words(
        (distinct >> np.uint64(64 - BITS)).astype(np.int64), grams, np.append(0, np.cumsum(many)), number[cells], document
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedNetwork:
    """Bidirectional gated recurrent units with attention pooling, their gradients and Adam's steps."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.p = {
            "word": normal(1 << BITS, SIZE, scale=0.01),
            "char": normal(1 << BITS, SIZE, scale=0.1),
            "attend": normal(2 * SIZE, scale=0.3),
            "out": normal(2 * SIZE, scale=0.3),
            "bias": np.full(1, -2, np.float32),
            "curve": np.array([1.0, 0.0]),
        }
        for way in ("ahead", "back"):
            self.p[f"{way}_in"] = normal(2 * SIZE, 3 * SIZE, scale=0.35)
            self.p[f"{way}_gates"] = normal(SIZE, 2 * SIZE, scale=0.3)
            self.p[f"{way}_state"] = normal(SIZE, SIZE, scale=0.3)
            self.p[f"{way}_bias"] = np.zeros(3 * SIZE, np.float32)
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps, self.draw = 0, draw

    def know(self, parts: list[Words]) -> None:
        """Zeroes for good the vectors of what is too rare in the training documents, which would only be memorised."""
        seen = {k: np.zeros(1 << BITS) for k in ("word", "char")}
        for w in parts:
            size = len(w.word) + 1
            pairs = np.unique(np.repeat(w.document * size, WINDOW) + w.windows.ravel())
            documents = np.bincount(pairs % size, minlength=size)[:-1]
            seen["word"] += np.bincount(w.word, documents, 1 << BITS)
            seen["char"] += np.bincount(w.grams, np.repeat(documents, np.diff(w.gram_at)), 1 << BITS)
        self.known = {k: (v >= LEAST_SEEN).astype(np.float32)[:, None] for k, v in seen.items()}
        for k, known in self.known.items():
            self.p[k] *= known

    def word_inputs(self, w: Words) -> np.ndarray:
        """Word vector and mean character vector of each distinct word, and zeros for padding."""
        out = np.zeros((len(w.word) + 1, 2 * SIZE), np.float32)
        if len(w.word):
            out[:-1, :SIZE] = self.p["word"][w.word]
            out[:-1, SIZE:] = np.add.reduceat(self.p["char"][w.grams], w.gram_at[:-1], axis=0)
            out[:-1, SIZE:] /= np.diff(w.gram_at)[:, None]
        return out

    def _run(self, way: str, inputs: np.ndarray, cells: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states of one direction, (WINDOW, windows, SIZE); ``keep`` gets what the gradients need.

        A logistic gate is (1 + tanh(x / 2)) / 2, and tanh is the faster one here. The update gate,
        the reset gate and the new state are separate arrays, so that each step works on
        contiguous memory.
        """
        given = inputs @ self.p[f"{way}_in"] + self.p[f"{way}_bias"]
        given[:, : 2 * SIZE] *= 0.5
        given_z, given_r, given_n = (np.ascontiguousarray(given[:, i : i + SIZE]) for i in (0, SIZE, 2 * SIZE))
        gates, inner = self.p[f"{way}_gates"] * np.float32(0.5), self.p[f"{way}_state"] * np.float32(0.5)
        to_z, to_r = np.ascontiguousarray(gates[:, :SIZE]), np.ascontiguousarray(gates[:, SIZE:])
        states = np.empty((WINDOW, cells.shape[1], SIZE), np.float32)
        h = np.zeros((cells.shape[1], SIZE), np.float32)
        for t in range(WINDOW) if way == "ahead" else range(WINDOW - 1, -1, -1):
            z, r, new = (x.take(cells[t], axis=0) for x in (given_z, given_r, given_n))
            z += h @ to_z
            r += h @ to_r
            np.tanh(z, out=z)
            np.tanh(r, out=r)
            reset = r * h
            reset += h
            new += reset @ inner
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, h, (1 + z) / 2, (1 + r) / 2, new))
            step = new - h
            step *= 0.5
            z *= step
            z += step
            h = np.add(h, z, out=states[t])
        return states

    def _pool(self, states: np.ndarray, cells: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
        logits = states @ self.p["attend"]
        logits[cells == padding] = -30
        weights = np.exp(logits - logits.max(axis=0))
        weights /= weights.sum(axis=0)
        return weights, np.einsum("tb,tbh->bh", weights, states)

    def scores(self, w: Words, block: int = 1024) -> np.ndarray:
        """The log-odds of each window."""
        inputs = self.word_inputs(w)
        out = np.empty(len(w.windows), np.float32)
        for i in range(0, len(out), block):
            part = np.ascontiguousarray(w.windows[i : i + block].T)
            states = np.concatenate([self._run(way, inputs, part) for way in ("ahead", "back")], axis=2)
            out[i : i + block] = self._pool(states, part, len(w.word))[1] @ self.p["out"] + self.p["bias"]
        return out

    def learn(self, w: Words, chosen: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One step of Adam on the chosen windows against their targets."""
        used, windows = np.unique(w.windows[chosen], return_inverse=True)
        windows = windows.reshape(len(chosen), WINDOW)
        padding = len(used) - 1 if used[-1] == len(w.word) else -1
        real = used[used < len(w.word)]
        many = np.diff(w.gram_at)[real]
        few = Words(w.word[real], w.grams[ragged_ranges(w.gram_at[real], many)], np.append(0, np.cumsum(many)), windows, chosen)
        # Hiding words, and either kind of vector, keeps the network from knowing windows by heart.
        shown = np.repeat(self.draw.random((len(real) + 1, 2)) < SHOWN, SIZE, axis=1).astype(np.float32)
        inputs = self.word_inputs(few) * shown[: len(few.word) + 1]
        keep: dict[str, list] = {"ahead": [], "back": []}
        cells = np.ascontiguousarray(windows.T)
        states = np.concatenate([self._run(k, inputs, cells, keep[k]) for k in keep], axis=2)
        weights, pooled = self._pool(states, cells, padding)
        error = (_sigmoid(pooled @ self.p["out"] + self.p["bias"]) - target).astype(np.float32) / len(target)

        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_weights = np.einsum("bh,tbh->tb", to_pooled, states)
        to_logits = weights * (to_weights - (weights * to_weights).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", to_logits, states)
        to_states = weights[:, :, None] * to_pooled + to_logits[:, :, None] * self.p["attend"]

        to_inputs = np.zeros_like(inputs)
        for k, half in (("ahead", slice(0, SIZE)), ("back", slice(SIZE, None))):
            gates, inner = self.p[f"{k}_gates"], self.p[f"{k}_state"]
            to_given = np.zeros((len(inputs), 3 * SIZE), np.float32)
            g[f"{k}_gates"], g[f"{k}_state"] = np.zeros_like(gates), np.zeros_like(inner)
            carried = np.zeros((len(chosen), SIZE), np.float32)
            for t, h, z, r, new in reversed(keep[k]):
                dh = carried + to_states[t][:, half]
                dn = dh * z * (1 - new * new)
                to_rh = dn @ inner.T
                dzr = np.concatenate([dh * (new - h) * z * (1 - z), to_rh * h * r * (1 - r)], axis=1)
                g[f"{k}_gates"] += h.T @ dzr
                g[f"{k}_state"] += (r * h).T @ dn
                carried = dh * (1 - z) + to_rh * r + dzr @ gates.T
                np.add.at(to_given, cells[t], np.concatenate([dzr, dn], axis=1))
            g[f"{k}_in"], g[f"{k}_bias"] = inputs.T @ to_given, to_given.sum(axis=0)
            to_inputs += to_given @ self.p[f"{k}_in"].T

        self.steps += 1
        self._adam({k: (slice(None), v) for k, v in g.items()}, rate)
        to_inputs = (to_inputs * shown)[: len(real)]
        spread = np.repeat(to_inputs[:, SIZE:] / many[:, None], many, axis=0)
        rows = {"word": _summed(few.word, to_inputs[:, :SIZE]), "char": _summed(few.grams, spread)}
        self._adam({k: (at, v * self.known[k][at]) for k, (at, v) in rows.items()}, rate)

    def _adam(self, gradients: dict, rate: float) -> None:
        """Adam's update; of the hashed tables only the rows that occurred move."""
        for k, (rows, g) in gradients.items():
            m, v = self.moments[k]
            m[rows] = 0.9 * m[rows] + 0.1 * g
            v[rows] = 0.99 * v[rows] + 0.01 * g * g
            ahead, spread = m[rows] / (1 - 0.9**self.steps), v[rows] / (1 - 0.99**self.steps)
            self.p[k][rows] -= rate * ahead / (np.sqrt(spread) + 1e-8)


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(rows, return_inverse=True)
    out = np.zeros((len(distinct), values.shape[1]), np.float32)
    np.add.at(out, at, values)
    return distinct, out


def fit_network(texts: list[str], toxic: list[int], batch: int = 128, seed: int = 7) -> GatedNetwork:
    """Fits the network to documents labelled 1 (toxic) or 0; fewer documents are read more often."""
    passes = min(max(TRAINED // max(len(texts), 1), 10), 80)
    network, draw = GatedNetwork(seed), np.random.default_rng(seed)
    if len(set(toxic)) < 2:
        return network
    order = draw.permutation(len(texts))
    shuffled = pa.array([texts[i] for i in order], pa.large_string())
    labels, apart = np.array(toxic, np.float32)[order], np.arange(len(texts)) % 5 == 0
    learnt, parts, at = labels[~apart], [], 0
    for piece in text_slices(shuffled.filter(pa.array(~apart))):
        parts.append((read_words(piece), learnt[at : at + len(piece)]))
        at += len(piece)
    network.know([words for words, _ in parts])
    share = min(1.0, FIRST_WINDOWS / sum(len(words.windows) for words, _ in parts))
    for done in range(passes):
        for k in draw.permutation(len(parts)):
            words, label = parts[k]
            if done < 3:  # nothing is known yet of where the toxic words are: learn from windows anywhere
                top, more = np.zeros(0, np.int64), np.flatnonzero(draw.random(len(words.windows)) < share)
            else:
                ranked = np.lexsort((-network.scores(words), words.document))
                top = ranked[np.append(True, np.diff(words.document[ranked]) > 0)]
                clean = np.flatnonzero(label[words.document] == 0)
                more = draw.choice(clean, min(len(clean), len(top) // 2), replace=False)
            toxic_top, clean_top = (top[label[words.document[top]] == x] for x in (1, 0))
            if len(toxic_top):
                top = np.concatenate([clean_top, np.tile(toxic_top, max(1, len(clean_top) // len(toxic_top)))])
            chosen = draw.permutation(np.concatenate([top, more]))
            for i in range(0, len(chosen), batch):
                some = chosen[i : i + batch]
                network.learn(words, some, label[words.document[some]], 0.01 if done < passes * 2 // 3 else 0.003)
    margins = np.concatenate([worst_windows(network, piece) for piece in text_slices(shuffled.filter(pa.array(apart)))])
    network.p["curve"] = np.array(logistic_curve(margins, labels[apart]))
    return network


def worst_windows(network: GatedNetwork, texts: pa.Array) -> np.ndarray:
    """The log-odds of each text's worst window."""
    words = read_words(texts)
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, words.document, network.scores(words))
    return worst


def document_scores(network: GatedNetwork, texts: pa.Array) -> np.ndarray:
    """The probability that each text is toxic, from its worst window by the fitted curve."""
    slope, shift = network.p["curve"]
    return _sigmoid(slope * worst_windows(network, texts) + shift)


def train(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> GatedNetwork:
    """A network fitted to at most ``per_class`` toxic and as many clean labelled documents.

    The sample has a larger share of toxic documents than the labels; the curve is moved by the ratio of
    the odds, so that scores are probabilities for documents as they come.
    """
    rows = labelled_sample(documents, labels, "toxic", per_class).toArrow()
    rows = rows.sort_by([("label", "ascending"), ("text", "ascending")])
    toxic = rows["label"].to_pylist()
    network = fit_network(rows["text"].to_pylist(), toxic)
    share = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0]
    if 0 < sum(toxic) < len(toxic) and 0 < share < 1:
        network.p["curve"][1] += np.log(share / (1 - share)) - np.log(sum(toxic) / (len(toxic) - sum(toxic)))
    return network


def score_toxicity(
    docs: DataFrame, network: GatedNetwork, text: str = "text", keep: list[str] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for each whole text."""
    weights = docs.sparkSession.sparkContext.broadcast(network.p)

    def make():
        reader = GatedNetwork.__new__(GatedNetwork)
        reader.p = weights.value

        def compute(texts: pa.Array) -> list:
            score = document_scores(reader, texts).astype(np.float64)
            return [score, (score >= threshold).astype(np.int32)]

        return compute

    fields = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
    return map_texts(docs, text, fields, make, docs.columns if keep is None else keep)


def _network(spark: SparkSession, root: str) -> GatedNetwork:
    labels = spark.read.parquet(f"{root}/labels.parquet")
    modulus, held_out = HELD_OUT
    return train(spark.read.parquet(f"{root}/documents.parquet"), labels.where(id_remainder("doc_id", modulus) != held_out))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document under ``root``, by a network that never saw the held-out fold."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_toxicity(docs, _network(spark, root), keep=["doc_id"]).select(
        "doc_id", in_fold("doc_id", *HELD_OUT).alias("held_out"), "score", "predicted"
    )


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The rows of ``docs`` whose text isn't toxic; the labelled documents under ``root`` teach the network."""
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    return score_toxicity(scored, _network(spark, root), keep=["row"]).where("predicted = 0").select("row.*")
