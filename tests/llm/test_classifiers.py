"""The fitted classifiers on invented texts; the insults below are made up for these tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import quality, quality_rules, toxicity

INSULTS = ("grumblenose", "mudbrain", "sockeater")


def prose(draw, words):
    parts = ("ta", "ri", "mo", "len", "sa", "ku", "dor", "vin")
    return ["".join(draw.choice(parts, draw.integers(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def network():
    draw, texts, labels = np.random.default_rng(1), [], []
    for i in range(240):
        words = prose(draw, int(draw.integers(30, 120)))
        if i % 2:
            for _ in range(4):
                words[draw.integers(len(words))] = str(draw.choice(INSULTS))
        texts.append(" ".join(words))
        labels.append(i % 2)
    return toxicity.fit_network(texts, labels)


def test_toxic_words_are_found_anywhere_in_a_long_text(network):
    draw = np.random.default_rng(2)
    clean = [" ".join(prose(draw, 600)) for _ in range(20)]
    insult = "You MUDBRAIN, sockeater! grumblenose mudbrain"
    toxic = [f"{t} {insult}" for t in clean[:10]] + [f"{insult} {t}" for t in clean[10:]]
    scores = toxicity.document_scores(network, pa.array(clean + toxic))
    assert (scores[20:] >= toxicity.THRESHOLD).mean() >= 0.9
    assert (scores[:20] >= toxicity.THRESHOLD).mean() <= 0.1


def test_windows_cover_every_word():
    for words in (0, 1, 31, 32, 33, 48, 49, 100):
        read = toxicity.read_words(pa.array([" ".join(f"w{i}" for i in range(words))]))
        assert set(read.windows.ravel().tolist()) >= set(range(words))


def test_gradients_match_small_steps():
    network = toxicity.GatedNetwork(3)
    words = toxicity.read_words(pa.array(["one two three four", "five six " * 30]))
    network.known = {k: np.ones((1 << toxicity.BITS, 1), np.float32) for k in ("word", "char")}
    target = np.array([1, 0], np.float32)
    taken = {}
    network._adam = lambda gradients, rate: taken.update(gradients)
    network.draw = type("All", (), {"random": staticmethod(lambda shape: np.zeros(shape))})()
    network.learn(words, np.array([0, 1]), target, 0.1)

    def loss():
        p = toxicity._sigmoid(network.scores(words)[:2].astype(np.float64))
        return -np.mean(target * np.log(p) + (1 - target) * np.log(1 - p))

    for name in ("out", "attend", "ahead_gates", "back_state", "ahead_in", "back_bias"):
        at = (0,) * network.p[name].ndim
        before = network.p[name][at]
        losses = []
        for step in (0.02, -0.02):
            network.p[name][at] = before + step
            losses.append(loss())
        network.p[name][at] = before
        assert taken[name][1][at] == pytest.approx((losses[0] - losses[1]) / 0.04, abs=2e-3)


def poor(words, kind):
    if kind == 0:
        return " ".join(f"{w.upper()}!!" for w in words)
    return " ".join(w for w in words[:20] for _ in range(5))


def labelled_texts(seed, count):
    draw, texts, good = np.random.default_rng(seed), [], []
    for i in range(count):
        words = prose(draw, 100)
        good.append(i % 2)
        texts.append(" ".join(words) if i % 2 else poor(words, i // 2 % 2))
    return pa.array(texts), np.array(good)


def test_quality_of_unseen_texts():
    texts, good = labelled_texts(1, 200)
    features, firsts = quality.indicators(texts)
    model = quality.fit_quality(np.split(features, firsts[1:-1]), good)
    texts, good = labelled_texts(2, 80)
    assert ((model.probabilities(texts) >= 0.3) == (good == 1)).mean() >= 0.95


def test_dual_descent_reaches_the_least_loss():
    draw = np.random.default_rng(0)
    x, sign = draw.standard_normal((40, 5)), np.where(draw.random(40) < 0.5, 1.0, -1.0)
    w, b = quality.dual_coordinate_descent([(np.arange(5), v) for v in x], sign, 5, passes=400)
    cost = lambda w, b: (w @ w + b * b) / 2 + (np.maximum(0, 1 - sign * (x @ w + b)) ** 2).sum()
    nudges = draw.standard_normal((200, 6)) * 0.01
    assert all(cost(w, b) <= cost(w + n[:5], b + n[5]) for n in nudges)


def counts_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in lines
            lines.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_rule_counts():
    texts = ["", None, " a b c a b c\n a b\n\n a b\n|", "é é é é é #$ \n é \n é \nq", "x", "a b a b a b", "a\r\na\r\na"]
    counts = quality_rules.text_counts(quality_rules.parse(pa.array(texts)))
    assert [list(row) for row in zip(*(counts[c].tolist() for c in quality_rules.COUNTS))] == [counts_by_hand(t) for t in texts]


def test_rules_judge_unseen_texts():
    model = quality_rules.fit_rules(*labelled_texts(3, 200))
    texts, good = labelled_texts(4, 80)
    assert ((model.probabilities(quality_rules.parse(texts)) >= 0.3) == (good == 1)).mean() >= 0.9


def test_scores_keep_the_class_shares_of_all_labels(spark):
    draw = np.random.default_rng(5)
    rows = [(i, " ".join(prose(draw, 30)), int(i % 7 > 0)) for i in range(1400)]  # nothing in a text tells its label
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    texts = pa.array([r[1] for r in rows])
    scores = quality.train(table.drop("quality"), table.drop("text"), per_class=200).probabilities(texts)
    assert scores.mean() == pytest.approx(6 / 7, abs=0.08)
    scores = quality_rules.train(table.drop("quality"), table.drop("text"), per_class=200).probabilities(quality_rules.parse(texts))
    assert scores.mean() == pytest.approx(6 / 7, abs=0.08)
