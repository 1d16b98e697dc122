from collections import Counter
from math import log10

import pytest

from orderlens.llm import language_model as lm

TEXTS = ["a b c a b d", "a b c", None, " ", "x", "x", "q w e r t y a b c a b", "a " * 50]


def scores_by_hand(order):
    words = [(t or "").split() for t in TEXTS]
    counts = Counter(tuple(w[i : i + n]) for w in words for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(map(len, words))

    def score(w, i):
        factor = 1.0
        for n in range(min(order, i + 1), 1, -1):
            gram = tuple(w[i - n + 1 : i + 1])
            if counts[gram] >= lm.LEAST_COUNT:
                return log10(factor * counts[gram] / counts[gram[:-1]])
            factor *= lm.BACKOFF
        return log10(factor * counts[w[i],] / total)

    return [sum(score(w, i) for i in range(len(w))) / len(w) if w else None for w in words]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 40)
    monkeypatch.setattr(lm, "PARTITION_NGRAMS", 30)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in lm.score_documents(docs, order=order).collect()}
    for i, want in enumerate(scores_by_hand(order)):
        assert found[i].n_words == len((TEXTS[i] or "").split())
        assert found[i].score == (want if want is None else pytest.approx(want))


def test_scores_look_two_words_back(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in lm.score_documents(docs).collect()}
    assert [found[i] for i in range(len(TEXTS))] == [want if want is None else pytest.approx(want) for want in scores_by_hand(3)]
