"""Mined phrases against a direct count over all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import collocations


def pieces(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def by_counting(docs, least, ranks):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for words in pieces(text):
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inner = {}
    for (lang, words), a in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner[lang, words[i : i + k]] = max(a, inner.get((lang, words[i : i + k]), 0))
    rows = {}
    for (lang, words), a in candidates.items():
        if inner.get((lang, words), 0) < a:
            cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, found in rows.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:ranks], 1))


def made_up(seed, size):
    rng = random.Random(seed)
    words = ["of", "The", "the", "a", "New", "york", "é", "ÉA", "x\x00y", "　", *[f"w{i}" for i in range(25)]]
    passage = " ".join(f"p{i}" for i in range(40)) + " w1 w2 p3 p4 p5 p6 p7"
    texts = []
    for _ in range(size):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " - "]) for _ in range(rng.randrange(60)))
        texts.append((rng.choice(["en", "en", "de", None, "und", ""]), text + passage * (rng.random() < 0.3) + "no no no no no no no " * (rng.random() < 0.1)))
    return [*texts, ("en", None), (None, None), ("en", ""), ("de", " . ")]


@pytest.mark.parametrize("least, ranks", [(6, 50), (3, 2000), (20, 2000)])
def test_equals_a_direct_count(spark, least, ranks):
    docs = made_up(least, 700)
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, phrase int").repartition(4)
    found = collocations.best_phrases(collocations.mine_phrases(table, least=least), ranks)
    got = sorted(tuple(r) for r in found.select("language", "rank", "phrase", "a", "l", "r", "n", "score").collect())
    assert got == by_counting(docs, least, ranks)


def test_long_texts_are_cut_between_pieces():
    import pyarrow as pa

    rng = random.Random(1)
    text = "".join(rng.choice(["word ", "some ", "other", ". ", "\n", " "]) for _ in range(3_000_000))
    blocks = list(collocations.word_blocks([pa.record_batch([pa.array(["en", "de"]), pa.array([text, "ab cd"])], ["language", "text"])]))
    assert len(blocks) > 2
    whole = [w for p in pieces(text) for w in p]
    phrases = [p for words, _ in blocks for p in words.phrases(np.arange(len(words.starts)), np.ones(len(words.starts), int)).to_pylist()]
    assert phrases == [*whole, "ab", "cd"]
    assert sum(int(words.follows.sum()) for words, _ in blocks) == sum(max(len(p) - 1, 0) for p in pieces(text)) + 1


def test_repeated_passages_are_whole(spark):
    passage = " ".join(f"p{i}" for i in range(300))
    docs = [("en", f"{i} {passage} {i}.") for i in range(12)] + [("en", "one two three four five six seven")] * 12
    found = collocations.repeated_passages(spark.createDataFrame(docs, "lang string, text string"), least=10).collect()
    assert {(r.phrase, r["count"]) for r in found} == {(passage, 12), ("one two three four five six seven", 12)}


def test_an_empty_table_has_no_phrases(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    assert collocations.collocations(spark, scratch).collect() == []
