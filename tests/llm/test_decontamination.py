import time

import numpy as np

from orderlens.llm import decontamination as dc

ITEM = " ".join(f"term{i}" for i in range(40))


def leaks(spark, texts, items, **more):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in dc.find_leaks(docs, benchmark, ["doc_id"]).collect()}


def test_passages_are_found_whatever_words_were_replaced(spark):
    draw, texts = np.random.default_rng(5), []
    for _ in range(30):
        words = ITEM.upper().split()
        for at in draw.choice(40, 4, replace=False):
            words[at] = "other"
        texts.append("before, " + ", ".join(words) + " and after")
    clean = [" ".join(f"free{x}" for x in draw.integers(0, 50, 200)) for _ in range(5)]
    found = leaks(spark, texts + clean + [None, "", " ".join(ITEM.split()[:9])], [ITEM, None, "", "two words"])
    assert set(found) == {(i, 0) for i in range(30)}
    assert all(r.first_word <= 1 + 12 and 24 <= r.equal_words <= 36 for r in found.values())


def test_short_items_and_long_ones(spark):
    short = "nine words are here to be found as one"
    long = " ".join(f"long{i}" for i in range(1500))
    found = leaks(spark, [f"x {short} y", " ".join(long.split()[900:960]), short[:-4]], [short, long])
    assert set(found) == {(0, 0), (1, 1)}
    assert found[1, 1].item_first_word == 900 and found[1, 1].equal_words == 60


def test_a_benchmark_of_many_blocks_finds_the_same(spark):
    items = [" ".join(f"i{k}w{i}" for i in range(30)) for k in range(20)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    blocks = dc.benchmark_blocks(benchmark, block_words=100)
    assert len(blocks) > 3 and sorted(i for b in blocks for i in b.ids) == list(range(20))
    texts = [f"before {items[k]} after" for k in (3, 11, 19)] + ["none of them"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    id_type = benchmark.schema["item_id"].dataType
    found = [(r.doc_id, x.item_id) for b in blocks for r in dc.with_leaks(docs, b, id_type).collect() for x in r.leaks]
    assert sorted(found) == [(0, 3), (1, 11), (2, 19)]


def test_every_separate_stretch_is_reported(spark):
    item = [f"w{i}" for i in range(200)]
    text = item[:40] + ["other"] * 120 + item[160:] + ["more"] + item[60:80]
    docs = spark.createDataFrame([(0, " ".join(text))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = sorted((r.first_word, r.n_words, r.item_first_word) for r in dc.find_leaks(docs, benchmark, ["doc_id"]).collect())
    assert found == [(0, 40, 0), (160, 40, 160), (201, 20, 60)]


def test_leaks_equal_a_search_without_seeds(spark):
    draw = np.random.default_rng(8)
    words = lambda n, most: [f"v{x}" for x in draw.integers(0, most, n)]
    items = [words(n, 500) for n in (1, 3, 7, 8, 11, 12, 13, 30, 60)]
    texts = []
    for _ in range(60):
        text = words(30, 500)
        for k in draw.choice(len(items), 2):
            start = draw.integers(0, max(len(items[k]) - 20, 1))
            text += items[k][start : start + draw.integers(1, 40)] + words(20, 500)
        texts.append(text)
    want = set()
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            least, row = min(len(item), 14), 0  # equal words in a row; 13 of them need not hold a seed
            for shift in range(-len(item), len(text)):
                row = 0
                for k in range(max(0, -shift), min(len(item), len(text) - shift)):
                    row = row + 1 if text[k + shift] == item[k] else 0
                    if row >= least:
                        want.add((t, i))
    found = set(leaks(spark, [" ".join(t) for t in texts], [" ".join(i) for i in items]))
    assert want <= found and len(found - want) <= 3


def test_texts_of_one_word_take_seconds(spark):
    began = time.monotonic()
    assert leaks(spark, ["same " * 100_000], ["same " * 400])
    assert time.monotonic() - began < 60
