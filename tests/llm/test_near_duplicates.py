from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlens.llm import near_duplicates as nd
from orderlens.llm.tables import group_links


def shingle_counts(text):
    words = (text or "").split()
    n = min(nd.SHINGLE, len(words)) or 1
    return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if words else Counter()


def similarity(a, b):
    x, y = shingle_counts(a), shingle_counts(b)
    return sum((x & y).values()) / sum((x | y).values()) if x or y else 1.0


def test_signatures_estimate_weighted_similarity():
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words[:150] + [f"x{i}" for i in range(50)]), "go " * 40, "go " * 25]
    ids, counts, firsts = nd.shingles(pa.array(texts))
    signature = nd.signatures(ids, counts, firsts, 2000)
    for a, b in ((0, 1), (2, 3), (0, 2)):
        assert abs((signature[a] == signature[b]).mean() - similarity(texts[a], texts[b])) < 0.05


def test_classes_equal_brute_force(spark):
    draw, texts = np.random.default_rng(4), []
    for size in (1, 2, 5, 9, 3):
        base = [f"w{x}" for x in draw.integers(0, 10_000, 300)]
        for _ in range(size):
            copy = list(base)
            for at in draw.choice(300, 3, replace=False):
                copy[at] = f"new{draw.integers(1 << 30)}"
            texts.append(" ".join(copy))
    texts += ["a b", "a b", "a c", None, "", " \n", texts[0], "one two three four five six"]
    classes = {i: i for i in range(len(texts))}
    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= nd.SIMILARITY:
                a, b = sorted((classes[i], classes[j]))
                classes = {k: a if v == b else v for k, v in classes.items()}
    rows = [(i, t) for i, t in enumerate(texts)]
    found = nd.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.class_id for r in found.collect()} == classes


def edited(draw, words, places):
    """The words with new ones at the given places."""
    return " ".join(f"new{draw.integers(1 << 40)}" if i in places else w for i, w in enumerate(words))


def test_copies_that_resemble_only_their_original_join_it(spark):
    draw, words = np.random.default_rng(6), [f"w{i}" for i in range(300)]
    texts = [" ".join(words)] + [edited(draw, words, set(draw.choice(58, 5, replace=False) * 5 + 7)) for _ in range(1000)]
    assert min(similarity(texts[0], x) for x in texts[1:]) >= nd.SIMILARITY > similarity(texts[1], texts[2])
    found = nd.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert {r.class_id for r in found.collect()} == {0}


def test_rare_shingles_lead_to_all_similar_pairs(spark):
    draw, passage, texts = np.random.default_rng(8), [f"w{i}" for i in range(220)], []
    for _ in range(20):
        words = passage + [f"own{draw.integers(1 << 40)}" for _ in range(80)]
        texts += [" ".join(words), edited(draw, words, {20, 250}), edited(draw, words, {60, 120, 180, 240})]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    contents = nd.with_content(docs, "text", ["doc_id"])
    ids = {bytes(r.content): r.doc_id for r in contents.collect()}
    sets = nd.shingle_sets(docs, "text", contents)
    rest = nd.rare_shingle_links(sets.withColumn("root", F.col("content")), nd.SIMILARITY)
    found = {tuple(sorted((ids[bytes(r.a)], ids[bytes(r.b)]))) for r in nd.checked(rest, sets, nd.SIMILARITY).collect()}
    pairs = [(i, j) for j in range(len(texts)) for i in range(j)]
    assert found == {(i, j) for i, j in pairs if similarity(texts[i], texts[j]) >= nd.SIMILARITY} != set()
    assert rest.count() < len(pairs) / 10


def test_links_of_any_shape_become_groups(spark):
    chain, star = [(i, i + 1) for i in range(40)], [(100, 101 + i) for i in range(30)]
    found = group_links(spark.createDataFrame(chain + star + [(200, 201), (201, 200), (7, 7)], "a long, b long"))
    roots = {r.node: r.root for r in found.collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {101 + i: 100 for i in range(30)} | {201: 200}
