"""Tokens read back from wavelet files against the tokenizers library and plain arrays."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import token_store

ODD = ["It's", "don't", "'re", "'s", "sst'st", "<|endoftext|>", "<|", "|>", "ÉCOLE,", "é", "≠", "İ", "1234,5", " ", "　", "…,", "ß", "Σας", "x" * 70, "\x1c", "\x00", "😀", "﻿"]


def odd_texts(count, seed):
    rng = random.Random(seed)
    signs = list("aZ' \t\n\r.,!?-_<|>0é́ñ") + ODD
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 30))) for _ in range(count)]


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_whole_texts(vocabulary):
    from tokenizers import Tokenizer

    texts = [None, "", " ", *ODD, *odd_texts(20_000, 1)]
    ids, at = token_store.WordEncoder(vocabulary).documents(pa.array(texts))
    whole = Tokenizer.from_file(vocabulary)
    for k, text in enumerate(texts):
        assert ids[at[k] : at[k + 1]].tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1], repr(text)


@pytest.mark.parametrize("size, most", [(0, 1), (1, 1), (5, 1 << 20), (300_000, 50_000), (9_000, 3)])
def test_a_file_answers_as_the_plain_ids_do(size, most):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.zipf(1.3, size), most).astype("<u4")
    ends = np.array([size], np.int64)
    file = token_store.TokenFile(token_store.pack_tokens(pa.array([7]), ends, ids, 3, 4))
    assert (file.part, file.number, file.doc_ids.to_pylist()) == (3, 4, [7])
    assert (file.ids() == ids).all()
    for place in rng.integers(0, size, 50) if size else []:
        assert file.token(place) == ids[place]
    for token in {0, 1, 2, most, most + 1, 1 << 21, *ids[:20].tolist()}:
        low, high = sorted(rng.integers(0, size + 1, 2).tolist())
        assert file.count(token, low, high) == (ids[low:high] == token).sum()
        want = np.flatnonzero(ids == token)
        assert file.places(token).tolist() == want.tolist()
        assert file.places(token, 2, 3).tolist() == want[2:5].tolist()


def test_documents_round_trip_in_order(spark, scratch, vocabulary):
    from tokenizers import Tokenizer

    texts = [None, "", *odd_texts(300, 2), "word " * 5000]
    docs = [(i * 7 % 303, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame([*docs, (None, "no id", "x")], "doc_id long, text string, file string").repartition(5)
    token_store.write_tokens(table, f"{scratch}/tokens", vocabulary, file_tokens=400)
    rows = token_store.read_documents(spark, f"{scratch}/tokens").collect()
    assert len({(r.part, r.number) for r in rows}) > 5
    rows.sort(key=lambda r: (r.part, r.number, r.start))
    assert [r.doc_id for r in rows] == [None, *range(303)]
    whole, text = Tokenizer.from_file(vocabulary), {d: t for d, t, _ in docs}
    for r in rows[1:]:
        assert np.frombuffer(r.ids, "<u4").tolist() == [*whole.encode(text[r.doc_id] or "", add_special_tokens=False).ids, 1]
    word = whole.encode("word", add_special_tokens=False).ids[0]
    found = sorted((r.doc_id, r.place) for r in token_store.token_places(spark, f"{scratch}/tokens", word).collect())
    assert found == sorted((r.doc_id, k) for r in rows for k in np.flatnonzero(np.frombuffer(r.ids, "<u4") == word).tolist())


def test_listed_documents_follow_each_other(spark, scratch, vocabulary):
    docs = [(4, "b c"), (1, None), (4, "b c"), (2, "A long one."), (9, "")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(token_store.stored_tokens(spark, scratch).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [1, 2, 4, 4, 9]
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows[:-1]]]).tolist()
    assert rows[0].ids_crc32 == zlib.crc32(b"\1\0\0\0")


def test_an_empty_table_has_no_documents(spark, scratch, vocabulary):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert token_store.stored_tokens(spark, scratch).count() == 0
