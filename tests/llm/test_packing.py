import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.llm import packing


def test_plan_uses_every_piece_once_and_fills_exactly():
    draw = np.random.default_rng(6)
    counts = np.append(0, draw.integers(0, 30, 64))
    plan = packing.plan_sequences(counts)
    used = Counter()
    for lengths, times in plan:
        assert 0 < sum(lengths) <= 64 and times > 0
        for x in lengths:
            used[x] += times
    assert [used[i] for i in range(65)] == counts.tolist()
    assert sum(t for _, t in plan) <= best_fit_decreasing(counts)


def best_fit_decreasing(counts):
    gaps = []
    for length in np.repeat(np.arange(len(counts)), counts)[::-1].tolist():
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting, default=len(counts) - 1)
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


@pytest.mark.parametrize("lengths, sequences", [((6, 4), 1), ((5, 3, 2), 1), ((4, 3, 2, 1), 1), ((9, 9, 1), 2), ((7, 7), 2), ((), 0)])
def test_small_plans(lengths, sequences):
    assert sum(t for _, t in packing.plan_sequences(np.bincount(lengths, minlength=11) if lengths else np.zeros(11))) == sequences


@pytest.fixture(scope="module")
def tokenizer_folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_very_long_blanks_are_encoded(tokenizer_folder):
    path = os.path.join(tokenizer_folder, "byte_bpe_50k.tiktoken")
    ids = packing.encode_text(path, "a" + " " * 2_000_000 + "b")
    assert len(ids) == 2_000_001 and ids[:9] + ids[-9:] == packing.encode_text(path, "a" + " " * 17 + "b")


def test_pieces_hold_the_tokens_of_whole_texts(spark, tokenizer_folder):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(tokenizer_folder, "byte_bpe_50k.json"))
    texts = ["", None, "a  b\n \n c", "it's 'll 12é <b> \u00a0 x", "word and more " * 900, "same", "same", "one <|endoftext|> two<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.token_pieces(docs, os.path.join(tokenizer_folder, "byte_bpe_50k.tiktoken"), ["doc_id"], capacity=64)
    rows = packing.pack(pieces, 64).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found[r.doc_id])
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(found[r.doc_id]) - r.start and (r.length == 64 or r.piece == 0)
        sequences[r.sequence_id].append((r.offset, r.length))
    want = {i: [*reference.encode(t or "", add_special_tokens=False).ids, packing.END_TOKEN] for i, t in enumerate(texts)}
    assert found == want
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
