import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import text_arrays as ta

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="ab é\n\t#", max_size=30)), max_size=12)


@settings(max_examples=80, deadline=None)
@given(TEXTS)
def test_words_and_their_runs_match_a_regular_expression(texts):
    data, offsets = ta.text_bytes(pa.array(texts, pa.string()))
    starts, ends, firsts = ta.word_spans(data, offsets, ta.RAW_WORD)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert [bytes(data[i:j]).decode() for i, j in zip(starts, ends)] == [w for ws in words for w in ws]
    hashes = ta.span_hashes(data, starts, ends)
    for n in (1, 2, 3):
        runs, at = ta.ngram_hashes(hashes, firsts, n)
        want = [[tuple(ws[i : i + n]) for i in range(len(ws) - n + 1)] for ws in words]
        assert np.diff(at).tolist() == [len(x) for x in want]
        of = dict(zip([g for gs in want for g in gs], runs.tolist()))
        assert [of[g] for gs in want for g in gs] == runs.tolist() and len(set(of.values())) == len(of)


def test_hashes_do_not_depend_on_where_a_word_is():
    long = "x" * (3 * ta.BLOCK_BYTES)
    data, offsets = ta.text_bytes(pa.array([f"ab {long} ab", "ab", long]))
    starts, ends, _ = ta.word_spans(data, offsets, ta.RAW_WORD)
    h = ta.span_hashes(data, starts, ends)
    assert h[0] == h[2] == h[3] and h[1] == h[4] != h[0]


def test_slices_keep_every_text():
    texts = pa.array(["a" * n for n in (5, 0, 900, 3, 3)] + [None])
    assert [t for s in ta.text_slices(texts, 8) for t in s.to_pylist()] == texts.to_pylist()
