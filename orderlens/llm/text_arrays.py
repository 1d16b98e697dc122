"""Whole Arrow text columns as numpy arrays: word spans, hashes of spans and of n-grams.

Spark hands a task its texts as Arrow batches. The functions here work on the bytes of such a
batch at once, so that no Python code runs per word. Texts are cut into slices of a bounded
number of bytes, always between two texts, which bounds the memory of every step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64

# True for every byte that belongs to a word when words are separated by ASCII white space only.
RAW_WORD = np.ones(256, dtype=bool)
RAW_WORD[[9, 10, 11, 12, 13, 32]] = False

# True for letters, digits and all bytes of non-ASCII characters: punctuation separates words too.
PLAIN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; NULL counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more at the end)."""
    inside = is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, dtype=_U)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """The 64-bit values with their bits well mixed."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap.

    Sums of bytes times powers of a number give every span's polynomial hash from two running
    sums. They are taken over blocks of whole spans, small enough for the processor's cache.
    """
    out = np.empty(len(starts), dtype=_U)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        up, down = _powers(BLOCK_BYTES + 1 if hi - lo <= BLOCK_BYTES else hi - lo + 1)
        sums = np.zeros(hi - lo + 1, dtype=_U)
        np.cumsum((data[lo:hi].astype(_U) + _U(1)) * up[: hi - lo], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * down[starts[i:j] - lo]
        i = j
    return mixed(out)


def ngram_hashes(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the index of each text's first run."""
    runs = np.maximum(np.diff(firsts) - (n - 1), 0)
    total = len(words) - (n - 1)
    if total <= 0 or not runs.sum():
        return np.zeros(0, _U), np.zeros(len(firsts), np.int64)
    h = np.zeros(total, dtype=_U)
    for k in range(n):
        h = h * _U(_BASE) + words[k : k + total]
    at = np.concatenate([[0], np.cumsum(runs)])
    return mixed(h)[ragged_ranges(firsts[:-1], runs)], at


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every pair, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def row_numbers(firsts: np.ndarray) -> np.ndarray:
    """For each item the number of the text that holds it."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of about ``size`` bytes; a longer text is a run of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    i = 0
    while i < len(texts):
        done = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, done + size, "right")))
        yield texts.slice(i, j - i)
        i = j


def map_texts(
    df: DataFrame, text: str, fields: list[StructField], make: Callable[[], Callable[[pa.Array], list]], keep: list[str]
) -> DataFrame:
    """``df``'s columns ``keep`` plus ``fields``, computed from the text column slice by slice.

    ``make`` runs once in each task and returns the function from a slice of texts to one array
    per field. A kept column that has the name of a new field is left out.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in new]
    source = df.select(F.col(f"`{text}`").cast("string").alias("_text_"), *[F.col(f"`{c}`") for c in keep])
    schema = StructType([*source.schema.fields[1:], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(0)):
                rows = batch.slice(at, len(texts))
                at += len(texts)
                made = [pa.array(x) if isinstance(x, np.ndarray) else x for x in compute(texts)]
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], *made], names=schema.names)

    return source.mapInArrow(run, schema)
