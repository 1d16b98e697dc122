"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed is a fixed mask over twelve words that looks at some positions and ignores the
others, so a passage is still found when the words at ignored positions were replaced. Hashes of
all masked runs of the benchmark are looked up among those of the documents. Around each
hit the two texts are then compared word by word, and every separate stretch that has enough equal words
counts as a leak, whatever words in between were replaced.

The benchmark is cut into blocks of a bounded number of words. Each block is sent to the scan of
the documents, which are never shuffled; a larger benchmark only means more blocks.

Words are compared in lower case, without punctuation.

Defined results: NULL or empty texts and items hold no words and never match; items of fewer words
than a mask spans match where a document has exactly their words in a row; when documents are removed, items of
fewer than ``SHORTEST`` words don't count, since everyday text holds them; repeated documents or items are each reported; empty tables give no leaks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from orderlens.llm.text_arrays import PLAIN_WORD, map_texts, ragged_ranges, span_hashes, text_bytes, word_spans

# 1: the word must be equal, 0: it is ignored.
MASKS = ("111010110111", "110111011011", "101101111101")
SPAN = 12
LEAST_EQUAL = 13  # equal words that make a stretch a leak; all words of an item that has fewer
SHORTEST = 8  # words of an item whose presence removes a document
BLOCK_WORDS = 1_000_000
PIECE_WORDS, PIECE_STEP = 512, 384
FILTER_BITS = 22

_FACTORS = np.random.default_rng(12).integers(1, 1 << 63, SPAN, dtype=np.uint64) | np.uint64(1)


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words without punctuation, and the index of each text's first word."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    starts, ends, firsts = word_spans(data, offsets, PLAIN_WORD)
    return span_hashes(data, starts, ends), firsts


def _run_hashes(words: np.ndarray, firsts: np.ndarray, places: list[int], span: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words at ``places`` of every run of ``span`` words inside one text, and where each run begins."""
    total = len(words) - span + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.full(total, len(places) * 1_000_003 + span, dtype=np.uint64)
    for k in places:
        h += words[k : k + total] * _FACTORS[k]
    whole = np.ones(total, dtype=bool)
    for k in range(1, span):  # a run must not reach into the next text
        cuts = firsts[1:-1] - k
        whole[cuts[(cuts >= 0) & (cuts < total)]] = False
    at = np.flatnonzero(whole)
    return h[at], at


def _patterns(lengths: np.ndarray) -> list[tuple[str, list[int], int]]:
    """Name, looked-at places and span of each mask, and of each length of a short item."""
    masks = [(m, [k for k, c in enumerate(m) if c == "1"], SPAN) for m in MASKS]
    short = sorted({int(n) for n in lengths if 0 < n < SPAN})
    return masks + [(str(n), list(range(n)), n) for n in short]


@dataclass
class Benchmark:
    """A block of benchmark items with an index of their seeds."""

    ids: list
    shift: np.ndarray  # words of the item before this piece of it
    words: np.ndarray
    firsts: np.ndarray

    def __post_init__(self):
        self.patterns = _patterns(np.diff(self.firsts))
        found = []
        for _, places, span in self.patterns:
            h, at = _run_hashes(self.words, self.firsts, places, span)
            if span < SPAN:  # only the items of just this length
                at_item = np.searchsorted(self.firsts, at, "right") - 1
                exact = np.diff(self.firsts)[at_item] == span
                h, at = h[exact], at[exact]
            # Where an item repeats itself, its first place will do: the text is compared with what lies around it.
            _, first = np.unique(np.column_stack([np.searchsorted(self.firsts, at, "right").astype(np.uint64), h]), axis=0, return_index=True)
            found.append((h[first], at[first]))
        h, at = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(h, kind="stable")
        self.seeds, self.places = h[order], at[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text its leaks: item id, first word and words in the text, first word in the item, equal words."""
        words, firsts = plain_words(texts)
        pairs = []
        for _, places, span in self.patterns:
            h, at = _run_hashes(words, firsts, places, span)
            hit = np.flatnonzero(self.filter[h >> np.uint64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(self.seeds, h[hit], side) for side in ("left", "right"))
            pairs.append(np.column_stack([np.repeat(at[hit], high - low), self.places[ragged_ranges(low, high - low)]]))
        out: list[dict] = [{} for _ in range(len(texts))]
        here, there = np.concatenate(pairs).T
        if len(here):
            text = np.searchsorted(firsts, here, "right") - 1
            item = np.searchsorted(self.firsts, there, "right") - 1
            for t, i, shift in np.unique(np.column_stack([text, item, here - there]), axis=0).tolist():
                self._compare(words, firsts, t, i, shift, out[t])
        return [sorted(found.values(), key=lambda x: (x[1], str(x[0]))) for found in out]

    def _compare(self, words, firsts, t: int, i: int, shift: int, out: dict) -> None:
        """Adds the stretches of text ``t`` that are leaks of item ``i``, laid ``shift`` words on: the best one, then those beside it."""
        lo = max(self.firsts[i], firsts[t] - shift)
        hi = min(self.firsts[i + 1], firsts[t + 1] - shift)
        equal = words[lo + shift : hi + shift] == self.words[lo:hi]
        least, todo = min(LEAST_EQUAL, int(self.firsts[i + 1] - self.firsts[i])), [(0, len(equal))]
        while todo:
            left, right = todo.pop()
            sums = np.append(0, np.cumsum(np.where(equal[left:right], 1, -2)))
            gain = sums - np.minimum.accumulate(sums)
            end = int(gain.argmax())
            begin = int(end - sums[: end + 1][::-1].argmin())
            matched = int(equal[left + begin : left + end].sum())
            if matched < least:
                continue
            todo += [(left, left + begin), (left + end, right)]
            first = int(lo + shift + left + begin - firsts[t])
            key = (i, first // SPAN)
            if key not in out or out[key][4] < matched:
                out[key] = (self.ids[i], first, end - begin, int(lo + left + begin - self.firsts[i] + self.shift[i]), matched)


def benchmark_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", block_words: int = BLOCK_WORDS, shortest: int = 1) -> list[Benchmark]:
    """The items of ``shortest`` words or more as blocks of about ``block_words`` words; long items are cut into overlapping pieces."""

    def make():
        def compute(texts: pa.Array) -> list:
            words, firsts = plain_words(texts)
            return [pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(words.view(np.int64)))]

        return compute

    pieces = (
        map_texts(benchmark, text, [StructField("_words", ArrayType(LongType()))], make, [item_id])
        .where(F.size("_words") >= shortest)
        .withColumn("_at", F.explode(F.expr(f"sequence(0, greatest(0, size(_words) - {PIECE_WORDS - PIECE_STEP + 1}), {PIECE_STEP})")))
        .select(F.col(f"`{item_id}`").alias("id"), F.col("_at").alias("at"), F.slice("_words", F.col("_at") + 1, PIECE_WORDS).alias("words"))
        .where(F.size("words") >= shortest)
    )
    total = pieces.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    count = -(-total // block_words)
    block = F.pmod(F.xxhash64("id", "at"), F.lit(max(count, 1)))
    out = []
    for k in range(count):
        rows = pieces.where(block == k).toArrow().sort_by([("id", "ascending"), ("at", "ascending")])
        lists = rows["words"].combine_chunks()
        firsts = np.append(0, np.cumsum(np.asarray(pc.list_value_length(lists), dtype=np.int64)))
        words = np.asarray(lists.flatten(), dtype=np.int64).view(np.uint64)
        if len(rows):
            out.append(Benchmark(rows["id"].to_pylist(), np.asarray(rows["at"], dtype=np.int64), words, firsts))
    return out


def with_leaks(docs: DataFrame, block: Benchmark, id_type, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``leaks``: each text's stretches that come from the block's items."""
    parts = ("first_word", "n_words", "item_first_word", "equal_words")
    field = StructField("leaks", ArrayType(StructType([StructField("item_id", id_type), *(StructField(p, LongType()) for p in parts)])))
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def make():
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(field.dataType)

        def compute(texts: pa.Array) -> list:
            rows = [[dict(zip(("item_id", *parts), leak)) for leak in found] for found in shared.value.leaks(texts)]
            return [pa.array(rows, kind)]

        return compute

    return map_texts(docs, text, [field], make, docs.columns if keep is None else keep)


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """One row per document and benchmark passage in it: the columns ``keep`` and where the passage is."""
    id_type = benchmark.schema["item_id"].dataType
    blocks = benchmark_blocks(benchmark) or [Benchmark([], np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(1, np.int64))]
    found = None
    for block in blocks:
        rows = with_leaks(docs, block, id_type, keep=keep).select(*[F.col(f"`{c}`") for c in keep], F.inline("leaks"))
        found = rows if found is None else found.unionByName(rows)
    return found


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage in the documents under ``root``; clean documents have no row."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"), ["doc_id"])


def without_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark under ``root``."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    out = docs
    for block in benchmark_blocks(benchmark, shortest=SHORTEST):
        rows = out.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
        out = with_leaks(rows, block, benchmark.schema["item_id"].dataType, keep=["row"]).where("size(leaks) = 0").select("row.*")
    return out
