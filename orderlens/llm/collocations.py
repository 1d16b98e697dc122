"""Phrases whose words occur together more often than chance would have it, mined from a weighted de Bruijn graph.

The edges of the graph are runs of five words with their counts, and each joins the nodes of its first and last
four words. Where everything that reaches a node leaves it by one edge, the edges before and after it are joined
into one path, so a passage that many texts repeat is a single row. What passes through a node is
the count of its words: the edges that leave it and the times that a piece of text ends there. Counts of shorter
phrases follow in the same way from where paths and pieces begin.

A frequent phrase consists of frequent pairs of words. A first pass therefore marks those pairs in a filter,
and pieces of text end wherever a pair is rare. The filter may let rare pairs through, which costs
time but changes no count. It has 32 bits for each frequent word or pair, 2^28 at most; beyond about a hundred
million of them it lets ever more through.

Defined results: letters A-Z count as lower-case ones; a NULL text is an empty one; a NULL language is ``und``;
repeated rows count each; phrases with equal scores rank by count, then by their bytes; an empty table gives an
empty table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import stored
from orderlens.llm.text_arrays import mixed, ragged_ranges, row_numbers, span_hashes, text_bytes, text_slices, word_spans

WORDS = 5
LEAST = 100
RANKS = 2000
NO_LANGUAGE = "und"
SLICE_BYTES = 2 << 20
HELD_KEYS = 1 << 21
FILTER_BITS = range(16, 29)
PARTS = 16

_BREAK, _SPACE = b".,;:!?\n\v\f\r", b" \t"
_IS_BREAK = np.array([b in _BREAK for b in range(256)])
_IS_WORD = np.array([b not in _BREAK + _SPACE for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_U, _BASE = np.uint64, np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts: their bytes, hashes, language, and whether the next word follows in the same piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, seeds: np.ndarray):
        self.data = _LOWER[data]
        self.starts, self.ends, firsts = word_spans(self.data, offsets, _IS_WORD)
        self.language = languages[row_numbers(firsts)]
        self.hashes = mixed(span_hashes(self.data, self.starts, self.ends) ^ seeds[self.language])
        pieces = np.cumsum(_IS_BREAK[data], dtype=np.int32)[self.starts]
        self.follows = np.zeros(len(self.starts), bool)
        self.follows[:-1] = pieces[1:] == pieces[:-1]
        self.follows[firsts[(firsts > 0) & (firsts <= len(self.starts))] - 1] = False

    def pairs(self) -> np.ndarray:
        """The hash of each word with the next one."""
        after = np.append(self.hashes[1:], _U(0))
        return mixed(self.hashes * _BASE + after)

    def phrases(self, first: np.ndarray, many: np.ndarray) -> pa.Array:
        """The words from ``first`` on, ``many`` of them, with single spaces between."""
        words = ragged_ranges(first, many)
        last = np.zeros(len(words), bool)
        last[np.cumsum(many) - 1] = True
        sizes = self.ends[words] - self.starts[words] + ~last
        at = np.minimum(ragged_ranges(self.starts[words], sizes), len(self.data) - 1)
        text, stops = self.data[at], np.cumsum(sizes)
        text[stops[~last] - 1] = 32
        offsets = np.concatenate([[0], stops[last]]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """The words of batches of language and text, a few megabytes at a time; longer texts are cut between pieces."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(1), SLICE_BYTES):
            names = batch.column(0).slice(at, len(texts)).dictionary_encode()
            at += len(texts)
            languages, data, offsets = names.indices.to_numpy(), *text_bytes(texts)
            names = names.dictionary.to_pylist()
            seeds = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest()) for n in names], _U)
            if len(data) <= 2 * SLICE_BYTES:
                yield Words(data, offsets, languages, seeds), names
                continue
            breaks = np.append(np.flatnonzero(_IS_BREAK[data]) + 1, len(data))
            cuts = np.unique(breaks[np.searchsorted(breaks, np.arange(SLICE_BYTES, len(data) + SLICE_BYTES, SLICE_BYTES).clip(max=len(data)))])
            for start, end in zip([0, *cuts[:-1]], cuts):
                within = np.clip(offsets, start, end) - start
                yield Words(data[start:end], within, languages, seeds), names


def _texts(docs: DataFrame, text: str, language: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(f"`{language}`").cast("string"), F.lit(NO_LANGUAGE)).alias("language"), F.col(f"`{text}`").cast("string").alias("text"))


def frequent_filter(texts: DataFrame, least: int) -> np.ndarray:
    """Bits that are set for the hash of every word and pair of words that occurs ``least`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])

        for words, _ in word_blocks(batches):
            held += [words.hashes, words.pairs()[words.follows]]
            size += len(held[-1]) + len(held[-2])
            if size > HELD_KEYS:
                yield counted()
                held, size = [], 0
        if size:
            yield counted()

    keys = texts.mapInArrow(run, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
    frequent = stored(keys.where(F.col("count") >= least).select("key"), "frequent-pairs")
    wanted = math.ceil(math.log2(32 * frequent.count() + 1))
    size = min(max(wanted, FILTER_BITS[0]), FILTER_BITS[-1])
    slot = F.col("key").bitwiseAND(F.lit((1 << size) - 1))
    bits = frequent.groupBy(F.shiftright(slot, 6).alias("slot")).agg(F.expr(f"bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits"))
    found = bits.toArrow()  # one row for 64 bits of the filter at most
    out = np.zeros(1 << (size - 6), _U)
    out[found["slot"].to_numpy()] = found["bits"].to_numpy().view(_U)
    return out


def _passes(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys & _U(64 * len(marks) - 1)
    return (marks[keys >> _U(6)] >> (keys & _U(63)) & _U(1)).astype(bool)


def count_runs(texts: DataFrame, marks: np.ndarray) -> DataFrame:
    """For each word the run that begins there: ``language``, ``phrase``, its number of ``words`` and how often it occurs.

    A run has five words, or fewer where its piece ends. A rare word is an empty run.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, names in word_blocks(batches):
            known = _passes(shared.value, words.hashes)
            goes_on = words.follows & known & _passes(shared.value, words.pairs())
            goes_on[:-1] &= known[1:]
            many, key, more = known.astype(np.int64), words.hashes.copy(), known.copy()
            for k in range(1, WORDS):
                more[: len(more) - k + 1] &= goes_on[k - 1 :]
                more[max(len(more) - k, 0) :] = False
                at = np.flatnonzero(more)
                key[at] = mixed(key[at] * _BASE + words.hashes[at + k])
                many[at] += 1
            some = np.flatnonzero(known)
            _, first, counts = np.unique(key[some], return_index=True, return_counts=True)
            first = some[first]
            rare = np.bincount(words.language[~known], minlength=len(names))
            languages = pa.DictionaryArray.from_arrays(np.concatenate([words.language[first], np.arange(len(names))]).astype(np.int32), pa.array(names, pa.string()))
            columns = [
                languages.cast(pa.string()),
                pa.concat_arrays([words.phrases(first, many[first]), pa.array([""] * len(names), pa.string())]),
                pa.array(np.concatenate([many[first], np.zeros(len(names), np.int64)])),
                pa.array(np.concatenate([counts, rare])),
            ]
            yield pa.record_batch(columns, ["language", "phrase", "words", "count"])

    runs = texts.mapInArrow(run, "language string, phrase string, words long, count long")
    return stored(runs.groupBy("language", "phrase", "words").agg(F.sum("count").alias("count")), "phrase-runs")


def _first_words(phrase: str, many: int) -> F.Column:
    return F.substring_index(phrase, " ", many)


def compact_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``edges`` joined to paths through nodes that one edge enters and one leaves: ``language``, ``phrase`` and ``count``.

    Every edge looks up the edge before it, then the one that this has found, and so on: each pass doubles the
    distance, so the passes grow with the logarithm of the longest path. No path is a circle, since pieces of text end.
    """
    enters = edges.select("language", _first_words("phrase", 1 - WORDS).alias("phrase"), "count", F.col("phrase").alias("first"))
    leaves = edges.select("language", _first_words("phrase", WORDS - 1).alias("phrase"), "count", F.col("phrase").alias("edge"))
    same = ["language", "phrase", "count"]
    links = nodes.join(enters, same).join(leaves, same).select("language", "edge", "first", F.lit(1).alias("steps"))
    alone = edges.select("language", F.col("phrase").alias("edge"), "count").join(links, ["language", "edge"], "left")
    rows = stored(alone.select("language", "edge", "count", F.coalesce("first", "edge").alias("first"), F.coalesce("steps", F.lit(0)).alias("steps")), "phrase-paths")
    before = None
    while (now := rows.agg(F.sum("steps")).first()[0]) != before:
        before = now
        further = rows.where("steps > 0").select("language", F.col("edge").alias("first"), F.col("first").alias("_first"), F.col("steps").alias("_steps"))
        moved = rows.join(further, ["language", "first"], "left")
        steps = F.col("steps") + F.coalesce("_steps", F.lit(0))
        rows = stored(moved.select("language", "edge", "count", F.coalesce("_first", "first").alias("first"), steps.alias("steps")), "phrase-paths")
    word = F.struct("steps", F.substring_index("edge", " ", -1).alias("word"))
    paths = rows.groupBy("language", "first", "count").agg(F.sort_array(F.collect_list(word)).alias("_steps"))  # as long as a piece of text at most
    rest = F.transform(F.slice("_steps", 2, F.size("_steps")), lambda s: s["word"])
    return paths.select("language", F.concat_ws(" ", "first", rest).alias("phrase"), "count")


def phrase_counts(runs: DataFrame, least: int) -> DataFrame:
    """``language``, ``phrase``, ``words`` and ``count`` of every phrase of up to five words that occurs ``least`` times, and of the empty phrase."""
    enough = F.col("count") >= least
    full = runs.where(F.col("words") == WORDS)
    edges = full.where(enough).select("language", "phrase", "count")
    through = runs.where(F.col("words") >= WORDS - 1).groupBy("language", _first_words("phrase", WORDS - 1).alias("phrase")).agg(F.sum("count").alias("count"))
    nodes = stored(through.where(enough), "phrase-nodes")
    paths = stored(compact_paths(edges, nodes), "phrase-paths")

    # Where a shorter phrase begins: at each edge of a path, at each rarer edge, and close to the end of a piece.
    words = F.split("phrase", " ")
    begin = F.sequence(F.lit(1), F.size(words) - (WORDS - 1))
    begins = F.transform(begin, lambda k: F.concat_ws(" ", F.slice(words, k, WORDS - 2)))
    starts = paths.select("language", F.explode(begins).alias("phrase"), F.lit(WORDS - 2).cast("long").alias("words"), "count")
    others = runs.where((F.col("words") < WORDS) | ~enough)
    others = others.select("language", _first_words("phrase", WORDS - 2).alias("phrase"), F.least("words", F.lit(WORDS - 2)).alias("words"), "count")
    flow = starts.unionByName(others).groupBy("language", "phrase", "words").agg(F.sum("count").alias("count"))
    each = flow.select("language", "phrase", "count", F.explode(F.sequence(F.lit(0).cast("long"), "words")).alias("words"))
    each = each.withColumn("phrase", F.expr("substring_index(phrase, ' ', cast(words as int))"))
    shorter = each.groupBy("language", "phrase", "words").agg(F.sum("count").alias("count")).where(enough | (F.col("words") == 0))
    longer = edges.withColumn("words", F.lit(WORDS).cast("long")).unionByName(nodes.withColumn("words", F.lit(WORDS - 1).cast("long")))
    return stored(shorter.unionByName(longer), "phrase-counts")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Every phrase of ``counts`` that no longer one always surrounds, with the score of its weakest cut.

    ``a`` is its count, ``l`` and ``r`` are those of the parts before and after the cut, and ``n`` is
    the number of words in its language; the score is 1000 a n / (l r), rounded down.
    """
    phrases = counts.where("words >= 2")
    shorter = F.array(F.expr("substring_index(phrase, ' ', cast(1 - words as int))"), F.expr("substring_index(phrase, ' ', cast(words - 1 as int))"))
    inner = phrases.where("words >= 3").select("language", F.explode(shorter).alias("phrase"), "count")
    kept = phrases.join(inner, ["language", "phrase", "count"], "left_anti")
    cuts = kept.select("language", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("_first", F.expr("substring_index(phrase, ' ', cast(cut as int))")).withColumn("_rest", F.expr("substr(phrase, length(_first) + 2)"))
    cuts = cuts.join(counts.select("language", F.col("phrase").alias("_first"), F.col("count").alias("l")), ["language", "_first"])
    cuts = cuts.join(counts.select("language", F.col("phrase").alias("_rest"), F.col("count").alias("r")), ["language", "_rest"])
    cuts = cuts.join(counts.where("words = 0").select("language", F.col("count").alias("n")), "language")
    exact = "cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    weakest = cuts.groupBy("language", "phrase", "a", "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("_cut"))
    return weakest.select("language", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")


def best_phrases(scores: DataFrame, ranks: int = RANKS) -> DataFrame:
    """The first ``ranks`` phrases of each language with their ``rank``; first those of each of a few parts, then of all."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    few = scores.withColumn("_rank", F.row_number().over(Window.partitionBy("language", part).orderBy(*order))).where(F.col("_rank") <= ranks).drop("_rank")
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order)).cast("long")).where(F.col("rank") <= ranks)


def mine_phrases(docs: DataFrame, text: str = "text", language: str = "lang", least: int = LEAST) -> DataFrame:
    """The scores of all frequent phrases of ``docs``."""
    texts = _texts(docs, text, language)
    return score_phrases(phrase_counts(count_runs(texts, frequent_filter(texts, least)), least))


def repeated_passages(docs: DataFrame, text: str = "text", language: str = "lang", least: int = LEAST) -> DataFrame:
    """Passages of five words or more that occur ``least`` times, as long as every part of them occurs equally often."""
    texts = _texts(docs, text, language)
    runs = count_runs(texts, frequent_filter(texts, least))
    nodes = runs.where(F.col("words") >= WORDS - 1).groupBy("language", _first_words("phrase", WORDS - 1).alias("phrase")).agg(F.sum("count").alias("count"))
    return compact_paths(runs.where((F.col("words") == WORDS) & (F.col("count") >= least)).select("language", "phrase", "count"), nodes)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language of the documents under ``root``."""
    best = best_phrases(mine_phrases(spark.read.parquet(f"{root}/documents.parquet")))
    return best.select(F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
