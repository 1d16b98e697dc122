"""Near-duplicate documents by BagMinHash signatures of their five-word shingles.

A document is a multiset of shingles. Its signature keeps, for each component, the first point of
random Poisson processes over the shingles' counts. A count is covered by intervals that double in
length (0-1, 1-2, 2-4, 4-8, ...), each with a process of its own, so a shingle that occurs
thousands of times costs a few processes, and equal shares of two documents see equal points. Two
components agree with a probability equal to the weighted Jaccard similarity of the multisets.

Signatures are cut into bands, and documents that agree on a band are candidates. Each is first
compared with the band's hub, the document with the most company in all its bands: the original
among its edited copies. Where that leaves the documents of a band in several groups, pairs from
different groups are found by the rarest shingles they share, which any similar pair must have. Every
link is checked on the exact overlap of the two multisets. Groups are what the checked links connect.
Documents with equal multisets are one node from the start, so thousands of copies cost no more than one.

Defined results: words are separated by ASCII white space; a text of one to four words is one shingle;
NULL, empty and blank texts count as copies of each other; repeated rows are copies; an empty table
gives an empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField

from orderlens.llm.tables import group_links, stored
from orderlens.llm.text_arrays import (
    RAW_WORD,
    map_texts,
    mixed,
    ngram_hashes,
    ragged_ranges,
    row_numbers,
    span_hashes,
    text_bytes,
    word_spans,
)

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # a pair at similarity 0.8 shares a band with probability 0.99995
ID_BITS = 44
FILTER_BITS = 26
FREQUENCY_BITS = 20

_U = np.uint64


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingle ids of each text in order, their counts, and the index of each text's first one."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, RAW_WORD)
    words, length = span_hashes(data, starts, ends), np.diff(firsts)
    hashes, at = ngram_hashes(words, firsts, SHINGLE)
    ids, rows = [hashes], [row_numbers(at)]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(length == n)
        if len(short):
            some = words[ragged_ranges(firsts[short], length[short])]
            ids.append(ngram_hashes(some, np.arange(len(short) + 1) * n, n)[0])
            rows.append(short)
    keys = np.concatenate(rows) << ID_BITS | (np.concatenate(ids) >> _U(64 - ID_BITS)).astype(np.int64)
    keys.sort()
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(at, len(keys)))
    return keys[at] & ((1 << ID_BITS) - 1), counts, np.searchsorted(keys[at], np.arange(len(texts) + 1) << ID_BITS)


def content_keys(ids: np.ndarray, counts: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    """A 128-bit key of each text's multiset of shingles."""
    both = np.column_stack([ids, counts]).astype("<i8")
    return [hashlib.blake2b(both[i:j].tobytes(), digest_size=16).digest() for i, j in zip(firsts[:-1], firsts[1:])]


def signatures(ids: np.ndarray, counts: np.ndarray, firsts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The BagMinHash signature of each text: for each component the time of its first point."""
    texts = len(firsts) - 1
    out = np.full((texts, size), np.inf)
    total = np.add.reduceat(np.append(counts, 0), firsts[:-1]) * (np.diff(firsts) > 0)
    limit = size * (np.log(size) + 5) / np.maximum(total, 1)  # by then nearly all components have a point
    todo = np.flatnonzero(total)
    while len(todo):
        many = np.diff(firsts)[todo]
        at, row = ragged_ranges(firsts[todo], many), np.repeat(todo, many)
        levels = np.ceil(np.log2(counts[at])).astype(np.int64) + 1
        level = ragged_ranges(np.zeros_like(levels), levels)
        at, row = np.repeat(at, levels), np.repeat(row, levels)
        low = np.where(level == 0, 0, 2.0 ** (level - 1))
        length = np.where(level == 0, 1, low)
        seed = mixed(ids[at].astype(_U) * _U(64) + level.astype(_U))
        time, weight, drawn, ahead = np.zeros(len(at)), counts[at], 0, 1
        while len(time):
            # The next points of all processes that are still within their limit, more at a time as fewer remain.
            point = mixed(seed[:, None] + _U(0x9E3779B97F4A7C15) * np.arange(drawn + 1, drawn + ahead + 1, dtype=_U))
            gaps = -np.log(((point >> _U(11)).astype(np.float64) + 0.5) * 2.0**-53) / length[:, None]
            times = time[:, None] + np.cumsum(gaps, axis=1)
            process, k = np.nonzero(times <= limit[row][:, None])
            place = mixed(point[process, k] ^ _U(0x5851F42D4C957F2D))
            inside = low[process] + (place >> _U(32)).astype(np.float64) * 2.0**-32 * length[process] < weight[process]
            process, k, place = process[inside], k[inside], place[inside]
            np.minimum.at(out, (row[process], (place & _U(0xFFFFFFFF)).astype(np.int64) % size), times[process, k])
            alive = times[:, -1] <= limit[row]
            seed, row, low, length, weight, time = (x[alive] for x in (seed, row, low, length, weight, times[:, -1]))
            drawn, ahead = drawn + ahead, min(2 * ahead, 64)
        todo = todo[np.isinf(out[todo]).any(axis=1)]
        limit[todo] *= 2
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature; the band's number is part of it."""
    values = np.ascontiguousarray(signature).view(_U).reshape(len(signature), BANDS, ROWS)
    h = np.broadcast_to(np.arange(1, BANDS + 1, dtype=_U), values.shape[:2]).copy()
    for k in range(ROWS):
        h = mixed(h * _U(0x9E3779B97F4A7C15) + values[:, :, k])
    return h.view(np.int64)


def with_content(docs: DataFrame, text: str, keep: list[str], bands: bool = False) -> DataFrame:
    """The columns ``keep`` with ``content``, the key of the text's multiset, and its ``bands`` if wanted."""
    fields = [StructField("content", BinaryType())] + [StructField("bands", ArrayType(LongType()))] * bands

    def make():
        def compute(texts: pa.Array) -> list:
            ids, counts, firsts = shingles(texts)
            made = [pa.array(content_keys(ids, counts, firsts), pa.binary())]
            if bands:
                keys = []
                for i in range(0, len(texts), 256):  # a signature takes about a thousand points
                    part = firsts[i : i + 257]
                    span = slice(part[0], part[-1])
                    keys.append(band_keys(signatures(ids[span], counts[span], part - part[0])))
                flat = pa.array(np.concatenate(keys).ravel())
                made.append(pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), flat))
            return made

        return compute

    return map_texts(docs, text, fields, make, keep)


def content_filter(contents: DataFrame) -> np.ndarray:
    """A table of ``2 ** FILTER_BITS`` bits with one set for each ``content``: the same size however many there are."""
    slot = F.conv(F.hex(F.substring("content", 1, 4)), 16, 10).cast("long").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = (
        contents.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[np.asarray(rows["at"], dtype=np.int64)] = np.asarray(rows["bits"], dtype=np.int64)
    return table


def shingle_sets(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """``content`` and ``shingles`` (sorted 32-bit hashes, repeats numbered) of the texts with a wanted content.

    A few unwanted ones get through the filter; joining to the wanted contents removes them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content_filter(wanted))
    fields = [StructField("content", BinaryType()), StructField("shingles", BinaryType())]

    def make():
        def compute(texts: pa.Array) -> list:
            ids, counts, firsts = shingles(texts)
            keys, sets = content_keys(ids, counts, firsts), []
            for key, i, j in zip(keys, firsts[:-1], firsts[1:]):
                slot = int.from_bytes(key[:4], "big") & (1 << FILTER_BITS) - 1
                if not int(shared.value[slot >> 6]) >> (slot & 63) & 1:
                    sets.append(None)
                    continue
                number = ragged_ranges(np.zeros(j - i, np.int64), counts[i:j])
                numbered = np.repeat(ids[i:j], counts[i:j]).astype(_U) + (number.astype(_U) << _U(ID_BITS))
                sets.append(np.sort((mixed(numbered) >> _U(32)).astype(np.uint32)).tobytes())
            return [pa.array(keys, pa.binary()), pa.array(sets, pa.binary())]

        return compute

    found = map_texts(docs, text, fields, make, []).where("shingles is not null")
    return found.groupBy("content").agg(F.first("shingles").alias("shingles"))


@F.pandas_udf(DoubleType())
def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """The weighted Jaccard similarity of two multisets, each given as in :func:`shingle_sets`."""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
        common = len(np.intersect1d(x, y))
        out.append(common / max(len(x) + len(y) - common, 1))
    return pd.Series(out, dtype="float64")


def checked(links: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The links ``a``, ``b`` whose shingles overlap enough."""
    for side in ("a", "b"):
        links = links.join(sets.select(F.col("content").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    return links.where(overlap("of_a", "of_b") >= similarity).select("a", "b")


def shingle_frequencies(sets: DataFrame) -> np.ndarray:
    """How often shingles occur in ``sets``, by their lowest ``FREQUENCY_BITS`` bits: the same size however many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for shingles in batch.column(0):
                np.add.at(total, np.frombuffer(shingles.as_py(), np.uint32) & (1 << FREQUENCY_BITS) - 1, 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "times"])

    rows = sets.select("shingles").mapInArrow(count, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    table = np.zeros(1 << FREQUENCY_BITS, np.int64)
    table[np.asarray(rows["slot"], dtype=np.int64)] = np.asarray(rows["times"], dtype=np.int64)
    return table


def rare_shingle_links(sets: DataFrame, similarity: float) -> DataFrame:
    """All links ``a``, ``b`` between ``sets`` of different ``root`` that can be similar.

    With the shingles of every set in one common order, the first one that two similar sets share is near the
    beginning of both. Rare ones come first, so that few other sets have them. Of the sets with a shingle,
    those of its most frequent root are not paired with each other.
    """
    shared = sets.sparkSession.sparkContext.broadcast(shingle_frequencies(sets))

    @F.pandas_udf(ArrayType(LongType()))
    def rarest(shingles: pd.Series) -> pd.Series:
        out = []
        for x in shingles:
            x = np.frombuffer(x, np.uint32)
            first = x[np.lexsort((x, shared.value[x & (1 << FREQUENCY_BITS) - 1]))]
            out.append(first[: len(x) - int(np.ceil(similarity * len(x) - 1e-9)) + 1].astype(np.int64))
        return pd.Series(out)

    size = (F.length("shingles") / 4).cast("long").alias("size")
    keys = sets.select("content", "root", size, F.posexplode(rarest("shingles")).alias("at", "shingle"))
    keys = stored(keys.withColumn("left", F.col("size") - F.col("at")).drop("at"), "near-duplicate-rare-shingles")
    roots = keys.groupBy("shingle", "root").agg(F.count("*").alias("sets")).groupBy("shingle")
    roots = roots.agg(F.max(F.struct("sets", "root")).alias("most"), F.count("*").alias("roots")).where("roots > 1")
    keys = keys.join(roots.select("shingle", F.col("most.root").alias("main")), "shingle")
    x, y = keys.where("root != main").alias("x"), keys.alias("y")
    least = similarity / (1 + similarity) * (F.col("x.size") + F.col("y.size")) - 1e-6  # shingles that a similar pair shares
    can_be = (F.col("x.root") != F.col("y.root")) & (F.least("x.left", "y.left") >= least)
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & can_be)
    return pairs.select(F.greatest("x.content", "y.content").alias("a"), F.least("x.content", "y.content").alias("b")).distinct()


def similar_contents(docs: DataFrame, profiles: DataFrame, text: str, similarity: float) -> DataFrame:
    """Checked links ``a``, ``b`` that connect all similar contents that share a band."""
    members = profiles.groupBy("content").agg(F.first("bands").alias("bands")).select("content", F.explode("bands").alias("band"))
    crowds = members.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = stored(members.join(crowds, "band"), "near-duplicate-bands")
    company = members.groupBy("content").agg(F.sum("crowd").alias("company"))
    hubs = members.join(company, "content").groupBy("band").agg(F.max(F.struct("company", "content")).alias("hub"))
    links = (
        members.join(hubs.select("band", F.col("hub.content").alias("hub")), "band")
        .where("content != hub")
        .select(F.greatest("content", "hub").alias("a"), F.least("content", "hub").alias("b"))
        .distinct()
    )
    sets = stored(shingle_sets(docs, text, members), "near-duplicate-shingles")
    links = stored(checked(links, sets, similarity), "near-duplicate-links")

    groups = group_links(links, "near-duplicate-hub-groups").select(F.col("node").alias("content"), "root")
    rooted = members.where("crowd > 2").join(groups, "content", "left").withColumn("root", F.coalesce("root", "content"))
    unsettled = rooted.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    unsettled = rooted.join(unsettled, "band", "left_semi").select("content", "root").distinct()
    rest = rare_shingle_links(stored(sets.join(unsettled, "content"), "near-duplicate-unsettled"), similarity)
    return links.unionByName(checked(rest, sets, similarity))


def content_groups(docs: DataFrame, text: str, profiles: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``content`` and ``root`` for the contents that are near-duplicates of another; ``root`` is one for each group."""
    return group_links(similar_contents(docs, profiles, text, similarity), "near-duplicate-groups").select(
        F.col("node").alias("content"), "root"
    )


def duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """For each row of ``docs`` its id, ``class_id`` (the least id among its near-duplicates) and ``class_size``."""
    profiles = stored(with_content(docs, text, [doc_id], bands=True), "near-duplicate-profiles")
    groups = content_groups(docs, text, profiles, similarity)
    contents = profiles.groupBy("content").agg(F.min(doc_id).alias("least"), F.count("*").alias("rows"))
    rooted = contents.join(groups, "content", "left").withColumn("root", F.coalesce("root", "content"))
    classes = rooted.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("rows").alias("class_size"))
    named = rooted.join(classes, "root").select("content", "class_id", "class_size")
    return profiles.select(doc_id, "content").join(named, "content").select(doc_id, "class_id", "class_size")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document under ``root``."""
    return duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the least ``doc_id``.

    Copies of the kept text meet in one group-by, which drops most of them before the shuffle.
    """
    profiles = stored(with_content(docs, "text", ["doc_id"], bands=True), "near-duplicate-profiles")
    groups = content_groups(docs, "text", profiles)
    contents = profiles.groupBy("content").agg(F.min("doc_id").alias("least"))
    chosen = (
        contents.join(groups, "content", "left")
        .groupBy(F.coalesce("root", "content").alias("root"))
        .agg(F.min_by("content", F.struct(F.col("least").isNull(), "least", "content")).alias("content"))
        .select("content")
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    first = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"))
    kept = with_content(rows, "text", ["row"]).groupBy("content").agg(F.min_by("row", first).alias("row"))
    return kept.join(chosen, "content", "left_semi").select("row.*")
