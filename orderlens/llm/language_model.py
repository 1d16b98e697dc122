"""Stupid-backoff language-model scores of documents against the counts of the whole corpus.

The score of a word is its n-gram's count divided by that of the words before it. An n-gram that
the corpus holds fewer than ``LEAST_COUNT`` times counts as unseen: then the next shorter one is taken,
for a factor of ``BACKOFF``. A document's score is the mean base-10 logarithm over its words.

Documents are first put together in blocks of a few megabytes. Every block sends its distinct n-grams,
hashed, to partitions by hash, where they are counted over all blocks and the counts joined back. One
row holds all n-grams of a block for one partition, as the gaps between their sorted hashes, because rows of one
n-gram would take several times the corpus. The counts return to their block, which scores its documents. A frequent
n-gram is one entry per block, however often it occurs there.

Defined results: words are separated by ASCII white space; NULL, empty and blank texts have no words and a NULL
score; repeated rows count and are scored each; an empty table gives an empty table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StringType, StructField, StructType

from orderlens.llm.tables import stored
from orderlens.llm.text_arrays import RAW_WORD, ngram_hashes, ragged_ranges, span_hashes, text_bytes, text_slices, word_spans

ORDER = 3
LEAST_COUNT = 2
BACKOFF = 0.4
BLOCK_BYTES = 4 << 20
PARTITION_NGRAMS = 3_000_000
HASH_BITS = 52  # of each n-gram, kept when it is sent

_U = np.uint64


def document_blocks(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per block: ``block``, its ``rows`` (the columns ``keep``), compressed ``texts``, their ``ends`` and ``words``."""
    source = docs.select(F.col(f"`{text}`").cast("string").alias("_text_"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"))
    schema = StructType(
        [
            StructField("block", StringType()),
            StructField("rows", ArrayType(source.schema["row"].dataType)),
            StructField("texts", BinaryType()),
            StructField("ends", ArrayType(LongType())),
            StructField("words", LongType()),
        ]
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(0), BLOCK_BYTES):
                rows = batch.column(1).slice(at, len(texts))
                at += len(texts)
                data, offsets = text_bytes(texts)
                words = len(word_spans(data, offsets, RAW_WORD)[0])
                one = pa.array([0, len(texts)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([uuid.uuid4().hex]),
                        pa.ListArray.from_arrays(one, rows),
                        pa.array([zstandard.compress(data.tobytes(), 3)]),
                        pa.ListArray.from_arrays(one, pa.array(offsets[1:])),
                        pa.array([words]),
                    ],
                    names=schema.names,
                )

    return source.mapInArrow(gather, schema)


def _ngrams(texts: bytes, ends: np.ndarray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams of each length, one after the other text by text, and each text's first word."""
    data = np.frombuffer(zstandard.decompress(texts), np.uint8) if len(ends) and ends[-1] else np.zeros(0, np.uint8)
    starts, stops, firsts = word_spans(data, np.append(0, ends), RAW_WORD)
    words = span_hashes(data, starts, stops)
    return [ngram_hashes(words + _U(n), firsts, n)[0] for n in range(1, order + 1)], firsts


def _partition(hashes: np.ndarray, partitions: int) -> np.ndarray:
    return ((hashes >> _U(48)) * _U(partitions) >> _U(16)).astype(np.int64)


def byte_planes(numbers: np.ndarray) -> list[bytes]:
    """Whole numbers as their lowest bytes, their next ones and so on, each compressed; planes of zeros at the end are left out."""
    planes = max(-(-int(numbers.max(initial=0)).bit_length() // 8), 1)
    each = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T
    return [zstandard.compress(each[k].tobytes(), 1) for k in range(planes)]


def from_byte_planes(planes: list[bytes]) -> np.ndarray:
    numbers = 0
    for k, plane in enumerate(planes):
        numbers = numbers | np.frombuffer(zstandard.decompress(plane), np.uint8).astype(np.int64) << 8 * k
    return numbers


def ngram_counts(blocks: DataFrame, order: int, partitions: int) -> DataFrame:
    """For each ``block`` and partition, the corpus counts of the block's distinct n-grams there, by hash."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.concatenate(_ngrams(row["texts"], np.array(row["ends"], np.int64), order)[0])
                distinct, times = np.unique(hashes, return_counts=True)
                cuts = np.searchsorted(_partition(distinct, partitions), np.arange(partitions + 1))
                high = (distinct >> _U(64 - HASH_BITS)).astype(np.int64)
                full = np.flatnonzero(np.diff(cuts))
                parts = [slice(cuts[p], cuts[p + 1]) for p in full]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(full, pa.int32()),
                        pa.array([row["block"]] * len(full), pa.string()),
                        pa.array([byte_planes(np.diff(high[s], prepend=0)) for s in parts], pa.list_(pa.binary())),
                        pa.array([byte_planes(times[s]) for s in parts], pa.list_(pa.binary())),
                    ],
                    names=["part", "block", "ngrams", "times"],
                )

    def count(rows: pa.Table) -> pa.Table:
        sent = [np.cumsum(from_byte_planes(x)) for x in rows["ngrams"].to_pylist()]
        _, at = np.unique(np.concatenate(sent), return_inverse=True)
        times = np.concatenate([from_byte_planes(x) for x in rows["times"].to_pylist()])
        counts = np.bincount(at, times)[at].astype(np.int64)
        cuts = np.append(0, np.cumsum([len(x) for x in sent]))
        packed = [byte_planes(counts[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
        return pa.table({"block": rows["block"], "part": rows["part"], "counts": pa.array(packed, pa.list_(pa.binary()))})

    sent = blocks.select("block", "texts", "ends").mapInArrow(send, "part int, block string, ngrams array<binary>, times array<binary>")
    return sent.groupBy("part").applyInArrow(count, "block string, part int, counts array<binary>")


def backoff_scores(counts: list[np.ndarray], firsts: np.ndarray, total: int) -> np.ndarray:
    """The base-10 logarithm of each word's stupid-backoff score, from the corpus counts of all n-grams."""
    length = np.diff(firsts)
    score = np.log10(counts[0] / max(total, 1))
    for n in range(2, len(counts) + 1):
        runs = np.maximum(length - (n - 1), 0)
        ends = ragged_ranges(firsts[:-1] + n - 1, runs)  # the last word of each n-gram
        before = np.maximum(length - (n - 2), 0)
        context = ragged_ranges((np.cumsum(before) - before), runs)  # the (n-1)-gram that ends before that word
        longer = score + np.log10(BACKOFF)
        longer[ragged_ranges(firsts[:-1], np.minimum(length, n - 1))] = score[ragged_ranges(firsts[:-1], np.minimum(length, n - 1))]
        seen = counts[n - 1] >= LEAST_COUNT
        longer[ends[seen]] = np.log10(counts[n - 1][seen] / counts[n - 2][context[seen]])
        score = longer
    return score


def score_documents(docs: DataFrame, text: str = "text", keep: list[str] | None = None, order: int = ORDER) -> DataFrame:
    """``docs`` with ``n_words`` and ``score``, the mean logarithm of the words' scores; n-grams go up to ``order``."""
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_words", "score")]
    blocks = stored(document_blocks(docs, text, keep), "language-model-blocks")
    total = blocks.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    partitions = min(max(-(-total * order // PARTITION_NGRAMS), 1), 1 << 16)
    found = ngram_counts(blocks, order, partitions).groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "counts"))).alias("counts"))
    schema = StructType([*blocks.schema["rows"].dataType.elementType.fields, StructField("n_words", LongType()), StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows, texts, ends, parts = (batch.column(k)[i] for k in range(4))
                hashes, firsts = _ngrams(texts.as_py(), np.array(ends.as_py(), np.int64), order)
                _, at = np.unique(np.concatenate(hashes), return_inverse=True)
                counts = np.concatenate([from_byte_planes(p["counts"]) for p in parts.as_py() or []] or [np.zeros(0, np.int64)])[at]
                words = backoff_scores(np.split(counts, np.cumsum([len(h) for h in hashes])[:-1]), firsts, total)
                length = np.diff(firsts)
                sums = np.diff(np.append(0, np.cumsum(words))[firsts])
                mean = pa.array(sums / np.maximum(length, 1), mask=length == 0)
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), pa.array(length), mean], names=schema.names)

    joined = blocks.join(found, "block", "left").select("rows", "texts", "ends", "counts")
    return joined.mapInArrow(score, schema)


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """The language-model score of every document under ``root``."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
