"""Tokenised documents packed into training sequences by exact complements.

How pieces of a few hundred to a thousand tokens fit together depends only on how many there are of
each length. The plan is therefore made on that histogram, which has one count for each
length up to the capacity whatever the number of documents. For the longest remaining length the
planner looks for one, two or three lengths that fill the gap exactly, and takes the
combination as often as its counts allow. Where there is none, it packs by best fit.
Each piece then finds its place from its length and its number among pieces of that length.

Defined results: a NULL text is an empty one, and an empty document is its end token alone;
repeated rows are packed each; an empty table gives an empty table.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from orderlens.llm.tables import stored
from orderlens.llm.text_arrays import map_texts

CAPACITY = 1024
END_TOKEN = 2
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The byte-pair encoder for a file of ranked tokens; the name of a special token in a text is that token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def load_slow_tokenizer(path: str):
    """The same vocabulary from the file beside the ranks: slower, but it takes white space of any length."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path.removesuffix(".tiktoken") + ".json")


def encode_text(path: str, text: str) -> list[int]:
    """The token ids of a whole text, by the ranked tokens at ``path``."""
    try:
        return load_tokenizer(path).encode(text, allowed_special="all")
    except ValueError:  # about a million blanks in a row are too many for the splitting pattern
        return load_slow_tokenizer(path).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document: ``keep``, ``piece``, ``start``, ``length`` and ``ids``.

    A document is its token ids and the end token. One that is longer than ``capacity`` is cut into
    pieces of that length, of which the first may be shorter. ``ids`` are little-endian 32-bit numbers.
    """
    piece = StructType(
        [
            StructField("piece", IntegerType()),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("ids", BinaryType()),
        ]
    )

    def make():
        def compute(texts: pa.Array) -> list:
            rows = []
            for text in texts:
                ids = np.array([*encode_text(tokenizer, text.as_py() or ""), END_TOKEN], dtype="<u4")
                ends = list(range(len(ids), 0, -capacity))[::-1]
                rows.append(
                    [
                        {"piece": k, "start": start, "length": end - start, "ids": ids[start:end].tobytes()}
                        for k, (start, end) in enumerate(zip([0, *ends[:-1]], ends))
                    ]
                )
            kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
            return [pa.array(rows, pa.list_(kind))]

        return compute

    made = map_texts(docs, text, [StructField("_pieces", ArrayType(piece))], make, keep)
    taken = {"piece", "start", "length", "ids"}
    return made.select(*[F.col(f"`{c}`") for c in made.columns[:-1] if c.lower() not in taken], F.inline("_pieces"))


def _exact_complement(counts: np.ndarray, gap: int, pairs: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, longer ones first.

    ``pairs`` says for each sum whether two available lengths may make it.
    """

    def enough(*lengths: int) -> bool:
        return all(counts[x] >= n for x, n in Counter(lengths).items())

    if counts[gap]:
        return (gap,)
    for first in (0, *np.flatnonzero(counts[:gap])[::-1].tolist()):
        rest = gap - first
        if rest < 2 or not pairs[rest]:
            continue
        longer = np.flatnonzero(counts[(rest + 1) // 2 : rest])[::-1] + (rest + 1) // 2
        for x in longer[counts[rest - longer] > 0].tolist():
            found = (x, rest - x) if not first else (first, x, rest - x)
            if enough(*found):
                return found
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, and how often to make each, that use up ``counts`` (pieces by length).

    The longest remaining length comes first. Where nothing fills its gap exactly, the longest
    piece that fits goes in, and what is left of the gap is tried again.
    """
    counts = np.array(counts, dtype=np.int64)
    capacity, plan = len(counts) - 1, []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            there = (counts > 0).astype(np.float32)
            pairs = np.convolve(there, there)[: capacity + 1] > 0.5
            lengths, gap, free = [longest], capacity - longest, counts.copy()
            free[longest] -= 1
            while gap:
                found = _exact_complement(free, gap, pairs)
                if found is None:
                    fitting = np.flatnonzero(free[: gap + 1])
                    if not len(fitting):
                        break
                    found = (int(fitting[-1]),)
                for x in found:
                    free[x] -= 1
                    gap -= x
                lengths += found
            uses = Counter(lengths)
            times = min(int(counts[x]) // n for x, n in uses.items())
            for x, n in uses.items():
                counts[x] -= n * times
            plan.append((tuple(lengths), times))
    return plan


def sequence_slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, which of its pieces go where: from piece number ``first`` on, to ``sequence`` on, at ``offset``."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for x in lengths:
            rows.append((x, used[x], sequence, offset))
            used[x] += times
            offset += x
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype="int64").sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` must be 1 to ``capacity``.

    Pieces of one length are numbered within each part of the written table, and the parts' counts
    give every part its first number, so that a length that most pieces have is not gathered in one place.
    """
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    numbered = pieces.select(*[F.col(f"`{c}`") for c in columns], F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    rows = stored(numbered, "packing-pieces")
    parts = rows.groupBy("length", "_part").agg(F.count("*").alias("_count"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in parts.groupBy("length").agg(F.sum("_count")).collect():  # at most one row per length
        counts[length] = count
    slots = sequence_slots(plan_sequences(counts))
    keys = slots["length"].to_numpy() << 40 | slots["first"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast((keys, *(slots[c].to_numpy() for c in ("first", "sequence", "offset"))))

    @F.pandas_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, first, sequence, offset = shared.value
        at = np.searchsorted(keys, length.to_numpy() << 40 | number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy() - first[at], "offset": offset[at]})

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    placed = rows.withColumn("_number", number).join(parts, ["length", "_part"])
    placed = placed.withColumn("_place", place("length", F.col("_number") + F.col("_before")))
    return placed.select(*[F.col(f"`{c}`") for c in columns], "_place.sequence_id", "_place.offset")


def _tokenizer_path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of each document under ``root`` lies in the training sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = token_pieces(docs, _tokenizer_path(tokenizer_folder), ["doc_id"])
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def training_sequences(spark: SparkSession, docs: DataFrame, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The token ids of every piece of ``docs`` and their place in the training sequences."""
    return pack(token_pieces(docs, _tokenizer_path(tokenizer_folder), ["doc_id"]))
