"""Tokenised documents in files that are searched without being unpacked.

A file holds the token ids of some documents as a wavelet matrix: one plane of bits for each bit of an
id, the highest first. After each plane the tokens whose bit is 0 go before those whose bit is 1. With the
number of ones before every few thousand bits, a reader follows a single token through the planes: to read the
id at a place, to count an id between two places, and to find where it occurs. Planes are
compressed in blocks, so each of these steps unpacks a few blocks only.

Documents are dealt by ranges of their id and sorted, and the files of the ranges, in order, hold
them in ascending order. Spark's own writer stores the files, one row each.

Defined results: a NULL text is an empty one, and an empty document is its end token alone; documents of one id
lie next to each other, and those without one come first; a document longer than a file is meant to
be has a file of its own; an empty table gives files without documents.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import stored
from orderlens.llm.text_arrays import text_bytes, text_slices
from orderlens.session import fresh_folder

END_TOKEN = 1
FILE_TOKENS = 1 << 24
CACHED_WORDS = 1 << 20
SLICE_BYTES = 8 << 20

MAGIC = b"WAVELET1"
HEAD = "<8sIIQQI"  # magic, part and number of the file, documents, tokens, planes
SAMPLE = 1 << 12  # bits between two stored counts of ones
BLOCK = 1 << 18  # bits compressed together

# Kinds of bytes: white space, ASCII letters, the apostrophe, other ASCII, parts of other characters.
_SPACE, _LETTER, _APOSTROPHE, _SIGN, _OTHER = range(5)
_KIND = np.array([_SIGN] * 128 + [_OTHER] * 128, np.uint8)
_KIND[list(b"\t\n\v\f\r ")] = _SPACE
_KIND[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
_KIND[ord("'")] = _APOSTROPHE
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# True for pairs of kinds between which a text can be cut without changing its tokens. An apostrophe may begin a token such as 's.
_DIVIDED = {(_LETTER, _SIGN), (_LETTER, _APOSTROPHE), (_SIGN, _LETTER)}
_CUT = np.array([b != _SPACE and (a == _SPACE or (a, b) in _DIVIDED) for a in range(5) for b in range(5)])


class WordEncoder:
    """Token ids of whole texts for a vocabulary that ignores case and white space.

    Such a vocabulary never joins what white space or the end of a word divides, so every distinct
    word is encoded once and remembered. Texts that name a special token are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        vocabulary = self.whole.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Remembers the ids of ``words``."""
        plain = [w for w in words if w.isalpha() and (w.isascii() or w == w.lower() and is_normalized("NFC", w))]
        for i in range(0, len(plain), 256):  # words of letters alone need no preparation, and each ends with a closing token
            ids = np.array(self.plain.encode(" ".join(plain[i : i + 256]), add_special_tokens=False).ids, "<u4")
            ends, data = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist(), ids.tobytes()
            self.known.update((word, data[start:end]) for word, start, end in zip(plain[i : i + 256], [0, *ends], ends))
        rest = [w for w in words if w not in self.known]
        for word, found in zip(rest, self.whole.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the index of each text's first one."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        data, kind = _LOWER[data], _KIND[data]
        cut = np.ones(len(data), bool)
        cut[1:] = _CUT[kind[:-1] * np.uint8(5) + kind[1:]]
        cut[offsets[offsets < len(data)]] = True
        inside = kind != _SPACE
        starts, data = np.flatnonzero(cut & inside), data[inside]
        bounds = np.append(np.flatnonzero(cut[inside]), len(data))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.learn([w for w in distinct if w not in self.known])
        _, ends, ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(words.indices).buffers()
        at = np.frombuffer(ends, np.int64, len(starts) + 1) // 4
        return np.frombuffer(ids, "<u4", at[-1]), at[np.searchsorted(starts, offsets)]

    def documents(self, texts: pa.Array, end: int = END_TOKEN) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, with the id ``end`` after each text."""
        ids, at = self.encode(texts)
        rare = np.zeros(len(texts), bool)
        for name in self.special:
            rare |= pc.fill_null(pc.match_substring(texts, name), False).to_numpy(zero_copy_only=False)
        if rare.any():
            parts = [ids[i:j] for i, j in zip(at[:-1], at[1:])]
            for k in np.flatnonzero(rare):
                parts[k] = np.array(self.whole.encode(texts[k].as_py(), add_special_tokens=False).ids, "<u4")
            ids, at = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return np.insert(ids, at[1:], end), at + np.arange(len(at))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """One encoder for each task's process, which keeps the words it knows."""
    return WordEncoder(path)


def pack_tokens(doc_ids: pa.Array, ends: np.ndarray, ids: np.ndarray, part: int = 0, number: int = 0) -> bytes:
    """A file with the tokens ``ids`` of the documents ``doc_ids``, which end at ``ends``."""
    planes = int(ids.max()).bit_length() if len(ids) else 0
    known = np.packbits(doc_ids.is_valid().to_numpy(zero_copy_only=False))
    out = [struct.pack(HEAD, MAGIC, part, number, len(ends), len(ids), planes), known.tobytes()]
    out += [pc.fill_null(doc_ids, 0).to_numpy().astype("<i8").tobytes(), ends.astype("<i8").tobytes()]
    ids = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    squeeze = zstandard.ZstdCompressor(level=1)
    for plane in range(planes - 1, -1, -1):
        bits = (ids & ids.dtype.type(1 << plane)).astype(bool)
        packed = np.packbits(bits)
        ones = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), SAMPLE // 8), dtype=np.int64)
        blocks = [squeeze.compress(packed[i : i + BLOCK // 8]) for i in range(0, len(packed), BLOCK // 8)]
        out += [np.cumsum([0, *ones]).astype("<i8").tobytes(), np.cumsum([0, *map(len, blocks)]).astype("<i8").tobytes(), *blocks]
        ids = np.concatenate([ids[np.flatnonzero(~bits)], ids[np.flatnonzero(bits)]])
    return b"".join(out)


class TokenFile:
    """Reads the tokens of one file: single ones, counts and places of an id, or all of them."""

    def __init__(self, data: bytes):
        magic, self.part, self.number, docs, self.tokens, self.planes = struct.unpack_from(HEAD, data)
        if magic != MAGIC:
            raise ValueError("not a file of tokens")
        self.data, self.at = data, struct.calcsize(HEAD)
        known = np.unpackbits(self._read(np.uint8, (docs + 7) // 8), count=docs).astype(bool)
        self.doc_ids = pa.array(self._read("<i8", docs), mask=~known)
        self.ends = self._read("<i8", docs)
        self.ones, self.blocks = [], []
        for _ in range(self.planes):
            self.ones.append(self._read("<i8", -(-self.tokens // SAMPLE) + 1))
            ends = self._read("<i8", -(-self.tokens // BLOCK) + 1)
            self.blocks.append(ends + self.at)
            self.at += int(ends[-1])
        self.unpack = zstandard.ZstdDecompressor()

    def _read(self, kind, count: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, count, self.at)
        self.at += found.nbytes
        return found

    @lru_cache(maxsize=64)
    def _block(self, plane: int, k: int) -> np.ndarray:
        start, end = self.blocks[plane][k : k + 2]
        return np.frombuffer(self.unpack.decompress(self.data[start:end]), np.uint8)

    def _bits(self, plane: int, sample: int) -> np.ndarray:
        """The bits between two stored counts."""
        k, rest = divmod(sample * SAMPLE, BLOCK)
        packed = self._block(plane, k)[rest // 8 : (rest + SAMPLE) // 8]
        return np.unpackbits(packed, count=min(SAMPLE, self.tokens - sample * SAMPLE))

    def _ones_before(self, plane: int, place: int) -> int:
        sample, rest = divmod(place, SAMPLE)
        return int(self.ones[plane][sample]) + (int(self._bits(plane, sample)[:rest].sum()) if rest else 0)

    def _zeros(self, plane: int) -> int:
        return self.tokens - int(self.ones[plane][-1])

    def token(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.tokens:
            raise IndexError(place)
        found = 0
        for plane in range(self.planes):
            ones = self._ones_before(plane, place)
            bit = int(self._bits(plane, place // SAMPLE)[place % SAMPLE])
            found = found << 1 | bit
            place = self._zeros(plane) + ones if bit else place - ones
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` between ``start`` and ``end`` lie behind the last plane."""
        if token >> self.planes:
            return 0, 0
        for plane in range(self.planes):
            a, b = self._ones_before(plane, start), self._ones_before(plane, end)
            start, end = (self._zeros(plane) + a, self._zeros(plane) + b) if token >> (self.planes - 1 - plane) & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` to before ``end``."""
        first, last = self._range(token, start, self.tokens if end is None else end)
        return last - first

    def places(self, token: int, first: int = 0, many: int | None = None) -> np.ndarray:
        """Where ``token`` occurs, from its occurrence number ``first`` on, ``many`` of them or all."""
        low, high = self._range(token, 0, self.tokens)
        low = min(low + first, high)
        at = np.arange(low, high if many is None else min(low + many, high))
        for plane in range(self.planes - 1, -1, -1):
            one = token >> (self.planes - 1 - plane) & 1
            before = self.ones[plane] if one else np.minimum(np.arange(len(self.ones[plane])) * SAMPLE, self.tokens) - self.ones[plane]
            at = at - self._zeros(plane) * one
            sample = np.searchsorted(before, at, "right") - 1
            for k in np.unique(sample):
                here = sample == k
                at[here] = k * SAMPLE + np.flatnonzero(self._bits(plane, k) == one)[at[here] - before[k]]
        return np.sort(at)

    def ids(self) -> np.ndarray:
        """All ids in order."""
        found = np.zeros(self.tokens, np.uint16 if self.planes <= 16 else np.uint32)
        for plane in range(self.planes - 1, -1, -1):
            packed = b"".join(self.unpack.decompress(self.data[i:j]) for i, j in zip(self.blocks[plane][:-1], self.blocks[plane][1:]))
            bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=self.tokens).view(bool)
            zeros, earlier = self._zeros(plane), np.empty_like(found)
            earlier[np.flatnonzero(~bits)] = found[:zeros]
            earlier[np.flatnonzero(bits)] = found[zeros:] | found.dtype.type(1 << (self.planes - 1 - plane))
            found = earlier
        return found


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", file_tokens: int = FILE_TOKENS) -> None:
    """Writes the tokens of ``docs`` to files in ``folder``, in ascending order of ``doc_id``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = load_encoder(tokenizer), TaskContext.get().partitionId(), 0
        names, ends, held, size = [], [], [], 0

        def packed() -> pa.RecordBatch:
            made = pack_tokens(pa.concat_arrays(names), np.concatenate(ends), np.concatenate(held), part, number)
            return pa.record_batch([pa.array([made], pa.binary())], ["file"])

        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                ids, firsts = encoder.documents(texts)
                start = 0
                while start < len(texts):  # as many documents as fit into the file, one at least
                    stop = int(np.searchsorted(firsts, firsts[start] + file_tokens - size, "right")) - 1
                    if stop <= start and size:
                        yield packed()
                        names, ends, held, size, number = [], [], [], 0, number + 1
                        continue
                    stop = min(max(stop, start + 1), len(texts))
                    names.append(batch.column(0).slice(at + start, stop - start))
                    ends.append(firsts[start + 1 : stop + 1] - firsts[start] + size)
                    held.append(ids[firsts[start] : firsts[stop]])
                    size, start = int(ends[-1][-1]), stop
                at += len(texts)
        if size:
            yield packed()

    # The text's hash keeps many rows of one id from being a single range.
    order = ["_id", "_hash"]
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("_id"), F.col(f"`{text}`").cast("string").alias("_text")).withColumn("_hash", F.xxhash64("_text"))
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    files = sorted_rows.select("_id", "_text").mapInArrow(pack, "file binary")
    files.select(F.col("file").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(folder)


def map_files(spark: SparkSession, folder: str, read: Callable[[TokenFile], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``read`` returns for each file of tokens in ``folder``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                if len(data := content.as_py()) > struct.calcsize(HEAD):
                    yield read(TokenFile(data))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, schema)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``part``, ``number`` (of its file), ``doc_id``, ``start`` in that file and ``ids`` (little-endian 32-bit numbers) of each document."""

    def read(file: TokenFile) -> pa.RecordBatch:
        ids, starts = file.ids().astype("<u4"), np.concatenate([[0], file.ends[:-1]])
        offsets = np.append(starts, file.tokens) * 4
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        same = [pa.array(np.full(len(starts), x, np.int64)) for x in (file.part, file.number)]
        return pa.record_batch([*same, file.doc_ids, pa.array(starts), whole.cast(pa.binary())], ["part", "number", "doc_id", "start", "ids"])

    return map_files(spark, folder, read, "part long, number long, doc_id long, start long, ids binary")


def token_places(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """``doc_id`` and ``place`` (from 0, in its document) of every occurrence of ``token``."""

    def read(file: TokenFile) -> pa.RecordBatch:
        at = file.places(token)
        doc = np.searchsorted(file.ends, at, "right")
        place = at - np.concatenate([[0], file.ends])[doc]
        return pa.record_batch([file.doc_ids.take(pa.array(doc)), pa.array(place)], ["doc_id", "place"])

    return map_files(spark, folder, read, "doc_id long, place long")


def stored_tokens(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Writes the tokens of every document under ``root`` and lists from the files where each document begins and what it holds."""
    folder = fresh_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{root}/documents.parquet"), folder, os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def read(file: TokenFile) -> pa.RecordBatch:
        ids, starts = file.ids().astype("<u4"), np.concatenate([[0], file.ends[:-1]])
        sums = [zlib.crc32(ids[i:j]) for i, j in zip(starts.tolist(), file.ends.tolist())]
        same = [pa.array(np.full(len(starts), x, np.int64)) for x in (file.part, file.number)]
        return pa.record_batch([*same, file.doc_ids, pa.array(starts), pa.array(file.ends - starts), pa.array(sums, pa.int64())], ["part", "number", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = stored(map_files(spark, folder, read, "part long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-documents")
    sizes = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("_tokens"))  # one row for each file
    before = F.sum("_tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("part", "number", F.coalesce(before, F.lit(0)).alias("_before"))
    return rows.join(sizes, ["part", "number"]).select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")
