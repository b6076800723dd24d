"""Token ids of whole texts as binary files of directly addressable codes.

An id is split into chunks of eight bits, lowest first, and each level of chunks is stored
on its own. A bitmap per level marks the ids that go on in the next level, and a directory
with the number of marks before every 64th bit leads from a position in one level to the
position in the next. Any token can so be read without decoding those before it.

The files hold the documents in ascending order of their key.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cuadra.llm.texts import steps
from cuadra.llm.wordpieces import tokenizer_file
from cuadra.session import ship_package, work_dir
from cuadra.sources.tables import read_table

END_ID = 0
# Tokens in one block of a file, about; a document is never split.
BLOCK_TOKENS = 1 << 20


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable codes of ``ids`` (unsigned 32-bit integers)."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while len(rest):
        more = rest >> 8
        marks = np.zeros(-(-len(rest) // 64) * 8, np.uint8)
        bits = np.packbits(more > 0, bitorder="little")
        marks[:len(bits)] = bits
        marks = marks.view("<u8")
        before = np.cumsum(np.bitwise_count(marks), dtype=np.uint32) - np.bitwise_count(marks)
        levels.append((len(rest), marks.tobytes() + before.astype("<u4").tobytes() + (rest & 255).astype(np.uint8).tobytes()))
        rest = more[more > 0]
    head = np.array([len(levels), *(n for n, _ in levels)], "<u8")
    return head.tobytes() + b"".join(data for _, data in levels)


class Codes:
    """Packed ids; ``codes[positions]`` reads any of them."""

    def __init__(self, data: bytes):
        sizes = np.frombuffer(data, "<u8", 1 + int.from_bytes(data[:8], "little"))[1:].tolist()
        self.size, self.levels, at = sum(sizes[:1]), [], 8 * (len(sizes) + 1)
        for n in sizes:
            words = -(-n // 64)
            self.levels.append((np.frombuffer(data, "<u8", words, at), np.frombuffer(data, "<u4", words, at + 8 * words),
                                np.frombuffer(data, np.uint8, n, at + 12 * words)))
            at += 12 * words + n

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, positions) -> np.ndarray:
        at = np.asarray(positions, np.int64)
        out, open_rows = np.zeros(len(at), np.uint32), slice(None)
        for level, (marks, before, chunks) in enumerate(self.levels):
            out[open_rows] |= chunks[at].astype(np.uint32) << np.uint32(8 * level)
            word, bit = marks[at >> 6], (at & 63).astype(np.uint64)
            goes_on = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            open_rows = np.arange(len(out))[open_rows][goes_on]
            at = (before[at >> 6].astype(np.int64) + below)[goes_on]
        return out

    def all(self) -> np.ndarray:
        """Every id in order, without looking up places."""
        out, open_rows = np.zeros(self.size, "<u4"), np.arange(self.size)
        for level, (marks, _, chunks) in enumerate(self.levels):
            out[open_rows] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            open_rows = open_rows[np.unpackbits(marks.view(np.uint8), count=len(chunks), bitorder="little").astype(bool)]
        return out


class Words:
    """The words that a task remembers: word ``n`` has the ids ``ids[ends[n]:ends[n + 1]]``."""

    def __init__(self):
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def number(self, words: list[str], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Numbers of ``words``; ``encode`` gives the ids of those not met before and where each one's end."""
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > known:
            ids, ends = encode(list(islice(self.numbers, known, None)))
            self.ends = np.concatenate((self.ends, ends + len(self.ids)))
            self.ids = np.concatenate((self.ids, ids))
        return numbers

    def spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words in a row, and where each word ends in it."""
        begins, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(begins - ends + sizes, sizes) + np.arange(sizes.sum())], ends


class WordEncoder:
    """The tokenizers library, asked once for every distinct word.

    A byte-level tokenizer starts a new token at a space or line break after a word, so in
    a text whose white space is single spaces and line breaks the words can be encoded one
    by one. Other texts, and texts with a special token, are handed to the library whole.
    """

    # Distinct words that a task remembers; each takes some 150 bytes.
    REMEMBERED_WORDS = 1 << 19
    WORDS_PER_CALL = 3_000

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        added = self.library.get_added_tokens_decoder()
        special = [t.content for t in added.values()]
        self.apart = ["  ", " \n", "\n ", "\n\n", *special]
        self.other_space = re.compile(r"[^\S \n]")
        # A byte-level token has one character for each of its bytes.
        names = {i: n for n, i in self.library.get_vocab().items()}
        self.sizes = np.array([0 if i in added else len(names.get(i, "")) for i in range(max(names) + 1)], np.int64)

    def has_other_space(self, text: str) -> bool:
        # Of all white space only the plain space is printable, which is told faster than by a search.
        return not text.replace("\n", "").isprintable() and bool(self.other_space.search(text))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text ends in it."""
        found = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), "<u4"), np.cumsum([len(i) for i in found], dtype=np.int64)

    def encode_first(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.encode([w[1:] for w in words])

    def encode_later(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for words after white space, many in one call where tokens end with the words."""
        found, done = [], 0
        for at in range(0, len(words), self.WORDS_PER_CALL):
            some = words[at:at + self.WORDS_PER_CALL]
            joined = (" " + " ".join(some)).replace(" \n", "\n")
            ids, _ = self.encode([joined])
            data, after = np.frombuffer(joined.encode(), np.uint8), np.cumsum(self.sizes[ids])
            last = np.append(np.flatnonzero((data == 32) | (data == 10))[1:], len(data))
            ends = np.searchsorted(after, last) + 1
            if ends[-1] != len(ids) or (after[ends - 1] != last).any():
                ids, ends = self.encode([w if w[:1] == "\n" else " " + w for w in some])
            found.append((ids, ends + done))
            done += len(ids)
        ids, ends = zip(*found)
        return np.concatenate(ids), np.concatenate(ends)

    def __call__(self, texts: list[str], known: Words) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; ``known`` keeps those of
        words met before."""
        if len(known.numbers) > self.REMEMBERED_WORDS:
            known.__init__()
        odd = [any(a in t for a in self.apart) or self.has_other_space(t) for t in texts]
        split = [t.replace("\n", " \n").split(" ") for t, apart in zip(texts, odd) if not apart]
        for words in split:
            words[0] = " " + words[0]     # the only word without white space before it
        known.number([words[0] for words in split], self.encode_first)
        ids, ends = known.spell(known.number(list(chain.from_iterable(split)), self.encode_later))
        ends = ends[np.cumsum([len(words) for words in split], dtype=np.int64) - 1]
        plain = _cut(ids, ends)
        whole = _cut(*self.encode([t for t, apart in zip(texts, odd) if apart]))
        return [next(whole if apart else plain) for apart in odd]


def _cut(ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    data, ends = ids.tobytes(), (4 * ends).tolist()
    return (data[a:b] for a, b in zip([0, *ends], ends))


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder per worker and tokenizer, so that later tasks find it ready."""
    return WordEncoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids, each document closed by END_ID, to ``path``.

    ``tokenizer`` is the JSON of a byte-level tokenizer. Null texts count as empty; rows
    with equal keys follow each other; null keys come first. The files are Parquet, so a
    lost task leaves nothing half written. A row is a block: ``part`` and ``before`` (tokens
    earlier in the part) give its place, ``keys`` and ``lengths`` its documents, ``codes``
    the packed ids.
    """
    ship_package(docs.sparkSession)
    ordered = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")) \
        .repartitionByRange("key").sortWithinPartitions("key")
    key_type = ordered.schema["key"].dataType
    schema = T.StructType([T.StructField("part", T.LongType()), T.StructField("before", T.LongType()),
                           T.StructField("keys", T.ArrayType(key_type)), T.StructField("lengths", T.ArrayType(T.LongType())),
                           T.StructField("codes", T.BinaryType())])
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches):
        encode, known, part, before = word_encoder(tokenizer), Words(), TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0

        def block():
            lengths = [len(i) // 4 for i in ids]
            codes = pack(np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([before]), pa.array([keys], pa.list_(key_arrow)), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([codes], pa.binary())], names=schema.names)

        for batch in batches:
            key_arrow = batch.column(0).type
            for start, stop in steps(batch.column(1)):
                texts = [t or "" for t in batch.column(1)[start:stop].to_pylist()]
                for k, found in zip(batch.column(0)[start:stop].to_pylist(), encode(texts, known)):
                    keys.append(k)
                    ids.append(found + end)
                    size += len(ids[-1]) // 4
                    if size >= BLOCK_TOKENS:
                        yield block()
                        before, keys, ids, size = before + size, [], [], 0
        if keys:
            yield block()

    ordered.mapInArrow(run, schema).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, ids) of every document in the files at ``path``.

    ``start`` counts the tokens of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers. Only one number per written part, that is per task of the
    writing stage, is gathered to find where each part starts.
    """
    ship_package(spark)
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.max(F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    placed = files.join(F.broadcast(starts), "part").select((F.col("first") + F.col("before")).alias("start"), "keys", "lengths", "codes")
    schema = T.StructType([T.StructField("key", files.schema["keys"].dataType.elementType),
                           T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                data = Codes(row.column(3)[0].as_py()).all().tobytes()
                ends = np.cumsum(row.column(2)[0].values.to_numpy())
                begins = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [row.column(1)[0].values, pa.array(begins + row.column(0)[0].as_py()),
                     pa.array([data[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())], names=schema.names)

    return placed.mapInArrow(run, schema)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_json: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the written files."""
    with open(tokenizer_json or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = f"{work_dir(spark, 'tokens')}/files"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
