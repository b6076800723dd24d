"""Phrases whose words keep together, mined through prefix-free parsing.

Texts are cut into chunks wherever a hash of two neighbouring words hits a fixed residue, so
equal passages fall into equal chunks wherever they stand. A chunk runs on past the next cut by
one word less than the longest phrase; a phrase belongs to the chunk in which it starts, so
overlaps count once. The distinct chunks form a dictionary with frequencies, and phrases are
counted inside its entries only, weighted, short ones first: a phrase can only be as frequent as the
words and pairs of words in it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cuadra.llm.texts import FACTOR, mix, steps
from cuadra.session import ship_package
from cuadra.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
BEST = 2_000
# A chunk starts at about every so many words, and at the latest after LONGEST_CHUNK.
CHUNK_WORDS = 32
LONGEST_CHUNK = 256
# Words counted together in one task.
STEP_WORDS = 1 << 21
# Bits of the filter that holds the frequent phrases of one length (at most 8 MB).
FILTER_BITS = 1 << 26
# Pairs of words are summed up in so many groups (as a power of 2), whatever their number.
PAIR_BUCKET_BITS = 10

# A-Z count as a-z, tabs as spaces; punctuation and line ends close a piece of text. Their
# mark, the byte 255, never occurs in UTF-8.
PIECE_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 255 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256))


class Parser:
    """Cuts texts into chunks."""

    def __init__(self, longest: int):
        self.overlap = longest - 1
        self.numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__, {b"\xff": 0})
        self.hashes = np.zeros(1, np.uint64)

    def number(self, words: list[bytes]) -> np.ndarray:
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = islice(self.numbers, known, None)
        self.hashes = np.concatenate((self.hashes, np.fromiter(map(crc32, new), np.uint64, len(self.numbers) - known)))
        return numbers

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """(row of the text, chunk, how many phrases of a length start in it) of every chunk."""
        split = [t.translate(PIECE_BYTES).replace(b"\xff", b" \xff ").split() + [b"\xff"] for t in texts]
        words = list(chain.from_iterable(split))
        numbers, at = self.number(words), np.arange(len(words))
        solid = numbers > 0
        pair = self.hashes[numbers]
        pair[:-1] = pair[:-1] * np.uint64(31) + pair[1:]
        cuts = solid & (np.concatenate(([True], ~solid[:-1])) | (pair % np.uint64(CHUNK_WORDS) == 0))
        since = at - np.maximum.accumulate(np.where(cuts, at, 0))
        starts = np.flatnonzero(cuts | solid & (since % LONGEST_CHUNK == 0))
        gaps = np.flatnonzero(~solid)
        piece_end = gaps[np.searchsorted(gaps, starts)]
        stops = np.minimum(np.append(starts[1:], len(words)), piece_end)
        ends = np.minimum(stops + self.overlap, piece_end)
        rows = np.searchsorted(np.cumsum([len(s) for s in split]), starts, side="right")
        return rows, [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], stops - starts


def parse(docs: DataFrame, group: str, text: str = "text", longest: int = LONGEST) -> DataFrame:
    """The dictionary of chunks: (group, chunk, own, times), ``own`` words of each being its own."""
    ship_package(docs.sparkSession)

    def run(batches):
        parser = Parser(longest)
        for batch in batches:
            texts = batch.column(1)
            for start, stop in steps(texts):
                rows, chunks, own = parser(texts[start:stop].to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + start)), pa.array(chunks, pa.binary()),
                                                  pa.array(own, pa.int32())], names=["group", "chunk", "own"])
                if len(parser.hashes) > STEP_WORDS:
                    parser = Parser(longest)

    return docs.select(F.col(group).cast("string").alias("group"), F.col(text).cast("string").cast("binary").alias("text")) \
        .filter(F.col("text").isNotNull()).mapInArrow(run, "group string, chunk binary, own int") \
        .groupBy("group", "chunk", "own").agg(F.count("*").alias("times"))


class Frequent:
    """A set of phrases, given by their hashes, in a bitmap of fixed size; it may hold others by chance."""

    def __init__(self, hashes: DataFrame):
        # Spark's bitmap functions count from 1.
        bit = F.pmod(F.col("hash"), F.lit(FILTER_BITS)) + 1
        parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        bits = bytearray(FILTER_BITS // 8)
        for part in parts.toLocalIterator():
            at = (part.bucket - 1) * len(part.bits)
            bits[at:at + len(part.bits)] = part.bits
        self.bits = hashes.sparkSession.sparkContext.broadcast(bytes(bits))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes % np.uint64(FILTER_BITS)
        return (np.frombuffer(self.bits.value, np.uint8)[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _word_hashes(group: str, words: list[bytes]) -> np.ndarray:
    """The values of Spark's ``xxhash64(group, word)``."""
    seed = xxh64_intdigest(group.encode(), 42)
    return np.fromiter((xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _gathered(batches, size: int = STEP_WORDS * 6):
    """The rows of ``batches`` in larger ones, of about ``size`` bytes of chunks."""
    some, held = [], 0
    for batch in batches:
        some.append(batch)
        held += batch.column(1).nbytes
        if held >= size:
            yield pa.Table.from_batches(some).combine_chunks()
            some, held = [], 0
    if some:
        yield pa.Table.from_batches(some).combine_chunks()


def _by_group(table: pa.Table) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    groups = table["group"].combine_chunks().dictionary_encode()
    which = groups.indices.to_numpy()
    for number, group in enumerate(groups.dictionary.to_pylist()):
        part = table.take(pa.array(np.flatnonzero(which == number)))
        yield group, part["chunk"].to_pylist(), part["own"].to_numpy(), part["times"].to_numpy()


class Tally:
    """Counts the phrases in some chunks of a group, those of one word first.

    Phrases are numbered. One of several words is known by the number of the phrase before its
    last word (``begin``) and by that word (``last``), so that only those worth it are spelled out.
    """

    def __init__(self, group: str, texts: list[bytes], own: np.ndarray, times: np.ndarray):
        split = [t.split(b" ") for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = list(chain.from_iterable(split))
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.number = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.left, self.mine, self.weight = np.repeat(sizes, sizes) - place, place < np.repeat(own, sizes), np.repeat(times, sizes)
        self.group, self.words = group, list(numbers)

    def _totals(self, code: np.ndarray, kept: np.ndarray, phrases: int) -> np.ndarray:
        at, total = np.flatnonzero(kept & self.mine), np.zeros(phrases, np.int64)
        np.add.at(total, code[at], self.weight[at])
        return total

    def singles(self) -> tuple[list[bytes], np.ndarray]:
        return self.words, self._totals(self.number, np.ones(len(self.number), bool), len(self.words))

    def longer(self, often: list[Frequent], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(begin, last, hash, total) of the phrases of 2 words, then of 3, up to ``longest``, leaving
        out those with a part that is not in the set of its length in ``often``."""
        words = hashes = _word_hashes(self.group, self.words)
        # ``code`` numbers the phrase that starts at each word, where ``kept``.
        code, kept = self.number, often[0].holds(words)[self.number]
        for length in range(2, longest + 1):
            at = np.flatnonzero(kept[:-1] & kept[1:] & (self.left[:-1] >= length))
            found, back = np.unique(code[at] * len(words) + self.number[at + length - 1], return_inverse=True)
            begin, last = np.divmod(found, len(words))
            hashes = mix(hashes[begin] * np.uint64(FACTOR) + words[last])
            if length <= len(often):
                held = often[length - 1].holds(hashes)
                begin, last, hashes = begin[held], last[held], hashes[held]
                at, back = at[held[back]], (np.cumsum(held) - 1)[back[held[back]]]
            code, kept = np.zeros(len(code), np.int64), np.zeros(len(code), bool)
            code[at], kept[at] = back, True
            yield begin, last, hashes, self._totals(code, kept, len(hashes))


def _counts(group: str, phrases: list[bytes], total: np.ndarray) -> pa.RecordBatch:
    some = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array([group] * len(some), pa.string()), pa.array([phrases[i] for i in some.tolist()], pa.binary()).cast(pa.string()),
                                       pa.array(total[some])], names=["group", "phrase", "a"])


def count_words(chunks: DataFrame) -> DataFrame:
    """(group, phrase, a): occurrences of every word."""

    def run(batches):
        for table in _gathered(batches):
            for part in _by_group(table):
                yield _counts(part[0], *Tally(*part).singles())

    return chunks.mapInArrow(run, "group string, phrase string, a long").groupBy("group", "phrase").agg(F.sum("a").alias("a"))


def count_phrases(chunks: DataFrame, often: list[Frequent], longest: int) -> DataFrame:
    """(group, phrase, a): occurrences of the phrases of 2 to ``longest`` words, leaving out those
    with a part that is not in the set of its length in ``often``."""

    def run(batches):
        for table in _gathered(batches):
            for part in _by_group(table):
                tally = Tally(*part)
                phrases = words = tally.words
                for begin, last, _, total in tally.longer(often, longest):
                    phrases = [phrases[a] + b" " + words[b] for a, b in zip(begin.tolist(), last.tolist())]
                    yield _counts(part[0], phrases, total)

    return chunks.mapInArrow(run, "group string, phrase string, a long").groupBy("group", "phrase").agg(F.sum("a").alias("a"))


def frequent_pairs(chunks: DataFrame, words: Frequent, least: int) -> Frequent:
    """The pairs of words that occur at least ``least`` times.

    Nearly all pairs are rare, so they are summed up by 42 bits of their hashes and never spelled
    out. The upper bits name a bucket, the lower ones are sent packed, in order of their counts,
    which then take next to no room. Pairs that share all bits are at worst kept for nothing.
    """

    def run(batches):
        for table in _gathered(batches):
            found = [next(Tally(*part).longer([words], 2))[2:] for part in _by_group(table)]
            hashes, total = (np.concatenate(x) for x in zip(*found))
            bucket, total = (hashes >> np.uint64(64 - PAIR_BUCKET_BITS)).astype(np.int32), np.minimum(total, least)
            order = np.lexsort((total, bucket))
            order = order[total[order] > 0]
            bucket, low, total = bucket[order], hashes[order].astype("<u4"), total[order].astype("<i8")
            names, starts = np.unique(bucket, return_index=True)
            ends = np.append(starts[1:], len(bucket)).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(names), *(pa.array([x[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary())
                                                                 for x in (low, total))], names=["bucket", "low", "total"])

    def add_up(table: pa.Table) -> pa.Table:
        low, total = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("low", "<u4"), ("total", "<i8")))
        order = np.argsort(low)
        low = low[order]
        starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        return pa.table({"hash": low[starts][np.add.reduceat(total[order], starts) >= least].astype(np.int64)})

    return Frequent(chunks.mapInArrow(run, "bucket int, low binary, total binary").groupBy("bucket").applyInArrow(add_up, "hash long"))


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def phrases(docs: DataFrame, group: str = "lang", text: str = "text", least: int = LEAST_COUNT, longest: int = LONGEST,
            inside: float = 0.8, best: int = BEST, other: str = "und") -> DataFrame:
    """(group, rank, phrase, a, l, r, n, score): the ``best`` phrases of 2 to ``longest`` words in
    each ``group``, rows with a null group counting as ``other``.

    ``a`` counts the phrase, which occurs at least ``least`` times, ``n`` all words of the group.
    The score compares ``a`` with how often the phrase's first and last part occur, ``l`` and
    ``r``, where it is cut at its weakest joint: a million means that neither part occurs without
    the other. A phrase is left out if a longer one around it has at least the share ``inside``
    of its occurrences. Null and empty texts have no words; other columns are ignored.
    """
    source = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(other)).alias("group"), F.col(text).alias("text"))
    chunks = parse(source, "group", longest=longest).checkpoint()
    words = chunks.groupBy("group").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    # Few phrases are left once both words and pairs of words must be frequent, so all of several
    # words are counted in one pass.
    counts = count_words(chunks).filter(F.col("a") >= least).checkpoint()
    if longest > 1:
        often = [Frequent(counts.select(F.xxhash64("group", "phrase").alias("hash")))]
        often.append(frequent_pairs(chunks, often[0], least))
        counts = counts.union(count_phrases(chunks, often, longest).filter(F.col("a") >= least).checkpoint())
    several = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).filter("size > 1")

    cut = several.select("group", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")) \
        .select("group", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("head"), _part(F.col("k") + 1, F.col("size")).alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cut = cut.join(counts.select("group", F.col("phrase").alias(part), F.col("a").alias(name)), ["group", part])
    score = F.expr("(CAST(a AS DECIMAL(20,0)) * 2000000) div (CAST(l AS DECIMAL(20,0)) + r)")
    scored = cut.groupBy("group", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest"))

    spans = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: _part(at, n)))))
    around = several.filter("size > 2").select("group", spans.alias("phrase"), "a").groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    wide = [F.col(c).cast("decimal(20,0)") for c in ("longer", "a")]
    alone = scored.join(around, ["group", "phrase"], "left") \
        .filter(F.col("longer").isNull() | (100 * wide[0] < round(100 * inside) * wide[1]))
    order = Window.partitionBy("group").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= best)
    return ranked.join(F.broadcast(words), "group") \
        .select("group", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that keep together best in each language of the documents."""
    return phrases(read_table(spark, data_dir, "documents")).withColumnRenamed("group", "lang")
