"""Document fingerprints by consistent weighted sampling.

The terms of a text are its runs of five words, weighted with how often they occur. Every
sample draws two gamma variables and a uniform one for each term, from a hash of the term,
and keeps the term that comes out first at its weight. Two texts keep the same one with a
probability equal to their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones.

With r and b for the first gamma and the uniform variable, r * (1 - b) and what r exceeds it by
are two independent exponential variables, and only the former counts for a term that occurs
once. It and the second gamma variable lie in tables of 2^16 finished numbers, so most terms cost
two look-ups. The row for the earliest terms stands for a table of its own, with finer draws, so
that even among millions of terms the weights decide which comes out first.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.llm.texts import FACTOR, code_points, mix, shingles, steps, words
from cuadra.session import ship_package
from cuadra.sources.tables import read_table

SAMPLES = 64
SHINGLE_WORDS = 5
ROWS = 1 << 16
# Terms worked on together, so that they stay in the processor's cache.
TERMS_AT_ONCE = 1 << 15


class WeightedSampler:
    def __init__(self, samples: int = SAMPLES, seed: int = 7):
        rng = np.random.default_rng(seed)
        # Quantiles in order; those from ROWS on divide the first one once more.
        quantile = (np.arange(ROWS) + rng.random((2, ROWS))) / ROWS
        self.early = -np.log(np.concatenate((quantile[0], quantile[1] / ROWS)))
        self.once = self.fixed(-self.early)
        self.second = self.fixed(np.log(rng.gamma(2, 1, ROWS)))
        self.factors = rng.integers(0, 1 << 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @staticmethod
    def fixed(place: np.ndarray) -> np.ndarray:
        """A place as an integer that leaves the low 16 bits free."""
        return np.rint(place * (1 << 32)).astype(np.int64) << 10 & ~0xFFFF

    def repeated(self, rows: np.ndarray, draw: np.ndarray, ln_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For terms of these weights: their place (the logarithm of when they come out) but for
        the second variable, and the weight steps passed."""
        early = self.early[rows]
        r = early - np.log((mix(draw) >> np.uint64(11)) * 2.0 ** -53 + 2.0 ** -54)
        step = np.floor(ln_weight / r + 1 - early / r)
        return -early - r * step, step

    def signatures(self, terms: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """One row of 16-bit samples for each (hashes, counts); neither may be empty."""
        out = np.empty((len(terms), len(self.factors)), np.uint16)
        sizes = np.cumsum([len(h) for h, _ in terms])
        start = 0
        while start < len(terms):
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + TERMS_AT_ONCE, side="right")))
            out[start:stop] = self._some(terms[start:stop])
            start = stop
        return out

    def _some(self, terms: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        hashes, counts = (np.concatenate([t[i] for t in terms]) for i in (0, 1))
        edges = np.cumsum([0] + [len(h) for h, _ in terms[:-1]])
        low = (hashes & np.uint64(0xFFFF)).view(np.int64)
        often = np.flatnonzero(counts > 1)
        ln_weight = np.log(counts[often])
        out = np.empty((len(terms), len(self.factors)), np.uint16)
        for k, factor in enumerate(self.factors):
            draw = hashes * factor
            rows = (draw >> np.uint64(48)).view(np.int64)
            finer = np.flatnonzero(rows == 0)
            rows[finer] = ROWS + (draw[finer] >> np.uint64(16)).view(np.int64) % ROWS
            second = self.second.take((draw >> np.uint64(32)).view(np.int64) & 0xFFFF)
            came = self.once.take(rows) + second | low
            if len(often):
                place, step = self.repeated(rows[often], draw[often], ln_weight)
                came[often] = self.fixed(place) + second[often] | (low[often] + step.astype(np.int64) * 40503) & 0xFFFF
            chosen = np.minimum.reduceat(came, edges).view(np.uint64)
            out[:, k] = (chosen * np.uint64(FACTOR)) >> np.uint64(48)
        return out

    def __call__(self, texts: list[str]) -> np.ndarray:
        return self.signatures([weighted_terms(t) for t in texts])


def weighted_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and count of each distinct run of SHINGLE_WORDS words.

    A text with fewer words is one term; one without words is a term of its own kind.
    """
    hashes = np.sort(shingles(words(code_points(text))[1], SHINGLE_WORDS))
    if not len(hashes):
        return np.zeros(1, np.uint64), np.ones(1)
    new = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return mix(hashes[new]), np.diff(np.append(new, len(hashes)))


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples: an estimate of the generalised Jaccard similarity."""
    return (a == b).mean(axis=1)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


FIELDS = [T.StructField("n_chars", T.LongType()), T.StructField("edited_sha256", T.StringType()),
          T.StructField("fingerprint", T.BinaryType()), T.StructField("edited_fingerprint", T.BinaryType()),
          T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType())]


def _compare(sample: WeightedSampler, texts: list[str], following: list[str], own: np.ndarray, theirs: np.ndarray) -> list[pa.Array]:
    changed = [edited(t, f) for t, f in zip(texts, following)]
    other = sample(changed)
    return [pa.array([len(t) for t in texts]),
            pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in changed]),
            pa.array([s.tobytes() for s in own], pa.binary()), pa.array([s.tobytes() for s in other], pa.binary()),
            pa.array(likeness(own, other)), pa.array(likeness(own, theirs))]


def compare_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every text, of its ``edited`` form, and their likeness; likewise to the
    next text in ascending order of ``key`` (the first one after the last).

    Texts are dealt out in ranges of the key and read in order, each once. Where a range
    ends, the two texts at the border are set aside and compared afterwards: two rows for
    each range. Null texts count as empty; rows with equal keys are ordered by text.
    """
    ship_package(docs.sparkSession)
    ordered = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")) \
        .repartitionByRange("key").sortWithinPartitions("key", "text")
    key_field = ordered.schema["key"]
    schema = T.StructType([key_field, *FIELDS, T.StructField("part", T.LongType()), T.StructField("border", T.StringType())])
    names, types = schema.names, [f.dataType for f in FIELDS]

    def run(batches):
        sample, part, last, last_own = WeightedSampler(), TaskContext.get().partitionId(), None, None

        def border(row, part):
            return pa.RecordBatch.from_arrays([row.column(0), *[pa.nulls(1, to_arrow(t)) for t in types], pa.array([part]), row.column(1)], names=names)

        for batch in batches:
            for start, stop in steps(batch.column(1)):
                some = batch.slice(start, stop - start)
                texts = some.column(1).to_pylist()
                own = sample(texts)
                if last is None:
                    yield border(some.slice(0, 1), 2 * part)
                else:
                    some = pa.Table.from_batches([last, some]).combine_chunks().to_batches()[0]
                    texts, own = last.column(1).to_pylist() + texts, np.concatenate((last_own, own))
                if len(texts) > 1:
                    made = _compare(sample, texts[:-1], texts[1:], own[:-1], own[1:])
                    n = len(texts) - 1
                    yield pa.RecordBatch.from_arrays([some.column(0).slice(0, n), *made, pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())], names=names)
                last, last_own = some.slice(len(texts) - 1), own[-1:]
        if last is not None:
            yield border(last, 2 * part + 1)

    # Written once: a second run could cut the ranges elsewhere.
    found = ordered.mapInArrow(run, schema).checkpoint()
    ranges = found.filter("part is not null").select("key", "border", F.expr("part div 2").alias("range"), (F.col("part") % 2 == 0).alias("begins"))
    firsts = ranges.filter("begins").select(F.col("range").alias("next"), F.col("border").alias("following"))
    # Only the numbers of the ranges are put in order; their texts are joined to them.
    numbers = firsts.select(F.col("next").alias("range"))
    after = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.lit(numbers.agg(F.min("range")).first()[0]))
    borders = ranges.filter("NOT begins").join(numbers.select("range", after.alias("next")), "range") \
        .join(firsts, "next").select("key", "border", "following")

    def finish(batches):
        sample = WeightedSampler()
        for batch in batches:
            texts, following = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            if texts:
                made = _compare(sample, texts, following, sample(texts), sample(following))
                yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=names[:-2])

    ends = borders.mapInArrow(finish, T.StructType(schema.fields[:-2]))
    return found.filter("part is null").drop("part", "border").union(ends).withColumnRenamed("key", key)


def to_arrow(kind: T.DataType) -> pa.DataType:
    return {T.LongType(): pa.int64(), T.StringType(): pa.string(), T.BinaryType(): pa.binary(), T.DoubleType(): pa.float64()}[kind]


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how near an edited copy and the next one are."""
    found = compare_neighbours(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
