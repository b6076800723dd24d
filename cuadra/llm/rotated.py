"""Nearest neighbours of vectors, sifted by randomly rotated one-bit codes.

Each vector is taken relative to the mean of its block, brought to length one and turned by a
random rotation into a space of at least ``CODE_BITS`` dimensions. Its code keeps the sign of
every coordinate, packed into bits, and one correction scalar: the inner product of the vector
with its own code. The inner product with a query is then estimated from bit counts and divided
by that scalar, and the scalar also bounds the estimate's error. Only vectors whose distance
could still be among the nearest within that bound are compared exactly.

The bound holds with high probability, not always, so a neighbour can be missed; with the
standard ``ERROR_WIDTH`` that is rare (the tests ask for a recall of 0.99).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.llm.blocks import against_all
from cuadra.sources.tables import read_table

NEIGHBOURS = 10
# Fewest bits of a code; shorter vectors are padded, which narrows the error.
CODE_BITS = 256
# Half-width of the error bound, in standard deviations of the estimate.
ERROR_WIDTH = 2.5
# A query's coordinates are rounded to this many bits.
QUERY_BITS = 4
# Most vectors and queries that meet in one task.
BLOCK_ROWS = 1 << 16


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """Orthonormal rows that turn a vector into the space of the codes."""
    bits = max(CODE_BITS, -(-dimensions // 64) * 64)
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimensions)))[0].T


class OneBitCodes:
    """Packed codes and correction scalars of a block of vectors."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        self.vectors, self.turn, self.bits = vectors, turn, turn.shape[1]
        self.centre = vectors.mean(axis=0)
        rest = vectors - self.centre
        self.length = np.sqrt((rest * rest).sum(axis=1))
        turned = rest @ turn
        self.words = np.packbits(turned > 0, axis=1, bitorder="little").view("<u8").T.copy()
        own = np.abs(turned).sum(axis=1) / np.sqrt(self.bits)
        self.agreement = np.where(self.length > 0, own / np.where(self.length > 0, self.length, 1), 1)
        self.ones = np.bitwise_count(self.words).sum(axis=0, dtype=np.int64)
        spread = np.sqrt(np.maximum(1 - self.agreement ** 2, 0) / (self.bits - 1))
        self.error = (ERROR_WIDTH * spread) / self.agreement

    def closest_possible(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances to ``query``: as estimated, and the least within the error bound."""
        rest = query - self.centre
        length = np.sqrt(rest @ rest)
        turned = rest @ self.turn / (length or 1)
        low = turned.min()
        step = (turned.max() - low) / ((1 << QUERY_BITS) - 1) or 1
        levels = np.rint((turned - low) / step).astype(np.uint8)
        weighted = np.zeros(len(self.ones), np.int64)
        for bit in range(QUERY_BITS):
            plane = np.packbits(levels >> bit & 1, bitorder="little").view("<u8")
            for word, mask in zip(self.words, plane):
                weighted += np.bitwise_count(word & mask).astype(np.int64) << bit
        signed = 2 * (low * self.ones + step * weighted) - (low * self.bits + step * levels.sum(dtype=np.int64))
        product = signed / np.sqrt(self.bits) / self.agreement
        rounding = ERROR_WIDTH * step / np.sqrt(12) / self.agreement
        both, scale = self.length ** 2 + length ** 2, 2 * self.length * length
        return both - scale * product, both - scale * np.minimum(product + self.error + rounding, 1)

    def distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))

    def nearest(self, query: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, distances) of the ``k`` nearest allowed rows, equal distances by id."""
        guess, least = self.closest_possible(query)
        guess[~allowed] = np.inf
        k = min(k, int(allowed.sum()))
        if not k:
            return np.empty(0, np.int64), np.empty(0)
        first = np.argpartition(guess, k - 1)[:k]
        within = self.distances(query, first).max()
        # The last factor leaves room for rounding, so that equal vectors are all compared.
        rows = np.flatnonzero(allowed & (least <= within * within * (1 + 1e-9) + 1e-12))
        rows = np.union1d(rows, first)
        far = self.distances(query, rows)
        best = np.lexsort((ids[rows], far))[:k]
        return rows[best], far[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` rows of ``vectors`` nearest to every row of
    ``queries``, nearest first, equal distances by ``key``; ``score`` is the Euclidean distance.

    A row is no neighbour of its own key. Rows with a null key take no part, nor do vectors that
    are null, empty, zero or hold a null, NaN or infinite number. Vectors are only compared with
    those of their own length. A key that occurs several times counts once, with the least of
    its vectors. Empty tables give no rows; other columns are ignored.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("vector")
        known = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")) \
            .filter(F.col("id").isNotNull() & known & F.exists(v, lambda x: x != 0)) \
            .groupBy("id").agg(F.min("vector").alias("vector")).checkpoint()

    rows, asked = usable(vectors), usable(queries)
    row_blocks = max(-(-rows.count() // BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    query_blocks = max(-(-asked.count() // BLOCK_ROWS), 1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [(t["id"].to_numpy(), t["vector"].combine_chunks()) for t in (left, right)]
        sizes = [v.value_lengths().to_numpy() for _, v in sides]
        out = ([], [], [])
        for size in np.intersect1d(*sizes).tolist():
            (ids, block), (names, points) = [
                (i[s == size], v.filter(pa.array(s == size)).flatten().to_numpy().reshape(-1, size).astype(np.float64))
                for (i, v), s in zip(sides, sizes)]
            codes = OneBitCodes(block, rotation(size))
            for name, point in zip(names, points):
                at, far = codes.nearest(point, ids != name, ids, k)
                for column, values in zip(out, (np.full(len(at), name), ids[at], far)):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(c) if c else [], t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", key, "score"])

    found = against_all(rows, "id", row_blocks, asked, "id", query_blocks, search, f"query_id long, `{key}` long, score double")
    order = Window.partitionBy("query_id").orderBy("score", key)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest vectors of each one whose id is divisible by ``every``, among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % every == 0))
