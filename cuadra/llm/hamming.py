"""Exact k nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into segments, and every code of a block is filed under the value of each
of its segments. A query looks up its own value of the first segment, then of the others, then
all values one bit away, then two, and so on. Codes not seen by then differ in more bits than
that in every segment, which adds up to a bound on their distance. A query stops as soon as its
k-th verified distance is inside that bound, so its answer is exact.

Queries are held against blocks of codes, and only the closest rows of each block leave its task:
among codes that are spread evenly, the candidates are a fixed share of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.llm.blocks import against_all
from cuadra.session import ship_package
from cuadra.sources.tables import read_table

BITS = 64
NEIGHBOURS = 10
# A block has at most the second number of codes; there are more blocks than that needs if
# cores would be idle, but none of fewer than the first number.
BLOCK_ROWS = 1 << 12, 1 << 18
QUERY_BLOCK_ROWS = 1 << 16
# Queries that search together, and candidates verified together; they bound a task's memory.
QUERIES_AT_ONCE = 256
PAIRS_AT_ONCE = 1 << 20


def sign_codes(vectors: DataFrame, vector: str, code: str = "code", seed: int = 7) -> DataFrame:
    """``vectors`` with a 64-bit ``code``: on which side of 64 random planes a vector lies.

    A null, empty or non-finite vector has a null code. Vectors of any length are taken;
    those of one length share their planes.
    """
    ship_package(vectors.sparkSession)
    rest = vectors.drop(code)
    names = [*rest.columns, code]

    def run(batches):
        planes = {}
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            sizes = np.array([len(v) if v.is_valid else 0 for v in column])
            codes, known = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), bool)
            for size in set(sizes.tolist()) - {0}:
                if size not in planes:
                    planes[size] = np.random.default_rng(seed).standard_normal((size, BITS))
                rows = np.flatnonzero(sizes == size)
                flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                fine = np.isfinite(flat).all(axis=1)
                side = np.where(fine[:, None], flat, 0) @ planes[size] > 0
                codes[rows] = np.packbits(side, axis=1, bitorder="little").view("<i8")[:, 0]
                known[rows] = fine
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes, mask=~known)], names=names)

    schema = T.StructType([*rest.schema.fields, T.StructField(code, T.LongType())])
    return rest.withColumn("__vector", F.col(vector).cast("array<double>")).mapInArrow(run, schema)


def segment_bounds(segments: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment; the widths differ by one at most."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(codes: np.ndarray, first: int, width: int) -> np.ndarray:
    return codes >> np.uint64(first) & np.uint64((1 << width) - 1)


class SegmentIndex:
    """Codes filed under the values of their segments, of which each has about as many values
    as there are codes, so that a look-up finds a few."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.bounds = segment_bounds(min(16, max(3, round(BITS / np.log2(max(len(codes), 4))))))
        self.filed = []
        for first, width in self.bounds:
            value = _segment(codes, first, width)
            order = np.argsort(value)
            self.filed.append((order, np.searchsorted(value[order], np.arange((1 << width) + 1, dtype=np.uint64))))

    def nearest(self, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, distance, row) of the ``k`` closest rows to every code of ``asked``, equal
        distances by id."""
        parts = [self._search(asked[at:at + QUERIES_AT_ONCE], k) for at in range(0, len(asked), QUERIES_AT_ONCE)]
        query, distance, row = (np.concatenate(c) for c in zip(*parts))
        return query + np.repeat(np.arange(len(parts)) * QUERIES_AT_ONCE, [len(p[0]) for p in parts]), distance, row

    def _search(self, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        best = (np.empty(0, np.int64),) * 3
        active, limit = np.arange(len(asked)), np.full(len(asked), BITS)
        for radius in count():
            # Once there are more values to look up than codes, the codes themselves are fewer.
            every = sum(comb(width, radius) for _, width in self.bounds) >= len(self.codes)
            for segment in range(len(self.bounds)):
                pairs = self._all_pairs(active) if every else self._look_up(asked, active, segment, radius)
                for query, row in pairs:
                    differing = asked[query] ^ self.codes[row]
                    distance = np.bitwise_count(differing).astype(np.int64)
                    near = np.flatnonzero(distance <= limit[query])
                    near = near[self._unseen(differing[near], 0 if every else segment, radius)]
                    best = self._closest(best, (query[near], distance[near], row[near]), k, limit)
                covered = BITS if every else len(self.bounds) * radius + segment
                active = active[limit[active] > covered]
                if not len(active):
                    return best

    def _all_pairs(self, active: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.arange(len(self.codes))
        step = max(1, PAIRS_AT_ONCE // len(rows))
        for at in range(0, len(active), step):
            some = active[at:at + step]
            yield np.repeat(some, len(rows)), np.tile(rows, len(some))

    def _look_up(self, asked: np.ndarray, active: np.ndarray, segment: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, row) where exactly ``radius`` bits of the segment differ."""
        first, width = self.bounds[segment]
        order, start = self.filed[segment]
        flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(width), radius)], np.uint64)
        value = (_segment(asked[active], first, width)[:, None] ^ flips).ravel().astype(np.int64)
        begin, size = start[value], start[value + 1] - start[value]
        hit = np.flatnonzero(size)
        query, begin, size = active[hit // max(len(flips), 1)], begin[hit], size[hit]
        part = np.cumsum(size) // PAIRS_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(hit)]
        for a, b in zip(edges, edges[1:]):
            before = np.cumsum(size[a:b]) - size[a:b]
            place = np.repeat(begin[a:b] - before, size[a:b]) + np.arange(size[a:b].sum())
            yield np.repeat(query[a:b], size[a:b]), order[place]

    def _unseen(self, differing: np.ndarray, segment: int, radius: int) -> np.ndarray:
        """Whether no earlier look-up has found the pair: those within ``radius`` bits in the
        segments before this one, and within one bit less in the others."""
        new = np.ones(len(differing), bool)
        for at, bounds in enumerate(self.bounds):
            new &= np.bitwise_count(_segment(differing, *bounds)) >= radius + (at < segment)
        return new

    def _closest(self, best: tuple, found: tuple, k: int, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` closest rows of each query in both; ``limit`` falls to the last one's distance."""
        query, distance, row = (np.concatenate(c) for c in zip(best, found))
        order = np.lexsort((self.ids[row], distance, query))
        query, distance, row = query[order], distance[order], row[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == k - 1
        limit[query[last]] = distance[last]
        return query[rank < k], distance[rank < k], row[rank < k]


def nearest(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, key: str = "vec_id", code: str = "code") -> DataFrame:
    """(key, rank, neighbour, distance) of the ``k`` rows of ``codes`` closest to each row of
    ``queries``, by distance and then by key.

    A row is no neighbour of itself (of its own key). Rows with a null key or code take no
    part; a key that occurs several times counts once, with the least of its codes. A query has
    fewer than ``k`` rows only if there are fewer others. Empty tables give no rows; other columns
    are ignored.
    """
    # One row more than asked for, since a query's own row may be among the closest.
    most = k + 1

    def known(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(code).alias("code")).dropna().groupBy("id").agg(F.min("code").alias("code"))

    first_ids = Window.partitionBy("code").orderBy("id")
    kept = known(codes).withColumn("n", F.row_number().over(first_ids)).filter(F.col("n") <= most).drop("n").checkpoint()
    asked = known(queries).withColumnRenamed("code", "asked")
    points = asked.select("asked").distinct().checkpoint()
    least_rows, most_rows = BLOCK_ROWS
    rows = kept.count()
    row_blocks = max(-(-rows // most_rows), min(-(-rows // least_rows), codes.sparkSession.sparkContext.defaultParallelism), 1)
    query_blocks = max(-(-points.count() // QUERY_BLOCK_ROWS), 1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names, point = left["id"].to_numpy(), right["asked"].to_numpy()
        query = distance = row = np.empty(0, np.int64)
        if len(names) and len(point):
            query, distance, row = SegmentIndex(left["code"].to_numpy().view(np.uint64), names).nearest(point.view(np.uint64), most)
        return pa.table([pa.array(point[query]), pa.array(distance, pa.int32()), pa.array(names[row])], names=["asked", "distance", "id"])

    found = against_all(kept, "id", row_blocks, points, "asked", query_blocks, search, "asked long, distance int, id long")
    closest = Window.partitionBy("asked").orderBy("distance", "id")
    near = found.withColumn("n", F.row_number().over(closest)).filter(F.col("n") <= most) \
        .groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    return asked.join(near, "asked").select("id", F.posexplode(others).alias("at", "other")) \
        .select(F.col("id").alias(key), (F.col("at") + 1).alias("rank"), F.col("other.id").alias("neighbour"),
                F.col("other.distance").alias("distance"))


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """Nearest neighbours, by binary code, of each vector whose id is divisible by ``every``,
    among all vectors."""
    codes = sign_codes(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding") \
        .select("vec_id", "code").checkpoint()
    return nearest(codes, codes.filter(F.col("vec_id") % every == 0))
