"""Ranked text search over an index whose documents are grouped by length.

The index consists of segments of some megabytes of text. Within a segment, documents are
ordered by their number of terms, so those of equal length, which share one normaliser, form a
stratum; the postings of a term are ordered by stratum and then by how often the term occurs.
A term's share in a score depends on these two alone, so it is computed once for each run of
postings that agree in both, and the greatest in a stratum bounds what the term can add there.

A search visits the strata of a segment in the order of their bounds and leaves off when no
bound reaches the last place that is held. Lengths, not normalisers, are stored: those follow
from the totals over all segments, so segments can be added without writing the old ones anew.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.llm.blocks import against_all
from cuadra.llm.texts import steps
from cuadra.operators.joins import small_side
from cuadra.session import ship_package, work_dir
from cuadra.sources.tables import read_table

BEST = 50
# Bytes of text and documents after which a segment is closed.
SEGMENT_BYTES = 1 << 24
SEGMENT_DOCS = 1 << 16
# Queries that a task answers at once.
QUERY_BLOCK = 1 << 10
# Neighbouring strata are visited together while they hold fewer documents than this.
VISIT_DOCS = 1 << 11

# ASCII letters and digits and everything beyond ASCII make up terms; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


def _cut(ends: np.ndarray, data: np.ndarray) -> pa.Array:
    """``data`` as one binary value for each stretch that stops at ``ends``."""
    offsets = np.concatenate(([0], ends)).astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]).cast(pa.binary())


class Segment:
    """Collects documents and lays out their postings."""

    def __init__(self):
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.found, self.keys, self.lengths, self.size = [], [], [], 0

    def add(self, key: int, text: bytes) -> None:
        found = np.fromiter(map(self.numbers.__getitem__, terms(text)), np.int32)
        if len(found):
            self.found.append(found)
            self.keys.append(key)
            self.lengths.append(len(found))
            self.size += len(text)

    def full(self) -> bool:
        return self.size >= SEGMENT_BYTES or len(self.keys) >= SEGMENT_DOCS

    def rows(self, segment: int) -> pa.RecordBatch:
        """One row for each term, after one without a term that lists the documents."""
        keys, lengths = np.array(self.keys, np.int64), np.array(self.lengths, np.int64)
        order = np.lexsort((keys, lengths))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        pairs = np.concatenate(self.found).astype(np.int64) * len(order) + np.repeat(place, lengths)
        pairs, times = np.unique(pairs, return_counts=True)
        term, member = np.divmod(pairs, len(order))
        stratum = np.unique(lengths[order], return_inverse=True)[1][member]
        by_times = np.lexsort((times, stratum, term))
        term, member, times, stratum = (a[by_times] for a in (term, member, times, stratum))
        last = np.flatnonzero(np.append(np.diff(term), 1)) + 1
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(term) != 0) | (np.diff(stratum) != 0) | (np.diff(times) != 0))))
        runs = np.stack([times[starts], np.diff(np.append(starts, len(term)))], axis=1).astype(np.int64)
        run_last = np.searchsorted(starts, last)
        docs = np.diff(np.concatenate(([0], last)))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(last) + 1, segment)), pa.array([None, *self.numbers], pa.binary()),
            pa.array(np.concatenate(([len(order)], docs))), pa.array(np.concatenate(([lengths.sum()], np.zeros(len(docs), np.int64)))),
            pa.concat_arrays([_cut(np.array([len(order)]), keys[order]), _cut(last, member.astype(np.int32))]),
            pa.concat_arrays([_cut(np.array([len(order)]), lengths[order]), _cut(run_last, runs.reshape(-1, 2).view("V16")[:, 0])])],
            names=["segment", "term", "docs", "terms", "members", "runs"])


def write_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Index every whole text of ``docs`` in new Parquet files at ``path``.

    Rows with a null key, and texts that are null or have no term, are not indexed. Each
    task writes its own segments; no text is shuffled.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        first, segment, number = TaskContext.get().partitionId() << 32, Segment(), count()
        for batch in batches:
            texts = batch.column(1)
            for start, stop in steps(texts):
                for key, text in zip(batch.column(0)[start:stop].to_pylist(), texts[start:stop].to_pylist()):
                    segment.add(key, text)
                    if segment.full():
                        yield segment.rows(first + next(number))
                        segment = Segment()
        if segment.keys:
            yield segment.rows(first + next(number))

    docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").cast("binary").alias("text")).dropna() \
        .mapInArrow(run, "segment long, term binary, docs long, terms long, members binary, runs binary") \
        .write.mode("errorifexists").parquet(path)


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """(query, term) of every distinct term of each query."""
    ship_package(queries.sparkSession)

    def run(batches):
        for batch in batches:
            found = [sorted(set(terms(t))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], names=["query", "terms"])

    return queries.select(F.col(key).cast("long").alias("query"), F.col(text).cast("string").cast("binary").alias("text")).dropna() \
        .mapInArrow(run, "query long, terms array<binary>").select("query", F.explode("terms").alias("term")).distinct()


class Strata:
    """One segment of the index, ready to be searched for many queries."""

    def __init__(self, rows: pa.Table, documents: int, all_terms: int):
        names, members, runs = (rows[c].to_pylist() for c in ("term", "members", "runs"))
        own = names.index(None)
        self.keys, lengths = np.frombuffer(members[own], np.int64), np.frombuffer(runs[own], np.int64)
        normaliser = 50 + 50 * lengths * documents // all_terms
        edges = np.flatnonzero(np.diff(normaliser)) + 1
        # A visit takes whole strata, as few as reach VISIT_DOCS.
        visits = [0]
        for edge in edges.tolist():
            if edge - visits[-1] >= VISIT_DOCS:
                visits.append(edge)
        self.visits = np.array(visits + [len(self.keys)])
        self.postings = {}
        for name, member, run in zip(names, members, runs):
            if name is not None:
                member, (times, size) = np.frombuffer(member, np.int32), np.frombuffer(run, np.int64).reshape(-1, 2).T
                begin = np.cumsum(size) - size
                share = 1_000_000_000 * times // (1_000 * times + 20 * normaliser[member[begin]])
                visit = np.searchsorted(self.visits, member[begin], side="right") - 1
                most = np.zeros(len(self.visits) - 1, np.int64)
                np.maximum.at(most, visit, share)
                cuts = np.append(begin, len(member))[np.searchsorted(visit, np.arange(len(self.visits)))]
                self.postings[name] = member, np.repeat(share, size), cuts.tolist(), most

    def best(self, weights: list[tuple[bytes, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """(keys, scores) of the ``k`` best documents, equal scores by key."""
        asked = [(w, *self.postings[t]) for t, w in weights if t in self.postings]
        keys, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not asked:
            return keys, scores
        bounds = sum(w * most for w, *_, most in asked)
        for visit in np.argsort(-bounds, kind="stable").tolist():
            if bounds[visit] <= 0 or len(keys) == k and bounds[visit] < scores[-1]:
                break
            first, stop = self.visits[visit:visit + 2]
            score = np.zeros(stop - first, np.int64)
            for weight, member, share, cuts, _ in asked:
                a, b = cuts[visit], cuts[visit + 1]
                score[member[a:b] - first] += weight * share[a:b]
            hits = np.flatnonzero(score >= max(scores[-1] if len(keys) == k else 1, 1))
            if len(hits) > k:
                hits = hits[score[hits] >= np.partition(score[hits], -k)[-k]]
            keys, scores = np.concatenate((keys, self.keys[first + hits])), np.concatenate((scores, score[hits]))
            order = np.lexsort((keys, -scores))[:k]
            keys, scores = keys[order], scores[order]
        return keys, scores


def search(index: DataFrame, queries: DataFrame, k: int = BEST, key: str = "item_id", text: str = "text") -> DataFrame:
    """(query, rank, key, score): the ``k`` best documents of the index for each query.

    A term weighs more the fewer documents hold it, and adds more to a document the more often
    it occurs there and the shorter the document is. Only scores above 0 count; equal scores go
    by ascending key. A query without terms, or with a null key or text, has no rows; queries
    with equal keys are one query with the terms of all. An empty index gives no rows.
    """
    lists = index.filter(F.col("term").isNull())
    documents, all_terms, segments = lists.agg(F.sum("docs"), F.sum("terms"), F.count("*")).first()
    documents, all_terms = documents or 0, all_terms or 1
    asked = query_terms(queries, key, text).checkpoint()
    wanted = small_side(asked.select("term").distinct())
    holders = index.select("term", "docs").join(wanted, "term").groupBy("term").agg(F.sum("docs").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    weighted = asked.join(holders, "term").groupBy("query") \
        .agg(F.collect_list(F.struct("term", weight.cast("long").alias("weight"))).alias("terms")).checkpoint()
    postings = index.join(wanted, "term", "left_semi").unionByName(lists).select("segment", "term", "members", "runs")

    def work(left: pa.Table, right: pa.Table) -> pa.Table:
        asked = [(q, [(t["term"], t["weight"]) for t in ts]) for q, ts in zip(right["query"].to_pylist(), right["terms"].to_pylist())]
        out = [(np.empty(0, np.int64),) * 3]
        for segment in left["segment"].unique() if asked else []:
            strata = Strata(left.filter(pc.equal(left["segment"], segment)), documents, all_terms)
            for query, weights in asked:
                keys, scores = strata.best(weights, k)
                out.append((np.full(len(keys), query), keys, scores))
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["query", "key", "score"])

    query_blocks = max(-(-weighted.count() // QUERY_BLOCK), 1)
    found = against_all(postings, "segment", max(segments, 1), weighted, "query", query_blocks, work, "query long, key long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query", "rank", "key", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best, among all documents."""
    path = f"{work_dir(spark, 'ranked')}/index"
    write_index(read_table(spark, data_dir, "documents"), path)
    found = search(spark.read.parquet(path), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
