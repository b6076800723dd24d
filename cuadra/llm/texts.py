"""Whole texts in Spark tasks: new columns computed from a text column with numpy.

``add_text_columns`` is the one way the operators of this package run Python: Spark deals
out the rows, each task works through its texts a few megabytes at a time, and nothing of
a text is left out. The remaining functions turn texts into numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cuadra.session import ship_package

# Text worked through at once, in characters.
STEP_CHARS = 1 << 21
# Text for which new columns are made at once. Words, ids and source places take many times the
# room of their text, and workers keep much of it for later tasks.
COLUMN_STEP_CHARS = 1 << 19

TextFunction = Callable[[list[str]], Sequence]


def add_text_columns(df: DataFrame, text: str, fields: list[T.StructField],
                     prepare: Callable[[], TextFunction],
                     keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``fields`` computed from its column ``text``.

    ``prepare`` runs once per task and returns a function from a list of texts to one
    Arrow array (or sequence) per field. A null text is passed as ''. ``keep`` names the
    columns to carry along (all by default). A kept column with the name of a new field is
    replaced by it, as ``withColumn`` would do.
    """
    ship_package(df.sparkSession)
    new = [f.name for f in fields]
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    source = df.select(*[df[c] for c in kept], df[text].cast("string").alias("__text"))
    schema = T.StructType([source.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in batches:
            work = work or prepare()
            texts = batch.column(batch.num_columns - 1)
            for start, stop in steps(texts, COLUMN_STEP_CHARS):
                made = work([t or "" for t in texts[start:stop].to_pylist()])
                columns = [batch.column(i).slice(start, stop - start) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(
                    columns + [m if isinstance(m, pa.Array) else pa.array(m) for m in made],
                    names=kept + new)

    return source.mapInArrow(run, schema)


def steps(texts: pa.Array, limit: int = STEP_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``limit`` bytes of text each, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield start, stop
        start = stop


def pieces(texts: Iterable[str], limit: int = STEP_CHARS) -> Iterator[tuple[int, str]]:
    """(row, piece): long texts in consecutive pieces of ``limit`` characters."""
    for row, text in enumerate(texts):
        for at in range(0, max(len(text), 1), limit):
            yield row, text[at:at + limit]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


# An odd multiplier with well-spread bits; powers of it weigh the characters of a word.
FACTOR = 0x9E3779B97F4A7C15


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), FACTOR, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(FACTOR)
    return h ^ (h >> np.uint64(32))


def words(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, 64-bit hash) of every word: a run of characters above the space."""
    solid = points > 32
    edge = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
    if len(points) and solid[0]:
        edge = np.concatenate(([0], edge))
    if not len(edge):
        return edge, np.empty(0, np.uint64)
    lengths = np.diff(np.append(edge, len(points)))
    place = np.arange(edge[0], len(points)) - np.repeat(edge, lengths)
    value = points[edge[0]:].astype(np.uint64) * powers(int(lengths.max()))[place]
    value *= solid[edge[0]:]
    return edge, mix(np.add.reduceat(value, edge - edge[0]))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; of all words if there are fewer."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(FACTOR) + hashes[i:len(hashes) - size + 1 + i]
    return mix(out)
