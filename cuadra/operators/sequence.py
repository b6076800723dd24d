"""Ordered operations per series that do not put a whole series in one task.

A window ``partitionBy(series).orderBy(ts)`` sends every row of a series to one task;
a series holding a third of all rows would then be a third of the job in one task.
Here the series is cut into time buckets (a day by default): the previous row and
running counts are computed inside each (series, bucket), and what crosses a bucket
edge is carried by a per-bucket summary that has one row per bucket (a few thousand
per series at most), joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__bucket"


def _bucketed(df: DataFrame, ts: str, unit: str) -> DataFrame:
    return df.withColumn(BUCKET, F.date_trunc(unit, F.col(ts)))


def with_previous(df: DataFrame, keys: Sequence[str], ts: str, carry: Sequence[str] = (),
                  tie: Sequence[str] = (), unit: str = "day") -> DataFrame:
    """Add ``prev_<c>`` for ``ts`` and each ``carry`` column: the value on the previous
    row of the same series in (ts, *tie) order; null on a series' first row.

    The order should be total (add ``tie`` columns when ``ts`` can repeat), else the
    previous row among equal ``ts`` is any of them.
    """
    cols = [ts, *tie, *carry]
    base = _bucketed(df, ts, unit)
    order = [F.col(ts), *[F.col(c) for c in tie]]
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    d = base
    for c in [ts, *carry]:
        d = d.withColumn(f"prev_{c}", F.lag(c).over(w))
    d = d.withColumn("__first", F.row_number().over(w) == 1)
    last = base.groupBy(*keys, BUCKET).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("__last"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    edge = last.select(*keys, BUCKET, F.lag("__last").over(wb).alias("__edge"))
    d = d.join(edge, [*keys, BUCKET], "left")
    for c in [ts, *carry]:
        d = d.withColumn(f"prev_{c}", F.when(F.col("__first"), F.col(f"__edge.{c}"))
                         .otherwise(F.col(f"prev_{c}")))
    return d.drop("__first", "__edge", BUCKET)


def with_run_ids(df: DataFrame, keys: Sequence[str], ts: str, starts: Column,
                 tie: Sequence[str] = (), unit: str = "day") -> DataFrame:
    """Add ``run_id``: number of run starts (``starts`` true) up to and including the row,
    per series in (ts, *tie) order. Rows of one run share an id."""
    d = _bucketed(df, ts, unit).withColumn("__s", F.when(starts, 1).otherwise(0))
    order = [F.col(ts), *[F.col(c) for c in tie]]
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__local", F.sum("__s").over(w))
    per = d.groupBy(*keys, BUCKET).agg(F.sum("__s").alias("__n"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(*keys, BUCKET, F.coalesce(F.sum("__n").over(wb), F.lit(0)).alias("__off"))
    d = d.join(per, [*keys, BUCKET], "left")
    return d.withColumn("run_id", (F.col("__off") + F.col("__local")).cast("bigint")) \
        .drop("__s", "__local", "__off", BUCKET)


def next_after(df: DataFrame, keys: Sequence[str], ts: str, wait: Column, unit: str = "day") -> DataFrame:
    """(keys, ``ts``, ``next``): for every row, the first ``ts`` of its series that is at least
    ``wait`` later; null if there is none."""
    at, own = F.col("__at"), F.col("__own")
    times = df.select(*keys, F.col(ts).alias("__at"), F.lit(True).alias("__own"), F.lit(None).cast("timestamp").alias("__from"))
    marks = times.union(df.select(*keys, F.col(ts) + wait, F.lit(False), F.col(ts))).withColumn(BUCKET, F.date_trunc(unit, at))
    first = F.min(F.when(own, at))
    # Backwards in time, the least time met so far is the nearest one still to come.
    later = Window.partitionBy(*keys, BUCKET).orderBy(at.desc(), own.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = marks.withColumn("__inside", first.over(later)).filter(~own)
    beyond = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    edges = marks.groupBy(*keys, BUCKET).agg(first.alias("__first")).select(*keys, BUCKET, F.min("__first").over(beyond).alias("__beyond"))
    return inside.join(edges, [*keys, BUCKET]).select(*keys, F.col("__from").alias(ts), F.coalesce("__inside", "__beyond").alias("next"))


def follow(starts: DataFrame, steps: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """All (keys, ``ts``) reached from ``starts`` by going from ``ts`` to ``next`` in ``steps``.

    Every round joins the steps with themselves, so that they reach twice as far: a chain of
    a million takes 20 rounds, and its rows can be on as many machines.
    """
    found, steps = starts.select(*keys, ts), steps.filter(F.col("next").isNotNull()).checkpoint()
    while True:
        more = found.join(steps, [*keys, ts]).select(*keys, F.col("next").alias(ts)).checkpoint()
        if more.isEmpty():
            return found
        found = found.union(more).checkpoint()
        onward = steps.select(*keys, F.col(ts).alias("next"), F.col("next").alias("__further"))
        steps = steps.join(onward, [*keys, "next"]).select(*keys, ts, F.col("__further").alias("next")).checkpoint()
