"""One row per key: newest version, earliest arrival, and the rows such a choice drops.

The choice is an aggregate, ``max``/``min`` over a struct that starts with the ordering
columns and ends with the whole row. Aggregates combine on the map side before the
shuffle, so a key holding a third of all rows is reduced inside each input task
instead of landing whole in one task, which a ``row_number`` window would do. Putting
every column in the struct also makes ties deterministic: equal ordering values fall
back to comparing the remaining columns, and exact repeats collapse to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 largest: bool = True, count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order`` tuple.

    Ties on ``order`` are broken by the remaining columns in schema order, so the
    result is deterministic; rows equal in every column are one row. With
    ``count_as``, the number of input rows of each key is added under that name (from
    the same aggregate).
    """
    payload = [c for c in df.columns if c not in keys]
    order_cols = [_as_col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(c) for c in payload])
    agg = F.max(packed) if largest else F.min(packed)
    counted = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    picked = df.groupBy(*keys).agg(agg.alias(_ROW), *counted)
    return picked.select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in payload],
                         *([count_as] if count_as else [])) \
        .select(*df.columns, *([count_as] if count_as else []))


def latest_version(df: DataFrame, keys: Sequence[str], version: str,
                   tie: Sequence[str] = ()) -> DataFrame:
    """Newest stored version of each key (what a merge-on-read table returns after merging)."""
    return pick_per_key(df, keys, [version, *tie], largest=True)


def dropped_by_pick(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    largest: bool = True) -> DataFrame:
    """Rows that ``pick_per_key`` leaves out (one copy of each exact repeat is kept).

    No window is used: a window would put every row of a key in one task. The chosen
    row and the row count of every key come from one map-side combined aggregate;
    rows of keys seen more than once are joined on the key with their chosen row
    (a plain equi-join, which adaptive execution splits when one key is hot). Rows
    unlike the chosen one are all dropped; of the copies of the chosen row, all but
    one are, so they are counted per key and emitted that many times less one.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(c) for c in payload])
    pick = F.max(packed) if largest else F.min(packed)
    best = df.groupBy(*keys).agg(pick.alias("__p"), F.count(F.lit(1)).alias("__n")) \
        .filter("__n > 1") \
        .select(*keys, F.struct(*[F.col(f"__p.{c}").alias(c) for c in payload]).alias("__best"))
    joined = join_on_keys(df, best, keys, "inner") \
        .withColumn("__is_best", F.struct(*payload).eqNullSafe(F.col("__best")))
    others = joined.filter(~F.col("__is_best")).select(*df.columns)
    repeats = joined.filter(F.col("__is_best")).groupBy(*keys).agg(
        F.first("__best").alias("__best"), F.count(F.lit(1)).alias("__c")).filter("__c > 1")
    extra = repeats.withColumn("__i", F.explode(F.sequence(F.lit(2), F.col("__c").cast("int")))) \
        .select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload]).select(*df.columns)
    return others.unionByName(extra)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key, as grouping does."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, on=cond, how=how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"__r_{k}" for k in keys])
