"""Order-independent content fingerprint of a whole DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_hash(df: DataFrame, salt: int) -> Column:
    # A null flag per column keeps (null, 'x') and ('x', null) apart: the hash
    # functions skip null inputs.
    parts: list[Column] = [F.lit(salt)]
    for c in df.columns:
        parts.append(F.col(c))
        parts.append(F.col(c).isNull())
    return F.xxhash64(*parts).cast("decimal(38,0)")


def fingerprint(df: DataFrame) -> DataFrame:
    """One row (rows, fingerprint) that depends only on the multiset of rows.

    Two independent 64-bit row hashes are summed as decimals, so the sum is exact,
    commutative and computed by partial aggregation in every task; nothing is
    truncated or sampled.
    """
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(_row_hash(df, 1)), F.lit(0)).alias("h1"),
                 F.coalesce(F.sum(_row_hash(df, 2)), F.lit(0)).alias("h2"))
    digest = F.sha2(F.concat_ws(":", F.col("rows").cast("string"),
                                F.col("h1").cast("string"), F.col("h2").cast("string"),
                                F.lit("|".join(f"{f.name}:{f.dataType.simpleString()}"
                                               for f in df.schema.fields))), 256)
    return agg.select("rows", digest.alias("fingerprint"))
