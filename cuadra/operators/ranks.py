"""Exact order statistics without sorting a whole column in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most distinct values (with their counts) that may reach the driver in the last step.
MAX_BAND_ROWS = 10_000


def value_at_rank(df: DataFrame, col: str, k: int, accuracy: int = 10_000,
                  max_band_rows: int = MAX_BAND_ROWS):
    """The k-th smallest non-null value of ``col`` (1-based), exactly.

    The answer is kept inside a band of values known to hold rank k. Each round a
    mergeable quantile sketch over the band proposes two bounds close to the rank, and one
    aggregate pass counts the rows below, at and between them. If the rank falls on a bound,
    that is the answer; else the band goes on without the bounds, so it shrinks every round
    however often a value is repeated. Once it holds at most ``max_band_rows`` rows, its
    values and counts are brought to the driver and walked in order.
    """
    c = F.col(col)
    band = df.select(col).filter(c.isNotNull())
    rows = band.count()
    if k < 1 or k > rows:
        return None
    eps = 2.0 / accuracy
    while rows > max_band_rows:
        q = k / rows
        low, high = band.select(F.percentile_approx(
            col, [max(0.0, q - eps), min(1.0, q + eps)], accuracy)).first()[0]
        below, at_low, inside, at_high = band.agg(
            F.count_if(c < F.lit(low)), F.count_if(c == F.lit(low)),
            F.count_if((c > F.lit(low)) & (c < F.lit(high))), F.count_if(c == F.lit(high))).first()
        k_inside = k - below - at_low
        if below < k <= below + at_low:
            return low
        if 0 < k_inside <= inside:
            band, rows, k = band.filter((c > F.lit(low)) & (c < F.lit(high))), inside, k_inside
            eps = 2.0 / accuracy
        elif inside < k_inside <= inside + at_high:
            return high
        else:
            # The sketch missed its error bound; ask again with a wider band.
            eps = min(1.0, eps * 4)
    for row in band.groupBy(col).count().orderBy(col).collect():
        k -= row["count"]
        if k <= 0:
            return row[col]
