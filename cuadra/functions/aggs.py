"""Small aggregate helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def n_rows() -> Column:
    """count(*) — a function, so modules import without an active Spark session."""
    return F.count(F.lit(1))
