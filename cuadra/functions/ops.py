"""Variant labels and the choice of tables by name rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def variant_label(color: Column, size: Column) -> Column:
    """Label boards show for a product variant: colour and size, skipping missing parts."""
    return F.concat_ws(" / ", color, size)


def select_tables(tables: DataFrame, include_like: list[str], exclude_like: list[str],
                  name_col: str = "table_name") -> DataFrame:
    """Catalogue selection with SQL LIKE patterns ('_' is a wildcard), sorted by name."""
    name = F.col(name_col)
    keep = F.lit(False)
    for p in include_like:
        keep = keep | name.like(p)
    for p in exclude_like:
        keep = keep & ~name.like(p)
    return tables.filter(keep).orderBy(name_col)
