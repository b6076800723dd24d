"""A stated set of queries against all rows, in blocks that fit one task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.session import ship_package


def against_all(rows: DataFrame, row_id: str, row_blocks: int, queries: DataFrame, query_id: str, query_blocks: int,
                work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` called for every block of ``rows`` with every block of ``queries``.

    Rows are dealt by a hash of their id, so a block grows neither with the data nor with a
    frequent value of another column. ``work`` sees the columns of both sides and nothing else.
    """
    ship_package(rows.sparkSession)

    def dealt(df: DataFrame, key: str, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)).groupBy("__row_block", "__query_block")

    left = dealt(rows, row_id, "__row_block", row_blocks, "__query_block", query_blocks)
    right = dealt(queries, query_id, "__query_block", query_blocks, "__row_block", row_blocks)
    return left.cogroup(right).applyInArrow(work, schema)
