"""Replaying a table as a stream in arrival order, with a stop and restart per batch.

The table is cut into batches by ranges of its arrival column (boundaries from a
quantile sketch, so no global sort; equal arrival times stay in one batch). Running the
stream means adding one batch's files to the source folder and running the query with
``availableNow`` from its checkpoint, so every batch is a separate start of the query that
resumes from saved progress. Spark writes all files, so any store it can write to will do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stage_batches(df: DataFrame, arrival: str, batches: int, staging: str) -> list[int]:
    """Write ``df`` partitioned by ``__batch``, a range of ``arrival``; returns the batches
    that have rows. Rows without an arrival time are in the first batch."""
    qs = [i / batches for i in range(1, batches)]
    bounds = df.select(F.percentile_approx(arrival, qs, 10_000)).first()[0] if qs else []
    idx = F.lit(0)
    for b in bounds or []:
        idx = idx + F.when(F.col(arrival) > F.lit(b), 1).otherwise(0)
    df.withColumn("__batch", idx).write.partitionBy("__batch").parquet(staging)
    staged = df.sparkSession.read.schema("__batch int").parquet(staging)
    return sorted(r[0] for r in staged.distinct().collect() if r[0] is not None)


def run_in_batches(spark: SparkSession, df: DataFrame, arrival: str, batches: int, root: str,
                   start: Callable[[DataFrame, str], StreamingQuery]) -> None:
    """Feed ``df`` batch by batch; ``start(stream_df, checkpoint)`` starts the query.

    The query is started once per batch with the same checkpoint and stopped when the
    batch is consumed (``availableNow``), so progress, state and sink commits carry over
    restarts exactly as after a real stop. All files of a batch are read together, however
    many there are, so no later row is seen before an earlier one.
    """
    staging, source, checkpoint = f"{root}/staging", f"{root}/source", f"{root}/checkpoint"
    for i in stage_batches(df, arrival, batches, staging):
        spark.read.parquet(staging).filter(F.col("__batch") == i).drop("__batch") \
            .write.mode("append").parquet(source)
        q = start(spark.readStream.schema(df.schema).parquet(source), checkpoint)
        q.awaitTermination()
        if q.exception():
            raise q.exception()
