"""Traffic of a service as small summaries per minute, kept up to date by its request stream.

Every batch of the stream stores one summary for each minute it has requests of: their number
and a sketch of the addresses they came from. Numbers add up and sketches merge, so a request
that comes late, by seconds or by weeks, simply adds a further summary to its minute. Nothing
is dropped, no minute has to be kept in memory, and any span of time is answered from the
summaries without the request log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.aggs import n_rows
from cuadra.plans.traffic import bare_address
from cuadra.session import work_dir
from cuadra.sources.tables import Tables
from cuadra.streaming.feed import run_in_batches

# Requests that arrive so much later than newer ones are reported as late.
LATE_AFTER = "10 minutes"
# 2^14 registers: a standard error of 0.8 %. Sketches of few addresses take a few bytes each.
SKETCH_BITS = 14


def minute_summaries(requests: DataFrame, ts: str = "ts", address: str = "address") -> DataFrame:
    """(minute, requests, visitors): ``visitors`` is a sketch of the distinct addresses.
    Requests without a time belong to no minute."""
    return requests.filter(F.col(ts).isNotNull()).groupBy(F.date_trunc("minute", ts).alias("minute")) \
        .agg(n_rows().alias("requests"), F.hll_sketch_agg(address, SKETCH_BITS).alias("visitors"))


def store_batch(path: str, ts: str = "ts", address: str = "address"):
    """Batch function of a stream that adds the summaries of each batch to those at ``path``.

    A batch has a folder of its own, so one that is run again replaces what it stored.
    """
    def store(batch: DataFrame, number: int) -> None:
        minute_summaries(batch, ts, address).write.mode("overwrite").parquet(f"{path}/batch={number}")
    return store


def stored_minutes(summaries: DataFrame) -> DataFrame:
    """One summary for each minute, with the number of its requests that came late."""
    newest = summaries.groupBy("batch").agg(F.max("minute").alias("newest"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    seen = newest.select("batch", F.max("newest").over(earlier).alias("seen"))
    late = F.col("minute") < F.col("seen") - F.expr(f"INTERVAL {LATE_AFTER}")
    return summaries.join(F.broadcast(seen), "batch").groupBy("minute").agg(
        F.sum("requests").alias("requests"), F.hll_union_agg("visitors").alias("visitors"),
        F.sum(F.when(late, F.col("requests")).otherwise(0)).alias("late_requests"))


def maintain_traffic(spark: SparkSession, requests: DataFrame, arrival: str, root: str, batches: int) -> DataFrame:
    """Run ``requests`` (ts, address) as a stream in ``arrival`` order; the stored minutes."""
    path = f"{root}/minutes"

    def start(stream: DataFrame, checkpoint: str):
        return stream.writeStream.foreachBatch(store_batch(path)).option("checkpointLocation", checkpoint) \
            .trigger(availableNow=True).start()

    run_in_batches(spark, requests, arrival, batches, root, start)
    schema = "minute timestamp, requests long, visitors binary, batch int"
    return stored_minutes(spark.read.schema(schema).parquet(path))


def daily_from_minutes(minutes: DataFrame) -> DataFrame:
    """Per day: requests, the busiest minute (the earliest on ties) and its requests, the
    minutes with traffic, and the late requests."""
    busiest = F.min(F.struct((-F.col("requests")).alias("neg"), F.col("minute").alias("minute")))
    return minutes.groupBy(F.to_date("minute").alias("day")).agg(
        F.sum("requests").alias("requests"), busiest.alias("b"), n_rows().alias("busy_minutes"), F.sum("late_requests").alias("late_requests")) \
        .select("day", "requests", F.col("b.minute").alias("peak_minute"), (-F.col("b.neg")).alias("peak_requests"), "busy_minutes", "late_requests")


def visitors_by_span(minutes: DataFrame) -> DataFrame:
    """Requests and distinct visitors from ``first_day`` to ``last_day``, for every two days
    with traffic.

    Minutes are merged into days first. A span then adds one day to the span before it, so
    the work grows with the number of spans and not with their length.
    """
    days = minutes.groupBy(F.to_date("minute").alias("last_day")).agg(F.sum("requests").alias("n"), F.hll_union_agg("visitors").alias("sketch")).checkpoint()
    first = days.agg(F.min("last_day")).scalar()
    spans = days.select("*", F.explode(F.sequence(first, "last_day")).alias("first_day")) \
        .join(days.select(F.col("last_day").alias("first_day")), "first_day", "left_semi")
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("first_day", "last_day", F.sum("n").over(so_far).alias("requests"),
                        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("visitors"))


def _log_minutes(spark: SparkSession, data_dir: str, job: str, batches: int) -> DataFrame:
    log = Tables(spark, data_dir).request_log.select("request_id", "ts", bare_address(F.col("client")).alias("address"))
    return maintain_traffic(spark, log, "request_id", work_dir(spark, job), batches)


def traffic_stream(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Daily request figures of the document service, maintained by its request stream."""
    return daily_from_minutes(_log_minutes(spark, data_dir, "traffic_stream", batches))


TRAFFIC_STREAM_SQL = """
WITH m AS (SELECT date_trunc('minute', ts) AS minute, count(*) AS n FROM request_log GROUP BY 1)
SELECT CAST(minute AS DATE) AS day, sum(n) AS requests, arg_min(minute, (-n, minute)) AS peak_minute,
       max(n) AS peak_requests, count(*) AS busy_minutes, 0 AS late_requests FROM m GROUP BY 1
"""


def distinct_visitors(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Distinct visitors of the document service for any span of days, from its summaries."""
    return visitors_by_span(_log_minutes(spark, data_dir, "distinct_visitors", batches))
