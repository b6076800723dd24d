"""Sale-line streams: the incremental load (each new line key lands once) and
suppression of repeated inserts that arrive close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.operators.joins import small_side
from cuadra.operators.latest import pick_per_key
from cuadra.session import work_dir
from cuadra.sources.tables import Tables
from cuadra.streaming.feed import run_in_batches

LINE_KEY = ["origen", "pid", "sku"]
OUT_COLUMNS = ["origen", "pid", "sku", "linea", "ingested_at", "totaliza_vta"]


def load_batch(spark: SparkSession, sink: str, log_path: str):
    """foreachBatch body: store the batch's new line keys, once each.

    The earliest row per key in the batch is stored when the sink lacks the key, or when it
    is earlier than the stored one, which it then replaces (``loaded_rows`` reads the
    earliest), so the order of batches does not matter. Rows and log go to folders named
    after the batch: a replay writes the same again. Of the sink only keys of the batch
    are shuffled. The sink has this one writer.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        arrival = F.struct("ingested_at", "linea")
        first = pick_per_key(batch.select(*OUT_COLUMNS), LINE_KEY, ["ingested_at", "linea"], largest=False)
        if batch_id:
            stored = spark.read.parquet(sink).filter(F.col("batch") < batch_id) \
                .join(small_side(first.select(*LINE_KEY)), LINE_KEY, "left_semi") \
                .groupBy(*LINE_KEY).agg(F.min(arrival).alias("stored"))
            first = first.join(stored, LINE_KEY, "left").filter(F.col("stored").isNull() | (arrival < F.col("stored")))
        else:
            first = first.withColumn("stored", F.lit(None))
        first.select(*OUT_COLUMNS, F.col("stored").isNotNull().alias("replaces")) \
            .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        written = spark.read.parquet(f"{sink}/batch={batch_id}")
        written.agg(F.count(F.when(~F.col("replaces"), 1)).alias("inserted"), F.count(F.when(F.col("replaces"), 1)).alias("replaced")) \
            .withColumn("fetched", F.lit(batch.count())).write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
    return run


def loaded_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The content of a sink written by ``load_batch``: the earliest row of every line key."""
    return pick_per_key(spark.read.parquet(sink).select(*OUT_COLUMNS), LINE_KEY, ["ingested_at", "linea"], largest=False)


def stream_sales_load(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Incremental load as a stream, stopped and restarted between batches; returns the sink."""
    m = Tables(spark, data_dir).sales_mirror
    root = work_dir(spark, "stream_sales_load")
    sink, log_path = f"{root}/sink", f"{root}/batch_log"

    def start(stream: DataFrame, checkpoint: str):
        return (stream.writeStream.foreachBatch(load_batch(spark, sink, log_path))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    run_in_batches(spark, m, "ingested_at", batches, root, start)
    return loaded_rows(spark, sink)


STREAM_SALES_LOAD_SQL = """
SELECT origen, pid, sku, linea, ingested_at, totaliza_vta FROM (
  SELECT *, row_number() OVER (PARTITION BY origen, pid, sku ORDER BY ingested_at, linea) AS rn
  FROM sales_mirror) WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# stream_dedup

DEDUP_WINDOW_SECONDS = 3600


def dedup_batch(spark: SparkSession, sink: str, state_root: str, seconds: int):
    """foreachBatch body: drop rows whose line key arrived at most ``seconds`` earlier.

    Time is cut into slots of that length. Only the first row of a key in a slot can stay,
    since it suppresses the others; it does unless the key's last arrival before the slot is
    near. So rows are reduced to one per key and slot before the shuffle, and a key with very
    many rows is no burden. The last arrival before a batch comes from the state table,
    which holds it for keys seen within the window (older ones can no longer suppress
    anything). Batch ``n`` reads the state of batch ``n - 1`` and writes its own, and its
    kept rows go to a folder named after the batch, so a replay writes the same again.
    Rows without an arrival time are kept, exact repeats once.
    """
    window_us = seconds * 1_000_000

    def run(batch: DataFrame, batch_id: int) -> None:
        slot = F.floor(F.unix_micros("ingested_at") / window_us)
        undated = F.when(F.col("ingested_at").isNull(), F.xxhash64(*batch.columns))
        rest = [c for c in batch.columns if c not in (*LINE_KEY, "ingested_at", "linea")]
        slots = batch.withColumns({"__slot": slot, "__undated": undated}).groupBy(*LINE_KEY, "__slot", "__undated") \
            .agg(F.min(F.struct("ingested_at", "linea", *rest)).alias("first"), F.max("ingested_at").alias("last"))
        before = F.lag("last").over(Window.partitionBy(*LINE_KEY).orderBy("__slot"))
        slots = slots.withColumn("before", before)
        last = batch.groupBy(*LINE_KEY).agg(F.max("ingested_at").alias("last_at"))
        if batch_id:
            state = spark.read.parquet(f"{state_root}/batch={batch_id - 1}")
            slots = slots.join(state, LINE_KEY, "left").withColumn("before", F.coalesce("before", "last_at"))
            last = last.unionByName(state).groupBy(*LINE_KEY).agg(F.max("last_at").alias("last_at"))
        near = F.unix_micros("first.ingested_at") - F.unix_micros("before") <= window_us
        slots.filter(~F.coalesce(near, F.lit(False))).select(*LINE_KEY, "first.*").select(*batch.columns) \
            .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        newest = batch.select(F.max("ingested_at")).scalar()
        last.filter(F.unix_micros(newest) - F.unix_micros("last_at") <= window_us) \
            .write.mode("overwrite").parquet(f"{state_root}/batch={batch_id}")
    return run


def stream_dedup(spark: SparkSession, data_dir: str, batches: int = 4,
                 seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """Second inserts of a line within an hour of the previous one, dropped from the stream."""
    m = Tables(spark, data_dir).sales_mirror
    root = work_dir(spark, "stream_dedup")
    sink, state = f"{root}/sink", f"{root}/state"

    def start(stream: DataFrame, checkpoint: str):
        return (stream.writeStream.foreachBatch(dedup_batch(spark, sink, state, seconds))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    run_in_batches(spark, m, "ingested_at", batches, root, start)
    return spark.read.parquet(sink).select("origen", "pid", "sku", "linea", "facturado",
                                           "totaliza_vta", "ingested_at")


STREAM_DEDUP_SQL = """
SELECT origen, pid, sku, linea, facturado, totaliza_vta, ingested_at FROM (
  SELECT *, lag(ingested_at) OVER (PARTITION BY origen, pid, sku ORDER BY ingested_at, linea) AS prev
  FROM sales_mirror)
WHERE prev IS NULL OR epoch_us(ingested_at) - epoch_us(prev) > 3600000000
"""
