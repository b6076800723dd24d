"""Monitoring streams over ``probe_samples``: sliding-window alarms, activity sessions,
alert cooldown kept as per-series state, and heartbeat silence by event-time timeout.

Samples arrive in ``received_at`` order; a sample more than an hour late is ignored by
the window and session streams, which bounds the history any batch needs to see.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cuadra.functions.aggs import n_rows
from cuadra.operators.cooldown import ALERT_LIMITS, COOLDOWN_HOURS, step_series
from cuadra.operators.latest import pick_per_key
from cuadra.plans.monitoring import HEARTBEAT_MISSING_SQL, SUSTAINED_RULES, limit_of
from cuadra.session import ship_package, work_dir
from cuadra.sources.tables import Tables
from cuadra.streaming.feed import run_in_batches

LATE_LIMIT_S = 3600


def _on_time(df: DataFrame) -> Column:
    return (F.unix_micros("received_at") - F.unix_micros("ts")) <= LATE_LIMIT_S * 1_000_000


def _latest_batch(path: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    """Changelog read: per key, the row written by the latest batch."""
    log = spark.read.parquet(path)
    return pick_per_key(log, keys, ["batch"]).drop("batch")


# ---------------------------------------------------------------------------
# stream_threshold

def _window_minutes() -> Column:
    return limit_of(F.col("metric"), {m: r[1] for m, r in SUSTAINED_RULES.items()}).cast("int")


def _window_starts() -> Column:
    """Start of every whole-minute sliding window of the metric's length holding ts."""
    return F.transform(F.sequence(F.lit(0), _window_minutes() - 1),
                       lambda k: F.date_trunc("minute", F.col("ts")) - F.make_dt_interval(mins=k))


def threshold_batch(spark: SparkSession, sink: str, state_root: str):
    """foreachBatch body: recompute the windows the batch's samples fall in.

    The state is the recent samples (an hour and twenty minutes back from the newest
    arrival): any later on-time sample lands in windows that only hold samples of that
    horizon. Updated windows go to the batch's own changelog folder.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("metric").isin(list(SUSTAINED_RULES)) & _on_time(batch)) \
            .select("host", "metric", "ts", "value", "received_at")
        rows = new.unionByName(spark.read.parquet(f"{state_root}/batch={batch_id - 1}")) if batch_id else new
        samples = pick_per_key(rows, ["host", "metric", "ts"], ["received_at"])
        keys = ["host", "metric", "window_start"]
        touched = new.select("host", "metric", F.explode(_window_starts()).alias("window_start")).distinct()
        windows = samples.select("host", "metric", "value", F.explode(_window_starts()).alias("window_start")) \
            .join(touched, keys, "left_semi") \
            .groupBy(*keys).agg(F.count("value").alias("samples"), F.min("value").alias("min_value"))
        windows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{sink}/batch_id={batch_id}")
        newest = batch.select(F.max("received_at")).scalar()
        keep = samples.filter(F.col("ts") >= newest - F.expr("INTERVAL 80 MINUTES"))
        keep.write.mode("overwrite").parquet(f"{state_root}/batch={batch_id}")
    return run


def flagged_windows(windows: DataFrame) -> DataFrame:
    minutes = _window_minutes()
    lim = limit_of(F.col("metric"), {m: r[0] for m, r in SUSTAINED_RULES.items()})
    return windows.filter((F.col("samples") >= minutes - 2) & (F.col("min_value") > lim)).select(
        "host", "metric", "window_start",
        (F.col("window_start") + F.make_dt_interval(mins=minutes)).alias("window_end"),
        "samples", "min_value")


def stream_threshold(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Sliding one-minute windows in which a metric stayed above its limit throughout."""
    s = Tables(spark, data_dir).probe_samples
    root = work_dir(spark, "stream_threshold")
    sink, state = f"{root}/windows", f"{root}/state"

    def start(stream: DataFrame, checkpoint: str):
        return (stream.writeStream.foreachBatch(threshold_batch(spark, sink, state))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    run_in_batches(spark, s, "received_at", batches, root, start)
    windows = _latest_batch(sink, spark, ["host", "metric", "window_start"]).drop("batch_id")
    return flagged_windows(windows)


def _stream_threshold_sql() -> str:
    mins = " ".join(f"WHEN '{m}' THEN {r[1]}" for m, r in SUSTAINED_RULES.items())
    lims = " ".join(f"WHEN '{m}' THEN {r[0]}" for m, r in SUSTAINED_RULES.items())
    metrics = ", ".join(f"'{m}'" for m in SUSTAINED_RULES)
    return f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host, metric, ts ORDER BY received_at DESC) AS rn
           FROM probe_samples WHERE metric IN ({metrics})
             AND epoch_us(received_at) - epoch_us(ts) <= 3600000000) WHERE rn = 1),
w AS (SELECT host, metric, value, CASE metric {mins} END AS n, CASE metric {lims} END AS lim,
             date_trunc('minute', ts) - to_minutes(unnest(range(CASE metric {mins} END))) AS window_start FROM s),
g AS (SELECT host, metric, window_start, n, lim, count(value) AS samples, min(value) AS min_value
      FROM w GROUP BY ALL)
SELECT host, metric, window_start, window_start + to_minutes(n) AS window_end, samples, min_value
FROM g WHERE samples >= n - 2 AND min_value > lim
"""


STREAM_THRESHOLD_SQL = _stream_threshold_sql()


# ---------------------------------------------------------------------------
# sessions

SESSION_GAP_S = 1800


def sessions_batch(spark: SparkSession, sink: str, state_root: str, gap_s: int = SESSION_GAP_S):
    """foreachBatch body: merge the batch's samples into the open sessions.

    The state is the open sessions as summaries (host, start, end, samples). Samples of a
    host less than ``gap_s`` apart belong together, so they are first summed up per slot of
    that length, before the shuffle; a busy host leaves few rows. These and the open ones are merged as intervals per host (a gap of ``gap_s`` or more separates
    sessions); sessions ending before any future on-time sample could reach them are
    final and go to the sink, the rest stay open.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(_on_time(batch)).groupBy("host", F.floor(F.unix_micros("ts") / (gap_s * 1_000_000)).alias("slot")) \
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), n_rows().alias("samples")).drop("slot")
        iv = new.unionByName(spark.read.parquet(f"{state_root}/batch={batch_id - 1}")) if batch_id else new
        w = Window.partitionBy("host").orderBy("session_start", "session_end")
        reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
        starts = reach.isNull() | (F.unix_micros("session_start") - F.unix_micros(reach) >= gap_s * 1_000_000)
        grouped = iv.withColumn("__s", F.when(starts, 1).otherwise(0)) \
            .withColumn("__g", F.sum("__s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        merged = grouped.groupBy("host", "__g").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("samples").cast("bigint").alias("samples")).drop("__g")
        merged.write.mode("overwrite").parquet(f"{state_root}/_merged_{batch_id}")
        merged = spark.read.parquet(f"{state_root}/_merged_{batch_id}")
        newest = batch.select(F.max("received_at")).scalar()
        closed = F.col("session_end") < (newest - F.expr(f"INTERVAL {LATE_LIMIT_S + gap_s} SECONDS"))
        merged.filter(closed).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        merged.filter(~closed).write.mode("overwrite").parquet(f"{state_root}/batch={batch_id}")
    return run


def sessions(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Activity sessions per host over the sample stream; the open sessions left in state
    at the end of the input are reported with the closed ones."""
    s = Tables(spark, data_dir).probe_samples
    root = work_dir(spark, "sessions")
    sink, state = f"{root}/closed", f"{root}/open"

    def start(stream: DataFrame, checkpoint: str):
        return (stream.writeStream.foreachBatch(sessions_batch(spark, sink, state))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    run_in_batches(spark, s, "received_at", batches, root, start)
    cols = ["host", "session_start", "session_end", "samples"]
    # The newest state may have no rows, so its folder is found by its files.
    last = spark.read.format("binaryFile").load(state).agg(F.max("batch")).first()[0]
    open_now = spark.read.parquet(f"{state}/batch={last}").select(*cols)
    return spark.read.parquet(sink).select(*cols).unionByName(open_now)


SESSIONS_SQL = """
WITH s AS (SELECT host, ts FROM probe_samples WHERE epoch_us(received_at) - epoch_us(ts) <= 3600000000),
p AS (SELECT host, ts, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000
                            THEN 1 ELSE 0 END AS st FROM s WINDOW w AS (PARTITION BY host ORDER BY ts)),
g AS (SELECT host, ts, sum(st) OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS grp FROM p)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS samples FROM g GROUP BY host, grp
"""


# ---------------------------------------------------------------------------
# stream_cooldown

NOTICE_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType())])
# A judged batch holds its notices and, as rows of this kind, how it left each series: the time
# of the last alert sent (null when quiet).
SERIES_STATE = "state"
SEEN = "host string, metric string, ts timestamp"


def _judge(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Notices and last states of series whose samples come one series after the other, each in
    order of arrival; a series may go on through many frames."""
    now, last = None, None

    def notices(found) -> pd.DataFrame:
        return pd.DataFrame({"host": now[0], "metric": now[1], "ts": pd.to_datetime([f[0] for f in found], unit="us"),
                             "kind": [f[1] for f in found], "value": [f[2] for f in found]})

    for frame in rows:
        frame["ts_us"] = frame["ts"].astype("datetime64[us]").astype("int64")
        for series, part in frame.groupby(["host", "metric"], sort=False):
            if series != now:
                if now:
                    yield notices([(last, SERIES_STATE, None)])
                before = part["last_alert"].iloc[0]
                now, last = series, None if pd.isna(before) else before.value // (1000 if before.unit == "ns" else 1)
            found, _, last = step_series(part, last is not None, last, ALERT_LIMITS[series[1]], COOLDOWN_HOURS * 3_600_000_000)
            if found:
                yield notices(found)
    if now:
        yield notices([(last, SERIES_STATE, None)])


def judge_batch(root: str):
    """Batch function of the sample stream: sends the notices of a batch to ``root``/judged.

    The first arrival of each sample time counts, however much later it is repeated: sample
    times are kept by day, and a batch looks up those of its own days only. Samples are sorted
    by series and arrival and read piece by piece, so a series of any size needs little memory.
    What a batch writes has its number, and it reads earlier numbers only, so running one again
    changes nothing.
    """
    def judge(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        ship_package(spark)
        earlier = lambda name: spark.read.parquet(f"{root}/{name}").filter(F.col("batch") < number)
        first = pick_per_key(batch.filter(F.col("metric").isin(list(ALERT_LIMITS))).select("host", "metric", "ts", "value", "received_at"),
                             ["host", "metric", "ts"], ["received_at"], largest=False).withColumn("day", F.to_date("ts"))
        days = [r.day for r in first.select("day").distinct().collect()]
        known = earlier("seen").filter(F.col("day").isin(days))
        fresh = first.join(known, ["host", "metric", "ts"], "left_anti")
        states = earlier("judged").filter(F.col("kind") == SERIES_STATE)
        states = pick_per_key(states.select("host", "metric", F.col("ts").alias("last_alert"), "batch"), ["host", "metric"], ["batch"])
        fresh.join(states.drop("batch"), ["host", "metric"], "left").select("host", "metric", "ts", "value", "last_alert", "received_at") \
            .repartition("host", "metric").sortWithinPartitions("host", "metric", "received_at", "ts") \
            .mapInPandas(_judge, NOTICE_SCHEMA).write.mode("overwrite").parquet(f"{root}/judged/batch={number}")
        fresh.select("host", "metric", "ts", "day").write.mode("overwrite").partitionBy("day").parquet(f"{root}/seen/batch={number}")
    return judge


def stream_cooldown(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """The six-hour alert cooldown kept as per-series state over the sample stream; returns the
    notices."""
    s = Tables(spark, data_dir).probe_samples
    root = work_dir(spark, "stream_cooldown")
    spark.createDataFrame([], NOTICE_SCHEMA).write.parquet(f"{root}/judged/batch=-1")
    spark.createDataFrame([], SEEN).write.parquet(f"{root}/seen/batch=-1/day=1970-01-01")

    def start(stream: DataFrame, checkpoint: str):
        return stream.writeStream.foreachBatch(judge_batch(root)).option("checkpointLocation", checkpoint) \
            .trigger(availableNow=True).start()

    run_in_batches(spark, s, "received_at", batches, root, start)
    return spark.read.schema(NOTICE_SCHEMA).parquet(f"{root}/judged").filter(F.col("kind") != SERIES_STATE).drop("batch")


# ---------------------------------------------------------------------------
# heartbeat silence as a stream

HEARTBEAT_SILENCE_HOURS = 26
ALARM_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("last_seen", T.TimestampType()),
    T.StructField("alarm_at", T.TimestampType()), T.StructField("recovered_at", T.TimestampType())])
BEAT_STATE = T.StructType([T.StructField("beats", T.ArrayType(T.LongType()))])
# How late a sample may arrive and still be in time for the heartbeat alarm.
HEARTBEAT_LATENESS = "6 hours"


def _heartbeat_step(key, pdfs, state: GroupState):
    """Keeps the beats that a late one could still fall between, and the one before them.

    Once the watermark has passed a beat, nothing can come before it any more, and the gap
    that it ends is settled. The last beat settles when its silence is over without another.
    """
    (host,) = key
    silence, out = HEARTBEAT_SILENCE_HOURS * 3_600_000_000, []
    beats = set(state.get[0]) if state.exists else set()
    for frame in [] if state.hasTimedOut else pdfs:
        beats.update(frame["ts"].astype("datetime64[us]").astype("int64").tolist())
    beats, settled = sorted(beats), state.getCurrentWatermarkMs() * 1000
    while len(beats) > 1 and beats[1] <= settled:
        if beats[1] - beats[0] > silence:
            out.append((beats[0], beats[0] + silence, beats[1]))
        beats.pop(0)
    if beats:
        state.update((beats,))
        due = beats[0] + silence if len(beats) == 1 or beats[1] - beats[0] > silence else beats[1]
        if due <= settled:      # silent for too long, and no late beat can change that
            out.append((beats[0], due, None))
            due = beats[1] if len(beats) > 1 else None
        if due is not None:
            state.setTimeoutTimestamp(max(due, settled) // 1000 + 1)
    if out:
        conv = lambda v: pd.NaT if v is None else pd.Timestamp(v, unit="us")
        yield pd.DataFrame({"host": [host] * len(out),
                            "last_seen": [conv(o[0]) for o in out], "alarm_at": [conv(o[1]) for o in out],
                            "recovered_at": pd.Series([conv(o[2]) for o in out], dtype="datetime64[us]")})


def heartbeat_stream(spark: SparkSession, data_dir: str, batches: int = 4, lateness: str = HEARTBEAT_LATENESS) -> DataFrame:
    """Heartbeat silence alarms raised by event-time timeouts on per-host state.

    Samples come in order of arrival. The watermark follows every sample (not only
    heartbeats) at a distance of ``lateness``, so a host that stops beating times out as the
    rest of the stream moves on, and a beat that is merely late raises no alarm. An open alarm
    (no recovery yet) is replaced by the closed one when the host beats again.
    """
    ship_package(spark)
    s = Tables(spark, data_dir).probe_samples.select("host", "metric", "ts", "received_at")
    root = work_dir(spark, "heartbeat_stream")
    sink = f"{root}/alarms"

    def start(stream: DataFrame, checkpoint: str):
        beats = stream.withWatermark("ts", lateness).filter(F.col("metric") == "heartbeat") \
            .select("host", "ts").groupBy("host").applyInPandasWithState(
                _heartbeat_step, ALARM_SCHEMA, BEAT_STATE, "append", GroupStateTimeout.EventTimeTimeout)
        return (beats.writeStream.format("parquet").outputMode("append").option("path", sink)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    run_in_batches(spark, s, "received_at", batches, root, start)
    alarms = spark.read.schema(ALARM_SCHEMA).parquet(sink)
    return pick_per_key(alarms.withColumn("closed", F.col("recovered_at").isNotNull()),
                        ["host", "last_seen"], ["closed"]).drop("closed")


# The stream's final alarms equal the batch definition over the whole table.
HEARTBEAT_STREAM_SQL = HEARTBEAT_MISSING_SQL
