"""Server monitoring samples (``probe_samples``): thresholds, episodes, outages, alerts.

A series is (host, metric). Samples repeat (same host, metric and ts); where a job
says so they count once, keeping the copy that arrived last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.aggs import n_rows
from cuadra.functions.timeutil import hours_between, whole_seconds_between
from cuadra.operators.cooldown import ALERT_LIMITS, COOLDOWN_HOURS
from cuadra.operators.latest import pick_per_key
from cuadra.operators.sequence import follow, next_after, with_previous, with_run_ids
from cuadra.sources.tables import Tables


SERIES = ["host", "metric"]


def samples(t: Tables) -> DataFrame:
    """One row per (host, metric, ts): the copy with the latest received_at."""
    return pick_per_key(t.probe_samples, ["host", "metric", "ts"], ["received_at"])


def limit_of(metric: Column, limits: dict[str, float]) -> Column:
    expr = F.lit(None).cast("double")
    for m, v in limits.items():
        expr = F.when(metric == m, F.lit(float(v))).otherwise(expr)
    return expr


def _limits_sql(limits: dict[str, float], col: str = "metric") -> str:
    return "CASE " + " ".join(f"WHEN {col} = '{m}' THEN {float(v)}" for m, v in limits.items()) + " END"


_DEDUP_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host, metric, ts
   ORDER BY received_at DESC) AS rn FROM probe_samples) WHERE rn = 1)"""


# ---------------------------------------------------------------------------
# threshold_monitor

HEARTBEAT_LIMIT_HOURS = 36.0


def threshold_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of each limited series, and hours since each job's last heartbeat."""
    t = Tables(spark, data_dir)
    s = samples(t)
    anchor = t.probe_samples.select(F.max("ts")).scalar()
    limited = s.filter(F.col("metric").isin(list(ALERT_LIMITS)) & F.col("value").isNotNull()
                       & (F.col("ts") <= anchor)).select("host", "metric", "ts", "value")
    latest = pick_per_key(limited, SERIES, ["ts"])
    lim = limit_of(F.col("metric"), ALERT_LIMITS)
    gauges = latest.select("host", "metric", "ts", "value", lim.alias("limit"))
    beats = pick_per_key(s.filter((F.col("metric") == "heartbeat") & (F.col("ts") <= anchor))
                         .select("host", "metric", "ts"), SERIES, ["ts"])
    beats = beats.select("host", "metric", "ts", hours_between(F.col("ts"), anchor).alias("value"),
                         F.lit(HEARTBEAT_LIMIT_HOURS).alias("limit"))
    return gauges.unionByName(beats).withColumn("breached", F.col("value") > F.col("limit"))


THRESHOLD_MONITOR_SQL = f"""
WITH s AS {_DEDUP_SQL}, a AS (SELECT max(ts) AS anchor FROM probe_samples),
g AS (SELECT host, metric, max(ts) AS ts FROM s WHERE value IS NOT NULL
      AND metric IN ({', '.join(f"'{m}'" for m in ALERT_LIMITS)}) GROUP BY 1, 2),
h AS (SELECT host, metric, max(ts) AS ts FROM s WHERE metric = 'heartbeat' GROUP BY 1, 2)
SELECT g.host, g.metric, g.ts, s.value, {_limits_sql(ALERT_LIMITS, 'g.metric')} AS "limit",
       s.value > {_limits_sql(ALERT_LIMITS, 'g.metric')} AS breached
FROM g JOIN s ON s.host = g.host AND s.metric = g.metric AND s.ts = g.ts
UNION ALL
SELECT host, metric, ts, (epoch_us(anchor) - epoch_us(ts)) / 3600000000.0, 36.0,
       (epoch_us(anchor) - epoch_us(ts)) / 3600000000.0 > 36.0 FROM h, a
"""


# ---------------------------------------------------------------------------
# sustained_threshold

# Sustained-load rules: metric -> (limit, minutes the value must stay above it).
SUSTAINED_RULES = {"cpu_pct": (80.0, 10), "mem_pct": (85.0, 5), "load5": (8.0, 5)}
MAX_SAMPLE_GAP_S = 120


def sustained_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes where a metric stayed above its limit for the whole required duration."""
    s = samples(Tables(spark, data_dir)).filter(F.col("metric").isin(list(SUSTAINED_RULES)))
    lim = limit_of(F.col("metric"), {m: r[0] for m, r in SUSTAINED_RULES.items()})
    need = limit_of(F.col("metric"), {m: r[1] * 60 for m, r in SUSTAINED_RULES.items()})
    s = s.select("host", "metric", "ts", "value",
                 F.coalesce(F.col("value") > lim, F.lit(False)).alias("above"))
    p = with_previous(s, SERIES, "ts", carry=["above"])
    apart = F.col("ts") > F.col("prev_ts") + F.expr(f"INTERVAL {MAX_SAMPLE_GAP_S} SECOND")
    start = F.col("prev_above").isNull() | ~F.col("prev_above") | apart
    above = p.filter("above").withColumn("start", start)
    runs = with_run_ids(above, SERIES, "ts", F.col("start"))
    ep = runs.groupBy("host", "metric", "run_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), n_rows().alias("samples"),
        F.max("value").alias("max_value"))
    long_enough = (F.unix_micros(F.col("end_ts")) - F.unix_micros(F.col("start_ts"))) >= need * 1_000_000
    return ep.filter(long_enough).select("host", "metric", "start_ts", "end_ts", "samples", "max_value")


def _sustained_sql() -> str:
    lim = _limits_sql({m: r[0] for m, r in SUSTAINED_RULES.items()})
    need = _limits_sql({m: r[1] * 60 for m, r in SUSTAINED_RULES.items()})
    metrics = ", ".join(f"'{m}'" for m in SUSTAINED_RULES)
    return f"""
WITH s AS (SELECT host, metric, ts, value, coalesce(value > {lim}, false) AS above, {need} AS need
           FROM {_DEDUP_SQL} d WHERE metric IN ({metrics})),
p AS (SELECT *, lag(above) OVER w AS prev_above, lag(ts) OVER w AS prev_ts FROM s
      WINDOW w AS (PARTITION BY host, metric ORDER BY ts)),
a AS (SELECT *, CASE WHEN prev_above IS NULL OR NOT prev_above
                     OR epoch(ts) - epoch(prev_ts) > {MAX_SAMPLE_GAP_S} THEN 1 ELSE 0 END AS st
      FROM p WHERE above),
r AS (SELECT *, sum(st) OVER (PARTITION BY host, metric ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM a)
SELECT host, metric, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples, max(value) AS max_value
FROM r GROUP BY host, metric, run, need HAVING epoch(max(ts)) - epoch(min(ts)) >= need
"""


SUSTAINED_THRESHOLD_SQL = _sustained_sql()


# ---------------------------------------------------------------------------
# alert_cooldown

def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per series with a six-hour cooldown on repeated alerts.

    The sequence splits into breach episodes (maximal runs of breaching samples). An
    episode always opens with an alert; the next healthy sample sends 'resolved'. Every
    breach knows which one would alert next if it had alerted itself, and the alerts of an
    episode are those that its first one leads to.
    """
    s = samples(Tables(spark, data_dir)).filter(
        F.col("metric").isin(list(ALERT_LIMITS)) & F.col("value").isNotNull())
    lim = limit_of(F.col("metric"), ALERT_LIMITS)
    s = s.select("host", "metric", "ts", "value", (F.col("value") > lim).alias("breach"))
    p = with_previous(s, SERIES, "ts", carry=["breach"])
    resolved = p.filter(~F.col("breach") & F.coalesce(F.col("prev_breach"), F.lit(False))) \
        .select("host", "metric", "ts", F.lit("resolved").alias("kind"), "value")
    breaches = p.filter("breach").withColumn(
        "start", ~F.coalesce(F.col("prev_breach"), F.lit(False)))
    runs = with_run_ids(breaches, SERIES, "ts", F.col("start"))
    runs = runs.select("host", "metric", "run_id", "ts", "value").checkpoint()
    episode = ["host", "metric", "run_id"]
    steps = next_after(runs, episode, "ts", F.make_dt_interval(hours=F.lit(COOLDOWN_HOURS)))
    sent = follow(runs.groupBy(*episode).agg(F.min("ts").alias("ts")), steps, episode, "ts")
    alerts = runs.join(sent, [*episode, "ts"]).select("host", "metric", "ts", F.lit("alert").alias("kind"), "value")
    return alerts.unionByName(resolved)


# ---------------------------------------------------------------------------
# outage_gaps

OUTAGE_GAP_S = 300


def outage_gaps(spark: SparkSession, data_dir: str, gap_s: int = OUTAGE_GAP_S) -> DataFrame:
    """Silent intervals: consecutive samples of a series more than ``gap_s`` apart."""
    s = samples(Tables(spark, data_dir)).filter(F.col("metric") != "heartbeat") \
        .select("host", "metric", "ts")
    p = with_previous(s, SERIES, "ts")
    gap_us = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))
    return p.filter(gap_us > gap_s * 1_000_000).select(
        "host", "metric", F.col("prev_ts").alias("last_before"), F.col("ts").alias("first_after"),
        whole_seconds_between(F.col("prev_ts"), F.col("ts")).alias("seconds"))


OUTAGE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT host, metric, ts FROM probe_samples WHERE metric <> 'heartbeat'),
p AS (SELECT host, metric, lag(ts) OVER (PARTITION BY host, metric ORDER BY ts) AS last_before,
             ts AS first_after FROM s)
SELECT host, metric, last_before, first_after,
       CAST(floor((epoch_us(first_after) - epoch_us(last_before)) / 1000000) AS BIGINT) AS seconds
FROM p WHERE epoch_us(first_after) - epoch_us(last_before) > 300000000
"""


# ---------------------------------------------------------------------------
# heartbeat_missing

HEARTBEAT_SILENCE_HOURS = 26


def heartbeat_alarms(beats: DataFrame, anchor: Column, hours: int = HEARTBEAT_SILENCE_HOURS) -> DataFrame:
    """Alarms for distinct (host, ts) heartbeats: silent gaps and a silence at the anchor."""
    silence_us = hours * 3_600_000_000
    p = with_previous(beats, ["host"], "ts")
    gaps = p.filter(F.unix_micros("ts") - F.unix_micros("prev_ts") > silence_us).select(
        "host", F.col("prev_ts").alias("last_seen"), F.col("ts").alias("recovered_at"))
    last = beats.groupBy("host").agg(F.max("ts").alias("last_seen")) \
        .filter(F.unix_micros(anchor) - F.unix_micros("last_seen") > silence_us) \
        .select("host", "last_seen", F.lit(None).cast("timestamp").alias("recovered_at"))
    both = gaps.unionByName(last)
    return both.select("host", "last_seen",
                       (F.col("last_seen") + F.expr(f"INTERVAL {hours} HOURS")).alias("alarm_at"),
                       "recovered_at")


def heartbeat_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm when a scheduled job has been silent for twenty-six hours."""
    t = Tables(spark, data_dir)
    anchor = t.probe_samples.select(F.max("ts")).scalar()
    beats = t.probe_samples.filter(F.col("metric") == "heartbeat").select("host", "ts").distinct()
    return heartbeat_alarms(beats, anchor)


HEARTBEAT_MISSING_SQL = """
WITH b AS (SELECT DISTINCT host, ts FROM probe_samples WHERE metric = 'heartbeat'),
p AS (SELECT host, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS a, ts AS b FROM b),
t AS (SELECT max(ts) AS anchor FROM probe_samples)
SELECT host, a AS last_seen, a + INTERVAL 26 HOUR AS alarm_at, b AS recovered_at FROM p
WHERE epoch_us(b) - epoch_us(a) > 26 * 3600000000
UNION ALL
SELECT host, max(ts), max(ts) + INTERVAL 26 HOUR, CAST(NULL AS TIMESTAMP) FROM b, t
GROUP BY host, anchor HAVING epoch_us(anchor) - epoch_us(max(ts)) > 26 * 3600000000
"""


# ---------------------------------------------------------------------------
# confirmed_down / cert_expiry

# Response codes that count as a healthy check (redirects included).
HEALTHY_CODES = [200, 307, 308]


def confirmed_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages counted only when a check fails at least twice in a row."""
    s = samples(Tables(spark, data_dir)).filter(F.col("metric") == "http_check") \
        .select("host", "ts", (~F.coalesce(F.col("code").isin(HEALTHY_CODES), F.lit(False))).alias("fail"))
    p = with_previous(s, ["host"], "ts", carry=["fail"])
    prev_fail = F.coalesce(F.col("prev_fail"), F.lit(False))
    failing = p.filter("fail").withColumn("start", ~prev_fail)
    runs = with_run_ids(failing, ["host"], "ts", F.col("start"))
    outages = runs.groupBy("host", "run_id").agg(
        F.min("ts").alias("down_from"), F.min(F.when(~F.col("start"), F.col("ts"))).alias("confirmed_at"),
        F.max("ts").alias("end_ts"), n_rows().alias("failed_checks")).filter(F.col("failed_checks") >= 2)
    ups = p.filter(~F.col("fail") & prev_fail).select("host", F.col("prev_ts").alias("end_ts"),
                                                      F.col("ts").alias("up_at"))
    return outages.join(ups, ["host", "end_ts"], "left").select(
        "host", "down_from", "confirmed_at", "up_at", "failed_checks")


CONFIRMED_DOWN_SQL = f"""
WITH s AS (SELECT host, ts, NOT coalesce(code IN (200, 307, 308), false) AS fail
           FROM (SELECT *, row_number() OVER (PARTITION BY host, ts ORDER BY received_at DESC) AS rn
                 FROM probe_samples WHERE metric = 'http_check') WHERE rn = 1),
p AS (SELECT *, lag(fail) OVER (PARTITION BY host ORDER BY ts) AS pf,
             lead(fail) OVER (PARTITION BY host ORDER BY ts) AS nf,
             lead(ts) OVER (PARTITION BY host ORDER BY ts) AS nts FROM s),
r AS (SELECT *, sum(CASE WHEN fail AND NOT coalesce(pf, false) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM p)
SELECT host, min(ts) AS down_from, min(ts) FILTER (WHERE coalesce(pf, false)) AS confirmed_at,
       max(nts) FILTER (WHERE nf IS NOT NULL AND NOT nf) AS up_at, count(*) AS failed_checks
FROM r WHERE fail GROUP BY host, run HAVING count(*) >= 2
"""


def cert_expiry(spark: SparkSession, data_dir: str, warn_days: int = 14) -> DataFrame:
    """Latest certificate days left per monitored site, warning at 14 days or fewer."""
    s = Tables(spark, data_dir).probe_samples.filter(
        (F.col("metric") == "http_check") & F.col("cert_days").isNotNull())
    per = s.groupBy("host").agg(F.max(F.struct(F.col("ts"), (-F.col("cert_days")).alias("neg"))).alias("b"))
    return per.select("host", F.col("b.ts").alias("ts"), (-F.col("b.neg")).cast("int").alias("cert_days")) \
        .withColumn("warn", F.col("cert_days") <= warn_days)


CERT_EXPIRY_SQL = """
SELECT host, ts, cert_days, cert_days <= 14 AS warn FROM (
  SELECT host, ts, cert_days, row_number() OVER (PARTITION BY host ORDER BY ts DESC, cert_days) AS rn
  FROM probe_samples WHERE metric = 'http_check' AND cert_days IS NOT NULL) WHERE rn = 1
"""


# ---------------------------------------------------------------------------
# late_samples

def late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: repeated samples, late (over 5 min) and very late (over 1 h) arrivals."""
    s = Tables(spark, data_dir).probe_samples
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    per_ts = s.groupBy("host", "metric", "ts").agg(
        n_rows().alias("n"), F.count(F.when(delay_us > 300_000_000, 1)).alias("late"),
        F.count(F.when(delay_us > 3_600_000_000, 1)).alias("very_late"),
        F.max(delay_us).alias("max_delay_us"))
    g = per_ts.groupBy("host", "metric").agg(
        F.sum("n").cast("bigint").alias("rows"), (F.sum("n") - n_rows()).cast("bigint").alias("repeated"),
        F.sum("late").cast("bigint").alias("late"), F.sum("very_late").cast("bigint").alias("very_late"),
        F.max("max_delay_us").alias("max_delay_us"))
    return g.select("host", "metric", "rows", "repeated", "late", "very_late",
                    F.floor(F.col("max_delay_us") / 1_000_000).cast("bigint").alias("max_delay_s"))


LATE_SAMPLES_SQL = """
SELECT host, metric, count(*) AS rows, count(*) - count(DISTINCT ts) AS repeated,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 300000000) AS late,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS very_late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM probe_samples GROUP BY host, metric
"""


# ---------------------------------------------------------------------------
# ttl_prune

# Days a sample lives, by metric, measured from the newest sample; others live 7 days.
METRIC_TTL_DAYS = {"heartbeat": 30, "http_check": 14, "archive_age_s": 14, "wal_pending_mb": 7,
                   "pg_wal_mb": 7}
DEFAULT_TTL_DAYS = 7


def _ttl_days(metric: Column) -> Column:
    expr = F.lit(DEFAULT_TTL_DAYS)
    for m, d in METRIC_TTL_DAYS.items():
        expr = F.when(metric == m, F.lit(d)).otherwise(expr)
    return expr


def ttl_prune(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Expire samples past their metric's time to live; write the pruned table.

    The pruned table goes to ``output_dir`` (a fresh folder under the shared checkpoint
    folder when not given); the counts per metric come from one aggregate pass.
    """
    from cuadra.session import work_dir
    s = Tables(spark, data_dir).probe_samples
    anchor = s.select(F.max("ts")).scalar()
    expired = F.date_add(F.to_date("ts"), _ttl_days(F.col("metric"))) < F.to_date(anchor)
    out = output_dir or work_dir(spark, "probe_samples_pruned")
    s.filter(~expired).write.mode("overwrite").parquet(out)
    return s.groupBy("metric").agg(F.count(F.when(~expired, 1)).alias("kept"),
                                   F.count(F.when(expired, 1)).alias("expired"))


TTL_PRUNE_SQL = """
WITH a AS (SELECT CAST(max(ts) AS DATE) AS d FROM probe_samples),
s AS (SELECT metric, CAST(ts AS DATE) + INTERVAL (CASE metric WHEN 'heartbeat' THEN 30
        WHEN 'http_check' THEN 14 WHEN 'archive_age_s' THEN 14 WHEN 'wal_pending_mb' THEN 7
        WHEN 'pg_wal_mb' THEN 7 ELSE 7 END) DAY < d AS expired FROM probe_samples, a)
SELECT metric, count(*) FILTER (WHERE NOT expired) AS kept, count(*) FILTER (WHERE expired) AS expired
FROM s GROUP BY metric
"""
