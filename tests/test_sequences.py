"""Ordered per-series jobs against brute-force Python versions on small made-up tables."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from cuadra.operators.cooldown import ALERT_LIMITS, COOLDOWN_HOURS
from cuadra.operators.sequence import with_previous, with_run_ids
from cuadra.plans.monitoring import alert_cooldown

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def _probe_rows():
    # Made up for the test: two series of a limited metric with breaches longer than
    # the cooldown, a null value, a repeated sample arriving later with another value,
    # a late arrival, and a series of an unlimited metric.
    rows = []
    for i in range(0, 60 * 20, 7):  # every 7 minutes for 20 hours
        ts = T0 + dt.timedelta(minutes=i)
        hour = i // 60
        v = 300.0 if 2 <= hour < 15 else 100.0
        if hour == 9 and i % 2 == 0:
            v = None
        rows.append(("db-a", "wal_pending_mb", v, ts, ts + dt.timedelta(seconds=30)))
    rows.append(("db-a", "wal_pending_mb", 50.0, T0 + dt.timedelta(minutes=14),
                 T0 + dt.timedelta(minutes=14, seconds=50)))
    # a later copy that would breach where the first arrival did not, stored first
    rows.insert(0, ("db-a", "wal_pending_mb", 900.0, T0 + dt.timedelta(minutes=28),
                    T0 + dt.timedelta(minutes=28, seconds=40)))
    for i in range(0, 60 * 30, 10):
        ts = T0 + dt.timedelta(minutes=i)
        v = 95.0 if (i // 60) % 8 < 7 else 10.0
        delay = dt.timedelta(hours=2) if i == 400 else dt.timedelta(seconds=5)
        rows.append(("db-b", "disk_used_pct", v, ts, ts + delay))
        rows.append(("db-b", "cpu_pct", 99.0, ts, ts + delay))
    return rows


@pytest.fixture(scope="module")
def probe_dir(spark):
    d = tempfile.mkdtemp(prefix="probe-")
    schema = "host string, metric string, value double, ts timestamp, received_at timestamp"
    df = spark.createDataFrame(_probe_rows(), schema) \
        .withColumn("code", F.lit(None).cast("int")).withColumn("cert_days", F.lit(None).cast("int"))
    df = df.select("host", "metric", "value", "code", "cert_days",
                   F.col("ts").cast("timestamp_ntz").alias("ts"),
                   F.col("received_at").cast("timestamp_ntz").alias("received_at"))
    df.coalesce(1).write.parquet(os.path.join(d, "probe_samples.parquet"))
    return d


def brute_cooldown(rows, order):
    df = pd.DataFrame(rows, columns=["host", "metric", "value", "ts", "received_at"])
    df = df[df.metric.isin(list(ALERT_LIMITS))]
    out = []
    for (host, metric), g in df.groupby(["host", "metric"]):
        if order == "ts":
            g = g.sort_values("received_at").drop_duplicates(["ts"], keep="last").sort_values("ts")
        else:
            g = g.sort_values(["received_at", "ts"]).drop_duplicates(["ts"], keep="first")
        active, last = False, None
        for ts, v in zip(g.ts, g.value):
            if v is None or pd.isna(v):
                continue
            if v > ALERT_LIMITS[metric]:
                if not active or (ts - last) >= pd.Timedelta(hours=COOLDOWN_HOURS):
                    out.append((host, metric, ts.to_pydatetime(), "alert", v))
                    active, last = True, ts
            elif active:
                out.append((host, metric, ts.to_pydatetime(), "resolved", v))
                active, last = False, None
    return sorted(out)


def test_alert_cooldown_matches_sequential_rule(spark, probe_dir):
    got = sorted(tuple(r) for r in alert_cooldown(spark, probe_dir).collect())
    want = brute_cooldown(_probe_rows(), "ts")
    assert got == want
    assert any(k == "resolved" for *_, k, _v in got)
    assert sum(1 for r in got if r[3] == "alert") > 2


@pytest.mark.parametrize("batches", [1, 3])
def test_stream_cooldown_matches_arrival_order_rule(spark, probe_dir, batches):
    from cuadra.streaming.monitors import stream_cooldown
    got = sorted(tuple(r) for r in stream_cooldown(spark, probe_dir, batches=batches).collect())
    assert got == brute_cooldown(_probe_rows(), "arrival")


def test_bucketed_previous_equals_plain_window_on_hot_series(spark):
    # Made up for the test: one series holds most rows across many days.
    hot = [("h", "m", T0 + dt.timedelta(minutes=13 * i)) for i in range(3000)]
    cold = [("c", "m", T0 + dt.timedelta(hours=7 * i)) for i in range(40)]
    df = spark.createDataFrame(hot + cold, "host string, metric string, ts timestamp") \
        .withColumn("flag", (F.minute("ts") % 3) == 0)
    got = with_previous(df, ["host", "metric"], "ts", carry=["flag"])
    w = Window.partitionBy("host", "metric").orderBy("ts")
    want = df.withColumn("prev_ts", F.lag("ts").over(w)).withColumn("prev_flag", F.lag("flag").over(w))
    cols = ["host", "metric", "ts", "flag", "prev_ts", "prev_flag"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    runs = with_run_ids(df, ["host", "metric"], "ts", F.col("flag"))
    want_runs = df.withColumn("run_id", F.sum(F.when(F.col("flag"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
    assert sorted(runs.select("host", "ts", "run_id").collect()) == \
        sorted(want_runs.select("host", "ts", "run_id").collect())


ORDER_DOC_SCHEMA = ("pid bigint, doc_kind string, version bigint, cliente_id string, usr_in string, "
                    "sucursal_id string, direccion_id string, factura string, dt_out timestamp, "
                    "neto decimal(18,2), iva decimal(18,2), total decimal(18,2), pagado decimal(18,2), "
                    "updated_at timestamp")


def _order_doc_rows():
    # Made up for the test: versions that move a document to another month, blank its
    # invoice, arrive after a higher version, repeat exactly, lack a total or a date;
    # two documents share an invoice, and other kinds must be ignored.
    D = lambda m, d: dt.datetime(2025, m, d, 9, 0, 0)
    money = lambda v: None if v is None else __import__("decimal").Decimal(v)
    spec = [
        (1, "PEDIDO", 1, "F1", D(1, 10), "100.00", D(1, 10)),
        (1, "PEDIDO", 2, " F1 ", D(2, 3), "120.00", D(2, 5)),
        (2, "PEDIDO", 1, "F2", D(1, 12), "50.00", D(1, 12)),
        (2, "PEDIDO", 2, "  ", D(1, 12), "50.00", D(3, 2)),
        (3, "PEDIDO", 1, "F2", D(1, 20), None, D(1, 21)),
        (4, "PEDIDO", 1, "F4", D(3, 4), "10.00", D(3, 4)),
        (4, "PEDIDO", 1, "F4", D(3, 4), "10.00", D(3, 4)),
        (5, "FACTURA", 1, "F5", D(3, 5), "99.00", D(3, 5)),
        (6, "PEDIDO", 2, "F6", D(2, 8), "7.00", D(1, 2)),
        (6, "PEDIDO", 1, "F6x", D(3, 9), "9.00", D(3, 9)),
        (7, "PEDIDO", 1, None, None, "3.00", D(2, 14)),
        (8, "PEDIDO", 1, "F8", None, "4.00", D(2, 16)),
    ]
    spec += [(100 + i, "PEDIDO", 1 + i % 3, f"G{i % 5}", D(1 + i % 3, 1 + i % 27), f"{i}.50",
              D(1 + i % 3, 1 + i % 28)) for i in range(40)]
    return [(pid, kind, ver, "c", "u", "s", "a", fac, out, None, None, money(tot), None, upd)
            for pid, kind, ver, fac, out, tot, upd in spec]


def brute_invoice_periods(rows):
    import decimal
    current = {}
    for r in rows:
        key, rank = (r[1], r[0]), (r[2], r[13])
        if key not in current or rank > current[key][0]:
            current[key] = (rank, r)
    months = {}
    for _rank, r in current.values():
        fac = r[7].strip() if r[7] is not None else ""
        if r[1] != "PEDIDO" or not fac:
            continue
        m = r[8].strftime("%Y-%m") if r[8] is not None else None
        inv, docs, tot = months.get(m, (set(), 0, None))
        if r[11] is not None:
            tot = (tot or decimal.Decimal(0)) + r[11]
        months[m] = (inv | {fac}, docs + 1, tot)
    return sorted(((m, len(i), d, None if t is None else float(t)) for m, (i, d, t) in months.items()),
                  key=lambda x: (x[0] is None, x[0] or ""))


def test_invoice_stream_replaces_older_versions(spark):
    from cuadra.plans.board import invoice_periods
    from cuadra.streaming.documents import invoice_periods_stream
    data = tempfile.mkdtemp(prefix="docs-")
    rows = _order_doc_rows()
    spark.createDataFrame(rows, ORDER_DOC_SCHEMA).repartition(3) \
        .write.parquet(os.path.join(data, "order_docs.parquet"))
    norm = lambda df: sorted(((r[0], r[1], r[2], None if r[3] is None else float(r[3]))
                              for r in df.collect()), key=lambda x: (x[0] is None, x[0] or ""))
    want = brute_invoice_periods(rows)
    assert norm(invoice_periods_stream(spark, data, batches=3)) == want
    assert norm(invoice_periods(spark, data)) == want
    assert any(m is None for m, *_ in want)


def _samples(spark, rows, folder):
    schema = "host string, metric string, value double, ts timestamp, received_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/probe_samples.parquet")
    return str(folder)


def test_a_sample_repeated_days_later_is_not_judged_again(spark, tmp_path):
    from cuadra.streaming.monitors import stream_cooldown
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    # Made up for the test: a breach, its end, and the same breach sent once more after ten days.
    rows = [("db", "wal_pending_mb", 900.0 if h == 5 else 1.0, at(h), at(h)) for h in range(240)] + [("db", "wal_pending_mb", 900.0, at(5), at(240))]
    got = [(r.ts, r.kind) for r in stream_cooldown(spark, _samples(spark, rows, tmp_path), batches=5).orderBy("ts").collect()]
    assert got == [(at(5), "alert"), (at(6), "resolved")]


def test_a_batch_of_samples_judged_again_sends_nothing_twice(spark, tmp_path):
    from cuadra.streaming import monitors
    spark.createDataFrame([], monitors.NOTICE_SCHEMA).write.parquet(f"{tmp_path}/judged/batch=-1")
    spark.createDataFrame([], monitors.SEEN).write.parquet(f"{tmp_path}/seen/batch=-1/day=1970-01-01")
    batch = lambda hour: spark.createDataFrame([("db", "pg_wal_mb", 9_000.0, T0 + dt.timedelta(hours=hour), T0 + dt.timedelta(hours=hour))],
                                               "host string, metric string, value double, ts timestamp, received_at timestamp")
    judge = monitors.judge_batch(str(tmp_path))
    for number, hour in ((0, 0), (1, 3), (1, 3), (2, 7), (2, 7)):
        judge(batch(hour), number)
    got = spark.read.parquet(f"{tmp_path}/judged").filter(F.col("kind") == "alert").orderBy("ts").collect()
    assert [r.ts for r in got] == [T0, T0 + dt.timedelta(hours=7)]


def test_a_late_heartbeat_raises_no_alarm(spark, tmp_path):
    from cuadra.plans.monitoring import heartbeat_missing
    from cuadra.streaming.monitors import heartbeat_stream
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    # Made up for the test: 'late' beats once a day, one beat arriving five hours late; 'gap'
    # misses two days, 'dead' stops; 'other' keeps the stream going.
    rows = [("late", "heartbeat", 1.0, at(h), at(h + (4.9 if h == 72 else 0))) for h in range(0, 240, 24)]
    rows += [("gap", "heartbeat", 1.0, at(h), at(h)) for h in range(0, 240, 12) if not 60 < h < 110]
    rows += [("dead", "heartbeat", 1.0, at(h), at(h)) for h in range(0, 100, 12)]
    rows += [("other", "cpu_pct", 1.0, at(h), at(h)) for h in range(240)]
    folder = _samples(spark, rows, tmp_path)
    want = sorted(map(tuple, heartbeat_missing(spark, folder).collect()))
    assert [r[0] for r in want] == ["dead", "gap"]
    for batches in (1, 9):
        assert sorted(map(tuple, heartbeat_stream(spark, folder, batches).collect())) == want


def test_alerts_of_a_long_episode_follow_each_other(spark, tmp_path):
    # Made up for the test: sixty days of breaches at uneven distances, and a short second series.
    moments, at = [], 0
    while at < 60 * 24 * 60:
        moments.append(at)
        at += 7 + at * at % 500
    rows = [("db", "pg_wal_mb", 5_000.0 + m, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m)) for m in moments]
    rows += [("db", "disk_used_pct", v, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h)) for h, v in enumerate([90.0, 99.0, 1.0, 90.0])]
    got = sorted(map(tuple, alert_cooldown(spark, _samples(spark, rows, tmp_path)).collect()))
    assert got == brute_cooldown(rows, "ts") and len(got) > 150


def test_invoice_counts_survive_a_replayed_batch(spark, tmp_path):
    from cuadra.streaming.documents import InvoiceCounts
    kept = InvoiceCounts(spark, str(tmp_path), compact_every=1)
    rows = spark.createDataFrame(_order_doc_rows(), ORDER_DOC_SCHEMA)
    # Older versions first, then newer ones; batches 1 and 2 are handed over twice, as after a failure.
    for batch, versions in [(0, "version = 1"), (1, "version = 2"), (1, "version = 2"), (2, "version = 3"), (2, "version = 3")]:
        kept.add(rows.filter(versions), batch)
    live = kept.counts.newest().filter("documents > 0").groupBy("periodo").agg({"documents": "sum", "invoice": "count"})
    found = sorted(((r[0], r["count(invoice)"], r["sum(documents)"]) for r in live.collect()),
                   key=lambda x: (x[0] is None, x[0] or ""))
    assert found == [r[:3] for r in brute_invoice_periods(_order_doc_rows())]
