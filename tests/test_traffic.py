"""Summaries of request traffic: late requests, merged spans, referrers and destinations."""

import datetime as dt
import tempfile
from collections import Counter
from cuadra.streaming import traffic as streams

DAY = dt.datetime(2026, 3, 2, 8)


def test_late_requests_reach_their_minute(spark):
    # Made up for the test: a request a minute for an hour, one that arrives a day late, one
    # five minutes late, and one without a time. (time, order of arrival, address)
    rows = [(DAY + dt.timedelta(minutes=m, seconds=5), m, f"10.0.0.{m % 7}") for m in range(60)]
    rows += [(DAY - dt.timedelta(days=1), 59, "10.0.0.1"), (DAY + dt.timedelta(minutes=50), 59, "10.0.1.1"), (None, 30, "10.0.0.1")]
    requests = spark.createDataFrame(rows, "ts timestamp, arrival long, address string")
    minutes = streams.maintain_traffic(spark, requests, "arrival", tempfile.mkdtemp(prefix="traffic-"), 3)
    found = {r.minute: (r.requests, r.late_requests) for r in minutes.collect()}
    expected = Counter(r[0].replace(second=0) for r in rows if r[0])
    assert {m: n for m, (n, _) in found.items()} == expected
    assert {m for m, (_, late) in found.items() if late} == {DAY - dt.timedelta(days=1)}
    daily = {r.day: r for r in streams.daily_from_minutes(minutes).collect()}
    assert daily[DAY.date()].requests == 61 and daily[DAY.date()].peak_minute == DAY + dt.timedelta(minutes=50)
    spans = {(r.first_day, r.last_day): (r.requests, round(r.visitors)) for r in streams.visitors_by_span(minutes).collect()}
    before = DAY.date() - dt.timedelta(days=1)
    assert spans == {(before, before): (1, 1), (before, DAY.date()): (62, 8), (DAY.date(), DAY.date()): (61, 8)}


def test_a_batch_that_runs_again_counts_once(spark, tmp_path):
    store = streams.store_batch(f"{tmp_path}/minutes")
    batch = spark.createDataFrame([(DAY, "10.0.0.1")], "ts timestamp, address string")
    for number in (0, 1, 1):
        store(batch, number)
    (row,) = streams.stored_minutes(spark.read.parquet(f"{tmp_path}/minutes")).collect()
    assert (row.requests, row.late_requests) == (2, 0)
