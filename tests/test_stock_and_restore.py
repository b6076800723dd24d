"""Restored backups, costs and forecasts on small made-up tables."""

import datetime as dt
import hashlib
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cuadra.plans import baskets, restore, stock


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def backup(spark):
    """Made-up backups: a whole one, one with a damaged newest copy, a lost one, and odd paths."""
    files = {"backup/a/1/x/one.txt": "old", "backup/a/2/x/one.txt": "new ñ", "backup/a/1/two.txt": "two", "backup/a/2/two.txt": "two, later",
             "backup/b=1/1/gone.txt": "gone", "backup/b=1/1/empty": "", "backup/short": "no file", "other/a/1/f": "no backup"}
    entries = spark.createDataFrame([(p, digest(c).upper()) for p, c in files.items()], "path string, sha256 string")
    held = files | {"backup/a/2/two.txt": "dam"}
    del held["backup/b=1/1/gone.txt"]
    return entries, spark.createDataFrame(list(held.items()), "object_key string, content string")


def test_files_come_from_their_newest_whole_copy(backup):
    rows = {(r.store, r.file): (r.generation, r.size_bytes, r.skipped) for r in restore.restore_plan(*backup).collect()}
    assert rows == {("a", "x/one.txt"): ("2", 6, 0), ("a", "two.txt"): ("1", 3, 1), ("b=1", "gone.txt"): (None, None, 1), ("b=1", "empty"): ("1", 0, 0)}


def test_a_stopped_restore_goes_on_without_writing_finished_files_again(spark, backup, tmp_path):
    plan, objects, target = restore.restore_plan(*backup), backup[1], f"{tmp_path}/files"

    def parts():
        return {p: p.stat().st_mtime_ns for p in Path(target).rglob("*.parquet")}

    assert restore.restore_files(plan.filter("file = 'two.txt'"), objects, target) == 1
    first = parts()
    assert restore.restore_files(plan, objects, target) == 2
    assert first.items() < parts().items()
    assert restore.restore_files(plan, objects, target) == 0
    found = {(r.store, r.file): r.content for r in restore.restored_files(spark, target).collect()}
    assert found == {("a", "x/one.txt"): "new ñ", ("a", "two.txt"): "two", ("b=1", "empty"): ""}


def test_finished_tasks_of_a_failed_restore_are_kept(spark, backup, tmp_path):
    plan, target = restore.restore_plan(*backup).checkpoint(), f"{tmp_path}/files"
    os.makedirs(target)

    def fails(text):
        if text == "two":
            import time
            time.sleep(3)
            raise ValueError("made up for the test")
        return text

    broken = backup[1].repartition(4, "object_key").withColumn("content", F.udf(fails)("content"))
    with pytest.raises(Exception, match="made up for the test"):
        restore.restore_files(plan, broken, target)
    left = restore.restore_files(plan, backup[1], target)
    assert 1 <= left <= 3 and restore.restored_files(spark, target).count() == 3


def test_costs_carry_over_days_and_empty_shelves(spark):
    day = dt.datetime(2026, 1, 1, 12)
    moves = [("RECEIPT", 10, 100), ("ISSUE", -5, None), ("REVALUATION", 0, 10), ("RECEIPT", 5, 90), ("ISSUE", 20, -1), ("ADJUSTMENT", 4, None),
             ("RETURN", 2, 8), ("REVALUATION", 0, 3), ("ADJUSTMENT", 10, 30), ("UNKNOWN", 7, 7), ("RECEIPT", None, 5)]
    rows = [("w", None, str(i), kind, qty, cost, day + dt.timedelta(hours=7 * i)) for i, (kind, qty, cost) in enumerate(moves)]
    df = spark.createDataFrame(rows, "warehouse_id string, variant_id string, id string, type string, qty int, total_cost int, created_at timestamp")
    # After the fifth move 10 units are owed, so the return starts a new average of 4 and so does the last adjustment, of 3.
    row = stock.replay_costs(df).first()
    assert (row.on_hand, row.avg_cost, row.inventory_value) == (6, 3, 18)
    assert stock.replay_costs(df.filter("id < 4 AND length(id) = 1")).first().avg_cost == (5 * 12 + 90) / 10
    assert stock.replay_costs(df.limit(0)).count() == 0


def test_forecast_takes_the_way_that_erred_least(spark):
    months = [dt.date(2023 + i // 12, i % 12 + 1, 1) for i in range(40)]
    # Made up for the test: a seasonal branch, a steady one that grew, a new one, and the unfinished month.
    sales = [("season", m, 100.0 * m.month) for m in months[:-1]] + [("grown", m, 10.0 if i < 30 else 90.0) for i, m in enumerate(months[:-1])] + \
        [("new", months[-2], 7.0), (None, months[-3], 4.0), ("season", months[-1], 1.0)]
    found = {}
    for r in baskets.forecast(spark.createDataFrame(sales, "branch string, month date, sales double"), "branch").orderBy("month").collect():
        found.setdefault(r.branch, []).append((r.month, float(r.forecast), r.way, r.typical_error))
    ahead = [dt.date(2026, 4, 1), dt.date(2026, 5, 1), dt.date(2026, 6, 1)]
    assert found["season"] == [(m, 100.0 * m.month, "same month a year ago", 0) for m in ahead]
    assert found["grown"] == [(m, 90, "last month", 0) for m in ahead]
    assert found["new"] == [(m, 7, "last month", None) for m in ahead]
    assert [f[:2] for f in found[None]] == [(m, 0) for m in ahead]
