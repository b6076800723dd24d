"""Streams with many files, replays and failed destinations; backups and side outputs."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cuadra.plans import attachments, board, catalog, reconcile, updates
from cuadra.streaming import documents, sales
from cuadra.streaming.feed import run_in_batches


def lines(spark, rows):
    return spark.createDataFrame([("VENTA", pid, "a", linea, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=m), m) for pid, linea, m in rows],
                                 "origen string, pid long, sku string, linea int, ingested_at timestamp, totaliza_vta long")


def test_sales_load_takes_batches_in_any_order_and_replays(spark):
    root = tempfile.mkdtemp(prefix="load-")
    load = sales.load_batch(spark, f"{root}/sink", f"{root}/log")
    late, early = lines(spark, [(1, 1, 50), (2, 1, 60)]), lines(spark, [(1, 1, 10), (3, 1, 20), (3, 2, 20)])
    for batch, number in ((late, 0), (early, 1), (early, 1)):
        load(batch, number)
    got = {r.pid: r.totaliza_vta for r in sales.loaded_rows(spark, f"{root}/sink").collect()}
    assert got == {1: 10, 2: 60, 3: 20}
    log = spark.read.parquet(f"{root}/log").orderBy("batch").select("fetched", "inserted", "replaced").collect()
    assert [tuple(r) for r in log] == [(2, 2, 0), (3, 1, 1)]


def test_all_files_of_a_batch_are_read_together(spark):
    root, seen = tempfile.mkdtemp(prefix="feed-"), []
    rows = lines(spark, [(i, 1, i) for i in range(1100)]).repartition(1100)

    def start(stream, checkpoint):
        return stream.writeStream.foreachBatch(lambda batch, number: seen.append(batch.count())) \
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    run_in_batches(spark, rows, "ingested_at", 1, root, start)
    assert seen == [1100]


def test_a_destination_that_fails_is_logged_and_resent(spark):
    root = tempfile.mkdtemp(prefix="dual-")
    with open(f"{root}/down", "w"):
        pass    # a file where a folder should be, so that nothing can be written there
    write = documents.dual_write_batch(spark, f"{root}/uploads", [f"{root}/up", f"{root}/down"], f"{root}/audit")
    os.makedirs(f"{root}/up/batch=0")    # a copy that was begun and never finished
    write(spark.range(5), 0)
    audit = {r.destination_index: (r.ok, r.rows) for r in spark.read.parquet(f"{root}/audit").collect()}
    assert audit == {0: (True, 5), 1: (False, 0)}
    assert spark.read.parquet(f"{root}/up/batch=0").count() == 5
    os.rename(f"{root}/down", f"{root}/was_down")
    assert [r.ok for r in documents.resend_pending(spark, f"{root}/audit").collect()] == [True]
    assert spark.read.parquet(f"{root}/down/batch=0").count() == 5


def test_repair_backs_up_and_late_rows_are_listed(spark, small):
    root = tempfile.mkdtemp(prefix="side-")
    keys = reconcile.repair_set(spark, small, root)
    assert spark.read.parquet(f"{root}/backup_*").count() == keys.agg(F.sum("rows")).first()[0] > 0
    late = board.late_rows(spark, small, listing_dir=f"{root}/late")
    assert spark.read.parquet(f"{root}/late").count() == late.agg(F.sum("late_rows")).first()[0]


def test_lookback_and_promotion_write_their_tables(spark, small):
    root = tempfile.mkdtemp(prefix="updates-")
    before = spark.read.parquet(f"{small}/sales_mirror.parquet").count()
    after = updates.lookback_upsert(spark, small, target=f"{root}/a").count()
    report = spark.read.parquet(f"{root}/a/report").first()
    assert spark.read.parquet(f"{root}/a/replaced_*").count() == report.replaced + report.removed
    reloaded = spark.read.parquet(f"{root}/a/sales_copy").filter("reloaded").count()
    assert after == before - report.replaced - report.removed + reloaded
    orders = updates.promote_orders(spark, small, target=f"{root}/b")
    log = spark.read.parquet(f"{root}/b/log").first()
    assert (log.read, log.rejected) == (orders.count(), orders.filter("status = 'rejected'").count())
    assert spark.read.parquet(f"{root}/b/lines").count() == (orders.filter("status = 'promoted'").agg(F.sum("lines")).first()[0] or 0)


def test_purge_changes_nothing_until_confirmed(spark, small):
    target = f"{tempfile.mkdtemp(prefix='purge-')}/attachments"
    listed = attachments.attachment_purge(spark, small).count()
    attachments.attachment_purge(spark, small, confirmed_target=target)
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{small}/attachments.parquet").count() - listed


def test_refreshed_tables_are_chosen_by_name(spark, small):
    assert [r.table_name for r in catalog.catalogue_select(spark, small).collect()] == sorted(catalog.MIRRORED_TABLES)
