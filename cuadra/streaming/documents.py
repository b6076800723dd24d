"""Document-version stream: the invoiced-orders-per-month aggregate kept current as new
versions of legacy documents arrive, and a writer that lands each upload batch in two
destinations."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.aggs import n_rows
from cuadra.functions.periods import period_calendar
from cuadra.plans.board import INVOICE_PERIODS_SQL
from cuadra.session import work_dir
from cuadra.sources.store import ChangeLog
from cuadra.sources.tables import Tables
from cuadra.streaming.feed import run_in_batches

log = logging.getLogger(__name__)
DOC_KEY = ["doc_kind", "pid"]


def _contribution(docs: DataFrame) -> DataFrame:
    """What one document version adds to the monthly aggregate (no invoice: nothing).

    ``newest`` orders a document's versions by version, then ``updated_at``, then the
    contribution (a missing value ranks lowest), so ties resolve the same way in every batch.
    """
    f = F.trim("factura")
    return docs.select(*DOC_KEY, F.struct(
        "version", "updated_at", period_calendar(F.col("dt_out")).alias("periodo"),
        F.when(F.col("factura").isNotNull() & (f != ""), f).alias("invoice"), "total").alias("newest"))


class InvoiceCounts:
    """Documents and total per (month, invoice), maintained from batches of versions.

    Two change logs are kept: the newest version of each legacy order, next to the one it
    replaced, and the counts per (month, invoice). A newer version takes back its
    predecessor's contribution and adds its own. Each batch is grouped with the newest rows
    before it and writes only what it changed. The logs are compacted every ``compact_every``
    batches, so a batch costs its own rows and one pass over the current ones.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 2):
        self.orders = ChangeLog(spark, f"{root}/orders", DOC_KEY)
        self.counts = ChangeLog(spark, f"{root}/counts", ["periodo", "invoice"])
        self.compact_every = compact_every

    def add(self, versions: DataFrame, batch: int) -> None:
        """Take in one batch; a batch that is replayed gives the same counts."""
        if batch and batch % self.compact_every == 0:
            self.orders.compact(before=batch)
            self.counts.compact(before=batch)
        deltas = self._deltas(self._replace(versions, batch))
        known = F.lit(False).alias("changed")
        rows = deltas.select("*", F.lit(True).alias("changed"))
        if batch:
            rows = rows.unionByName(self.counts.newest(before=batch).drop("batch").select("*", known))
        sums = [F.sum(c).cast(deltas.schema[c].dataType).alias(c) for c in ("documents", "priced", "total")]
        self.counts.append(rows.groupBy("periodo", "invoice").agg(*sums, F.max("changed").alias("changed"))
                           .filter("changed").drop("changed"), batch)

    def _replace(self, versions: DataFrame, batch: int) -> DataFrame:
        """Orders that got a newer version, with the version it replaced (null: none)."""
        rows = _contribution(versions.filter(F.col("doc_kind") == "PEDIDO"))
        rows = rows.withColumn("replaced", F.lit(None).cast(rows.schema["newest"].dataType))
        if batch:
            known = self.orders.newest(before=batch)
            rows = rows.unionByName(known.select(*DOC_KEY, "newest", F.col("newest").alias("replaced")))
        latest = rows.groupBy(*DOC_KEY).agg(F.max("newest").alias("newest"), F.max("replaced").alias("replaced"))
        return self.orders.append(latest.filter(~F.col("newest").eqNullSafe(F.col("replaced"))), batch)

    @staticmethod
    def _deltas(changed: DataFrame) -> DataFrame:
        """Changes per (month, invoice): +1 document and its total, or -1 and minus it;
        ``priced`` counts the documents that have a total (a sum of none is null, not 0)."""
        def side(version: str, sign: int) -> Column:
            total = F.col(f"{version}.total").cast("decimal(38,2)")
            return F.struct(F.col(f"{version}.periodo").alias("periodo"), F.col(f"{version}.invoice").alias("invoice"),
                            F.lit(sign).cast("long").alias("documents"),
                            F.when(total.isNotNull(), sign).otherwise(0).cast("long").alias("priced"),
                            (total if sign > 0 else -total).alias("total"))
        return changed.select(F.inline(F.array(side("newest", 1), side("replaced", -1)))) \
            .filter(F.col("invoice").isNotNull())


def invoice_periods_stream(spark: SparkSession, data_dir: str, batches: int = 4, compact_every: int = 2) -> DataFrame:
    """Invoiced orders per month, maintained from the stream of document versions.

    Every batch updates the (month, invoice) counts it changes (``InvoiceCounts``). The monthly
    figures read the newest count of each pair.
    """
    docs = Tables(spark, data_dir).order_docs
    root = work_dir(spark, "invoice_periods")
    maintained = InvoiceCounts(spark, root, compact_every)

    def start(stream: DataFrame, checkpoint: str):
        return (stream.writeStream.foreachBatch(maintained.add)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    run_in_batches(spark, docs, "updated_at", batches, root, start)
    live = maintained.counts.newest().filter(F.col("documents") > 0)
    return live.groupBy("periodo").agg(
        n_rows().alias("invoices"), F.sum("documents").cast("bigint").alias("documents"),
        F.when(F.sum("priced") > 0, F.sum("total")).cast("decimal(38,2)").alias("total"))


# The maintained aggregate equals the batch aggregate over the whole table.
INVOICE_PERIODS_STREAM_SQL = INVOICE_PERIODS_SQL


# ---------------------------------------------------------------------------
# dual_write_audit

def copy_rows(spark: SparkSession, source: str, target: str) -> int:
    """Replace ``target`` by the rows of ``source``; returns how many there are.

    Tasks write the files. A count that differs afterwards is an error.
    """
    rows = spark.read.parquet(source)
    rows.write.mode("overwrite").parquet(target)
    wanted, written = rows.count(), spark.read.schema(rows.schema).parquet(target).count()
    if written != wanted:
        raise OSError(f"{target} holds {written} rows instead of {wanted}")
    return written


def dual_write_batch(spark: SparkSession, staging: str, destinations: list[str], audit: str):
    """foreachBatch body: stage the batch once, copy it to every destination.

    The batch succeeds when at least one destination took it whole; each failed copy is
    logged with the staged location so it can be resent. When all fail the batch
    fails and the stream retries it from its checkpoint. A retry writes every copy anew, so
    that a half-finished one is never taken for a whole one.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        staged = f"{staging}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(staged)
        results = []
        for i, dest in enumerate(destinations):
            try:
                rows = copy_rows(spark, staged, f"{dest}/batch={batch_id}")
                results.append((batch_id, i, dest, rows, True, None, None))
            except Exception as exc:  # a destination down must not stop the upload
                log.warning("destination %s failed for batch %s: %s", dest, batch_id, exc)
                results.append((batch_id, i, dest, 0, False, str(exc), staged))
        spark.createDataFrame(results, "batch_id long, destination_index int, destination string, rows long, "
                                       "ok boolean, error string, resend_from string") \
            .write.mode("overwrite").parquet(f"{audit}/batch={batch_id}")
        if not any(r[4] for r in results):
            raise RuntimeError(f"batch {batch_id}: no destination accepted the upload")
    return run


def resend_pending(spark: SparkSession, audit: str) -> DataFrame:
    """Retry logged failed copies from their staged batches; returns what was resent."""
    done = []
    for r in spark.read.parquet(audit).filter("NOT ok").collect():  # one row per failed copy
        try:
            copy_rows(spark, r.resend_from, f"{r.destination}/batch={r.batch_id}")
            done.append((r.batch_id, r.destination, True, None))
        except Exception as exc:
            done.append((r.batch_id, r.destination, False, str(exc)))
    return spark.createDataFrame(done, "batch_id long, destination string, ok boolean, error string")


def dual_write_audit(spark: SparkSession, data_dir: str, destinations: list[str] | None = None,
                     batches: int = 3) -> DataFrame:
    """Archive uploads (source listing rows, in modification order) written to two
    destinations batch by batch; returns the audit log with one row per copy."""
    files = Tables(spark, data_dir).file_objects.filter(F.col("listing") == "source")
    root = work_dir(spark, "dual_write")
    dests = destinations or [f"{root}/primary", f"{root}/secondary"]
    staging, audit = f"{root}/uploads", f"{root}/audit"

    def start(stream: DataFrame, checkpoint: str):
        return (stream.writeStream.foreachBatch(dual_write_batch(spark, staging, dests, audit))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    run_in_batches(spark, files, "modified_at", batches, root, start)
    return spark.read.parquet(audit).select("batch_id", "destination_index", "rows", "ok", "error")
