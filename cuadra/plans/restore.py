"""Rebuilding the backed-up files after a loss, each from its newest copy that is still whole."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.plans.attachments import BACKUPS
from cuadra.session import work_dir
from cuadra.sources.tables import Tables

log = logging.getLogger(__name__)

FILE = ["store", "file"]
RESTORED = "file string, generation string, sha256 string, content string, store string"


def restore_plan(entries: DataFrame, objects: DataFrame) -> DataFrame:
    """(store, file, generation, path, sha256, size_bytes, skipped): the copy to restore each file
    from, and how many newer ones are damaged or lost.

    ``entries`` has the ``path`` and ``sha256`` of every copy, written when the backup was made;
    ``objects`` what the store still holds. Contents are hashed where they are read. A file
    without a whole copy has null in the columns that describe one.
    """
    part = F.split("path", "/", 4)
    named = F.try_element_at(part, F.lit(4)) != ""
    copies = entries.filter(F.col("path").startswith(BACKUPS) & named) \
        .select(part[1].alias("store"), part[3].alias("file"), part[2].alias("generation"), "path", F.lower("sha256").alias("sha256"))
    held = objects.filter(F.col("object_key").startswith(BACKUPS)) \
        .select(F.col("object_key").alias("path"), F.sha2("content", 256).alias("sha256"), F.octet_length("content").cast("long").alias("size_bytes"))
    judged = copies.join(held, ["path", "sha256"], "left")
    whole = F.col("size_bytes").isNotNull()
    newest = F.max(F.when(whole, F.col("generation"))).over(Window.partitionBy(*FILE))
    chosen = whole & (F.col("generation") == F.col("newest"))
    return judged.withColumn("newest", newest).groupBy(*FILE).agg(
        F.first("newest").alias("generation"),
        *[F.max(F.when(chosen, F.col(c))).alias(c) for c in ("path", "sha256", "size_bytes")],
        F.count(F.when(F.col("newest").isNull() | (F.col("generation") > F.col("newest")), 1)).alias("skipped"))


def restored_files(spark: SparkSession, target: str) -> DataFrame:
    """The files in ``target`` whose contents, read back, still have their hash."""
    try:
        rows = spark.read.schema(RESTORED).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], RESTORED)
    return rows.filter(F.sha2("content", 256) == F.col("sha256"))


def restore_files(plan: DataFrame, objects: DataFrame, target: str) -> int:
    """Write the planned contents to ``target``, a folder per store; returns how many were written.

    Files that an earlier run finished are not written again: every task hands over its files
    when it ends, so a run that is stopped leaves the finished ones behind. The backups are only
    read. A file that can't be read back whole afterwards is an error.
    """
    spark = plan.sparkSession
    wanted = plan.filter(F.col("generation").isNotNull())
    version = [*FILE, "generation", "sha256"]
    missing = wanted.join(restored_files(spark, target).select(*version), version, "left_anti").checkpoint()
    contents = objects.select(F.col("object_key").alias("path"), F.sha2("content", 256).alias("sha256"), "content")
    missing.join(contents, ["path", "sha256"]).select("file", "generation", "sha256", "content", "store") \
        .write.mode("append").partitionBy("store").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(target)
    lost = wanted.join(restored_files(spark, target).select(*version), version, "left_anti").count()
    if lost:
        raise OSError(f"{lost} restored files in {target} can't be read back whole")
    return missing.count()


def restore_backup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Restore every backed-up file; one row per file, with null generation for those that are lost.

    Contents go to ``target``, by default a new folder in the shared work folder. Name the same
    folder again to go on after a stop.
    """
    t = Tables(spark, data_dir)
    plan = restore_plan(t.manifest_entries, t.stored_objects).checkpoint()
    written = restore_files(plan, t.stored_objects, target or f"{work_dir(spark, 'restored')}/files")
    log.info("restored %d files; %d have no whole copy", written, plan.filter(F.col("generation").isNull()).count())
    return plan.select(*FILE, "generation", "size_bytes", "skipped")


RESTORE_BACKUP_SQL = """
WITH c AS (SELECT path, lower(sha256) AS h, regexp_extract(path, '^backup/([^/]+)/([^/]+)/(.+)$', ['store', 'generation', 'file'], 's') AS p
           FROM manifest_entries WHERE regexp_matches(path, '^backup/([^/]+)/([^/]+)/(.+)$', 's')),
j AS (SELECT p.store AS store, p.file AS file, p.generation AS generation, octet_length(encode(o.content)) AS size_bytes
      FROM c LEFT JOIN stored_objects o ON o.object_key = c.path AND sha256(o.content) = c.h),
n AS (SELECT store, file, max(generation) FILTER (WHERE size_bytes IS NOT NULL) AS generation FROM j GROUP BY 1, 2)
SELECT n.store, n.file, n.generation, max(size_bytes) FILTER (WHERE j.generation = n.generation) AS size_bytes,
       count(*) FILTER (WHERE n.generation IS NULL OR j.generation > n.generation) AS skipped
FROM n JOIN j ON j.store = n.store AND j.file = n.file GROUP BY 1, 2, 3
"""
