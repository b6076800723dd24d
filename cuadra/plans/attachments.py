"""Uploaded files and backups: are the stored objects whole, and what did a trial leave?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.sources.tables import Tables

ATTACHMENTS = "attachments/"
BACKUPS = "backup/"
MANIFEST_NAME = "/MANIFEST.txt"


def manifest_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every backup file hashed again and compared with the manifest of its backup.

    Contents are hashed where they are read; only paths and hashes are shuffled.
    """
    t = Tables(spark, data_dir)
    listed = t.manifest_entries.select("path", F.lower("sha256").alias("listed_sha256"))
    key = F.col("object_key")
    actual = t.stored_objects.filter(key.startswith(BACKUPS) & ~key.endswith(MANIFEST_NAME)) \
        .select(key.alias("path"), F.sha2("content", 256).alias("actual_sha256"))
    status = F.when(F.col("actual_sha256").isNull(), "missing").when(F.col("listed_sha256").isNull(), "extra") \
        .when(F.col("actual_sha256") == F.col("listed_sha256"), "ok").otherwise("changed")
    return listed.join(actual, "path", "full").select("path", status.alias("status"), "actual_sha256")


MANIFEST_VERIFY_SQL = """
WITH a AS (SELECT object_key AS path, sha256(content) AS h FROM stored_objects
           WHERE starts_with(object_key, 'backup/') AND NOT ends_with(object_key, '/MANIFEST.txt'))
SELECT coalesce(a.path, m.path) AS path,
       CASE WHEN a.path IS NULL THEN 'missing' WHEN m.path IS NULL THEN 'extra'
            WHEN h = lower(sha256) THEN 'ok' ELSE 'changed' END AS status, h AS actual_sha256
FROM a FULL JOIN manifest_entries m ON m.path = a.path
"""


def _stored_as(storage_key: str) -> Column:
    return F.concat(F.lit(ATTACHMENTS), storage_key)


def checksum_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded size and checksum of each attachment against the object that is stored."""
    t = Tables(spark, data_dir)
    stored = t.stored_objects.filter(F.col("object_key").startswith(ATTACHMENTS)) \
        .select("object_key", F.octet_length("content").alias("bytes"), F.sha2("content", 256).alias("sha256"))
    named = t.attachments.select("storage_key", "size_bytes", "checksum", _stored_as("storage_key").alias("object_key"))
    return named.join(stored, "object_key", "left").select(
        "storage_key", F.col("bytes").isNotNull().alias("found"), (F.col("size_bytes") == F.col("bytes")).alias("size_ok"),
        (F.lower("checksum") == F.col("sha256")).alias("checksum_ok"))


CHECKSUM_VERIFY_SQL = """
SELECT storage_key, object_key IS NOT NULL AS found, size_bytes = strlen(content) AS size_ok,
       lower(checksum) = sha256(content) AS checksum_ok
FROM attachments LEFT JOIN stored_objects ON object_key = 'attachments/' || storage_key
"""


def attachment_purge(spark: SparkSession, data_dir: str, account: str = "upload-trial", number_prefix: str = "70001",
                     confirmed_target: str | None = None) -> DataFrame:
    """Attachments left by an upload trial: those of its account or of its sales, oldest first.

    Nothing is changed unless ``confirmed_target`` names a new folder: the attachment table
    is then written there without the listed rows. Stored objects stay in any case.
    """
    t = Tables(spark, data_dir)
    sales = t.erp_sales.select(F.col("id").alias("sale_id"), "number")
    left = t.attachments.join(sales, "sale_id", "left") \
        .filter((F.col("uploaded_by") == account) | F.col("number").startswith(number_prefix))
    if confirmed_target is not None:
        t.attachments.join(left.select("storage_key"), "storage_key", "left_anti") \
            .select(*t.attachments.columns).write.parquet(confirmed_target)
    return left.select("storage_key", _stored_as("storage_key").alias("object_key"),
                       F.coalesce("number", F.lit("-")).alias("owner"), "filename", "size_bytes", "created_at") \
        .orderBy("created_at", "storage_key")


ATTACHMENT_PURGE_SQL = """
SELECT storage_key, 'attachments/' || storage_key AS object_key, coalesce(number, '-') AS owner,
       filename, size_bytes, created_at
FROM attachments LEFT JOIN erp_sales ON id = sale_id
WHERE uploaded_by = 'upload-trial' OR starts_with(number, '70001')
"""
