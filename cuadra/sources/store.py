"""Tables replaced as a whole: each write goes to a new version folder, and readers
follow a log of published versions, which gets a row only after the new version is
validated. A failed or rejected write leaves readers on the previous version.

Without a table format on the classpath this is the smallest safe scheme: Parquet folders
per version plus a one-row file per publication. Spark writes and reads all of it, so the
table can be in any store that Spark can write to. Old versions stay until whoever runs the
store removes their folders; readers need the newest published one only.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.latest import pick_per_key

PUBLICATIONS = "at long, version string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.published = f"{self.root}/_published"

    def current_version(self) -> str | None:
        try:
            log = self.spark.read.schema(PUBLICATIONS).parquet(self.published)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return log.agg(F.max_by("version", "at")).first()[0]

    def path_of(self, version: str) -> str:
        return f"{self.root}/{version}"

    def read(self) -> DataFrame | None:
        """The published version (resolved once, so a reader never mixes versions)."""
        v = self.current_version()
        return self.spark.read.parquet(self.path_of(v)) if v else None

    def columns(self) -> list[str] | None:
        df = self.read()
        return df.columns if df is not None else None

    def write_version(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, unpublished version; returns its name."""
        version = f"v-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path_of(version))
        return version

    def publish(self, version: str) -> None:
        """Point readers at ``version``."""
        self.spark.createDataFrame([(time.time_ns(), version)], PUBLICATIONS).coalesce(1) \
            .write.mode("append").parquet(self.published)


class ChangeLog:
    """The newest row per key of a table that grows by a folder of changed rows per batch.

    ``compact`` folds all batches so far into one row per key, in a new version of a
    ``VersionedTable``. Readers take the published version and the batches after it, so a
    compaction neither disturbs them nor waits for them, and reading costs the number of keys.
    A batch that is replayed rewrites its own folder; with ``before``, reading and compacting
    leave out that batch and later ones, so a replay finds what the first attempt found.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str]):
        self.spark, self.key = spark, key
        self.batches = f"{root.rstrip('/')}/batches"
        self.folded = VersionedTable(spark, f"{root.rstrip('/')}/folded")

    def append(self, changed: DataFrame, batch: int) -> DataFrame:
        """Write the changed rows of a batch; returns them as written."""
        path = f"{self.batches}/batch={batch}"
        changed.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(changed.schema).parquet(path)

    def newest(self, before: int | None = None) -> DataFrame:
        """The newest row of every key, with the ``batch`` that wrote it."""
        rows, folded = self.spark.read.parquet(self.batches), self.folded.read()
        if before is not None:
            rows = rows.filter(F.col("batch") < before)
        if folded is not None:
            last = folded.agg(F.max("batch")).first()[0]
            rows = folded.unionByName(rows if last is None else rows.filter(F.col("batch") > last))
        return pick_per_key(rows, self.key, ["batch"])

    def compact(self, before: int | None = None) -> None:
        self.folded.publish(self.folded.write_version(self.newest(before)))
