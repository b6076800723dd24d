"""Session settings the jobs assume, and the shared work folder for written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime join
# strategy, partition coalescing, skew-join splitting) and Arrow for pandas functions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream state (per document, per series) grows with the keys; RocksDB keeps it on
    # local disk with changelog checkpoints instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Session for command-line runs and tests; on a cluster pass the cluster's own."""
    builder = SparkSession.builder.master(master).appName("cuadra")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        set_checkpoint_root(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir() or None


def set_checkpoint_root(spark: SparkSession, path: str) -> None:
    """Name a checkpoint folder; only for sessions that have none (local runs, tests)."""
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Written tables, stream checkpoints and sinks live here so that every executor
    (and a restarted driver) sees them; a machine-local temporary folder would not
    survive the loss of that machine.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables")
    path = f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run pandas functions pickle them by reference to this package, so the
    workers need it: it is zipped into the shared work folder and added with
    ``addPyFile``, which Spark then copies to every executor (what ``--py-files`` does
    at submit time). A shared folder on a Hadoop file system is written through
    Spark's own Hadoop client.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import cuadra
    pkg_dir = os.path.dirname(os.path.abspath(cuadra.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    zpath = f"{work_dir(spark, 'pyfiles')}/cuadra.zip"
    if "://" not in zpath or zpath.startswith("file:"):
        zpath = zpath.replace("file:", "", 1)
        with open(zpath, "wb") as out:
            out.write(buf.getvalue())
    else:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(zpath)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        out = fs.create(hpath, True)
        out.write(bytearray(buf.getvalue()))
        out.close()
    spark.sparkContext.addPyFile(zpath)
    _SHIPPED.add(app)
