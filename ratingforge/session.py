"""Session construction and the few session-level settings the jobs rely on."""

from __future__ import annotations

import gc
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "ratingforge.work.dir"

#: Bytes that a task reads of a shuffle when a table is materialised. A row of ratings takes about 16.
PART_BYTES = 16 << 20


def build_session(app_name: str = "ratingforge", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Session time zone UTC (epoch seconds and months are read in UTC), adaptive
    execution with skew-join splitting (one movie holds a large share of all
    ratings), Arrow for the pandas paths, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoints of iterative jobs are removed once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Lets the JVM linear algebra (ALS normal equations) use SIMD vector operations.
        "spark.driver.extraJavaOptions": "--add-modules=jdk.incubator.vector",
        "spark.executor.extraJavaOptions": "--add-modules=jdk.incubator.vector",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; the jobs never invent a
    machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and return it with a short plan.

    Used by iterative jobs (k-core pruning, alternating bias passes) so a lost
    executor recomputes one pass, not the whole history.

    Parts are kept small: hash tables of ids and numbers need many times the bytes of their
    compressed rows, both in the tasks that write a part and in those that read it later.
    The shuffle files that led to the rows are removed, since nothing reads them again.
    """
    spark, name = df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    checkpoint_dir(spark)
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
    with setting(spark, name, str(min(size, PART_BYTES))), freed_shuffles(spark):
        # Whether shuffle files are removed is settled when a table is made, so it is made anew here.
        return df.select("*").checkpoint(eager=True)


def free_checkpoints(spark: SparkSession) -> None:
    """Let Spark remove the checkpoints of tables that are no longer used.

    Spark learns of them when garbage is collected, which may take very long if memory is plentiful.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def shared_path(spark: SparkSession, name: str) -> str:
    """A path inside the shared work area, the same in every call.

    The work area is ``ratingforge.work.dir`` when set, else a subfolder of the
    checkpoint folder.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = os.path.join(checkpoint_dir(spark).replace("file:", "", 1), "ratingforge-work")
    return os.path.join(base, name)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for a job that writes files, inside the shared work area.

    Each call returns a new, not yet existing path.
    """
    return shared_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller got from ``work_dir`` and needs no more."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Within it, the session has another value of one setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def freed_shuffles(spark: SparkSession):
    """Within it, Spark removes the shuffle files of each job when that ends."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
