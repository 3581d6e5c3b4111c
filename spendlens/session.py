"""Session helpers: UTC time, adaptive execution, and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Every report works on UTC calendar days.
UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "spendlens",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session configured for the billing jobs.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time; the session time zone is pinned to UTC. On a
    cluster, set ``shuffle_partitions`` high (for example a few times the
    total core count) and let adaptive execution coalesce them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # In local mode the driver JVM runs every task, so this is the memory knob.
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so dates and day boundaries are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder, so that tests can run.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="spendlens-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run's output."""
    return f"{work_dir(spark)}/spendlens/{name}/{uuid.uuid4().hex}"


# Spark's setting to remove a query's shuffle files as soon as the query has ended.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(spark: SparkSession, df, name: str, path: str | None = None):
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    This cuts the lineage: later jobs read the compressed columnar table, and
    a lost executor recomputes from it rather than from the source. The shuffle
    files behind the table are then no longer needed and go at once. ``path``
    names the table's folder for callers that remove it afterwards.
    """
    path = path or new_output_dir(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (for example a batch's staging table).

    Only for paths made by ``new_output_dir`` in the same run; never for a path
    that came from a caller, a setting or the data.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(jvm_path, True)
