"""Spark session construction and shared settings."""

from __future__ import annotations

import atexit
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "wattlens", extra: dict | None = None) -> SparkSession:
    """A session tuned for the jobs in this package.

    Adaptive execution is on so that small dimension tables (deny lists,
    vocabularies, moment tables) are broadcast only once their real size is
    known, skewed shuffle partitions are split, and tiny shuffles coalesced.
    """
    # Python workers import this package by name (pandas UDFs, grouped
    # fits).  Locally they inherit the environment of the JVM started here;
    # on a cluster ship the package with --py-files or as an installed wheel.
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if package_root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([package_root] + [p for p in paths if p])
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Executors write intermediate tables there, so on a cluster it must be
    set to storage that every machine reaches.  Only a session that runs in
    one process may leave it unset; it then gets a fresh local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="wattlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def job_folder(spark: SparkSession, kind: str) -> str:
    """A path for one new folder of a job in the shared folder; its name is never reused."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return it read back.

    Jobs that scan an expensive intermediate many times (model frames,
    ranked splits) materialise it once.  Later passes read only the columns
    they need and never replay the plan, also after an executor is lost.
    The files are deleted when the Python process ends.
    """
    spark = df.sparkSession
    path = job_folder(spark, "table")
    df.write.parquet(path)
    _remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    def remove():
        if spark.sparkContext._jsc is not None:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    atexit.register(remove)
