"""Session settings and shared storage locations.

Jobs never pick a machine-local folder.  Lineage is cut with ``checkpoint()``
into the folder the cluster names in ``spark.checkpoint.dir``; tables a job
writes go under ``blotter.output.dir`` (a session setting), falling back to a
``blotter`` folder in the session's warehouse directory.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "blotter.output.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "blotter",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the session names none (a local session) a folder below the
    warehouse directory is used.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return configured or posixpath.join(_warehouse(spark), "_checkpoints")


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes into the shared checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables written by jobs: ``blotter.output.dir`` or the warehouse."""
    base = spark.conf.get(OUTPUT_DIR_KEY, None) or posixpath.join(_warehouse(spark), "blotter")
    return posixpath.join(base, *parts)


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint location of a streaming query, inside the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "streams", name)


# Table files of a few megabytes unfold to a million rows and more.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """What runs inside reads and groups its rows in many small tasks.

    For groupings with nearly as many groups as rows: the memory of a task then doesn't
    grow with the table.
    """
    before = {key: spark.conf.get(key) for key in SMALL_TASKS}
    try:
        for key, value in SMALL_TASKS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def single_threaded_workers(spark: SparkSession) -> None:
    """Python workers run numpy with one BLAS thread each.

    Spark already runs one task per core; letting every task's BLAS start a
    thread per core as well oversubscribes the machine.
    """
    env = spark.sparkContext.environment
    for key in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        env.setdefault(key, "1")


_written: list[str] = []


def remove_intermediates(spark: SparkSession) -> None:
    """Delete the tables that ``materialize`` has written in this process.

    Call it once the results are stored: frames that still read such a table fail
    afterwards.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    while _written:
        path = hadoop_path(_written.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()``, and the table read back carries
    statistics from its files instead of its origin plan's estimates, which
    matters for iterative jobs whose plans join their previous round.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    _written.append(path)
    return spark.read.schema(df.schema).parquet(path)
