"""Session-level helpers: the shared work folder and size-checked broadcasts.

Jobs that write tables (message sinks, quarantine, cursors, streaming
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster; a
machine-local temporary folder is only ever chosen for a local-mode session
that names none.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Upper bound on rows of a configuration or per-chain table that may be
# broadcast to every task. Such tables (watched contracts, cursors, chain
# heads) hold a handful of rows per chain; anything larger takes a shuffle join.
BROADCAST_MAX_ROWS = 100_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs that write tables need a shared folder on a cluster"
        )
    path = tempfile.mkdtemp(prefix="chainlog-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work folder for one run of a job."""
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked and the planner is free to
    pick a shuffle join, so a configuration table that grows unexpectedly
    degrades to a slower plan rather than an executor running out of memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Jobs that run Python on executors (the Keccak pandas UDF, the delivery
    folds) unpickle functions that live in this package. When the package is
    not installed on the cluster nodes, it is zipped once per application into
    the work folder and added with ``addPyFile``, the programmatic form of
    ``--py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_chainlog_shipped", False):
        return
    import chainlog

    package_dir = os.path.dirname(os.path.abspath(chainlog.__file__))
    target = new_run_dir(spark, "pyfiles")
    local = target.removeprefix("file:")
    if "://" in local:
        local = tempfile.mkdtemp(prefix="chainlog-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(local, "chainlog"), "zip", os.path.dirname(package_dir), os.path.basename(package_dir)
    )
    sc.addPyFile(archive)
    sc._chainlog_shipped = True


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh table in the work folder and return that table.

    This cuts lineage like ``checkpoint()`` but computes the frame a single
    time (a reliable RDD checkpoint runs its job twice unless the data is also
    cached), and the table lives on the shared storage named by
    ``spark.checkpoint.dir``, so a lost executor costs no recomputation of
    earlier rounds of an iterative job.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def large_run_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for running these jobs over a large log table.

    Scans are cut into ``target_partition_bytes`` splits; the initial shuffle
    partition count follows the input size and adaptive execution coalesces
    small partitions, splits skewed join partitions and turns joins with a
    small measured side into broadcasts. Streaming state goes to RocksDB so
    large key sets live on local disk of the executors, not on the heap.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    }
