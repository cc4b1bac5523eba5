"""Loading the stored tables of an indexer deployment from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "chain_logs",
    "rpc_log_json",
    "node_replies",
    "publish_attempts",
    "delivery_acks",
    "block_ranges",
    "reader_cursors",
    "chain_heads",
    "watched_contracts",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``{folder}/{name}.parquet``.

    Parquet keeps the schema, so no inference pass runs, and projections and
    filters applied later reach the scan (column pruning, pushed predicates).
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any filesystem Spark can reach."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` that have a sub-folder ``column=value`` in ``path``; none if the folder is missing."""
    fs, p = _fs_path(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return [n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")]


COMMIT_MARKER = "_COMMITTED"


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the committed versions of a versioned table folder (``v=N`` sub-folders).

    A version counts only once its commit marker exists, so a run that died
    while writing leaves no visible trace and its number is reused.
    """
    fs, p = _fs_path(spark, table_path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/" + COMMIT_MARKER)):
            out.append(int(name[2:]))
    return sorted(out)


def is_committed(spark: SparkSession, table_path: str, version: int) -> bool:
    """Whether a version of a versioned table was written in full."""
    return path_exists(spark, f"{version_path(table_path, version)}/{COMMIT_MARKER}")


def latest_committed(spark: SparkSession, table_path: str, below: int | None = None) -> int | None:
    """The highest committed version, if any; with ``below``, the highest one under it.

    A stream writes version after version, so the one just under ``below`` is
    looked for first and the folder is listed only when it is missing.
    """
    if below is not None and is_committed(spark, table_path, below - 1):
        return below - 1
    fs, p = _fs_path(spark, table_path)
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    found = sorted((int(n[2:]) for n in names if n.startswith("v=")), reverse=True)
    return next((v for v in found if (below is None or v < below) and is_committed(spark, table_path, v)), None)


def version_path(table_path: str, version: int) -> str:
    """The folder of one version of a versioned table."""
    return f"{table_path.rstrip('/')}/v={version:09d}"


def commit_version(spark: SparkSession, table_path: str, version: int) -> None:
    """Mark a fully written version as committed (the last step of a write)."""
    fs, p = _fs_path(spark, version_path(table_path, version) + "/" + COMMIT_MARKER)
    fs.create(p, True).close()


def write_version(table: DataFrame, table_path: str) -> DataFrame:
    """Write ``table`` as the next version of a versioned table and commit it; earlier versions stay."""
    spark = table.sparkSession
    version = (latest_committed(spark, table_path) or 0) + 1
    table.write.mode("overwrite").option("compression", "zstd").parquet(version_path(table_path, version))
    commit_version(spark, table_path, version)
    return spark.read.parquet(version_path(table_path, version))
