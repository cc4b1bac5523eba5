"""Stored tables read as unbounded streams.

A table is a Parquet file or a folder of Parquet files. The file stream source
watches the table's path and hands new files to micro-batches in the order they
appear, recording which files each batch took in the query's checkpoint. A restarted query therefore
resumes after the last committed batch, with no file read twice or skipped.
The schema is fixed from the files already present, so no inference runs per
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    schema=None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet table at ``path`` (a file or a folder of files).

    ``max_files_per_trigger`` bounds the files one micro-batch takes, which is
    how a long backlog is cut into batches of predictable size.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # The source takes a plain path for a folder; a pattern, here one that only this name fits, may also be a file.
    return reader.option("basePath", folder or ".").parquet(f"{folder or '.'}/{{{name}}}")


def stored_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stored table ``name`` of a deployment folder, as a stream."""
    single = f"{folder.rstrip('/')}/{name}.parquet"
    return table_stream(spark, single, max_files_per_trigger)
