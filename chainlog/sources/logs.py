"""The normalised raw log table.

Stored logs keep hex text as the node or an older loader wrote it, in any
letter case. Normalising lower-cases every hex column (address, each topic,
data, transaction hash) so that equality, grouping and hashing see one
spelling. Nothing is validated or dropped here; that is the decoder's job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog.catalog import LOG_COLUMNS
from chainlog.functions.hexcols import lower_hex, lower_topics


def normalize_logs(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``raw_logs`` columns with lower-case hex; ``keep`` names extra columns to carry along."""
    return logs.select(
        F.col("chain_id"),
        lower_hex("address").alias("address"),
        lower_topics("topics").alias("topics"),
        lower_hex("data").alias("data"),
        F.col("block_number"),
        F.col("log_index"),
        lower_hex("transaction_hash").alias("transaction_hash"),
        *[F.col(c) for c in keep],
    )


__all__ = ["normalize_logs", "load_logs", "LOG_COLUMNS"]


def load_logs(spark, path: str, fmt: str = "parquet", chain_id: int | None = None) -> DataFrame:
    """Stored logs from Parquet or from JSON lines, as the normalised raw log table.

    ``parquet`` expects the raw-log columns. ``json`` expects one node log
    object per line (``address``, ``topics``, ``data``, ``blockNumber``,
    ``logIndex``, ``transactionHash``, quantities as hex text); ``chain_id``
    must then be given, since the objects do not carry it. JSON lines that
    cannot be read are left out here; :func:`chainlog.sources.rpc_json.parse_lines`
    reports them with a reason.
    """
    if fmt == "parquet":
        return normalize_logs(spark.read.parquet(path))
    if fmt != "json":
        raise ValueError(f"unsupported log format: {fmt}")
    if chain_id is None:
        raise ValueError("JSON logs need the chain id they were read from")
    from chainlog.sources.rpc_json import parse_lines

    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(None).cast("bigint").alias("response_id"),
        F.lit(chain_id).cast("bigint").alias("chain_id"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.col("value").alias("log_json"),
    )
    parsed = parse_lines(lines)
    return parsed.where(F.col("reason").isNull()).select(*LOG_COLUMNS)
