"""Loading raw node responses (one JSON log object per line) into the typed raw log table.

Each line is parsed once into Spark's VARIANT type with ``try_parse_json``
(unreadable text gives null instead of failing the job), its shape is checked
with ``schema_of_variant``, and fields are read with typed ``try_variant_get``.
Quantities such as ``blockNumber`` arrive as hex text (``"0x3bf9bc"``) and are
converted in the JVM. Lines that are not a JSON object with a string
``address``, a string ``data`` and an array of string ``topics`` go to
quarantine with a reason; every other line becomes one raw log, even when it
repeats an earlier line or is flagged ``removed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlog.functions.hexcols import hex_quantity, lower_topics

RAW_LOG_COLUMNS = (
    "line_id",
    "chain_id",
    "address",
    "topics",
    "data",
    "block_number",
    "log_index",
    "transaction_hash",
)


def _kind(log: Column, path: str) -> Column:
    """The type of a field of a JSON value, as ``schema_of_variant`` names it; empty when there is none."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(log, path, "variant")), F.lit(""))


def log_problem(log: Column) -> Column:
    """Why a parsed JSON value is not a log object; null when it is one."""
    topics_are_text = F.forall(
        F.try_variant_get(log, "$.topics", "array<variant>"), lambda t: F.schema_of_variant(t) == "STRING"
    )
    return (
        F.when(~_kind(log, "$").startswith("OBJECT"), F.lit("not_an_object"))
        .when(_kind(log, "$.address") != "STRING", F.lit("bad_address"))
        .when(~F.coalesce(topics_are_text, F.lit(False)), F.lit("bad_topics"))
        .when(_kind(log, "$.data") != "STRING", F.lit("bad_data"))
    )


def log_fields(log: Column) -> list[Column]:
    """The typed raw-log columns of a parsed log object, hex in lower case."""
    text = lambda name: F.try_variant_get(log, f"$.{name}", "string")
    return [
        F.lower(text("address")).alias("address"),
        lower_topics(F.try_variant_get(log, "$.topics", "array<string>")).alias("topics"),
        F.lower(text("data")).alias("data"),
        hex_quantity(text("blockNumber")).alias("block_number"),
        hex_quantity(text("logIndex")).alias("log_index"),
        F.lower(text("transactionHash")).alias("transaction_hash"),
    ]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a quarantine ``reason`` (null when readable)."""
    log = F.col("_v")
    removed = (_kind(log, "$.removed") == "BOOLEAN") & F.try_variant_get(log, "$.removed", "boolean")
    return lines.withColumn("_v", F.try_parse_json("log_json")).select(
        "line_id",
        "response_id",
        "chain_id",
        "fetched_at",
        "log_json",
        F.when(log.isNull(), F.lit("invalid_json")).otherwise(log_problem(log)).alias("reason"),
        *log_fields(log),
        F.coalesce(removed, F.lit(False)).alias("removed"),
    )


def readable_logs(parsed: DataFrame) -> DataFrame:
    """The typed raw logs of readable lines."""
    return parsed.where(F.col("reason").isNull()).select(*RAW_LOG_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Unreadable lines with their reason and original text."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "response_id", "chain_id", "reason", "log_json"
    )


def backfill_rpc_json(lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed raw log table and the quarantine table; return the written logs.

    Parsing runs once: the parsed lines are written to a staging table from
    which both outputs are selected, so the JSON is never parsed twice and a
    re-read of the result does not depend on recomputation.
    """
    spark = lines.sparkSession
    staging = f"{output_path}/_staging"
    parse_lines(lines).write.mode("overwrite").parquet(staging)
    parsed = spark.read.parquet(staging)
    readable_logs(parsed).write.mode("overwrite").parquet(f"{output_path}/logs")
    quarantined_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(f"{output_path}/logs")


def rpc_backfill_report(parsed: DataFrame) -> DataFrame:
    """Per node response: lines, quarantined, removed, repeated lines, parsed block span, first fetch."""
    ok = F.col("reason").isNull()
    return parsed.groupBy("response_id").agg(
        F.max("chain_id").alias("chain_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~ok, F.lit(1))).alias("quarantined"),
        F.count(F.when(ok & F.col("removed"), F.lit(1))).alias("removed"),
        (F.count(F.lit(1)) - F.count_distinct("log_json")).alias("repeated"),
        F.min(F.when(ok, F.col("block_number"))).alias("min_block"),
        F.max(F.when(ok, F.col("block_number"))).alias("max_block"),
        F.min("fetched_at").alias("fetched_at"),
    )
