"""Named jobs over a deployment folder: loading raw node responses and archiving logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlog.catalog import LOG_COLUMNS
from chainlog.operators import archive
from chainlog.session import new_run_dir
from chainlog.sources import replies, rpc_json
from chainlog.sources.logs import normalize_logs
from chainlog.sources.tables import read_table, write_version


def backfill_rpc_json(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw logs loaded from the stored node responses, written with their quarantine."""
    out = new_run_dir(spark, "rpc-backfill")
    return rpc_json.backfill_rpc_json(read_table(spark, folder, "rpc_log_json"), out, f"{out}/quarantine")


def rpc_backfill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per node response: lines read, quarantined, removed, repeated and the block span."""
    return rpc_json.rpc_backfill_report(rpc_json.parse_lines(read_table(spark, folder, "rpc_log_json")))


def fetch_logs(
    spark: SparkSession, folder: str, chain_id: int | None = None, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Raw logs of a block interval from the recorded node replies, each range from its earliest good reply."""
    return replies.fetch_logs(read_table(spark, folder, "node_replies"), chain_id, start, end)


def build_log_archive(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Write the archive of all stored, backfilled and fetched logs, each once, and the quarantine beside it.

    Both are versioned tables below ``workspace``; a run writes whole new
    versions, so running it again leaves their content as it is.
    """
    workspace = workspace or new_run_dir(spark, "log-archive")
    lines = rpc_json.parse_lines(read_table(spark, folder, "rpc_log_json"))
    logs = (
        normalize_logs(read_table(spark, folder, "chain_logs"))
        .union(rpc_json.readable_logs(lines).select(*LOG_COLUMNS))
        .union(fetch_logs(spark, folder))
    )
    write_version(archive.quarantined(logs, rpc_json.quarantined_lines(lines)), f"{workspace}/quarantine")
    return write_version(archive.archived_logs(logs), f"{workspace}/archive")
