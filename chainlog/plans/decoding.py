"""Named jobs over a deployment folder: filtering, decoding and the typed event tables.

Each job takes a session and the folder holding the stored tables and returns a
DataFrame; chain and contract default to the deployment's first watched
contract on the default chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlog import catalog
from chainlog.operators import decode, filters
from chainlog.plans.config import default_contract
from chainlog.sources.logs import normalize_logs
from chainlog.sources.tables import read_table


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chain_logs")


def decoded_events(
    spark: SparkSession,
    folder: str,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    contract: str | None = None,
) -> DataFrame:
    """Typed events of one contract on one chain."""
    contract = contract or default_contract(spark, folder)
    return decode.decode_events(_logs(spark, folder), chain_id, contract)


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored logs as the normalised raw log table (lower-case hex, typed columns)."""
    return normalize_logs(_logs(spark, folder))


def filter_contract(
    spark: SparkSession, folder: str, chain_id: int = catalog.DEFAULT_CHAIN_ID, contract: str | None = None
) -> DataFrame:
    """Logs of one contract on one chain, unchanged."""
    return filters.filter_contract(_logs(spark, folder), chain_id, contract or default_contract(spark, folder))


def filter_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Logs whose topic 0 is a catalog signature hash, all chains."""
    return filters.filter_signatures(_logs(spark, folder))


def filter_block_range(
    spark: SparkSession, folder: str, start: int = 98_100_000, end: int = 98_400_000
) -> DataFrame:
    """Logs inside an inclusive block range, all chains."""
    return filters.filter_block_range(_logs(spark, folder), start, end)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Logs with hash, block and log index present."""
    return filters.drop_incomplete(_logs(spark, folder))


def rejected_logs(
    spark: SparkSession, folder: str, chain_id: int = catalog.DEFAULT_CHAIN_ID, contract: str | None = None
) -> DataFrame:
    """Quarantine rows: every log of the chain that does not decode, with its reason."""
    contract = contract or default_contract(spark, folder)
    return decode.rejected_logs(_logs(spark, folder), chain_id, contract)


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events of the default contract."""
    return decoded_events(spark, folder)


def wrap_events(spark: SparkSession, folder: str) -> DataFrame:
    """Public-handle wrapping events of the default contract: value, tee type and handle."""
    return decode.wrap_events(decoded_events(spark, folder))


def arithmetic_events(spark: SparkSession, folder: str) -> DataFrame:
    """Unchecked arithmetic events (add, sub, mul, div) of the default contract."""
    return decode.arithmetic_events(decoded_events(spark, folder))


def safe_arithmetic_events(spark: SparkSession, folder: str) -> DataFrame:
    """Checked arithmetic events of the default contract, with their success handle."""
    return decode.safe_arithmetic_events(decoded_events(spark, folder))


def comparison_events(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison events (eq, ne, ge, gt, le, lt) of the default contract."""
    return decode.comparison_events(decoded_events(spark, folder))


def select_events(spark: SparkSession, folder: str) -> DataFrame:
    """Conditional select events of the default contract."""
    return decode.select_events(decoded_events(spark, folder))


def transfer_events(spark: SparkSession, folder: str) -> DataFrame:
    """Confidential transfer events of the default contract."""
    return decode.transfer_events(decoded_events(spark, folder))


def mint_events(spark: SparkSession, folder: str) -> DataFrame:
    """Confidential mint events of the default contract."""
    return decode.mint_events(decoded_events(spark, folder))


def burn_events(spark: SparkSession, folder: str) -> DataFrame:
    """Confidential burn events of the default contract."""
    return decode.burn_events(decoded_events(spark, folder))


def watched_events(
    spark: SparkSession, folder: str, with_contract: bool = False, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Typed events of every watched contract."""
    return decode.watched_events(
        _logs(spark, folder), read_table(spark, folder, "watched_contracts"), with_contract, extra
    )
