"""Run parameters resolved from a deployment's configuration tables.

Only tiny configuration rows (one watched contract, one cursor, one head) are
looked up on the driver; log and message tables never are.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.sources.tables import read_table


def watched_contract(spark: SparkSession, folder: str, contract_id: int = catalog.DEFAULT_CONTRACT_ID):
    """(chain_id, normalised address, start_block) of one watched contract."""
    row = (
        read_table(spark, folder, "watched_contracts")
        .where(F.col("contract_id") == F.lit(contract_id))
        .select("chain_id", "address", "start_block")
        .first()
    )
    if row is None:
        raise ValueError(f"no watched contract with id {contract_id}")
    return row.chain_id, row.address.strip().lower(), row.start_block


def default_contract(spark: SparkSession, folder: str) -> str:
    """The normalised address of the default watched contract."""
    return watched_contract(spark, folder)[1]


def latest_head(spark: SparkSession, folder: str, chain_id: int) -> int | None:
    """The chain head of the latest observation (ties: the higher head), or None."""
    row = (
        read_table(spark, folder, "chain_heads")
        .where(F.col("chain_id") == F.lit(chain_id))
        .agg(F.max(F.struct("observed_at", "head_block")).alias("h"))
        .first()
    )
    return None if row is None or row.h is None else row.h.head_block


def validated_contract(spark: SparkSession, folder: str, contract: str | None = None) -> str:
    """The contract a run ingests, after checking the whole watched-contract configuration.

    A run refuses to start when any watched contract is invalid (malformed or
    zero address, no start block, the same address twice on a chain).
    """
    from chainlog.operators.reports import normalize_watched_contracts, require_valid_contracts

    require_valid_contracts(normalize_watched_contracts(read_table(spark, folder, "watched_contracts")))
    return contract or default_contract(spark, folder)
