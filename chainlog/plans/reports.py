"""Named jobs over a deployment folder: activity, data-quality and configuration reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlog import catalog
from chainlog.operators import decode, reports
from chainlog.plans.config import default_contract
from chainlog.plans.decoding import watched_events
from chainlog.sources.tables import read_table


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chain_logs")


def _watched(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watched_contracts")


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected logs per chain, watched contract and reason, with their share of the contract's logs."""
    classified = decode.watched_logs(_logs(spark, folder), _watched(spark, folder), with_contract=True)
    return reports.reject_summary(classified)


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events, transactions and distinct callers per chain, watched contract and event type."""
    return reports.event_type_counts(watched_events(spark, folder, with_contract=True))


def caller_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per caller: events, transactions, types used, first and last block and most frequent type."""
    return reports.caller_activity(watched_events(spark, folder))


def top_callers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k busiest callers per chain by events, with their share of the chain's events."""
    return reports.top_callers(watched_events(spark, folder), k)


def block_activity(
    spark: SparkSession, folder: str, chain_id: int = catalog.DEFAULT_CHAIN_ID, contract: str | None = None
) -> DataFrame:
    """Per block of the default contract: logs, accepted events, rejects, transactions, largest one."""
    contract = contract or default_contract(spark, folder)
    classified = decode.classify_logs(_logs(spark, folder), chain_id, contract)
    return reports.block_activity(classified.where("reason IS NULL OR reason != 'foreign_address'"))


def repeated_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Logs stored more than once after case folding, with copy count and ingestion span."""
    return reports.repeated_logs(_logs(spark, folder))


def split_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose events span two or more blocks; the message uses the lowest."""
    return reports.split_transactions(watched_events(spark, folder))


def cross_chain_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction hashes seen on two or more chains, with their log count."""
    return reports.cross_chain_hashes(_logs(spark, folder))


def contract_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched contract and UTC day: logs, events, rejects, transactions and callers."""
    classified = decode.watched_logs(_logs(spark, folder), _watched(spark, folder), with_contract=True)
    return reports.contract_daily_activity(classified)


def late_log_report(spark: SparkSession, folder: str, late_after_seconds: int = 600) -> DataFrame:
    """Logs stored long after the first log of their block, per chain and UTC hour."""
    return reports.late_log_report(_logs(spark, folder), late_after_seconds)


def normalize_watched_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """The watched-contract configuration, normalised, with the first problem of each invalid row."""
    return reports.normalize_watched_contracts(_watched(spark, folder))
