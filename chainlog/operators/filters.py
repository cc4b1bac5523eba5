"""Row filters over raw log tables: contract, signature, block range, complete metadata.

Each keeps the input's columns and rows unchanged (repeats included) and only
drops rows, so they compose with every other operator and with streams.
Comparisons on ``chain_id`` and ``block_number`` are plain column predicates and
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlog.catalog import TOPIC0_HASHES


def normalized_address(address: str | Column) -> Column:
    """A configured contract address as compared against logs: trimmed, lower case."""
    if isinstance(address, Column):
        return F.lower(F.btrim(address, F.lit(" \t\n\x0b\x0c\r")))
    return F.lit(address.strip().lower())


def address_case_range(address: str, column: str = "address") -> Column:
    """A predicate the scan can evaluate that every letter-case spelling of ``address`` satisfies.

    Upper-case letters sort before lower-case ones and digits are the same in
    both, so all spellings of a hex address lie between its all-upper and its
    all-lower form. The range reaches the Parquet reader as pushed filters and
    lets it skip row groups whose address statistics fall outside; the exact,
    case-folded comparison still decides.
    """
    norm = address.strip().lower()
    return F.col(column).between(F.lit(norm.upper()), F.lit(norm))


def filter_contract(logs: DataFrame, chain_id: int, address: str) -> DataFrame:
    """Logs emitted by one contract on one chain; hex case does not matter."""
    return logs.where(
        (F.col("chain_id") == F.lit(chain_id))
        & address_case_range(address)
        & (F.lower(F.col("address")) == normalized_address(address))
    )


def first_topic_is_catalogued() -> Column:
    """True when topic 0, ignoring case, is one of the 19 catalog signature hashes."""
    return (F.size("topics") > 0) & F.lower(F.get(F.col("topics"), 0)).isin(*TOPIC0_HASHES)


def filter_signatures(logs: DataFrame) -> DataFrame:
    """Logs whose first topic is a catalog signature hash; logs without topics are dropped."""
    return logs.where(first_topic_is_catalogued())


def filter_block_range(logs: DataFrame, start: int, end: int) -> DataFrame:
    """Logs with ``start <= block_number <= end``; empty when ``start > end``."""
    return logs.where(F.col("block_number").between(F.lit(start), F.lit(end)))


def drop_incomplete(logs: DataFrame) -> DataFrame:
    """Logs that carry a transaction hash, a block number and a log index."""
    return logs.where(
        F.col("transaction_hash").isNotNull()
        & F.col("block_number").isNotNull()
        & F.col("log_index").isNotNull()
    )
