"""Decoding raw logs into typed events, and the quarantine of logs that cannot be decoded.

A log is decoded by one projection: the type comes from a literal map keyed by
topic 0, the caller from the low 20 bytes of topic 1, and each payload column
from a fixed slice of the data text. A log that fails costs only itself; the
first failing check names its reject reason:

foreign_address, no_topics, unknown_signature, missing_caller_topic,
invalid_hex, short_data, missing_metadata.

Decoding is lenient the way an ABI decoder is: surplus topics and data words
are ignored and the padding of the caller word and of the tee type is not
checked. Everything is a built-in expression (no UDF), so decoding fuses with
the scan under whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.functions import hexcols
from chainlog.operators.filters import address_case_range, normalized_address
from chainlog.session import bounded_broadcast

def _type_by_topic0() -> Column:
    return F.create_map(*[x for e in catalog.EVENT_TYPES for x in (F.lit(e.topic0), F.lit(e.name))])


def _words_by_type() -> Column:
    return F.create_map(*[x for e in catalog.EVENT_TYPES for x in (F.lit(e.name), F.lit(e.words))])


def _event_type(topics: Column) -> Column:
    return F.try_element_at(_type_by_topic0(), F.lower(F.get(topics, 0)))


def reject_reason(contract: Column) -> Column:
    """The first reason a log is not decoded for ``contract``; null for an accepted log.

    ``contract`` is the normalised (trimmed, lower-case) address the logs must
    come from, as a literal or a column of a joined configuration table.
    """
    topics = F.col("topics")
    etype = _event_type(topics)
    topic1 = F.lower(F.get(topics, 1))
    data = F.lower(F.col("data"))
    words = F.try_element_at(_words_by_type(), etype)
    return (
        F.when(F.lower(F.col("address")) != contract, F.lit("foreign_address"))
        .when(F.size(topics) == 0, F.lit("no_topics"))
        .when(etype.isNull(), F.lit("unknown_signature"))
        .when(F.size(topics) < 2, F.lit("missing_caller_topic"))
        .when(
            ~F.coalesce(topic1.rlike(hexcols.BYTES32_PATTERN) & data.rlike(hexcols.EVEN_HEX_PATTERN), F.lit(False)),
            F.lit("invalid_hex"),
        )
        .when(F.length(data) - 2 < words * hexcols.WORD_DIGITS, F.lit("short_data"))
        .when(
            F.col("transaction_hash").isNull()
            | F.col("block_number").isNull()
            | F.col("log_index").isNull(),
            F.lit("missing_metadata"),
        )
    )


def _payload_columns(etype: Column, data: Column) -> list[Column]:
    cols = []
    for name in catalog.PAYLOAD_COLUMNS:
        if name == "tee_type":
            value = F.when(
                etype == F.lit("wrap_as_public_handle"), hexcols.low_byte_of_word(data, 2)
            )
            cols.append(value.cast("smallint").alias(name))
            continue
        by_word: dict[int, list[str]] = {}
        for e in catalog.EVENT_TYPES:
            if name in e.fields:
                by_word.setdefault(e.fields.index(name) + 1, []).append(e.name)
        value = None
        for word, types in sorted(by_word.items()):
            cond = etype.isin(*types)
            piece = hexcols.data_word(data, word)
            value = F.when(cond, piece) if value is None else value.when(cond, piece)
        cols.append(value.alias(name))
    return cols


def _decoded_projection(extra: tuple[str, ...] = ()) -> list[Column]:
    etype = _event_type(F.col("topics"))
    data = F.lower(F.col("data"))
    caller = hexcols.address_of_word(F.lower(F.get(F.col("topics"), 1)))
    return [
        *[F.col(c) for c in extra],
        F.col("chain_id"),
        F.col("block_number"),
        F.col("log_index"),
        F.lower(F.col("transaction_hash")).alias("transaction_hash"),
        caller.alias("caller"),
        etype.alias("type"),
        *_payload_columns(etype, data),
    ]


def classify_logs(logs: DataFrame, chain_id: int, contract: str) -> DataFrame:
    """The chain's logs with a ``reason`` column: null when the log decodes."""
    return logs.where(F.col("chain_id") == F.lit(chain_id)).withColumn(
        "reason", reject_reason(normalized_address(contract))
    )


def rejected_logs(logs: DataFrame, chain_id: int, contract: str) -> DataFrame:
    """Every log of the chain that is not decoded, unchanged, with the first reason that applies."""
    return classify_logs(logs, chain_id, contract).where(F.col("reason").isNotNull())


def decode_events(logs: DataFrame, chain_id: int, contract: str) -> DataFrame:
    """Typed events of one contract on one chain; repeated logs give repeated events.

    Only the contract's logs can decode, so the scan is narrowed first with
    the address range every spelling of the contract lies in (a pushed
    filter); the reject rules then decide exactly.
    """
    return (
        classify_logs(logs.where(address_case_range(contract)), chain_id, contract)
        .where(F.col("reason").isNull())
        .select(*_decoded_projection())
    )


def decode_classified(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decode the accepted rows of a frame that already carries ``reason``."""
    return classified.where(F.col("reason").isNull()).select(*_decoded_projection(extra))


def decode_as_far_as_possible(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every row with its ``reason``, ``extra`` columns and the event columns; the last, but for chain and block, mean nothing in a rejected row."""
    return classified.select(*_decoded_projection(("reason", *extra)))


def watched_logs(logs: DataFrame, watched: DataFrame, with_contract: bool = False) -> DataFrame:
    """Logs of any watched contract, with ``reason`` computed against that contract.

    ``watched`` is the watched-contract configuration (chain_id, address and,
    with ``with_contract``, contract_id). It is tiny, so it is broadcast after
    a size check and the join is a map-side hash join: the log table is never
    shuffled for it, whatever the skew between contracts. Without
    ``with_contract`` repeated configuration rows are collapsed so that a log
    is counted once.
    """
    keys = watched.select(
        F.col("chain_id").alias("_w_chain_id"),
        normalized_address(F.col("address")).alias("_w_address"),
        *([F.col("contract_id")] if with_contract else []),
    )
    if not with_contract:
        keys = keys.distinct()
    joined = logs.join(
        bounded_broadcast(keys),
        (logs["chain_id"] == F.col("_w_chain_id")) & (F.lower(logs["address"]) == F.col("_w_address")),
        "inner",
    )
    return joined.withColumn("reason", reject_reason(F.col("_w_address"))).drop(
        "_w_chain_id", "_w_address"
    )


def watched_events(
    logs: DataFrame, watched: DataFrame, with_contract: bool = False, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Typed events of every watched contract (optionally tagged with ``contract_id``).

    ``extra`` names log columns (such as ``ingested_at``) carried in front of the event columns.
    """
    return decode_classified(
        watched_logs(logs, watched, with_contract), (("contract_id",) if with_contract else ()) + extra
    )


def _family(events: DataFrame, types: tuple[str, ...], fields: tuple[str, ...]) -> DataFrame:
    return events.where(F.col("type").isin(*types)).select(
        *catalog.EVENT_KEY_COLUMNS, *fields
    )


def wrap_events(events: DataFrame) -> DataFrame:
    """Public-handle wrapping events: value, tee type and the new handle."""
    return _family(events, ("wrap_as_public_handle",), catalog.BY_NAME["wrap_as_public_handle"].fields)


def arithmetic_events(events: DataFrame) -> DataFrame:
    """Unchecked arithmetic (add, sub, mul, div): operands and result handles."""
    return _family(events, catalog.ARITHMETIC, catalog.BY_NAME["add"].fields)


def safe_arithmetic_events(events: DataFrame) -> DataFrame:
    """Checked arithmetic (safe_add, ...): operands, success flag handle and result."""
    return _family(events, catalog.SAFE_ARITHMETIC, catalog.BY_NAME["safe_add"].fields)


def comparison_events(events: DataFrame) -> DataFrame:
    """Comparisons (eq, ne, ge, gt, le, lt): operands and boolean result handle."""
    return _family(events, catalog.COMPARISON, catalog.BY_NAME["eq"].fields)


def select_events(events: DataFrame) -> DataFrame:
    """Conditional selects: condition, both branches and result handle."""
    return _family(events, ("select",), catalog.BY_NAME["select"].fields)


def transfer_events(events: DataFrame) -> DataFrame:
    """Confidential transfers with balances before and after."""
    return _family(events, ("transfer",), catalog.BY_NAME["transfer"].fields)


def mint_events(events: DataFrame) -> DataFrame:
    """Confidential mints with the receiving balance and total supply before and after."""
    return _family(events, ("mint",), catalog.BY_NAME["mint"].fields)


def burn_events(events: DataFrame) -> DataFrame:
    """Confidential burns with the burning balance and total supply before and after."""
    return _family(events, ("burn",), catalog.BY_NAME["burn"].fields)
