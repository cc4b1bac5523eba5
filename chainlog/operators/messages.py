"""Rendering transaction records as wire messages: JSON payload, routing subject, message id.

The payload is compact JSON with camelCase keys. Each event carries its log
index, caller and type, then only the fields of its own type: the record's
payload columns are null outside the type's fields and ``to_json`` leaves null
fields out, so one expression renders all 19 shapes in declared key order.

The message id is Keccak-256 of ``"{chain_id}:{transaction_hash}"``. It depends
on nothing else, so a transaction published twice (a replay, a retry after a
restart) carries the same id and the stream can drop the repeat.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlog import catalog
from chainlog.functions.keccak import keccak256_series
from chainlog.session import ship_package


@F.pandas_udf(T.StringType())
def keccak256_text(texts: pd.Series) -> pd.Series:
    """Keccak-256 of each UTF-8 text as '0x' + 64 lower-case hex digits (Arrow-batched)."""
    return keccak256_series(texts)


def message_id_of(chain_id: Column, transaction_hash: Column) -> Column:
    """The idempotency key of a transaction message."""
    return keccak256_text(F.concat(chain_id.cast("string"), F.lit(":"), F.lower(transaction_hash)))


def subject_of(prefix: str, transaction_hash: Column) -> Column:
    """Routing subject: the prefix as given, a dot, the lower-case transaction hash."""
    return F.concat(F.lit(prefix), F.lit("."), F.lower(transaction_hash))


def _event_json_struct(e: Column) -> Column:
    return F.struct(
        e["log_index"].alias("logIndex"),
        e["caller"].alias("caller"),
        e["type"].alias("type"),
        *[e[c].alias(catalog.JSON_KEYS[c]) for c in catalog.PAYLOAD_COLUMNS],
    )


def payload_of(transactions: DataFrame) -> Column:
    """The JSON document of each record (nulls omitted, keys in wire order)."""
    doc = F.struct(
        F.col("chain_id").alias("chainId"),
        F.col("caller").alias("caller"),
        F.col("block_number").alias("blockNumber"),
        F.col("transaction_hash").alias("transactionHash"),
        F.transform("events", _event_json_struct).alias("events"),
    )
    return F.to_json(doc, {"ignoreNullFields": "true"})


def encode_messages(transactions: DataFrame) -> DataFrame:
    """One compact JSON payload per transaction record."""
    return transactions.select("chain_id", "transaction_hash", payload_of(transactions).alias("payload"))


def message_subjects(transactions: DataFrame, prefix: str = catalog.DEFAULT_SUBJECT_PREFIX) -> DataFrame:
    """The routing subject of each transaction message."""
    return transactions.select(
        "chain_id", "transaction_hash", subject_of(prefix, F.col("transaction_hash")).alias("subject")
    )


def message_ids(transactions: DataFrame) -> DataFrame:
    """The idempotency key of each transaction message.

    Keys are made distinct before hashing, so the Python step sees each
    (chain, hash) once however the input repeats it.
    """
    ship_package(transactions.sparkSession)
    keys = transactions.select("chain_id", "transaction_hash").distinct()
    return keys.select(
        "chain_id",
        "transaction_hash",
        message_id_of(F.col("chain_id"), F.col("transaction_hash")).alias("message_id"),
    )


def to_messages(transactions: DataFrame, prefix: str = catalog.DEFAULT_SUBJECT_PREFIX) -> DataFrame:
    """Full envelopes: header, subject, id and payload of each transaction record."""
    ship_package(transactions.sparkSession)
    return transactions.select(
        "chain_id",
        "block_number",
        "first_log_index",
        "transaction_hash",
        subject_of(prefix, F.col("transaction_hash")).alias("subject"),
        message_id_of(F.col("chain_id"), F.col("transaction_hash")).alias("message_id"),
        payload_of(transactions).alias("payload"),
    )


# Schema of a payload as read back: every field any event type may carry.
_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("logIndex", T.LongType()),
        T.StructField("caller", T.StringType()),
        T.StructField("type", T.StringType()),
        *[
            T.StructField(catalog.JSON_KEYS[c], T.ShortType() if c == "tee_type" else T.StringType())
            for c in catalog.PAYLOAD_COLUMNS
        ],
    ]
)
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("chainId", T.LongType()),
        T.StructField("caller", T.StringType()),
        T.StructField("blockNumber", T.LongType()),
        T.StructField("transactionHash", T.StringType()),
        T.StructField("events", T.ArrayType(_EVENT_SCHEMA)),
    ]
)


def _payload_fault(doc: Column) -> Column:
    """Why a parsed payload is no transaction record; null for a good one."""
    events = doc["events"]
    lacks = lambda e, keys: reduce(or_, [e[k].isNull() for k in keys])
    fields = {t.fields: [o.name for o in catalog.EVENT_TYPES if o.fields == t.fields] for t in catalog.EVENT_TYPES}
    lacks_own = lambda e: reduce(
        or_, [e["type"].isin(names) & lacks(e, [catalog.JSON_KEYS[f] for f in own]) for own, names in fields.items()]
    )
    return (
        F.when(doc.isNull() | lacks(doc, PAYLOAD_SCHEMA.names), F.lit("unreadable"))
        .when((F.size(events) == 0) | F.exists(events, lambda e: e.isNull() | lacks(e, ["logIndex", "caller", "type"])), F.lit("missing_field"))
        .when(F.exists(events, lambda e: ~e["type"].isin(*catalog.BY_NAME)), F.lit("unknown_type"))
        .when(F.exists(events, lacks_own), F.lit("missing_field"))
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The messages that :func:`decode_messages` leaves out, with the ``reason``.

    ``unreadable``: no JSON document with a whole header; ``unknown_type``: an
    event of no known type; ``missing_field``: no event, or one without a field of its type.
    """
    reason = _payload_fault(F.from_json(F.col("payload"), PAYLOAD_SCHEMA))
    return messages.withColumn("reason", reason).where(F.col("reason").isNotNull())


def decode_messages(messages: DataFrame) -> DataFrame:
    """Read payloads back into transaction records (the inverse of :func:`encode_messages`).

    ``first_log_index`` is not on the wire; it is restored from the first
    event. Payloads that hold no whole record are left to :func:`rejected_messages`.
    """
    parsed = messages.select(F.from_json(F.col("payload"), PAYLOAD_SCHEMA).alias("doc"))
    parsed = parsed.where(_payload_fault(F.col("doc")).isNull())
    return parsed.select(
        F.col("doc.chainId").alias("chain_id"),
        F.col("doc.transactionHash").alias("transaction_hash"),
        F.col("doc.blockNumber").alias("block_number"),
        F.col("doc.events")[0]["logIndex"].alias("first_log_index"),
        F.col("doc.caller").alias("caller"),
        F.transform(
            "doc.events",
            lambda e: F.struct(
                e["logIndex"].alias("log_index"),
                e["caller"].alias("caller"),
                e["type"].alias("type"),
                *[e[catalog.JSON_KEYS[c]].alias(c) for c in catalog.PAYLOAD_COLUMNS],
            ),
        ).alias("events"),
    )


def payload_size_stats(messages: DataFrame) -> DataFrame:
    """Per chain: message count, total/min/max/mean UTF-8 payload bytes, and the largest message.

    The largest message is found with ``max_by`` over (size, -hash order), a
    constant-state aggregate, so no per-chain sort or window runs.
    """
    sized = messages.select(
        "chain_id", "transaction_hash", F.octet_length("payload").cast("bigint").alias("bytes")
    )
    return sized.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("bytes").alias("total_bytes"),
        F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.avg("bytes").alias("avg_bytes"),
        F.min(F.struct((-F.col("bytes")).alias("neg"), F.col("transaction_hash").alias("h")))["h"].alias(
            "largest_transaction"
        ),
    )
