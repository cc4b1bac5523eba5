"""Backfilling raw logs from a chain node (``eth_getLogs``) as a Spark data source.

The block interval is cut into fixed-size ranges (50 blocks by default, the
reader's request size). Each range is one request, and consecutive ranges are
grouped into input partitions, so executors fetch ranges in parallel while
every request stays the size a node accepts. A request that fails is asked
again whole, after growing delays, so that a read rides out an outage of the node
for as long as ``patience_s`` says; then the task fails and Spark's task retry
takes over. A range is never split or partially emitted.

The request filters by contract address and by the 19 catalogued signature
hashes, so the node does the filtering. Replies are typed here: quantities
(``blockNumber``, ``logIndex``) are hex text converted to integers, and hex
text is lower-cased. Logs flagged ``removed`` stay, as in stored logs.

The transport is a function ``(endpoint, request_dict) -> reply_dict``. The
default posts JSON-RPC over HTTP; another one can be named with the
``transport`` option as ``"package.module:function"``, importable on the
executors, for instance to replay recorded replies.

As a stream (``spark.readStream.format("chainlog_node")``) the offset is a
block number: each micro-batch reads from the block after the last committed
one up to the chain head the node reports (``eth_blockNumber``), so it never
asks for blocks past the head and yields nothing while the node has no new
block. The offsets live in the query's checkpoint, so a restarted query
resumes after the last block it committed.
"""

from __future__ import annotations

import importlib
import itertools
import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from chainlog import catalog

T = TypeVar("T")

SOURCE_NAME = "chainlog_node"
DEFAULT_PATIENCE_S = 600.0
LONGEST_DELAY_S = 30.0
RAW_LOG_SCHEMA = (
    "chain_id bigint, address string, topics array<string>, data string, "
    "block_number bigint, log_index bigint, transaction_hash string"
)


def http_transport(endpoint: str, request: dict, timeout_s: float = 30.0) -> dict:
    """POST one JSON-RPC request and return the decoded reply."""
    body = json.dumps(request).encode("utf-8")
    req = urllib.request.Request(endpoint, data=body, headers={"Content-Type": "application/json"})
    with urllib.request.urlopen(req, timeout=timeout_s) as resp:
        return json.loads(resp.read().decode("utf-8"))


def resolve_transport(spec: str | None):
    """The transport named ``module:function``, or HTTP JSON-RPC when none is named."""
    if not spec:
        return http_transport
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def get_logs_request(address: str, start: int, end: int, request_id: int = 1) -> dict:
    """The ``eth_getLogs`` request of one inclusive block range of one contract."""
    return {
        "jsonrpc": "2.0",
        "id": request_id,
        "method": "eth_getLogs",
        "params": [
            {
                "fromBlock": hex(start),
                "toBlock": hex(end),
                "address": address,
                "topics": [list(catalog.TOPIC0_HASHES)],
            }
        ],
    }


def _quantity(v) -> int | None:
    if v is None:
        return None
    if isinstance(v, int):
        return v
    text = str(v).strip().lower()
    if not text.startswith("0x") or len(text) == 2:
        return None
    try:
        value = int(text, 16)
    except ValueError:
        return None
    return value if value < 2**63 else None


def _lower(v):
    return v.lower() if isinstance(v, str) else None


def reply_rows(chain_id: int, reply: dict) -> list[tuple]:
    """Raw log rows of one ``eth_getLogs`` reply; raises on an error reply."""
    if "error" in reply and reply["error"] is not None:
        raise RuntimeError(f"node error: {reply['error']}")
    result = reply.get("result")
    if not isinstance(result, list):
        raise RuntimeError("node reply without a log list")
    rows = []
    for log in result:
        if not isinstance(log.get("topics"), list):
            raise RuntimeError("node reply with a log without topics")
        rows.append(
            (
                chain_id,
                _lower(log.get("address")),
                [_lower(t) for t in log["topics"]],
                _lower(log.get("data")),
                _quantity(log.get("blockNumber")),
                _quantity(log.get("logIndex")),
                _lower(log.get("transactionHash")),
            )
        )
    return rows


def until_answered(ask: Callable[[int], T], patience_s: float, delay_s: float) -> T:
    """The first answer of ``ask(attempt)``, asked again after growing delays while ``patience_s`` lasts."""
    deadline = time.monotonic() + patience_s
    for attempt in itertools.count(1):
        try:
            return ask(attempt)
        except Exception as failure:  # any failure of a request is retried whole
            if time.monotonic() + delay_s > deadline:
                raise RuntimeError(f"the node gave no good answer in {attempt} attempts") from failure
        time.sleep(delay_s)
        delay_s = min(2 * delay_s, LONGEST_DELAY_S)


@dataclass
class BlockSpan(InputPartition):
    """Consecutive blocks, ends included, that one task fetches range by range."""

    start: int
    end: int


class NodeLogReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoint = options.get("endpoint", "")
        self.address = options["address"].strip().lower()
        self.chain_id = int(options["chain_id"])
        self.start = int(options["start"])
        self.end = int(options["end"])
        self.batch_blocks = int(options.get("batch_blocks", catalog.DEFAULT_BATCH_BLOCKS))
        self.ranges_per_partition = int(options.get("ranges_per_partition", 100))
        self.patience_s = float(options.get("patience_s", DEFAULT_PATIENCE_S))
        self.delay_s = float(options.get("retry_delay_ms", 250)) / 1000.0
        self.transport = options.get("transport")
        if self.batch_blocks < 1:
            raise ValueError("batch_blocks must be at least 1")

    def partitions(self):
        blocks = self.batch_blocks * max(1, self.ranges_per_partition)
        return [BlockSpan(s, min(s + blocks - 1, self.end)) for s in range(self.start, self.end + 1, blocks)]

    def read(self, partition: BlockSpan) -> Iterator[tuple]:
        transport = resolve_transport(self.transport)
        for start in range(partition.start, partition.end + 1, self.batch_blocks):
            end = min(start + self.batch_blocks - 1, partition.end)

            def ask(attempt: int) -> list[tuple]:
                request = get_logs_request(self.address, start, end, attempt)
                return reply_rows(self.chain_id, transport(self.endpoint, request))

            yield from until_answered(ask, self.patience_s, self.delay_s)


def block_number_request(request_id: int = 1) -> dict:
    """The ``eth_blockNumber`` request (the node's latest block)."""
    return {"jsonrpc": "2.0", "id": request_id, "method": "eth_blockNumber", "params": []}


def chain_head(transport, endpoint: str, patience_s: float, delay_s: float) -> int:
    """The node's latest block number, asked for like a range."""

    def ask(attempt: int) -> int:
        reply = transport(endpoint, block_number_request(attempt))
        head = _quantity(reply.get("result"))
        if head is None:
            raise RuntimeError(f"unreadable block number: {reply}")
        return head

    return until_answered(ask, patience_s, delay_s)


class NodeLogStreamReader(DataSourceStreamReader):
    """Micro-batches of whole block ranges, from the block after the last offset up to the head."""

    def __init__(self, options: dict):
        self.batch = NodeLogReader({**options, "end": options.get("start", "0")})
        self.first_block = int(options["start"])

    def initialOffset(self) -> dict:
        return {"block": self.first_block - 1}

    def latestOffset(self) -> dict:
        transport = resolve_transport(self.batch.transport)
        head = chain_head(transport, self.batch.endpoint, self.batch.patience_s, self.batch.delay_s)
        return {"block": max(head, self.first_block - 1)}

    def partitions(self, start: dict, end: dict):
        self.batch.start = int(start["block"]) + 1
        self.batch.end = int(end["block"])
        if self.batch.start > self.batch.end:
            return []
        return self.batch.partitions()

    def read(self, partition: BlockSpan) -> Iterator[tuple]:
        return self.batch.read(partition)

    def commit(self, end: dict) -> None:
        return None


class NodeLogSource(DataSource):
    """``spark.read.format("chainlog_node")``: raw logs of one contract over a block interval.

    As a stream it follows the chain head from the ``start`` block on.
    """

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return RAW_LOG_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return NodeLogReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return NodeLogStreamReader(self.options)


def fetch_logs(
    spark: SparkSession,
    endpoint: str,
    contract: str,
    start: int,
    end: int,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    batch_blocks: int = catalog.DEFAULT_BATCH_BLOCKS,
    transport: str | None = None,
    patience_s: float = DEFAULT_PATIENCE_S,
    retry_delay_ms: int = 250,
    ranges_per_partition: int = 100,
) -> DataFrame:
    """Raw logs of ``contract`` in blocks ``start..end`` fetched from a node, one request per range."""
    from chainlog.session import ship_package

    ship_package(spark)
    spark.dataSource.register(NodeLogSource)
    reader = (
        spark.read.format(SOURCE_NAME)
        .option("endpoint", endpoint)
        .option("address", contract)
        .option("chain_id", chain_id)
        .option("start", start)
        .option("end", end)
        .option("batch_blocks", batch_blocks)
        .option("patience_s", patience_s)
        .option("retry_delay_ms", retry_delay_ms)
        .option("ranges_per_partition", ranges_per_partition)
    )
    if transport:
        reader = reader.option("transport", transport)
    return reader.load()


def follow_node_logs(
    spark: SparkSession,
    endpoint: str,
    contract: str,
    start: int,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    batch_blocks: int = catalog.DEFAULT_BATCH_BLOCKS,
    transport: str | None = None,
    patience_s: float = DEFAULT_PATIENCE_S,
    retry_delay_ms: int = 250,
    ranges_per_partition: int = 100,
) -> DataFrame:
    """A stream of the raw logs of ``contract`` from block ``start`` on, following the chain head."""
    from chainlog.session import ship_package

    ship_package(spark)
    spark.dataSource.register(NodeLogSource)
    reader = (
        spark.readStream.format(SOURCE_NAME)
        .option("endpoint", endpoint)
        .option("address", contract)
        .option("chain_id", chain_id)
        .option("start", start)
        .option("batch_blocks", batch_blocks)
        .option("patience_s", patience_s)
        .option("retry_delay_ms", retry_delay_ms)
        .option("ranges_per_partition", ranges_per_partition)
    )
    if transport:
        reader = reader.option("transport", transport)
    return reader.load()
