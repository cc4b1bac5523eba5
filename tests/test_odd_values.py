"""Values at the edge of what the jobs accept; all rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.operators.cursor import chain_lag
from chainlog.operators.decode import rejected_logs
from chainlog.operators.filters import normalized_address
from chainlog.plans.delivery import commit_cursor
from chainlog.sources.cursors import read_cursors
from chainlog.streaming.delivery import dedup_batch

ADDRESS = "0x" + "ab" * 20


def test_unknown_head_has_no_lag(spark):
    cursors = spark.createDataFrame([(7, 100)], "chain_id bigint, last_block bigint")
    heads = spark.createDataFrame([], "chain_id bigint, head_block bigint, observed_at timestamp")
    logs = spark.createDataFrame([], "chain_id bigint, block_number bigint")
    assert tuple(chain_lag(cursors, heads, logs).first()) == (7, None, 100, None, None)


def test_null_caller_and_trailing_newline_are_invalid_hex(spark):
    event = next(e for e in catalog.EVENT_TYPES if e.words == 3)
    data, caller = "0x" + "00" * 96, "0x" + "00" * 32
    rows = [(1, ADDRESS, [event.topic0, t], d, 1, 1, "0x01") for t, d in ((None, data), (caller, data + "\n"), (caller, data))]
    schema = "chain_id bigint, address string, topics array<string>, data string, block_number bigint, log_index bigint, transaction_hash string"
    assert [r["reason"] for r in rejected_logs(spark.createDataFrame(rows, schema), 1, ADDRESS).collect()] == ["invalid_hex"] * 2


def test_addresses_lose_all_surrounding_white_space(spark):
    table = spark.createDataFrame([("\t " + ADDRESS.upper() + " \n",)], "a string")
    assert table.select(normalized_address(F.col("a"))).first()[0] == ADDRESS


def test_large_ids_pass_the_stream_unaltered(spark, tmp_path):
    schema = "attempt_id bigint, chain_id bigint, transaction_hash string, block_number bigint, first_log_index bigint, published_at timestamp"
    large = 2**53 + 3
    for batch in range(2):
        sent = dt.datetime(2026, 1, 1, 12, 5 * batch)
        rows = spark.createDataFrame([(large + batch, 1, f"0x{batch}", large, 0, sent)], schema)
        dedup_batch(rows, batch, str(tmp_path / "sink"), str(tmp_path / "state"))
    got = spark.read.parquet(str(tmp_path / "sink")).select("attempt_id", "block_number").collect()
    assert sorted(map(tuple, got)) == [(large, large), (large + 1, large)]


def test_moved_cursors_are_committed(spark, sf_small, tmp_path):
    new = {r["chain_id"]: r["last_block"] for r in commit_cursor(spark, sf_small, str(tmp_path)).where("moved").collect()}
    stored = read_cursors(spark, str(tmp_path))
    assert new and new.items() <= {r["chain_id"]: r["last_block"] for r in stored.collect()}.items()
