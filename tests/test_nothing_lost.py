"""Runs and streams that stop, repeat or overlap neither lose rows nor add them twice; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.operators import delivery
from chainlog.operators.decode import classify_logs, decode_events
from chainlog.operators.messages import decode_messages, encode_messages, rejected_messages
from chainlog.operators.transactions import event_positions, group_transactions, order_transactions
from chainlog.plans.ingest import ingest_block_range
from chainlog.sources.cursors import read_cursors
from chainlog.sources.tables import commit_version, latest_committed
from chainlog.streaming import ingest as stream_ingest
from chainlog.streaming.logs import follow_batch, followed_logs

CHAIN = 5
ADDRESS = "0x" + "ab" * 20
LOGS = (
    "chain_id bigint, address string, topics array<string>, data string, block_number bigint, "
    "log_index bigint, transaction_hash string, ingested_at timestamp"
)


def _log(block, index=0, good=True):
    event = catalog.BY_NAME["add"]
    data = "0x" + "00" * 32 * (event.words if good else 1)
    return (CHAIN, ADDRESS, [event.topic0, "0x" + "00" * 32], data, block, index, f"0x{block or 0:064x}", dt.datetime(2026, 1, 1))


def test_logs_past_the_head_wait_for_it(spark, tmp_path):
    work = str(tmp_path / "work")
    heads = lambda block: spark.createDataFrame([(CHAIN, block)], "chain_id bigint, head_block bigint")
    blocks = lambda head: sorted(r["block_number"] for r in followed_logs(spark, work, heads(head)).collect())
    assert blocks(15) == []
    first = spark.createDataFrame([_log(10), _log(10), _log(20), _log(None)], LOGS)
    follow_batch(first, 0, lambda: heads(15), work)
    assert blocks(15) == [10, 10]
    assert blocks(20) == [10, 10, 20]
    for _ in range(2):  # a finished batch that runs again changes nothing
        follow_batch(spark.createDataFrame([_log(22), _log(30)], LOGS), 1, lambda: heads(25), work)
        assert blocks(25) == [10, 10, 20, 22]


def test_waiting_logs_are_written_once_and_read_when_their_blocks_come(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("chainlog.streaming.logs.SPAN_BLOCKS", 10)
    work = str(tmp_path / "work")
    heads = lambda *rows: spark.createDataFrame(list(rows), "chain_id bigint, head_block bigint")
    other = [(CHAIN + 1, *_log(b)[1:]) for b in (3, 40)]
    files = lambda: {str(f): f.stat().st_mtime_ns for f in (tmp_path / "work" / "waiting").rglob("*.parquet")}
    follow_batch(spark.createDataFrame([_log(b) for b in (1, 15, 15, 95)] + other, LOGS), 0, lambda: heads((CHAIN, 9)), work)
    waiting = files()
    assert waiting
    nothing = spark.createDataFrame([], LOGS)
    follow_batch(nothing, 1, lambda: heads((CHAIN, 20)), work)
    follow_batch(spark.createDataFrame([_log(18)], LOGS), 2, lambda: heads((CHAIN, 12)), work)  # a node that lags
    follow_batch(nothing, 3, lambda: heads((CHAIN, 20), (CHAIN + 1, 5)), work)
    assert files() == waiting
    got = followed_logs(spark, work, heads((CHAIN, 95), (CHAIN + 1, 5))).select("chain_id", "block_number").collect()
    assert sorted(map(tuple, got)) == [(CHAIN, b) for b in (1, 15, 15, 18, 95)] + [(CHAIN + 1, 3)]


def test_a_batch_that_died_is_split_the_same_way_again(spark, tmp_path, monkeypatch):
    work = str(tmp_path / "work")
    heads = lambda block: spark.createDataFrame([(CHAIN, block)], "chain_id bigint, head_block bigint")
    batch = spark.createDataFrame([_log(10), _log(20), _log(30)], LOGS)

    def fail(spark, table, version):
        if table.endswith("/batches"):
            raise OSError("storage is away")
        commit_version(spark, table, version)

    with monkeypatch.context() as broken:
        broken.setattr("chainlog.streaming.logs.commit_version", fail)
        with pytest.raises(OSError):
            follow_batch(batch, 0, lambda: heads(15), work)
    assert followed_logs(spark, work, heads(99)).isEmpty()
    follow_batch(batch, 0, lambda: heads(25), work)  # the head has moved since
    follow_batch(spark.createDataFrame([], LOGS), 1, lambda: heads(25), work)
    assert sorted(r["block_number"] for r in followed_logs(spark, work, heads(25)).collect()) == [10, 20]


def test_repeated_and_overlapping_runs_add_nothing_twice(spark, tmp_path):
    work = str(tmp_path / "work")
    logs = spark.createDataFrame(
        [_log(10), _log(60), _log(70, good=False), _log(70, good=False), _log(None), _log(120), _log(400)], LOGS
    )
    run = lambda start, end: ingest_block_range(logs, work, CHAIN, ADDRESS, start, end).count()
    cursor = lambda: read_cursors(spark, work).where(F.col("chain_id") == CHAIN).first()["last_block"]
    assert [run(0, 99), run(0, 99), run(50, 149)] == [2, 0, 1]
    ranges = spark.read.parquet(f"{work}/ranges").select("start_block", "tx_count").collect()
    assert sorted(map(tuple, ranges)) == [(0, 1), (50, 1), (100, 1)]
    rejected = spark.read.parquet(f"{work}/quarantine").select("block_number", "reason").collect()
    assert sorted(map(tuple, rejected), key=str) == [(70, "short_data")] * 2 + [(None, "missing_metadata")]
    assert cursor() == 149
    run(450, 499)  # block 400 has not been read
    assert cursor() == 149
    run(150, 499)
    assert cursor() == 499


def test_stream_of_rejects_moves_the_cursor_and_leaves_an_empty_sink(spark, tmp_path):
    work = str(tmp_path / "work")
    rejects = spark.createDataFrame([_log(70, good=False), _log(None)], LOGS)
    stream_ingest.write_changes(stream_ingest.transaction_events(classify_logs(rejects, CHAIN, ADDRESS)), 0, work, "p")
    assert stream_ingest.current_messages(spark, work).collect() == []
    assert read_cursors(spark, work).first()["last_block"] == 70


def test_huge_log_indexes_and_blocks_keep_their_order(spark):
    logs = spark.createDataFrame([_log(11), _log(10, 2**31), _log(10, 5), _log(2**60)], LOGS)
    events = decode_events(logs, CHAIN, ADDRESS)
    placed = order_transactions(group_transactions(events)).orderBy("chain_position").collect()
    assert [(r["block_number"], r["chain_position"]) for r in placed] == [(10, 1), (11, 2), (2**60, 3)]
    same = events.withColumn("transaction_hash", F.lit("0x01"))
    got = event_positions(same).orderBy("event_position").select("block_number", "log_index").collect()
    assert list(map(tuple, got)) == [(10, 5), (10, 2**31), (11, 0), (2**60, 0)]


def test_payloads_without_a_whole_record_are_rejected_with_a_reason(spark):
    records = group_transactions(decode_events(spark.createDataFrame([_log(10)], LOGS), CHAIN, ADDRESS))
    good = encode_messages(records).first()["payload"]
    bad = {
        "not json": "unreadable",
        None: "unreadable",
        "{}": "unreadable",
        good.replace('"add"', '"power"'): "unknown_type",
        good.replace('"result"', '"outcome"'): "missing_field",
        good[: good.index("[")] + "[]}": "missing_field",
    }
    messages = spark.createDataFrame([(p,) for p in [good, *bad]], "payload string")
    assert {r["payload"]: r["reason"] for r in rejected_messages(messages).collect()} == bad
    assert decode_messages(messages).collect() == records.select(*decode_messages(messages).columns).collect()


def test_latest_version_skips_unfinished_ones(spark, tmp_path):
    for version, finished in ((1, True), (2, True), (3, False)):
        folder = tmp_path / f"v={version:09d}"
        folder.mkdir()
        if finished:
            (folder / "_COMMITTED").touch()
    assert [latest_committed(spark, str(tmp_path), below) for below in (None, 4, 2, 1)] == [2, 2, 1, None]


def test_delivery_state_takes_in_every_attempt_once(spark, tmp_path):
    state = str(tmp_path / "state")
    at = lambda day: dt.datetime(2026, 1, day, 23, 59)
    sends = lambda *rows: spark.createDataFrame(
        [(k, CHAIN, h, 10, 0, at(day)) for k, h, day in rows],
        "attempt_id bigint, chain_id bigint, transaction_hash string, block_number bigint, first_log_index bigint, published_at timestamp",
    )
    acks = lambda *rows: spark.createDataFrame(
        [(k, CHAIN, h, k, at(day)) for k, h, day in rows],
        "ack_id bigint, chain_id bigint, transaction_hash string, stream_seq bigint, acked_at timestamp",
    )
    merge = lambda a, b: {
        r["transaction_hash"]: (r["attempts"], r["ack_count"]) for r in delivery.merge_delivery_state(state, a, b).collect()
    }
    assert merge(sends((1, "a", 1), (2, "b", 2)), acks((1, "c", 2))) == {"a": (1, 0), "b": (1, 0)}
    for _ in range(2):
        got = merge(sends((2, "b", 2), (3, "b", 2), (4, "c", 3)), acks((1, "c", 2), (2, "a", 3)))
        assert got == {"a": (1, 1), "b": (2, 0), "c": (1, 1)}
    assert merge(sends((1, "a", 1)), acks()) == got
