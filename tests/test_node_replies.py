"""Recorded node answers: which count, and following them over restarts. All replies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from chainlog.sources.replies import fetch_logs, read_replies
from chainlog.sources.tables import latest_committed, version_path
from chainlog.streaming.replies import follow_batch, followed_node_logs

SCHEMA = (
    "reply_id bigint, chain_id bigint, from_block bigint, to_block bigint, attempt bigint, status bigint, "
    "received_at timestamp, body string"
)


def log(block, index=0, **changes):
    fields = {"address": "0xAB", "topics": ["0x01"], "data": "0x", "blockNumber": block and hex(block), "logIndex": hex(index)}
    return {k: v for k, v in (fields | {"transactionHash": "0xFE"} | changes).items() if v != "absent"}


def result(*logs):
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": list(logs)})


def replies(spark, *rows):
    """Rows of (reply_id, from_block, to_block, status, body); answers arrive in the order of their ids."""
    at = dt.datetime(2026, 1, 1)
    full = [(n, 1, a, b, 1, status, at + dt.timedelta(seconds=n), body) for n, a, b, status, body in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.mark.parametrize(
    ("status", "body", "good"),
    [
        (200, result(), True),
        (200, result(log(5), log(None, logIndex="absent")), True),
        (200, '{"error": null, "result": []}', True),
        (200, result(log(5), log(5, topics="absent")), False),
        (200, result(log(5), None), False),
        (200, result(log(5))[:-3], False),
        (200, '{"result": null}', False),
        (200, '{"error": {"code": 1}, "result": []}', False),
        (200, "", False),
        (200, None, False),
        (503, result(), False),
        (None, result(), False),
    ],
)
def test_an_answer_counts_only_as_a_whole(spark, status, body, good):
    row = read_replies(replies(spark, (1, 1, 50, status, body))).first()
    assert row.good is good and (row.logs is not None) is good


def test_fetched_range_comes_from_its_earliest_good_reply(spark):
    table = replies(
        spark,
        (1, 1, 50, 503, None),
        (2, 1, 50, 200, result(log(7, 1), log(7, 1), log(None))),
        (3, 1, 50, 200, result(log(7, 1), log(8))),
        (4, 51, 60, 200, result(log(55))),
    )
    assert sorted((r.block_number or 0, r.log_index) for r in fetch_logs(table).collect()) == [(0, 0), (7, 1), (7, 1), (55, 0)]
    assert [r.block_number for r in fetch_logs(table, 1, 51, 60).collect()] == [55]
    assert fetch_logs(table, chain_id=2).isEmpty()


def test_following_waits_for_answers_and_for_the_head(spark, tmp_path):
    workspace = str(tmp_path / "follow")
    starts = spark.createDataFrame([(1, 1)], "chain_id bigint, start_block bigint")
    head = lambda block: spark.createDataFrame([(1, block)], "chain_id bigint, head_block bigint")
    batches = [
        # 11 to 20 is not answered yet, so 25 waits although it was read.
        replies(spark, (1, 1, 10, 200, result(log(5), log(5))), (2, 11, 20, 503, None), (3, 21, 30, 200, result(log(25)))),
        replies(spark, (4, 1, 10, 200, result(log(5), log(6)))),
        # The later answer for 21 to 30 adds nothing; 28 lies past the head of 27.
        replies(spark, (5, 11, 20, 200, result(log(12))), (6, 21, 30, 200, result(log(25), log(28), log(22))), (7, 31, 40, 200, result(log(31)))),
    ]
    blocks = lambda known: sorted(r.block_number for r in followed_node_logs(spark, workspace, head(known)).collect())
    seen = []
    for n, batch in enumerate(batches):
        follow_batch(batch, n, starts, lambda: head(27), workspace)
        follow_batch(batch, n, starts, lambda: head(27), workspace)  # replayed after a restart
        seen.append(blocks(27))
    assert seen == [[5, 5], [5, 5], [5, 5, 12, 25]]
    assert blocks(40) == [5, 5, 12, 25, 31]
    state = version_path(f"{workspace}/state", latest_committed(spark, f"{workspace}/state"))
    assert [tuple(r) for r in spark.read.parquet(f"{state}/positions").collect()] == [(1, 27)]


def test_a_chain_without_a_head_has_no_rows(spark, tmp_path):
    workspace = str(tmp_path / "headless")
    starts = spark.createDataFrame([(1, 1)], "chain_id bigint, start_block bigint")
    no_heads = spark.createDataFrame([], "chain_id bigint, head_block bigint")
    follow_batch(replies(spark, (1, 1, 10, 200, result(log(5)))), 0, starts, lambda: no_heads, workspace)
    assert followed_node_logs(spark, workspace, no_heads).isEmpty()
