"""The chain-node source, batch and stream, against a made-up node (tests/fake_node.py)."""

from __future__ import annotations

from collections import Counter

import pytest

from chainlog.sources.node import fetch_logs, follow_node_logs
from fake_node import CONTRACT, expected_rows

TRANSPORT = "tests.fake_node:transport"


def _rows(rows) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


def test_fetch_whole_ranges_with_retries(spark, tmp_path):
    (tmp_path / "head").write_text("1299")
    df = fetch_logs(spark, f"fake:{tmp_path}", CONTRACT, 1000, 1234, chain_id=7, transport=TRANSPORT,
                    retry_delay_ms=1, ranges_per_partition=2)
    assert df.rdd.getNumPartitions() == 3
    assert _rows(df.collect()) == _rows(expected_rows(7, 1000, 1234))


def test_fetch_fails_when_patience_ends(spark, tmp_path):
    (tmp_path / "head").write_text("1299")
    df = fetch_logs(spark, f"fake:{tmp_path}", CONTRACT, 1100, 1149, transport=TRANSPORT, patience_s=0,
                    retry_delay_ms=1)
    with pytest.raises(Exception):
        df.collect()


def test_stream_follows_the_head_and_resumes(spark, tmp_path):
    node, out, ck = tmp_path / "node", str(tmp_path / "out"), str(tmp_path / "ck")
    node.mkdir()
    for head in (1049, 1049, 1180):
        (node / "head").write_text(str(head))
        stream = follow_node_logs(spark, f"fake:{node}", CONTRACT, 1000, chain_id=7, transport=TRANSPORT,
                                  retry_delay_ms=1)
        q = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
        q = q.trigger(availableNow=True).start()
        q.awaitTermination()
        assert q.exception() is None
        got = spark.read.parquet(out).collect()
        assert _rows(got) == _rows(expected_rows(7, 1000, head))
