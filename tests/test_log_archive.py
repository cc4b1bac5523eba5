"""The archive of logs on made-up rows: copies, contradictions, and how often the rows are moved."""

from __future__ import annotations

from chainlog.catalog import LOG_COLUMNS
from chainlog.operators.archive import archived_logs

SCHEMA = "chain_id bigint, address string, topics array<string>, data string, block_number bigint, log_index bigint, transaction_hash string"


def test_logs_are_brought_together_once(spark):
    log = lambda data, index, topics=("a", "b"): (1, "0x1", list(topics), data, 5, index, "0x2")
    rows = [log("0x", 0)] * 3 + [log("0x", 1), log("0x", 1, "ba"), log("0x", 1, "ba"), log("0x", None)]
    archive = archived_logs(spark.createDataFrame(rows, SCHEMA).select(*LOG_COLUMNS))
    found = sorted((r.log_index, r.topics, r.copies, r.contested) for r in archive.collect())
    assert found == [(0, ["a", "b"], 3, False), (1, ["a", "b"], 1, True), (1, ["b", "a"], 2, True)]
    plan = archive._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange") == 1
