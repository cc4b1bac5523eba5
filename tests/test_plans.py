"""Physical plans: what is pushed into the scan, how many shuffles, where Python runs."""

from __future__ import annotations

import re

import pytest

from chainlog import catalog
from chainlog.operators import decode, messages, transactions
from chainlog.operators.publish import sent_before
from chainlog.plans import ingest
from chainlog.plans import transactions as plans
from chainlog.plans.config import default_contract
from chainlog.session import materialize
from chainlog.sources.tables import read_table


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    """Print whole pushed-filter lists in plans (they are cut at 100 characters by default)."""
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


def _python(plan: str) -> int:
    return len(re.findall(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan))


def test_decoding_is_one_pushed_down_scan_without_python(spark, sf_small):
    logs = read_table(spark, sf_small, "chain_logs")
    plan = _plan(decode.decode_events(logs, catalog.DEFAULT_CHAIN_ID, default_contract(spark, sf_small)))
    assert _exchanges(plan) == 0
    assert _python(plan) == 0
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(chain_id,421614\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(address,0X", plan)
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_logs_to_payloads_take_one_shuffle(spark, sf_small):
    logs = read_table(spark, sf_small, "chain_logs")
    events = decode.decode_events(logs, catalog.DEFAULT_CHAIN_ID, default_contract(spark, sf_small))
    plan = _plan(messages.encode_messages(transactions.group_transactions(events)))
    assert _exchanges(plan) == 1
    assert _python(plan) == 0


def test_python_runs_only_for_the_message_id(spark, sf_small):
    logs = read_table(spark, sf_small, "chain_logs")
    events = decode.decode_events(logs, catalog.DEFAULT_CHAIN_ID, default_contract(spark, sf_small))
    plan = _plan(messages.to_messages(transactions.group_transactions(events)))
    assert _python(plan) == 1
    assert "keccak256_text" in plan


@pytest.mark.parametrize("job", [plans.order_events, plans.flatten_events, plans.type_transitions])
def test_positions_are_ranked_over_events_decoded_once(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "chain_logs" not in plan and "topics" not in plan


def test_publication_order_takes_one_decode_and_few_shuffles(spark, sf_small, monkeypatch):
    written = []
    monkeypatch.setattr("chainlog.functions.ranking.materialize", lambda df, name: written.append(_plan(df)) or materialize(df, name))
    written.append(_plan(plans.order_transactions(spark, sf_small)))
    assert sum(p.count("chain_logs.parquet") for p in written) == 1
    assert sum(map(_exchanges, written)) <= 2  # a third one sums up the partitions


def test_the_replay_check_reads_no_stored_payload(spark, sf_small, tmp_path):
    sink = str(tmp_path / "messages")
    assert ingest.publish_new_messages(spark, sf_small, sink=sink).count()
    plan = _plan(sent_before(spark, sink, 0, 10**9))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan)[1]
    assert sorted(c.split(":")[0] for c in read.split(",")) == ["block_number", "chain_id", "payload_digest", "transaction_hash"]
    assert "GreaterThanOrEqual(block_number,0)" in plan
