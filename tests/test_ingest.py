"""Whole runs: publishing, batch ingest and start-up ingest, against DuckDB with Keccak-256 registered.

DuckDB has no Keccak-256, so the library's NumPy implementation (checked
against known vectors elsewhere) is registered as a DuckDB function.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.functions.keccak import keccak256_hex
from chainlog.plans import duckdb_sql as sql
from chainlog.plans import delivery, ingest, streams
from chainlog.sources.cursors import read_cursors
from chainlog.sources.tables import committed_versions, read_table, version_path
from chainlog.streaming import node_ingest
from chainlog.streaming.replies import positions
from chainlog.streaming.sources import table_stream
from compare import assert_same_rows, duck_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root, duck_views):
    path = str(data_root / request.param)
    con = duck_views(path)
    con.create_function("keccak256", lambda t: keccak256_hex([t])[0], ["VARCHAR"], "VARCHAR")
    return path, con


def test_publish_messages(spark, folder, tmp_path):
    path, con = folder
    sink = str(tmp_path / "sink")
    cols, expected = duck_rows(con, sql.PUBLISH_MESSAGES_WITH_IDS)
    assert_same_rows(ingest.publish_new_messages(spark, path, sink=sink), cols, expected)
    assert ingest.publish_new_messages(spark, path, sink=sink).count() == 0
    assert spark.read.parquet(sink).count() == len(expected)


def test_ingest_logs_batch_and_its_rerun(spark, folder, tmp_path):
    path, con = folder
    work = str(tmp_path / "work")
    cols, expected = duck_rows(con, sql.INGEST_LOGS_BATCH_WITH_IDS)
    assert_same_rows(ingest.ingest_logs_batch(spark, path, workspace=work), cols, expected)
    assert ingest.ingest_logs_batch(spark, path, workspace=work).count() == 0

    logs = read_table(spark, path, "chain_logs").where(F.col("chain_id") == catalog.DEFAULT_CHAIN_ID)
    lo, hi = logs.agg(F.min("block_number"), F.max("block_number")).first()
    ranges = spark.read.parquet(f"{work}/ranges")
    per_run = -(-(hi - lo + 1) // catalog.DEFAULT_BATCH_BLOCKS)
    assert ranges.count() == per_run
    _, records = duck_rows(con, sql.TRANSACTION_SUMMARY)
    assert ranges.agg(F.sum("tx_count")).first()[0] == len(records)
    cursors = spark.read.parquet(version_path(f"{work}/cursors", committed_versions(spark, f"{work}/cursors")[-1]))
    assert cursors.where(F.col("chain_id") == catalog.DEFAULT_CHAIN_ID).first().last_block == hi
    _, rejected = duck_rows(con, sql.REJECTED_LOGS)
    assert spark.read.parquet(f"{work}/quarantine").count() == len(rejected)


def test_resume_ingest(spark, folder, tmp_path):
    path, con = folder
    cols, expected = duck_rows(con, sql.RESUME_INGEST_WITH_IDS)
    got = ingest.resume_ingest(spark, path, workspace=str(tmp_path / "work"))
    assert_same_rows(got, cols, expected)


def test_resume_ingest_starts_at_an_address_typed_with_white_space(spark, sf_small, tmp_path):
    """The configuration is altered for the test, and no cursor is stored."""
    for table in Path(sf_small).glob("*.parquet"):
        (tmp_path / table.name).symlink_to(table)
    for name, change in (
        ("watched_contracts", lambda t: t.set_column(t.schema.get_field_index("address"), "address", pa.array([f"\t{a} " for a in t["address"].to_pylist()]))),
        ("reader_cursors", lambda t: t.slice(0, 0)),
    ):
        table = pq.read_table(f"{sf_small}/{name}.parquet")
        (tmp_path / f"{name}.parquet").unlink()
        pq.write_table(change(table), tmp_path / f"{name}.parquet")
    assert ingest.resume_ingest(spark, str(tmp_path), workspace=str(tmp_path / "work")).count() > 0


def test_resume_ingest_fails_without_a_start(spark, tmp_path):
    from chainlog.operators.cursor import resume_start

    others = spark.createDataFrame([(1, 10)], "chain_id bigint, last_block bigint")
    assert resume_start(others, 2, 500, foreign_cursors_fail=False) == 500
    with pytest.raises(ValueError):
        resume_start(others, 2, 0, foreign_cursors_fail=False)
    with pytest.raises(ValueError):
        resume_start(others, 2, 500)


def test_repair_delivery_and_its_rerun(spark, folder, tmp_path):
    path, con = folder
    work = str(tmp_path / "work")
    cols, expected = duck_rows(con, sql.REPAIR_DELIVERY_WITH_IDS)
    assert expected
    assert_same_rows(delivery.repair_delivery(spark, path, workspace=work), cols, expected)
    assert delivery.repair_delivery(spark, path, workspace=work).count() == 0
    stored = {r.chain_id: r.last_block for r in read_table(spark, path, "reader_cursors").collect()}
    moved = {r.chain_id: r.last_block for r in read_cursors(spark, work, read_table(spark, path, "reader_cursors")).collect()}
    assert moved != stored and all(moved[c] >= block for c, block in stored.items())


def test_ingest_from_node_in_two_runs(spark, folder, tmp_path):
    """The second run finds the rest of the replies and takes up where the first one stopped."""
    path, con = folder
    replies = pq.read_table(f"{path}/node_replies.parquet").sort_by("received_at")
    table, work = tmp_path / "replies", str(tmp_path / "work")
    starts = streams._first_requests(spark, path)
    table.mkdir()
    half = len(replies) // 2
    for k, part in enumerate((replies.slice(0, half), replies.slice(half))):
        pq.write_table(part, table / f"part-{k}.parquet")
        source = table_stream(spark, str(table), schema=read_table(spark, path, "node_replies").schema)
        heads = lambda: read_table(spark, path, "chain_heads").select("chain_id", "head_block")
        got = node_ingest.ingest_from_node(source, starts, heads, work, read_table(spark, path, "reader_cursors"))
    cols, expected = duck_rows(con, sql.INGEST_FROM_NODE_WITH_IDS)
    assert expected
    assert_same_rows(got, cols, expected)
    followed = {r.chain_id: r.last_block for r in positions(spark, work).collect()}
    cursors = {r.chain_id: r.last_block for r in read_cursors(spark, work).collect()}
    stored = {r.chain_id: r.last_block for r in read_table(spark, path, "reader_cursors").collect()}
    assert all(cursors[c] == max(block, stored.get(c, block)) for c, block in followed.items())


def test_message_ids(spark, folder):
    from chainlog.plans import transactions as tx_plans

    path, con = folder
    cols, expected = duck_rows(con, sql.MESSAGE_IDS_WITH_KECCAK)
    assert_same_rows(tx_plans.message_ids(spark, path), cols, expected)
