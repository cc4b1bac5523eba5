"""Streams over tables split into several files: many micro-batches, restarts, replays.

Each stored table is cut into files in time order (the order a live table
grows in). A stream takes one file per micro-batch. Runs stop half-way and
restart from their checkpoint with the rest of the files added, and the final
result must equal the batch job over the whole table.
"""

from __future__ import annotations

import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.operators import decode, delivery, messages, transactions
from chainlog.plans import decoding, streams
from chainlog.plans.config import default_contract
from chainlog.sources.tables import read_table
from chainlog.streaming import counts, ingest, logs
from chainlog.streaming import delivery as sdelivery
from chainlog.streaming.sources import table_stream
from chainlog.streaming.state import add_batch, latest_version

PARTS = 6
ONCE = {"availableNow": True}


def _split(src: str, dest: str, order: str, parts: int = PARTS) -> list[str]:
    """Write the table at ``src`` as ``parts`` files under ``dest``, in ``order``; return their paths."""
    table = pq.read_table(src).sort_by([(order, "ascending")])
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(files: list[str], live: str, upto: int) -> None:
    """Make the first ``upto`` files visible in the live folder, with increasing modification times."""
    os.makedirs(live, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(live, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)
            stamp = time.time() - 1000 + i
            os.utime(target, (stamp, stamp))


def _rows(df) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(sf_mid):
    return sf_mid


@pytest.fixture(scope="module")
def log_files(folder, tmp_path_factory):
    return _split(f"{folder}/chain_logs.parquet", str(tmp_path_factory.mktemp("logs-split")), "ingested_at")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_decode_stream_with_restart_equals_batch(spark, folder, log_files, tmp_path):
    live, out, ck = str(tmp_path / "live"), str(tmp_path / "events"), str(tmp_path / "ck")
    contract = default_contract(spark, folder)
    schema = spark.read.parquet(log_files[0]).schema
    for upto in (PARTS // 2, PARTS):
        _stage(log_files, live, upto)
        source = table_stream(spark, live, max_files_per_trigger=1, schema=schema)
        _run(logs.stream_decode_events(source, out, ck, catalog.DEFAULT_CHAIN_ID, contract, ONCE))
    expected = decode.decode_events(read_table(spark, folder, "chain_logs"), catalog.DEFAULT_CHAIN_ID, contract)
    assert _rows(spark.read.parquet(out).select(*expected.columns)) == _rows(expected)


def test_quarantine_stream_equals_batch(spark, folder, log_files, tmp_path):
    live, out, ck = str(tmp_path / "live"), str(tmp_path / "q"), str(tmp_path / "ck")
    contract = default_contract(spark, folder)
    _stage(log_files, live, PARTS)
    source = table_stream(spark, live, max_files_per_trigger=2)
    _run(logs.stream_reject_quarantine(source, out, ck, catalog.DEFAULT_CHAIN_ID, contract, ONCE))
    expected = decode.rejected_logs(read_table(spark, folder, "chain_logs"), catalog.DEFAULT_CHAIN_ID, contract)
    assert _rows(spark.read.parquet(out).select(*expected.columns)) == _rows(expected)


def test_type_counts_and_windows_with_restart(spark, folder, log_files, tmp_path):
    live = str(tmp_path / "live")
    schema = spark.read.parquet(log_files[0]).schema
    watched = read_table(spark, folder, "watched_contracts")
    for upto in (2, PARTS):
        _stage(log_files, live, upto)
        source = table_stream(spark, live, max_files_per_trigger=1, schema=schema)
        events = decode.watched_events(source, watched)
        for q in counts.start_event_type_counts(events, str(tmp_path / "counts"), str(tmp_path / "ck1"), ONCE):
            _run(q)
        source = table_stream(spark, live, max_files_per_trigger=1, schema=schema)
        for q in logs.stream_logs_per_window(source, str(tmp_path / "win"), str(tmp_path / "ck2"), trigger=ONCE):
            _run(q)

    batch_events = decode.watched_events(read_table(spark, folder, "chain_logs"), watched)
    expected = batch_events.groupBy("chain_id", "type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(F.lower("transaction_hash")).alias("transactions")
    )
    assert _rows(counts.event_type_counts_table(spark, str(tmp_path / "counts"))) == _rows(expected)

    all_logs = read_table(spark, folder, "chain_logs")
    incomplete = F.col("block_number").isNull() | F.col("log_index").isNull() | F.col("transaction_hash").isNull()
    expected_win = all_logs.groupBy("chain_id", F.window("ingested_at", "10 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count(F.when(incomplete, 1)).alias("null_metadata"),
        F.count_distinct("block_number").alias("blocks"),
    )
    got = logs.logs_per_window(spark, str(tmp_path / "win")).select(*expected_win.columns)
    assert _rows(got) == _rows(expected_win)


def test_totals_of_a_missing_key_are_kept_in_one_row(spark, tmp_path):
    table = str(tmp_path / "totals")
    rows = lambda *r: spark.createDataFrame(list(r), "chain_id bigint, type string, n bigint")
    assert add_batch(table, 0, rows((None, "a", 2), (1, "a", 5)), ["chain_id", "type"])
    for first in (True, False):  # the second run is a replay
        assert add_batch(table, 1, rows((None, "a", 3), (1, None, 1)), ["chain_id", "type"]) == first
    assert set(map(tuple, latest_version(spark, table).collect())) == {(None, "a", 5), (1, "a", 5), (1, None, 1)}


def test_dedup_stream_over_many_batches_equals_batch_rule(spark, folder, tmp_path):
    files = _split(f"{folder}/publish_attempts.parquet", str(tmp_path / "split"), "published_at", parts=8)
    live = str(tmp_path / "live")
    schema = spark.read.parquet(files[0]).schema
    for upto in (3, 8):
        _stage(files, live, upto)
        source = table_stream(spark, live, max_files_per_trigger=1, schema=schema)
        _run(sdelivery.dedup_stream(source, str(tmp_path / "out"), str(tmp_path / "ck"), trigger=ONCE))
    expected = delivery.dedup_messages(read_table(spark, folder, "publish_attempts"))
    assert _rows(sdelivery.accepted_attempts(spark, str(tmp_path / "out"))) == _rows(expected)


def test_backlog_stream_equals_pending_messages(spark, folder, tmp_path):
    att = _split(f"{folder}/publish_attempts.parquet", str(tmp_path / "a"), "published_at", parts=4)
    acks = _split(f"{folder}/delivery_acks.parquet", str(tmp_path / "k"), "acked_at", parts=4)
    a_schema, k_schema = spark.read.parquet(att[0]).schema, spark.read.parquet(acks[0]).schema
    for upto in (2, 4):
        _stage(att, str(tmp_path / "la"), upto)
        _stage(acks, str(tmp_path / "lk"), upto)
        q = sdelivery.start_pending_backlog(
            table_stream(spark, str(tmp_path / "la"), 1, a_schema),
            table_stream(spark, str(tmp_path / "lk"), 1, k_schema),
            str(tmp_path / "backlog"),
            str(tmp_path / "ck"),
            ONCE,
        )
        _run(q)
    expected = delivery.pending_messages(
        read_table(spark, folder, "publish_attempts"), read_table(spark, folder, "delivery_acks"), with_position=False
    )
    assert _rows(latest_version(spark, str(tmp_path / "backlog")).select(*expected.columns)) == _rows(expected)


@pytest.mark.parametrize("span", ["1 day", "1 second"])
def test_ingest_stream_with_restart_and_replay_equals_batch(spark, folder, log_files, tmp_path, span):
    """With a span of a second, each batch finds the events of all earlier ones outside its state."""
    live, work, ck = str(tmp_path / "live"), str(tmp_path / "work"), str(tmp_path / "ck")
    contract = default_contract(spark, folder)
    schema = spark.read.parquet(log_files[0]).schema
    for upto in (PARTS // 2, PARTS):
        _stage(log_files, live, upto)
        source = table_stream(spark, live, max_files_per_trigger=1, schema=schema)
        for query in ingest.start_ingest_stream(source, work, ck, catalog.DEFAULT_CHAIN_ID, contract, trigger=ONCE, span=span):
            _run(query)
        # As if the run had died after writing its last batch, before recording it: the next run repeats that batch.
        for name in (f"{upto - 1}", f".{upto - 1}.crc"):
            os.remove(f"{ck}/messages/commits/{name}")

    rejected = decode.rejected_logs(read_table(spark, folder, "chain_logs"), catalog.DEFAULT_CHAIN_ID, contract)
    assert spark.read.parquet(f"{work}/quarantine").count() == rejected.count()
    got = ingest.current_messages(spark, work)
    records = transactions.group_transactions(
        decode.decode_events(read_table(spark, folder, "chain_logs"), catalog.DEFAULT_CHAIN_ID, contract)
    )
    expected = messages.to_messages(records).select(*got.columns)
    assert _rows(got) == _rows(expected)
    assert got.count() == got.select("chain_id", "transaction_hash").distinct().count()


def test_ingest_state_is_bounded_and_only_needed_batches_are_read(spark, folder, log_files, tmp_path):
    """A log of the first file comes again after all others, when its transaction has long left the state."""
    live, work, ck = str(tmp_path / "live"), str(tmp_path / "work"), str(tmp_path / "ck")
    contract = default_contract(spark, folder)
    events = decode.decode_events(spark.read.parquet(log_files[0]), catalog.DEFAULT_CHAIN_ID, contract)
    late = events.orderBy("block_number", "log_index").select("transaction_hash", "log_index").first()
    first = pq.read_table(log_files[0])
    row = next(i for i, r in enumerate(first.select(["transaction_hash", "log_index"]).to_pylist()) if (r["transaction_hash"] or "").lower() == late[0] and r["log_index"] == late[1])
    last = str(tmp_path / "late.parquet")
    pq.write_table(first.slice(row, 1), last)
    files = [*log_files, last]
    in_state = []
    for upto in range(1, len(files) + 1):
        _stage(files, live, upto)
        time.sleep(1)
        source = table_stream(spark, live, max_files_per_trigger=1, schema=spark.read.parquet(last).schema)
        query, rejects = ingest.start_ingest_stream(source, work, ck, catalog.DEFAULT_CHAIN_ID, contract, trigger=ONCE, span="1 second")
        _run(query)
        _run(rejects)
        in_state.append(query.lastProgress.stateOperators[0].numRowsTotal)
    n_messages = ingest.current_messages(spark, work).count()
    assert max(in_state) < n_messages / 2
    same = lambda path: spark.read.parquet(f"{work}/{path}").where(F.col("transaction_hash") == late[0])
    changed = same("events").withColumn("span", F.current_timestamp())
    assert set(ingest.earlier_batches(changed, work)) == {r["_batch"] for r in same("events").collect()}
    versions = {r["_batch"]: r["payload"].count('"logIndex"') for r in same("messages").collect()}
    assert len(versions) < len(files)
    newest, before = sorted(versions)[-1], sorted(versions)[-2]
    assert versions[newest] == versions[before] + 1


@pytest.fixture(scope="module")
def tables_in_folders(folder, tmp_path_factory):
    """The tables of ``folder``, with logs and node replies kept as folders of several files."""
    root = tmp_path_factory.mktemp("tables")
    for name in os.listdir(folder):
        order = {"chain_logs.parquet": "ingested_at", "node_replies.parquet": "received_at"}.get(name)
        if order:
            _split(f"{folder}/{name}", str(root / name), order, parts=3)
        else:
            os.symlink(f"{folder}/{name}", root / name)
    return str(root)


def test_node_ingest_reads_a_table_of_several_files(spark, folder, tables_in_folders):
    expected = _rows(streams.ingest_from_node(spark, folder))
    assert expected and _rows(streams.ingest_from_node(spark, tables_in_folders)) == expected


def test_decoding_stream_reads_a_table_of_several_files(spark, folder, tables_in_folders):
    expected = _rows(decoding.decode_events(spark, folder))
    assert expected and _rows(streams.stream_decode_events(spark, tables_in_folders, max_files_per_trigger=1)) == expected


def test_quarantine_stream_reads_a_table_of_several_files(spark, folder, tables_in_folders):
    expected = _rows(decoding.rejected_logs(spark, folder))
    assert expected and _rows(streams.stream_reject_quarantine(spark, tables_in_folders, max_files_per_trigger=1)) == expected
