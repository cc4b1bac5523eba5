"""Known answers on small tables built here: the golden message, hash vectors and the delivery rules.

Every log, address, hash and timestamp in this module is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.functions.keccak import keccak256_hex
from chainlog.functions.ranking import with_positions
from chainlog.operators import cursor, decode, delivery, messages, publish, transactions

LOG_SCHEMA = (
    "chain_id bigint, address string, topics array<string>, data string, block_number bigint, "
    "log_index bigint, transaction_hash string, ingested_at timestamp"
)
T0 = dt.datetime(2026, 10, 5, 0, 0, 0)


def W(x: int) -> str:
    return "0x" + f"{x:02x}" * 32


def A(x: int) -> str:
    return "0x" + f"{x:02x}" * 20


def caller_topic(addr: str) -> str:
    return "0x" + "0" * 24 + addr[2:]


def log(kind: str, caller: str, words: list[str], log_index, block=1000, tx=W(0xAA), address=A(0x11)):
    data = "0x" + "".join(w[2:] for w in words)
    return (421614, address, [catalog.BY_NAME[kind].topic0, caller_topic(caller)], data, block, log_index, tx, T0)


def test_keccak_known_vectors():
    texts = ["", "Transfer(address,address,uint256)", "421614:0x" + "aa" * 32, "421614:0x" + "bb" * 32,
             "1:0x" + "aa" * 32]
    assert keccak256_hex(texts) == [
        "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470",
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
        "0xc93578d3d4c5d58378d5d8ef6cf1a59cfbe0d5f0319dab77daa76a0beebbadae",
        "0x0e108f455c09526aecbf76c262c2bc36e21cce9d499706c8f4ee92ad780f46aa",
        "0x2c6ae26f6815fec41e08a51d8a8ad5c1bebfccc43bcfc04222671fac083d9512",
    ]


@pytest.mark.parametrize("length", [0, 1, 55, 135, 136, 137, 300])
def test_keccak_permutation_matches_sha3_with_sha3_padding(length):
    text = "x" * length
    assert keccak256_hex([text], pad=0x06)[0] == "0x" + hashlib.sha3_256(text.encode()).hexdigest()


def test_catalog_hashes_are_keccak_of_signatures():
    assert keccak256_hex([e.signature for e in catalog.EVENT_TYPES]) == list(catalog.TOPIC0_HASHES)


def test_golden_message(spark):
    rows = [
        log("add", A(0xC2), [W(2), W(3), W(4)], 10),
        log("mint", A(0xC0), [W(1)] * 5, 3),
        log("wrap_as_public_handle", A(0xC1), [W(1), "0x" + "00" * 31 + "ff", W(2)], 9),
        log("eq", A(0xC0), [W(1), W(2), W(3)], None),
    ]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    events = decode.decode_events(logs, 421614, A(0x11))
    out = messages.to_messages(transactions.group_transactions(events)).collect()
    assert len(out) == 1
    expected = (
        '{"chainId":421614,"caller":"' + A(0xC1) + '","blockNumber":1000,"transactionHash":"' + W(0xAA)
        + '","events":[{"logIndex":9,"caller":"' + A(0xC1) + '","type":"wrap_as_public_handle","value":"'
        + W(1) + '","teeType":255,"handle":"' + W(2) + '"},{"logIndex":10,"caller":"' + A(0xC2)
        + '","type":"add","leftHandOperand":"' + W(2) + '","rightHandOperand":"' + W(3) + '","result":"'
        + W(4) + '"}]}'
    )
    assert out[0].payload == expected
    assert out[0].subject == "confidential.tx." + W(0xAA)
    assert out[0].message_id == "0xc93578d3d4c5d58378d5d8ef6cf1a59cfbe0d5f0319dab77daa76a0beebbadae"
    assert out[0].first_log_index == 9
    reasons = {r.log_index: r.reason for r in decode.rejected_logs(logs, 421614, A(0x11)).collect()}
    assert reasons == {3: "short_data", None: "missing_metadata"}


def test_messages_round_trip_and_edge_cases(spark):
    # Made-up logs: a repeated log, a hash split over two blocks, upper-case hex, a surplus word
    # and topic, and a transaction whose only log is rejected.
    up = log("sub", A(0xC3), [W(5), W(6), W(7)], 4, tx=W(0xBB))
    upper = (up[0], up[1].upper().replace("0X", "0x"), [t.upper().replace("0X", "0x") for t in up[2]],
             up[3].upper().replace("0X", "0x"), up[4], up[5], up[6].upper().replace("0X", "0x"), up[7])
    rows = [
        log("add", A(0xC2), [W(2), W(3), W(4)], 1),
        log("add", A(0xC2), [W(2), W(3), W(4)], 1),
        log("gt", A(0xC2), [W(2), W(3), W(4), W(9)], 5, block=1001),
        upper,
        (421614, A(0x11), [catalog.BY_NAME["mul"].topic0, caller_topic(A(1)), W(9)],
         "0x" + "ab" * 96, 1002, 0, W(0xCC), T0),
        (421614, A(0x11), [W(0xEE), caller_topic(A(1))], "0x" + "ab" * 96, 1003, 0, W(0xDD), T0),
    ]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    records = transactions.group_transactions(decode.decode_events(logs, 421614, A(0x11)))
    by_hash = {r.transaction_hash: r for r in records.collect()}
    assert set(by_hash) == {W(0xAA), W(0xBB), W(0xCC)}
    aa = by_hash[W(0xAA)]
    assert aa.block_number == 1000 and len(aa.events) == 3
    assert [e.type for e in aa.events] == ["add", "add", "gt"]
    assert by_hash[W(0xBB)].events[0].left_hand_operand == W(5)
    encoded = messages.encode_messages(records)
    back = messages.decode_messages(encoded)
    assert sorted(map(str, back.collect())) == sorted(map(str, records.select(*back.columns).collect()))
    flat = transactions.flatten_events(records)
    assert flat.count() == 5
    regrouped = transactions.regroup_flattened(flat)
    assert sorted(map(str, regrouped.collect())) == sorted(map(str, records.select(*regrouped.columns).collect()))
    payload = json.loads(encoded.where(F.col("transaction_hash") == W(0xAA)).first().payload)
    assert [e["logIndex"] for e in payload["events"]] == [1, 1, 5]


def test_range_summary_example(spark):
    recs = spark.createDataFrame([(421614, 120), (421614, 130), (421614, 210)], "chain_id bigint, block_number bigint")
    out = sorted(tuple(r) for r in transactions.range_summary(recs, 421614, 100, 220, 50).collect())
    assert out == [(421614, 100, 149, 2), (421614, 150, 199, 0), (421614, 200, 220, 1)]
    with pytest.raises(ValueError):
        transactions.range_summary(recs, 421614, 100, 220, 0)


def _attempts(spark, minutes, key=W(0xAA)):
    rows = [(i + 1, 421614, key, 1000, 0, T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    return spark.createDataFrame(
        rows, "attempt_id bigint, chain_id bigint, transaction_hash string, block_number bigint, "
        "first_log_index bigint, published_at timestamp",
    )


def test_duplicate_window_example(spark):
    df = _attempts(spark, [0, 4, 9, 12, 21, 23])
    kept = sorted(r.attempt_id for r in delivery.dedup_messages(df).collect())
    assert kept == [1, 4, 6]


def test_duplicate_window_matches_a_plain_fold_on_random_sends(spark):
    import random

    rnd = random.Random(7)
    rows, aid = [], 0
    for key in range(40):
        t = 0.0
        for _ in range(rnd.randint(1, 30)):
            t += rnd.choice([0, 0.5, 3, 9.99, 10, 10.01, 25])
            aid += 1
            rows.append((aid, 421614, W(key), 1000, 0, T0 + dt.timedelta(minutes=t)))
    df = spark.createDataFrame(
        rows, "attempt_id bigint, chain_id bigint, transaction_hash string, block_number bigint, "
        "first_log_index bigint, published_at timestamp",
    ).repartition(5)
    expected = set()
    for key in {r[2] for r in rows}:
        last = None
        for r in sorted((r for r in rows if r[2] == key), key=lambda r: (r[5], r[0])):
            if last is None or r[5] - last >= dt.timedelta(minutes=10):
                expected.add(r[0])
                last = r[5]
    assert {r.attempt_id for r in delivery.dedup_messages(df).collect()} == expected


def test_cursor_examples(spark):
    ranges = spark.createDataFrame(
        [(1, 100, 149), (1, 150, 199), (1, 200, 220)], "chain_id bigint, start_block bigint, end_block bigint"
    )
    empty_cursors = spark.createDataFrame([], "chain_id bigint, last_block bigint, updated_at timestamp")
    pending = spark.createDataFrame([(1, 160)], "chain_id bigint, block_number bigint")
    none = spark.createDataFrame([], "chain_id bigint, block_number bigint")
    assert [tuple(r) for r in cursor.commit_cursor(ranges, pending, empty_cursors).collect()] == [(1, 149, True)]
    assert [tuple(r) for r in cursor.commit_cursor(ranges, none, empty_cursors).collect()] == [(1, 220, True)]
    stored = spark.createDataFrame([(1, 300, T0)], "chain_id bigint, last_block bigint, updated_at timestamp")
    assert [tuple(r) for r in cursor.commit_cursor(ranges, none, stored).collect()] == [(1, 300, False)]


def test_resume_rules(spark):
    def cursors(rows):
        return spark.createDataFrame(rows, "chain_id bigint, last_block bigint")

    assert cursor.resume_start(cursors([(1, 149)]), 1, 500) == 150
    assert cursor.resume_start(cursors([]), 1, 100) == 100
    assert cursor.resume_start(cursors([(1, 0)]), 1, 100) == 1
    with pytest.raises(ValueError):
        cursor.resume_start(cursors([]), 1, 0)
    with pytest.raises(ValueError):
        cursor.resume_start(cursors([(2, 10)]), 1, 100)


def test_chain_lag_example(spark):
    curs = spark.createDataFrame([(1, 218), (2, 219), (3, 221)], "chain_id bigint, last_block bigint")
    heads = spark.createDataFrame(
        [(1, 220, T0), (2, 220, T0), (3, 220, T0)], "chain_id bigint, head_block bigint, observed_at timestamp"
    )
    logs = spark.createDataFrame([], "chain_id bigint, block_number bigint")
    out = sorted(tuple(r) for r in cursor.chain_lag(curs, heads, logs).collect())
    assert out == [(1, 220, 218, 2, False), (2, 220, 219, 1, True), (3, 220, 221, 0, True)]


def test_publish_twice_adds_nothing_and_conflicts_fail(spark, tmp_path):
    rows = [log("add", A(0xC2), [W(2), W(3), W(4)], 1), log("eq", A(0xC2), [W(5), W(6), W(7)], 2, tx=W(0xBB))]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    records = transactions.group_transactions(decode.decode_events(logs, 421614, A(0x11)))
    sink = str(tmp_path / "messages")
    assert publish.publish_messages(records, sink, 900, 1100).count() == 2
    assert publish.publish_messages(records, sink, 900, 1100).count() == 0
    assert spark.read.parquet(sink).count() == 2
    changed = spark.createDataFrame(rows + [log("sub", A(0xC2), [W(8)] * 3, 7)], LOG_SCHEMA)
    changed_records = transactions.group_transactions(decode.decode_events(changed, 421614, A(0x11)))
    with pytest.raises(publish.ConflictingMessageError):
        publish.publish_messages(changed_records, sink, 900, 1100)


def test_retention_boundary(spark):
    df = _attempts(spark, [0, 60, 24 * 60, 24 * 60 + 1]).withColumn("subject", F.lit("s"))
    as_of = T0 + dt.timedelta(days=1)
    kept = sorted(r.attempt_id for r in delivery.retain_messages(df, as_of, "1 day").collect())
    assert kept == [2, 3, 4]


def test_positions_over_partitions_equal_a_plain_window(spark, many_partitions):
    import random

    from pyspark.sql import Window

    rnd = random.Random(3)
    rows = []
    for block in (7, 8, 9):
        for _ in range(rnd.randint(5, 60)):
            rows.append(log("add", A(rnd.randint(1, 3)), [W(rnd.randint(0, 255))] * 3, rnd.randint(0, 40), block=block))
    rows += rows[:5]  # repeated logs
    events = decode.decode_events(spark.createDataFrame(rows, LOG_SCHEMA), 421614, A(0x11))
    got = transactions.order_events(events)
    w = Window.partitionBy("chain_id", "block_number").orderBy("log_index")
    plain = events.withColumn("_r", F.row_number().over(w))
    # Positions must be 1..n per block, in log-index order (ties in any order).
    by_block = {}
    for r in got.collect():
        by_block.setdefault(r.block_number, []).append((r.position, r.log_index))
    for block, pairs in by_block.items():
        pairs.sort()
        assert [p for p, _ in pairs] == list(range(1, len(pairs) + 1))
        assert [i for _, i in pairs] == sorted(i for _, i in pairs)
    assert got.count() == plain.count()


def test_invalid_watched_contracts_stop_a_run(spark):
    from chainlog.operators.reports import normalize_watched_contracts, require_valid_contracts

    # Made-up configuration rows: one good, then one of each fault.
    rows = [
        (1, 1, " 0x" + "Ab" * 20 + " ", 10),
        (2, 1, "0x" + "ab" * 19, 10),
        (3, 1, "0x" + "00" * 20, 10),
        (4, 1, "0x" + "cd" * 20, 0),
        (5, 1, "0X" + "AB" * 20, 10),
    ]
    watched = spark.createDataFrame(rows, "contract_id bigint, chain_id bigint, address string, start_block bigint")
    table = {r.contract_id: (r.valid, r.problem) for r in normalize_watched_contracts(watched).collect()}
    assert table == {
        1: (False, "duplicate"),
        2: (False, "bad_address"),
        3: (False, "zero_address"),
        4: (False, "bad_start_block"),
        5: (False, "duplicate"),
    }
    with pytest.raises(ValueError):
        require_valid_contracts(normalize_watched_contracts(watched))
    require_valid_contracts(normalize_watched_contracts(watched.where("contract_id = 1")))


def test_large_run_settings_scale_with_input():
    from chainlog.session import large_run_settings

    small, big = large_run_settings(1 << 30), large_run_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_record_free_flatten_and_transitions_equal_the_record_versions(spark):
    import random

    rnd = random.Random(11)
    kinds = [e.name for e in catalog.EVENT_TYPES if e.words == 3]
    rows = []
    for _ in range(120):
        tx = W(rnd.randint(1, 6))
        block = rnd.choice([500, 501, 502])
        rows.append(log(rnd.choice(kinds), A(rnd.randint(1, 3)), [W(rnd.randint(0, 9))] * 3,
                        rnd.randint(0, 3000), block=block, tx=tx))
    rows += rows[:10]  # repeated logs
    events = decode.decode_events(spark.createDataFrame(rows, LOG_SCHEMA), 421614, A(0x11))
    records = transactions.group_transactions(events)

    def canon(df):
        return sorted(map(str, df.collect()))

    assert canon(transactions.flatten_decoded_events(events)) == canon(transactions.flatten_events(records))
    assert canon(transactions.decoded_type_transitions(events)) == canon(transactions.type_transitions(records))
    small = transactions.event_positions(events).groupBy("chain_id", "transaction_hash").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_position").alias("m"), F.count_distinct("event_position").alias("d")
    )
    assert all(r.n == r.m == r.d for r in small.collect())


@pytest.fixture
def many_partitions(spark):
    """Sorts keep all their partitions, however few rows those have."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "23"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_publication_order_over_many_partitions_equals_plain_ranks(spark, many_partitions):
    import random

    rnd = random.Random(5)
    rows = [
        (rnd.choice([1, 2]), f"0x{i:064x}", rnd.choice([10, 11, 12, 20]), rnd.randint(0, 12))
        for i in range(150)
    ]
    keys = spark.createDataFrame(rows, "chain_id bigint, transaction_hash string, block_number bigint, first_log_index bigint")
    got = {(r.chain_id, r.transaction_hash): (r.block_position, r.chain_position)
           for r in transactions.order_transactions(keys).collect()}
    want = {}
    for chain in (1, 2):
        mine = sorted((r for r in rows if r[0] == chain), key=lambda r: (r[2], r[3], r[1]))
        for pos, r in enumerate(mine, 1):
            in_block = sorted((x for x in mine if x[2] == r[2]), key=lambda x: (x[3], x[1])).index(r) + 1
            want[(chain, r[1])] = (in_block, pos)
    assert got == want


def test_positions_cover_rows_without_a_place_and_equal_rows(spark, many_partitions):
    rows = [(chain, block, k % 3) for k in range(40) for chain in (None, 1) for block in (None, 7, 8)]
    table = spark.createDataFrame(rows, "chain_id bigint, block_number bigint, log_index bigint").repartition(4)
    got = with_positions(table, ["chain_id", "block_number", "log_index"], {"in_block": 2, "in_chain": 1}).collect()
    nulls_first = sorted(got, key=lambda r: (r.chain_id or 0, r.in_chain))
    assert [tuple(r)[:3] for r in nulls_first] == sorted(rows, key=lambda r: tuple(-1 if x is None else x for x in r))
    assert sorted(r.in_chain for r in got) == sorted([*range(1, 121)] * 2)
    assert sorted(r.in_block for r in got) == sorted([*range(1, 41)] * 6)


def test_backlog_keeps_messages_without_a_block(spark):
    """Made-up sends of which two have no block or log index."""
    rows = [(1, 5, W(1), 10, 0, T0), (2, 5, W(2), None, 0, T0), (3, 5, W(3), 10, None, T0)]
    sends = spark.createDataFrame(
        rows, "attempt_id bigint, chain_id bigint, transaction_hash string, block_number bigint, "
        "first_log_index bigint, published_at timestamp",
    )
    acks = spark.createDataFrame([], "chain_id bigint, transaction_hash string")
    got = delivery.pending_messages(sends, acks).collect()
    assert sorted((r.position, r.transaction_hash) for r in got) == [(1, W(2)), (2, W(3)), (3, W(1))]


def test_load_logs_from_json_lines_and_parquet(spark, tmp_path):
    from chainlog.sources.logs import load_logs

    # Made-up node log objects: hex quantities in any case, spaces, one unreadable line.
    lines = [
        '{"address": "0xABCD", "topics": ["0xAA", "0xBb"], "data": "0xFF", "blockNumber": "0x3E8", '
        '"logIndex": "0X2", "transactionHash": "0xCC", "removed": false}',
        '{"address":"0xabcd","topics":[],"data":"0x","blockNumber":null,"transactionHash":"0xdd"}',
        '{"address": "0xabcd", "topics": [',
    ]
    path = tmp_path / "logs.jsonl"
    path.write_text("\n".join(lines) + "\n")
    rows = {r.transaction_hash: r for r in load_logs(spark, str(path), "json", chain_id=7).collect()}
    assert set(rows) == {"0xcc", "0xdd"}
    assert (rows["0xcc"].block_number, rows["0xcc"].log_index, rows["0xcc"].topics) == (1000, 2, ["0xaa", "0xbb"])
    assert (rows["0xdd"].block_number, rows["0xdd"].log_index, rows["0xdd"].topics) == (None, None, [])
    with pytest.raises(ValueError):
        load_logs(spark, str(path), "json")


@pytest.mark.parametrize("stretch", [1, 2, 5, 64])
def test_messages_sent_without_pause_are_folded_in_stretches(spark, stretch):
    import random

    rnd = random.Random(17)
    rows, aid = [], 0
    for key in range(6):
        t = 0.0
        for _ in range(rnd.randint(1, 120)):
            t += rnd.choice([0, 0, 0.5, 3, 9.99, 10, 10.01, 25, 70])
            aid += 1
            rows.append((aid, 421614 if key else None, W(key), 1000, 0, T0 + dt.timedelta(minutes=t)))
    df = spark.createDataFrame(
        rows, "attempt_id bigint, chain_id bigint, transaction_hash string, block_number bigint, "
        "first_log_index bigint, published_at timestamp",
    ).repartition(4)
    expected = set()
    for key in {r[2] for r in rows}:
        last = None
        for r in sorted((r for r in rows if r[2] == key), key=lambda r: (r[5], r[0])):
            if last is None or r[5] - last >= dt.timedelta(minutes=10):
                expected.add(r[0])
                last = r[5]
    assert {r.attempt_id for r in delivery.dedup_messages(df, windows_per_stretch=stretch).collect()} == expected
