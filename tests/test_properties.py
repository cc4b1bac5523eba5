"""Properties on generated logs: order and partitioning do not matter, nothing is lost or invented.

The logs are made up for the tests: random event types, callers, words and
faults (short data, missing topics, upper-case hex, nulls, repeats).
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.operators import cursor, decode, transactions

CONTRACT = "0x" + "11" * 20
T0 = dt.datetime(2026, 10, 5)
LOG_SCHEMA = (
    "chain_id bigint, address string, topics array<string>, data string, block_number bigint, "
    "log_index bigint, transaction_hash string, ingested_at timestamp"
)


@st.composite
def raw_log(draw):
    kind = draw(st.sampled_from(catalog.EVENT_TYPES))
    words = draw(st.integers(min_value=kind.words - 1, max_value=kind.words + 1))
    data = "0x" + "".join(f"{draw(st.integers(0, 255)):02x}" * 32 for _ in range(words))
    topics = [kind.topic0, "0x" + "0" * 24 + f"{draw(st.integers(1, 4)):040x}"][: draw(st.integers(0, 2))]
    upper = draw(st.booleans())
    if upper:
        data = "0x" + data[2:].upper()
        topics = ["0x" + t[2:].upper() for t in topics]
    tx = draw(st.sampled_from(["0x" + f"{i:02x}" * 32 for i in range(6)] + [None]))
    block = draw(st.sampled_from([100, 101, 102, None]))
    index = draw(st.one_of(st.none(), st.integers(0, 20)))
    address = draw(st.sampled_from([CONTRACT, CONTRACT.upper().replace("0X", "0x"), "0x" + "22" * 20]))
    chain = draw(st.sampled_from([421614, 421614, 31337]))
    return (chain, address, topics, data, block, index, tx, T0)


logs_strategy = st.lists(raw_log(), min_size=1, max_size=40).flatmap(
    lambda rows: st.tuples(st.just(rows), st.lists(st.sampled_from(rows), max_size=5), st.randoms())
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _multiset(df) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@SETTINGS
@given(logs_strategy)
def test_decode_ignores_order_and_partitioning_and_loses_nothing(spark, data):
    rows, repeats, rnd = data
    rows = rows + repeats
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
    b = spark.createDataFrame(shuffled, LOG_SCHEMA).repartition(7)
    assert _multiset(decode.decode_events(a, 421614, CONTRACT)) == _multiset(decode.decode_events(b, 421614, CONTRACT))
    kept = decode.decode_events(b, 421614, CONTRACT).count()
    rejected = decode.rejected_logs(b, 421614, CONTRACT).count()
    assert kept + rejected == sum(1 for r in rows if r[0] == 421614)

    records_a = transactions.group_transactions(decode.decode_events(a, 421614, CONTRACT))
    records_b = transactions.group_transactions(decode.decode_events(b, 421614, CONTRACT))
    assert sorted(map(str, records_a.collect())) == sorted(map(str, records_b.collect()))
    flat = transactions.flatten_events(records_b)
    assert flat.count() == kept
    assert flat.agg(F.max("event_position")).first()[0] in (None, *range(1, kept + 1))


@SETTINGS
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=8),
    st.lists(st.integers(0, 400), max_size=5),
    st.one_of(st.none(), st.integers(0, 400)),
)
def test_cursor_never_moves_back(spark, starts, pending_blocks, stored):
    ranges = spark.createDataFrame(
        [(1, 100 + 10 * s, 109 + 10 * s) for s in starts], "chain_id bigint, start_block bigint, end_block bigint"
    )
    pending = spark.createDataFrame([(1, b) for b in pending_blocks], "chain_id bigint, block_number bigint")
    cursors = spark.createDataFrame(
        [] if stored is None else [(1, stored, T0)], "chain_id bigint, last_block bigint, updated_at timestamp"
    )
    out = cursor.commit_cursor(ranges, pending, cursors).collect()
    ends = [109 + 10 * s for s in starts]
    least = min(pending_blocks) if pending_blocks else None
    candidates = [e for e in ends if least is None or e < least]
    expect = max([v for v in (stored, max(candidates) if candidates else None) if v is not None], default=None)
    if expect is None:
        assert out == []
    else:
        assert [(r.chain_id, r.last_block) for r in out] == [(1, expect)]
        if stored is not None:
            assert out[0].last_block >= stored
