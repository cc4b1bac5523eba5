"""Every batch job against a DuckDB statement of its result, on two table folders.

The second folder ("odd") holds the same tables with nulls, repeated rows and
repeated keys, so each job is also checked on the dirty cases.
"""

from __future__ import annotations

import pytest

from chainlog.plans import decoding, delivery, duckdb_sql as sql, ingest, reports, sources, streams, transactions
from compare import assert_same_rows, duck_rows

CASES = {
    "read_logs": (decoding.read_logs, sql.READ_LOGS),
    "filter_contract": (decoding.filter_contract, sql.FILTER_CONTRACT),
    "filter_signatures": (decoding.filter_signatures, sql.FILTER_SIGNATURES),
    "filter_block_range": (decoding.filter_block_range, sql.FILTER_BLOCK_RANGE),
    "drop_incomplete": (decoding.drop_incomplete, sql.DROP_INCOMPLETE),
    "rejected_logs": (decoding.rejected_logs, sql.REJECTED_LOGS),
    "decode_events": (decoding.decode_events, sql.DECODE_EVENTS),
    "wrap_events": (decoding.wrap_events, sql.WRAP_EVENTS),
    "arithmetic_events": (decoding.arithmetic_events, sql.ARITHMETIC_EVENTS),
    "safe_arithmetic_events": (decoding.safe_arithmetic_events, sql.SAFE_ARITHMETIC_EVENTS),
    "comparison_events": (decoding.comparison_events, sql.COMPARISON_EVENTS),
    "select_events": (decoding.select_events, sql.SELECT_EVENTS),
    "transfer_events": (decoding.transfer_events, sql.TRANSFER_EVENTS),
    "mint_events": (decoding.mint_events, sql.MINT_EVENTS),
    "burn_events": (decoding.burn_events, sql.BURN_EVENTS),
    "order_events": (transactions.order_events, sql.ORDER_EVENTS),
    "transaction_summary": (transactions.transaction_summary, sql.TRANSACTION_SUMMARY),
    "order_transactions": (transactions.order_transactions, sql.ORDER_TRANSACTIONS),
    "flatten_events": (transactions.flatten_events, sql.FLATTEN_EVENTS),
    "type_transitions": (transactions.type_transitions, sql.TYPE_TRANSITIONS),
    "range_summary": (transactions.range_summary, sql.RANGE_SUMMARY),
    "encode_messages": (transactions.encode_messages, sql.ENCODE_MESSAGES),
    "message_subjects": (transactions.message_subjects, sql.MESSAGE_SUBJECTS),
    "payload_size_stats": (transactions.payload_size_stats, sql.PAYLOAD_SIZE_STATS),
    "reject_summary": (reports.reject_summary, sql.REJECT_SUMMARY),
    "event_type_counts": (reports.event_type_counts, sql.EVENT_TYPE_COUNTS),
    "caller_activity": (reports.caller_activity, sql.CALLER_ACTIVITY),
    "top_callers": (reports.top_callers, sql.TOP_CALLERS),
    "block_activity": (reports.block_activity, sql.BLOCK_ACTIVITY),
    "repeated_logs": (reports.repeated_logs, sql.REPEATED_LOGS),
    "split_transactions": (reports.split_transactions, sql.SPLIT_TRANSACTIONS),
    "cross_chain_hashes": (reports.cross_chain_hashes, sql.CROSS_CHAIN_HASHES),
    "contract_daily_activity": (reports.contract_daily_activity, sql.CONTRACT_DAILY_ACTIVITY),
    "late_log_report": (reports.late_log_report, sql.LATE_LOG_REPORT),
    "normalize_watched_contracts": (reports.normalize_watched_contracts, sql.NORMALIZE_WATCHED_CONTRACTS),
    "dedup_messages": (delivery.dedup_messages, sql.DEDUP_MESSAGES),
    "retain_messages": (delivery.retain_messages, sql.RETAIN_MESSAGES),
    "pending_messages": (delivery.pending_messages, sql.PENDING_MESSAGES),
    "pending_by_range": (delivery.pending_by_range, sql.PENDING_BY_RANGE),
    "commit_cursor": (delivery.commit_cursor, sql.COMMIT_CURSOR),
    "resume_logs": (delivery.resume_logs, sql.RESUME_LOGS),
    "chain_lag": (delivery.chain_lag, sql.CHAIN_LAG),
    "reader_progress": (delivery.reader_progress, sql.READER_PROGRESS),
    "ack_latency_by_hour": (delivery.ack_latency_by_hour, sql.ACK_LATENCY_BY_HOUR),
    "backfill_rpc_json": (sources.backfill_rpc_json, sql.BACKFILL_RPC_JSON),
    "rpc_backfill_report": (sources.rpc_backfill_report, sql.RPC_BACKFILL_REPORT),
    "fetch_logs": (sources.fetch_logs, sql.FETCH_LOGS),
    "build_log_archive": (sources.build_log_archive, sql.BUILD_LOG_ARCHIVE),
    "find_unread_blocks": (delivery.find_unread_blocks, sql.FIND_UNREAD_BLOCKS),
    "audit_delivery": (delivery.audit_delivery, sql.AUDIT_DELIVERY),
    "follow_node_logs": (streams.follow_node_logs, sql.FOLLOW_NODE_LOGS),
    "merge_delivery_state": (ingest.merge_delivery_state, sql.MERGE_DELIVERY_STATE),
    "stream_decode_events": (streams.stream_decode_events, sql.STREAM_DECODE_EVENTS),
    "stream_reject_quarantine": (streams.stream_reject_quarantine, sql.STREAM_REJECT_QUARANTINE),
    "stream_logs": (streams.stream_logs, sql.STREAM_LOGS),
    "stream_event_type_counts": (streams.stream_event_type_counts, sql.STREAM_EVENT_TYPE_COUNTS),
    "stream_logs_per_window": (streams.stream_logs_per_window, sql.STREAM_LOGS_PER_WINDOW),
    "dedup_stream": (streams.dedup_stream, sql.DEDUP_STREAM),
    "stream_pending_backlog": (streams.stream_pending_backlog, sql.STREAM_PENDING_BACKLOG),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root, duck_views):
    path = str(data_root / request.param)
    return path, duck_views(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, folder, name):
    path, con = folder
    job, statement = CASES[name]
    cols, expected = duck_rows(con, statement)
    assert_same_rows(job(spark, path), cols, expected)
