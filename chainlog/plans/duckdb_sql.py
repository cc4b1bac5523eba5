"""DuckDB statements stating what the batch jobs return, used to test them.

Each constant is a complete query over the stored tables registered as views
under their own names (chain_logs, watched_contracts, publish_attempts, ...).
They are written from the job descriptions, independently of the Spark code:
plain SQL with window functions and a recursive CTE where a rule is sequential.
Message ids have no statement because DuckDB has no Keccak-256.
"""

from __future__ import annotations

# Topic-0 hash, type name and data-word count of the 19 catalogued events.
_EVENT_CATALOG = """
event_catalog(topic0, type, words) AS (
    VALUES
    ('0x1370d6672cb4a1914b5298673259e17877c7ebf58dc47c47efccb757187c1f4d', 'wrap_as_public_handle', 3),
    ('0x39e9fe4ef5775b41f10d058c793455cec69e7f83b0f806228a43907cc9791839', 'add', 3),
    ('0x07fac87f278e536872057346d5204a1ee81edcb56a4eab88f027bc354ba12342', 'sub', 3),
    ('0xf58aa3915d4aa885128394d9f7f9c798291e8bb2120e5bffab9119dd8c7a38b6', 'mul', 3),
    ('0x11ca51c9cc5c2666d096fe216bc8ced70b95b29de7e023fe93b9e246d4f5bd57', 'div', 3),
    ('0xa3f1e3dc067c6ea13ee29fa088eacd4be5fdf42a000e0ce06b084117479fbf82', 'safe_add', 4),
    ('0x68ed827646a45b3b79650d59a3d988a3ca57d8c7d551bae8e93e114e9bc6be21', 'safe_sub', 4),
    ('0x67db0d27549a04974c93723c0f1ade3480d305a8d3ed91b83d09b817bc27c2b9', 'safe_mul', 4),
    ('0x2dabc4b37169e7fc65814699f7849bfdd0391ec641e4f53efbf2077428928ec5', 'safe_div', 4),
    ('0x6ee26563b43387f86c354e34301f94a23571ab1ace56b10d0f7d3ab64c5eafcd', 'eq', 3),
    ('0x0f33343f234cd09065311262990a6019fa0c421f5242f60bc414e4583f012749', 'ne', 3),
    ('0xae2be09df15121983b1d41a2a7247643f0a0d25b3906e50827bfa10295e25b01', 'ge', 3),
    ('0x914e0104956a1f6e65c562db56add7f3735e2badc127756e0531c0992ca57b09', 'gt', 3),
    ('0x46314c01be675ae168daf399eade5ec333ca96cd392fef4e77a2fbc7ca07a935', 'le', 3),
    ('0x60e29c31d5acaf9537691eea9f08f22168cad76d3b854c099af8c840d13b19b1', 'lt', 3),
    ('0xa452dd2476c4fc88c32a757db9ee8a8c320b13c923775830798e75ff9e652b53', 'select', 4),
    ('0xdd42b3f1048c79e541c02a9d330faae62f281c8d1230ff82bc9bcea240d318a3', 'transfer', 6),
    ('0x8ba8689392554435fc74f26295740e476b61a8ccc3932ab0a7ae20618336e3ce', 'mint', 6),
    ('0xeb9e2cc624056c52e83ec40b1f663837d10a4b19b2ff6903313d317204b4e641', 'burn', 6)
)"""

# Logs of the default contract (watched contract 1) on chain 421614.
_DEFAULT_SOURCE = """
src AS (
    SELECT l.*, (SELECT lower(trim(address)) FROM watched_contracts WHERE contract_id = 1) AS w_address,
           CAST(NULL AS BIGINT) AS contract_id
    FROM chain_logs l
    WHERE l.chain_id = 421614
)"""

# Logs of every watched contract, once per configuration row.
_WATCHED_SOURCE = """
src AS (
    SELECT l.*, w.w_address, w.contract_id
    FROM chain_logs l
    JOIN (SELECT contract_id, chain_id AS w_chain, lower(trim(address)) AS w_address FROM watched_contracts) w
      ON l.chain_id = w.w_chain AND lower(l.address) = w.w_address
)"""

# Logs of any watched contract, once each.
_WATCHED_ONCE_SOURCE = """
src AS (
    SELECT l.*, w.w_address, CAST(NULL AS BIGINT) AS contract_id
    FROM chain_logs l
    JOIN (SELECT DISTINCT chain_id AS w_chain, lower(trim(address)) AS w_address FROM watched_contracts) w
      ON l.chain_id = w.w_chain AND lower(l.address) = w.w_address
)"""

_CLASSIFY_AND_DECODE = """
classified AS (
    SELECT s.*, k.type, k.words,
        CASE
            WHEN lower(s.address) <> s.w_address THEN 'foreign_address'
            WHEN len(s.topics) = 0 THEN 'no_topics'
            WHEN k.type IS NULL THEN 'unknown_signature'
            WHEN len(s.topics) < 2 THEN 'missing_caller_topic'
            WHEN NOT regexp_full_match(lower(s.topics[2]), '0x[0-9a-f]{64}')
              OR NOT regexp_full_match(lower(s.data), '0x([0-9a-f]{2})*') THEN 'invalid_hex'
            WHEN length(s.data) - 2 < 64 * k.words THEN 'short_data'
            WHEN s.transaction_hash IS NULL OR s.block_number IS NULL OR s.log_index IS NULL
                THEN 'missing_metadata'
        END AS reason
    FROM src s
    LEFT JOIN event_catalog k ON lower(s.topics[1]) = k.topic0
),
words AS (
    SELECT *,
        '0x' || substr(lower(data), 3, 64) AS w1,
        '0x' || substr(lower(data), 67, 64) AS w2,
        '0x' || substr(lower(data), 131, 64) AS w3,
        '0x' || substr(lower(data), 195, 64) AS w4,
        '0x' || substr(lower(data), 259, 64) AS w5,
        '0x' || substr(lower(data), 323, 64) AS w6
    FROM classified
    WHERE reason IS NULL
),
events AS (
    SELECT
        contract_id,
        chain_id, block_number, log_index, lower(transaction_hash) AS transaction_hash,
        '0x' || right(lower(topics[2]), 40) AS caller,
        type,
        CASE WHEN type = 'wrap_as_public_handle' THEN w1 END AS value,
        CASE WHEN type = 'wrap_as_public_handle'
             THEN CAST(CAST(('0x' || substr(w2, 65, 2)) AS INTEGER) AS SMALLINT) END AS tee_type,
        CASE WHEN type = 'wrap_as_public_handle' THEN w3 END AS handle,
        CASE WHEN type IN ('add','sub','mul','div','safe_add','safe_sub','safe_mul','safe_div',
                           'eq','ne','ge','gt','le','lt') THEN w1 END AS left_hand_operand,
        CASE WHEN type IN ('add','sub','mul','div','safe_add','safe_sub','safe_mul','safe_div',
                           'eq','ne','ge','gt','le','lt') THEN w2 END AS right_hand_operand,
        CASE WHEN type = 'select' THEN w1 END AS condition,
        CASE WHEN type = 'select' THEN w2 END AS if_true,
        CASE WHEN type = 'select' THEN w3 END AS if_false,
        CASE WHEN type IN ('transfer','burn') THEN w1 END AS balance_from,
        CASE WHEN type = 'transfer' THEN w2 WHEN type = 'mint' THEN w1 END AS balance_to,
        CASE WHEN type = 'transfer' THEN w3 WHEN type IN ('mint','burn') THEN w2 END AS amount,
        CASE WHEN type IN ('mint','burn') THEN w3 END AS total_supply,
        CASE WHEN type IN ('safe_add','safe_sub','safe_mul','safe_div') THEN w3
             WHEN type IN ('transfer','mint','burn') THEN w4 END AS success,
        CASE WHEN type IN ('add','sub','mul','div','eq','ne','ge','gt','le','lt') THEN w3
             WHEN type IN ('safe_add','safe_sub','safe_mul','safe_div','select') THEN w4 END AS result,
        CASE WHEN type IN ('transfer','burn') THEN w5 END AS new_balance_from,
        CASE WHEN type = 'transfer' THEN w6 WHEN type = 'mint' THEN w5 END AS new_balance_to,
        CASE WHEN type IN ('mint','burn') THEN w6 END AS new_total_supply
    FROM words
)"""

_PAYLOAD = (
    "value, tee_type, handle, left_hand_operand, right_hand_operand, condition, if_true, if_false, "
    "balance_from, balance_to, amount, total_supply, success, result, new_balance_from, "
    "new_balance_to, new_total_supply"
)
_EVENT_COLUMNS = "chain_id, block_number, log_index, transaction_hash, caller, type, " + _PAYLOAD
_LOG_COLUMNS = "chain_id, address, topics, data, block_number, log_index, transaction_hash, ingested_at"

# The order of events inside a transaction record: chain order, then every
# other field with nulls first, so that repeated logs have a fixed order.
_EVENT_ORDER = (
    "block_number, log_index, caller, type, value NULLS FIRST, tee_type NULLS FIRST, "
    "handle NULLS FIRST, left_hand_operand NULLS FIRST, right_hand_operand NULLS FIRST, "
    "condition NULLS FIRST, if_true NULLS FIRST, if_false NULLS FIRST, balance_from NULLS FIRST, "
    "balance_to NULLS FIRST, amount NULLS FIRST, total_supply NULLS FIRST, success NULLS FIRST, "
    "result NULLS FIRST, new_balance_from NULLS FIRST, new_balance_to NULLS FIRST, "
    "new_total_supply NULLS FIRST"
)

_DECODED = "WITH " + _EVENT_CATALOG + "," + _DEFAULT_SOURCE + "," + _CLASSIFY_AND_DECODE
_WATCHED = "WITH " + _EVENT_CATALOG + "," + _WATCHED_SOURCE + "," + _CLASSIFY_AND_DECODE
_WATCHED_ONCE = "WITH " + _EVENT_CATALOG + "," + _WATCHED_ONCE_SOURCE + "," + _CLASSIFY_AND_DECODE

# Transaction records flattened: one row per event with its place in the record.
_RECORD_ROWS = (
    _DECODED
    + f""",
record_rows AS (
    SELECT *,
        row_number() OVER (PARTITION BY chain_id, transaction_hash ORDER BY {_EVENT_ORDER}) AS event_position,
        count(*) OVER (PARTITION BY chain_id, transaction_hash) AS event_count
    FROM events
),
records AS (
    SELECT chain_id, transaction_hash, block_number, log_index AS first_log_index, caller, event_count
    FROM record_rows WHERE event_position = 1
)"""
)

READ_LOGS = """
SELECT chain_id, lower(address) AS address, list_transform(topics, lambda t: lower(t)) AS topics,
       lower(data) AS data, block_number, log_index, lower(transaction_hash) AS transaction_hash
FROM chain_logs
"""

FILTER_CONTRACT = f"""
SELECT {_LOG_COLUMNS} FROM chain_logs
WHERE chain_id = 421614
  AND lower(address) = (SELECT lower(trim(address)) FROM watched_contracts WHERE contract_id = 1)
"""

FILTER_SIGNATURES = (
    "WITH "
    + _EVENT_CATALOG
    + f"""
SELECT {_LOG_COLUMNS} FROM chain_logs
WHERE len(topics) > 0 AND lower(topics[1]) IN (SELECT topic0 FROM event_catalog)
"""
)

FILTER_BLOCK_RANGE = f"""
SELECT {_LOG_COLUMNS} FROM chain_logs WHERE block_number BETWEEN 98100000 AND 98400000
"""

DROP_INCOMPLETE = f"""
SELECT {_LOG_COLUMNS} FROM chain_logs
WHERE transaction_hash IS NOT NULL AND block_number IS NOT NULL AND log_index IS NOT NULL
"""

REJECTED_LOGS = (
    _DECODED
    + f"""
SELECT {_LOG_COLUMNS}, reason FROM classified WHERE reason IS NOT NULL
"""
)

DECODE_EVENTS = _DECODED + f"\nSELECT {_EVENT_COLUMNS} FROM events\n"

_KEY = "chain_id, block_number, log_index, transaction_hash, caller, type"

WRAP_EVENTS = _DECODED + f"""
SELECT {_KEY}, value, tee_type, handle FROM events WHERE type = 'wrap_as_public_handle'
"""
ARITHMETIC_EVENTS = _DECODED + f"""
SELECT {_KEY}, left_hand_operand, right_hand_operand, result FROM events
WHERE type IN ('add', 'sub', 'mul', 'div')
"""
SAFE_ARITHMETIC_EVENTS = _DECODED + f"""
SELECT {_KEY}, left_hand_operand, right_hand_operand, success, result FROM events
WHERE type IN ('safe_add', 'safe_sub', 'safe_mul', 'safe_div')
"""
COMPARISON_EVENTS = _DECODED + f"""
SELECT {_KEY}, left_hand_operand, right_hand_operand, result FROM events
WHERE type IN ('eq', 'ne', 'ge', 'gt', 'le', 'lt')
"""
SELECT_EVENTS = _DECODED + f"""
SELECT {_KEY}, condition, if_true, if_false, result FROM events WHERE type = 'select'
"""
TRANSFER_EVENTS = _DECODED + f"""
SELECT {_KEY}, balance_from, balance_to, amount, success, new_balance_from, new_balance_to
FROM events WHERE type = 'transfer'
"""
MINT_EVENTS = _DECODED + f"""
SELECT {_KEY}, balance_to, amount, total_supply, success, new_balance_to, new_total_supply
FROM events WHERE type = 'mint'
"""
BURN_EVENTS = _DECODED + f"""
SELECT {_KEY}, balance_from, amount, total_supply, success, new_balance_from, new_total_supply
FROM events WHERE type = 'burn'
"""

ORDER_EVENTS = _DECODED + f"""
SELECT {_EVENT_COLUMNS},
    row_number() OVER (PARTITION BY chain_id, block_number
                       ORDER BY log_index, transaction_hash, caller, type, value NULLS FIRST,
                                tee_type NULLS FIRST, handle NULLS FIRST, left_hand_operand NULLS FIRST,
                                right_hand_operand NULLS FIRST, condition NULLS FIRST, if_true NULLS FIRST,
                                if_false NULLS FIRST, balance_from NULLS FIRST, balance_to NULLS FIRST,
                                amount NULLS FIRST, total_supply NULLS FIRST, success NULLS FIRST,
                                result NULLS FIRST, new_balance_from NULLS FIRST,
                                new_balance_to NULLS FIRST, new_total_supply NULLS FIRST) AS position
FROM events
"""

TRANSACTION_SUMMARY = _RECORD_ROWS + """
SELECT chain_id, transaction_hash, block_number, first_log_index, caller, event_count FROM records
"""

ORDER_TRANSACTIONS = _RECORD_ROWS + """
SELECT chain_id, transaction_hash, block_number, first_log_index,
    row_number() OVER (PARTITION BY chain_id, block_number ORDER BY first_log_index, transaction_hash)
        AS block_position,
    row_number() OVER (PARTITION BY chain_id ORDER BY block_number, first_log_index, transaction_hash)
        AS chain_position
FROM records
"""

FLATTEN_EVENTS = _RECORD_ROWS + f"""
SELECT r.chain_id, r.transaction_hash, r.event_position, t.block_number AS tx_block_number,
       t.caller AS tx_caller, r.event_count, r.log_index, r.caller, r.type,
       r.value, r.tee_type, r.handle, r.left_hand_operand, r.right_hand_operand, r.condition,
       r.if_true, r.if_false, r.balance_from, r.balance_to, r.amount, r.total_supply, r.success,
       r.result, r.new_balance_from, r.new_balance_to, r.new_total_supply
FROM record_rows r JOIN records t USING (chain_id, transaction_hash)
"""

TYPE_TRANSITIONS = _RECORD_ROWS + """
SELECT a.chain_id, a.type AS from_type, b.type AS to_type, count(*) AS pairs,
       count(DISTINCT a.transaction_hash) AS transactions
FROM record_rows a
JOIN record_rows b
  ON a.chain_id = b.chain_id AND a.transaction_hash = b.transaction_hash
 AND b.event_position = a.event_position + 1
GROUP BY 1, 2, 3
"""

RANGE_SUMMARY = _RECORD_ROWS + """,
span AS (SELECT min(block_number) AS s, max(block_number) AS h FROM records WHERE chain_id = 421614),
ranges AS (
    SELECT 421614 AS chain_id, g.start_block, least(g.start_block + 49, span.h) AS end_block
    FROM span, (SELECT unnest(generate_series(span.s, span.h, 50)) AS start_block FROM span) g
)
SELECT r.chain_id, r.start_block, r.end_block,
    (SELECT count(*) FROM records t
      WHERE t.chain_id = r.chain_id AND t.block_number BETWEEN r.start_block AND r.end_block) AS tx_count
FROM ranges r
"""

_ENCODED = _RECORD_ROWS + """,
event_json AS (
    SELECT chain_id, transaction_hash, event_position,
        '{"logIndex":' || log_index || ',"caller":"' || caller || '","type":"' || type || '"'
        || coalesce(',"value":"' || value || '"', '')
        || coalesce(',"teeType":' || tee_type, '')
        || coalesce(',"handle":"' || handle || '"', '')
        || coalesce(',"leftHandOperand":"' || left_hand_operand || '"', '')
        || coalesce(',"rightHandOperand":"' || right_hand_operand || '"', '')
        || coalesce(',"condition":"' || condition || '"', '')
        || coalesce(',"ifTrue":"' || if_true || '"', '')
        || coalesce(',"ifFalse":"' || if_false || '"', '')
        || coalesce(',"balanceFrom":"' || balance_from || '"', '')
        || coalesce(',"balanceTo":"' || balance_to || '"', '')
        || coalesce(',"amount":"' || amount || '"', '')
        || coalesce(',"totalSupply":"' || total_supply || '"', '')
        || coalesce(',"success":"' || success || '"', '')
        || coalesce(',"result":"' || result || '"', '')
        || coalesce(',"newBalanceFrom":"' || new_balance_from || '"', '')
        || coalesce(',"newBalanceTo":"' || new_balance_to || '"', '')
        || coalesce(',"newTotalSupply":"' || new_total_supply || '"', '')
        || '}' AS doc
    FROM record_rows
),
encoded AS (
    SELECT t.chain_id, t.transaction_hash,
        '{"chainId":' || t.chain_id || ',"caller":"' || t.caller || '","blockNumber":' || t.block_number
        || ',"transactionHash":"' || t.transaction_hash || '","events":['
        || (SELECT string_agg(e.doc, ',' ORDER BY e.event_position) FROM event_json e
             WHERE e.chain_id = t.chain_id AND e.transaction_hash = t.transaction_hash)
        || ']}' AS payload
    FROM records t
)"""

ENCODE_MESSAGES = _ENCODED + "\nSELECT chain_id, transaction_hash, payload FROM encoded\n"

MESSAGE_SUBJECTS = _RECORD_ROWS + """
SELECT chain_id, transaction_hash, 'confidential.tx.' || transaction_hash AS subject FROM records
"""

PAYLOAD_SIZE_STATS = _ENCODED + """,
sized AS (SELECT chain_id, transaction_hash, strlen(payload) AS bytes FROM encoded)
SELECT chain_id, count(*) AS messages, sum(bytes)::BIGINT AS total_bytes, min(bytes)::BIGINT AS min_bytes,
       max(bytes)::BIGINT AS max_bytes, avg(bytes)::DOUBLE AS avg_bytes,
       arg_min(transaction_hash, (-bytes, transaction_hash)) AS largest_transaction
FROM sized GROUP BY chain_id
"""

REJECT_SUMMARY = _WATCHED + """
SELECT chain_id, contract_id, reason, rejected, rejected / total AS share
FROM (
    SELECT chain_id, contract_id, reason, count(*) AS rejected,
           sum(count(*)) OVER (PARTITION BY chain_id, contract_id) AS total
    FROM classified GROUP BY chain_id, contract_id, reason
)
WHERE reason IS NOT NULL AND reason <> 'foreign_address'
"""

EVENT_TYPE_COUNTS = _WATCHED + """
SELECT chain_id, contract_id, type, count(*) AS events, count(DISTINCT transaction_hash) AS transactions,
       count(DISTINCT caller) AS callers
FROM events GROUP BY chain_id, contract_id, type
"""

CALLER_ACTIVITY = _WATCHED_ONCE + """,
per_type AS (
    SELECT chain_id, caller, type, count(*) AS n,
           row_number() OVER (PARTITION BY chain_id, caller ORDER BY count(*) DESC, type) AS r
    FROM events GROUP BY chain_id, caller, type
)
SELECT e.chain_id, e.caller, count(*) AS events, count(DISTINCT e.transaction_hash) AS transactions,
       count(DISTINCT e.type) AS types, min(e.block_number) AS first_block, max(e.block_number) AS last_block,
       (SELECT p.type FROM per_type p WHERE p.chain_id = e.chain_id AND p.caller = e.caller AND p.r = 1)
           AS top_type
FROM events e GROUP BY e.chain_id, e.caller
"""

TOP_CALLERS = _WATCHED_ONCE + """
SELECT chain_id, rank, caller, events, share FROM (
    SELECT chain_id, caller, count(*) AS events,
           row_number() OVER (PARTITION BY chain_id ORDER BY count(*) DESC, caller) AS rank,
           count(*) / sum(count(*)) OVER (PARTITION BY chain_id) AS share
    FROM events GROUP BY chain_id, caller
) WHERE rank <= 10
"""

BLOCK_ACTIVITY = _DECODED + """,
contract_logs AS (SELECT * FROM classified WHERE reason IS NULL OR reason <> 'foreign_address'),
tx_counts AS (
    SELECT chain_id, block_number, lower(transaction_hash) AS tx, count(*) AS n
    FROM contract_logs WHERE reason IS NULL GROUP BY 1, 2, 3
)
SELECT c.chain_id, c.block_number, count(*) AS logs,
       count(*) FILTER (WHERE reason IS NULL) AS events,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(DISTINCT lower(transaction_hash)) FILTER (WHERE reason IS NULL) AS transactions,
       coalesce((SELECT max(n) FROM tx_counts t
                  WHERE t.chain_id = c.chain_id AND t.block_number = c.block_number), 0) AS max_events_per_tx
FROM contract_logs c WHERE c.block_number IS NOT NULL
GROUP BY c.chain_id, c.block_number
"""

REPEATED_LOGS = """
SELECT chain_id, block_number, log_index, transaction_hash, address, count(*) AS copies,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (
    SELECT chain_id, lower(address) AS address, list_transform(topics, lambda t: lower(t)) AS topics,
           lower(data) AS data, block_number, log_index, lower(transaction_hash) AS transaction_hash,
           ingested_at
    FROM chain_logs
)
GROUP BY chain_id, address, topics, data, block_number, log_index, transaction_hash
HAVING count(*) >= 2
"""

SPLIT_TRANSACTIONS = _WATCHED_ONCE + """
SELECT chain_id, transaction_hash, list(DISTINCT block_number ORDER BY block_number) AS blocks,
       min(block_number) AS message_block, count(*) AS events
FROM events GROUP BY chain_id, transaction_hash
HAVING count(DISTINCT block_number) >= 2
"""

CROSS_CHAIN_HASHES = """
SELECT lower(transaction_hash) AS transaction_hash, list(DISTINCT chain_id ORDER BY chain_id) AS chains,
       count(*) AS logs
FROM chain_logs WHERE transaction_hash IS NOT NULL
GROUP BY lower(transaction_hash)
HAVING count(DISTINCT chain_id) >= 2
"""

CONTRACT_DAILY_ACTIVITY = _WATCHED + """
SELECT contract_id, CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS logs,
       count(*) FILTER (WHERE reason IS NULL) AS events,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(DISTINCT lower(transaction_hash)) FILTER (WHERE reason IS NULL) AS transactions,
       count(DISTINCT '0x' || right(lower(topics[2]), 40)) FILTER (WHERE reason IS NULL) AS callers
FROM classified
GROUP BY 1, 2
"""

LATE_LOG_REPORT = """
WITH d AS (
    SELECT chain_id, block_number, ingested_at,
           epoch_us(ingested_at) - min(epoch_us(ingested_at)) OVER (PARTITION BY chain_id, block_number)
               AS delay_us
    FROM chain_logs WHERE block_number IS NOT NULL
)
SELECT chain_id, date_trunc('hour', timezone('UTC', ingested_at)) AS hour, count(*) AS late_logs,
       count(DISTINCT block_number) AS late_blocks, CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s
FROM d WHERE delay_us > 600000000
GROUP BY 1, 2
"""

NORMALIZE_WATCHED_CONTRACTS = """
WITH n AS (
    SELECT contract_id, chain_id, lower(trim(address)) AS address_norm, start_block FROM watched_contracts
),
p AS (
    SELECT *,
        CASE
            WHEN NOT coalesce(regexp_full_match(address_norm, '0x[0-9a-f]{40}'), false) THEN 'bad_address'
            WHEN address_norm = '0x0000000000000000000000000000000000000000' THEN 'zero_address'
            WHEN NOT coalesce(start_block > 0, false) THEN 'bad_start_block'
            WHEN count(*) OVER (PARTITION BY chain_id, address_norm) > 1 THEN 'duplicate'
        END AS problem
    FROM n
)
SELECT contract_id, chain_id, address_norm, start_block, problem IS NULL AS valid, problem FROM p
"""

DEDUP_MESSAGES = """
WITH RECURSIVE a AS (
    SELECT *, row_number() OVER (PARTITION BY chain_id, transaction_hash ORDER BY published_at, attempt_id) AS rn
    FROM publish_attempts
),
fold(chain_id, transaction_hash, rn, last_accepted, accepted) AS (
    SELECT chain_id, transaction_hash, rn, published_at, true FROM a WHERE rn = 1
    UNION ALL
    SELECT a.chain_id, a.transaction_hash, a.rn,
           CASE WHEN a.published_at >= f.last_accepted + INTERVAL 10 MINUTE THEN a.published_at
                ELSE f.last_accepted END,
           a.published_at >= f.last_accepted + INTERVAL 10 MINUTE
    FROM fold f JOIN a ON a.chain_id = f.chain_id AND a.transaction_hash = f.transaction_hash
                      AND a.rn = f.rn + 1
)
SELECT a.attempt_id, a.chain_id, a.transaction_hash, a.block_number, a.first_log_index, a.published_at
FROM fold f JOIN a USING (chain_id, transaction_hash, rn)
WHERE f.accepted
"""

RETAIN_MESSAGES = """
SELECT attempt_id, chain_id, transaction_hash, block_number, first_log_index, published_at, subject
FROM publish_attempts
WHERE published_at > (SELECT max(published_at) FROM publish_attempts) - INTERVAL 1 DAY
"""

_PENDING = """
first_attempt AS (
    SELECT chain_id, transaction_hash, block_number, first_log_index, published_at AS first_attempt_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY chain_id, transaction_hash
                                     ORDER BY published_at, attempt_id) AS r
        FROM publish_attempts
    ) WHERE r = 1
),
pending AS (
    SELECT f.* FROM first_attempt f
    WHERE NOT EXISTS (SELECT 1 FROM delivery_acks k
                      WHERE k.chain_id = f.chain_id AND k.transaction_hash = f.transaction_hash)
)"""

PENDING_MESSAGES = "WITH " + _PENDING + """
SELECT chain_id, transaction_hash, block_number, first_log_index, first_attempt_at,
       row_number() OVER (PARTITION BY chain_id ORDER BY block_number, first_log_index, transaction_hash)
           AS position
FROM pending
"""

PENDING_BY_RANGE = "WITH " + _PENDING + """,
ranges AS (SELECT chain_id, start_block, max(end_block) AS end_block FROM block_ranges GROUP BY 1, 2)
SELECT r.chain_id, r.start_block, r.end_block, count(*) AS pending, min(p.first_attempt_at) AS oldest_attempt_at
FROM ranges r JOIN pending p ON p.chain_id = r.chain_id AND p.block_number BETWEEN r.start_block AND r.end_block
GROUP BY 1, 2, 3
"""

COMMIT_CURSOR = "WITH " + _PENDING + """,
least_pending AS (SELECT chain_id, min(block_number) AS p FROM pending GROUP BY chain_id),
candidate AS (
    SELECT r.chain_id, max(r.end_block) AS c
    FROM block_ranges r LEFT JOIN least_pending lp USING (chain_id)
    WHERE lp.p IS NULL OR r.end_block < lp.p
    GROUP BY r.chain_id
),
chains AS (SELECT chain_id FROM block_ranges UNION SELECT chain_id FROM reader_cursors),
stored AS (SELECT chain_id, max(last_block) AS s FROM reader_cursors GROUP BY chain_id),
result AS (
    SELECT ch.chain_id, greatest(st.s, ca.c) AS last_block, st.s
    FROM chains ch LEFT JOIN candidate ca USING (chain_id) LEFT JOIN stored st USING (chain_id)
)
SELECT chain_id, last_block, (s IS NULL OR last_block <> s) AS moved FROM result WHERE last_block IS NOT NULL
"""

RESUME_LOGS = f"""
SELECT {_LOG_COLUMNS} FROM chain_logs
WHERE chain_id = 421614
  AND block_number >= (SELECT last_block + 1 FROM reader_cursors WHERE chain_id = 421614)
"""

CHAIN_LAG = """
WITH latest AS (
    SELECT chain_id, head_block FROM (
        SELECT *, row_number() OVER (PARTITION BY chain_id ORDER BY observed_at DESC, head_block DESC) AS r
        FROM chain_heads
    ) WHERE r = 1
),
seen AS (SELECT chain_id, max(block_number) AS b FROM chain_logs GROUP BY chain_id),
h AS (
    SELECT c.chain_id, coalesce(l.head_block, s.b) AS head_block, c.last_block
    FROM reader_cursors c LEFT JOIN latest l USING (chain_id) LEFT JOIN seen s USING (chain_id)
)
SELECT chain_id, head_block, last_block, greatest(head_block - last_block, 0) AS lag,
       greatest(head_block - last_block, 0) <= 1 AS caught_up
FROM h
"""

READER_PROGRESS = """
WITH o AS (
    SELECT *, max(end_block) OVER (PARTITION BY chain_id ORDER BY start_block, end_block
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM block_ranges
)
SELECT chain_id, count(*) AS ranges, min(start_block) AS first_block, max(end_block) AS last_block,
       sum(greatest(end_block - greatest(start_block - 1, coalesce(prev_end, start_block - 1)), 0))::BIGINT
           AS blocks_covered,
       (max(end_block) - min(start_block) + 1
        - sum(greatest(end_block - greatest(start_block - 1, coalesce(prev_end, start_block - 1)), 0)))::BIGINT
           AS gap_blocks,
       count(*) FILTER (WHERE start_block <= prev_end) AS overlapping_ranges,
       max(read_at) AS last_read_at
FROM o GROUP BY chain_id
"""

ACK_LATENCY_BY_HOUR = """
WITH m AS (
    SELECT chain_id, transaction_hash, min(published_at) AS sent_at, count(*) AS attempts
    FROM publish_attempts GROUP BY 1, 2
),
a AS (SELECT chain_id, transaction_hash, min(acked_at) AS acked_at FROM delivery_acks GROUP BY 1, 2),
l AS (
    SELECT m.chain_id, date_trunc('hour', timezone('UTC', m.sent_at)) AS hour, m.attempts,
           CAST(floor((epoch_us(a.acked_at) - epoch_us(m.sent_at)) / 1000) AS BIGINT) AS latency_ms
    FROM m LEFT JOIN a USING (chain_id, transaction_hash)
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY chain_id, hour ORDER BY latency_ms NULLS LAST) AS rk,
           count(latency_ms) OVER (PARTITION BY chain_id, hour) AS n
    FROM l
)
SELECT chain_id, hour, count(*) AS messages, count(latency_ms) AS acked,
       sum(attempts - 1)::BIGINT AS repeats,
       max(latency_ms) FILTER (WHERE latency_ms IS NOT NULL AND rk = (n * 50 + 99) // 100) AS p50_ms,
       max(latency_ms) FILTER (WHERE latency_ms IS NOT NULL AND rk = (n * 95 + 99) // 100) AS p95_ms
FROM r GROUP BY 1, 2
"""

_RPC_LINES = """
r AS (
    SELECT *,
        CASE
            WHEN NOT json_valid(log_json) THEN 'invalid_json'
            WHEN json_type(log_json) <> 'OBJECT' THEN 'not_an_object'
            WHEN coalesce(json_type(log_json, '$.address'), '') <> 'VARCHAR' THEN 'bad_address'
            WHEN coalesce(json_type(log_json, '$.topics'), '') <> 'ARRAY' THEN 'bad_topics'
            WHEN NOT coalesce(list_bool_and(list_transform(json_extract(log_json, '$.topics[*]'),
                                                           lambda t: json_type(t) = 'VARCHAR')), true)
                THEN 'bad_topics'
            WHEN coalesce(json_type(log_json, '$.data'), '') <> 'VARCHAR' THEN 'bad_data'
        END AS reason
    FROM (SELECT * FROM rpc_log_json WHERE json_valid(log_json)
          UNION ALL
          SELECT * FROM rpc_log_json WHERE NOT json_valid(log_json))
),
p AS (
    SELECT r.*, CASE WHEN reason IS NULL THEN log_json END AS ok_json FROM r
),
q AS (
    SELECT *,
        CASE WHEN regexp_full_match(lower(json_extract_string(ok_json, '$.blockNumber')), '0x[0-9a-f]+')
             THEN try_cast(lower(json_extract_string(ok_json, '$.blockNumber')) AS BIGINT) END AS block_number,
        CASE WHEN regexp_full_match(lower(json_extract_string(ok_json, '$.logIndex')), '0x[0-9a-f]+')
             THEN try_cast(lower(json_extract_string(ok_json, '$.logIndex')) AS BIGINT) END AS log_index,
        CASE WHEN json_type(ok_json, '$.removed') = 'BOOLEAN'
             THEN json_extract(ok_json, '$.removed')::VARCHAR = 'true' ELSE false END AS removed
    FROM p
)"""

BACKFILL_RPC_JSON = "WITH " + _RPC_LINES + """
SELECT line_id, chain_id,
    lower(json_extract_string(ok_json, '$.address')) AS address,
    list_transform(json_extract_string(ok_json, '$.topics[*]'), lambda t: lower(t)) AS topics,
    lower(json_extract_string(ok_json, '$.data')) AS data,
    block_number, log_index,
    lower(json_extract_string(ok_json, '$.transactionHash')) AS transaction_hash
FROM q WHERE reason IS NULL
"""

RPC_BACKFILL_REPORT = "WITH " + _RPC_LINES + """
SELECT response_id, max(chain_id) AS chain_id, count(*) AS lines,
    count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
    count(*) FILTER (WHERE reason IS NULL AND removed) AS removed,
    count(*) - count(DISTINCT log_json) AS repeated,
    min(block_number) AS min_block,
    max(block_number) AS max_block,
    min(fetched_at) AS fetched_at
FROM q GROUP BY response_id
"""

MERGE_DELIVERY_STATE = """
WITH a AS (
    SELECT chain_id, transaction_hash, count(*) AS attempts, min(published_at) AS first_attempt_at,
           max(published_at) AS last_attempt_at,
           arg_min(block_number, (published_at, attempt_id)) AS block_number,
           arg_min(first_log_index, (published_at, attempt_id)) AS first_log_index
    FROM publish_attempts GROUP BY 1, 2
),
k AS (SELECT chain_id, transaction_hash, count(*) AS ack_count, min(acked_at) AS first_ack_at
      FROM delivery_acks GROUP BY 1, 2)
SELECT a.chain_id, a.transaction_hash, a.block_number, a.first_log_index, a.attempts, a.first_attempt_at,
       a.last_attempt_at, coalesce(k.ack_count, 0) AS ack_count, k.first_ack_at,
       coalesce(k.ack_count, 0) > 0 AS acked
FROM a LEFT JOIN k USING (chain_id, transaction_hash)
"""

# Final results of the streaming jobs over a whole stored table.

STREAM_DECODE_EVENTS = DECODE_EVENTS

STREAM_REJECT_QUARANTINE = REJECTED_LOGS

DEDUP_STREAM = DEDUP_MESSAGES

STREAM_PENDING_BACKLOG = "WITH " + _PENDING + """
SELECT chain_id, transaction_hash, block_number, first_log_index, first_attempt_at FROM pending
"""

STREAM_LOGS = """
WITH heads AS (
    SELECT chain_id, arg_max(head_block, (observed_at, head_block)) AS head_block
    FROM chain_heads GROUP BY chain_id
)
SELECT l.chain_id, lower(l.address) AS address, list_transform(l.topics, lambda t: lower(t)) AS topics,
       lower(l.data) AS data, l.block_number, l.log_index, lower(l.transaction_hash) AS transaction_hash
FROM chain_logs l JOIN heads h ON l.chain_id = h.chain_id
WHERE l.block_number <= h.head_block
"""

STREAM_EVENT_TYPE_COUNTS = _WATCHED_ONCE + """
SELECT chain_id, type, count(*) AS events, count(DISTINCT lower(transaction_hash)) AS transactions
FROM events GROUP BY chain_id, type
"""

STREAM_LOGS_PER_WINDOW = """
SELECT chain_id,
       make_timestamp(CAST(floor(epoch_us(ingested_at) / 600000000) AS BIGINT) * 600000000) AS window_start,
       count(*) AS logs,
       count(*) FILTER (WHERE block_number IS NULL OR log_index IS NULL OR transaction_hash IS NULL)
           AS null_metadata,
       count(DISTINCT block_number) AS blocks
FROM chain_logs
GROUP BY 1, 2
"""

# Published messages. The id column calls keccak256(text), which DuckDB lacks; a caller that
# wants these statements registers it as a function first, so they are not offered for plain DuckDB.

_MESSAGE_SELECT = """
SELECT r.chain_id, r.block_number, r.first_log_index, r.transaction_hash,
       'confidential.tx.' || r.transaction_hash AS subject,
       keccak256(CAST(r.chain_id AS VARCHAR) || ':' || r.transaction_hash) AS message_id, e.payload
FROM records r JOIN encoded e USING (chain_id, transaction_hash), span
WHERE r.block_number BETWEEN span.s AND span.e
  AND NOT EXISTS (SELECT 1 FROM publish_attempts p
                  WHERE p.chain_id = r.chain_id AND p.transaction_hash = r.transaction_hash
                    AND p.block_number BETWEEN span.s AND span.e)
"""

# New messages of the default contract's records over the records' block span.
PUBLISH_MESSAGES_WITH_IDS = _ENCODED + """,
span AS (SELECT min(block_number) AS s, max(block_number) AS e FROM records)""" + _MESSAGE_SELECT

# Batch ingest over the whole block span of chain 421614.
INGEST_LOGS_BATCH_WITH_IDS = _ENCODED + """,
span AS (SELECT min(block_number) AS s, max(block_number) AS e FROM chain_logs WHERE chain_id = 421614)
""" + _MESSAGE_SELECT

# Start-up ingest: from the stored cursor plus one (else the contract's start block) to the latest head;
# only logs of those blocks are grouped.
_RESUME_SOURCE = """
span AS (
    SELECT coalesce((SELECT max(last_block) + 1 FROM reader_cursors WHERE chain_id = 421614),
                    (SELECT start_block FROM watched_contracts WHERE contract_id = 1)) AS s,
           (SELECT arg_max(head_block, (observed_at, head_block)) FROM chain_heads WHERE chain_id = 421614) AS e
),
src AS (
    SELECT l.*, (SELECT lower(trim(address)) FROM watched_contracts WHERE contract_id = 1) AS w_address,
           CAST(NULL AS BIGINT) AS contract_id
    FROM chain_logs l, span
    WHERE l.chain_id = 421614 AND l.block_number BETWEEN span.s AND span.e
)"""
RESUME_INGEST_WITH_IDS = _ENCODED.replace(_DEFAULT_SOURCE, _RESUME_SOURCE) + _MESSAGE_SELECT

# Message id of every transaction record; needs keccak256(text) registered, like the statements above.
MESSAGE_IDS_WITH_KECCAK = _RECORD_ROWS + """
SELECT chain_id, transaction_hash, keccak256(CAST(chain_id AS VARCHAR) || ':' || transaction_hash) AS message_id
FROM records
"""

# Answers of chain nodes. The statements below list blocks one by one where the jobs work on ranges.
_REPLIES = """
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM node_replies
),
good AS (
    SELECT chain_id, from_block, to_block, received_at, reply_id, json_extract(j, '$.result[*]') AS logs
    FROM parsed
    WHERE status = 200 AND json_type(j, '$.result') = 'ARRAY' AND coalesce(json_type(j, '$.error'), 'NULL') = 'NULL'
      AND len(list_filter(json_extract(j, '$.result[*]'), lambda l:
              json_type(l, '$.address') IS DISTINCT FROM 'VARCHAR' OR json_type(l, '$.data') IS DISTINCT FROM 'VARCHAR'
              OR json_type(l, '$.topics') IS DISTINCT FROM 'ARRAY')) = 0
),
fetched AS (
    SELECT chain_id, reply_id,
        lower(json_extract_string(l, '$.address')) AS address,
        list_transform(json_extract_string(l, '$.topics[*]'), lambda t: lower(t)) AS topics,
        lower(json_extract_string(l, '$.data')) AS data,
        try_cast(lower(json_extract_string(l, '$.blockNumber')) AS BIGINT) AS block_number,
        try_cast(lower(json_extract_string(l, '$.logIndex')) AS BIGINT) AS log_index,
        lower(json_extract_string(l, '$.transactionHash')) AS transaction_hash
    FROM (SELECT chain_id, reply_id, unnest(logs) AS l FROM good)
),
first_of_range AS (
    SELECT arg_min(reply_id, (received_at, reply_id)) AS reply_id FROM good GROUP BY chain_id, from_block, to_block
),
answered AS (
    SELECT chain_id, block, arg_min(reply_id, (received_at, reply_id)) AS reply_id
    FROM (SELECT *, unnest(range(from_block, to_block + 1)) AS block FROM good) GROUP BY chain_id, block
)"""

_RAW_LOG = "chain_id, address, topics, data, block_number, log_index, transaction_hash"

FETCH_LOGS = "WITH " + _REPLIES + f" SELECT {_RAW_LOG} FROM fetched JOIN first_of_range USING (reply_id)"

FOLLOW_NODE_LOGS = "WITH " + _REPLIES + f""",
wanted AS (
    SELECT chain_id, head, unnest(range(first, head + 1)) AS block
    FROM (SELECT chain_id, min(from_block) AS first FROM node_replies GROUP BY 1)
    JOIN (SELECT chain_id, max(head_block) AS head FROM chain_heads GROUP BY 1) USING (chain_id)
),
reached AS (
    SELECT chain_id, coalesce(min(block) FILTER (WHERE reply_id IS NULL) - 1, max(head)) AS last
    FROM wanted LEFT JOIN answered USING (chain_id, block) GROUP BY chain_id
)
SELECT {_RAW_LOG}
FROM fetched f
WHERE EXISTS (SELECT 1 FROM answered a WHERE a.chain_id = f.chain_id AND a.block = f.block_number AND a.reply_id = f.reply_id)
  AND block_number BETWEEN (SELECT min(from_block) FROM node_replies n WHERE n.chain_id = f.chain_id)
                       AND (SELECT last FROM reached r WHERE r.chain_id = f.chain_id)
"""

FIND_UNREAD_BLOCKS = "WITH " + _REPLIES + """,
firsts AS (
    SELECT chain_id, min(b) AS first
    FROM (SELECT chain_id, start_block AS b FROM watched_contracts UNION ALL
          SELECT chain_id, start_block FROM block_ranges UNION ALL SELECT chain_id, from_block FROM node_replies)
    GROUP BY 1
),
unread AS (
    SELECT chain_id, unnest(range(first, head + 1)) AS block
    FROM firsts JOIN (SELECT chain_id, max(head_block) AS head FROM chain_heads GROUP BY 1) USING (chain_id)
    EXCEPT SELECT chain_id, block FROM answered
    EXCEPT SELECT chain_id, unnest(range(start_block, end_block + 1)) FROM block_ranges
),
stretches AS (
    SELECT chain_id, min(block) AS from_block, max(block) AS to_block
    FROM (SELECT *, block - row_number() OVER (PARTITION BY chain_id ORDER BY block) AS island FROM unread)
    GROUP BY chain_id, island
)
SELECT chain_id, from_block, to_block, to_block - from_block + 1 AS blocks,
       coalesce(from_block <= (SELECT max(last_block) FROM reader_cursors c WHERE c.chain_id = s.chain_id), false) AS skipped
FROM stretches s
"""

BUILD_LOG_ARCHIVE = "WITH " + _RPC_LINES + "," + _REPLIES + f""",
stored AS (
    SELECT chain_id, lower(address) AS address, list_transform(topics, lambda t: lower(t)) AS topics, lower(data) AS data,
           block_number, log_index, lower(transaction_hash) AS transaction_hash
    FROM chain_logs
    UNION ALL
    SELECT chain_id, lower(json_extract_string(ok_json, '$.address')),
           list_transform(json_extract_string(ok_json, '$.topics[*]'), lambda t: lower(t)),
           lower(json_extract_string(ok_json, '$.data')), block_number, log_index,
           lower(json_extract_string(ok_json, '$.transactionHash'))
    FROM q WHERE reason IS NULL
    UNION ALL
    SELECT {_RAW_LOG} FROM fetched JOIN first_of_range USING (reply_id)
),
once AS (
    SELECT {_RAW_LOG}, count(*) AS copies FROM stored
    WHERE block_number IS NOT NULL AND log_index IS NOT NULL AND transaction_hash IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY chain_id, block_number, log_index) > 1 AS contested FROM once
"""

_AUDIT = """
e AS (
    SELECT chain_id, transaction_hash, count(*) AS events, min((block_number, log_index)) AS header FROM events GROUP BY 1, 2
),
a AS (
    SELECT chain_id, lower(transaction_hash) AS transaction_hash, count(*) AS attempts,
           arg_min((block_number, first_log_index), (published_at, attempt_id)) AS header
    FROM publish_attempts GROUP BY 1, 2
),
t AS (
    SELECT coalesce(e.chain_id, a.chain_id) AS chain_id, coalesce(e.transaction_hash, a.transaction_hash) AS transaction_hash,
           CASE WHEN events IS NULL THEN a.header[1] ELSE e.header[1] END AS block_number,
           coalesce(events, 0) AS events, coalesce(attempts, 0) AS attempts,
           CASE WHEN events IS NOT NULL AND attempts IS NOT NULL
                THEN e.header[1] = a.header[1] AND e.header[2] = a.header[2] END AS header_matches
    FROM e FULL JOIN a ON e.chain_id = a.chain_id AND e.transaction_hash = a.transaction_hash
),
blocks AS (SELECT DISTINCT chain_id, unnest(range(start_block, end_block + 1)) AS block_number FROM block_ranges),
acked AS (SELECT DISTINCT chain_id, lower(transaction_hash) AS transaction_hash, true AS acked FROM delivery_acks),
audit AS (
SELECT t.*, CASE WHEN events = 0 THEN 'unexpected'
                 WHEN attempts > 0 AND acked THEN 'delivered'
                 WHEN attempts > 0 THEN 'unacknowledged'
                 WHEN b.block_number IS NULL THEN 'unread'
                 ELSE 'missing' END AS status
FROM t LEFT JOIN acked USING (chain_id, transaction_hash)
LEFT JOIN blocks b ON b.chain_id = t.chain_id AND b.block_number = t.block_number
)"""
AUDIT_DELIVERY = _WATCHED_ONCE + "," + _AUDIT + " SELECT * FROM audit"

# Messages that must be sent again; needs keccak256(text), like the published messages above.
REPAIR_DELIVERY_WITH_IDS = _ENCODED.replace(_DEFAULT_SOURCE, _WATCHED_ONCE_SOURCE) + "," + _AUDIT + """,
needed AS (
    SELECT chain_id, transaction_hash, CASE WHEN status IN ('missing', 'unacknowledged') THEN status ELSE 'wrong_header' END AS reason
    FROM audit WHERE status IN ('missing', 'unacknowledged') OR status = 'delivered' AND NOT header_matches
)
SELECT r.chain_id, r.block_number, r.first_log_index, r.transaction_hash, 'confidential.tx.' || r.transaction_hash AS subject,
       keccak256(CAST(r.chain_id AS VARCHAR) || ':' || r.transaction_hash) AS message_id, n2.payload, reason,
       row_number() OVER (PARTITION BY r.chain_id ORDER BY r.block_number, r.first_log_index, r.transaction_hash) AS position
FROM records r JOIN needed USING (chain_id, transaction_hash) JOIN encoded n2 USING (chain_id, transaction_hash)
"""

# Messages of all logs followed from the nodes, whatever their contract.
INGEST_FROM_NODE_WITH_IDS = _ENCODED.replace(_DEFAULT_SOURCE, f"""
src AS (SELECT f.*, lower(f.address) AS w_address, CAST(NULL AS BIGINT) AS contract_id FROM ({FOLLOW_NODE_LOGS}) f)""") + """
SELECT r.chain_id, r.block_number, r.first_log_index, r.transaction_hash, 'confidential.tx.' || r.transaction_hash AS subject,
       keccak256(CAST(r.chain_id AS VARCHAR) || ':' || r.transaction_hash) AS message_id, e.payload
FROM records r JOIN encoded e USING (chain_id, transaction_hash)
"""
