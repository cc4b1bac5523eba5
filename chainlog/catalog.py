"""The event catalog: the 19 encrypted-computation event types a watched contract emits.

Every event is declared with an indexed ``address caller`` (topic 1) followed by
32-byte data words. The catalog maps the signature hash found in topic 0 to the
event's snake_case type name and names the payload column each data word fills.
All decoding, filtering and JSON rendering is driven from this one table.
"""

from __future__ import annotations

from dataclasses import dataclass

# Payload columns of the typed event table, in wire order. Every event type's
# fields form a subsequence of this list, so one rendering keeps each type's
# keys in its declared order.
PAYLOAD_COLUMNS = (
    "value",
    "tee_type",
    "handle",
    "left_hand_operand",
    "right_hand_operand",
    "condition",
    "if_true",
    "if_false",
    "balance_from",
    "balance_to",
    "amount",
    "total_supply",
    "success",
    "result",
    "new_balance_from",
    "new_balance_to",
    "new_total_supply",
)

# JSON key of each payload column (camelCase on the wire).
JSON_KEYS = {
    "value": "value",
    "tee_type": "teeType",
    "handle": "handle",
    "left_hand_operand": "leftHandOperand",
    "right_hand_operand": "rightHandOperand",
    "condition": "condition",
    "if_true": "ifTrue",
    "if_false": "ifFalse",
    "balance_from": "balanceFrom",
    "balance_to": "balanceTo",
    "amount": "amount",
    "total_supply": "totalSupply",
    "success": "success",
    "result": "result",
    "new_balance_from": "newBalanceFrom",
    "new_balance_to": "newBalanceTo",
    "new_total_supply": "newTotalSupply",
}

# Payload columns holding encrypted-value handles (everything but the public
# value and the tee type tag), split by whether an event reads or writes them.
HANDLE_INPUTS = (
    "left_hand_operand",
    "right_hand_operand",
    "condition",
    "if_true",
    "if_false",
    "balance_from",
    "balance_to",
    "amount",
    "total_supply",
)
HANDLE_OUTPUTS = (
    "handle",
    "result",
    "success",
    "new_balance_from",
    "new_balance_to",
    "new_total_supply",
)


@dataclass(frozen=True)
class EventType:
    name: str
    signature: str
    topic0: str
    fields: tuple[str, ...]

    @property
    def words(self) -> int:
        return len(self.fields)


_WRAP = ("value", "tee_type", "handle")
_BINARY = ("left_hand_operand", "right_hand_operand", "result")
_SAFE = ("left_hand_operand", "right_hand_operand", "success", "result")
_SELECT = ("condition", "if_true", "if_false", "result")
_TRANSFER = ("balance_from", "balance_to", "amount", "success", "new_balance_from", "new_balance_to")
_MINT = ("balance_to", "amount", "total_supply", "success", "new_balance_to", "new_total_supply")
_BURN = ("balance_from", "amount", "total_supply", "success", "new_balance_from", "new_total_supply")

# The 19 event types: type name, Solidity signature, Keccak-256 of the
# signature (topic 0), and the payload column of each data word in order.
EVENT_TYPES = (
    EventType("wrap_as_public_handle", "WrapAsPublicHandle(address,bytes32,uint8,bytes32)",
              "0x1370d6672cb4a1914b5298673259e17877c7ebf58dc47c47efccb757187c1f4d", _WRAP),
    EventType("add", "Add(address,bytes32,bytes32,bytes32)",
              "0x39e9fe4ef5775b41f10d058c793455cec69e7f83b0f806228a43907cc9791839", _BINARY),
    EventType("sub", "Sub(address,bytes32,bytes32,bytes32)",
              "0x07fac87f278e536872057346d5204a1ee81edcb56a4eab88f027bc354ba12342", _BINARY),
    EventType("mul", "Mul(address,bytes32,bytes32,bytes32)",
              "0xf58aa3915d4aa885128394d9f7f9c798291e8bb2120e5bffab9119dd8c7a38b6", _BINARY),
    EventType("div", "Div(address,bytes32,bytes32,bytes32)",
              "0x11ca51c9cc5c2666d096fe216bc8ced70b95b29de7e023fe93b9e246d4f5bd57", _BINARY),
    EventType("safe_add", "SafeAdd(address,bytes32,bytes32,bytes32,bytes32)",
              "0xa3f1e3dc067c6ea13ee29fa088eacd4be5fdf42a000e0ce06b084117479fbf82", _SAFE),
    EventType("safe_sub", "SafeSub(address,bytes32,bytes32,bytes32,bytes32)",
              "0x68ed827646a45b3b79650d59a3d988a3ca57d8c7d551bae8e93e114e9bc6be21", _SAFE),
    EventType("safe_mul", "SafeMul(address,bytes32,bytes32,bytes32,bytes32)",
              "0x67db0d27549a04974c93723c0f1ade3480d305a8d3ed91b83d09b817bc27c2b9", _SAFE),
    EventType("safe_div", "SafeDiv(address,bytes32,bytes32,bytes32,bytes32)",
              "0x2dabc4b37169e7fc65814699f7849bfdd0391ec641e4f53efbf2077428928ec5", _SAFE),
    EventType("eq", "Eq(address,bytes32,bytes32,bytes32)",
              "0x6ee26563b43387f86c354e34301f94a23571ab1ace56b10d0f7d3ab64c5eafcd", _BINARY),
    EventType("ne", "Ne(address,bytes32,bytes32,bytes32)",
              "0x0f33343f234cd09065311262990a6019fa0c421f5242f60bc414e4583f012749", _BINARY),
    EventType("ge", "Ge(address,bytes32,bytes32,bytes32)",
              "0xae2be09df15121983b1d41a2a7247643f0a0d25b3906e50827bfa10295e25b01", _BINARY),
    EventType("gt", "Gt(address,bytes32,bytes32,bytes32)",
              "0x914e0104956a1f6e65c562db56add7f3735e2badc127756e0531c0992ca57b09", _BINARY),
    EventType("le", "Le(address,bytes32,bytes32,bytes32)",
              "0x46314c01be675ae168daf399eade5ec333ca96cd392fef4e77a2fbc7ca07a935", _BINARY),
    EventType("lt", "Lt(address,bytes32,bytes32,bytes32)",
              "0x60e29c31d5acaf9537691eea9f08f22168cad76d3b854c099af8c840d13b19b1", _BINARY),
    EventType("select", "Select(address,bytes32,bytes32,bytes32,bytes32)",
              "0xa452dd2476c4fc88c32a757db9ee8a8c320b13c923775830798e75ff9e652b53", _SELECT),
    EventType("transfer", "Transfer(address,bytes32,bytes32,bytes32,bytes32,bytes32,bytes32)",
              "0xdd42b3f1048c79e541c02a9d330faae62f281c8d1230ff82bc9bcea240d318a3", _TRANSFER),
    EventType("mint", "Mint(address,bytes32,bytes32,bytes32,bytes32,bytes32,bytes32)",
              "0x8ba8689392554435fc74f26295740e476b61a8ccc3932ab0a7ae20618336e3ce", _MINT),
    EventType("burn", "Burn(address,bytes32,bytes32,bytes32,bytes32,bytes32,bytes32)",
              "0xeb9e2cc624056c52e83ec40b1f663837d10a4b19b2ff6903313d317204b4e641", _BURN),
)

BY_NAME = {e.name: e for e in EVENT_TYPES}
TOPIC0_HASHES = tuple(e.topic0 for e in EVENT_TYPES)

# Type groups behind the per-family event tables.
ARITHMETIC = ("add", "sub", "mul", "div")
SAFE_ARITHMETIC = ("safe_add", "safe_sub", "safe_mul", "safe_div")
COMPARISON = ("eq", "ne", "ge", "gt", "le", "lt")

# Column names of the tables this library produces.
LOG_COLUMNS = (
    "chain_id", "address", "topics", "data", "block_number", "log_index", "transaction_hash",
)
STORED_LOG_COLUMNS = LOG_COLUMNS + ("ingested_at",)
EVENT_KEY_COLUMNS = ("chain_id", "block_number", "log_index", "transaction_hash", "caller", "type")
EVENT_COLUMNS = EVENT_KEY_COLUMNS + PAYLOAD_COLUMNS
MESSAGE_COLUMNS = (
    "chain_id", "block_number", "first_log_index", "transaction_hash", "subject", "message_id",
    "payload",
)

# Reasons a log is not decoded, in the order they are tested.
REJECT_REASONS = (
    "foreign_address",
    "no_topics",
    "unknown_signature",
    "missing_caller_topic",
    "invalid_hex",
    "short_data",
    "missing_metadata",
)

# Operating defaults of the ingestor.
DEFAULT_CHAIN_ID = 421614
DEFAULT_SUBJECT_PREFIX = "confidential.tx"
DEFAULT_BATCH_BLOCKS = 50
DEFAULT_DUPLICATE_WINDOW = "10 minutes"
DEFAULT_MAX_AGE = "1 day"
DEFAULT_CONTRACT_ID = 1
