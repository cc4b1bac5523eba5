"""A made-up chain node for tests: deterministic logs per block and a head read from a file.

Endpoint: ``fake:<folder>``; ``<folder>/head`` holds the head block number.
Block ``b`` holds ``b % 3`` logs of the watched contract plus one log of
another contract, and one log flagged removed when ``b % 10 == 0``. The first
attempt at every fifth range fails. All values are invented for the tests.
"""

from __future__ import annotations

import os

from chainlog import catalog

CONTRACT = "0x" + "11" * 20
OTHER = "0x" + "22" * 20


def logs_of_block(b: int) -> list[dict]:
    out = []
    for i in range(b % 3):
        out.append(
            {
                "address": CONTRACT.upper().replace("0X", "0x"),
                "topics": [catalog.EVENT_TYPES[(b + i) % 19].topic0, "0x" + "0" * 24 + f"{b % 7:040x}"],
                "data": "0x" + f"{b:064x}" * 6,
                "blockNumber": hex(b).upper().replace("0X", "0x"),
                "logIndex": hex(i),
                "transactionHash": "0x" + f"{b:064X}",
                "removed": False,
            }
        )
    out.append({**(out[0] if out else {}), "address": OTHER, "topics": [catalog.EVENT_TYPES[0].topic0],
                "data": "0x", "blockNumber": hex(b), "logIndex": hex(9), "transactionHash": "0x" + "ab" * 32,
                "removed": False})
    if b % 10 == 0:
        out.append({**out[-1], "address": CONTRACT, "removed": True})
    return out


def expected_rows(chain_id: int, start: int, end: int) -> list[tuple]:
    rows = []
    for b in range(start, end + 1):
        for log in logs_of_block(b):
            if log["address"].lower() != CONTRACT or log["topics"][0] not in catalog.TOPIC0_HASHES:
                continue
            rows.append((chain_id, CONTRACT, [t.lower() for t in log["topics"]], log["data"].lower(), b,
                         int(log["logIndex"], 16), log["transactionHash"].lower()))
    return rows


def transport(endpoint: str, request: dict) -> dict:
    folder = endpoint.removeprefix("fake:")
    if request["method"] == "eth_blockNumber":
        with open(os.path.join(folder, "head")) as f:
            return {"jsonrpc": "2.0", "id": request["id"], "result": hex(int(f.read().strip()))}
    (flt,) = request["params"]
    start, end = int(flt["fromBlock"], 16), int(flt["toBlock"], 16)
    if request["id"] == 1 and (start // 50) % 5 == 2:
        raise ConnectionError("made-up failure of a first attempt")
    wanted = set(flt["topics"][0])
    result = [
        log
        for b in range(start, end + 1)
        for log in logs_of_block(b)
        if log["address"].lower() == flt["address"] and log["topics"][0] in wanted
    ]
    return {"jsonrpc": "2.0", "id": request["id"], "result": result}
