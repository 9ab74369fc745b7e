"""Row-by-row Python versions of the jobs, written from their definitions.

They run on one machine over small tables and serve only as test oracles for
the Spark jobs.
"""

from __future__ import annotations

import hashlib
import json
import math
import re

import pyarrow.parquet as pq

ALLOWED = ("AAPL", "MSFT", "TSLA", "NVDA", "BTC")
APPROVED_TOPIC = "approved.trade_orders"
EXEC_TOPIC = "exchange.trade_executions"
SETTLE_TOPIC = "settlement.events"
CUSTODY_TOPIC = "custody.asset_movements"
_ABSENT = object()
_INT_RE = re.compile(r"[+-]?[0-9]+")
_NUM_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=True, allow_nan=True)


def decode(text):
    """The object, or None when the text is not exactly one JSON object."""
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def coerce_quantity(v):
    if v is _ABSENT or v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, float):
        if math.isfinite(v) and v == int(v) and -(2.0**63) <= v < 2.0**63:
            return int(v)
        return None
    if isinstance(v, str) and _INT_RE.fullmatch(v):
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None
    return None


def coerce_price(v):
    if v is _ABSENT or v is None:
        return None
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _NUM_RE.fullmatch(v):
        return float(v)
    return None


def schema_failures(obj: dict) -> list[str]:
    failed = []
    for key in ("trade_id", "customer_id", "asset"):
        if not isinstance(obj.get(key, _ABSENT), str):
            failed.append(key)
    side = obj.get("side", _ABSENT)
    if not (isinstance(side, str) and side in ("BUY", "SELL")):
        failed.append("side")
    if coerce_quantity(obj.get("quantity", _ABSENT)) is None:
        failed.append("quantity")
    if coerce_price(obj.get("price", _ABSENT)) is None:
        failed.append("price")
    for key in ("event_id", "event_type", "source_network", "currency", "event_timestamp"):
        if key in obj and not isinstance(obj[key], str):
            failed.append(key)
    return sorted(failed)


def reason(obj: dict):
    if schema_failures(obj):
        return "schema_validation_failed"
    if obj["trade_id"] == "":
        return "missing_trade_id"
    if coerce_quantity(obj["quantity"]) <= 0:
        return "quantity_must_be_positive"
    if coerce_price(obj["price"]) <= 0:
        return "price_must_be_positive"
    if obj["asset"] not in ALLOWED:
        return "asset_not_allowed"
    return None


def routes(messages: list[dict]) -> dict[int, tuple[str, str | None]]:
    out = {}
    for m in messages:
        obj = decode(m["msg_value"])
        if obj is None:
            out[m["seq"]] = ("quarantined", None)
        else:
            r = reason(obj)
            out[m["seq"]] = ("approved" if r is None else "rejected", r)
    return out


def approved(messages: list[dict]) -> list[dict]:
    """Approved messages in seq order with their decoded objects and canonical payloads."""
    out = []
    for m in sorted(messages, key=lambda r: r["seq"]):
        obj = decode(m["msg_value"])
        if obj is not None and reason(obj) is None:
            annotated = dict(obj)
            annotated["validation_status"] = "APPROVED"
            tid = obj.get("trade_id")
            eid = obj.get("event_id")
            out.append(
                {
                    "seq": m["seq"],
                    "obj": obj,
                    "payload": canonical(annotated),
                    "trade_id": tid if isinstance(tid, str) else None,
                    "event_id": eid if isinstance(eid, str) else None,
                }
            )
    return out


def lifecycle(data_dir: str) -> list[dict]:
    events = [
        {"seq": a["seq"], "topic": APPROVED_TOPIC, "trade_id": a["trade_id"], "status": None, "reason": None, "execution_id": None}
        for a in approved(rows(data_dir, "order_messages"))
    ]
    for table, topic in (("executions", EXEC_TOPIC), ("settlements", SETTLE_TOPIC), ("custody_movements", CUSTODY_TOPIC)):
        for r in rows(data_dir, table):
            events.append(
                {
                    "seq": r["seq"],
                    "topic": topic,
                    "trade_id": r["trade_id"],
                    "status": r.get("status"),
                    "reason": r.get("reason"),
                    "execution_id": r.get("execution_id"),
                }
            )
    return sorted(events, key=lambda e: e["seq"])


def classify(state: dict) -> tuple[bool, str]:
    complete = (
        state["has_approved_order"]
        and state["has_execution"]
        and state["settlement_status"] == "SETTLED"
        and state["custody_status"] == "DELIVERED"
    )
    if complete:
        return True, "CONSISTENT"
    if state["settlement_status"] == "FAILED":
        return False, "SETTLEMENT_FAILED"
    if state["custody_status"] == "BLOCKED":
        return False, "CUSTODY_BLOCKED"
    return False, "PENDING"


def history(events: list[dict]) -> list[dict]:
    """One result per event in seq order, as the reconciler publishes them."""
    states: dict[str, dict] = {}
    out = []
    for e in sorted(events, key=lambda r: r["seq"]):
        s = states.setdefault(
            e["trade_id"],
            {
                "has_approved_order": False,
                "has_execution": False,
                "settlement_status": None,
                "settlement_reason": None,
                "custody_status": None,
                "custody_reason": None,
                "last_execution_id": None,
            },
        )
        if e["topic"] == APPROVED_TOPIC:
            s["has_approved_order"] = True
        elif e["topic"] == EXEC_TOPIC:
            s["has_execution"] = True
            s["last_execution_id"] = e["execution_id"]
        elif e["topic"] == SETTLE_TOPIC:
            s["settlement_status"], s["settlement_reason"] = e["status"], e["reason"]
        elif e["topic"] == CUSTODY_TOPIC:
            s["custody_status"], s["custody_reason"] = e["status"], e["reason"]
        complete, status = classify(s)
        out.append(
            {
                "seq": e["seq"],
                "trade_id": e["trade_id"],
                "has_approved_order": s["has_approved_order"],
                "has_execution": s["has_execution"],
                "settlement_status": s["settlement_status"],
                "custody_status": s["custody_status"],
                "is_complete": complete,
                "reconciliation_status": status,
            }
        )
    return out


def final_states(events: list[dict]) -> dict[str, dict]:
    last = {}
    for h in history(events):
        last[h["trade_id"]] = h
    return last


def chain(payloads: list[str], previous: str | None = None) -> list[tuple[str | None, str]]:
    """(previous_hash, event_hash) per payload, folded in order."""
    out = []
    for p in payloads:
        h = hashlib.sha256(((previous or "") + p).encode("utf-8")).hexdigest()
        out.append((previous, h))
        previous = h
    return out


def _finite(v) -> bool:
    if isinstance(v, float):
        return math.isfinite(v)
    if isinstance(v, dict):
        return all(_finite(x) for x in v.values())
    if isinstance(v, list):
        return all(_finite(x) for x in v)
    return True


def ledger_candidates(approved_rows: list[dict]) -> list[dict]:
    """First arrival per event_id among approved orders that the ledger can store."""
    seen = set()
    out = []
    for a in approved_rows:
        obj = a["obj"]
        if not all(isinstance(obj.get(k), str) for k in ("event_id", "event_type", "source_network")):
            continue
        if not _finite(obj):
            continue
        if obj["event_id"] in seen:
            continue
        seen.add(obj["event_id"])
        out.append(a)
    return out


def audit(ledger: list[dict]) -> tuple[list, list]:
    """(link failures, hash failures) as (ledger_id, expected, actual) tuples."""
    ordered = sorted(ledger, key=lambda r: r["ledger_id"])
    links, hashes = [], []
    prev = None
    for r in ordered:
        if r["previous_hash"] != prev:
            links.append((r["ledger_id"], prev, r["previous_hash"]))
        obj = decode(r["payload"])
        expected = None
        if obj is not None:
            expected = hashlib.sha256(((r["previous_hash"] or "") + canonical(obj)).encode("utf-8")).hexdigest()
        if expected != r["event_hash"]:
            hashes.append((r["ledger_id"], expected, r["event_hash"]))
        prev = r["event_hash"]
    return links, hashes


def verdict(ledger: list[dict]) -> tuple[str, int | None, int]:
    if not ledger:
        return "EMPTY", None, 0
    links, hashes = audit(ledger)
    first_link = links[0][0] if links else None
    first_hash = hashes[0][0] if hashes else None
    if first_link is None and first_hash is None:
        return "CHAIN_VALID", None, len(ledger)
    if first_hash is None or (first_link is not None and first_link <= first_hash):
        return "CHAIN_BROKEN", first_link, len(ledger)
    return "HASH_MISMATCH", first_hash, len(ledger)
