"""Whole results of jobs over the tables, against the same work done row by row in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import plain_python as P
import pytest

from tallyspark.operators import search as SR
from tallyspark.plans import queries as Q
from tallyspark.sources.tables import Tables


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _orders(data_dir):
    """``(seq, object)`` of every readable message."""
    decoded = ((m["seq"], P.decode(m["msg_value"])) for m in P.rows(data_dir, "order_messages"))
    return [(seq, obj) for seq, obj in decoded if obj is not None]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _new_events(data_dir):
    stored = {r["event_id"] for r in P.rows(data_dir, "ledger_events")}
    candidates = P.ledger_candidates(P.approved(P.rows(data_dir, "order_messages")))
    return [c for c in candidates if c["event_id"] not in stored]


def test_each_rule_lists_its_own_failures(spark, data_dir):
    passing = [(seq, o) for seq, o in _orders(data_dir) if not P.schema_failures(o)]
    quantities = [(seq, P.coerce_quantity(o["quantity"])) for seq, o in passing]
    prices = [(seq, P.coerce_price(o["price"])) for seq, o in passing]
    assert _rows(Q.rule_trade_id(spark, data_dir)) == Counter((seq,) for seq, o in passing if o["trade_id"] == "")
    assert _rows(Q.rule_quantity(spark, data_dir)) == Counter(r for r in quantities if r[1] <= 0)
    assert _rows(Q.rule_price(spark, data_dir)) == Counter(r for r in prices if r[1] <= 0)
    assert _rows(Q.rule_asset(spark, data_dir)) == Counter((seq, o["asset"]) for seq, o in passing if o["asset"] not in P.ALLOWED)


def test_validation_gives_the_first_failing_rule(spark, data_dir):
    def text(value):
        return value if isinstance(value, str) else None

    expected = Counter()
    for seq, o in _orders(data_dir):
        reason = P.reason(o)
        expected[seq, text(o.get("event_id")), text(o.get("trade_id")), "REJECTED" if reason else "APPROVED", reason] += 1
    assert _rows(Q.validate_orders(spark, data_dir)) == expected


def test_rejection_profile_counts_every_message(spark, data_dir):
    messages = P.rows(data_dir, "order_messages")
    expected = Counter()
    for m in messages:
        obj = P.decode(m["msg_value"])
        expected["QUARANTINED" if obj is None else P.reason(obj) or "APPROVED"] += 1
    got = Q.rejection_profile(spark, data_dir).collect()
    assert {r["outcome"]: r["messages"] for r in got} == expected
    assert all(r["share"] == pytest.approx(r["messages"] / len(messages)) for r in got)


def test_trades_by_state_and_failed_trades_with_custody(spark, data_dir):
    final = P.final_states(P.lifecycle(data_dir)).values()
    names = ("has_approved_order", "has_execution", "settlement_status", "custody_status", "is_complete", "reconciliation_status")
    expected = Counter(tuple(s[n] for n in names) for s in final)
    assert {tuple(r)[:-1]: r["trades"] for r in Q.classify_trades(spark, data_dir).collect()} == expected
    failed = [s for s in final if s["reconciliation_status"] == "SETTLEMENT_FAILED" and s["custody_status"] is not None]
    assert _rows(Q.failed_trades_with_custody(spark, data_dir)) == Counter(
        (s["trade_id"], s["settlement_status"], s["custody_status"]) for s in failed
    )


def test_stored_payloads_in_canonical_form(spark, data_dir):
    expected = Counter()
    for r in P.rows(data_dir, "ledger_events"):
        obj = P.decode(r["payload"])
        expected[r["ledger_id"], None if obj is None else P.canonical(obj)] += 1
    assert _rows(Q.canonicalize_payloads(spark, data_dir)) == expected


def test_first_violation_judges_the_link_first(spark, data_dir):
    ledger = P.rows(data_dir, "ledger_events")
    links, hashes = P.audit(ledger)
    failing = [(r[0], 0, "CHAIN_BROKEN", *r[1:]) for r in links] + [(r[0], 1, "HASH_MISMATCH", *r[1:]) for r in hashes]
    expected = []
    if failing:
        ledger_id, _, *rest = min(failing, key=lambda r: r[:2])
        expected = [(ledger_id, next(r["event_id"] for r in ledger if r["ledger_id"] == ledger_id), *rest)]
    assert [tuple(r) for r in Q.first_violation(spark, data_dir).collect()] == expected


def test_new_rows_continue_ids_and_chain(spark, data_dir):
    stored = sorted(P.rows(data_dir, "ledger_events"), key=lambda r: r["ledger_id"])
    new, last = _new_events(data_dir), stored[-1]
    numbered = {(e["seq"], e["event_id"], last["ledger_id"] + i) for i, e in enumerate(new, 1)}
    assert {tuple(r) for r in Q.ledger_sequence(spark, data_dir).collect()} == numbered
    ledger = sorted(Q.record_approved_orders(spark, data_dir).collect(), key=lambda r: r["ledger_id"])
    assert [(r["ledger_id"], r["event_hash"]) for r in ledger[: len(stored)]] == [(r["ledger_id"], r["event_hash"]) for r in stored]
    links = P.chain([e["payload"] for e in new], last["event_hash"])
    appended = [(r["event_id"], r["payload"], r["previous_hash"], r["event_hash"]) for r in ledger[len(stored) :]]
    assert appended == [(e["event_id"], e["payload"], *link) for e, link in zip(new, links)]


def test_customer_chain_tips(spark, data_dir):
    payloads = defaultdict(list)
    for e in _new_events(data_dir):
        payloads[e["obj"]["customer_id"]].append(e["payload"])
    expected = Counter((customer, len(chain), P.chain(chain)[-1][1]) for customer, chain in payloads.items())
    assert _rows(Q.keyed_chain_tips(spark, data_dir)) == expected


def test_search_index_holds_every_word_of_the_settlements(spark, small_dir):
    expected = Counter()
    for r in P.rows(small_dir, "settlements"):
        text = " ".join(str(v) for k, v in r.items() if k not in ("seq", "broker_ts") and v is not None)
        for word in re.findall(r"[a-z0-9]+(?:[-_.][a-z0-9]+)*", text.lower()):
            expected[word, str(r["seq"])] += 1
    t = Tables(spark, small_dir)
    documents = SR.event_documents(t.ledger_events, t.order_messages, t.executions, t.settlements, t.custody_movements)
    index = SR.posting_index(documents).filter("source = 'settlement.events'")
    assert {(r["term"], r["doc_key"]): r["hits"] for r in index.collect()} == expected


def test_feed_tables_fill_in_defaults(spark, data_dir):
    sources = {
        "exchange.trade_executions": ("trade_execution_created", "exchange_network", "execution_timestamp"),
        "settlement.events": ("settlement_event_created", "settlement_network", "settlement_timestamp"),
        "custody.asset_movements": ("custody_event_created", "custody_network", "custody_timestamp"),
    }
    own = {
        "exchange.trade_executions": ("trade_id", "execution_id", "asset"),
        "settlement.events": ("trade_id", "execution_id", "settlement_id", "status", "reason"),
        "custody.asset_movements": ("trade_id", "settlement_id", "custody_event_id", "status", "reason"),
    }
    accepted = {r["seq"] for r in Q.intake_topic_log(spark, data_dir).filter("route = 'accepted'").collect()}
    bodies = {m["seq"]: (m["topic"], P.decode(m["msg_value"])) for m in P.rows(data_dir, "topic_messages")}
    got = Q.load_feed_tables(spark, data_dir).collect()
    assert {r["seq"] for r in got} == accepted
    for r in got:
        topic, body = bodies[r["seq"]]
        event_type, network, time = sources[topic]
        assert (r["topic"], r["event_type"], r["source_network"]) == (topic, body.get("event_type", event_type), body.get("source_network", network))
        for name in ("trade_id", "execution_id", "settlement_id", "custody_event_id", "asset", "status", "reason"):
            assert r[name] == (body.get(name) if name in own[topic] else None)
        executed = topic == "exchange.trade_executions"
        assert r["quantity"] == (P.coerce_quantity(body["quantity"]) if executed else None)
        assert repr(r["execution_price"]) == repr(float(body["execution_price"]) if executed else None)
        assert r["event_id"] == body.get("event_id", r["event_id"]) is not None
        assert r["event_timestamp"] == body.get(time, r["event_timestamp"]) is not None


def test_trades_per_status_and_day(spark, data_dir):
    day = {}
    for table in ("order_messages", "executions", "settlements", "custody_movements"):
        day |= {r["seq"]: r["broker_ts"].date() for r in P.rows(data_dir, table)}
    results = P.history(P.lifecycle(data_dir))
    expected = {}
    for today in sorted({day[h["seq"]] for h in results}):
        last = {h["trade_id"]: h["reconciliation_status"] for h in results if day[h["seq"]] <= today}
        expected |= {(today, status): n for status, n in Counter(last.values()).items()}
    assert {(r["day"], r["reconciliation_status"]): r["trades"] for r in Q.trade_status_by_day(spark, data_dir).collect()} == expected


def _cents(price):
    return int((Decimal(price * 100.0)).to_integral_value(ROUND_HALF_UP)) if math.isfinite(price) else None


def test_investigators_get_ranked_events(spark, small_dir):
    found = Q.investigation_search(spark, small_dir, "CUSTODY_MISMATCH failed", top_k=5).collect()
    assert 0 < len(found) <= 5 and all("custody_mismatch" in r["text"] for r in found)
