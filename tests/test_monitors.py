"""Fills, compliance and quality monitors against plain Python versions, on the given tables and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import plain_python as P
import pytest
from test_reports import py_instant

from tallyspark.operators import fills, links, quality
from tallyspark.operators.common import ChunkPlan
from tallyspark.plans import queries as Q

SCALES = ["small_dir", "odd_dir"]
ORDER = {P.APPROVED_TOPIC: 0, P.EXEC_TOPIC: 1, P.SETTLE_TOPIC: 2, P.CUSTODY_TOPIC: 3}


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def first_arrivals(rows):
    seen, found = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["event_id"] is None or r["event_id"] not in seen:
            seen.add(r["event_id"])
            found.append(r)
    return found


def plain_fills(orders, executions):
    """Unit by unit, as two queues for each trade and asset."""
    queues = defaultdict(lambda: ([], []))
    for side, rows in enumerate((orders, executions)):
        for r in first_arrivals([r for r in rows if r["quantity"] is not None and r["quantity"] >= 1]):
            queues[r["trade_id"], r["asset"]][side].extend([r["seq"]] * r["quantity"])
    found = Counter()
    for (trade, asset), (ordered, executed) in queues.items():
        for i in range(max(len(ordered), len(executed))):
            found[ordered[i] if i < len(ordered) else None, executed[i] if i < len(executed) else None, trade, asset] += 1
    return sorted(((*k, n) for k, n in found.items()), key=str)


def test_fills_of_a_hot_trade(spark, monkeypatch):
    monkeypatch.setattr(fills, "CHUNK_UNITS", 7)
    rng = random.Random(1)
    sides = []
    for side in range(2):
        rows = [{"seq": 2 * i + side, "event_id": f"e{rng.randrange(350)}" if i % 9 else None, "trade_id": f"T{max(0, rng.randrange(-6, 5))}", "asset": rng.choice("AB"), "quantity": rng.randrange(-1, 12)} for i in range(400)]
        rows += [{"seq": 10_000 + side, "event_id": None, "trade_id": f"only{side}", "asset": "A", "quantity": 3}, {"seq": 10_002 + side, "event_id": None, "trade_id": "T0", "asset": "A", "quantity": None}]
        sides.append(rows)
    schema = "seq bigint, event_id string, trade_id string, asset string, quantity bigint"
    tables = [spark.createDataFrame([tuple(r.values()) for r in rows], schema) for rows in sides]
    assert rows_of(fills.match_fills(*tables, ChunkPlan(0, 50, 16))) == plain_fills(*sides)
    largest = spark.createDataFrame([(i, None, "T", "A", 2**63 - 1) for i in range(3)], schema)
    assert rows_of(fills.match_fills(largest, largest)) == [(i, i, "T", "A", 2**63 - 1) for i in range(3)]


@pytest.mark.parametrize("scale", SCALES)
def test_match_fills(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    orders = []
    for message in P.approved(P.rows(data_dir, "order_messages")):
        body = P.decode(message["payload"])
        event_id = body.get("event_id") if isinstance(body.get("event_id"), str) else None
        orders.append({"seq": message["seq"], "event_id": event_id, "trade_id": body["trade_id"], "asset": body["asset"], "quantity": P.coerce_quantity(body["quantity"])})
    assert rows_of(Q.match_fills(spark, data_dir)) == plain_fills(orders, P.rows(data_dir, "executions"))


def plain_violations(events):
    trades, found = defaultdict(set), []
    for e in sorted(events, key=lambda e: (e["micros"], ORDER[e["topic"]], e["seq"])):
        had, violation = trades[e["trade_id"]], None
        if e["topic"] == P.EXEC_TOPIC and P.APPROVED_TOPIC not in had:
            violation = "execution_without_order"
        if e["topic"] == P.SETTLE_TOPIC:
            if P.EXEC_TOPIC not in had:
                violation = "settlement_without_execution"
            (had.add if e["status"] == "SETTLED" else had.discard)("settled")
        if e["topic"] == P.CUSTODY_TOPIC and "settled" not in had:
            violation = "custody_without_settlement"
        had.add(e["topic"])
        if violation:
            found.append((e["seq"], e["topic"], e["trade_id"], violation))
    return sorted(found, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_lifecycle_violations(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    messages, events = {m["seq"]: m for m in P.rows(data_dir, "order_messages")}, []
    for order in P.approved(list(messages.values())):
        events.append((order["seq"], P.APPROVED_TOPIC, order["trade_id"], None, P.decode(order["payload"]).get("event_timestamp"), messages[order["seq"]]["broker_ts"]))
    for table, topic, time in (("executions", P.EXEC_TOPIC, "execution_timestamp"), ("settlements", P.SETTLE_TOPIC, "settlement_timestamp"), ("custody_movements", P.CUSTODY_TOPIC, "custody_timestamp")):
        events += [(r["seq"], topic, r["trade_id"], r.get("status"), r[time], r["broker_ts"]) for r in P.rows(data_dir, table)]
    instant = lambda text, broker: (py_instant(text) or (broker if broker.tzinfo else broker.replace(tzinfo=dt.timezone.utc))).timestamp()
    expected = plain_violations([dict(zip(("seq", "topic", "trade_id", "status", "micros"), (*e[:4], instant(*e[4:])))) for e in events])
    assert rows_of(Q.lifecycle_violations(spark, data_dir)) == expected and expected


def test_violations_of_a_hot_trade(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(list(ORDER)), rng.choice(["hot", "hot", f"T{i % 40}", None]), rng.choice(["SETTLED", "FAILED", None]), rng.randrange(300)) for i in range(900)]
    events = spark.createDataFrame(rows, "seq bigint, topic string, trade_id string, status string, micros bigint")
    expected = plain_violations([dict(zip(events.columns, r)) for r in rows])
    assert rows_of(quality.lifecycle_violations(events, ChunkPlan(0, 11, 25))) == expected


def plain_shifts(events, rises, limit=500):
    found = []
    for topic, (status, up, down) in rises.items():
        score, period = 0, None
        for e in [*first_arrivals([e for e in events if e["topic"] == topic]), None]:
            failed = e is not None and e["status"] == status
            score = max(0, score + (up if failed else -down)) if e else 0
            if score == 0:
                if period and period[1] is not None:
                    found.append((topic, *period))
                period = None
                continue
            period = period or [e["seq"], None, 0, 0, 0, 0]
            if score > limit and period[1] is None:
                period[1] = e["seq"]
            period[2:] = [e["seq"], period[3] + 1, period[4] + failed, max(period[5], score)]
    return sorted(found, key=str)


RISES = {P.SETTLE_TOPIC: ("FAILED", 85, 15), P.CUSTODY_TOPIC: ("BLOCKED", 89, 11)}


@pytest.mark.parametrize("chunk_rows", [13, 4_000_000])
def test_failure_rates_that_rise_and_fall(spark, chunk_rows):
    rng, events = random.Random(3), []
    for i in range(2400):
        topic = rng.choice([*RISES, "other"])
        failed = rng.random() < (0.6 if i % 600 > 540 else 0.05)
        events.append({"seq": 3 * i, "event_id": rng.choice([None, f"e{i}", f"e{i}", f"e{i - 2}"]), "topic": topic, "status": RISES.get(topic, ("FAILED",))[0] if failed else None})
    table = spark.createDataFrame([tuple(e.values()) for e in events], "seq bigint, event_id string, topic string, status string")
    expected = plain_shifts(events, RISES)
    assert rows_of(quality.failure_rate_shifts(table, RISES, chunk_rows=chunk_rows)) == expected and len(expected) > 3


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_failure_rate_shifts(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    events = [{**r, "topic": topic} for table, topic in (("settlements", P.SETTLE_TOPIC), ("custody_movements", P.CUSTODY_TOPIC)) for r in P.rows(data_dir, table)]
    assert rows_of(Q.failure_rate_shifts(spark, data_dir)) == plain_shifts(events, RISES)


def plain_groups(uses):
    """``uses`` are pairs of a shared id and a trade; groups by repeated merging."""
    group = {trade: {trade} for _, trade in uses}
    by_id = defaultdict(list)
    for shared, trade in uses:
        by_id[shared].append(trade)
    for trades in by_id.values():
        merged = set().union(*(group[t] for t in trades))
        for t in merged:
            group[t] = merged
    return sorted(((t, min(g, key=str.encode), len(g)) for t, g in group.items() if len(g) > 1), key=str)


def test_a_long_chain_and_a_hot_id_are_groups(spark):
    """Forty trades linked one to the next, in mixed order, and one settlement id that many trades use."""
    names = [f"T{i * 17 % 41}" for i in range(40)]
    chain = [(f"x{i}", names[i + k], f"s{i}") for i in range(39) for k in (0, 1)]
    executions = spark.createDataFrame(chain + [("", "T900", ""), ("", "T901", ""), (None, "T902", "")], "execution_id string, trade_id string, n string")
    settlements = spark.createDataFrame([("x0", f"hot{i}", "shared") for i in range(3)] + [("x900", "é", "x0")], "execution_id string, trade_id string, settlement_id string")
    custody = spark.createDataFrame([("shared", f"hot{i}") for i in range(60)] + [("alone", "z")], "settlement_id string, trade_id string")
    uses = [("e" + e, t) for e, t, _ in chain] + [("ex0", f"hot{i}") for i in range(3)] + [("shared", f"hot{i}") for i in range(60)]
    assert rows_of(links.linked_trades(executions, settlements, custody)) == plain_groups(uses)


@pytest.mark.parametrize("scale", SCALES)
def test_linked_trades(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    uses = []
    for table, names in (("executions", ["execution_id"]), ("settlements", ["execution_id", "settlement_id"]), ("custody_movements", ["settlement_id"])):
        uses += [((name, r[name]), r["trade_id"]) for r in P.rows(data_dir, table) for name in names if r[name]]
    assert rows_of(Q.linked_trades(spark, data_dir)) == plain_groups(uses)


@pytest.mark.parametrize("scale", SCALES)
def test_customers_most_rejected(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    customers, total = defaultdict(list), 0
    for message in P.rows(data_dir, "order_messages"):
        body = P.decode(message["msg_value"])
        if body is not None:
            reason = P.reason(body)
            total += reason is not None
            if isinstance(body.get("customer_id"), str):
                customers[body["customer_id"]].append(reason)
    expected = []
    for customer, reasons in customers.items():
        counts = Counter(r for r in reasons if r is not None)
        if counts:
            main = max(quality.REASONS, key=lambda r: (counts[r], -quality.REASONS.index(r)))
            expected.append((-sum(counts.values()), customer.encode(), len(reasons), main))
    expected = [(i + 1, c.decode(), -n, messages, main, -n / total) for i, (n, c, messages, main) in enumerate(sorted(expected)[:100])]
    assert [tuple(r) for r in Q.customers_most_rejected(spark, data_dir).orderBy("rank").collect()] == expected


def test_no_rows(spark):
    events = spark.createDataFrame([], "seq bigint, event_id string, topic string, status string, trade_id string, asset string, quantity bigint, micros bigint, execution_id string, settlement_id string, customer_id string, reason string")
    for found in (fills.match_fills(events, events), quality.lifecycle_violations(events), quality.failure_rate_shifts(events, RISES), links.linked_trades(events, events, events), quality.customers_most_rejected(events)):
        assert found.count() == 0
