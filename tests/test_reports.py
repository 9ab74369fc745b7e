from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal

import plain_python as P
import pytest
from pyspark.sql import functions as F

from tallyspark.functions.times import parse_instant
from tallyspark.plans import queries as Q

_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


def py_instant(text):
    """Parse ISO-8601 text as the jobs define it, or None."""
    if not isinstance(text, str):
        return None
    m = _ISO.fullmatch(text)
    if not m:
        return None
    year, month, day, hour, minute, second = (int(m.group(i)) for i in range(1, 7))
    micros = int((m.group(7) or ".0")[1:].ljust(6, "0"))
    zone = m.group(8)
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    try:
        local = dt.datetime(year, month, day, hour, minute, second, micros, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return local - offset


def test_parse_instant_shapes(spark):
    # Timestamp texts in every accepted and rejected shape, made up for the test.
    texts = [
        "2026-03-02T00:21:33.907883+00:00",
        "2026-03-02T00:21:33Z",
        "2026-03-02T00:21:33.5",
        "2026-03-02T02:21:33+02:00",
        "2026-03-02T00:21:33.1234567",
        "2026-03-02 00:21:33",
        "x",
        "",
        " 2026-03-02T00:21:33",
        "2026-02-30T00:00:00",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    got = [r["i"] for r in df.select(parse_instant(F.col("text")).alias("i")).collect()]
    expected = [py_instant(t) for t in texts]
    assert [g.astimezone(dt.timezone.utc) if g else None for g in got] == expected


def _round_half_away(x: float) -> int:
    return int(Decimal(x * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _conformance_expected(data_dir):
    orders = []
    for a in P.approved(P.rows(data_dir, "order_messages")):
        instant = py_instant(a["obj"].get("event_timestamp"))
        if instant is not None:
            orders.append((a["trade_id"], instant, a["seq"], a["obj"]))
    expected = {}
    for e in P.rows(data_dir, "executions"):
        instant = py_instant(e["execution_timestamp"])
        match = None
        if instant is not None:
            candidates = [o for o in orders if o[0] == e["trade_id"] and o[1] <= instant]
            if candidates:
                match = max(candidates, key=lambda o: (o[1], o[2]))
        if match is None:
            expected[e["seq"]] = (None, True, None, None, None, None)
            continue
        obj = match[3]
        price = P.coerce_price(obj["price"])
        slip = None
        if all(map(lambda v: v == v and abs(v) != float("inf"), (price, e["execution_price"]))):
            slip = _round_half_away(e["execution_price"]) - _round_half_away(price)
        expected[e["seq"]] = (
            match[2],
            False,
            e["asset"] != obj["asset"],
            e["quantity"] != P.coerce_quantity(obj["quantity"]),
            slip,
            None if slip is None else abs(slip) > 150,
        )
    return expected


def test_parse_event_times_matches_plain_python(spark, odd_dir):
    expected = {}
    for m in P.rows(odd_dir, "order_messages"):
        obj = P.decode(m["msg_value"])
        if obj is not None:
            text = obj.get("event_timestamp")
            expected[m["seq"]] = py_instant(text if isinstance(text, str) else None)
    for table, col in (("executions", "execution_timestamp"), ("settlements", "settlement_timestamp"), ("custody_movements", "custody_timestamp")):
        for r in P.rows(odd_dir, table):
            expected[r["seq"]] = py_instant(r[col])
    got = {r["seq"]: (r["instant"].astimezone(dt.timezone.utc) if r["instant"] else None) for r in Q.parse_event_times(spark, odd_dir).collect()}
    assert got == expected


def test_trades_without_order_and_volume(spark, small_dir):
    events = P.lifecycle(small_dir)
    trades = {}
    for e in events:
        trades.setdefault(e["trade_id"], []).append(e)
    expected = {
        t: (evs[0]["topic"], evs[0]["seq"], len(evs))
        for t, evs in trades.items()
        if not any(e["topic"] == P.APPROVED_TOPIC for e in evs)
    }
    got = {r["trade_id"]: (r["first_topic"], r["first_seq"], r["events"]) for r in Q.trades_without_order(spark, small_dir).collect()}
    assert got == expected
    facts = Q.trade_facts(spark, small_dir)
    volume = Q.trade_volume_by_asset_day(spark, small_dir)
    assert volume.agg(F.sum("orders")).first()[0] == facts.filter(F.col("event_timestamp").isNotNull()).count()
