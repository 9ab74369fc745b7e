from __future__ import annotations

import plain_python as P
import pytest
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.plans import queries as Q
from tallyspark.operators import reconciliation as R

EVENT_SCHEMA = "seq BIGINT, topic STRING, trade_id STRING, event_id STRING, execution_id STRING, settlement_id STRING, status STRING, reason STRING"

ORDER = (S.TOPIC_APPROVED, None, None)
EXEC = (S.TOPIC_EXECUTIONS, None, None)
SETTLED = (S.TOPIC_SETTLEMENTS, "SETTLED", None)
FAILED = (S.TOPIC_SETTLEMENTS, "FAILED", "counterparty_timeout")
DELIVERED = (S.TOPIC_CUSTODY, "DELIVERED", None)
BLOCKED = (S.TOPIC_CUSTODY, "BLOCKED", "asset_freeze")

P_, C, SF, CB = "PENDING", "CONSISTENT", "SETTLEMENT_FAILED", "CUSTODY_BLOCKED"
SEQUENCES = [
    ([ORDER, EXEC, SETTLED, DELIVERED], [P_, P_, P_, C]),
    ([ORDER, EXEC, FAILED], [P_, P_, SF]),
    ([ORDER, EXEC, SETTLED, BLOCKED], [P_, P_, P_, CB]),
    ([DELIVERED, SETTLED, EXEC, ORDER], [P_, P_, P_, C]),
    ([EXEC, SETTLED, DELIVERED], [P_, P_, P_]),
    ([BLOCKED, FAILED], [CB, SF]),
    ([ORDER, EXEC, SETTLED, DELIVERED, FAILED], [P_, P_, P_, C, SF]),
    ([ORDER, EXEC, FAILED, SETTLED], [P_, P_, SF, P_]),
    ([ORDER, ORDER], [P_, P_]),
]


def _events(spark):
    """Lifecycle events for the edge-case trades above, made up for the test."""
    rows, expected = [], {}
    seq = 0
    for i, (events, statuses) in enumerate(SEQUENCES):
        trade = f"T{i}"
        for (topic, status, reason), want in zip(events, statuses):
            seq += 10
            rows.append((seq, topic, trade, f"ev{seq}", None, None, status, reason))
            expected[seq] = want
    return spark.createDataFrame(rows, EVENT_SCHEMA), expected


@pytest.mark.parametrize("chunk_rows", [1_000_000, 3])
def test_history_edge_sequences(spark, chunk_rows):
    events, expected = _events(spark)
    got = {r["seq"]: r["reconciliation_status"] for r in R.reconciliation_history(events, chunk_rows).collect()}
    assert got == expected


def test_failed_then_settled_clears_reason(spark):
    events, _ = _events(spark)
    state = {r["trade_id"]: r for r in R.trade_state(events).collect()}
    assert state["T7"]["settlement_status"] == "SETTLED" and state["T7"]["settlement_reason"] is None
    assert state["T5"]["custody_reason"] == "asset_freeze"


def test_classification_of_all_combinations(spark):
    # Every combination of the four state fields, made up for the test.
    rows = []
    for o in (False, True):
        for e in (False, True):
            for s in (None, "SETTLED", "FAILED"):
                for c in (None, "DELIVERED", "BLOCKED"):
                    rows.append((o, e, s, c))
    df = spark.createDataFrame(rows, "has_approved_order BOOLEAN, has_execution BOOLEAN, settlement_status STRING, custody_status STRING")
    got = R.with_classification(df).collect()
    assert len(got) == 36
    for r in got:
        complete, status = P.classify(r.asDict())
        assert (r["is_complete"], r["reconciliation_status"]) == (complete, status)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_history_matches_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = P.history(P.lifecycle(data_dir))
    hist = Q.reconciliation_history(spark, data_dir)
    got = sorted((tuple(r) for r in hist.collect()), key=lambda t: t[0])
    want = [tuple(h.values()) for h in expected]
    assert got == want


def test_chunked_history_equals_single_window(spark, mid_dir):
    from tallyspark.operators import lifecycle as L
    from tallyspark.operators import orders as O
    from tallyspark.sources.tables import Tables

    t = Tables(spark, mid_dir)
    events = L.lifecycle_events(O.approved_orders(t.order_messages), t.executions, t.settlements, t.custody_movements)
    events = events.cache()
    single = R.reconciliation_history(events)
    chunked = R.reconciliation_history(events, chunk_rows=700)
    assert single.exceptAll(chunked).count() == 0 and chunked.exceptAll(single).count() == 0
    last = chunked.groupBy("trade_id").agg(F.max_by(F.struct(*R.RESULT_COLUMNS), "seq").alias("r")).select("r.*")
    final = R.reconcile_trades(events)
    assert last.exceptAll(final).count() == 0 and final.exceptAll(last).count() == 0
    events.unpersist()


def test_counts_sum_to_distinct_trades(spark, mid_dir):
    counts = Q.reconciliation_status_counts(spark, mid_dir).collect()
    trades = Q.lifecycle_events(spark, mid_dir).select("trade_id").distinct().count()
    assert sum(r["trades"] for r in counts) == trades


def test_merge_trade_state_equals_full_state(spark, small_dir):
    merged = Q.merge_trade_state(spark, small_dir)
    full = Q.trade_state(spark, small_dir)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_status_reversals_match_plain_python(spark, small_dir):
    hist = P.history(P.lifecycle(small_dir))
    per_trade = {}
    for h in hist:
        per_trade.setdefault(h["trade_id"], []).append(h)
    expected = {}
    for trade, results in per_trade.items():
        first = next((h["seq"] for h in results if h["reconciliation_status"] == "CONSISTENT"), None)
        if first is None:
            continue
        after = [h for h in results if h["seq"] > first and h["reconciliation_status"] != "CONSISTENT"]
        if after:
            expected[trade] = (first, after[0]["seq"], after[0]["reconciliation_status"], results[-1]["reconciliation_status"])
    got = {r["trade_id"]: (r["consistent_seq"], r["reversal_seq"], r["new_status"], r["final_status"]) for r in Q.status_reversals(spark, small_dir).collect()}
    assert got == expected


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = Q.reconciliation_history(spark, small_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = Q.reconciliation_history(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(few) == sorted(many)
