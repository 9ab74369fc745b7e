from __future__ import annotations

import json

from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.plans import queries as Q

RESULT_KEYS = set(S.RECONCILIATION_RESULTS.fieldNames())


def test_write_events_values_parse_to_payloads(spark, small_dir):
    written = {r["seq"]: r for r in Q.write_events(spark, small_dir).collect()}
    approved = {r["seq"]: r for r in Q.approved_orders(spark, small_dir).collect()}
    rejected = {r["seq"]: r for r in Q.rejected_orders(spark, small_dir).collect()}
    assert set(written) == set(approved) | set(rejected)
    for seq, row in written.items():
        source = approved.get(seq) or rejected.get(seq)
        assert json.loads(row["value"]) == json.loads(source["payload"])
        if seq in approved:
            assert row["topic"] == S.TOPIC_APPROVED and row["key"] == source["trade_id"]
        else:
            assert row["topic"] == S.TOPIC_REJECTED and row["key"] == source["route_key"]


def test_published_results_keep_null_statuses(spark, small_dir):
    messages = Q.publish_reconciliation_results(spark, small_dir).collect()
    history = {r["seq"]: r for r in Q.reconciliation_history(spark, small_dir).collect()}
    assert len(messages) == len(history)
    saw_null = False
    for m in messages:
        value = json.loads(m["value"])
        assert set(value) == RESULT_KEYS
        assert m["topic"] == S.TOPIC_RESULTS and m["key"] == history[m["seq"]]["trade_id"]
        assert value["reconciliation_status"] == history[m["seq"]]["reconciliation_status"]
        saw_null = saw_null or value["custody_status"] is None
    assert saw_null


def test_intake_outputs_partition_the_input(spark, small_dir):
    routes = Q.intake_orders(spark, small_dir)
    total = Q.read_events(spark, small_dir).count()
    assert routes.count() == total and routes.select("seq").distinct().count() == total
    quarantined = Q.quarantined_orders(spark, small_dir)
    readable = Q.decode_events(spark, small_dir).filter(F.col("readable")).count()
    assert quarantined.count() + readable == total
    assert routes.filter(F.col("route") == "quarantined").count() == quarantined.count()


def test_fact_tables_equal_their_inputs(spark, small_dir):
    written = Q.write_trade_facts(spark, small_dir)
    facts = Q.trade_facts(spark, small_dir)
    assert written.exceptAll(facts).count() == 0 and facts.exceptAll(written).count() == 0
    results = Q.write_reconciliation_facts(spark, small_dir)
    expected = Q.reconciliation_facts(spark, small_dir)
    assert results.exceptAll(expected).count() == 0 and expected.exceptAll(results).count() == 0
    counts = {r["table_name"]: r["rows"] for r in Q.load_analytics(spark, small_dir).collect()}
    assert counts == {"approved_trade_events": facts.count(), "reconciliation_results": expected.count()}


def test_search_finds_a_trade_across_topics(spark, small_dir):
    trade = Q.reconcile_trades(spark, small_dir).filter(F.col("has_execution") & F.col("has_approved_order")).first()["trade_id"]
    hits = Q.search_events(spark, small_dir, trade, top_k=50).collect()
    sources = {h["source"] for h in hits if h["trade_id"] == trade or trade.lower() in (h["text"] or "").lower()}
    assert S.TOPIC_RAW_ORDERS in sources and S.TOPIC_EXECUTIONS in sources
