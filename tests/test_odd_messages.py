"""Messages and values that once broke a job, and the jobs over all topics, questions and bucket chains."""

from __future__ import annotations

import collections
import datetime
import hashlib
import json
import math
import re
import shutil

from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.functions.jsoncodec import canonical_json, load_json
from tallyspark.functions.times import iso_utc_text
from tallyspark.operators import ledger as LG
from tallyspark.operators import orders as OR
from tallyspark.plans import queries as Q

ORDER = {
    "event_id": "e1", "event_type": "trade_order_created", "source_network": "bank_network", "trade_id": "TRD-1",
    "customer_id": "C1", "asset": "AAPL", "side": "BUY", "quantity": 5, "price": 2.5, "event_timestamp": "2026-03-02T10:00:00Z",
}


def messages(spark, bodies):
    """Made-up order messages with the given bodies."""
    at = datetime.datetime(2026, 3, 8, 2, 30)
    rows = [(i, S.TOPIC_RAW_ORDERS, 0, i, at, None, b if b is None or isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.ORDER_MESSAGES))


def test_deep_and_long_values_are_decoded_in_full(spark):
    deep = '{"a":' + "[" * 20_000 + "NaN" + "]" * 20_000 + "}"
    assert canonical_json(load_json(deep)) == deep
    nested = json.dumps(ORDER)[:-1] + ', "more": ' + "[" * 1500 + "NaN" + "]" * 1500 + "}"
    long_number = json.dumps(ORDER)[:-1] + ', "more": ' + "7" * 5000 + "}"
    found = OR.approved_orders(messages(spark, [nested, long_number])).orderBy("seq").collect()
    assert [r.seq for r in found] == [0, 1]
    assert "7" * 5000 in found[1].payload and "[" * 1500 + "NaN" in found[0].payload


def test_ids_that_differ_in_a_lone_surrogate_differ_from_question_marks(spark):
    found = OR.decode_events(messages(spark, ['{"event_id": "a\\ud800"}', '{"event_id": "a?"}'])).orderBy("seq").collect()
    assert [r.event_id for r in found] == ["a�", "a?"]


def test_each_rule_rejects_its_own_orders(spark):
    changed = [{}, {"quantity": "5\n"}, {"trade_id": ""}, {"quantity": 0}, {"price": "-1.5"}, {"price": "-nan"}, {"price": "inf"}, {"asset": "aapl"}]
    rows = messages(spark, [ORDER | c for c in changed] + ["[", None])
    ids = lambda df: [r.seq for r in df.orderBy("seq").collect()]
    assert ids(OR.check_schema(rows)) == [1]
    assert ids(OR.rule_trade_id_failures(rows)) == [2]
    assert ids(OR.rule_quantity_failures(rows)) == [3]
    assert ids(OR.rule_price_failures(rows)) == [4]
    assert ids(OR.rule_asset_failures(rows)) == [7]
    assert ids(OR.approved_orders(rows)) == [0, 5, 6]
    assert ids(OR.quarantined_orders(rows)) == [8, 9]
    profile = {tuple(r)[0]: tuple(r)[1] for r in OR.rejection_profile(rows).collect()}
    assert sum(profile.values()) == 10 and profile[S.PRICE_NOT_POSITIVE] == 1


def test_utc_text_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = spark.createDataFrame([(1772937000000001,), (-1,)], "m bigint")
        texts = [r[0] for r in micros.select(iso_utc_text(F.timestamp_micros("m"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert texts == ["2026-03-08T02:30:00.000001+00:00", "1969-12-31T23:59:59.999999+00:00"]


def test_order_and_failures_of_a_ledger_in_many_chunks(spark):
    rows, previous = [], None
    for i in range(1, 60):
        own = hashlib.sha256(((previous or "") + '{"n":%d}' % i).encode()).hexdigest()
        rows.append((i * 3, f"e{i}", '{"n": %d}' % (i + (i == 20)), "broken" if i in (10, 30) else previous, own))
        previous = own
    ledger = spark.createDataFrame(rows[::-1], "ledger_id bigint, event_id string, payload string, previous_hash string, event_hash string")
    ordered = LG.ordered_ledger(ledger, chunk_rows=7).collect()
    assert [(r.position, r.ledger_id) for r in ordered] == [(i, i * 3) for i in range(1, 60)]
    audit = LG.audit_rows(ledger, chunk_rows=7)
    found = sorted((r.ledger_id, r.violation) for r in LG.failures(audit).collect())
    assert found == [(30, S.CHAIN_BROKEN), (30, S.HASH_MISMATCH), (60, S.HASH_MISMATCH), (90, S.CHAIN_BROKEN), (90, S.HASH_MISMATCH)]
    assert LG.first_violation(audit).first().ledger_id == 30
    assert tuple(LG.verify_ledger(audit).first()) == (S.CHAIN_BROKEN, 30, 59)


def test_bucket_chains_match_a_plain_fold(spark, small_dir):
    new = {r.seq for r in Q.new_ledger_events(spark, small_dir).collect()}
    orders = Q.approved_orders(spark, small_dir).filter(F.col("seq").isin(*new)).orderBy("seq").collect()
    chains: dict[int, tuple] = {}
    for r in orders:
        bucket = int(hashlib.sha256(r.trade_id.encode()).hexdigest()[:8], 16) % 16
        length, _, tip = chains.get(bucket, (0, None, ""))
        chains[bucket] = (length + 1, r.seq, hashlib.sha256((tip + r.payload).encode()).hexdigest())
    assert {r.bucket: (r.chain_length, r.tip_seq, r.tip_hash) for r in Q.chain_bucket_tips(spark, small_dir, 16).collect()} == chains


def test_answers_match_a_plain_search(spark, small_dir):
    words = lambda *values: {w.lower() for v in values if isinstance(v, str) for w in re.findall("[A-Za-z0-9_-]+", v)}
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet").collect()
    order_keys, docs = ("event_id", "trade_id", "customer_id", "asset", "side"), {}
    for r in Q.approved_orders(spark, small_dir).collect():
        docs[S.TOPIC_APPROVED, r.seq] = words(*(json.loads(r.payload).get(k) for k in order_keys))
    for r in read("ledger_events"):
        docs["ledger", r.ledger_id] = words(*(json.loads(r.payload).get(k) for k in order_keys))
    keys = ("event_id", "trade_id", "execution_id", "settlement_id", "custody_event_id", "asset", "status", "reason")
    for name, topic in (("executions", S.TOPIC_EXECUTIONS), ("settlements", S.TOPIC_SETTLEMENTS), ("custody_movements", S.TOPIC_CUSTODY)):
        for r in read(name):
            docs[topic, r.seq] = words(*(r.asDict().get(k) for k in keys))
    seen = collections.Counter(w for d in docs.values() for w in d)
    want = {}
    for q in read("questions"):
        asked = words(q.question)
        scored = [(-round(sum(math.log(len(docs) / seen[w]) for w in asked & d), 6), *key) for key, d in docs.items() if asked & d]
        for rank, (score, source, doc) in enumerate(sorted(scored)[:10], 1):
            want[q.question_id, rank] = (source, doc, -score)
    found = {(r.question_id, r["rank"]): (r.source, r.doc_id, r.score) for r in Q.answer_questions(spark, small_dir).collect()}
    assert found.keys() == want.keys() and want
    assert all(abs(found[k][2] - want[k][2]) < 2e-6 for k in want)
    assert sum(found[k][:2] == want[k][:2] for k in want) >= 0.99 * len(want)


def test_topic_log_routes(spark, small_dir):
    from tallyspark.operators.topic_log import route_topic_log

    settled = {"settlement_id": "S", "execution_id": "X", "trade_id": "T", "status": "SETTLED"}
    ran = {"execution_id": "X", "trade_id": "T", "asset": "A", "quantity": "5", "execution_price": "-NaN"}
    cases = [
        (S.TOPIC_RAW_ORDERS, ORDER, ("approved", None, None)),
        (S.TOPIC_RAW_ORDERS, ORDER | {"price": "-inf"}, ("rejected", S.PRICE_NOT_POSITIVE, None)),
        (S.TOPIC_SETTLEMENTS, settled, ("accepted", None, None)),
        (S.TOPIC_SETTLEMENTS, settled | {"status": "settled", "reason": 5, "event_id": None}, ("rejected", S.SCHEMA_FAILED, ["event_id", "reason", "status"])),
        (S.TOPIC_EXECUTIONS, ran, ("accepted", None, None)),
        (S.TOPIC_EXECUTIONS, ran | {"quantity": 5.5, "asset": None}, ("rejected", S.SCHEMA_FAILED, ["asset", "quantity"])),
        (S.TOPIC_CUSTODY, None, ("quarantined", None, None)),
        ("other", settled, ("quarantined", None, None)),
    ]
    rows = messages(spark, [body for _, body, _ in cases])
    topics = F.element_at(F.array(*[F.lit(t) for t, *_ in cases]), (F.col("seq") + 1).cast("int"))
    found = route_topic_log(rows.withColumn("topic", topics)).orderBy("seq").collect()
    assert [(r.route, r.reason, r.failed_fields) for r in found] == [want for *_, want in cases]
    assert Q.intake_topic_log(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/topic_messages.parquet").count()
