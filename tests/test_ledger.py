from __future__ import annotations

import hashlib
import json

import plain_python as P
import pyarrow as pa
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.functions.jsoncodec import _make_batch_decoder
from tallyspark.operators import common
from tallyspark.operators import ledger as LG
from tallyspark.operators import orders as O
from tallyspark.operators.common import chunk_of, dense_rank_by, plan_chunks
from tallyspark.plans import jobs as JB
from tallyspark.plans import queries as Q
from tallyspark.session import new_work_dir
from tallyspark.sources.ledger_store import LedgerStore
from tallyspark.sources.tables import Tables, table_path

# Canonical payloads and their chained hashes, computed with sha256sum.
HASH_VECTORS = [
    ('{"event_id":"e1","price":100.0,"quantity":10}', "64e2cfb062eb02e45b21ecae5dd76e0244d10296a335fd415fcbf3a90ffd194d"),
    ('{"event_id":"e2","price":250.75,"quantity":3}', "b52ca27162520518de839e459db6c5f4b89b0862ae9dc5d4f87eb4c43fa81f69"),
    ('{"event_id":"e3","note":"\\u00e9","price":10000000.0,"x":null}', "6db27d4dbb05201ca654d0058da0de584f574508a042f89ec676c4ef8ba5e691"),
]


def _decoded(text):
    return _make_batch_decoder((), ())(pa.array([text])).to_pylist()[0]


def test_canonical_form_and_hash_vectors(spark):
    assert [h for _, h in P.chain([p for p, _ in HASH_VECTORS])] == [h for _, h in HASH_VECTORS]
    spaced = '{"x": null, "price": 10000000.0, "note": "é", "event_id": "e3"}'
    assert _decoded(spaced) == {"readable": True, "finite": True, "canonical": HASH_VECTORS[2][0]}
    # A one-row chain made up for the test.
    rows = [(1, "e1", p) for p, _ in HASH_VECTORS[:1]]
    df = spark.createDataFrame(rows, "seq BIGINT, event_id STRING, payload STRING").withColumn("_k", F.lit("k"))
    folded = LG.fold_round(df, "_k", None).first()
    assert folded["event_hash"] == HASH_VECTORS[0][1] and folded["previous_hash"] is None


def test_number_forms():
    text = _decoded('{"a": 0.00005, "b": 1.5e16, "c": 100.0, "d": 5, "e": -0.0}')["canonical"]
    assert text == '{"a":5e-05,"b":1.5e+16,"c":100.0,"d":5,"e":-0.0}'
    assert _decoded('{"a": NaN}') == {"readable": True, "finite": False, "canonical": '{"a":NaN}'}


def _ledger_rows(data_dir):
    return P.rows(data_dir, "ledger_events")


def test_audit_matches_plain_python(spark, odd_dir):
    links, hashes = P.audit(_ledger_rows(odd_dir))
    audit = LG.audit_rows(Tables(spark, odd_dir).ledger_events)
    got_links = sorted(tuple(r) for r in LG.check_links(audit).collect())
    got_hashes = sorted(tuple(r) for r in LG.check_hashes(audit).collect())
    assert got_links == sorted(links)
    assert got_hashes == sorted(hashes)
    verdict = LG.verify_ledger(audit).first()
    assert tuple(verdict) == P.verdict(_ledger_rows(odd_dir))


def test_chunked_links_equal_single_chunk(spark, mid_dir):
    ledger = Tables(spark, mid_dir).ledger_events
    one = LG.check_links(LG.audit_rows(ledger))
    many = LG.check_links(LG.audit_rows(ledger, chunk_rows=37))
    assert sorted(one.collect()) == sorted(many.collect())


def _tampered_verdict(spark, rows):
    df = spark.createDataFrame(rows, S.LEDGER_EVENTS) if rows else spark.createDataFrame([], S.LEDGER_EVENTS)
    return tuple(LG.verify_ledger(LG.audit_rows(df, chunk_rows=16)).first())


def test_tamper_cases(spark, small_dir):
    stored = sorted(_ledger_rows(small_dir), key=lambda r: r["ledger_id"])
    # Repair the stored chain first so every case starts from a valid ledger.
    previous = None
    clean = []
    for r in stored:
        r = dict(r)
        r["previous_hash"] = previous
        r["event_hash"] = hashlib.sha256(((previous or "") + P.canonical(json.loads(r["payload"]))).encode()).hexdigest()
        previous = r["event_hash"]
        clean.append(r)
    n = len(clean)
    ids = [r["ledger_id"] for r in clean]
    assert _tampered_verdict(spark, clean) == ("CHAIN_VALID", None, n)
    assert _tampered_verdict(spark, []) == ("EMPTY", None, 0)

    # The ledgers below are deliberately corrupted copies, made up for the test.

    edited = [dict(r) for r in clean]
    edited[10]["payload"] = edited[10]["payload"].replace('"USD"', '"EUR"')
    assert _tampered_verdict(spark, edited) == ("HASH_MISMATCH", ids[10], n)

    rehashed = [dict(r) for r in clean]
    rehashed[10]["event_hash"] = "0" * 64
    assert _tampered_verdict(spark, rehashed) == ("HASH_MISMATCH", ids[10], n)

    relinked = [dict(r) for r in clean]
    relinked[10]["previous_hash"] = "f" * 64
    assert _tampered_verdict(spark, relinked) == ("CHAIN_BROKEN", ids[10], n)

    removed = clean[:20] + clean[21:]
    assert _tampered_verdict(spark, removed) == ("CHAIN_BROKEN", ids[21], n - 1)

    first_empty = [dict(r) for r in clean]
    first_empty[0]["previous_hash"] = ""
    assert _tampered_verdict(spark, first_empty) == ("CHAIN_BROKEN", ids[0], n)

    assert _tampered_verdict(spark, clean[:50]) == ("CHAIN_VALID", None, 50)

    scaled = [dict(r, ledger_id=r["ledger_id"] * 1000) for r in clean]
    assert _tampered_verdict(spark, scaled) == ("CHAIN_VALID", None, n)


def _expected_appended(data_dir):
    stored = _ledger_rows(data_dir)
    stored_ids = {r["event_id"] for r in stored}
    tip = max(stored, key=lambda r: r["ledger_id"])
    candidates = [a for a in P.ledger_candidates(P.approved(P.rows(data_dir, "order_messages"))) if a["obj"]["event_id"] not in stored_ids]
    hashes = P.chain([a["payload"] for a in candidates], tip["event_hash"])
    return [
        (tip["ledger_id"] + i + 1, a["obj"]["event_id"], a["payload"], prev, h)
        for i, (a, (prev, h)) in enumerate(zip(candidates, hashes))
    ]


def test_append_matches_plain_python_and_replay_adds_nothing(spark, small_dir):
    expected = _expected_appended(small_dir)
    work = new_work_dir(spark, "test_append")
    store = LedgerStore(spark, f"{work}/ledger", snapshots=[table_path(small_dir, "ledger_events")])
    messages = Tables(spark, small_dir).order_messages
    base = JB.append_approved_orders(spark, messages, store, f"{work}/run1")
    got = sorted(
        tuple(r) for r in store.read().filter(F.col("ledger_id") > base).select("ledger_id", "event_id", "payload", "previous_hash", "event_hash").collect()
    )
    assert got == expected
    before = store.read().count()
    JB.append_approved_orders(spark, messages, store, f"{work}/run2")
    assert store.read().count() == before


def test_multi_round_chain_equals_single_round(spark, small_dir):
    expected = _expected_appended(small_dir)
    work = new_work_dir(spark, "test_rounds")
    store = LedgerStore(spark, f"{work}/ledger", snapshots=[table_path(small_dir, "ledger_events")])
    base = JB.append_approved_orders(spark, Tables(spark, small_dir).order_messages, store, work, chunk_rows=150)
    got = sorted(
        tuple(r) for r in store.read().filter(F.col("ledger_id") > base).select("ledger_id", "event_id", "payload", "previous_hash", "event_hash").collect()
    )
    assert got == expected
    files = spark.read.parquet(f"{work}/ledger").inputFiles()
    assert len(files) > 1


def test_keyed_chains_match_plain_python(spark, small_dir):
    stored_ids = {r["event_id"] for r in _ledger_rows(small_dir)}
    candidates = [a for a in P.ledger_candidates(P.approved(P.rows(small_dir, "order_messages"))) if a["obj"]["event_id"] not in stored_ids]
    per_customer = {}
    for a in candidates:
        per_customer.setdefault(a["obj"]["customer_id"], []).append(a)
    expected = set()
    for customer, rows in per_customer.items():
        for i, (a, (prev, h)) in enumerate(zip(rows, P.chain([a["payload"] for a in rows]))):
            expected.add((customer, i + 1, a["obj"]["event_id"], prev, h))
    got = {tuple(r) for r in Q.keyed_hash_chains(spark, small_dir).collect()}
    assert got == expected


def test_extended_ledger_keeps_stored_verdict(spark, small_dir):
    stored = tuple(Q.verify_ledger(spark, small_dir).first())
    extended = tuple(Q.verify_extended_ledger(spark, small_dir).first())
    appended = Q.new_ledger_events(spark, small_dir).count()
    assert extended[:2] == stored[:2]
    assert extended[2] == stored[2] + appended


def test_hash_chain_from_empty_ledger(spark, small_dir):
    candidates = P.ledger_candidates(P.approved(P.rows(small_dir, "order_messages")))
    hashes = P.chain([a["payload"] for a in candidates])
    expected = [(i + 1, a["obj"]["event_id"], a["payload"], prev, h) for i, (a, (prev, h)) in enumerate(zip(candidates, hashes))]
    got = sorted(tuple(r) for r in Q.hash_chain(spark, small_dir).collect())
    assert got == expected


def test_ledger_gaps_match_plain_python(spark, odd_dir):
    rows = sorted(_ledger_rows(odd_dir), key=lambda r: r["ledger_id"])
    expected = {
        (a["ledger_id"], b["ledger_id"], b["ledger_id"] - a["ledger_id"] - 1, b["previous_hash"] == a["event_hash"])
        for a, b in zip(rows, rows[1:])
        if b["ledger_id"] - a["ledger_id"] > 1
    }
    ledger = Tables(spark, odd_dir).ledger_events
    assert {tuple(r) for r in LG.ledger_gaps(ledger).collect()} == expected
    assert {tuple(r) for r in LG.ledger_gaps(ledger, chunk_rows=50).collect()} == expected


def _discarded(candidates, ledger):
    """What the ledger drops although it differs, worked out row by row."""
    stored, first, out = {}, {}, []
    for row in sorted(ledger, key=lambda r: r["ledger_id"]):
        obj = P.decode(row["payload"])
        stored.setdefault(row["event_id"], obj if isinstance(obj, dict) else None)
    for seq, event_id, payload in sorted(candidates):
        obj = json.loads(payload)
        kept = stored[event_id] if event_id in stored else first.setdefault(event_id, obj)
        if kept is None:
            out.append((seq, event_id, "ledger", None))
        elif P.canonical(kept) != P.canonical(obj):
            changed = [k for k in sorted({*kept, *obj}) if k not in kept or k not in obj or P.canonical(kept[k]) != P.canonical(obj[k])]
            out.append((seq, event_id, "ledger" if event_id in stored else "messages", changed))
    return out


def test_discarded_versions(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        t = Tables(spark, folder)
        rows = LG.ledger_candidates(O.approved_orders_full(t.order_messages)).filter("eligible").select("seq", "event_id", "payload").collect()
        expected = _discarded([tuple(r) for r in rows], _ledger_rows(folder))
        assert expected
        assert sorted(tuple(r) for r in Q.discarded_order_versions(spark, folder).collect()) == expected


def test_discarded_versions_of_made_up_rows(spark):
    payloads = ['{"a":5,"b":1}', '{"a":5,"b":1}', '{"a":5.0,"c":null}', '{"a":5}', '{"a":6}', '{"a":7}', '{"z":1}']
    ids = ["x", "x", "x", "y", "y", "bad", "once"]
    candidates = spark.createDataFrame(
        [(i, e, p, True) for i, (e, p) in enumerate(zip(ids, payloads))] + [(9, "x", '{"q":1}', False)],
        "seq BIGINT, event_id STRING, payload STRING, eligible BOOLEAN",
    )
    ledger = spark.createDataFrame([(1, "y", '{ "a": 6 }'), (2, "bad", "[1]"), (3, "other", "{}")], "ledger_id BIGINT, event_id STRING, payload STRING")
    got = sorted(tuple(r) for r in LG.discarded_versions(candidates, ledger).collect())
    assert got == [(2, "x", "messages", ["a", "b", "c"]), (3, "y", "ledger", ["a"]), (5, "bad", "ledger", None)]


def test_a_far_off_value_does_not_widen_the_chunks(spark):
    values = spark.range(50_000).selectExpr("id as v").union(spark.sql("select -9000000000000000000 as v union all select 9000000000000000000"))
    plan = plan_chunks(values, "v", 1000)
    sizes = {r["c"]: r["count"] for r in values.groupBy(chunk_of(F.col("v"), plan).alias("c")).count().collect()}
    assert max(sizes.values()) < 1100 and min(sizes) == -1 and max(sizes) == plan.chunks
    ranked = dense_rank_by(values, "v", "rank", 1000)
    assert ranked.filter("v between 0 and 49999 and rank <> v + 2").isEmpty() and ranked.count() == 50_002


def test_dense_positions_across_many_chunks(spark, odd_dir):
    ledger = Tables(spark, odd_dir).ledger_events
    ids = sorted(r["ledger_id"] for r in _ledger_rows(odd_dir))
    expected = {ledger_id: i + 1 for i, ledger_id in enumerate(ids)}
    got = {r["ledger_id"]: r["position"] for r in LG.ordered_ledger(ledger, chunk_rows=37).collect()}
    assert got == expected


class _CountingStore(LedgerStore):
    """Keeps the number of rows of each append, and so of each task that hashes a chain."""

    def append(self, rows):
        super().append(rows)
        self.appended = [*getattr(self, "appended", []), self.read().count() - sum(getattr(self, "appended", []))]


def test_no_task_hashes_a_large_batch_alone(spark):
    work = new_work_dir(spark, "large_batch")
    # made-up orders with short payloads
    texts = {n: F.lit("x") for n in ("event_type", "source_network", "trade_id", "customer_id", "rejection_reason")}
    orders = spark.range(1_100_000).select(F.col("id").alias("seq"), F.col("id").cast("string").alias("event_id"), F.col("id").cast("string").alias("payload"))
    orders.withColumns(texts).withColumn("eligible", F.lit(True)).write.parquet(f"{work}/candidates")
    store = _CountingStore(spark, f"{work}/ledger")
    assert JB.append_candidates(spark, spark.read.parquet(f"{work}/candidates"), store, work) == 0
    assert sum(store.appended) == 1_100_000 and max(store.appended) <= 500_000
    assert store.tip()[0] == 1_100_000
    assert JB.append_candidates(spark, spark.read.parquet(f"{work}/candidates"), store, f"{work}/again") == 1_100_000
    assert sum(store.appended) == 1_100_000


def test_no_task_links_a_large_ledger_alone(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(common, "plan_chunks", lambda *args: plans.append(plan_chunks(*args)) or plans[-1])
    rows = spark.range(1_100_000).select(F.col("id").alias("ledger_id"), F.lit("h").alias("previous_hash"), F.lit("h").alias("event_hash"))
    LG.with_expected_links(rows)
    assert [plan.width <= 500_000 for plan in plans] == [True]


def test_streams_stage_large_batches_in_several_tasks(spark):
    work = new_work_dir(spark, "staged_rounds")
    # made-up orders
    texts = {n: F.lit("x") for n in ("event_type", "source_network", "trade_id", "customer_id", "rejection_reason", "payload")}
    orders = spark.range(2_000).select(F.col("id").alias("seq"), F.col("id").cast("string").alias("event_id"))
    orders.withColumns(texts).withColumn("eligible", F.lit(True)).write.parquet(f"{work}/candidates")
    store = LedgerStore(spark, f"{work}/ledger")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream's batches
    try:
        JB.append_candidates(spark, spark.read.parquet(f"{work}/candidates"), store, work, chunk_rows=1_000)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert store.tip()[0] == 2_000
    staged = spark.read.parquet(f"{work}/chain_rounds").filter("_chunk between 0 and 1")
    files = [r[0] for r in staged.select("_chunk", "_metadata.file_path").distinct().collect()]
    assert 1 < files.count(0) <= 4 and 1 < files.count(1) <= 4


def test_payloads_are_not_sorted_before_they_are_shuffled(spark):
    work = new_work_dir(spark, "first_arrivals")
    # made-up orders: "a" comes three times, once as an exact copy, "b" is stored, "c" is not eligible at first
    rows = [(7, "a", "late", True), (3, "a", "first", True), (3, "a", "first", True), (1, "b", "x", True), (2, "c", "x", False), (5, "c", "y", True)]
    spark.createDataFrame(rows, "seq BIGINT, event_id STRING, payload STRING, eligible BOOLEAN").write.parquet(f"{work}/candidates")
    new = LG.new_ledger_events(spark.read.parquet(f"{work}/candidates"), spark.createDataFrame([("b",)], "event_id STRING"))
    assert sorted((r["seq"], r["event_id"], r["payload"]) for r in new.collect()) == [(3, "a", "first"), (5, "c", "y")]
    plan = new._jdf.queryExecution().sparkPlan().toString()
    assert "min_by" not in plan and "payload" in plan


def test_rounds_stay_small_with_a_pause_between_orders_or_long_payloads(spark):
    work = new_work_dir(spark, "uneven_rounds")
    # made-up orders: 1,900 close together, 100 after a long pause
    seq = F.when(F.col("id") < 1_900, F.col("id")).otherwise(F.col("id") + 10**12)
    texts = {n: F.lit("x") for n in ("event_type", "source_network", "trade_id", "customer_id", "rejection_reason")}
    orders = spark.range(2_000).select(seq.alias("seq"), F.col("id").cast("string").alias("event_id"), F.lpad(F.col("id").cast("string"), 100, "0").alias("payload"))
    orders.withColumns(texts).withColumn("eligible", F.lit(True)).write.parquet(f"{work}/candidates")
    candidates = spark.read.parquet(f"{work}/candidates")
    expected = [h for _, h in P.chain([f"{i:0100}" for i in range(2_000)])]
    for name, limits in (("rows", {"chunk_rows": 500}), ("bytes", {"chunk_bytes": 50_000})):
        store = _CountingStore(spark, f"{work}/{name}")
        JB.append_candidates(spark, candidates, store, f"{work}/{name}_rounds", **limits)
        assert len(store.appended) == 4 and max(store.appended) <= 750
        assert [r["event_hash"] for r in store.read().orderBy("ledger_id").collect()] == expected
