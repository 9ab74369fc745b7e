"""Every job of the library as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the five tables (``order_messages``,
``executions``, ``settlements``, ``custody_movements``, ``ledger_events``).
Read-only jobs return a lazy DataFrame. Jobs that write put their outputs in
a fresh folder under the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.operators import facts as FA
from tallyspark.operators import fills as FL
from tallyspark.operators import ledger as LG
from tallyspark.operators import lifecycle as LC
from tallyspark.operators import links as LK
from tallyspark.operators import orders as OR
from tallyspark.operators import quality as QU
from tallyspark.operators import reconciliation as RC
from tallyspark.operators import search as SR
from tallyspark.operators import topic_log as TL
from tallyspark.operators.common import DEFAULT_CHUNK_ROWS, ChunkPlan, first_per_event, plan_chunks
from tallyspark.functions.jsoncodec import string_value, with_decoded_json
from tallyspark.functions.times import parse_instant
from tallyspark.plans import jobs as JB
from tallyspark.session import new_work_dir, read_written
from tallyspark.sources.ledger_index import EventIdIndex
from tallyspark.sources.ledger_index import recorded_orders as recorded
from tallyspark.sources.ledger_seal import LedgerSeal, seal_tree
from tallyspark.sources.ledger_store import LedgerStore
from tallyspark.sources.tables import Tables, table_path


def _events(t: Tables) -> DataFrame:
    return LC.lifecycle_events(OR.approved_orders(t.order_messages), t.executions, t.settlements, t.custody_movements)


def _seq_plan(t: Tables, *tables: str) -> ChunkPlan:
    """Chunk plan over ``seq`` sized from the raw tables, which only reads their ``seq`` columns."""
    seqs = None
    for name in tables:
        part = t.read(name).select("seq")
        seqs = part if seqs is None else seqs.unionByName(part)
    return plan_chunks(seqs, "seq")


def _history(t: Tables) -> DataFrame:
    plan = _seq_plan(t, "order_messages", "executions", "settlements", "custody_movements")
    return RC.reconciliation_history(_events(t), seq_plan=plan)


# ------------------------------------------------------------------ intake


# Reference SQL (DuckDB dialect) for the raw topic read, used by the tests.
READ_EVENTS_SQL = """
SELECT seq, topic, kafka_partition, kafka_offset, broker_ts, msg_key, msg_value FROM order_messages
"""


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order topic from its earliest offset, with the declared schema."""
    return Tables(spark, data_dir).order_messages


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages, written once, with the unreadable ones as a table of their own."""
    work = new_work_dir(spark, "decode_events")
    OR.decode_events(Tables(spark, data_dir).order_messages).write.parquet(f"{work}/decoded")
    decoded = spark.read.parquet(f"{work}/decoded")
    decoded.filter(~F.col("readable")).write.parquet(f"{work}/quarantine")
    return decoded


def quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter table written to the work area and read back."""
    out = new_work_dir(spark, "quarantined_orders")
    OR.quarantined_orders(Tables(spark, data_dir).order_messages).write.parquet(out)
    return spark.read.parquet(out)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return OR.check_schema(Tables(spark, data_dir).order_messages)


def rule_trade_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return OR.rule_trade_id_failures(Tables(spark, data_dir).order_messages)


def rule_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return OR.rule_quantity_failures(Tables(spark, data_dir).order_messages)


def rule_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return OR.rule_price_failures(Tables(spark, data_dir).order_messages)


def rule_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    return OR.rule_asset_failures(Tables(spark, data_dir).order_messages)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return OR.validate_orders(Tables(spark, data_dir).order_messages)


def approved_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return OR.approved_orders(Tables(spark, data_dir).order_messages)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return OR.rejected_orders(Tables(spark, data_dir).order_messages)


def with_event_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return OR.with_event_defaults(Tables(spark, data_dir).order_messages)


def intake_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validator in batch: all three outputs written in one pass, routes read back."""
    out = new_work_dir(spark, "intake_orders")
    JB.write_routed_orders(Tables(spark, data_dir).order_messages, out)
    return read_written(spark, out, S.ROUTED_ORDERS).select("seq", "route", "reason")


def intake_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log of all four topics, written once in a folder for each route; quarantined rows keep their text."""
    out = new_work_dir(spark, "intake_topic_log")
    messages = spark.read.schema(S.ORDER_MESSAGES).parquet(table_path(data_dir, "topic_messages"))
    routed = TL.route_topic_log(messages)
    routed.write.partitionBy("route").parquet(out)
    return read_written(spark, out, routed.schema).select("seq", "topic", "route", "reason", "failed_fields")


def load_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted executions, settlements and custody movements of the raw log, written as a typed table for each topic."""
    out = new_work_dir(spark, "load_feed_tables")
    events = TL.feed_events(spark.read.schema(S.ORDER_MESSAGES).parquet(table_path(data_dir, "topic_messages")))
    events.write.partitionBy("topic").parquet(out)
    return spark.read.schema(events.schema).parquet(out).select(events.columns)


def rejection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return OR.rejection_profile(Tables(spark, data_dir).order_messages)


def write_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved and rejected orders published as JSON-lines messages, read back."""
    out = new_work_dir(spark, "write_events")
    JB.write_events(OR.routed_orders(Tables(spark, data_dir).order_messages), out)
    return JB.read_messages(spark, out)


# ------------------------------------------------------------------ feeds


def check_lifecycle_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LC.check_lifecycle_schema(t.executions, t.settlements, t.custody_movements)


def custody_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.custody_eligible(Tables(spark, data_dir).settlements)


def settlement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.settlement_outcomes(Tables(spark, data_dir).settlements)


def custody_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.custody_outcomes(Tables(spark, data_dir).custody_movements)


def lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(Tables(spark, data_dir))


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time text of orders and the three feeds as instants, with a parsed flag."""
    t = Tables(spark, data_dir)
    decoded = OR.decode_messages(t.order_messages).filter(F.col("readable"))
    ts_member = F.col("f")["event_timestamp"]
    orders = decoded.select(
        F.lit("order").alias("source"),
        "seq",
        F.when(ts_member["kind"] == "string", ts_member["scalar"]).alias("text"),
    )
    feeds = [
        t.executions.select(F.lit("execution").alias("source"), "seq", F.col("execution_timestamp").alias("text")),
        t.settlements.select(F.lit("settlement").alias("source"), "seq", F.col("settlement_timestamp").alias("text")),
        t.custody_movements.select(F.lit("custody").alias("source"), "seq", F.col("custody_timestamp").alias("text")),
    ]
    rows = orders
    for feed in feeds:
        rows = rows.unionByName(feed)
    instant = parse_instant(F.col("text"))
    return rows.select("source", "seq", "text", instant.alias("instant"), instant.isNotNull().alias("parsed"))


# ------------------------------------------------------------------ reconciliation


def trade_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.trade_state(_events(Tables(spark, data_dir)))


def classify_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.classify_trades(_events(Tables(spark, data_dir)))


def reconcile_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.reconcile_trades(_events(Tables(spark, data_dir)))


def reconciliation_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.reconciliation_status_counts(_events(Tables(spark, data_dir)))


def reconciliation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(Tables(spark, data_dir))


def trade_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog over time: trades per status at the end of each day."""
    t = Tables(spark, data_dir)
    feeds = (t.order_messages, t.executions, t.settlements, t.custody_movements)
    arrivals = functools.reduce(DataFrame.unionByName, [feed.select("seq", "broker_ts") for feed in feeds])
    return RC.trade_status_by_day(_history(t), arrivals)


def failed_trades_with_custody(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.failed_trades_with_custody(_events(Tables(spark, data_dir)))


def trades_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.trades_without_order(_events(Tables(spark, data_dir)))


def status_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that left CONSISTENT. The history is written once and read by both passes."""
    path = new_work_dir(spark, "status_reversals") + "/history"
    _history(Tables(spark, data_dir)).write.parquet(path)
    return RC.status_reversals(spark.read.parquet(path))


def merge_trade_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental reconciliation: store the state up to the median seq, then upsert the rest twice.

    The merged lifecycle events are written once, so the stored part and the
    batch are read from that table rather than decoded again. The second
    upsert of the same batch shows that a rerun changes nothing.
    """
    work = new_work_dir(spark, "merge_trade_state")
    _events(Tables(spark, data_dir)).write.parquet(f"{work}/events")
    events = spark.read.parquet(f"{work}/events")
    cut = events.agg(F.percentile_approx("seq", 0.5).alias("s")).first()["s"]
    cut = 0 if cut is None else int(cut)
    state_path = f"{work}/state"
    RC.trade_state_with_positions(events.filter(F.col("seq") <= cut)).write.parquet(f"{state_path}/version=0")
    batch = events.filter(F.col("seq") > cut)
    JB.upsert_trade_state(spark, state_path, 0, batch)
    final = JB.upsert_trade_state(spark, state_path, 1, batch)
    return spark.read.parquet(final).select(*RC.STATE_COLUMNS)


def publish_reconciliation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "publish_reconciliation_results")
    JB.publish_reconciliation_results(_history(Tables(spark, data_dir)), out)
    return JB.read_messages(spark, out)


# ------------------------------------------------------------------ facts


def trade_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.trade_facts(OR.approved_orders_full(Tables(spark, data_dir).order_messages))


def reconciliation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.reconciliation_facts(_history(Tables(spark, data_dir)))


def write_trade_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "approved_trade_events")
    JB.append_table(FA.trade_facts(OR.approved_orders_full(Tables(spark, data_dir).order_messages)), out)
    return spark.read.schema(S.APPROVED_TRADE_EVENTS).parquet(out)


def write_reconciliation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "reconciliation_results")
    JB.append_table(FA.reconciliation_facts(_history(Tables(spark, data_dir))), out)
    return spark.read.schema(S.RECONCILIATION_RESULTS).parquet(out)


def load_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "load_analytics")
    return JB.load_analytics(spark, t.order_messages, t.executions, t.settlements, t.custody_movements, out)


def trade_volume_by_asset_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.trade_volume_by_asset_day(FA.trade_facts(OR.approved_orders_full(Tables(spark, data_dir).order_messages)))


def approved_trade_events_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = FA.trade_facts(OR.approved_orders_full(Tables(spark, data_dir).order_messages))
    return FA.approved_trade_events_by_customer(facts)


# ------------------------------------------------------------------ reports


def _staged_executions(spark: SparkSession, data_dir: str, *order_texts: str) -> tuple[DataFrame, DataFrame, ChunkPlan]:
    """Approved orders, executions and time chunks for the as-of match.

    The order fields it needs are written once, as the match reads them twice. The
    chunks are sized from the executions' own timestamps.
    """
    t = Tables(spark, data_dir)
    staged = new_work_dir(spark, "executions_with_orders") + "/approved"
    fields = [F.col("f")[n].alias(n) for n in ("trade_id", "event_timestamp", "asset", "quantity", "price", *order_texts)]
    OR.approved_orders_full(t.order_messages).select("seq", "trade_id", "event_id", F.struct(*fields).alias("f")).write.parquet(staged)
    times = t.executions.select(F.unix_micros(parse_instant(F.col("execution_timestamp"))).alias("micros"))
    plan = plan_chunks(times, "micros", DEFAULT_CHUNK_ROWS // 2)  # each has about one order
    return spark.read.parquet(staged), t.executions, plan


def match_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which execution filled which order, unit by unit; the orders' fields are written once."""
    t, staged = Tables(spark, data_dir), new_work_dir(spark, "match_fills") + "/orders"
    fields = OR.trade_fact_fields()
    typed = [fields[name].alias(name) for name in ("event_id", "trade_id", "asset", "quantity")]
    OR.readable_orders(t.order_messages).filter("reason is null").select("seq", *typed).write.parquet(staged)
    return FL.match_fills(spark.read.parquet(staged), t.executions, _seq_plan(t, "order_messages", "executions"))


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that happened too early in their trade's life, by their own times or, if these don't parse, the broker's."""
    t, staged = Tables(spark, data_dir), new_work_dir(spark, "lifecycle_violations") + "/events"
    orders = OR.approved_orders_full(t.order_messages).withColumn("event_timestamp", OR.field_string("event_timestamp"))
    stages = {
        S.TOPIC_APPROVED: (orders.withColumn("status", F.lit(None).cast("string")), "event_timestamp"),
        S.TOPIC_EXECUTIONS: (t.executions.withColumn("status", F.lit(None).cast("string")), "execution_timestamp"),
        S.TOPIC_SETTLEMENTS: (t.settlements, "settlement_timestamp"),
        S.TOPIC_CUSTODY: (t.custody_movements, "custody_timestamp"),
    }
    for topic, (feed, time) in stages.items():
        micros = F.unix_micros(F.coalesce(parse_instant(F.col(time)), "broker_ts")).alias("micros")
        feed.select("seq", F.lit(topic).alias("topic"), "trade_id", "status", micros).write.mode("append").parquet(staged)
    return QU.lifecycle_violations(spark.read.parquet(staged))


def failure_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which more than the expected 12 % of settlements failed or 8 % of custody movements got blocked, with 3 points allowed."""
    t = Tables(spark, data_dir)
    feeds = [feed.select("seq", "event_id", F.lit(topic).alias("topic"), "status") for topic, feed in ((S.TOPIC_SETTLEMENTS, t.settlements), (S.TOPIC_CUSTODY, t.custody_movements))]
    return QU.failure_rate_shifts(feeds[0].unionByName(feeds[1]), {S.TOPIC_SETTLEMENTS: ("FAILED", 85, 15), S.TOPIC_CUSTODY: ("BLOCKED", 89, 11)})


def linked_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LK.linked_trades(t.executions, t.settlements, t.custody_movements)


def customers_most_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers behind the most rejected orders."""
    verdicts = OR.readable_orders(Tables(spark, data_dir).order_messages)
    staged = new_work_dir(spark, "customers_most_rejected") + "/verdicts"
    verdicts.select(OR.field_string("customer_id").alias("customer_id"), "reason").write.parquet(staged)
    return QU.customers_most_rejected(spark.read.parquet(staged))


# ------------------------------------------------------------------ ledger


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.read_ledger(Tables(spark, data_dir).ledger_events)


def ordered_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.ordered_ledger(Tables(spark, data_dir).ledger_events)


def ledger_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.ledger_tip(Tables(spark, data_dir).ledger_events)


def canonicalize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.canonicalize_payloads(Tables(spark, data_dir).ledger_events)


def check_links(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Tables(spark, data_dir).ledger_events.select("ledger_id", "previous_hash", "event_hash")
    return LG.check_links(LG.with_expected_links(rows))


def check_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.check_hashes(LG.audit_rows(Tables(spark, data_dir).ledger_events))


def first_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.first_violation(LG.audit_rows(Tables(spark, data_dir).ledger_events))


def ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return LG.ledger_gaps(Tables(spark, data_dir).ledger_events)


def verify_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict row; the audited rows and every failure are written as tables first."""
    work = new_work_dir(spark, "verify_ledger")
    LG.audit_rows(Tables(spark, data_dir).ledger_events).write.parquet(f"{work}/audit")
    audit = spark.read.parquet(f"{work}/audit")
    LG.failures(audit).write.parquet(f"{work}/failures")
    return LG.verify_ledger(audit)


def _candidates(t: Tables) -> DataFrame:
    return LG.ledger_candidates(OR.approved_orders_full(t.order_messages))


def new_ledger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    staged = new_work_dir(spark, "new_ledger_events") + "/candidates"
    _candidates(t).write.parquet(staged)
    return LG.new_ledger_events(spark.read.parquet(staged), t.ledger_events).select("seq", "event_id")


def discarded_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved orders that the ledger drops as repeats although they differ from the version it keeps."""
    t = Tables(spark, data_dir)
    staged = new_work_dir(spark, "discarded_order_versions") + "/candidates"
    _candidates(t).write.parquet(staged)
    return LG.discarded_versions(spark.read.parquet(staged), t.ledger_events)


def recorded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger row that already records each order message, looked up through an index of event ids."""
    t, work = Tables(spark, data_dir), new_work_dir(spark, "recorded_orders")
    OR.decode_events(t.order_messages).filter("readable").select("seq", "event_id").write.parquet(f"{work}/orders")
    index = EventIdIndex(spark, f"{work}/index")
    index.extend(t.ledger_events)
    return recorded(spark.read.parquet(f"{work}/orders"), index)


def seal_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger sealed by hashes over id ranges; returns the whole hash tree."""
    seal = LedgerSeal(spark, new_work_dir(spark, "seal_ledger"))
    seal.extend(Tables(spark, data_dir).ledger_events)
    return seal_tree(seal.ranges())


def ledger_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    base = LG.max_ledger_id(t.ledger_events)
    plan = _seq_plan(t, "order_messages")
    staged = new_work_dir(spark, "ledger_sequence") + "/candidates"
    _candidates(t).write.parquet(staged)
    return LG.ledger_sequence(LG.new_ledger_events(spark.read.parquet(staged), t.ledger_events), base, seq_plan=plan)


def _stored_ledger(spark: SparkSession, data_dir: str, job: str) -> tuple[LedgerStore, str]:
    """A ledger store whose stored rows are the data folder's ledger and whose appends go to a fresh folder."""
    work = new_work_dir(spark, job)
    return LedgerStore(spark, f"{work}/ledger", snapshots=[table_path(data_dir, "ledger_events")]), work


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """New approved orders appended after the stored tip; returns the appended rows."""
    store, work = _stored_ledger(spark, data_dir, "append_ledger")
    base = JB.append_approved_orders(spark, Tables(spark, data_dir).order_messages, store, work)
    return store.read().filter(F.col("ledger_id") > base).select(*S.LEDGER_COLUMNS)


def record_approved_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages in, the whole ledger afterwards out (stored rows unchanged plus appended rows)."""
    store, work = _stored_ledger(spark, data_dir, "record_approved_orders")
    JB.append_approved_orders(spark, Tables(spark, data_dir).order_messages, store, work)
    return store.read().select(*S.LEDGER_COLUMNS)


def verify_extended_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new approved orders, then audit the extended ledger."""
    store, work = _stored_ledger(spark, data_dir, "verify_extended_ledger")
    JB.append_approved_orders(spark, Tables(spark, data_dir).order_messages, store, work)
    return LG.verify_ledger(LG.audit_rows(store.read()))


def hash_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chain over all first-arrival approved orders, built from an empty ledger."""
    work = new_work_dir(spark, "hash_chain")
    store = LedgerStore(spark, f"{work}/ledger")
    candidates_path = f"{work}/candidates"
    _candidates(Tables(spark, data_dir)).write.parquet(candidates_path)
    JB.append_candidates(spark, spark.read.parquet(candidates_path), store, work)
    return store.read().select("ledger_id", "event_id", "payload", "previous_hash", "event_hash")


def _keyed_chains_path(spark: SparkSession, data_dir: str, job: str) -> str:
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, job)
    candidates_path = f"{work}/candidates"
    _candidates(t).write.parquet(candidates_path)
    new = LG.new_ledger_events(spark.read.parquet(candidates_path), t.ledger_events)
    out = f"{work}/chains"
    JB.build_keyed_chains(new, "customer_id", out)
    return out


def keyed_hash_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent chains, one per customer, over the new approved orders."""
    out = _keyed_chains_path(spark, data_dir, "keyed_hash_chains")
    return spark.read.parquet(out).select("customer_id", "chain_position", "event_id", "previous_hash", "event_hash")


def keyed_chain_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and tip hash of each per-customer chain."""
    out = _keyed_chains_path(spark, data_dir, "keyed_chain_tips")
    chains = spark.read.parquet(out)
    return chains.groupBy("customer_id").agg(
        F.max("chain_position").alias("chain_length"),
        F.max_by("event_hash", "chain_position").alias("tip_hash"),
    )


def chain_bucket_tips(spark: SparkSession, data_dir: str, buckets: int = 1024) -> DataFrame:
    """New approved orders recorded in parallel chains by trade bucket: each chain's length and tip.

    Unreadable and ineligible messages are quarantined, the batch is sent twice and
    counts once, and every stored chain is verified.
    """
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "chain_bucket_tips")
    OR.quarantined_orders(t.order_messages).write.parquet(f"{work}/unreadable")
    _candidates(t).write.parquet(f"{work}/candidates")
    candidates = spark.read.parquet(f"{work}/candidates")
    candidates.filter(~F.col("eligible")).write.parquet(f"{work}/quarantine")
    for _ in range(2):
        JB.extend_bucket_chains(spark, candidates, t.ledger_events, f"{work}/chains", buckets)
    chains = spark.read.parquet(f"{work}/chains")
    if not LG.broken_chain_rows(chains, "bucket").isEmpty():
        raise ValueError(f"a chain under {work}/chains does not verify")
    return chains.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("chain_length"),
        F.max("seq").alias("tip_seq"),
        F.max_by("event_hash", "chain_position").alias("tip_hash"),
    )


# ------------------------------------------------------------------ search


def _documents(t: Tables) -> DataFrame:
    return SR.event_documents(t.ledger_events, t.order_messages, t.executions, t.settlements, t.custody_movements)


def investigation_search(spark: SparkSession, data_dir: str, query: str = "failed custody_mismatch blocked custody_account_mismatch", top_k: int = 1000) -> DataFrame:
    """The events that match a free-text query best, by default those of trades that failed or got blocked over custody accounts."""
    return search_events(spark, data_dir, query, top_k)


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the folder's ``questions``, the ten events that match its words and ids best."""
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "answer_questions")
    staged = f"{work}/documents"
    names = ("event_id", "trade_id", "customer_id", "asset", "side")
    ledger = with_decoded_json(t.ledger_events.select("ledger_id", "payload"), "payload", "_d", names)
    parts = [
        SR.searchable(OR.approved_orders_full(t.order_messages), S.TOPIC_APPROVED, "seq", [OR.field_string(n) for n in names]),
        SR.searchable(ledger, "ledger", "ledger_id", [string_value(F.col("_d.picked")[n]) for n in names]),
    ]
    keys = ("event_id", "trade_id", "execution_id", "settlement_id", "custody_event_id", "asset", "status", "reason")
    for feed, topic in ((t.executions, S.TOPIC_EXECUTIONS), (t.settlements, S.TOPIC_SETTLEMENTS), (t.custody_movements, S.TOPIC_CUSTODY)):
        parts.append(SR.searchable(feed, topic, "seq", [F.col(c) for c in keys if c in feed.columns]))
    for part in parts:
        part.write.mode("append").parquet(staged)
    questions = spark.read.parquet(table_path(data_dir, "questions"))
    return SR.answer_questions(questions, spark.read.parquet(staged), work)


def search_events(spark: SparkSession, data_dir: str, query: str, top_k: int = 20) -> DataFrame:
    """The events that best match a free-text query (ids, statuses, reasons, assets)."""
    t = Tables(spark, data_dir)
    documents = _documents(t)
    return SR.search(SR.posting_index(documents), documents, query, top_k)
