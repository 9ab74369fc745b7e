"""Batch jobs that read the topics and tables and write their outputs.

Each job takes its inputs as DataFrames or paths and writes with one Spark
job per output where possible: the validator writes its three outputs in one
pass partitioned by route, so messages are decoded once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.operators import facts as FA
from tallyspark.operators import ledger as LG
from tallyspark.operators import lifecycle as LC
from tallyspark.operators import orders as OR
from tallyspark.operators import reconciliation as RC
from tallyspark.operators.common import DEFAULT_CHUNK_ROWS, ORDERED_CHUNK_BYTES, ORDERED_CHUNK_ROWS
from tallyspark.session import has_data_files, read_written
from tallyspark.sources.ledger_store import LedgerStore

ROUTED_COLUMNS = S.ROUTED_ORDERS.fieldNames()


def write_routed_orders(messages: DataFrame, out_path: str, allowed=S.ALLOWED_ASSETS) -> None:
    """Validator output: every message once, in folders ``route=approved|rejected|quarantined``.

    Approved and rejected rows carry the annotated canonical payload, routing
    key and reason; quarantined rows keep the original body and broker position.
    """
    routed = OR.routed_orders(messages, allowed).select(*ROUTED_COLUMNS)
    routed.write.mode("append").partitionBy("route").parquet(out_path)


def order_topic_messages(routed: DataFrame) -> DataFrame:
    """Approved and rejected orders as (seq, topic, key, value) messages; quarantined ones are left out."""
    kept = routed.filter(F.col("route") != OR.ROUTE_QUARANTINED)
    approved = F.col("route") == OR.ROUTE_APPROVED
    return kept.select(
        "seq",
        F.when(approved, F.lit(S.TOPIC_APPROVED)).otherwise(F.lit(S.TOPIC_REJECTED)).alias("topic"),
        F.when(approved, F.col("trade_id")).otherwise(F.col("route_key")).alias("key"),
        F.col("payload").alias("value"),
    )


def write_events(routed: DataFrame, path: str | None = None, format: str = "json", **options: str) -> None:
    """Publish validated orders to the approved and rejected topics: JSON lines by default, nulls kept.

    ``format="kafka"`` with the broker's options sends them to Kafka, as the rows name
    their topic, key and value.
    """
    append_table(order_topic_messages(routed), path, format, **{"ignoreNullFields": "false", **options})


def reconciliation_messages(history: DataFrame) -> DataFrame:
    """Each result as a JSON message keyed by trade_id, nulls kept."""
    value = F.to_json(F.struct(*[F.col(c) for c in S.RECONCILIATION_RESULTS.fieldNames()]), {"ignoreNullFields": "false"})
    return history.select("seq", F.lit(S.TOPIC_RESULTS).alias("topic"), F.col("trade_id").alias("key"), value.alias("value"))


def publish_reconciliation_results(history: DataFrame, path: str | None = None, format: str = "json", **options: str) -> None:
    """Publish each result on the results topic, in the same ways as ``write_events``."""
    append_table(reconciliation_messages(history), path, format, **{"ignoreNullFields": "false", **options})


MESSAGE_SCHEMA = "seq BIGINT, topic STRING, key STRING, value STRING"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).json(path)


def append_table(df: DataFrame, path: str | None = None, format: str = "parquet", **options: str) -> None:
    """Append rows to a table without de-duplication.

    Any Spark sink will do: for a database, pass ``format="jdbc"`` with its ``url``
    and ``dbtable`` and no path.
    """
    df.write.format(format).options(**options).mode("append").save(path)


def append_approved_orders(
    spark: SparkSession,
    messages: DataFrame,
    store: LedgerStore,
    work_dir: str,
    chunk_rows: int = ORDERED_CHUNK_ROWS,
    allowed=S.ALLOWED_ASSETS,
) -> int:
    """Validate messages and append every new approved order to the ledger store.

    Steps: write unreadable messages to ``work_dir/unreadable``; decode and
    validate, staging the ledger candidates; write the ineligible ones (no envelope strings or a non-finite number) to
    ``work_dir/quarantine``; keep first arrivals not yet stored; extend the
    chain from the stored tip in seq-range rounds. Returns the highest
    ledger_id before the append, so callers can read back what was added.
    A rerun appends nothing, because stored event ids are skipped.
    """
    OR.quarantined_orders(messages).write.mode("overwrite").parquet(f"{work_dir}/unreadable")
    candidates_path = f"{work_dir}/candidates"
    LG.ledger_candidates(OR.approved_orders_full(messages, allowed)).write.mode("overwrite").parquet(candidates_path)
    candidates = spark.read.parquet(candidates_path)
    candidates.filter(~F.col("eligible")).write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    return append_candidates(spark, candidates, store, work_dir, chunk_rows)


def append_candidates(
    spark: SparkSession,
    candidates: DataFrame,
    store: LedgerStore,
    work_dir: str,
    chunk_rows: int = ORDERED_CHUNK_ROWS,
    chunk_bytes: int = ORDERED_CHUNK_BYTES,
) -> int:
    """Append the new first arrivals among staged ledger candidates; returns the prior tip id.

    One task sorts and hashes a round, so rounds are bounded by rows and by the bytes of their payloads.
    """
    tip = store.tip()
    base = 0 if tip is None else tip[0]
    new = LG.new_ledger_events(candidates, store.read()).drop("trade_id", "customer_id").withColumn("_chain", F.lit(LG.LEDGER_KEY))
    tips = None
    if tip is not None:
        tips = spark.createDataFrame([(LG.LEDGER_KEY, tip[1], tip[0])], "_chain STRING, tip_hash STRING, tip_position BIGINT")
    size = candidates.filter("eligible").agg(F.count("seq").alias("n"), F.sum(F.octet_length("payload")).alias("bytes")).first()
    rounds = max(math.ceil(size["n"] / chunk_rows), math.ceil((size["bytes"] or 0) / chunk_bytes))
    state = {"tip_id": base}

    def after_round(previous):
        latest = store.tip(above=state["tip_id"])
        if latest is None:
            return previous
        state["tip_id"] = latest[0]
        return spark.createDataFrame(
            [(LG.LEDGER_KEY, latest[1], latest[0])], "_chain STRING, tip_hash STRING, tip_position BIGINT"
        )

    LG.build_chains(
        spark,
        new,
        "_chain",
        lambda folded: store.append(LG.ledger_rows(folded)),
        rounds,
        tips=tips,
        after_round=after_round,
        stage_dir=f"{work_dir}/chain_rounds",
    )
    return base


def build_keyed_chains(new_events: DataFrame, key_col: str, out_path: str) -> None:
    """Independent chains per ``key_col`` value over ``new_events``, written to ``out_path``.

    Output columns: the key, chain_position, event_id, previous_hash, event_hash
    and seq. Rows are sorted by chain and streamed, so a long chain costs its task
    time and spill, not memory.
    """
    folded = LG.fold_round(new_events.select(key_col, "seq", "event_id", "payload"), key_col, None)
    folded.select(key_col, "chain_position", "event_id", "previous_hash", "event_hash", "seq").write.mode("append").parquet(out_path)


def extend_bucket_chains(spark: SparkSession, candidates: DataFrame, ledger: DataFrame, out_path: str, buckets: int) -> None:
    """Append new first arrivals to parallel hash chains, one for each bucket of trade ids.

    All chains fold in one pass over sorted rows. Events that ``ledger`` or the
    chains hold are skipped, so running a batch again adds nothing.
    """
    tips, known = None, ledger.select("event_id")
    if has_data_files(spark, out_path):
        stored = spark.read.parquet(out_path)
        known = known.unionByName(stored.select("event_id"))
        last = F.max_by(F.struct(F.col("event_hash").alias("tip_hash"), F.col("chain_position").alias("tip_position")), "chain_position")
        tips = stored.groupBy("bucket").agg(last.alias("_tip")).select("bucket", "_tip.*")
    new = LG.new_ledger_events(candidates, known).withColumn("bucket", LG.trade_bucket(F.col("trade_id"), buckets))
    folded = LG.fold_round(new.select("bucket", "seq", "event_id", "trade_id", "payload"), "bucket", tips)
    folded.write.mode("append").parquet(out_path)


def load_analytics(
    spark: SparkSession,
    messages: DataFrame,
    executions: DataFrame,
    settlements: DataFrame,
    custody: DataFrame,
    out_dir: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Validate, reconcile and write both analytics tables; returns their row counts.

    Messages are routed once (quarantine included) and both tables are fed
    from the routed output, which carries the approved orders' typed fields,
    so each message is decoded a single time.
    """
    routed_path = f"{out_dir}/routed_orders"
    write_routed_orders(messages, routed_path)
    routed = read_written(spark, routed_path, S.ROUTED_ORDERS)
    trades_path = f"{out_dir}/approved_trade_events"
    append_table(FA.trade_facts_from_routed(routed), trades_path)
    approved = routed.filter(F.col("route") == OR.ROUTE_APPROVED).select("seq", "trade_id", "event_id")
    events = LC.lifecycle_events(approved, executions, settlements, custody)
    results_path = f"{out_dir}/reconciliation_results"
    append_table(FA.reconciliation_facts(RC.reconciliation_history(events, chunk_rows)), results_path)
    trades = spark.read.schema(S.APPROVED_TRADE_EVENTS).parquet(trades_path)
    results = spark.read.schema(S.RECONCILIATION_RESULTS).parquet(results_path)
    return trades.select(F.lit("approved_trade_events").alias("table_name")).unionByName(
        results.select(F.lit("reconciliation_results").alias("table_name"))
    ).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def upsert_trade_state(spark: SparkSession, state_path: str, version: int, batch_events: DataFrame) -> str:
    """Merge a batch of lifecycle events into the stored trade state; returns the new version's path.

    Versions are written side by side (``version=N``) so a reader of the old
    version is never disturbed and a failed merge leaves it current.
    """
    current = spark.read.parquet(f"{state_path}/version={version}")
    merged = RC.merge_trade_state(current, batch_events)
    target = f"{state_path}/version={version + 1}"
    merged.write.mode("overwrite").parquet(target)
    return target
