"""The whole platform as one stream: from the raw log of all four topics to ledger, analytics tables and trade outcomes.

Each batch of messages is decoded once and kept as a table; all that follows reads it.
Every output has a table for each batch, written whole or not at all, and the ledger skips
event ids that it holds. So the stream may stop anywhere: the batch is run again from the
position in its checkpoint, and finds done what was done.

Under the output folder lie ``refused`` (rejected and unreadable messages with their reasons),
``ledger`` (hash chains by trade bucket), ``approved_trade_events`` and ``reconciliation_results``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark import schemas as S
from tallyspark.operators import facts as FA
from tallyspark.operators import ledger as LG
from tallyspark.operators import topic_log as TL
from tallyspark.plans import jobs as JB
from tallyspark.session import read_written, write_once
from tallyspark.streaming import jobs as SJ
from tallyspark.streaming.state_levels import StateLevels


def process_batch(messages: DataFrame, batch_id: int, ledger: DataFrame, out_dir: str, states: StateLevels, buckets: int) -> None:
    """Take one batch through all stages. Batches come in the order of ``seq``."""
    spark, batch = messages.sparkSession, f"batch={batch_id}"
    judged = TL.judged_messages(messages)
    write_once(judged, f"{out_dir}/decoded", batch)
    judged = spark.read.schema(judged.schema).parquet(f"{out_dir}/decoded/{batch}")
    write_once(TL.refused_messages(judged), f"{out_dir}/refused", batch)
    approved = TL.approved_orders_full(judged)
    JB.extend_bucket_chains(spark, LG.ledger_candidates(approved), ledger, f"{out_dir}/ledger", buckets)
    write_once(FA.trade_facts(approved), f"{out_dir}/approved_trade_events", batch)
    SJ.reconcile_batch(TL.judged_events(judged), batch_id, f"{out_dir}/results", states)
    results = SJ.read_results(spark, f"{out_dir}/results/{batch}")
    write_once(FA.reconciliation_facts(results), f"{out_dir}/reconciliation_results", batch)
    states.merge(batch_id + 1)


def start_platform(
    messages: DataFrame,
    ledger: DataFrame,
    out_dir: str,
    checkpoint: str,
    buckets: int = 1024,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run all stages on a stream of raw messages; ``ledger`` holds the orders recorded before. Read the result with ``trade_outcomes``."""
    states = StateLevels(messages.sparkSession, f"{checkpoint}/trade_state", SJ.STATE_SCHEMA, "trade_key")

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, ledger, out_dir, states, buckets)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return SJ.with_trigger(writer, available_now, processing_time).start()


def trade_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """``trade_id, events, last_seq, recorded, reconciliation_status`` of every trade that the platform has seen."""
    latest = [F.count(F.lit(1)).alias("events"), F.max("seq").alias("last_seq"), F.max_by("reconciliation_status", "seq").alias("reconciliation_status")]
    trades = SJ.read_results(spark, f"{out_dir}/results").groupBy("trade_id").agg(*latest)
    stored = read_written(spark, f"{out_dir}/ledger", "trade_id STRING").groupBy(F.col("trade_id").alias("_trade")).agg(F.count(F.lit(1)).alias("recorded"))
    joined = trades.join(stored, F.col("trade_id").eqNullSafe(F.col("_trade")), "left")
    return joined.select("trade_id", "events", "last_seq", F.coalesce("recorded", F.lit(0)).alias("recorded"), "reconciliation_status")
