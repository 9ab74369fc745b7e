"""Reconciliation of trades across the order, execution, settlement and custody topics.

State per trade: an approved order seen, an execution seen (flags that only
turn on), and the latest settlement and custody (status, reason) by arrival
order within their topic. The first matching line classifies a trade:

====================================================  =====================
order, execution, SETTLED and DELIVERED                CONSISTENT (complete)
settlement FAILED                                      SETTLEMENT_FAILED
custody BLOCKED                                        CUSTODY_BLOCKED
anything else                                          PENDING
====================================================  =====================

The final state is an aggregate with map-side partial aggregation, so a hot
trade id costs one partial row per map task. The per-event history is a
running scan; it runs per (trade, seq chunk) with a small prefix table across
chunks, so even a trade holding a third of all events is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.functions.times import utc_day
from tallyspark.operators.common import DEFAULT_CHUNK_ROWS, ChunkPlan, chunk_of, plan_chunks

RESULT_COLUMNS = S.RECONCILIATION_RESULTS.fieldNames()
REASON_COLUMNS = ["settlement_reason", "custody_reason"]
STATE_COLUMNS = [
    "trade_id",
    "has_approved_order",
    "has_execution",
    "last_execution_id",
    "settlement_status",
    "settlement_reason",
    "custody_status",
    "custody_reason",
]


def _is(topic: str) -> Column:
    return F.col("topic") == F.lit(topic)


def _outcome() -> Column:
    return F.struct(F.col("status").alias("status"), F.col("reason").alias("reason"))


def classify(
    has_order: Column, has_execution: Column, settlement_status: Column, custody_status: Column
) -> tuple[Column, Column]:
    """``(is_complete, reconciliation_status)`` of a trade state; comparisons are exact."""
    complete = (
        has_order
        & has_execution
        & F.coalesce(settlement_status == F.lit("SETTLED"), F.lit(False))
        & F.coalesce(custody_status == F.lit("DELIVERED"), F.lit(False))
    )
    status = (
        F.when(complete, F.lit(S.CONSISTENT))
        .when(settlement_status == F.lit("FAILED"), F.lit(S.SETTLEMENT_FAILED))
        .when(custody_status == F.lit("BLOCKED"), F.lit(S.CUSTODY_BLOCKED))
        .otherwise(F.lit(S.PENDING))
    )
    return complete, status


def with_classification(state: DataFrame) -> DataFrame:
    complete, status = classify(
        F.col("has_approved_order"), F.col("has_execution"), F.col("settlement_status"), F.col("custody_status")
    )
    return state.withColumn("is_complete", complete).withColumn("reconciliation_status", status)


def _state_aggregates() -> list[Column]:
    seq = F.col("seq")
    return [
        F.bool_or(_is(S.TOPIC_APPROVED)).alias("has_approved_order"),
        F.bool_or(_is(S.TOPIC_EXECUTIONS)).alias("has_execution"),
        F.max_by(F.col("execution_id"), F.when(_is(S.TOPIC_EXECUTIONS), seq)).alias("last_execution_id"),
        F.max(F.when(_is(S.TOPIC_EXECUTIONS), seq)).alias("execution_seq"),
        F.max_by(_outcome(), F.when(_is(S.TOPIC_SETTLEMENTS), seq)).alias("_settlement"),
        F.max(F.when(_is(S.TOPIC_SETTLEMENTS), seq)).alias("settlement_seq"),
        F.max_by(_outcome(), F.when(_is(S.TOPIC_CUSTODY), seq)).alias("_custody"),
        F.max(F.when(_is(S.TOPIC_CUSTODY), seq)).alias("custody_seq"),
    ]


def trade_state_with_positions(events: DataFrame) -> DataFrame:
    """Trade state plus the seq of the event behind each stage value (for incremental merges)."""
    agg = events.groupBy("trade_id").agg(*_state_aggregates())
    return agg.select(
        "trade_id",
        "has_approved_order",
        "has_execution",
        "last_execution_id",
        F.col("_settlement.status").alias("settlement_status"),
        F.col("_settlement.reason").alias("settlement_reason"),
        F.col("_custody.status").alias("custody_status"),
        F.col("_custody.reason").alias("custody_reason"),
        "execution_seq",
        "settlement_seq",
        "custody_seq",
    )


def trade_state(events: DataFrame) -> DataFrame:
    """Per trade, the reconciler's state after all events."""
    return trade_state_with_positions(events).select(*STATE_COLUMNS)


def reconcile_trades(events: DataFrame) -> DataFrame:
    """One row per trade with its latest reconciliation result."""
    return with_classification(trade_state(events)).select(*RESULT_COLUMNS)


def classify_trades(events: DataFrame) -> DataFrame:
    """Every observed state combination, classified, with the number of trades in it."""
    combos = trade_state(events).groupBy(
        "has_approved_order", "has_execution", "settlement_status", "custody_status"
    ).agg(F.count(F.lit(1)).alias("trades"))
    return with_classification(combos).select(
        "has_approved_order",
        "has_execution",
        "settlement_status",
        "custody_status",
        "is_complete",
        "reconciliation_status",
        "trades",
    )


def reconciliation_status_counts(events: DataFrame) -> DataFrame:
    """Number of trades per reconciliation status."""
    return reconcile_trades(events).groupBy("reconciliation_status").agg(F.count(F.lit(1)).alias("trades"))


def failed_trades_with_custody(events: DataFrame) -> DataFrame:
    """Trades whose final result is a failed settlement but which still hold a custody status."""
    return reconcile_trades(events).filter(
        (F.col("reconciliation_status") == S.SETTLEMENT_FAILED) & F.col("custody_status").isNotNull()
    ).select("trade_id", "settlement_status", "custody_status")


def trades_without_order(events: DataFrame) -> DataFrame:
    """Trades seen only in the feeds, never with an approved order."""
    agg = events.groupBy("trade_id").agg(
        F.bool_or(_is(S.TOPIC_APPROVED)).alias("_has_order"),
        F.min_by("topic", "seq").alias("first_topic"),
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("events"),
    )
    return agg.filter(~F.col("_has_order")).select("trade_id", "first_topic", "first_seq", "events")


def trade_key(trade_id: Column) -> Column:
    """A text for each trade id that is never null, so that joins also match events without an id."""
    return F.coalesce(F.concat(F.lit("="), trade_id), F.lit(""))


# A trade's state as far as results need it; outcomes are structs, so that a null status differs from none.
_STATE = ("_order", "_execution", "_settlement", "_custody")


def _running(window) -> list[Column]:
    return [
        F.bool_or(_is(S.TOPIC_APPROVED)).over(window).alias("_order"),
        F.bool_or(_is(S.TOPIC_EXECUTIONS)).over(window).alias("_execution"),
        F.last(F.when(_is(S.TOPIC_SETTLEMENTS), _outcome()), ignorenulls=True).over(window).alias("_settlement"),
        F.last(F.when(_is(S.TOPIC_CUSTODY), _outcome()), ignorenulls=True).over(window).alias("_custody"),
    ]


def latest_results(results: DataFrame) -> DataFrame:
    """Per ``trade_key``, the result with the highest seq: the state from which later events go on."""
    last = F.max_by(F.struct(*RESULT_COLUMNS, *REASON_COLUMNS), "seq").alias("_last")
    return results.groupBy(trade_key(F.col("trade_id")).alias("trade_key")).agg(last).select("trade_key", "_last.*")


def reconciliation_history(
    events: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, seq_plan: ChunkPlan | None = None
) -> DataFrame:
    """One result per event from the trade's state after that event, with its seq."""
    return explained_history(events, chunk_rows, seq_plan).select("seq", *RESULT_COLUMNS)


def explained_history(
    events: DataFrame,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    seq_plan: ChunkPlan | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """The results of ``reconciliation_history`` with both reasons and the status before the event.

    ``previous_status`` is null for a trade's first event.

    The scan is two-level: a running window within each (trade, seq chunk), plus
    the state of the trade's earlier chunks from a summary of one row per chunk.
    ``earlier`` holds the ``latest_results`` of events before these.
    ``seq_plan`` (from ``plan_chunks``) may be sized from the raw topics so
    that planning does not evaluate ``events`` an extra time.
    """
    chunk = F.coalesce(chunk_of(F.col("seq"), seq_plan or plan_chunks(events, "seq", chunk_rows)), F.lit(0))
    keyed = events.select("seq", trade_key(F.col("trade_id")).alias("_key"), chunk.alias("_chunk"), "topic", "status", "reason")
    upto = Window.partitionBy("_key", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = keyed.select("seq", "_key", "_chunk", *_running(upto))
    summary = running.groupBy("_key", "_chunk").agg(F.max_by(F.struct(*_STATE), "seq").alias("_last")).select("_key", "_chunk", "_last.*")
    if earlier is not None:
        stored = earlier.select(
            F.col("trade_key").alias("_key"),
            F.lit(-2).cast("bigint").alias("_chunk"),  # before every chunk of these events
            F.col("has_approved_order").alias("_order"),
            F.col("has_execution").alias("_execution"),
            F.struct(F.col("settlement_status").alias("status"), F.col("settlement_reason").alias("reason")).alias("_settlement"),
            F.struct(F.col("custody_status").alias("status"), F.col("custody_reason").alias("reason")).alias("_custody"),
        )
        summary = stored.unionByName(summary)
    before = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select(
        "_key",
        "_chunk",
        F.bool_or("_order").over(before).alias("_order_before"),
        F.bool_or("_execution").over(before).alias("_execution_before"),
        F.last("_settlement", ignorenulls=True).over(before).alias("_settlement_before"),
        F.last("_custody", ignorenulls=True).over(before).alias("_custody_before"),
    )
    known = F.col("_order_before").isNotNull()  # false for a trade's first chunk
    _, status_before = classify(F.col("_order_before"), F.col("_execution_before"), F.col("_settlement_before.status"), F.col("_custody_before.status"))
    settlement, custody = F.coalesce("_settlement", "_settlement_before"), F.coalesce("_custody", "_custody_before")
    state = running.join(prior, ["_key", "_chunk"]).select(
        "seq",
        "_key",
        "_chunk",
        F.when(known, status_before).alias("_status_before"),
        F.when(F.col("_key") != "", F.expr("substring(_key, 2)")).alias("trade_id"),
        (F.col("_order") | F.coalesce("_order_before", F.lit(False))).alias("has_approved_order"),
        (F.col("_execution") | F.coalesce("_execution_before", F.lit(False))).alias("has_execution"),
        settlement["status"].alias("settlement_status"),
        settlement["reason"].alias("settlement_reason"),
        custody["status"].alias("custody_status"),
        custody["reason"].alias("custody_reason"),
    )
    in_order = Window.partitionBy("_key", "_chunk").orderBy("seq")
    previous = F.coalesce(F.lag("reconciliation_status").over(in_order), "_status_before").alias("previous_status")
    return with_classification(state).select("seq", *RESULT_COLUMNS, *REASON_COLUMNS, previous)


def trade_alerts(results: DataFrame) -> DataFrame:
    """The events (of ``explained_history``) with which a trade's settlement failed or its custody got blocked."""
    status = F.col("reconciliation_status")
    reason = F.when(status == S.SETTLEMENT_FAILED, F.col("settlement_reason")).otherwise(F.col("custody_reason"))
    turned = status.isin(S.SETTLEMENT_FAILED, S.CUSTODY_BLOCKED) & ~status.eqNullSafe(F.col("previous_status"))
    return results.filter(turned).select("seq", "trade_id", "previous_status", "reconciliation_status", reason.alias("reason"))


def trade_status_by_day(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How many trades stood in each status at the end of each UTC day on which events arrived.

    ``arrivals`` has the ``seq`` and ``broker_ts`` of every event. Each trade adds one to
    the status it enters on a day and takes one from the status it leaves, so only
    daily sums are added up over time.
    """
    days = arrivals.groupBy("seq").agg(F.max(utc_day(F.col("broker_ts"))).alias("day"))
    last = F.max(F.struct("seq", "reconciliation_status")).alias("_last")
    daily = history.select("seq", "trade_id", "reconciliation_status").join(days, "seq").groupBy("trade_id", "day").agg(last)
    by_day = Window.partitionBy("trade_id").orderBy("day")
    now = daily.withColumn("_now", F.max("_last").over(by_day)["reconciliation_status"])
    moved = now.withColumn("_before", F.lag("_now").over(by_day))
    statuses = (S.CONSISTENT, S.SETTLEMENT_FAILED, S.CUSTODY_BLOCKED, S.PENDING)
    changes = [F.count_if(F.col("_now") == s) - F.count_if(F.col("_before") == s) for s in statuses]
    # One row for each day is left here, so a window over all of them is small.
    sums = moved.groupBy("day").agg(*[change.alias(s) for change, s in zip(changes, statuses)])
    standing = [F.struct(F.lit(s).alias("reconciliation_status"), F.sum(s).over(Window.orderBy("day")).alias("trades")) for s in statuses]
    return sums.select("day", F.array(*standing).alias("_all")).select("day", F.inline("_all")).filter("trades > 0")


def status_reversals(history: DataFrame) -> DataFrame:
    """Trades reconciled as CONSISTENT that later left that status."""
    first_consistent = history.filter(F.col("reconciliation_status") == S.CONSISTENT).groupBy("trade_id").agg(
        F.min("seq").alias("consistent_seq")
    )
    final = history.groupBy("trade_id").agg(F.max_by("reconciliation_status", "seq").alias("final_status"))
    later = history.join(first_consistent, "trade_id").filter(
        (F.col("seq") > F.col("consistent_seq")) & (F.col("reconciliation_status") != S.CONSISTENT)
    )
    reversal = later.groupBy("trade_id", "consistent_seq").agg(
        F.min_by(F.struct(F.col("seq").alias("seq"), F.col("reconciliation_status").alias("status")), "seq").alias("_r")
    )
    return reversal.join(final, "trade_id").select(
        "trade_id",
        "consistent_seq",
        F.col("_r.seq").alias("reversal_seq"),
        F.col("_r.status").alias("new_status"),
        "final_status",
    )


def _newer(a_seq: Column, b_seq: Column) -> Column:
    """True where the batch side (b) holds a later value than the stored side (a)."""
    return b_seq.isNotNull() & (a_seq.isNull() | (b_seq > a_seq))


def merge_trade_state(stored: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Upsert stored trade state (with positions) with a batch of events.

    Flags only turn on and each stage keeps the value with the highest seq,
    so the merge is idempotent and independent of batch order.
    """
    batch = trade_state_with_positions(batch_events)
    a, b = stored.alias("a"), batch.alias("b")
    joined = a.join(b, F.col("a.trade_id").eqNullSafe(F.col("b.trade_id")), "full_outer")

    def pick(value: str, seq_col: str) -> Column:
        return F.when(_newer(F.col(f"a.{seq_col}"), F.col(f"b.{seq_col}")), F.col(f"b.{value}")).otherwise(
            F.col(f"a.{value}")
        )

    def flag(name: str) -> Column:
        return (F.coalesce(F.col(f"a.{name}"), F.lit(False)) | F.coalesce(F.col(f"b.{name}"), F.lit(False))).alias(name)

    return joined.select(
        F.coalesce(F.col("a.trade_id"), F.col("b.trade_id")).alias("trade_id"),
        flag("has_approved_order"),
        flag("has_execution"),
        pick("last_execution_id", "execution_seq").alias("last_execution_id"),
        pick("settlement_status", "settlement_seq").alias("settlement_status"),
        pick("settlement_reason", "settlement_seq").alias("settlement_reason"),
        pick("custody_status", "custody_seq").alias("custody_status"),
        pick("custody_reason", "custody_seq").alias("custody_reason"),
        F.greatest(F.col("a.execution_seq"), F.col("b.execution_seq")).alias("execution_seq"),
        F.greatest(F.col("a.settlement_seq"), F.col("b.settlement_seq")).alias("settlement_seq"),
        F.greatest(F.col("a.custody_seq"), F.col("b.custody_seq")).alias("custody_seq"),
    )
