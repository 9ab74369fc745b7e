"""Quality and compliance monitors: events out of their order, failure rates that rise, customers behind rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.operators.common import DEFAULT_CHUNK_ROWS, ChunkPlan, chunk_of, first_per_event, plan_chunks, running_values

STAGES = (S.TOPIC_APPROVED, S.TOPIC_EXECUTIONS, S.TOPIC_SETTLEMENTS, S.TOPIC_CUSTODY)


def lifecycle_violations(events: DataFrame, time_plan: ChunkPlan | None = None) -> DataFrame:
    """``seq, topic, trade_id, violation`` of every event that happened too early in its trade's life.

    ``events`` are ``lifecycle_events`` with ``micros``, the time at which each happened. Within a trade
    they are taken in the order of time; at one time orders come first, then executions,
    settlements and custody movements, then by ``seq``. An execution needs an order before it, a settlement an
    execution, and a custody movement a settlement, of which the last must be SETTLED. An event
    counts for later ones even if it breaks a rule. ``events`` is read twice.
    """
    stage = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("topic")).alias("stage")
    rows = events.select("seq", "topic", "trade_id", "status", "micros", stage)
    seen = lambda number, value: F.when(F.col("stage") == number, value)
    lasts = {"ordered": seen(1, F.lit(True)), "executed": seen(2, F.lit(True)), "settled": seen(3, F.coalesce(F.col("status") == "SETTLED", F.lit(False)))}
    chunk = chunk_of(F.col("micros"), time_plan or plan_chunks(rows, "micros"))
    states = running_values(rows, ["trade_id"], ["micros", "stage", "seq"], chunk, lasts=lasts)
    violation = (
        F.when((F.col("stage") == 2) & F.col("ordered").isNull(), F.lit("execution_without_order"))
        .when((F.col("stage") == 3) & F.col("executed").isNull(), F.lit("settlement_without_execution"))
        .when((F.col("stage") == 4) & ~F.coalesce("settled", F.lit(False)), F.lit("custody_without_settlement"))
    )
    return states.select("seq", "topic", "trade_id", violation.alias("violation")).filter("violation is not null")


def failure_rate_shifts(
    events: DataFrame, rises: dict[str, tuple[str, int, int]], limit: int = 500, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Periods in which failures were more frequent than expected, by cumulative sums (CUSUM) of each topic in the order of ``seq``.

    ``events`` has ``seq, event_id, topic, status``; of one event id in a topic the first counts. ``rises`` gives for each
    topic the status of a failure, what one adds to the score and what any other event takes off;
    the score never falls below 0. A period lasts while it is above 0 and is reported if it exceeds ``limit``:
    ``topic, onset_seq, alarm_seq, end_seq, events, failures, peak_score``.

    A score is the plain running sum less the lowest value that this sum has had. Sums and lowest
    values of consecutive chunks combine, so a long series is spread over tasks.
    """
    failed, step = F.lit(False), F.lit(None).cast("bigint")
    for topic, (status, up, down) in rises.items():
        own, failure = F.col("topic") == topic, F.coalesce(F.col("status") == status, F.lit(False))
        failed, step = F.when(own, failure).otherwise(failed), F.when(own, F.when(failure, up).otherwise(-down)).otherwise(step)
    counted = first_per_event(events.filter(F.col("topic").isin(*rises)), "topic")
    rows = counted.select("topic", "seq", failed.alias("failed"), step.cast("bigint").alias("step"))
    rows = rows.withColumn("_part", chunk_of(F.col("seq"), plan_chunks(events, "seq", chunk_rows)))
    keys = ["topic", "_part"]
    inside = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.withColumn("sum", F.sum("step").over(inside)).withColumn("low", F.min("sum").over(inside))

    parts = sums.groupBy(*keys).agg(F.max_by("sum", "seq").alias("total"), F.min("sum").alias("lowest"))
    earlier = Window.partitionBy("topic").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("base", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    parts = parts.select(*keys, "base", F.least(F.lit(0), F.min(F.col("base") + F.col("lowest")).over(earlier)).alias("before"))
    score = F.col("base") + F.col("sum") - F.least(F.col("before"), F.col("base") + F.col("low"))
    scored = sums.join(parts, keys).select("topic", "seq", "failed", "_part", score.alias("score"))

    # The last event without a score tells the periods apart.
    spans = running_values(scored, ["topic"], ["seq"], F.col("_part"), lasts={"after": F.when(F.col("score") == 0, F.col("seq"))})
    periods = spans.filter("score > 0").groupBy("topic", "after").agg(
        F.min("seq").alias("onset_seq"),
        F.min(F.when(F.col("score") > limit, F.col("seq"))).alias("alarm_seq"),
        F.max("seq").alias("end_seq"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("failed").alias("failures"),
        F.max("score").alias("peak_score"),
    )
    return periods.filter("alarm_seq is not null").drop("after")


REASONS = (S.SCHEMA_FAILED, S.MISSING_TRADE_ID, S.QUANTITY_NOT_POSITIVE, S.PRICE_NOT_POSITIVE, S.ASSET_NOT_ALLOWED)


def customers_most_rejected(verdicts: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customers with the most rejected orders: ``rank, customer_id, rejected, messages, main_reason, share``.

    ``verdicts`` has the ``customer_id`` (null without one) and ``reason`` (null if approved) of each readable order.
    ``share`` is of all rejections, those without a customer included. Ties go to the smaller id, and
    between reasons to the rule that is tested first. Counts add up before the shuffle, so a
    customer with a third of all orders costs a row for each task.
    """
    per_reason = [F.count_if(F.col("reason") == reason) for reason in REASONS]
    counts = verdicts.groupBy("customer_id").agg(F.count("reason").alias("rejected"), F.count(F.lit(1)).alias("messages"), F.array(*per_reason).alias("reasons"))
    total = counts.agg(F.sum("rejected").alias("total"))
    most = counts.filter("customer_id is not null and rejected > 0").orderBy(F.desc("rejected"), "customer_id").limit(top)
    ranked = most.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rejected"), "customer_id")))  # of ``top`` rows
    main = F.element_at(F.array(*[F.lit(r) for r in REASONS]), F.array_position("reasons", F.array_max("reasons")).cast("int"))
    share = (F.col("rejected") / F.col("total")).alias("share")
    return ranked.join(F.broadcast(total)).select("rank", "customer_id", "rejected", "messages", main.alias("main_reason"), share)
