"""The three lifecycle feeds: merge, schema checks, outcome profiles and eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.operators.common import with_share

LIFECYCLE_COLUMNS = S.LIFECYCLE_EVENTS.fieldNames()

# Required, never-null columns of each feed besides the envelope.
FEED_REQUIRED = {
    S.TOPIC_EXECUTIONS: ("execution_id", "trade_id", "asset", "quantity", "execution_price", "execution_timestamp"),
    S.TOPIC_SETTLEMENTS: ("settlement_id", "execution_id", "trade_id", "status", "settlement_timestamp"),
    S.TOPIC_CUSTODY: ("custody_event_id", "settlement_id", "trade_id", "status", "custody_timestamp"),
}
FEED_STATUSES = {
    S.TOPIC_SETTLEMENTS: S.SETTLEMENT_STATUSES,
    S.TOPIC_CUSTODY: S.CUSTODY_STATUSES,
}
ENVELOPE_REQUIRED = ("event_id", "event_type", "source_network")


def _tagged(df: DataFrame, topic: str) -> DataFrame:
    return df.withColumn("topic", F.lit(topic))


def lifecycle_events(
    approved: DataFrame, executions: DataFrame, settlements: DataFrame, custody: DataFrame
) -> DataFrame:
    """Approved orders and the three feeds as one event table tagged by topic, repeats kept.

    ``approved`` needs ``seq``, ``trade_id`` and ``event_id``.
    """
    parts = [
        _tagged(approved.select("seq", "trade_id", "event_id"), S.TOPIC_APPROVED),
        _tagged(executions.select("seq", "trade_id", "event_id", "execution_id"), S.TOPIC_EXECUTIONS),
        _tagged(
            settlements.select("seq", "trade_id", "event_id", "execution_id", "settlement_id", "status", "reason"),
            S.TOPIC_SETTLEMENTS,
        ),
        _tagged(custody.select("seq", "trade_id", "event_id", "settlement_id", "status", "reason"), S.TOPIC_CUSTODY),
    ]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    return merged.select(*[F.col(c).cast(S.LIFECYCLE_EVENTS[c].dataType) for c in LIFECYCLE_COLUMNS])


def check_feed_schema(feed: DataFrame, topic: str) -> DataFrame:
    """Rows of one feed with a missing required field or a status outside its enum."""
    checks = [(name, F.col(name).isNull()) for name in ENVELOPE_REQUIRED + FEED_REQUIRED[topic]]
    if topic in FEED_STATUSES:
        status_ok = F.col("status").isin(*FEED_STATUSES[topic])
        checks = [(n, c) if n != "status" else (n, c | ~status_ok) for n, c in checks]
    failed = F.sort_array(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks])))
    return feed.select("seq", F.lit(topic).alias("topic"), failed.alias("failed_fields")).filter(
        F.size("failed_fields") > 0
    )


def check_lifecycle_schema(executions: DataFrame, settlements: DataFrame, custody: DataFrame) -> DataFrame:
    """Rule 1 for the feeds: every event with at least one failing field, per topic."""
    return (
        check_feed_schema(executions, S.TOPIC_EXECUTIONS)
        .unionByName(check_feed_schema(settlements, S.TOPIC_SETTLEMENTS))
        .unionByName(check_feed_schema(custody, S.TOPIC_CUSTODY))
    )


def custody_eligible(settlements: DataFrame) -> DataFrame:
    """Settlements custody acts on: status exactly SETTLED."""
    return settlements.filter(F.col("status") == "SETTLED").select("seq", "settlement_id", "execution_id", "trade_id")


def outcome_profile(feed: DataFrame) -> DataFrame:
    """Count and share of rows per (status, reason); a null reason is its own group."""
    counts = feed.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("events"))
    return with_share(counts, "events")


def settlement_outcomes(settlements: DataFrame) -> DataFrame:
    return outcome_profile(settlements)


def custody_outcomes(custody: DataFrame) -> DataFrame:
    return outcome_profile(custody)


# Reference SQL (DuckDB dialect) for the feed jobs, used by the tests.
SETTLEMENT_OUTCOMES_SQL = """
SELECT status, reason, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM settlements GROUP BY status, reason
"""

CUSTODY_OUTCOMES_SQL = """
SELECT status, reason, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM custody_movements GROUP BY status, reason
"""

CUSTODY_ELIGIBLE_SQL = """
SELECT seq, settlement_id, execution_id, trade_id FROM settlements WHERE status = 'SETTLED'
"""

CHECK_LIFECYCLE_SCHEMA_SQL = """
WITH checks AS (
  SELECT seq, 'exchange.trade_executions' AS topic, [
    CASE WHEN event_id IS NULL THEN 'event_id' END,
    CASE WHEN event_type IS NULL THEN 'event_type' END,
    CASE WHEN source_network IS NULL THEN 'source_network' END,
    CASE WHEN execution_id IS NULL THEN 'execution_id' END,
    CASE WHEN trade_id IS NULL THEN 'trade_id' END,
    CASE WHEN asset IS NULL THEN 'asset' END,
    CASE WHEN quantity IS NULL THEN 'quantity' END,
    CASE WHEN execution_price IS NULL THEN 'execution_price' END,
    CASE WHEN execution_timestamp IS NULL THEN 'execution_timestamp' END] AS f
  FROM executions
  UNION ALL
  SELECT seq, 'settlement.events', [
    CASE WHEN event_id IS NULL THEN 'event_id' END,
    CASE WHEN event_type IS NULL THEN 'event_type' END,
    CASE WHEN source_network IS NULL THEN 'source_network' END,
    CASE WHEN settlement_id IS NULL THEN 'settlement_id' END,
    CASE WHEN execution_id IS NULL THEN 'execution_id' END,
    CASE WHEN trade_id IS NULL THEN 'trade_id' END,
    CASE WHEN status IS NULL OR status NOT IN ('SETTLED', 'FAILED') THEN 'status' END,
    CASE WHEN settlement_timestamp IS NULL THEN 'settlement_timestamp' END]
  FROM settlements
  UNION ALL
  SELECT seq, 'custody.asset_movements', [
    CASE WHEN event_id IS NULL THEN 'event_id' END,
    CASE WHEN event_type IS NULL THEN 'event_type' END,
    CASE WHEN source_network IS NULL THEN 'source_network' END,
    CASE WHEN custody_event_id IS NULL THEN 'custody_event_id' END,
    CASE WHEN settlement_id IS NULL THEN 'settlement_id' END,
    CASE WHEN trade_id IS NULL THEN 'trade_id' END,
    CASE WHEN status IS NULL OR status NOT IN ('DELIVERED', 'BLOCKED') THEN 'status' END,
    CASE WHEN custody_timestamp IS NULL THEN 'custody_timestamp' END]
  FROM custody_movements
)
SELECT seq, topic, list_sort(list_filter(f, lambda x: x IS NOT NULL)) AS failed_fields
FROM checks WHERE len(list_filter(f, lambda x: x IS NOT NULL)) > 0
"""
