"""Analytics facts: approved trades and reconciliation results as flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.functions.times import utc_day
from tallyspark.operators.orders import trade_fact_fields


def trade_facts(approved_full: DataFrame) -> DataFrame:
    """The nine columns of approved_trade_events, one row per approved message."""
    return approved_full.select(*[column.alias(name) for name, column in trade_fact_fields().items()])


def trade_facts_from_routed(routed: DataFrame) -> DataFrame:
    """The same facts read from the validator's routed output, which already carries them."""
    approved = routed.filter(F.col("route") == "approved") if "route" in routed.columns else routed
    return approved.select(*S.APPROVED_TRADE_EVENTS.fieldNames())


def reconciliation_facts(history: DataFrame) -> DataFrame:
    """The seven columns of reconciliation_results, one row per published result."""
    return history.select(*S.RECONCILIATION_RESULTS.fieldNames())


def trade_volume_by_asset_day(facts: DataFrame) -> DataFrame:
    """Approved orders, quantity and notional per UTC day and asset."""
    timed = facts.filter(F.col("event_timestamp").isNotNull())
    return timed.groupBy(utc_day(F.col("event_timestamp")).alias("day"), F.col("asset")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.try_sum("quantity").alias("quantity"),
        F.sum(F.col("quantity").cast("double") * F.col("price")).alias("notional"),
    )


def approved_trade_events_by_customer(facts: DataFrame) -> DataFrame:
    """Approved orders, quantity and notional per customer and UTC day; a quantity beyond 64 bits is null.

    Sums are added up before the shuffle, so the busiest customer costs no more than any other.
    """
    timed = facts.filter(F.col("event_timestamp").isNotNull())
    return timed.groupBy("customer_id", utc_day(F.col("event_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.try_sum("quantity").alias("quantity"),
        F.sum(F.col("quantity").cast("double") * F.col("price")).alias("notional"),
    )
