"""Declared schemas and fixed vocabularies of the trade-event system.

Every table and stream is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic names of the event system.
TOPIC_RAW_ORDERS = "raw.trade_orders"
TOPIC_APPROVED = "approved.trade_orders"
TOPIC_REJECTED = "rejected.trade_orders"
TOPIC_EXECUTIONS = "exchange.trade_executions"
TOPIC_SETTLEMENTS = "settlement.events"
TOPIC_CUSTODY = "custody.asset_movements"
TOPIC_RESULTS = "reconciliation.results"

# Assets an order may trade, in the order the validator lists them.
ALLOWED_ASSETS = ("AAPL", "MSFT", "TSLA", "NVDA", "BTC")
# Order sides accepted by the order model.
ORDER_SIDES = ("BUY", "SELL")
# Settlement and custody statuses of the lifecycle models.
SETTLEMENT_STATUSES = ("SETTLED", "FAILED")
CUSTODY_STATUSES = ("DELIVERED", "BLOCKED")

# Validation rule codes, in rule order.
SCHEMA_FAILED = "schema_validation_failed"
MISSING_TRADE_ID = "missing_trade_id"
QUANTITY_NOT_POSITIVE = "quantity_must_be_positive"
PRICE_NOT_POSITIVE = "price_must_be_positive"
ASSET_NOT_ALLOWED = "asset_not_allowed"
APPROVED = "APPROVED"
REJECTED = "REJECTED"

# Reconciliation statuses, in the order the rule tests them.
CONSISTENT = "CONSISTENT"
SETTLEMENT_FAILED = "SETTLEMENT_FAILED"
CUSTODY_BLOCKED = "CUSTODY_BLOCKED"
PENDING = "PENDING"

# Audit verdicts.
EMPTY = "EMPTY"
CHAIN_VALID = "CHAIN_VALID"
CHAIN_BROKEN = "CHAIN_BROKEN"
HASH_MISMATCH = "HASH_MISMATCH"

# Defaults of the order model's optional fields.
ORDER_DEFAULTS = {
    "event_type": "trade_order_created",
    "source_network": "bank_network",
    "currency": "USD",
}

# Defaults of the feeds' event_type and source_network.
FEED_DEFAULTS = {
    TOPIC_EXECUTIONS: ("trade_execution_created", "exchange_network"),
    TOPIC_SETTLEMENTS: ("settlement_event_created", "settlement_network"),
    TOPIC_CUSTODY: ("custody_event_created", "custody_network"),
}

ORDER_MESSAGES = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("topic", StringType(), False),
        StructField("kafka_partition", IntegerType(), False),
        StructField("kafka_offset", LongType(), False),
        StructField("broker_ts", TimestampType(), False),
        StructField("msg_key", StringType(), True),
        StructField("msg_value", StringType(), False),
    ]
)

_ENVELOPE = [
    StructField("seq", LongType(), False),
    StructField("broker_ts", TimestampType(), False),
    StructField("event_id", StringType(), True),
    StructField("event_type", StringType(), True),
    StructField("source_network", StringType(), True),
]

EXECUTIONS = StructType(
    _ENVELOPE
    + [
        StructField("execution_id", StringType(), True),
        StructField("trade_id", StringType(), True),
        StructField("asset", StringType(), True),
        StructField("quantity", LongType(), True),
        StructField("execution_price", DoubleType(), True),
        StructField("execution_timestamp", StringType(), True),
    ]
)

SETTLEMENTS = StructType(
    _ENVELOPE
    + [
        StructField("settlement_id", StringType(), True),
        StructField("execution_id", StringType(), True),
        StructField("trade_id", StringType(), True),
        StructField("status", StringType(), True),
        StructField("reason", StringType(), True),
        StructField("settlement_timestamp", StringType(), True),
    ]
)

CUSTODY_MOVEMENTS = StructType(
    _ENVELOPE
    + [
        StructField("custody_event_id", StringType(), True),
        StructField("settlement_id", StringType(), True),
        StructField("trade_id", StringType(), True),
        StructField("status", StringType(), True),
        StructField("reason", StringType(), True),
        StructField("custody_timestamp", StringType(), True),
    ]
)

LEDGER_EVENTS = StructType(
    [
        StructField("ledger_id", LongType(), False),
        StructField("event_id", StringType(), False),
        StructField("event_type", StringType(), False),
        StructField("source_network", StringType(), False),
        StructField("payload", StringType(), False),
        StructField("previous_hash", StringType(), True),
        StructField("event_hash", StringType(), False),
        StructField("validation_status", StringType(), False),
        StructField("rejection_reason", StringType(), True),
        StructField("created_at", TimestampType(), True),
    ]
)

# Columns of the ledger as the writer appends them (created_at is set on write).
LEDGER_COLUMNS = [
    "ledger_id",
    "event_id",
    "event_type",
    "source_network",
    "payload",
    "previous_hash",
    "event_hash",
    "validation_status",
    "rejection_reason",
]

# One merged lifecycle event, as read from several topics at once.
LIFECYCLE_EVENTS = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("topic", StringType(), False),
        StructField("trade_id", StringType(), True),
        StructField("event_id", StringType(), True),
        StructField("execution_id", StringType(), True),
        StructField("settlement_id", StringType(), True),
        StructField("status", StringType(), True),
        StructField("reason", StringType(), True),
    ]
)

APPROVED_TRADE_EVENTS = StructType(
    [
        StructField("event_id", StringType(), True),
        StructField("trade_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("asset", StringType(), True),
        StructField("side", StringType(), True),
        StructField("quantity", LongType(), True),
        StructField("price", DoubleType(), True),
        StructField("source_network", StringType(), True),
        StructField("event_timestamp", TimestampType(), True),
    ]
)

RECONCILIATION_RESULTS = StructType(
    [
        StructField("trade_id", StringType(), True),
        StructField("has_approved_order", BooleanType(), False),
        StructField("has_execution", BooleanType(), False),
        StructField("settlement_status", StringType(), True),
        StructField("custody_status", StringType(), True),
        StructField("is_complete", BooleanType(), False),
        StructField("reconciliation_status", StringType(), False),
    ]
)

# One top-level member of a decoded JSON object: its JSON type, its value
# as text (for strings, numbers and booleans) and its canonical "key":value text.
JSON_MEMBER = StructType(
    [
        StructField("kind", StringType(), True),
        StructField("scalar", StringType(), True),
        StructField("text", StringType(), True),
    ]
)

DECODED_OBJECT = StructType(
    [
        StructField("readable", BooleanType(), False),
        StructField("finite", BooleanType(), True),
        StructField("canonical", StringType(), True),
    ]
)

# The validator's routed output: the message, its route and what each route
# needs; approved rows also carry their typed trade fields for the loaders.
ROUTED_ORDERS = StructType(
    list(ORDER_MESSAGES.fields)
    + [
        StructField("reason", StringType(), True),
        StructField("route_key", StringType(), True),
        StructField("event_id", StringType(), True),
        StructField("trade_id", StringType(), True),
        StructField("payload", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("asset", StringType(), True),
        StructField("side", StringType(), True),
        StructField("quantity", LongType(), True),
        StructField("price", DoubleType(), True),
        StructField("source_network", StringType(), True),
        StructField("event_timestamp", TimestampType(), True),
        StructField("route", StringType(), False),
    ]
)
