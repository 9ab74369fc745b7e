"""Intake of a raw log that holds orders, executions, settlements and custody movements.

Each message is decoded once. Orders pass the order rules; the other topics are
checked against the fields of their feeds. Every message gets exactly one route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.functions.jsoncodec import string_value, with_decoded_json
from tallyspark.functions.times import iso_utc_text
from tallyspark.operators import orders as OR
from tallyspark.operators.lifecycle import ENVELOPE_REQUIRED, FEED_REQUIRED, FEED_STATUSES

ROUTE_ACCEPTED = "accepted"
_FIELDS = tuple(
    dict.fromkeys((*OR.ORDER_PICK, *ENVELOPE_REQUIRED, "reason", *(name for names in FEED_REQUIRED.values() for name in names)))
)


def feed_failures(topic: str, fields: Column) -> Column:
    """Sorted names of the fields of a feed's message that are missing, mistyped or out of their enum.

    The envelope and the timestamp may be absent but not null, ``reason`` may be both.
    """
    checks = []
    for name in (*ENVELOPE_REQUIRED, *FEED_REQUIRED[topic]):
        field = fields[name]
        if name == "quantity":
            bad = OR.coerced_quantity(field).isNull()
        elif name == "execution_price":
            bad = OR.coerced_price(field).isNull()
        elif name == "status":
            bad = field.isNull() | (field["kind"] != "string") | ~field["scalar"].isin(*FEED_STATUSES[topic])
        elif name in ENVELOPE_REQUIRED or name.endswith("_timestamp"):
            bad = field.isNotNull() & (field["kind"] != "string")
        else:
            bad = field.isNull() | (field["kind"] != "string")
        checks.append((name, bad))
    if topic in FEED_STATUSES:
        checks.append(("reason", fields["reason"].isNotNull() & ~fields["reason"]["kind"].isin("string", "null")))
    return F.sort_array(F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(True)), F.lit(name)) for name, bad in checks])))


def judged_messages(messages: DataFrame) -> DataFrame:
    """``messages`` plus their decoded fields in ``_decoded``, ``_failed``, ``reason`` and ``route``; the functions on it decode nothing again."""
    decoded = with_decoded_json(messages, "msg_value", "_decoded", _FIELDS, OR.ANNOTATION_KEYS)
    fields, topic = F.col("_decoded.picked"), F.col("topic")
    failed = F.when(topic == S.TOPIC_RAW_ORDERS, OR.schema_failures(fields))
    for name in FEED_REQUIRED:
        failed = failed.when(topic == name, feed_failures(name, fields))
    known = F.coalesce(topic.isin(S.TOPIC_RAW_ORDERS, *FEED_REQUIRED), F.lit(False)) & F.col("_decoded.readable")
    judged = decoded.withColumn("_failed", F.when(known, failed))
    order_reason = OR.rejection_reason(F.col("_failed"), fields, S.ALLOWED_ASSETS)
    feed_reason = F.when(F.size("_failed") > 0, F.lit(S.SCHEMA_FAILED))
    judged = judged.withColumn("reason", F.when(known, F.when(topic == S.TOPIC_RAW_ORDERS, order_reason).otherwise(feed_reason)))
    route = (
        F.when(~known, F.lit(OR.ROUTE_QUARANTINED))
        .when(F.col("reason").isNotNull(), F.lit(OR.ROUTE_REJECTED))
        .when(topic == S.TOPIC_RAW_ORDERS, F.lit(OR.ROUTE_APPROVED))
        .otherwise(F.lit(ROUTE_ACCEPTED))
    )
    return judged.withColumn("route", route)


def route_topic_log(messages: DataFrame) -> DataFrame:
    """``messages`` plus ``route``, ``reason`` and, for schema failures, ``failed_fields``.

    ``quarantined`` messages are no JSON object or belong to no known topic. Orders
    are ``approved`` or ``rejected``, other messages ``accepted`` or ``rejected``.
    """
    failed_fields = F.when(F.size("_failed") > 0, F.col("_failed")).alias("failed_fields")
    return judged_messages(messages).select(*messages.columns, "reason", failed_fields, "route")


def trade_events(messages: DataFrame) -> DataFrame:
    """Approved orders and accepted feed messages as lifecycle events, for the reconciler."""
    return judged_events(judged_messages(messages))


def judged_events(judged: DataFrame) -> DataFrame:
    """The same of ``judged_messages``."""
    fields, topic = F.col("_decoded.picked"), F.col("topic")
    passed = judged.filter(F.col("route").isin(OR.ROUTE_APPROVED, ROUTE_ACCEPTED))
    texts = [string_value(fields[name]).alias(name) for name in S.LIFECYCLE_EVENTS.fieldNames() if name not in ("seq", "topic")]
    return passed.select("seq", F.when(topic == S.TOPIC_RAW_ORDERS, S.TOPIC_APPROVED).otherwise(topic).alias("topic"), *texts)


def refused_messages(judged: DataFrame) -> DataFrame:
    """Rejected messages with their reason and quarantined ones, as they came."""
    return judged.filter(F.col("route").isin(OR.ROUTE_REJECTED, OR.ROUTE_QUARANTINED)).select(*S.ORDER_MESSAGES.fieldNames(), "route", "reason", F.col("_failed").alias("failed_fields"))


def approved_orders_full(judged: DataFrame) -> DataFrame:
    """The approved orders among ``judged_messages``, as ``orders.approved_orders_full`` gives them."""
    approved = judged.filter(F.col("route") == OR.ROUTE_APPROVED).select("seq", "broker_ts", F.col("_decoded.picked").alias("f"), "_decoded.finite", "_decoded.segments")
    return approved.withColumns({"payload": OR.approved_payload(), "event_id": OR.field_string("event_id"), "trade_id": OR.field_string("trade_id")})


def feed_events(messages: DataFrame) -> DataFrame:
    """The accepted executions, settlements and custody movements as typed rows, absent fields at their defaults.

    A missing id or time comes from the message's place and time in the log, so a
    job that is tried again writes the same values.
    """
    fields, topic = F.col("_decoded.picked"), F.col("topic")

    def own(name: str, value: Column | None = None) -> Column:
        """The value of a field in the topics that have it."""
        having = [t for t, names in FEED_REQUIRED.items() if name in names or (name == "reason" and t in FEED_STATUSES)]
        return F.when(topic.isin(*having), string_value(fields[name]) if value is None else value)

    def by_topic(place: int) -> Column:
        return F.coalesce(*[F.when(topic == t, F.lit(defaults[place])) for t, defaults in S.FEED_DEFAULTS.items()])

    times = [own(name) for names in FEED_REQUIRED.values() for name in names if name.endswith("_timestamp")]
    new_id = OR.default_event_id(topic, F.col("kafka_partition"), F.col("kafka_offset"))
    values = {
        "event_id": F.coalesce(string_value(fields["event_id"]), new_id),
        "event_type": F.coalesce(string_value(fields["event_type"]), by_topic(0)),
        "source_network": F.coalesce(string_value(fields["source_network"]), by_topic(1)),
        **{name: own(name) for name in ("trade_id", "execution_id", "settlement_id", "custody_event_id", "asset")},
        "quantity": own("quantity", OR.coerced_quantity(fields["quantity"])),
        "execution_price": own("execution_price", OR.coerced_price(fields["execution_price"])),
        "status": own("status"),
        "reason": own("reason"),
        "event_timestamp": F.coalesce(*times, iso_utc_text(F.col("broker_ts"))),
    }
    accepted = judged_messages(messages).filter(F.col("route") == ROUTE_ACCEPTED)
    return accepted.select("seq", "topic", *[value.alias(name) for name, value in values.items()])
