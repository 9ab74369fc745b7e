"""Order intake: decode, quarantine, schema check, the five rules and routing.

Rules apply in order and the first failure is the reason:

1. schema: required fields present with the right JSON types
   (``schema_validation_failed``);
2. ``trade_id`` is exactly ``""`` (``missing_trade_id``);
3. coerced quantity at most 0 (``quantity_must_be_positive``);
4. coerced price at most 0 (``price_must_be_positive``; NaN passes);
5. asset not on the allowed list (``asset_not_allowed``).

Each rule is also a public ``Column`` so callers can extend or reuse it.
Decoding is the only Python step; every rule is a native expression and
validation needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.functions.jsoncodec import object_with, string_fragment, string_value, with_decoded_json
from tallyspark.functions.times import iso_utc_text, parse_instant
from tallyspark.operators.common import with_share

ORDER_FIELDS = (
    "event_id",
    "event_type",
    "trade_id",
    "source_network",
    "customer_id",
    "asset",
    "side",
    "quantity",
    "price",
    "currency",
    "event_timestamp",
)
# Keys the decoder picks out of every order: the model's fields plus the
# stray keys the ledger copies.
ORDER_PICK = ORDER_FIELDS + ("rejection_reason",)
# Keys the validator sets on a forwarded order, in sorted order; the decoder
# splits each body around them so annotated payloads are plain string joins.
ANNOTATION_KEYS = ("rejection_reason", "validation_status")
REQUIRED_STRINGS = ("trade_id", "customer_id", "asset")
OPTIONAL_STRINGS = ("event_id", "event_type", "source_network", "currency", "event_timestamp")

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^(?i)[+-]?(inf|infinity)\z"
_NAN_TEXT = r"^(?i)[+-]?nan\z"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``readable``, ``finite``, the ``canonical`` body, its fields ``f`` and ``segments``.

    Each input split is decoded by one task; repartition ``messages`` first if they lie in fewer files than cores.
    """
    decoded = with_decoded_json(messages, "msg_value", "_decoded", ORDER_PICK, ANNOTATION_KEYS)
    return decoded.select(
        *messages.columns,
        F.col("_decoded.readable").alias("readable"),
        F.col("_decoded.finite").alias("finite"),
        F.col("_decoded.canonical").alias("canonical"),
        F.col("_decoded.picked").alias("f"),
        F.col("_decoded.segments").alias("segments"),
    )


def field_string(name: str) -> Column:
    """An order field's value when it is a JSON string, else null."""
    return string_value(F.col("f")[name])


def coerced_quantity(field: Column) -> Column:
    """Quantity as the order model accepts it: integers, integral numbers, digit strings, booleans."""
    kind, text = field["kind"], field["scalar"]
    as_double = text.try_cast("double")
    truncated = as_double.try_cast("bigint")
    # A double cast to bigint saturates at the limits, so check the range first.
    in_long_range = (as_double >= F.lit(-(2.0**63))) & (as_double < F.lit(2.0**63))
    return (
        F.when(kind == "integer", text.try_cast("bigint"))
        .when((kind == "float") & in_long_range & (truncated.cast("double") == as_double), truncated)
        .when((kind == "string") & text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
        .when(kind == "boolean", F.when(text == "true", F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    )


def coerced_price(field: Column) -> Column:
    """Price as a double: numbers, numeric strings, and booleans as 1.0 or 0.0."""
    kind, text = field["kind"], field["scalar"]
    return (
        F.when(kind.isin("integer", "float"), text.try_cast("double"))
        .when(kind == "boolean", F.when(text == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
        .when((kind == "string") & text.rlike(_NAN_TEXT), F.lit(float("nan")))
        .when((kind == "string") & text.rlike(_NUMERIC_TEXT), text.try_cast("double"))
    )


def schema_failures(fields: Column | None = None) -> Column:
    """Rule 1: sorted names of the fields that are missing, mistyped or out of their enum."""
    fields = F.col("f") if fields is None else fields

    def is_string(name):
        return fields[name]["kind"] == "string"

    checks = []
    for name in REQUIRED_STRINGS:
        checks.append((name, fields[name].isNull() | ~is_string(name)))
    checks.append(
        ("side", fields["side"].isNull() | ~is_string("side") | ~fields["side"]["scalar"].isin(*S.ORDER_SIDES))
    )
    checks.append(("quantity", coerced_quantity(fields["quantity"]).isNull()))
    checks.append(("price", coerced_price(fields["price"]).isNull()))
    for name in OPTIONAL_STRINGS:
        checks.append((name, fields[name].isNotNull() & ~is_string(name)))
    failed = F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in checks])
    return F.sort_array(F.array_compact(failed))


def rule_trade_id(fields: Column | None = None) -> Column:
    """Rule 2: trade_id is exactly the empty string."""
    fields = F.col("f") if fields is None else fields
    return fields["trade_id"]["scalar"] == ""


def rule_quantity(fields: Column | None = None) -> Column:
    """Rule 3: coerced quantity is zero or negative."""
    fields = F.col("f") if fields is None else fields
    return coerced_quantity(fields["quantity"]) <= 0


def rule_price(fields: Column | None = None) -> Column:
    """Rule 4: coerced price is zero or negative (NaN is not)."""
    fields = F.col("f") if fields is None else fields
    return coerced_price(fields["price"]) <= 0


def rule_asset(fields: Column | None = None, allowed: Sequence[str] = S.ALLOWED_ASSETS) -> Column:
    """Rule 5: asset is not exactly one of the allowed values."""
    fields = F.col("f") if fields is None else fields
    return ~fields["asset"]["scalar"].isin(*allowed)


def rejection_reason(failed_fields: Column, fields: Column, allowed: Sequence[str]) -> Column:
    """The first failing rule's code, null when the order passes."""
    return (
        F.when(F.size(failed_fields) > 0, F.lit(S.SCHEMA_FAILED))
        .when(rule_trade_id(fields), F.lit(S.MISSING_TRADE_ID))
        .when(rule_quantity(fields), F.lit(S.QUANTITY_NOT_POSITIVE))
        .when(rule_price(fields), F.lit(S.PRICE_NOT_POSITIVE))
        .when(rule_asset(fields, allowed), F.lit(S.ASSET_NOT_ALLOWED))
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """One row per message: whether it is one JSON object, its string event_id and trade_id."""
    d = decode_messages(messages)
    return d.select(
        "seq",
        "readable",
        field_string("event_id").alias("event_id"),
        field_string("trade_id").alias("trade_id"),
        F.col("msg_value").alias("payload"),
    )


def quarantined_orders(messages: DataFrame) -> DataFrame:
    """Dead letters: messages that are not a readable JSON object, exactly as received."""
    d = decode_messages(messages)
    return d.filter(~F.col("readable")).select("seq", "kafka_partition", "kafka_offset", "msg_key", "msg_value")


def readable_orders(messages: DataFrame, allowed: Sequence[str] = S.ALLOWED_ASSETS) -> DataFrame:
    """Readable messages with their fields, failed schema fields and rejection reason."""
    d = decode_messages(messages).filter(F.col("readable"))
    d = d.withColumn("failed_fields", schema_failures())
    return d.withColumn("reason", rejection_reason(F.col("failed_fields"), F.col("f"), allowed))


def check_schema(messages: DataFrame) -> DataFrame:
    """Rule 1: readable orders with at least one failing field."""
    d = decode_messages(messages).filter(F.col("readable"))
    return d.select("seq", schema_failures().alias("failed_fields")).filter(F.size("failed_fields") > 0)


def _schema_passing(messages: DataFrame) -> DataFrame:
    d = decode_messages(messages).filter(F.col("readable"))
    return d.filter(F.size(schema_failures()) == 0)


def rule_trade_id_failures(messages: DataFrame) -> DataFrame:
    return _schema_passing(messages).filter(rule_trade_id()).select("seq")


def rule_quantity_failures(messages: DataFrame) -> DataFrame:
    d = _schema_passing(messages).withColumn("quantity", coerced_quantity(F.col("f.quantity")))
    return d.filter(F.col("quantity") <= 0).select("seq", "quantity")


def rule_price_failures(messages: DataFrame) -> DataFrame:
    d = _schema_passing(messages).withColumn("price", coerced_price(F.col("f.price")))
    return d.filter(F.col("price") <= 0).select("seq", "price")


def rule_asset_failures(messages: DataFrame, allowed: Sequence[str] = S.ALLOWED_ASSETS) -> DataFrame:
    return _schema_passing(messages).filter(rule_asset(allowed=allowed)).select("seq", F.col("f.asset.scalar").alias("asset"))


def validate_orders(messages: DataFrame, allowed: Sequence[str] = S.ALLOWED_ASSETS) -> DataFrame:
    """Every readable message, approved or rejected with the first failing rule."""
    d = readable_orders(messages, allowed)
    return d.select(
        "seq",
        field_string("event_id").alias("event_id"),
        field_string("trade_id").alias("trade_id"),
        F.when(F.col("reason").isNull(), F.lit(S.APPROVED)).otherwise(F.lit(S.REJECTED)).alias("validation_status"),
        "reason",
    )


def trade_fact_fields() -> dict[str, Column]:
    """The typed fields of an approved order, in approved_trade_events order.

    Quantity and price are coerced as rules 3 and 4 take them; the time is
    the parsed event_timestamp, null when it does not parse.
    """
    fields = F.col("f")
    return {
        "event_id": field_string("event_id"),
        "trade_id": field_string("trade_id"),
        "customer_id": field_string("customer_id"),
        "asset": field_string("asset"),
        "side": field_string("side"),
        "quantity": coerced_quantity(fields["quantity"]),
        "price": coerced_price(fields["price"]),
        "source_network": field_string("source_network"),
        "event_timestamp": parse_instant(field_string("event_timestamp")),
    }


def approved_payload() -> Column:
    """Canonical text of the original object with validation_status set to APPROVED.

    A rejection_reason the producer already sent is kept as it was.
    """
    original_reason = F.col("f")["rejection_reason"]["text"]
    return object_with(F.col("segments"), [original_reason, string_fragment("validation_status", F.lit(S.APPROVED))])


def rejection_text(reason: Column, failed_fields: Column) -> Column:
    """The rejection_reason written into a rejected payload."""
    return F.when(
        reason == S.SCHEMA_FAILED,
        F.concat(F.lit(S.SCHEMA_FAILED + ": "), F.array_join(failed_fields, ", ")),
    ).otherwise(reason)


def rejected_payload(reason: Column, failed_fields: Column) -> Column:
    """Canonical text of the original object with REJECTED status and its rejection_reason."""
    return object_with(
        F.col("segments"),
        [
            string_fragment("rejection_reason", rejection_text(reason, failed_fields)),
            string_fragment("validation_status", F.lit(S.REJECTED)),
        ],
    )


def route_key(fields: Column | None = None) -> Column:
    """Routing key of a rejected order: the trade_id string, ``unknown`` if absent, else null."""
    fields = F.col("f") if fields is None else fields
    trade = fields["trade_id"]
    return F.when(trade.isNull(), F.lit("unknown")).when(trade["kind"] == "string", trade["scalar"])


def approved_orders_full(messages: DataFrame, allowed: Sequence[str] = S.ALLOWED_ASSETS) -> DataFrame:
    """Approved orders with the decoded body and fields kept for later stages."""
    d = readable_orders(messages, allowed).filter(F.col("reason").isNull())
    return d.withColumn("payload", approved_payload()).withColumn(
        "event_id", field_string("event_id")
    ).withColumn("trade_id", field_string("trade_id"))


def approved_orders(messages: DataFrame, allowed: Sequence[str] = S.ALLOWED_ASSETS) -> DataFrame:
    """Approved orders as forwarded downstream, repeats included."""
    return approved_orders_full(messages, allowed).select("seq", "event_id", "trade_id", "payload")


def rejected_orders(messages: DataFrame, allowed: Sequence[str] = S.ALLOWED_ASSETS) -> DataFrame:
    """Rejected orders with the rule code, routing key and annotated payload."""
    d = readable_orders(messages, allowed).filter(F.col("reason").isNotNull())
    return d.select(
        "seq",
        route_key().alias("route_key"),
        "reason",
        rejected_payload(F.col("reason"), F.col("failed_fields")).alias("payload"),
    )


def default_event_id(messages_topic: Column, partition: Column, offset: Column) -> Column:
    """A UUID-shaped id derived from the message's broker position, so a retry repeats it."""
    digest = F.sha2(F.concat_ws(":", F.lit("order-event"), messages_topic, partition.cast("string"), offset.cast("string")), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def with_event_defaults(
    messages: DataFrame,
    event_id: Column | None = None,
    now: Column | None = None,
) -> DataFrame:
    """Envelope fields and currency with the order model's defaults filled in where absent.

    ``event_id`` and ``now`` are the expressions for a missing id and a missing
    timestamp. They default to an id derived from the broker position and the
    broker append time, so a retried job writes the same values.
    """
    event_id = event_id if event_id is not None else default_event_id(F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset"))
    now = now if now is not None else iso_utc_text(F.col("broker_ts"))
    d = decode_messages(messages).filter(F.col("readable"))

    def filled(name: str, default: Column) -> Column:
        m = F.col("f")[name]
        return F.when(m.isNull(), default).when(m["kind"] == "string", m["scalar"]).alias(name)

    return d.select(
        "seq",
        filled("event_id", event_id),
        filled("event_type", F.lit(S.ORDER_DEFAULTS["event_type"])),
        filled("source_network", F.lit(S.ORDER_DEFAULTS["source_network"])),
        filled("currency", F.lit(S.ORDER_DEFAULTS["currency"])),
        filled("event_timestamp", now),
    )


ROUTE_APPROVED = "approved"
ROUTE_REJECTED = "rejected"
ROUTE_QUARANTINED = "quarantined"


def routed_orders(messages: DataFrame, allowed: Sequence[str] = S.ALLOWED_ASSETS) -> DataFrame:
    """Every message once, with its route and everything each output needs.

    Columns: the message columns, ``route``, ``reason``, ``route_key``,
    ``event_id``, ``trade_id`` and ``payload`` (canonical JSON with the
    validation status for readable messages, null for quarantined ones).
    """
    d = decode_messages(messages)
    d = d.withColumn("failed_fields", F.when(F.col("readable"), schema_failures()))
    d = d.withColumn("reason", F.when(F.col("readable"), rejection_reason(F.col("failed_fields"), F.col("f"), allowed)))
    route = (
        F.when(~F.col("readable"), F.lit(ROUTE_QUARANTINED))
        .when(F.col("reason").isNull(), F.lit(ROUTE_APPROVED))
        .otherwise(F.lit(ROUTE_REJECTED))
    )
    payload = (
        F.when(~F.col("readable"), F.lit(None).cast("string"))
        .when(F.col("reason").isNull(), approved_payload())
        .otherwise(rejected_payload(F.col("reason"), F.col("failed_fields")))
    )
    is_approved = F.col("readable") & F.col("reason").isNull()
    typed = {
        name: F.when(is_approved, column)
        for name, column in trade_fact_fields().items()
        if name not in ("event_id", "trade_id")
    }
    return d.select(
        *messages.columns,
        "reason",
        F.when(F.col("reason").isNotNull(), route_key()).alias("route_key"),
        field_string("event_id").alias("event_id"),
        field_string("trade_id").alias("trade_id"),
        payload.alias("payload"),
        *[column.alias(name) for name, column in typed.items()],
        route.alias("route"),
    )


def intake_routes(messages: DataFrame, allowed: Sequence[str] = S.ALLOWED_ASSETS) -> DataFrame:
    """One row per message with its route and rejection reason."""
    return routed_orders(messages, allowed).select("seq", "route", "reason")


def rejection_profile(messages: DataFrame, allowed: Sequence[str] = S.ALLOWED_ASSETS) -> DataFrame:
    """Count and share of messages per validation outcome, quarantine included."""
    routes = intake_routes(messages, allowed)
    outcome = (
        F.when(F.col("route") == ROUTE_APPROVED, F.lit(S.APPROVED))
        .when(F.col("route") == ROUTE_QUARANTINED, F.lit("QUARANTINED"))
        .otherwise(F.col("reason"))
    )
    counts = routes.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))
    return with_share(counts, "messages")
