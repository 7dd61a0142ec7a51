"""Event builders: turn table rows or requests into event-log rows.

Every builder puts the relevant ids in a JSON payload and derives a
deterministic event id from the event type and the row key, so a replayed
batch produces the same events and an idempotent sink can drop the repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import new_id

EVENT_COLUMNS = ["event_id", "event_time", "event_type", "event_metadata", "caller_entity_id",
                 "user_id", "extra_data"]

#: Payload keys of each domain event family, read from same-named columns.
DOMAIN_PAYLOAD_KEYS = {
    "user": [],
    "shop": ["shop_id"],
    "order": ["order_id"],
    "product": ["product_id", "shop_id"],
    "payment": ["payment_id"],
    "review": ["review_id"],
    "promotion": ["promotion_id", "shop_id"],
    "invoice": ["invoice_id", "shop_id"],
    "payment_method": ["payment_method_id"],
    "error": ["error_message"],
}

#: Payload keys of the operational event families.
OPERATIONAL_PAYLOAD_KEYS = {
    "system": [],
    "maintenance": ["maintenance_type", "start_time", "end_time"],
    "validation": ["validation_type", "results"],
    "corruption": ["corruption_details", "affected_tables"],
    "api": ["api_key", "endpoint"],
    "rate_limit": ["endpoint", "rate", "limit"],
    "security": ["ip_address", "user_agent"],
    "rollup": ["metric_type", "start", "end"],
}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def build_events(df: DataFrame, event_type, key_cols: list[str], payload: dict[str, Column],
                 time_col="event_time", user_col=None, keep: list[str] | None = None,
                 ignore_null_fields: bool = True) -> DataFrame:
    """Event rows with a JSON payload built from ``payload`` (name -> column)."""
    etype = event_type if isinstance(event_type, Column) else F.lit(event_type)
    body = F.struct(*[c.alias(k) for k, c in payload.items()]) if payload else None
    options = {"ignoreNullFields": "true" if ignore_null_fields else "false"}
    meta = F.to_json(body, options) if body is not None else F.lit("{}")
    cols = [new_id(etype, *[_c(k) for k in key_cols]).alias("event_id"),
            _c(time_col).cast("timestamp").alias("event_time"), etype.alias("event_type"),
            meta.alias("event_metadata"), F.lit(None).cast("bigint").alias("caller_entity_id"),
            (_c(user_col) if user_col is not None else F.lit(None)).cast("bigint").alias("user_id"),
            F.lit(None).cast("string").alias("extra_data")]
    return df.select(*(keep or []), *cols)


def domain_events(df: DataFrame, family: str, event_type: str, key_cols: list[str] | None = None,
                  time_col="event_time", user_col="user_id") -> DataFrame:
    """Domain events of one family, ids taken from same-named columns."""
    keys = DOMAIN_PAYLOAD_KEYS[family]
    payload = {k: F.col(k) for k in keys}
    return build_events(df, event_type, key_cols or keys or [user_col], payload, time_col,
                        user_col if user_col in df.columns else None)


def operational_events(df: DataFrame, family: str, event_type: str, key_cols: list[str],
                       time_col="event_time") -> DataFrame:
    """Operational events (system, maintenance, rollups and so on)."""
    payload = {k: F.col(k) for k in OPERATIONAL_PAYLOAD_KEYS[family] if k in df.columns}
    return build_events(df, event_type, key_cols, payload, time_col, None)


def order_placed_events(orders: DataFrame) -> DataFrame:
    """One ORDER_PLACED event per order, stamped with its ordered time."""
    return build_events(orders, "ORDER_PLACED", ["id"], {"order_id": F.col("id")},
                        time_col="ordered_time", user_col="user_id",
                        keep=[F.col("id").alias("order_id")])
