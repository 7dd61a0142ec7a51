"""Turn lifecycle requests into stamped events.

Requests arrive as rows (a batch table or a stream). Each builder validates its
fields, stamps a missing time with ``now`` and derives new ids from the request
key, so replaying a request yields the same event and the same new id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.json import is_json_object, parse_payload
from tallyline.functions.text import EMAIL_PATTERN, new_id
from tallyline.functions.time import parse_event_time, partition_key
from tallyline.operators.builders import build_events


def _positive_id(*cols) -> F.Column:
    """A deterministic non-negative 64-bit id from the request key."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def _stamp(requests: DataFrame, now, time_col: str = "event_time") -> DataFrame:
    if time_col not in requests.columns:
        requests = requests.withColumn(time_col, F.lit(None).cast("string"))
    time, ok = parse_event_time(F.col(time_col).cast("string"), now)
    return requests.withColumn("_time", time).withColumn("_time_ok", ok)


def _split(df: DataFrame, reason):
    marked = df.withColumn("reject_reason", reason)
    return marked.filter(F.col("reject_reason").isNull()), marked.filter(F.col("reject_reason").isNotNull())


def ingest_events(requests: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """``(event_type, event_metadata)`` requests become events stamped at arrival ``now``."""
    df = requests.withColumn("_time", F.lit(str(now)).cast("timestamp"))
    ok, bad = _split(df, F.when(F.col("event_type").isNull() | (F.trim("event_type") == ""),
                                F.lit("missing event_type")))
    events = ok.select(new_id("event_type", "event_metadata", "_time").alias("event_id"),
                       F.col("_time").alias("event_time"), "event_type", "event_metadata",
                       F.lit(None).cast("bigint").alias("caller_entity_id"),
                       F.lit(None).cast("bigint").alias("user_id"),
                       F.lit(None).cast("string").alias("extra_data"))
    return events, bad.drop("_time")


def user_created_events(requests: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """``(email, event_time?)`` becomes ACCOUNT_CREATED with a new user id."""
    df = _stamp(requests, now)
    ok, bad = _split(df, F.when(~F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False)),
                                F.lit("invalid email"))
                     .when(~F.col("_time_ok"), F.lit("invalid event_time")))
    ok = ok.withColumn("_uid", _positive_id(F.lit("user"), F.col("email"), F.col("_time")))
    events = build_events(ok, "ACCOUNT_CREATED", ["email", "_time"],
                          {"user_id": F.col("_uid"), "email": F.col("email")},
                          time_col="_time", user_col="_uid")
    return events, bad.drop("_time", "_time_ok")


def user_deactivated_events(requests: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """``(identifier, event_time?)``: an identifier with an at-sign is an email,
    otherwise a user id. The payload carries exactly one of them."""
    df = _stamp(requests, now)
    is_email = F.col("identifier").contains("@")
    as_id = F.col("identifier").try_cast("bigint")
    ok, bad = _split(df, F.when(F.col("identifier").isNull(), F.lit("missing identifier"))
                     .when(is_email & ~F.col("identifier").rlike(EMAIL_PATTERN), F.lit("invalid email"))
                     .when(~is_email & as_id.isNull(), F.lit("invalid user id"))
                     .when(~F.col("_time_ok"), F.lit("invalid event_time")))
    payload = {"user_id": F.when(~is_email, as_id), "email": F.when(is_email, F.col("identifier"))}
    events = build_events(ok, "ACCOUNT_DEACTIVATED", ["identifier", "_time"], payload,
                          time_col="_time", user_col=F.when(~is_email, as_id))
    return events, bad.drop("_time", "_time_ok")


def shop_created_events(requests: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """``(shop_owner_id, shop_name, event_time?)`` becomes SHOP_CREATED with a new shop id."""
    df = _stamp(requests, now)
    ok, bad = _split(df, F.when(F.col("shop_owner_id").isNull(), F.lit("missing shop_owner_id"))
                     .when(F.col("shop_name").isNull() | (F.trim("shop_name") == ""), F.lit("missing shop_name"))
                     .when(~F.col("_time_ok"), F.lit("invalid event_time")))
    ok = ok.withColumn("_sid", _positive_id(F.lit("shop"), F.col("shop_owner_id"), F.col("shop_name"), F.col("_time")))
    events = build_events(ok, "SHOP_CREATED", ["shop_owner_id", "shop_name", "_time"],
                          {"shop_id": F.col("_sid"), "shop_owner_id": F.col("shop_owner_id").cast("bigint"),
                           "shop_name": F.col("shop_name")},
                          time_col="_time", user_col="shop_owner_id")
    return events, bad.drop("_time", "_time_ok")


def shop_deleted_events(requests: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """``(shop_id, shop_owner_id?, event_time?)`` becomes SHOP_DELETED; a missing owner
    stays an explicit JSON null in the payload."""
    df = _stamp(requests, now)
    if "shop_owner_id" not in df.columns:
        df = df.withColumn("shop_owner_id", F.lit(None).cast("bigint"))
    ok, bad = _split(df, F.when(F.col("shop_id").isNull(), F.lit("missing shop_id"))
                     .when(~F.col("_time_ok"), F.lit("invalid event_time")))
    events = build_events(ok, "SHOP_DELETED", ["shop_id", "_time"],
                          {"shop_id": F.col("shop_id").cast("bigint"),
                           "shop_owner_id": F.col("shop_owner_id").cast("bigint")},
                          time_col="_time", user_col="shop_owner_id", ignore_null_fields=False)
    return events, bad.drop("_time", "_time_ok")


def attach_children(parents: DataFrame, requests: DataFrame, parent_key: str, child_key: str,
                    inherited: list[str]) -> tuple[DataFrame, DataFrame]:
    """Child rows that inherit keys from an existing parent; unknown parents are rejected."""
    p = parents.select(F.col(parent_key).alias(child_key), *inherited).dropDuplicates([child_key])
    kept = requests.drop(*[c for c in inherited if c in requests.columns])
    accepted = kept.join(p, child_key)
    rejected = kept.join(p, child_key, "left_anti").withColumn("reject_reason", F.lit("unknown parent"))
    return accepted, rejected


def ingest_invoices(requests: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """``(user_id, shop_id, invoice_amount, event_time)`` requests become invoice rows.

    The invoice id is derived from the request, so a replayed request lands the
    same invoice; the partition key is the UTC date of ``event_time``. Requests
    without a user, a shop or a non-negative amount, or with an unreadable time,
    are rejected with a reason.
    """
    stamped = _stamp(requests, now)
    reason = (F.when(F.col("user_id").isNull(), F.lit("missing user_id"))
              .when(F.col("shop_id").isNull(), F.lit("missing shop_id"))
              .when(F.col("invoice_amount").isNull() | (F.col("invoice_amount") < 0), F.lit("invalid amount"))
              .when(~F.col("_time_ok"), F.lit("invalid event_time")))
    ok, bad = _split(stamped, reason)
    invoices = ok.select(
        _positive_id(F.lit("invoice"), "user_id", "shop_id", "invoice_amount", "_time").alias("invoice_id"),
        "user_id", "shop_id", F.col("invoice_amount").cast("double").alias("invoice_amount"),
        F.col("_time").alias("event_time"),
        F.date_format(F.col("_time"), "yyyy-MM-dd").alias("partition_key"))
    return invoices, bad.drop("_time", "_time_ok")


def requested_invoices(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(request_id, received_time, body)`` requests become rows to invoice.

    The body needs a user, a shop and a positive amount, as JSON numbers or text, and
    may name its time, which otherwise is that of arrival. Other requests are
    rejected with a reason.
    """
    sent = parse_payload("body")

    def whole(key: str):
        return F.when(sent[key].rlike(r"^[0-9]+$"), sent[key].try_cast("bigint"))

    amount = sent["invoice_amount"].try_cast("double")
    text = F.when(F.trim(sent["event_time"]) != "", sent["event_time"])
    time, time_ok = parse_event_time(text, None)
    ok, bad = _split(requests, F.when(~is_json_object("body"), F.lit("body is not a JSON object"))
                     .when(whole("user_id").isNull(), F.lit("invalid user_id"))
                     .when(whole("shop_id").isNull(), F.lit("invalid shop_id"))
                     .when(~F.coalesce((amount > 0) & (amount < float("inf")), F.lit(False)), F.lit("invalid invoice_amount"))
                     .when(text.isNotNull() & ~time_ok, F.lit("invalid event_time")))
    return ok.select("request_id", whole("user_id").alias("user_id"), whole("shop_id").alias("shop_id"),
                     amount.alias("invoice_amount"), F.coalesce(time, "received_time").alias("issue_date")), bad


def requested_events(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(request_id, received_time, body)`` requests become events stamped with their arrival.

    The body must be a JSON object with a text ``event_type`` and an object
    ``event_metadata``, whose values are kept exactly. Times in the body are
    ignored. Other requests are rejected with a reason.
    """
    sent = F.try_parse_json("body")

    def field(key: str):
        return F.try_variant_get(sent, f"$.{key}", "variant")

    def kind(key: str):
        return F.coalesce(F.schema_of_variant(field(key)), F.lit("VOID"))

    event_type = F.try_variant_get(sent, "$.event_type", "string")
    ok, bad = _split(requests, F.when(~is_json_object("body"), F.lit("body is not a JSON object"))
                     .when((kind("event_type") != "STRING") | (F.trim(event_type) == ""),
                           F.lit("invalid event_type"))
                     .when(~kind("event_metadata").startswith("OBJECT"), F.lit("invalid event_metadata")))
    events = ok.select("request_id", new_id(F.lit("LOG_EVENT"), "request_id").alias("event_id"),
                       F.col("received_time").alias("event_time"), event_type.alias("event_type"),
                       F.to_json(field("event_metadata")).alias("event_metadata"),
                       partition_key("received_time").alias("partition_key"))
    return events, bad
