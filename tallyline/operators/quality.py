"""Data-quality checks: foreign keys, unique keys, schema conformance, coverage and
request validation. Checks return findings as rows; nothing raises on bad data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.json import parse_payload, payload_id
from tallyline.functions.text import EMAIL_PATTERN, UUID4_PATTERN, new_id
from tallyline.functions.time import EVENT_TIME_FORMATS
from tallyline.schemas import (
    ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES, PAYMENT_TERMS, PRODUCT_CATEGORIES, PRODUCT_STATUSES,
    SHIPPING_METHODS,
)

#: Foreign keys between the commerce tables: (child, column, parent, column).
FOREIGN_KEYS = [
    ("shop_order_items", "order_id", "shop_orders", "id"),
    ("shop_order_items", "product_id", "shop_products", "id"),
    ("shop_order_payments", "order_id", "shop_orders", "id"),
    ("invoice_payments", "invoice_id", "invoices", "invoice_id"),
    ("shop_inventory_logs", "product_id", "shop_products", "id"),
    ("shop_promotion_usages", "promotion_id", "shop_promotions", "id"),
    ("shop_promotion_usages", "order_id", "shop_orders", "id"),
    ("shop_reviews", "product_id", "shop_products", "id"),
    ("shop_reviews", "order_id", "shop_orders", "id"),
]

#: Keys that should be unique: (label, table, columns).
UNIQUE_KEYS = [
    ("global_events.event_id", "global_events", ["event_id"]),
    ("request_response_logs.id", "request_response_logs", ["id"]),
    ("shop_orders.order_number", "shop_orders", ["order_number"]),
    ("invoices.invoice_number", "invoices", ["invoice_number"]),
    ("shop_order_payments.transaction_reference", "shop_order_payments", ["transaction_reference"]),
    ("invoice_payments.transaction_reference", "invoice_payments", ["transaction_reference"]),
    ("shop_products.sku", "shop_products", ["shop_id", "sku"]),
]


def orphans(tables: dict[str, DataFrame], relationships=FOREIGN_KEYS) -> DataFrame:
    """Per relationship, child rows whose non-null key matches no parent key.

    Child keys are counted first (partial aggregation collapses a hot key on the
    map side), so the anti-join sees one row per distinct key, never a skewed key's
    every row.
    """
    out = None
    for child, ccol, parent, pcol in relationships:
        keys = tables[parent].select(F.col(pcol).alias("_k")).distinct()
        per_key = (tables[child].filter(F.col(ccol).isNotNull())
                   .groupBy(F.col(ccol).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
        missing = per_key.join(keys, "_k", "left_anti")
        row = missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans")).select(
            F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"), "orphans")
        out = row if out is None else out.unionByName(row)
    return out


def duplicate_keys(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """Key values held by two or more rows, compared exactly as stored; NULLs ignored.
    A composite value is its parts joined by a slash."""
    out = None
    for label, name, cols in keys:
        df = tables[name]
        for c in cols:
            df = df.filter(F.col(c).isNotNull())
        value = F.concat_ws("/", *[F.col(c).cast("string") for c in cols])
        found = (df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                 .filter(F.col("rows") > 1)
                 .select(F.lit(label).alias("key"), "value", F.col("rows").cast("bigint")))
        out = found if out is None else out.unionByName(found)
    return out


#: Product columns that must be present, allowed values and maximum lengths.
PRODUCT_REQUIRED = ["id", "shop_id", "sku", "name", "category", "status", "price", "stock_quantity",
                    "created_time", "updated_time"]
PRODUCT_ENUMS = {"category": PRODUCT_CATEGORIES, "status": PRODUCT_STATUSES}
PRODUCT_LENGTHS = {"sku": 50, "name": 255, "description": 1000}


def failed_checks(required, enums, lengths) -> F.Column:
    """The columns of a row that fail a check, each once; an empty array when none does."""
    checks = []
    for c in required:
        checks.append(F.when(F.col(c).isNull(), F.lit(c)))
    for c, values in enums.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.lit(c)))
    for c, n in lengths.items():
        checks.append(F.when(F.length(F.col(c)) > n, F.lit(c)))
    return F.array_distinct(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def conform(df: DataFrame, key: str, required, enums, lengths):
    """Check rows against required columns, enum values and string lengths.

    Returns ``(conforming, rejected, failures)``: rows passing every check
    unchanged, failing rows with a ``reject_reason`` listing the failed
    columns, and one ``(key, failed_check)`` row per failure.
    """
    marked = df.withColumn("_failed", failed_checks(required, enums, lengths))
    conforming = marked.filter(F.size("_failed") == 0).drop("_failed")
    rejected = (marked.filter(F.size("_failed") > 0)
                .withColumn("reject_reason", F.concat(F.lit("failed checks: "), F.array_join("_failed", ", ")))
                .drop("_failed"))
    failures = marked.select(F.col(key).alias(key), F.explode("_failed").alias("failed_check"))
    return conforming, rejected, failures


def conform_products(products: DataFrame):
    return conform(products, "id", PRODUCT_REQUIRED, PRODUCT_ENUMS, PRODUCT_LENGTHS)


_PAYMENT_RULES = {
    "required": ["status", "method"],
    "enums": {"status": PAYMENT_STATUSES, "method": PAYMENT_METHODS},
    "lengths": {"transaction_reference": 100, "notes": 1000},
    "defaults": ["transaction_fee"],
}
#: Per commerce table: columns that must be present, allowed values, greatest lengths,
#: and the amounts that are 0 when absent.
COMMERCE_RULES = {
    "shop_orders": {
        "required": ["status"],
        "enums": {"status": ORDER_STATUSES, "shipping_method": SHIPPING_METHODS},
        "lengths": {"order_number": 50, "shipping_city": 100, "shipping_country": 100, "tracking_number": 100},
        "defaults": ["tax_amount", "shipping_amount", "discount_amount"],
    },
    "invoices": {
        "required": ["status", "payment_terms"],
        "enums": {"status": PAYMENT_STATUSES, "payment_terms": PAYMENT_TERMS},
        "lengths": {"invoice_number": 50, "notes": 1000},
        "defaults": ["tax_amount", "discount_amount"],
    },
    "shop_order_payments": _PAYMENT_RULES,
    "invoice_payments": _PAYMENT_RULES,
}


def conform_commerce(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check one commerce table: ``(conforming, rejected, counts)``.

    Conforming rows have their absent amounts filled with 0, rejected ones carry
    a reason, and ``counts`` is one row, also for an empty table.
    """
    rules = COMMERCE_RULES[name]
    checks = (rules["required"], rules["enums"], rules["lengths"])
    conforming, rejected, _ = conform(df, df.columns[0], *checks)
    passes = F.size(failed_checks(*checks)) == 0
    absent = F.exists(F.array(*[F.col(c).isNull() for c in rules["defaults"]]), lambda x: x)
    counts = df.agg(F.count_if(passes).alias("conforming"), F.count_if(~passes).alias("rejected"),
                    F.count_if(passes & absent).alias("filled"))
    return (conforming.fillna(0.0, rules["defaults"]), rejected,
            counts.select(F.lit(name).alias("table_name"), "conforming", "rejected", "filled"))


#: Per table: the event its rows start with, the payload key of the row's id, the row's
#: own id and time columns, and whether the payload names the shop.
CREATION_EVENTS = {
    "shop_products": ("PRODUCT_CREATED", "product_id", "id", "created_time", True),
    "shop_orders": ("ORDER_PLACED", "order_id", "id", "ordered_time", False),
    "invoices": ("INVOICE_CREATED", "invoice_id", "invoice_id", "issue_date", False),
    "shop_reviews": ("REVIEW_POSTED", "review_id", "id", "created_time", False),
    "shop_promotions": ("PROMOTION_CREATED", "promotion_id", "id", "created_time", True),
}


def missing_creation_events(tables: dict[str, DataFrame], events: DataFrame) -> DataFrame:
    """Events for the rows whose creation the log doesn't hold, one per row id.

    All tables meet the log in one anti-join on event type and id, so the log is
    read once. Event ids derive from type and id: a rerun gives the same ones.
    """
    rows, logged_id = None, None
    payload = parse_payload("event_metadata")
    for source, (event_type, key, id_col, time_col, with_shop) in CREATION_EVENTS.items():
        df = tables[source]
        user = F.col("user_id") if "user_id" in df.columns and not with_shop else F.lit(None)
        part = df.select(
            F.lit(source).alias("source"), F.col(id_col).alias("entity_id"),
            F.col(time_col).cast("timestamp").alias("event_time"), F.lit(event_type).alias("event_type"),
            user.cast("bigint").alias("user_id"), F.lit(key).alias("_key"),
            (F.col("shop_id") if with_shop else F.lit(None)).cast("bigint").alias("_shop"))
        rows = part if rows is None else rows.unionByName(part)
        match = F.col("event_type") == event_type
        logged_id = (F.when(match, payload_id(payload, key)) if logged_id is None
                     else logged_id.when(match, payload_id(payload, key)))
    logged = events.select("event_type", logged_id.alias("entity_id"))
    ids = F.create_map(F.col("_key"), F.col("entity_id"), F.lit("shop_id"), F.col("_shop"))
    return (rows.join(logged, ["event_type", "entity_id"], "left_anti").dropDuplicates(["source", "entity_id"])
            .select("source", "entity_id", new_id("event_type", "entity_id").alias("event_id"), "event_time",
                    "event_type", "user_id",
                    F.to_json(F.map_filter(ids, lambda k, v: v.isNotNull())).alias("event_metadata")))


def partition_coverage(df: DataFrame, grain: str, start, end, time_col: str = "event_time") -> DataFrame:
    """Every hour or day bucket of ``[start, end]`` with its row count, gaps included."""
    unit = {"hour": "hour", "hourly": "hour", "day": "day", "daily": "day"}[grain]
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    lo = F.date_trunc(unit, F.lit(str(start)).cast("timestamp"))
    hi = F.date_trunc(unit, F.lit(str(end)).cast("timestamp"))
    spark = df.sparkSession
    spine = spark.range(1).select(F.explode(F.sequence(lo, hi, step)).alias("bucket"))
    upper = F.lit(str(end)).cast("timestamp")
    kept = df.filter((F.col(time_col) >= lo) & (F.col(time_col) < F.date_trunc(unit, upper) + step))
    counts = kept.groupBy(F.date_trunc(unit, time_col).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"))
    return (spine.join(counts, "bucket", "left")
            .select("bucket", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


# Request validation ----------------------------------------------------------------------------

#: Fields each request kind needs, and how each is checked.
REQUEST_FIELDS = {
    "event": {"event_type": "text", "event_metadata": "object"},
    "create_user": {"email": "email", "event_time": "time?"},
    "deactivate_user": {"identifier": "email_or_id", "event_time": "time?"},
    "create_shop": {"shop_owner_id": "id", "shop_name": "text", "event_time": "time?"},
    "delete_shop": {"shop_id": "id", "shop_owner_id": "id?", "event_time": "time?"},
    "create_invoice": {"user_id": "id", "shop_id": "id", "invoice_amount": "amount",
                       "event_time": "time?"},
    "pay_invoice": {"invoice_id": "id", "payment_amount": "amount", "event_time": "time?"},
}

ID_PATTERN = r"^[0-9]{1,19}$"


def _field_ok(value: F.Column, rule: str) -> F.Column:
    optional = rule.endswith("?")
    rule = rule.rstrip("?")
    present = value.isNotNull() & (F.trim(value) != "")
    if rule == "text":
        ok = present
    elif rule == "object":
        ok = present & F.trim(value).startswith("{")
    elif rule == "email":
        ok = value.rlike(EMAIL_PATTERN)
    elif rule == "id":
        ok = F.lower(value).rlike(UUID4_PATTERN) | value.rlike(ID_PATTERN)
    elif rule == "email_or_id":
        ok = value.rlike(EMAIL_PATTERN) | F.lower(value).rlike(UUID4_PATTERN) | value.rlike(ID_PATTERN)
    elif rule == "amount":
        ok = value.try_cast("double").isNotNull() & (value.try_cast("double") > 0)
    elif rule == "time":
        ok = F.coalesce(*[F.try_to_timestamp(value, F.lit(f)) for f in EVENT_TIME_FORMATS]).isNotNull()
    else:
        raise ValueError(rule)
    return (~present | ok) if optional else F.coalesce(ok, F.lit(False))


def validate_requests(requests: DataFrame, kind_col: str = "kind", body_col: str = "body") -> DataFrame:
    """Check JSON request bodies by request kind; adds ``valid`` and ``reject_reason``.

    Emails must look like ``local@domain.tld``; ids are version-4 UUIDs or
    64-bit integers; an identifier is either; amounts are positive numbers and
    times parse in one of the accepted formats.
    """
    parsed = parse_payload(body_col)
    reasons = []
    for kind, fields in REQUEST_FIELDS.items():
        for field, rule in fields.items():
            bad = (F.col(kind_col) == kind) & ~_field_ok(parsed.getItem(field), rule)
            reasons.append(F.when(bad, F.lit(f"invalid {field}")))
    unknown = F.when(~F.col(kind_col).isin(list(REQUEST_FIELDS)) | F.col(kind_col).isNull(),
                     F.lit("unknown request kind"))
    no_body = F.when(parsed.isNull(), F.lit("body is not a JSON object"))
    all_reasons = F.filter(F.array(unknown, no_body, *reasons), lambda x: x.isNotNull())
    return (requests.withColumn("_r", all_reasons)
            .withColumn("valid", F.size("_r") == 0)
            .withColumn("reject_reason", F.when(F.size("_r") > 0, F.array_join("_r", "; ")))
            .drop("_r"))
