"""Orders, order lines and order payments: amounts, totals, status and payment rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.json import parse_payload, payload_id
from tallyline.functions.math import cents, money_sum
from tallyline.operators.builders import build_events
from tallyline.session import cut_lineage


def _exact(col) -> F.Column:
    return F.col(col).cast("decimal(24,6)")


def order_item_amounts(items: DataFrame) -> DataFrame:
    """Line subtotal = quantity x unit price, total = subtotal - discount, in cents."""
    subtotal = F.round(_exact("quantity") * _exact("unit_price"), 2)
    total = F.round(subtotal - F.coalesce(_exact("discount_amount"), F.lit(0)), 2)
    sub_d, tot_d = subtotal.cast("double"), total.cast("double")
    return items.select("id", sub_d.alias("subtotal"), tot_d.alias("total"),
                        ((sub_d != F.col("subtotal")) | (tot_d != F.col("total_amount"))).alias("mismatch"))


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order subtotal from all its lines (cancelled and refunded included) and
    total = subtotal + tax + shipping - discount, summed exactly in cents."""
    lines = (items.groupBy("order_id")
             .agg(F.sum(_exact("quantity") * _exact("unit_price")).alias("_lines")))
    j = orders.join(lines, orders["id"] == lines["order_id"], "left")
    subtotal = F.round(F.coalesce(F.col("_lines"), F.lit(0)), 2)
    total = F.round(subtotal + F.coalesce(_exact("tax_amount"), F.lit(0))
                    + F.coalesce(_exact("shipping_amount"), F.lit(0))
                    - F.coalesce(_exact("discount_amount"), F.lit(0)), 2)
    return j.select(orders["id"].alias("order_id"), subtotal.cast("double").alias("subtotal"),
                    total.cast("double").alias("total"),
                    (total.cast("double") != F.col("total_amount")).alias("mismatch"))


def order_total_paid(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order, the exact sum of its COMPLETED payments; 0 with none."""
    paid = (payments.filter(F.col("status") == "COMPLETED").groupBy("order_id")
            .agg(money_sum("amount").alias("total_paid")))
    return (orders.select(F.col("id").alias("order_id")).join(paid, "order_id", "left")
            .select("order_id", F.coalesce("total_paid", F.lit(0.0)).alias("total_paid")))


def record_order_payments(orders: DataFrame, prior: DataFrame, new: DataFrame) -> DataFrame:
    """Record new payments as PENDING and move an order to PROCESSING when completed
    payments plus one new payment (judged alone) cover its total, whatever its status."""
    completed = (prior.filter(F.col("status") == "COMPLETED").groupBy("order_id")
                 .agg(F.sum(cents("amount")).alias("_done")))
    fresh = new.select("order_id", cents("amount").alias("_amount"))
    j = (fresh.join(orders.select(F.col("id").alias("order_id"), "status", "total_amount"), "order_id")
         .join(completed, "order_id", "left")
         .withColumn("_done", F.coalesce("_done", F.lit(0).cast("decimal(20,2)"))))
    per_order = j.groupBy("order_id", "status", "total_amount").agg(
        F.first("_done").alias("_done"), F.count(F.lit(1)).alias("new_payments"),
        F.bool_or((F.col("_done") + F.col("_amount")).cast("double") >= F.col("total_amount"))
        .alias("_covers"))
    return per_order.select(
        "order_id", F.col("_done").cast("double").alias("completed"),
        F.col("new_payments").cast("bigint"),
        F.when(F.col("_covers"), F.lit("PROCESSING")).otherwise(F.col("status")).alias("status"))


ORDER_CHANGE_STATUS = {"ORDER_PROCESSING": "PROCESSING", "ORDER_SHIPPED": "SHIPPED",
                       "ORDER_DELIVERED": "DELIVERED", "ORDER_CANCELLED": "CANCELLED"}


def _latest(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """Per key, the listed columns of the latest row by ``(event_time, event_id)``."""
    return (df.groupBy(key)
            .agg(F.max(F.struct("event_time", "event_id", *cols)).alias("_m"))
            .select(key, *[F.col(f"_m.{c}").alias(c) for c in ("event_time", *cols)]))


def apply_order_status(orders: DataFrame, events: DataFrame) -> DataFrame:
    """The latest status change wins; PROCESSING, SHIPPED and DELIVERED stamp their time."""
    t = F.col("event_type")
    status = None
    for etype, s in ORDER_CHANGE_STATUS.items():
        status = F.when(t == etype, F.lit(s)) if status is None else status.when(t == etype, F.lit(s))
    changes = (events.filter(t.isin(list(ORDER_CHANGE_STATUS)))
               .select("event_id", "event_time", status.alias("new_status"),
                       payload_id(parse_payload("event_metadata"), "order_id").alias("order_id"))
               .filter(F.col("order_id").isNotNull()))
    per_order = changes.groupBy("order_id").agg(
        F.max(F.struct("event_time", "event_id", "new_status")).alias("_m"),
        F.max(F.when(F.col("new_status") == "PROCESSING", F.col("event_time"))).alias("_p"),
        F.max(F.when(F.col("new_status") == "SHIPPED", F.col("event_time"))).alias("_s"),
        F.max(F.when(F.col("new_status") == "DELIVERED", F.col("event_time"))).alias("_d"))
    j = orders.join(per_order, orders["id"] == per_order["order_id"], "left")
    return j.select(orders["id"].alias("order_id"),
                    F.coalesce(F.col("_m.new_status"), F.col("status")).alias("status"),
                    F.coalesce("_p", "processed_time").alias("processed_time"),
                    F.coalesce("_s", "shipped_time").alias("shipped_time"),
                    F.coalesce("_d", "delivered_time").alias("delivered_time"))


def apply_payment_outcomes(payments: DataFrame, events: DataFrame):
    """Latest gateway outcome per payment: success completes, failure fails with a note.

    Returns ``(outcomes, events)``: one row per payment with an outcome and one
    payment event per applied outcome.
    """
    t = F.col("event_type")
    outcomes = (events.filter(t.isin("PAYMENT_SUCCEEDED", "PAYMENT_FAILED"))
                .select("event_id", "event_time", "event_type",
                        payload_id(parse_payload("event_metadata"), "payment_id").alias("payment_id"))
                .filter(F.col("payment_id").isNotNull()))
    latest = _latest(outcomes, "payment_id", "event_type")
    known = payments.select(F.col("id").alias("payment_id"), "user_id")
    ok = F.col("event_type") == "PAYMENT_SUCCEEDED"
    # Stored once: both the outcomes and their events are derived from it.
    applied = cut_lineage(latest.join(known, "payment_id").select(
        "payment_id", F.when(ok, F.lit("COMPLETED")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(ok, F.col("event_time")).alias("completed_time"),
        F.when(~ok, F.lit("payment failed")).alias("note"), "user_id", "event_time"))
    emitted = build_events(applied, F.when(F.col("status") == "COMPLETED", F.lit("PAYMENT_SUCCEEDED"))
                           .otherwise(F.lit("PAYMENT_FAILED")), ["payment_id", "event_time"],
                           {"payment_id": F.col("payment_id"), "status": F.col("status")},
                           time_col="event_time", user_col="user_id")
    return applied.select("payment_id", "status", "completed_time", "note"), emitted


def order_stock_moves(items: DataFrame, orders: DataFrame, change_type: str = "SALE") -> DataFrame:
    """One stock movement per order line: minus the (truncated) quantity for a sale,
    plus it for any other type; the shop comes from the line's order."""
    qty = F.floor(F.abs(F.col("quantity"))) * F.signum(F.col("quantity"))
    change = (-qty if change_type == "SALE" else qty).cast("int")
    shops = orders.select(F.col("id").alias("order_id"), F.col("shop_id"))
    return (items.join(shops, "order_id", "left")
            .select(F.col("id").alias("item_id"), "order_id", "product_id", "shop_id",
                    F.lit(change_type).alias("change_type"), change.alias("quantity_change")))


def order_child_counts(orders: DataFrame, items: DataFrame, payments: DataFrame,
                       reviews: DataFrame) -> DataFrame:
    """Per order, the number of its lines, payments and reviews (0 with none)."""
    def count_by(df, name):
        return df.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
            F.count(F.lit(1)).alias(name))
    out = orders.select(F.col("id").alias("order_id"))
    for df, name in ((items, "items"), (payments, "payments"), (reviews, "reviews")):
        out = out.join(count_by(df, name), "order_id", "left")
    return out.select("order_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
                                    for n in ("items", "payments", "reviews")])


def live_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines that are not cancelled and belong to an existing order that is not cancelled."""
    live_orders = orders.filter(F.col("status") != "CANCELLED").select(F.col("id").alias("order_id"))
    return items.filter(~F.col("is_cancelled")).join(live_orders, "order_id", "left_semi")


def product_order_lines(products: DataFrame, items: DataFrame, orders: DataFrame,
                        reviews: DataFrame) -> DataFrame:
    """Per product: its live order lines, their units, and its reviews of any status."""
    lines = live_items(items, orders).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    revs = reviews.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"))
    return (products.select(F.col("id").alias("product_id"))
            .join(lines, "product_id", "left").join(revs, "product_id", "left")
            .select("product_id", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("units", F.lit(0.0)).cast("double").alias("units"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews")))


def order_line_facts(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its order and product, values as stored.

    Lines whose order or product is unknown stay, with nulls. An order or product
    stored more than once is matched once, so lines never multiply.
    """
    order = orders.groupBy(F.col("id").alias("order_id")).agg(
        F.min(F.struct("user_id", "shop_id", F.col("status").alias("order_status"), "ordered_time")).alias("_o"))
    product = products.groupBy(F.col("id").alias("product_id")).agg(
        F.min(F.struct(F.col("name").alias("product_name"), "category")).alias("_p"))
    return (items.join(order, "order_id", "left").join(product, "product_id", "left")
            .select("id", "order_id", "product_id", "_o.user_id", "_o.shop_id", "_o.order_status",
                    "_o.ordered_time", "_p.product_name", "_p.category", "quantity", "total_amount",
                    "is_cancelled", "is_refunded"))


def order_refund_totals(payments: DataFrame) -> DataFrame:
    """Refunds per order, shop and UTC day.

    Only full refunds add to ``refunded_amount``: a partially refunded payment
    doesn't say how much of it was paid back.
    """
    full = F.col("status") == "REFUNDED"
    return (payments.filter(F.col("status").isin("REFUNDED", "PARTIALLY_REFUNDED"))
            .groupBy("order_id", "shop_id", F.to_date("event_time").alias("day"))
            .agg(F.count_if(full).alias("full_refunds"), F.count_if(~full).alias("partial_refunds"),
                 F.coalesce(F.sum(F.when(full, _exact("amount"))).cast("double"), F.lit(0.0))
                 .alias("refunded_amount")))
