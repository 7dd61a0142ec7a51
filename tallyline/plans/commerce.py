"""Commerce jobs: orders, stock, promotions and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import inventory, orders, promotions, reviews
from tallyline.operators.builders import build_events
from tallyline.plans.common import clean_event_log, table
from tallyline.session import cut_lineage, work_dir
from tallyline.sources.sinks import append_partitioned, write_partitioned
from tallyline.sources.tables import scan_table

#: Instant of the shipped promotion-validity report.
PROMOTION_INSTANT = "2025-03-01 00:00:00"


def order_item_amounts(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_item_amounts(table(spark, root, "shop_order_items"))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_totals(table(spark, root, "shop_orders"), table(spark, root, "shop_order_items"))


def order_total_paid(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_total_paid(table(spark, root, "shop_orders"),
                                   table(spark, root, "shop_order_payments"))


def apply_order_status(spark: SparkSession, root: str) -> DataFrame:
    changes = clean_event_log(spark, root, list(orders.ORDER_CHANGE_STATUS))
    return orders.apply_order_status(table(spark, root, "shop_orders"), changes)


def apply_payment_outcomes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply gateway outcomes to order payments and land one event per applied outcome."""
    outcomes = clean_event_log(spark, root, ["PAYMENT_SUCCEEDED", "PAYMENT_FAILED"])
    applied, emitted = orders.apply_payment_outcomes(table(spark, root, "shop_order_payments"), outcomes)
    append_partitioned(emitted, f"{work_dir(spark, 'apply_payment_outcomes', out_dir)}/payment_events",
                       key="event_id")
    return applied


def order_stock_moves(spark: SparkSession, root: str, change_type: str = "SALE") -> DataFrame:
    return orders.order_stock_moves(table(spark, root, "shop_order_items"),
                                    table(spark, root, "shop_orders"), change_type)


def order_child_counts(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_child_counts(table(spark, root, "shop_orders"), table(spark, root, "shop_order_items"),
                                     table(spark, root, "shop_order_payments"),
                                     table(spark, root, "shop_reviews"))


def product_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return orders.product_order_lines(table(spark, root, "shop_products"),
                                      table(spark, root, "shop_order_items"),
                                      table(spark, root, "shop_orders"), table(spark, root, "shop_reviews"))


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    ledger = inventory.stock_ledger(table(spark, root, "shop_products"),
                                    table(spark, root, "shop_inventory_logs"))
    return ledger.select("id", "product_id", "stock_before", "stock_after", "status")


def ledger_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return inventory.ledger_mismatches(inventory.stock_ledger(
        table(spark, root, "shop_products"), table(spark, root, "shop_inventory_logs")))


def stock_alerts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for products that run low, run out or recover; one event each is landed."""
    products = table(spark, root, "shop_products")
    ledger = inventory.stock_ledger(products, table(spark, root, "shop_inventory_logs"))
    alerts = cut_lineage(inventory.stock_alerts(ledger, products))
    events = build_events(alerts, F.col("event_type"), ["id"],
                          {"product_id": F.col("product_id"), "shop_id": F.col("shop_id")})
    write_partitioned(events.withColumn("event_date", F.to_date("event_time")),
                      f"{work_dir(spark, 'stock_alerts', out_dir)}/alert_events", "event_date")
    return alerts


def order_line_facts(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_line_facts(table(spark, root, "shop_order_items"), table(spark, root, "shop_orders"),
                                   table(spark, root, "shop_products"))


def order_refund_totals(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_refund_totals(table(spark, root, "shop_order_payments"))


def _busiest(df: DataFrame, key: str):
    row = inventory.most_frequent(df, key).first()
    return None if row is None else row[key]


def product_stock_history(spark: SparkSession, root: str, product_id=None, start=None, end=None) -> DataFrame:
    """One product's movements; without an id, the product with the most movements."""
    logs = table(spark, root, "shop_inventory_logs")
    if product_id is None:
        product_id = _busiest(logs, "product_id")
    return inventory.product_stock_history(logs, product_id, start, end)


def shop_stock_history(spark: SparkSession, root: str, shop_id=None, start=None, end=None) -> DataFrame:
    """One shop's movements; without an id, the shop with the most movements."""
    logs = table(spark, root, "shop_inventory_logs")
    if shop_id is None:
        shop_id = _busiest(logs, "shop_id")
    return inventory.shop_stock_history(logs, shop_id, start, end)


def inventory_cost_analysis(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_cost_analysis(table(spark, root, "shop_inventory_logs"))


def inventory_movement_analysis(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_movement_analysis(table(spark, root, "shop_inventory_logs"))


def valid_promotions(spark: SparkSession, root: str, as_of=PROMOTION_INSTANT) -> DataFrame:
    return promotions.valid_promotions(table(spark, root, "shop_promotions"), as_of)


def promotion_products(spark: SparkSession, root: str) -> DataFrame:
    return promotions.promotion_products(table(spark, root, "shop_promotions"),
                                         table(spark, root, "shop_products"))


def promotion_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return promotions.promotion_eligibility(table(spark, root, "shop_promotions"),
                                            table(spark, root, "shop_promotion_usages"))


def redeem_promotions(spark: SparkSession, root: str) -> DataFrame:
    return promotions.redeem_promotions(table(spark, root, "shop_promotions"),
                                        table(spark, root, "shop_promotion_usages"))


def promotion_usage_stats(spark: SparkSession, root: str) -> DataFrame:
    return promotions.promotion_usage_stats(table(spark, root, "shop_promotions"),
                                            table(spark, root, "shop_promotion_usages"))


def product_average_rating(spark: SparkSession, root: str) -> DataFrame:
    return reviews.product_average_rating(table(spark, root, "shop_products"),
                                          table(spark, root, "shop_reviews"))


def review_helpfulness(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_helpfulness(table(spark, root, "shop_reviews"))


def apply_review_status(spark: SparkSession, root: str) -> DataFrame:
    changes = clean_event_log(spark, root, ["REVIEW_STATUS_CHANGED"])
    return reviews.apply_review_status(table(spark, root, "shop_reviews"), changes)


def review_vote_tally(spark: SparkSession, root: str) -> DataFrame:
    """Each review's counters with the votes that were not counted yet."""
    return reviews.review_vote_tally(table(spark, root, "shop_reviews"), table(spark, root, "shop_review_votes"))


def helpful_new_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of the latest month that readers found helpful, to be shown first."""
    written = table(spark, root, "shop_reviews")
    bounds = written.agg(F.date_trunc("month", F.max("event_time")).alias("lo"), F.max("event_time").alias("hi"))
    votes = scan_table(spark, root, "shop_review_votes", start=bounds.first().lo)
    return reviews.helpful_new_reviews(written, votes, bounds)
