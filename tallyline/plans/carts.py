"""Jobs over page views, carts and what came of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import builders, carts, ingest
from tallyline.operators import orders as order_rules
from tallyline.plans.common import AS_OF, table
from tallyline.session import cut_lineage, work_dir
from tallyline.sources.sinks import append_partitioned, read_if_written

LINE_SCHEMA = ("order_id BIGINT, user_id BIGINT, shop_id BIGINT, product_id BIGINT, unit_price DOUBLE, order_total DOUBLE, "
               "payment_method_id BIGINT, status STRING, ordered_time TIMESTAMP")


def open_carts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """What users put in their carts and neither took out nor ordered."""
    return carts.open_carts(*[table(spark, root, n) for n in ("interactions", "shop_orders", "shop_order_items", "shop_products")],
                            as_of)


def product_funnel_daily(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Per product and day, how many of the people who looked went on to buy."""
    return carts.product_funnel(*[table(spark, root, n) for n in ("interactions", "shop_products", "shop_orders", "shop_order_items")],
                                hours)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than by chance."""
    return carts.products_bought_together(table(spark, root, "shop_orders"), table(spark, root, "shop_order_items"))


def checkout(spark: SparkSession, root: str, requests: DataFrame, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Check out the carts of the users in ``requests`` (``user_id, ordered_time``), as they are at ``as_of``.

    Writes orders, lines, payments, stock movements and events. A request whose
    orders are already in ``out_dir`` keeps them and writes nothing again. The
    order lines of all requests are returned.
    """
    path = work_dir(spark, "checkout", out_dir)
    columns = [part.split()[0] for part in LINE_SCHEMA.split(", ")]
    orders = table(spark, root, "shop_orders")
    last = orders.agg(F.max("id")).first()[0] or 0
    asked, done = requests.distinct(), read_if_written(spark, f"{path}/order_lines", LINE_SCHEMA)
    if done is not None:
        asked = asked.join(done.select("user_id", "ordered_time"), ["user_id", "ordered_time"], "left_anti")
        last = max(last, done.agg(F.max("order_id")).first()[0] or 0)
    cart = open_carts(spark, root, as_of).join(asked, "user_id")
    lines = cut_lineage(carts.checkout(cart, table(spark, root, "user_payment_methods"), last).select(columns))

    placed = lines.select(F.col("order_id").alias("id"), "user_id", "shop_id", F.col("order_total").alias("total_amount"),
                          "payment_method_id", "status", "ordered_time").distinct()
    sold, _ = ingest.attach_children(placed, lines.select("order_id", "product_id", "unit_price"), "id", "order_id", ["shop_id", "ordered_time"])
    sold = sold.withColumns({"id": F.xxhash64("order_id", "product_id"), "quantity": F.lit(1.0)})
    moves = order_rules.order_stock_moves(sold.drop("shop_id"), placed)
    paid = (placed.filter(F.col("payment_method_id").isNotNull())
            .select(F.col("id").alias("order_id"), "user_id", "shop_id", "payment_method_id", F.col("total_amount").alias("amount"),
                    F.lit("PENDING").alias("status"), F.col("ordered_time").alias("initiated_time")))
    for name, rows, key in (("orders", placed, "id"), ("order_items", sold, "id"), ("order_payments", paid, "order_id"),
                            ("inventory_logs", moves.join(placed.select(F.col("id").alias("order_id"), "ordered_time"), "order_id"), "item_id")):
        day = "initiated_time" if name == "order_payments" else "ordered_time"
        append_partitioned(rows, f"{path}/{name}", "order_date", day, key=key)
    append_partitioned(builders.order_placed_events(placed).drop("order_id"), f"{path}/events", key="event_id")
    # The lines are written last: once they are there, everything else of their request is too.
    append_partitioned(lines, f"{path}/order_lines", "order_date", "ordered_time")
    return spark.read.schema(LINE_SCHEMA).parquet(f"{path}/order_lines").select(columns)
