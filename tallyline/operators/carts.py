"""Browsing and carts: what lies in carts, the way from view to purchase, checkout, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.math import cents
from tallyline.operators.ranking import range_row_number


def open_carts(interactions: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """What users put in their carts before ``as_of`` and neither took out nor ordered.

    ``user_id, product_id, added_time, shop_id, price``; the last two are null for
    unknown products.
    """
    until = F.lit(str(as_of)).cast("timestamp")
    latest = (interactions.filter(F.col("kind").isin("CART_ADDED", "CART_REMOVED") & F.col("user_id").isNotNull()
                                  & (F.col("event_time") < until))
              .groupBy("user_id", "product_id").agg(F.max(F.struct("event_time", "id", "kind")).alias("_last"))
              .filter(F.col("_last.kind") == "CART_ADDED")
              .select("user_id", "product_id", F.col("_last.event_time").alias("added_time")))
    bought = (orders.filter(F.col("ordered_time") < until).select(F.col("id").alias("order_id"), "user_id", "ordered_time")
              .join(items.select("order_id", "product_id"), "order_id")
              .groupBy("user_id", "product_id").agg(F.max("ordered_time").alias("_ordered")))
    offered = products.select(F.col("id").alias("product_id"), "shop_id", F.coalesce("sale_price", "price").alias("price"))
    return (latest.join(bought, ["user_id", "product_id"], "left")
            .filter(F.col("_ordered").isNull() | (F.col("_ordered") < F.col("added_time")))
            .join(offered, "product_id", "left").select("user_id", "product_id", "added_time", "shop_id", "price"))


def checkout(cart: DataFrame, methods: DataFrame, last_order_id: int) -> DataFrame:
    """Order lines for what users check out: one order for each user and shop, with its total and payment method.

    ``cart`` has ``user_id, product_id, shop_id, price, ordered_time``; rows without a
    shop are left behind. Orders are numbered on from ``last_order_id``. An order is
    paid with the user's default method and waits if there is none.
    """
    bought = cart.filter(F.col("shop_id").isNotNull())
    order = ["user_id", "shop_id", "ordered_time"]
    orders = range_row_number(bought.groupBy(*order).agg(F.sum(cents("price")).cast("double").alias("order_total")), order, out="_n")
    chosen = (methods.filter((F.col("status") == "ACTIVE") & F.col("is_default"))
              .groupBy("user_id").agg(F.max(F.struct("created_time", "id")).getField("id").alias("payment_method_id")))
    placed = (orders.join(chosen, "user_id", "left")
              .withColumn("status", F.when(F.col("payment_method_id").isNull(), "PENDING").otherwise("PROCESSING")))
    return (bought.join(placed, order)
            .select((F.col("_n") + last_order_id).alias("order_id"), "user_id", "shop_id", "product_id",
                    F.col("price").alias("unit_price"), "order_total", "payment_method_id", "status", "ordered_time"))


def product_funnel(interactions: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame, hours: int = 24) -> DataFrame:
    """Per product and UTC day: views, cart changes, viewers, and viewers who ordered within ``hours`` of a view.

    Each view is followed by the user's next order of the product. Both lie in one
    ordered list for the user and product, so no view is paired with several orders.
    """
    known = interactions.join(products.select(F.col("id").alias("product_id")).distinct(), "product_id", "left_semi")
    day = F.to_date("event_time").alias("day")
    counts = known.groupBy("product_id", day).agg(
        F.count_if(F.col("kind") == "PAGE_VIEW").alias("page_views"),
        F.count_if(F.col("kind") == "CART_ADDED").alias("cart_additions_count"),
        F.count_if(F.col("kind") == "CART_REMOVED").alias("cart_removals_count"))
    views = (known.filter((F.col("kind") == "PAGE_VIEW") & F.col("user_id").isNotNull())
             .select("product_id", "user_id", "event_time", F.lit(None).cast("timestamp").alias("_order")).distinct())
    bought = (orders.filter(F.col("status") != "CANCELLED").select(F.col("id").alias("order_id"), "user_id", "ordered_time")
              .join(items.filter(~F.col("is_cancelled")).select("order_id", "product_id"), "order_id")
              .select("product_id", "user_id", F.col("ordered_time").alias("event_time"), F.col("ordered_time").alias("_order")).distinct())
    ahead = (Window.partitionBy("product_id", "user_id").orderBy(F.desc("event_time"), F.col("_order").desc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, 0))
    soon = F.col("_next") < F.col("event_time") + F.make_dt_interval(hours=F.lit(hours))
    people = (views.unionByName(bought).withColumn("_next", F.min("_order").over(ahead)).filter(F.col("_order").isNull())
              .groupBy("product_id", day, "user_id").agg(F.max(F.coalesce(soon, F.lit(False))).alias("_bought"))
              .groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("viewers"), F.count_if("_bought").alias("buyers")))
    none = F.lit(0).cast("bigint")
    return (counts.join(people, ["product_id", "day"], "left")
            .withColumns({"viewers": F.coalesce("viewers", none), "buyers": F.coalesce("buyers", none)})
            .withColumn("conversion", F.try_divide("buyers", "viewers"))
            .select("product_id", "day", "page_views", "cart_additions_count", "cart_removals_count", "viewers", "buyers", "conversion"))


def products_bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with how much more often than by chance they meet."""
    live = orders.filter(F.col("status") != "CANCELLED").select(F.col("id").alias("order_id"))
    baskets = (items.filter(~F.col("is_cancelled")).select("order_id", "product_id")
               .join(live, "order_id", "left_semi").distinct())
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    a, b = (baskets.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    for side in "ab":
        pairs = pairs.join(sizes.withColumnsRenamed({"product_id": f"product_{side}", "n": f"orders_{side}"}), f"product_{side}")
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
