"""Hourly and daily metric tables for users, shops and products, and marketplace KPIs.

Every fact (an order, a line, a payment, a review, a promotion use, a stock
movement) is projected once into a common wide row keyed by ``(entity,
bucket)``; one ``groupBy`` then computes every measure of the table, with
partial aggregation before the shuffle. A row exists only where the entity has a
fact in the bucket. Daily tables are computed from facts, not from hours,
because distinct counts and averages do not add up across hours.

Stock measures come from the stock ledger. Shop-level stock counts change only
at movements, so each movement contributes a +/- delta to its shop's counts and
a running sum over the shop's buckets gives the closing state, without pairing
every product with every bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.time import grain_unit
from tallyline.operators.distinct import count_members, member_bits
from tallyline.operators.inventory import REPLENISHING_TYPES, stock_ledger

MONEY = "decimal(24,2)"


def _money(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("decimal(24,6)"), 2).cast(MONEY)


def _bucket(col: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(col))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _live_orders(orders: DataFrame) -> Column:
    return F.col("o_status") != "CANCELLED"


def _items_with_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with their order's user, shop and status; ``live`` for lines that are
    not cancelled and belong to a live order."""
    o = orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("o_user"),
                      F.col("shop_id").alias("o_shop"), F.col("status").alias("o_status"))
    j = items.join(o, "order_id", "left")
    live = (~F.col("is_cancelled")) & F.col("o_status").isNotNull() & (F.col("o_status") != "CANCELLED")
    return j.withColumn("live", live)


def _int(col: Column) -> Column:
    return F.coalesce(col, F.lit(0)).cast("int")


def _dbl(col: Column) -> Column:
    return F.coalesce(col.cast("double"), F.lit(0.0))


# Users -------------------------------------------------------------------------------------

USER_METRIC_COLUMNS = [
    "user_id", "bucket", "orders_placed_count", "orders_cancelled_count", "total_order_amount",
    "avg_order_amount", "unique_shops_ordered_from", "total_amount_paid", "total_amount_refunded",
    "successful_payments_count", "failed_payments_count", "reviews_written_count", "avg_rating_given",
    "helpful_votes_received", "promotions_used_count", "total_discount_amount",
    "cart_abandonment_count", "total_items_purchased",
]


def user_metrics(orders: DataFrame, items: DataFrame, order_payments: DataFrame,
                 invoice_payments: DataFrame, reviews: DataFrame, usages: DataFrame,
                 grain: str = "hourly") -> DataFrame:
    """Sixteen measures per user and hour (or day) with facts."""
    unit = grain_unit(grain)
    live_order = F.col("status") != "CANCELLED"
    o = orders.select(
        F.col("user_id").alias("k"), _bucket("event_time", unit).alias("bucket"),
        F.lit(1).alias("o_n"), F.when(~live_order, 1).alias("o_cancel"),
        F.when(live_order, _money("total_amount")).alias("o_amt"),
        F.when(live_order, 1).alias("o_live"), F.when(live_order, F.col("shop_id")).alias("o_shop"))
    pays = order_payments.select("user_id", "event_time", "status", "amount").unionByName(
        invoice_payments.select("user_id", "event_time", "status", "amount"))
    p = pays.select(
        F.col("user_id").alias("k"), _bucket("event_time", unit).alias("bucket"),
        F.when(F.col("status") == "COMPLETED", _money("amount")).alias("p_paid"),
        F.when(F.col("status") == "REFUNDED", _money("amount")).alias("p_refund"),
        F.when(F.col("status") == "COMPLETED", 1).alias("p_ok"),
        F.when(F.col("status") == "FAILED", 1).alias("p_fail"))
    approved = F.col("status") == "APPROVED"
    r = reviews.select(
        F.col("user_id").alias("k"), _bucket("event_time", unit).alias("bucket"),
        F.when(approved, 1).alias("r_n"), F.when(approved, F.col("rating")).alias("r_rating"),
        F.when(approved, F.col("helpful_votes")).alias("r_helpful"))
    u = usages.select(
        F.col("user_id").alias("k"), _bucket("event_time", unit).alias("bucket"),
        F.lit(1).alias("u_n"), _money("discount_amount").alias("u_disc"))
    it = _items_with_order(items, orders).filter(F.col("o_user").isNotNull()).select(
        F.col("o_user").alias("k"), _bucket("event_time", unit).alias("bucket"),
        F.when(F.col("live"), F.col("quantity")).alias("i_qty"))
    facts = _union([o, p, r, u, it]).filter(F.col("k").isNotNull())
    agg = facts.groupBy("k", "bucket").agg(
        F.sum("o_n").alias("orders_placed_count"), F.sum("o_cancel").alias("orders_cancelled_count"),
        F.sum("o_amt").alias("_amt"), F.sum("o_live").alias("_live"),
        F.countDistinct("o_shop").alias("unique_shops_ordered_from"),
        F.sum("p_paid").alias("_paid"), F.sum("p_refund").alias("_refund"),
        F.sum("p_ok").alias("successful_payments_count"), F.sum("p_fail").alias("failed_payments_count"),
        F.sum("r_n").alias("reviews_written_count"), F.avg("r_rating").alias("avg_rating_given"),
        F.sum("r_helpful").alias("helpful_votes_received"),
        F.sum("u_n").alias("promotions_used_count"), F.sum("u_disc").alias("_disc"),
        F.sum("i_qty").alias("_qty"))
    return agg.select(
        F.col("k").alias("user_id"), "bucket",
        _int(F.col("orders_placed_count")).alias("orders_placed_count"),
        _int(F.col("orders_cancelled_count")).alias("orders_cancelled_count"),
        _dbl(F.col("_amt")).alias("total_order_amount"),
        _dbl(F.try_divide(F.col("_amt").cast("double"), F.col("_live"))).alias("avg_order_amount"),
        _int(F.col("unique_shops_ordered_from")).alias("unique_shops_ordered_from"),
        _dbl(F.col("_paid")).alias("total_amount_paid"),
        _dbl(F.col("_refund")).alias("total_amount_refunded"),
        _int(F.col("successful_payments_count")).alias("successful_payments_count"),
        _int(F.col("failed_payments_count")).alias("failed_payments_count"),
        _int(F.col("reviews_written_count")).alias("reviews_written_count"),
        F.col("avg_rating_given").cast("double").alias("avg_rating_given"),
        _int(F.col("helpful_votes_received")).alias("helpful_votes_received"),
        _int(F.col("promotions_used_count")).alias("promotions_used_count"),
        _dbl(F.col("_disc")).alias("total_discount_amount"),
        F.lit(0).cast("int").alias("cart_abandonment_count"),
        _int(F.col("_qty")).alias("total_items_purchased"))


# Stock state changes ------------------------------------------------------------------------

def _stock_state(stock: Column, threshold: Column, cost: Column):
    low = F.when((stock > 0) & (stock <= threshold), 1).otherwise(0)
    out = F.when(stock <= 0, 1).otherwise(0)
    value = F.when(stock > 0, stock * F.coalesce(cost, F.lit(0.0))).otherwise(F.lit(0.0))
    return low, out, value


def stock_state_deltas(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per movement, the change it makes to its shop's low-stock count, out-of-stock
    count and inventory value (``shop_id, event_time, d_low, d_out, d_value``)."""
    p = products.select(F.col("id").alias("product_id"), "low_stock_threshold", "cost_price")
    j = ledger.join(p, "product_id")
    lo_b, out_b, val_b = _stock_state(F.col("stock_before"), F.col("low_stock_threshold"), F.col("cost_price"))
    lo_a, out_a, val_a = _stock_state(F.col("stock_after"), F.col("low_stock_threshold"), F.col("cost_price"))
    return j.select(F.col("product_shop_id").alias("shop_id"), "event_time",
                    (lo_a - lo_b).alias("d_low"), (out_a - out_b).alias("d_out"),
                    (val_a - val_b).alias("d_value"))


def initial_stock_state(products: DataFrame) -> DataFrame:
    """Per shop, the stock counts before any movement."""
    lo, out, value = _stock_state(F.col("stock_quantity"), F.col("low_stock_threshold"), F.col("cost_price"))
    return products.groupBy("shop_id").agg(F.sum(lo).alias("i_low"), F.sum(out).alias("i_out"),
                                           F.sum(value).alias("i_value"))


# Shops -------------------------------------------------------------------------------------

SHOP_METRIC_COLUMNS = [
    "shop_id", "bucket", "orders_received_count", "orders_cancelled_count", "total_order_amount",
    "avg_order_amount", "unique_customers_count", "total_products_sold", "unique_products_sold",
    "low_stock_products_count", "out_of_stock_products_count", "gross_revenue", "net_revenue",
    "total_discounts_given", "total_refunds_amount", "reviews_received_count", "avg_rating_received",
    "one_star_reviews_count", "five_star_reviews_count", "active_promotions_count",
    "promotions_used_count", "inventory_value",
]


def shop_metrics(orders: DataFrame, items: DataFrame, order_payments: DataFrame, reviews: DataFrame,
                 promotions: DataFrame, usages: DataFrame, logs: DataFrame, products: DataFrame,
                 grain: str = "hourly", ledger: DataFrame | None = None) -> DataFrame:
    """Twenty measures per shop and hour (or day) with facts."""
    unit = grain_unit(grain)
    live = F.col("status") != "CANCELLED"
    o = orders.select(
        F.col("shop_id").alias("k"), _bucket("event_time", unit).alias("bucket"),
        F.lit(1).alias("o_n"), F.when(~live, 1).alias("o_cancel"),
        F.when(live, _money("total_amount")).alias("o_amt"), F.when(live, 1).alias("o_live"),
        F.when(live, _money("subtotal")).alias("o_gross"),
        F.when(live, F.coalesce(_money("discount_amount"), F.lit(0).cast(MONEY))).alias("o_disc"))
    it = _items_with_order(items, orders).filter(F.col("o_shop").isNotNull()).select(
        F.col("o_shop").alias("k"), _bucket("event_time", unit).alias("bucket"),
        F.when(F.col("live"), F.col("quantity")).alias("i_qty"),
        F.when(F.col("live"), F.col("product_id")).alias("i_product"))
    key = ["k", "bucket"]
    customers = count_members(member_bits(
        orders.filter(live).select(F.col("shop_id").alias("k"), _bucket("event_time", unit).alias("bucket"), "user_id"),
        key, "user_id"), key, "o_users")
    sold = count_members(member_bits(it, key, "i_product"), key, "i_products")
    p = order_payments.select(
        F.col("shop_id").alias("k"), _bucket("event_time", unit).alias("bucket"),
        F.when(F.col("status") == "REFUNDED", _money("amount")).alias("p_refund"))
    approved = F.col("status") == "APPROVED"
    r = reviews.select(
        F.col("shop_id").alias("k"), _bucket("event_time", unit).alias("bucket"),
        F.when(approved, 1).alias("r_n"), F.when(approved, F.col("rating")).alias("r_rating"),
        F.when(approved & (F.col("rating") == 1), 1).alias("r_one"),
        F.when(approved & (F.col("rating") == 5), 1).alias("r_five"))
    promo_shop = promotions.select(F.col("id").alias("promotion_id"), F.col("shop_id").alias("k"))
    u = usages.join(promo_shop, "promotion_id").select(
        "k", _bucket("event_time", unit).alias("bucket"), F.lit(1).alias("u_n"))
    if ledger is None:
        ledger = stock_ledger(products, logs)
    deltas = stock_state_deltas(products, ledger).select(
        F.col("shop_id").alias("k"), _bucket("event_time", unit).alias("bucket"),
        "d_low", "d_out", "d_value")
    m = logs.select(F.col("shop_id").alias("k"), _bucket("event_time", unit).alias("bucket"),
                    F.lit(1).alias("m_n"))
    facts = _union([o, it.drop("i_product"), p, r, u, m, customers, sold]).filter(F.col("k").isNotNull())
    agg = facts.groupBy("k", "bucket").agg(
        F.sum("o_n").alias("orders_received_count"), F.sum("o_cancel").alias("orders_cancelled_count"),
        F.sum("o_amt").alias("_amt"), F.sum("o_live").alias("_live"),
        F.sum("o_users").alias("unique_customers_count"),
        F.sum("o_gross").alias("_gross"), F.sum("o_disc").alias("_disc"),
        F.sum("i_qty").alias("_qty"), F.sum("i_products").alias("unique_products_sold"),
        F.sum("p_refund").alias("_refund"),
        F.sum("r_n").alias("reviews_received_count"), F.avg("r_rating").alias("avg_rating_received"),
        F.sum("r_one").alias("one_star_reviews_count"), F.sum("r_five").alias("five_star_reviews_count"),
        F.sum("u_n").alias("promotions_used_count"))

    # Closing stock state: initial state plus the running sum of per-bucket deltas.
    # Active promotions ride on the same running sum: an ACTIVE promotion is live in
    # bucket b exactly when trunc(valid_from) <= b <= trunc(valid_until), so it adds
    # +1 at its first bucket and -1 after its last, with no promotion-bucket pairs.
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    active = (promotions.filter((F.col("status") == "ACTIVE") & F.col("valid_from").isNotNull()
                                & F.col("valid_until").isNotNull() & (F.col("valid_from") <= F.col("valid_until")))
              .select(F.col("shop_id").alias("k"), "valid_from", "valid_until"))
    promo_deltas = (active.select("k", _bucket("valid_from", unit).alias("bucket"), F.lit(1).alias("d_promo"))
                    .unionByName(active.select("k", (_bucket("valid_until", unit) + step).alias("bucket"),
                                               F.lit(-1).alias("d_promo"))))
    per_bucket = (deltas.unionByName(promo_deltas, allowMissingColumns=True)
                  .groupBy("k", "bucket").agg(
                      F.sum("d_low").alias("_dl"), F.sum("d_out").alias("_do"), F.sum("d_value").alias("_dv"),
                      F.sum("d_promo").alias("_dp")))
    rows = agg.select("k", "bucket").join(per_bucket, ["k", "bucket"], "full")
    upto = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    init = initial_stock_state(products).withColumnRenamed("shop_id", "k")
    closing = (rows.join(init, "k", "left")
               .select("k", "bucket",
                       (F.coalesce("i_low", F.lit(0)) + F.coalesce(F.sum("_dl").over(upto), F.lit(0))).alias("_low"),
                       (F.coalesce("i_out", F.lit(0)) + F.coalesce(F.sum("_do").over(upto), F.lit(0))).alias("_out"),
                       (F.coalesce("i_value", F.lit(0.0)) + F.coalesce(F.sum("_dv").over(upto), F.lit(0.0)))
                       .alias("_value"),
                       F.coalesce(F.sum("_dp").over(upto), F.lit(0)).alias("_active")))

    j = agg.join(closing, ["k", "bucket"], "left")
    gross = F.coalesce(F.col("_gross"), F.lit(0).cast(MONEY))
    disc = F.coalesce(F.col("_disc"), F.lit(0).cast(MONEY))
    refund = F.coalesce(F.col("_refund"), F.lit(0).cast(MONEY))
    return j.select(
        F.col("k").alias("shop_id"), "bucket",
        _int(F.col("orders_received_count")).alias("orders_received_count"),
        _int(F.col("orders_cancelled_count")).alias("orders_cancelled_count"),
        _dbl(F.col("_amt")).alias("total_order_amount"),
        _dbl(F.try_divide(F.col("_amt").cast("double"), F.col("_live"))).alias("avg_order_amount"),
        _int(F.col("unique_customers_count")).alias("unique_customers_count"),
        _int(F.col("_qty")).alias("total_products_sold"),
        _int(F.col("unique_products_sold")).alias("unique_products_sold"),
        _int(F.col("_low")).alias("low_stock_products_count"),
        _int(F.col("_out")).alias("out_of_stock_products_count"),
        gross.cast("double").alias("gross_revenue"),
        (gross - disc - refund).cast("double").alias("net_revenue"),
        disc.cast("double").alias("total_discounts_given"),
        refund.cast("double").alias("total_refunds_amount"),
        _int(F.col("reviews_received_count")).alias("reviews_received_count"),
        F.col("avg_rating_received").cast("double").alias("avg_rating_received"),
        _int(F.col("one_star_reviews_count")).alias("one_star_reviews_count"),
        _int(F.col("five_star_reviews_count")).alias("five_star_reviews_count"),
        _int(F.col("_active")).alias("active_promotions_count"),
        _int(F.col("promotions_used_count")).alias("promotions_used_count"),
        _dbl(F.col("_value")).alias("inventory_value"))


# Products ----------------------------------------------------------------------------------

PRODUCT_METRIC_COLUMNS = [
    "product_id", "bucket", "units_sold", "units_refunded", "gross_sales", "net_sales",
    "current_stock_level", "stock_replenishment_count", "time_out_of_stock_minutes",
    "avg_selling_price", "min_selling_price", "max_selling_price", "reviews_count", "avg_rating",
    "one_star_reviews_count", "five_star_reviews_count", "times_discounted", "total_discount_amount",
    "cart_additions_count", "cart_removals_count", "page_views",
]


def hourly_outages(ledger: DataFrame) -> DataFrame:
    """Per product and hour with movements: the first, the last with the level it leaves,
    the microseconds out of stock in between and the number of replenishments.

    Longer spans follow from these summaries: only the time from one hour's last
    movement to the next hour's first is missing, and its level is known. So no task
    puts more than an hour of a product's movements in order.
    """
    in_hour = Window.partitionBy("product_id", "hour").orderBy("event_time", "id")
    until = F.coalesce(F.lead("event_time").over(in_hour), F.col("event_time"))
    moves = (ledger.withColumn("hour", _bucket("event_time", "hour"))
             .withColumn("_out_us", F.when(F.col("stock_after") <= 0, F.unix_micros(until) - F.unix_micros("event_time"))
                         .otherwise(0)))
    return moves.groupBy("product_id", "hour").agg(
        F.min("event_time").alias("first_move"), F.max(F.struct("event_time", "id", "stock_after")).alias("last_move"),
        F.sum("_out_us").alias("out_us"), F.count_if(F.col("change_type").isin(REPLENISHING_TYPES)).alias("replenished"))


def product_metrics(items: DataFrame, orders: DataFrame, logs: DataFrame, products: DataFrame,
                    reviews: DataFrame, grain: str = "hourly",
                    ledger: DataFrame | None = None) -> DataFrame:
    """Nineteen measures per product and hour (or day) with facts.

    Out-of-stock time within a bucket is the sum of the segments between
    movements during which the level is at or below 0: the head segment from the
    bucket start at the level carried from earlier buckets, and one segment per
    movement up to the next movement or the bucket end. Movements are summed up by
    the hour first (see :func:`hourly_outages`), also for days.
    """
    unit = grain_unit(grain)
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    itm = _items_with_order(items, orders)
    live = F.col("live")
    i = itm.select(
        F.col("product_id").alias("k"), _bucket("event_time", unit).alias("bucket"),
        F.when(live, F.col("quantity")).alias("i_units"),
        F.when(live & F.col("is_refunded"), F.col("quantity")).alias("i_refunded"),
        F.when(live, _money("subtotal")).alias("i_gross"),
        F.when(live & ~F.col("is_refunded"), _money("total_amount")).alias("i_net"),
        F.when(live, F.col("unit_price")).alias("i_price"),
        F.when(live & (F.col("discount_amount") > 0), 1).alias("i_disc_n"),
        F.when(live & (F.col("discount_amount") > 0), _money("discount_amount")).alias("i_disc"))
    approved = F.col("status") == "APPROVED"
    r = reviews.filter(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("k"), _bucket("event_time", unit).alias("bucket"),
        F.when(approved, 1).alias("r_n"), F.when(approved, F.col("rating")).alias("r_rating"),
        F.when(approved & (F.col("rating") == 1), 1).alias("r_one"),
        F.when(approved & (F.col("rating") == 5), 1).alias("r_five"))

    if ledger is None:
        ledger = stock_ledger(products, logs)
    hours = hourly_outages(ledger).withColumn("bucket", _bucket("hour", unit))
    in_bucket = Window.partitionBy("product_id", "bucket").orderBy("hour")
    until = F.coalesce(F.lead("first_move").over(in_bucket), F.col("bucket") + step)
    rest_us = F.when(F.col("last_move.stock_after") <= 0,
                     F.unix_micros(until) - F.unix_micros("last_move.event_time")).otherwise(0)
    m = hours.select(
        F.col("product_id").alias("k"), "bucket", F.col("replenished").alias("m_repl"),
        (F.col("out_us") + rest_us).alias("m_out_us"), F.col("first_move").alias("m_time"), F.col("last_move").alias("m_ord"))

    known = products.select(F.col("id").alias("k"), F.col("stock_quantity").alias("_start"))
    facts = _union([i, r, m]).join(known.select("k"), "k", "left_semi")
    agg = facts.groupBy("k", "bucket").agg(
        F.sum("i_units").alias("_units"), F.sum("i_refunded").alias("_refunded"),
        F.sum("i_gross").alias("_gross"), F.sum("i_net").alias("_net"),
        F.min("i_price").alias("_minp"), F.max("i_price").alias("_maxp"),
        F.sum("i_disc_n").alias("times_discounted"), F.sum("i_disc").alias("_disc"),
        F.sum("r_n").alias("reviews_count"), F.avg("r_rating").alias("avg_rating"),
        F.sum("r_one").alias("one_star_reviews_count"), F.sum("r_five").alias("five_star_reviews_count"),
        F.sum("m_repl").alias("stock_replenishment_count"), F.sum("m_out_us").alias("_moves_out_us"),
        F.min("m_time").alias("_first_move"), F.max("m_ord").alias("_last_move"))
    before = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    j = agg.join(known, "k")
    carried = F.coalesce(F.last(F.col("_last_move.stock_after"), ignorenulls=True).over(before),
                         F.col("_start").cast("bigint"))
    j = j.withColumn("_carried", carried)
    closing = F.coalesce(F.col("_last_move.stock_after"), F.col("_carried"))
    head_end = F.coalesce(F.col("_first_move"), F.col("bucket") + step)
    head_us = F.when(F.col("_carried") <= 0, F.unix_micros(head_end) - F.unix_micros("bucket")).otherwise(0)
    out_minutes = F.floor((head_us + F.coalesce(F.col("_moves_out_us"), F.lit(0))) / F.lit(60_000_000))
    units = F.coalesce(F.col("_units"), F.lit(0.0))
    gross = F.coalesce(F.col("_gross"), F.lit(0).cast(MONEY))
    return j.select(
        F.col("k").alias("product_id"), "bucket",
        _int(units).alias("units_sold"), _int(F.col("_refunded")).alias("units_refunded"),
        gross.cast("double").alias("gross_sales"), _dbl(F.col("_net")).alias("net_sales"),
        closing.cast("int").alias("current_stock_level"),
        _int(F.col("stock_replenishment_count")).alias("stock_replenishment_count"),
        out_minutes.cast("int").alias("time_out_of_stock_minutes"),
        _dbl(F.try_divide(gross.cast("double"), units)).alias("avg_selling_price"),
        _dbl(F.col("_minp")).alias("min_selling_price"), _dbl(F.col("_maxp")).alias("max_selling_price"),
        _int(F.col("reviews_count")).alias("reviews_count"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
        _int(F.col("one_star_reviews_count")).alias("one_star_reviews_count"),
        _int(F.col("five_star_reviews_count")).alias("five_star_reviews_count"),
        _int(F.col("times_discounted")).alias("times_discounted"),
        _dbl(F.col("_disc")).alias("total_discount_amount"),
        F.lit(0).cast("int").alias("cart_additions_count"),
        F.lit(0).cast("int").alias("cart_removals_count"),
        F.lit(0).cast("int").alias("page_views"))


# Marketplace KPIs -----------------------------------------------------------------------------

def business_kpis_daily(orders: DataFrame, order_payments: DataFrame, invoice_payments: DataFrame,
                        logs: DataFrame, products: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Per order date: payment success rate, new customers and inventory turnover.

    Closing inventory value per day is the opening value of every product plus
    the running sum of per-day value changes from the ledger (changes before the
    first order day fold into it), so it is never recomputed per product and day.
    """
    spark = orders.sparkSession
    bounds = orders.agg(F.min(F.to_date("ordered_time")).alias("lo"),
                        F.max(F.to_date("ordered_time")).alias("hi")).first()
    exact_cost = F.coalesce(F.col("cost_price").cast("decimal(20,4)"), F.lit(0).cast("decimal(20,4)"))
    opening = products.agg(F.sum(F.greatest(F.col("stock_quantity"), F.lit(0)) * exact_cost).alias("v")).first().v
    if bounds is None or bounds.lo is None:
        return spark.createDataFrame([], "day date, payment_success_rate double, new_customers bigint, "
                                         "inventory_turnover double")
    lo = F.lit(str(bounds.lo)).cast("date")
    hi = F.lit(str(bounds.hi)).cast("date")
    spine = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))

    pays = (order_payments.select("initiated_time", "status")
            .unionByName(invoice_payments.select("initiated_time", "status")))
    rate = pays.groupBy(F.to_date("initiated_time").alias("day")).agg(
        F.count_if(F.col("status") == "COMPLETED").alias("_ok"),
        F.count_if(F.col("status") == "FAILED").alias("_fail"))
    first_orders = (orders.groupBy("user_id").agg(F.min("ordered_time").alias("_first"))
                    .groupBy(F.to_date("_first").alias("day"))
                    .agg(F.count(F.lit(1)).alias("new_customers")))

    cost = products.select(F.col("id").alias("product_id"),
                           exact_cost.alias("_cost"))
    sold = (logs.filter(F.col("change_type") == "SALE").join(cost, "product_id", "left")
            .groupBy(F.to_date("event_time").alias("day"))
            .agg(F.sum(F.abs(F.col("quantity_change")) * F.col("_cost")).cast("double")
                 .alias("_cogs")))
    if ledger is None:
        ledger = stock_ledger(products, logs)
    dv = (ledger.join(cost, "product_id")
          .select(F.greatest(F.to_date("event_time"), lo).alias("day"),
                  ((F.greatest(F.col("stock_after"), F.lit(0))
                    - F.greatest(F.col("stock_before"), F.lit(0))) * F.col("_cost")).alias("_dv"))
          .groupBy("day").agg(F.sum("_dv").alias("_dv")))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = (spine.join(dv, "day", "left")
            .withColumn("_value", F.lit(opening or 0).cast("decimal(38,4)")  # sold-out stock is worth exactly 0
                        + F.coalesce(F.sum("_dv").over(upto), F.lit(0).cast("decimal(38,4)"))))
    out = days.join(rate, "day", "left").join(first_orders, "day", "left").join(sold, "day", "left")
    ok, fail = F.coalesce("_ok", F.lit(0)), F.coalesce("_fail", F.lit(0))
    return out.select(
        "day",
        F.when(ok + fail > 0, ok / (ok + fail)).cast("double").alias("payment_success_rate"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        F.when(F.col("_value") != 0, F.coalesce(F.col("_cogs"), F.lit(0.0)) / F.col("_value").cast("double"))
        .cast("double").alias("inventory_turnover"))


def metrics_between(stored: DataFrame, key: str, entity_id, start=None, end=None) -> DataFrame:
    """One entity's rows of a metric table, with buckets inside the inclusive bounds.

    ``stored`` may have the partition column ``bucket_date``; the bounds then also
    choose the folders that are read.
    """
    df = stored.filter(F.col(key) == F.lit(entity_id))
    dated = "bucket_date" in stored.columns
    if start is not None:
        first = F.lit(str(start)).cast("timestamp")
        df = df.filter((F.col("bucket") >= first) & (F.col("bucket_date") >= F.to_date(first) if dated else F.lit(True)))
    if end is not None:
        last = F.lit(str(end)).cast("timestamp")
        df = df.filter((F.col("bucket") <= last) & (F.col("bucket_date") <= F.to_date(last) if dated else F.lit(True)))
    return df.drop("bucket_date")
