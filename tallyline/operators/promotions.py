"""Promotions: validity, product applicability, limits, redemption replay and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.math import money_sum
from tallyline.operators.ranking import bucketed_row_number, bucketed_running_sum
from tallyline.session import cut_lineage


def _unlimited(col: str) -> F.Column:
    """A limit of NULL or 0 means unlimited."""
    return F.coalesce(F.col(col), F.lit(0)) == 0


def valid_promotions(promotions: DataFrame, as_of) -> DataFrame:
    """ACTIVE promotions inside their validity period and under their total limit."""
    ts = F.lit(str(as_of)).cast("timestamp")
    ok = ((F.col("status") == "ACTIVE") & (F.col("valid_from") <= ts) & (ts <= F.col("valid_until"))
          & (_unlimited("usage_limit_total") | (F.col("current_usage_count") < F.col("usage_limit_total"))))
    return promotions.filter(ok).select(F.col("id").alias("promotion_id"), "shop_id")


def promotion_products(promotions: DataFrame, products: DataFrame) -> DataFrame:
    """Products of its shop each promotion applies to.

    Whole-shop modes join on the shop; list modes explode the list and join on
    ``(shop, product)`` or ``(shop, category)``, so no shop-wide pairing is
    produced only to be filtered away. A NULL or empty list matches nothing.
    Repeats are dropped from the lists and the inputs, which are far smaller than
    the result, so the result needs no further shuffle.
    """
    p = products.select(F.col("id").alias("product_id"), "shop_id", "category").distinct()
    promo = promotions.select(F.col("id").alias("promotion_id"), "shop_id", "applicability",
                              "applicable_product_ids", "applicable_categories")
    whole = (promo.filter(F.col("applicability").isin("ALL_PRODUCTS", "MINIMUM_ORDER"))
             .select("promotion_id", "shop_id").distinct()
             .join(p, "shop_id").select("promotion_id", "product_id"))
    by_id = (promo.filter(F.col("applicability") == "SPECIFIC_PRODUCTS")
             .select("promotion_id", "shop_id", F.explode("applicable_product_ids").alias("product_id")).distinct()
             .join(p, ["shop_id", "product_id"]).select("promotion_id", "product_id"))
    by_category = (promo.filter(F.col("applicability") == "SPECIFIC_CATEGORIES")
                   .select("promotion_id", "shop_id", F.explode("applicable_categories").alias("category")).distinct()
                   .join(p, ["shop_id", "category"]).select("promotion_id", "product_id"))
    return whole.unionByName(by_id).unionByName(by_category)


def promotion_eligibility(promotions: DataFrame, usages: DataFrame) -> DataFrame:
    """Per recorded use: earlier uses of the same promotion by the same user, and
    whether the use was within the per-user limit (unknown promotions are not)."""
    ranked = bucketed_row_number(usages, ["created_time", "id"], F.date_trunc("hour", "created_time"),
                                 partition_cols=["promotion_id", "user_id"], out="_n")
    limits = promotions.select(F.col("id").alias("promotion_id"), "usage_limit_per_user",
                               F.lit(True).alias("_known"))
    j = ranked.join(limits, "promotion_id", "left")
    prior = (F.col("_n") - 1).cast("bigint")
    eligible = (F.coalesce(F.col("_known"), F.lit(False))
                & (_unlimited("usage_limit_per_user") | (prior < F.col("usage_limit_per_user"))))
    return j.select(F.col("id").alias("usage_id"), prior.alias("prior"), eligible.alias("eligible"))


def redeem_promotions(promotions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Replay use attempts per promotion in ``(created_time, id)`` order.

    An attempt is accepted when its promotion is ACTIVE and valid at the
    attempt's time, the user's accepted attempts are below the per-user limit and
    the promotion's count is below the total limit (NULL or 0: unlimited).
    Rejected attempts use up nothing. Ranking the valid attempts per user, then
    ranking the survivors per promotion, equals the sequential replay, because
    once the total limit stops an attempt it stops every later one. Both ranks
    and the running count are built per hour and offset, so a promotion taking
    most uses never lands in a single task.
    """
    promo = promotions.select(
        F.col("id").alias("promotion_id"), F.col("status").alias("_status"), "valid_from",
        "valid_until", "usage_limit_per_user", "usage_limit_total", "current_usage_count",
        F.lit(True).alias("_known"))
    a = attempts.join(promo, "promotion_id", "left")
    valid = (F.coalesce(F.col("_known"), F.lit(False)) & (F.col("_status") == "ACTIVE")
             & (F.col("valid_from") <= F.col("created_time"))
             & (F.col("created_time") <= F.col("valid_until")))
    a = cut_lineage(a.withColumn("_valid", F.coalesce(valid, F.lit(False))))
    hour = F.date_trunc("hour", "created_time")

    candidates = a.filter("_valid")
    per_user = bucketed_row_number(candidates, ["created_time", "id"], hour,
                                   partition_cols=["promotion_id", "user_id"], out="_user_rank")
    within_user = per_user.filter(_unlimited("usage_limit_per_user")
                                  | (F.col("_user_rank") <= F.col("usage_limit_per_user")))
    per_promo = bucketed_row_number(within_user, ["created_time", "id"], hour,
                                    partition_cols=["promotion_id"], out="_promo_rank")
    accepted = per_promo.filter(
        _unlimited("usage_limit_total")
        | (F.col("current_usage_count") + F.col("_promo_rank") <= F.col("usage_limit_total"))
    ).select("id", F.lit(True).alias("accepted"))

    marked = cut_lineage(a.join(accepted, "id", "left").withColumn(
        "accepted", F.coalesce(F.col("accepted"), F.lit(False))))
    counted = bucketed_running_sum(marked, F.col("accepted").cast("bigint"), ["created_time", "id"],
                                   hour, ["promotion_id"], out="_accepted_so_far")
    return counted.select(
        F.col("id").alias("usage_id"), "promotion_id", "accepted",
        F.when(F.col("_known"), F.col("current_usage_count") + F.col("_accepted_so_far"))
        .cast("bigint").alias("final_count"))


def promotion_usage_stats(promotions: DataFrame, usages: DataFrame, start=None, end=None) -> DataFrame:
    """Per promotion: uses, total and average discount (0 with none), distinct users."""
    u = usages
    if start is not None:
        u = u.filter(F.col("created_time") >= F.lit(str(start)).cast("timestamp"))
    if end is not None:
        u = u.filter(F.col("created_time") <= F.lit(str(end)).cast("timestamp"))
    agg = u.groupBy("promotion_id").agg(
        F.count(F.lit(1)).alias("uses"), money_sum("discount_amount").alias("total_discount"),
        F.countDistinct("user_id").alias("users"))
    return (promotions.select(F.col("id").alias("promotion_id")).join(agg, "promotion_id", "left")
            .select("promotion_id", F.coalesce("uses", F.lit(0)).cast("bigint").alias("uses"),
                    F.coalesce("total_discount", F.lit(0.0)).alias("total_discount"),
                    F.coalesce(F.try_divide("total_discount", "uses"), F.lit(0.0)).alias("average_discount"),
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))
