"""Stock: the ledger of every movement, its checks, histories and analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.ranking import bucketed_row_number, bucketed_running_sum
from tallyline.sources.tables import time_filter

REPLENISHING_TYPES = ["PURCHASE", "TRANSFER_IN"]


def stock_ledger(products: DataFrame, logs: DataFrame) -> DataFrame:
    """Stock before and after each movement, in ``(event_time, id)`` order per product.

    Each product starts at ``stock_quantity`` with its stored status; recorded
    before/after quantities are ignored and stock may go negative. The status
    left by a movement is OUT_OF_STOCK at or below 0; otherwise ACTIVE when the
    product started OUT_OF_STOCK or has been at or below 0 before; otherwise the
    starting status. Running sums are built per product and hour, then offset.
    """
    start = products.select(F.col("id").alias("product_id"), F.col("stock_quantity").alias("_start"),
                            F.col("status").alias("_start_status"),
                            F.col("shop_id").alias("product_shop_id"))
    moves = logs.join(start, "product_id")
    run = bucketed_running_sum(moves, F.col("quantity_change").cast("bigint"), ["event_time", "id"],
                               F.date_trunc("hour", "event_time"), ["product_id"], out="_run", min_out="_low")
    after = (F.col("_start") + F.col("_run")).cast("bigint")
    lowest = F.col("_start") + F.col("_low")
    status = (F.when(after <= 0, F.lit("OUT_OF_STOCK"))
              .when((F.col("_start_status") == "OUT_OF_STOCK") | (lowest <= 0), F.lit("ACTIVE"))
              .otherwise(F.col("_start_status")))
    return run.select(
        "id", "product_id", "shop_id", "product_shop_id", "event_time", "change_type",
        "quantity_before", "quantity_change", "quantity_after",
        (after - F.col("quantity_change")).cast("bigint").alias("stock_before"),
        after.alias("stock_after"), status.alias("status"))


def ledger_mismatches(ledger: DataFrame) -> DataFrame:
    """Movements whose recorded quantities disagree with the recomputed ledger."""
    bad = ((F.col("quantity_before") != F.col("stock_before"))
           | (F.col("quantity_after") != F.col("stock_after")))
    return ledger.filter(bad).select("id", "quantity_before", "stock_before", "quantity_after",
                                     "stock_after")


def stock_history(logs: DataFrame, key: str, value, start=None, end=None) -> DataFrame:
    """One product's or shop's movements, newest first by ``(event_time, id)``."""
    kept = logs.filter(F.col(key) == F.lit(value))
    cond = time_filter(F.col("event_time"), start, end)
    if cond is not None:
        kept = kept.filter(cond)
    ranked = bucketed_row_number(kept, ["event_time", "id"], F.date_trunc("hour", "event_time"),
                                 descending=True)
    return ranked.select("rank", "id", "product_id", "shop_id", "change_type", "quantity_change",
                         "event_time")


def product_stock_history(logs: DataFrame, product_id, start=None, end=None) -> DataFrame:
    return stock_history(logs, "product_id", product_id, start, end)


def shop_stock_history(logs: DataFrame, shop_id, start=None, end=None) -> DataFrame:
    return stock_history(logs, "shop_id", shop_id, start, end)


def most_frequent(df: DataFrame, key: str) -> DataFrame:
    """The value of ``key`` on the most rows (smallest value on ties), as one row."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.max_by(key, F.struct("_n", -F.col(key))).alias(key)))


def inventory_cost_analysis(logs: DataFrame, shop_id=None, start=None, end=None) -> DataFrame:
    """Per shop, over movements carrying a unit cost: rows, total cost (NULL as 0),
    unweighted mean unit cost (zeros included) and absolute units; 0 with none."""
    df = logs
    if shop_id is not None:
        df = df.filter(F.col("shop_id") == F.lit(shop_id))
    cond = time_filter(F.col("event_time"), start, end)
    if cond is not None:
        df = df.filter(cond)
    costed = F.col("unit_cost").isNotNull()
    agg = df.groupBy("shop_id").agg(
        F.count_if(costed).alias("costed_rows"),
        F.sum(F.when(costed, F.round(F.coalesce(F.col("total_cost"), F.lit(0.0)).cast("decimal(20,4)"), 2)))
        .alias("_cost"),
        F.avg(F.when(costed, F.col("unit_cost"))).alias("_avg"),
        F.sum(F.when(costed, F.abs(F.col("quantity_change")))).alias("_units"))
    return agg.select("shop_id", F.col("costed_rows").cast("bigint"),
                      F.coalesce(F.col("_cost").cast("double"), F.lit(0.0)).alias("total_cost"),
                      F.coalesce("_avg", F.lit(0.0)).alias("avg_unit_cost"),
                      F.coalesce("_units", F.lit(0)).cast("bigint").alias("total_units"))


def inventory_movement_analysis(logs: DataFrame, shop_id=None, product_id=None,
                                change_type=None) -> DataFrame:
    """Per product: movements, total and mean absolute change, increases and decreases."""
    df = logs
    for col, value in (("shop_id", shop_id), ("product_id", product_id), ("change_type", change_type)):
        if value is not None:
            df = df.filter(F.col(col) == F.lit(value))
    agg = df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(F.abs(F.col("quantity_change")).cast("bigint")).alias("total_change"),
        F.count_if(F.col("quantity_change") > 0).alias("positive"),
        F.count_if(F.col("quantity_change") < 0).alias("negative"))
    return agg.select("product_id", F.col("movements").cast("bigint"),
                      F.col("total_change").cast("bigint"),
                      (F.col("total_change") / F.col("movements")).alias("mean_change"),
                      F.col("positive").cast("bigint"), F.col("negative").cast("bigint"))


def stock_alerts(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Movements that change a product's stock level between fine, low and out.

    Out is 0 or less; low is above 0 and at most the product's threshold; a product
    without a threshold is never low.
    """
    limits = products.select(F.col("id").alias("product_id"), F.col("shop_id").alias("_shop"),
                             F.col("low_stock_threshold").alias("_threshold"))

    def level(stock: str):
        return (F.when(F.col(stock) <= 0, F.lit("INVENTORY_OUT"))
                .when(F.col(stock) <= F.col("_threshold"), F.lit("INVENTORY_LOW"))
                .otherwise(F.lit("INVENTORY_RESTOCKED")))

    return (ledger.join(limits, "product_id").filter(level("stock_before") != level("stock_after"))
            .select("id", "product_id", F.col("_shop").alias("shop_id"), "event_time",
                    level("stock_after").alias("event_type"), F.col("stock_after").cast("bigint").alias("stock")))
