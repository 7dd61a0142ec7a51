"""Metric-table rules on hand-made rows: active promotions at bucket edges, closing
stock and out-of-stock minutes."""

from __future__ import annotations

from datetime import datetime as dt

from tallyline.operators import metrics
from tests.frames import frame


def _empty(spark, table):
    return frame(spark, table, [])


def test_active_promotions_at_bucket_edges(spark):
    # Facts in hours 10:00, 11:00, 12:00 and 13:00 of one shop (one stock movement each).
    products = frame(spark, "shop_products", [{"id": 1, "shop_id": 5, "stock_quantity": 10, "cost_price": 2.0,
                                               "low_stock_threshold": 3}])
    logs = frame(spark, "shop_inventory_logs", [
        {"id": i, "shop_id": 5, "product_id": 1, "quantity_change": -1, "change_type": "SALE",
         "event_time": dt(2024, 1, 1, h, 30)} for i, h in enumerate([10, 11, 12, 13])])
    promos = frame(spark, "shop_promotions", [
        # Ends exactly when hour 11 starts: live in 10:00 and 11:00.
        {"id": 1, "shop_id": 5, "status": "ACTIVE", "valid_from": dt(2024, 1, 1, 9), "valid_until": dt(2024, 1, 1, 11)},
        # Starts exactly when hour 12 starts: live from 12:00 on.
        {"id": 2, "shop_id": 5, "status": "ACTIVE", "valid_from": dt(2024, 1, 1, 12), "valid_until": dt(2024, 1, 9)},
        # Inside hour 13 only.
        {"id": 3, "shop_id": 5, "status": "ACTIVE", "valid_from": dt(2024, 1, 1, 13, 10),
         "valid_until": dt(2024, 1, 1, 13, 20)},
        {"id": 4, "shop_id": 5, "status": "PAUSED", "valid_from": dt(2024, 1, 1), "valid_until": dt(2024, 1, 9)},
    ])
    out = metrics.shop_metrics(_empty(spark, "shop_orders"), _empty(spark, "shop_order_items"),
                               _empty(spark, "shop_order_payments"), _empty(spark, "shop_reviews"), promos,
                               _empty(spark, "shop_promotion_usages"), logs, products, "hourly")
    got = {r.bucket.hour: r for r in out.collect()}
    assert {h: got[h].active_promotions_count for h in got} == {10: 1, 11: 1, 12: 1, 13: 2}
    assert [got[h].inventory_value for h in (10, 11, 12, 13)] == [18.0, 16.0, 14.0, 12.0]
    assert [got[h].low_stock_products_count for h in (10, 11, 12, 13)] == [0, 0, 0, 0]


def test_closing_stock_and_out_of_stock_minutes(spark):
    products = frame(spark, "shop_products", [{"id": 1, "shop_id": 5, "stock_quantity": 1}])
    logs = frame(spark, "shop_inventory_logs", [
        # Empties at 10:15, refilled at 10:45: 30 minutes out in hour 10.
        {"id": 1, "shop_id": 5, "product_id": 1, "quantity_change": -1, "change_type": "SALE",
         "event_time": dt(2024, 1, 1, 10, 15)},
        {"id": 2, "shop_id": 5, "product_id": 1, "quantity_change": 2, "change_type": "PURCHASE",
         "event_time": dt(2024, 1, 1, 10, 45)},
        # Empties again at 12:40 and stays empty: 20 minutes out in hour 12, all of hour 13.
        {"id": 3, "shop_id": 5, "product_id": 1, "quantity_change": -2, "change_type": "SALE",
         "event_time": dt(2024, 1, 1, 12, 40)},
    ])
    reviews = frame(spark, "shop_reviews", [{"id": 1, "product_id": 1, "shop_id": 5, "status": "PENDING",
                                             "rating": 4, "event_time": dt(2024, 1, 1, 13, 5)}])
    out = metrics.product_metrics(_empty(spark, "shop_order_items"), _empty(spark, "shop_orders"), logs,
                                  products, reviews, "hourly")
    got = {r.bucket.hour: r for r in out.collect()}
    assert sorted(got) == [10, 12, 13]
    assert [got[h].current_stock_level for h in (10, 12, 13)] == [2, 0, 0]
    assert [got[h].time_out_of_stock_minutes for h in (10, 12, 13)] == [30, 20, 60]
    assert [got[h].stock_replenishment_count for h in (10, 12, 13)] == [1, 0, 0]
    assert got[13].reviews_count == 0 and got[13].avg_rating is None
