"""Commerce rules on hand-made rows: each boundary of each rule."""

from __future__ import annotations

from datetime import datetime as dt

from pyspark.sql import functions as F

from tallyline.operators import billing, inventory, orders, promotions, reviews
from tests.frames import frame


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_due_dates_follow_terms_and_keep_time(spark):
    inv = frame(spark, "invoices", [
        {"invoice_id": 1, "issue_date": dt(2024, 1, 1, 10), "payment_terms": "NET_30", "invoice_amount": 10.0},
        {"invoice_id": 2, "issue_date": dt(2024, 1, 1, 10), "payment_terms": "CUSTOM", "payment_term_days": 7,
         "invoice_amount": 10.0},
        {"invoice_id": 3, "issue_date": dt(2024, 1, 1, 10), "payment_terms": "CUSTOM", "invoice_amount": 10.0},
        {"invoice_id": 4, "issue_date": dt(2024, 1, 1, 10), "payment_terms": "IMMEDIATE", "invoice_amount": 5.5},
    ])
    got = _by(billing.invoice_due_dates(inv), "invoice_id")
    assert got[1].due_date == dt(2024, 1, 31, 10)
    assert got[2].due_date == dt(2024, 1, 8, 10)
    assert got[3].due_date == dt(2024, 1, 1, 10)
    assert got[4].due_date == dt(2024, 1, 1, 10) and got[4].opening_total == 5.5


def test_invoice_status_first_match_wins(spark):
    due = dt(2024, 2, 1)
    inv = frame(spark, "invoices", [
        {"invoice_id": i, "status": s, "total_amount": 100.0, "due_date": d}
        for i, s, d in [(1, "PENDING", due), (2, "PENDING", due), (3, "PENDING", due),
                        (4, "CANCELLED", due), (5, "DRAFT", dt(2024, 3, 1))]])
    pays = frame(spark, "invoice_payments", [
        {"id": 10, "invoice_id": 1, "amount": 60.0, "status": "COMPLETED"},
        {"id": 11, "invoice_id": 1, "amount": 40.0, "status": "COMPLETED"},
        {"id": 12, "invoice_id": 2, "amount": 40.0, "status": "COMPLETED"},
        {"id": 13, "invoice_id": 2, "amount": 60.0, "status": "REFUNDED"},
        {"id": 14, "invoice_id": 4, "amount": 100.0, "status": "COMPLETED"},
        {"id": 15, "invoice_id": 99, "amount": 100.0, "status": "COMPLETED"},
    ])
    got = _by(billing.invoice_status(inv, pays, "2024-03-01 00:00:00"), "invoice_id")
    assert (got[1].status, got[1].paid) == ("PAID", 100.0)
    assert (got[2].status, got[2].paid) == ("PARTIALLY_PAID", 40.0)
    assert (got[3].status, got[3].paid) == ("OVERDUE", 0.0)
    assert got[4].status == "CANCELLED"
    # Due exactly at the instant: not yet overdue.
    assert got[5].status == "DRAFT"


def test_new_payment_is_judged_alone(spark):
    ords = frame(spark, "shop_orders", [
        {"id": 1, "status": "PENDING", "total_amount": 100.0},
        {"id": 2, "status": "CANCELLED", "total_amount": 100.0},
    ])
    prior = frame(spark, "shop_order_payments", [
        {"id": 1, "order_id": 1, "amount": 60.0, "status": "COMPLETED"},
        {"id": 2, "order_id": 2, "amount": 60.0, "status": "COMPLETED"},
        {"id": 3, "order_id": 2, "amount": 60.0, "status": "FAILED"},
    ])
    new = frame(spark, "shop_order_payments", [
        {"id": 4, "order_id": 1, "amount": 40.0, "status": "PENDING"},
        {"id": 5, "order_id": 2, "amount": 20.0, "status": "PENDING"},
        {"id": 6, "order_id": 2, "amount": 20.0, "status": "PENDING"},
    ])
    got = _by(orders.record_order_payments(ords, prior, new), "order_id")
    assert (got[1].status, got[1].completed, got[1].new_payments) == ("PROCESSING", 60.0, 1)
    # Two new payments of 20 together would cover the total, but each is judged alone.
    assert (got[2].status, got[2].new_payments) == ("CANCELLED", 2)


def test_refunds_full_partial_and_rejected(spark):
    pays = frame(spark, "invoice_payments", [
        {"id": i, "amount": 50.0, "status": "COMPLETED"} for i in range(1, 5)] + [
        {"id": 5, "amount": 50.0, "status": "FAILED"}])
    reqs = spark.createDataFrame([(1, None), (2, 0.0), (3, 20.0), (4, 60.0), (5, None)],
                                 "payment_id bigint, amount double")
    got = _by(billing.apply_refunds(pays, reqs), "payment_id")
    assert (got[1].status, got[1].refund_amount) == ("REFUNDED", 50.0)
    assert (got[2].status, got[2].refund_amount) == ("REFUNDED", 50.0)
    assert (got[3].status, got[3].refund_amount) == ("PARTIALLY_REFUNDED", 20.0)
    assert (got[4].accepted, got[4].status, got[4].reject_reason) == (False, "COMPLETED", "exceeds payment")
    assert (got[5].accepted, got[5].reject_reason, got[5].refund_amount) == (False, "not completed", None)


def test_a_payment_is_refunded_once(spark):
    pays = frame(spark, "invoice_payments", [{"id": 1, "amount": 50.0, "status": "COMPLETED"}])
    reqs = spark.createDataFrame([(1, 60.0, 1), (1, 20.0, 2), (1, 10.0, 3)],
                                 "payment_id bigint, amount double, seq int")
    got = {r.seq: r for r in billing.apply_refunds(pays, reqs, order_col="seq").collect()}
    assert [got[s].accepted for s in (1, 2, 3)] == [False, True, False]
    assert got[2].refund_amount == 20.0


def test_helpfulness_percentage(spark):
    rv = frame(spark, "shop_reviews", [
        {"id": 1, "helpful_votes": 3, "not_helpful_votes": 1},
        {"id": 2, "helpful_votes": 0, "not_helpful_votes": 0}])
    got = _by(reviews.review_helpfulness(rv), "review_id")
    assert got[1].helpfulness == 75.0 and got[2].helpfulness == 0.0


def test_invoice_numbers_continue_numerically_past_9999(spark):
    existing = frame(spark, "invoices", [
        {"invoice_id": 1, "invoice_number": "INV2024019999", "issue_date": dt(2024, 1, 3)},
        {"invoice_id": 2, "invoice_number": "INV202401998", "issue_date": dt(2024, 1, 4)}])
    new = frame(spark, "invoices", [
        {"invoice_id": 3, "issue_date": dt(2024, 1, 20)},
        {"invoice_id": 4, "issue_date": dt(2024, 1, 21)},
        {"invoice_id": 5, "issue_date": dt(2024, 2, 2)}])
    got = {r.invoice_id: r.invoice_number for r in billing.assign_invoice_numbers(new, existing).collect()}
    assert got == {3: "INV20240110000", 4: "INV20240110001", 5: "INV2024020001"}


def test_stock_ledger_status_walk(spark):
    prods = frame(spark, "shop_products", [
        {"id": 1, "shop_id": 9, "status": "DISCONTINUED", "stock_quantity": 5}])
    logs = frame(spark, "shop_inventory_logs", [
        {"id": 10, "product_id": 1, "shop_id": 9, "quantity_change": -2, "event_time": dt(2024, 1, 1)},
        {"id": 11, "product_id": 1, "shop_id": 9, "quantity_change": -4, "event_time": dt(2024, 1, 2)},
        {"id": 12, "product_id": 1, "shop_id": 9, "quantity_change": 3, "event_time": dt(2024, 1, 3)},
        {"id": 13, "product_id": 2, "shop_id": 9, "quantity_change": 3, "event_time": dt(2024, 1, 3)}])
    got = [(r.stock_after, r.status) for r in
           inventory.stock_ledger(prods, logs).orderBy("event_time").collect()]
    assert got == [(3, "DISCONTINUED"), (-1, "OUT_OF_STOCK"), (2, "ACTIVE")]


def test_redeem_limits_per_user_and_total(spark):
    promo = frame(spark, "shop_promotions", [
        {"id": 1, "status": "ACTIVE", "valid_from": dt(2024, 1, 1), "valid_until": dt(2024, 12, 31),
         "usage_limit_per_user": 1, "usage_limit_total": 2, "current_usage_count": 0}])
    uses = frame(spark, "shop_promotion_usages", [
        {"id": i, "promotion_id": 1, "user_id": u, "created_time": dt(2024, 2, 1, i)}
        for i, u in [(1, 100), (2, 100), (3, 200), (4, 300)]])
    got = {r.usage_id: (r.accepted, r.final_count) for r in promotions.redeem_promotions(promo, uses).collect()}
    assert got == {1: (True, 1), 2: (False, 1), 3: (True, 2), 4: (False, 2)}


def test_zero_limit_is_unlimited_and_validity_is_inclusive(spark):
    promo = frame(spark, "shop_promotions", [
        {"id": 1, "shop_id": 5, "status": "ACTIVE", "valid_from": dt(2024, 1, 1), "valid_until": dt(2024, 3, 1),
         "usage_limit_total": 0, "current_usage_count": 9},
        {"id": 2, "shop_id": 5, "status": "ACTIVE", "valid_from": dt(2024, 1, 1), "valid_until": dt(2024, 3, 1),
         "usage_limit_total": 9, "current_usage_count": 9},
        {"id": 3, "shop_id": 5, "status": "PAUSED", "valid_from": dt(2024, 1, 1), "valid_until": dt(2024, 3, 1)}])
    got = {r.promotion_id for r in promotions.valid_promotions(promo, "2024-03-01 00:00:00").collect()}
    assert got == {1}


def test_promotion_applicability(spark):
    promo = frame(spark, "shop_promotions", [
        {"id": 1, "shop_id": 5, "applicability": "SPECIFIC_PRODUCTS", "applicable_product_ids": None},
        {"id": 2, "shop_id": 5, "applicability": "MINIMUM_ORDER"},
        {"id": 3, "shop_id": 5, "applicability": "SPECIFIC_PRODUCTS", "applicable_product_ids": [11, 99]},
        {"id": 4, "shop_id": 5, "applicability": "SPECIFIC_CATEGORIES", "applicable_categories": ["BOOKS", "books"]},
        {"id": 5, "shop_id": 5, "applicability": "SPECIFIC_CATEGORIES", "applicable_categories": []}])
    prods = frame(spark, "shop_products", [
        {"id": 10, "shop_id": 5, "category": "BOOKS"}, {"id": 11, "shop_id": 5, "category": "TOYS"},
        {"id": 99, "shop_id": 6, "category": "BOOKS"}])
    got = sorted((r.promotion_id, r.product_id) for r in promotions.promotion_products(promo, prods).collect())
    assert got == [(2, 10), (2, 11), (3, 11), (4, 10)]


def test_average_rating_over_approved_reviews(spark):
    prods = frame(spark, "shop_products", [{"id": 1}, {"id": 2}])
    rv = frame(spark, "shop_reviews", [
        {"id": 1, "product_id": 1, "rating": 5, "status": "APPROVED"},
        {"id": 2, "product_id": 1, "rating": 3, "status": "APPROVED"},
        {"id": 3, "product_id": 1, "rating": 1, "status": "PENDING"}])
    got = _by(reviews.product_average_rating(prods, rv), "product_id")
    assert (got[1].average_rating, got[1].approved_reviews) == (4.0, 2)
    assert (got[2].average_rating, got[2].approved_reviews) == (None, 0)


def test_cost_and_movement_analysis(spark):
    logs = frame(spark, "shop_inventory_logs", [
        {"id": 1, "shop_id": 1, "product_id": 1, "unit_cost": 2.0, "total_cost": 20.0, "quantity_change": 10},
        {"id": 2, "shop_id": 1, "product_id": 1, "unit_cost": 0.0, "total_cost": None, "quantity_change": -4},
        {"id": 3, "shop_id": 1, "product_id": 1, "unit_cost": None, "total_cost": 9.0, "quantity_change": 0}])
    cost = inventory.inventory_cost_analysis(logs).collect()[0]
    assert (cost.total_cost, cost.avg_unit_cost, cost.total_units, cost.costed_rows) == (20.0, 1.0, 14, 2)
    move = inventory.inventory_movement_analysis(logs).collect()[0]
    assert (move.movements, move.total_change, move.positive, move.negative) == (3, 14, 1, 1)
    assert abs(move.mean_change - 14 / 3) < 1e-12


def test_order_amounts_in_cents(spark):
    items = frame(spark, "shop_order_items", [
        {"id": 1, "quantity": 3.0, "unit_price": 0.1, "discount_amount": None, "subtotal": 0.3, "total_amount": 0.3},
        {"id": 2, "quantity": 2.0, "unit_price": 9.99, "discount_amount": 1.0, "subtotal": 19.98,
         "total_amount": 19.98}])
    got = _by(orders.order_item_amounts(items), "id")
    assert (got[1].subtotal, got[1].total, got[1].mismatch) == (0.3, 0.3, False)
    assert (got[2].subtotal, got[2].total, got[2].mismatch) == (19.98, 18.98, True)
    assert orders.order_item_amounts(items).filter(F.col("mismatch")).count() == 1
