"""Missing creation events, requested events, commerce checks and signup conversion on
small made-up rows, and the vote tally against a count by hand."""

from __future__ import annotations

import json
from datetime import date, datetime

from tallyline.operators import ingest, quality, snapshots
from tallyline.plans.commerce import review_vote_tally
from tallyline.sources.tables import read_table

DAY = datetime(2025, 1, 2)


def test_only_rows_without_a_creation_event_get_one(spark):
    ids = {"shop_products": "id", "shop_orders": "id", "invoices": "invoice_id", "shop_reviews": "id",
           "shop_promotions": "id"}
    tables = {name: spark.createDataFrame(
        [(1, 7, 9, DAY), (2, 7, 9, DAY)],
        f"{key} BIGINT, user_id BIGINT, shop_id BIGINT, {quality.CREATION_EVENTS[name][3]} TIMESTAMP")
        for name, key in ids.items()}
    logged = spark.createDataFrame(
        [("ORDER_PLACED", '{"order_id": 1}'), ("PRODUCT_CREATED", '{"product_id": "2"}'),
         ("REVIEW_POSTED", '{"order_id": 1}')], "event_type STRING, event_metadata STRING")
    found = {(r.source, r.entity_id): r for r in quality.missing_creation_events(tables, logged).collect()}
    assert set(found) == {(n, i) for n in ids for i in (1, 2)} - {("shop_orders", 1), ("shop_products", 2)}
    assert json.loads(found["shop_products", 1].event_metadata) == {"product_id": 1, "shop_id": 9}
    assert json.loads(found["shop_orders", 2].event_metadata) == {"order_id": 2}
    assert (found["shop_orders", 2].user_id, found["shop_promotions", 1].user_id) == (7, None)
    again = logged.unionByName(quality.missing_creation_events(tables, logged).select(*logged.columns))
    assert quality.missing_creation_events(tables, again).isEmpty()


def test_requested_events_keep_their_payload_and_arrival(spark):
    bodies = ['{"event_type": "USER_LOGIN", "event_metadata": {"a": 0.12345678901234567891, "b": {"c": null}}, "event_time": "x"}',
              '{"event_type": 5, "event_metadata": {}}', '{"event_type": "USER_LOGIN", "event_metadata": "{}"}',
              '{"event_type": "USER_LOGIN"}', '{"event_type": "USER_LOGIN", "event_metadata": {', "[]", None]
    requests = spark.createDataFrame([(i, DAY, b) for i, b in enumerate(bodies)],
                                     "request_id BIGINT, received_time TIMESTAMP, body STRING")
    events, rejected = ingest.requested_events(requests)
    (event,) = events.collect()
    assert json.loads(event.event_metadata, parse_float=str) == {"a": "0.12345678901234567891", "b": {"c": None}}
    assert (event.request_id, event.event_time, event.partition_key) == (0, DAY, "2025-01-02T00:00:00")
    assert {r.request_id for r in rejected.collect()} == {1, 2, 3, 4, 5, 6}


def test_commerce_rows_are_filled_or_set_apart(spark):
    rows = [("PENDING", None, "a", None, 1.0, 1.0), ("PENDING", "EXPRESS", "a", 1.0, 1.0, 1.0),
            ("pending", None, "a", None, 1.0, 1.0), (None, None, "a", 1.0, 1.0, 1.0),
            ("PENDING", None, "a" * 51, 1.0, 1.0, 1.0)]
    orders = spark.createDataFrame(
        [(i, *r, None, None, None) for i, r in enumerate(rows)],
        "id BIGINT, status STRING, shipping_method STRING, order_number STRING, tax_amount DOUBLE, "
        "shipping_amount DOUBLE, discount_amount DOUBLE, shipping_city STRING, shipping_country STRING, "
        "tracking_number STRING")
    good, bad, counts = quality.conform_commerce(orders, "shop_orders")
    assert {r.id: r.tax_amount for r in good.collect()} == {0: 0.0, 1: 1.0}
    assert {r.id for r in bad.collect()} == {2, 3, 4}
    assert tuple(counts.first()) == ("shop_orders", 2, 3, 1)
    assert tuple(quality.conform_commerce(orders.limit(0), "shop_orders")[2].first()) == ("shop_orders", 0, 0, 0)


def test_conversion_counts_first_shop_and_payment(spark):
    users = spark.createDataFrame([(1, DAY), (2, DAY), (3, datetime(2025, 1, 3))],
                                  "user_id BIGINT, created_time TIMESTAMP")
    shops = spark.createDataFrame([(1, datetime(2025, 1, 4)), (1, datetime(2025, 1, 9)), (2, datetime(2025, 1, 1)),
                                   (None, DAY)], "shop_owner_id BIGINT, event_time TIMESTAMP")
    payments = spark.createDataFrame([(1, "COMPLETED", datetime(2025, 1, 2, 12)), (2, "FAILED", DAY),
                                      (3, "COMPLETED", None)],
                                     "user_id BIGINT, status STRING, completed_time TIMESTAMP")
    got = {tuple(r) for r in snapshots.journey_conversion(users, shops, payments).collect()}
    assert got == {(date(2025, 1, 2), 2, 2, 1, 0.5, 0.5), (date(2025, 1, 3), 1, 0, 0, None, None)}


def test_vote_tally_equals_counting_by_hand(spark, root):
    expected = {r.id: [r.helpful_votes, r.not_helpful_votes] for r in read_table(spark, root, "shop_reviews").collect()}
    for v in read_table(spark, root, "shop_review_votes").collect():
        if v.review_id in expected:
            expected[v.review_id][0 if v.is_helpful else 1] += 1
    got = {r.review_id: [r.helpful_votes, r.not_helpful_votes] for r in review_vote_tally(spark, root).collect()}
    assert got == expected


def test_overview_has_zeros_for_users_without_rows(spark):
    stages = spark.createDataFrame([(1, "Customer"), (2, "Lead")], "user_id BIGINT, stage STRING")
    shops = spark.createDataFrame([(5, 1, True), (5, 1, True), (6, 1, False), (7, 3, True)],
                                  "id BIGINT, shop_owner_id BIGINT, status BOOLEAN")
    orders = spark.createDataFrame([(1, DAY), (1, None)], "user_id BIGINT, ordered_time TIMESTAMP")
    payments = spark.createDataFrame([(1, "COMPLETED", 0.1), (1, "COMPLETED", 0.2), (1, "FAILED", 9.0)],
                                     "user_id BIGINT, status STRING, amount DOUBLE")
    invoices = spark.createDataFrame([(1, "PAID"), (1, "OVERDUE"), (1, None)], "user_id BIGINT, status STRING")
    reviews = spark.createDataFrame([(1,)], "user_id BIGINT")
    got = {tuple(r) for r in
           snapshots.customer_overview(stages, shops, orders, payments, invoices, reviews).collect()}
    assert got == {(1, "Customer", 1, 2, DAY, 0.3, 2, 1), (2, "Lead", 0, 0, None, 0.0, 0, 0)}
