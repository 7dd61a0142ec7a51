"""Relationship joins, one-day snapshot folds, report shapes and small sources."""

from __future__ import annotations

from datetime import date, datetime as dt, timedelta

from pyspark.sql import functions as F

from tallyline.operators import events as ev
from tallyline.operators import ingest, metrics, relations
from tallyline.operators import snapshots as snap
from tallyline.sources.tables import run_sql
from tests.conftest import data_root
from tests.frames import frame
from tests.test_dashboard import hand_log


def test_one_day_folds_equal_the_backfill(spark):
    log = hand_log(spark)
    previous, days = None, []
    day = date(2024, 1, 1)
    while day <= date(2024, 1, 4):
        previous = snap.user_snapshot(log, previous, day).cache()
        days.append(previous)
        day += timedelta(days=1)
    folded = days[0]
    for d in days[1:]:
        folded = folded.unionByName(d)
    cols = snap.USER_SNAPSHOT_COLUMNS
    got = sorted(tuple(r[c] for c in cols) for r in folded.collect())
    want = sorted(tuple(r[c] for c in cols) for r in snap.backfill_snapshots(log, "user").collect())
    assert got == want


def test_shop_fold_keeps_greatest_name(spark):
    log = frame(spark, "global_events", [
        {"event_id": "a", "event_time": dt(2024, 1, 1), "event_type": "SHOP_CREATED",
         "event_metadata": '{"shop_id": 1, "shop_owner_id": 9, "shop_name": "Zeta"}'},
        {"event_id": "b", "event_time": dt(2024, 1, 2), "event_type": "SHOP_DELETED",
         "event_metadata": '{"shop_id": 1, "shop_owner_id": 9, "shop_name": "Alpha"}'}])
    first = snap.shop_snapshot(log, None, "2024-01-01")
    second = snap.shop_snapshot(log, first, "2024-01-02").collect()[0]
    assert (second.shop_name, second.status) == ("Zeta", False)


def test_children_and_parents(spark):
    # Made-up accounts for the test.
    users = spark.createDataFrame([(1, "a@x.io"), (2, "b@x.io")], "id long, email string")
    shops = spark.createDataFrame([(10, 1, True), (11, 1, False), (12, 3, True)],
                                  "id long, shop_owner_id long, status boolean")
    assert sorted(r.id for r in relations.user_children(users, shops, "shops").collect()) == [10]
    assert sorted(r.id for r in relations.user_children(users, shops, "shops", False).collect()) == [10, 11]
    ords = frame(spark, "shop_orders", [{"id": 5, "user_id": 1, "status": "PENDING"},
                                        {"id": 6, "user_id": 2, "status": "SHIPPED"}])
    assert [r.id for r in relations.user_children(users.filter("id = 2"), ords, "orders").collect()] == [6]
    items = frame(spark, "shop_order_items", [
        {"id": 1, "order_id": 5, "product_id": 7, "is_cancelled": False, "is_refunded": False},
        {"id": 2, "order_id": 8, "product_id": 7, "is_cancelled": True, "is_refunded": False}])
    assert [r.id for r in relations.order_children(ords, items).collect()] == [1]
    prods = frame(spark, "shop_products", [{"id": 7}])
    assert [r.id for r in relations.product_children(prods, items, live_only=True).collect()] == [1]
    votes = spark.createDataFrame([(1, True), (1, False), (2, True)], "review_id long, is_helpful boolean")
    reviews = frame(spark, "shop_reviews", [{"id": 1}])
    assert relations.review_votes(reviews, votes).count() == 2
    assert relations.review_votes(reviews, votes, False).count() == 1
    joined = relations.with_parent(items, ords, "order_item.order").orderBy("id").collect()
    assert [r.parent_status for r in joined] == ["PENDING", None]


def test_within_bounds_is_inclusive_or_half_open(spark):
    df = spark.createDataFrame([(dt(2024, 1, 1, h),) for h in range(5)], "event_time timestamp")
    bounds = spark.createDataFrame([(dt(2024, 1, 1, 1), dt(2024, 1, 1, 3))], "lo timestamp, hi timestamp")
    assert relations.within_bounds(df, bounds).count() == 3
    assert relations.within_bounds(df, bounds, half_open=True).count() == 2


def test_resolve_users_by_email_or_id(spark):
    # Made-up accounts and addresses for the test.
    users = spark.createDataFrame([(1, "a@x.io"), (2, "b@x.io"), (3, "b@x.io")], "id long, email string")
    idents = spark.createDataFrame([("a@x.io",), ("2",), ("b@x.io",), ("zz@x.io",), ("a@x.io",)],
                                   "identifier string")
    got = sorted((r.identifier, r.user_id, r.matches, r.reject_reason)
                 for r in relations.resolve_users(idents, users).collect())
    assert got == [("2", 2, 1, None), ("a@x.io", 1, 1, None), ("a@x.io", 1, 1, None),
                   ("b@x.io", None, 2, "ambiguous identifier"), ("zz@x.io", None, 0, "no such user")]


def test_report_shapes(spark):
    a = spark.createDataFrame([(1, "x")], "k long, s string")
    b = spark.createDataFrame([(2,)], "k long")
    assert sorted((r.k, r.s) for r in ev.union_aligned(a, b).collect()) == [(1, "x"), (2, None)]
    t = spark.createDataFrame([(dt(2024, 1, 2), "b"), (None, "c"), (dt(2024, 1, 1), "a")],
                              "event_time timestamp, event_id string")
    assert [r.event_id for r in ev.by_time(t).collect()] == ["a", "b", "c"]
    assert [r.event_id for r in ev.by_time(t, descending=True).collect()] == ["c", "b", "a"]
    rows = spark.createDataFrame([(1, 5, "late"), (1, 2, "early"), (None, 1, "x"), (2, 3, "only")],
                                 "id long, t long, v string")
    assert sorted((r.id, r.v) for r in ev.first_per_id(rows, "id", ["t"]).collect()) == [(1, "early"), (2, "only")]
    series = ev.series_by_key(rows.filter("id IS NOT NULL"), "id", "t", "v").filter("id = 1").collect()[0]
    assert (series.ts, series.vs) == ([2, 5], ["early", "late"])


def test_invoice_ingest_accepts_and_rejects(spark):
    # Made-up requests for the test.
    reqs = spark.createDataFrame(
        [(1, 2, 10.0, "2024-01-05T10:00:00"), (1, None, 10.0, "2024-01-05T10:00:00"),
         (1, 2, -1.0, None), (1, 2, 10.0, "2024-01-05T10:00:00")],
        "user_id long, shop_id long, invoice_amount double, event_time string")
    ok, bad = ingest.ingest_invoices(reqs, "2024-02-01 00:00:00")
    rows = ok.collect()
    assert len(rows) == 2 and rows[0].invoice_id == rows[1].invoice_id
    assert rows[0].partition_key == "2024-01-05"
    assert sorted(r.reject_reason for r in bad.collect()) == ["invalid amount", "missing shop_id"]


def test_ad_hoc_sql_over_the_tables(spark):
    root = data_root("sf0.001")
    got = run_sql(spark, root, "SELECT count(*) AS n FROM invoices WHERE total_amount >= :least",
                  {"least": 0}, ["invoices"]).collect()[0].n
    assert got == spark.read.parquet(f"{root}/invoices.parquet").filter(F.col("total_amount") >= 0).count()
