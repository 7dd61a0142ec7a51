"""Event builders, request ingest and child rows; and the delta-based counters
against counting the expanded snapshots directly."""

from __future__ import annotations

import json
import re
from datetime import datetime as dt

from tallyline.functions.text import UUID4_PATTERN
from tallyline.operators import builders, ingest
from tallyline.operators import snapshots as snap
from tallyline.sources.tables import read_table
from tests.conftest import data_root


def test_domain_and_operational_payloads(spark):
    rows = spark.createDataFrame([(7, 3, 11, dt(2024, 1, 1))], "product_id long, shop_id long, user_id long, "
                                                               "event_time timestamp")
    ev = builders.domain_events(rows, "product", "PRODUCT_CREATED").collect()[0]
    assert json.loads(ev.event_metadata) == {"product_id": 7, "shop_id": 3}
    assert (ev.event_type, ev.user_id) == ("PRODUCT_CREATED", 11)
    again = builders.domain_events(rows, "product", "PRODUCT_CREATED").collect()[0]
    assert again.event_id == ev.event_id
    ops = spark.createDataFrame([("daily", dt(2024, 1, 1), dt(2024, 1, 2), dt(2024, 1, 2, 1))],
                                "metric_type string, start timestamp, end timestamp, event_time timestamp")
    r = builders.operational_events(ops, "rollup", "METRICS_ROLLUP_COMPLETED", ["metric_type", "start"]).collect()[0]
    assert set(json.loads(r.event_metadata)) == {"metric_type", "start", "end"}
    assert r.user_id is None


def test_ingest_events_and_children(spark):
    # Made-up requests for the test.
    reqs = spark.createDataFrame([("ORDER_PLACED", '{"order_id": 1}'), ("  ", "{}"), (None, None)],
                                 "event_type string, event_metadata string")
    ok, bad = ingest.ingest_events(reqs, "2024-03-01 12:00:00")
    rows = ok.collect()
    assert len(rows) == 1 and rows[0].event_time == dt(2024, 3, 1, 12)
    assert bad.count() == 2
    assert re.match(UUID4_PATTERN, rows[0].event_id)
    parents = spark.createDataFrame([(1, 10), (2, 20)], "id long, shop_id long")
    kids = spark.createDataFrame([(1, "a"), (3, "b")], "order_id long, note string")
    accepted, rejected = ingest.attach_children(parents, kids, "id", "order_id", ["shop_id"])
    assert [(r.order_id, r.shop_id) for r in accepted.collect()] == [(1, 10)]
    assert [(r.order_id, r.reject_reason) for r in rejected.collect()] == [(3, "unknown parent")]


def test_delta_counters_equal_counting_snapshots(spark):
    events = read_table(spark, data_root("sf0.001"), "global_events")
    cols = ["day", *snap.COUNTER_NAMES]
    fast = {tuple(r[c] for c in cols) for r in snap.lifecycle_counters(events).collect()}
    slow = {tuple(r[c] for c in cols) for r in snap.lifecycle_counters_from_snapshots(
        snap.user_snapshots(events), snap.shop_snapshots(events)).collect()}
    assert slow <= fast
    # Days without any snapshot row carry zeros in the delta form only.
    assert all(all(v == 0 for v in row[1:]) for row in fast - slow)
