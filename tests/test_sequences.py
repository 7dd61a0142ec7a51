"""Window-based replays checked against plain sequential loops on random inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.operators import inventory, promotions
from tallyline.operators.ranking import bucketed_row_number, bucketed_running_sum
from tests.frames import frame

BASE = datetime(2024, 5, 1)
FEW = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def _redeem_loop(promos, attempts):
    count = {p["id"]: p["current_usage_count"] for p in promos}
    per_user, out = {}, {}
    by_id = {p["id"]: p for p in promos}
    for a in sorted(attempts, key=lambda a: (a["created_time"], a["id"])):
        p = by_id.get(a["promotion_id"])
        ok = (p is not None and p["status"] == "ACTIVE"
              and p["valid_from"] <= a["created_time"] <= p["valid_until"]
              and (not p["usage_limit_per_user"]
                   or per_user.get((p["id"], a["user_id"]), 0) < p["usage_limit_per_user"])
              and (not p["usage_limit_total"] or count[p["id"]] < p["usage_limit_total"]))
        if ok:
            count[p["id"]] += 1
            per_user[(p["id"], a["user_id"])] = per_user.get((p["id"], a["user_id"]), 0) + 1
        out[a["id"]] = (ok, count[p["id"]] if p is not None else None)
    return out


_promo = st.fixed_dictionaries({
    "status": st.sampled_from(["ACTIVE", "ACTIVE", "PAUSED"]),
    "from_h": st.integers(0, 40), "len_h": st.integers(0, 80),
    "usage_limit_per_user": st.sampled_from([None, 0, 1, 2]),
    "usage_limit_total": st.sampled_from([None, 0, 1, 3, 5]),
    "current_usage_count": st.integers(0, 2)})
_attempt = st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(0, 100))


@FEW
@given(st.lists(_promo, min_size=1, max_size=2), st.lists(_attempt, min_size=1, max_size=16))
def test_redeem_equals_sequential_replay(spark, promos, attempts):
    ps = [{"id": i + 1, "status": p["status"], "valid_from": BASE + timedelta(hours=p["from_h"]),
           "valid_until": BASE + timedelta(hours=p["from_h"] + p["len_h"]),
           "usage_limit_per_user": p["usage_limit_per_user"], "usage_limit_total": p["usage_limit_total"],
           "current_usage_count": p["current_usage_count"]} for i, p in enumerate(promos)]
    # Several attempts share an instant so the id breaks ties.
    ats = [{"id": 100 + i, "promotion_id": pid, "user_id": uid, "created_time": BASE + timedelta(hours=h // 2)}
           for i, (pid, uid, h) in enumerate(attempts)]
    got = {r.usage_id: (r.accepted, r.final_count) for r in
           promotions.redeem_promotions(frame(spark, "shop_promotions", ps),
                                        frame(spark, "shop_promotion_usages", ats)).collect()}
    assert got == _redeem_loop(ps, ats)


_move = st.tuples(st.integers(1, 2), st.integers(0, 60), st.integers(-6, 6))


@FEW
@given(st.lists(_move, min_size=1, max_size=20), st.sampled_from(["ACTIVE", "OUT_OF_STOCK", "DISCONTINUED"]),
       st.integers(0, 5))
def test_stock_ledger_equals_loop(spark, moves, start_status, start_stock):
    prods = [{"id": 1, "shop_id": 1, "status": start_status, "stock_quantity": start_stock},
             {"id": 2, "shop_id": 1, "status": "ACTIVE", "stock_quantity": 0}]
    logs = [{"id": 10 + i, "product_id": pid, "shop_id": 1, "quantity_change": q,
             "event_time": BASE + timedelta(hours=h)} for i, (pid, h, q) in enumerate(moves)]
    expected = {}
    for p in prods:
        stock, status, hit_zero = p["stock_quantity"], p["status"], False
        for m in sorted((m for m in logs if m["product_id"] == p["id"]), key=lambda m: (m["event_time"], m["id"])):
            before, stock = stock, stock + m["quantity_change"]
            if stock <= 0:
                status, hit_zero = "OUT_OF_STOCK", True
            elif p["status"] == "OUT_OF_STOCK" or hit_zero:
                status = "ACTIVE"
            expected[m["id"]] = (before, stock, status)
    got = {r.id: (r.stock_before, r.stock_after, r.status) for r in
           inventory.stock_ledger(frame(spark, "shop_products", prods),
                                  frame(spark, "shop_inventory_logs", logs)).collect()}
    assert got == expected


@FEW
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 200), st.integers(-5, 5)), min_size=1, max_size=30))
def test_bucketed_numbering_and_sums_equal_plain_windows(spark, rows):
    df = spark.createDataFrame(
        [(i, g, BASE + timedelta(hours=h), v) for i, (g, h, v) in enumerate(rows)],
        "id long, g long, t timestamp, v long")
    day = F.to_date("t")
    ranked = {r.id: r.rank for r in bucketed_row_number(df, ["t", "id"], day, ["g"]).collect()}
    summed = {r.id: (r.running, r.low) for r in
              bucketed_running_sum(df, F.col("v"), ["t", "id"], day, ["g"], min_out="low").collect()}
    for g in {g for g, _, _ in rows}:
        mine = sorted((BASE + timedelta(hours=h), i, v) for i, (gg, h, v) in enumerate(rows) if gg == g)
        total, low = 0, None
        for pos, (_, i, v) in enumerate(mine, start=1):
            total += v
            low = total if low is None else min(low, total)
            assert ranked[i] == pos
            assert summed[i] == (total, low)
