"""Daily snapshots, counters and trends on a hand-made lifecycle log, and the
snapshot fold checked against a day-by-day loop on random logs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyline.operators import snapshots as snap
from tests.frames import frame
from tests.test_dashboard import hand_log


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_user_snapshots_carry_empty_days(spark):
    users = snap.user_snapshots(hand_log(spark))
    per_day = {}
    for r in users.collect():
        per_day.setdefault(r.snapshot_date, []).append(r)
    assert sorted(per_day) == [date(2024, 1, d) for d in (1, 2, 3, 4)]
    assert [len(per_day[date(2024, 1, d)]) for d in (1, 2, 3, 4)] == [3, 3, 3, 4]
    u2 = {r.snapshot_date: r.status for rows in per_day.values() for r in rows if r.id == 2}
    assert u2 == {date(2024, 1, 1): True, date(2024, 1, 2): False, date(2024, 1, 3): False,
                  date(2024, 1, 4): False}
    assert all(r.partition_key == r.snapshot_date.isoformat() for rows in per_day.values() for r in rows)


def test_shop_deletion_without_owner_is_ignored(spark):
    shops = snap.shop_snapshots(hand_log(spark))
    counts = {}
    for r in shops.collect():
        counts[r.snapshot_date] = counts.get(r.snapshot_date, 0) + 1
    assert [counts.get(date(2024, 1, d), 0) for d in (1, 2, 3, 4)] == [1, 2, 2, 2]
    last = {r.id: r.status for r in shops.filter("snapshot_date = DATE'2024-01-04'").collect()}
    assert last == {1: False, 2: True}


def test_counters_and_trend(spark):
    counters = snap.lifecycle_counters(hand_log(spark))
    got = {r.day: r for r in counters.collect()}
    days = [date(2024, 1, d) for d in (1, 2, 3, 4)]
    assert [got[d].users_created for d in days] == [3, 3, 3, 4]
    assert [got[d].users_deactivated for d in days] == [0, 1, 1, 1]
    assert [got[d].active_users for d in days] == [3, 2, 2, 3]
    assert [got[d].shops_created for d in days] == [1, 2, 2, 2]
    assert [got[d].active_shops for d in days] == [1, 1, 1, 1]
    trend = {r.counter: r for r in snap.trend_report(counters).collect()}
    assert trend["users_created"].total_change == 1
    assert abs(trend["users_created"].average_daily_change - 1 / 3) < 1e-12


def test_created_by_day_counts_each_id_once(spark):
    got = dict(_rows(snap.created_by_day(snap.user_facts(hand_log(spark)), snap.USER_KEYS, "users"),
                     "created_date", "users"))
    assert got == {date(2024, 1, 1): 3, date(2024, 1, 4): 1}


def test_repeated_and_reordered_events_change_nothing(spark):
    log = hand_log(spark)
    doubled = log.unionByName(log).orderBy("event_id", ascending=False)
    cols = snap.USER_SNAPSHOT_COLUMNS
    assert _rows(snap.user_snapshots(doubled), *cols) == _rows(snap.user_snapshots(log), *cols)


def _loop_fold(events, first, last):
    """The day-by-day fold: yesterday's rows plus today's facts, greatest times kept."""
    out, state = [], {}
    day = first
    while day <= last:
        for ts, typ, uid, email in events:
            if ts.date() == day and uid is not None and email is not None:
                c, d, e = state.get((uid, email), (None, None, None))
                if typ == "ACCOUNT_CREATED":
                    c = max(c, ts) if c else ts
                else:
                    d = max(d, ts) if d else ts
                state[(uid, email)] = (c, d, max(e, ts) if e else ts)
        out += [(day, uid, email, d is None, c, d, e) for (uid, email), (c, d, e) in state.items()]
        day += timedelta(days=1)
    return sorted(out, key=str)


# Made-up account events: random hours, types, ids and addresses (some missing).
_event = st.tuples(st.integers(0, 6 * 24 - 1), st.sampled_from(["ACCOUNT_CREATED", "ACCOUNT_DELETED"]),
                   st.one_of(st.none(), st.integers(1, 4)), st.sampled_from(["a@x.io", "b@x.io", None]))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_event, min_size=1, max_size=14))
def test_backfill_equals_daily_fold(spark, drawn):
    base = datetime(2024, 3, 1)
    events = [(base + timedelta(hours=h), t, u, e) for h, t, u, e in drawn]
    rows = []
    for i, (ts, t, u, e) in enumerate(events):
        parts = ([f'"user_id": {u}'] if u is not None else []) + ([f'"email": "{e}"'] if e else [])
        rows.append({"event_id": f"e{i}", "event_time": ts, "event_type": t,
                     "event_metadata": "{" + ", ".join(parts) + "}"})
    log = frame(spark, "global_events", rows)
    first = min(ts for ts, *_ in events).date()
    last = max(ts for ts, *_ in events).date()
    got = snap.user_snapshots(log).collect()
    got = sorted(((r.snapshot_date, r.id, r.email, r.status, r.created_time, r.deactivated_time, r.event_time)
                  for r in got), key=str)
    assert got == _loop_fold(events, first, last)
