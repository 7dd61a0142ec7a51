"""Upkeep jobs: events are recorded once, adjoining runs add up, and the audit sums up its checks."""

from __future__ import annotations

import json

from tallyline.plans import commerce, quality, upkeep
from tests.conftest import data_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sweeps_add_up_and_record_each_event_once(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path / "out")
    whole = _rows(upkeep.lapse_events(spark, root))
    middle = "2025-03-01 00:00:00"
    first = upkeep.lapse_events(spark, root, until=middle, out_dir=out)
    second = upkeep.lapse_events(spark, root, after=middle, out_dir=out)
    assert _rows(first.unionByName(second)) == whole and whole
    upkeep.lapse_events(spark, root, out_dir=out)
    events = spark.read.parquet(f"{out}/events").collect()
    assert len(events) == len({e.event_id for e in events}) == len(whole)
    for e in events:
        named = json.loads(e.event_metadata)
        item = {"INVOICE_OVERDUE": "invoice_id", "PROMOTION_EXPIRED": "promotion_id", "PAYMENT_METHOD_EXPIRED": "payment_method_id"}
        assert (e.event_type, named[item[e.event_type]]) in {(r[0], r[1]) for r in whole}


def test_audit_sums_up_the_checks(spark, tmp_path):
    root, out = data_root("sf0.01"), str(tmp_path / "out")
    for _ in range(2):
        found = {(r.source, r.finding): r for r in upkeep.integrity_audit(spark, root, "2025-04-01 00:00:00", out).collect()}
    broken = {r.child: r.orphans for r in quality.orphans(spark, root).collect() if r.orphans}
    assert {f: r.failures for (s, f), r in found.items() if s == "orphans"} == broken and broken
    mismatches = commerce.ledger_mismatches(spark, root).count()
    assert found["ledger_mismatches", "stock"].failures == mismatches
    assert all(r.affected_tables == sorted(set(r.affected_tables)) and r.failures > 0 for r in found.values())
    events = [json.loads(e.event_metadata) for e in spark.read.parquet(f"{out}/events").collect()]
    assert sorted((e["corruption_details"]["source"], e["corruption_details"]["finding"]) for e in events) == sorted(found)
