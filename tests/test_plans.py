"""Plan shape: no Python in the hot path, no Cartesian products, filters at the scan."""

from __future__ import annotations

import re

import pytest

from tallyline.plans import reference_sql_names
from tests.conftest import data_root
from tests.jobs import job

STREAMS = {"event_stream_ingest", "stream_user_snapshots", "stream_entity_state", "stream_status_counts",
           "stream_request_rate", "stream_unpaid_orders", "stream_error_rate", "stream_events_by_day_and_type"}
BATCH_JOBS = [n for n in reference_sql_names() if n not in STREAMS]


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    """Print scan metadata (pushed filters) in full rather than cut at 100 characters."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,pushed", [
    ("error_events", "In(event_type"),
    ("security_events", "In(event_type"),
    ("rollup_status", "In(event_type"),
    ("apply_review_status", "EqualTo(event_type"),
    ("system_health_stats", "In(event_type"),
])
def test_filters_reach_the_scan(spark, name, pushed):
    plan = _plan(job(name)(spark, data_root("sf0.001")))
    scans = re.findall(r"FileScan parquet [^\n]*PushedFilters: \[(.*?), ReadSchema", plan)
    assert any(pushed in s for s in scans), f"{name}: {scans}"


def test_timeline_reads_only_its_user(spark):
    """The rows that a timeline puts in order; numbering then starts from their stored copy."""
    from pyspark.sql import functions as F
    from tallyline.plans.common import clean_event_log
    plan = _plan(clean_event_log(spark, data_root("sf0.001"), where=F.col("user_id") == 1))
    assert re.search(r"FileScan parquet [^\n]*PushedFilters: \[[^\n]*EqualTo\(user_id", plan)


def test_lifecycle_slice_reads_only_its_types_and_range(spark):
    from tallyline.plans.common import lifecycle_slice
    from tallyline.plans.dashboard import dated_within
    plan = _plan(lifecycle_slice(spark, data_root("sf0.001"), dated_within("2025-01-01", "2025-03-31")))
    scans = re.findall(r"FileScan parquet [^\n]*PushedFilters: \[(.*?), ReadSchema", plan)
    assert scans and "In(event_type" in scans[0] and "GreaterThanOrEqual(event_time" in scans[0]


def test_event_landing_shuffles_once(spark):
    from tallyline.operators import events as ev
    from tallyline.sources.tables import read_table
    accepted, _ = ev.clean_events(read_table(spark, data_root("sf0.001"), "global_events"), dedup=False)
    plan = ev.dedup_for_write(accepted)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
