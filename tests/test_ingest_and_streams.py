"""Batch landing of the event log, and streams that must end equal to the batch
jobs across a restart from their checkpoint."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyline.operators import snapshots as snap
from tallyline.operators.events import clean_events
from tallyline.plans import events as event_jobs
from tallyline.schemas import CLEAN_EVENT_COLUMNS, TABLE_SCHEMAS
from tallyline.sources.tables import read_table
from tallyline.streaming import jobs
from tallyline.streaming.sources import stream_folder
from tests.conftest import data_root


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def _split(table_file: str, folder: Path, parts: int) -> list[Path]:
    """The table's rows, in file order, cut into ``parts`` files named in that order."""
    t = pq.read_table(table_file)
    step = -(-t.num_rows // parts)
    folder.mkdir(parents=True)
    paths = []
    for i in range(parts):
        p = folder / f"part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def small_root():
    return data_root("sf0.001")


def test_landing_splits_rows_and_keeps_one_row_per_event(spark, small_root, tmp_path):
    raw = read_table(spark, small_root, "global_events")
    accepted, rejected = clean_events(raw)
    before_dedup = raw.count() - rejected.count()
    assert accepted.count() == raw.filter(F.col("event_id").isNotNull()).select("event_id").distinct() \
        .join(rejected.select("event_id"), "event_id", "left_anti").count()
    assert before_dedup >= accepted.count()
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0
    first = event_jobs.event_ingest(spark, small_root, out_dir=str(tmp_path / "a"))
    first_rows = _rows(first, CLEAN_EVENT_COLUMNS)
    assert len(first_rows) == len({r[0] for r in first_rows}) == accepted.count()
    # A rerun into the same folder neither loses nor doubles events.
    again = event_jobs.event_ingest(spark, small_root, out_dir=str(tmp_path / "a"))
    assert _rows(again, CLEAN_EVENT_COLUMNS) == first_rows


def test_stream_ingest_equals_batch_across_restart(spark, small_root, tmp_path):
    src = tmp_path / "src"
    files = _split(f"{small_root}/global_events.parquet", tmp_path / "all", 4)
    src.mkdir()
    out = str(tmp_path / "out")
    for batch in (files[:2], files[2:]):
        for f in batch:
            (src / f.name).write_bytes(f.read_bytes())
        stream = stream_folder(spark, str(src), TABLE_SCHEMAS["global_events"], max_files_per_trigger=1)
        jobs.start_event_ingest(stream, out).awaitTermination()
    got = jobs.read_ingested(spark, out)
    want = event_jobs.event_ingest(spark, small_root, out_dir=str(tmp_path / "batch"))
    assert _rows(got, CLEAN_EVENT_COLUMNS) == _rows(want, CLEAN_EVENT_COLUMNS)


@pytest.mark.parametrize("kind, fold", [(jobs.USERS, snap.user_snapshots), (jobs.SHOPS, snap.shop_snapshots)],
                         ids=["users", "shops"])
def test_stream_snapshots_equal_backfill_across_restart(spark, small_root, tmp_path, kind, fold):
    src = tmp_path / "src"
    files = _split(f"{small_root}/global_events.parquet", tmp_path / "all", 3)
    src.mkdir()
    out = str(tmp_path / "out")
    for batch in (files[:1], files[1:]):
        for f in batch:
            (src / f.name).write_bytes(f.read_bytes())
        stream = stream_folder(spark, str(src), TABLE_SCHEMAS["global_events"], max_files_per_trigger=1)
        jobs.start_snapshots(stream, out, kind).awaitTermination()
    got = jobs.read_snapshots(spark, out, kind)
    want = fold(read_table(spark, small_root, "global_events"))
    assert _rows(got, kind.columns) == _rows(want, kind.columns)


def test_stream_entity_state_equals_last_snapshot_day(spark, small_root, tmp_path):
    src = tmp_path / "src"
    files = _split(f"{small_root}/global_events.parquet", tmp_path / "all", 3)
    src.mkdir()
    out = str(tmp_path / "out")
    for batch in (files[:2], files[2:]):
        for f in batch:
            (src / f.name).write_bytes(f.read_bytes())
        stream = stream_folder(spark, str(src), TABLE_SCHEMAS["global_events"], max_files_per_trigger=1)
        jobs.start_entity_state(stream, out).awaitTermination()
    got = _rows(jobs.read_entity_state(spark, out), ["entity_type", "id", "active"])
    raw = read_table(spark, small_root, "global_events")
    users = snap.last_day_users(raw).groupBy("id").agg(F.bool_or("status").alias("active"))
    shops = snap.last_day_shops(raw).groupBy("id").agg(F.bool_or("status").alias("active"))
    want = _rows(users.select(F.lit("USER").alias("entity_type"), "id", "active")
                 .unionByName(shops.select(F.lit("SHOP").alias("entity_type"), "id", "active")),
                 ["entity_type", "id", "active"])
    assert got == want


def test_stream_status_counts_keep_late_rows(spark, small_root, tmp_path):
    src = tmp_path / "src"
    files = _split(f"{small_root}/request_response_logs.parquet", tmp_path / "all", 3)
    # The last file is delivered first, so its rows arrive late relative to the others.
    src.mkdir()
    out = str(tmp_path / "out")
    for batch in (files[2:], files[:2]):
        for f in batch:
            (src / f.name).write_bytes(f.read_bytes())
        stream = stream_folder(spark, str(src), TABLE_SCHEMAS["request_response_logs"], max_files_per_trigger=1)
        jobs.start_status_counts(stream, out).awaitTermination()
    got = _rows(jobs.read_status_counts(spark, out), ["window_start", "status_code", "count"])
    logs = read_table(spark, small_root, "request_response_logs")
    want = _rows(logs.groupBy(F.date_trunc("minute", "event_time").alias("window_start"), "status_code")
                 .agg(F.count(F.lit(1)).alias("count")), ["window_start", "status_code", "count"])
    assert got == want


def test_jobs_read_the_landed_table_when_named(spark, small_root, tmp_path):
    from tallyline.plans.common import LANDED_EVENTS_CONF
    jobs_to_check = ["error_events", "event_stats", "page_events", "first_account_creation",
                     "apply_review_status", "user_events"]
    from tests.jobs import job
    before = {n: sorted(map(tuple, job(n)(spark, small_root).collect()), key=str) for n in jobs_to_check}
    event_jobs.event_ingest(spark, small_root, out_dir=str(tmp_path / "landed"))
    spark.conf.set(LANDED_EVENTS_CONF, str(tmp_path / "landed" / "events"))
    try:
        after = {n: sorted(map(tuple, job(n)(spark, small_root).collect()), key=str) for n in jobs_to_check}
        plan = job("error_events")(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(LANDED_EVENTS_CONF)
    assert after == before
    assert "Exchange" not in plan


def test_stream_event_counts_are_distinct_across_batches_and_replays(spark, small_root, tmp_path):
    from tallyline.operators import events as ev
    src = tmp_path / "src"
    files = _split(f"{small_root}/global_events.parquet", tmp_path / "all", 4)
    # Every file is delivered twice under another name, so each event arrives in two batches.
    src.mkdir()
    out = str(tmp_path / "out")
    for batch in (files[:2], files[2:]):
        for f in batch:
            (src / f.name).write_bytes(f.read_bytes())
            (src / f"copy-{f.name}").write_bytes(f.read_bytes())
        stream = stream_folder(spark, str(src), TABLE_SCHEMAS["global_events"], max_files_per_trigger=1)
        jobs.start_event_counts(stream, out).awaitTermination()
    cols = ["event_date", "event_type", "count"]
    got = _rows(jobs.read_event_counts(spark, out), cols)
    want = _rows(ev.events_by_day_and_type(read_table(spark, small_root, "global_events")), cols)
    assert got == want


def test_repeats_without_a_time_are_dropped_in_later_batches(spark, tmp_path):
    """Made-up events: copies arrive in later batches, before and after a restart, some without a time."""
    from datetime import datetime as dt
    src, out = tmp_path / "src", str(tmp_path / "out")
    schema = TABLE_SCHEMAS["global_events"]
    names = [part.split()[0] for part in schema.split(",")] if isinstance(schema, str) else schema.names
    events = [("a", None, "LOGIN"), ("b", dt(2025, 1, 1), "LOGIN"), ("c", None, " "), ("a", None, "LOGIN")]

    def deliver(rows):
        values = [dict(zip(("event_id", "event_time", "event_type"), r)) for r in rows]
        (spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schema)
         .coalesce(1).write.mode("append").parquet(str(src)))

    for rows in (events, events[:2], [("d", None, "LOGIN"), *events]):
        deliver(rows)
        stream = stream_folder(spark, str(src), schema, max_files_per_trigger=1)
        jobs.start_event_ingest(stream, f"{out}/ingest").awaitTermination()
        jobs.start_event_counts(stream, f"{out}/counts").awaitTermination()
    assert sorted(r.event_id for r in jobs.read_ingested(spark, f"{out}/ingest").collect()) == ["a", "b", "d"]
    assert spark.read.parquet(f"{out}/ingest/rejected").count() == 2
    counts = {(r.event_date is None, r.event_type): r["count"] for r in jobs.read_event_counts(spark, f"{out}/counts").collect()}
    assert counts == {(True, "LOGIN"): 2, (False, "LOGIN"): 1, (True, " "): 1}


def test_unpaid_orders_do_not_depend_on_arrival_order(spark, small_root, tmp_path):
    """Payments come before, with and after their orders, over a restart."""
    from tallyline.plans import reference_sql
    from tests.oracle import differences
    names = ("shop_orders", "shop_order_payments")
    files = {n: _split(f"{small_root}/{n}.parquet", tmp_path / f"all-{n}", 3) for n in names}
    out = str(tmp_path / "out")
    for turn in range(2):
        for n, order in zip(names, ([0, 1], [2]) if turn else ([2], [0, 1])):
            (tmp_path / n).mkdir(exist_ok=True)
            for k in order:
                (tmp_path / n / f"{turn}-{k}.parquet").write_bytes(files[n][k].read_bytes())
        jobs.start_unpaid_orders(*[stream_folder(spark, str(tmp_path / n), TABLE_SCHEMAS[n], max_files_per_trigger=1) for n in names],
                                 out).awaitTermination()
    found = jobs.read_unpaid_orders(spark, out)
    assert found.count() and not differences(found, reference_sql("stream_unpaid_orders"), small_root)
