"""Streaming jobs run to completion over what the source holds now.

Each job starts its stream with an ``availableNow`` trigger, waits for it to
drain and returns the resulting table. Pointing ``out_dir`` at an earlier run's
folder resumes that run from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.common import prepare
from tallyline.session import work_dir
from tallyline.streaming import jobs
from tallyline.streaming.sources import stream_table

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large state, such as all event ids, off the JVM heap, unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def event_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Capture the event log continuously into the date-partitioned event table."""
    prepare(spark)
    _use_rocksdb(spark)
    path = work_dir(spark, "event_stream_ingest", out_dir)
    jobs.start_event_ingest(stream_table(spark, root, "global_events"), path).awaitTermination()
    return jobs.read_ingested(spark, path)


def stream_user_snapshots(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep daily user snapshots current as events stream in."""
    prepare(spark)
    path = work_dir(spark, "stream_user_snapshots", out_dir)
    jobs.start_snapshots(stream_table(spark, root, "global_events"), path, jobs.USERS).awaitTermination()
    return jobs.read_snapshots(spark, path, jobs.USERS)


def stream_shop_snapshots(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep daily shop snapshots current as events stream in."""
    prepare(spark)
    path = work_dir(spark, "stream_shop_snapshots", out_dir)
    jobs.start_snapshots(stream_table(spark, root, "global_events"), path, jobs.SHOPS).awaitTermination()
    return jobs.read_snapshots(spark, path, jobs.SHOPS)


def stream_entity_state(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Carry the set of users and shops, and whether each is active, across batches."""
    prepare(spark)
    _use_rocksdb(spark)
    path = work_dir(spark, "stream_entity_state", out_dir)
    jobs.start_entity_state(stream_table(spark, root, "global_events"), path).awaitTermination()
    return jobs.read_entity_state(spark, path)


def stream_status_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-minute request counts by status code, late rows counted in their own minute."""
    prepare(spark)
    path = work_dir(spark, "stream_status_counts", out_dir)
    jobs.start_status_counts(stream_table(spark, root, "request_response_logs"), path).awaitTermination()
    return jobs.read_status_counts(spark, path)


def stream_request_rate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sliding five-minute request rates per endpoint and overall, kept current from the request stream."""
    prepare(spark)
    path = work_dir(spark, "stream_request_rate", out_dir)
    jobs.start_request_rates(stream_table(spark, root, "request_response_logs"), path).awaitTermination()
    return jobs.read_request_rates(spark, path)


def stream_error_rate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sliding five-minute server-error rates, kept current from the request stream."""
    prepare(spark)
    path = work_dir(spark, "stream_error_rate", out_dir)
    jobs.start_request_rates(stream_table(spark, root, "request_response_logs"), path,
                             errors_only=True).awaitTermination()
    return jobs.read_request_rates(spark, path, by_endpoint=False)


def stream_events_by_day_and_type(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct events per UTC date and stored type, kept current from the event stream."""
    prepare(spark)
    _use_rocksdb(spark)
    path = work_dir(spark, "stream_events_by_day_and_type", out_dir)
    jobs.start_event_counts(stream_table(spark, root, "global_events"), path).awaitTermination()
    return jobs.read_event_counts(spark, path)


def stream_unpaid_orders(spark: SparkSession, root: str, hours: int = 72, out_dir: str | None = None) -> DataFrame:
    """Orders that weren't fully paid in time, kept current from the order and payment streams."""
    prepare(spark)
    _use_rocksdb(spark)
    path = work_dir(spark, "stream_unpaid_orders", out_dir)
    jobs.start_unpaid_orders(stream_table(spark, root, "shop_orders"), stream_table(spark, root, "shop_order_payments"),
                             path).awaitTermination()
    return jobs.read_unpaid_orders(spark, path, hours)
