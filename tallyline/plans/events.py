"""Event-log jobs: the cleaned landing table, lookups, timelines and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.json import payload
from tallyline.operators import events as ev
from tallyline.operators import lifecycle
from tallyline.operators.builders import order_placed_events as build_order_placed
from tallyline.operators.sampling import sample_exact as sample_rows
from tallyline.operators.sampling import shuffle_rows as shuffle
from tallyline.plans.common import (
    PERIOD_FIRST_INSTANT, PERIOD_LAST_INSTANT, clean_event_log, lifecycle_events, raw_events, table,
)
from tallyline.schemas import (
    CLEAN_EVENT_COLUMNS, ERROR_EVENT_TYPES, ROLLUP_EVENT_TYPES, SECURITY_EVENT_TYPES,
    SYSTEM_HEALTH_EVENT_TYPES,
)
from tallyline.sources.tables import time_filter
from tallyline.session import work_dir
from tallyline.sources.sinks import read_partitioned

#: Schema of the landed event table (partition column last, as Parquet folders give it).
CLEAN_EVENT_SCHEMA = ("event_id STRING, event_time TIMESTAMP, event_type STRING, event_metadata STRING, "
                      "caller_entity_id BIGINT, user_id BIGINT, extra_data STRING, partition_key STRING, "
                      "event_date DATE")

#: Account and shop creations and deletions, the input of the lifecycle checks.
LIFECYCLE_TYPES = ["ACCOUNT_CREATED", "ACCOUNT_DELETED", "SHOP_CREATED", "SHOP_DELETED"]

#: Offset page of the shipped paging job.
PAGE_SKIP = 1000
PAGE_LIMIT = 10
#: Shipped sampling settings.
SAMPLE_FRACTION = 0.01
SAMPLE_CAP = 5000
SAMPLE_SEED = 7


def event_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw log as a clean event table partitioned by ``event_date``.

    Rejected rows go to a quarantine table with their reason. The write is an
    overwrite of a fresh run folder, so a rerun (or a retry after a lost
    executor) never doubles events.
    """
    accepted, rejected = ev.clean_events(raw_events(spark, root), dedup=False)
    path = work_dir(spark, "event_ingest", out_dir)
    (ev.dedup_for_write(accepted).write.mode("overwrite")
     .partitionBy("event_date").parquet(f"{path}/events"))
    rejected.write.mode("overwrite").parquet(f"{path}/rejected")
    return read_partitioned(spark, f"{path}/events", CLEAN_EVENT_SCHEMA).select(*CLEAN_EVENT_COLUMNS)


def events_by_day_and_type(spark: SparkSession, root: str) -> DataFrame:
    return ev.events_by_day_and_type(raw_events(spark, root))


def event_dates(spark: SparkSession, root: str) -> DataFrame:
    return ev.event_dates(raw_events(spark, root))


def event_series_by_type(spark: SparkSession, root: str) -> DataFrame:
    return ev.event_series_by_type(ev.events_by_day_and_type(raw_events(spark, root)))


def event_stats(spark: SparkSession, root: str, start=PERIOD_FIRST_INSTANT,
                end=PERIOD_LAST_INSTANT) -> DataFrame:
    return ev.event_stats(clean_event_log(spark, root, where=time_filter(F.col("event_time"), start, end)),
                          start, end)


def system_health_stats(spark: SparkSession, root: str, start=PERIOD_FIRST_INSTANT,
                        end=PERIOD_LAST_INSTANT) -> DataFrame:
    events = clean_event_log(spark, root, SYSTEM_HEALTH_EVENT_TYPES, time_filter(F.col("event_time"), start, end))
    return ev.system_health_stats(events, start, end)


def rollup_status(spark: SparkSession, root: str) -> DataFrame:
    return ev.rollup_status(clean_event_log(spark, root, ROLLUP_EVENT_TYPES))


def page_events(spark: SparkSession, root: str, skip: int = PAGE_SKIP, limit: int = PAGE_LIMIT) -> DataFrame:
    return ev.page_events(clean_event_log(spark, root), skip, limit)


def _top_value(df: DataFrame, col) -> object:
    """The value on the most rows (smallest on ties); one small aggregate."""
    row = (df.select(col.alias("v")).filter(F.col("v").isNotNull()).groupBy("v")
           .agg(F.count(F.lit(1)).alias("n"))
           .agg(F.max_by("v", F.struct("n", -F.col("v"))).alias("v")).first())
    return None if row is None else row.v


def event_by_id(spark: SparkSession, root: str, event_id: str | None = None) -> DataFrame:
    """Point lookup; without an id, looks up the earliest event of the log."""
    if event_id is None:
        first = clean_event_log(spark, root).agg(F.min(F.struct("event_time", "event_id")).alias("m")).first().m
        event_id = None if first is None else first.event_id
    return ev.event_by_id(clean_event_log(spark, root, where=F.col("event_id") == F.lit(str(event_id))), event_id)


def user_events(spark: SparkSession, root: str, user_id=None, types=None, start=None, end=None) -> DataFrame:
    """A user's timeline; without an id, the user holding the most events."""
    if user_id is None:
        user_id = _top_value(clean_event_log(spark, root), F.col("user_id"))
    events = clean_event_log(spark, root, types, F.col("user_id") == F.lit(user_id))
    return ev.user_events(events, user_id, types, start, end)


def shop_events(spark: SparkSession, root: str, shop_id=None, types=None, start=None, end=None) -> DataFrame:
    """A shop's timeline; without an id, the shop named in the most payloads."""
    if shop_id is None:
        shop_id = _top_value(clean_event_log(spark, root), payload("event_metadata", "shop_id").try_cast("bigint"))
    events = clean_event_log(spark, root, types, payload("event_metadata", "shop_id") == F.lit(str(shop_id)))
    return ev.shop_events(events, shop_id, types, start, end)


def product_events(spark: SparkSession, root: str, product_id=None, types=None, start=None,
                   end=None) -> DataFrame:
    """A product's timeline; without an id, the product named in the most payloads."""
    if product_id is None:
        product_id = _top_value(clean_event_log(spark, root),
                                payload("event_metadata", "product_id").try_cast("bigint"))
    events = clean_event_log(spark, root, types,
                             payload("event_metadata", "product_id") == F.lit(str(product_id)))
    return ev.product_events(events, product_id, types, start, end)


def error_events(spark: SparkSession, root: str, types=None, start=None, end=None) -> DataFrame:
    events = clean_event_log(spark, root, ERROR_EVENT_TYPES, time_filter(F.col("event_time"), start, end))
    return ev.error_events(events, types, start, end)


def security_events(spark: SparkSession, root: str, user_id=None, start=None, end=None) -> DataFrame:
    events = clean_event_log(spark, root, SECURITY_EVENT_TYPES, time_filter(F.col("event_time"), start, end))
    return ev.security_events(events, user_id, start, end)


def resolve_identities(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.resolve_identities(lifecycle_events(spark, root))


def first_account_creation(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.first_account_creation(clean_event_log(spark, root, ["ACCOUNT_CREATED"]))


def entity_registry(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.entity_registry(lifecycle_events(spark, root))


def lifecycle_violations(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.lifecycle_violations(clean_event_log(spark, root, LIFECYCLE_TYPES))


def cascade_deactivation(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.cascade_deactivation(clean_event_log(spark, root, LIFECYCLE_TYPES))


def sample_exact(spark: SparkSession, root: str, fraction=SAMPLE_FRACTION, cap=SAMPLE_CAP,
                 seed=SAMPLE_SEED) -> DataFrame:
    events = clean_event_log(spark, root).select("event_id", "event_time", "event_type")
    return sample_rows(events, fraction, seed, "event_id", cap)


def shuffle_rows(spark: SparkSession, root: str, seed=SAMPLE_SEED) -> DataFrame:
    events = clean_event_log(spark, root).select("event_id", "event_time", "event_type")
    return shuffle(events, seed, "event_id")


def order_placed_events(spark: SparkSession, root: str) -> DataFrame:
    out = build_order_placed(table(spark, root, "shop_orders"))
    return out.select("order_id", "event_id", "event_time", "event_type", "user_id", "event_metadata")
