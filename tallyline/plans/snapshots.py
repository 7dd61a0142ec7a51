"""Snapshot jobs: daily user and shop snapshots and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import billing
from tallyline.operators import snapshots as snap
from tallyline.operators.lifecycle import entity_registry, shop_fields
from tallyline.plans.common import (
    AS_OF, LIFECYCLE_EVENT_TYPES, clean_event_log, lifecycle_events, lifecycle_slice, raw_events, table,
)
from tallyline.session import cut_lineage, work_dir
from tallyline.sources.sinks import read_if_written, read_partitioned, replace_day

#: Instant of the shipped point-in-time state report.
STATE_INSTANT = "2025-02-15 12:00:00"
#: Day of the shipped active-set report.
ACTIVE_SET_DAY = "2025-02-01"


def _materialise(spark: SparkSession, df: DataFrame, job: str, schema: str, columns,
                 out_dir: str | None) -> DataFrame:
    """Write snapshots that are already laid out by day, and read them back."""
    path = work_dir(spark, job, out_dir)
    df.write.mode("overwrite").partitionBy("snapshot_date").parquet(path)
    return read_partitioned(spark, path, schema).select(*columns)


def log_days(spark: SparkSession, root: str) -> tuple:
    """First and last UTC date of the whole event log (one narrow scan of ``event_time``)."""
    return snap.log_bounds(raw_events(spark, root))


def user_snapshot_backfill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one user snapshot partition per day of the log and return the table."""
    df = snap.user_snapshots(lifecycle_slice(spark, root), *log_days(spark, root), to_write=True)
    return _materialise(spark, df, "user_snapshots", snap.USER_SNAPSHOT_SCHEMA,
                        snap.USER_SNAPSHOT_COLUMNS, out_dir)


def shop_snapshot_backfill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one shop snapshot partition per day of the log and return the table."""
    df = snap.shop_snapshots(lifecycle_slice(spark, root), *log_days(spark, root), to_write=True)
    return _materialise(spark, df, "shop_snapshots", snap.SHOP_SNAPSHOT_SCHEMA,
                        snap.SHOP_SNAPSHOT_COLUMNS, out_dir)


def snapshot_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return snap.snapshot_row_counts(lifecycle_events(spark, root), *log_days(spark, root))


def users_created_by_day(spark: SparkSession, root: str) -> DataFrame:
    return snap.created_by_day(snap.user_facts(lifecycle_events(spark, root)), snap.USER_KEYS, "users")


def shops_created_by_day(spark: SparkSession, root: str) -> DataFrame:
    return snap.created_by_day(snap.shop_facts(lifecycle_events(spark, root)), snap.SHOP_KEYS, "shops")


def users_and_shops_by_day(spark: SparkSession, root: str) -> DataFrame:
    events = lifecycle_events(spark, root)
    users = snap.created_by_day(snap.user_facts(events), snap.USER_KEYS, "users")
    shops = snap.created_by_day(snap.shop_facts(events), snap.SHOP_KEYS, "shops")
    return snap.users_and_shops_by_day(users, shops)


def _before_end_of(day):
    return F.col("event_time") < F.date_add(F.lit(str(day)).cast("date"), 1).cast("timestamp")


def state_as_of(spark: SparkSession, root: str, as_of=STATE_INSTANT) -> DataFrame:
    until = F.col("event_time") <= F.lit(str(as_of)).cast("timestamp")
    return snap.state_as_of(lifecycle_slice(spark, root, until), as_of)


def active_set(spark: SparkSession, root: str, day=ACTIVE_SET_DAY) -> DataFrame:
    return snap.active_set(lifecycle_events(spark, root, _before_end_of(day)), day)


def _counters(spark: SparkSession, root: str) -> DataFrame:
    return snap.lifecycle_counters(lifecycle_events(spark, root), *log_days(spark, root))


def lifecycle_counters(spark: SparkSession, root: str) -> DataFrame:
    return _counters(spark, root)


def daily_changes(spark: SparkSession, root: str) -> DataFrame:
    return snap.daily_changes(_counters(spark, root))


def trend_report(spark: SparkSession, root: str) -> DataFrame:
    return snap.trend_report(_counters(spark, root))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    return snap.reconcile_counts(_counters(spark, root))


def users_with_shops(spark: SparkSession, root: str, user_status=None, shop_status=None) -> DataFrame:
    events = lifecycle_events(spark, root)
    return snap.users_with_shops(snap.last_day_users(events), snap.last_day_shops(events),
                                 user_status, shop_status)


def user_shop_stats(spark: SparkSession, root: str) -> DataFrame:
    events = lifecycle_events(spark, root)
    return snap.user_shop_stats(snap.last_day_users(events), snap.last_day_shops(events))


def shops_per_user(spark: SparkSession, root: str) -> DataFrame:
    events = lifecycle_events(spark, root)
    return snap.shops_per_user(snap.last_day_users(events), snap.last_day_shops(events))


def journey_stages(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Funnel stage of every user as of an instant."""
    events = lifecycle_events(spark, root)
    payments = table(spark, root, "invoice_payments")
    return _stages(events, billing.invoice_status(table(spark, root, "invoices"), payments, as_of), payments)


def _stages(events: DataFrame, status: DataFrame, payments: DataFrame) -> DataFrame:
    overdue = status.filter(F.col("status") == "OVERDUE").select("user_id")
    paying = payments.filter(F.col("status") == "COMPLETED").select("user_id")
    return snap.journey_stages(snap.last_day_users(events), snap.last_day_shops(events),
                               overdue, paying)


def journey_funnel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Users per journey stage as of an instant, the funnel of the lifecycle dashboard."""
    return snap.journey_funnel(journey_stages(spark, root, as_of))


def customer_overview(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Each user's journey stage, shops, orders, spending, unpaid invoices and reviews."""
    events = lifecycle_events(spark, root)
    payments = table(spark, root, "invoice_payments")
    states = billing.invoice_status(table(spark, root, "invoices"), payments, as_of)
    return snap.customer_overview(_stages(events, states, payments), snap.last_day_shops(events),
                                  table(spark, root, "shop_orders"), table(spark, root, "shop_order_payments"),
                                  states, table(spark, root, "shop_reviews"))


def journey_conversion(spark: SparkSession, root: str) -> DataFrame:
    """By signup date, how many users went on to open a shop and to pay, and how soon."""
    events = cut_lineage(clean_event_log(spark, root, LIFECYCLE_EVENT_TYPES))
    users = (entity_registry(events).filter((F.col("entity_type") == "USER") & F.col("created_time").isNotNull())
             .select(F.col("entity_id").alias("user_id"), "created_time"))
    return snap.journey_conversion(users, shop_fields(events, ["SHOP_CREATED"]),
                                   table(spark, root, "invoice_payments"))


def journey_history(spark: SparkSession, root: str) -> DataFrame:
    """How long each user stayed in each journey stage, up to the last day of the log."""
    events = lifecycle_events(spark, root)
    return snap.journey_history(snap.user_facts(events), snap.shop_facts(events), table(spark, root, "invoices"),
                                table(spark, root, "invoice_payments"), log_days(spark, root)[1])


#: Day of the shipped incremental snapshot job.
SNAPSHOT_DAY = "2025-02-01"


def _snapshot_day(spark: SparkSession, root: str, entity: str, day, previous: DataFrame | None,
                  out_dir: str | None) -> DataFrame:
    """Fold ``day`` into the snapshot of the day before; without one, fold the log up to ``day``."""
    fold_day = snap.user_snapshot if entity == "user" else snap.shop_snapshot
    schema = snap.USER_SNAPSHOT_SCHEMA if entity == "user" else snap.SHOP_SNAPSHOT_SCHEMA
    columns = snap.USER_SNAPSHOT_COLUMNS if entity == "user" else snap.SHOP_SNAPSHOT_COLUMNS
    path = work_dir(spark, f"{entity}_snapshot_day", out_dir)
    the_day = F.lit(str(day)).cast("date")
    if previous is None:
        stored = read_if_written(spark, path, schema)
        if stored is not None:
            kept = stored.filter(F.col("snapshot_date") == F.date_sub(the_day, 1))
            previous = None if kept.isEmpty() else kept
    read = _before_end_of(day)
    if previous is not None:
        read = read & (F.col("event_time") >= the_day.cast("timestamp"))
    today = fold_day(lifecycle_slice(spark, root, read), previous, day)
    replace_day(today, path, day)
    return (spark.read.schema(schema).parquet(path)
            .filter(F.col("snapshot_date") == the_day).select(*columns))


def user_snapshot_day(spark: SparkSession, root: str, day=SNAPSHOT_DAY, previous: DataFrame | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """The daily job: fold one day's account events into the previous day's snapshot
    and replace that day's partition, so a rerun of the day changes nothing.

    The snapshot of the day before is ``previous`` or what an earlier run left in
    ``out_dir``; only the day's events are then read. Without either, the log is
    folded up to the day.
    """
    return _snapshot_day(spark, root, "user", day, previous, out_dir)


def shop_snapshot_day(spark: SparkSession, root: str, day=SNAPSHOT_DAY, previous: DataFrame | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """The daily shop job: fold one day's shop events into the previous day's shop
    snapshot and replace that day's partition."""
    return _snapshot_day(spark, root, "shop", day, previous, out_dir)
