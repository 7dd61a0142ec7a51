"""Shared pieces of the table-level jobs.

A job takes a session and the folder holding the tables, reads what it needs
and returns a lazy DataFrame. The defaults below are the reporting settings the
jobs ship with; every job also accepts them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.operators.events import accepted_events, stored_names
from tallyline.schemas import CLEAN_EVENT_COLUMNS
from tallyline.session import apply_recommended_conf, cut_lineage
from tallyline.sources.tables import read_table

#: Reporting quarter of the shipped dashboard and statistics jobs (inclusive UTC dates).
PERIOD_START = "2025-01-01"
PERIOD_END = "2025-03-31"
#: Inclusive instants bounding the same quarter.
PERIOD_FIRST_INSTANT = "2025-01-01 00:00:00"
PERIOD_LAST_INSTANT = "2025-03-31 23:59:59.999999"
#: Instant at which billing and journey states are evaluated: the end of the quarter.
AS_OF = "2025-04-01 00:00:00"


def prepare(spark: SparkSession) -> None:
    apply_recommended_conf(spark)


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "global_events")


#: Session setting naming the event table landed by ``event_ingest``; when set, jobs
#: read it instead of cleaning the raw log again.
LANDED_EVENTS_CONF = "spark.tallyline.landedEvents"
LANDED_EVENT_SCHEMA = ("event_id STRING, event_time TIMESTAMP, event_type STRING, event_metadata STRING, "
                       "caller_entity_id BIGINT, user_id BIGINT, extra_data STRING, partition_key STRING, "
                       "event_date DATE")


def clean_event_log(spark: SparkSession, root: str, types=None, where: Column | None = None) -> DataFrame:
    """The accepted, relabelled, de-duplicated event log, or the slice of it a job needs.

    ``types`` (canonical names) and ``where`` (a condition on columns that cleaning
    leaves unchanged: ids, times, payload) are applied to the raw rows, before the
    de-duplicating shuffle. Relabelling maps stored names one-to-one and copies of
    an event are identical, so filtering first gives the same rows, while the type
    and time predicates reach the Parquet scan and only the slice is shuffled.

    When the session names a landed event table (``LANDED_EVENTS_CONF``), that
    table is already clean and de-duplicated, so it is read and filtered as is,
    with no shuffle at all.
    """
    prepare(spark)
    landed = spark.conf.get(LANDED_EVENTS_CONF, None)
    if landed:
        events = spark.read.schema(LANDED_EVENT_SCHEMA).parquet(landed)
        if types:
            events = events.filter(F.col("event_type").isin(list(types)))
        if where is not None:
            events = events.filter(where)
        return events.select(*CLEAN_EVENT_COLUMNS)
    raw = raw_events(spark, root)
    if types:
        raw = raw.filter(F.col("event_type").isin(stored_names(types)))
    if where is not None:
        raw = raw.filter(where)
    return accepted_events(raw)


#: Account and shop event types, the input of every lifecycle job.
LIFECYCLE_EVENT_TYPES = [
    "ACCOUNT_CREATED", "ACCOUNT_DELETED", "ACCOUNT_DEACTIVATED", "ACCOUNT_REACTIVATED",
    "SHOP_CREATED", "SHOP_DELETED", "SHOP_DEACTIVATED", "SHOP_REACTIVATED",
]


def lifecycle_slice(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """The raw account and shop events (optionally narrowed by ``where``, for example a
    time range), as a lazy scan whose type and time predicates reach Parquet."""
    raw = raw_events(spark, root).filter(F.col("event_type").isin(stored_names(LIFECYCLE_EVENT_TYPES)))
    return raw if where is None else raw.filter(where)


def lifecycle_events(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """The raw account and shop events, read from the log once and stored.

    Lifecycle jobs use them in several branches; stored in the shared checkpoint
    folder, the branches read this small slice instead of scanning the whole
    event log again each. Rows keep their stored type names and payloads, so
    every rule that applies to the raw log applies unchanged. Jobs whose day
    range spans the whole log take their bounds from the log itself; jobs over a
    date range pass it as ``where`` so only that range is read and stored.
    """
    return cut_lineage(lifecycle_slice(spark, root, where))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)
