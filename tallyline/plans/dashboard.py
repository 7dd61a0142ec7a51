"""Jobs behind the lifecycle dashboard: the flow diagram and the daily series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import lifecycle
from tallyline.plans.common import PERIOD_END, PERIOD_START, lifecycle_events


def dated_within(start, end) -> Column:
    """Events dated within ``[start, end]`` (inclusive UTC dates), as a pushable time range."""
    lo = F.lit(str(start)).cast("date").cast("timestamp")
    hi = F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp")
    return (F.col("event_time") >= lo) & (F.col("event_time") < hi)


def lifecycle_flow(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Flow edges from users to shops and to active or deleted states over a date range."""
    return lifecycle.lifecycle_flow(lifecycle_events(spark, root, dated_within(start, end)), start, end)


def flow_nodes(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """The flow edges with numbered labels, ready for drawing."""
    events = lifecycle_events(spark, root, dated_within(start, end))
    return lifecycle.flow_nodes(lifecycle.lifecycle_flow(events, start, end))
