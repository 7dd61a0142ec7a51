"""The event log: cleaning, lookups, timelines and event statistics.

Raw events carry a free-form JSON payload and three generations of type names.
:func:`clean_events` is the single gate every downstream operator relies on: it
relabels types, splits off unusable rows with a reason, derives the date and the
hourly partition key, and keeps one row per ``event_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.functions.json import is_json_object, parse_payload, payload
from tallyline.functions.text import normalize_event_type
from tallyline.functions.time import partition_key
from tallyline.operators.ranking import null_safe_join, range_row_number
from tallyline.schemas import (
    CLEAN_EVENT_COLUMNS, ERROR_EVENT_TYPES, EVENT_TYPES, LEGACY_EVENT_TYPES, ROLLUP_EVENT_TYPES,
    SECURITY_EVENT_TYPES, SYSTEM_HEALTH_EVENT_TYPES,
)
from tallyline.sources.tables import time_filter


def stored_names(canonical: Sequence[str]) -> list[str]:
    """Every stored type name (canonical or legacy) that relabels into ``canonical``.

    Filtering on stored names lets the predicate reach the Parquet scan, which a
    filter on the relabelled column cannot.
    """
    wanted = set(canonical)
    return sorted(wanted | {old for old, new in LEGACY_EVENT_TYPES.items() if new in wanted})


def relabel(events: DataFrame) -> DataFrame:
    """Replace legacy type names by their canonical names."""
    return events.withColumn("event_type", normalize_event_type("event_type"))


def reject_reason(events: DataFrame) -> DataFrame:
    """Add ``reject_reason``: NULL for a usable event."""
    blank_type = F.col("event_type").isNull() | (F.trim(F.col("event_type")) == "")
    bad_payload = F.col("event_metadata").isNotNull() & ~is_json_object("event_metadata")
    return events.withColumn(
        "reject_reason",
        F.when(blank_type, F.lit("missing event_type"))
         .when(bad_payload, F.lit("payload is not a JSON object")))


def clean_events(raw: DataFrame, dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split raw events into ``(accepted, rejected)``.

    Accepted rows have canonical types, ``event_date`` (UTC) and
    ``partition_key`` (``yyyy-MM-ddTHH:00:00``), one row per ``event_id`` (with
    ``dedup=False`` the copies stay, for a caller that removes them within its
    own shuffle). Rejected rows keep their input columns and gain
    ``reject_reason``; accepted rows before de-duplication plus rejected rows are
    exactly the input.
    """
    checked = reject_reason(raw)
    rejected = checked.filter(F.col("reject_reason").isNotNull())
    accepted = (
        relabel(checked.filter(F.col("reject_reason").isNull()).drop("reject_reason"))
        .withColumn("event_date", F.to_date("event_time"))
        .withColumn("partition_key", partition_key("event_time", "hour")))
    if dedup:
        accepted = accepted.dropDuplicates(["event_id"])
    return accepted.select(*CLEAN_EVENT_COLUMNS), rejected


def dedup_for_write(accepted: DataFrame) -> DataFrame:
    """Drop repeated event ids and lay rows out for a write partitioned by
    ``event_date``, in one shuffle.

    Copies of an event share its time, hence its date and its salt (a hash of the
    id), so grouping on ``(event_date, salt, event_id)`` right after shuffling on
    ``(event_date, salt)`` needs no second exchange, and a busy day still spreads
    over as many tasks as there are salts.
    """
    salts = int(accepted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = accepted.withColumn("_salt", F.pmod(F.xxhash64("event_id"), F.lit(salts)))
    return (salted.repartition("event_date", "_salt")
            .dropDuplicates(["event_date", "_salt", "event_id"]).drop("_salt"))


def accepted_events(raw: DataFrame) -> DataFrame:
    return clean_events(raw)[0]


def filter_window(events: DataFrame, start=None, end=None, column: str = "event_time") -> DataFrame:
    cond = time_filter(F.col(column), start, end)
    return events if cond is None else events.filter(cond)


def filter_types(events: DataFrame, types: Sequence[str] | None) -> DataFrame:
    """Keep the listed types; an empty or missing list keeps everything."""
    return events.filter(F.col("event_type").isin(list(types))) if types else events


# Lookups and timelines -------------------------------------------------------------------------

def event_by_id(events: DataFrame, event_id: str) -> DataFrame:
    """The one event with this id (compared as text), or no row."""
    return (events.filter(F.col("event_id") == F.lit(str(event_id)))
            .select("event_id", "event_time", "event_type", "event_metadata")
            .dropDuplicates(["event_id"]))


def timeline(events: DataFrame) -> DataFrame:
    """Newest-first numbering: ``rank`` by ``(event_time, event_id)`` descending."""
    shown = events.select("event_id", "event_time", "event_type", "event_metadata")
    return (range_row_number(shown, ["event_time", "event_id"], descending=True)
            .select("rank", *shown.columns))


def user_events(events: DataFrame, user_id, types=None, start=None, end=None) -> DataFrame:
    """A user's events by the ``user_id`` column (never the payload), newest first."""
    kept = filter_window(filter_types(events.filter(F.col("user_id") == F.lit(user_id)), types),
                         start, end)
    return timeline(kept)


def _payload_match(events: DataFrame, key: str, value) -> DataFrame:
    return events.filter(payload("event_metadata", key) == F.lit(str(value)))


def shop_events(events: DataFrame, shop_id, types=None, start=None, end=None) -> DataFrame:
    """Events whose payload ``shop_id`` equals the id, JSON number or string; newest first."""
    kept = filter_window(filter_types(_payload_match(events, "shop_id", shop_id), types), start, end)
    return timeline(kept)


def product_events(events: DataFrame, product_id, types=None, start=None, end=None) -> DataFrame:
    """Events whose payload ``product_id`` equals the id; newest first."""
    kept = filter_window(filter_types(_payload_match(events, "product_id", product_id), types),
                         start, end)
    return timeline(kept)


def error_events(events: DataFrame, types=None, start=None, end=None) -> DataFrame:
    """The four error types (a type list can only narrow them), with the message text."""
    allowed = [t for t in ERROR_EVENT_TYPES if not types or t in set(types)]
    kept = filter_window(events.filter(F.col("event_type").isin(allowed)), start, end)
    return kept.select("event_id", "event_time", "event_type", "user_id",
                       payload("event_metadata", "error_message").alias("error_message"))


def security_events(events: DataFrame, user_id=None, start=None, end=None) -> DataFrame:
    """Security events with the payload's address and agent."""
    kept = events.filter(F.col("event_type").isin(SECURITY_EVENT_TYPES))
    if user_id is not None:
        kept = kept.filter(F.col("user_id") == F.lit(user_id))
    kept = filter_window(kept, start, end)
    parsed = parse_payload("event_metadata")
    return kept.select("event_id", "event_time", "event_type", "user_id",
                       parsed.getItem("ip_address").alias("ip_address"),
                       parsed.getItem("user_agent").alias("user_agent"))


def page_events(events: DataFrame, skip: int = 0, limit: int = 10) -> DataFrame:
    """Offset paging in ``(event_time, event_id)`` order; ``rank`` is the 1-based position.

    Events are counted per hour. Only the hours that overlap the page are put in
    order, by range, so a busy hour is spread over many tasks.
    """
    shown = events.select("event_id", "event_time", "event_type", "event_metadata")
    if limit <= 0:
        return shown.limit(0).select(F.lit(0).cast("bigint").alias("rank"), *shown.columns)
    timed = shown.withColumn("_hour", F.date_trunc("hour", "event_time"))
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (timed.groupBy("_hour").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .filter((F.col("_before") < skip + limit) & (F.col("_before") + F.col("_n") > skip)))
    kept = null_safe_join(timed, hours.select("_hour", "_before"), ["_hour"])
    ranked = range_row_number(kept, ["event_time", "event_id"])
    first = ranked.agg(F.min("_before")).first()[0] or 0
    return (ranked.withColumn("rank", F.col("rank") + first)
            .filter(F.col("rank").between(skip + 1, skip + limit)).select("rank", *shown.columns))


# Statistics ----------------------------------------------------------------------------------

def _names_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    schema = T.StructType([T.StructField("event_type", T.StringType(), False)])
    return spark.createDataFrame([(n,) for n in names], schema)


def event_stats(events: DataFrame, start=None, end=None, types=None) -> DataFrame:
    """Counts per canonical type (every enum name present, zeros included) plus totals.

    One aggregation with grouping sets gives the per-type counts and the grand
    totals (all events, distinct non-null users) together.
    """
    kept = filter_types(filter_window(events, start, end), types)
    agg = (kept.rollup("event_type")
           .agg(F.count(F.lit(1)).alias("events"),
                F.countDistinct("user_id").alias("_users"),
                F.grouping("event_type").alias("_grand")))
    per_type = agg.filter(F.col("_grand") == 0).select("event_type", "events")
    totals = agg.filter(F.col("_grand") == 1).select(
        F.col("events").alias("total_events"), F.col("_users").alias("unique_users"),
        F.lit(1).alias("_k"))
    names = _names_frame(events.sparkSession, list(types) if types else EVENT_TYPES)
    full = (names.join(per_type, "event_type", "full")
            .withColumn("events", F.coalesce("events", F.lit(0)).cast("bigint"))
            .withColumn("_k", F.lit(1)))
    return (full.join(F.broadcast(totals), "_k", "left")
            .select("event_type", "events",
                    F.coalesce("total_events", F.lit(0)).cast("bigint").alias("total_events"),
                    F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users")))


def system_health_stats(events: DataFrame, start=None, end=None) -> DataFrame:
    """Exactly six rows, one per system health type, with the total over the six."""
    kept = filter_window(events.filter(F.col("event_type").isin(SYSTEM_HEALTH_EVENT_TYPES)),
                         start, end)
    counts = kept.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    names = _names_frame(events.sparkSession, SYSTEM_HEALTH_EVENT_TYPES)
    joined = names.join(F.broadcast(counts), "event_type", "left").withColumn(
        "events", F.coalesce("events", F.lit(0)).cast("bigint"))
    return joined.withColumn("total_events", F.sum("events").over(Window.partitionBy()).cast("bigint"))


def rollup_status(events: DataFrame, metric_type=None, start=None, end=None) -> DataFrame:
    """Rollup runs per payload ``metric_type``: all, completed, failed and started events.

    "In progress" counts every started run, finished or not.
    """
    kept = filter_window(events.filter(F.col("event_type").isin(ROLLUP_EVENT_TYPES)), start, end)
    kept = kept.withColumn("metric_type", payload("event_metadata", "metric_type"))
    if metric_type is not None:
        kept = kept.filter(F.col("metric_type") == F.lit(metric_type))
    t = F.col("event_type")
    return kept.groupBy("metric_type").agg(
        F.count(F.lit(1)).alias("total_rollups"),
        F.count_if(t == "METRICS_ROLLUP_COMPLETED").alias("successful_rollups"),
        F.count_if(t == "METRICS_ROLLUP_FAILED").alias("failed_rollups"),
        F.count_if(t == "METRICS_ROLLUP_STARTED").alias("in_progress_rollups"))


def events_by_day_and_type(raw: DataFrame) -> DataFrame:
    """Distinct event ids per UTC date and stored type (no relabelling)."""
    return (raw.select(F.to_date("event_time").alias("event_date"), "event_type", "event_id")
            .groupBy("event_date", "event_type")
            .agg(F.countDistinct("event_id").alias("count")))


def event_dates(raw: DataFrame) -> DataFrame:
    """Sorted distinct UTC event dates."""
    return raw.select(F.to_date("event_time").alias("event_date")).distinct().orderBy("event_date")


def event_series_by_type(daily: DataFrame) -> DataFrame:
    """One row per type: its dates ascending and the matching counts."""
    return (daily.groupBy("event_type")
            .agg(F.sort_array(F.collect_list(F.struct("event_date", "count"))).alias("_s"))
            .select("event_type", F.col("_s.event_date").alias("dates"),
                    F.col("_s.count").alias("counts")))


# Shapes shared by the reports ------------------------------------------------------------------

def union_aligned(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name, padding columns a frame lacks with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def by_time(df: DataFrame, descending: bool = False, time_col: str = "event_time",
            tie_col: str | None = None) -> DataFrame:
    """Series ascend (NULLs last) and timelines descend (NULLs first), as a
    relational database orders them by default; ``tie_col`` breaks ties."""
    order = [F.col(time_col).desc_nulls_first() if descending else F.col(time_col).asc_nulls_last()]
    if tie_col:
        order.append(F.col(tie_col).desc() if descending else F.col(tie_col).asc())
    return df.orderBy(*order)


def first_per_id(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Rows with a non-null ``key``, the first per key in ``order_cols`` order.

    A ``min`` over a struct of the order columns and the row, so partial
    aggregation keeps one row per key and map task even for a hot key.
    """
    others = [c for c in df.columns if c not in (key, *order_cols)]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in others])
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(packed).alias("_m"))
            .select(key, *[F.col(f"_m.{c}").alias(c) for c in (*order_cols, *others)]))


def series_by_key(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """One row per ``key`` with its ``x`` values ascending and the matching ``y`` values."""
    return (df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(x, y))).alias("_s"))
            .select(key, F.col(f"_s.{x}").alias(f"{x}s"), F.col(f"_s.{y}").alias(f"{y}s")))
