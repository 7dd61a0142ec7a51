"""Daily user and shop snapshots, and everything derived from them.

A snapshot for day D holds one row per ``(id, email)`` pair (shops: ``(id,
owner)``) with any fact dated on or before D, folding facts with ``max``: the
greatest creation, deletion and fact time so far. Instead of re-running the fold
once per day, :func:`fold_snapshots` aggregates facts per pair and day, takes a
running ``max`` over each pair's change days and expands each state over the
days until the pair's next change. Daily counts are computed from those change
points with +1/-1 deltas on a day spine, never from the expanded rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.math import cents
from tallyline.operators.lifecycle import account_fields, shop_fields
from tallyline.session import cut_lineage

USER_KEYS = ["id", "email"]
SHOP_KEYS = ["id", "shop_owner_id"]

USER_SNAPSHOT_COLUMNS = ["snapshot_date", "id", "email", "status", "created_time",
                         "deactivated_time", "event_time", "partition_key"]
SHOP_SNAPSHOT_COLUMNS = ["snapshot_date", "id", "shop_owner_id", "shop_name", "status",
                         "created_time", "deactivated_time", "event_time", "partition_key"]
USER_SNAPSHOT_SCHEMA = ("id BIGINT, email STRING, status BOOLEAN, created_time TIMESTAMP, "
                        "deactivated_time TIMESTAMP, event_time TIMESTAMP, partition_key STRING, "
                        "snapshot_date DATE")
SHOP_SNAPSHOT_SCHEMA = ("id BIGINT, shop_owner_id BIGINT, shop_name STRING, status BOOLEAN, "
                        "created_time TIMESTAMP, deactivated_time TIMESTAMP, event_time TIMESTAMP, "
                        "partition_key STRING, snapshot_date DATE")


# Facts ----------------------------------------------------------------------------------------

def user_facts(events: DataFrame, closing_types: Sequence[str] = ("ACCOUNT_DELETED",)) -> DataFrame:
    """Account creations and deletions with both id and email: ``id, email, day,
    created, deleted, event_time``. Deactivations count only when listed in
    ``closing_types``."""
    types = ["ACCOUNT_CREATED", *closing_types]
    acc = account_fields(events, types).filter(
        F.col("account_id").isNotNull() & F.col("email").isNotNull())
    created = F.col("event_type") == "ACCOUNT_CREATED"
    return acc.select(
        F.col("account_id").alias("id"), "email", F.to_date("event_time").alias("day"),
        F.when(created, F.col("event_time")).alias("created"),
        F.when(~created, F.col("event_time")).alias("deleted"), "event_time")


def shop_facts(events: DataFrame) -> DataFrame:
    """Shop creations and deletions with both shop id and owner."""
    shops = shop_fields(events, ["SHOP_CREATED", "SHOP_DELETED"]).filter(
        F.col("shop_id").isNotNull() & F.col("shop_owner_id").isNotNull())
    created = F.col("event_type") == "SHOP_CREATED"
    return shops.select(
        F.col("shop_id").alias("id"), "shop_owner_id", "shop_name",
        F.to_date("event_time").alias("day"),
        F.when(created, F.col("event_time")).alias("created"),
        F.when(~created, F.col("event_time")).alias("deleted"), "event_time")


def log_bounds(events: DataFrame) -> tuple:
    """First and last UTC event date of the whole log (one small aggregate)."""
    row = events.agg(F.min(F.to_date("event_time")).alias("lo"),
                     F.max(F.to_date("event_time")).alias("hi")).first()
    if row is None or row.lo is None:
        return None, None
    return row.lo, row.hi


# The fold -------------------------------------------------------------------------------------

def change_points(facts: DataFrame, keys: Sequence[str], with_name: bool = False) -> DataFrame:
    """Per pair and change day: the folded state after that day and the next change day."""
    keys = list(keys)
    aggs = [F.max("created").alias("d_created"), F.max("deleted").alias("d_deleted"),
            F.max("event_time").alias("d_event_time")]
    if with_name:
        aggs.append(F.max("shop_name").alias("d_name"))
    daily = facts.groupBy(*keys, "day").agg(*aggs)
    upto = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy(*keys).orderBy("day")
    cols = [*keys, "day",
            F.max("d_created").over(upto).alias("created_time"),
            F.max("d_deleted").over(upto).alias("deactivated_time"),
            F.max("d_event_time").over(upto).alias("event_time"),
            F.lead("day").over(nxt).alias("next_day")]
    if with_name:
        cols.append(F.max("d_name").over(upto).alias("shop_name"))
    return daily.select(*cols)


def expand_days(points: DataFrame, first_day, last_day) -> DataFrame:
    """One row per day each state holds, clipped to ``[first_day, last_day]``."""
    lo = F.greatest(F.col("day"), F.lit(str(first_day)).cast("date"))
    hi = F.least(F.coalesce(F.date_sub("next_day", 1), F.lit(str(last_day)).cast("date")),
                 F.lit(str(last_day)).cast("date"))
    return (points.filter(lo <= hi)
            .withColumn("snapshot_date", F.explode(F.sequence(lo, hi)))
            .withColumn("status", F.col("deactivated_time").isNull())
            .withColumn("partition_key", F.date_format("snapshot_date", "yyyy-MM-dd")))


#: Days that one task writes, from the change points that hold on them.
SPAN_DAYS = 7


def deal_spans(points: DataFrame, first_day, last_day) -> DataFrame:
    """Cut states at the borders of spans of days and shuffle them by span.

    What follows expands a state over the days of its span only, so a write by day
    needs no shuffle of the expanded rows, which are about ``SPAN_DAYS`` times as
    many. The shuffle is split by size, however many states hold on a span.
    """
    first, last = (F.lit(str(d)).cast("date") for d in (first_day, last_day))
    lo = F.greatest(F.col("day"), first)
    hi = F.least(F.coalesce(F.date_sub("next_day", 1), last), last)

    def span(day):
        return F.floor(F.date_diff(day, first) / SPAN_DAYS).cast("int")
    start = F.date_add(first, F.col("_span") * SPAN_DAYS)
    return (points.filter(lo <= hi).withColumns({"day": lo, "next_day": F.date_add(hi, 1)})
            .withColumn("_span", F.explode(F.sequence(span(F.col("day")), span(F.date_sub("next_day", 1)))))
            .withColumns({"day": F.greatest("day", start), "next_day": F.least("next_day", F.date_add(start, SPAN_DAYS))})
            .hint("rebalance", F.col("_span")).drop("_span"))


def fold_snapshots(facts: DataFrame, keys: Sequence[str], first_day, last_day,
                   with_name: bool = False, seed: DataFrame | None = None, to_write: bool = False) -> DataFrame:
    """Daily snapshots for every day of ``[first_day, last_day]``, laid out for a write by day if ``to_write``.

    ``seed`` is an earlier snapshot day (its rows act as facts dated that day),
    so a range can be rebuilt from the day before it instead of from the start.
    """
    if seed is not None:
        seed_facts = seed.select(
            *keys, *(["shop_name"] if with_name else []),
            F.col("snapshot_date").alias("day"), F.col("created_time").alias("created"),
            F.col("deactivated_time").alias("deleted"), "event_time")
        facts = facts.unionByName(seed_facts)
    points = change_points(facts, keys, with_name)
    return expand_days(deal_spans(points, first_day, last_day) if to_write else points, first_day, last_day)


def user_snapshots(events: DataFrame, first_day=None, last_day=None,
                   closing_types: Sequence[str] = ("ACCOUNT_DELETED",),
                   seed: DataFrame | None = None, to_write: bool = False) -> DataFrame:
    """User snapshots for every day of the log (or of the given range)."""
    if first_day is None or last_day is None:
        lo, hi = log_bounds(events)
        first_day = first_day or lo
        last_day = last_day or hi
    out = fold_snapshots(user_facts(events, closing_types), USER_KEYS, first_day, last_day, seed=seed, to_write=to_write)
    return out.select(*USER_SNAPSHOT_COLUMNS)


def shop_snapshots(events: DataFrame, first_day=None, last_day=None,
                   seed: DataFrame | None = None, to_write: bool = False) -> DataFrame:
    """Shop snapshots for every day of the log; the name is the greatest seen so far."""
    if first_day is None or last_day is None:
        lo, hi = log_bounds(events)
        first_day = first_day or lo
        last_day = last_day or hi
    out = fold_snapshots(shop_facts(events), SHOP_KEYS, first_day, last_day, with_name=True,
                         seed=seed, to_write=to_write)
    return out.select(*SHOP_SNAPSHOT_COLUMNS)


def _fold_one_day(facts: DataFrame, previous: DataFrame | None, day, keys: Sequence[str],
                  with_name: bool) -> DataFrame:
    """The previous snapshot's rows plus the day's facts, folded per pair with ``max``.

    Without a previous snapshot, all facts up to the day are folded.
    """
    day_lit = F.lit(str(day)).cast("date")
    todays = facts.filter(F.col("day") <= day_lit if previous is None else F.col("day") == day_lit)
    parts = [todays.select(*keys, *(["shop_name"] if with_name else []), "created", "deleted", "event_time")]
    if previous is not None:
        parts.append(previous.select(*keys, *(["shop_name"] if with_name else []),
                                     F.col("created_time").alias("created"),
                                     F.col("deactivated_time").alias("deleted"), "event_time"))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (latest_state(rows, keys, with_name)
            .withColumn("snapshot_date", day_lit)
            .withColumn("partition_key", F.date_format(day_lit, "yyyy-MM-dd")))


def user_snapshot(events: DataFrame, previous: DataFrame | None, day,
                  closing_types: Sequence[str] = ("ACCOUNT_DELETED",)) -> DataFrame:
    """One day's user snapshot: yesterday's snapshot plus the day's creations and
    deletions (and any listed closing type), folded per ``(id, email)``. Rows with a
    NULL id or email are dropped; deactivation, once set, stays."""
    return _fold_one_day(user_facts(events, closing_types), previous, day, USER_KEYS, False).select(
        *USER_SNAPSHOT_COLUMNS)


def shop_snapshot(events: DataFrame, previous: DataFrame | None, day) -> DataFrame:
    """One day's shop snapshot folded per ``(id, shop_owner_id)``; the name is the greatest."""
    return _fold_one_day(shop_facts(events), previous, day, SHOP_KEYS, True).select(*SHOP_SNAPSHOT_COLUMNS)


def backfill_snapshots(events: DataFrame, entity: str, start=None, end=None,
                       seed: DataFrame | None = None) -> DataFrame:
    """Snapshots of ``entity`` (``user`` or ``shop``) for every day of a range, each
    bound defaulting to the first or last event date; ``seed`` is the snapshot of
    the day before ``start``. Equals running the one-day fold day after day."""
    if entity == "user":
        return user_snapshots(events, start, end, seed=seed)
    if entity == "shop":
        return shop_snapshots(events, start, end, seed=seed)
    raise ValueError(f"unknown entity {entity!r}")


def latest_state(facts: DataFrame, keys: Sequence[str], with_name: bool = False) -> DataFrame:
    """The fold over all facts: the snapshot of the log's last day, without expanding."""
    aggs = [F.max("created").alias("created_time"), F.max("deleted").alias("deactivated_time"),
            F.max("event_time").alias("event_time")]
    if with_name:
        aggs.append(F.max("shop_name").alias("shop_name"))
    return (facts.groupBy(*keys).agg(*aggs)
            .withColumn("status", F.col("deactivated_time").isNull()))


def state_as_of(events: DataFrame, as_of) -> DataFrame:
    """User account state at an instant: the fold over facts at or before ``as_of``."""
    facts = user_facts(events).filter(F.col("event_time") <= F.lit(str(as_of)).cast("timestamp"))
    return latest_state(facts, USER_KEYS).select(
        "id", "email", "status", "created_time", "deactivated_time")


# Daily counts from change points ---------------------------------------------------------------

def day_spine(spark: SparkSession, first_day, last_day) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date"))).alias("day"))


def _running_counts(spark: SparkSession, deltas: DataFrame, names: Sequence[str],
                    first_day, last_day) -> DataFrame:
    """Turn per-day deltas (``day``, one column per name) into running totals on the spine.

    Deltas dated before ``first_day`` are folded into the first day. The window
    runs over one row per day.
    """
    first = F.lit(str(first_day)).cast("date")
    per_day = (deltas.withColumn("day", F.greatest(F.col("day"), first))
               .groupBy("day").agg(*[F.sum(n).alias(n) for n in names]))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    spine = day_spine(spark, first_day, last_day)
    joined = spine.join(per_day, "day", "left")
    return joined.select("day", *[F.coalesce(F.sum(n).over(w), F.lit(0)).cast("bigint").alias(n)
                                  for n in names])


def _pair_intervals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per pair: the first fact day, first creation day and first deletion day."""
    return facts.groupBy(*keys).agg(
        F.min("day").alias("first_day"),
        F.min(F.when(F.col("created").isNotNull(), F.col("day"))).alias("created_day"),
        F.min(F.when(F.col("deleted").isNotNull(), F.col("day"))).alias("deleted_day"))


def _active_islands(pairs: DataFrame) -> DataFrame:
    """Merge each id's active intervals ``[first_day, deleted_day)`` into islands.

    Returns ``id, start, stop`` (``stop`` NULL when still active), so that an id
    active on a day is counted once however many pairs it has.
    """
    far = F.lit("9999-12-31").cast("date")
    iv = (pairs.select("id", F.col("first_day").alias("a"),
                       F.coalesce("deleted_day", far).alias("b"))
          .filter(F.col("a") < F.col("b")))
    w = Window.partitionBy("id").orderBy("a", "b")
    prev_reach = F.max("b").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = iv.withColumn("_new", F.when(prev_reach.isNull() | (F.col("a") > prev_reach), 1).otherwise(0))
    islands = marked.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (islands.groupBy("id", "_island").agg(F.min("a").alias("start"), F.max("b").alias("stop"))
            .withColumn("stop", F.when(F.col("stop") < far, F.col("stop"))))


def _entity_deltas(facts: DataFrame, keys: Sequence[str], created: str, closed: str,
                   active: str) -> DataFrame:
    pairs = cut_lineage(_pair_intervals(facts, keys))
    per_id = pairs.groupBy("id").agg(F.min("created_day").alias("c"), F.min("deleted_day").alias("d"))
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    created_d = per_id.filter(F.col("c").isNotNull()).select(
        F.col("c").alias("day"), one.alias(created), zero.alias(closed), zero.alias(active))
    closed_d = per_id.filter(F.col("d").isNotNull()).select(
        F.col("d").alias("day"), zero.alias(created), one.alias(closed), zero.alias(active))
    islands = _active_islands(pairs)
    starts = islands.select(F.col("start").alias("day"), zero.alias(created), zero.alias(closed),
                            one.alias(active))
    stops = islands.filter(F.col("stop").isNotNull()).select(
        F.col("stop").alias("day"), zero.alias(created), zero.alias(closed), (-one).alias(active))
    return created_d.unionByName(closed_d).unionByName(starts).unionByName(stops)


COUNTER_NAMES = ["users_created", "users_deactivated", "shops_created", "shops_deleted",
                 "active_users", "active_shops"]


def lifecycle_counters(events: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Per snapshot day: distinct users and shops created, closed and active.

    Equal to counting distinct ids over each day's snapshot rows, computed from
    per-id change days so the work grows with facts, not with ids times days.
    """
    spark = events.sparkSession
    if first_day is None or last_day is None:
        lo, hi = log_bounds(events)
        first_day = first_day or lo
        last_day = last_day or hi
    users = _entity_deltas(user_facts(events), USER_KEYS, "users_created", "users_deactivated",
                           "active_users")
    shops = _entity_deltas(shop_facts(events), SHOP_KEYS, "shops_created", "shops_deleted",
                           "active_shops")
    deltas = users.unionByName(shops, allowMissingColumns=True).fillna(0)
    return _running_counts(spark, deltas, COUNTER_NAMES, first_day, last_day).select(
        "day", *COUNTER_NAMES)


def lifecycle_counters_from_snapshots(users: DataFrame, shops: DataFrame) -> DataFrame:
    """The same counters computed directly over expanded snapshots (a cross-check)."""
    def per_day(s, created, closed, active):
        return s.groupBy(F.col("snapshot_date").alias("day")).agg(
            F.countDistinct(F.when(F.col("created_time").isNotNull(), F.col("id"))).alias(created),
            F.countDistinct(F.when(F.col("deactivated_time").isNotNull(), F.col("id"))).alias(closed),
            F.countDistinct(F.when(F.col("status"), F.col("id"))).alias(active))
    u = per_day(users, "users_created", "users_deactivated", "active_users")
    s = per_day(shops, "shops_created", "shops_deleted", "active_shops")
    both = u.join(s, "day", "full").fillna(0)
    return both.select("day", *[F.col(n).cast("bigint").alias(n) for n in COUNTER_NAMES])


def snapshot_row_counts(events: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Rows and active rows per snapshot day, for users and for shops, from change days."""
    spark = events.sparkSession
    if first_day is None or last_day is None:
        lo, hi = log_bounds(events)
        first_day = first_day or lo
        last_day = last_day or hi
    out = None
    for entity, facts, keys in (("user", user_facts(events), USER_KEYS),
                                ("shop", shop_facts(events), SHOP_KEYS)):
        pairs = cut_lineage(_pair_intervals(facts, keys))
        one = F.lit(1).cast("bigint")
        zero = F.lit(0).cast("bigint")
        starts = pairs.select(F.col("first_day").alias("day"), one.alias("rows"),
                              F.when(F.col("deleted_day").isNull() | (F.col("deleted_day") > F.col("first_day")), one)
                              .otherwise(zero).alias("active_rows"))
        stops = pairs.filter(F.col("deleted_day") > F.col("first_day")).select(
            F.col("deleted_day").alias("day"), zero.alias("rows"), (-one).alias("active_rows"))
        counts = _running_counts(spark, starts.unionByName(stops), ["rows", "active_rows"],
                                 first_day, last_day)
        counts = counts.select(F.lit(entity).alias("entity"), F.col("day").alias("snapshot_date"),
                               "rows", "active_rows")
        out = counts if out is None else out.unionByName(counts)
    return out


# Dashboard series over all snapshot rows --------------------------------------------------------

def created_by_day(facts: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Distinct ids per date of ``created_time`` over every snapshot row of every day.

    The created times that ever appear in a snapshot are exactly the folded
    values at the change days, so no expansion is needed.
    """
    points = change_points(facts, keys)
    return (points.select("id", F.to_date("created_time").alias("created_date"))
            .groupBy("created_date").agg(F.countDistinct("id").alias(label)))


def users_and_shops_by_day(users_by_day: DataFrame, shops_by_day: DataFrame) -> DataFrame:
    """Both series on one date axis, joined by date; 0 where a date is missing."""
    u = users_by_day.filter(F.col("created_date").isNotNull())
    s = shops_by_day.filter(F.col("created_date").isNotNull())
    return (u.join(s, "created_date", "full")
            .select("created_date", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    F.coalesce("shops", F.lit(0)).cast("bigint").alias("shops")))


# Counter reports ----------------------------------------------------------------------------------

def _long_counters(counters: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{n}', {n}" for n in COUNTER_NAMES)
    return counters.select("day", F.expr(f"stack({len(COUNTER_NAMES)}, {stack}) as (counter, value)"))


def daily_changes(counters: DataFrame) -> DataFrame:
    """Each counter less its value on the previous recorded day (NULL on the first)."""
    w = Window.partitionBy("counter").orderBy("day")
    long = _long_counters(counters)
    return long.select("day", "counter", F.col("value").cast("bigint").alias("value"),
                       (F.col("value") - F.lag("value").over(w)).cast("bigint").alias("change"))


def trend_report(counters: DataFrame) -> DataFrame:
    """Per counter: last minus first value, and that over (days - 1); no rows under two days."""
    long = _long_counters(counters)
    agg = long.groupBy("counter").agg(
        F.max_by("value", "day").alias("_last"), F.min_by("value", "day").alias("_first"),
        F.countDistinct("day").alias("_days"))
    return (agg.filter(F.col("_days") >= 2)
            .select("counter", (F.col("_last") - F.col("_first")).cast("bigint").alias("total_change"),
                    ((F.col("_last") - F.col("_first")) / (F.col("_days") - 1)).cast("double")
                    .alias("average_daily_change")))


def reconcile_counts(counters: DataFrame) -> DataFrame:
    """Days where active is not created minus closed, or a counter is negative."""
    c = F.col
    smallest = F.least(*[c(n) for n in COUNTER_NAMES])
    checks = F.array(
        F.struct(F.lit("users_balance").alias("check"),
                 (c("users_created") - c("users_deactivated")).alias("expected"),
                 c("active_users").alias("actual")),
        F.struct(F.lit("shops_balance").alias("check"),
                 (c("shops_created") - c("shops_deleted")).alias("expected"),
                 c("active_shops").alias("actual")),
        F.struct(F.lit("negative").alias("check"), smallest.alias("expected"),
                 F.lit(0).cast("bigint").alias("actual")))
    exploded = counters.select("day", F.explode(checks).alias("x")).select("day", "x.*")
    failing = ((c("check") == "negative") & (c("expected") < 0)) | \
              ((c("check") != "negative") & (c("expected") != c("actual")))
    return exploded.filter(failing).select(
        "day", "check", c("expected").cast("bigint").alias("expected"),
        c("actual").cast("bigint").alias("actual"))


# Day-to-day sets and per-user views ----------------------------------------------------------------

def active_set(events: DataFrame, day) -> DataFrame:
    """Previous day's active ids plus the day's creations, less its closures."""
    d = F.lit(str(day)).cast("date")
    facts = user_facts(events)
    before = latest_state(facts.filter(F.col("day") < d), USER_KEYS)
    previous = before.filter("status").select("id")
    today = facts.filter(F.col("day") == d)
    created = today.filter(F.col("created").isNotNull()).select("id")
    closed = today.filter(F.col("deleted").isNotNull()).select("id").distinct()
    return previous.unionByName(created).distinct().join(closed, "id", "left_anti")


def last_day_users(events: DataFrame) -> DataFrame:
    return latest_state(user_facts(events), USER_KEYS)


def last_day_shops(events: DataFrame) -> DataFrame:
    return latest_state(shop_facts(events), SHOP_KEYS, with_name=True)


def users_with_shops(users: DataFrame, shops: DataFrame, user_status: bool | None = None,
                     shop_status: bool | None = None) -> DataFrame:
    """Each user row with each shop it owns (left outer join on the owner)."""
    u = users.select(F.col("id").alias("user_id"), "email", F.col("status").alias("user_status"))
    s = shops.select(F.col("id").alias("shop_id"), F.col("shop_owner_id").alias("user_id"),
                     "shop_name", F.col("status").alias("shop_status"))
    if user_status is not None:
        u = u.filter(F.col("user_status") == F.lit(user_status))
    if shop_status is not None:
        s = s.filter(F.col("shop_status") == F.lit(shop_status))
    return u.join(s, "user_id", "left").select(
        "user_id", "email", "user_status", "shop_id", "shop_name", "shop_status")


def _active_user_shop_counts(users: DataFrame, shops: DataFrame) -> DataFrame:
    active = users.filter("status").select("id").distinct()
    owned = shops.select(F.col("shop_owner_id").alias("id"), F.col("id").alias("shop_id"))
    return (active.join(owned, "id", "left").groupBy("id")
            .agg(F.countDistinct("shop_id").alias("shops")))


def user_shop_stats(users: DataFrame, shops: DataFrame) -> DataFrame:
    """Active users, the distinct shops they own (closed included), the mean and the share
    owning any; ratios are 0 without active users."""
    per_user = _active_user_shop_counts(users, shops)
    agg = per_user.agg(F.count(F.lit(1)).alias("active_users"),
                       F.coalesce(F.sum("shops"), F.lit(0)).alias("shops"),
                       F.count_if(F.col("shops") > 0).alias("_with"))
    return agg.select(
        F.col("active_users").cast("bigint"), F.col("shops").cast("bigint"),
        F.coalesce(F.try_divide(F.col("shops").cast("double"), F.col("active_users")), F.lit(0.0))
        .alias("mean_shops"),
        F.coalesce(F.try_divide(F.col("_with") * 100.0, F.col("active_users")), F.lit(0.0))
        .alias("percent_with_shops"))


def shops_per_user(users: DataFrame, shops: DataFrame) -> DataFrame:
    """Histogram of shops per active user, dense from 0 to the maximum, with percentages."""
    per_user = _active_user_shop_counts(users, shops)
    hist = per_user.groupBy(F.col("shops").cast("bigint").alias("shops")).agg(
        F.count(F.lit(1)).alias("users"))
    bounds = per_user.agg(F.max("shops").alias("mx"), F.count(F.lit(1)).alias("total"))
    dense = bounds.filter(F.col("mx").isNotNull()).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("mx").cast("bigint"))).alias("shops"),
        "total")
    return (dense.join(hist, "shops", "left")
            .select("shops", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    F.coalesce(F.try_divide(F.coalesce("users", F.lit(0)) * 100.0, F.col("total")),
                               F.lit(0.0)).alias("percent")))


def journey_stages(users: DataFrame, shops: DataFrame, overdue_users: DataFrame,
                   paying_users: DataFrame) -> DataFrame:
    """Churn, Customer, Prospect or Lead per user; the first matching stage wins.

    Churn: every row of the user inactive, an overdue invoice, or shops that are
    all inactive. Customer: a completed invoice payment. Prospect: owns a shop.
    """
    per_user = users.groupBy(F.col("id").alias("user_id")).agg(
        F.bool_and(~F.col("status")).alias("all_closed"))
    per_owner = shops.groupBy(F.col("shop_owner_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("_shops"), F.bool_and(~F.col("status")).alias("shops_closed"))
    overdue = overdue_users.select("user_id").distinct().withColumn("_overdue", F.lit(True))
    paying = paying_users.select("user_id").distinct().withColumn("_paid", F.lit(True))
    j = (per_user.join(per_owner, "user_id", "left").join(overdue, "user_id", "left")
         .join(paying, "user_id", "left"))
    has_shop = F.coalesce(F.col("_shops"), F.lit(0)) > 0
    stage = (F.when(F.col("all_closed") | F.coalesce(F.col("_overdue"), F.lit(False))
                    | (has_shop & F.col("shops_closed")), F.lit("Churn"))
             .when(F.coalesce(F.col("_paid"), F.lit(False)), F.lit("Customer"))
             .when(has_shop, F.lit("Prospect"))
             .otherwise(F.lit("Lead")))
    return j.select("user_id", stage.alias("stage"))


#: Funnel stages, from the end of the journey back to its start.
JOURNEY_STAGES = ["Churn", "Customer", "Prospect", "Lead"]


def journey_funnel(stages: DataFrame) -> DataFrame:
    """Users per journey stage, every stage present (0 when empty), with its share
    of all users in percent (0 with no users)."""
    spark = stages.sparkSession
    names = spark.createDataFrame([(s,) for s in JOURNEY_STAGES], "stage string")
    counts = stages.groupBy("stage").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("users").over(Window.partitionBy())
    return (names.join(F.broadcast(counts), "stage", "left")
            .select("stage", F.coalesce("_n", F.lit(0)).cast("bigint").alias("users"))
            .withColumn("percent", F.coalesce(F.try_divide(F.col("users") * 100.0, total), F.lit(0.0))))


def journey_conversion(users: DataFrame, shops_created: DataFrame, payments: DataFrame) -> DataFrame:
    """Per signup date: users, how many opened a shop and paid, and the mean days until then.

    ``users`` holds ``user_id, created_time``; ``shops_created`` holds
    ``shop_owner_id, event_time``. A first shop or payment counts whenever it
    happened, even before the signup.
    """
    shop = (shops_created.filter(F.col("shop_owner_id").isNotNull())
            .groupBy(F.col("shop_owner_id").alias("user_id")).agg(F.min("event_time").alias("_shop")))
    paid = (payments.filter((F.col("status") == "COMPLETED") & F.col("completed_time").isNotNull())
            .groupBy("user_id").agg(F.min("completed_time").alias("_paid")))

    def days(until: str):
        return (F.unix_micros(until) - F.unix_micros("created_time")) / F.lit(86_400_000_000.0)

    return (users.join(shop, "user_id", "left").join(paid, "user_id", "left")
            .groupBy(F.to_date("created_time").alias("signup_date"))
            .agg(F.count(F.lit(1)).alias("users"), F.count("_shop").alias("opened_shop"),
                 F.count("_paid").alias("paid"), F.avg(days("_shop")).alias("mean_days_to_shop"),
                 F.avg(days("_paid")).alias("mean_days_to_payment")))


def customer_overview(stages: DataFrame, shops: DataFrame, orders: DataFrame, order_payments: DataFrame,
                      invoice_states: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per user of ``stages`` with shops, orders, spending, unpaid invoices and reviews.

    Each source is counted per user before it is joined, so a busy user's rows
    meet the user list as one row.
    """
    settled = F.coalesce(F.col("status").isin("PAID", "CANCELLED", "REFUNDED"), F.lit(False))
    parts = [
        shops.filter(F.col("status")).groupBy(F.col("shop_owner_id").alias("user_id"))
        .agg(F.countDistinct("id").alias("open_shops")),
        orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"),
                                      F.max("ordered_time").alias("last_order_time")),
        order_payments.filter(F.col("status") == "COMPLETED").groupBy("user_id")
        .agg(F.sum(F.col("amount").cast("decimal(24,2)")).cast("double").alias("amount_paid")),
        invoice_states.filter(~settled).groupBy("user_id").agg(F.count(F.lit(1)).alias("unpaid_invoices")),
        reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews")),
    ]
    out = stages.select("user_id", "stage")
    for part in parts:
        out = out.join(part, "user_id", "left")
    zero = {"open_shops": 0, "orders": 0, "amount_paid": 0.0, "unpaid_invoices": 0, "reviews": 0}
    return out.fillna(zero).select("user_id", "stage", "open_shops", "orders", "last_order_time", "amount_paid",
                                   "unpaid_invoices", "reviews")


def journey_history(users: DataFrame, shops: DataFrame, invoices: DataFrame, payments: DataFrame, last_day) -> DataFrame:
    """The runs of days that each user spent in one journey stage: ``user_id, first_day, last_day, stage, previous_stage``.

    ``users`` and ``shops`` are facts (see :func:`user_facts`). Everything that can
    change a stage becomes a step on its day: an account or shop opens or closes, an
    invoice goes overdue or is paid, a first payment completes. Running totals of a
    user's steps give the stage after each change, so no day without one is ever built.
    """
    accounts = cut_lineage(_pair_intervals(users, USER_KEYS))
    owned = cut_lineage(_pair_intervals(shops, SHOP_KEYS).drop("id").withColumnRenamed("shop_owner_id", "id"))

    def steps(df: DataFrame, day: str, name: str, by: int = 1) -> DataFrame:
        return df.filter(F.col(day).isNotNull()).select(F.col("id").alias("user_id"), F.col(day).alias("day"), F.lit(by).alias(name))

    def spans(pairs: DataFrame, name: str) -> list[DataFrame]:
        islands = _active_islands(pairs)
        return [steps(islands, "start", name), steps(islands, "stop", name, -1)]

    completed = payments.filter((F.col("status") == "COMPLETED") & F.col("completed_time").isNotNull())
    customers = completed.groupBy(F.col("user_id").alias("id")).agg(F.min(F.to_date("completed_time")).alias("day"))
    billed = invoices.filter(~F.col("status").isin("CANCELLED", "REFUNDED") & F.col("due_date").isNotNull()).select(
        "invoice_id", F.col("user_id").alias("id"), F.to_date("due_date").alias("_due"), cents("total_amount").alias("_total"))
    paid = (completed.groupBy("invoice_id", F.to_date("completed_time").alias("day")).agg(F.sum(cents("amount")).alias("_paid"))
            .join(billed.select("invoice_id", "id", "_due", "_total"), "invoice_id"))
    nothing = F.lit(0).cast("decimal(30,2)")
    by_day = Window.partitionBy("invoice_id").orderBy("day")
    # On its due date an invoice is judged by the payments up to then, and again on every later day with a payment.
    states = (paid.select("invoice_id", "id", "_due", "_total", F.greatest("day", "_due").alias("day"), "_paid")
              .unionByName(billed.select("*", F.col("_due").alias("day"), nothing.alias("_paid")))
              .groupBy("invoice_id", "id", "_total", "day").agg(F.sum("_paid").alias("_paid"))
              .withColumn("_paid", F.sum("_paid").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_late", ((F.col("_paid") <= 0) & (F.col("_paid") < F.col("_total"))).cast("int"))
              .withColumn("overdue", F.col("_late") - F.coalesce(F.lag("_late").over(by_day), F.lit(0))))
    late = states.filter("overdue <> 0").select(F.col("id").alias("user_id"), "day", "overdue")

    names = ["active", "shops", "active_shops", "paying", "overdue"]
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        *spans(accounts, "active"), steps(owned, "first_day", "shops"), *spans(owned, "active_shops"),
        steps(customers, "day", "paying"), late])
    known = accounts.groupBy(F.col("id").alias("user_id")).agg(F.min("first_day").alias("_known"))
    # What happened before the user was known counts from the first day on.
    daily = (known.select("user_id", F.col("_known").alias("day")).unionByName(
                 changes.join(known, "user_id").withColumn("day", F.greatest("day", "_known")).drop("_known"), allowMissingColumns=True)
             .filter(F.col("day") <= F.lit(str(last_day)).cast("date"))
             .groupBy("user_id", "day").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]))
    by_user = Window.partitionBy("user_id").orderBy("day")
    total = {n: F.sum(n).over(by_user.rowsBetween(Window.unboundedPreceding, 0)) for n in names}
    stage = (F.when((F.col("active") <= 0) | (F.col("overdue") > 0) | ((F.col("shops") > 0) & (F.col("active_shops") <= 0)), "Churn")
             .when(F.col("paying") > 0, "Customer").when(F.col("shops") > 0, "Prospect").otherwise("Lead"))
    staged = daily.select("user_id", "day", *[t.alias(n) for n, t in total.items()]).withColumn("stage", stage)
    runs = (staged.withColumn("previous_stage", F.lag("stage").over(by_user))
            .filter(F.col("previous_stage").isNull() | (F.col("previous_stage") != F.col("stage"))))
    until = F.coalesce(F.date_sub(F.lead("day").over(by_user), 1), F.lit(str(last_day)).cast("date"))
    return runs.select("user_id", F.col("day").alias("first_day"), until.alias("last_day"), "stage", "previous_stage")
