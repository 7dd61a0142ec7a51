"""Ordered numbering that never funnels a whole group into one task.

``row_number()`` over a window with no (or a hot) partition key sends every row
of the group to a single task. Here rows are first counted per time bucket
(hour or day); a window over those small counts gives each bucket its starting
offset, and rows are numbered only within ``(group, bucket)``. The result equals
one sequential numbering of the whole group.

Where no such bucket bounds the rows that sort together, :func:`range_row_number`
cuts the order itself into ranges of about equal size and numbers those.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import cut_lineage


def _orders(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def bucketed_row_number(df: DataFrame, order_cols: Sequence[str], bucket: Column,
                        partition_cols: Sequence[str] = (), descending: bool = False,
                        out: str = "rank", keep_range: tuple[int, int] | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row within ``partition_cols``.

    ``bucket`` must be monotone in the first order column (for example the hour
    of ``event_time``). ``keep_range=(lo, hi)`` keeps only positions in
    ``[lo, hi]`` and skips numbering buckets that cannot reach it, which makes
    offset paging cost one pass of counting.
    """
    parts = list(partition_cols)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    w = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    if keep_range is not None:
        lo, hi = keep_range
        offsets = offsets.filter((F.col("_offset") < hi) & (F.col("_offset") + F.col("_n") >= lo))
    joined = with_bucket.join(offsets.select(*parts, "_bucket", "_offset"), parts + ["_bucket"])
    inner = Window.partitionBy(*parts, "_bucket").orderBy(*_orders(order_cols, descending))
    ranked = joined.withColumn(out, (F.col("_offset") + F.row_number().over(inner)).cast("bigint"))
    if keep_range is not None:
        ranked = ranked.filter(F.col(out).between(keep_range[0], keep_range[1]))
    return ranked.drop("_bucket", "_offset")


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the columns ``on``, where a null equals a null; ``right`` only adds its other columns."""
    named = right.withColumnsRenamed({c: f"_right_{c}" for c in on})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in on])
    return left.join(named, same, how).drop(*[f"_right_{c}" for c in on])


def range_row_number(df: DataFrame, order_cols: Sequence[str], partition_cols: Sequence[str] = (),
                     descending: bool = False, out: str = "rank") -> DataFrame:
    """Add ``out``, the 1-based position of each row within ``partition_cols``.

    Rows are laid out once by range of ``(partition_cols, order_cols)``, so that a
    task holds one range whatever group or time it belongs to, and the sorted rows
    are checkpointed: every later read then sees the same ranges. A row's position
    is its place in its range plus the rows of the ranges before it. Those are
    counted from one row per range, and only these counts are broadcast. Rows that
    tie on all order columns get consecutive positions in any order. Nulls sort
    first, or last if ``descending``.
    """
    keys = [F.col(c).asc() for c in partition_cols] + _orders(order_cols, descending)
    laid = cut_lineage(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                       .withColumn("_range_place", F.monotonically_increasing_id()))
    # The id holds the partition's number in its upper bits and the place within it in the lower 33.
    placed = laid.withColumn("_range", F.shiftright("_range_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_range_place").alias("_least"))
              .select("_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_least") + 1).alias("_shift")))
    numbered = (placed.join(F.broadcast(shifts), "_range")
                .withColumn(out, F.col("_range_place") + F.col("_shift")).drop("_range", "_range_place", "_shift"))
    if not partition_cols:
        return numbered
    starts = numbered.groupBy(*partition_cols).agg(F.min(out).alias("_start"))
    return (null_safe_join(numbered, starts, partition_cols)
            .withColumn(out, F.col(out) - F.col("_start") + 1).drop("_start"))


def bucketed_running_sum(df: DataFrame, value: Column, order_cols: Sequence[str], bucket: Column,
                         partition_cols: Sequence[str] = (), out: str = "running",
                         min_out: str | None = None) -> DataFrame:
    """Add ``out``, the running sum of ``value`` in ``order_cols`` order within
    ``partition_cols`` (current row included), and optionally ``min_out``, the
    running minimum of that running sum.

    Sums are taken per ``(group, bucket)`` first; a window over those small
    per-bucket rows gives each bucket its starting offset and the minimum
    reached before it, so no task holds more than one bucket of one group.
    """
    parts = list(partition_cols)
    base = df.withColumn("_bucket", bucket).withColumn("_v", value)
    inner = (Window.partitionBy(*parts, "_bucket").orderBy(*[F.col(c) for c in order_cols])
             .rowsBetween(Window.unboundedPreceding, 0))
    local = base.withColumn("_local", F.sum("_v").over(inner))
    per_bucket = local.groupBy(*parts, "_bucket").agg(
        F.sum("_v").alias("_bsum"), F.min("_local").alias("_bmin"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *parts, "_bucket",
        F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_offset"),
        "_bmin", "_bsum")
    if min_out is not None:
        with_prev = offsets.withColumn("_bucket_low", F.col("_offset") + F.col("_bmin"))
        offsets = with_prev.withColumn("_prior_min", F.min("_bucket_low").over(before))
    keep = [*parts, "_bucket", "_offset"] + (["_prior_min"] if min_out is not None else [])
    joined = local.join(offsets.select(*keep), parts + ["_bucket"])
    result = joined.withColumn(out, F.col("_offset") + F.col("_local"))
    if min_out is not None:
        run_min = (Window.partitionBy(*parts, "_bucket").orderBy(*[F.col(c) for c in order_cols])
                   .rowsBetween(Window.unboundedPreceding, 0))
        here = F.min(F.col(out)).over(run_min)
        result = result.withColumn(
            min_out, F.when(F.col("_prior_min").isNull(), here).otherwise(F.least(here, F.col("_prior_min"))))
    return result.drop("_bucket", "_v", "_local", "_offset", "_prior_min")
