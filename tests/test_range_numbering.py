"""Numbering by range against a sequential numbering, with hot groups, ties and nulls."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyline.operators.ranking import range_row_number


def test_positions_equal_a_sequential_numbering(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(9)]), k) for k in range(3000)]
    df = spark.createDataFrame(rows, "g string, t long, id long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = range_row_number(df, ["t", "id"], ["g"]).collect()
        whole = range_row_number(df, ["t", "id"], descending=True, out="place").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def key(row):
        return (row[1] is not None, row[1] or 0, row[2])
    for group in ("a", "b", None):
        ordered = sorted((r for r in rows if r[0] == group), key=key)
        assert {r.id: r.rank for r in found if r.g == group} == {r[2]: k for k, r in enumerate(ordered, 1)}
    assert {r.id: r.place for r in whole} == {r[2]: k for k, r in enumerate(sorted(rows, key=key, reverse=True), 1)}


def test_rows_of_one_instant_spread_over_tasks(spark):
    df = spark.range(4000).withColumn("t", F.lit("2025-01-01").cast("timestamp"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = range_row_number(df, ["t", "id"]).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in found.groupBy("task").count().collect()]
        assert len(sizes) == 4 and max(sizes) < 2000
        assert found.where("rank <> id + 1").count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table(spark):
    assert range_row_number(spark.range(0), ["id"]).columns == ["id", "rank"]
    assert range_row_number(spark.range(0), ["id"]).count() == 0


def test_pages_of_one_busy_hour(spark):
    """Made-up events: all but three fall in one hour, and many tie."""
    from tallyline.operators.events import page_events, timeline
    rows = [(f"e{k:04d}", f"2025-01-01 10:{k % 7:02d}:00", "LOGIN", None) for k in range(900)]
    rows += [("first", "2025-01-01 09:00:00", "LOGIN", None), ("last", "2025-01-01 11:00:00", "LOGIN", None), ("none", None, "LOGIN", None)]
    df = (spark.createDataFrame(rows, "event_id string, event_time string, event_type string, event_metadata string")
          .withColumn("event_time", F.col("event_time").cast("timestamp")).repartition(6))
    ordered = [r[0] for r in sorted(rows, key=lambda r: (r[1] or "", r[0]))]
    for skip, limit in ((0, 3), (1, 5), (400, 30), (895, 20), (2000, 5), (0, 0)):
        found = {r["rank"]: r.event_id for r in page_events(df, skip, limit).collect()}
        assert found == {k + 1: ordered[k] for k in range(skip, min(skip + limit, len(ordered)))}
    assert {r["rank"]: r.event_id for r in timeline(df).collect()} == dict(enumerate(reversed(ordered), 1))
