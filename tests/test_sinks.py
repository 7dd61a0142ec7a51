"""Writers: day replacement is repeatable and clears emptied days; appends derive
their partitions; reports and saved state read back exactly."""

from __future__ import annotations

from datetime import date, datetime as dt

from pyspark.sql import functions as F

from tallyline.sources.sinks import (
    append_partitioned, export_state, import_state, read_partitioned, replace_day, write_partitioned,
    write_report,
)

SCHEMA = "id BIGINT, v STRING, snapshot_date DATE"


def test_replace_day_is_repeatable_and_clears(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a", date(2024, 1, 1)), (2, "b", date(2024, 1, 2))], SCHEMA)
    write_partitioned(rows, path, "snapshot_date")
    fresh = spark.createDataFrame([(3, "c", date(2024, 1, 2))], SCHEMA)
    replace_day(fresh, path, "2024-01-02")
    replace_day(fresh, path, "2024-01-02")
    got = sorted((r.id, r.snapshot_date) for r in read_partitioned(spark, path, SCHEMA).collect())
    assert got == [(1, date(2024, 1, 1)), (3, date(2024, 1, 2))]
    replace_day(fresh.limit(0), path, "2024-01-02")
    got = sorted(r.id for r in read_partitioned(spark, path, SCHEMA).collect())
    assert got == [1]


def test_append_derives_partition_and_key(spark, tmp_path):
    path = str(tmp_path / "events")
    df = spark.createDataFrame([("e1", dt(2024, 1, 1, 5, 30)), ("e2", None)], "event_id string, event_time timestamp")
    append_partitioned(df, path, now="2024-02-01 00:00:00")
    got = {r.event_id: (r.event_date, r.partition_key) for r in spark.read.parquet(path).collect()}
    assert got == {"e1": (date(2024, 1, 1), "2024-01-01T05:00:00"), "e2": (date(2024, 2, 1), "2024-02-01T00:00:00")}


def test_report_and_state_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("users_created", 1, 0.5)], "counter string, total_change long, avg double")
    write_report(df, str(tmp_path / "report"), "%s: %d (%.2f per day)", "counter", "total_change", "avg")
    assert [r.value for r in spark.read.text(str(tmp_path / "report/text")).collect()] == \
        ["users_created: 1 (0.50 per day)"]
    export_state({"trend": df}, str(tmp_path / "state"))
    back = import_state(spark, str(tmp_path / "state"),
                        {"trend": "counter string, total_change long, avg double"})["trend"]
    assert back.collect() == df.collect()
    assert back.filter(F.col("avg") == 0.5).count() == 1


def test_scan_prunes_date_partitions(spark, tmp_path):
    from tallyline.sources.tables import scan_table
    root = tmp_path / "root"
    df = spark.createDataFrame([(f"e{d}", dt(2024, 1, d, 12)) for d in range(1, 6)],
                               "event_id string, event_time timestamp")
    append_partitioned(df, str(root / "events.parquet"))
    got = scan_table(spark, str(root), "events", "2024-01-02 00:00:00", "2024-01-03 23:59:59")
    assert sorted(r.event_id for r in got.collect()) == ["e2", "e3"]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def _files(path):
    return {folder.name.split("=")[1]: len(list(folder.glob("*.parquet"))) for folder in path.glob("*=*")}


def test_files_of_a_day_follow_its_size(spark, tmp_path):
    """One day holds nearly all rows: it gets several files, every other day one."""
    df = spark.range(60_000).repartition(12).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("v"),
        F.when(F.col("id") % 1000 < 990, F.lit("2024-01-01")).otherwise(F.concat(F.lit("2024-02-0"), F.col("id") % 5 + 1))
        .cast("date").alias("snapshot_date"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        write_partitioned(df, str(tmp_path / "t"), "snapshot_date")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    found = _files(tmp_path / "t")
    assert found.pop("2024-01-01") > 4
    assert len(found) == 5 and set(found.values()) == {1}
    assert read_partitioned(spark, str(tmp_path / "t"), SCHEMA).count() == 60_000


def test_planned_files_follow_row_counts(spark, tmp_path):
    from tallyline.sources.sinks import spread_by_size
    days = [date(2024, 1, 1)] * 950 + [date(2024, 1, 2)] * 49 + [None]
    df = spark.createDataFrame([(k, "", d) for k, d in enumerate(days)], SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a streaming micro-batch
    try:
        laid = spread_by_size(df, "snapshot_date", "id", rows_per_file=100)
        assert laid.columns == df.columns
        laid.write.partitionBy("snapshot_date").parquet(str(tmp_path / "t"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    found = _files(tmp_path / "t")
    assert 4 < found["2024-01-01"] <= 10 and found["2024-01-02"] == found["__HIVE_DEFAULT_PARTITION__"] == 1
