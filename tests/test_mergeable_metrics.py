"""Distinct counts by bit maps, outages by the hour, and reading one entity of a stored metric table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyline.operators.distinct import count_members, member_bits, merge_bits
from tallyline.plans import metrics as jobs
from tests.conftest import data_root


def test_distinct_counts_merge_from_hours_to_days(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.randrange(48), rng.choice([None, -5, 0, 63, 64, 2 ** 62, rng.randrange(400)])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "shop string, hour long, user long").repartition(5)
    hours = member_bits(df, ["shop", "hour"], "user")
    days = merge_bits(hours.withColumn("day", F.col("hour").cast("int") / 24 >= 1), ["shop", "day"])
    for bits, keys, size in ((hours, ["shop", "hour"], 1), (days, ["shop", "day"], 24)):
        expected = {}
        for shop, hour, user in rows:
            if user is not None:
                expected.setdefault((shop, hour // size), set()).add(user)
        found = count_members(bits, keys).collect()
        assert {(r[0], int(r[1])): r.members for r in found} == {k: len(v) for k, v in expected.items()}


def test_shop_metrics_copy_no_rows(spark):
    plan = jobs.metrics.shop_metrics(*[jobs.table(spark, data_root("sf0.001"), name) for name in (
        "shop_orders", "shop_order_items", "shop_order_payments", "shop_reviews", "shop_promotions",
        "shop_promotion_usages", "shop_inventory_logs", "shop_products")])._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_stored_metrics_are_built_once_and_pruned(spark, tmp_path):
    root = data_root("sf0.001")
    spark.conf.set(jobs.METRIC_TABLES_CONF, str(tmp_path))
    try:
        first = jobs.metrics_between(spark, root).collect()
        files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
        again = jobs.metrics_between(spark, root, "user", first[0].user_id)
        assert again.collect() == first and first
        assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")} == files
        plan = again._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(user_id" in plan and "PartitionFilters: [isnotnull(bucket_date" in plan
        assert jobs.metrics_between(spark, root, "user", -1).count() == 0
    finally:
        spark.conf.unset(jobs.METRIC_TABLES_CONF)
    assert again.columns == jobs.metrics.USER_METRIC_COLUMNS
    assert jobs.metrics_between(spark, root, "user", first[0].user_id).collect() == first
