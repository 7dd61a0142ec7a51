"""Data-quality jobs over the commerce tables and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import quality
from tallyline.operators.builders import operational_events
from tallyline.plans.common import PERIOD_FIRST_INSTANT, clean_event_log, raw_events, table
from tallyline.session import cut_lineage, work_dir
from tallyline.sources.sinks import append_partitioned

#: Last hour bucket of the shipped coverage report.
COVERAGE_LAST_HOUR = "2025-03-31 23:00:00"


def orphans(spark: SparkSession, root: str) -> DataFrame:
    names = {c for fk in quality.FOREIGN_KEYS for c in (fk[0], fk[2])}
    return quality.orphans({n: table(spark, root, n) for n in names})


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    names = {k[1] for k in quality.UNIQUE_KEYS}
    return quality.duplicate_keys({n: table(spark, root, n) for n in names})


def conform_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pass conforming products on, quarantine the rest, and list every failed check."""
    conforming, rejected, failures = quality.conform_products(table(spark, root, "shop_products"))
    path = work_dir(spark, "conform_products", out_dir)
    conforming.write.mode("overwrite").parquet(f"{path}/shop_products")
    rejected.write.mode("overwrite").parquet(f"{path}/shop_products_rejected")
    return failures


def conform_commerce(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check orders, invoices and payments: pass conforming rows on with absent amounts
    filled, set the others apart, and log one validation event per table."""
    path = work_dir(spark, "conform_commerce", out_dir)
    report = None
    for name in quality.COMMERCE_RULES:
        conforming, rejected, counts = quality.conform_commerce(table(spark, root, name), name)
        conforming.write.mode("overwrite").parquet(f"{path}/{name}")
        rejected.write.mode("overwrite").parquet(f"{path}/{name}_rejected")
        report = counts if report is None else report.unionByName(counts)
    report = cut_lineage(report)
    done = report.select(F.col("table_name").alias("validation_type"), F.current_timestamp().alias("event_time"),
                         F.struct("conforming", "rejected", "filled").alias("results"))
    append_partitioned(operational_events(done, "validation", "DATA_VALIDATION_COMPLETED",
                                          ["validation_type", "event_time"]), f"{path}/validation_events")
    return report


def repair_event_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Find rows whose creation event the log lacks, and land the missing events."""
    types = [rule[0] for rule in quality.CREATION_EVENTS.values()]
    missing = cut_lineage(quality.missing_creation_events(
        {name: table(spark, root, name) for name in quality.CREATION_EVENTS}, clean_event_log(spark, root, types)))
    append_partitioned(missing.drop("source", "entity_id"),
                       f"{work_dir(spark, 'repair_event_log', out_dir)}/events", key="event_id")
    return missing


def partition_coverage(spark: SparkSession, root: str, grain: str = "hour",
                       start=PERIOD_FIRST_INSTANT, end=COVERAGE_LAST_HOUR) -> DataFrame:
    return quality.partition_coverage(raw_events(spark, root), grain, start, end)
