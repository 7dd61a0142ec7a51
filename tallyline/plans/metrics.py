"""Metric-table jobs: user, shop and product measures per hour or day, and KPIs.

Each job writes its table partitioned by the bucket's date and returns it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import metrics
from tallyline.operators.inventory import most_frequent
from tallyline.plans.common import table
from tallyline.session import work_dir
from tallyline.sources.sinks import spread_by

#: Session setting naming a folder in which metric tables are kept, one subfolder each.
METRIC_TABLES_CONF = "spark.tallyline.metricTables"


def _write_metric_table(spark: SparkSession, df: DataFrame, job: str, columns,
                        out_dir: str | None, mode: str = "overwrite") -> DataFrame:
    """Write a metric table by date and read it back.

    Within a date rows are sorted by the entity's id, and files carry a bloom filter
    of the ids, so that reading one entity skips the files and pages without it.
    """
    path, key = work_dir(spark, job, out_dir), columns[0]
    dated = df.withColumn("bucket_date", F.to_date("bucket"))
    (spread_by(dated, "bucket_date").sortWithinPartitions("bucket_date", key, "bucket")
     .write.mode(mode).option(f"parquet.bloom.filter.enabled#{key}", "true")
     .option("parquet.bloom.filter.adaptive.enabled", "true")
     .partitionBy("bucket_date").parquet(path))
    # Read back with the schema the job produced: no file is opened for inference.
    return spark.read.schema(dated.schema).parquet(path).select(*columns)


def _reader(spark: SparkSession, root: str):
    def read(name: str) -> DataFrame:
        return table(spark, root, name)
    return read


def _user(spark, root, grain, out_dir, mode="overwrite"):
    t = _reader(spark, root)
    df = metrics.user_metrics(t("shop_orders"), t("shop_order_items"), t("shop_order_payments"),
                              t("invoice_payments"), t("shop_reviews"), t("shop_promotion_usages"), grain)
    return _write_metric_table(spark, df, f"user_metrics_{grain}", metrics.USER_METRIC_COLUMNS, out_dir, mode)


def _shop(spark, root, grain, out_dir):
    t = _reader(spark, root)
    df = metrics.shop_metrics(t("shop_orders"), t("shop_order_items"), t("shop_order_payments"),
                              t("shop_reviews"), t("shop_promotions"), t("shop_promotion_usages"),
                              t("shop_inventory_logs"), t("shop_products"), grain)
    return _write_metric_table(spark, df, f"shop_metrics_{grain}", metrics.SHOP_METRIC_COLUMNS, out_dir)


def _product(spark, root, grain, out_dir, mode="overwrite"):
    t = _reader(spark, root)
    df = metrics.product_metrics(t("shop_order_items"), t("shop_orders"), t("shop_inventory_logs"),
                                 t("shop_products"), t("shop_reviews"), grain)
    return _write_metric_table(spark, df, f"product_metrics_{grain}", metrics.PRODUCT_METRIC_COLUMNS,
                               out_dir, mode)


def user_metrics_hourly(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _user(spark, root, "hourly", out_dir)


def user_metrics_daily(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _user(spark, root, "daily", out_dir)


def shop_metrics_hourly(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _shop(spark, root, "hourly", out_dir)


def shop_metrics_daily(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _shop(spark, root, "daily", out_dir)


def product_metrics_hourly(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _product(spark, root, "hourly", out_dir)


def product_metrics_daily(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _product(spark, root, "daily", out_dir)


def business_kpis_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _reader(spark, root)
    return metrics.business_kpis_daily(t("shop_orders"), t("shop_order_payments"), t("invoice_payments"),
                                       t("shop_inventory_logs"), t("shop_products"))


#: Range of the shipped single-entity report (inclusive bucket starts).
METRICS_START, METRICS_END = "2025-02-01 00:00:00", "2025-02-28 00:00:00"


def stored_metrics(spark: SparkSession, root: str, entity: str, grain: str) -> DataFrame:
    """The metric table of users or products, with its partition column ``bucket_date``.

    The latest complete run is read from the folder that ``METRIC_TABLES_CONF`` names.
    If it holds none, or without that setting, the table is built first.
    """
    name, build = f"{entity}_metrics_{grain}", {"user": _user, "product": _product}[entity]
    kept = spark.conf.get(METRIC_TABLES_CONF, None)
    path = _latest_run(spark, f"{kept}/{name}") if kept else None
    if path is None:
        path = f"{kept}/{name}/{uuid.uuid4().hex}" if kept else work_dir(spark, name)
        build(spark, root, grain, path, mode="errorifexists")  # leaves a marker once it is complete
    return spark.read.parquet(path)


def _latest_run(spark: SparkSession, folder: str) -> str | None:
    """The folder of the last write under ``folder`` that was completed."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    runs = sorted((status.getModificationTime(), status.getPath().getParent().toString()) for status in found)
    return runs[-1][1] if runs else None


def metrics_between(spark: SparkSession, root: str, entity: str = "user", entity_id=None, grain: str = "daily",
                    start=METRICS_START, end=METRICS_END) -> DataFrame:
    """One user's or product's stored metrics over a range of time.

    Any grain but ``daily`` means hourly. Without an id, the one with the most rows
    in the metric table is read, the smallest of several.
    """
    key = f"{entity}_id"
    stored = stored_metrics(spark, root, entity, "daily" if grain == "daily" else "hourly")
    if entity_id is None:
        busiest = most_frequent(stored, key).first()
        entity_id = busiest and busiest[key]
    return metrics.metrics_between(stored, key, entity_id, start, end)
