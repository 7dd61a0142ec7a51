"""Boundary cases that the marketplace tables rarely hold, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from tallyline.operators.metrics import business_kpis_daily
from tallyline.sources.sinks import read_if_written


def test_turnover_is_null_once_all_stock_is_sold(spark):
    day = lambda d: dt.datetime(2025, 1, d, 12)
    products = spark.createDataFrame([(k, 3, 0.1 * k) for k in (1, 2, 3)], "id long, stock_quantity int, cost_price double")
    logs = spark.createDataFrame([(10 * k + n, k, "SALE", -1, day(1 + n)) for k in (1, 2, 3) for n in range(3)],
                                 "id long, product_id long, change_type string, quantity_change int, event_time timestamp")
    logs = logs.selectExpr("*", "1L as shop_id", "0 as quantity_before", "0 as quantity_after")
    products = products.selectExpr("*", "1L as shop_id", "0 as low_stock_threshold", "'ACTIVE' as status")
    orders = spark.createDataFrame([(1, 1, day(1)), (2, 1, day(4))], "id long, user_id long, ordered_time timestamp")
    payments = spark.createDataFrame([], "initiated_time timestamp, status string")
    rows = business_kpis_daily(orders, payments, payments, logs, products).orderBy("day").collect()
    assert [r.inventory_turnover for r in rows] == [pytest.approx(0.5), pytest.approx(1.0), None, None]


def test_only_a_missing_table_counts_as_none(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none"), "a int") is None
    with pytest.raises(AnalysisException):
        spark.range(1).write.parquet(str(tmp_path / "t"))
        read_if_written(spark, str(tmp_path / "t"), "a int, a int")
