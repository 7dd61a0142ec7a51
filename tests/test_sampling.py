"""Exact seeded sampling and seeded shuffling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyline.operators import sampling


@pytest.mark.parametrize("n,fraction,cap", [(1000, 0.01, None), (1000, 0.37, 100), (5000, 0.5, None),
                                            (7, 0.1, None), (0, 0.5, None), (300, 1.0, None)])
def test_sample_has_exact_size_and_no_repeats(spark, n, fraction, cap):
    df = spark.range(n).selectExpr("id", "concat('k', id) AS key")
    got = sampling.sample_exact(df, fraction, 7, "key", cap).collect()
    assert len(got) == sampling.sample_size(n, fraction, cap)
    assert len({r.key for r in got}) == len(got)


def test_sample_depends_on_seed_and_data_only(spark):
    df = spark.range(2000).selectExpr("id", "concat('k', id) AS key")
    a = {r.key for r in sampling.sample_exact(df, 0.05, 7, "key").collect()}
    b = {r.key for r in sampling.sample_exact(df.repartition(13), 0.05, 7, "key").collect()}
    c = {r.key for r in sampling.sample_exact(df, 0.05, 8, "key").collect()}
    assert a == b and a != c


def test_shuffle_is_a_seeded_permutation(spark):
    df = spark.range(500).selectExpr("id", "concat('k', id) AS key")
    first = [r.key for r in sampling.shuffle_rows(df, 3, "key").collect()]
    again = [r.key for r in sampling.shuffle_rows(df.repartition(7), 3, "key").collect()]
    assert first == again
    assert sorted(first) == sorted(r.key for r in df.collect())
    assert first != sorted(first)


def test_fraction_cap(spark):
    df = spark.range(1000).selectExpr("id", "concat('k', id) AS key")
    assert sampling.sample_exact(df, 0.5, 3, "key", max_fraction=0.1).count() == 100
    assert sampling.sample_size(1000, 0.05, None, 0.1) == 50


def test_narrowing_in_rounds_changes_nothing(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id", "concat('k', id) AS key")
    whole = {r.key for r in sampling.sample_exact(df, 0.37, 7, "key").collect()}
    monkeypatch.setattr(sampling, "EDGE_ROWS", 0)
    monkeypatch.setattr(sampling, "ROUND_BITS", 4)
    assert {r.key for r in sampling.sample_exact(df, 0.37, 7, "key").collect()} == whole
    copies = df.withColumn("key", F.lit("same"))
    assert sampling.sample_exact(copies, 0.5, 7, "key").count() == 1500
