"""Small DataFrames with a table's declared schema, for hand fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.schemas import TABLE_SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; columns they leave out are NULL."""
    schema = spark.createDataFrame([], TABLE_SCHEMAS[table]).schema
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
