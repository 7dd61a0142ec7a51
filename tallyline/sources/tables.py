"""Reading the marketplace tables.

A table lives at ``<root>/<name>.parquet``, either one file or a folder of files
(a folder may be partitioned by ``event_date`` or ``p_date``). Tables are read with
their explicit schema so that no file is opened for inference, and a time range
turns into a filter Catalyst pushes to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def time_filter(col: Column, start=None, end=None) -> Column | None:
    """Inclusive bounds on a timestamp column; None when unbounded."""
    cond = None
    if start is not None:
        cond = col >= F.lit(start).cast("timestamp")
    if end is not None:
        upper = col <= F.lit(end).cast("timestamp")
        cond = upper if cond is None else cond & upper
    return cond


#: Date columns a table folder may be partitioned by (``<col>=yyyy-MM-dd`` sub-folders).
DATE_PARTITION_COLUMNS = ["event_date", "p_date", "snapshot_date", "bucket_date"]


def scan_table(spark: SparkSession, root: str, name: str, start=None, end=None,
               time_column: str = "event_time") -> DataFrame:
    """Read a time-partitioned table within an inclusive time range.

    The bounds filter the time column (pushed to Parquet as a range) and, when
    the folder is partitioned by a date column, that column too, so folders
    outside the range are never listed into the scan.
    """
    df = read_table(spark, root, name)
    cond = time_filter(F.col(time_column), start, end)
    if cond is None:
        return df
    for part in DATE_PARTITION_COLUMNS:
        if part in df.columns:
            if start is not None:
                cond = cond & (F.col(part) >= F.to_date(F.lit(start).cast("timestamp")))
            if end is not None:
                cond = cond & (F.col(part) <= F.to_date(F.lit(end).cast("timestamp")))
    return df.filter(cond)


class Tables:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def run_sql(spark: SparkSession, root: str, text: str, args: dict | None = None,
            tables: list[str] | None = None) -> DataFrame:
    """Run ad-hoc Spark SQL over the tables under ``root``, each registered as a
    temporary view under its name; ``args`` binds named parameters (``:name``)."""
    for name in tables or list(TABLE_SCHEMAS):
        read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(text, args=args) if args else spark.sql(text)


def read_database(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                  split_column: str | None = None, lower=None, upper=None,
                  partitions: int = 64) -> DataFrame:
    """Read a table from a relational database over JDBC.

    With ``split_column`` and its bounds the read runs as ``partitions`` parallel
    range queries; without them a single connection reads the whole table, which
    only suits small tables. The database's driver must be on the classpath.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_column is not None:
        if lower is None or upper is None:
            raise ValueError("a split column needs lower and upper bounds")
        reader = (reader.option("partitionColumn", split_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()
