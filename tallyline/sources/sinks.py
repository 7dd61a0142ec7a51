"""Writing tables: date-partitioned appends and repeatable day replacement.

Plain Parquet gives no atomicity across partitions, so every write here is
repeatable: appends go through the file committer (a failed job leaves nothing
visible) and a day is replaced by overwriting exactly that day's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyline.functions.time import partition_key
from tallyline.operators.ranking import null_safe_join


#: Rows of one output file where the number of files is planned from row counts.
ROWS_PER_FILE = 1_000_000


def spread_by(df: DataFrame, partition_col: str) -> DataFrame:
    """Lay rows out for a write partitioned by ``partition_col``: files follow the size of each partition.

    The rebalancing shuffle is planned once its sizes are known. A large day is split
    over as many tasks as it fills at ``spark.sql.adaptive.advisoryPartitionSizeInBytes``,
    and small days share a task, so each gets a single file. Only a small day that is
    hashed together with a large one is split along with it.
    """
    return df.hint("rebalance", F.col(partition_col))


def spread_by_size(df: DataFrame, partition_col: str, *key_cols: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The same for micro-batches of a stream, whose shuffles can't be planned at run time.

    One count per value of ``partition_col`` tells over how many salts, by a hash of
    the row's key, its rows are dealt. ``df`` is read twice, so persist it. The hash
    keeps a retried task's rows the same.
    """
    sizes = df.groupBy(partition_col).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    salt = F.pmod(F.xxhash64(*key_cols), F.col("_files"))
    return null_safe_join(df, sizes, [partition_col]).repartition(F.col(partition_col), salt).drop("_files")


def append_partitioned(df: DataFrame, path: str, partition_col: str = "event_date",
                       time_col: str | None = "event_time", now=None, key: str | None = None) -> None:
    """Append rows into ``partition_col`` folders, deriving the column when missing.

    A missing time falls back to ``now``; the hourly ``partition_key`` is added
    when absent. Each folder gets as many files as its rows fill (see :func:`spread_by`).

    With ``key``, rows whose key the table already holds in the folders of their own
    partitions aren't added again, so a rerun appends nothing.
    """
    out = df
    if time_col is not None and now is not None:
        out = out.withColumn(time_col, F.coalesce(F.col(time_col), F.lit(now).cast("timestamp")))
    if partition_col not in out.columns and time_col is not None:
        out = out.withColumn(partition_col, F.to_date(time_col))
    if "partition_key" not in out.columns and time_col is not None:
        out = out.withColumn("partition_key", partition_key(time_col, "hour"))
    stored = read_if_written(df.sparkSession, path, out.schema) if key else None
    if stored is not None:
        touched = out.agg(F.min(partition_col).alias("lo"), F.max(partition_col).alias("hi")).first()
        dated = F.col(partition_col)
        same = stored.filter(dated.isNull() | dated.between(F.lit(touched.lo), F.lit(touched.hi)))
        out = out.join(same.select(key), key, "left_anti").select(out.columns)
    (spread_by(out, partition_col).write.mode("append")
     .partitionBy(partition_col).parquet(path))


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write a table partitioned by ``partition_col``; days present in ``df`` replace
    their folders, other folders stay (dynamic partition overwrite)."""
    (spread_by(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def replace_day(df: DataFrame, path: str, day, partition_col: str = "snapshot_date") -> None:
    """Replace one day's folder with the rows of ``df`` for that day.

    Writing straight into the day's folder also clears the day when the new
    result is empty, which a dynamic overwrite would leave in place.
    """
    day_text = str(day)
    rows = df.filter(F.col(partition_col) == F.lit(day_text).cast("date")).drop(partition_col)
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={day_text}")


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned table back with its declared schema (partition column included)."""
    return spark.read.schema(schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(1).collect()
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_report(df: DataFrame, path: str, line_format: str, *cols: str) -> None:
    """Save a report as JSON lines and as formatted text lines."""
    df.write.mode("overwrite").json(f"{path.rstrip('/')}/json")
    (df.select(F.format_string(line_format, *cols).alias("value"))
     .write.mode("overwrite").text(f"{path.rstrip('/')}/text"))


def export_state(tables: dict[str, DataFrame], path: str) -> None:
    """Save named DataFrames as JSON folders under ``path``."""
    for name, frame in tables.items():
        frame.write.mode("overwrite").json(f"{path.rstrip('/')}/{name}")


def import_state(spark: SparkSession, path: str, schemas: dict[str, str]) -> dict[str, DataFrame]:
    """Read back what :func:`export_state` saved, with explicit schemas."""
    return {name: spark.read.schema(schema).json(f"{path.rstrip('/')}/{name}")
            for name, schema in schemas.items()}
