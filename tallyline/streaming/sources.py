"""Streaming reads of the marketplace tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyline.schemas import TABLE_SCHEMAS
from tallyline.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files in arrival order with its declared schema.

    A table stored as a folder streams the folder; a table stored as one local
    file streams its parent folder filtered to that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_folder(spark: SparkSession, path: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file dropped into a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
