"""Read the project's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from countersign.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when known.

    An explicit schema skips inference and keeps column types stable even if
    a file is rewritten by another tool.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The monitoring log of ``folder``."""
    return read_table(spark, folder, "monitoring_log")


def read_specs(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor definitions of ``folder``."""
    return read_table(spark, folder, "monitor_specs")
