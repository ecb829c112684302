"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countersign.session import new_work_folder


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet to ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, name: str,
                   partition_by: list[str] | None = None, folder: str | None = None) -> DataFrame:
    """Write ``df`` to ``folder`` (a fresh work folder by default) and read it back.

    Reading back with the written schema returns exactly the stored rows, and
    the read cuts the lineage of whatever computed them.
    """
    path = folder or new_work_folder(spark, name)
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
