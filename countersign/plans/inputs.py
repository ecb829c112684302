"""Shared inputs of the jobs: the log and the expanded monitor definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countersign.operators import monitors as M
from countersign.sources.tables import read_table


def log(spark: SparkSession, folder: str) -> DataFrame:
    """The monitoring log."""
    return read_table(spark, folder, "monitoring_log")


def specs(spark: SparkSession, folder: str) -> DataFrame:
    """The submitted monitor definitions."""
    return read_table(spark, folder, "monitor_specs")


def roles(spark: SparkSession, folder: str) -> DataFrame:
    """Valid selectors of every monitor, one row per monitor, role and client."""
    return M.expand_roles(specs(spark, folder))


def mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Topic mappings of every monitor, the last entry for a topic winning."""
    return M.expand_mappings(specs(spark, folder))


def safe_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Selectors without those that would match regenerated output."""
    s = specs(spark, folder)
    return M.safe_roles(M.expand_roles(s), s)
