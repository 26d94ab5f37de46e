"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw audit records, one row per delivered record."""
    return read_table(spark, folder, "access_audit")


def path_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines with their file position in ``line_no``."""
    return read_table(spark, folder, "path_catalog")


def node_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "node_metrics")


def node_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "node_logs")
