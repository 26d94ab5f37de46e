"""Streaming sources: files arriving in a folder, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.sources.schemas import AUDIT_COLUMNS, LOG_DOC_SCHEMA, METRIC_DOC_SCHEMA


def file_stream(spark: SparkSession, source: str, schema: str, fmt: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """New files under ``source`` as a stream, oldest first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def audit_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, source, AUDIT_COLUMNS, fmt, files_per_batch)


def metric_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, source, METRIC_DOC_SCHEMA, fmt, files_per_batch)


def log_stream(spark: SparkSession, source: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, source, LOG_DOC_SCHEMA, fmt, files_per_batch)
