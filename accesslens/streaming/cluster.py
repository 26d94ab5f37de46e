"""Continuous host views from metric and log documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators.columns import nested_field
from accesslens.operators.logs import ERROR_LEVELS
from accesslens.streaming.batch_store import checkpointed_stream, latest_per_key, read_batches, write_batch


def _upsert(target: str):
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return each


def start_host_allocation(stream: DataFrame, target: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Running document count and mean allocation per host, kept in the state store."""
    mb = nested_field(stream, "hadoop.application.allocated.mb", "bigint")
    vc = nested_field(stream, "hadoop.application.allocated.v_cores", "bigint")
    running = stream.groupBy(nested_field(stream, "host.name", "string").alias("host")).agg(
        F.count(F.lit(1)).alias("docs"), F.avg(mb).alias("avg_allocated_mb"), F.avg(vc).alias("avg_allocated_vcores")
    )
    return checkpointed_stream(running, checkpoint, trigger).foreachBatch(_upsert(target)).start()


ALLOCATION_SCHEMA = "host STRING, docs BIGINT, avg_allocated_mb DOUBLE, avg_allocated_vcores DOUBLE"
ERROR_SCHEMA = "host STRING, window_start TIMESTAMP, errors BIGINT, first_message STRING"


def read_host_allocation(spark: SparkSession, target: str) -> DataFrame:
    return latest_per_key(read_batches(spark, target, ALLOCATION_SCHEMA), ["host"]).select(
        "host", "docs", "avg_allocated_mb", "avg_allocated_vcores"
    )


def start_error_alerts(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                       window: str = "10 minutes", lateness: str | None = None) -> StreamingQuery:
    """Error-level lines per host and tumbling window of write time, with the first error's message."""
    level = F.upper(nested_field(stream, "log.level", "string"))
    errors = stream.where(level.isin(ERROR_LEVELS))
    if lateness:
        errors = errors.withWatermark("ts", lateness)
    host = nested_field(stream, "host.name", "string").alias("host")
    counts = errors.groupBy(host, F.window("ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("errors"), F.min(F.struct("ts", "doc_id", "message")).alias("_first")
    )
    out = counts.select("host", F.col("w.start").alias("window_start"), "errors",
                        F.col("_first.message").alias("first_message"))
    return checkpointed_stream(out, checkpoint, trigger).foreachBatch(_upsert(target)).start()


def read_error_alerts(spark: SparkSession, target: str, threshold: int = 3) -> DataFrame:
    latest = latest_per_key(read_batches(spark, target, ERROR_SCHEMA), ["host", "window_start"])
    return latest.where(F.col("errors") >= threshold).select("host", "window_start", "errors", "first_message")
