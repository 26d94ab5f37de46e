"""Service log analytics: levels, error rates, message templates and facts
parsed out of messages (JVM pauses, container exits, slow disk writes)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.text import (
    CONTAINER_TRANSITION_PATTERN,
    JVM_PAUSE_PATTERN,
    SLOW_DISK_WRITE_PATTERN,
    extract,
    message_template,
)
from accesslens.functions.time import utc_hour
from accesslens.operators.columns import nested_field

def rows() -> Column:
    """Number of rows in the group."""
    return F.count(F.lit(1))

ERROR_LEVELS = ["ERROR", "FATAL"]


def _host(df: DataFrame):
    return nested_field(df, "host.name", "string")


def is_error(logs: DataFrame):
    return F.coalesce(F.upper(nested_field(logs, "log.level", "string")).isin(ERROR_LEVELS), F.lit(False))


def log_level_counts(logs: DataFrame) -> DataFrame:
    """Log volume per host, service log set and (upper-cased) level."""
    return logs.groupBy(
        _host(logs).alias("host"),
        nested_field(logs, "event.dataset", "string").alias("dataset"),
        F.upper(nested_field(logs, "log.level", "string")).alias("level"),
    ).agg(rows().alias("logs"), F.max(F.length("message")).cast("bigint").alias("max_message_length"))


def error_rate_hourly(logs: DataFrame) -> DataFrame:
    """Share of error-level lines per host per UTC hour of writing."""
    return (
        logs.groupBy(_host(logs).alias("host"), utc_hour(F.col("ts")).alias("hour"))
        .agg(rows().alias("logs"), F.count_if(is_error(logs)).alias("errors"))
        .withColumn("error_share", F.col("errors") / F.col("logs"))
    )


def log_message_templates(logs: DataFrame) -> DataFrame:
    """Message kinds: first line with digit runs masked, per service log set."""
    return logs.groupBy(
        nested_field(logs, "event.dataset", "string").alias("dataset"),
        message_template(F.col("message")).alias("template"),
    ).agg(
        rows().alias("occurrences"),
        F.count_distinct(_host(logs)).alias("hosts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def jvm_pauses(logs: DataFrame) -> DataFrame:
    """Documents reporting a JVM pause, with the pause length in ms."""
    pause = extract(F.col("message"), JVM_PAUSE_PATTERN, 1)
    return (
        logs.where(F.col("message").contains("JVM pause of about "))
        .select("doc_id", "ts", _host(logs).alias("host"), pause.cast("bigint").alias("pause_ms"))
        .where(F.col("pause_ms").isNotNull())
    )


def container_outcomes(logs: DataFrame) -> DataFrame:
    """Container exit states per application, from worker state-change lines."""
    msg = F.col("message")
    parsed = logs.where(msg.contains(" went from RUNNING to ")).select(
        _host(logs).alias("host"),
        F.when(msg.rlike(CONTAINER_TRANSITION_PATTERN), F.concat(
            F.lit("application_"),
            F.regexp_extract(msg, CONTAINER_TRANSITION_PATTERN, 2),
            F.lit("_"),
            F.regexp_extract(msg, CONTAINER_TRANSITION_PATTERN, 3),
        )).alias("app_id"),
        extract(msg, CONTAINER_TRANSITION_PATTERN, 6).alias("outcome"),
    ).where(F.col("app_id").isNotNull())
    return parsed.groupBy("app_id", "outcome").agg(rows().alias("containers"), F.count_distinct("host").alias("hosts"))


def slow_disk_writes(logs: DataFrame) -> DataFrame:
    """Slow disk writes per storage host and volume."""
    msg = F.col("message")
    parsed = logs.where(msg.contains("Slow disk write took ")).select(
        _host(logs).alias("host"),
        extract(msg, SLOW_DISK_WRITE_PATTERN, 1).cast("bigint").alias("_ms"),
        extract(msg, SLOW_DISK_WRITE_PATTERN, 2).alias("volume"),
    ).where(F.col("_ms").isNotNull())
    return parsed.groupBy("host", "volume").agg(
        rows().alias("events"), F.max("_ms").alias("max_ms"), F.avg("_ms").alias("avg_ms")
    )
