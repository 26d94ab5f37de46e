"""Service log queries: levels, error rates, templates and parsed facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import logs as log_ops
from accesslens.sources import tables


def log_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Log volume per host, service log set and level."""
    return log_ops.log_level_counts(tables.node_logs(spark, folder))


LOG_LEVEL_COUNTS_SQL = """
SELECT host.name AS host, event.dataset AS dataset, upper(log.level) AS level, count(*) AS logs,
       max(length(message)) AS max_message_length
FROM node_logs GROUP BY 1, 2, 3"""


def error_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Share of error-level lines per host per hour."""
    return log_ops.error_rate_hourly(tables.node_logs(spark, folder))


ERROR_RATE_HOURLY_SQL = """
SELECT host.name AS host, date_trunc('hour', ts) AS hour, count(*) AS logs,
       count(*) FILTER (WHERE upper(log.level) IN ('ERROR', 'FATAL')) AS errors,
       count(*) FILTER (WHERE upper(log.level) IN ('ERROR', 'FATAL')) / count(*) AS error_share
FROM node_logs GROUP BY 1, 2"""


def log_message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Message kinds with digits masked, per service log set."""
    return log_ops.log_message_templates(tables.node_logs(spark, folder))


LOG_MESSAGE_TEMPLATES_SQL = """
SELECT event.dataset AS dataset,
       regexp_replace(regexp_extract(message, '^[^\\n]*', 0), '[0-9]+', '#', 'g') AS template,
       count(*) AS occurrences, count(DISTINCT host.name) AS hosts, min(ts) AS first_ts, max(ts) AS last_ts
FROM node_logs GROUP BY 1, 2"""


def jvm_pause_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Reported JVM pause lengths pulled out of log messages."""
    return log_ops.jvm_pauses(tables.node_logs(spark, folder))


JVM_PAUSE_EXTRACTION_SQL = """
SELECT doc_id, ts, host.name AS host,
       CAST(regexp_extract(message, 'JVM pause of about ([0-9]+) ms', 1) AS BIGINT) AS pause_ms
FROM node_logs WHERE regexp_matches(message, 'JVM pause of about ([0-9]+) ms')"""


def container_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Container exit outcomes per application, from worker logs."""
    return log_ops.container_outcomes(tables.node_logs(spark, folder))


_CONTAINER = "'Container container_e([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+) went from RUNNING to ([A-Z_]+)'"
CONTAINER_OUTCOMES_SQL = f"""
SELECT 'application_' || regexp_extract(message, {_CONTAINER}, 2) || '_' || regexp_extract(message, {_CONTAINER}, 3)
           AS app_id,
       regexp_extract(message, {_CONTAINER}, 6) AS outcome, count(*) AS containers,
       count(DISTINCT host.name) AS hosts
FROM node_logs WHERE regexp_matches(message, {_CONTAINER}) GROUP BY 1, 2"""


def slow_disk_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Slow disk writes per storage host and volume."""
    return log_ops.slow_disk_writes(tables.node_logs(spark, folder))


_SLOW = "'Slow disk write took ([0-9]+) ms(?s:.*?) on volume (\\S*)'"
SLOW_DISK_WRITES_SQL = f"""
SELECT host.name AS host, regexp_extract(message, {_SLOW}, 2) AS volume, count(*) AS events,
       max(CAST(regexp_extract(message, {_SLOW}, 1) AS BIGINT)) AS max_ms,
       avg(CAST(regexp_extract(message, {_SLOW}, 1) AS BIGINT)) AS avg_ms
FROM node_logs WHERE regexp_matches(message, {_SLOW}) GROUP BY 1, 2"""
