"""Host allocation summary and host-level views of metric and log documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import cluster, hosts
from accesslens.sources import tables


def host_allocation_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Average allocated memory and vcores per reporting host, sorted by host."""
    averages = hosts.host_allocation_averages(tables.node_metrics(spark, folder))
    return averages.orderBy(F.asc_nulls_first("host"))


HOST_ALLOCATION_AVERAGES_SQL = """
SELECT host.name AS host, avg(hadoop.application.allocated.mb) AS avg_allocated_mb,
       avg(hadoop.application.allocated.v_cores) AS avg_allocated_vcores
FROM node_metrics GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def logs_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Number of log documents per host."""
    return hosts.logs_per_host(tables.node_logs(spark, folder))


LOGS_PER_HOST_SQL = "SELECT host.name AS host, count(*) AS log_count FROM node_logs GROUP BY 1"


def host_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Averages per host with each host's log count, sorted by host."""
    averages = hosts.host_allocation_averages(tables.node_metrics(spark, folder))
    counts = hosts.logs_per_host(tables.node_logs(spark, folder))
    return hosts.host_summary(averages, counts)


HOST_SUMMARY_SQL = """
SELECT m.host, m.avg_allocated_mb, m.avg_allocated_vcores, l.log_count
FROM (SELECT host.name AS host, avg(hadoop.application.allocated.mb) AS avg_allocated_mb,
             avg(hadoop.application.allocated.v_cores) AS avg_allocated_vcores
      FROM node_metrics GROUP BY 1) m
LEFT JOIN (SELECT host.name AS host, count(*) AS log_count FROM node_logs GROUP BY 1) l
       ON m.host = l.host
ORDER BY m.host NULLS FIRST"""


def host_summary_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Host summary after folding short and fully qualified host names together."""
    metrics = tables.node_metrics(spark, folder)
    logs = tables.node_logs(spark, folder)
    averages = hosts.host_allocation_averages(metrics, hosts.short_host(F.col("host.name")))
    counts = hosts.logs_per_host(logs, hosts.short_host(F.col("host.name")))
    return hosts.host_summary(averages, counts)


HOST_SUMMARY_NORMALISED_SQL = """
SELECT m.host, m.avg_allocated_mb, m.avg_allocated_vcores, l.log_count
FROM (SELECT split_part(lower(host.name), '.', 1) AS host,
             avg(hadoop.application.allocated.mb) AS avg_allocated_mb,
             avg(hadoop.application.allocated.v_cores) AS avg_allocated_vcores
      FROM node_metrics GROUP BY 1) m
LEFT JOIN (SELECT split_part(lower(host.name), '.', 1) AS host, count(*) AS log_count
           FROM node_logs GROUP BY 1) l ON m.host = l.host
ORDER BY m.host NULLS FIRST"""


def host_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts in metrics, logs or both, with document counts."""
    return cluster.host_coverage(tables.node_metrics(spark, folder), tables.node_logs(spark, folder))


HOST_COVERAGE_SQL = """
SELECT coalesce(m.host, l.host) AS host, coalesce(m.n, 0) AS metric_docs, coalesce(l.n, 0) AS log_docs,
       m.first_metric, m.last_metric
FROM (SELECT host.name AS host, count(*) AS n, min(ts) AS first_metric, max(ts) AS last_metric
      FROM node_metrics WHERE host.name IS NOT NULL GROUP BY 1) m
FULL JOIN (SELECT host.name AS host, count(*) AS n FROM node_logs WHERE host.name IS NOT NULL GROUP BY 1) l
       ON m.host = l.host"""
