"""Cluster metric queries: applications, queues, storage and name-service hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import cluster
from accesslens.sources import tables

_HOUR = "date_trunc('hour', ts)"


def application_usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per application: owner, queue, lifetime, peak and mean allocation, final state."""
    return cluster.application_usage_summary(tables.node_metrics(spark, folder))


APPLICATION_USAGE_SUMMARY_SQL = """
WITH a AS (SELECT ts, hadoop.application.id AS app_id, hadoop.application.user AS "user",
                  hadoop.application.queue AS queue, hadoop.application.state AS state,
                  hadoop.application.allocated.mb AS mb, hadoop.application.allocated.v_cores AS vc
           FROM node_metrics WHERE hadoop.application.id IS NOT NULL),
l AS (SELECT app_id, max(ts) AS mts FROM a GROUP BY 1)
SELECT a.app_id, max(a."user") FILTER (WHERE a.ts = l.mts) AS "user",
       max(a.queue) FILTER (WHERE a.ts = l.mts) AS queue, min(a.ts) AS first_seen, max(a.ts) AS last_seen,
       count(*) AS samples, max(mb) AS peak_mb, avg(mb) AS avg_mb, max(vc) AS peak_vcores,
       max(a.state) FILTER (WHERE a.ts = l.mts) AS final_state
FROM a JOIN l USING (app_id) GROUP BY 1"""


def datanode_io_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes read and written and peak disk use per storage host and day."""
    return cluster.datanode_io_daily(tables.node_metrics(spark, folder))


DATANODE_IO_DAILY_SQL = """
SELECT host.name AS host, CAST(ts AS DATE) AS day, count(*) AS samples,
       coalesce(sum(hadoop.datanode.bytes_read), 0) AS bytes_read,
       coalesce(sum(hadoop.datanode.bytes_written), 0) AS bytes_written,
       max(hadoop.datanode.dfs_used_pct) AS max_dfs_used_pct,
       sum(hadoop.datanode.volume_failures) AS volume_failures
FROM node_metrics WHERE event.dataset = 'hadoop.datanode' GROUP BY 1, 2"""


def host_component_rolling_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and allocation per host and metric set over sliding one-hour windows."""
    return cluster.host_component_rolling_metrics(tables.node_metrics(spark, folder))


HOST_COMPONENT_ROLLING_METRICS_SQL = """
WITH w AS (SELECT host.name AS host, event.dataset AS dataset,
                  make_timestamp((epoch_us(ts) // 900000000 - k) * 900000000) AS ws,
                  hadoop.application.allocated.mb AS mb, hadoop.application.allocated.v_cores AS vc
           FROM node_metrics, range(4) t(k))
SELECT host, dataset, timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 1 HOUR) AS window_end,
       count(*) AS docs, avg(mb) AS avg_allocated_mb, avg(vc) AS avg_allocated_vcores
FROM w GROUP BY 1, 2, 3, 4"""


def metric_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silences longer than an hour between a host's metric documents."""
    return cluster.metric_reporting_gaps(tables.node_metrics(spark, folder))


METRIC_REPORTING_GAPS_SQL = """
SELECT host, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM (SELECT host, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS gap_start, ts AS gap_end
      FROM (SELECT DISTINCT host.name AS host, ts FROM node_metrics WHERE host.name IS NOT NULL))
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000"""


def metrics_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Metric documents that an agent sent twice under different ids, collapsed."""
    return cluster.metrics_dedup(tables.node_metrics(spark, folder))


METRICS_DEDUP_SQL = """
SELECT min(doc_id) AS doc_id, count(*) AS copies, ts, host.name AS host, event.dataset AS dataset
FROM node_metrics GROUP BY ts, host, event, hadoop"""


def namenode_gc_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """GC time and heap use of name-service hosts per hour."""
    return cluster.namenode_gc_hourly(tables.node_metrics(spark, folder))


NAMENODE_GC_HOURLY_SQL = f"""
SELECT host.name AS host, {_HOUR} AS hour, count(*) AS samples,
       coalesce(sum(hadoop.namenode.gc_time_ms), 0) AS gc_time_ms,
       coalesce(sum(hadoop.namenode.gc_count), 0) AS gc_count,
       max(hadoop.namenode.heap_used_mb) AS max_heap_used_mb,
       min(hadoop.namenode.live_datanodes) AS min_live_datanodes
FROM node_metrics WHERE event.dataset = 'hadoop.namenode' GROUP BY 1, 2"""


def node_manager_load(spark: SparkSession, folder: str) -> DataFrame:
    """Container and memory load of worker hosts per hour."""
    return cluster.node_manager_load(tables.node_metrics(spark, folder))


NODE_MANAGER_LOAD_SQL = f"""
SELECT host.name AS host, {_HOUR} AS hour, count(*) AS samples,
       max(hadoop.node_manager.containers_running) AS max_containers,
       avg(hadoop.node_manager.allocated_mb) AS avg_allocated_mb,
       min(hadoop.node_manager.available_mb) AS min_available_mb
FROM node_metrics WHERE event.dataset = 'hadoop.node_manager' GROUP BY 1, 2"""


def queue_usage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Applications, samples and mean allocation per scheduler queue and hour."""
    return cluster.queue_usage_hourly(tables.node_metrics(spark, folder))


QUEUE_USAGE_HOURLY_SQL = f"""
SELECT hadoop.application.queue AS queue, {_HOUR} AS hour, count(DISTINCT hadoop.application.id) AS apps,
       count(*) AS samples, avg(hadoop.application.allocated.mb) AS avg_mb,
       avg(hadoop.application.allocated.v_cores) AS avg_vcores
FROM node_metrics WHERE hadoop.application.id IS NOT NULL GROUP BY 1, 2"""


def application_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """Memory-hours and vcore-hours that each user consumed in each scheduler queue."""
    return cluster.application_chargeback(tables.node_metrics(spark, folder))


def _held_hours(measure: str) -> str:
    return f"""(
    SELECT app_id, sum(value * (coalesce(next_t, t) - t)) / 3600000000.0 AS used
    FROM (SELECT app_id, epoch_us(ts) AS t, max({measure}) AS value,
                 lead(epoch_us(ts)) OVER (PARTITION BY app_id ORDER BY epoch_us(ts)) AS next_t
          FROM a WHERE {measure} IS NOT NULL GROUP BY app_id, ts)
    GROUP BY 1)"""


APPLICATION_CHARGEBACK_SQL = f"""
WITH a AS (SELECT ts, hadoop.application.id AS app_id, hadoop.application.allocated.mb AS mb,
                  hadoop.application.allocated.v_cores AS vc
           FROM node_metrics WHERE hadoop.application.id IS NOT NULL),
o AS ({APPLICATION_USAGE_SUMMARY_SQL}),
m AS {_held_hours("mb")},
v AS {_held_hours("vc")},
b AS (SELECT "user", queue, count(*) AS apps, coalesce(sum(m.used), 0) AS mb_hours, coalesce(sum(v.used), 0) AS vcore_hours
      FROM o LEFT JOIN m USING (app_id) LEFT JOIN v USING (app_id) GROUP BY 1, 2)
SELECT *, mb_hours / nullif(sum(mb_hours) OVER (), 0) AS mb_share FROM b"""
