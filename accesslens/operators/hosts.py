"""Host allocation summary: averages from metric documents, with log counts.

Both sides are aggregated to one row per host before they meet, so the join
moves only per-host rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.operators.columns import nested_field

ALLOCATED_MB = "hadoop.application.allocated.mb"
ALLOCATED_VCORES = "hadoop.application.allocated.v_cores"


def short_host(name: Column) -> Column:
    """Host name lower-cased and cut at its first '.' (null stays null)."""
    return F.substring_index(F.lower(name), ".", 1)


def host_allocation_averages(metrics: DataFrame, host: Column | None = None) -> DataFrame:
    """``avg_allocated_mb`` and ``avg_allocated_vcores`` per host.

    Each average skips its own nulls; a field missing from the schema gives a
    null average instead of an error.  Unsorted.
    """
    host = nested_field(metrics, "host.name", "string") if host is None else host
    return metrics.groupBy(host.alias("host")).agg(
        F.avg(nested_field(metrics, ALLOCATED_MB, "bigint")).alias("avg_allocated_mb"),
        F.avg(nested_field(metrics, ALLOCATED_VCORES, "bigint")).alias("avg_allocated_vcores"),
    )


def logs_per_host(logs: DataFrame, host: Column | None = None) -> DataFrame:
    """``log_count`` per host, null its own group."""
    host = nested_field(logs, "host.name", "string") if host is None else host
    return logs.groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("log_count"))


def host_summary(averages: DataFrame, log_counts: DataFrame | None) -> DataFrame:
    """Averages with each host's log count, sorted by host (null first).

    Hosts without logs get a null count; hosts only in the logs are left out;
    the null host never matches.  Without log counts the column is omitted.
    """
    out = averages if log_counts is None else averages.join(log_counts, "host", "left")
    return out.orderBy(F.asc_nulls_first("host"))
