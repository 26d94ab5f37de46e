"""Cluster metric analytics over metric documents shipped by per-host agents.

Documents carry ``host.name``, ``event.dataset`` (the metric set) and one
filled measure struct under ``hadoop`` for their metric set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.time import utc_date, utc_hour
from accesslens.operators.columns import nested_field

def rows() -> Column:
    """Number of rows in the group."""
    return F.count(F.lit(1))

_MICROS_PER_MINUTE = 60_000_000


def _host(df: DataFrame):
    return nested_field(df, "host.name", "string")


def _dataset(df: DataFrame):
    return nested_field(df, "event.dataset", "string")


def of_dataset(metrics: DataFrame, dataset: str) -> DataFrame:
    return metrics.where(_dataset(metrics) == dataset)


def _latest(name: str):
    """Value of ``name`` on the latest sample; ties on time take the largest value."""
    return F.max(F.struct("ts", name))[name]


def application_usage_summary(metrics: DataFrame) -> DataFrame:
    """Per application: owner, queue, lifetime in samples, peak and mean allocation, final state.

    Owner, queue and state come from the latest sample; among samples tied
    on the latest time the largest value wins (struct ordering on (ts, v)).
    """
    app = "hadoop.application."
    apps = metrics.select(
        F.col("ts"),
        nested_field(metrics, app + "id", "string").alias("app_id"),
        nested_field(metrics, app + "user", "string").alias("user"),
        nested_field(metrics, app + "queue", "string").alias("queue"),
        nested_field(metrics, app + "state", "string").alias("state"),
        nested_field(metrics, app + "allocated.mb", "bigint").alias("mb"),
        nested_field(metrics, app + "allocated.v_cores", "bigint").alias("v_cores"),
    ).where(F.col("app_id").isNotNull())
    return apps.groupBy("app_id").agg(
        _latest("user").alias("user"),
        _latest("queue").alias("queue"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        rows().alias("samples"),
        F.max("mb").alias("peak_mb"),
        F.avg("mb").alias("avg_mb"),
        F.max("v_cores").alias("peak_vcores"),
        _latest("state").alias("final_state"),
    )


def datanode_io_daily(metrics: DataFrame) -> DataFrame:
    """Bytes read and written, peak disk use and volume failures per storage host and day."""
    dn = "hadoop.datanode."
    docs = of_dataset(metrics, "hadoop.datanode")
    return docs.groupBy(_host(docs).alias("host"), utc_date(F.col("ts")).alias("day")).agg(
        rows().alias("samples"),
        F.coalesce(F.sum(nested_field(docs, dn + "bytes_read", "bigint")), F.lit(0)).alias("bytes_read"),
        F.coalesce(F.sum(nested_field(docs, dn + "bytes_written", "bigint")), F.lit(0)).alias("bytes_written"),
        F.max(nested_field(docs, dn + "dfs_used_pct", "double")).alias("max_dfs_used_pct"),
        F.sum(nested_field(docs, dn + "volume_failures", "bigint")).alias("volume_failures"),
    )


def host_component_rolling_metrics(metrics: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Documents and allocation per host and metric set over sliding windows."""
    w = F.window("ts", size, slide)
    return (
        metrics.groupBy(_host(metrics).alias("host"), _dataset(metrics).alias("dataset"), w.alias("_w"))
        .agg(
            rows().alias("docs"),
            F.avg(nested_field(metrics, "hadoop.application.allocated.mb", "bigint")).alias("avg_allocated_mb"),
            F.avg(nested_field(metrics, "hadoop.application.allocated.v_cores", "bigint"))
            .alias("avg_allocated_vcores"),
        )
        .select("host", "dataset", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                "docs", "avg_allocated_mb", "avg_allocated_vcores")
    )


def metric_reporting_gaps(metrics: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Silences longer than ``gap_minutes`` between consecutive documents of a host.

    Consecutive timestamps are compared per (host, UTC hour); the silences
    that cross an hour boundary come from comparing each hour's first
    timestamp with the previous active hour's last.  No host's documents
    meet in a single task.
    """
    limit = gap_minutes * _MICROS_PER_MINUTE
    pts = metrics.select(_host(metrics).alias("host"), "ts").where(F.col("host").isNotNull()).distinct()
    pts = pts.withColumn("_bucket", utc_hour(F.col("ts")))
    w = Window.partitionBy("host", "_bucket").orderBy("ts")
    within = pts.select("host", F.lag("ts").over(w).alias("gap_start"), F.col("ts").alias("gap_end"))
    buckets = pts.groupBy("host", "_bucket").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    w2 = Window.partitionBy("host").orderBy("_bucket")
    across = buckets.select("host", F.lag("_hi").over(w2).alias("gap_start"), F.col("_lo").alias("gap_end"))
    gaps = within.unionByName(across).where(F.col("gap_start").isNotNull())
    length = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.where(length > limit).select(
        "host", "gap_start", "gap_end", (length / F.lit(float(_MICROS_PER_MINUTE))).alias("gap_minutes")
    )


def metrics_dedup(metrics: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Collapse documents equal in every column but the id (nulls equal, all levels)."""
    rest = [c for c in metrics.columns if c != id_column]
    grouped = metrics.groupBy(*rest).agg(F.min(id_column).alias(id_column), rows().alias("copies"))
    return grouped.select(id_column, "copies", "ts", _host(grouped).alias("host"), _dataset(grouped).alias("dataset"))


def namenode_gc_hourly(metrics: DataFrame) -> DataFrame:
    """GC time and heap use of name-service hosts per UTC hour."""
    nn = "hadoop.namenode."
    docs = of_dataset(metrics, "hadoop.namenode")
    return docs.groupBy(_host(docs).alias("host"), utc_hour(F.col("ts")).alias("hour")).agg(
        rows().alias("samples"),
        F.coalesce(F.sum(nested_field(docs, nn + "gc_time_ms", "bigint")), F.lit(0)).alias("gc_time_ms"),
        F.coalesce(F.sum(nested_field(docs, nn + "gc_count", "bigint")), F.lit(0)).alias("gc_count"),
        F.max(nested_field(docs, nn + "heap_used_mb", "bigint")).alias("max_heap_used_mb"),
        F.min(nested_field(docs, nn + "live_datanodes", "bigint")).alias("min_live_datanodes"),
    )


def node_manager_load(metrics: DataFrame) -> DataFrame:
    """Container and memory load of worker hosts per UTC hour."""
    nm = "hadoop.node_manager."
    docs = of_dataset(metrics, "hadoop.node_manager")
    return docs.groupBy(_host(docs).alias("host"), utc_hour(F.col("ts")).alias("hour")).agg(
        rows().alias("samples"),
        F.max(nested_field(docs, nm + "containers_running", "bigint")).alias("max_containers"),
        F.avg(nested_field(docs, nm + "allocated_mb", "bigint")).alias("avg_allocated_mb"),
        F.min(nested_field(docs, nm + "available_mb", "bigint")).alias("min_available_mb"),
    )


def queue_usage_hourly(metrics: DataFrame) -> DataFrame:
    """Applications, samples and mean allocation per scheduler queue and UTC hour."""
    app = "hadoop.application."
    docs = metrics.where(nested_field(metrics, app + "id", "string").isNotNull())
    return docs.groupBy(
        nested_field(docs, app + "queue", "string").alias("queue"), utc_hour(F.col("ts")).alias("hour")
    ).agg(
        F.count_distinct(nested_field(docs, app + "id", "string")).alias("apps"),
        rows().alias("samples"),
        F.avg(nested_field(docs, app + "allocated.mb", "bigint")).alias("avg_mb"),
        F.avg(nested_field(docs, app + "allocated.v_cores", "bigint")).alias("avg_vcores"),
    )


def host_coverage(metrics: DataFrame, logs: DataFrame) -> DataFrame:
    """Hosts seen in metrics, logs or both, with document counts (per-host rows only meet)."""
    m = metrics.select(_host(metrics).alias("host"), "ts").where(F.col("host").isNotNull()).groupBy("host").agg(
        rows().alias("metric_docs"), F.min("ts").alias("first_metric"), F.max("ts").alias("last_metric")
    )
    lg = logs.select(_host(logs).alias("host")).where(F.col("host").isNotNull()).groupBy("host").agg(
        rows().alias("log_docs")
    )
    return m.join(lg, "host", "full").select(
        "host",
        F.coalesce("metric_docs", F.lit(0)).alias("metric_docs"),
        F.coalesce("log_docs", F.lit(0)).alias("log_docs"),
        "first_metric",
        "last_metric",
    )


def metric_allocations(metrics: DataFrame) -> DataFrame:
    """Per document: id, time, host, metric set and allocated memory and vcores.

    Works on stores that lack some measure structs (null where absent).
    """
    return metrics.select(
        "doc_id",
        "ts",
        _host(metrics).alias("host"),
        _dataset(metrics).alias("dataset"),
        nested_field(metrics, "hadoop.application.allocated.mb", "bigint").alias("allocated_mb"),
        nested_field(metrics, "hadoop.application.allocated.v_cores", "bigint").alias("allocated_vcores"),
    )


def metric_measures(metrics: DataFrame) -> DataFrame:
    """Per document: id, times, host, metric set, and the main measure of each metric set (null where absent)."""
    measures = {"app_id": ("application.id", "string"), "allocated_mb": ("application.allocated.mb", "bigint"),
                "bytes_read": ("datanode.bytes_read", "bigint"), "dfs_used_pct": ("datanode.dfs_used_pct", "double"),
                "gc_time_ms": ("namenode.gc_time_ms", "bigint")}
    return metrics.select(
        "doc_id", "ts", nested_field(metrics, "event.ingested", "timestamp").alias("ingested"), _host(metrics).alias("host"),
        _dataset(metrics).alias("dataset"), *(nested_field(metrics, f"hadoop.{field}", kind).alias(name) for name, (field, kind) in measures.items()))


def application_chargeback(metrics: DataFrame) -> DataFrame:
    """Memory-hours and vcore-hours per user and scheduler queue, with each one's share of all memory-hours.

    A sampled allocation holds until the application's next sample of that
    measure; the last one holds for no time.  Samples of one moment count
    once, with the largest value, so documents sent twice change nothing.
    Holding times are added up per application and UTC day, then from day to
    day, so that no task holds all samples of a long-running application.
    """
    app = "hadoop.application."
    samples = metrics.select(
        nested_field(metrics, app + "id", "string").alias("app_id"), "ts",
        nested_field(metrics, app + "allocated.mb", "bigint").alias("mb"),
        nested_field(metrics, app + "allocated.v_cores", "bigint").alias("v_cores"),
    ).where(F.col("app_id").isNotNull())
    values = samples.unpivot(["app_id", "ts"], ["mb", "v_cores"], "measure", "value").where(F.col("value").isNotNull())
    moments = values.groupBy("app_id", "measure", utc_date(F.col("ts")).alias("day"), F.unix_micros("ts").alias("at")).agg(
        F.max("value").cast("decimal(20,0)").alias("value"))
    of_day = ["app_id", "measure", "day"]
    held = (F.lead("at").over(Window.partitionBy(*of_day).orderBy("at")) - F.col("at")).cast("decimal(18,0)")
    days = moments.withColumn("held", held).groupBy(*of_day).agg(
        F.coalesce(F.sum(F.col("value") * F.col("held")), F.lit(0)).alias("used"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("value", "at").alias("value"))
    overnight = (F.lead("first").over(Window.partitionBy("app_id", "measure").orderBy("day")) - F.col("last")).cast("decimal(18,0)")
    used = days.withColumn("used", F.col("used") + F.coalesce(F.col("value") * overnight, F.lit(0)))
    per_app = used.groupBy("app_id").agg(*(F.sum(F.when(F.col("measure") == m, F.col("used"))).alias(m) for m in ("mb", "v_cores")))
    owners = application_usage_summary(metrics).select("app_id", "user", "queue")

    def hours(measure: str) -> Column:
        return (F.coalesce(F.sum(measure), F.lit(0)).cast("double") / (60 * _MICROS_PER_MINUTE)).alias(f"{measure}_hours")

    billed = owners.join(per_app, "app_id", "left").groupBy("user", "queue").agg(rows().alias("apps"), hours("mb"), hours("v_cores"))
    total = billed.agg(F.sum("mb_hours")).scalar()
    return billed.select("user", "queue", "apps", "mb_hours", F.col("v_cores_hours").alias("vcore_hours"),
                         F.try_divide("mb_hours", total).alias("mb_share"))
