"""Analytics that join audit activity with cluster metrics and logs by time or user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.time import parse_event_time, utc_hour
from accesslens.operators.columns import nested_field
from accesslens.operators.logs import jvm_pauses

def rows() -> Column:
    """Number of rows in the group."""
    return F.count(F.lit(1))

_BUCKET_MICROS = 60_000_000


def _audit_hours(audit: DataFrame) -> DataFrame:
    ts = parse_event_time(F.col("evtTime"))
    return (
        audit.select(utc_hour(ts).alias("hour"), "result")
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(rows().alias("records"), F.count_if(F.col("result") == 0).alias("denials"))
    )


def dense_hours(*hourly: DataFrame) -> DataFrame:
    """Every UTC hour from the earliest to the latest hour of the inputs.

    The span is generated from one aggregate row, so its size follows the
    time range, not the data volume.
    """
    present = hourly[0].select("hour")
    for h in hourly[1:]:
        present = present.unionByName(h.select("hour"))
    return present.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )


def gc_pause_vs_denials(logs: DataFrame, audit: DataFrame) -> DataFrame:
    """Hour by hour: JVM pauses next to audit records and denials, empty hours included."""
    pauses = (
        jvm_pauses(logs)
        .groupBy(utc_hour(F.col("ts")).alias("hour"))
        .agg(rows().alias("pauses"), F.sum("pause_ms").alias("pause_ms"))
    )
    records = _audit_hours(audit)
    hours = dense_hours(pauses, records)
    return hours.join(pauses, "hour", "left").join(records, "hour", "left").select(
        "hour",
        F.coalesce("pauses", F.lit(0)).alias("pauses"),
        F.coalesce("pause_ms", F.lit(0)).alias("pause_ms"),
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("denials", F.lit(0)).alias("denials"),
    )


def _denial_rate(cond):
    return F.try_divide(F.sum(F.when(cond, F.col("denials"))).cast("double"), F.sum(F.when(cond, F.col("records"))).cast("double"))


def gc_denial_correlation(hourly: DataFrame) -> DataFrame:
    """One row: Pearson correlation of hourly pause time and denials, and denial
    rates in hours with and without pauses."""
    x, y = F.col("pause_ms").cast("double"), F.col("denials").cast("double")
    paused = F.col("pauses") > 0
    return hourly.agg(
        rows().alias("hours"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("pearson"),
        _denial_rate(paused).alias("denial_rate_pause_hours"),
        _denial_rate(~paused).alias("denial_rate_other_hours"),
    )


def heavy_access_host_load(audit: DataFrame, metrics: DataFrame, busy_hours: int = 24) -> DataFrame:
    """Storage-host I/O during the busiest hours of audited access.

    The busy hours are a top-k of the hourly counts (at most ``busy_hours``
    rows), so broadcasting them is safe by construction.
    """
    top = _audit_hours(audit).orderBy(F.desc("records"), F.asc("hour")).limit(busy_hours)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("records"), F.asc("hour"))))
    dn = "hadoop.datanode."
    docs = metrics.where(nested_field(metrics, "event.dataset", "string") == "hadoop.datanode")
    io = F.coalesce(nested_field(docs, dn + "bytes_read", "bigint"), F.lit(0)) + F.coalesce(
        nested_field(docs, dn + "bytes_written", "bigint"), F.lit(0)
    )
    load = (
        docs.select(
            utc_hour(F.col("ts")).alias("hour"),
            nested_field(docs, "host.name", "string").alias("host"),
            io.alias("_io"),
        )
        .where(F.col("host").isNotNull())
        .groupBy("hour", "host")
        .agg(rows().alias("samples"), F.sum("_io").alias("io_bytes"))
    )
    return F.broadcast(ranked).join(load, "hour").select(
        "hour", F.col("rank").cast("int").alias("rank"), "host", "records", "samples", "io_bytes"
    )


def running_applications(metrics: DataFrame, times: DataFrame) -> DataFrame:
    """For each distinct ``_us`` (epoch micros) of ``times``: applications running then.

    An application runs over [first sample, last sample].  The count is a
    step function: running(t) = #(start <= t) - #(end < t).  Its value at
    the start of every minute comes from a cumulative sum over a dense
    minute table (its size follows the time span, not the data); the
    endpoints inside a time's own minute are added by an equi-join on the
    minute.  No pair of (time, application) is ever formed.
    """
    app_id = nested_field(metrics, "hadoop.application.id", "string")
    apps = metrics.where(app_id.isNotNull()).groupBy(app_id.alias("app")).agg(
        F.unix_micros(F.min("ts")).alias("_s"), F.unix_micros(F.max("ts")).alias("_e")
    )
    ends = apps.select(F.col("_s").alias("_p"), F.lit(1).alias("_ds"), F.lit(0).alias("_de")).unionByName(
        apps.select(F.col("_e").alias("_p"), F.lit(0).alias("_ds"), F.lit(1).alias("_de"))
    ).withColumn("_b", F.floor(F.col("_p") / _BUCKET_MICROS))
    per_bucket = ends.groupBy("_b").agg(F.sum("_ds").alias("_bs"), F.sum("_de").alias("_be"))
    span = ends.agg(F.min("_b").alias("lo"), F.max("_b").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("_b")
    )
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = span.join(per_bucket, "_b", "left").select(
        "_b",
        F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_s_before"),
        F.coalesce(F.sum("_be").over(before), F.lit(0)).alias("_e_before"),
    )
    t = times.select("_us").distinct().withColumn("_b", F.floor(F.col("_us") / _BUCKET_MICROS))
    inside = (
        t.join(ends, "_b")
        .groupBy("_us")
        .agg(
            F.sum(F.when(F.col("_p") <= F.col("_us"), F.col("_ds")).otherwise(0)).alias("_s_in"),
            F.sum(F.when(F.col("_p") < F.col("_us"), F.col("_de")).otherwise(0)).alias("_e_in"),
        )
    )
    return (
        t.join(cum, "_b")
        .join(inside, "_us", "left")
        .select(
            "_us",
            (F.col("_s_before") + F.coalesce("_s_in", F.lit(0)) - F.col("_e_before") - F.coalesce("_e_in", F.lit(0)))
            .alias("running"),
        )
    )


def apps_running_at_access(enriched: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per table: records, and mean and peak number of applications running at access time."""
    base = enriched.where(F.col("table_name").isNotNull() & F.col("evtTime").isNotNull()).select(
        "db_name", "table_name", F.unix_micros(parse_event_time(F.col("evtTime"))).alias("_us")
    )
    per_time = base.groupBy("db_name", "table_name", "_us").agg(rows().alias("_n"))
    running = running_applications(metrics, per_time.where(F.col("_us").isNotNull()))
    joined = per_time.join(running, "_us", "left").withColumn("running", F.coalesce("running", F.lit(0)))
    return joined.groupBy("db_name", "table_name").agg(
        F.sum("_n").alias("records"),
        (F.sum(F.col("_n") * F.col("running")) / F.sum("_n")).alias("avg_running"),
        F.max("running").cast("bigint").alias("max_running"),
    )


def user_resource_usage(audit: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per user: cluster applications and allocated memory next to audit volume."""
    app = "hadoop.application."
    docs = metrics.select(
        nested_field(metrics, app + "id", "string").alias("_app"),
        nested_field(metrics, app + "user", "string").alias("user"),
        nested_field(metrics, app + "allocated.mb", "bigint").alias("_mb"),
    ).where(F.col("_app").isNotNull() & F.col("user").isNotNull())
    apps = docs.groupBy("user").agg(
        F.count_distinct("_app").alias("apps"), rows().alias("app_samples"), F.avg("_mb").alias("avg_allocated_mb")
    )
    acts = audit.where(F.col("user").isNotNull()).groupBy("user").agg(
        rows().alias("audit_records"), F.count_if(F.col("result") == 0).alias("denied")
    )
    return apps.join(acts, "user", "full").select(
        "user",
        F.coalesce("apps", F.lit(0)).alias("apps"),
        F.coalesce("app_samples", F.lit(0)).alias("app_samples"),
        "avg_allocated_mb",
        F.coalesce("audit_records", F.lit(0)).alias("audit_records"),
        F.coalesce("denied", F.lit(0)).alias("denied"),
    )


def _short_host(name: Column) -> Column:
    return F.lower(F.substring_index(name, ".", 1))


def user_impact_on_hosts(audit: DataFrame, metrics: DataFrame) -> DataFrame:
    """How each user's hourly accesses move with garbage-collection pressure on the host that served them.

    The correlation covers all hours in which the host reported pressure.
    Hours without an access of the user add nothing to the sums over accesses,
    and those over pressure are the host's own, so only hours with accesses
    ever become rows.
    """
    pressure = metrics.groupBy(_short_host(nested_field(metrics, "host.name", "string")).alias("host"), utc_hour(F.col("ts")).alias("hour")).agg(
        F.avg(nested_field(metrics, "hadoop.namenode.gc_time_ms", "bigint")).alias("gc_ms")
    ).where(F.col("host").isNotNull() & F.col("gc_ms").isNotNull())
    hosts = pressure.groupBy("host").agg(
        rows().alias("hours"), F.sum("gc_ms").alias("host_ms"), F.avg("gc_ms").alias("mean_ms"), F.var_pop("gc_ms").alias("variance"),
        (F.min("gc_ms") < F.max("gc_ms")).alias("varies"))
    accesses = audit.select(_short_host(F.col("agentHost")).alias("host"), "user", utc_hour(parse_event_time(F.col("evtTime"))).alias("hour")).where(
        F.col("host").isNotNull() & F.col("user").isNotNull() & F.col("hour").isNotNull()).groupBy("host", "user", "hour").agg(rows().alias("n"))
    active = accesses.join(pressure, ["host", "hour"]).join(hosts, "host").groupBy(
        "host", "user", "hours", "host_ms", "variance", "varies").agg(
        F.sum("n").alias("records"), rows().alias("active"), F.sum("gc_ms").alias("active_ms"),
        F.sum(F.col("n").cast("decimal(18,0)") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * (F.col("gc_ms") - F.col("mean_ms"))).alias("together"))
    spread = F.col("hours") * F.col("squares") - F.col("records").cast("decimal(18,0)") * F.col("records")
    pearson = F.col("together") / F.sqrt(spread.cast("double") * F.col("variance"))
    idle = F.col("hours") - F.col("active")
    return active.select(
        "host", "user", "hours", "records", F.when(F.col("varies") & (spread > 0), pearson).alias("pearson"),
        (F.col("active_ms") / F.col("active")).alias("gc_active_ms"),
        F.when(idle > 0, (F.col("host_ms") - F.col("active_ms")) / idle).alias("gc_idle_ms"))
