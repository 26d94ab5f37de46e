"""Surges of access denials, with who was denied and what was running."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.time import parse_event_time, utc_hour
from accesslens.operators.cluster import application_usage_summary

_HOUR = 3_600_000_000


def surge_hours(hourly: DataFrame, deviations: int = 3) -> DataFrame:
    """Rows of ``hourly(hour, denied)`` whose denials exceed the mean by more than so many standard deviations.

    Mean and deviation cover every hour from the first to the last, also those
    without a row.  Both sides are compared as whole numbers, so no rounding
    decides.
    """
    span = (F.unix_micros(F.max("hour")) - F.unix_micros(F.min("hour"))) / _HOUR + 1
    denied = F.col("denied").cast("decimal(18,0)")
    figures = hourly.agg(F.struct(
        span.cast("decimal(10,0)").alias("n"), F.sum(denied).cast("decimal(18,0)").alias("sum"),
        F.sum(denied * denied).cast("decimal(27,0)").alias("squares"))).scalar()
    n, total = figures["n"], figures["sum"]
    above = (n * F.col("denied").cast("decimal(9,0)")).cast("decimal(19,0)") - total
    return hourly.where((above > 0) & (above * above > deviations ** 2 * (n * figures["squares"] - total * total)))


def incident_report(audit: DataFrame, metrics: DataFrame, deviations: int = 3) -> DataFrame:
    """For each hour with a surge of denials, the users denied and the applications running in it.

    The surge hours, at most a ninth of the calendar hours, reach every
    application as one array.  An application is only paired with those in
    its own lifetime, never with all hours that it ran.
    """
    events = audit.select(utc_hour(parse_event_time(F.col("evtTime"))).alias("hour"), "user", "result")
    by_user = events.where(F.col("hour").isNotNull()).groupBy("hour", "user").agg(
        F.count("*").alias("records"), F.count_if(F.col("result") == 0).alias("denied"))
    surges = surge_hours(by_user.groupBy("hour").agg(F.sum("denied").alias("denied")), deviations).withColumnRenamed("denied", "hour_denied")
    users = by_user.where(F.col("denied") > 0).join(surges, "hour").select(
        "hour", F.lit("user").alias("kind"), F.col("user").alias("subject"), "user", "hour_denied", "denied", "records")
    every = surges.agg(F.collect_list(F.struct("hour", "hour_denied"))).scalar()
    apps = application_usage_summary(metrics).select("app_id", "user", "first_seen", "last_seen", every.alias("surges"))
    running = apps.select("app_id", "user", F.explode(F.filter("surges", lambda s: (s["hour"] <= F.col("last_seen")) & (
        F.unix_micros(s["hour"]) + _HOUR > F.unix_micros("first_seen")))).alias("s")).select("app_id", "user", "s.*")
    counts = by_user.select(F.col("hour").alias("_hour"), F.col("user").alias("_user"), "denied", "records")
    same = (F.col("hour") == F.col("_hour")) & F.col("user").eqNullSafe(F.col("_user"))
    applications = running.join(counts, same, "left").select(
        "hour", F.lit("application").alias("kind"), F.col("app_id").alias("subject"), "user", "hour_denied",
        F.coalesce("denied", F.lit(0)).alias("denied"), F.coalesce("records", F.lit(0)).alias("records"))
    return users.unionByName(applications)
