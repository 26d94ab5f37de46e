"""The three audit reports: user/resource summary, top users, resource frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.time import EVENT_TIME_CANDIDATES
from accesslens.operators.columns import present_names, quoted, require_column


def user_resource_summary(enriched: DataFrame, user_column: str = "user") -> DataFrame:
    """Per user, database and table: ``access_count`` and, when the records
    carry an event-time column, ``first_event`` and ``last_event``.

    Null is its own group in each key.  The time bounds compare values in the
    source's own type (text compares as text).
    """
    require_column(enriched, user_column)
    aggs = [F.count(F.lit(1)).alias("access_count")]
    for time in present_names(enriched, EVENT_TIME_CANDIDATES)[:1]:
        aggs += [F.min(quoted(time)).alias("first_event"), F.max(quoted(time)).alias("last_event")]
    return enriched.groupBy(quoted(user_column).alias(user_column), "db_name", "table_name").agg(*aggs)


def events_per_user(events: DataFrame, user_column: str = "user") -> DataFrame:
    """``total_events`` per user value, null its own group."""
    require_column(events, user_column)
    return events.groupBy(quoted(user_column).alias(user_column)).agg(F.count(F.lit(1)).alias("total_events"))


def rank_users(per_user: DataFrame, top_n: int = 10, user_column: str = "user") -> DataFrame:
    """The ``top_n`` users by ``total_events``; ties by user ascending, null last."""
    return per_user.orderBy(F.desc("total_events"), F.asc_nulls_last(user_column)).limit(top_n)


def top_users(events: DataFrame, top_n: int = 10, user_column: str = "user") -> DataFrame:
    """Most active users (a top-k: partial top-k per partition, then one merge)."""
    return rank_users(events_per_user(events, user_column), top_n, user_column)


def resource_access_frequency(enriched: DataFrame) -> DataFrame:
    """``access_count`` per database and table, busiest first.

    Unattributed records fall in the null group.
    """
    return order_resources(enriched.groupBy("db_name", "table_name").agg(F.count(F.lit(1)).alias("access_count")))


def order_resources(freq: DataFrame) -> DataFrame:
    return freq.orderBy(F.desc("access_count"), F.asc_nulls_first("db_name"), F.asc_nulls_first("table_name"))


def top_users_from_summary(summary: DataFrame, top_n: int = 10, user_column: str = "user") -> DataFrame:
    """Top users from a user/resource summary instead of the raw records."""
    per_user = summary.groupBy(user_column).agg(F.sum("access_count").alias("total_events"))
    return rank_users(per_user, top_n, user_column)


def resource_frequency_from_summary(summary: DataFrame) -> DataFrame:
    """Resource frequency from a user/resource summary instead of the raw records."""
    freq = summary.groupBy("db_name", "table_name").agg(F.sum("access_count").alias("access_count"))
    return order_resources(freq)
