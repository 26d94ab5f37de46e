"""Enrichment and the three access reports, as queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import reports
from accesslens.plans.common import load_enriched
from accesslens.plans.sql import with_enriched
from accesslens.sources import tables


def audit_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every audit record with canonical ``db_name`` and ``table_name``."""
    return load_enriched(spark, folder)


AUDIT_ENRICH_SQL = with_enriched("SELECT * FROM enriched")


def user_resource_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Who accessed which table, how often, and between which event times."""
    return reports.user_resource_summary(load_enriched(spark, folder))


USER_RESOURCE_SUMMARY_SQL = with_enriched("""
SELECT "user", db_name, table_name, count(*) AS access_count,
       min(evtTime) AS first_event, max(evtTime) AS last_event
FROM enriched GROUP BY 1, 2, 3""")


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most audit records (enrichment keeps every row,
    so the raw records give the same counts)."""
    return reports.top_users(tables.access_audit(spark, folder), 10)


TOP_USERS_SQL = """
SELECT "user", count(*) AS total_events FROM access_audit
GROUP BY 1 ORDER BY total_events DESC, "user" ASC NULLS LAST LIMIT 10"""


def events_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Number of audit records for every user value."""
    return reports.events_per_user(tables.access_audit(spark, folder))


EVENTS_PER_USER_SQL = """
SELECT "user", count(*) AS total_events FROM access_audit GROUP BY 1"""


def resource_access_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Records per database table, busiest first; unattributed in a null group."""
    return reports.resource_access_frequency(load_enriched(spark, folder))


RESOURCE_ACCESS_FREQUENCY_SQL = with_enriched("""
SELECT db_name, table_name, count(*) AS access_count FROM enriched
GROUP BY 1, 2 ORDER BY access_count DESC, db_name ASC NULLS FIRST, table_name ASC NULLS FIRST""")
