"""Audit analytics queries: activity over time, denials, users, tables, tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import activity
from accesslens.plans.common import load_enriched
from accesslens.plans.sql import EVENT_TS, with_enriched
from accesslens.sources import tables

_WRITES = "('write', 'update', 'create', 'drop', 'alter')"


def access_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, counts of each access type side by side."""
    return activity.access_type_pivot(tables.access_audit(spark, folder))


ACCESS_TYPE_PIVOT_SQL = """
SELECT "user",
       count(*) FILTER (WHERE lower(access) = 'read') AS "read",
       count(*) FILTER (WHERE lower(access) = 'write') AS "write",
       count(*) FILTER (WHERE lower(access) = 'execute') AS "execute",
       count(*) FILTER (WHERE lower(access) = 'select') AS "select",
       count(*) FILTER (WHERE lower(access) = 'update') AS "update",
       count(*) FILTER (WHERE lower(access) = 'create') AS "create",
       count(*) FILTER (WHERE lower(access) = 'drop') AS "drop",
       count(*) FILTER (WHERE lower(access) = 'alter') AS "alter",
       count(*) FILTER (WHERE access IS NULL OR lower(access) NOT IN
           ('read', 'write', 'execute', 'select', 'update', 'create', 'drop', 'alter')) AS other
FROM access_audit GROUP BY 1"""


def after_hours_access(spark: SparkSession, folder: str) -> DataFrame:
    """Accesses to tables on weekends or outside 07:00-19:00 UTC, per user and table."""
    return activity.after_hours_access(load_enriched(spark, folder))


AFTER_HOURS_ACCESS_SQL = with_enriched(f"""
SELECT "user", db_name, table_name,
       count(*) FILTER (WHERE isodow(ts) IN (6, 7) OR hour(ts) < 7 OR hour(ts) >= 19) AS after_hours,
       count(*) AS total
FROM (SELECT *, timezone('UTC', {EVENT_TS}) AS ts FROM enriched
      WHERE "user" IS NOT NULL AND table_name IS NOT NULL AND evtTime IS NOT NULL)
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE isodow(ts) IN (6, 7) OR hour(ts) < 7 OR hour(ts) >= 19) > 0""")


def audit_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event id with its delivery count, arrival bounds and earliest copy."""
    return activity.audit_dedup(tables.access_audit(spark, folder))


def client_ip_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Number of client addresses per user and the share of the main one."""
    return activity.client_ip_spread(tables.access_audit(spark, folder))


CLIENT_IP_SPREAD_SQL = """
WITH per_ip AS (SELECT "user", cliIP, count(*) AS n FROM access_audit WHERE "user" IS NOT NULL GROUP BY 1, 2),
top AS (SELECT "user", arg_min(struct_pack(ip := cliIP, n := n), struct_pack(neg := -n, ip := cliIP)) AS t
        FROM per_ip WHERE cliIP IS NOT NULL GROUP BY 1)
SELECT p."user", count(p.cliIP) AS ips, sum(p.n) AS records, any_value(top.t.ip) AS top_ip,
       any_value(top.t.n) / sum(p.n) AS top_ip_share
FROM per_ip p LEFT JOIN top USING ("user") GROUP BY 1"""


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active users, records and denials per UTC day."""
    return activity.daily_active_users(tables.access_audit(spark, folder))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST({EVENT_TS} AS DATE) AS day, count(DISTINCT "user") AS active_users, count(*) AS records,
       count(*) FILTER (WHERE result = 0) AS denied,
       count(DISTINCT "user") FILTER (WHERE result = 0) AS denied_users
FROM access_audit WHERE {EVENT_TS} IS NOT NULL GROUP BY 1"""


def denied_access_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Denied requests per user and table, with totals and time bounds."""
    return activity.denied_access_summary(load_enriched(spark, folder))


DENIED_ACCESS_SUMMARY_SQL = with_enriched("""
SELECT "user", db_name, table_name, count(*) FILTER (WHERE result = 0) AS denied, count(*) AS total,
       min(evtTime) FILTER (WHERE result = 0) AS first_denied, max(evtTime) FILTER (WHERE result = 0) AS last_denied
FROM enriched GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE result = 0) > 0""")


def denied_then_allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Denials the same user got past on the same table within ten minutes."""
    return activity.denied_then_allowed(load_enriched(spark, folder))


DENIED_THEN_ALLOWED_SQL = with_enriched(f"""
, base AS (SELECT *, {EVENT_TS} AS ts FROM enriched
          WHERE "user" IS NOT NULL AND table_name IS NOT NULL AND evtTime IS NOT NULL),
flag AS (
    SELECT d."user", d.db_name, d.table_name, d.result,
           d.result = 0 AND EXISTS (SELECT 1 FROM base a WHERE a.result = 1 AND a."user" = d."user"
               AND a.db_name IS NOT DISTINCT FROM d.db_name AND a.table_name = d.table_name
               AND a.ts > d.ts AND a.ts <= d.ts + INTERVAL 10 MINUTE) AS retried
    FROM base d)
SELECT "user", db_name, table_name, count(*) FILTER (WHERE result = 0) AS denials,
       count(*) FILTER (WHERE retried) AS retried
FROM flag GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE retried) > 0""")


def distinct_users_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct users per database table."""
    return activity.distinct_users_per_table(load_enriched(spark, folder))


DISTINCT_USERS_PER_TABLE_SQL = with_enriched("""
SELECT db_name, table_name, count(DISTINCT "user") AS users, count(*) AS records,
       count(DISTINCT "user") FILTER (WHERE result = 0) AS denied_users
FROM enriched WHERE table_name IS NOT NULL GROUP BY 1, 2""")


def dormant_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users silent for the last seven days of the data."""
    return activity.dormant_users(tables.access_audit(spark, folder))


DORMANT_USERS_SQL = f"""
WITH base AS (SELECT "user", {EVENT_TS} AS ts FROM access_audit
              WHERE "user" IS NOT NULL AND {EVENT_TS} IS NOT NULL)
SELECT "user", min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS records FROM base
GROUP BY 1 HAVING max(ts) < (SELECT max(ts) FROM base) - INTERVAL 7 DAY"""


def hourly_access_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Records per UTC hour, split by decision, with distinct users."""
    return activity.hourly_access_rates(tables.access_audit(spark, folder))


HOURLY_ACCESS_RATES_SQL = f"""
SELECT date_trunc('hour', {EVENT_TS}) AS hour, count(*) AS records,
       count(*) FILTER (WHERE result = 1) AS allowed, count(*) FILTER (WHERE result = 0) AS denied,
       count(DISTINCT "user") AS users
FROM access_audit WHERE {EVENT_TS} IS NOT NULL GROUP BY 1"""


def hourly_table_access(spark: SparkSession, folder: str) -> DataFrame:
    """Accesses per database table per UTC hour."""
    return activity.hourly_table_access(load_enriched(spark, folder))


HOURLY_TABLE_ACCESS_SQL = with_enriched(f"""
SELECT db_name, table_name, date_trunc('hour', {EVENT_TS}) AS hour, count(*) AS records,
       count(DISTINCT "user") AS users, count(*) FILTER (WHERE result = 0) AS denied
FROM enriched WHERE table_name IS NOT NULL AND {EVENT_TS} IS NOT NULL GROUP BY 1, 2, 3""")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent host and arrival day, records logged more than an hour late."""
    return activity.late_arrivals(tables.access_audit(spark, folder))


LATE_ARRIVALS_SQL = f"""
SELECT agentHost, CAST(timezone('UTC', logged_at) AS DATE) AS arrival_day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us({EVENT_TS}) > 3600000000) AS late,
       max((epoch_us(logged_at) - epoch_us({EVENT_TS})) / 1e6) AS max_lag_seconds
FROM access_audit GROUP BY 1, 2"""


def new_access_pairs_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, (user, table) pairs seen for the first time, and pairs active."""
    return activity.new_access_pairs_daily(load_enriched(spark, folder))


NEW_ACCESS_PAIRS_DAILY_SQL = with_enriched(f"""
, pd AS (SELECT DISTINCT "user", db_name, table_name, CAST({EVENT_TS} AS DATE) AS day FROM enriched
        WHERE "user" IS NOT NULL AND table_name IS NOT NULL AND {EVENT_TS} IS NOT NULL),
firsts AS (SELECT min(day) AS day FROM pd GROUP BY "user", db_name, table_name)
SELECT f.day, f.new_pairs, a.active_pairs
FROM (SELECT day, count(*) AS new_pairs FROM firsts GROUP BY 1) f
JOIN (SELECT day, count(*) AS active_pairs FROM pd GROUP BY 1) a USING (day)""")


def partition_access_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, writes and users per table date partition."""
    return activity.partition_access_counts(load_enriched(spark, folder))


PARTITION_ACCESS_COUNTS_SQL = with_enriched(f"""
SELECT db_name, table_name, regexp_extract(resource_path, '/dt=(.{{10}})(/|$)', 1) AS "partition",
       count(*) AS records, count(*) FILTER (WHERE lower(access) IN {_WRITES}) AS writes,
       count(DISTINCT "user") AS users
FROM enriched WHERE table_name IS NOT NULL AND regexp_matches(resource_path, '/dt=(.{{10}})(/|$)')
GROUP BY 1, 2, 3""")


def policy_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each policy decided, allowed or denied, and for how many users."""
    return activity.policy_usage(tables.access_audit(spark, folder))


POLICY_USAGE_SQL = """
SELECT policy_id, count(*) AS records, count(*) FILTER (WHERE result = 1) AS allowed,
       count(*) FILTER (WHERE result = 0) AS denied, count(DISTINCT "user") AS users,
       min(evtTime) AS first_event, max(evtTime) AS last_event
FROM access_audit GROUP BY 1"""


def read_write_by_user_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reads against writes per user and table."""
    return activity.read_write_by_user_table(load_enriched(spark, folder))


READ_WRITE_BY_USER_TABLE_SQL = with_enriched(f"""
SELECT "user", db_name, table_name,
       count(*) FILTER (WHERE lower(access) IN ('read', 'execute', 'select')) AS reads,
       count(*) FILTER (WHERE lower(access) IN {_WRITES}) AS writes,
       count(*) FILTER (WHERE access IS NULL OR lower(access) NOT IN
           ('read', 'execute', 'select', 'write', 'update', 'create', 'drop', 'alter')) AS others
FROM enriched GROUP BY 1, 2, 3""")


def statement_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mix of SQL statement kinds per user."""
    return activity.statement_kind_counts(tables.access_audit(spark, folder))


STATEMENT_KIND_COUNTS_SQL = """
SELECT "user", upper(regexp_extract(req_data, '^\\s*([A-Za-z]+)', 1)) AS kind, count(*) AS statements,
       count(*) FILTER (WHERE result = 0) AS denied, max(length(req_data)) AS max_length
FROM access_audit WHERE req_data IS NOT NULL GROUP BY 1, 2"""


def table_first_last_access(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: first and last access, active days, users and last writer."""
    return activity.table_first_last_access(load_enriched(spark, folder))


TABLE_FIRST_LAST_ACCESS_SQL = with_enriched(f"""
SELECT db_name, table_name, min(ts) AS first_access, max(ts) AS last_access,
       count(DISTINCT CAST(ts AS DATE)) AS days_active, count(DISTINCT "user") AS users,
       arg_min("user", struct_pack(neg := -epoch_us(ts), u := "user"))
           FILTER (WHERE lower(access) IN {_WRITES} AND "user" IS NOT NULL AND ts IS NOT NULL) AS last_writer
FROM (SELECT *, {EVENT_TS} AS ts FROM enriched WHERE table_name IS NOT NULL AND evtTime IS NOT NULL)
GROUP BY 1, 2""")


def tagged_data_access(spark: SparkSession, folder: str) -> DataFrame:
    """Per classification tag and user: records, denials and distinct paths."""
    return activity.tagged_data_access(tables.access_audit(spark, folder))


TAGGED_DATA_ACCESS_SQL = """
SELECT tag, "user", count(*) AS records, count(*) FILTER (WHERE result = 0) AS denied,
       count(DISTINCT resource_path) AS paths
FROM (SELECT unnest(list_distinct(list_filter(tags, lambda t: t IS NOT NULL))) AS tag, "user", result, resource_path
      FROM access_audit)
GROUP BY 1, 2"""


def top_tables_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's three most accessed tables."""
    return activity.top_tables_per_user(load_enriched(spark, folder))


TOP_TABLES_PER_USER_SQL = with_enriched("""
SELECT "user", CAST(rank AS INTEGER) AS rank, db_name, table_name, records FROM (
    SELECT "user", db_name, table_name, count(*) AS records,
           row_number() OVER (PARTITION BY "user" ORDER BY count(*) DESC, db_name ASC NULLS LAST,
                              table_name ASC) AS rank
    FROM enriched WHERE "user" IS NOT NULL AND table_name IS NOT NULL GROUP BY 1, 2, 3)
WHERE rank <= 3""")


def user_daily_volume_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each user's daily volume is against the user's own history."""
    return activity.user_daily_volume_zscore(tables.access_audit(spark, folder))


USER_DAILY_VOLUME_ZSCORE_SQL = f"""
WITH daily AS (SELECT "user", CAST({EVENT_TS} AS DATE) AS day, count(*) AS records FROM access_audit
               WHERE "user" IS NOT NULL AND {EVENT_TS} IS NOT NULL GROUP BY 1, 2),
span AS (SELECT date_diff('day', min(day), max(day)) + 1 AS d FROM daily),
u AS (SELECT "user", sum(records) AS s, sum(records * records) AS q FROM daily GROUP BY 1)
SELECT daily."user", day, records, u.s / span.d AS mean,
       sqrt(span.d * u.q - u.s * u.s) / span.d AS stddev,
       CASE WHEN span.d * u.q - u.s * u.s > 0
            THEN (records - u.s / span.d) / (sqrt(span.d * u.q - u.s * u.s) / span.d) END AS z
FROM daily JOIN u USING ("user") CROSS JOIN span"""


def week_over_week_table_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly records per table with the change from the previous week."""
    return activity.week_over_week_table_trend(load_enriched(spark, folder))


WEEK_OVER_WEEK_TABLE_TREND_SQL = with_enriched(f"""
, w AS (SELECT db_name, table_name, CAST(date_trunc('week', {EVENT_TS}) AS DATE) AS week_start, count(*) AS records
       FROM enriched WHERE table_name IS NOT NULL AND {EVENT_TS} IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.db_name, a.table_name, a.week_start, a.records, coalesce(b.records, 0) AS previous,
       a.records - coalesce(b.records, 0) AS change
FROM w a LEFT JOIN w b ON a.db_name IS NOT DISTINCT FROM b.db_name AND a.table_name = b.table_name
                       AND b.week_start = a.week_start - INTERVAL 7 DAY""")


def weighted_access_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: records and the folded accesses they stand for."""
    return activity.weighted_access_counts(load_enriched(spark, folder))


WEIGHTED_ACCESS_COUNTS_SQL = with_enriched("""
SELECT db_name, table_name, count(*) AS records, sum(event_count) AS accesses,
       coalesce(sum(event_count) FILTER (WHERE result = 0), 0) AS denied_accesses
FROM enriched GROUP BY 1, 2""")


def user_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Principals recorded under spellings that differ only in letter case."""
    return activity.user_case_variants(tables.access_audit(spark, folder))


USER_CASE_VARIANTS_SQL = """
SELECT lower("user") AS user_key, list_sort(list(DISTINCT "user")) AS spellings,
       count(DISTINCT "user") AS variants, count(*) AS records
FROM access_audit WHERE "user" IS NOT NULL GROUP BY 1 HAVING count(DISTINCT "user") >= 2"""
