"""Audit activity analytics: volumes per time bucket, user, policy, tag, access type.

All functions take audit records (raw or enriched) and return aggregates.
Re-delivered copies are counted as rows unless a function says otherwise.
Group keys treat null as its own group and compare text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from accesslens.functions.access import ACCESS_TYPES, access_kind, is_write
from accesslens.functions.text import DATE_PARTITION_PATTERN, extract, statement_kind
from accesslens.functions.time import (
    parse_event_time,
    seconds_between,
    utc_date,
    utc_hour,
    utc_hour_of_day,
    week_monday,
)

def rows() -> Column:
    """Number of rows in the group."""
    return F.count(F.lit(1))

def denied() -> Column:
    return F.col("result") == 0

def allowed() -> Column:
    return F.col("result") == 1



def with_event_ts(df: DataFrame, name: str = "event_ts") -> DataFrame:
    """Add the parsed UTC event time of ``evtTime``."""
    return df.withColumn(name, parse_event_time(F.col("evtTime")))


def count_when(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def access_type_pivot(audit: DataFrame) -> DataFrame:
    """Per user, counts of each access type side by side (case-insensitive)."""
    access = F.lower(F.col("access"))
    cols = [count_when(access == t).alias(t) for t in ACCESS_TYPES]
    other = count_when(~F.coalesce(access.isin(ACCESS_TYPES), F.lit(False))).alias("other")
    return audit.groupBy("user").agg(*cols, other)


def after_hours_access(enriched: DataFrame) -> DataFrame:
    """Per user and table, accesses on weekends or outside 07:00-19:00 UTC."""
    base = with_event_ts(
        enriched.where(F.col("user").isNotNull() & F.col("table_name").isNotNull() & F.col("evtTime").isNotNull())
    )
    dow = F.dayofweek(utc_date(F.col("event_ts")))
    hour = utc_hour_of_day(F.col("event_ts"))
    after = dow.isin(1, 7) | (hour < 7) | (hour >= 19)
    return (
        base.groupBy("user", "db_name", "table_name")
        .agg(count_when(after).alias("after_hours"), rows().alias("total"))
        .where(F.col("after_hours") > 0)
    )


def audit_dedup(audit: DataFrame) -> DataFrame:
    """One row per event id: how often and when it arrived, and its earliest copy."""
    earliest = F.min_by(F.struct("evtTime", "user", "resource_path", "access", "result"), F.col("logged_at"))
    return audit.groupBy("event_id").agg(
        rows().alias("copies"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        earliest.alias("_e"),
    ).select("event_id", "copies", "first_logged_at", "last_logged_at", "_e.*")


def client_ip_spread(audit: DataFrame) -> DataFrame:
    """From how many client addresses each user works, and the main address's share.

    Pre-aggregates per (user, address) so a heavy user moves one row per
    address through the second shuffle.
    """
    per_ip = audit.where(F.col("user").isNotNull()).groupBy("user", "cliIP").agg(rows().alias("n"))
    top = F.min(F.when(F.col("cliIP").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("cliIP"))))
    return (
        per_ip.groupBy("user")
        .agg(F.count("cliIP").alias("ips"), F.sum("n").alias("records"), top.alias("_top"))
        .select(
            "user",
            "ips",
            "records",
            F.col("_top.cliIP").alias("top_ip"),
            (-F.col("_top.neg") / F.col("records")).alias("top_ip_share"),
        )
    )


def daily_active_users(audit: DataFrame) -> DataFrame:
    """Distinct active users, records and denials per UTC day of event time."""
    base = with_event_ts(audit).where(F.col("event_ts").isNotNull())
    return base.groupBy(utc_date(F.col("event_ts")).alias("day")).agg(
        F.count_distinct("user").alias("active_users"),
        rows().alias("records"),
        count_when(denied()).alias("denied"),
        F.count_distinct(F.when(denied(), F.col("user"))).alias("denied_users"),
    )


def denied_access_summary(enriched: DataFrame) -> DataFrame:
    """Denied requests per user and table, with totals and time bounds."""
    return (
        enriched.groupBy("user", "db_name", "table_name")
        .agg(
            count_when(denied()).alias("denied"),
            rows().alias("total"),
            F.min(F.when(denied(), F.col("evtTime"))).alias("first_denied"),
            F.max(F.when(denied(), F.col("evtTime"))).alias("last_denied"),
        )
        .where(F.col("denied") > 0)
    )


def denied_then_allowed(enriched: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Denials that the same user got past on the same table shortly after.

    A denial at t is retried when an allowed row of the same (user, db,
    table) falls in (t, t + within].  Rows are first collapsed to distinct
    timestamps per group.  One generator then emits each timestamp's denials
    into its own time bucket (of the same width) and its allowed rows into
    their bucket and the previous one, so a window per (group, bucket) sees
    every allowed row a denial can reach.  A heavy group is thus cut into
    bounded buckets instead of one task, and the records are read once.
    """
    keys = ["user", "db_name", "table_name"]
    width = within_minutes * 60_000_000
    base = enriched.where(F.col("user").isNotNull() & F.col("table_name").isNotNull() & F.col("evtTime").isNotNull())
    points = (
        base.select(*keys, "result", F.unix_micros(parse_event_time(F.col("evtTime"))).alias("_us"))
        .groupBy(*keys, "_us")
        .agg(count_when(denied()).alias("_nd"), count_when(allowed()).alias("_na"))
    )
    bucket = F.floor(F.col("_us") / F.lit(width))
    can_retry = (F.col("_na") > 0) & F.col("_us").isNotNull()
    emitted = F.filter(
        F.array(
            F.when(F.col("_nd") > 0, F.struct(bucket.alias("b"), F.col("_nd").alias("nd"), F.lit(0).alias("ok"))),
            F.when(can_retry, F.struct(bucket.alias("b"), F.lit(0).cast("bigint").alias("nd"), F.lit(1).alias("ok"))),
            F.when(can_retry, F.struct((bucket - 1).alias("b"), F.lit(0).cast("bigint").alias("nd"),
                                       F.lit(1).alias("ok"))),
        ),
        lambda e: e.isNotNull(),
    )
    rows = points.select(*keys, "_us", F.explode(emitted).alias("_e")).select(
        *keys, "_us", F.col("_e.b").alias("_b"), F.col("_e.nd").alias("_nd"), F.col("_e.ok").alias("_ok")
    )
    w = Window.partitionBy(*keys, "_b").orderBy("_us").rangeBetween(1, width)
    flagged = rows.withColumn("_retry", F.max("_ok").over(w)).where(F.col("_ok") == 0)
    return (
        flagged.groupBy(*keys)
        .agg(F.sum("_nd").alias("denials"),
             F.sum(F.when(F.col("_retry") == 1, F.col("_nd")).otherwise(0)).alias("retried"))
        .where(F.col("retried") > 0)
    )


def distinct_users_per_table(enriched: DataFrame) -> DataFrame:
    """Exact distinct users (and denied users) per database table."""
    return enriched.where(F.col("table_name").isNotNull()).groupBy("db_name", "table_name").agg(
        F.count_distinct("user").alias("users"),
        rows().alias("records"),
        F.count_distinct(F.when(denied(), F.col("user"))).alias("denied_users"),
    )


def dormant_users(audit: DataFrame, silent_days: int = 7) -> DataFrame:
    """Users whose last activity is more than ``silent_days`` before the end of the data."""
    base = with_event_ts(audit.where(F.col("user").isNotNull() & F.col("evtTime").isNotNull())).where(
        F.col("event_ts").isNotNull()
    )
    end = base.agg(F.max("event_ts")).scalar()
    per_user = base.groupBy("user").agg(
        F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"), rows().alias("records")
    )
    return per_user.where(F.col("last_seen") < end - F.expr(f"INTERVAL {int(silent_days)} DAYS"))


def hourly_access_rates(audit: DataFrame) -> DataFrame:
    """Records per UTC hour of event time, split by decision, with distinct users."""
    base = with_event_ts(audit).where(F.col("event_ts").isNotNull())
    return base.groupBy(utc_hour(F.col("event_ts")).alias("hour")).agg(
        rows().alias("records"),
        count_when(allowed()).alias("allowed"),
        count_when(denied()).alias("denied"),
        F.count_distinct("user").alias("users"),
    )


def hourly_table_access(enriched: DataFrame) -> DataFrame:
    """Accesses per database table per UTC hour of event time."""
    base = with_event_ts(enriched.where(F.col("table_name").isNotNull())).where(F.col("event_ts").isNotNull())
    return base.groupBy("db_name", "table_name", utc_hour(F.col("event_ts")).alias("hour")).agg(
        rows().alias("records"), F.count_distinct("user").alias("users"), count_when(denied()).alias("denied")
    )


def late_arrivals(audit: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per agent host and arrival day, records that arrived more than an hour late."""
    lag = seconds_between(F.col("logged_at"), parse_event_time(F.col("evtTime")))
    base = audit.select("agentHost", utc_date(F.col("logged_at")).alias("arrival_day"), lag.alias("_lag"))
    return base.groupBy("agentHost", "arrival_day").agg(
        rows().alias("records"),
        count_when(F.col("_lag") > late_seconds).alias("late"),
        F.max("_lag").alias("max_lag_seconds"),
    )


def new_access_pairs_daily(enriched: DataFrame) -> DataFrame:
    """Per day, how many (user, table) pairs appear for the first time, and how many are active."""
    keys = ["user", "db_name", "table_name"]
    base = with_event_ts(
        enriched.where(F.col("user").isNotNull() & F.col("table_name").isNotNull() & F.col("evtTime").isNotNull())
    ).where(F.col("event_ts").isNotNull())
    pair_days = base.select(*keys, utc_date(F.col("event_ts")).alias("day")).distinct()
    first = pair_days.groupBy(*keys).agg(F.min("day").alias("day")).groupBy("day").agg(rows().alias("new_pairs"))
    active = pair_days.groupBy("day").agg(rows().alias("active_pairs"))
    return first.join(active, "day")


def partition_access_counts(enriched: DataFrame) -> DataFrame:
    """Reads and writes per table date partition (the '/dt=' folder of the path)."""
    part = extract(F.col("resource_path"), DATE_PARTITION_PATTERN, 1)
    base = enriched.where(F.col("table_name").isNotNull()).withColumn("partition", part).where(
        F.col("partition").isNotNull()
    )
    return base.groupBy("db_name", "table_name", "partition").agg(
        rows().alias("records"),
        count_when(is_write(F.col("access"))).alias("writes"),
        F.count_distinct("user").alias("users"),
    )


def policy_usage(audit: DataFrame) -> DataFrame:
    """How often each policy decided, allowed or denied, and for how many users."""
    return audit.groupBy("policy_id").agg(
        rows().alias("records"),
        count_when(allowed()).alias("allowed"),
        count_when(denied()).alias("denied"),
        F.count_distinct("user").alias("users"),
        F.min("evtTime").alias("first_event"),
        F.max("evtTime").alias("last_event"),
    )


def read_write_by_user_table(enriched: DataFrame) -> DataFrame:
    """Reads against writes (and other access) per user and table."""
    kind = access_kind(F.col("access"))
    return enriched.groupBy("user", "db_name", "table_name").agg(
        count_when(kind == "read").alias("reads"),
        count_when(kind == "write").alias("writes"),
        count_when(kind == "other").alias("others"),
    )


def statement_kind_counts(audit: DataFrame) -> DataFrame:
    """Mix of SQL statement kinds (first word of the statement) per user."""
    base = audit.where(F.col("req_data").isNotNull())
    return base.groupBy("user", statement_kind(F.col("req_data")).alias("kind")).agg(
        rows().alias("statements"),
        count_when(denied()).alias("denied"),
        F.max(F.length("req_data")).cast("bigint").alias("max_length"),
    )


def table_first_last_access(enriched: DataFrame) -> DataFrame:
    """Per table: first and last access, active days, users and the last writer."""
    base = with_event_ts(enriched.where(F.col("table_name").isNotNull() & F.col("evtTime").isNotNull()))
    writer = F.when(
        is_write(F.col("access")) & F.col("user").isNotNull() & F.col("event_ts").isNotNull(),
        F.struct((-F.unix_micros("event_ts")).alias("neg"), F.col("user")),
    )
    return base.groupBy("db_name", "table_name").agg(
        F.min("event_ts").alias("first_access"),
        F.max("event_ts").alias("last_access"),
        F.count_distinct(utc_date(F.col("event_ts"))).alias("days_active"),
        F.count_distinct("user").alias("users"),
        F.min(writer)["user"].alias("last_writer"),
    )


def tagged_data_access(audit: DataFrame) -> DataFrame:
    """Per classification tag and user: records, denials and distinct paths."""
    tags = F.array_distinct(F.filter(F.col("tags"), lambda t: t.isNotNull()))
    base = audit.select(F.explode(tags).alias("tag"), "user", "result", "resource_path")
    return base.groupBy("tag", "user").agg(
        rows().alias("records"), count_when(denied()).alias("denied"), F.count_distinct("resource_path").alias("paths")
    )


def top_tables_per_user(enriched: DataFrame, top_n: int = 3) -> DataFrame:
    """Each user's ``top_n`` most accessed tables (per-user top-k after aggregation)."""
    counts = (
        enriched.where(F.col("user").isNotNull() & F.col("table_name").isNotNull())
        .groupBy("user", "db_name", "table_name")
        .agg(rows().alias("records"))
    )
    w = Window.partitionBy("user").orderBy(F.desc("records"), F.asc_nulls_last("db_name"), F.asc("table_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("user", "rank", "db_name", "table_name", "records")
    )


def variance_numerator(count: str, days: int, window: WindowSpec) -> Column:
    """``days`` squared times the population variance of daily counts, with absent days as zero.

    Exact in decimals, which also hold the squares of billions of records.
    """
    wide = F.col(count).cast("decimal(19,0)")
    total = F.sum(wide).over(window).cast("decimal(19,0)")
    squares = F.sum((wide * wide).cast("decimal(28,0)")).over(window).cast("decimal(32,0)")
    return F.lit(days).cast("decimal(6,0)") * squares - total * total


def user_daily_volume_zscore(audit: DataFrame) -> DataFrame:
    """How unusual each user's daily volume is against the user's own history.

    Days without records count as zero over the whole span of the data, so
    the per-user sums over active days suffice: with D span days, S the sum
    and Q the sum of squares, mean = S/D and the population variance is
    (D*Q - S*S)/D^2, computed exactly in integers.
    """
    base = with_event_ts(audit.where(F.col("user").isNotNull() & F.col("evtTime").isNotNull())).where(
        F.col("event_ts").isNotNull()
    )
    daily = base.groupBy("user", utc_date(F.col("event_ts")).alias("day")).agg(rows().alias("records"))
    span = daily.agg((F.datediff(F.max("day"), F.min("day")) + 1).cast("bigint")).scalar()
    w = Window.partitionBy("user")
    s = F.sum("records").over(w)
    mean = s / span
    var_num = variance_numerator("records", span, w)
    std = F.sqrt(var_num.cast("double")) / span
    return daily.select(
        "user",
        "day",
        "records",
        mean.alias("mean"),
        std.alias("stddev"),
        F.when(var_num > 0, (F.col("records") - mean) / std).alias("z"),
    )


def week_over_week_table_trend(enriched: DataFrame) -> DataFrame:
    """Weekly records per table with the change from the previous week."""
    base = with_event_ts(enriched.where(F.col("table_name").isNotNull() & F.col("evtTime").isNotNull())).where(
        F.col("event_ts").isNotNull()
    )
    weekly = base.groupBy("db_name", "table_name", week_monday(utc_date(F.col("event_ts"))).alias("week_start")).agg(
        rows().alias("records")
    )
    prev = weekly.select(
        F.col("db_name").alias("_db"),
        F.col("table_name").alias("_t"),
        F.date_add("week_start", 7).alias("_w"),
        F.col("records").alias("previous"),
    )
    cond = [
        weekly["db_name"].eqNullSafe(prev["_db"]),
        weekly["table_name"] == prev["_t"],
        weekly["week_start"] == prev["_w"],
    ]
    return weekly.join(prev, cond, "left").select(
        "db_name",
        "table_name",
        "week_start",
        "records",
        F.coalesce("previous", F.lit(0)).alias("previous"),
        (F.col("records") - F.coalesce("previous", F.lit(0))).alias("change"),
    )


def weighted_access_counts(enriched: DataFrame) -> DataFrame:
    """Per table: records and the folded accesses they stand for."""
    return enriched.groupBy("db_name", "table_name").agg(
        rows().alias("records"),
        F.sum("event_count").alias("accesses"),
        F.coalesce(F.sum(F.when(denied(), F.col("event_count"))), F.lit(0)).alias("denied_accesses"),
    )


def user_case_variants(audit: DataFrame) -> DataFrame:
    """Principals recorded under several spellings that differ only in letter case.

    One row per lower-cased user with two or more spellings: the spellings
    (sorted), their number and the records under all of them.  The spelling
    sets are bounded by the number of case variants, not by volume.
    """
    per_spelling = audit.where(F.col("user").isNotNull()).groupBy("user").agg(rows().alias("n"))
    return (
        per_spelling.groupBy(F.lower("user").alias("user_key"))
        .agg(F.array_sort(F.collect_list("user")).alias("spellings"), F.sum("n").alias("records"))
        .withColumn("variants", F.size("spellings").cast("bigint"))
        .where(F.col("variants") >= 2)
        .select("user_key", "spellings", "variants", "records")
    )
