"""Catalog health: canonical prefixes, repeated and shadowed entries, and how
accessed paths resolve against the catalog (attributed, unmapped, unused)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.attribution import (
    MATCH,
    first_match_by_path,
    longest_segment_match_by_path,
    shadowed_entries,
)
from accesslens.functions.paths import (
    SCHEME_AUTHORITY_PATTERN,
    loose_path,
    starts_with_literal,
    strip_trailing_slashes,
)
from accesslens.operators.catalog import canonical_catalog, repeated_paths
from accesslens.plans.common import load_canonical, load_catalog
from accesslens.plans.sql import with_catalog
from accesslens.sources import tables


def catalog_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per normalised prefix with its precedence and target names."""
    return load_canonical(spark, folder)


CATALOG_PREFIXES_SQL = with_catalog("""
SELECT prefix, first_line, last.d AS db_name, last.t AS table_name, lines FROM canon""")


def catalog_repeated_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Locations listed on several lines, with first-line and winning last-line names."""
    return repeated_paths(load_catalog(spark, folder))


CATALOG_REPEATED_PATHS_SQL = """
SELECT rtrim(table_path, '/') AS prefix, count(*) AS lines, min(line_no) AS first_line,
       max(line_no) AS last_line,
       arg_min(struct_pack(d := db_name, t := table_name), line_no).d AS first_db,
       arg_min(struct_pack(d := db_name, t := table_name), line_no).t AS first_table,
       arg_max(struct_pack(d := db_name, t := table_name), line_no).d AS last_db,
       arg_max(struct_pack(d := db_name, t := table_name), line_no).t AS last_table
FROM path_catalog WHERE rtrim(table_path, '/') <> ''
GROUP BY 1 HAVING count(*) >= 2"""


def shadowed_catalog_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries an earlier entry's prefix already covers, so they can never win."""
    return shadowed_entries(load_canonical(spark, folder))


SHADOWED_CATALOG_ENTRIES_SQL = with_catalog("""
SELECT e.prefix, e.first_line, e.last.d AS db_name, e.last.t AS table_name,
       arg_min(f.prefix, f.first_line) AS shadowed_by_prefix, min(f.first_line) AS shadowed_by_line
FROM canon e JOIN canon f
  ON f.first_line < e.first_line AND f.prefix <> e.prefix AND starts_with(e.prefix, f.prefix)
GROUP BY e.prefix, e.first_line, e.last.d, e.last.t""")


def _path_volume(spark: SparkSession, folder: str) -> DataFrame:
    return (
        tables.access_audit(spark, folder)
        .where(F.col("resource_path").isNotNull())
        .groupBy("resource_path")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def path_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct accessed path, the catalog entry that claims it (first match
    in file order), with the number of records on the path."""
    volume = _path_volume(spark, folder)
    hits = first_match_by_path(volume, "resource_path", load_canonical(spark, folder))
    return volume.join(hits, "resource_path", "left").select(
        "resource_path",
        F.col(MATCH + ".prefix").alias("matched_prefix"),
        F.col(MATCH + ".first_line").alias("matched_line"),
        F.col(MATCH + ".db_name").alias("db_name"),
        F.col(MATCH + ".table_name").alias("table_name"),
        "events",
    )


PATH_ATTRIBUTION_SQL = with_catalog("""
SELECT p.resource_path, h.m.prefix AS matched_prefix, h.m.line AS matched_line,
       h.m.d AS db_name, h.m.t AS table_name, p.events
FROM (SELECT resource_path, count(*) AS events FROM access_audit
      WHERE resource_path IS NOT NULL GROUP BY 1) p
LEFT JOIN hit h USING (resource_path)""")


def path_attribution_longest(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct accessed path, the longest catalog prefix ending on a
    path-segment boundary ('/w/order' does not cover '/w/orders')."""
    volume = _path_volume(spark, folder)
    hits = longest_segment_match_by_path(volume, "resource_path", load_canonical(spark, folder))
    return volume.join(hits, "resource_path", "left").select(
        "resource_path",
        F.col(MATCH + ".prefix").alias("matched_prefix"),
        F.col(MATCH + ".db_name").alias("db_name"),
        F.col(MATCH + ".table_name").alias("table_name"),
        "events",
    )


PATH_ATTRIBUTION_LONGEST_SQL = with_catalog("""
SELECT p.resource_path, h.m.prefix AS matched_prefix, h.m.d AS db_name, h.m.t AS table_name, p.events
FROM (SELECT resource_path, count(*) AS events FROM access_audit
      WHERE resource_path IS NOT NULL GROUP BY 1) p
LEFT JOIN (
    SELECT p.resource_path,
           arg_max(struct_pack(prefix := c.prefix, d := c.last.d, t := c.last.t), length(c.prefix)) AS m
    FROM (SELECT DISTINCT resource_path FROM access_audit WHERE resource_path IS NOT NULL) p
    JOIN canon c ON rtrim(p.resource_path, '/') = c.prefix
                 OR starts_with(rtrim(p.resource_path, '/'), c.prefix || '/')
    GROUP BY 1
) h USING (resource_path)""")


def unused_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical entries that no accessed path resolves to."""
    canonical = load_canonical(spark, folder)
    audit = tables.access_audit(spark, folder).select("resource_path")
    used = first_match_by_path(audit, "resource_path", canonical).select(F.col(MATCH + ".prefix").alias("prefix"))
    return canonical.join(used, "prefix", "left_anti").select("prefix", "first_line", "db_name", "table_name")


UNUSED_CATALOG_TABLES_SQL = with_catalog("""
SELECT prefix, first_line, last.d AS db_name, last.t AS table_name FROM canon
WHERE prefix NOT IN (SELECT m.prefix FROM hit)""")


def unmapped_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Accessed paths no catalog entry covers, with their volume and time span."""
    audit = tables.access_audit(spark, folder).where(F.col("resource_path").isNotNull())
    per_path = audit.groupBy("resource_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("user").alias("users"),
        F.min("evtTime").alias("first_event"),
        F.max("evtTime").alias("last_event"),
    )
    hits = first_match_by_path(per_path, "resource_path", load_canonical(spark, folder))
    return per_path.join(hits, "resource_path", "left_anti")


UNMAPPED_PATHS_SQL = with_catalog("""
SELECT resource_path, count(*) AS records, count(DISTINCT "user") AS users,
       min(evtTime) AS first_event, max(evtTime) AS last_event
FROM access_audit
WHERE resource_path IS NOT NULL AND resource_path NOT IN (SELECT resource_path FROM hit)
GROUP BY 1""")


def foreign_owner_access(spark: SparkSession, folder: str) -> DataFrame:
    """Accesses to catalogued tables by users other than the listed owner."""
    canonical = load_canonical(spark, folder, extra=("owner",))
    audit = tables.access_audit(spark, folder).where(F.col("user").isNotNull()).select("user", "resource_path")
    per_path_user = audit.groupBy("resource_path", "user").agg(F.count(F.lit(1)).alias("n"))
    hits = first_match_by_path(per_path_user, "resource_path", canonical,
                               fields=("prefix", "db_name", "table_name", "owner"))
    rows = per_path_user.join(hits, "resource_path").select(
        F.col(MATCH + ".prefix").alias("prefix"),
        F.col(MATCH + ".db_name").alias("db_name"),
        F.col(MATCH + ".table_name").alias("table_name"),
        F.col(MATCH + ".owner").alias("owner"),
        "user",
        "n",
    )
    foreign = ~F.coalesce(F.col("user") == F.col("owner"), F.lit(False))
    return (
        rows.groupBy("prefix", "db_name", "table_name", "owner")
        .agg(
            F.sum(F.when(foreign, F.col("n")).otherwise(0)).alias("foreign_records"),
            F.count_distinct(F.when(foreign, F.col("user"))).alias("foreign_users"),
            F.sum("n").alias("total"),
        )
        .where(F.col("foreign_records") > 0)
    )


FOREIGN_OWNER_ACCESS_SQL = with_catalog("""
SELECT h.m.prefix AS prefix, h.m.d AS db_name, h.m.t AS table_name, h.m.o AS owner,
       count(*) FILTER (WHERE h.m.o IS NULL OR a."user" <> h.m.o) AS foreign_records,
       count(DISTINCT a."user") FILTER (WHERE h.m.o IS NULL OR a."user" <> h.m.o) AS foreign_users,
       count(*) AS total
FROM access_audit a JOIN hit h USING (resource_path)
WHERE a."user" IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (WHERE h.m.o IS NULL OR a."user" <> h.m.o) > 0""")


def sql_tables_missing_from_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Tables that audit records name (database and table carried on the record)
    but that no catalog line maps, compared ignoring case and outer spaces.

    File-system accesses to such tables cannot be attributed, so these are the
    catalog entries most worth adding.  One row per normalised (database,
    table) with its records, distinct users, time span and the spellings seen.
    """
    audit = tables.access_audit(spark, folder).where(F.col("tbl").isNotNull())
    key_db = F.lower(F.trim(F.col("dbname")))
    key_table = F.lower(F.trim(F.col("tbl")))
    named = audit.select(key_db.alias("db_key"), key_table.alias("table_key"), "dbname", "tbl", "user", "evtTime")
    catalog = load_catalog(spark, folder).where(F.col("table_name").isNotNull()).select(
        F.lower(F.trim(F.col("db_name"))).alias("db_key"), F.lower(F.trim(F.col("table_name"))).alias("table_key")
    ).distinct()
    missing = named.join(catalog, [named["db_key"].eqNullSafe(catalog["db_key"]),
                                   named["table_key"] == catalog["table_key"]], "left_anti")
    return missing.groupBy("db_key", "table_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("user").alias("users"),
        F.min("evtTime").alias("first_event"),
        F.max("evtTime").alias("last_event"),
        F.count_distinct(F.struct("dbname", "tbl")).alias("spellings"),
    )


SQL_TABLES_MISSING_FROM_CATALOG_SQL = """
SELECT lower(trim(a.dbname)) AS db_key, lower(trim(a.tbl)) AS table_key, count(*) AS records,
       count(DISTINCT a."user") AS users, min(a.evtTime) AS first_event, max(a.evtTime) AS last_event,
       count(DISTINCT (a.dbname, a.tbl)) AS spellings
FROM access_audit a
WHERE a.tbl IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM path_catalog c
    WHERE c.table_name IS NOT NULL AND lower(trim(c.table_name)) = lower(trim(a.tbl))
      AND lower(trim(c.db_name)) IS NOT DISTINCT FROM lower(trim(a.dbname)))
GROUP BY 1, 2"""


def _scheme(path: str) -> Column:
    """Lower-case scheme and authority of a path column; empty when it has none."""
    return F.lower(F.regexp_extract(path, SCHEME_AUTHORITY_PATTERN, 0))


def near_miss_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Accessed paths no catalog entry claims that would be claimed once the
    scheme and authority are dropped and case is ignored, with the entry that
    would claim them.

    Both sides are loosened the same way and matched with the first-match
    rule; ``reason`` says what differed ('scheme', 'case' or 'scheme and case').
    """
    canonical = load_canonical(spark, folder)
    volume = _path_volume(spark, folder)
    strict = first_match_by_path(volume, "resource_path", canonical)
    unmapped = volume.join(strict, "resource_path", "left_anti")
    unschemed_path = F.regexp_replace(F.col("table_path"), SCHEME_AUTHORITY_PATTERN, "")
    loose_lines = load_catalog(spark, folder).select(
        "line_no", loose_path(F.col("table_path")).alias("table_path"), "db_name", "table_name",
        strip_trailing_slashes(unschemed_path).alias("exact_prefix"), _scheme("table_path").alias("scheme"),
    )
    loose_catalog = canonical_catalog(loose_lines, extra=("exact_prefix", "scheme"))
    loose = unmapped.withColumn("_loose", loose_path(F.col("resource_path")))
    hits = first_match_by_path(loose, "_loose", loose_catalog, fields=("prefix", "db_name", "table_name",
                                                                        "exact_prefix", "scheme"))
    scheme_differs = _scheme("resource_path") != F.col(MATCH + ".scheme")
    unschemed = strip_trailing_slashes(F.regexp_replace(F.col("resource_path"), SCHEME_AUTHORITY_PATTERN, ""))
    case_differs = ~F.coalesce(starts_with_literal(unschemed, F.col(MATCH + ".exact_prefix")), F.lit(False))
    reason = (F.when(scheme_differs & case_differs, "scheme and case")
              .when(scheme_differs, "scheme").otherwise("case"))
    return loose.join(hits, "_loose").select(
        "resource_path",
        "events",
        F.col(MATCH + ".prefix").alias("loose_prefix"),
        F.col(MATCH + ".first_line").alias("matched_line"),
        F.col(MATCH + ".db_name").alias("db_name"),
        F.col(MATCH + ".table_name").alias("table_name"),
        reason.alias("reason"),
    )


_LOOSE = "lower(regexp_replace({}, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''))"
NEAR_MISS_PATHS_SQL = with_catalog(f"""
, lc AS (
    SELECT rtrim({_LOOSE.format('table_path')}, '/') AS prefix, min(line_no) AS first_line,
           arg_max(struct_pack(d := db_name, t := table_name,
                               s := lower(regexp_extract(table_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*')),
                               o := rtrim(regexp_replace(table_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''), '/')),
                   line_no) AS last
    FROM path_catalog WHERE rtrim({_LOOSE.format('table_path')}, '/') <> '' GROUP BY 1
),
um AS (
    SELECT resource_path, count(*) AS events FROM access_audit
    WHERE resource_path IS NOT NULL AND resource_path NOT IN (SELECT resource_path FROM hit) GROUP BY 1
),
lh AS (
    SELECT um.resource_path, any_value(um.events) AS events,
           arg_min(struct_pack(prefix := lc.prefix, line := lc.first_line, d := lc.last.d, t := lc.last.t,
                               s := lc.last.s, o := lc.last.o), lc.first_line) AS m
    FROM um JOIN lc ON starts_with(rtrim({_LOOSE.format('um.resource_path')}, '/'), lc.prefix)
    GROUP BY 1
)
SELECT resource_path, events, m.prefix AS loose_prefix, m.line AS matched_line, m.d AS db_name, m.t AS table_name,
       CASE WHEN lower(regexp_extract(resource_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*')) <> m.s
                 AND NOT coalesce(starts_with(rtrim(regexp_replace(resource_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*',
                                                               ''), '/'), m.o), false) THEN 'scheme and case'
            WHEN lower(regexp_extract(resource_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*')) <> m.s THEN 'scheme'
            ELSE 'case' END AS reason
FROM lh""")
