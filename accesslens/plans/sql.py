"""Shared DuckDB SQL building blocks for the DuckDB SQL that states what queries return."""

# Canonical catalog and first-match enrichment, as common table expressions.
# A canonical entry keeps the names (and owner) of its last line and the
# precedence of its first line; an empty or null prefix never matches.
CATALOG_CTE = """
canon AS (
    SELECT rtrim(table_path, '/') AS prefix,
           min(line_no) AS first_line,
           arg_max(struct_pack(d := db_name, t := table_name, o := owner), line_no) AS last,
           count(*) AS lines
    FROM path_catalog
    WHERE rtrim(table_path, '/') <> ''
    GROUP BY 1
),
hit AS (
    SELECT p.resource_path,
           arg_min(struct_pack(line := c.first_line, prefix := c.prefix, d := c.last.d,
                               t := c.last.t, o := c.last.o), c.first_line) AS m
    FROM (SELECT DISTINCT resource_path FROM access_audit WHERE resource_path IS NOT NULL) p
    JOIN canon c ON starts_with(rtrim(p.resource_path, '/'), c.prefix)
    GROUP BY 1
)"""

ENRICHED_CTE = CATALOG_CTE + """,
enriched AS (
    SELECT a.* EXCLUDE (dbname, tbl),
           coalesce(a.dbname, h.m.d) AS db_name,
           coalesce(a.tbl, h.m.t) AS table_name
    FROM access_audit a LEFT JOIN hit h ON a.resource_path = h.resource_path
)"""

# evtTime text read as a UTC instant; malformed text gives null.
EVENT_TS = "timezone('UTC', try_strptime(evtTime, '%Y-%m-%d %H:%M:%S.%g'))"


def with_enriched(select: str) -> str:
    return "WITH " + ENRICHED_CTE + "\n" + select


def with_catalog(select: str) -> str:
    return "WITH " + CATALOG_CTE + "\n" + select
