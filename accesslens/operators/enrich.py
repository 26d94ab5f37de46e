"""Enrichment of audit records with database and table names.

Each record keeps every column it has.  Its ``db_name`` is the first non-null
of the names it already carries (``db_name``, ``database``, ``db``,
``dbname``) and otherwise the name of the first catalog entry, in file order,
whose prefix is a literal prefix of its path; ``table_name`` likewise from
``table_name``, ``table``, ``tbl``, ``tablename``.  The two resolve
independently, and an empty string counts as a value.  The alias columns are
replaced by the two canonical ones.  Records without a path or a match are
kept, so the row count never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.attribution import MATCH, attach_first_match, longest_segment_match_by_path
from accesslens.operators.catalog import canonical_catalog
from accesslens.operators.columns import (
    DB_NAME_CANDIDATES,
    TABLE_NAME_CANDIDATES,
    first_present,
    quoted,
    resolve_path_column,
)


def enrich_with_canonical(events: DataFrame, canonical: DataFrame, path_column: str = "resource_path",
                          longest: int | None = None, match: str = "first") -> DataFrame:
    """Enrich against an already canonical catalog (see ``canonical_catalog``).

    ``match="first"`` (the default) takes the first entry in catalog order
    whose prefix is a literal prefix of the path.  ``match="longest_segment"``
    takes the longest prefix that ends on a path-segment boundary.
    """
    with_path = resolve_path_column(events, path_column)
    passthrough = [c for c in with_path.columns if c not in DB_NAME_CANDIDATES + TABLE_NAME_CANDIDATES]
    if match == "first":
        matched = attach_first_match(with_path, path_column, canonical, ("db_name", "table_name"), longest)
    elif match == "longest_segment":
        hits = longest_segment_match_by_path(with_path, path_column, canonical, ("db_name", "table_name"))
        hits = hits.withColumnRenamed(path_column, "_matched_path")
        matched = with_path.join(hits, with_path[path_column] == hits["_matched_path"], "left").drop("_matched_path")
    else:
        raise ValueError(f"unknown match rule {match!r}; use 'first' or 'longest_segment'")
    db = first_present(with_path, DB_NAME_CANDIDATES, F.col(MATCH + ".db_name"))
    table = first_present(with_path, TABLE_NAME_CANDIDATES, F.col(MATCH + ".table_name"))
    return matched.select(*[quoted(c) for c in passthrough], db.alias("db_name"), table.alias("table_name"))


def enrich(events: DataFrame, catalog: DataFrame, path_column: str = "resource_path",
           match: str = "first") -> DataFrame:
    """Attach ``db_name`` and ``table_name`` to every audit record.

    ``catalog`` holds validated catalog lines (``line_no, table_path,
    db_name, table_name``); see ``catalog.validate_catalog``.  ``match``
    chooses the rule, as in ``enrich_with_canonical``.
    """
    return enrich_with_canonical(events, canonical_catalog(catalog), path_column, match=match)
