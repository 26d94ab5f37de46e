"""The path-to-table catalog: canonical prefixes and catalog diagnostics.

A catalog line maps a storage location (``table_path``) to a database and a
table.  Matching works on prefixes: the location with every trailing '/'
removed.  Lines whose prefix is null or empty ('' and '/') never match.  When
one prefix is listed on several lines, the names of its last line win while
its precedence is that of its first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.paths import strip_trailing_slashes
from accesslens.operators.columns import lowercase_columns, require_columns

REQUIRED_CATALOG_COLUMNS = ["table_path", "db_name", "table_name"]


def validate_catalog(catalog: DataFrame, order_column: str = "line_no", extra: tuple[str, ...] = ()) -> DataFrame:
    """Check the catalog's columns ignoring case and keep the ones the jobs use.

    Raises ``ValueError`` naming the missing required columns in sorted order.
    Optional ``extra`` columns (such as ``owner``) are kept when present and
    filled with null otherwise.
    """
    require_columns(catalog, REQUIRED_CATALOG_COLUMNS, "path catalog")
    require_columns(catalog, [order_column], "path catalog")
    lowered = lowercase_columns(catalog)
    cols = [F.col(order_column.lower()).alias("line_no")]
    cols += [F.col(c).cast("string").alias(c) for c in REQUIRED_CATALOG_COLUMNS]
    for e in extra:
        cols.append(F.col(e).cast("string").alias(e) if e in lowered.columns else F.lit(None).cast("string").alias(e))
    return lowered.select(*cols)


def catalog_lines(catalog: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Catalog lines that can match, with their normalised prefix."""
    return (
        catalog.select(
            strip_trailing_slashes(F.col("table_path")).alias("prefix"),
            "line_no",
            "db_name",
            "table_name",
            *extra,
        )
        .where(F.col("prefix").isNotNull() & (F.col("prefix") != ""))
    )


def canonical_catalog(catalog: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One entry per prefix: ``prefix, first_line, db_name, table_name, lines``.

    ``first_line`` is the smallest line number of the prefix (its precedence);
    the names (and any ``extra`` columns) come together from the line with the
    largest line number, nulls included, so a null name on that line is never
    filled from another line.
    """
    last = F.max_by(F.struct("db_name", "table_name", *extra), F.col("line_no"))
    return (
        catalog_lines(catalog, extra)
        .groupBy("prefix")
        .agg(F.min("line_no").alias("first_line"), last.alias("_last"), F.count(F.lit(1)).alias("lines"))
        .select(
            "prefix",
            "first_line",
            F.col("_last.db_name").alias("db_name"),
            F.col("_last.table_name").alias("table_name"),
            "lines",
            *[F.col("_last." + e).alias(e) for e in extra],
        )
    )


def repeated_paths(catalog: DataFrame) -> DataFrame:
    """Prefixes listed on two or more lines, with the names on the first and last line."""
    first = F.min_by(F.struct("db_name", "table_name"), F.col("line_no"))
    last = F.max_by(F.struct("db_name", "table_name"), F.col("line_no"))
    return (
        catalog_lines(catalog)
        .groupBy("prefix")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            first.alias("_first"),
            last.alias("_last"),
        )
        .where(F.col("lines") >= 2)
        .select(
            "prefix",
            "lines",
            "first_line",
            "last_line",
            F.col("_first.db_name").alias("first_db"),
            F.col("_first.table_name").alias("first_table"),
            F.col("_last.db_name").alias("last_db"),
            F.col("_last.table_name").alias("last_table"),
        )
    )
