"""The path catalog from a headed CSV file.

Header names match ignoring case and every value is read as text (no type
inference, so '007' stays '007'; spaces are kept).  Row order matters, so
each row gets its 1-based position among the data lines: rows are numbered
inside each file split, and each split's offset comes from the row counts of
the splits before it (one row per split, however large the file is).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.operators.catalog import REQUIRED_CATALOG_COLUMNS
from accesslens.operators.columns import lowercase_columns, require_columns
from accesslens.sources.stores import CSV_READ_OPTIONS, restore_empty_strings


def read_catalog_csv(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Catalog lines ``line_no, table_path, db_name, table_name[, extra...]``.

    Raises ``ValueError`` naming missing required columns in sorted order.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)
    require_columns(raw, REQUIRED_CATALOG_COLUMNS, "path catalog")
    keep = list(REQUIRED_CATALOG_COLUMNS) + [e for e in extra if e.lower() in {c.lower() for c in raw.columns}]
    lowered = lowercase_columns(raw, keep).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = lowered.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_rows").over(before), F.lit(0))
    offsets = splits.select("_file", "_block", "_first", offset.alias("_offset"))
    numbered = lowered.join(F.broadcast(offsets), ["_file", "_block"])
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    cols = [line_no.alias("line_no")] + list(REQUIRED_CATALOG_COLUMNS)
    for e in extra:
        present = e.lower() in lowered.columns
        cols.append(F.col(e.lower()).alias(e.lower()) if present else F.lit(None).cast("string").alias(e))
    return restore_empty_strings(numbered.select(*cols))
