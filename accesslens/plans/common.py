"""Loading helpers shared by the query functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators.catalog import canonical_catalog, validate_catalog
from accesslens.operators.enrich import enrich
from accesslens.sources import tables


def load_catalog(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Validated catalog lines of ``folder``'s path catalog."""
    return validate_catalog(tables.path_catalog(spark, folder), extra=extra)


def load_canonical(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return canonical_catalog(load_catalog(spark, folder, extra), extra)


def load_enriched(spark: SparkSession, folder: str, path_column: str = "resource_path") -> DataFrame:
    """Audit records of ``folder`` enriched with database and table names."""
    return enrich(tables.access_audit(spark, folder), load_catalog(spark, folder), path_column)
