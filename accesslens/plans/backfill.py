"""Keep a store of enriched records in step with a changing path catalog.

The store is partitioned by event day.  Beside it lies the catalog that its
names came from, as a numbered version.  When the catalog changes, only paths
that the two catalogs attribute differently matter, and only days with records
on such paths are written again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.attribution import MATCH, first_match_by_path
from accesslens.operators.catalog import canonical_catalog, validate_catalog
from accesslens.operators.columns import DB_NAME_CANDIDATES, TABLE_NAME_CANDIDATES, first_present, resolve_path_column
from accesslens.operators.enrich import enrich
from accesslens.plans.stores import replace_partitions, with_event_day, write_by_event_day
from accesslens.session import scratch_path

VERSION = "version"
MOVED = ["old_db", "old_table", "new_db", "new_table"]
MOVES = "old_db string, old_table string, new_db string, new_table string, records bigint, first_event string, last_event string"


def _catalog_location(store: str) -> str:
    return store.rstrip("/") + "-catalog"


def _stored_versions(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.parquet(_catalog_location(store))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _keep_catalog(spark: SparkSession, catalog: DataFrame, store: str) -> None:
    """Save ``catalog`` as the next version. A line without a path, which never matches, stands for an empty one."""
    versions = _stored_versions(spark, store)
    latest = versions.agg(F.max(VERSION)).first()[0] if versions is not None else 0
    lines = catalog.unionByName(spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in catalog.schema)))
    replace_partitions(lines.withColumn(VERSION, F.lit(latest + 1)), _catalog_location(store), [VERSION])


def create_store(audit: DataFrame, catalog: DataFrame, store: str, path_column: str = "resource_path") -> None:
    """Enrich all records of ``audit`` into a new day-partitioned store and keep the catalog beside it."""
    lines = validate_catalog(catalog)
    write_by_event_day(enrich(audit, lines, path_column), store)
    _keep_catalog(audit.sparkSession, lines, store)


def apply_catalog_change(audit: DataFrame, catalog: DataFrame, store: str, path_column: str = "resource_path") -> DataFrame:
    """Bring ``store`` up to date with ``catalog`` and report which tables' records moved.

    ``audit`` holds the raw records that the store was made from.  Returned is
    one row per old and new name pair (``old_db, old_table, new_db,
    new_table``) with the records that moved and their first and last event
    time.  Names that a record carries itself win over both catalogs.

    Missing catalog columns fail before anything is changed.  A day is replaced
    as a whole, and the new catalog version is saved last: a run that stops
    half-way is completed by the next one, though its report then also
    lists records that were moved before.  A second run finds equal catalogs,
    reads no audit records and returns no rows.
    """
    spark = audit.sparkSession
    lines = validate_catalog(catalog)
    versions = _stored_versions(spark, store)
    if versions is None:
        raise ValueError(f"no catalog is kept beside {store}; create the store with create_store")
    latest = versions.agg(F.max(VERSION)).first()[0]
    old = canonical_catalog(versions.where(F.col(VERSION) == latest).drop(VERSION))
    new = canonical_catalog(lines)
    if _same_entries(old, new):
        return spark.createDataFrame([], MOVES)
    moves = scratch_path(spark, "moved-records")
    _moved_records(resolve_path_column(audit, path_column), path_column, old, new).write.parquet(moves)
    moved = spark.read.parquet(moves)
    if not moved.isEmpty():
        days = moved.select(F.col("event_day").alias("_day")).distinct()
        dated = with_event_day(audit)
        affected = dated.join(days, F.col("event_day").eqNullSafe(F.col("_day")), "left_semi").drop("event_day")
        write_by_event_day(enrich(affected, lines, path_column), store)
    _keep_catalog(spark, lines, store)
    return moved.groupBy(*MOVED).agg(
        F.sum("records").alias("records"), F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"))


def _same_entries(old: DataFrame, new: DataFrame) -> bool:
    old, new = (c.select("prefix", "first_line", "db_name", "table_name") for c in (old, new))
    return old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()


def _moved_records(audit: DataFrame, path_column: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Per event day and pair of names, the records whose names differ under the two catalogs."""
    before, after = (first_match_by_path(audit, path_column, c, ("db_name", "table_name")).select(
        F.col(path_column).alias("_path"), F.struct(MATCH + ".db_name", MATCH + ".table_name").alias(name))
        for c, name in ((old, "_old"), (new, "_new")))
    changed = before.join(after, "_path", "full").where(~F.col("_old").eqNullSafe(F.col("_new")))

    def names(match: str) -> list[Column]:
        return [first_present(audit, DB_NAME_CANDIDATES, F.col(f"{match}.db_name")),
                first_present(audit, TABLE_NAME_CANDIDATES, F.col(f"{match}.table_name"))]

    named = with_event_day(audit).join(changed, audit[path_column] == changed["_path"]).select(
        "event_day", "evtTime", *(c.alias(name) for c, name in zip([*names("_old"), *names("_new")], MOVED, strict=True)))
    differs = ~(F.col("old_db").eqNullSafe(F.col("new_db")) & F.col("old_table").eqNullSafe(F.col("new_table")))
    return named.where(differs).groupBy("event_day", *MOVED).agg(
        F.count("*").alias("records"), F.min("evtTime").alias("first_event"), F.max("evtTime").alias("last_event"))
