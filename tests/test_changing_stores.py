"""Stores that change after they were written: new catalogs, late batches, compaction."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslens.operators.catalog import validate_catalog
from accesslens.operators.enrich import enrich
from accesslens.plans import backfill
from accesslens.plans.common import load_enriched
from accesslens.sources import tables
from tests.conftest import folder

CATALOG = "line_no bigint, table_path string, db_name string, table_name string"


def same_rows(left, right):
    right = right.select(*left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def events(spark, rows):
    """Made-up records: (id, day of March or None, path, own database, own table)."""
    return spark.createDataFrame([(i, d and f"2026-03-{d:02d} 10:00:00.000", p, db, t) for i, d, p, db, t in rows],
                                 "event_id string, evtTime string, resource_path string, dbname string, tbl string")


@pytest.fixture
def old_and_new(spark):
    old = spark.createDataFrame([(1, "/w/a", "d", "a"), (2, "/w/b", "d", "b"), (3, "/w/c", "d", None)], CATALOG)
    new = spark.createDataFrame([(1, "/w/a/", "d", "a2"), (2, "/w/b", "d", "b"), (5, "/w", "d", "rest")], CATALOG)
    return old, new


def test_only_days_with_moved_records_are_written_again(spark, scratch, old_and_new):
    old, new = old_and_new
    audit = events(spark, [("1", 2, "/w/a/f", None, None), ("1", 2, "/w/a/f", None, None), ("2", 2, "/w/b", None, None), ("3", 3, "/w/b/x", None, None),
                           ("4", 4, "/w/a", "own", "own"), ("5", None, "/w/c/", None, None), ("6", 5, None, None, None), ("7", 5, "/w/c", "d", None)])
    store = f"{scratch}/store"
    backfill.create_store(audit, old, store)
    files = lambda: {r["event_day"]: r["f"] for r in spark.read.parquet(store).groupBy("event_day").agg(
        F.sort_array(F.collect_set("_metadata.file_path")).alias("f")).collect()}
    before = files()
    moved = {tuple(r) for r in backfill.apply_catalog_change(audit, new, store).collect()}
    at = "2026-03-0{} 10:00:00.000".format
    assert moved == {("d", "a", "d", "a2", 2, at(2), at(2)), ("d", None, "d", "rest", 2, at(5), at(5))}
    changed = {day for day, names in files().items() if names != before[day]}
    assert changed == {dt.date(2026, 3, 2), dt.date(2026, 3, 5), None}
    assert same_rows(enrich(audit, validate_catalog(new)), spark.read.parquet(store))
    assert backfill.apply_catalog_change(audit, new, store).collect() == []


def test_a_run_that_stopped_is_completed_by_the_next(spark, scratch, monkeypatch, old_and_new):
    old, new = old_and_new
    audit = events(spark, [(str(i), 1 + i % 5, f"/w/{'abc'[i % 3]}/f", None, None) for i in range(30)])
    store = f"{scratch}/store"
    backfill.create_store(audit, old, store)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(backfill, "_keep_catalog", stop)
        backfill.apply_catalog_change(audit, new, store)
    assert backfill.apply_catalog_change(audit, new, store).agg(F.sum("records")).first()[0] == 20
    assert same_rows(enrich(audit, validate_catalog(new)), spark.read.parquet(store))


def test_backfill_checks_its_inputs_first(spark, scratch, old_and_new):
    old, new = old_and_new
    audit = events(spark, [("1", 2, "/w/a", None, None)])
    store = f"{scratch}/store"
    with pytest.raises(ValueError, match="create_store"):
        backfill.apply_catalog_change(audit, new, store)
    backfill.create_store(audit, old, store)
    with pytest.raises(ValueError, match="db_name"):
        backfill.apply_catalog_change(audit, new.drop("db_name"), store)
    assert same_rows(enrich(audit, validate_catalog(old)), spark.read.parquet(store))
    backfill.apply_catalog_change(audit, new.limit(0), store)
    assert spark.read.parquet(store).where("table_name IS NOT NULL").isEmpty()
    assert backfill.apply_catalog_change(audit, new.limit(0), store).isEmpty()


def test_backfilled_sample_store_equals_enrichment(spark, scratch):
    audit, catalog = tables.access_audit(spark, folder("sf0.001")), tables.path_catalog(spark, folder("sf0.001"))
    store = f"{scratch}/store"
    backfill.create_store(audit, catalog.where("line_no % 3 > 0"), store)
    assert not backfill.apply_catalog_change(audit, catalog, store).isEmpty()
    assert same_rows(load_enriched(spark, folder("sf0.001")), spark.read.parquet(store))
