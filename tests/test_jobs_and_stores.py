"""Jobs and stores: appends, reruns, single-file reports and catalog validation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from accesslens.operators import reports
from accesslens.plans import jobs
from accesslens.sources import stores, tables
from tests.conftest import folder


def _ingest(spark, target, fmt="parquet"):
    src = folder("sf0.001")
    return jobs.run_ingest(spark, tables.table_path(src, "access_audit"), tables.table_path(src, "path_catalog"),
                           target, audit_format="parquet", catalog_format="parquet", target_format=fmt)


def test_ingest_appends_and_never_replaces(spark, scratch):
    target = os.path.join(scratch, "store")
    first = _ingest(spark, target)
    n = first.count()
    assert stores.read_store(spark, target).count() == n
    _ingest(spark, target)
    assert stores.read_store(spark, target).count() == 2 * n


def test_ingest_fails_on_missing_catalog_columns_before_writing(spark, scratch):
    bad = os.path.join(scratch, "bad-catalog")
    spark.createDataFrame([(1, "/w/t")], "line_no bigint, TABLE_PATH string").write.parquet(bad)
    target = os.path.join(scratch, "store")
    src = folder("sf0.001")
    with pytest.raises(ValueError, match="db_name, table_name"):
        jobs.run_ingest(spark, tables.table_path(src, "access_audit"), bad, target,
                        audit_format="parquet", catalog_format="parquet")
    assert not os.path.exists(target)


def test_json_store_keeps_microseconds_and_empty_lists(spark, scratch):
    from accesslens.sources.schemas import ENRICHED_SCHEMA

    target = os.path.join(scratch, "json-store")
    enriched = _ingest(spark, target, "json")
    back = stores.read_store(spark, target, "json", ENRICHED_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, enriched.collect()))


def test_missing_store_raises(spark, scratch):
    with pytest.raises(Exception):
        stores.read_store(spark, os.path.join(scratch, "nothing"), "json", "a INT").count()
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(FileNotFoundError):
        stores.read_store(spark, os.path.join(scratch, "empty"), "json", "a INT")


def test_report_csv_is_one_ordered_file_and_replaced(spark, scratch):
    target = os.path.join(scratch, "reports", "resource_access_frequency")
    # Made-up rows: a null name, an empty name and names with spaces.
    df = spark.createDataFrame(
        [(None, "a", 5), ("", None, 7), (" 007 ", "", 7), ("x", "y", 1)],
        "db_name string, table_name string, access_count bigint",
    )
    order = [F.desc("access_count"), F.asc_nulls_first("db_name"), F.asc_nulls_first("table_name")]
    for _ in range(2):
        stores.write_report_csv(df, target, order)
    files = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(files) == 1
    back = stores.read_report_csv(spark, target, jobs.REPORT_SCHEMAS["resource_access_frequency"]).collect()
    assert [tuple(r) for r in back] == [("", None, 7), (" 007 ", "", 7), (None, "a", 5), ("x", "y", 1)]


def test_host_job_omits_log_count_without_logs_and_writes_nothing_without_metrics(spark, scratch):
    src = folder("sf0.001")
    root = os.path.join(scratch, "stores")
    tables.node_metrics(spark, src).write.parquet(os.path.join(root, "metrics-hadoop.all"))
    out = os.path.join(scratch, "summary")
    summary = jobs.run_host_summary(spark, os.path.join(root, "metrics-hadoop.*"), os.path.join(root, "logs-*"), out)
    assert "log_count" not in summary.columns
    assert spark.read.parquet(out).count() == summary.count()
    nothing = os.path.join(scratch, "nothing")
    assert jobs.run_host_summary(spark, os.path.join(root, "nomatch-*"), None, nothing) is None
    assert not os.path.exists(nothing)


def test_host_job_prints_hosts_by_name_with_their_log_counts(spark, scratch, capsys):
    metric = "doc_id string, host struct<name:string>, hadoop struct<application:struct<allocated:struct<mb:bigint,v_cores:bigint>>>"
    root = os.path.join(scratch, "stores")
    spark.createDataFrame(
        [("1", (host,), (((mb, 1),),)) for host, mb in [("b", 10), ("c", 8), (None, 2), ("b", 30)]], metric,
    ).write.parquet(os.path.join(root, "metrics-hadoop.app"))
    spark.createDataFrame([((host,),) for host in ["b", "b", None, "a"]], "host struct<name:string>").write.parquet(
        os.path.join(root, "logs-app"))
    summary = jobs.run_host_summary(spark, os.path.join(root, "metrics-hadoop.*"), os.path.join(root, "logs-*"))
    assert [(r["host"], r["avg_allocated_mb"], r["log_count"]) for r in summary.collect()] == [
        (None, 2.0, None), ("b", 20.0, 2), ("c", 8.0, None)]
    printed = capsys.readouterr().out
    assert "log_count" in printed and printed.index("|b ") < printed.index("|c ")


def test_busiest_tables_come_first_and_ties_by_name(spark):
    names = [("y", "t"), ("x", "t"), ("x", "s"), (None, None), ("y", "t"), ("y", "t"), ("x", "t")]
    rows = reports.resource_access_frequency(spark.createDataFrame(names, "db_name string, table_name string")).collect()
    assert [tuple(r) for r in rows] == [("y", "t", 3), ("x", "t", 2), (None, None, 1), ("x", "s", 1)]


def test_report_parts_keep_report_order_when_not_single_file(spark, scratch):
    import csv

    target = os.path.join(scratch, "parts")
    df = spark.range(0, 500).select((F.col("id") % 37).alias("access_count"),
                                    F.col("id").cast("string").alias("db_name"), F.lit("t").alias("table_name"))
    order = [F.desc("access_count"), F.asc_nulls_first("db_name")]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep several parts even for this small report
    try:
        stores.write_report_csv(df.repartition(5), target, order, single_file=False)
    finally:
        spark.conf.set(key, before)
    parts = sorted(f for f in os.listdir(target) if f.endswith(".csv"))
    assert len(parts) > 1
    back = []
    for name in parts:
        with open(os.path.join(target, name), newline="") as f:
            back += [(int(r["access_count"]), r["db_name"], r["table_name"]) for r in csv.DictReader(f)]
    assert back == [tuple(r) for r in df.orderBy(*order).collect()]
