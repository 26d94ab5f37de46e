"""Ingest of JSON with unknown fields, and results at the edges of their definitions."""

from __future__ import annotations

import json

from pyspark.sql import Window

from accesslens.operators.activity import variance_numerator
from accesslens.operators.correlation import gc_denial_correlation
from accesslens.plans.jobs import run_ingest
from accesslens.streaming.audit import read_alerts


def test_ingest_uses_and_keeps_fields_it_was_not_told_of(spark, tmp_path):
    # Made-up records: one with a nested path, one that names its database under an alias.
    records = [{"evtTime": "2026-03-02 10:00:00.000", "resource": {"path": "/data/sales/part-0"}, "site": "north"},
               {"evtTime": "2026-03-02 10:01:00.000", "database": "hr", "table": "staff", "site": "south"}]
    (tmp_path / "audit.json").write_text("\n".join(map(json.dumps, records)))
    (tmp_path / "catalog.csv").write_text("table_path,db_name,table_name\n/data/sales,shop,sales\n")
    target = str(tmp_path / "store")
    run_ingest(spark, str(tmp_path / "audit.json"), str(tmp_path / "catalog.csv"), target)
    rows = spark.read.parquet(target).select("resource_path", "db_name", "table_name", "site").collect()
    assert sorted(map(tuple, rows), key=str) == [("/data/sales/part-0", "shop", "sales", "north"), (None, "hr", "staff", "south")]


def test_pause_hours_without_records_give_no_rate(spark):
    hours = spark.createDataFrame([(1, 0, 0, 0), (0, 0, 10, 5)], "pauses long, pause_ms long, records long, denials long")
    row = gc_denial_correlation(hours).first()
    assert row["denial_rate_pause_hours"] is None
    assert row["denial_rate_other_hours"] == 0.5


def test_variance_of_billions_of_records(spark):
    days = spark.createDataFrame([("a", 4_000_000_000), ("a", 0)], "user string, records long")
    found = days.select(variance_numerator("records", 2, Window.partitionBy("user")).alias("v")).first()["v"]
    assert int(found) == 2 * 4_000_000_000**2 - 4_000_000_000**2


def test_stream_without_denials_has_no_alerts(spark, tmp_path):
    assert read_alerts(spark, str(tmp_path / "nothing")).count() == 0
