"""Streaming queries on made-up files: alerts cross thresholds, late rows count,
and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from accesslens.sources.schemas import AUDIT_COLUMNS, LOG_DOC_SCHEMA
from accesslens.streaming import audit as saudit
from accesslens.streaming import cluster as scluster
from accesslens.streaming.sources import audit_stream, log_stream

_COLS = [c.strip().split(" ")[0] for c in AUDIT_COLUMNS.split(", ") if " " in c.strip()]


def _audit_rows(spark, rows):
    """Made-up audit records: (event_id, evtTime, user, result)."""
    base = spark.createDataFrame(rows, "event_id string, evtTime string, user string, result int")
    return base.select(
        "event_id", "evtTime", F.to_timestamp("evtTime").alias("logged_at"), "user",
        *[F.lit(None).cast(t).alias(n) for n, t in [("repoType", "int"), ("repo", "string"), ("agent", "string"),
                                                    ("agentHost", "string"), ("cliIP", "string"),
                                                    ("clusterName", "string"), ("access", "string"),
                                                    ("action", "string"), ("resType", "string"),
                                                    ("resource_path", "string"), ("dbname", "string"),
                                                    ("tbl", "string")]],
        "result",
        *[F.lit(None).cast(t).alias(n) for n, t in [("policy_id", "bigint"), ("enforcer", "string"),
                                                    ("seq_num", "bigint"), ("event_count", "bigint"),
                                                    ("event_dur_ms", "bigint"), ("tags", "array<string>"),
                                                    ("req_data", "string"), ("additional_info", "string")]],
    )


def _drop_file(df, source, name, clock):
    staged = source + "-staged-" + name
    df.coalesce(1).write.parquet(staged)
    os.makedirs(source, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            dest = os.path.join(source, name + ".parquet")
            os.replace(os.path.join(staged, f), dest)
            os.utime(dest, (clock, clock))


def test_denial_alert_counts_late_rows_across_a_restart(spark, scratch):
    source, target, ck = (os.path.join(scratch, p) for p in ("src", "alerts", "ck"))
    first = [(f"e{i}", f"2026-03-02 10:0{i}:00.000", "mallory", 0) for i in range(4)]
    first += [("x1", "2026-03-02 10:01:00.000", "alice", 0), ("x2", "2026-03-02 10:02:00.000", None, 0)]
    _drop_file(_audit_rows(spark, first), source, "a", 1_700_000_000)
    q = saudit.start_denial_alerts(audit_stream(spark, source, files_per_batch=1), target, ck)
    q.awaitTermination()
    assert saudit.read_alerts(spark, target).count() == 0
    # A late denial for the same window arrives after the restart.
    late = [("e9", "2026-03-02 10:04:59.999", "mallory", 0), ("e10", "2026-03-02 11:00:00.000", "mallory", 1)]
    _drop_file(_audit_rows(spark, late), source, "b", 1_700_000_100)
    q = saudit.start_denial_alerts(audit_stream(spark, source, files_per_batch=1), target, ck)
    q.awaitTermination()
    alerts = [tuple(r) for r in saudit.read_alerts(spark, target).collect()]
    assert alerts == [("mallory", dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 10, 5), 5)]


def test_dedup_drops_a_repeat_arriving_after_restart(spark, scratch):
    source, target, ck = (os.path.join(scratch, p) for p in ("src", "dedup", "ck"))
    _drop_file(_audit_rows(spark, [("e1", "2026-03-02 10:00:00.000", "a", 1)]), source, "a", 1_700_000_000)
    q = saudit.start_dedup(audit_stream(spark, source, files_per_batch=1), target, ck)
    q.awaitTermination()
    _drop_file(_audit_rows(spark, [("e1", "2026-03-02 10:00:00.000", "a", 1), ("e2", "2026-03-03 10:00:00.000", "b", 0)]),
               source, "b", 1_700_000_100)
    q = saudit.start_dedup(audit_stream(spark, source, files_per_batch=1), target, ck)
    q.awaitTermination()
    assert sorted(r[0] for r in saudit.read_deduped(spark, target).select("event_id").collect()) == ["e1", "e2"]


def test_dedup_passes_the_earliest_copy_of_a_micro_batch(spark, scratch):
    """The later copy stands first; copies that come after a restart, even earlier ones, pass no more."""
    source, target, ck = (os.path.join(scratch, p) for p in ("src", "dedup", "ck"))
    first = [("e1", "2026-03-02 12:00:00.000", "late", 1), ("e1", "2026-03-02 10:00:00.000", "early", 1), ("e1", "2026-03-02 11:00:00.000", "late", 1)]
    again = [("e1", "2026-03-02 09:00:00.000", "again", 1), ("e2", "2026-03-05 10:00:00.000", "late", 0), ("e2", "2026-03-04 10:00:00.000", "early", 0)]
    for name, clock, rows in (("a", 1_700_000_000, first), ("b", 1_700_000_100, again), ("c", 1_700_000_200, first + again)):
        _drop_file(_audit_rows(spark, rows), source, name, clock)
        saudit.start_dedup(audit_stream(spark, source, files_per_batch=1), target, ck).awaitTermination()
    assert sorted((r["event_id"], r["user"]) for r in saudit.read_deduped(spark, target).collect()) == [("e1", "early"), ("e2", "early")]


def test_error_alert_reports_first_message(spark, scratch):
    source, target, ck = (os.path.join(scratch, p) for p in ("src", "errors", "ck"))
    # Made-up log lines: three errors in one ten-minute window, one of them lower case.
    rows = [("d3", "2026-03-02 10:03:00", "h1", "error", "third"), ("d1", "2026-03-02 10:01:00", "h1", "ERROR", "first"),
            ("d2", "2026-03-02 10:02:00", "h1", "FATAL", "second"), ("d4", "2026-03-02 10:04:00", "h1", "INFO", "info")]
    df = spark.createDataFrame(rows, "doc_id string, ts string, host string, level string, message string").select(
        "doc_id", F.to_timestamp("ts").alias("ts"), F.struct(F.col("host").alias("name")).alias("host"),
        F.struct(F.lit("hadoop.datanode").alias("dataset"), F.lit("hadoop").alias("module"),
                 F.to_timestamp("ts").alias("ingested")).alias("event"),
        F.struct(F.col("level").alias("level"), F.lit("x").alias("logger")).alias("log"), "message")
    _drop_file(spark.createDataFrame(df.rdd, LOG_DOC_SCHEMA), source, "a", 1_700_000_000)
    q = scluster.start_error_alerts(log_stream(spark, source, files_per_batch=1), target, ck)
    q.awaitTermination()
    got = [tuple(r) for r in scluster.read_error_alerts(spark, target).collect()]
    assert got == [("h1", dt.datetime(2026, 3, 2, 10, 0), 3, "first")]


def test_late_records_beyond_the_allowance_are_counted_apart(spark, scratch):
    from accesslens.operators.catalog import validate_catalog

    source, target, ck = (os.path.join(scratch, p) for p in ("src", "late", "ck"))
    catalog = saudit.StaticCatalog(validate_catalog(spark.createDataFrame(
        [(1, "/w/t", "db", "t")], "line_no bigint, table_path string, db_name string, table_name string")))

    def rows(items):
        # Made-up records on one catalogued path: (event_id, evtTime).
        return _audit_rows(spark, [(e, t, "u", 1) for e, t in items]).withColumn("resource_path", F.lit("/w/t/x"))

    _drop_file(rows([("e1", "2026-03-10 12:00:00.000")]), source, "a", 1_700_000_000)
    q = saudit.start_late_drop_counts(audit_stream(spark, source, files_per_batch=1), catalog, target, ck, 24)
    q.awaitTermination()
    _drop_file(rows([("e2", "2026-03-05 12:00:00.000"), ("e3", "2026-03-10 11:00:00.000")]), source, "b",
               1_700_000_100)
    q = saudit.start_late_drop_counts(audit_stream(spark, source, files_per_batch=1), catalog, target, ck, 24)
    q.awaitTermination()
    got = sorted((r["kind"], r["hour"], r["records"]) for r in saudit.read_late_drop_counts(spark, target).collect())
    assert got == [
        ("dropped", dt.datetime(2026, 3, 5, 12), 1),
        ("kept", dt.datetime(2026, 3, 10, 11), 1),
        ("kept", dt.datetime(2026, 3, 10, 12), 1),
    ]
