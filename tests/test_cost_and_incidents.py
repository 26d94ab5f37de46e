"""Chargeback, incident and host-impact reports on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.operators import cluster, correlation, incidents

START = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
AUDIT = "evtTime string, user string, agentHost string, result int"


def audit_row(hours, user, result=1, host="nn1.example"):
    return ((START + dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S.000"), user, host, result)


def samples(spark, rows):
    """Application samples (id, hour, user, queue, mb, vcores) as metric documents."""
    flat = spark.createDataFrame([(a, START + dt.timedelta(hours=h), u, q, mb, vc) for a, h, u, q, mb, vc in rows],
                                 "app string, ts timestamp, user string, queue string, mb bigint, vc bigint")
    return flat.select(F.expr("uuid()").alias("doc_id"), "ts", F.struct(F.struct(
        F.col("app").alias("id"), "user", "queue", F.struct(F.col("mb").alias("mb"), F.col("vc").alias("v_cores")).alias("allocated"),
    ).alias("application")).alias("hadoop"))


def test_values_hold_until_the_next_sample_across_days(spark):
    rows = [("a", 0, "ann", "etl", 100, 1), ("a", 2, "ann", "etl", None, 3), ("a", 30, "ann", "etl", 50, None), ("a", 31, "ann", "etl", 9, 2),
            ("b", 5, None, "etl", None, None), ("c", 6, None, "etl", 7, 7), (None, 9, "ann", "etl", 1000, 1)]
    once = {r["user"]: r for r in cluster.application_chargeback(samples(spark, rows)).collect()}
    assert (once["ann"]["apps"], once["ann"]["mb_hours"], once["ann"]["vcore_hours"], once["ann"]["mb_share"]) == (1, 3050, 2 + 3 * 29, 1)
    assert (once[None]["apps"], once[None]["mb_hours"], once[None]["vcore_hours"], once[None]["mb_share"]) == (2, 0, 0, 0)
    again = cluster.application_chargeback(samples(spark, rows + rows)).collect()
    assert {r["user"]: r for r in again} == once
    assert cluster.application_chargeback(samples(spark, rows[4:6])).first()["mb_share"] is None
    assert cluster.application_chargeback(samples(spark, rows[6:])).collect() == []


def test_hours_without_denials_count_toward_the_usual_level(spark):
    """Ten denials against two in an hour are no surge, unless quiet hours lower the mean."""
    metrics = samples(spark, [("ends-before", 0, "x", "q", 1, 1), ("runs", 0, "ann", "q", 1, 1), ("runs", 70, "ann", "q", 1, 1), ("at-the-end", 41, None, "q", 1, 1)])
    busy = [audit_row(40.5, "ann", 0)] * 6 + [audit_row(40.9, None, 0)] * 4 + [audit_row(40.2, "bob")]
    short = spark.createDataFrame([audit_row(39, "ann", 0)] * 2 + busy, AUDIT)
    assert incidents.incident_report(short, metrics).collect() == []
    long = short.unionByName(spark.createDataFrame([audit_row(0, "bob"), (None, "bob", "h", 0), ("soon", "bob", "h", 0)], AUDIT))
    found = {tuple(r)[1:] for r in incidents.incident_report(long, metrics).collect()}
    assert found == {("user", "ann", "ann", 10, 6, 6), ("user", None, None, 10, 4, 4), ("application", "runs", "ann", 10, 6, 6)}
    assert incidents.incident_report(long.limit(0), metrics).collect() == []


def test_host_impact_equals_dense_hours(spark):
    draw = np.random.default_rng(4)
    gc = draw.integers(0, 500, 60)
    uses = {"ann": draw.integers(0, 4, 60), "bob": np.ones(60, int), "eve": np.zeros(60, int)}
    uses["eve"][7] = 3
    docs = spark.createDataFrame([(START + dt.timedelta(hours=h), int(g)) for h, g in enumerate(gc)], "ts timestamp, gc bigint").select(
        "ts", F.struct(F.lit("NN1").alias("name")).alias("host"), F.struct(F.struct(F.col("gc").alias("gc_time_ms")).alias("namenode")).alias("hadoop"))
    rows = [audit_row(h, user) for user, n in uses.items() for h in range(60) for _ in range(n[h])] + [audit_row(99, "ann"), audit_row(1, "x", host="other")]
    found = {r["user"]: r for r in correlation.user_impact_on_hosts(spark.createDataFrame(rows, AUDIT), docs).collect()}
    assert set(found) == set(uses)
    for user, n in uses.items():
        row = found[user]
        assert (row["host"], row["hours"], row["records"]) == ("nn1", 60, n.sum())
        assert row["gc_active_ms"] == pytest.approx(gc[n > 0].mean())
        if user == "bob":
            assert row["pearson"] is None and row["gc_idle_ms"] is None
        else:
            assert row["pearson"] == pytest.approx(np.corrcoef(n, gc)[0, 1])
            assert row["gc_idle_ms"] == pytest.approx(gc[n == 0].mean())
