"""Property checks: attribution against a brute-force scan, and laws of enrichment and reports."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslens.operators import reports
from accesslens.operators.attribution import first_match_by_path
from accesslens.operators.catalog import canonical_catalog
from accesslens.operators.enrich import enrich

SEGMENTS = ["w", "W", "d1", "t", "t1", "t11", "order", "orders", "a", "x"]

segment_paths = st.lists(st.sampled_from(SEGMENTS), min_size=0, max_size=4).map(lambda s: "/" + "/".join(s))
with_slashes = st.tuples(segment_paths, st.sampled_from(["", "/", "//"])).map(lambda t: t[0] + t[1])
catalog_lines = st.lists(
    st.tuples(st.one_of(st.none(), with_slashes), st.sampled_from(["db1", "db2", None]), st.sampled_from(["t", "u"])),
    min_size=0, max_size=12,
)
paths = st.lists(st.one_of(st.none(), with_slashes, st.just(""), st.just("hdfs://nn/w/t")), min_size=1, max_size=15)


def brute_force(lines, path):
    """First entry in file order whose canonical prefix is a literal prefix of the path."""
    if path is None:
        return None
    canon = {}
    for line_no, (table_path, db, table) in enumerate(lines, start=1):
        if table_path is None:
            continue
        prefix = table_path.rstrip("/")
        if not prefix:
            continue
        first, _ = canon.get(prefix, (line_no, None))
        canon[prefix] = (first, (db, table))
    norm = path.rstrip("/")
    hits = [(first, names) for prefix, (first, names) in canon.items() if norm.startswith(prefix)]
    return min(hits)[1] if hits else None


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=catalog_lines, sample=paths)
def test_first_match_equals_brute_force(spark, lines, sample):
    catalog = spark.createDataFrame(
        [(i + 1, p, d, t) for i, (p, d, t) in enumerate(lines)],
        "line_no bigint, table_path string, db_name string, table_name string",
    )
    events = spark.createDataFrame([(p,) for p in sample], "resource_path string")
    got = {r[0]: (r[1]["db_name"], r[1]["table_name"])
           for r in first_match_by_path(events, "resource_path", canonical_catalog(catalog)).collect()}
    for p in set(sample):
        assert got.get(p) == brute_force(lines, p), p
    out = enrich(events, catalog).collect()
    assert len(out) == len(sample)
    for row in out:
        want = brute_force(lines, row["resource_path"])
        assert (row["db_name"], row["table_name"]) == (want if want else (None, None))


def test_enrichment_is_idempotent_and_report_counts_add_up(spark):
    # Made-up records with repeats, nulls and an empty database name.
    rows = [("u1", "/w/t1/x", None), ("u1", "/w/t1/x", None), (None, None, "db"), ("u2", "/w/t11", ""),
            ("u2", "/x", None), ("U1", "/w/t1//", None)]
    events = spark.createDataFrame(rows, "user string, resource_path string, dbname string")
    catalog = spark.createDataFrame([(1, "/w/t1", "db1", "t1"), (2, "/w/t11", "db1", "t11")],
                                    "line_no bigint, table_path string, db_name string, table_name string")
    once = enrich(events, catalog)
    twice = enrich(once, catalog)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    n = len(rows)
    summary = reports.user_resource_summary(once)
    assert summary.agg(F.sum("access_count")).first()[0] == n
    assert reports.events_per_user(once).agg(F.sum("total_events")).first()[0] == n
    assert reports.resource_access_frequency(once).agg(F.sum("access_count")).first()[0] == n
    assert reports.top_users_from_summary(summary, 10).agg(F.sum("total_events")).first()[0] == n
