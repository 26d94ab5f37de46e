"""Hand-written edge cases of attribution, enrichment, reports and host summaries."""

from __future__ import annotations

import json
import os

import pytest

from accesslens.operators import hosts, reports
from accesslens.operators.attribution import first_match_by_path, longest_segment_match_by_path
from accesslens.operators.catalog import canonical_catalog, validate_catalog
from accesslens.operators.enrich import enrich
from accesslens.plans.catalog_queries import near_miss_paths
from accesslens.sources.audit_json import read_audit_json
from accesslens.sources.schemas import AUDIT_JSON_SCHEMA
from accesslens.sources.catalog_csv import read_catalog_csv

# Made-up catalog lines: children before and after parents, a repeated
# location, the root and a null location.
CATALOG = [
    (1, "/warehouse/db3/t3/archive", "cold", "t3_archive"),
    (10, "/warehouse/db1/t1/", "db1", "t1"),
    (11, "/warehouse/db1/t11", "db1", "t11"),
    (12, "/warehouse/db2/t2", "db2", "t2"),
    (13, "/warehouse/db3/t3", "db3", "t3"),
    (14, "/warehouse/db4/t4", "db4", "t4"),
    (15, "/warehouse/db0/t0/", "db0", "t0"),
    (200, "/warehouse/db4/t4/archive", "cold", "t4_archive"),
    (201, "/warehouse/db0/t0", "db0", "t0_v2"),
    (202, "/", "root", "root"),
    (203, None, "none", "none"),
]

PATHS = {
    "/warehouse/db1/t1//": (("db1", "t1"), ("db1", "t1")),
    "/warehouse/db1/t11/part-0": (("db1", "t1"), ("db1", "t11")),
    "/warehouse/db2/t27": (("db2", "t2"), None),
    "/warehouse/db3/t3/archive/x": (("cold", "t3_archive"), ("cold", "t3_archive")),
    "/warehouse/db4/t4/archive/x": (("db4", "t4"), ("cold", "t4_archive")),
    "/warehouse/db0/t0": (("db0", "t0_v2"), ("db0", "t0_v2")),
    "/tmp/x": (None, None),
    "/": (None, None),
    "hdfs://nn/warehouse/db1/t1": (None, None),
    "/Warehouse/db1/t1": (None, None),
}


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame(CATALOG, "line_no bigint, table_path string, db_name string, table_name string")


def _names(rows):
    return {r[0]: (None if r[1] is None else (r[1]["db_name"], r[1]["table_name"])) for r in rows}


def test_first_and_longest_match(spark, catalog):
    paths = spark.createDataFrame([(p,) for p in PATHS], "resource_path string")
    canonical = canonical_catalog(catalog)
    first = _names(first_match_by_path(paths, "resource_path", canonical).collect())
    longest = _names(longest_segment_match_by_path(paths, "resource_path", canonical).collect())
    for path, (want_first, want_longest) in PATHS.items():
        assert first.get(path) == want_first, path
        assert longest.get(path) == want_longest, path


def test_repeated_prefix_keeps_first_position_and_last_names(spark, catalog):
    canonical = {r["prefix"]: r for r in canonical_catalog(catalog).collect()}
    assert "" not in canonical and None not in canonical
    t0 = canonical["/warehouse/db0/t0"]
    assert (t0["first_line"], t0["db_name"], t0["table_name"], t0["lines"]) == (15, "db0", "t0_v2", 2)


def test_names_on_the_event_win_and_resolve_independently(spark, catalog):
    # Made-up events: an empty database name, a table name only, nothing at all.
    events = spark.createDataFrame(
        [("/warehouse/db1/t1", "", None), ("/warehouse/db1/t1", None, "mine"), (None, None, None)],
        "resource_path string, db string, tbl string",
    )
    rows = enrich(events, catalog).collect()
    assert [(r["db_name"], r["table_name"]) for r in rows] == [("", "t1"), ("db1", "mine"), (None, None)]
    assert enrich(events, catalog).columns == ["resource_path", "db_name", "table_name"]


def test_existing_db_name_column_stays_single(spark, catalog):
    events = spark.createDataFrame([("/warehouse/db1/t1", "given")], "resource_path string, db_name string")
    out = enrich(events, catalog)
    assert out.columns.count("db_name") == 1
    assert [tuple(r) for r in out.collect()] == [("/warehouse/db1/t1", "given", "t1")]


@pytest.mark.parametrize(
    ("schema", "row"),
    [
        ("resource struct<name:string>", (("x",),)),
        ("resource string", ("/warehouse/db1/t1",)),
        ("other string", ("x",)),
    ],
)
def test_missing_path_gives_null_path_and_keeps_rows(spark, catalog, schema, row):
    out = enrich(spark.createDataFrame([row], schema), catalog)
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["resource_path"] is None and rows[0]["table_name"] is None


def test_resource_struct_path_is_used(spark, catalog):
    events = spark.createDataFrame([(("/warehouse/db2/t2/x",),)], "resource struct<path:string>")
    assert enrich(events, catalog).first()["table_name"] == "t2"


def test_catalog_headers_ignore_case_and_missing_columns_fail(spark, scratch):
    good = os.path.join(scratch, "good.csv")
    with open(good, "w") as f:
        f.write('TABLE_PATH,Db_Name,table_name,owner\n/w/a,007, padded ,x\n/w/b,,"",y\n')
    rows = [tuple(r) for r in read_catalog_csv(spark, good).orderBy("line_no").collect()]
    assert rows == [(1, "/w/a", "007", " padded "), (2, "/w/b", None, "")]
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write("table_path\n/w/a\n")
    with pytest.raises(ValueError, match="db_name, table_name"):
        read_catalog_csv(spark, bad)
    with pytest.raises(ValueError, match="db_name, table_name"):
        validate_catalog(spark.createDataFrame([(1, "/w")], "line_no bigint, Table_Path string"))


def test_summary_time_bounds_follow_the_first_time_column(spark):
    df = spark.createDataFrame([("u", "d", "t", None, "2026-03-02")], "user string, db_name string, table_name string, "
                                                                       "eventTime string, evtTime string")
    row = reports.user_resource_summary(df).first()
    assert row["first_event"] is None and row["last_event"] is None
    no_time = reports.user_resource_summary(df.drop("eventTime", "evtTime"))
    assert no_time.columns == ["user", "db_name", "table_name", "access_count"]


def test_top_users_ties_break_by_user_with_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "user string")
    assert [tuple(r) for r in reports.top_users(df, 3).collect()] == [("c", 2), ("a", 1), ("b", 1)]
    with pytest.raises(ValueError):
        reports.top_users(df.withColumnRenamed("user", "who"))


def test_host_without_vcores_field_gets_null_average(spark):
    # Made-up metric documents whose schema has no v_cores field at all.
    df = spark.createDataFrame([(("h1",), (((512,),),))], "host struct<name:string>, "
                                                        "hadoop struct<application:struct<allocated:struct<mb:bigint>>>")
    row = hosts.host_allocation_averages(df).first()
    assert (row["host"], row["avg_allocated_mb"], row["avg_allocated_vcores"]) == ("h1", 512.0, None)


def test_json_days_in_nested_folders_and_malformed_line(spark, scratch):
    for day, event in [("2025/07/26", "e1"), ("2025/07/27", "e2")]:
        os.makedirs(os.path.join(scratch, day))
        with open(os.path.join(scratch, day, "part.json"), "w") as f:
            f.write(json.dumps({"event_id": event, "logged_at": "2025-07-26T10:00:00.123456Z", "tags": []}) + "\n")
    with open(os.path.join(scratch, "2025/07/27", "bad.json"), "w") as f:
        f.write("{not json\n")  # made up for the test: a malformed line
    rows = read_audit_json(spark, scratch, AUDIT_JSON_SCHEMA).collect()
    assert sorted(r["event_id"] for r in rows if r["event_id"]) == ["e1", "e2"]
    bad = [r for r in rows if r["_corrupt_record"] is not None]
    assert len(bad) == 1 and bad[0]["_corrupt_record"] == "{not json" and bad[0]["event_id"] is None
    good = [r for r in rows if r["event_id"] == "e1"][0]
    assert good["logged_at"].microsecond == 123456 and good["tags"] == []


def test_enrichment_preserves_rows_and_ignores_partitioning(spark, catalog):
    paths = list(PATHS) * 3 + [None]
    events = spark.createDataFrame([(p,) for p in paths], "resource_path string")
    one = sorted(map(tuple, enrich(events.repartition(1), catalog).collect()), key=repr)
    many = sorted(map(tuple, enrich(events.repartition(7), catalog).collect()), key=repr)
    assert one == many and len(one) == len(paths)


def test_enrichment_can_use_the_longest_segment_rule(spark, catalog):
    events = spark.createDataFrame([(p,) for p in PATHS] + [(None,)], "resource_path string")
    rows = enrich(events, catalog, match="longest_segment").collect()
    assert len(rows) == len(PATHS) + 1
    for r in rows:
        want = PATHS[r["resource_path"]][1] if r["resource_path"] is not None else None
        assert (r["db_name"], r["table_name"]) == (want if want else (None, None)), r["resource_path"]
    with pytest.raises(ValueError, match="unknown match rule"):
        enrich(events, catalog, match="longest")


def test_near_miss_names_a_scheme_on_either_side(spark, scratch):
    spark.createDataFrame(
        [(1, "hdfs://nn/a", "d", "a"), (2, "/b", "d", "b"), (3, "/C", "d", "c"), (4, "hdfs://nn/E", "d", "e")],
        "line_no long, table_path string, db_name string, table_name string",
    ).write.parquet(f"{scratch}/path_catalog.parquet")
    spark.createDataFrame([("/a/x",), ("s3://k/b/x",), ("/c/x",), ("/e/x",), ("/b/x",)], "resource_path string").write.parquet(
        f"{scratch}/access_audit.parquet")
    found = near_miss_paths(spark, str(scratch)).select("resource_path", "reason").collect()
    assert dict(map(tuple, found)) == {"/a/x": "scheme", "s3://k/b/x": "scheme", "/c/x": "case", "/e/x": "scheme and case"}
