"""Queries without an exact SQL statement, checked against brute force or bounds."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from datetime import datetime

import numpy as np
from accesslens.plans import audit_analytics
from accesslens.plans.sql import with_enriched
from tests.conftest import duck, folder


def _exact_quantile(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


def _edges_and_nodes(path):
    sql = with_enriched("""SELECT DISTINCT "user", coalesce(db_name, '') || '.' || table_name FROM enriched
                           WHERE "user" IS NOT NULL AND table_name IS NOT NULL""")
    con = duck(path)
    edges = con.sql(sql).fetchall()
    users = [r[0] for r in con.sql('SELECT DISTINCT "user" FROM access_audit WHERE "user" IS NOT NULL').fetchall()]
    tables = [r[0] for r in con.sql(with_enriched(
        "SELECT DISTINCT coalesce(db_name, '') || '.' || table_name FROM enriched WHERE table_name IS NOT NULL")).fetchall()]
    return edges, users, tables


def _basket_rows(spark, baskets):
    rows = [(user, datetime(2026, 3, 2, hour), node) for (user, hour), nodes in baskets.items() for node in nodes]
    return spark.createDataFrame(rows, "user string, hour timestamp, node string")


def _bytes_under(place):
    return sum(os.path.getsize(os.path.join(where, name)) for where, _, names in os.walk(place) for name in names)


def test_audit_dedup_keeps_an_earliest_copy(spark):
    path = folder("sf0.01")
    got = {r["event_id"]: r for r in audit_analytics.audit_dedup(spark, path).collect()}
    rows = duck(path).sql("SELECT event_id, logged_at, evtTime, \"user\", resource_path, access, result "
                          "FROM access_audit").fetchall()
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(r)
    assert set(got) == set(by_id)
    for eid, copies in by_id.items():
        first = min(c[1] for c in copies)
        g = got[eid]
        assert g["copies"] == len(copies)
        candidates = [c[2:] for c in copies if c[1] == first]
        assert (g["evtTime"], g["user"], g["resource_path"], g["access"], g["result"]) in candidates
