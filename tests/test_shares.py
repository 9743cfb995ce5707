"""Totals and shares over grouped rows, checked against sums computed in plain Python.

The rows are made up for the tests and include null keys, null values, repeated keys and
an empty frame.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from cabwise.operators.shares import grand_total, with_group_totals, with_share_of_total

ROWS = [
    ("AA01", 3, 1),
    ("AA01", 5, None),
    ("BB01", 7, 7),
    (None, 2, 2),
    (None, None, 4),
    ("CC01", None, None),
]
SCHEMA = "city_id string, trips bigint, repeated bigint"


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


def test_group_totals_follow_keys_with_nulls_as_one_group(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = with_group_totals(df, ["city_id"], {"trips": "city_trips", "repeated": "city_repeated"}).collect()
    groups = defaultdict(list)
    for r in ROWS:
        groups[r[0]].append(r)
    for row in got:
        members = groups[row["city_id"]]
        assert row["city_trips"] == _sum(m[1] for m in members)
        assert row["city_repeated"] == _sum(m[2] for m in members)
    assert sorted(map(tuple, (r[:3] for r in got)), key=repr) == sorted(ROWS, key=repr)


def test_group_totals_without_keys_span_every_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = with_group_totals(df, [], {"trips": "all_trips"}).select("all_trips").distinct().collect()
    assert [r["all_trips"] for r in got] == [_sum(r[1] for r in ROWS)]


def test_group_totals_of_an_empty_frame_are_empty(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert with_group_totals(df, ["city_id"], {"trips": "t"}).count() == 0


def test_share_of_total_matches_exact_percentages(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).where(F.col("trips").isNotNull())
    total = grand_total(df, "trips")
    shared = with_share_of_total(df, "trips", total, "share")
    plan = shared._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    got = {(r["city_id"], r["trips"]): r["share"] for r in shared.collect()}
    whole = sum(r[1] for r in ROWS if r[1] is not None)
    for (city, trips), share in got.items():
        exact = trips * 100 / whole
        assert abs(float(share) - exact) <= 0.005 + 1e-12, (city, trips, share)
