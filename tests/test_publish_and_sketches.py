"""Publishing every report from one fact pass, and the approximate audits, checked by
brute force.  The trip rows built here are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from cabwise.plans import audits
from tests import builders as B


def _fare_rows():
    # A hot city with most rows, a city whose fares are all null, repeated fares and a
    # few outliers.
    rows = [{"city_id": "HOT1", "fare_amount": f"{(i % 97) + 1}.25"} for i in range(3000)]
    rows += [{"city_id": "HOT1", "fare_amount": "4000.00"} for _ in range(10)]
    rows += [{"city_id": "NUL1", "fare_amount": None} for _ in range(5)]
    rows += [{"city_id": "TNY1", "fare_amount": "7.00"}, {"city_id": "TNY1", "fare_amount": "9.00"}]
    return rows


def test_fare_quantiles_are_actual_fares_near_their_rank(spark: SparkSession):
    rows = _fare_rows()
    got = {r["city_id"]: r for r in audits.approx_fare_quantiles(B.trips(spark, rows)).collect()}
    assert set(got) == {"HOT1", "TNY1"}
    for city, r in got.items():
        fares = sorted(float(Decimal(x["fare_amount"])) for x in rows if x["city_id"] == city)
        assert r["fare_count"] == len(fares)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert value in fares
            ranks = [i for i, f in enumerate(fares, 1) if f == value]
            assert min(abs(k - q * len(fares)) for k in ranks) <= max(1.0, 0.001 * len(fares)) + 1


def test_distinct_trip_estimates_stay_close_and_never_exceed_records(spark: SparkSession):
    # 2,000 trips in one month, each sent once or three times; a second city with one trip.
    rows = []
    for i in range(2000):
        rows += [{"trip_id": f"TRP{i:012d}", "city_id": "HOT1"}] * (3 if i % 7 == 0 else 1)
    rows.append({"trip_id": "TRP999999999999", "city_id": "ONE1"})
    got = {r["city_id"]: r for r in audits.approx_distinct_trips(B.trips(spark, rows)).collect()}
    assert got["HOT1"]["records"] == sum(1 for r in rows if r["city_id"] == "HOT1")
    assert abs(got["HOT1"]["approx_trips"] - 2000) <= 0.05 * 2000
    assert got["HOT1"]["approx_trips"] <= got["HOT1"]["records"]
    assert (got["ONE1"]["records"], got["ONE1"]["approx_trips"]) == (1, 1)
