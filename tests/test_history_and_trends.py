"""Version history, month close, fare outliers, growth and forecast on hand-built trips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cabwise.plans import history, trends
from cabwise.sources.tables import TripTables
from tests import builders as b


def test_versions_follow_each_other_without_gaps(spark):
    late = {"trip_id": "A", "fare_amount": "12.00", "ingested_at": "2024-02-03 00:00:00"}
    trips = b.trips(spark, [late, {"trip_id": "A"}, {"trip_id": "A"}, late, {"trip_id": "B", "city_id": " aa01"}])
    rows = history.trip_version_history(trips).orderBy("trip_id", "valid_from").collect()
    first, second = dt.datetime(2024, 1, 10, 12), dt.datetime(2024, 2, 3)
    assert [(r.trip_id, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        ("A", first, second, False), ("A", second, None, True), ("B", first, None, True),
    ]
    assert rows[2].city_id == " aa01"


def test_restatement_counts_what_moved_after_close(spark):
    trips = b.trips(spark, [
        {"trip_id": "corrected"}, {"trip_id": "corrected", "fare_amount": "15.00", "ingested_at": "2024-02-01 00:00:00"},
        {"trip_id": "late", "fare_amount": None, "ingested_at": "2024-03-01 00:00:00"},
        {"trip_id": "moved"}, {"trip_id": "moved", "date": "2024-02-02", "ingested_at": "2024-02-02 00:00:00"},
    ])
    rows = {r.month.month: tuple(r)[2:] for r in history.month_close_restatement(trips).collect()}
    assert rows == {1: (2, 2, Decimal("20.00"), Decimal("15.00"), Decimal("-5.00")), 2: (1, 1, Decimal("10.00"), Decimal("10.00"), Decimal("0.00"))}


def test_fare_of_exactly_ten_times_the_median_is_no_outlier(spark):
    fares = ["10.00", "10.01", "9.00", "100.05", "100.06", None]
    rows = history.fare_outliers(b.trips(spark, [{"fare_amount": f} for f in fares] + [{"fare_amount": "1.00"}])).collect()
    # middle fares of 1.00, 9.00, 10.00, 10.01, 100.05 and 100.06 are 10.00 and 10.01
    assert [(r.fare_amount, r.city_median_fare) for r in rows] == [(Decimal("100.06"), 10.005)]


def test_growth_from_zero_or_without_earlier_month_is_null(spark):
    trips = b.trips(spark, [{"date": "2024-02-01"}, {"date": "2024-03-01"}, {"date": "2024-03-02"}, {"date": "2024-03-03"}])
    facts = trends.trip_facts(trips, ["city_id", "date"])
    rows = trends.city_growth(facts, b.cities(spark, [("AA01", "Aa"), ("BB01", "Bb")]), b.calendar(spark, "2024-01-01", "2024-03-31")).orderBy("city_id", "month").collect()
    assert [(r.trips, r.trips_month_growth, r.trips_year_growth) for r in rows] == [(0, None, None), (1, None, None), (3, 200.0, None)] + [(0, None, None)] * 3


def test_forecast_beats_the_week_before_and_ignores_later_records(spark, data_root):
    t = TripTables(spark, f"{data_root}/sf0.01")
    rows = trends.demand_forecast(t.trips, t.cities, t.calendar).collect()
    month = min(r.date for r in rows)
    early = t.trips.where(F.col("ingested_at") < F.lit(dt.datetime(month.year, month.month, 1)))
    again = {(r.city_id, r.date): r.forecast_trips for r in trends.demand_forecast(early, t.cities, t.calendar).collect()}
    assert again == {(r.city_id, r.date): r.forecast_trips for r in rows}
    week = early.where(F.datediff(F.lit(month), "date").between(1, 7)).groupBy("city_id", F.weekday("date").alias("day")).count().collect()
    plain = {(r.city_id, r.day): r["count"] for r in week}
    error = sum((r.forecast_trips - r.actual_trips) ** 2 for r in rows)
    assert error <= 0.75 * sum((plain.get((r.city_id, r.date.weekday()), 0) - r.actual_trips) ** 2 for r in rows)
