"""Declared schemas and keys of the trip, dimension and target tables.

Every table is read with its declared ``StructType``; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("passenger_type", T.StringType()),
        T.StructField("distance_travelled_km", T.DecimalType(12, 2)),
        T.StructField("fare_amount", T.DecimalType(12, 2)),
        T.StructField("passenger_rating", T.IntegerType()),
        T.StructField("driver_rating", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("city_id", T.StringType()),
        T.StructField("city_name", T.StringType()),
    ]
)

CALENDAR = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("start_of_month", T.DateType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_type", T.StringType()),
    ]
)

TRIP_TARGETS = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("total_target_trips", T.IntegerType()),
    ]
)

NEW_PASSENGER_TARGETS = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("target_new_passengers", T.IntegerType()),
    ]
)

RATING_TARGETS = T.StructType(
    [
        T.StructField("city_id", T.StringType()),
        T.StructField("target_avg_passenger_rating", T.DecimalType(3, 2)),
    ]
)

PASSENGER_SUMMARY = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("new_passengers", T.IntegerType()),
        T.StructField("repeat_passengers", T.IntegerType()),
        T.StructField("total_passengers", T.IntegerType()),
    ]
)

REPEAT_DISTRIBUTION = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("trip_count", T.StringType()),
        T.StructField("repeat_passenger_count", T.IntegerType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A table as declared: storage name, schema, key and constraints."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_lengths: tuple[tuple[str, int], ...] = ()


TRIPS_SPEC = TableSpec("cab_trips", TRIPS, ("trip_id",), ("trip_id", "date", "city_id", "ingested_at"))
CITIES_SPEC = TableSpec("city_dim", CITIES, ("city_id",), ("city_id", "city_name"), (("city_id", 5),))
CALENDAR_SPEC = TableSpec("date_dim", CALENDAR, ("date",), ("date", "start_of_month", "month_name", "day_type"))
TRIP_TARGETS_SPEC = TableSpec(
    "target_trips_monthly", TRIP_TARGETS, ("month", "city_id"), ("month", "city_id"), (("city_id", 5),)
)
NEW_PASSENGER_TARGETS_SPEC = TableSpec(
    "target_new_passengers_monthly",
    NEW_PASSENGER_TARGETS,
    ("month", "city_id"),
    ("month", "city_id"),
    (("city_id", 5),),
)
RATING_TARGETS_SPEC = TableSpec(
    "target_passenger_rating", RATING_TARGETS, ("city_id",), ("city_id",), (("city_id", 5),)
)
PASSENGER_SUMMARY_SPEC = TableSpec("passenger_summary", PASSENGER_SUMMARY, ("month", "city_id"), ("month", "city_id"))
REPEAT_DISTRIBUTION_SPEC = TableSpec(
    "repeat_trip_dist", REPEAT_DISTRIBUTION, ("month", "city_id", "trip_count"), ("month", "city_id", "trip_count")
)
RAW_LINES_SPEC = TableSpec("raw_target_files", RAW_LINES, ("file_name", "line_no"), ("file_name", "line_no", "line"))

SPECS = {
    spec.name: spec
    for spec in (
        TRIPS_SPEC,
        CITIES_SPEC,
        CALENDAR_SPEC,
        TRIP_TARGETS_SPEC,
        NEW_PASSENGER_TARGETS_SPEC,
        RATING_TARGETS_SPEC,
        PASSENGER_SUMMARY_SPEC,
        REPEAT_DISTRIBUTION_SPEC,
        RAW_LINES_SPEC,
    )
}

# Names the three target tables carry in the planning database and its exports.
DUMP_TABLE_NAMES = {
    "target_trips_monthly": "monthly_target_trips",
    "target_new_passengers_monthly": "monthly_target_new_passengers",
    "target_passenger_rating": "city_target_passenger_rating",
}
