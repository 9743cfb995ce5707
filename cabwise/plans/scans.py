"""Full typed scans of each table, as the previews analysts run before the reports.

Each returns every row and column as stored, read with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabwise.sources.tables import read_table


def scan_cities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "city_dim")


def scan_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "date_dim")


def scan_repeat_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "repeat_trip_dist")


def scan_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "cab_trips")


def scan_rating_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "target_passenger_rating")


def scan_new_passenger_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "target_new_passengers_monthly")


def scan_trip_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "target_trips_monthly")


SCAN_CITIES_SQL = "SELECT * FROM city_dim"
SCAN_CALENDAR_SQL = "SELECT * FROM date_dim"
SCAN_REPEAT_DISTRIBUTION_SQL = "SELECT * FROM repeat_trip_dist"
SCAN_TRIPS_SQL = "SELECT * FROM cab_trips"
SCAN_RATING_TARGETS_SQL = "SELECT * FROM target_passenger_rating"
SCAN_NEW_PASSENGER_TARGETS_SQL = "SELECT * FROM target_new_passengers_monthly"
SCAN_TRIP_TARGETS_SQL = "SELECT * FROM target_trips_monthly"
