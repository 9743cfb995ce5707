"""Typed reads of the Parquet tables: one folder holds one ``<table>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabwise import schemas


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir`` with its declared schema (never inferred)."""
    spec = schemas.SPECS[name]
    return spark.read.schema(spec.schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class TripTables:
    """The trip fact with its dimensions and targets, read lazily from one folder."""

    spark: SparkSession
    source_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def trips(self) -> DataFrame:
        return self._read("cab_trips")

    @property
    def cities(self) -> DataFrame:
        return self._read("city_dim")

    @property
    def calendar(self) -> DataFrame:
        return self._read("date_dim")

    @property
    def trip_targets(self) -> DataFrame:
        return self._read("target_trips_monthly")

    @property
    def new_passenger_targets(self) -> DataFrame:
        return self._read("target_new_passengers_monthly")

    @property
    def rating_targets(self) -> DataFrame:
        return self._read("target_passenger_rating")

    @property
    def passenger_summary(self) -> DataFrame:
        return self._read("passenger_summary")

    @property
    def repeat_distribution(self) -> DataFrame:
        return self._read("repeat_trip_dist")

    @property
    def raw_target_files(self) -> DataFrame:
        return self._read("raw_target_files")
