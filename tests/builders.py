"""Small hand-built tables for edge-case tests (made up for the tests, not real data)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cabwise import schemas


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def trips(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Trip rows from dicts; unspecified columns get plain defaults."""
    defaults = {
        "date": "2024-01-10",
        "city_id": "AA01",
        "passenger_type": "new",
        "distance_travelled_km": "1.00",
        "fare_amount": "10.00",
        "passenger_rating": 8,
        "driver_rating": 8,
        "ingested_at": "2024-01-10 12:00:00",
    }
    out = []
    for i, r in enumerate(rows):
        v = {**defaults, "trip_id": f"T{i:04d}", **r}
        out.append(
            (
                v["trip_id"],
                day(v["date"]) if v["date"] else None,
                v["city_id"],
                v["passenger_type"],
                Decimal(v["distance_travelled_km"]) if v["distance_travelled_km"] is not None else None,
                Decimal(v["fare_amount"]) if v["fare_amount"] is not None else None,
                v["passenger_rating"],
                v["driver_rating"],
                dt.datetime.fromisoformat(v["ingested_at"]),
            )
        )
    return spark.createDataFrame(out, schemas.TRIPS)


def cities(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(pairs, schemas.CITIES)


def calendar(spark: SparkSession, first: str, last: str) -> DataFrame:
    start, end = day(first), day(last)
    rows = []
    d = start
    while d <= end:
        rows.append((d, d.replace(day=1), d.strftime("%B"), "Weekend" if d.weekday() >= 5 else "Weekday"))
        d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, schemas.CALENDAR)


def monthly(spark: SparkSession, schema, rows: list[tuple[str, str, int | None]]) -> DataFrame:
    return spark.createDataFrame([(day(m), c, v) for m, c, v in rows], schema)


def rating_targets(spark: SparkSession, rows: list[tuple[str, str | None]]) -> DataFrame:
    return spark.createDataFrame(
        [(c, Decimal(v) if v is not None else None) for c, v in rows], schemas.RATING_TARGETS
    )
