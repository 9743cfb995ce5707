"""Curation of trip records: normalised codes, one current version per trip, validity.

The current version of a trip is the record with the latest ``ingested_at``, picked
by a top-1 per trip that Spark limits inside each task before the shuffle: copies of
one trip collapse map-side however many there are, and ties resolve to the same
record on every run, so a recomputed task after a lost executor yields identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.text import normalised_code, normalised_type
from cabwise.schemas import TRIPS

TRIP_COLUMNS = [f.name for f in TRIPS.fields]
VALID_TYPES = ("new", "repeated")


def normalise(trips: DataFrame) -> DataFrame:
    """City codes trimmed and upper-cased; passenger types trimmed and lower-cased."""
    return trips.withColumn("city_id", normalised_code("city_id")).withColumn(
        "passenger_type", normalised_type("passenger_type")
    )


def current_versions(records: DataFrame, *more: str) -> DataFrame:
    """One row per non-null ``trip_id``: its record with the latest ``ingested_at``.

    Columns named in ``more`` are kept besides those of a trip.

    Ties on ``ingested_at`` are broken by every other column, so the same record wins
    on every run.  Spark plans ``row_number() == 1`` as a group limit applied inside
    each task before the shuffle and again after it, so however many copies one trip
    has, each task sends at most one row of it across the network.
    """
    others = [c for c in TRIP_COLUMNS if c not in ("trip_id", "ingested_at")]
    order = [F.col(c).desc_nulls_last() for c in ["ingested_at", *others]]
    ranked = records.where(F.col("trip_id").isNotNull()).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("trip_id").orderBy(*order))
    )
    return ranked.where(F.col("_rank") == 1).select(*TRIP_COLUMNS, *more)


def rejection_reason(cities: DataFrame, calendar: DataFrame, records: DataFrame) -> DataFrame:
    """``records``, all columns kept, with ``reason``: the first rule the record fails, null when valid.

    The dimensions are joined as small lookup sides (Spark broadcasts them when their
    size allows, and shuffles otherwise).
    """
    known_cities = cities.select("city_id").distinct().withColumn("_known_city", F.lit(True))
    known_days = calendar.select("date").distinct().withColumn("_known_day", F.lit(True))
    flagged = records.join(known_cities, "city_id", "left").join(known_days, "date", "left")
    reason: Column = (
        F.when(F.col("trip_id").isNull(), F.lit("trip_id_null"))
        .when(F.col("_known_city").isNull(), F.lit("city_unknown"))
        .when(F.col("_known_day").isNull(), F.lit("date_outside_calendar"))
        .when(~F.coalesce(F.col("passenger_type").isin(*VALID_TYPES), F.lit(False)), F.lit("passenger_type_invalid"))
    )
    return flagged.select(*records.columns, reason.alias("reason"))


def null_id_records(trips: DataFrame) -> DataFrame:
    """Distinct raw records without a trip id, normalised; they can never be curated."""
    return normalise(trips.where(F.col("trip_id").isNull()).distinct())


def curate(trips: DataFrame, cities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every current version and every distinct id-less record, each with its ``reason``
    (null for a valid current version)."""
    current = current_versions(normalise(trips))
    return rejection_reason(cities, calendar, current.unionByName(null_id_records(trips)))


def curated_trips(classified: DataFrame) -> DataFrame:
    """The valid current versions: the clean trip table."""
    return classified.where(F.col("reason").isNull()).select(*TRIP_COLUMNS)


def quarantined_trips(classified: DataFrame) -> DataFrame:
    """The rejected records with their first failing rule."""
    return classified.where(F.col("reason").isNotNull()).select(*TRIP_COLUMNS, "reason")
