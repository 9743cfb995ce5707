"""Additive trip measures: the compact base every trip report is rolled up from.

Trips are reduced to counts and exact sums at the finest grain a report needs
(for example city and day) before any dimension join, so the partial aggregate
collapses each task's rows map-side and only a few thousand rows per task cross the
shuffle, whatever the trip volume or the skew between cities.  Because every measure
is a count or a sum, a coarser grain is a plain re-aggregation (``rollup``), and a
stored fact table can stand in for the raw trips.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ("trips", "new_trips", "repeated_trips")
SUMMED = (
    ("fare_sum", "fare_count", "fare_amount"),
    ("distance_sum", "distance_count", "distance_travelled_km"),
    ("passenger_rating_sum", "passenger_rating_count", "passenger_rating"),
    ("driver_rating_sum", "driver_rating_count", "driver_rating"),
)
MEASURES = COUNTS + tuple(name for total, count, _ in SUMMED for name in (total, count))

# Stored types of the measures in a fact table.
MEASURE_TYPES = {
    "trips": "bigint",
    "new_trips": "bigint",
    "repeated_trips": "bigint",
    "fare_sum": "decimal(22,2)",
    "fare_count": "bigint",
    "distance_sum": "decimal(22,2)",
    "distance_count": "bigint",
    "passenger_rating_sum": "bigint",
    "passenger_rating_count": "bigint",
    "driver_rating_sum": "bigint",
    "driver_rating_count": "bigint",
}

Key = str | Column


def trip_measures() -> list[Column]:
    """The aggregate expressions over raw trip rows, one per measure."""
    exprs = [
        F.count("trip_id").alias("trips"),
        F.count_if(F.col("passenger_type") == "new").alias("new_trips"),
        F.count_if(F.col("passenger_type") == "repeated").alias("repeated_trips"),
    ]
    for total, count, source in SUMMED:
        if source.endswith("rating"):
            summed = F.sum(F.col(source).cast("bigint"))
        else:
            summed = cents_to_amount(F.sum(amount_to_cents(F.col(source))))
        exprs += [summed.alias(total), F.count(source).alias(count)]
    return exprs


def amount_to_cents(amount: Column) -> Column:
    """A ``decimal(12,2)`` amount as whole cents in a ``bigint``.

    Summing 64-bit integers runs in Spark's fast aggregation path, where a sum of
    ``decimal(12,2)`` values needs a ``decimal(22,2)`` buffer and arbitrary-precision
    arithmetic per row (more than twice as slow).  Exact, and ANSI mode raises on an
    overflow instead of wrapping; a group would need over 9 * 10**16 in amounts.
    """
    return (amount * F.lit(Decimal(100))).cast("bigint")


def cents_to_amount(cents: Column) -> Column:
    """Whole cents back to an exact two-place ``decimal(22,2)`` amount."""
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(22,2)")


def trip_facts(trips: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Aggregate raw trip rows to ``keys`` with every additive measure."""
    return trips.groupBy(*keys).agg(*trip_measures())


def rollup(facts: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Re-aggregate a fact table to a coarser grain; sums of sums stay exact."""
    present = [m for m in MEASURES if m in facts.columns]
    return facts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in present])


def stored(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select ``keys`` and the measures with their stored types, in a fixed order."""
    return facts.select(*keys, *[F.col(m).cast(MEASURE_TYPES[m]).alias(m) for m in MEASURES])


def month_of(date: Key = "date") -> Column:
    """The first day of the month of ``date``."""
    col = F.col(date) if isinstance(date, str) else date
    return F.trunc(col, "month")
