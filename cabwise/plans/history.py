"""Trips as they stood at any moment: version history and what changed after month close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.functions.text import normalised_code
from cabwise.operators.curation import TRIP_COLUMNS, current_versions
from cabwise.operators.facts import amount_to_cents, cents_to_amount, month_of
from cabwise.sources.catalog import replace_table
from cabwise.sources.tables import TripTables

VERSION_VALUES = [c for c in TRIP_COLUMNS if c != "ingested_at"]


def trip_version_history(trips: DataFrame, columns: Sequence[str] = tuple(TRIP_COLUMNS)) -> DataFrame:
    """Every recorded version of every trip with the period in which it was the latest.

    A version is valid from its own ``ingested_at`` until that of the trip's next one; the
    last one is current.  Of exact repeats all but one are followed at once by a copy, so
    they drop without a shuffle of their own.  ``columns`` (with trip_id and ingested_at)
    are all that crosses the network.
    """
    following = F.lead("ingested_at").over(Window.partitionBy("trip_id").orderBy("ingested_at"))
    versions = trips.select(*columns).withColumn("valid_to", following).where("valid_to is null or valid_to > ingested_at")
    values = [c for c in columns if c != "ingested_at"]
    return versions.select(*values, F.col("ingested_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def trip_version_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the version history as table ``trips.trip_version_history`` and return it."""
    history = trip_version_history(TripTables(spark, source_dir).trips)
    return spark.table(replace_table(history, "trips", "trip_version_history"))


_HISTORY_SQL = """
SELECT * EXCLUDE (ingested_at), ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY trip_id ORDER BY ingested_at) AS valid_to
FROM (SELECT DISTINCT * FROM cab_trips)"""

TRIP_VERSION_HISTORY_SQL = f"""
SELECT {", ".join(VERSION_VALUES)}, valid_from, valid_to, valid_to IS NULL AS is_current FROM ({_HISTORY_SQL})
"""


def month_close_restatement(trips: DataFrame) -> DataFrame:
    """Trips and revenue per city and month at the month's close and now.

    A month closes when the next one begins.  Each version of a trip knows from its
    validity period whether it was the trip's record at the close of its own month and
    whether it is now, so one aggregate over the history gives both sides.
    """
    close = F.add_months("month", 1).cast("timestamp_ntz")
    versions = (
        trip_version_history(trips, ["trip_id", "city_id", "date", "fare_amount", "ingested_at"])
        .where("date is not null")
        .select(normalised_code("city_id").alias("city_id"), month_of("date").alias("month"), "fare_amount", "valid_from", "valid_to", "is_current")
        .withColumn("at_close", (F.col("valid_from") < close) & (F.col("is_current") | (F.col("valid_to") >= close)))
        .where("at_close or is_current")
    )
    cents = amount_to_cents(F.col("fare_amount"))

    def revenue(flag: str):
        return cents_to_amount(F.coalesce(F.sum(F.when(F.col(flag), cents)), F.lit(0)))

    sums = versions.groupBy("city_id", "month").agg(
        F.count_if("at_close").alias("trips_at_close"),
        F.count_if("is_current").alias("trips_now"),
        revenue("at_close").alias("revenue_at_close"),
        revenue("is_current").alias("revenue_now"),
    )
    return sums.withColumn("revenue_change", (F.col("revenue_now") - F.col("revenue_at_close")).cast("decimal(22,2)"))


def month_close_restatement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_close_restatement(TripTables(spark, source_dir).trips)


MONTH_CLOSE_RESTATEMENT_SQL = """
WITH r AS (SELECT DISTINCT trip_id, upper(trim(city_id)) AS city_id, date, fare_amount, ingested_at,
                  date_trunc('month', date)::DATE AS month FROM cab_trips),
closes AS (SELECT DISTINCT month, month + INTERVAL 1 MONTH AS closed FROM r),
then_ AS (
  SELECT m.month AS closing, r.* FROM closes m JOIN r ON r.ingested_at < m.closed
  QUALIFY row_number() OVER (PARTITION BY m.month, r.trip_id ORDER BY r.ingested_at DESC) = 1),
now_ AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) = 1),
b AS (
  SELECT city_id, month, 1 AS was, 0 AS is_, fare_amount AS then_fare, NULL AS now_fare FROM then_ WHERE closing = month
  UNION ALL SELECT city_id, month, 0, 1, NULL, fare_amount FROM now_)
SELECT city_id, month, sum(was)::BIGINT AS trips_at_close, sum(is_)::BIGINT AS trips_now,
       coalesce(sum(then_fare), 0)::DECIMAL(22,2) AS revenue_at_close, coalesce(sum(now_fare), 0)::DECIMAL(22,2) AS revenue_now,
       (coalesce(sum(now_fare), 0) - coalesce(sum(then_fare), 0))::DECIMAL(22,2) AS revenue_change
FROM b GROUP BY city_id, month
"""


def fare_outliers(records: DataFrame, times: int = 10) -> DataFrame:
    """Trips whose current fare is more than ``times`` the exact median fare of their city.

    Fares are counted per city and amount first, so the median is read off running
    counts over distinct amounts and no task holds the fares of a whole city.
    """
    latest = current_versions(records).withColumn("city_id", normalised_code("city_id"))
    amounts = latest.where("fare_amount is not null").groupBy(F.col("city_id").alias("_city"), "fare_amount").count()
    by_city = Window.partitionBy("_city")
    running = amounts.select(
        "_city", "fare_amount",
        (2 * F.sum("count").over(by_city.orderBy("fare_amount"))).alias("upto"), F.sum("count").over(by_city).alias("total"),
    )
    # the two middle fares, which are one and the same for an odd number
    middle = running.groupBy("_city").agg(
        (F.min(F.when(F.col("upto") >= F.col("total"), F.col("fare_amount"))) + F.min(F.when(F.col("upto") > F.col("total"), F.col("fare_amount")))).alias("_twice")
    )
    return (
        latest.join(middle, F.col("city_id").eqNullSafe(F.col("_city")))
        .where(F.col("fare_amount") * 2 > F.col("_twice") * times)
        .select("trip_id", "city_id", "date", "distance_travelled_km", "fare_amount", (F.col("_twice").cast("double") / 2).alias("city_median_fare"))
    )


def fare_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fare_outliers(TripTables(spark, source_dir).trips)


FARE_OUTLIERS_SQL = """
WITH l AS (
  SELECT DISTINCT trip_id, upper(trim(city_id)) AS city_id, date, distance_travelled_km, fare_amount FROM cab_trips
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY trip_id)),
m AS (SELECT city_id, quantile_cont(fare_amount::DOUBLE, 0.5) AS city_median_fare FROM l GROUP BY city_id)
SELECT trip_id, l.city_id, date, distance_travelled_km, fare_amount, city_median_fare
FROM l JOIN m ON l.city_id = m.city_id WHERE round(fare_amount * 200) > round(city_median_fare * 2000)
"""
