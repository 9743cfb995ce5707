"""Publish all fifteen reports from one pass over the trips.

The trips are reduced once to additive facts per city, day and raw passenger type
(the finest grain any report needs) and written as a table, which cuts the lineage.
Every trip report is then rolled up from that compact table instead of rescanning the
trips, and each report is written as its own table in the ``reports`` namespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabwise.operators.facts import stored, trip_facts
from cabwise.plans import reports as R
from cabwise.sources.catalog import replace_table
from cabwise.sources.tables import TripTables

REPORTS_NAMESPACE = "reports"
FACT_GRAIN = ["city_id", "date", "passenger_type"]


def build_reports(t: TripTables, facts: DataFrame) -> dict[str, DataFrame]:
    """The fifteen reports over ``facts`` (trip facts at ``FACT_GRAIN`` or finer)."""
    return {
        "city_fare_summary": R.city_fare_summary(facts, t.cities),
        "monthly_trip_target_performance": R.monthly_trip_target_performance(
            facts, t.cities, t.calendar, t.trip_targets
        ),
        "repeat_trip_frequency": R.repeat_trip_frequency(t.repeat_distribution, t.cities),
        "top_bottom_cities_new_passengers": R.top_bottom_cities_new_passengers(facts, t.cities),
        "peak_revenue_month": R.peak_revenue_month(facts, t.calendar, t.cities),
        "repeat_passenger_rate": R.repeat_passenger_rate(facts, t.cities, t.calendar),
        "top_bottom_cities_trips": R.top_bottom_cities_trips(facts, t.cities),
        "city_average_fare_distance": R.city_average_fare_distance(facts, t.cities),
        "ratings_by_city_passenger_type": R.ratings_by_city_passenger_type(facts, t.cities),
        "peak_low_demand_months": R.peak_low_demand_months(facts, t.cities, t.calendar),
        "weekday_weekend_demand": R.weekday_weekend_demand(facts, t.cities, t.calendar),
        "repeat_passenger_city_contribution": R.repeat_passenger_city_contribution(t.repeat_distribution, t.cities),
        "monthly_target_scorecard": R.monthly_target_scorecard(
            facts, t.cities, t.calendar, t.trip_targets, t.new_passenger_targets, t.rating_targets
        ),
        "top_bottom_cities_repeat_rate": R.top_bottom_cities_repeat_rate(facts, t.cities),
        "top_bottom_months_repeat_rate": R.top_bottom_months_repeat_rate(facts, t.calendar),
    }


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the trip facts once, then every report as a table; returns an index of
    ``(report, table_name, rows)``."""
    t = TripTables(spark, source_dir)
    facts_name = replace_table(stored(trip_facts(t.trips, FACT_GRAIN), FACT_GRAIN), REPORTS_NAMESPACE, "trip_day_facts")
    facts = spark.table(facts_name)
    index = []
    for name, report in build_reports(t, facts).items():
        table = replace_table(report, REPORTS_NAMESPACE, name)
        index.append((name, table, spark.table(table).count()))
    return spark.createDataFrame(index, "report string, table_name string, rows bigint").orderBy("report")


def publish_reports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_reports(spark, source_dir)

