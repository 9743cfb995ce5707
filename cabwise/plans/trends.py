"""Growth of cities over time and a forecast of their daily trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.functions.exact import gap_percent_r2, sql_r2
from cabwise.operators.facts import rollup, trip_facts
from cabwise.sources.tables import TripTables

#: Days of history in the weekday means of a forecast, and in the period before that shows growth.
HISTORY_DAYS = 56


def _city_dates(cities: DataFrame, calendar: DataFrame, column: str) -> DataFrame:
    """Every city with every distinct value of a calendar column: both are small dimensions."""
    dates = calendar.agg(F.sort_array(F.collect_set(column)).alias("d")).first()["d"]
    return cities.withColumn(column, F.explode(F.lit(dates).cast("array<date>")))


def city_growth(facts: DataFrame, cities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips and revenue per city and calendar month with their growth in percent.

    Every city has a row for every month of the calendar.  Growth compares with the month
    before and the same month a year earlier; it is null without such a month or from zero.
    """
    monthly = rollup(facts.join(calendar.select("date", "start_of_month"), "date"), ["city_id", "start_of_month"])
    rows = _city_dates(cities, calendar, "start_of_month").join(monthly, ["city_id", "start_of_month"], "left").select(
        "city_id", "city_name", F.col("start_of_month").alias("month"),
        F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("fare_sum", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        (F.year("start_of_month") * 12 + F.month("start_of_month")).alias("_n"),
    )
    by_month = Window.partitionBy("city_id").orderBy("_n")
    growth = []
    for value in ("trips", "revenue"):
        for period, months in (("month", 1), ("year", 12)):
            rows = rows.withColumn(f"_{value}_{period}", F.max(value).over(by_month.rangeBetween(-months, -months)))
            growth.append(gap_percent_r2(value, f"_{value}_{period}").cast("double").alias(f"{value}_{period}_growth"))
    return rows.select("city_id", "city_name", "month", "trips", "revenue", *growth)


def city_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return city_growth(trip_facts(t.trips, ["city_id", "date"]), t.cities, t.calendar)


def _growth_sql(value: str, before: str) -> str:
    return sql_r2(f"(m.{value} - {before}.{value}) * 100", f"{before}.{value}")


CITY_GROWTH_SQL = f"""
WITH m AS (
  SELECT c.city_id, c.city_name, d.start_of_month AS month, count(t.trip_id) AS trips,
         coalesce(sum(t.fare_amount), 0)::DECIMAL(22,2) AS revenue
  FROM city_dim c CROSS JOIN date_dim d LEFT JOIN cab_trips t ON t.city_id = c.city_id AND t.date = d.date
  GROUP BY c.city_id, c.city_name, d.start_of_month)
SELECT m.city_id, m.city_name, m.month, m.trips, m.revenue,
       {_growth_sql("trips", "p")} AS trips_month_growth, {_growth_sql("trips", "y")} AS trips_year_growth,
       {_growth_sql("revenue", "p")} AS revenue_month_growth, {_growth_sql("revenue", "y")} AS revenue_year_growth
FROM m LEFT JOIN m p ON p.city_id = m.city_id AND p.month = m.month - INTERVAL 1 MONTH
       LEFT JOIN m y ON y.city_id = m.city_id AND y.month = m.month - INTERVAL 1 YEAR
"""


def demand_forecast(trips: DataFrame, cities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forecast and actual trips per city and day of the calendar's last month.

    The forecast is the city's mean for the same weekday over the last eight weeks, carried
    on by the growth of all cities together from the eight weeks before.  It uses only
    records that had arrived when the month began.  A city without history gets 0.
    """
    month: dt.date | None = calendar.agg(F.max("start_of_month")).first()[0]
    days = _city_dates(cities, calendar.where(F.col("start_of_month") == F.lit(month)), "date").select("city_id", "date")
    start = F.lit(month).cast("date")
    age = F.datediff(start, "date")  # 1 for the day before the month
    known = trips.where((F.col("ingested_at") < start.cast("timestamp_ntz")) & (F.col("date") < start) & (F.col("date") >= F.date_sub(start, 2 * HISTORY_DAYS)))
    daily = known.groupBy("city_id", "date").count()
    recent = F.when(age <= HISTORY_DAYS, F.col("count"))
    growth = daily.agg((F.sum(recent) / F.sum(F.when(age > HISTORY_DAYS, F.col("count")))).alias("growth")).scalar()
    means = daily.groupBy("city_id", F.weekday("date").alias("_weekday")).agg((F.sum(recent) / (HISTORY_DAYS / 7)).alias("_mean"))
    actual = trips.where(F.col("date") >= start).groupBy("city_id", "date").agg(F.count("*").alias("actual_trips"))
    ahead = (F.datediff("date", start) + HISTORY_DAYS / 2) / HISTORY_DAYS
    return (
        days.withColumn("_weekday", F.weekday("date"))
        .join(means, ["city_id", "_weekday"], "left")
        .join(actual, ["city_id", "date"], "left")
        .select(
            "city_id", "date",
            F.coalesce(F.col("_mean") * F.pow(F.coalesce(growth, F.lit(1.0)), ahead), F.lit(0.0)).alias("forecast_trips"),
            F.coalesce("actual_trips", F.lit(0)).alias("actual_trips"),
        )
    )


def demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return demand_forecast(t.trips, t.cities, t.calendar)
