"""Loads of trip records by the month in which they arrived: what changed, what came twice, what is still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.operators.curation import TRIP_COLUMNS
from cabwise.operators.facts import amount_to_cents, cents_to_amount, month_of
from cabwise.plans.history import trip_version_history
from cabwise.sources.tables import TripTables

#: Columns whose values are watched for drift.
WATCHED = ("city_id", "passenger_type", "distance_travelled_km", "fare_amount", "passenger_rating", "driver_rating")


def load_drift(trips: DataFrame) -> DataFrame:
    """How far the values of each month's load differ from all loads before it, column by column.

    The measure is the largest gap between the two cumulative shares (Kolmogorov-Smirnov).
    Records are counted per load and value in one scan before anything is compared. Null is
    the lowest value; text goes by code point.
    """
    text = [F.col(c).cast("string") if c in ("city_id", "passenger_type") else F.lit(None).cast("string") for c in WATCHED]
    number = [F.lit(None).cast("decimal(12,2)") if c in ("city_id", "passenger_type") else F.col(c).cast("decimal(12,2)") for c in WATCHED]
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), n.alias("number"), t.alias("text")) for c, n, t in zip(WATCHED, number, text))))
    counts = trips.select(month_of("ingested_at").alias("load"), values.alias("v")).groupBy("load", "v.column_name", "v.number", "v.text").count()
    loads = F.map_from_entries(F.collect_list(F.struct("load", "count")))  # one entry per month
    cells = counts.groupBy("column_name", "number", "text").agg(loads.alias("loads"))
    months = [r[0] for r in trips.select(month_of("ingested_at").alias("load")).distinct().orderBy("load").collect()]
    compared = cells.select(
        "column_name", "number", "text", F.explode(F.lit(months[1:]).cast("array<date>")).alias("load_month"), "loads"
    ).select(
        "column_name", "number", "text", "load_month", F.coalesce(F.try_element_at("loads", F.col("load_month")), F.lit(0)).alias("own"),
        F.aggregate(F.map_entries("loads"), F.lit(0).cast("long"), lambda n, x: n + F.when(x["key"] < F.col("load_month"), x["value"]).otherwise(0)).alias("earlier"),
    ).where("own > 0 or earlier > 0")
    column = Window.partitionBy("load_month", "column_name")
    upto = column.orderBy(F.col("number").asc_nulls_first(), F.col("text").asc_nulls_first())
    shares = compared.select(
        "load_month", "column_name", F.sum("own").over(column).alias("rows"), F.sum("earlier").over(column).alias("earlier_rows"),
        F.sum("own").over(upto).alias("own"), F.sum("earlier").over(upto).alias("earlier"),
    )
    gap = F.abs(F.col("own") / F.col("rows") - F.col("earlier") / F.col("earlier_rows"))
    drift = shares.groupBy("load_month", "column_name", "rows", "earlier_rows").agg(F.max(gap).alias("drift"))
    return drift.withColumn("drifted", F.col("drift") > 1.95 * F.sqrt(1 / F.col("rows") + 1 / F.col("earlier_rows")))


def load_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_drift(TripTables(spark, source_dir).trips)


def _drift_sql(column: str) -> str:
    return f"""
SELECT load_month, '{column}' AS column_name, rows, earlier_rows, max(abs(own / rows - earlier / earlier_rows)) AS drift FROM (
  SELECT load_month, sum(own) OVER l AS rows, sum(earlier) OVER l AS earlier_rows,
         sum(own) OVER (l ORDER BY v NULLS FIRST)::DOUBLE AS own, sum(earlier) OVER (l ORDER BY v NULLS FIRST)::DOUBLE AS earlier
  FROM (SELECT m.load AS load_month, t.v, count(*) FILTER (WHERE t.load = m.load) AS own, count(*) FILTER (WHERE t.load < m.load) AS earlier
        FROM (SELECT DISTINCT load FROM r) m JOIN (SELECT load, {column} AS v FROM r) t ON t.load <= m.load GROUP BY ALL)
  WINDOW l AS (PARTITION BY load_month))
WHERE earlier_rows > 0 GROUP BY ALL"""


LOAD_DRIFT_SQL = f"""
WITH r AS (SELECT date_trunc('month', ingested_at)::DATE AS load, * FROM cab_trips),
d AS ({" UNION ALL ".join(map(_drift_sql, WATCHED))})
SELECT load_month, column_name, rows::BIGINT AS rows, earlier_rows::BIGINT AS earlier_rows, drift, drift > 1.95 * sqrt(1 / rows + 1 / earlier_rows) AS drifted FROM d
"""


def trips_seen_twice(trips: DataFrame) -> DataFrame:
    """Trips that two load months share, and how many of them the later one changed.

    Per trip and load only the latest record counts; trips of a single load go before
    loads are paired, and a trip has at most one row for each month.
    """
    values = F.struct(*[c for c in TRIP_COLUMNS if c not in ("trip_id", "ingested_at")])
    latest = trips.groupBy("trip_id", month_of("ingested_at").alias("load")).agg(F.max_by(values, "ingested_at").alias("record"))
    shared = latest.groupBy("trip_id").agg(F.sort_array(F.collect_list(F.struct("load", "record"))).alias("loads")).where(F.size("loads") > 1)
    pairs = F.expr("flatten(transform(loads, (b, i) -> transform(slice(loads, 1, i), a -> struct(a.load as earlier_load, b.load as later_load, not (a.record <=> b.record) as changed))))")
    return shared.select(F.explode(pairs).alias("p")).groupBy("p.earlier_load", "p.later_load").agg(
        F.count("*").alias("shared_trips"), F.count_if("p.changed").alias("changed_trips")
    )


def trips_seen_twice_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trips_seen_twice(TripTables(spark, source_dir).trips)


_OTHERS = [c for c in TRIP_COLUMNS if c not in ("trip_id", "ingested_at")]

TRIPS_SEEN_TWICE_SQL = f"""
WITH l AS (SELECT DISTINCT *, date_trunc('month', ingested_at)::DATE AS load FROM cab_trips
           QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY trip_id, date_trunc('month', ingested_at)))
SELECT a.load AS earlier_load, b.load AS later_load, count(*) AS shared_trips,
       count(*) FILTER (WHERE {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _OTHERS)}) AS changed_trips
FROM l a JOIN l b ON a.trip_id = b.trip_id AND a.load < b.load GROUP BY ALL
"""


#: Months after its end in which a month's records may still arrive or change.
SETTLED = 6
#: Months before each date whose final values are estimated.
RECENT = 3


def late_trip_nowcast(trips: DataFrame, cities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Final trips and revenue of recent months, estimated at the start of every month from what had arrived.

    How much a month still grows with age comes from all cities' earlier months, each age
    from those that had reached the next one by then. Every version of a trip is counted in
    the states of its month that it belongs to, so one aggregate gives the whole table of
    months by age; estimates are then small joins over that.
    """
    history = trip_version_history(trips, ["trip_id", "city_id", "date", "fare_amount", "ingested_at"])
    versions = history.join(cities.select("city_id"), "city_id").withColumn("month", month_of("date"))
    cents = amount_to_cents(F.col("fare_amount"))
    sums = [F.count_if("is_current").alias("final_trips"), F.sum(F.when(F.col("is_current"), cents)).alias("final_cents")]
    for age in range(1, SETTLED + 1):
        then = F.add_months("month", age).cast("timestamp_ntz")
        known = (F.col("valid_from") < then) & (F.col("is_current") | (F.col("valid_to") >= then))
        sums += [F.count_if(known).alias(f"trips_{age}"), F.sum(F.when(known, cents)).alias(f"cents_{age}")]
    months = calendar.select(F.col("start_of_month").alias("month")).distinct()
    states = versions.groupBy("city_id", "month").agg(*sums).join(months, "month")

    # growth from one age to the next, over all months that had reached it at a date
    totals = states.groupBy("month").agg(*(F.sum(f"trips_{a}").alias(f"t{a}") for a in range(1, SETTLED + 1)))
    steps = totals.select("month", F.explode(F.array(*(
        F.struct(F.lit(a).alias("age"), F.col(f"t{a}").alias("was"), F.col(f"t{a + 1}").alias("became")) for a in range(1, SETTLED)
    ))).alias("s")).select(F.expr("cast(add_months(month, s.age + 1) as date)").alias("as_of"), "s.*")
    seen = Window.partitionBy("age").orderBy("as_of")
    growth = steps.select("as_of", "age", F.ln(F.greatest(F.sum("became").over(seen) / F.nullif(F.sum("was").over(seen), F.lit(0)), F.lit(1.0))).alias("log"))
    dates = months.select(F.add_months("month", 1).alias("as_of"))
    ahead = dates.join(growth, "as_of", "left").select("as_of", F.explode(F.sequence(F.lit(1), F.lit(RECENT))).alias("k"), "age", "log")
    factor = ahead.groupBy("as_of", "k").agg(F.exp(F.coalesce(F.sum(F.when(F.col("age") >= F.col("k"), F.col("log"))), F.lit(0.0))).alias("factor"))

    wanted = factor.withColumn("month", F.expr("cast(add_months(as_of, -k) as date)")).join(months, "month", "left_semi")
    # three entries for each month of the calendar
    listed = wanted.agg(F.collect_list(F.struct("as_of", "month", "k", "factor")).alias("x")).scalar()
    rows = cities.select("city_id", F.explode(listed).alias("x")).select("city_id", "x.*")
    joined = rows.join(states, ["city_id", "month"], "left")

    def at_age(name: str):
        return F.coalesce(*(F.when(F.col("k") == a, F.col(f"{name}_{a}")) for a in range(1, RECENT + 1)), F.lit(0))

    def amount(value):
        return cents_to_amount(F.coalesce(value, F.lit(0)))

    return joined.select(
        "as_of", "city_id", "month", at_age("trips").alias("known_trips"), (at_age("trips") * F.col("factor")).alias("estimated_trips"),
        F.coalesce("final_trips", F.lit(0)).alias("final_trips"), amount(at_age("cents")).alias("known_revenue"),
        (at_age("cents") * F.col("factor") / 100).alias("estimated_revenue"), amount(F.col("final_cents")).alias("final_revenue"),
    )


def late_trip_nowcast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return late_trip_nowcast(t.trips, t.cities, t.calendar)
