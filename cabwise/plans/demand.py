"""Demand in detail: subtotals for drill-down, pace against targets, what drives revenue, and lasting shifts."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.functions.exact import gap_percent_r2, ratio_r2, sql_r2
from cabwise.operators.facts import rollup, trip_facts
from cabwise.sources.tables import TripTables

AMOUNT = "decimal(22,2)"


def demand_subtotals(facts: DataFrame, cities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips, revenue and mean passenger rating for every combination of city, month, day type and passenger type.

    ``facts`` are trip facts per city, date and passenger type, so the cube is built from
    a few thousand sums, never from trips. ``summed_over`` adds 8 for city, 4 for month, 2 for
    day type and 1 for passenger type where these are summed over; it tells such nulls from real ones.
    """
    keys = ["city_id", "month", "day_type", "passenger_type"]
    dated = facts.join(cities.select("city_id"), "city_id").join(calendar.select("date", F.col("start_of_month").alias("month"), "day_type"), "date")
    cube = dated.cube(*keys).agg(
        F.grouping_id().cast("int").alias("summed_over"), F.sum("trips").alias("trips"), F.sum("fare_sum").cast(AMOUNT).alias("revenue"),
        F.sum("passenger_rating_sum").alias("_sum"), F.sum("passenger_rating_count").alias("_count"),
    )
    # no trips give no rows, not even a total
    return cube.where("trips > 0").select(*keys, "summed_over", "trips", "revenue", ratio_r2("_sum", "_count").cast("double").alias("avg_passenger_rating"))


def demand_subtotals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return demand_subtotals(trip_facts(t.trips, ["city_id", "date", "passenger_type"]), t.cities, t.calendar)


DEMAND_SUBTOTALS_SQL = f"""
SELECT t.city_id, d.start_of_month AS month, d.day_type, t.passenger_type,
       grouping_id(t.city_id, d.start_of_month, d.day_type, t.passenger_type)::INT AS summed_over, count(*) AS trips,
       sum(t.fare_amount)::DECIMAL(22,2) AS revenue, {sql_r2("sum(t.passenger_rating)", "count(t.passenger_rating)")} AS avg_passenger_rating
FROM cab_trips t JOIN city_dim c ON c.city_id = t.city_id JOIN date_dim d ON d.date = t.date
GROUP BY CUBE (t.city_id, d.start_of_month, d.day_type, t.passenger_type) HAVING count(*) > 0
"""


def target_pace(facts: DataFrame, cities: DataFrame, calendar: DataFrame, targets: DataFrame) -> DataFrame:
    """Trips up to each day of a month against the share of the month's target due by then.

    ``facts`` are trip facts per city and date. The target is spread evenly over the month's days.
    """
    month = Window.partitionBy("month")
    days = calendar.select("date", F.col("start_of_month").alias("month")).withColumns(
        {"_day": F.count("*").over(month.orderBy("date")), "_days": F.count("*").over(month)}
    )
    by_day = Window.partitionBy("city_id", "month").orderBy("date")
    rows = (
        targets.join(cities.select("city_id"), "city_id").join(days, "month")
        .join(facts.select("city_id", "date", "trips"), ["city_id", "date"], "left")
        .withColumn("trips_to_date", F.coalesce(F.sum("trips").over(by_day), F.lit(0)))
        .withColumns({"_due": F.col("total_target_trips").cast("bigint") * F.col("_day"), "_reached": F.col("trips_to_date") * F.col("_days")})
    )
    return rows.select(
        "city_id", "date", "trips_to_date", "total_target_trips", ratio_r2("_due", "_days").cast("double").alias("expected_to_date"),
        F.when(F.col("_reached") > F.col("_due"), "Above Target").otherwise("Below Target").alias("pace_status"),
        gap_percent_r2("_reached", "_due").cast("double").alias("pace_percentage_diff"),
    )


def target_pace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return target_pace(trip_facts(t.trips, ["city_id", "date"]), t.cities, t.calendar, t.trip_targets)


TARGET_PACE_SQL = f"""
WITH d AS (SELECT date, start_of_month AS month, row_number() OVER (PARTITION BY start_of_month ORDER BY date) AS k,
                  count(*) OVER (PARTITION BY start_of_month) AS days FROM date_dim),
n AS (SELECT city_id, date, count(*) AS trips FROM cab_trips GROUP BY ALL),
r AS (SELECT g.city_id, d.date, g.total_target_trips, d.k, d.days,
             coalesce(sum(n.trips) OVER (PARTITION BY g.city_id, g.month ORDER BY d.date), 0)::BIGINT AS trips_to_date
      FROM target_trips_monthly g JOIN city_dim c ON c.city_id = g.city_id JOIN d ON d.month = g.month
      LEFT JOIN n ON n.city_id = g.city_id AND n.date = d.date)
SELECT city_id, date, trips_to_date, total_target_trips, {sql_r2("total_target_trips::BIGINT * k", "days")} AS expected_to_date,
       CASE WHEN trips_to_date * days > total_target_trips::BIGINT * k THEN 'Above Target' ELSE 'Below Target' END AS pace_status,
       {sql_r2("(trips_to_date * days - total_target_trips::BIGINT * k) * 100", "total_target_trips::BIGINT * k")} AS pace_percentage_diff
FROM r
"""


def revenue_change_drivers(facts: DataFrame, cities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each city's monthly change in revenue split into more trips, longer trips and dearer kilometres.

    Volume is what the extra trips would have earned as before, distance what the change in
    km per trip adds to that, and price the rest, so the parts add up exactly. Every city
    has a row for every month whose month before is in the calendar.
    """
    months = calendar.select(F.col("start_of_month").alias("month")).distinct()
    sums = rollup(facts.join(calendar.select("date", F.col("start_of_month").alias("month")), "date"), ["city_id", "month"])
    known = sums.select("city_id", "month", *(F.col(c).alias(n) for c, n in (("trips", "n"), ("distance_sum", "k"), ("fare_sum", "r"))))
    before = known.select("city_id", F.add_months("month", 1).alias("month"), *(F.col(c).alias(f"{c}0") for c in "nkr"))
    both = months.join(months.select(F.add_months("month", 1).alias("month")), "month", "left_semi")
    listed = both.agg(F.sort_array(F.collect_set("month")).alias("m")).first()["m"]  # one entry per month
    rows = (
        cities.select("city_id", F.explode(F.lit(listed).cast("array<date>")).alias("month"))
        .join(known, ["city_id", "month"], "left").join(before, ["city_id", "month"], "left")
        .na.fill(0, ["n", "n0"]).withColumns({c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)") for c in ("k", "k0", "r", "r0")})
    )
    whole = "decimal(38,0)"
    cents = {c: (F.col(c) * 100).cast(whole) for c in ("k", "k0", "r0")}
    rows = rows.withColumns({
        "_volume": (cents["r0"] * (F.col("n") - F.col("n0"))).cast(whole),
        "_distance": (cents["r0"] * (cents["k"] * F.col("n0") - cents["k0"] * F.col("n")).cast(whole)).cast(whole),
        "_per": (cents["k0"] * F.col("n0")).cast(whole),
        "change": F.col("r") - F.col("r0"),
        "comparable": (F.col("n0") > 0) & (F.col("k0") != 0),
    })

    def effect(above: str, below: str):
        """Cents above a whole number, rounded half away from zero to whole cents."""
        a, b = F.abs(F.col(above)), F.abs(F.nullif(F.col(below).cast(whole), F.lit(0).cast(whole)))
        twice = (a * 2 + b).cast(whole)
        cents = ((twice - F.pmod(twice, (b * 2).cast(whole))) / (b * 2).cast(whole)).cast("decimal(30,0)")
        signed = F.when((F.col(above) < 0) != (F.col(below) < 0), -cents).otherwise(cents)
        return F.when(F.col("comparable"), (signed * F.lit("0.01").cast("decimal(3,2)")).cast(AMOUNT))

    parts = rows.withColumns({"volume_effect": effect("_volume", "n0"), "distance_effect": effect("_distance", "_per")})
    return parts.select(
        "city_id", "month", F.col("r").cast(AMOUNT).alias("revenue"), F.col("change").cast(AMOUNT).alias("revenue_change"), "volume_effect", "distance_effect",
        (F.col("change") - F.col("volume_effect") - F.col("distance_effect")).cast(AMOUNT).alias("price_effect"),
    )


def revenue_change_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return revenue_change_drivers(trip_facts(t.trips, ["city_id", "date"]), t.cities, t.calendar)


def _effect_sql(above: str, below: str) -> str:
    """Whole cents of a quotient, rounded half away from zero."""
    return f"(sign({above}) * sign({below}) * ((2 * abs({above}) + abs({below})) // (2 * abs({below}))))::DECIMAL(22,0) / 100"


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH m AS (
  SELECT c.city_id, d.month, count(t.trip_id)::HUGEINT AS n, coalesce(sum(t.distance_travelled_km) * 100, 0)::HUGEINT AS k, coalesce(sum(t.fare_amount) * 100, 0)::HUGEINT AS r
  FROM city_dim c CROSS JOIN (SELECT date, start_of_month AS month FROM date_dim) d LEFT JOIN cab_trips t ON t.city_id = c.city_id AND t.date = d.date
  GROUP BY ALL),
p AS (SELECT m.*, b.n AS n0, b.k AS k0, b.r AS r0 FROM m JOIN m b ON b.city_id = m.city_id AND m.month = b.month + INTERVAL 1 MONTH),
e AS (SELECT *, CASE WHEN n0 <> 0 AND k0 <> 0 THEN ({_effect_sql("(r0 * (n - n0))", "n0")})::DECIMAL(22,2) END AS volume_effect,
             CASE WHEN n0 <> 0 AND k0 <> 0 THEN ({_effect_sql("(r0 * (k * n0 - k0 * n))", "(k0 * n0)")})::DECIMAL(22,2) END AS distance_effect FROM p)
SELECT city_id, month, (r::DECIMAL(22,0) / 100)::DECIMAL(22,2) AS revenue, ((r - r0)::DECIMAL(22,0) / 100)::DECIMAL(22,2) AS revenue_change,
       volume_effect, distance_effect, (((r - r0)::DECIMAL(22,0) / 100)::DECIMAL(22,2) - volume_effect - distance_effect)::DECIMAL(22,2) AS price_effect
FROM e
"""


#: What a cut costs, in half mean squared differences between successive weeks.
CUT_COST = 10


def stretches(weeks: list[int], cut_cost: int = CUT_COST) -> list[tuple[int, int]]:
    """The cheapest cut of a series into (start, end) stretches, computed exactly.

    Costs are squared deviations from each stretch's mean plus a fixed cost per cut, which
    follows the noise between successive weeks. Of equal totals the one with fewer cuts wins.
    """
    n = len(weeks)
    noise = Fraction(sum((b - a) ** 2 for a, b in zip(weeks, weeks[1:])), 2 * max(n - 1, 1))
    sums, squares = [0], [0]
    for w in weeks:
        sums.append(sums[-1] + w)
        squares.append(squares[-1] + w * w)
    best: list[tuple[Fraction, int, int]] = [(-cut_cost * noise, -1, 0)]  # cost, cuts, start of the last stretch
    for end in range(1, n + 1):
        best.append(min(
            (best[s][0] + cut_cost * noise + squares[end] - squares[s] - Fraction((sums[end] - sums[s]) ** 2, end - s), best[s][1] + 1, s) for s in range(end)
        ))
    found, end = [], n
    while end:
        found.append((best[end][2], end))
        end = best[end][2]
    return found[::-1]


def percent_change(now: Fraction, before: Fraction) -> float | None:
    """Exact change in percent, rounded half away from zero to 2 places; null from zero."""
    if not before:
        return None
    hundredths = abs(now - before) * 10_000 / before
    rounded = int(hundredths + Fraction(1, 2))
    return (rounded if now >= before else -rounded) / 100


def demand_shifts(facts: DataFrame, cities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stretches of whole weeks in which a city's weekly trips stayed on one level.

    ``facts`` are trip facts per city and date. Each city's series has one number for each
    whole Monday-to-Sunday week of the calendar, so its length never depends on the trips.
    """
    week = F.date_trunc("week", "date").cast("date").alias("week")
    whole = calendar.groupBy(week).agg(F.count_distinct("date").alias("days")).where("days = 7")
    weeks = [r["week"] for r in whole.orderBy("week").collect()]
    weekly = facts.groupBy("city_id", week).agg(F.sum("trips").alias("trips"))
    series = weekly.groupBy("city_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "trips"))).alias("by_week"))
    rows = cities.select("city_id").join(series, "city_id", "left").select(
        "city_id", F.transform(F.lit(weeks).cast("array<date>"), lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0))).alias("trips")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import datetime as dt

        for b in batches:
            out = []
            for city, trips in zip(b["city_id"].to_pylist(), b["trips"].to_pylist()):
                before = None
                for s, e in stretches(trips) if trips else []:
                    mean = Fraction(sum(trips[s:e]), e - s)
                    out.append((city, weeks[s], weeks[e - 1] + dt.timedelta(days=6), float(mean), None if before is None else percent_change(mean, before)))
                    before = mean
            kinds = [pa.string(), pa.date32(), pa.date32(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], ["city_id", "first_day", "last_day", "weekly_trips", "change_percentage"]
            )

    return rows.mapInArrow(run, "city_id string, first_day date, last_day date, weekly_trips double, change_percentage double")


def demand_shifts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return demand_shifts(trip_facts(t.trips, ["city_id", "date"]), t.cities, t.calendar)
