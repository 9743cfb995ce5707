"""Estimates with stated errors: tariffs behind the fares, fare levels of any period, chance in mean ratings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators.facts import amount_to_cents, month_of
from cabwise.sources.catalog import replace_table
from cabwise.sources.tables import TripTables

#: Cells of fares and distances per interquartile range; trips in one cell count as their mean.
CELLS = 500


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values, kind="stable")
    upto = np.cumsum(weights[order])
    return float(values[order][np.searchsorted(upto, upto[-1] / 2)])


def least_deviation_line(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Base and slope of the line with the smallest mean absolute deviation from points seen ``n`` times.

    The best base for a slope is a median, and the deviation left is convex in the slope,
    so a search over slopes finds the line whatever outliers there are.
    """

    def left(slope: float) -> tuple[float, float]:
        base = _weighted_median(y - slope * x, n)
        return float((np.abs(y - slope * x - base) * n).sum()), base

    centre = np.polyfit(x, y, 1, w=np.sqrt(n))[0] if len(x) > 1 else 0.0
    width = max(abs(centre), 1.0)
    low, high = centre - width, centre + width
    while left(low)[0] < left(low + width / 1000)[0]:
        low -= width
        width *= 2
    width = high - low
    while left(high)[0] < left(high - width / 1000)[0]:
        high += width
        width *= 2
    golden = (np.sqrt(5) - 1) / 2
    a, b = high - golden * (high - low), low + golden * (high - low)
    at_a, at_b = left(a)[0], left(b)[0]
    while high - low > 1e-9 * max(1.0, abs(low)):
        if at_a <= at_b:
            high, b, at_b = b, a, at_a
            a = high - golden * (high - low)
            at_a = left(a)[0]
        else:
            low, a, at_a = a, b, at_b
            b = low + golden * (high - low)
            at_b = left(b)[0]
    slope = (low + high) / 2
    return left(slope)[1], slope


def fare_tariffs(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Each city's base fare and fare per km: the line closest to its fares by mean absolute deviation.

    Trips are first summed into cells of like distance and fare, narrow against the spread
    of the city's trips. Their number doesn't grow with the trips, and only cells that
    the line crosses are less than exact. The deviation reported is that of the trips themselves.
    """
    known = trips.where("fare_amount is not null and distance_travelled_km is not null").join(cities.select("city_id"), "city_id").select(
        "city_id", F.col("distance_travelled_km").cast("double").alias("km"), F.col("fare_amount").cast("double").alias("fare")
    )
    quarters = F.array(F.lit(0.25), F.lit(0.75))
    spread = known.groupBy("city_id").agg(F.percentile_approx("km", quarters).alias("k"), F.percentile_approx("fare", quarters).alias("f"), F.min("km").alias("least"), F.max("km").alias("most"))
    widths = spread.where("most > least").select("city_id", *(F.greatest((F.col(c)[1] - F.col(c)[0]) / CELLS, F.lit(0.01)).alias(f"{c}_width") for c in "kf"))
    cells = known.join(widths, "city_id").groupBy("city_id", F.floor(F.col("km") / F.col("k_width")).alias("i"), F.floor(F.col("fare") / F.col("f_width")).alias("j")).agg(
        F.avg("km").alias("km"), F.avg("fare").alias("fare"), F.count("*").alias("n")
    )
    by_city = cells.groupBy("city_id").agg(F.sort_array(F.collect_list(F.struct("km", "fare", "n"))).alias("cells"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lines = []
            for city in b["cells"]:
                x, y, n = (city.values.field(c).to_numpy().astype(float) for c in ("km", "fare", "n"))
                lines.append(least_deviation_line(x, y, n))
            base, slope = (pa.array([line[i] for line in lines], pa.float64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([b["city_id"], base, slope], ["city_id", "base_fare", "fare_per_km"])

    lines = by_city.mapInArrow(fit, "city_id string, base_fare double, fare_per_km double")
    off = F.abs(F.col("fare") - F.col("base_fare") - F.col("fare_per_km") * F.col("km"))
    return known.join(lines, "city_id").groupBy("city_id").agg(
        F.count("*").alias("trips"), F.first("base_fare").alias("base_fare"), F.first("fare_per_km").alias("fare_per_km"), F.avg(off).alias("mean_deviation")
    )


def fare_tariffs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return fare_tariffs(t.trips, t.cities)


#: Size of a quantile sketch: ranks are off by less than 0.5 %, also after merging.
SKETCH_SIZE = 1000


def fare_summaries(trips: DataFrame) -> DataFrame:
    """One quantile sketch of all fares for each city code and month, with their number."""
    fares = trips.where("fare_amount is not null").select("city_id", month_of("date").alias("month"), amount_to_cents(F.col("fare_amount")).alias("cents"))
    return fares.groupBy("city_id", "month").agg(F.count("*").alias("fares"), F.kll_sketch_agg_bigint("cents", SKETCH_SIZE).alias("sketch"))


def fare_quantiles_any_period(summaries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of fares for every run of months, from stored ``summaries`` alone.

    Each month's sketch goes to the periods that hold it, where Spark merges them.
    """
    listed = calendar.agg(F.sort_array(F.collect_set("start_of_month")).alias("m")).first()["m"] or []
    runs = [(a, b) for i, a in enumerate(listed) for k, b in enumerate(listed[i:]) if (b.year * 12 + b.month) - (a.year * 12 + a.month) == k]
    periods = calendar.sparkSession.createDataFrame(
        [(m, a, b) for a, b in runs for m in listed if a <= m <= b], "month date, first_month date, last_month date"
    )
    merged = summaries.join(periods, "month").groupBy("city_id", "first_month", "last_month").agg(
        F.sum("fares").alias("fare_count"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    )
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return merged.select(
        "city_id", "first_month", "last_month", "fare_count",
        *((F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)) / 100).alias(name) for name, q in shares.items()),
    )


def fare_quantiles_any_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the summaries as table ``trips.fare_summaries`` and answer every period from it."""
    t = TripTables(spark, source_dir)
    return fare_quantiles_any_period(spark.table(replace_table(fare_summaries(t.trips), "trips", "fare_summaries")), t.calendar)


#: Chance means drawn for each city and rating.
DRAWS = 20_000


def chance_interval(values: np.ndarray, counts: np.ndarray, draws: int = DRAWS) -> tuple[float, float]:
    """The middle 95 % of means of as many values drawn with replacement from the same ones.

    Only how often each value is drawn matters, so a draw costs the same for any number of values.
    """
    n = int(counts.sum())
    drawn = np.random.default_rng(n).multinomial(n, counts / n, size=draws)
    sums = np.sort(drawn @ values)
    return float(sums[int(0.025 * draws)] / n), float(sums[int(0.975 * draws)] / n)


def rating_intervals(trips: DataFrame, cities: DataFrame, targets: DataFrame) -> DataFrame:
    """Mean passenger and driver rating per city with its chance interval, and what that says about the target.

    Ratings are counted by value in one scan; everything else follows from these counts.
    """
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("rating"), F.col(f"{k}_rating").alias("value")) for k in ("passenger", "driver"))))
    counts = trips.select("city_id", kinds.alias("r")).where("r.value is not null").groupBy("city_id", "r.rating", "r.value").count()
    by_city = counts.join(cities.select("city_id"), "city_id").groupBy("city_id", "rating").agg(F.sort_array(F.collect_list(F.struct("value", "count"))).alias("values"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for city in b["values"]:
                values, counts = (city.values.field(c).to_numpy().astype(np.int64) for c in ("value", "count"))
                rows.append((int(counts.sum()), float((values * counts).sum() / counts.sum()), *chance_interval(values, counts)))
            columns = [pa.array([r[i] for r in rows], pa.float64() if i else pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([b["city_id"], b["rating"], *columns], ["city_id", "rating", "ratings", "mean_rating", "rating_low", "rating_high"])

    drawn = by_city.mapInArrow(draw, "city_id string, rating string, ratings long, mean_rating double, rating_low double, rating_high double")
    wanted = targets.select("city_id", F.lit("passenger").alias("rating"), F.col("target_avg_passenger_rating").alias("target_rating"))
    target = F.col("target_rating").cast("double")
    status = F.when(target.isNull(), None).when(F.col("rating_low") >= target, "Met/Exceeded").when(F.col("rating_high") < target, "Missed").otherwise("Open")
    return drawn.join(wanted, ["city_id", "rating"], "left").select(*drawn.columns, "target_rating", status.alias("status"))


def rating_intervals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return rating_intervals(t.trips, t.cities, t.rating_targets)
