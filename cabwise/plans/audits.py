"""Data-quality counts, profiles and reconciliations over the raw tables.

These jobs tell whether a load may be published and where reports silently lose rows.
Each reduces the trip table with partial aggregates (per key or per city and day)
before any join, so only compact rows cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise import schemas
from cabwise.functions.text import fold
from cabwise.operators.facts import month_of
from cabwise.operators.quality import constraint_violations, key_violations
from cabwise.sources.tables import TripTables, read_table

VALID_TYPES = ("new", "repeated")
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _delay_micros() -> Column:
    """Microseconds from the trip day at 00:00:00 to the record's arrival."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.col("date")), F.col("ingested_at"))


# --- validate_trips ------------------------------------------------------------------


def validate_trips(trips: DataFrame, cities: DataFrame, calendar: DataFrame) -> DataFrame:
    """One count per rule over the raw trip rows, checked as they stand.

    Row rules are counted per city and day in the same pass that finds unknown cities
    and days; identical rows are found by grouping on every column.
    """
    pt, fare, km = F.col("passenger_type"), F.col("fare_amount"), F.col("distance_travelled_km")
    pr, dr = F.col("passenger_rating"), F.col("driver_rating")

    def out_of_range(c: Column) -> Column:
        return c.isNotNull() & ((c < 1) | (c > 10))

    per_key = trips.groupBy("city_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("trip_id").isNull()).alias("trip_id_null"),
        F.count_if(~F.coalesce(pt.isin(*VALID_TYPES), F.lit(False))).alias("passenger_type_invalid"),
        F.count_if(fare.isNull()).alias("fare_missing"),
        F.count_if(fare < 0).alias("fare_negative"),
        F.count_if(km.isNull()).alias("distance_missing"),
        F.count_if(km <= 0).alias("distance_not_positive"),
        F.count_if(out_of_range(pr) | out_of_range(dr)).alias("rating_out_of_range"),
    )
    known_cities = cities.select("city_id").distinct().withColumn("_city", F.lit(True))
    known_days = calendar.select("date").distinct().withColumn("_day", F.lit(True))
    flagged = per_key.join(known_cities, "city_id", "left").join(known_days, "date", "left")
    row_rules = [c for c in per_key.columns if c not in ("city_id", "date", "rows")]
    row_counts = flagged.agg(
        *[F.sum(c).alias(c) for c in row_rules],
        F.sum(F.when(F.col("_city").isNull(), F.col("rows")).otherwise(0)).alias("city_unknown"),
        F.sum(F.when(F.col("_day").isNull(), F.col("rows")).otherwise(0)).alias("date_outside_calendar"),
    )
    # Only rows whose id is repeated or missing can be copies; those alone are compared in
    # full (id-less rows form one group of their own and count only as copies).
    unsure = rows_of_repeated_ids(trips).unionByName(trips.where(F.col("trip_id").isNull()))
    copies = unsure.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("n"))
    per_trip = copies.groupBy("trip_id").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("copies"))
    repeats = per_trip.agg(
        F.sum(F.when(F.col("trip_id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias(
            "trip_id_repeated"
        ),
        F.sum("copies").alias("exact_repeat"),
    )
    # Both counts come back as one struct from a scalar subquery (a one-row aggregate).
    repeat_counts = repeats.select(F.struct("trip_id_repeated", "exact_repeat")).scalar()
    counts = row_counts.select(
        "*",
        repeat_counts.getField("trip_id_repeated").alias("trip_id_repeated"),
        repeat_counts.getField("exact_repeat").alias("exact_repeat"),
    )
    order = [
        "trip_id_null",
        "trip_id_repeated",
        "exact_repeat",
        "city_unknown",
        "date_outside_calendar",
        "passenger_type_invalid",
        "fare_missing",
        "fare_negative",
        "distance_missing",
        "distance_not_positive",
        "rating_out_of_range",
    ]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations"))
                for r in order
            ]
        )
    )
    return counts.select(stacked.alias("s")).select("s.rule", "s.violations")


def validate_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return validate_trips(t.trips, t.cities, t.calendar)


VALIDATE_TRIPS_SQL = """
WITH base AS (SELECT * FROM cab_trips),
ids AS (SELECT trip_id, count(*) AS n FROM base WHERE trip_id IS NOT NULL GROUP BY trip_id),
counts AS (
  SELECT 'trip_id_null' AS rule, count(*) FILTER (WHERE trip_id IS NULL) AS v, 1 AS o FROM base
  UNION ALL SELECT 'trip_id_repeated', coalesce(sum(n) FILTER (WHERE n > 1), 0), 2 FROM ids
  UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM base) - (SELECT count(*) FROM (SELECT DISTINCT * FROM base)), 3
  UNION ALL SELECT 'city_unknown', count(*) FILTER (WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city_dim)), 4 FROM base
  UNION ALL SELECT 'date_outside_calendar', count(*) FILTER (WHERE date IS NULL OR date NOT IN (SELECT date FROM date_dim)), 5 FROM base
  UNION ALL SELECT 'passenger_type_invalid', count(*) FILTER (WHERE passenger_type IS NULL OR passenger_type NOT IN ('new', 'repeated')), 6 FROM base
  UNION ALL SELECT 'fare_missing', count(*) FILTER (WHERE fare_amount IS NULL), 7 FROM base
  UNION ALL SELECT 'fare_negative', count(*) FILTER (WHERE fare_amount < 0), 8 FROM base
  UNION ALL SELECT 'distance_missing', count(*) FILTER (WHERE distance_travelled_km IS NULL), 9 FROM base
  UNION ALL SELECT 'distance_not_positive', count(*) FILTER (WHERE distance_travelled_km <= 0), 10 FROM base
  UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE (passenger_rating IS NOT NULL AND (passenger_rating < 1 OR passenger_rating > 10))
                                                         OR (driver_rating IS NOT NULL AND (driver_rating < 1 OR driver_rating > 10))), 11 FROM base)
SELECT rule, CAST(v AS BIGINT) AS violations FROM counts ORDER BY o
"""


# --- trip_orphans --------------------------------------------------------------------


def trip_orphans(trips: DataFrame, cities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trip rows the reports drop: unknown city codes, and trip months outside the calendar.

    Trips are counted once per city code and day (partial counts combine map-side);
    both checks then read that small aggregate.
    """
    per_key = trips.groupBy("city_id", "date").agg(F.count(F.lit(1)).alias("trip_rows"))
    per_city = per_key.groupBy("city_id").agg(F.sum("trip_rows").alias("trip_rows"))
    # Left joins with a found flag, not anti joins: Spark would push an anti join below
    # the aggregates and so compute the shared per-key counts twice.
    known_cities = cities.select("city_id").distinct().withColumn("_found", F.lit(True))
    unknown = (
        per_city.join(known_cities, "city_id", "left")
        .where(F.col("_found").isNull())
        .select(F.lit("unknown_city").alias("reason"), F.col("city_id").alias("value"), "trip_rows")
    )
    per_day = per_key.groupBy("date").agg(F.sum("trip_rows").alias("trip_rows"))
    known_days = calendar.select("date").distinct().withColumn("_found", F.lit(True))
    outside = (
        per_day.join(known_days, "date", "left")
        .where(F.col("_found").isNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("value"))
        .agg(F.sum("trip_rows").alias("trip_rows"))
        .select(F.lit("outside_calendar").alias("reason"), "value", "trip_rows")
    )
    return unknown.unionByName(outside).select("reason", "value", F.col("trip_rows").cast("bigint")).orderBy(
        "reason", "value"
    )


def trip_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return trip_orphans(t.trips, t.cities, t.calendar)


TRIP_ORPHANS_SQL = """
SELECT * FROM (
  SELECT 'unknown_city' AS reason, city_id AS value, CAST(count(*) AS BIGINT) AS trip_rows
  FROM cab_trips t WHERE NOT EXISTS (SELECT 1 FROM city_dim c WHERE c.city_id = t.city_id) GROUP BY city_id
  UNION ALL
  SELECT 'outside_calendar', strftime(date, '%Y-%m'), CAST(count(*) AS BIGINT)
  FROM cab_trips t WHERE NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date = t.date) GROUP BY strftime(date, '%Y-%m'))
ORDER BY reason, value NULLS FIRST
"""


# --- trip_column_profile -------------------------------------------------------------


def _as_text(c: Column, data_type: str) -> Column:
    if data_type == "timestamp_ntz":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def trip_column_profile(trips: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct values and typed min / max (as text) for every column.

    One single-column aggregate per column: each reads only its own column, so the
    whole profile scans the table's bytes about once.
    """
    parts = []
    for field in trips.schema.fields:
        c = F.col(field.name)
        kind = field.dataType.simpleString()
        parts.append(
            trips.select(field.name).agg(
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(c.isNull()).cast("bigint").alias("null_count"),
                F.count_distinct(c).cast("bigint").alias("distinct_count"),
                _as_text(F.min(c), kind).alias("min_value"),
                _as_text(F.max(c), kind).alias("max_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trip_column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_column_profile(TripTables(spark, source_dir).trips)


def _profile_sql() -> str:
    def text(expr: str, kind: str) -> str:
        if kind == "timestamp_ntz":
            return f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')"
        return f"CAST({expr} AS VARCHAR)"

    parts = [
        f"SELECT '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) - count({f.name}) AS BIGINT) AS null_count, "
        f"CAST(count(DISTINCT {f.name}) AS BIGINT) AS distinct_count, "
        f"{text(f'min({f.name})', f.dataType.simpleString())} AS min_value, "
        f"{text(f'max({f.name})', f.dataType.simpleString())} AS max_value FROM cab_trips"
        for f in schemas.TRIPS.fields
    ]
    return "\nUNION ALL\n".join(parts)


TRIP_COLUMN_PROFILE_SQL = _profile_sql()


# --- duplicate_trip_ids --------------------------------------------------------------


def rows_of_repeated_ids(trips: DataFrame) -> DataFrame:
    """The rows whose (non-null) trip id occurs at least twice, found from the ids alone."""
    repeated = trips.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("trip_id")
    return trips.join(repeated, "trip_id", "left_semi").select(*trips.columns)


def duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Trip ids held by two or more rows, with row and distinct-version counts.

    Only the rows of repeated ids are compared in full; identical ones collapse map-side,
    and versions are the distinct rows that remain.
    """
    versions = rows_of_repeated_ids(trips).groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("trip_id")
        .agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("version_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def duplicate_trip_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_trip_ids(TripTables(spark, source_dir).trips)


DUPLICATE_TRIP_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM cab_trips WHERE trip_id IS NOT NULL GROUP BY ALL)
SELECT trip_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS version_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM v GROUP BY trip_id HAVING sum(n) >= 2 ORDER BY trip_id
"""


# --- late_arrivals -------------------------------------------------------------------


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Per city code and trip month: rows, rows over 48 hours late, over 30 days late, and
    the largest delay in whole hours (rounded down)."""
    delay = _delay_micros()
    grouped = trips.groupBy("city_id", month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 48 * HOUR_MICROS).cast("bigint").alias("late_rows"),
        F.count_if(delay > 30 * DAY_MICROS).cast("bigint").alias("very_late_rows"),
        F.max(delay).alias("_max_delay"),
    )
    return grouped.select(
        "city_id",
        "month",
        "rows",
        "late_rows",
        "very_late_rows",
        F.floor(F.col("_max_delay") / F.lit(HOUR_MICROS)).cast("bigint").alias("max_delay_hours"),
    ).orderBy("city_id", "month")


def late_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals(TripTables(spark, source_dir).trips)


LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month,
                  epoch_us(ingested_at) - epoch_us(CAST(date AS TIMESTAMP)) AS delay FROM cab_trips)
SELECT city_id, month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > {48 * HOUR_MICROS}) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE delay > {30 * DAY_MICROS}) AS BIGINT) AS very_late_rows,
       CAST(floor(max(delay) / {HOUR_MICROS}) AS BIGINT) AS max_delay_hours
FROM d GROUP BY city_id, month ORDER BY city_id, month
"""


# --- passenger_summary_check ---------------------------------------------------------


def passenger_summary_check(summary: DataFrame) -> DataFrame:
    """Summary rows with a null or negative count, or whose new + repeat differs from total."""
    new, rep, tot = (F.col(c) for c in ("new_passengers", "repeat_passengers", "total_passengers"))
    issue = (
        F.when(new.isNull() | rep.isNull() | tot.isNull(), F.lit("null_count"))
        .when((new < 0) | (rep < 0) | (tot < 0), F.lit("negative_count"))
        .when(new.cast("bigint") + rep.cast("bigint") != tot.cast("bigint"), F.lit("sum_mismatch"))
    )
    return summary.withColumn("issue", issue).where(F.col("issue").isNotNull())


def passenger_summary_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_summary_check(TripTables(spark, source_dir).passenger_summary)


PASSENGER_SUMMARY_CHECK_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN new_passengers IS NULL OR repeat_passengers IS NULL OR total_passengers IS NULL THEN 'null_count'
    WHEN new_passengers < 0 OR repeat_passengers < 0 OR total_passengers < 0 THEN 'negative_count'
    WHEN CAST(new_passengers AS BIGINT) + repeat_passengers <> total_passengers THEN 'sum_mismatch' END AS issue
  FROM passenger_summary) WHERE issue IS NOT NULL
"""


# --- repeat_dist_reconcile -----------------------------------------------------------


def repeat_dist_reconcile(distribution: DataFrame, summary: DataFrame) -> DataFrame:
    """Repeat passengers per city and month: distribution buckets against the summary."""
    dist = distribution.groupBy("month", "city_id").agg(
        F.sum(F.col("repeat_passenger_count").cast("bigint")).alias("dist_repeat"), F.lit(True).alias("_in_dist")
    )
    summ = summary.groupBy("month", "city_id").agg(
        F.sum(F.col("repeat_passengers").cast("bigint")).alias("summary_repeat"), F.lit(True).alias("_in_summary")
    )
    joined = dist.join(summ, ["month", "city_id"], "full_outer")
    status = (
        F.when(F.col("_in_summary").isNull(), F.lit("missing_in_summary"))
        .when(F.col("_in_dist").isNull(), F.lit("missing_in_distribution"))
        .when(F.col("dist_repeat").eqNullSafe(F.col("summary_repeat")), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select("month", "city_id", "dist_repeat", "summary_repeat", status.alias("status")).orderBy(
        "month", "city_id"
    )


def repeat_dist_reconcile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return repeat_dist_reconcile(t.repeat_distribution, t.passenger_summary)


REPEAT_DIST_RECONCILE_SQL = """
WITH d AS (SELECT month, city_id, CAST(sum(repeat_passenger_count) AS BIGINT) AS v FROM repeat_trip_dist GROUP BY ALL),
s AS (SELECT month, city_id, CAST(sum(repeat_passengers) AS BIGINT) AS v FROM passenger_summary GROUP BY ALL)
SELECT coalesce(d.month, s.month) AS month, coalesce(d.city_id, s.city_id) AS city_id,
       d.v AS dist_repeat, s.v AS summary_repeat,
       CASE WHEN s.month IS NULL THEN 'missing_in_summary' WHEN d.month IS NULL THEN 'missing_in_distribution'
            WHEN d.v IS NOT DISTINCT FROM s.v THEN 'match' ELSE 'mismatch' END AS status
FROM d FULL OUTER JOIN s ON d.month = s.month AND d.city_id = s.city_id
ORDER BY month, city_id
"""


# --- collated_passenger_type_counts / namesake_cities --------------------------------


def collated_passenger_type_counts(trips: DataFrame) -> DataFrame:
    """Trips per passenger type compared ignoring case and accents (blanks still count).

    Raw spellings are counted first (a handful of rows), then folded and regrouped, so
    the folding runs on the spellings, not on every trip.
    """
    spellings = trips.groupBy("passenger_type").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy(fold("passenger_type").alias("passenger_type_key"))
        .agg(F.sum("n").cast("bigint").alias("trip_count"), F.count("passenger_type").cast("bigint").alias("spellings"))
        .orderBy("passenger_type_key")
    )


def collated_passenger_type_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return collated_passenger_type_counts(TripTables(spark, source_dir).trips)


COLLATED_PASSENGER_TYPE_COUNTS_SQL = """
SELECT strip_accents(lower(passenger_type)) AS passenger_type_key, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(DISTINCT passenger_type) AS BIGINT) AS spellings
FROM cab_trips GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def namesake_cities(cities: DataFrame) -> DataFrame:
    """Folded city names held by two or more city ids, with the ids and whether the raw
    names are identical."""
    return (
        cities.groupBy(fold("city_name").alias("city_name_key"))
        .agg(
            F.count_distinct("city_id").cast("bigint").alias("city_count"),
            F.sort_array(F.collect_set("city_id")).alias("city_ids"),
            (F.count_distinct("city_name") == 1).alias("exact_match"),
        )
        .where(F.col("city_count") >= 2)
        .orderBy("city_name_key")
    )


def namesake_cities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return namesake_cities(TripTables(spark, source_dir).cities)


NAMESAKE_CITIES_SQL = """
SELECT strip_accents(lower(city_name)) AS city_name_key, CAST(count(DISTINCT city_id) AS BIGINT) AS city_count,
       list_sort(list_distinct(list(city_id))) AS city_ids, count(DISTINCT city_name) = 1 AS exact_match
FROM city_dim GROUP BY 1 HAVING count(DISTINCT city_id) >= 2 ORDER BY 1
"""


# --- approximate sketches ------------------------------------------------------------


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city code: the exact count of fares and approximate p50, p90 and p99.

    ``percentile_approx`` keeps a mergeable sketch per city (rank error ``1/accuracy``),
    combined map-side, so a hot city costs no more than any other.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    grouped = trips.groupBy("city_id").agg(F.count("fare_amount").alias("fare_count"), q.alias("q"))
    return grouped.where(F.col("fare_count") > 0).select(
        "city_id",
        "fare_count",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    ).orderBy("city_id")


def approx_fare_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_fare_quantiles(TripTables(spark, source_dir).trips)


def approx_distinct_trips(trips: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per city code and trip month: exact record count and a HyperLogLog++ estimate of
    distinct trip ids (capped at the record count)."""
    grouped = trips.groupBy("city_id", month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("trip_id", relative_error).alias("_approx"),
    )
    return grouped.select(
        "city_id", "month", "records", F.least(F.col("_approx"), F.col("records")).cast("bigint").alias("approx_trips")
    ).orderBy("city_id", "month")


def approx_distinct_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_trips(TripTables(spark, source_dir).trips)


# --- validate_calendar / validate_target_tables --------------------------------------


def validate_calendar(calendar: DataFrame) -> DataFrame:
    """Consistency of the calendar: repeated dates, month starts, month names, day types,
    and days missing between the first and last date."""
    d = F.col("date")
    expected_type = F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).when(d.isNotNull(), F.lit("Weekday"))

    def broken(actual: str, expected: Column) -> Column:
        return F.count_if(~F.coalesce(F.col(actual) == expected, F.lit(False)))

    row_rules = calendar.agg(
        broken("start_of_month", F.trunc(d, "month")).alias("start_of_month"),
        broken("month_name", F.date_format(d, "MMMM")).alias("month_name"),
        broken("day_type", expected_type).alias("day_type"),
        (F.coalesce(F.datediff(F.max(d), F.min(d)) + 1, F.lit(0)) - F.count_distinct(d)).alias("missing_day"),
    )
    repeated = key_violations(calendar, ["date"]).select("violations").scalar()
    order = ["date_repeated", "start_of_month", "month_name", "day_type", "missing_day"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in order])
    )
    return row_rules.withColumn("date_repeated", repeated).select(stacked.alias("s")).select("s.rule", "s.violations")


def validate_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_calendar(TripTables(spark, source_dir).calendar)


VALIDATE_CALENDAR_SQL = """
WITH k AS (SELECT date, count(*) AS n FROM date_dim GROUP BY date)
SELECT rule, CAST(v AS BIGINT) AS violations FROM (
  SELECT 1 AS o, 'date_repeated' AS rule, (SELECT coalesce(sum(n) FILTER (WHERE date IS NULL OR n > 1), 0) FROM k) AS v
  UNION ALL SELECT 2, 'start_of_month', count(*) FILTER (WHERE start_of_month IS DISTINCT FROM CAST(date_trunc('month', date) AS DATE) OR date IS NULL) FROM date_dim
  UNION ALL SELECT 3, 'month_name', count(*) FILTER (WHERE month_name IS DISTINCT FROM monthname(date) OR date IS NULL) FROM date_dim
  UNION ALL SELECT 4, 'day_type', count(*) FILTER (WHERE date IS NULL OR day_type IS DISTINCT FROM CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END) FROM date_dim
  UNION ALL SELECT 5, 'missing_day', coalesce(datediff('day', min(date), max(date)) + 1, 0) - count(DISTINCT date) FROM date_dim)
ORDER BY o
"""

TARGET_TABLE_SPECS = (
    schemas.TRIP_TARGETS_SPEC,
    schemas.NEW_PASSENGER_TARGETS_SPEC,
    schemas.RATING_TARGETS_SPEC,
)


def validate_target_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, not-null and city code length violations of each target table, per rule."""
    reports = [constraint_violations(tables[spec.name], spec) for spec in TARGET_TABLE_SPECS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def validate_target_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_target_tables({s.name: read_table(spark, source_dir, s.name) for s in TARGET_TABLE_SPECS})


def _target_rules_sql(table: str, key: list[str]) -> str:
    k = ", ".join(key)
    null_any = " OR ".join(f"{c} IS NULL" for c in key)
    parts = [
        f"SELECT '{table}' AS table_name, 'primary_key' AS rule, "
        f"(SELECT CAST(coalesce(sum(n) FILTER (WHERE {null_any} OR n > 1), 0) AS BIGINT) "
        f"FROM (SELECT {k}, count(*) AS n FROM {table} GROUP BY {k})) AS violations"
    ]
    parts += [
        f"SELECT '{table}', 'not_null_{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {table}"
        for c in key
    ]
    parts.append(
        f"SELECT '{table}', 'max_length_city_id', CAST(count(*) FILTER (WHERE length(city_id) > 5) AS BIGINT) FROM {table}"
    )
    return "\nUNION ALL\n".join(parts)


VALIDATE_TARGET_TABLES_SQL = "\nUNION ALL\n".join(
    _target_rules_sql(spec.name, list(spec.key)) for spec in TARGET_TABLE_SPECS
)


# --- scan_passenger_summary ----------------------------------------------------------


def scan_passenger_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly distinct-passenger summary, every row and column as stored."""
    return TripTables(spark, source_dir).passenger_summary


SCAN_PASSENGER_SUMMARY_SQL = "SELECT * FROM passenger_summary"
