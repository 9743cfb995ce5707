"""Clean trips and the city-month fact table, built in full or folded in batch by batch.

``trips_curated`` / ``trips_quarantine`` build the clean table from all raw records.
``merge_trip_batch`` keeps a versioned trip state current one batch at a time: the
state holds trip versions with their rejection reason (null when valid), so the clean
table and the quarantine are two filters of one atomically committed table, and merging
batches in any order and size ends equal to curating everything at once.  ``fold_facts_batch`` does the same for the additive city-month facts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise import schemas
from cabwise.operators.curation import (
    TRIP_COLUMNS,
    curate,
    curated_trips,
    current_versions,
    normalise,
    quarantined_trips,
    rejection_reason,
)
from cabwise.operators.facts import month_of, rollup, stored, trip_facts, MEASURE_TYPES, MEASURES
from cabwise.plans.reports import monthly_target_scorecard
from cabwise.sources.catalog import ensure_namespace, replace_table, table_name
from cabwise.sources.snapshots import PART_COLUMN, Commit, SnapshotTable
from cabwise.sources.tables import TripTables

log = logging.getLogger(__name__)

TRIPS_NAMESPACE = "trips"
# raw_key tells apart records without a trip id that differ only before their codes are normalised.
STATE_SCHEMA = T.StructType(schemas.TRIPS.fields + [T.StructField("raw_key", T.LongType()), T.StructField("reason", T.StringType())])
#: What the partition names of batches start with until they are settled in the trip months.
ASIDE = "batch-"
FACT_KEYS = ["city_id", "month"]
FACTS_SCHEMA = T.StructType(
    [T.StructField("city_id", T.StringType()), T.StructField("month", T.DateType())]
    + [T.StructField(m, T.LongType() if MEASURE_TYPES[m] == "bigint" else T.DecimalType(22, 2)) for m in MEASURES]
)


# --- full curation -------------------------------------------------------------------


def publish_curation(spark: SparkSession, trips: DataFrame, cities: DataFrame, calendar: DataFrame) -> tuple[str, str]:
    """Curate all records in one pass and publish the clean table and the quarantine.

    The classified records are written once (Spark splits months too large for one task), partitioned by rejection reason (valid
    trips land in the null-reason partition) and trip month.  ``trips.trips_curated`` and
    ``trips.trips_quarantine`` are views that select their partitions, so neither copies
    data and each read prunes to its own folders.  Logs the counts read, kept and quarantined, the last two
    taken from the written table's partition values only.  Returns the two view names.
    """
    classified = curate(trips, cities, calendar)
    ensure_namespace(spark, TRIPS_NAMESPACE)
    versions = table_name(TRIPS_NAMESPACE, "trip_versions")
    monthly = classified.withColumn("trip_month", month_of("date")).hint("rebalance", F.col("reason"), F.col("trip_month"))
    monthly.write.mode("overwrite").format("parquet").partitionBy("reason", "trip_month").saveAsTable(versions)
    columns = ", ".join(f"`{c}`" for c in TRIP_COLUMNS)
    clean, rejected = table_name(TRIPS_NAMESPACE, "trips_curated"), table_name(TRIPS_NAMESPACE, "trips_quarantine")
    spark.sql(f"CREATE OR REPLACE VIEW {clean} AS SELECT {columns} FROM {versions} WHERE reason IS NULL")
    spark.sql(f"CREATE OR REPLACE VIEW {rejected} AS SELECT {columns}, reason FROM {versions} WHERE reason IS NOT NULL")
    kept = spark.table(versions).groupBy(F.col("reason").isNull().alias("valid")).count().collect()
    counts = {r["valid"]: r["count"] for r in kept}
    log.info("curation: %d records read, %d trips kept, %d records quarantined", trips.count(), counts.get(True, 0), counts.get(False, 0))
    return clean, rejected


def trips_curated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    clean, _ = publish_curation(spark, t.trips, t.cities, t.calendar)
    return spark.table(clean)


def trips_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    _, rejected = publish_curation(spark, t.trips, t.cities, t.calendar)
    return spark.table(rejected)


def _curation_sql(select: str) -> str:
    return f"""
WITH n AS (
  SELECT trip_id, date, upper(trim(city_id)) AS city_id, lower(trim(passenger_type)) AS passenger_type,
         distance_travelled_km, fare_amount, passenger_rating, driver_rating, ingested_at
  FROM cab_trips),
cur AS (
  SELECT * FROM n WHERE trip_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC NULLS LAST, date DESC NULLS LAST, city_id DESC NULLS LAST,
      passenger_type DESC NULLS LAST, distance_travelled_km DESC NULLS LAST, fare_amount DESC NULLS LAST,
      passenger_rating DESC NULLS LAST, driver_rating DESC NULLS LAST) = 1),
nul AS (
  SELECT trip_id, date, upper(trim(city_id)) AS city_id, lower(trim(passenger_type)) AS passenger_type,
         distance_travelled_km, fare_amount, passenger_rating, driver_rating, ingested_at
  FROM (SELECT DISTINCT * FROM cab_trips WHERE trip_id IS NULL)),
c AS (
  SELECT r.*, CASE
      WHEN r.trip_id IS NULL THEN 'trip_id_null'
      WHEN r.city_id IS NULL OR r.city_id NOT IN (SELECT city_id FROM city_dim) THEN 'city_unknown'
      WHEN r.date IS NULL OR r.date NOT IN (SELECT date FROM date_dim) THEN 'date_outside_calendar'
      WHEN r.passenger_type IS NULL OR r.passenger_type NOT IN ('new', 'repeated') THEN 'passenger_type_invalid'
    END AS reason
  FROM (SELECT * FROM cur UNION ALL SELECT * FROM nul) r)
{select}
"""


CURATED_TRIPS_SQL = _curation_sql("SELECT * EXCLUDE (reason) FROM c WHERE reason IS NULL")
TRIPS_CURATED_SQL = CURATED_TRIPS_SQL
TRIPS_QUARANTINE_SQL = _curation_sql("SELECT * FROM c WHERE reason IS NOT NULL")


# --- city-month facts ----------------------------------------------------------------


def city_month_facts(trips: DataFrame) -> DataFrame:
    """Counts and exact sums of the trips per city code and trip month."""
    return stored(trip_facts(trips, ["city_id", month_of("date").alias("month")]), FACT_KEYS)


def city_month_facts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = city_month_facts(TripTables(spark, source_dir).trips)
    return spark.table(replace_table(facts, TRIPS_NAMESPACE, "city_month_facts"))


def city_month_facts_curated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    facts = city_month_facts(curated_trips(curate(t.trips, t.cities, t.calendar)))
    return spark.table(replace_table(facts, TRIPS_NAMESPACE, "city_month_facts_curated"))


def _facts_sql(trips_view: str) -> str:
    return f"""
SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month,
  CAST(count(trip_id) AS BIGINT) AS trips,
  CAST(count(*) FILTER (WHERE passenger_type = 'new') AS BIGINT) AS new_trips,
  CAST(count(*) FILTER (WHERE passenger_type = 'repeated') AS BIGINT) AS repeated_trips,
  CAST(sum(fare_amount) AS DECIMAL(22,2)) AS fare_sum, CAST(count(fare_amount) AS BIGINT) AS fare_count,
  CAST(sum(distance_travelled_km) AS DECIMAL(22,2)) AS distance_sum,
  CAST(count(distance_travelled_km) AS BIGINT) AS distance_count,
  CAST(sum(passenger_rating) AS BIGINT) AS passenger_rating_sum,
  CAST(count(passenger_rating) AS BIGINT) AS passenger_rating_count,
  CAST(sum(driver_rating) AS BIGINT) AS driver_rating_sum, CAST(count(driver_rating) AS BIGINT) AS driver_rating_count
FROM {trips_view} GROUP BY ALL
"""


CITY_MONTH_FACTS_SQL = _facts_sql("cab_trips")
CITY_MONTH_FACTS_CURATED_SQL = _curation_sql(
    _facts_sql("(SELECT * EXCLUDE (reason) FROM c WHERE reason IS NULL)").replace("\nSELECT", "SELECT", 1)
)


def monthly_target_scorecard_curated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    clean = curated_trips(curate(t.trips, t.cities, t.calendar))
    return monthly_target_scorecard(
        trip_facts(clean, ["city_id", "date"]),
        t.cities,
        t.calendar,
        t.trip_targets,
        t.new_passenger_targets,
        t.rating_targets,
    )


# --- batch-by-batch trip state -------------------------------------------------------


def trip_state(spark: SparkSession, root: str) -> SnapshotTable:
    """The versioned trip state at ``root``: trip versions with reasons, by trip month or in a batch set aside."""
    return SnapshotTable(spark, root, STATE_SCHEMA, month_of("date"))


def merge_trip_batch(
    state: SnapshotTable,
    batch: DataFrame,
    cities: DataFrame,
    calendar: DataFrame,
    batch_id: int | None = None,
) -> Commit | None:
    """Add a batch of raw trip records to the trip state and commit a new version.

    Each record is normalised, validated and set aside where it is read: the batch is not
    shuffled, and no stored trip is read or written.  Readers put the latest version of each
    trip first (``state_versions``), and ``settle_batches`` moves what was set aside into
    the trip months from time to time.  A batch whose id is not above the last committed
    one was already merged and is skipped.  Returns the new commit.
    """
    base = state.latest()
    if base is not None and batch_id is not None and base.batch_id is not None and batch_id <= base.batch_id:
        return None
    incoming = normalise(batch.withColumn("raw_key", F.when(F.col("trip_id").isNull(), F.xxhash64(*TRIP_COLUMNS))))
    version = base.version + 1 if base else 0
    return state.commit(rejection_reason(cities, calendar, incoming), set(), batch_id, base, aside=f"{ASIDE}{version:012d}")


def _set_aside(commit: Commit | None) -> set[str]:
    """Partitions of batches not yet settled."""
    return {k for k in (commit.parts if commit else {}) if k.startswith(f"{PART_COLUMN}={ASIDE}")}


def _latest(records: DataFrame) -> DataFrame:
    """The current version of each trip among stored versions, and every distinct id-less record.

    The versions of a trip are brought together before they are ranked.  Most trips have
    one, so ranking within each task first would sort all stored trips once more, and
    larger shares of them than a task's memory holds.
    """
    together = records.where(F.col("trip_id").isNotNull()).repartition("trip_id")
    return current_versions(together, "raw_key", "reason").unionByName(records.where(F.col("trip_id").isNull()).distinct())


def state_versions(state: SnapshotTable) -> DataFrame:
    """The current version of every trip with its rejection reason, null when valid."""
    head = state.latest()
    return _latest(state.read(commit=head)) if _set_aside(head) else state.read(commit=head)


def settle_batches(state: SnapshotTable) -> Commit | None:
    """Move all batches set aside into the trip months and commit; None if there are none.

    Only the months that hold a new or an earlier version of a batch's trips are
    rewritten.  Stored trips are searched once for all batches, by id and date alone.
    """
    base = state.latest()
    aside = _set_aside(base)
    if not aside:
        return None
    key = state.part_key().alias("key")
    incoming = state.read(sorted(aside), commit=base)
    touched = incoming.select(key)
    if months := sorted(set(base.parts) - aside):
        touched = touched.unionByName(
            state.read(months, commit=base).select("trip_id", "date").join(incoming.select("trip_id").distinct(), "trip_id", "left_semi").select(key)
        )
    replaced = aside | {r["key"] for r in touched.distinct().collect()}  # one row per trip month
    return state.commit(_latest(state.read(sorted(replaced), commit=base)), replaced, base.batch_id, base)


def state_curated(state: SnapshotTable) -> DataFrame:
    """The clean trip table of the current state."""
    return curated_trips(state_versions(state))


def state_quarantine(state: SnapshotTable) -> DataFrame:
    """The quarantined records of the current state."""
    return quarantined_trips(state_versions(state))


# --- batch-by-batch city-month facts --------------------------------------------------


def facts_table(spark: SparkSession, root: str) -> SnapshotTable:
    """The versioned city-month fact table at ``root``, partitioned by month."""
    return SnapshotTable(spark, root, FACTS_SCHEMA, F.col("month"))


def fold_facts_batch(table: SnapshotTable, batch: DataFrame, batch_id: int) -> Commit | None:
    """Add a batch's counts and sums into the stored city-month rows.

    Records the batch id in the commit; a batch id not above the last one is skipped,
    so rerunning a folded batch adds nothing and a restart resumes after it.
    """
    base = table.latest()
    if base is not None and base.batch_id is not None and batch_id <= base.batch_id:
        return None
    delta = city_month_facts(batch)
    affected = {r["key"] for r in delta.select(table.part_key().alias("key")).distinct().collect()}
    old = table.read(sorted(affected), commit=base) if base is not None else None
    combined = delta if old is None else old.select(*FACTS_SCHEMA.fieldNames()).unionByName(delta)
    merged = stored(rollup(combined, FACT_KEYS), FACT_KEYS)
    return table.commit(merged, affected, batch_id, base)


def fold_facts_batches(table: SnapshotTable, batches: Iterable[tuple[int, DataFrame]]) -> SnapshotTable:
    """Fold batches in id order, skipping those already recorded."""
    for batch_id, batch in sorted(batches, key=lambda b: b[0]):
        fold_facts_batch(table, batch, batch_id)
    return table
