"""Structured Streaming over arriving trip records.

Two continuous pipelines, both restartable from their checkpoint:

- **Ingestion** (``start_trip_ingest``): each micro-batch of raw records is merged into
  the versioned trip state (``cabwise.plans.curation.merge_trip_batch``), so the clean
  trip table and the quarantine stay current at a cost that follows the micro-batch.
  Every so many micro-batches the daily city counts are refreshed for exactly the trip
  months whose state changed, so late records and corrections replace their earlier
  contribution.
- **Live facts** (``start_live_facts``): Spark's stateful aggregation keeps additive
  measures per city and day over all raw records (no watermark, so late rows are never
  dropped; the state is bounded by cities times days).  Every micro-batch upserts the
  changed rows into a versioned fact table and republishes the reports built on it.

A replayed micro-batch (same batch id after a restart) is recognised from the commit
log and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabwise import schemas
from cabwise.operators.curation import curated_trips
from cabwise.operators.facts import MEASURE_TYPES, MEASURES, month_of, trip_measures
from cabwise.plans.curation import merge_trip_batch, settle_batches, trip_state
from cabwise.sources.snapshots import SnapshotTable

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("revenue", T.DecimalType(22, 2)),
    ]
)
DAY_KEYS = ["city_id", "date"]
DAY_FACTS_SCHEMA = T.StructType(
    [T.StructField("city_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, T.LongType() if MEASURE_TYPES[m] == "bigint" else T.DecimalType(22, 2)) for m in MEASURES]
)


def trip_stream(
    spark: SparkSession, source_path: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Raw trip records arriving as Parquet files under ``source_path``, declared schema.

    A micro-batch takes so many files or, with ``max_bytes_per_trigger``,
    files of about that size in all. Every micro-batch has a fixed cost, so prefer the
    latter where many small files arrive.
    """
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schemas.TRIPS).option(*limit).parquet(source_path)


# --- ingestion and daily counts --------------------------------------------------------


def daily_counts_table(spark: SparkSession, root: str) -> SnapshotTable:
    """Versioned daily trip and revenue counts per city code, partitioned by month."""
    return SnapshotTable(spark, root, DAILY_SCHEMA, month_of("date"))


def refresh_daily_counts(state: SnapshotTable, daily: SnapshotTable) -> None:
    """Settle the batches merged since the last time and bring the daily counts up to them.

    The daily table records which state version it reflects; only trip months whose
    state folder changed since then are recounted.
    """
    settle_batches(state)
    head = state.latest()
    if head is None:
        return
    seen = daily.latest()
    if seen is not None and seen.batch_id == head.version:
        return
    previous = state.commit_at(seen.batch_id) if seen is not None and seen.batch_id is not None else None
    before = previous.parts if previous is not None else {}
    changed = {k for k, p in head.parts.items() if before.get(k) != p} | (set(before) - set(head.parts))
    trips = curated_trips(state.read(sorted(changed), commit=head))
    counts = trips.groupBy(*DAY_KEYS).agg(
        F.count("trip_id").alias("trip_count"),
        F.sum("fare_amount").cast("decimal(22,2)").alias("revenue"),
    )
    daily.commit(counts, changed, head.version, seen)


def start_trip_ingest(
    spark: SparkSession,
    source_path: str,
    state_root: str,
    checkpoint: str,
    cities: DataFrame,
    calendar: DataFrame,
    daily_root: str | None = None,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    refresh_every: int = 24,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of raw records into the trip state.

    With ``daily_root``, every ``refresh_every``-th micro-batch also brings the daily counts
    up to date; ``refresh_daily_counts`` does so at any time between runs of the stream.
    """
    state = trip_state(spark, state_root)
    daily = daily_counts_table(spark, daily_root) if daily_root else None

    def fold(batch: DataFrame, batch_id: int) -> None:
        merge_trip_batch(state, batch, cities, calendar, batch_id)
        if daily is not None and (batch_id + 1) % refresh_every == 0:
            refresh_daily_counts(state, daily)

    writer = (
        trip_stream(spark, source_path, max_files_per_trigger, max_bytes_per_trigger)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- live facts and reports -----------------------------------------------------------


def day_facts_table(spark: SparkSession, root: str) -> SnapshotTable:
    """Versioned additive measures per city code and day, partitioned by month."""
    return SnapshotTable(spark, root, DAY_FACTS_SCHEMA, month_of("date"))


def upsert_day_facts(table: SnapshotTable, updates: DataFrame, batch_id: int) -> bool:
    """Replace the rows of ``updates``' keys with their new values; False if already applied."""
    base = table.latest()
    if base is not None and base.batch_id is not None and batch_id <= base.batch_id:
        return False
    updates = updates.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DAY_FACTS_SCHEMA.fields])
    affected = {r["key"] for r in updates.select(table.part_key().alias("key")).distinct().collect()}
    old = table.read(sorted(affected), commit=base)
    keys = updates.select(*[F.col(k).alias(f"_u_{k}") for k in DAY_KEYS])
    condition = None
    for k in DAY_KEYS:
        term = old[k].eqNullSafe(keys[f"_u_{k}"])
        condition = term if condition is None else condition & term
    kept = old.join(keys, condition, "left_anti")
    table.commit(kept.unionByName(updates), affected, batch_id, base)
    return True


def start_live_facts(
    spark: SparkSession,
    source_path: str,
    facts_root: str,
    checkpoint: str,
    publish: Callable[[DataFrame], None] | None = None,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per city and day measures of all raw records current; after each
    micro-batch call ``publish`` with the current fact table."""
    table = day_facts_table(spark, facts_root)
    measures = trip_stream(spark, source_path, max_files_per_trigger, max_bytes_per_trigger).groupBy(*DAY_KEYS).agg(*trip_measures())

    def fold(updates: DataFrame, batch_id: int) -> None:
        # Used more than once: the aggregation behind it runs once. Its many small partitions are packed first,
        # since each of their tasks would report the measures of the whole stream to the driver at every use.
        updates = updates.repartition(spark.sparkContext.defaultParallelism, *DAY_KEYS).persist()
        try:
            upsert_day_facts(table, updates, batch_id)
        finally:
            updates.unpersist()
        if publish is not None:
            publish(table.read())

    writer = (
        measures.writeStream.outputMode("update")
        .foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
