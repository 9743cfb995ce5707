"""Streaming ingestion and live facts on made-up trip records, across a restart."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.operators.curation import curate, curated_trips, quarantined_trips
from cabwise.operators.facts import trip_facts
from cabwise.plans import curation
from cabwise.sources.snapshots import SnapshotTable
from cabwise.streaming import trips as streaming
from cabwise.workspace import shared_root
from tests import builders as B
from tests.conftest import normalised


def _first_arrivals(spark) -> DataFrame:
    # Made-up records: a valid trip, an exact copy, an unknown city, an id-less record
    # and a trip outside the calendar.
    return B.trips(
        spark,
        [
            {"trip_id": "T1", "fare_amount": "10.00", "ingested_at": "2024-01-10 10:00:00"},
            {"trip_id": "T2", "city_id": "AA01", "passenger_type": "repeated"},
            {"trip_id": "T2", "city_id": "AA01", "passenger_type": "repeated"},
            {"trip_id": "T3", "city_id": "ZZ99"},
            {"trip_id": None, "fare_amount": "3.00"},
            {"trip_id": "T4", "date": "2024-06-01", "ingested_at": "2024-06-02 09:00:00"},
        ],
    )


def _later_arrivals(spark) -> DataFrame:
    # A correction of T1, a late trip in January, and a correction that makes T2 invalid.
    return B.trips(
        spark,
        [
            {"trip_id": "T1", "fare_amount": "14.00", "ingested_at": "2024-03-01 10:00:00"},
            {"trip_id": "T5", "date": "2024-01-20", "ingested_at": "2024-03-02 10:00:00"},
            {"trip_id": "T2", "passenger_type": "unknown", "ingested_at": "2024-03-03 10:00:00"},
        ],
    )


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def _sorted(df: DataFrame):
    return sorted(normalised(df.collect()), key=repr)


def test_ingest_across_a_restart_equals_curating_everything(spark):
    cities, calendar = B.cities(spark, [("AA01", "Alpha")]), B.calendar(spark, "2024-01-01", "2024-04-30")
    root = f"{shared_root(spark)}/streaming-tests/{uuid.uuid4().hex}"
    landing, state_root, checkpoint = f"{root}/landing", f"{root}/state", f"{root}/checkpoint"
    first, later = _first_arrivals(spark), _later_arrivals(spark)
    for records in (first, later):
        records.coalesce(2).write.mode("append").parquet(landing)
        _run(streaming.start_trip_ingest(spark, landing, state_root, checkpoint, cities, calendar, f"{root}/daily", refresh_every=2))
    everything = first.unionByName(later)
    expected = curate(everything, cities, calendar)
    state = curation.trip_state(spark, state_root)
    assert _sorted(curation.state_curated(state)) == _sorted(curated_trips(expected))
    assert _sorted(curation.state_quarantine(state)) == _sorted(quarantined_trips(expected))
    daily = streaming.daily_counts_table(spark, f"{root}/daily")
    assert daily.latest() is not None  # refreshed while the stream ran
    streaming.refresh_daily_counts(state, daily)
    daily = daily.read()
    clean = curated_trips(expected)
    counts = clean.groupBy("city_id", "date").agg(
        F.count("trip_id").cast("bigint").alias("trip_count"),
        F.sum("fare_amount").cast("decimal(22,2)").alias("revenue"),
    )
    assert _sorted(daily.select("city_id", "date", "trip_count", "revenue")) == _sorted(counts)


def test_live_facts_equal_a_batch_aggregate_after_a_restart(spark):
    root = f"{shared_root(spark)}/streaming-tests/{uuid.uuid4().hex}"
    landing, facts_root, checkpoint = f"{root}/landing", f"{root}/facts", f"{root}/checkpoint"
    first, later = _first_arrivals(spark), _later_arrivals(spark)
    published = []
    for records in (first, later):
        records.coalesce(2).write.mode("append").parquet(landing)
        _run(streaming.start_live_facts(spark, landing, facts_root, checkpoint, lambda facts: published.append(1)))
    facts = streaming.day_facts_table(spark, facts_root).read()
    expected = trip_facts(first.unionByName(later), ["city_id", "date"])
    columns = expected.columns
    assert _sorted(facts.select(*columns)) == _sorted(expected.select(*[F.col(c).cast(facts.schema[c].dataType) for c in columns]))
    assert published


def _many_small_files(spark, landing: str) -> DataFrame:
    records = _first_arrivals(spark).unionByName(_later_arrivals(spark))
    for _ in range(3):
        records.repartition(4).write.mode("append").parquet(landing)
    return records.unionByName(records).unionByName(records)


def test_live_facts_take_many_small_files_in_one_micro_batch(spark):
    root = f"{shared_root(spark)}/streaming-tests/{uuid.uuid4().hex}"
    everything = _many_small_files(spark, f"{root}/landing")
    published = []
    _run(
        streaming.start_live_facts(
            spark, f"{root}/landing", f"{root}/facts", f"{root}/checkpoint", lambda facts: published.append(1), max_bytes_per_trigger=1 << 20
        )
    )
    assert published == [1]
    facts = streaming.day_facts_table(spark, f"{root}/facts").read()
    assert {(r["city_id"], r["date"], r["trips"]) for r in facts.collect()} == {
        (r["city_id"], r["date"], r["trips"]) for r in trip_facts(everything, ["city_id", "date"]).collect()
    }


def test_ingest_takes_many_small_files_in_one_micro_batch(spark):
    cities, calendar = B.cities(spark, [("AA01", "Alpha")]), B.calendar(spark, "2024-01-01", "2024-04-30")
    root = f"{shared_root(spark)}/streaming-tests/{uuid.uuid4().hex}"
    everything = _many_small_files(spark, f"{root}/landing")
    _run(
        streaming.start_trip_ingest(
            spark, f"{root}/landing", f"{root}/state", f"{root}/checkpoint", cities, calendar, max_bytes_per_trigger=1 << 20
        )
    )
    state = curation.trip_state(spark, f"{root}/state")
    assert state.latest().version == 0
    assert _sorted(curation.state_curated(state)) == _sorted(curated_trips(curate(everything, cities, calendar)))


def test_merging_a_batch_does_not_shuffle_it(spark, monkeypatch):
    cities, calendar = B.cities(spark, [("AA01", "Alpha")]), B.calendar(spark, "2024-01-01", "2024-04-30")
    root = f"{shared_root(spark)}/streaming-tests/{uuid.uuid4().hex}"
    state, plans, commit = curation.trip_state(spark, root), [], SnapshotTable.commit

    def watched(self, changed, *args, **kwargs):
        plans.append(changed._jdf.queryExecution().optimizedPlan().toString())
        return commit(self, changed, *args, **kwargs)

    monkeypatch.setattr(SnapshotTable, "commit", watched)
    first, later = _first_arrivals(spark), _later_arrivals(spark)
    for batch_id, records in enumerate((first, later)):
        curation.merge_trip_batch(state, records, cities, calendar, batch_id)
    assert len(plans) == 2 and not any("Window" in p for p in plans)
    expected = curate(first.unionByName(later), cities, calendar)
    assert _sorted(curation.state_curated(state)) == _sorted(curated_trips(expected))
    assert _sorted(curation.state_quarantine(state)) == _sorted(quarantined_trips(expected))


def test_live_facts_pack_the_many_partitions_of_the_stream_state(spark, monkeypatch):
    root = f"{shared_root(spark)}/streaming-tests/{uuid.uuid4().hex}"
    everything = _many_small_files(spark, f"{root}/landing")
    cores, partitions, upsert = spark.sparkContext.defaultParallelism, [], streaming.upsert_day_facts

    def watched(table, updates, batch_id):
        partitions.append(updates.rdd.getNumPartitions())
        return upsert(table, updates, batch_id)

    monkeypatch.setattr(streaming, "upsert_day_facts", watched)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        _run(streaming.start_live_facts(spark, f"{root}/landing", f"{root}/facts", f"{root}/checkpoint", max_bytes_per_trigger=1 << 20))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert partitions == [cores]
    facts = streaming.day_facts_table(spark, f"{root}/facts").read()
    assert {(r["city_id"], r["date"], r["trips"]) for r in facts.collect()} == {
        (r["city_id"], r["date"], r["trips"]) for r in trip_facts(everything, ["city_id", "date"]).collect()
    }
