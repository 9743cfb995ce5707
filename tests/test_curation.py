"""Curation, batch merges and incremental facts on small made-up records."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from cabwise.operators.curation import curate, curated_trips, quarantined_trips
from cabwise.operators.quality import constraint_violations
from cabwise import schemas
from cabwise.plans import curation
from cabwise.plans.audits import duplicate_trip_ids, validate_calendar
from cabwise.workspace import shared_root
from tests import builders as B


def _records(spark):
    # Made-up trip records: a correction, an exact repeat, an invalid correction of a
    # valid trip, case variants and an id-less record.
    return B.trips(
        spark,
        [
            {"trip_id": "T1", "fare_amount": "10.00", "ingested_at": "2024-01-10 10:00:00"},
            {"trip_id": "T1", "fare_amount": "12.00", "ingested_at": "2024-01-11 10:00:00"},
            {"trip_id": "T1", "fare_amount": "12.00", "ingested_at": "2024-01-11 10:00:00"},
            {"trip_id": "T2", "city_id": " aa01 ", "passenger_type": "REPEATED"},
            {"trip_id": "T3", "ingested_at": "2024-01-10 09:00:00"},
            {"trip_id": "T3", "city_id": "ZZ99", "ingested_at": "2024-02-01 09:00:00"},
            {"trip_id": "T4", "date": "2024-05-01", "ingested_at": "2024-05-02 09:00:00"},
            {"trip_id": None},
        ],
    )


def _dims(spark):
    return B.cities(spark, [("AA01", "Alpha")]), B.calendar(spark, "2024-01-01", "2024-04-30")


def test_curation_keeps_latest_valid_versions(spark):
    cities, calendar = _dims(spark)
    classified = curate(_records(spark), cities, calendar)
    clean = {r["trip_id"]: r for r in curated_trips(classified).collect()}
    assert set(clean) == {"T1", "T2"}
    assert clean["T1"]["fare_amount"] == 12
    assert (clean["T2"]["city_id"], clean["T2"]["passenger_type"]) == ("AA01", "repeated")
    rejected = sorted((r["trip_id"] or "", r["reason"]) for r in quarantined_trips(classified).collect())
    assert rejected == [("", "trip_id_null"), ("T3", "city_unknown"), ("T4", "date_outside_calendar")]


def _state(spark):
    return curation.trip_state(spark, f"{shared_root(spark)}/tests/{uuid.uuid4().hex}")


def test_merge_in_batches_equals_full_curation_and_is_idempotent(spark):
    cities, calendar = _dims(spark)
    records = _records(spark)
    full = sorted(map(tuple, curated_trips(curate(records, cities, calendar)).collect()))
    state = _state(spark)
    cut = F.col("ingested_at") < F.lit("2024-01-11 00:00:00").cast("timestamp_ntz")
    curation.merge_trip_batch(state, records.where(cut), cities, calendar, 0)
    first = state.latest()
    curation.merge_trip_batch(state, records.where(~cut), cities, calendar, 1)
    assert sorted(map(tuple, curation.state_curated(state).collect())) == full
    assert curation.merge_trip_batch(state, records.where(~cut), cities, calendar, 1) is None
    curation.merge_trip_batch(state, records.where(~cut), cities, calendar, None)
    assert sorted(map(tuple, curation.state_curated(state).collect())) == full
    assert sorted(map(tuple, curation.state_curated(state).collect())) != sorted(
        map(tuple, curated_trips(state.read(commit=first).withColumn("reason", F.col("reason"))).collect())
    )


def test_settled_batches_equal_full_curation_and_leave_other_months_alone(spark):
    cities, calendar = _dims(spark)
    # Made-up corrections: T1 moves to February, T9 stays alone in March.
    records = _records(spark).unionByName(
        B.trips(spark, [{"trip_id": "T1", "date": "2024-02-03", "ingested_at": "2024-02-05 10:00:00"}, {"trip_id": "T9", "date": "2024-03-03", "ingested_at": "2024-01-01 10:00:00"}])
    )
    state = _state(spark)
    cut = F.col("ingested_at") < F.lit("2024-01-11 00:00:00").cast("timestamp_ntz")
    assert curation.settle_batches(state) is None
    for batch_id, batch in enumerate([records.where(cut), records.where(~cut)]):
        before = state.latest()
        curation.merge_trip_batch(state, batch, cities, calendar, batch_id)
        if before:  # a merge rewrites nothing that is stored
            assert before.parts.items() <= state.latest().parts.items()
        settled = curation.settle_batches(state)
        if before:
            same = {k for k, p in settled.parts.items() if before.parts.get(k) == p}
            assert same == {"snapshot_part=2024-03-01"}
    full = curate(records, cities, calendar)
    assert sorted(map(tuple, curation.state_curated(state).collect())) == sorted(map(tuple, curated_trips(full).collect()))
    assert sorted(map(tuple, curation.state_quarantine(state).collect()), key=repr) == sorted(map(tuple, quarantined_trips(full).collect()), key=repr)
    assert curation.merge_trip_batch(state, records, cities, calendar, 1) is None


def test_stopped_merge_leaves_previous_version(spark):
    cities, calendar = _dims(spark)
    records = _records(spark)
    state = _state(spark)
    curation.merge_trip_batch(state, records, cities, calendar, 0)
    before = sorted(map(tuple, curation.state_curated(state).collect()))
    # A merge that wrote data but stopped before its commit: only a data folder appears.
    records.write.parquet(f"{state.root}/data/{uuid.uuid4().hex}")
    assert sorted(map(tuple, curation.state_curated(state).collect())) == before
    # One that stopped while writing its commit record leaves a folder without the record.
    records.limit(0).write.csv(f"{state.root}/_commits/{1:012d}-{uuid.uuid4().hex}/_temporary/0")
    again = curation.trip_state(spark, state.root)
    curation.merge_trip_batch(again, records, cities, calendar, 1)
    assert again.latest().version == 1
    assert sorted(map(tuple, curation.state_curated(again).collect())) == before


def test_records_without_id_are_quarantined_alike_by_merge_and_full_curation(spark):
    cities, calendar = _dims(spark)
    one = _records(spark).limit(1).withColumn("trip_id", F.lit(None).cast("string"))
    # the same record twice, and once with its city code written differently
    raw = one.unionByName(one).unionByName(one.withColumn("city_id", F.concat(F.col("city_id"), F.lit(" "))))
    state = _state(spark)
    for batch_id in range(2):
        curation.merge_trip_batch(state, raw, cities, calendar, batch_id)
    merged = curation.state_quarantine(state)
    full = quarantined_trips(curation.curate(raw, cities, calendar))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))
    assert full.count() == 2


def test_fold_facts_batches_equals_full_aggregate(spark):
    records = _records(spark)
    table = curation.facts_table(spark, f"{shared_root(spark)}/tests/{uuid.uuid4().hex}")
    months = [(202401, records.where(F.month("ingested_at") == 1)), (202402, records.where(F.month("ingested_at") == 2)),
              (202405, records.where(F.month("ingested_at") == 5))]
    curation.fold_facts_batches(table, months)
    curation.fold_facts_batches(table, months[:1])
    got = sorted(map(tuple, table.read().collect()), key=repr)
    want = sorted(map(tuple, curation.city_month_facts(records).collect()), key=repr)
    assert got == want


def test_constraint_violations_count_every_row_of_a_repeated_key(spark):
    targets = B.monthly(
        spark,
        schemas.TRIP_TARGETS,
        [("2024-01-01", "AA01", 1), ("2024-01-01", "AA01", 2), ("2024-01-01", "AA01", 3), ("2024-02-01", "TOOLONG", 1)],
    )
    report = {r["rule"]: r["violations"] for r in constraint_violations(targets, schemas.TRIP_TARGETS_SPEC).collect()}
    assert report == {"primary_key": 3, "not_null_month": 0, "not_null_city_id": 0, "max_length_city_id": 1}


def test_curation_reports_counts_and_partitions_by_month(spark, caplog):
    cities, calendar = _dims(spark)
    records = _records(spark)
    with caplog.at_level("INFO", logger="cabwise.plans.curation"):
        curation.publish_curation(spark, records, cities, calendar)
    assert f"{records.count()} records read" in caplog.text
    parts = {r["partition"].split("/")[1] for r in spark.sql("SHOW PARTITIONS trips.trip_versions").collect()}
    assert all(p.startswith("trip_month=") for p in parts)


def test_a_calendar_row_without_date_breaks_every_rule(spark):
    row = [(None, None, None, "Weekday")]
    report = {r["rule"]: r["violations"] for r in validate_calendar(spark.createDataFrame(row, schemas.CALENDAR)).collect()}
    assert report["day_type"] == report["month_name"] == report["start_of_month"] == 1


def test_one_very_frequent_trip_is_counted_once_for_all_its_rows(spark):
    rows = B.trips(spark, [{"trip_id": "T1"}] * 40 + [{"trip_id": "T1", "driver_rating": 3}, {"trip_id": "T2"}])
    assert [tuple(r)[:3] for r in duplicate_trip_ids(rows).collect()] == [("T1", 41, 2)]
