"""Relations that must hold between reports, and results that must not depend on how
the input happens to be partitioned."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cabwise.operators.curation import curate, curated_trips
from cabwise.operators.facts import trip_facts
from cabwise.sources.tables import TripTables
from tests.conftest import normalised


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return TripTables(spark, small_dir)


def _per_city(rows, count_column):
    totals = defaultdict(int)
    for r in rows:
        totals[r["city_name"]] += r[count_column]
    return dict(totals)


def test_curation_picks_the_same_versions_however_rows_are_split(tables):
    def clean(trips):
        rows = curated_trips(curate(trips, tables.cities, tables.calendar)).collect()
        return sorted(normalised(rows), key=repr)

    base = clean(tables.trips)
    assert clean(tables.trips.repartition(11)) == base
    assert clean(tables.trips.repartition(3, "city_id").sortWithinPartitions(F.col("ingested_at").asc())) == base
