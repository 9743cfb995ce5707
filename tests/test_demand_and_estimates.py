"""Shifts in demand, tariffs, fare levels, rating intervals and the nowcast against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabwise.plans import demand, estimates, loads
from cabwise.sources.tables import TripTables
from tests import builders as b


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return TripTables(spark, f"{data_root}/sf0.01")


def _cost(weeks, cuts):
    noise = Fraction(sum((x - y) ** 2 for x, y in zip(weeks, weeks[1:])), 2 * max(len(weeks) - 1, 1))
    total = 10 * noise * len(cuts)
    for s, e in zip([0, *cuts], [*cuts, len(weeks)]):
        mean = Fraction(sum(weeks[s:e]), e - s)
        total += sum((w - mean) ** 2 for w in weeks[s:e])
    return total


def test_stretches_cost_least():
    r = random.Random(1)
    for _ in range(60):
        n = r.randint(1, 9)
        weeks = [r.choice([0, 3, 3, 40]) + r.randint(0, 3) for _ in range(n)]
        best = min((_cost(weeks, cuts), k) for k in range(n) for cuts in itertools.combinations(range(1, n), k))
        found = demand.stretches(weeks)
        assert found[0][0] == 0 and found[-1][1] == n and all(x[1] == y[0] for x, y in zip(found, found[1:]))
        assert (_cost(weeks, [s for s, _ in found[1:]]), len(found) - 1) == best


def test_a_lasting_rise_is_found(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(140)]
    rows = [{"date": str(d)} for i, d in enumerate(days) for _ in range((2 if i < 70 else 5) + (i * 7) % 3 // 2)]
    facts = demand.trip_facts(b.trips(spark, rows), ["city_id", "date"])
    cities, calendar = b.cities(spark, [("AA01", "Aa"), ("BB01", "Bb")]), b.calendar(spark, "2023-12-30", "2024-05-21")
    got = demand.demand_shifts(facts, cities, calendar).orderBy("city_id", "first_day").collect()
    assert [(r.city_id, r.first_day, r.last_day) for r in got] == [
        ("AA01", days[0], days[69]), ("AA01", days[70], days[139]), ("BB01", days[0], days[139]),
    ]
    assert got[0].change_percentage is None and got[1].change_percentage > 90 and got[2].weekly_trips == 0


def test_tariffs_are_as_close_as_any_line(tables):
    trips = defaultdict(list)
    for r in tables.trips.where("fare_amount is not null and distance_travelled_km is not null").collect():
        trips[r.city_id].append((float(r.distance_travelled_km), float(r.fare_amount)))
    rows = estimates.fare_tariffs(tables.trips, tables.cities).collect()
    assert len(rows) > 20
    for r in rows:
        x, y = np.array(trips[r.city_id]).T
        base, slope = estimates.least_deviation_line(x, y, np.ones(len(x)))
        least = np.abs(y - base - slope * x).mean()
        for _ in range(3):  # no line nearby is better than the exact search's
            assert least <= np.abs(y - base * random.uniform(0.99, 1.01) - slope * random.uniform(0.99, 1.01) * x).mean() + 1e-9
        assert r.trips == len(x) and r.mean_deviation == pytest.approx(np.abs(y - r.base_fare - r.fare_per_km * x).mean())
        assert r.mean_deviation <= least + max(0.001 * least, 0.01)


def test_tariff_ignores_how_far_off_a_high_fare_is(spark):
    plain = [{"distance_travelled_km": str(k), "fare_amount": str(50 + 12 * k)} for k in range(1, 12)]
    cities = b.cities(spark, [("AA01", "Aa"), ("BB01", "one distance only")])
    for wrong in ("400.00", "9000000.00"):
        rows = plain + [{"distance_travelled_km": "5", "fare_amount": wrong}, {"fare_amount": None}, {"city_id": "BB01"}, {"city_id": "BB01"}]
        (r,) = estimates.fare_tariffs(b.trips(spark, rows), cities).collect()
        assert (r.city_id, r.trips) == ("AA01", 12) and r.base_fare == pytest.approx(50, abs=0.01) and r.fare_per_km == pytest.approx(12, abs=0.001)


def test_period_quantiles_keep_their_rank_error(spark, tables):
    summaries = estimates.fare_summaries(tables.trips).persist()
    rows = estimates.fare_quantiles_any_period(summaries, tables.calendar).collect()
    fares = defaultdict(list)
    for r in tables.trips.where("fare_amount is not null").select("city_id", F.trunc("date", "month").alias("m"), "fare_amount").collect():
        fares[r.city_id, r.m].append(float(r.fare_amount))
    assert len({(r.first_month, r.last_month) for r in rows}) == 18 * 19 // 2
    for r in rows:
        own = np.sort(np.concatenate([v for (c, m), v in fares.items() if c == r.city_id and r.first_month <= m <= r.last_month]))
        assert r.fare_count == len(own) and r.p50 <= r.p90 <= r.p99
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in own
            assert np.searchsorted(own, value) / len(own) <= q + 0.01 and np.searchsorted(own, value, "right") / len(own) >= q - 0.01


def test_rating_intervals_hold_the_middle_of_chance_means(tables):
    rows = estimates.rating_intervals(tables.trips, tables.cities, tables.rating_targets).collect()
    values = defaultdict(list)
    for r in tables.trips.select("city_id", "passenger_rating", "driver_rating").collect():
        for kind in ("passenger", "driver"):
            if r[f"{kind}_rating"] is not None:
                values[r.city_id, kind].append(r[f"{kind}_rating"])
    rng = np.random.default_rng(0)
    for r in rows:
        own = np.array(values[r.city_id, r.rating])
        means = rng.choice(own, (4000, len(own))).sum(1) / len(own)
        assert r.ratings == len(own) and r.mean_rating == pytest.approx(own.mean())
        assert (means < r.rating_low).mean() <= 0.04 and (means <= r.rating_low).mean() >= 0.01
        assert (means > r.rating_high).mean() <= 0.04 and (means >= r.rating_high).mean() >= 0.01
        target = r.target_rating
        expected = None if target is None else "Met/Exceeded" if r.rating_low >= float(target) else "Missed" if r.rating_high < float(target) else "Open"
        assert r.status == expected and (r.rating == "passenger" or target is None)


def test_nowcast_beats_the_plain_count(spark, tables):
    rows = loads.late_trip_nowcast(tables.trips, tables.cities, tables.calendar).collect()
    assert len(rows) == 31 * (1 + 2 + 3 * 16)
    for known, estimated, final in (("known_trips", "estimated_trips", "final_trips"), ("known_revenue", "estimated_revenue", "final_revenue")):
        plain = sum((float(r[known]) - float(r[final])) ** 2 for r in rows)
        assert sum((r[estimated] - float(r[final])) ** 2 for r in rows) <= plain
        together = defaultdict(lambda: np.zeros(2))
        for r in rows:
            together[r.as_of, r.month] += (float(r[known]) - float(r[final]), r[estimated] - float(r[final]))
        off = sum(v**2 for v in together.values())
        assert off[1] <= 0.75 * off[0]
    date = dt.date(2024, 12, 1)
    early = loads.late_trip_nowcast(tables.trips.where(F.col("ingested_at") < F.lit(dt.datetime(2024, 12, 1))), tables.cities, tables.calendar)
    again = {(r.city_id, r.month): r.estimated_trips for r in early.where(F.col("as_of") == F.lit(date)).collect()}
    assert again == pytest.approx({(r.city_id, r.month): r.estimated_trips for r in rows if r.as_of == date})
    versions = defaultdict(dict)
    for r in tables.trips.where("city_id = 'KV01'").collect():
        versions[r.trip_id][r.ingested_at] = r
    known = [max(t for t in v if t < dt.datetime(2024, 12, 1)) for v in versions.values() if min(v) < dt.datetime(2024, 12, 1)]
    assert known  # trips whose city was corrected are rare enough to compare within one
    (row,) = [r for r in rows if r.as_of == date and r.city_id == "KV01" and r.month == dt.date(2024, 11, 1)]
    count = sum(v[max(t for t in v if t < dt.datetime(2024, 12, 1))].date.strftime("%Y-%m") == "2024-11" for v in versions.values() if min(v) < dt.datetime(2024, 12, 1))
    assert abs(row.known_trips - count) <= 1
