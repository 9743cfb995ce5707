"""Catalog sinks: replacing, appending and keyed appends, on made-up target rows."""

from __future__ import annotations

import threading
import uuid

import pytest

from cabwise import schemas
from cabwise.plans import loading
from cabwise.sources.catalog import replace_table
from cabwise.sources.snapshots import SnapshotTable
from cabwise.sources.text_exports import dump_rows
from cabwise.workspace import fresh_dir
from tests.builders import day, monthly


def _table() -> str:
    return f"t_{uuid.uuid4().hex[:12]}"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_drops_the_old_rows(spark):
    table = _table()
    first = monthly(spark, schemas.TRIP_TARGETS, [("2024-01-01", "AA01", 1), ("2024-02-01", "AA01", 2)])
    second = monthly(spark, schemas.TRIP_TARGETS, [("2024-03-01", "BB01", None)])
    replace_table(first, "sink_tests", table)
    name = replace_table(second, "sink_tests", table)
    assert _rows(spark.table(name)) == [(day("2024-03-01"), "BB01", None)]


def test_readers_never_find_a_table_being_replaced_empty(spark):
    table, seen, done = _table(), [], threading.Event()
    name = replace_table(monthly(spark, schemas.TRIP_TARGETS, [("2024-01-01", "AA01", 0)]), "sink_tests", table)
    earlier = spark.table(name)

    def read():
        while not done.is_set():
            seen.append([r["total_target_trips"] for r in spark.table(name).collect()])

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for n in range(1, 6):
            replace_table(monthly(spark, schemas.TRIP_TARGETS, [("2024-01-01", "AA01", n)]), "sink_tests", table)
    finally:
        done.set()
        reader.join()
    assert seen and all(len(rows) == 1 for rows in seen)
    assert [r["total_target_trips"] for r in earlier.collect()] == [0]


def test_a_replaced_table_may_change_its_columns(spark):
    table = _table()
    replace_table(spark.range(3), "sink_tests", table)
    name = replace_table(spark.range(2).selectExpr("id as other", "'x' as label"), "sink_tests", table)
    assert _rows(spark.table(name)) == [(0, "x"), (1, "x")]


def test_keyed_append_refuses_present_and_repeated_keys(spark):
    table = SnapshotTable(spark, fresh_dir(spark, "a folder with blanks"), schemas.TRIP_TARGETS)
    table.commit(monthly(spark, schemas.TRIP_TARGETS, [("2024-01-01", "AA01", 1)]), set(), None, None)
    batch = monthly(
        spark,
        schemas.TRIP_TARGETS,
        [
            ("2024-01-01", "AA01", 9),  # key already present
            ("2024-02-01", "AA01", 2),  # new
            ("2024-03-01", "BB01", 3),  # sent twice in the batch
            ("2024-03-01", "BB01", 4),
            ("2024-03-01", "bb01", 5),  # differs in case only: a different key
            ("2024-04-01", None, 6),  # no whole key
        ],
    )
    after, refused = loading.append_new_keys(table, batch, ["month", "city_id"])
    assert _rows(after) == [
        (day("2024-01-01"), "AA01", 1),
        (day("2024-02-01"), "AA01", 2),
        (day("2024-03-01"), "bb01", 5),
    ]
    assert sorted((r["city_id"] or "", r["total_target_trips"], r["reason"]) for r in refused.collect()) == [
        ("", 6, "key_null"),
        ("AA01", 9, "key_present"),
        ("BB01", 3, "key_repeated_in_batch"),
        ("BB01", 4, "key_repeated_in_batch"),
    ]


def test_a_stopped_append_adds_nothing(spark, monkeypatch):
    table = SnapshotTable(spark, fresh_dir(spark, "append"), schemas.TRIP_TARGETS)
    table.commit(monthly(spark, schemas.TRIP_TARGETS, [("2024-01-01", "AA01", 1)]), set(), None, None)
    batch = monthly(spark, schemas.TRIP_TARGETS, [("2024-02-01", "AA01", 2)])

    def stopped(*_args, **_kwargs):
        raise RuntimeError("stopped before the commit record")

    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", stopped)  # the record is the last thing an append writes
        with pytest.raises(RuntimeError):
            loading.append_new_keys(table, batch, ["month", "city_id"])
    assert _rows(SnapshotTable(spark, table.root, table.schema).read()) == [(day("2024-01-01"), "AA01", 1)]
    after, _ = loading.append_new_keys(table, batch, ["month", "city_id"])
    assert _rows(after) == [(day("2024-01-01"), "AA01", 1), (day("2024-02-01"), "AA01", 2)]


DUMP = "INSERT INTO `city_target_passenger_rating` VALUES "


# Made-up dump lines that were cut off or damaged.
@pytest.mark.parametrize("values", ["('AA01','7.50'),('BB01','8.0", "('AA01','7.50'),('BB01,'8.00'),('CC01','9.00');", "('AA01','7.50'),;", "('AA01','7.50')", "('AA01','7.50'),T,('BB01','8.00');", "('AA01','7.50'),T;"])
def test_a_damaged_dump_fails(spark, values):
    lines = spark.createDataFrame([("planning_backup.sql", 1, DUMP + values)], schemas.RAW_LINES)
    with pytest.raises(Exception, match="unreadable text|unconvertible"):
        dump_rows(lines, "city_target_passenger_rating", schemas.RATING_TARGETS_SPEC.schema).collect()


def test_quotes_and_commas_inside_dump_values(spark):
    lines = spark.createDataFrame([("planning_backup.sql", 1, DUMP + r"('A\'1','7.50'), ('B,''2',NULL);")], schemas.RAW_LINES)
    rows = dump_rows(lines, "city_target_passenger_rating", schemas.RATING_TARGETS_SPEC.schema).collect()
    assert [r[0] for r in rows] == ["A'1", "B,'2"]


def test_a_load_that_breaks_its_key_writes_nothing(spark):
    good = ["INSERT INTO `city_target_passenger_rating` VALUES ('AA01','7.50'),('BB01','8.00');"]
    # Made-up dump text whose second INSERT repeats a key.
    bad = good + ["INSERT INTO `city_target_passenger_rating` VALUES ('AA01','6.00');"]

    def lines(texts):
        rows = [("planning_backup.sql", i + 1, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, schemas.RAW_LINES)

    before = _rows(loading.restore_from_dump(spark, lines(good), schemas.RATING_TARGETS_SPEC))
    with pytest.raises(ValueError):
        loading.restore_from_dump(spark, lines(bad), schemas.RATING_TARGETS_SPEC)
    assert _rows(spark.table("`targets`.`city_target_passenger_rating`")) == before
