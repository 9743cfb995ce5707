"""Dump and CSV loaders on small made-up exports."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cabwise import schemas
from cabwise.plans import loading
from cabwise.sources.text_exports import delimited_rows, dump_rows, read_lines
from tests.builders import day

# A made-up dump: comments, settings, two tables, a NULL value and a quoted comma.
DUMP = [
    "-- made-up dump for the test",
    "/*!40101 SET NAMES utf8mb4 */;",
    "CREATE TABLE `monthly_target_trips` (",
    "INSERT INTO `city_target_passenger_rating` VALUES ('AA01','7.50'),('BB01',NULL);",
    "INSERT INTO `monthly_target_trips` VALUES ('2024-01-01','AA01',120),('2024-02-01','AA01',NULL);",
    "INSERT INTO `monthly_target_trips` VALUES ('2024-01-01','B,1',7),('2024-01-01','AA01',120);",
    "UNLOCK TABLES;",
]


def _lines(spark, texts, name="planning_backup.sql"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], schemas.RAW_LINES)


def test_dump_returns_only_requested_table_with_real_nulls(spark):
    rows = dump_rows(_lines(spark, DUMP), "monthly_target_trips", schemas.TRIP_TARGETS).collect()
    assert [tuple(r) for r in rows] == [
        (day("2024-01-01"), "AA01", 120),
        (day("2024-02-01"), "AA01", None),
        (day("2024-01-01"), "B,1", 7),
        (day("2024-01-01"), "AA01", 120),
    ]
    ratings = dump_rows(_lines(spark, DUMP), "city_target_passenger_rating", schemas.RATING_TARGETS).collect()
    assert [tuple(r) for r in ratings] == [("AA01", Decimal("7.50")), ("BB01", None)]


def test_dump_fails_on_bad_tuple_or_missing_table(spark):
    bad = DUMP + ["INSERT INTO `monthly_target_trips` VALUES ('2024-13-01','AA01',1);"]
    with pytest.raises(Exception):
        dump_rows(_lines(spark, bad), "monthly_target_trips", schemas.TRIP_TARGETS).count()
    with pytest.raises(ValueError):
        dump_rows(_lines(spark, DUMP), "monthly_target_new_passengers", schemas.NEW_PASSENGER_TARGETS)


def test_csv_quarantines_malformed_lines(spark):
    # Made-up export with a repeated line, a malformed line, a short line and an empty last line.
    lines = [
        "month,city_id,total_target_trips",
        "2024-01-01,AA01,10",
        "2024-01-01,AA01,10",
        "2024-13-01,KV01,abc",
        "2024-02-01,AA01",
        "2024-03-01,AA01,",
        "",
    ]
    rows, quarantine = delimited_rows(_lines(spark, lines, "t.csv"), schemas.TRIP_TARGETS)
    assert [tuple(r) for r in rows.collect()] == [
        (day("2024-01-01"), "AA01", 10),
        (day("2024-01-01"), "AA01", 10),
        (day("2024-03-01"), "AA01", None),
    ]
    assert sorted((r["line_no"], r["reason"]) for r in quarantine.collect()) == [
        (4, "unconvertible"),
        (5, "field_count"),
    ]


def test_csv_decimal_must_be_exact(spark):
    lines = ["city_id,target_avg_passenger_rating", "AA01,7.5", "BB01,7.555", "CC01,"]
    rows, quarantine = delimited_rows(_lines(spark, lines, "r.csv"), schemas.RATING_TARGETS)
    assert [tuple(r) for r in rows.collect()] == [("AA01", Decimal("7.50")), ("CC01", None)]
    assert [r["line_no"] for r in quarantine.collect()] == [3]


def test_read_lines_numbers_lines_across_many_splits(spark, tmp_path):
    # Made-up text files: blank lines, Windows line ends, a long line crossing split
    # boundaries, and a file that ends without a newline.
    texts = {
        "a b.sql": "".join(f"line {i}{' x' * (i % 13)}\n" for i in range(1, 400)) + "\n\nlast\n",
        "c+d.csv": "month,city_id,total_target_trips\r\n" + "2024-01-01,AA01,5\r\n" * 50 + ("y" * 700) + "\nend",
    }
    folder = tmp_path / "with space"
    folder.mkdir()
    for name, text in texts.items():
        (folder / name).write_text(text, newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 4
        rows = read_lines(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in rows)
    expected = sorted(
        (name, i, line.rstrip("\r"))
        for name, text in texts.items()
        for i, line in enumerate(text.split("\n")[:-1] if text.endswith("\n") else text.split("\n"), start=1)
    )
    assert got == expected


def test_loaders_read_export_files_from_a_folder(spark, tmp_path):
    # The made-up dump sits at the top of the folder and a made-up CSV export in a
    # subfolder, as an export job leaves them.
    (tmp_path / "planning_backup.sql").write_text("\n".join(DUMP) + "\n")
    (tmp_path / "targets").mkdir()
    (tmp_path / "targets" / "monthly_target_trips.csv").write_text(
        "month,city_id,total_target_trips\n2024-01-01,AA01,10\n2024-13-01,KV01,abc\n\n"
    )
    lines = read_lines(spark, str(tmp_path))
    names = {r["file_name"] for r in lines.select("file_name").distinct().collect()}
    assert names == {"planning_backup.sql", "targets/monthly_target_trips.csv"}
    restored = loading.restore_from_dump(spark, lines, schemas.RATING_TARGETS_SPEC)
    assert sorted(tuple(r) for r in restored.collect()) == [("AA01", Decimal("7.50")), ("BB01", None)]
    exported = loading.load_export(spark, lines, schemas.TRIP_TARGETS_SPEC)
    assert [tuple(r) for r in exported.collect()] == [(day("2024-01-01"), "AA01", 10)]
