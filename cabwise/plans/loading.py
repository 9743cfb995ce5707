"""Loading the planning targets and the dimensions into typed catalog tables.

Targets arrive as a database dump and as CSV exports (text lines).  Each loader parses
with the declared schema, checks the declared key, not-null columns and city code
length, and only then replaces the table in its namespace.  Dimensions are published
the same way into the trips namespace.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise import schemas
from cabwise.operators.quality import constraint_violations, require_clean
from cabwise.sources.catalog import replace_table
from cabwise.sources.snapshots import SnapshotTable
from cabwise.sources.tables import TripTables
from cabwise.sources.text_exports import delimited_rows, dump_rows

DUMP_FILE = "planning_backup.sql"
TARGETS_NAMESPACE = "targets"
EXPORTS_NAMESPACE = "targets_export"
TRIPS_NAMESPACE = "trips"


def _lines(raw: DataFrame, file_name: str) -> DataFrame:
    return raw.where(F.col("file_name") == file_name)


def export_file(spec: schemas.TableSpec) -> str:
    """The CSV export holding a target table."""
    return f"targets/{schemas.DUMP_TABLE_NAMES[spec.name]}.csv"


# --- dump ----------------------------------------------------------------------------


def restore_from_dump(spark: SparkSession, raw: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Restore one target table from the dump's INSERT lines and publish it.

    Validates the declared key, not-null columns and city code length before writing;
    any violation stops the load with nothing written.  Returns the published table.
    """
    dump_table = schemas.DUMP_TABLE_NAMES[spec.name]
    rows = dump_rows(_lines(raw, DUMP_FILE), dump_table, spec.schema)
    require_clean(
        constraint_violations(rows, spec),
        f"dump of {dump_table}",
        extra_blocking=[f"max_length_{c}" for c, _ in spec.max_lengths],
    )
    return spark.table(replace_table(rows, TARGETS_NAMESPACE, dump_table))


def dump_trip_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = TripTables(spark, source_dir).raw_target_files
    return restore_from_dump(spark, raw, schemas.TRIP_TARGETS_SPEC)


def dump_new_passenger_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = TripTables(spark, source_dir).raw_target_files
    return restore_from_dump(spark, raw, schemas.NEW_PASSENGER_TARGETS_SPEC)


def dump_rating_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = TripTables(spark, source_dir).raw_target_files
    return restore_from_dump(spark, raw, schemas.RATING_TARGETS_SPEC)


def _dump_sql(spec: schemas.TableSpec) -> str:
    """Reference SQL of a dump restore: every value tuple of the table's INSERT lines, typed."""
    prefix = f"INSERT INTO `{schemas.DUMP_TABLE_NAMES[spec.name]}` VALUES"
    typed = []
    for i, field in enumerate(spec.schema.fields, start=1):
        raw = f"trim(f[{i}])"
        value = f"CASE WHEN {raw} = 'NULL' THEN NULL WHEN {raw} LIKE '''%''' THEN {raw}[2:-2] ELSE {raw} END"
        typed.append(f"CAST({value} AS {field.dataType.simpleString().upper()}) AS {field.name}")
    return f"""
WITH t AS (SELECT unnest(regexp_extract_all(line[{len(prefix) + 1}:], '\\(([^()]*)\\)', 1)) AS tuple
           FROM raw_target_files
           WHERE file_name = '{DUMP_FILE}' AND starts_with(line, '{prefix}')),
d AS (SELECT string_split(tuple, ',') AS f FROM t)
SELECT {", ".join(typed)} FROM d
"""


DUMP_TRIP_TARGETS_SQL = _dump_sql(schemas.TRIP_TARGETS_SPEC)
DUMP_NEW_PASSENGER_TARGETS_SQL = _dump_sql(schemas.NEW_PASSENGER_TARGETS_SPEC)
DUMP_RATING_TARGETS_SQL = _dump_sql(schemas.RATING_TARGETS_SPEC)


# --- CSV exports ---------------------------------------------------------------------


def load_export(spark: SparkSession, raw: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Typed load of one target CSV export; malformed lines go to a quarantine table.

    Writes ``targets_export.<table>`` and ``targets_export.<table>_quarantine`` and
    returns the typed rows as written.
    """
    rows, quarantine = delimited_rows(_lines(raw, export_file(spec)), spec.schema)
    name = schemas.DUMP_TABLE_NAMES[spec.name]
    replace_table(quarantine, EXPORTS_NAMESPACE, f"{name}_quarantine")
    return spark.table(replace_table(rows, EXPORTS_NAMESPACE, name))


def csv_trip_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_export(spark, TripTables(spark, source_dir).raw_target_files, schemas.TRIP_TARGETS_SPEC)


def csv_new_passenger_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_export(spark, TripTables(spark, source_dir).raw_target_files, schemas.NEW_PASSENGER_TARGETS_SPEC)


def csv_rating_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_export(spark, TripTables(spark, source_dir).raw_target_files, schemas.RATING_TARGETS_SPEC)


def _export_sql(spec: schemas.TableSpec) -> str:
    """Reference SQL of a CSV export load: well-formed data lines, typed."""
    fields = spec.schema.fields
    checks, typed = [f"len(f) = {len(fields)}"], []
    for i, field in enumerate(fields, start=1):
        raw = f"nullif(f[{i}], '')"
        kind = field.dataType.simpleString()
        if kind == "date":
            ok = f"(regexp_full_match({raw}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND TRY_CAST({raw} AS DATE) IS NOT NULL)"
            value = f"TRY_CAST({raw} AS DATE)"
        elif kind == "int":
            ok = f"(regexp_full_match({raw}, '[+-]?\\d+') AND TRY_CAST({raw} AS INTEGER) IS NOT NULL)"
            value = f"TRY_CAST({raw} AS INTEGER)"
        elif kind.startswith("decimal"):
            ok = (
                f"(regexp_full_match({raw}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') "
                f"AND TRY_CAST({raw} AS {kind.upper()}) = TRY_CAST({raw} AS DECIMAL(38,18)))"
            )
            value = f"TRY_CAST({raw} AS {kind.upper()})"
        else:
            ok, value = "TRUE", raw
        checks.append(f"({raw} IS NULL OR coalesce({ok}, FALSE))")
        typed.append(f"{value} AS {field.name}")
    return f"""
WITH l AS (SELECT line_no, line FROM raw_target_files WHERE file_name = '{export_file(spec)}'),
d AS (SELECT line_no, string_split(line, ',') AS f FROM l
      WHERE line_no > (SELECT min(line_no) FROM l) AND line <> '')
SELECT {", ".join(typed)} FROM d WHERE {" AND ".join(checks)}
"""


CSV_TRIP_TARGETS_SQL = _export_sql(schemas.TRIP_TARGETS_SPEC)
CSV_NEW_PASSENGER_TARGETS_SQL = _export_sql(schemas.NEW_PASSENGER_TARGETS_SPEC)
CSV_RATING_TARGETS_SQL = _export_sql(schemas.RATING_TARGETS_SPEC)


# --- targets_export_reconcile --------------------------------------------------------


def _side(rows: DataFrame, value: str, prefix: str) -> DataFrame:
    return rows.groupBy("month", "city_id").agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.when(F.count(F.lit(1)) == 1, F.max(value)).alias(f"{prefix}_target"),
    )


def targets_export_reconcile(dump: DataFrame, export: DataFrame) -> DataFrame:
    """Trip targets of the dump against the CSV export, key by key."""
    joined = _side(dump, "total_target_trips", "dump").join(
        _side(export, "total_target_trips", "csv"), ["month", "city_id"], "full_outer"
    )
    dump_rows_, csv_rows_ = F.coalesce("dump_rows", F.lit(0)), F.coalesce("csv_rows", F.lit(0))
    status = (
        F.when(csv_rows_ == 0, F.lit("only_dump"))
        .when(dump_rows_ == 0, F.lit("only_csv"))
        .when((dump_rows_ > 1) | (csv_rows_ > 1), F.lit("repeated"))
        .when(~F.col("dump_target").eqNullSafe(F.col("csv_target")), F.lit("differs"))
        .otherwise(F.lit("match"))
    )
    return joined.select(
        "month",
        "city_id",
        dump_rows_.cast("bigint").alias("dump_rows"),
        csv_rows_.cast("bigint").alias("csv_rows"),
        F.col("dump_target").cast("int"),
        F.col("csv_target").cast("int"),
        status.alias("status"),
    ).orderBy("month", "city_id")


TARGETS_EXPORT_RECONCILE_SQL = f"""
WITH dump AS ({DUMP_TRIP_TARGETS_SQL}),
csv AS ({CSV_TRIP_TARGETS_SQL}),
a AS (SELECT month, city_id, count(*) AS n, CASE WHEN count(*) = 1 THEN max(total_target_trips) END AS v
      FROM dump GROUP BY month, city_id),
b AS (SELECT month, city_id, count(*) AS n, CASE WHEN count(*) = 1 THEN max(total_target_trips) END AS v
      FROM csv GROUP BY month, city_id)
SELECT coalesce(a.month, b.month) AS month, coalesce(a.city_id, b.city_id) AS city_id,
       CAST(coalesce(a.n, 0) AS BIGINT) AS dump_rows, CAST(coalesce(b.n, 0) AS BIGINT) AS csv_rows,
       a.v AS dump_target, b.v AS csv_target,
       CASE WHEN b.n IS NULL THEN 'only_dump' WHEN a.n IS NULL THEN 'only_csv'
            WHEN a.n > 1 OR b.n > 1 THEN 'repeated'
            WHEN a.v IS DISTINCT FROM b.v THEN 'differs' ELSE 'match' END AS status
FROM a FULL OUTER JOIN b ON a.month = b.month AND a.city_id = b.city_id
ORDER BY month, city_id
"""


def targets_export_reconcile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = TripTables(spark, source_dir).raw_target_files
    spec = schemas.TRIP_TARGETS_SPEC
    dump = dump_rows(_lines(raw, DUMP_FILE), schemas.DUMP_TABLE_NAMES[spec.name], spec.schema)
    export, _ = delimited_rows(_lines(raw, export_file(spec)), spec.schema)
    return targets_export_reconcile(dump, export)


# --- append_trip_targets -------------------------------------------------------------


def append_new_keys(table: SnapshotTable, batch: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Append the batch rows whose key is new to ``table``; refuse the others.

    A row is refused when part of its key is null, its key is already in the table, or
    its key occurs more than once in the batch.  The accepted rows become one new part of
    the table in a single commit: existing rows are not rewritten, and a stopped append
    adds nothing.  Returns ``(table after the append, refused rows with their reason)``;
    the refused rows are stored beside the table.
    """
    spark, base = table.spark, table.latest()
    existing = table.read(commit=base).select(*key).distinct().withColumn("_present", F.lit(True))
    per_key = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("_batch_rows"))
    no_key = reduce(or_, (F.col(c).isNull() for c in key))
    reason = (
        F.when(no_key, F.lit("key_null"))
        .when(F.col("_present"), F.lit("key_present"))
        .when(F.col("_batch_rows") > 1, F.lit("key_repeated_in_batch"))
    )
    flagged = batch.join(per_key, key, "left").join(existing, key, "left").select(*batch.columns, reason.alias("reason"))
    part = uuid.uuid4().hex
    refusals = f"{table.root}/refused/{part}"
    flagged.where(F.col("reason").isNotNull()).write.parquet(refusals)
    accepted = flagged.where(F.col("reason").isNull()).drop("reason")
    SnapshotTable(spark, table.root, table.schema, F.lit(part)).commit(accepted, set(), None, base)
    after = SnapshotTable(spark, table.root, table.schema, table.partition)
    return after.read(), spark.read.schema(flagged.schema).parquet(refusals)


# --- dimensions ----------------------------------------------------------------------


def publish_dimensions(spark: SparkSession, cities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Replace ``trips.dim_city`` and ``trips.dim_date`` after checking the city key.

    Repeated, null or over-long city ids stop the write.  Returns the city table as written.
    """
    report = constraint_violations(cities, schemas.CITIES_SPEC)
    require_clean(report, "city dimension", extra_blocking=["max_length_city_id"])
    replace_table(calendar.select(*[f.name for f in schemas.CALENDAR.fields]), TRIPS_NAMESPACE, "dim_date")
    return spark.table(
        replace_table(cities.select(*[f.name for f in schemas.CITIES.fields]), TRIPS_NAMESPACE, "dim_city")
    )


def load_dimension_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = TripTables(spark, source_dir)
    return publish_dimensions(spark, t.cities, t.calendar)


LOAD_DIMENSION_TABLES_SQL = "SELECT city_id, city_name FROM city_dim"
