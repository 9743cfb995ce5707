"""Typed rows from exported text: the INSERT lines of a SQL dump and headed CSV exports.

Both readers work on a frame of text lines ``(file_name, line_no, line)``, so a dump or
export of any size is parsed in parallel by executors with built-in string functions.
Nothing is inferred: each field is converted to its declared type, and a value that
does not convert exactly is an error (dump) or sends its line to quarantine (CSV).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.schemas import RAW_LINES

# A parenthesised value tuple; quoted strings may hold parentheses and escaped quotes.
TUPLE_PATTERN = r"\(((?:[^()']|'(?:[^'\\]|\\.|'')*')*)\)"
# One field with the blanks around it: a quoted string (quotes inside doubled or escaped) or plain text.
FIELD_PATTERN = r"(?:^|,)(\s*'(?:[^'\\]|\\.|'')*'\s*|[^',]*)"
# Strict text forms accepted for each declared type.
STRICT_FORMS = {
    "date": r"^\d{4}-\d{2}-\d{2}$",
    "int": r"^[+-]?\d+$",
    "bigint": r"^[+-]?\d+$",
}
DECIMAL_FORM = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# The scheme and host of a file URI (``file:``, ``s3a://bucket``), dropped to compare paths.
SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text files under ``folder`` (subfolders included) as ``(file_name, line_no,
    line)``, with ``file_name`` relative to ``folder`` (for example
    ``targets/monthly_target_trips.csv``) and 1-based line numbers per file.

    Files are read line by line in splits, so a large file is spread over many tasks.
    A task reads each of its splits in one go, so the lines of one split carry
    consecutive ids; a line's number is its place within its split plus the count of
    lines in the earlier splits of the same file, taken from one small row per split.
    """
    prefix = re.sub(SCHEME_AND_HOST, "", folder).rstrip("/") + "/"
    # File paths come URL-encoded; decode them (keeping a literal "+") to compare names.
    encoded = F.regexp_replace(F.regexp_replace(F.col("_metadata.file_path"), SCHEME_AND_HOST, ""), r"\+", "%2B")
    path = F.url_decode(encoded)
    relative = F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))).otherwise(path)
    raw = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        relative.alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["file_name", "_block"])
    line_no = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int")
    return numbered.select("file_name", line_no.alias("line_no"), "line").select(*[f.name for f in RAW_LINES.fields])


def _convert(raw: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """``(typed value, converts)`` for a raw text field; a null raw value converts to null."""
    kind = data_type.simpleString()
    typed = raw.try_cast(data_type)
    if isinstance(data_type, T.DecimalType):
        exact = raw.try_cast(T.DecimalType(38, 18)) == typed.cast(T.DecimalType(38, 18))
        ok = raw.rlike(DECIMAL_FORM) & typed.isNotNull() & exact
    elif kind in STRICT_FORMS:
        ok = raw.rlike(STRICT_FORMS[kind]) & typed.isNotNull()
    else:
        ok = typed.isNotNull()
    return typed, raw.isNull() | F.coalesce(ok, F.lit(False))


# --- SQL dump ------------------------------------------------------------------------


def dump_rows(lines: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """One typed row per value tuple of every ``INSERT INTO `table` VALUES`` line.

    Quoted fields lose their quotes, unquoted ``NULL`` is null.  A tuple with the wrong
    number of fields, a value that does not convert, or any text of the line that is not
    a tuple, a comma between tuples or the closing semicolon fails the job, so a dump
    that was cut off never loads in part (the checks are filters, so they run whatever
    is selected).
    """
    prefix = f"INSERT INTO `{table}` VALUES"
    inserts = lines.where(F.col("line").startswith(prefix))
    if inserts.isEmpty():
        raise ValueError(f"the dump holds no INSERT line for table {table}")
    values = F.substr("line", F.lit(len(prefix) + 1))
    # With every tuple written as (), which no tuple leaves behind, a whole line reads (),(),...,();
    outline = F.regexp_replace(F.regexp_replace(values, TUPLE_PATTERN, "()"), r"\s+", "")
    broken = F.raise_error(F.concat(F.lit(f"unreadable text in dump of {table}, line "), F.col("line_no").cast("string")))
    whole = inserts.where(F.when(F.replace(outline, F.lit("(),"), F.lit("")) == "();", F.lit(True)).otherwise(broken.cast("boolean")))
    tuples = whole.select(
        "line_no", F.posexplode(F.regexp_extract_all(values, F.lit(TUPLE_PATTERN), 1)).alias("pos", "tuple")
    ).withColumn("fields", F.regexp_extract_all("tuple", F.lit(FIELD_PATTERN), 1))
    typed_columns, checks = [], (F.size("fields") == len(schema.fields)) & (F.array_join("fields", ",") == F.col("tuple"))
    for i, field in enumerate(schema.fields):
        raw = F.trim(F.try_element_at(F.col("fields"), F.lit(i + 1)))
        quoted = raw.rlike(r"^'.*'$")
        unquoted = raw.substr(F.lit(2), F.length(raw) - 2)
        inner = F.regexp_replace(F.regexp_replace(unquoted, "''", "'"), r"\\(.)", "$1")
        value = F.when(raw == "NULL", F.lit(None).cast("string")).when(quoted, inner).otherwise(raw)
        typed, ok = _convert(value, field.dataType)
        typed_columns.append(typed.alias(field.name))
        checks = checks & ok
    failure = F.raise_error(F.concat(F.lit(f"unconvertible tuple in dump of {table}: "), F.col("tuple")))
    checked = tuples.where(F.when(checks, F.lit(True)).otherwise(failure.cast("boolean")))
    return checked.orderBy("line_no", "pos").select(*typed_columns)


# --- headed CSV ----------------------------------------------------------------------


def delimited_rows(lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of one headed, comma-separated, unquoted export.

    The header (first line) names the columns, in any order.  A later non-empty line is a
    row when it has as many fields as the header and every field converts; an empty
    field is null.  Other non-empty lines go to quarantine with ``line_no`` and text;
    empty lines are skipped.  Returns ``(rows, quarantine)``.
    """
    first = lines.orderBy("line_no").select("line_no", "line").first()
    if first is None:
        raise ValueError("the export is empty")
    header = first["line"].split(",")
    wanted = [f.name for f in schema.fields]
    if sorted(header) != sorted(wanted):
        raise ValueError(f"export header {header} does not name the columns {wanted}")
    data = lines.where((F.col("line_no") > first["line_no"]) & (F.col("line") != "")).withColumn(
        "fields", F.split("line", ",", -1)
    )
    typed_columns, valid = [], F.size("fields") == len(header)
    for field in schema.fields:
        raw = F.try_element_at(F.col("fields"), F.lit(header.index(field.name) + 1))
        value = F.when(raw == "", F.lit(None).cast("string")).otherwise(raw)
        typed, ok = _convert(value, field.dataType)
        typed_columns.append(typed.alias(field.name))
        valid = valid & ok
    flagged = data.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    rows = flagged.where("_valid").orderBy("line_no").select(*typed_columns)
    quarantine = flagged.where(~F.col("_valid")).select(
        "line_no",
        "line",
        F.when(F.size("fields") != len(header), F.lit("field_count")).otherwise(F.lit("unconvertible")).alias(
            "reason"
        ),
    )
    return rows, quarantine
