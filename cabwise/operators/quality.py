"""Declared-constraint checks: primary key, not-null columns and text length.

Each check is an aggregate that returns one ``(rule, violations)`` row per rule, zero
counts included, so a load can be stopped before anything is written.  Key checks
pre-aggregate by key (one row per key crosses the shuffle), never collect rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.schemas import TableSpec


def _rules_frame(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One aggregate pass computing every row-level rule, unpivoted to (rule, violations)."""
    row = df.agg(*[F.coalesce(expr, F.lit(0)).cast("bigint").alias(f"r{i}") for i, (_, expr) in enumerate(rules)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations")) for i, (name, _) in enumerate(rules)])
    )
    return row.select(stacked.alias("s")).select("s.rule", "s.violations")


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key has a null part or equals another row's key (a key on 3 rows adds 3).

    One row, column ``violations``.
    """
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    bad = F.when(any_null | (F.col("_rows") > 1), F.col("_rows")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def constraint_violations(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """``(table_name, rule, violations)`` for the declared key, not-null and length rules."""
    row_rules: list[tuple[str, Column]] = [
        (f"not_null_{c}", F.count_if(F.col(c).isNull())) for c in spec.not_null
    ]
    row_rules += [
        (f"max_length_{c}", F.count_if(F.char_length(F.col(c)) > n)) for c, n in spec.max_lengths
    ]
    key = key_violations(df, spec.key).select(F.lit("primary_key").alias("rule"), "violations")
    rules = key.unionByName(_rules_frame(df, row_rules)) if row_rules else key
    return rules.select(F.lit(table_name or spec.name).alias("table_name"), "rule", "violations")


def require_clean(report: DataFrame, what: str, extra_blocking: Sequence[str] = ()) -> None:
    """Raise if ``report`` shows a blocking violation (key, not-null or ``extra_blocking``)."""
    rows = report.where(F.col("violations") > 0).collect()
    blocking = [
        (r["rule"], r["violations"])
        for r in rows
        if r["rule"] == "primary_key" or r["rule"].startswith("not_null_") or r["rule"] in extra_blocking
    ]
    if blocking:
        raise ValueError(f"{what}: constraint violations {blocking}; nothing written")
