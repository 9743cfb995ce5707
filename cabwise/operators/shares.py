"""Shares of a total and percentage spreads over grouped rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.exact import percent_r2


def grand_total(df: DataFrame, column: str) -> Column:
    """The sum of ``column`` over all of ``df``, as a scalar subquery.

    Spark runs the one-row aggregate once and hands its value to every row of the outer
    query, with no join.  When ``df`` is also what the outer query reads, the two plans
    share their exchanges, so the source is read once.
    """
    return df.agg(F.sum(column)).scalar()


def with_group_totals(df: DataFrame, keys: Sequence[str], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``column: alias`` of ``totals``, the sum of ``column`` over the rows
    that share ``keys``.

    Meant for frames that are already aggregated: the totals come from the same rows
    the report goes on to use, so the source is read once.  Each key group is one
    window partition, so the rows per key must be bounded (for example days per city).
    """
    window = Window.partitionBy(*keys)
    return df.select("*", *[F.sum(c).over(window).alias(a) for c, a in totals.items()])


def with_share_of_total(df: DataFrame, value: str, total: Column, share: str) -> DataFrame:
    """Add ``share = r2(value * 100 / total)``; ``total`` is a scalar such as
    ``grand_total(...)``."""
    return df.withColumn("_total", total).withColumn(share, percent_r2(value, "_total")).drop("_total")


def percent_pivot(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    weight: str,
    categories: Sequence[str],
) -> DataFrame:
    """One column per listed category: its weight as an exact percentage of the row total.

    The total covers every category, listed or not, so a row may sum to under 100; a
    listed category with no rows shows 0.00.  One aggregate with conditional sums, so
    the categories need no second pass and no ``pivot`` value discovery.
    """
    parts = [F.sum(F.when(F.col(category) == c, F.col(weight)).otherwise(F.lit(0))).alias(f"_part{i}") for i, c in enumerate(categories)]
    sums = df.groupBy(*keys).agg(F.sum(weight).alias("_total"), *parts)
    shares: list[Column] = [percent_r2(f"_part{i}", "_total").cast("double").alias(c) for i, c in enumerate(categories)]
    return sums.select(*keys, *shares)
