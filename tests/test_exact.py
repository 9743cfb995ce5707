"""Exact rounding: half away from zero on the exact quotient, null for a zero divisor."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cabwise.functions.exact import gap_percent_r2, percent_r2, ratio_r2


def _expected(n: Decimal, d: Decimal) -> Decimal | None:
    if d == 0:
        return None
    return (n / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if n * d >= 0 else -(
        (-n / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    )


def test_known_cases(spark):
    df = spark.createDataFrame([(201, 200), (23, 160), (137, 160), (-1, 200), (5, 0), (0, 7)], "n long, d long")
    rows = df.select(
        ratio_r2("n", "d").alias("ratio"), percent_r2("n", "d").alias("pct"), gap_percent_r2("n", "d").alias("gap")
    ).collect()
    assert rows[0]["ratio"] == Decimal("1.01")
    assert rows[1]["pct"] == Decimal("14.38")
    assert rows[2]["gap"] == Decimal("-14.38")
    assert rows[3]["ratio"] == Decimal("-0.01")
    assert rows[4]["ratio"] is None and rows[4]["pct"] is None
    assert rows[5]["ratio"] == Decimal("0.00")


def test_matches_decimal_arithmetic_on_random_pairs(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(-10**6, 10**6)) for _ in range(3000)]
    pairs += [(rng.randint(0, 400), rng.randint(1, 400)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", percent_r2("n", "d").alias("p")).collect()
    for r in got:
        assert r["p"] == _expected(Decimal(r["n"]) * 100, Decimal(r["d"])), (r["n"], r["d"])


def test_decimal_operands_keep_two_places(spark):
    df = spark.createDataFrame([(Decimal("100.00"), Decimal("4.00"))], "a decimal(12,2), b decimal(12,2)")
    assert df.select(ratio_r2("a", "b")).first()[0] == Decimal("25.00")
    huge = spark.range(1).select(
        ratio_r2(F.lit(Decimal("99999999999999999999.99")), F.lit(Decimal("3.00"))).alias("r")
    )
    assert huge.first()["r"] == Decimal("33333333333333333333.33")


def test_named_and_column_operands_agree(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(-500, 500)) for _ in range(2000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select(
        ratio_r2("n", "d").alias("a"),
        ratio_r2(F.col("n"), F.col("d")).alias("b"),
        percent_r2("n", "d").alias("c"),
        percent_r2(F.col("n"), F.col("d")).alias("e"),
        gap_percent_r2("n", "d").alias("g"),
        gap_percent_r2(F.col("n"), F.col("d")).alias("h"),
    ).collect()
    for r in rows:
        assert r["a"] == r["b"] and r["c"] == r["e"] and r["g"] == r["h"]
