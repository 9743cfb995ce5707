"""Exact ratios, means, shares and gaps rounded half away from zero to two places.

Spark's decimal division keeps as few as six fractional digits once precision runs
out, and doubles cannot hold most hundredths, so ``round(a / b, 2)`` can round twice
or land on the wrong side of a half.  Here every operand is first scaled to a whole
number ``N / D`` and the answer in hundredths is computed with integral division::

    hundredths = sign(N * D) * ((200 * |N| + |D|) div (2 * |D|))

which is the exact quotient ``100 * N / D`` rounded half away from zero.  The floor
division subtracts the remainder first, so the decimal quotient is a whole number and
nothing narrows to a 64-bit integer; any answer up to 32 digits is exact.  All of it stays JVM-side in generated code.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"
RESULT = "decimal(38,2)"


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _whole(x: Column) -> Column:
    """``x * 100`` as an exact whole number; ``x`` is integral or has at most two places."""
    return (x.cast("decimal(38,2)") * F.lit(100)).cast(WHOLE)


def _name(x: Column | str) -> str | None:
    """A column name quoted for SQL text, or None for a Column expression."""
    return "`" + x.replace("`", "``") + "`" if isinstance(x, str) else None


def _ratio_sql(numerator: str, denominator: str) -> str:
    """The rounding below as one Spark SQL expression over SQL operands."""
    n = f"CAST(CAST({numerator} AS DECIMAL(38,2)) * 100 AS {WHOLE})"
    d = f"CAST(CAST({denominator} AS DECIMAL(38,2)) * 100 AS {WHOLE})"
    abs_d = f"NULLIF(ABS({d}), CAST(0 AS {WHOLE}))"
    top = f"CAST(ABS({n}) * 200 + {abs_d} AS {WHOLE})"
    bottom = f"CAST({abs_d} * 2 AS {WHOLE})"
    hundredths = f"CAST(({top} - PMOD({top}, {bottom})) / {bottom} AS {WHOLE})"
    signed = f"CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{hundredths} ELSE {hundredths} END"
    return f"CAST(CAST({signed} AS {WHOLE}) * 0.01 AS {RESULT})"


def ratio_r2(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places, as decimal(38,2).

    Null when either side is null or the denominator is 0.  Operands may be integral or
    decimal with at most two fractional digits.  Given column names, the expression is
    built as one SQL expression (a single call into the JVM); given Columns, it is
    composed from the same operations.
    """
    n_name, d_name = _name(numerator), _name(denominator)
    if n_name is not None and d_name is not None:
        return F.expr(_ratio_sql(n_name, d_name))
    n = _whole(_col(numerator))
    d = _whole(_col(denominator))
    zero = F.lit(0).cast(WHOLE)
    abs_d = F.nullif(F.abs(d), zero)
    top, bottom = (F.abs(n) * F.lit(200) + abs_d).cast(WHOLE), (abs_d * F.lit(2)).cast(WHOLE)
    hundredths = ((top - F.pmod(top, bottom)) / bottom).cast(WHOLE)
    negative = (n < zero) != (d < zero)
    signed = F.when(negative, -hundredths).otherwise(hundredths)
    return (signed.cast(WHOLE) * F.lit(Decimal("0.01"))).cast(RESULT)


def percent_r2(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` rounded exactly to 2 places."""
    part_name, whole_name = _name(part), _name(whole)
    if part_name is not None and whole_name is not None:
        return F.expr(_ratio_sql(f"CAST({part_name} AS DECIMAL(38,2)) * 100", whole_name))
    return ratio_r2(_col(part).cast("decimal(38,2)") * F.lit(100), whole)


def gap_percent_r2(actual: Column | str, target: Column | str) -> Column:
    """Signed gap ``(actual - target) * 100 / target`` rounded exactly to 2 places."""
    a_name, t_name = _name(actual), _name(target)
    if a_name is not None and t_name is not None:
        gap = f"(CAST({a_name} AS DECIMAL(38,2)) - CAST({t_name} AS DECIMAL(38,2))) * 100"
        return F.expr(_ratio_sql(gap, t_name))
    actual, target = _col(actual), _col(target)
    return percent_r2(actual.cast("decimal(38,2)") - target.cast("decimal(38,2)"), target)




def sql_r2(numerator: str, denominator: str) -> str:
    """The same exact rounding written as portable SQL over whole numbers (DuckDB dialect).

    Used by the reference SQL that tests each report; the operands are SQL expressions
    that are integral or decimal with at most two places.  Returns a double.
    """
    n = f"CAST(({numerator}) * 100 AS HUGEINT)"
    d = f"CAST(({denominator}) * 100 AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100 END)"
    )
