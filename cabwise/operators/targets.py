"""Comparing actuals with targets: a two-way status and the signed gap in percent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabwise.functions.exact import gap_percent_r2


def target_status(actual: Column, target: Column, inclusive: bool, met: str, missed: str) -> Column:
    """``met`` if ``actual`` beats ``target`` (``>=`` when inclusive, else ``>``), else ``missed``.

    A null target, or a null actual, takes ``missed``.
    """
    reached = actual >= target if inclusive else actual > target
    return F.when(reached, F.lit(met)).otherwise(F.lit(missed))


def target_gap(actual: Column | str, target: Column | str) -> Column:
    """Exact ``(actual - target) * 100 / target`` to two places; null for a 0 or null target."""
    return gap_percent_r2(actual, target)
