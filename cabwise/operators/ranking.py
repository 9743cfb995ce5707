"""Rankings over grouped results: top and bottom k, best row per group, extreme labels.

All of these run on aggregated rows (one per city or per city and month), never on raw
trips, so the sort or window they need is small whatever the trip volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_bottom(
    df: DataFrame,
    metric: str,
    k: int,
    tie_break: str,
    label_column: str,
    top_label: str,
    bottom_label: str,
) -> DataFrame:
    """The ``k`` largest rows labelled ``top_label`` and the ``k`` smallest ``bottom_label``.

    Ties at either cut go to ``tie_break`` ascending; with fewer than ``2k`` rows a row can
    appear under both labels.  Result sorted by ``metric`` descending.  Each branch is a
    ``TakeOrderedAndProject``: a per-task top-k, never a full sort.
    """
    top = df.orderBy(F.col(metric).desc(), F.col(tie_break).asc()).limit(k)
    bottom = df.orderBy(F.col(metric).asc(), F.col(tie_break).asc()).limit(k)
    labelled = top.withColumn(label_column, F.lit(top_label)).unionByName(
        bottom.withColumn(label_column, F.lit(bottom_label))
    )
    return labelled.orderBy(F.col(metric).desc(), F.col(tie_break).asc(), F.col(label_column).desc())


def best_per_group(df: DataFrame, partition: list[str], order: list[Column]) -> DataFrame:
    """The first row of each ``partition`` group under ``order`` (Spark plans a group limit)."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def extreme_label(metric: str, partition: list[str], high: str, low: str, other: str = "-") -> Column:
    """``high`` where ``metric`` equals its partition maximum, else ``low`` at the minimum.

    Every tied row gets the label, ``high`` wins when maximum equals minimum, and a null
    metric gets ``other``.
    """
    window = Window.partitionBy(*partition)
    value = F.col(metric)
    return (
        F.when(value == F.max(value).over(window), F.lit(high))
        .when(value == F.min(value).over(window), F.lit(low))
        .otherwise(F.lit(other))
    )
