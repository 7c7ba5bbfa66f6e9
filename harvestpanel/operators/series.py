"""Per-series features of a yearly panel: change flag, statistics, z-score.

A series is all rows of one entity (for example one country and item).
After the panels are resolved to one row per year, a series holds at most
one row per year, so every window here is bounded by the number of years.
Both windows share their partitioning, so Spark shuffles the panel once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel.functions.columns import safe_ratio


def with_change(
    df: DataFrame, value: str, by: Sequence[str], order_by: str = "year", out: str = "change"
) -> DataFrame:
    """1 when ``value`` is at least the previous row's value in its series.

    The previous row is the nearest earlier ``order_by`` present, whatever
    the gap. The first row, and any row where either value is NULL, gets 0;
    equal values give 1.
    """
    w = Window.partitionBy(*by).orderBy(order_by)
    prev = F.lag(F.col(value), 1).over(w)
    flag = F.when(F.col(value) >= prev, F.lit(1)).otherwise(F.lit(0))
    return df.withColumn(out, flag.cast("int"))


def with_group_stats(
    df: DataFrame, value: str, by: Sequence[str], mean: str = "mean", stddev: str = "stddev"
) -> DataFrame:
    """Whole-series mean and population standard deviation of ``value``.

    NULL values are skipped; both are NULL for a series without values.
    The window has no ordering, so the statistics cover the full series.
    """
    w = Window.partitionBy(*by)
    return df.withColumn(mean, F.avg(value).over(w)).withColumn(
        stddev, F.stddev_pop(value).over(w)
    )


def with_zscore(
    df: DataFrame, value: str, mean: str = "mean", stddev: str = "stddev", out: str = "zscore"
) -> DataFrame:
    """(value - mean) / stddev; NULL for a NULL value or a flat series."""
    return df.withColumn(out, safe_ratio(F.col(value) - F.col(mean), F.col(stddev)))


def enrich_series(df: DataFrame, value: str, by: Sequence[str], order_by: str = "year") -> DataFrame:
    """Change flag, statistics and z-score in one pass over the panel.

    A panel that has its ``change`` already keeps it.
    """
    out = df if "change" in df.columns else with_change(df, value, by, order_by)
    out = with_group_stats(out, value, by)
    return with_zscore(out, value)
