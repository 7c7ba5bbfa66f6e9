"""Quantile classes within a period, without sorting a period in one task.

A window ``ntile`` over ``partitionBy(year)`` sorts every year inside a
single task, which stops scaling once a year holds millions of entities.
``with_ntile`` computes the same classes from exact positions found by a
distributed sort:

1. range-partition and sort all rows by ``(period, order...)``;
2. number the rows inside each sorted partition;
3. count rows per ``(partition, period)``; this table has at most
   partitions + periods rows and is the only thing broadcast;
4. a row's position in its period is the rows of the period in earlier
   partitions plus its own number within the partition.

The numbered rows are checkpointed to the shared folder, so the counts and
the rows they are joined back to come from the same materialized data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel.sources.storage import cut_lineage


def ntile_of_position(position: Column, total: Column, n: int) -> Column:
    """Class 1..n of the 1-based ``position`` among ``total`` rows.

    The first ``total mod n`` classes hold one row more than the others,
    and with fewer than ``n`` rows the classes are 1..total.
    """
    size = F.floor(total / n)
    rest = total - size * n
    big_rows = rest * (size + 1)
    in_big = F.floor((position - 1) / (size + 1)) + 1
    in_small = rest + F.floor(F.try_divide(position - big_rows - 1, size)) + 1
    return F.when(position <= big_rows, in_big).otherwise(in_small).cast("int")


def with_position(
    df: DataFrame,
    period: str,
    order: Sequence[Column],
    out: str = "position",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1-based position of each row by ``order`` within ``period``.

    With ``total`` the period's row count is added too. ``order`` should be
    a total order within a period (end it with a unique column); rows it
    cannot tell apart may take either of their positions.
    """
    sort_keys = [F.col(period).asc()] + list(order)
    # Without an explicit count, adaptive execution sizes the range
    # partitions from the data; partition ids are read after that.
    ranged = (
        df.repartitionByRange(partitions, *sort_keys)
        if partitions
        else df.repartitionByRange(*sort_keys)
    )
    numbered = (
        ranged.sortWithinPartitions(*sort_keys)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__seq", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)
    counts = numbered.groupBy("__part", period).agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__seq").alias("__first")
    )
    by_period = Window.partitionBy(period)
    earlier = by_period.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(
        "__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))
    ).withColumn("__total", F.sum("__rows").over(by_period))
    # At most (partitions + periods) rows: bounded, safe to broadcast.
    placed = numbered.join(F.broadcast(counts), ["__part", period])
    position = F.col("__before") + (F.col("__seq") - F.col("__first")) + 1
    placed = placed.withColumn(out, position.cast("long"))
    if total:
        placed = placed.withColumn(total, F.col("__total").cast("long"))
    return placed.drop("__part", "__seq", "__rows", "__first", "__before", "__total")


def with_ntile(
    df: DataFrame,
    period: str,
    order: Sequence[Column],
    n: int,
    out: str = "class",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = class 1..n of each row by ``order`` within its ``period``."""
    placed = with_position(df, period, order, "__pos", "__n", partitions)
    return placed.withColumn(out, ntile_of_position(F.col("__pos"), F.col("__n"), n)).drop(
        "__pos", "__n"
    )


def approx_cuts(
    df: DataFrame, period: str, value: str, n: int, accuracy: int = 10_000, out: str = "cut"
) -> DataFrame:
    """Approximate class boundaries ``period, q, cut`` for q = 1..n-1.

    Uses Spark's streaming quantile sketch, which merges partial sketches
    instead of sorting, with rank error at most rows / ``accuracy``.
    NULL values are ignored.
    """
    probs = [q / n for q in range(1, n)]
    sketch = (
        df.where(F.col(value).isNotNull())
        .groupBy(period)
        .agg(F.percentile_approx(value, probs, accuracy).alias("__cuts"))
    )
    return sketch.select(
        period, F.posexplode("__cuts").alias("__i", out)
    ).select(period, (F.col("__i") + 1).cast("int").alias("q"), out)
