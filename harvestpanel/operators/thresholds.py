"""Cut a measure into ranges where an outcome becomes more or less frequent.

Each range is cut where the outcome separates best, and the cut stays only if
it tells more than it costs to state it. Then each side is treated likewise.
The values are sorted once; running totals then give the counts on both sides
of every possible cut, in all ranges of all groups at the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel.sources.storage import cut_lineage


def with_earlier_totals(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Add ``before_<column>``: each column's sum over the rows of the same ``key`` with a smaller ``order``.

    Rows have different values of ``order`` within a key. A key with very many
    rows is spread over several tasks: each sums up its own range, and the
    totals of earlier ranges are added.
    """
    ranged = df.repartitionByRange(key, order).withColumn("__part", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    totals = ranged.groupBy(key, "__part").agg(*[F.sum(c).alias(f"__{c}") for c in columns])
    upto = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(key, "__part", *[F.coalesce(F.sum(f"__{c}").over(upto), F.lit(0)).alias(f"__{c}") for c in columns])
    within = Window.partitionBy(key, "__part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"before_{c}": F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"__{c}") for c in columns}
    return ranged.join(earlier, [key, "__part"]).withColumns(sums).drop("__part", *[f"__{c}" for c in columns])


def entropy(part: Column, whole: Column) -> Column:
    """Entropy in bits of an outcome that ``part`` of ``whole`` rows have."""
    terms = [F.when(n > 0, -(n / whole) * F.log2(n / whole)).otherwise(0.0) for n in (part, whole - part)]
    return terms[0] + terms[1]


def ranges(counts: DataFrame, key: str, value: str, rows: str, hits: str) -> DataFrame:
    """Ranges of ``value`` for each ``key``: ``bin`` from 1 up, ``lower``, and the sums of ``rows`` and ``hits``.

    ``counts`` has one row for each key and value, with the number of ``rows``
    and of those with the outcome, ``hits``. The first range has no ``lower``
    limit. Equally good cuts go to the lowest value.
    """
    n1, h1 = F.col("before_rows") - F.col("from_rows"), F.col("before_hits") - F.col("from_hits")
    n, h = F.col("all_rows"), F.col("all_hits")
    e, e1, e2 = entropy(h, n), entropy(h1, n1), entropy(h - h1, n - n1)
    left = F.round((n1 * e1 + (n - n1) * e2) / n, 9)
    gain = n * (e - left) - (F.log2(n - 1) + F.log2(F.lit(7.0)) - 2 * (e - e1 - e2))

    named = counts.select(F.col(key).alias("k"), F.col(value).alias("v"), F.col(rows).alias("rows"), F.col(hits).alias("hits"))
    told = with_earlier_totals(named, "k", "v", ["rows", "hits"])
    first = {"lower": F.lit(None).cast(named.schema["v"].dataType), "from_rows": F.lit(0), "from_hits": F.lit(0)}
    open_, done = cut_lineage(told.withColumns(first)), None
    while not open_.isEmpty():
        sets = open_.groupBy("k", "lower").agg(F.sum("rows").alias("all_rows"), F.sum("hits").alias("all_hits"))
        sets = cut_lineage(sets.withColumnsRenamed({"k": "k_", "lower": "lower_"}))
        same = (F.col("k") == F.col("k_")) & F.col("lower").eqNullSafe(F.col("lower_"))
        best = open_.join(sets, same).where(n1 > 0).groupBy("k_", "lower_").agg(
            F.min(F.struct(left.alias("left"), F.col("v").alias("cut"), F.col("before_rows").alias("r"), F.col("before_hits").alias("h"), gain.alias("gain"))).alias("b")
        )
        cuts = cut_lineage(best.where("b.gain > 0").select("k_", "lower_", "b.*"))
        whole = sets.alias("s").join(
            cuts.alias("c"), (F.col("s.k_") == F.col("c.k_")) & F.col("s.lower_").eqNullSafe(F.col("c.lower_")), "left_anti"
        )
        done = whole if done is None else done.union(whole)
        upper = F.col("v") >= F.col("cut")
        open_ = cut_lineage(
            open_.join(cuts, same).select(
                "k", "v", "rows", "hits", "before_rows", "before_hits",
                F.when(upper, F.col("cut")).otherwise(F.col("lower")).alias("lower"),
                F.when(upper, F.col("r")).otherwise(F.col("from_rows")).alias("from_rows"),
                F.when(upper, F.col("h")).otherwise(F.col("from_hits")).alias("from_hits"),
            )
        )
    if done is None:
        done = open_.select(F.col("k").alias("k_"), F.col("lower").alias("lower_"), F.col("rows").alias("all_rows"), F.col("hits").alias("all_hits"))
    number = F.row_number().over(Window.partitionBy("k_").orderBy(F.col("lower_").asc_nulls_first()))
    return done.select(
        F.col("k_").alias(key), number.alias("bin"), F.col("lower_").alias("lower"), F.col("all_rows").alias(rows), F.col("all_hits").alias(hits)
    )
