"""Mix document sources to target weights, within a limit on repetition.

Water fills the sources in proportion to their weights. A source is full at
``max_epochs`` times its own size; what it cannot take rises in the others,
until the mix has the wanted size and no source is over its limit. Only one
row per source and one number, the water level, take part in that.

Each source is then taken whole as often as its target allows, and a seeded
choice of its documents once more. The choice runs through groups of some
thousand documents in seeded order and stops where a group has its share, so
at most one document of a group is taken in part, every source meets its
target to the word, and a large source is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestpanel.llm import text as T
from harvestpanel.operators.ranking import with_position
from harvestpanel.sources.storage import cut_lineage

#: A word is anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GROUP_DOCS = 10_000
ADDED = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: the sources, by code point and null last, take the weights in turn."""
    ranked = with_position(
        sources.withColumn("all", F.lit(0)), "all", [F.col("source").asc_nulls_last()], "place"
    ).drop("all")
    nth = F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), nth.cast("int"))).drop("place")


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources that have ``source_size`` and ``weight``.

    The targets add up to all source sizes and follow the weights, but for
    sources that are full at ``max_epochs`` times their size.
    """
    limit = F.col("source_size") * F.lit(max_epochs)
    level, full = 0.0, -1
    while True:
        over = limit <= F.col("weight") * F.lit(level)
        now = sources.agg(
            F.count_if(over).alias("full"),
            F.sum("source_size").alias("total"),
            F.sum(F.when(over, limit).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if now.full == full or not now.open:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)).cast("double"))
        full, level = now.full, (now.total - now.fixed) / now.open


def mix(
    docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), max_epochs: float = 3.0, seed: int = 17
) -> DataFrame:
    """Say how many words of each document the mix takes.

    Adds ``size`` (words of the text, 0 for null), ``source_size``,
    ``target`` (its source's) and ``taken``, repetitions counted. Documents
    without a source are a source of their own; empty documents are kept and
    give 0 words. The order of choice hangs on ``seed`` and ``doc_id`` only,
    so a rerun takes the same.
    """
    sized = docs.drop(*ADDED).withColumn("size", word_count(F.col("text")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = fill_targets(cut_lineage(cyclic_weights(sources, weights)), max_epochs)
    targets = targets.select(
        F.col("source").alias("__source"),
        "source_size",
        "target",
        F.ceil(F.col("docs") / GROUP_DOCS).alias("__groups"),
    )
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("__source"))).withColumn(
        "__group", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("__groups"))
    )
    group = Window.partitionBy("__source", "__group")
    order = group.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    share = F.round((rate - F.floor(rate)) * F.sum("size").over(group)) - before
    taken = F.floor(rate) * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), share))
    return joined.withColumn("taken", taken.cast("long")).select(*sized.columns, "source_size", "target", "taken")


def whole_documents(mixed: DataFrame) -> DataFrame:
    """Round ``taken`` to whole documents: one taken in part is taken once more if that is half of it or more."""
    return mixed.withColumn("taken", F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("long") * F.col("size"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix as documents: one row for each time that a document is taken.

    A document taken in part has its first words in the last of its rows.
    """
    size, copy = F.col("size"), F.col("copy")
    rest = F.col("taken") - (copy - 1) * size
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), rest.cast("int")), " ")
    return (
        mixed.where("taken > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / size))))
        .withColumn("text", F.when(rest >= size, F.col("text")).otherwise(part))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by source, the sources weighing 5, 2 and 1 in turn."""
    docs = T.read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
