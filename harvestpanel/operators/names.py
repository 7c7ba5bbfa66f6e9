"""Likely reference names for spellings that match none exactly."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold(name: str) -> str:
    """Lower-case letters and digits of a name, without accents, spaces and punctuation."""
    letters = unicodedata.normalize("NFKD", name).lower()
    return "".join(c for c in letters if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    return names.map(fold, na_action="ignore")


def suggest(spellings: DataFrame, names: DataFrame) -> DataFrame:
    """Add to each spelling the longest reference name found inside it, as ``suggestion``.

    ``spellings`` has a column ``spelling`` and ``names`` a column ``country``;
    both are compared folded. Equally long names give a row each, and a
    spelling without any gives none. Every piece of a spelling is looked up by
    equality, so spellings and names are never compared pair by pair.
    """
    reference = (
        names.select(F.col("country").alias("suggestion")).distinct()
        .withColumn("__piece", folded("suggestion")).where("__piece <> ''")
    )
    longest = reference.agg(F.max(F.length("__piece"))).first()[0] or 0
    end = F.least(F.length("__folded") - F.col("__start") + 1, F.lit(longest))
    pieces = (
        spellings.select("spelling").distinct()
        .withColumn("__folded", folded("spelling")).where("__folded <> ''")
        .select("spelling", "__folded", F.explode(F.sequence(F.lit(1), F.length("__folded"))).alias("__start"))
        .select("*", F.explode(F.sequence(F.lit(1), end)).alias("__length"))
        .select("spelling", F.substring("__folded", F.col("__start"), F.col("__length")).alias("__piece"))
    )
    fitting = pieces.join(reference, "__piece").withColumn(
        "__longest", F.max(F.length("__piece")).over(Window.partitionBy("spelling"))
    )
    found = fitting.where(F.length("__piece") == F.col("__longest")).select("spelling", "suggestion").distinct()
    return spellings.join(found, "spelling")


#: Tasks that shorten names: few names have very many shortened forms.
SHORTENING_TASKS = 64


def _shortened(names: DataFrame, deletions: int) -> DataFrame:
    """Add ``__key``: the ``__folded`` name without up to ``deletions`` of its characters.

    The forms of a name are collected in its own row, so no task holds those
    of many names at once.
    """
    def without_one(key):
        cut = lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key)))
        return F.when(F.length(key) > 0, F.transform(F.sequence(F.lit(1), F.length(key)), cut)).otherwise(F.array().cast("array<string>"))

    names = names.repartition(SHORTENING_TASKS).withColumns({"__last": F.array("__folded"), "__keys": F.array("__folded")})
    for _ in range(deletions):
        names = names.withColumn("__last", F.array_distinct(F.flatten(F.transform("__last", without_one))))
        names = names.withColumn("__keys", F.concat("__keys", "__last"))
    return names.withColumn("__key", F.explode("__keys")).drop("__last", "__keys")


def correct(spellings: DataFrame, names: DataFrame, edits: int = 2) -> DataFrame:
    """Add to each spelling the nearest reference names within ``edits`` changed letters.

    ``spellings`` has a column ``spelling``; ``names`` has ``name`` and the
    ``country`` it stands for. Both are compared folded. Two names within so
    many edits become equal when each loses at most that many letters, so names
    are looked up by their shortened forms and never compared pair by pair.
    Adds ``suggestion``, the country, and ``edits``. Countries equally near give
    a row each, and a spelling far from every name gives none.
    """
    asked = spellings.select("spelling").distinct().withColumn("__folded", folded("spelling")).where("__folded <> ''")
    known = names.select("name", F.col("country").alias("suggestion")).withColumn("__folded", folded("name"))
    known = known.where("__folded <> ''").select("suggestion", "__folded").distinct()
    met = _shortened(asked, edits).join(_shortened(known, edits).withColumnRenamed("__folded", "__known"), "__key")
    near = met.select("spelling", "suggestion", F.levenshtein("__folded", "__known").alias("edits")).where(F.col("edits") <= edits)
    near = near.groupBy("spelling", "suggestion").agg(F.min("edits").alias("edits"))
    least = F.min("edits").over(Window.partitionBy("spelling"))
    best = near.withColumn("__least", least).where("edits = __least").drop("__least")
    return spellings.join(best, "spelling")
