"""Building the fact table and counting what it covers.

A fact is one country, year and item with its production change, the
year's rainfall anomaly and the country's income class. Features and
classes are computed on the full panels first and joined afterwards, so a
missing weather or income year never changes another year's statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestpanel import defaults
from harvestpanel.operators.ranking import with_ntile
from harvestpanel.operators.reshape import exclude
from harvestpanel.operators.series import enrich_series

FACT_COLUMNS = ["country", "year", "item", "change", "zscore", "class"]


def enrich_production(panel: DataFrame, excluded: Iterable[str] | None = None) -> DataFrame:
    """Production panel with change flag, series mean, stddev and z-score.

    With ``excluded``, rows of those countries (and NULL countries) are
    dropped first.
    """
    if excluded is not None:
        panel = exclude(panel, "country", excluded)
    out = enrich_series(panel, "production", ["country", "item"])
    return out.select(
        "year", "country", "item", "production", "change", "mean", "stddev", "zscore"
    )


def enrich_weather(panel: DataFrame) -> DataFrame:
    """Yearly rainfall with the country's mean, population stddev and z-score."""
    from harvestpanel.operators.series import with_group_stats, with_zscore

    out = with_zscore(with_group_stats(panel, "prcp", ["country"]), "prcp")
    return out.select("year", "country", "prcp", "mean", "stddev", "zscore")


def income_classes(
    panel: DataFrame, n: int = defaults.INCOME_CLASSES, known_only: bool = False
) -> DataFrame:
    """Income class 1 (lowest) .. n per year, by position of the amount.

    Rows are ordered by amount with NULLs first, then by country; with
    ``known_only`` NULL amounts are dropped first. A panel that carries
    ``source_row`` uses it as the last tie-breaker, which makes the order
    total so that a heavily repeated row still spreads over partitions.
    """
    if known_only:
        panel = panel.where(F.col("amount").isNotNull())
    order = [F.col("amount").asc_nulls_first(), F.col("country").asc()]
    if "source_row" in panel.columns:
        order.append(F.col("source_row").asc())
    ranked = with_ntile(panel, "year", order, n, out="class")
    return ranked.select("country", "year", "amount", "class")


def join_facts(production: DataFrame, weather: DataFrame, classes: DataFrame) -> DataFrame:
    """Inner-join enriched production, enriched weather and income classes.

    Both joins use ``(country, year)``, so Spark partitions the three inputs
    the same way; neither the second join nor keeping exactly equal facts
    once needs another shuffle. Weather and classes have few rows per country
    and year, so each task looks them up in memory and production, by far the
    largest input, is never sorted. An item may come from several sources: all
    its facts of a year share one rainfall anomaly, so equal ones do merge.
    """
    p = production.select("country", "year", "item", "change")
    w = weather.select("country", "year", "zscore")
    g = classes.select("country", "year", "class")
    known = w.join(g, ["country", "year"]).hint("shuffle_hash")
    return p.join(known, ["country", "year"]).select(*FACT_COLUMNS).distinct()


def item_catalog(*panels: DataFrame) -> DataFrame:
    """Distinct items named by the given panels (exact text)."""
    out = panels[0].select("item")
    for p in panels[1:]:
        out = out.unionByName(p.select("item"))
    return out.distinct()


def coverage(facts: DataFrame, by: str = "item", entity: str = "country") -> DataFrame:
    """Per ``by``: fact rows as ``transactions`` and distinct ``entity`` as ``countries``."""
    return facts.groupBy(by).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(entity).alias("countries"),
    )


def approx_coverage(
    facts: DataFrame, by: str = "item", entity: str = "country", rsd: float = 0.01
) -> DataFrame:
    """Exact fact count and a HyperLogLog++ estimate of distinct entities.

    The sketch needs no shuffle of distinct values; the estimate is capped
    at the fact count, which is an exact upper bound.
    """
    out = facts.groupBy(by).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct(entity, rsd).alias("countries"),
    )
    return out.withColumn("countries", F.least("countries", "transactions"))


def catalog_coverage(catalog: DataFrame, cov: DataFrame) -> DataFrame:
    """Every catalogue item with its counts, 0 and 0 when it has no facts."""
    return catalog.join(cov, "item", "left").select(
        "item",
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("countries", F.lit(0)).cast("long").alias("countries"),
    )


def passes_gate(min_countries: int, min_facts: int):
    return (F.col("countries") >= min_countries) & (F.col("transactions") >= min_facts)


def eligible(
    cov: DataFrame,
    min_countries: int = defaults.MIN_COUNTRIES,
    min_facts: int = defaults.MIN_FACTS,
) -> DataFrame:
    return cov.where(passes_gate(min_countries, min_facts))


def insufficient(
    cov: DataFrame,
    min_countries: int = defaults.MIN_COUNTRIES,
    min_facts: int = defaults.MIN_FACTS,
) -> DataFrame:
    return cov.where(~passes_gate(min_countries, min_facts))


def for_item(facts: DataFrame, item: str) -> DataFrame:
    """Facts of one item; the name is a literal value, never SQL text."""
    return facts.where(F.col("item") == F.lit(item))


def distinct_years(df: DataFrame, source: str) -> DataFrame:
    return df.select("country", "year", F.lit(source).alias("source"))


def years_per_country(sources: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per country, distinct years present in each named source (0 if none).

    One union, one de-duplication and one aggregation instead of a chain
    of outer joins.
    """
    rows = None
    for name, df in sources:
        part = distinct_years(df, name)
        rows = part if rows is None else rows.unionByName(part)
    return rows.distinct().groupBy("country").agg(
        *[
            F.count(F.when(F.col("source") == name, F.lit(1))).alias(name)
            for name, _ in sources
        ]
    )
