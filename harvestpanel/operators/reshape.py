"""Turning the wide source files into long panels.

The production and income files have one column per year. The panels have
one row per entity and year. Names are harmonized through an alias table,
only production lines are kept, and repeated lines are resolved by taking
the earliest line of the file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestpanel import defaults
from harvestpanel.sources.schemas import year_columns


def select_element(df: DataFrame, element: str = defaults.PRODUCTION_ELEMENT) -> DataFrame:
    """Lines whose element label equals ``element`` exactly (case and spaces count)."""
    return df.where(F.col("element") == F.lit(element))


def exclude(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``column`` is NULL or one of ``values`` (exact text)."""
    values = list(values)
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))


def harmonize(
    df: DataFrame, column: str, aliases: DataFrame, out: str | None = None
) -> DataFrame:
    """Replace spellings in ``column`` by their reference spelling.

    ``aliases`` has columns ``alias`` and ``country``, unique on ``alias``.
    Matching is exact; a spelling without an alias is kept as it is. The
    result goes to ``out`` (default: ``column`` itself).
    """
    out = out or column
    canon = "__canonical"
    lookup = aliases.select(F.col("alias").alias(column), F.col("country").alias(canon))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(out, F.coalesce(F.col(canon), F.col(column))).drop(canon)


def first_line_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "source_row"
) -> DataFrame:
    """Keep, per ``keys``, only the line with the smallest ``order_by``.

    Written as a grouped minimum over a struct led by the order column, so
    Spark combines repeats on the map side before the shuffle: a key that
    is repeated very often never lands in one task as a whole.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in [order_by] + [c for c in others if c != order_by]])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__first"))
    return best.select(*keys, *[F.col("__first")[c].alias(c) for c in others])


def check_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing year columns: {', '.join(missing)}")


def unpivot_years(
    df: DataFrame,
    ids: Sequence[str],
    years: Sequence[int],
    value_name: str,
    prefix: str = defaults.YEAR_PREFIX,
    value: callable = None,
) -> DataFrame:
    """One row per input row and year: ``ids``, ``year int``, ``value_name``.

    Empty cells stay as NULL rows. ``value`` optionally converts each cell
    (for example text to number). Fails naming any absent year column.
    """
    cols = year_columns(years, prefix)
    check_columns(df, cols)
    convert = value or (lambda c: c)
    cells = F.array(
        *[
            F.struct(F.lit(int(y)).alias("year"), convert(F.col(c)).alias(value_name))
            for y, c in zip(years, cols)
        ]
    )
    return df.select(*ids, F.inline(cells))


def production_panel(
    wide: DataFrame,
    aliases: DataFrame,
    years: Sequence[int] = defaults.PRODUCTION_YEARS,
    element: str = defaults.PRODUCTION_ELEMENT,
    keep_change: bool = False,
) -> DataFrame:
    """Long production panel ``country, year, item, production``.

    Production lines are harmonized, then the earliest line per
    ``(country, item)`` is kept before unpivoting. Every line yields all
    years, so the earliest line wins each ``(country, year, item)`` key,
    NULL cells included; resolving it on the wide lines moves a year-count
    fewer rows through the shuffle.

    With ``keep_change`` each row also tells, as ``change``, whether production
    is at least that of the year before (see ``series.with_change``). A line
    holds all its years, so this needs no sorted series.
    """
    lines = select_element(wide, element).select(
        F.col("area").alias("country"), "item", "source_row", *year_columns(years)
    )
    lines = harmonize(lines, "country", aliases)
    first = first_line_per_key(lines, ["country", "item"])
    if not keep_change:
        return unpivot_years(first, ["country", "item"], years, "production").select(
            "country", "year", "item", "production"
        )
    cols = [F.col(c) for c in year_columns(years)]
    risen = [F.lit(False), *[now >= before for before, now in zip(cols, cols[1:])]]
    cells = F.array(
        *[
            F.struct(F.lit(int(y)).alias("year"), c.alias("production"), F.when(r, 1).otherwise(0).alias("change"))
            for y, c, r in zip(years, cols, risen)
        ]
    )
    return first.select("country", "item", F.inline(cells)).select("country", "year", "item", "production", "change")


def income_panel(
    wide: DataFrame,
    aliases: DataFrame,
    years: Sequence[int] = defaults.INCOME_YEARS,
    keep_source_row: bool = False,
) -> DataFrame:
    """Long income panel ``country, year, amount`` with every row kept.

    Cells are text: surrounding spaces are removed and anything that is not
    a number (``..``, empty, NULL) becomes NULL.
    """
    from harvestpanel.functions.columns import parse_number

    named = harmonize(wide, "country", aliases)
    ids = ["country"] + (["source_row"] if keep_source_row else [])
    return unpivot_years(named, ids, years, "amount", value=parse_number).select(
        "country", "year", "amount", *(["source_row"] if keep_source_row else [])
    )


def year_cells(
    df: DataFrame, ids: Sequence[str], years: Sequence[int], prefix: str = defaults.YEAR_PREFIX
) -> DataFrame:
    """Raw cells of the year columns as ``ids, year, cell`` (no conversion)."""
    return unpivot_years(df, ids, years, "cell", prefix)


def differing_cells(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Number of positions where two equally long column lists differ.

    NULL against a value differs; NULL against NULL does not.
    """
    terms = [F.when(~a.eqNullSafe(b), 1).otherwise(0) for a, b in zip(left, right)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")
