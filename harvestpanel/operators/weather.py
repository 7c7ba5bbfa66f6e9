"""Weather readings: from stored service pages to a yearly panel per country.

Pages are independent, so parsing runs fully in parallel. The only keyed
steps are deduplication of re-fetched readings (keyed down to the station,
date and datatype, so a location with very many stations spreads over many
tasks) and aggregation, which Spark combines on the map side. The country
lookup is joined after the readings are reduced to one row per location and
year, so the hot location never meets a join as millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestpanel import defaults
from harvestpanel.functions.columns import iso_timestamp_ntz, parse_number

READING_KEY = ["location_code", "station", "date", "datatype"]


# The readings of a response, with every field as text: a value of the wrong
# type must not cost the rest of its page.
_READING = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("date", "datatype", "station", "attributes", "value")]
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSE_SCHEMA = T.ArrayType(T.StructType([T.StructField("results", T.ArrayType(_READING))]))


def with_parsed_body(pages: DataFrame) -> DataFrame:
    """Add ``__doc`` (the parsed body) and ``valid`` (one complete JSON object).

    Each body is parsed once, as the only element of an array, so a body that
    is cut off, or holds more than one object, doesn't count. The
    parse runs inside an outer generator: Catalyst pushes a filter on a
    plain column below any rebalancing exchange into the scan task, but a
    filter on a generator's output stays above it, so parsing runs on every
    task of the rebalanced pages.
    """
    docs = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), _PARSE_SCHEMA, _STRICT_JSON)
    parsed = pages.select("*", F.explode_outer(F.array(docs)).alias("__docs"))
    valid = (F.size("__docs") == 1) & F.get("__docs", F.lit(0)).isNotNull() & F.ltrim("body").startswith("{")
    return parsed.select(
        *pages.columns,
        F.get("__docs", F.lit(0)).alias("__doc"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def with_body_check(pages: DataFrame, out: str = "valid") -> DataFrame:
    """Flag pages whose body is one complete JSON object."""
    return with_parsed_body(pages).drop("__doc").withColumnRenamed("valid", out)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """One row per reading of each page, and one without a reading for a page that has none.

    Adds ``valid``: whether the page's body is one complete JSON object.
    """
    parsed = with_parsed_body(pages)
    readings = parsed.select(
        *pages.drop("body").columns,
        "valid",
        F.posexplode_outer(F.when(F.col("valid"), F.col("__doc.results"))).alias("position", "__r"),
    )
    # As a generator's output, the date is read once however often later filters name it.
    dated = readings.select("*", F.explode(F.array(iso_timestamp_ntz(F.col("__r.date")))).alias("__date"))
    return dated.select(
        *pages.drop("body").columns,
        "valid",
        "position",
        F.col("__r.station").alias("station"),
        F.col("__date").alias("date"),
        F.col("__r.datatype").alias("datatype"),
        F.col("__r.attributes").alias("attributes"),
        parse_number(F.col("__r.value")).alias("value"),
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per reading of every page whose body is a complete JSON object.

    Columns: page_id, location_code, fetched_at, station, date
    (timestamp_ntz), datatype, attributes, value. A ``{}`` body and a
    cut-off body give no rows; a date or value that can't be read is NULL.
    """
    parsed = parsed_pages(pages.select("page_id", "location_code", "fetched_at", "body"))
    return parsed.where(F.col("position").isNotNull()).drop("valid", "position")


def invalid_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a complete JSON object."""
    return with_body_check(pages).where(~F.col("valid")).drop("valid")


def filter_readings(
    df: DataFrame,
    datatypes: Sequence[str] = defaults.WEATHER_DATATYPES,
    start: str = defaults.WEATHER_START,
    end: str = defaults.WEATHER_END,
) -> DataFrame:
    """Readings of ``datatypes`` (exact) dated from ``start`` to ``end`` inclusive."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return df.where(F.col("datatype").isin(list(datatypes)) & F.col("date").between(lo, hi))


def latest_readings(readings: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """One row per reading key: the one fetched last, ties to the larger page id.

    A grouped maximum over ``(fetched_at, page_id, ...)``. Keys are dealt out
    before they are sorted: most readings are fetched once, so sorting them
    where their pages are read saves nothing, and a few pages hold enough
    readings to fill a task's memory there.
    """
    payload = [c for c in ["attributes", "value"] if c in readings.columns]
    best = F.max(F.struct("fetched_at", "page_id", *payload)).alias("__best")
    return readings.repartition(*key).groupBy(*key).agg(best).select(
        *key,
        *[F.col(f"__best.{c}").alias(c) for c in payload],
        F.col("__best.page_id").alias("page_id"),
        F.col("__best.fetched_at").alias("fetched_at"),
    )


def attach_country(readings: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Tag readings with the country of their location; unknown codes drop."""
    lookup = area_codes.select("location_code", "country")
    return readings.join(lookup, "location_code")


def pivot_readings(readings: DataFrame, keys=("location_code", "station", "date")) -> DataFrame:
    """One row per station and date with ``tavg`` and ``prcp`` columns.

    Conditional aggregation over the known datatypes: no extra pass to
    discover pivot values, and partial aggregation on the map side.
    """
    kept = readings.where(F.col("datatype").isin("TAVG", "PRCP"))
    return kept.groupBy(*keys).agg(
        F.max(F.when(F.col("datatype") == "TAVG", F.col("value"))).alias("tavg"),
        F.max(F.when(F.col("datatype") == "PRCP", F.col("value"))).alias("prcp"),
    )


def _measure_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums and counts of non-NULL TAVG and PRCP values per ``keys``."""
    is_t = F.col("datatype") == "TAVG"
    is_p = F.col("datatype") == "PRCP"
    return df.groupBy(*keys).agg(
        F.sum(F.when(is_t, F.col("value"))).alias("tavg_sum"),
        F.count(F.when(is_t, F.col("value"))).alias("tavg_n"),
        F.sum(F.when(is_p, F.col("value"))).alias("prcp_sum"),
        F.count(F.when(is_p, F.col("value"))).alias("prcp_n"),
    )


def location_year_sums(readings: DataFrame) -> DataFrame:
    """Per location and calendar year: sums and counts of each measure.

    This is the mergeable form of the yearly means; it is what the
    streaming job keeps up to date.
    """
    return _measure_sums(
        readings.withColumn("year", F.year("date")), ["location_code", "year"]
    )


def means_from_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sums.select(
        *keys,
        F.try_divide(F.col("tavg_sum"), F.nullif(F.col("tavg_n"), F.lit(0))).alias("tavg"),
        F.try_divide(F.col("prcp_sum"), F.nullif(F.col("prcp_n"), F.lit(0))).alias("prcp"),
    )


def yearly_means(readings_with_country: DataFrame) -> DataFrame:
    """Unweighted mean of TAVG and PRCP per country and calendar year."""
    sums = _measure_sums(
        readings_with_country.withColumn("year", F.year("date")), ["country", "year"]
    )
    return means_from_sums(sums, ["country", "year"])


def drop_incomplete(sums: DataFrame, key: str = "country") -> DataFrame:
    """Drop entities whose whole history lacks any TAVG or any PRCP value.

    The window runs over one entity's yearly rows, bounded by the years.
    """
    w = Window.partitionBy(key)
    flagged = sums.withColumn(
        "__complete", (F.sum("tavg_n").over(w) > 0) & (F.sum("prcp_n").over(w) > 0)
    )
    return flagged.where("__complete").drop("__complete")


def panel_from_location_sums(sums: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Weather panel ``country, year, tavg, prcp`` from per-location sums.

    The sums have one row per location and year, so joining the country
    lookup here is cheap whatever the skew of the raw readings.
    """
    located = attach_country(sums, area_codes)
    per_country = located.groupBy("country", "year").agg(
        *[F.sum(c).alias(c) for c in ["tavg_sum", "tavg_n", "prcp_sum", "prcp_n"]]
    )
    complete = drop_incomplete(per_country)
    return means_from_sums(complete, ["country", "year"]).select(
        "country", F.col("year").cast("int").alias("year"), "tavg", "prcp"
    )


def weather_panel(pages: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Stored pages to the yearly weather panel per country."""
    return panel_from_readings(flatten_pages(pages), area_codes)


def panel_from_readings(readings: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Readings, re-fetched ones included, to the yearly weather panel per country."""
    latest = latest_readings(filter_readings(readings))
    return panel_from_location_sums(location_year_sums(latest), area_codes)


def measure_counts(readings_with_country: DataFrame) -> DataFrame:
    """Per country: non-NULL TAVG and PRCP readings, and whether both occur."""
    valued = readings_with_country.where(F.col("value").isNotNull())
    counts = valued.groupBy("country").agg(
        F.count(F.when(F.col("datatype") == "TAVG", 1)).alias("tavg_readings"),
        F.count(F.when(F.col("datatype") == "PRCP", 1)).alias("prcp_readings"),
    )
    return counts.withColumn(
        "kept", (F.col("tavg_readings") > 0) & (F.col("prcp_readings") > 0)
    )
