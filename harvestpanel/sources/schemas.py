"""Declared schemas of the raw inputs and of the weather service responses.

Inputs are read with these schemas instead of inference, so a file that
drifts from the expected layout fails loudly rather than producing silently
retyped columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

from harvestpanel import defaults


def year_columns(years, prefix: str = defaults.YEAR_PREFIX) -> list[str]:
    """Names of the wide year columns, e.g. ``y1961``."""
    return [f"{prefix}{y}" for y in years]


def production_wide_schema(years=defaults.PRODUCTION_YEARS) -> T.StructType:
    """One line of a wide crop or livestock production file."""
    fields = [
        T.StructField("source_row", T.LongType()),
        T.StructField("area_code", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("item_code", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("element_code", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in year_columns(years)]
    return T.StructType(fields)


def income_wide_schema(years=defaults.INCOME_YEARS) -> T.StructType:
    """One line of the wide income file; cells are text as delivered."""
    fields = [
        T.StructField("source_row", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
    fields += [T.StructField(c, T.StringType()) for c in year_columns(years)]
    return T.StructType(fields)


AREA_CODES_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("location_code", T.StringType()),
    ]
)

NAME_ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

READING_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("location_code", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("end_date", T.TimestampType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Body of one weather service page. Dates stay text here and are converted
# to zoneless timestamps after parsing.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField(
                        "resultset",
                        T.StructType(
                            [
                                T.StructField("offset", T.LongType()),
                                T.StructField("count", T.LongType()),
                                T.StructField("limit", T.LongType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("date", T.StringType()),
                        T.StructField("datatype", T.StringType()),
                        T.StructField("station", T.StringType()),
                        T.StructField("attributes", T.StringType()),
                        T.StructField("value", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)

# Long tables produced by the reshaping jobs.
PRODUCTION_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("production", T.DoubleType()),
    ]
)

INCOME_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

WEATHER_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("tavg", T.DoubleType()),
        T.StructField("prcp", T.DoubleType()),
    ]
)

RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("countries", T.LongType()),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("location_code", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Keys of the pages that were loaded, with the day they were fetched.
PAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("location_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body_hash", T.LongType()),
        T.StructField("day", T.LongType()),
    ]
)

# Pages already loaded by a study that grows: one row per reading, or one
# without a position for a page that has none. ``body_hash`` tells pages apart
# that share their other keys.
LOADED_PAGES_SCHEMA = T.StructType(
    READINGS_SCHEMA.fields + [T.StructField("body_hash", T.LongType()), T.StructField("position", T.IntegerType())]
)

# Pages without a complete body, as the daily load sets them aside.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("location_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
