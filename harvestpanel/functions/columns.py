"""Scalar column expressions shared by the operators.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as written in the source files: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The plain decimal form the income file normally uses, e.g. `1834.27`.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# Zoneless ISO date-time text of the weather service, e.g. 1961-01-01T00:00:00.
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_number(text: Column) -> Column:
    """Text with surrounding spaces removed, read as a double; NULL if not a number.

    The missing marker ``..``, empty text, NULL, and words such as ``NaN``
    all give NULL. The pattern check keeps the cast from ever failing under
    ANSI mode.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.cast("double"))


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL_PATTERN)


def iso_timestamp_ntz(text: Column) -> Column:
    """Zoneless ISO text as ``timestamp_ntz``; NULL when malformed or no date, as the 30th of February."""
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0)))


def split_hash(seed, *keys: Column) -> Column:
    """Stable bucket in [0, 10000) of a row, from the MD5 of ``seed|k1|k2...``.

    The first eight hex digits of the digest are read as a non-negative
    integer. The value depends only on the key text, never on partitioning
    or row order, so a split built on it is reproducible.
    """
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat_ws("|", seed_text, *[k.cast("string") for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(10000))


def epoch_day(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp, as days since 1970-01-01.

    Computed from the instant itself, so it does not depend on the session
    time zone.
    """
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("long")
