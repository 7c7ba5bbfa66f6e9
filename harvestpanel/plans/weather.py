"""Jobs over the stored weather service pages.

Pages are parsed with a declared response schema. Pages whose body is not
a complete JSON object are set aside in a quarantine table rather than
dropped silently. Re-fetched readings are resolved to the latest fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.functions.columns import epoch_day
from harvestpanel.operators import weather as W
from harvestpanel.operators.facts import enrich_weather
from harvestpanel.operators.stations import adjusted_years, suspects
from harvestpanel.sources import inputs
from harvestpanel.sources.csv import read_csv, write_single_csv
from harvestpanel.sources.schemas import PAGE_LOG_SCHEMA, QUARANTINE_SCHEMA, READINGS_SCHEMA, WEATHER_PANEL_SCHEMA
from harvestpanel.sources.storage import TableStore, new_run_folder, open_store

OBSERVATION_COLUMNS = [
    "page_id",
    "location_code",
    "fetched_at",
    "station",
    "date",
    "datatype",
    "attributes",
    "value",
]
#: Numbers the parts of a load by day; larger than any day since 1970.
DAYS = 100_000
UPSERT_COLUMNS = [f.name for f in READINGS_SCHEMA]


def observation_pages(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """One row per reading of every well-formed page, stored as ``readings_raw``."""
    store = open_store(spark, "observation_pages", store_root)
    flat = W.flatten_pages(inputs.reading_pages(spark, data_dir))
    return store.replace("readings_raw", flat.select(*OBSERVATION_COLUMNS))


def page_validation(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Pages with a malformed body, and whether a later good copy exists.

    The bad pages are written to a ``quarantine`` table. The good copies
    are reduced to the latest good fetch per request before the join, so
    the join is one row per request on the right side.
    """
    pages = W.with_body_check(inputs.reading_pages(spark, data_dir))
    request = ["location_code", "start_date", "end_date", "page_offset"]
    bad = pages.where(~F.col("valid")).drop("valid")
    store = open_store(spark, "page_validation", store_root)
    store.replace("quarantine", bad)
    latest_good = (
        pages.where("valid").groupBy(*request).agg(F.max("fetched_at").alias("__good_at"))
    )
    flagged = bad.join(latest_good, request, "left").withColumn(
        "recovered", F.coalesce(F.col("__good_at") > F.col("fetched_at"), F.lit(False))
    )
    return flagged.select(
        "page_id", "location_code", "start_date", "page_offset", "fetched_at", "recovered"
    )


def latest_readings_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings over all pages at once (lazy)."""
    return W.latest_readings(W.flatten_pages(inputs.reading_pages(spark, data_dir))).select(
        *UPSERT_COLUMNS
    )


def _hashed(pages: DataFrame) -> DataFrame:
    return pages.withColumn("body_hash", F.xxhash64("body"))


def _same_page(known: DataFrame) -> tuple[DataFrame, list]:
    """``known`` pages under other names, and how to join them."""
    names = {c: f"known_{c}" for c in PAGE_LOG_SCHEMA.names}
    keys = [F.col(c).eqNullSafe(F.col(k)) for c, k in names.items() if c != "day"]
    return known.withColumnsRenamed(names), keys


def claim_pages(pages: DataFrame, store: TableStore) -> int:
    """Note the pages that no load has yet as those of the next load; return the number of loads.

    The ``page_log`` table holds keys only, so finding new pages doesn't read
    any readings. What a load has to store is fixed before it begins: one that
    stops half-way is finished later with the same pages.
    """
    loads = store.applied_batches("page_log")
    last = loads[-1] if loads else 0
    known, same = _same_page(store.read_batches("page_log", PAGE_LOG_SCHEMA))
    dated = _hashed(pages).withColumn("day", epoch_day(F.col("fetched_at")))
    new = dated.select(*PAGE_LOG_SCHEMA.names).join(known, same, "left_anti")
    return last if new.isEmpty() else last + store.append_batch("page_log", last + 1, new)


def claimed_pages(pages: DataFrame, store: TableStore, load: int) -> DataFrame:
    """Those of ``pages`` that belong to ``load``, with their ``body_hash``.

    A load mostly holds all pages of its days. So the pages of those days are
    taken, less the few that belong to other loads: these are found by their
    keys, and the bodies stay in the tasks that read them.
    """
    claimed = store.read_batch("page_log", load, PAGE_LOG_SCHEMA)
    # At most one row per calendar day: bounded, safe to broadcast.
    days = F.broadcast(claimed.select(F.col("day").alias("known_day")).distinct())
    dated = _hashed(pages).withColumn("day", epoch_day(F.col("fetched_at")))
    dated = dated.join(days, F.col("day").eqNullSafe(F.col("known_day")), "left_semi")
    known, same = _same_page(claimed)
    others = store.replace("other_loads", dated.select(*PAGE_LOG_SCHEMA.names).join(known, same, "left_anti"))
    known, same = _same_page(others)
    return dated.drop("day").join(known, same, "left_anti")


def _load_days(pages: DataFrame, store: TableStore, load: int) -> None:
    """Commit what is missing of a load, one fetch day after the other."""
    days = store.read_batch("page_log", load, PAGE_LOG_SCHEMA).select("day").distinct()
    parts = {load * DAYS + r.day: r.day for r in days.collect()}
    missing = sorted(set(parts) - set(store.applied_batches("readings")))
    if missing:
        dated = claimed_pages(pages, store, load).withColumn("day", epoch_day(F.col("fetched_at")))
        parsed = W.parsed_pages(dated.where(F.col("day").isin([parts[b] for b in missing])))
        staged = store.replace("staged", parsed, partition_by=["day"])
        for batch in missing:
            todays = staged.where(F.col("day") == F.lit(parts[batch]))
            bad = todays.where(~F.col("valid")).select(*[f.name for f in QUARANTINE_SCHEMA])
            store.append_batch("quarantine", batch, bad)
            good = todays.where(F.col("position").isNotNull())
            store.append_batch("readings", batch, W.latest_readings(good).select(*UPSERT_COLUMNS))


def apply_daily_batches(spark: SparkSession, pages: DataFrame, store: TableStore) -> DataFrame:
    """Merge pages into the keyed readings table one fetch day (UTC) at a time.

    Only pages that no earlier call has loaded are parsed, together, into a
    ``staged`` table with one partition a day. Each day's winners are
    committed as one part of ``readings``, and the table is the latest reading
    per key over all parts. A stopped load goes on with its first missing day.
    Pages that arrive later are added then, also those of a day that was
    loaded before; loading a page again changes nothing. Pages without a
    complete body go to the ``quarantine`` table, also by day.
    """
    loads = store.applied_batches("page_log")
    if loads:
        _load_days(pages, store, loads[-1])
    load = claim_pages(pages, store)
    if load not in (0, *loads):
        _load_days(pages, store, load)
    return current_readings(store)


def current_readings(store: TableStore) -> DataFrame:
    """The keyed readings table: latest reading per key over all committed parts."""
    return W.latest_readings(store.read_batches("readings", READINGS_SCHEMA)).select(
        *UPSERT_COLUMNS
    )


def readings_upsert(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Pages merged day by day into a keyed readings table (latest fetch wins)."""
    store = open_store(spark, "readings_upsert", store_root)
    return apply_daily_batches(spark, inputs.reading_pages(spark, data_dir), store)


def reading_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of TAVG and PRCP within the requested dates, repeats kept."""
    return W.filter_readings(W.flatten_pages(inputs.reading_pages(spark, data_dir))).select(
        *OBSERVATION_COLUMNS
    )


def locate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings tagged with the country of their location."""
    located = W.attach_country(latest_readings_frame(spark, data_dir), inputs.area_codes(spark, data_dir))
    return located.select(
        "country", "location_code", "station", "date", "datatype", "value"
    )


def pivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per location, station and date with TAVG and PRCP side by side."""
    return W.pivot_readings(latest_readings_frame(spark, data_dir))


def _located_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = W.filter_readings(latest_readings_frame(spark, data_dir))
    return W.attach_country(readings, inputs.area_codes(spark, data_dir))


def yearly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TAVG and PRCP per country and year, before dropping incomplete countries."""
    means = W.yearly_means(_located_in_range(spark, data_dir))
    return means.select("country", F.col("year").cast("int").alias("year"), "tavg", "prcp")


def complete_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: valued TAVG and PRCP readings, and whether both occur."""
    return W.measure_counts(_located_in_range(spark, data_dir))


def weather_panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.weather_panel(
        inputs.reading_pages(spark, data_dir), inputs.area_codes(spark, data_dir)
    )


def weather_panel(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Yearly weather panel per country, stored as the ``weather`` table.

    Malformed pages are written to the ``quarantine`` table of the run.
    """
    store = open_store(spark, "weather_panel", store_root)
    pages = inputs.reading_pages(spark, data_dir)
    store.replace("quarantine", W.invalid_pages(pages))
    panel = W.weather_panel(pages, inputs.area_codes(spark, data_dir))
    return store.replace("weather", panel, WEATHER_PANEL_SCHEMA)


def weather_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rainfall with the country's mean, stddev and z-score."""
    return enrich_weather(weather_panel_frame(spark, data_dir))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries that have a weather panel."""
    return weather_panel_frame(spark, data_dir).select("country").distinct()


def weather_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather panel written as one CSV file with a header, then read back."""
    target = f"{new_run_folder(spark, 'weather_csv_sink')}/weather"
    path = write_single_csv(weather_panel_frame(spark, data_dir), target)
    return read_csv(spark, path, WEATHER_PANEL_SCHEMA)


__all__ = [
    "observation_pages",
    "page_validation",
    "readings_upsert",
    "reading_filter",
    "locate_readings",
    "pivot_readings",
    "yearly_weather",
    "complete_countries",
    "weather_panel",
    "weather_enriched",
    "distinct_countries",
    "weather_csv_sink",
]


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations behind each yearly mean: per country and year, how many
    stations gave a TAVG and how many gave a PRCP value.

    A yearly rainfall anomaly resting on one station says less than one
    resting on fifty. Distinct (country, year, datatype, station) rows are
    found first, so the location with very many stations is spread over
    tasks by station, and the counts are then plain sums.
    """
    valued = _located_in_range(spark, data_dir).where(F.col("value").isNotNull())
    keyed = valued.select(
        "country", F.year("date").alias("year"), "datatype", "station"
    ).distinct()
    return keyed.groupBy("country", "year").agg(
        F.count(F.when(F.col("datatype") == "TAVG", F.lit(1))).alias("tavg_stations"),
        F.count(F.when(F.col("datatype") == "PRCP", F.lit(1))).alias("prcp_stations"),
    ).select("country", F.col("year").cast("int").alias("year"), "tavg_stations", "prcp_stations")


def _valued_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _located_in_range(spark, data_dir).where(F.col("value").isNotNull())


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far outside their own station's history, with the yearly means they distort."""
    return suspects(_valued_readings(spark, data_dir)).select(
        "country", "station", "date", "datatype", "value", "median", "year_mean", "clean_mean"
    )


def station_adjusted_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rainfall as it would be if the same stations had reported every year.

    Only countries with a weather panel are listed. ``block`` names the years
    that can be compared with each other.
    """
    panel = weather_panel_frame(spark, data_dir).select("country", "year", "prcp")
    rain = _valued_readings(spark, data_dir).where("datatype = 'PRCP'")
    adjusted = adjusted_years(rain.select("country", "station", F.year("date").alias("year"), "value"))
    return panel.join(adjusted, ["country", "year"]).select("country", "year", "block", "prcp", "adjusted")
