"""Every past state of the weather panel, so that old results can be traced.

The history has a row for each span of days in which a country and year had
the same values in the panel. It follows from how each reading changed from
one fetch day to the next: the changes are added up over the days, so no past
panel is ever built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestpanel.functions.columns import epoch_day
from harvestpanel.operators import weather as W
from harvestpanel.plans.weather import claim_pages, claimed_pages
from harvestpanel.sources import inputs
from harvestpanel.sources.storage import TableStore, open_store

SUMS = ["tavg_sum", "tavg_n", "prcp_sum", "prcp_n"]
_DAILY = "location_code string, station string, date timestamp_ntz, datatype string, day long, fetched_at timestamp, page_id long, value double"


def daily_changes(daily: DataFrame) -> DataFrame:
    """How the sums of each location and year changed on each ``day``.

    ``daily`` has the readings of each fetch day. The last one of a day takes
    the place of the one before it.
    """
    last = F.max(F.struct("fetched_at", "page_id", "value"))["value"]
    daily = daily.groupBy(*W.READING_KEY, "day").agg(last.alias("value"))
    before = F.lag("value").over(Window.partitionBy(*W.READING_KEY).orderBy("day"))
    changed = daily.withColumns({"year": F.year("date"), "before": before})

    def of(datatype: str) -> list[Column]:
        value, old = (F.when(F.col("datatype") == datatype, F.col(c)) for c in ("value", "before"))
        total = F.sum(F.coalesce(value, F.lit(0.0)) - F.coalesce(old, F.lit(0.0)))
        return [total.alias(f"{datatype.lower()}_sum"), (F.count(value) - F.count(old)).alias(f"{datatype.lower()}_n")]

    return changed.groupBy("location_code", "year", "day").agg(*of("TAVG"), *of("PRCP"))


def history(changes: DataFrame, area_codes: DataFrame) -> DataFrame:
    """The panel's history from ``daily_changes``.

    A country is in the panel on days on which it has both measures somewhere
    in its readings. When that changes, all of its years appear or vanish.
    """
    sums = W.attach_country(changes, area_codes).groupBy("country", "year", "day").agg(*[F.sum(c).alias(c) for c in SUMS])
    upto = Window.partitionBy("country").orderBy("day")
    full = (F.sum("tavg_n").over(upto) > 0) & (F.sum("prcp_n").over(upto) > 0)
    days = sums.groupBy("country", "day").agg(F.sum("tavg_n").alias("tavg_n"), F.sum("prcp_n").alias("prcp_n"))
    days = days.select("country", "day", full.alias("full"))
    turned = days.withColumn("was", F.lag("full", 1, False).over(upto)).where("full <> was").select("country", "day")
    first = sums.groupBy("country", "year").agg(F.min("day").alias("first"))
    still = turned.join(first, "country").where("day > first").select("country", "year", "day", *[F.lit(0).alias(c) for c in SUMS])
    events = sums.union(still).groupBy("country", "year", "day").agg(*[F.sum(c).alias(c) for c in SUMS])

    by_day = Window.partitionBy("country", "year").orderBy("day")
    states = events.withColumns({c: F.sum(c).over(by_day) for c in SUMS}).join(days, ["country", "day"])
    means = W.means_from_sums(states, ["country", "year", "day", "full"])
    # Sums that reach a value again by another way may differ in their last digits.
    state = F.struct("full", *[F.when(F.col("full"), F.round(c, 6)).alias(c) for c in ("tavg", "prcp")])
    spans = means.withColumn("state", state).withColumn("old", F.lag("state").over(by_day))
    spans = spans.where(~F.col("state").eqNullSafe(F.col("old"))).withColumn("next", F.lead("day").over(by_day))
    date = lambda day: F.date_from_unix_date(F.col(day).cast("int"))
    return spans.where("full").select(
        "country", F.col("year").cast("int").alias("year"), date("day").alias("valid_from"),
        F.date_sub(date("next"), 1).alias("valid_to"), "tavg", "prcp",
    )


def update_history(pages: DataFrame, area_codes: DataFrame, store: TableStore) -> DataFrame:
    """Bring the stored ``weather_history`` up to date with pages it doesn't have yet.

    Only those are parsed. Their readings are kept by fetch day, so pages may
    also arrive late, for a day that the history covers already.
    """
    claim_pages(pages, store)
    for load in set(store.applied_batches("page_log")) - set(store.applied_batches("daily_readings")):
        new = W.filter_readings(W.flatten_pages(claimed_pages(pages, store, load)))
        columns = [*W.READING_KEY, epoch_day(F.col("fetched_at")).alias("day"), "fetched_at", "page_id", "value"]
        store.append_batch("daily_readings", load, new.select(*columns))
    return store.replace("weather_history", history(daily_changes(store.read_batches("daily_readings", _DAILY)), area_codes))


def panel_on(past: DataFrame, day: dt.date) -> DataFrame:
    """The weather panel as it was at the end of ``day``."""
    on = F.lit(day)
    valid = (F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") >= on))
    return past.where(valid).select("country", "year", "tavg", "prcp")


def changes_between(past: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """Rows of the panel that were ``added``, ``removed`` or ``changed`` from one day to another, with both values."""
    old, new = (panel_on(past, day).withColumn("there", F.lit(True)) for day in (earlier, later))
    values = ("tavg", "prcp", "there")
    both = old.withColumnsRenamed({c: f"{c}_before" for c in values}).join(
        new.withColumnsRenamed({c: f"{c}_after" for c in values}), ["country", "year"], "full"
    )
    same = [F.round(f"{c}_before", 6).eqNullSafe(F.round(f"{c}_after", 6)) for c in ("tavg", "prcp")]
    change = (
        F.when(F.col("there_before").isNull(), "added").when(F.col("there_after").isNull(), "removed").when(~(same[0] & same[1]), "changed")
    )
    return both.withColumn("change", change).where("change IS NOT NULL").drop("there_before", "there_after")


def weather_panel_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """All past states of the weather panel, by the days on which pages were fetched."""
    store = open_store(spark, "weather_panel_history", store_root)
    return update_history(inputs.reading_pages(spark, data_dir), inputs.area_codes(spark, data_dir), store)
