"""Loads that continue: late pages, loads that stopped half-way, and the panel's past states.

All pages and readings are made up for the test.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from harvestpanel.operators import weather as W
from harvestpanel.plans import history
from harvestpanel.plans.weather import UPSERT_COLUMNS, apply_daily_batches, claim_pages, claimed_pages
from harvestpanel.sources.storage import TableStore, new_run_folder
from tests.test_streaming import AREAS, made_up_pages, same


@pytest.fixture(scope="module")
def pages(spark):
    return made_up_pages(spark, 6).drop("day").cache()


def test_late_pages_of_a_loaded_day_are_added(spark, pages):
    store = TableStore(spark, new_run_folder(spark, "test_late_pages"))
    apply_daily_batches(spark, pages.where("page_id % 5 > 0"), store)
    parts = store.applied_batches("readings")
    final = apply_daily_batches(spark, pages, store)
    at_once = W.latest_readings(W.flatten_pages(pages)).select(*UPSERT_COLUMNS)
    assert same(final, at_once) and len(store.applied_batches("readings")) > len(parts)
    parts = store.applied_batches("readings")
    assert same(apply_daily_batches(spark, pages, store), at_once) and store.applied_batches("readings") == parts


def test_a_load_that_stopped_is_finished_first(spark, pages):
    store = TableStore(spark, new_run_folder(spark, "test_stopped_load"))
    # The pages were noted, but none of their readings stored.
    assert claim_pages(pages.where("page_id < 30"), store) == 1
    assert same(apply_daily_batches(spark, pages, store), W.latest_readings(W.flatten_pages(pages)).select(*UPSERT_COLUMNS))


def test_page_bodies_stay_where_they_are_read(spark):
    body = F.lit('{"results":[]}')
    day = F.lit("2017-11-02T00:00:00Z").cast("timestamp")
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.lit("N").alias("location_code"), day.alias("fetched_at"), body.alias("body"))
    store = TableStore(spark, new_run_folder(spark, "test_bodies"))
    assert claim_pages(pages, store) == 1
    before, plan = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), io.StringIO()
    # The list of loaded pages is too long to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        claimed = claimed_pages(pages, store, 1)
        with contextlib.redirect_stdout(plan):
            claimed.explain()
        assert claimed.count() == 5000 and "SortMergeJoin" not in plan.getvalue()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # A page that came later on the same day belongs to the next load.
    more = pages.union(spark.createDataFrame([(7, "N", dt.datetime(2017, 11, 2), "{}")], pages.schema))
    assert claim_pages(more, store) == 2
    assert [claimed_pages(more, store, load).count() for load in (1, 2)] == [5000, 1]


def test_past_panels_are_as_they_were(spark, pages):
    areas = spark.createDataFrame(AREAS, "country string, location_code string")
    store = TableStore(spark, new_run_folder(spark, "test_history"))
    history.update_history(pages.where("page_id % 3 > 0"), areas, store)
    past = history.update_history(pages, areas, store).cache()
    rounded = ["country", "year", F.round("tavg", 6), F.round("prcp", 6)]
    days = [dt.date(2017, 11, d) for d in range(2, 8)]
    panels = {}
    for day in days:
        then = W.weather_panel(pages.where(F.col("fetched_at") < F.lit(day + dt.timedelta(days=1))), areas)
        assert same(history.panel_on(past, day).select(*rounded), then.select(*rounded))
        panels[day] = {(r[0], r[1]): r[2:] for r in then.select(*rounded).collect()}
    old, new = panels[days[0]], panels[days[-1]]
    want = {k: "added" if k not in old else "removed" if k not in new else "changed" for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    got = history.changes_between(past, days[0], days[-1]).collect()
    assert {(r.country, r.year): r.change for r in got} == want and "changed" in want.values()


def test_pages_must_be_real_json(spark):
    bodies = ["{'results':[]}", '{"results":[{"value":NaN}]}', '{"results":[]}', '{"results":[{"value":1}]}']
    rows = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    assert [r.valid for r in W.with_body_check(rows).orderBy("page_id").collect()] == [False, False, True, True]
