"""Jobs whose answers SQL cannot state exactly, and the load and sink steps."""

from __future__ import annotations

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from harvestpanel.functions.columns import epoch_day
from harvestpanel.plans import production, study, weather
from harvestpanel.sources import inputs
from harvestpanel.sources.schemas import QUARANTINE_SCHEMA
from harvestpanel.sources.storage import TableStore, new_run_folder


@pytest.fixture(scope="module")
def sf(root):
    return f"{root}/sf0.01"


def test_income_quintile_cuts_are_near_the_exact_ranks(spark, sf):
    cuts = production.income_quintile_approx(spark, sf).collect()
    amounts = {}
    for r in production.income_panel_frame(spark, sf).where("amount IS NOT NULL").collect():
        amounts.setdefault(r.year, []).append(r.amount)
    assert {(r.year, r.q) for r in cuts} == {(y, q) for y in amounts for q in range(1, 5)}
    by_year = {}
    for r in cuts:
        values = sorted(amounts[r.year])
        n = len(values)
        target = math.ceil(r.q * n / 5)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.cut]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
        by_year.setdefault(r.year, []).append((r.q, r.cut))
    for pairs in by_year.values():
        ordered = [c for _, c in sorted(pairs)]
        assert ordered == sorted(ordered)


def test_approximate_coverage_is_within_five_percent(spark, sf):
    exact = {r.item: r for r in study.item_coverage(spark, sf).collect()}
    approx = {r.item: r for r in study.item_coverage_approx(spark, sf).collect()}
    assert set(exact) == set(approx)
    for item, r in approx.items():
        assert r.transactions == exact[item].transactions
        assert abs(r.countries - exact[item].countries) <= 0.05 * exact[item].countries
        assert r.countries <= r.transactions


def test_random_split_replay_scores_every_eligible_item(spark, root):
    data_dir = f"{root}/sf0.1"
    replay = {r.item: r for r in study.published_split_replay(spark, data_dir, seed=7).collect()}
    eligible = {r.item for r in study.eligible_items(spark, data_dir).collect()}
    assert set(replay) == eligible and eligible
    assert all(r.accuracy is None or 0.0 <= r.accuracy <= 1.0 for r in replay.values())


def test_insert_or_ignore_goes_on_when_the_file_has_grown(spark, sf):
    wide = inputs.crops_wide(spark, sf)
    aliases = inputs.name_aliases(spark, sf)
    whole = production.crops_panel_frame(spark, sf)
    half = wide.agg(F.expr("median(source_row)")).first()[0]
    store = TableStore(spark, new_run_folder(spark, "test_insert_or_ignore"))
    partial = production.insert_or_ignore_batches(
        spark, wide.where(F.col("source_row") < half), aliases, store, 3
    )
    assert 0 < partial.count() < whole.count()
    resumed = production.insert_or_ignore_batches(spark, wide, aliases, store, 2)
    assert len(store.applied_batches("crops")) == 5
    assert resumed.exceptAll(whole).count() == 0 and whole.exceptAll(resumed).count() == 0
    production.insert_or_ignore_batches(spark, wide, aliases, store)
    assert len(store.applied_batches("crops")) == 5


def test_daily_upsert_adds_days_that_arrive_later(spark, sf):
    pages = inputs.reading_pages(spark, sf)
    broken = weather.W.invalid_pages(pages).select("page_id")
    early = epoch_day(F.col("fetched_at")) < pages.agg(F.median(epoch_day(F.col("fetched_at")))).first()[0]
    store = TableStore(spark, new_run_folder(spark, "test_upsert"))
    first = weather.apply_daily_batches(spark, pages.where(early).join(broken, "page_id", "left_anti"), store)
    days = store.applied_batches("readings")
    final = weather.apply_daily_batches(spark, pages, store)
    at_once = weather.latest_readings_frame(spark, sf)
    assert first.count() > 0 and len(store.applied_batches("readings")) > len(days) > 0
    assert final.exceptAll(at_once).count() == 0 and at_once.exceptAll(final).count() == 0


def test_jobs_replace_or_continue_their_tables(spark, sf):
    root = new_run_folder(spark, "test_store_root")
    production.income_panel(spark, sf, store_root=root)
    again = production.income_panel(spark, sf, store_root=root)
    assert TableStore(spark, root).versions("income") == [1, 2]
    assert again.count() == production.income_panel_frame(spark, sf).count()
    loaded = weather.readings_upsert(spark, sf, store_root=root)
    parts = TableStore(spark, root).applied_batches("readings")
    assert weather.readings_upsert(spark, sf, store_root=root).count() == loaded.count()
    assert TableStore(spark, root).applied_batches("readings") == parts


def test_pages_are_checked_whole_but_read_value_by_value(spark):
    # Made-up bodies, some deliberately broken.
    reading = '{"date":"%s","datatype":"PRCP","station":"S1","attributes":"","value":%s}'
    page = '{"results":[%s]}'
    bodies = {
        1: page % ",".join((reading % ("1990-01-01T00:00:00", "12.5"), reading % ("1991-01-01T00:00:00", '"n/a"'))),
        2: page % (reading % ("1961-02-30T00:00:00", "3")),
        3: page % (reading % ("1990-01-01T00:00:00", "1")) + "{}",
        4: "{},{}",
        5: '{"results":[{"date":"1990',
        6: "{}",
        7: "[1]",
    }
    pages = spark.createDataFrame(list(bodies.items()), "page_id long, body string").selectExpr(
        "page_id", "'LOC:A' location_code", "timestamp'2017-11-20' fetched_at", "body"
    )
    got = weather.W.flatten_pages(pages).orderBy("page_id", "date").collect()
    assert [(r.page_id, r.date and r.date.year, r.value) for r in got] == [(1, 1990, 12.5), (1, 1991, None), (2, None, 3.0)]
    assert sorted(r.page_id for r in weather.W.invalid_pages(pages).collect()) == [3, 4, 5, 7]


def test_late_refetch_replaces_the_earlier_reading(spark):
    # Made-up pages: the same reading fetched twice, the later copy revised,
    # plus a cut-off body that must be set aside.
    body = '{{"results":[{{"date":"1990-01-01T00:00:00","datatype":"PRCP","station":"S1","attributes":"","value":{v}}}]}}'
    pages = spark.createDataFrame(
        [
            (1, "LOC:A", "2017-11-20 01:00:00", body.format(v=100.0)),
            (2, "LOC:A", "2017-11-29 01:00:00", body.format(v=120.0)),
            (3, "LOC:A", "2017-11-21 01:00:00", '{"results":[{"date":"1990'),
        ],
        "page_id long, location_code string, fetched_at string, body string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    store = TableStore(spark, new_run_folder(spark, "test_late"))
    got = weather.apply_daily_batches(spark, pages, store).collect()
    assert [(r.page_id, r.value) for r in got] == [(2, 120.0)]
    assert [r.page_id for r in store.read_batches("quarantine", QUARANTINE_SCHEMA).collect()] == [3]


def test_unknown_item_slice_is_empty(spark, sf):
    assert study.item_slice(spark, sf, item="No such item, \"quoted\" isn't").count() == 0


def test_eligible_and_insufficient_partition_the_catalog(spark, root):
    data_dir = f"{root}/sf0.1"
    catalog = {r.item for r in study.item_catalog(spark, data_dir).collect()}
    good = {r.item for r in study.eligible_items(spark, data_dir).collect()}
    bad = {r.item for r in study.insufficient_items(spark, data_dir).collect()}
    assert good and bad and not (good & bad) and good | bad == catalog


def test_study_plan_stays_in_the_jvm(spark, sf):
    s = study.Study(spark, sf, "test_plan")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        s.evaluate()["results"].explain()
    plan = out.getvalue()
    assert "Physical Plan" in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_views_answer_sql(spark, sf):
    from harvestpanel.plans.production import crops_panel_frame

    names = inputs.register_views(spark, sf, crops=crops_panel_frame(spark, sf))
    assert "reading_pages" in names and "crops" in names
    n = spark.sql("SELECT count(*) AS n FROM crops WHERE country NOT IN ('France')").first().n
    assert n == crops_panel_frame(spark, sf).count()
    assert spark.sql("SELECT count(*) AS n FROM area_codes").first().n > 0
