"""Weather pages as a stream, and the table that grows by batches.

All pages, stations and values are made up for the test.
"""

from __future__ import annotations

import contextlib
import io
import random

import pytest
from pyspark.sql import functions as F

from harvestpanel.operators import weather as W
from harvestpanel.sources.merged import MergedTable
from harvestpanel.sources.schemas import READING_PAGES_SCHEMA
from harvestpanel.sources.storage import TableStore, new_run_folder
from harvestpanel.streaming import pages as S

AREAS = [("Norland", "LOC:N"), ("Sudland", "LOC:S"), ("Halfland", "LOC:H")]


def made_up_pages(spark, days: int):
    """Pages of ``days`` days: later ones repeat and revise earlier readings; some bodies are cut off."""
    draw, rows = random.Random(6), []
    for page in range(days * 12):
        code = AREAS[page % 3][1]
        kinds = ["PRCP"] if code == "LOC:H" else ["PRCP", "TAVG"]
        readings = ",".join(
            f'{{"date":"{draw.randint(1985, 1996)}-01-01T00:00:00","datatype":"{draw.choice(kinds)}",'
            f'"station":"S{draw.randint(1, 3)}","attributes":"","value":{draw.randint(0, 900)}}}'
            for _ in range(6)
        )
        body = f'{{"results":[{readings}]}}' if page % 11 else '{"results":[{"date":"19'
        rows.append((page, code, page // 12 + 1, body))
    return spark.createDataFrame(rows, "page_id long, location_code string, day int, body string").selectExpr(
        "page_id", "location_code", "'GSOY' dataset", "timestamp'1985-01-01' start_date", "timestamp'1995-01-01' end_date",
        "1 page_offset", "timestamp'2017-11-01' + make_dt_interval(day, 0, 0, page_id) fetched_at", "body", "day",
    )


def land(pages, landing: str, days) -> None:
    for day in days:
        pages.where(F.col("day") == day).select(*READING_PAGES_SCHEMA.names).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def area_codes(spark):
    return spark.createDataFrame(AREAS, "country string, location_code string")


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_panel_follows_the_stream_over_a_restart(spark, area_codes):
    pages, run = made_up_pages(spark, 10).cache(), new_run_folder(spark, "test_stream")
    land(pages, f"{run}/landing", range(1, 7))
    half = S.stream_weather_panel(spark, f"{run}/landing", area_codes, f"{run}/tables", f"{run}/checkpoint")
    early = pages.where("day < 7")
    assert half.count() > 0 and same(half, W.weather_panel(early, area_codes))
    land(pages, f"{run}/landing", range(7, 11))
    panel = S.stream_weather_panel(spark, f"{run}/landing", area_codes, f"{run}/tables", f"{run}/checkpoint")
    assert same(panel, W.weather_panel(pages, area_codes))
    assert panel.where("country = 'Halfland'").isEmpty()
    store = TableStore(spark, f"{run}/tables")
    assert same(store.read("weather_panel"), panel)
    assert store.read_batches("quarantine", READING_PAGES_SCHEMA).count() == W.invalid_pages(pages).count() > 0
    assert same(S.current_readings(store), W.latest_readings(W.flatten_pages(pages)).select(*S.READINGS_COLUMNS))
    # Ten batches, of which the first eight are merged into one part.
    assert [(a, b) for a, b, _ in S.readings_table(store).live_parts()] == [(0, 7), (8, 8), (9, 9)]


def test_a_batch_reads_only_the_folders_it_touches(spark, area_codes):
    store = TableStore(spark, new_run_folder(spark, "test_touched"))
    pages = made_up_pages(spark, 4)
    S.readings_table(store).append(0, S._with_slot(W.latest_readings(W.flatten_pages(pages))))
    one = pages.where("page_id = 4")
    touched = S.touched_readings(store, one)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        touched.explain("formatted")
    filters = [line for line in plan.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert any("decade" in line and "slot" in line for line in filters)
    pairs = W.filter_readings(W.flatten_pages(one)).selectExpr("location_code", "year(date) AS year").distinct()
    every = S.current_readings(store).withColumn("year", F.year("date"))
    want = every.join(pairs, ["location_code", "year"], "left_semi").select("station", "date", "datatype", "value")
    assert same(touched.select("station", "date", "datatype", "value"), want)


def test_merged_table_keeps_the_newest_and_survives_stops(spark):
    store = TableStore(spark, new_run_folder(spark, "test_merged"))
    newest = lambda rows: rows.groupBy("k").agg(F.max(F.struct("n", "v")).alias("m")).select("k", "m.n", "m.v")
    table = MergedTable(store, "t", "k int, n int, v string", newest, fan=3)
    assert table.read().isEmpty()
    want = {}
    for n in range(14):
        rows = [(k, n, f"{k}-{n}") for k in range(20) if (k + n) % 4 == 0]
        want |= {k: v for k, _, v in rows}
        assert table.append(n, spark.createDataFrame(rows, table.schema))
        assert not table.append(n, spark.createDataFrame([(0, 99, "again")], table.schema))
        # A merge that stopped half-way left a folder without a marker.
        spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
            f"{table.path}/batches=000000-{n + 50:06d}.stopped{n}"
        )
        assert {r.k: r.v for r in table.read().collect()} == want
    assert [(a, b) for a, b, _ in table.live_parts()] == [(0, 8), (9, 11), (12, 12), (13, 13)]


def test_a_batch_is_parsed_once_and_its_invalid_pages_stay_whole(spark):
    store = TableStore(spark, new_run_folder(spark, "test_once"))
    pages, parses = made_up_pages(spark, 2).drop("day"), spark.sparkContext.accumulator(0)

    def counted(rows):
        for batch in rows:
            parses.add(batch.num_rows)
            yield batch

    S._merge_readings(store, pages.mapInArrow(counted, pages.schema), 0)
    assert parses.value == pages.count()
    quarantine = store.read_batches("quarantine", READING_PAGES_SCHEMA)
    assert quarantine.count() > 0 and same(quarantine, W.invalid_pages(pages).select(*READING_PAGES_SCHEMA.names))
    # Doing the batch again, as after a stop, adds nothing.
    S._merge_readings(store, pages, 0)
    assert store.read_batches("quarantine", READING_PAGES_SCHEMA).count() == quarantine.count()
    assert same(S.current_readings(store), W.latest_readings(W.flatten_pages(pages)).select(*S.READINGS_COLUMNS))


def test_readings_are_dealt_out_before_they_are_sorted(spark):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        W.latest_readings(W.filter_readings(W.flatten_pages(made_up_pages(spark, 1)))).explain()
    lines = plan.getvalue().splitlines()
    dealt = next(i for i, line in enumerate(lines) if "Exchange" in line)
    # Below the exchange stands what the tasks that read pages do: no sort, and one look at each date.
    assert any("Sort" in line for line in lines[:dealt]) and not any("Sort" in line for line in lines[dealt:])
    assert sum(line.count("{4}-[0-9]{2}") for line in lines) == 1
