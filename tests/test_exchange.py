"""Names and numbers across CSV files, suggested names, and a study that grows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harvestpanel.operators import names
from harvestpanel.plans import exchange, production, study
from harvestpanel.sources import inputs
from harvestpanel.sources.storage import new_run_folder

# Names made up for the test.
ODD_NAMES = [
    "Plain", "", None, "..", " outer spaces ", "a, b", 'the "Great" one', "O'Hara", "Côte d'Or", "two\nlines",
    "two\r\nlines", "a\rb", '"', '""', "back\\slash", "\\", "#hash", "\ttab\t", "NULL",
]


def test_files_keep_every_name_and_missing_value(spark):
    lines = [(n, 2000 + i, m, v) for i, n in enumerate(ODD_NAMES) for m, v in ((n, 0.1), ("x", None))]
    produced = spark.createDataFrame(lines, "country string, year int, item string, production double")
    climate = spark.createDataFrame([("A", 1990, None, 1e-7), ("A", 1990, None, 1e-7), (None, None, 1.5, None)],
                                    exchange.FILES["global_weather"])
    income = spark.createDataFrame([("..", 1990, None), ("B", 1991, 12.25), ("B", 1991, 12.25)],
                                   "country string, year int, amount double")
    folder = new_run_folder(spark, "test_exchange")
    panels = {"crops": produced, "livestock": produced.limit(0), "global_weather": climate, "gdp": income}
    exchange.write_panels(panels, folder)
    got = sorted(map(tuple, exchange.read_panels(spark, folder).collect()), key=repr)
    want = [("crops", c, y, i, "production", v) for c, y, i, v in lines]
    want += 2 * [("global_weather", "A", 1990, None, "TAVG", None), ("global_weather", "A", 1990, None, "PRCP", 1e-7)]
    want += [("global_weather", None, None, None, "TAVG", 1.5), ("global_weather", None, None, None, "PRCP", None)]
    want += [("gdp", "..", 1990, None, "amount", None)] + 2 * [("gdp", "B", 1991, None, "amount", 12.25)]
    assert got == sorted(want, key=repr)
    first = spark.read.text(f"{folder}/gdp").first()[0]
    assert first == "country,year,amount"


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_panel_files_hold_the_panels(spark, root, data):
    back = exchange.panel_files(spark, f"{root}/{data}")
    crops = production.crops_panel_frame(spark, f"{root}/{data}")
    read = back.where("file = 'crops'").select("country", "year", "item", F.col("value").alias("production"))
    assert read.exceptAll(crops).isEmpty() and crops.exceptAll(read).isEmpty()
    income = production.income_panel_frame(spark, f"{root}/{data}")
    read = back.where("file = 'gdp'").select("country", "year", F.col("value").alias("amount"))
    assert read.exceptAll(income).isEmpty() and income.exceptAll(read).isEmpty()


def test_longest_reference_name_inside_a_spelling_is_suggested(spark):
    spellings = spark.createDataFrame(
        [("VIET NAM ",), ("Russian Federation",), ("Cöte-d Ivoire (the)",), ("Nowhere",), ("...",), (None,), ("Nigeria/Niger",), ("AbCd xyz",)],
        "spelling string",
    )
    reference = spark.createDataFrame(
        [("Vietnam",), ("Russia",), ("Côte d'Ivoire",), ("Niger",), ("Nigeria",), ("--",), (None,), ("Nigeria",), ("abcd",), ("dXyz",)],
        "country string",
    )
    got = sorted(map(tuple, names.suggest(spellings, reference).collect()))
    assert got == [
        ("AbCd xyz", "abcd"), ("AbCd xyz", "dXyz"), ("Cöte-d Ivoire (the)", "Côte d'Ivoire"), ("Nigeria/Niger", "Nigeria"),
        ("Russian Federation", "Russia"), ("VIET NAM ", "Vietnam"),
    ]
    assert names.suggest(spellings, reference.limit(0)).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_name_suggestions_equal_a_search_through_all_names(spark, root, data):
    folder = f"{root}/{data}"
    reference = {(names.fold(r.country), r.country) for r in inputs.area_codes(spark, folder).collect() if r.country}
    want = set()
    for r in production.unmatched_names(spark, folder).where("spelling IS NOT NULL").collect():
        fits = [(len(f), c) for f, c in reference if f and f in names.fold(r.spelling)]
        want |= {(r.source, r.spelling, c, r.rows) for n, c in fits if n == max(fits)[0]}
    got = list(map(tuple, production.name_suggestions(spark, folder).collect()))
    assert len(got) == len(set(got)) and set(got) == want


def test_a_growing_study_loads_each_page_once_and_makes_up_for_a_stop(spark, root):
    folder, store = f"{root}/sf0.001", new_run_folder(spark, "test_growing_study")
    pages = inputs.reading_pages(spark, folder)
    first = study.GrowingStudy(spark, folder, store)
    assert first.load(pages.where("page_id % 2 = 0")) == 1  # stopped before any result was stored
    study.GrowingStudy(spark, folder, store).refresh(pages.where("page_id % 2 = 0"))
    assert first.store.applied_batches("results") == [1]
    study.GrowingStudy(spark, folder, store).refresh(pages)
    versions = first.store.versions("facts")
    study.GrowingStudy(spark, folder, store).refresh(pages)
    assert first.store.applied_batches("pages") == first.store.applied_batches("results") == [1, 2]
    assert first.store.versions("facts") == versions
    loaded = first.store.read_batches("pages", study.LOADED_PAGES_SCHEMA)
    assert loaded.select("page_id").distinct().count() == pages.count()
    panel, at_once = first.store.read("weather"), study.Study(spark, folder).weather
    assert panel.count() == at_once.count()
    assert panel.select("country", "year").exceptAll(at_once.select("country", "year")).isEmpty()


def test_new_pages_leave_the_production_panels_alone(spark, root):
    folder = f"{root}/sf0.001"
    pages = inputs.reading_pages(spark, folder)
    growing = study.GrowingStudy(spark, folder, new_run_folder(spark, "test_refreshed_twice"))
    growing.refresh(pages.where("page_id % 2 = 0"))
    growing.refresh(pages)
    assert [len(growing.store.versions(t)) for t in ("crops", "weather", "facts")] == [1, 2, 2]
