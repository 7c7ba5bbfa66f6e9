"""Operators on small inputs built here, including NULLs, gaps, ties and repeats."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from harvestpanel.functions.columns import parse_number
from harvestpanel.operators import naive_bayes as NB
from harvestpanel.operators.facts import income_classes
from harvestpanel.operators.ranking import with_ntile
from harvestpanel.operators.reshape import (
    exclude,
    first_line_per_key,
    harmonize,
    production_panel,
    unpivot_years,
)
from harvestpanel.operators.series import enrich_series
from harvestpanel.operators.weather import attach_country


def test_change_flag_and_zscore_follow_the_series_rules(spark):
    rows = [(2000, 10.0), (2001, 10.0), (2002, None), (2003, 30.0), (2005, 40.0), (2006, 10.0)]
    df = spark.createDataFrame([("A", "wheat", y, v) for y, v in rows],
                               "country string, item string, year int, production double")
    out = {r.year: r for r in enrich_series(df, "production", ["country", "item"]).collect()}
    assert [out[y].change for y, _ in rows] == [0, 1, 0, 0, 1, 0]
    assert out[2000].mean == pytest.approx(20.0)
    assert out[2000].stddev == pytest.approx(math.sqrt(160))
    expected = {2000: -0.790569, 2001: -0.790569, 2003: 0.790569, 2005: 1.581139, 2006: -0.790569}
    for y, z in expected.items():
        assert out[y].zscore == pytest.approx(z, abs=1e-6)
    assert out[2002].zscore is None


def test_flat_and_single_value_series_get_null_zscore(spark):
    df = spark.createDataFrame(
        [("A", "x", 2000, 5.0), ("A", "x", 2001, 5.0), ("B", "x", 2000, 7.0)],
        "country string, item string, year int, production double",
    )
    assert {r.zscore for r in enrich_series(df, "production", ["country", "item"]).collect()} == {None}


def test_quintiles_put_nulls_first_and_fill_larger_classes_first(spark):
    amounts = [None, 1.0, 2.0, 4.0, 5.0, 6.0, 7.0]
    df = spark.createDataFrame(
        [(f"c{i}", 2000, a, i) for i, a in enumerate(amounts)],
        "country string, year int, amount double, source_row long",
    )
    got = sorted(
        income_classes(df).collect(), key=lambda r: (r.amount is not None, r.amount or 0)
    )
    assert [r["class"] for r in got] == [1, 1, 2, 2, 3, 4, 5]


def test_known_only_quintiles_skip_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2000, None, 1), ("b", 2000, 3.0, 2), ("c", 2000, 1.0, 3)],
        "country string, year int, amount double, source_row long",
    )
    got = {r.country: r["class"] for r in income_classes(df, known_only=True).collect()}
    assert got == {"c": 1, "b": 2}


def test_distributed_ntile_equals_window_ntile(spark):
    # Many periods, heavy ties and one large period, spread over 7 partitions.
    base = spark.range(0, 3000).select(
        (F.col("id") % 4).cast("int").alias("year"),
        F.when(F.col("id") % 11 == 0, None).otherwise((F.col("id") * 7919) % 97).cast("double").alias("amount"),
        F.col("id").alias("source_row"),
    )
    big = spark.range(0, 1234).select(
        F.lit(9).alias("year"), (F.col("id") % 3).cast("double").alias("amount"), (F.col("id") + 10000).alias("source_row")
    )
    df = base.unionByName(big).repartition(7)
    order = [F.col("amount").asc_nulls_first(), F.col("source_row").asc()]
    got = with_ntile(df, "year", order, 5, partitions=5).select("source_row", F.col("class").alias("got"))
    w = Window.partitionBy("year").orderBy(*order)
    want = df.withColumn("want", F.ntile(5).over(w)).select("source_row", "want")
    joined = got.join(want, "source_row")
    assert joined.count() == df.count()
    assert joined.where(F.col("got") != F.col("want")).count() == 0


def test_naive_bayes_single_feature_predicts_the_prior(spark):
    rows = [(1, [0.0])] * 3 + [(5, [1.0])] * 2
    train = spark.createDataFrame([("i", c, f) for c, f in rows], "item string, label int, features array<double>")
    model = NB.fit(train, 1)
    params = {r["class"]: r for r in model.collect()}
    assert params[1].log_prior == pytest.approx(math.log(4 / 7))
    assert params[5].log_prior == pytest.approx(math.log(3 / 7))
    assert params[1].log_theta == [0.0] and params[5].log_theta == [0.0]
    test = spark.createDataFrame([("i", [0.0]), ("i", [1.0])], "item string, features array<double>")
    assert {r.prediction for r in NB.predict(test, model).collect()} == {1}


def test_naive_bayes_two_features_learns_the_classes(spark):
    rows = [(1, [1.0, 0.0])] * 3 + [(5, [0.0, 1.0])] * 2
    train = spark.createDataFrame([("i", c, f) for c, f in rows], "item string, label int, features array<double>")
    model = NB.fit(train, 2)
    params = {r["class"]: r.log_theta for r in model.collect()}
    assert params[1] == pytest.approx([math.log(4 / 5), math.log(1 / 5)])
    assert params[5] == pytest.approx([math.log(1 / 4), math.log(3 / 4)])
    test = spark.createDataFrame([("i", 1, [1.0, 0.0]), ("i", 2, [0.0, 1.0])], "item string, k int, features array<double>")
    got = {r.k: r.prediction for r in NB.predict(test, model).collect()}
    assert got == {1: 1, 2: 5}


def test_naive_bayes_tie_goes_to_lowest_class(spark):
    rows = [(5, [1.0])] * 2 + [(2, [0.0])] * 2
    train = spark.createDataFrame([("i", c, f) for c, f in rows], "item string, label int, features array<double>")
    model = NB.fit(train, 1)
    test = spark.createDataFrame([("i", [0.0]), ("i", [1.0])], "item string, features array<double>")
    assert {r.prediction for r in NB.predict(test, model).collect()} == {2}


def test_naive_bayes_rejects_negative_features(spark):
    train = spark.createDataFrame([("i", 1, [-1.0])], "item string, label int, features array<double>")
    with pytest.raises(Exception, match="negative"):
        NB.fit(train, 1).collect()


def test_item_without_model_gets_null_prediction_and_accuracy(spark):
    train = spark.createDataFrame([("a", 1, [0.0])], "item string, label int, features array<double>")
    model = NB.fit(train, 1)
    test = spark.createDataFrame(
        [("a", 1, [0.0]), ("b", 2, [1.0])], "item string, class int, features array<double>"
    )
    scored = NB.predict(test, model)
    assert {r.item: r.prediction for r in scored.collect()} == {"a": 1, "b": None}
    items = spark.createDataFrame([("a",), ("b",), ("c",)], "item string")
    acc = {r.item: (r.test_rows, r.accuracy) for r in NB.accuracy(scored, items, model).collect()}
    assert acc == {"a": (1, 1.0), "b": (1, None), "c": (0, None)}


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select(
        F.concat(F.lit("c"), (F.col("id") % 13).cast("string")).alias("country"),
        (1960 + F.col("id") % 50).cast("int").alias("year"),
        F.concat(F.lit("item, "), (F.col("id") % 7).cast("string")).alias("item"),
    )
    one = NB.with_split(df.coalesce(1)).collect()
    seven = NB.with_split(df.repartition(7)).collect()
    assert sorted(one) == sorted(seven)
    share = sum(r.is_train for r in one) / len(one)
    assert 0.6 < share < 0.8


def test_weather_features_bins_and_null_zscore(spark):
    df = spark.createDataFrame(
        [(0, -1.5), (1, -1.0), (1, -0.0000001), (0, 0.0), (1, 0.9999999), (0, 1.0), (1, None)],
        "change int, zscore double",
    )
    feats = [r.f for r in df.select(NB.weather_features(F.col("change"), F.col("zscore")).alias("f")).collect()]
    assert feats[0] == [1.0, 0.0, 1.0, 0.0, 0.0, 0.0]
    assert feats[1] == [0.0, 1.0, 0.0, 1.0, 0.0, 0.0]
    assert feats[2] == [0.0, 1.0, 0.0, 0.0, 1.0, 0.0]  # rounds to -0.0, which is in [0, 1)
    assert feats[3] == [1.0, 0.0, 0.0, 0.0, 1.0, 0.0]
    assert feats[4] == [0.0, 1.0, 0.0, 0.0, 0.0, 1.0]  # rounds to 1.0
    assert feats[5] == [1.0, 0.0, 0.0, 0.0, 0.0, 1.0]
    assert feats[6] == [0.0, 1.0, 0.0, 0.0, 0.0, 0.0]


def test_first_line_wins_even_when_null(spark):
    df = spark.createDataFrame(
        [("A", "x", 5, None), ("A", "x", 9, 3.0), ("B", "x", 2, 1.0)],
        "country string, item string, source_row long, v double",
    )
    got = {r.country: (r.source_row, r.v) for r in first_line_per_key(df, ["country", "item"]).collect()}
    assert got == {"A": (5, None), "B": (2, 1.0)}


def test_unpivot_names_missing_year_columns(spark):
    df = spark.createDataFrame([("A", 1.0)], "country string, y2000 double")
    with pytest.raises(ValueError, match="y2001"):
        unpivot_years(df, ["country"], [2000, 2001], "v")


def test_unpivot_keeps_empty_cells(spark):
    df = spark.createDataFrame([("A", 1.0, None)], "country string, y2000 double, y2001 double")
    assert unpivot_years(df, ["country"], [2000, 2001], "v").count() == 2


def test_harmonize_is_exact(spark):
    # Made-up names: one listed alias, one unlisted, one decomposed accent.
    aliases = spark.createDataFrame([("The Norland", "Norland")], "alias string, country string")
    df = spark.createDataFrame([("The Norland",), ("Sudmark",), ("Café",)], "area string")
    got = [r.area for r in harmonize(df, "area", aliases).orderBy("area").collect()]
    assert sorted(got) == sorted(["Norland", "Sudmark", "Café"])


def test_exclude_drops_nulls_and_listed_names(spark):
    df = spark.createDataFrame([("France",), (None,), ("GRAND MERIDIA",), ("Norland",)], "country string")
    got = {r.country for r in exclude(df, "country", ["France", "Grand Meridia"]).collect()}
    assert got == {"GRAND MERIDIA", "Norland"}


def test_production_panel_keeps_exact_production_lines_only(spark):
    aliases = spark.createDataFrame([("Norland Rep.", "Norland")], "alias string, country string")
    wide = spark.createDataFrame(
        [
            (1, "Norland Rep.", "wheat", "Production", None, 2.0),
            (2, "Norland", "wheat", "Production", 5.0, 6.0),
            (3, "Norland", "wheat", "production", 7.0, 8.0),
            (4, "Norland", "rye", "Yield", 1.0, 1.0),
        ],
        "source_row long, area string, item string, element string, y2000 double, y2001 double",
    )
    got = sorted(production_panel(wide, aliases, years=[2000, 2001]).collect())
    assert [(r.country, r.year, r.item, r.production) for r in got] == [
        ("Norland", 2000, "wheat", None),
        ("Norland", 2001, "wheat", 2.0),
    ]


def test_parse_number(spark):
    cells = spark.createDataFrame(
        [("1834.27",), ("  12.5 ",), ("..",), ("",), (None,), ("NaN",), ("1e3",)], "c string"
    )
    got = [r.v for r in cells.select(parse_number(F.col("c")).alias("v")).collect()]
    assert got == [1834.27, 12.5, None, None, None, None, 1000.0]


def test_one_hot_location_gets_its_country(spark):
    # One location with most readings, and one without a country.
    readings = spark.range(0, 5000).selectExpr("if(id % 3 = 0, 'L1', 'hot') location_code", "id")
    readings = readings.union(spark.createDataFrame([("none", 1)], "location_code string, id long"))
    codes = spark.createDataFrame([("hot", "Norland"), ("L1", "Sudland")], "location_code string, country string")
    got = {r.country: r["count"] for r in attach_country(readings, codes).groupBy("country").count().collect()}
    assert got == {"Norland": 3333, "Sudland": 1667}


def test_a_panel_with_its_changes_needs_no_sorted_series(spark):
    from harvestpanel.operators.facts import enrich_production

    lines = [("A", "wheat", "Production", 1, 5.0, 5.0, None, 7.0), ("A", "rice", "Production", 2, float("nan"), 1.0, 2.0, 1.0)]
    wide = spark.createDataFrame(lines, "area string, item string, element string, source_row long, y2000 double, y2001 double, y2002 double, y2003 double")
    aliases = spark.createDataFrame([], "alias string, country string")
    plain, changes = [production_panel(wide, aliases, range(2000, 2004), keep_change=k) for k in (False, True)]
    key = ["country", "item", "year", "change"]
    got, want = [enrich_production(panel).select(*key) for panel in (changes, plain)]
    assert sorted(got.collect()) == sorted(want.collect())
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_an_item_of_two_sources_gives_equal_facts_once(spark):
    from harvestpanel.operators.facts import join_facts

    # Made-up rows: goats appear in both sources, with the same flag in 1990 only.
    production = spark.createDataFrame(
        [("Norland", 1990, "Goats", 1), ("Norland", 1990, "Goats", 1), ("Norland", 1991, "Goats", 1), ("Norland", 1991, "Goats", 0)],
        "country string, year int, item string, change int",
    )
    weather = spark.createDataFrame([("Norland", 1990, 0.1), ("Norland", 1991, None)], "country string, year int, zscore double")
    classes = spark.createDataFrame([("Norland", 1990, 2), ("Norland", 1991, 3)], "country string, year int, class int")
    got = sorted((r.year, r.change, r.zscore, r["class"]) for r in join_facts(production, weather, classes).collect())
    assert got == [(1990, 1, 0.1, 2), (1991, 0, None, 3), (1991, 1, None, 3)]
