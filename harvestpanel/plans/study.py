"""The study: which farm products best indicate a country's income class.

For each item, facts join the yearly production change of a country, the
year's rainfall anomaly and the country's income quintile. A Naive Bayes
model per item predicts the income class of held-out facts, and the
hold-out accuracy says how well the item indicates income.

``Study`` builds the panels and the fact table once per run, stores them in
a fresh run folder, and every later step reads the stored fact table, so
the panels are not recomputed for each count, fit and prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestpanel import defaults
from harvestpanel.operators import facts as Fx
from harvestpanel.operators import naive_bayes as NB
from harvestpanel.operators import weather as W
from harvestpanel.operators.ranking import with_position
from harvestpanel.plans import production as P
from harvestpanel.plans.weather import claim_pages, claimed_pages
from harvestpanel.sources import inputs
from harvestpanel.sources.csv import read_csv, write_csv
from harvestpanel.sources.schemas import (
    INCOME_PANEL_SCHEMA,
    LOADED_PAGES_SCHEMA,
    PRODUCTION_PANEL_SCHEMA,
    RESULTS_SCHEMA,
    WEATHER_PANEL_SCHEMA,
)
from harvestpanel.sources.storage import TableStore, cut_lineage, new_run_folder

RESULT_COLUMNS = ["item", "accuracy", "transactions", "countries"]
PREDICTION_COLUMNS = ["country", "year", "item", "change", "zscore", "class", "prediction"]
CHANGE_PANEL_SCHEMA = T.StructType(PRODUCTION_PANEL_SCHEMA.fields + [T.StructField("change", T.IntegerType())])

#: Facts of production that was reported in that year and the one before.
REPORTED_FACTS_QUERY = """production AS (
  SELECT *, 'crops' AS source FROM crops UNION ALL SELECT *, 'livestock' FROM livestock
), reported AS (
  SELECT country, year, item, change
  FROM (
    SELECT *, lag(production) OVER series AS before, lag(year) OVER series AS year_before
    FROM production WINDOW series AS (PARTITION BY source, country, item ORDER BY year)
  )
  WHERE production IS NOT NULL AND before IS NOT NULL AND year_before = year - 1
), facts AS (
  SELECT DISTINCT country, year, item, change, zscore, class
  FROM reported
  JOIN (SELECT country, year, zscore FROM global_weather WHERE zscore IS NOT NULL) USING (country, year)
  JOIN gdp USING (country, year)
)"""
RAINFALL_SENSITIVITY_QUERY = f"""
WITH {REPORTED_FACTS_QUERY}, counts AS (
  SELECT item, class,
         count_if(NOT abnormal) AS normal_facts,
         count_if(NOT abnormal AND change = 0) AS normal_falls,
         count_if(abnormal) AS abnormal_facts,
         count_if(abnormal AND change = 0) AS abnormal_falls
  FROM (SELECT *, round(zscore, 6) < -1 OR round(zscore, 6) >= 1 AS abnormal FROM facts)
  GROUP BY item, class
)
SELECT *, try_divide(abnormal_falls, abnormal_facts) - try_divide(normal_falls, normal_facts) AS extra_risk
FROM counts
"""


class Study:
    """Panels, facts and models of one study run over one input folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job: str = "study",
        known_income_only: bool = False,
        excluded=defaults.TERRITORY_CHANGED,
        root: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.known_income_only = known_income_only
        self.excluded = excluded
        self.folder = root or new_run_folder(spark, job)
        self.store = TableStore(spark, self.folder)

    # Stored panels -------------------------------------------------------
    @cached_property
    def crops(self) -> DataFrame:
        panel = P.crops_panel_frame(self.spark, self.data_dir, keep_change=True)
        return self.store.replace("crops", panel, CHANGE_PANEL_SCHEMA)

    @cached_property
    def livestock(self) -> DataFrame:
        panel = P.livestock_panel_frame(self.spark, self.data_dir, keep_change=True)
        return self.store.replace("livestock", panel, CHANGE_PANEL_SCHEMA)

    @cached_property
    def income(self) -> DataFrame:
        panel = P.income_panel_frame(self.spark, self.data_dir, keep_source_row=True)
        schema = T.StructType(INCOME_PANEL_SCHEMA.fields + [T.StructField("source_row", T.LongType())])
        return self.store.replace("income", panel, schema)

    @cached_property
    def weather(self) -> DataFrame:
        pages = inputs.reading_pages(self.spark, self.data_dir)
        panel = W.weather_panel(pages, inputs.area_codes(self.spark, self.data_dir))
        return self.store.replace("weather", panel, WEATHER_PANEL_SCHEMA)

    def build_panels(self) -> None:
        """Write the four panels at once.

        They do not depend on each other, so their jobs are submitted from
        separate threads and Spark runs their tasks side by side instead of
        leaving cores idle while one panel's last stage finishes.
        """
        names = ["crops", "livestock", "income", "weather"]
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            for future in [pool.submit(getattr, self, n) for n in names]:
                future.result()

    # Features and facts --------------------------------------------------
    def crops_enriched(self) -> DataFrame:
        return Fx.enrich_production(self.crops, self.excluded)

    def livestock_enriched(self) -> DataFrame:
        return Fx.enrich_production(self.livestock)

    def weather_enriched(self) -> DataFrame:
        return Fx.enrich_weather(self.weather)

    @cached_property
    def income_classes(self) -> DataFrame:
        return Fx.income_classes(self.income, known_only=self.known_income_only)

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table, stored and read back; the panels are written first."""
        self.build_panels()
        production = self.livestock_enriched().unionByName(self.crops_enriched())
        facts = Fx.join_facts(production, self.weather_enriched(), self.income_classes)
        return self.store.replace("facts", facts)

    @cached_property
    def catalog(self) -> DataFrame:
        crops = Fx.exclude(self.crops, "country", self.excluded)
        return Fx.item_catalog(crops, self.livestock)

    def coverage(self) -> DataFrame:
        return Fx.coverage(self.facts)

    @cached_property
    def catalog_coverage(self) -> DataFrame:
        return cut_lineage(Fx.catalog_coverage(self.catalog, self.coverage()))

    def eligible(self, min_countries=defaults.MIN_COUNTRIES, min_facts=defaults.MIN_FACTS):
        return Fx.eligible(self.catalog_coverage, min_countries, min_facts)

    def insufficient(self, min_countries=defaults.MIN_COUNTRIES, min_facts=defaults.MIN_FACTS):
        return Fx.insufficient(self.catalog_coverage, min_countries, min_facts)

    # Model ---------------------------------------------------------------
    def eligible_facts(self, min_countries=defaults.MIN_COUNTRIES, min_facts=defaults.MIN_FACTS):
        items = self.eligible(min_countries, min_facts).select("item")
        # One row per eligible item, from a stored table: Spark broadcasts it
        # where it is small and splits an item that holds most facts otherwise.
        return self.facts.join(items, "item", "left_semi")

    def split(self, seed=defaults.SPLIT_SEED, **gate) -> DataFrame:
        return NB.with_split(self.eligible_facts(**gate), seed=seed)

    def evaluate(
        self,
        with_weather: bool = False,
        seed: int = defaults.SPLIT_SEED,
        min_countries: int = defaults.MIN_COUNTRIES,
        min_facts: int = defaults.MIN_FACTS,
    ) -> dict[str, DataFrame]:
        """Fit, predict and score every eligible item; returns the pieces."""
        gate = {"min_countries": min_countries, "min_facts": min_facts}
        split = self.split(seed, **gate)
        features = (
            NB.weather_features(F.col("change"), F.col("zscore"))
            if with_weather
            else NB.change_features(F.col("change"))
        )
        dims = 6 if with_weather else 1
        rows = split.withColumn("features", features)
        train = rows.where("is_train").select("item", F.col("class").alias("label"), "features")
        # One row per item and class: checkpointed so the size check, the
        # scoring join and the accuracy step all read it instead of refitting.
        model = cut_lineage(NB.fit(train, dims))
        test = rows.where(~F.col("is_train"))
        scored = NB.predict(test, model)
        items = self.eligible(**gate)
        acc = NB.accuracy(scored, items, model)
        results = items.join(acc, "item").select(*RESULT_COLUMNS)
        return {"model": model, "scored": scored, "accuracy": acc, "results": results}


class GrowingStudy(Study):
    """A study in the store ``root`` that later runs continue with newly fetched pages.

    The store keeps every page's readings in ``pages``, one part per load, so
    only pages that no part holds are parsed. Panels, facts and results are
    replaced. New pages don't change the production and income panels, so each
    object builds these once. Results are numbered by the loads they rest on: a
    run that stopped between loading pages and storing results is made up for by
    the next one, and a run without new pages changes nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        super().__init__(spark, data_dir, root=root)

    def load(self, pages: DataFrame) -> int:
        """Store the readings of pages not loaded before; return the number of loads so far."""
        loads = claim_pages(pages, self.store)
        for load in set(self.store.applied_batches("page_log")) - set(self.store.applied_batches("pages")):
            parsed = W.parsed_pages(claimed_pages(pages, self.store, load))
            self.store.append_batch("pages", load, parsed.select(*LOADED_PAGES_SCHEMA.names))
        return loads

    @cached_property
    def weather(self) -> DataFrame:
        readings = self.store.read_batches("pages", LOADED_PAGES_SCHEMA).where(F.col("position").isNotNull())
        panel = W.panel_from_readings(readings, inputs.area_codes(self.spark, self.data_dir))
        return self.store.replace("weather", panel, WEATHER_PANEL_SCHEMA)

    def refresh(self, pages: DataFrame) -> DataFrame:
        """Results of the documented model for all pages loaded so far, ``pages`` included."""
        loads = self.load(pages)
        for outdated in ("weather", "facts", "catalog_coverage"):
            self.__dict__.pop(outdated, None)
        if loads not in self.store.applied_batches("results"):
            self.store.append_batch("results", loads, self.evaluate(with_weather=True)["results"])
        return self.store.read_batch("results", loads, RESULTS_SCHEMA)


# Jobs ----------------------------------------------------------------------


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All facts (country, year, item, change, zscore, class), stored as ``facts``."""
    return Study(spark, data_dir, "fact_table").facts


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item named by the production panels after the crop exclusions."""
    crops = Fx.exclude(P.crops_panel_frame(spark, data_dir), "country", defaults.TERRITORY_CHANGED)
    return Fx.item_catalog(crops, P.livestock_panel_frame(spark, data_dir))


def item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and distinct countries per item with facts."""
    return Fx.coverage(Study(spark, data_dir, "item_coverage").facts)


def item_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact facts and estimated distinct countries per item."""
    return Fx.approx_coverage(Study(spark, data_dir, "item_coverage_approx").facts)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue item with its fact and country counts (0 without facts)."""
    return Study(spark, data_dir, "catalog_coverage").catalog_coverage


def eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that pass the size gate of 50 countries and 1000 facts."""
    return Study(spark, data_dir, "eligible_items").eligible()


def insufficient_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that fail the size gate, including items without facts."""
    return Study(spark, data_dir, "insufficient_items").insufficient()


def item_slice(spark: SparkSession, data_dir: str, item: str = "Wheat, hard red") -> DataFrame:
    """All facts of one item."""
    return Fx.for_item(Study(spark, data_dir, "item_slice").facts, item)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, years present in each panel and in the facts."""
    study = Study(spark, data_dir, "join_coverage")
    crops = Fx.exclude(study.crops, "country", defaults.TERRITORY_CHANGED)
    production = crops.select("country", "year").unionByName(
        study.livestock.select("country", "year")
    )
    out = Fx.years_per_country(
        [
            ("production_years", production),
            ("weather_years", study.weather),
            ("income_years", study.income),
            ("fact_years", study.facts),
        ]
    )
    return out.select(
        "country", "production_years", "weather_years", "income_years", "fact_years"
    )


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of eligible items as (label = class, features = [change])."""
    study = Study(spark, data_dir, "labeled_examples")
    return NB.labeled_examples(study.eligible_facts(), NB.change_features(F.col("change")))


def labeled_examples_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of eligible items with six change and rainfall-bin features."""
    study = Study(spark, data_dir, "labeled_examples_weather")
    return NB.labeled_examples(
        study.eligible_facts(), NB.weather_features(F.col("change"), F.col("zscore"))
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with its stable-hash training flag (seed 42)."""
    return NB.with_split(Study(spark, data_dir, "train_test_split").facts)


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class parameters of the one-feature model of every eligible item."""
    return Study(spark, data_dir, "nb_fit").evaluate()["model"]


def nb_fit_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class parameters of the six-feature model of every eligible item."""
    return Study(spark, data_dir, "nb_fit_weather").evaluate(with_weather=True)["model"]


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted income class of every test fact, one-feature model."""
    return Study(spark, data_dir, "nb_predict").evaluate()["scored"].select(*PREDICTION_COLUMNS)


def nb_predict_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted income class of every test fact, six-feature model."""
    scored = Study(spark, data_dir, "nb_predict_weather").evaluate(with_weather=True)["scored"]
    return scored.select(*PREDICTION_COLUMNS)


def nb_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, correct predictions and accuracy per eligible item."""
    return Study(spark, data_dir, "nb_accuracy").evaluate()["accuracy"]


def results_of(study: Study, **kw) -> DataFrame:
    """Per-item results of ``study``, stored as CSV and read back.

    Writing fails if the target exists; the items failing the size gate
    are stored beside them as ``insufficient``.
    """
    gate = {k: kw[k] for k in ("min_countries", "min_facts") if k in kw}
    results = study.evaluate(**kw)["results"]
    target = f"{study.folder}/results_csv"
    write_csv(results, target)
    study.store.replace("insufficient", study.insufficient(**gate))
    return read_csv(study.spark, target, RESULTS_SCHEMA)


def item_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study as coded: accuracy of the one-feature model per eligible item."""
    return results_of(Study(spark, data_dir, "item_accuracy"))


def item_accuracy_known_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coded study with income classes over known incomes only."""
    return results_of(Study(spark, data_dir, "item_accuracy_known_income", known_income_only=True))


def study_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole coded study with the small-sample gate (10 countries, 50 facts)."""
    return results_of(
        Study(spark, data_dir, "study_entry"),
        min_countries=defaults.SMALL_MIN_COUNTRIES,
        min_facts=defaults.SMALL_MIN_FACTS,
    )


def item_accuracy_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study as documented, beside the one-feature (majority) accuracy."""
    return documented_results(Study(spark, data_dir, "item_accuracy_weather"))


def documented_results(study: Study) -> DataFrame:
    """Accuracy of the documented model per eligible item, beside that of the coded one."""
    documented = study.evaluate(with_weather=True)["results"]
    coded = study.evaluate()["accuracy"].select(
        "item", F.col("accuracy").alias("majority_accuracy")
    )
    return documented.join(coded, "item").select(
        "item", "accuracy", "majority_accuracy", "transactions", "countries"
    )


def indicator_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose documented model beats the 20% chance level, ranked."""
    from harvestpanel.operators.report import ranked

    results = cut_lineage(item_accuracy_weather(spark, data_dir))
    beating = results.where(F.col("accuracy") > F.lit(defaults.CHANCE_ACCURACY))
    return ranked(beating, "accuracy").select(
        "rank", "item", "accuracy", "majority_accuracy", "transactions", "countries"
    )


def _predict_country_years(study: Study, train: DataFrame, rows: DataFrame) -> DataFrame:
    """Income class of each country and year in ``rows`` by the models of all eligible items."""
    change, zscore = F.col("change"), F.col("zscore")
    features, dims = NB.weather_features(change, zscore), 6
    model = cut_lineage(NB.fit(NB.labeled_examples(train, features), dims))
    distinct = rows.select("country", "year", "item", "change", "zscore").distinct()
    return NB.predict_together(
        distinct.withColumn("features", features),
        model,
        study.eligible(),
        ["country", "year"],
        dims,
        defaults.INCOME_CLASSES,
    )


def income_class_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income class of every country and year whose income is unknown.

    All products speak together: the production changes and the rainfall
    anomaly of the year are scored by the documented models of all eligible
    items, fitted on every fact with a known income. ``facts`` tells how many
    changes a prediction rests on.
    """
    study = Study(spark, data_dir, "income_class_forecast", known_income_only=True)
    train = study.eligible_facts()
    production = study.crops_enriched().unionByName(study.livestock_enriched())
    weather = study.weather_enriched().select("country", "year", "zscore")
    unknown = (
        production.select("country", "year", "item", "change")
        .join(weather, ["country", "year"])
        .join(study.income_classes.select("country", "year"), ["country", "year"], "left_anti")
    )
    return _predict_country_years(study, train, unknown)


def unseen_country_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the models of all items place countries they were not trained on.

    About 70% of the countries, chosen by a stable hash, train the models; the
    years of the others are predicted as in ``income_class_forecast``.
    ``near`` counts predictions that are off by one class.
    """
    study = Study(spark, data_dir, "unseen_country_accuracy", known_income_only=True)
    train = NB.with_split(study.eligible_facts(), keys=["country"]).where("is_train")
    unseen = NB.with_split(study.facts, keys=["country"]).where("NOT is_train")
    predicted = _predict_country_years(study, train, unseen)
    cases = unseen.select("country", "year", "class").distinct().join(predicted, ["country", "year"])
    off = F.abs(F.col("prediction") - F.col("class"))
    return (
        cases.groupBy("class")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.count_if(off == 0).alias("correct"),
            F.count_if(off == 1).alias("near"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("cases"))
    )


def study_refresh(spark: SparkSession, data_dir: str, since: str = "2017-11-30T00:00:00Z") -> DataFrame:
    """How the pages fetched from ``since`` on move the result of each item.

    A stored study is built from the earlier pages and then brought up to
    date; both runs share one store. An item that is eligible after only one
    of them has NULL for the other.
    """
    root = new_run_folder(spark, "study_refresh")
    pages = inputs.reading_pages(spark, data_dir)
    earlier = pages.where(F.col("fetched_at") < F.lit(since).cast("timestamp"))
    study = GrowingStudy(spark, data_dir, root)
    before, after = study.refresh(earlier), study.refresh(pages)
    sides = [
        df.select("item", F.col("accuracy").alias(f"accuracy_{run}"), F.col("transactions").alias(f"transactions_{run}"))
        for run, df in (("before", before), ("after", after))
    ]
    return sides[0].join(sides[1], "item", "full").select(
        "item", "accuracy_before", "accuracy_after", "transactions_before", "transactions_after"
    )


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test facts per item, income class and predicted class of the documented model.

    ``share`` is relative to all test facts of that item and class, so it
    tells which classes an item's model recognizes and what it takes the
    others for.
    """
    counts = nb_predict_weather(spark, data_dir).groupBy("item", "class", "prediction").agg(
        F.count(F.lit(1)).alias("facts")
    )
    of_class = F.sum("facts").over(Window.partitionBy("item", "class"))
    return counts.withColumn("share", F.col("facts") / of_class)


def seed_accuracies(study: Study, seeds: Sequence[int], with_weather: bool = False) -> DataFrame:
    """Test rows, correct predictions and accuracy per split seed and eligible item.

    A model cannot tell facts with equal item, class and features apart. One
    pass over the facts counts them, with one count of training facts per
    seed; fitting and scoring work on those few counts.
    """
    change, dims = F.col("change"), 6 if with_weather else 1
    features = NB.weather_features(change, F.col("zscore")) if with_weather else NB.change_features(change)
    # The key's text is put together once for all seeds.
    key = F.concat_ws("|", "country", F.col("year").cast("string"), "item")
    facts = study.eligible_facts().withColumns({"features": features, "key": key})
    for s in seeds:
        facts = NB.with_split(facts, ["key"], seed=s, out=f"train_{s}")
    counts = facts.groupBy("item", "class", "features").agg(
        F.count(F.lit(1)).alias("facts"), *[F.count_if(F.col(f"train_{s}")).alias(f"train_{s}") for s in seeds]
    )
    by_seed = [
        F.struct(
            F.lit(s).alias("seed"),
            F.col(f"train_{s}").alias("train"),
            (F.col("facts") - F.col(f"train_{s}")).alias("test"),
        )
        for s in seeds
    ]
    rows = counts.select("item", "class", "features", F.inline(F.array(*by_seed)))
    rows, keys = cut_lineage(rows), ["seed", "item"]
    train = rows.where("train > 0").withColumnRenamed("class", "label")
    model = cut_lineage(NB.fit(train, dims, by=keys, weight="train"))
    scored = NB.predict(rows.where("test > 0"), model, by=keys)
    items = study.eligible().select("item", F.explode(F.array(*map(F.lit, seeds))).alias("seed"))
    return NB.accuracy(scored, items, model, by=keys, weight="test")


def indicator_goods_stability(spark: SparkSession, data_dir: str, seeds=range(1, 11)) -> DataFrame:
    """Rank and accuracy of each indicator good under several split seeds.

    An item is ranked under a seed when its documented model beats the 20%
    chance level there; items that never do are left out.
    """
    study = Study(spark, data_dir, "indicator_goods_stability")
    acc = cut_lineage(seed_accuracies(study, seeds, with_weather=True).select("item", "seed", "accuracy"))
    beating = acc.where(F.col("accuracy") > F.lit(defaults.CHANCE_ACCURACY))
    ranks = cut_lineage(with_position(beating, "seed", [F.desc("accuracy"), F.asc("item")], "rank"))
    return (
        acc.join(ranks.select("item").distinct(), "item", "left_semi")
        .join(ranks.select("item", "seed", "rank"), ["item", "seed"], "left")
        .select("item", "seed", F.col("rank").cast("int").alias("rank"), "accuracy")
    )


def study_views(study: Study) -> None:
    """Name the study's tables as views of the session: ``crops``, ``livestock``, ``global_weather`` and ``gdp``."""
    study.build_panels()
    study.crops_enriched().createOrReplaceTempView("crops")
    study.livestock_enriched().createOrReplaceTempView("livestock")
    study.weather_enriched().createOrReplaceTempView("global_weather")
    study.income_classes.createOrReplaceTempView("gdp")


def rainfall_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether abnormal rainfall makes production fall more often, per item and income class.

    The study's tables become the views ``crops``, ``livestock``,
    ``global_weather`` and ``gdp`` of the session, and the answer is a query
    over them. Classes rest on known incomes, and a fall counts only between
    two reported years. ``extra_risk`` is the share of falls in abnormal
    years minus that in normal ones.
    """
    study_views(Study(spark, data_dir, "rainfall_sensitivity", known_income_only=True))
    return spark.sql(RAINFALL_SENSITIVITY_QUERY)


def split_stability(spark: SparkSession, data_dir: str, seeds=range(1, 11)) -> DataFrame:
    """Spread of the coded model's accuracy over several split seeds."""
    acc = seed_accuracies(Study(spark, data_dir, "split_stability"), seeds)
    return acc.groupBy("item").agg(
        F.count("accuracy").alias("seeds"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.min("accuracy").alias("min_accuracy"),
        F.max("accuracy").alias("max_accuracy"),
    )


def published_split_replay(
    spark: SparkSession, data_dir: str, seed: int | None = None
) -> DataFrame:
    """The coded study with a random 70/30 split per fact instead of the hash split.

    Each fact draws a uniform number and trains when it is below 0.7, like
    a plain random split of the rows. Without ``seed`` every run draws
    anew, so accuracies vary from run to run. The drawn split is
    checkpointed, so a lost executor cannot redraw part of it between
    fitting and scoring.
    """
    study = Study(spark, data_dir, "published_split_replay")
    draw = F.rand(seed) if seed is not None else F.rand()
    split = cut_lineage(
        study.eligible_facts().withColumn("is_train", draw < F.lit(defaults.TRAIN_SHARE))
    )
    rows = split.withColumn("features", NB.change_features(F.col("change")))
    train = rows.where("is_train").select("item", F.col("class").alias("label"), "features")
    model = cut_lineage(NB.fit(train, 1))
    scored = NB.predict(rows.where(~F.col("is_train")), model)
    items = study.eligible()
    acc = NB.accuracy(scored, items, model)
    return items.join(acc, "item").select(*RESULT_COLUMNS)


def anomaly_bin_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test facts of eligible items per rainfall-anomaly bin and income class.

    The documented model can only use the rainfall anomaly where its bins
    hold facts of several classes; this shows, per item, how the held-out
    facts (seed-42 split) spread over the bins ``< -1``, ``[-1, 0)``,
    ``[0, 1)``, ``>= 1`` (z-score rounded to 6 places) or ``none`` for a
    missing anomaly, and over the five classes. Empty combinations are
    listed with 0 facts.
    """
    lo, mid, hi = defaults.ZSCORE_BIN_EDGES
    z = F.round(F.col("zscore"), 6)
    bin_label = (
        F.when(z.isNull(), F.lit("none"))
        .when(z < lo, F.lit("< -1"))
        .when(z < mid, F.lit("[-1, 0)"))
        .when(z < hi, F.lit("[0, 1)"))
        .otherwise(F.lit(">= 1"))
    )
    study = Study(spark, data_dir, "anomaly_bin_balance")
    counts = study.split().where(~F.col("is_train")).groupBy("item", bin_label.alias("zscore_bin"), "class").agg(
        F.count(F.lit(1)).alias("test_facts")
    )
    bins = F.array(*map(F.lit, ["< -1", "[-1, 0)", "[0, 1)", ">= 1", "none"]))
    every = study.eligible().select("item", F.explode(bins).alias("zscore_bin")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(defaults.INCOME_CLASSES))).alias("class")
    )
    return every.join(counts, ["item", "zscore_bin", "class"], "left").fillna(0, ["test_facts"])
