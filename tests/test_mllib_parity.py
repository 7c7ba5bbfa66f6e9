"""The grouped Naive Bayes agrees with Spark MLlib's single-model trainer.

MLlib fits one model per call, so this trains it item by item on the same
training facts and compares class priors, feature weights and the
predictions on the same test facts.
"""

from __future__ import annotations

import pytest
from pyspark.mllib.classification import NaiveBayes
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import functions as F

from harvestpanel import defaults
from harvestpanel.operators import naive_bayes as NB
from harvestpanel.plans.study import Study


@pytest.mark.parametrize("with_weather", [False, True])
def test_grouped_model_matches_mllib(spark, root, with_weather):
    study = Study(spark, f"{root}/sf0.01", "test_mllib_parity")
    gate = {"min_countries": defaults.SMALL_MIN_COUNTRIES, "min_facts": defaults.SMALL_MIN_FACTS}
    pieces = study.evaluate(with_weather=with_weather, **gate)
    features = (
        NB.weather_features(F.col("change"), F.col("zscore"))
        if with_weather
        else NB.change_features(F.col("change"))
    )
    rows = study.split(**gate).withColumn("features", features)
    items = sorted(r.item for r in rows.select("item").distinct().collect())[:4]
    model = {(r.item, r["class"]): r for r in pieces["model"].collect()}
    scored = pieces["scored"].withColumn("features", features)
    for item in items:
        train = rows.where((F.col("item") == item) & F.col("is_train"))
        points = train.select("class", "features").rdd.map(
            lambda r: LabeledPoint(float(r["class"]), r["features"])
        )
        reference = NaiveBayes.train(points, 1.0)
        for label, pi, theta in zip(reference.labels, reference.pi, reference.theta):
            ours = model[(item, int(label))]
            assert ours.log_prior == pytest.approx(pi, abs=1e-9)
            assert ours.log_theta == pytest.approx(list(theta), abs=1e-9)
        assert len(reference.labels) == sum(1 for k in model if k[0] == item)
        test = scored.where(F.col("item") == item).select("features", "prediction").collect()
        assert test
        for r in test:
            assert r.prediction == int(reference.predict(r.features))
