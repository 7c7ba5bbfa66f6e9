"""Multinomial Naive Bayes for every item at once, as grouped aggregates.

Instead of fitting one model per item in a loop, all models come from one
aggregation over ``(item, class)``. With smoothing ``λ``, for one item with
``N`` training rows, ``K`` classes present, ``D`` features, ``n_c`` rows of
class ``c`` and feature sums ``s_cj``::

    log_prior[c]    = ln(n_c + λ) - ln(N + K·λ)
    log_theta[c][j] = ln(s_cj + λ) - ln(Σ_j s_cj + D·λ)
    prediction(x)   = argmax_c log_prior[c] + Σ_j x_j·log_theta[c][j]

Scores are rounded to 9 decimals before the argmax and ties go to the
lowest class. The number of jobs does not grow with the number of items.
The models (one row per item) are joined to the rows to score by a plain join;
Spark broadcasts them as long as they are small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel import defaults
from harvestpanel.functions.columns import split_hash


def with_split(
    df: DataFrame,
    keys: Sequence[str] = ("country", "year", "item"),
    seed: int = defaults.SPLIT_SEED,
    train_share: float = defaults.TRAIN_SHARE,
    out: str = "is_train",
) -> DataFrame:
    """Flag training rows by a stable hash of ``seed|key...``.

    Rows sharing a key fall on the same side, and the flag does not depend
    on partitioning or order.
    """
    bucket = split_hash(seed, *[F.col(k) for k in keys])
    return df.withColumn(out, bucket < F.lit(int(round(train_share * 10000))))


def change_features(change: Column) -> Column:
    """The single feature of the coded study: ``[change]``."""
    return F.array(change.cast("double"))


def weather_features(
    change: Column, zscore: Column, edges: Sequence[float] = defaults.ZSCORE_BIN_EDGES
) -> Column:
    """Six 0/1 features: change = 0, change = 1, then the z-score bin.

    The z-score is rounded to 6 decimals and falls in < e0, [e0, e1),
    [e1, e2) or >= e2. A NULL z-score leaves all four bin features at 0.
    """
    z = F.round(zscore, 6)
    lo, mid, hi = edges
    flags = [
        change == 0,
        change == 1,
        z < lo,
        (z >= lo) & (z < mid),
        (z >= mid) & (z < hi),
        z >= hi,
    ]
    return F.array(*[F.coalesce(f, F.lit(False)).cast("double") for f in flags])


def labeled_examples(facts: DataFrame, features: Column, label: str = "class") -> DataFrame:
    return facts.select(
        "country",
        "year",
        "item",
        F.col(label).cast("int").alias("label"),
        features.alias("features"),
    )


def fit(
    train: DataFrame,
    dims: int,
    by: str | Sequence[str] = "item",
    label: str = "label",
    features: str = "features",
    smoothing: float = defaults.SMOOTHING,
    weight: str | None = None,
) -> DataFrame:
    """Class parameters per ``by``: ``by, class, train_rows, log_prior, log_theta``.

    ``dims`` is the length of the feature vectors; a row stands for as many
    training rows as its column ``weight`` says. A negative weight takes rows
    away again, and a class that has none left is not trained. One grouped pass sums
    each feature position per class (plain sums, combined on the map
    side); the per-item totals are a window over at most one row per class
    of the item. Negative features are rejected, as multinomial Naive Bayes
    is undefined for them.
    """
    keys = _keys(by)
    vec = F.col(features)
    times = F.col(weight) if weight else F.lit(1)
    sums = train.groupBy(*keys, label).agg(
        F.sum(times).alias("train_rows"),
        F.min(F.array_min(vec)).alias("__lowest"),
        *[F.sum(vec[i] * times).alias(f"__s{i}") for i in range(dims)],
    ).where("train_rows > 0")
    per_item = Window.partitionBy(*keys)
    lam = F.lit(float(smoothing))
    n_all = F.sum("train_rows").over(per_item)
    k = F.count(F.lit(1)).over(per_item)
    class_sums = [F.col(f"__s{i}") for i in range(dims)]
    total = class_sums[0]
    for c in class_sums[1:]:
        total = total + c
    log_theta = F.array(
        *[F.log(c + lam) - F.log(total + F.lit(float(dims)) * lam) for c in class_sums]
    )
    checked = F.when(
        F.col("__lowest") < 0, F.raise_error(F.lit("features must not be negative"))
    ).otherwise(log_theta)
    return sums.select(
        *keys,
        F.col(label).cast("int").alias("class"),
        F.col("train_rows"),
        (F.log(F.col("train_rows") + lam) - F.log(n_all + k * lam)).alias("log_prior"),
        checked.alias("log_theta"),
    )


def _keys(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def model_table(model: DataFrame, by: str | Sequence[str] = "item") -> DataFrame:
    """One row per ``by`` holding its classes, sorted by class.

    An item has at most one row per class, so each array is bounded by the
    number of classes.
    """
    return model.groupBy(*_keys(by)).agg(
        F.array_sort(
            F.collect_list(F.struct("class", "log_prior", "log_theta"))
        ).alias("__classes")
    )


def predict(
    rows: DataFrame,
    model: DataFrame,
    by: str | Sequence[str] = "item",
    features: str = "features",
    out: str = "prediction",
) -> DataFrame:
    """Add the best-scoring class of each row's item model (NULL without a model)."""
    models = model_table(model, by)
    joined = rows.join(models, _keys(by), "left")

    def score(m):
        dot = F.aggregate(
            F.zip_with(F.col(features), m["log_theta"], lambda x, t: x * t),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
        # Highest rounded score first; on a tie the larger negated class,
        # i.e. the lowest class, wins.
        return F.struct(F.round(m["log_prior"] + dot, 9).alias("s"), (-m["class"]).alias("neg"))

    best = F.array_max(F.transform(F.col("__classes"), score))
    return joined.withColumn(out, (-best["neg"]).cast("int")).drop("__classes")


def class_scores(
    rows: DataFrame, model: DataFrame, items: DataFrame, by: Sequence[str], dims: int, classes: int
) -> DataFrame:
    """What all rows of each ``by`` together say for each class: ``by, facts, scores``.

    A class scores the sum of feature times ``log_theta`` over the rows, each
    with the model of its item, and no class is favoured beforehand. A class
    that an item was not trained on counts as one without features. Rows of
    other items than ``items`` don't count.
    """
    thetas = model.groupBy("item").agg(
        F.map_from_entries(F.collect_list(F.struct("class", "log_theta"))).alias("__thetas")
    )
    known = items.select("item", F.lit(True).alias("__counts")).join(thetas, "item", "left")
    even = F.array_repeat(F.lit(-math.log(dims)), dims)

    def score(c: int) -> Column:
        theta = F.coalesce(F.try_element_at("__thetas", F.lit(c)), even)
        terms = F.zip_with("features", theta, lambda x, t: x * t)
        return F.when(F.col("__counts"), F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v))

    return rows.join(known, "item", "left").groupBy(*by).agg(
        F.count("__counts").alias("facts"), F.array(*[F.sum(score(c)) for c in range(1, classes + 1)]).alias("scores")
    )


def best_class(scores: Column) -> Column:
    """The class with the highest score, ties to the lowest class."""
    ranked = F.transform(scores, lambda s, i: F.struct(F.round(s, 9).alias("score"), (-i - 1).alias("neg")))
    return (-F.array_max(ranked)["neg"]).cast("int")


def predict_together(
    rows: DataFrame, model: DataFrame, items: DataFrame, by: Sequence[str], dims: int, classes: int
) -> DataFrame:
    """One class for all rows of each ``by`` together: ``by, facts, prediction``.

    The class with the highest of the ``class_scores`` wins. Without rows of
    ``items`` the prediction is NULL.
    """
    totals = class_scores(rows, model, items, by, dims, classes)
    return totals.select(*by, "facts", F.when(F.col("facts") > 0, best_class(F.col("scores"))).alias("prediction"))


def accuracy(
    scored: DataFrame,
    items: DataFrame,
    model: DataFrame,
    by: str | Sequence[str] = "item",
    label: str = "class",
    prediction: str = "prediction",
    weight: str | None = None,
) -> DataFrame:
    """Per item of ``items``: test rows, correct predictions and accuracy.

    A scored row stands for as many test rows as its column ``weight`` says;
    a negative weight takes rows away again.
    Accuracy is NULL when the item has no test rows or no training rows;
    an item without test rows still appears with 0 test rows.
    """
    keys = _keys(by)
    times = F.col(weight) if weight else F.lit(1)
    stats = scored.groupBy(*keys).agg(
        F.sum(times).alias("test_rows"),
        F.sum(F.when(F.col(prediction) == F.col(label), times)).alias("correct"),
    )
    trained = model.select(*keys).distinct().withColumn("__trained", F.lit(True))
    out = items.select(*keys).join(stats, keys, "left").join(trained, keys, "left")
    test_rows = F.coalesce(F.col("test_rows"), F.lit(0)).cast("long")
    correct = F.coalesce(F.col("correct"), F.lit(0)).cast("long")
    acc = F.when(
        (test_rows > 0) & F.col("__trained").isNotNull(), correct / test_rows
    ).cast("double")
    return out.select(
        *keys, test_rows.alias("test_rows"), correct.alias("correct"), acc.alias("accuracy")
    )
