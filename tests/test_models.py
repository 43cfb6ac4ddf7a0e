"""Models recover planted signals; metrics match a direct computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.classification import classify, fit_class_forest, match_rate
from quarry.operators.regression import (
    assemble_features,
    fit_least_squares,
    regression_metrics,
    score_rows,
    tune_forest,
)
from quarry.plans.iot import iot_lcd_classifier, iot_lcd_match_rate


def _planted(spark, n=400, noise=0.0, seed=1):
    rng = np.random.default_rng(seed)
    a, b = rng.uniform(0, 10, n), rng.uniform(-5, 5, n)
    y = 2.0 * a - 3.0 * b + 1.0 + noise * rng.normal(size=n)
    rows = [(int(i), float(x), float(z), float(t)) for i, (x, z, t) in enumerate(zip(a, b, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, y double")


def test_least_squares_recovers_the_line(spark):
    df = assemble_features(_planted(spark), ["a", "b"])
    model = fit_least_squares(df, "y")
    assert model.coefficients.toArray() == pytest.approx([2.0, -3.0], abs=1e-6)
    assert model.intercept == pytest.approx(1.0, abs=1e-6)


def test_least_squares_matches_numpy_with_noise(spark):
    raw = _planted(spark, noise=1.0)
    model = fit_least_squares(assemble_features(raw, ["a", "b"]), "y")
    pdf = raw.toPandas()
    x = np.column_stack([pdf.a, pdf.b, np.ones(len(pdf))])
    coef, *_ = np.linalg.lstsq(x, pdf.y, rcond=None)
    assert list(model.coefficients.toArray()) + [model.intercept] == pytest.approx(coef, rel=1e-6)


def test_metrics_match_direct_formulas(spark):
    rows = [(1.0, 1.4), (2.0, 2.6), (3.0, 2.5), (4.0, 4.0), (0.0, -0.6)]
    df = spark.createDataFrame(rows, "y double, raw_prediction double")
    scored = df.withColumn("prediction", F.round("raw_prediction")).withColumn(
        "equal", (F.col("prediction") == F.col("y")).cast("int")
    )
    m = regression_metrics(scored, "y").first()
    y = np.array([r[0] for r in rows])
    p = np.array([1.0, 3.0, 3.0, 4.0, -1.0])
    assert m.exact_match_rate == pytest.approx(np.mean(p == y))
    assert m.mse == pytest.approx(np.mean((p - y) ** 2))
    assert m.mae == pytest.approx(np.mean(np.abs(p - y)))
    assert m.rmse == pytest.approx(np.sqrt(np.mean((p - y) ** 2)))
    assert m.r2 == pytest.approx(1 - np.sum((p - y) ** 2) / np.sum((y - y.mean()) ** 2))
    assert m.explained_variance == pytest.approx(np.mean((p - y.mean()) ** 2))


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.49,)], "raw_prediction double")

    class Identity:
        def transform(self, d):
            return d

    got = [r.prediction for r in score_rows(Identity(), df.withColumn("y", F.lit(0.0)), "y").collect()]
    assert got == [3.0, -3.0, 0.0]


def test_tuned_forest_beats_the_mean(spark):
    raw = _planted(spark, n=600, noise=0.5)
    df = assemble_features(raw, ["a", "b"])
    train, test = df.where(F.col("id") % 4 != 0), df.where(F.col("id") % 4 == 0)
    cv = tune_forest(train, "y", depths=(3, 6), trees=(10, 20), folds=3, seed=5)
    best = cv.bestModel
    assert best.getOrDefault("maxDepth") in (3, 6) and best.getNumTrees in (10, 20)
    pred = best.transform(test).select("y", "raw_prediction").toPandas()
    model_mse = np.mean((pred.y - pred.raw_prediction) ** 2)
    mean_mse = np.mean((pred.y - train.toPandas().y.mean()) ** 2)
    assert model_mse < 0.5 * mean_mse


def test_class_forest_learns_planted_classes(spark):
    colour = F.when(F.col("a") > 5, "red").when(F.col("b") > 0, "green").otherwise("blue")
    df = assemble_features(_planted(spark).withColumn("colour", colour), ["a", "b"])
    model, classes = fit_class_forest(df.where("id < 300"), "colour")
    assert classes[0] == "red" and set(classes) == {"red", "green", "blue"}
    scored = classify(model, classes, df.where("id >= 300").withColumn("colour", F.when(F.col("id") == 300, "unseen").otherwise(colour)), "colour", "guess")
    rate = match_rate(scored, "colour").first()
    right = [r.guess == r.colour for r in scored.collect()]
    assert rate.rows == 100 and rate.exact_match_rate == pytest.approx(np.mean(right)) and rate.exact_match_rate > 0.9


def test_display_colours_are_predicted_better_than_by_the_commonest(spark, data_root):
    rows = iot_lcd_classifier(spark, f"{data_root}/sf0.01").collect()
    known = {r.lcd for r in rows if r.split == "train"}
    assert all(r.predicted_lcd in known and r.equal == (r.lcd == r.predicted_lcd) for r in rows)
    assert 0.6 < np.mean([r.split == "train" for r in rows]) < 0.8
    rate = iot_lcd_match_rate(spark, f"{data_root}/sf0.01").first()
    assert rate.exact_match_rate >= rate.commonest_share + 0.1
