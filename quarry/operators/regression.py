"""Regression modelling on MLlib: feature vectors, least-squares lines,
cross-validated random forests, hold-out scoring and metrics.

Fits aggregate statistics or tree splits on the executors; metrics are one
DataFrame aggregate instead of a round trip through Python objects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = "features"


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = FEATURES) -> DataFrame:
    """Pack the named numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="keep").transform(df)


def fit_least_squares(train: DataFrame, label: str, features: str = FEATURES) -> Model:
    """Ordinary least squares with an intercept.

    The elastic-net mix is set to 0.5 but the penalty strength is zero, so
    the fit is the unpenalised least-squares line, solved from the normal
    equations aggregated over the executors.
    """
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        predictionCol="raw_prediction",
        regParam=0.0,
        elasticNetParam=0.5,
    ).fit(train)


def tune_forest(
    train: DataFrame,
    label: str,
    depths: Sequence[int] = (5, 10),
    trees: Sequence[int] = (20, 60),
    folds: int = 3,
    seed: int = 42,
    parallelism: int = 4,
    features: str = FEATURES,
    fold: str = "",
):
    """Grid search over forest depth and size by k-fold cross-validation,
    choosing the lowest RMSE of the raw prediction, then refitting the best
    setting on all of ``train``.  A column ``fold`` (0, 1, ...) may fix the
    folds.  Returns the CrossValidatorModel."""
    forest = RandomForestRegressor(
        featuresCol=features, labelCol=label, predictionCol="raw_prediction", seed=seed
    )
    grid = (
        ParamGridBuilder()
        .addGrid(forest.maxDepth, list(depths))
        .addGrid(forest.numTrees, list(trees))
        .build()
    )
    evaluator = RegressionEvaluator(
        labelCol=label, predictionCol="raw_prediction", metricName="rmse"
    )
    cv = CrossValidator(
        estimator=forest,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=folds,
        seed=seed,
        parallelism=parallelism,
        foldCol=fold,
    )
    return cv.fit(train)


def score_rows(model: Model, df: DataFrame, label: str) -> DataFrame:
    """Add raw_prediction, the prediction rounded to a whole number (halves
    away from zero) and a 0/1 ``equal`` flag against the label."""
    scored = model.transform(df)
    prediction = F.round(F.col("raw_prediction"), 0)
    equal = F.when(F.col("prediction") == F.col(label), 1).otherwise(0).cast("int")
    return scored.withColumn("prediction", prediction).withColumn("equal", equal)


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row of hold-out metrics: rows, exact-match rate, MSE, MAE, RMSE,
    R-squared (1 - SSE/SST) and explained variance (the mean squared
    distance of predictions from the mean label), all in one pass."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((p == y).cast("double")).alias("exact_match_rate"),
        F.avg((p - y) * (p - y)).alias("mse"),
        F.avg(F.abs(p - y)).alias("mae"),
        F.var_pop(y).alias("_var_y"),
        F.var_pop(p).alias("_var_p"),
        F.avg(p).alias("_mean_p"),
        F.avg(y).alias("_mean_y"),
    )
    return agg.select(
        "rows",
        "exact_match_rate",
        "mse",
        "mae",
        F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var_y"))).alias("r2"),
        (F.col("_var_p") + (F.col("_mean_p") - F.col("_mean_y")) ** 2).alias("explained_variance"),
    )
