"""Classification into several classes on MLlib, with hold-out scoring."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.regression import FEATURES


def fit_class_forest(
    train: DataFrame, label: str, trees: int = 20, depth: int = 8, seed: int = 42, features: str = FEATURES
) -> tuple[Model, list[str]]:
    """A random forest for the text column ``label``, and its classes: those
    found in ``train``, from common to rare."""
    indexer = StringIndexer(inputCol=label, outputCol="_class").fit(train)
    forest = RandomForestClassifier(featuresCol=features, labelCol="_class", numTrees=trees, maxDepth=depth, seed=seed)
    return forest.fit(indexer.transform(train)), list(indexer.labels)


def classify(model: Model, classes: list[str], rows: DataFrame, label: str, output: str) -> DataFrame:
    """``rows`` with the class that the model gives them as ``output``, and a
    0/1 flag ``equal`` against ``label``."""
    named = F.element_at(F.array(*map(F.lit, classes)), F.col("prediction").cast("int") + 1)
    scored = model.transform(rows).withColumn(output, named)
    equal = F.when(F.col(output) == F.col(label), 1).otherwise(0).cast("int")
    return scored.select(*rows.columns, output, equal.alias("equal"))


def match_rate(scored: DataFrame, label: str) -> DataFrame:
    """One row: how many rows were scored, the share with the right class, and
    the share that always naming the commonest class would reach."""
    per_class = scored.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.sum("equal").alias("right"))
    rows = F.sum("n")
    return per_class.agg(
        F.coalesce(rows, F.lit(0)).alias("rows"), (F.sum("right") / rows).alias("exact_match_rate"), (F.max("n") / rows).alias("commonest_share")
    )
