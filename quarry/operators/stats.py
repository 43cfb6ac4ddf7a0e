"""Column statistics computed in one distributed pass each: summaries,
parse reports, pairwise correlation, and a chi-square independence test.

Per-column results are computed as one aggregate row and then turned into
one row per column with ``inline``, so each report is a single scan of the
input whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import read_decimal


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample standard deviation, min and max per column.

    Unlike ``DataFrame.describe`` the values stay numeric (DOUBLE); stddev
    is NULL below two values, the others NULL with no value.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def parse_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: rows, NULL values, and non-NULL values that do not
    read as a decimal number."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.sum(F.col(c).isNull().cast("bigint")).alias(f"nulls{i}"),
            F.sum((F.col(c).isNotNull() & read_decimal(c).isNull()).cast("bigint")).alias(f"bad{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").alias("rows"),
                F.coalesce(F.col(f"nulls{i}"), F.lit(0)).alias("nulls"),
                F.coalesce(F.col(f"bad{i}"), F.lit(0)).alias("unreadable"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of columns, in the given order.

    Each pair uses the rows where both values are present; ``corr`` is NULL
    with fewer than two such rows or when either column is constant there.
    Built from sample covariance and standard deviations, which Spark
    accumulates with numerically stable updates.
    """
    pairs = list(combinations(columns, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count(xa).alias(f"n{i}"),
            F.covar_samp(xa, xb).alias(f"cov{i}"),
            F.stddev_samp(xa).alias(f"sa{i}"),
            F.stddev_samp(xb).alias(f"sb{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("col_a"),
                F.lit(b).alias("col_b"),
                F.col(f"n{i}").alias("n"),
                F.when(
                    (F.col(f"sa{i}") > 0) & (F.col(f"sb{i}") > 0),
                    F.col(f"cov{i}") / (F.col(f"sa{i}") * F.col(f"sb{i}")),
                ).alias("corr"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def chi_square_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson's chi-square test of independence of two categorical columns.

    Each input row is one observation; rows with a NULL in either column are
    left out.  Returns one row: statistic, degrees_of_freedom and p_value.
    The contingency counts are aggregated on the executors by MLlib's
    ``ChiSquareTest``; only the small table of category counts reaches the
    driver.
    """
    obs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b)
    # the category labels come from the distinct pairs, a small aggregate,
    # so the observations themselves are computed only once, for the test
    indexer = StringIndexer(
        inputCols=[a, b], outputCols=["_a_idx", "_b_idx"], stringOrderType="alphabetAsc"
    ).fit(obs.distinct())
    indexed = indexer.transform(obs)
    vec = VectorAssembler(inputCols=["_a_idx"], outputCol="_features").transform(indexed)
    result = ChiSquareTest.test(vec, "_features", "_b_idx", flatten=True)
    return result.select(
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("degrees_of_freedom"),
        F.col("pValue").cast("double").alias("p_value"),
    )
