"""Tax-return and farmers'-market preparation, reports and models.

The raw tax file has one row per postal code and income group, all columns
text.  Cleaning types eight measures and shortens the five-digit code to a
four-digit area (code divided by ten).  Market postal codes are messy and
are read defensively: codes that do not parse are dropped, never raised on.
The areas 0 and 9999 are state totals and "other" rows (sentinels).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import keyed_uniform, read_decimal, truncate_to_int
from quarry.operators.medians import exact_medians
from quarry.operators.regression import (
    assemble_features,
    fit_least_squares,
    regression_metrics,
    score_rows,
    tune_forest,
)
from quarry.operators.relational import keyed_split, top_k
from quarry.operators.stats import describe_columns, parse_report
from quarry.sources.catalog import replace_table, sql_over_views
from quarry.sources.files import scan_csv_inferred, scan_csv_text
from quarry.sources.scratch import fresh_dir
from quarry.sources.tables import read_table

SENTINEL_AREAS = (0, 9999)

# Raw column -> cleaned name, in the order of the cleaned table.
WHOLE_MEASURES = {"mars1": "single_returns", "mars2": "joint_returns", "numdep": "numdep"}
AMOUNT_MEASURES = {
    "a02650": "total_income_amount",
    "a00300": "taxable_interest_amount",
    "a01000": "net_capital_gains",
    "a00900": "biz_net_income",
}
RAW_NUMERIC = ("zipcode", *WHOLE_MEASURES, *AMOUNT_MEASURES)
CLEAN_NUMERIC = ("zipcode", *WHOLE_MEASURES.values(), *AMOUNT_MEASURES.values())


# ---------------------------------------------------------------- cleaning

def clean_tax_returns(raw: DataFrame) -> DataFrame:
    """Type and rename the raw text columns.

    Numbers are read as decimals (blank, '*' and other text give NULL);
    counts are truncated toward zero to INT; amounts become DOUBLE; the
    area is the postal code divided by ten, truncated.  One row per input row.
    """
    cols = [F.col("state")]
    cols.append(truncate_to_int(read_decimal("zipcode") / 10).alias("zipcode"))
    cols += [truncate_to_int(read_decimal(raw_c)).alias(name) for raw_c, name in WHOLE_MEASURES.items()]
    cols += [read_decimal(raw_c).cast("double").alias(name) for raw_c, name in AMOUNT_MEASURES.items()]
    return raw.select(*cols)


def cleaned_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tax rows from the raw text table in ``data_dir``."""
    raw = read_table(spark, data_dir, "tax_returns_raw", "state", *RAW_NUMERIC)
    return clean_tax_returns(raw)


def load_clean_tax_returns(spark: SparkSession, csv_path: str, table: str = "cleaned_taxes") -> DataFrame:
    """Read the raw tax CSV as text, clean it, and store it as ``table``,
    replacing any earlier version.  Returns the stored table."""
    return replace_table(clean_tax_returns(scan_csv_text(spark, csv_path)), table)


TAX_RETURNS_CLEAN_SQL = """
SELECT state,
       CAST(trunc(TRY_CAST(zipcode AS DECIMAL(38,6)) / 10) AS INTEGER) AS zipcode,
       CAST(trunc(TRY_CAST(mars1 AS DECIMAL(38,6))) AS INTEGER) AS single_returns,
       CAST(trunc(TRY_CAST(mars2 AS DECIMAL(38,6))) AS INTEGER) AS joint_returns,
       CAST(trunc(TRY_CAST(numdep AS DECIMAL(38,6))) AS INTEGER) AS numdep,
       CAST(TRY_CAST(a02650 AS DECIMAL(38,6)) AS DOUBLE) AS total_income_amount,
       CAST(TRY_CAST(a00300 AS DECIMAL(38,6)) AS DOUBLE) AS taxable_interest_amount,
       CAST(TRY_CAST(a01000 AS DECIMAL(38,6)) AS DOUBLE) AS net_capital_gains,
       CAST(TRY_CAST(a00900 AS DECIMAL(38,6)) AS DOUBLE) AS biz_net_income
FROM tax_returns_raw
"""


def tax_returns_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw numeric column: rows, NULLs and values that are not numbers."""
    raw = read_table(spark, data_dir, "tax_returns_raw", *RAW_NUMERIC)
    return parse_report(raw, RAW_NUMERIC)


TAX_RETURNS_PARSE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS DECIMAL(38,6)) IS NULL) AS unreadable
FROM tax_returns_raw"""
    for c in RAW_NUMERIC
)


# ---------------------------------------------------------------- reports

def _non_sentinel(df: DataFrame) -> DataFrame:
    return df.where(F.col("zipcode").isNotNull() & ~F.col("zipcode").isin(list(SENTINEL_AREAS)))


def top_income_areas(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` areas with the largest capital gains plus business income,
    sentinel areas left out; NULL totals rank last."""
    t = _non_sentinel(cleaned_taxes(spark, data_dir))
    per_area = t.groupBy("zipcode").agg(
        F.sum("biz_net_income").alias("business_net_income"),
        F.sum("net_capital_gains").alias("capital_gains"),
    )
    per_area = per_area.withColumn(
        "combined", F.col("capital_gains") + F.col("business_net_income")
    )
    return top_k(per_area, k, F.col("combined").desc_nulls_last(), F.col("zipcode").asc()).select(
        "zipcode", "business_net_income", "capital_gains", "combined"
    )


TOP_INCOME_AREAS_SQL = f"""
WITH t AS ({TAX_RETURNS_CLEAN_SQL})
SELECT zipcode, sum(biz_net_income) AS business_net_income, sum(net_capital_gains) AS capital_gains,
       sum(net_capital_gains) + sum(biz_net_income) AS combined
FROM t WHERE zipcode IS NOT NULL AND zipcode NOT IN (0, 9999)
GROUP BY zipcode ORDER BY combined DESC NULLS LAST, zipcode LIMIT 50
"""


def lowest_gain_areas(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` areas with the lowest summed capital gains (NULL first),
    sentinel areas left out."""
    t = _non_sentinel(cleaned_taxes(spark, data_dir))
    per_area = t.groupBy("zipcode").agg(F.sum("net_capital_gains").alias("cap_gains"))
    return top_k(per_area, k, F.col("cap_gains").asc_nulls_first(), F.col("zipcode").asc())


LOWEST_GAIN_AREAS_SQL = f"""
WITH t AS ({TAX_RETURNS_CLEAN_SQL})
SELECT zipcode, sum(net_capital_gains) AS cap_gains
FROM t WHERE zipcode IS NOT NULL AND zipcode NOT IN (0, 9999)
GROUP BY zipcode ORDER BY cap_gains ASC NULLS FIRST, zipcode LIMIT 10
"""


def state_income_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total income per state over all cleaned rows."""
    t = cleaned_taxes(spark, data_dir)
    return t.groupBy("state").agg(F.avg("total_income_amount").alias("avg_total_income_amount"))


STATE_INCOME_AVERAGE_SQL = f"""
WITH t AS ({TAX_RETURNS_CLEAN_SQL})
SELECT state, avg(total_income_amount) AS avg_total_income_amount FROM t GROUP BY state
"""


def tax_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of each cleaned numeric column."""
    return describe_columns(cleaned_taxes(spark, data_dir), CLEAN_NUMERIC)


TAX_COLUMN_SUMMARY_SQL = f"WITH t AS ({TAX_RETURNS_CLEAN_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM t"""
    for c in CLEAN_NUMERIC
)


def tax_state_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and measure, the total that the file states (its rows for area
    0) beside the sum over all other rows, and the share that these cover."""
    stated = F.coalesce(F.col("zipcode") == 0, F.lit(False))
    measures = CLEAN_NUMERIC[1:]
    sums = cleaned_taxes(spark, data_dir).groupBy("state").agg(
        *[F.sum(F.when(test, F.col(m))).cast("double").alias(f"{kind}_{m}") for m in measures for kind, test in (("stated", stated), ("parts", ~stated))]
    )
    rows = [F.struct(F.lit(m).alias("measure"), F.col(f"stated_{m}").alias("stated_total"), F.col(f"parts_{m}").alias("parts_total")) for m in measures]
    return sums.select("state", F.inline(F.array(*rows))).withColumn("covered", F.try_divide("parts_total", "stated_total"))


TAX_STATE_TOTAL_CHECK_SQL = f"WITH t AS ({TAX_RETURNS_CLEAN_SQL}) " + " UNION ALL ".join(
    f"""SELECT state, '{m}' AS measure, CAST(sum({m}) FILTER (WHERE zipcode = 0) AS DOUBLE) AS stated_total,
       CAST(sum({m}) FILTER (WHERE zipcode IS DISTINCT FROM 0) AS DOUBLE) AS parts_total,
       sum({m}) FILTER (WHERE zipcode IS DISTINCT FROM 0) / nullif(sum({m}) FILTER (WHERE zipcode = 0), 0) AS covered
FROM t GROUP BY state"""
    for m in CLEAN_NUMERIC[1:]
)


# ---------------------------------------------------------------- markets

def market_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets per state value as written (case-sensitive, NULL a group)."""
    m = read_table(spark, data_dir, "farmers_markets", "state")
    return m.groupBy("state").agg(F.count(F.lit(1)).alias("count"))


MARKET_STATE_COUNTS_SQL = "SELECT state, count(*) AS count FROM farmers_markets GROUP BY state"


def sites_per_area(markets: DataFrame) -> DataFrame:
    """Markets per postal area from text postal codes.

    Keeps codes starting with a digit, reads their first five characters as
    a number (dropping those that fail, such as '12-4'), and divides by ten.
    Returns ``count`` (DOUBLE) and ``zip`` (the area, INT).
    """
    five = read_decimal(F.substring(F.col("zip"), 1, 5))
    area = truncate_to_int(five / 10)
    kept = markets.where(F.col("zip").rlike("^[0-9]")).select(area.alias("zip"))
    return kept.where(F.col("zip").isNotNull()).groupBy("zip").agg(
        F.count(F.lit(1)).cast("double").alias("count")
    ).select("count", "zip")


def market_sites_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets per postal area from the stored market table."""
    return sites_per_area(read_table(spark, data_dir, "farmers_markets", "zip"))


def market_sites_per_area_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Markets per postal area from a headed market CSV read as text."""
    return sites_per_area(scan_csv_text(spark, csv_path).select("zip"))


MARKET_SITES_PER_AREA_SQL = """
SELECT CAST(count(*) AS DOUBLE) AS count, area AS zip FROM (
  SELECT CAST(trunc(TRY_CAST(substr(zip, 1, 5) AS DECIMAL(38,6)) / 10) AS INTEGER) AS area
  FROM farmers_markets WHERE regexp_matches(zip, '^[0-9]')
) WHERE area IS NOT NULL GROUP BY area
"""


STATE_AREA_INCOME = """
SELECT income.*, sites.zip IS NOT NULL AS served
FROM (SELECT state, zipcode, sum(total_income_amount) AS income FROM {taxes}
      WHERE zipcode IS NOT NULL AND zipcode NOT IN (0, 9999) GROUP BY state, zipcode) income
LEFT JOIN {sites} sites ON sites.zip = income.zipcode
"""

STATE_MARKET_GAP = """
SELECT state, count(*) AS areas, count_if(NOT served) AS unserved_areas,
       coalesce(sum(income), 0) AS total_income, coalesce(sum(income) FILTER (WHERE NOT served), 0) AS unserved_income,
       unserved_income / nullif(total_income, 0) AS unserved_share
FROM state_area_income GROUP BY state
"""


def state_market_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, how many postal areas and how much of the declared income
    have no farmers' market.

    Two SQL statements: the income of each state's areas gets the name
    ``state_area_income`` in this session, and the report is a query on it."""
    areas = sql_over_views(
        spark, STATE_AREA_INCOME, taxes=cleaned_taxes(spark, data_dir), sites=market_sites_per_area(spark, data_dir)
    )
    areas.createOrReplaceTempView("state_area_income")
    return spark.sql(STATE_MARKET_GAP)


STATE_MARKET_GAP_SQL = f"""
WITH t AS (
  SELECT state, zipcode, total_income_amount AS income, zipcode IN (SELECT zip FROM ({MARKET_SITES_PER_AREA_SQL})) AS served
  FROM ({TAX_RETURNS_CLEAN_SQL}) WHERE zipcode IS NOT NULL AND zipcode NOT IN (0, 9999)
)
SELECT state, count(DISTINCT zipcode) AS areas, count(DISTINCT zipcode) FILTER (WHERE NOT served) AS unserved_areas,
       coalesce(sum(income), 0) AS total_income, coalesce(sum(income) FILTER (WHERE NOT served), 0) AS unserved_income,
       coalesce(sum(income) FILTER (WHERE NOT served), 0) / nullif(coalesce(sum(income), 0), 0) AS unserved_share
FROM t GROUP BY state
"""


def load_markets_inferred(spark: SparkSession, csv_path: str) -> DataFrame:
    """The market CSV with column types inferred from its values."""
    return scan_csv_inferred(spark, csv_path)


# ---------------------------------------------------------------- features and models

FEATURE_SUMS = (
    "sum_single_returns",
    "sum_joint_returns",
    "sum_numdep",
    "sum_total_income_amount",
    "sum_taxable_interest_amount",
    "sum_net_capital_gains",
    "sum_biz_net_income",
)


def tax_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of values and exact median of each cleaned tax measure, which a
    few very large returns cannot distort as they do the mean."""
    return exact_medians(cleaned_taxes(spark, data_dir), CLEAN_NUMERIC[1:])


TAX_COLUMN_MEDIANS_SQL = f"WITH t AS ({TAX_RETURNS_CLEAN_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, CAST(median({c}) AS DOUBLE) AS median FROM t"
    for c in CLEAN_NUMERIC[1:]
)


def area_features(taxes: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per area found in either input: the seven summed tax measures
    and the market count, gaps filled with zero.

    Both sides are aggregated to one row per area before the full outer
    join, so the join moves areas, not returns; the key is taken from
    whichever side has it before zero-filling, so no area becomes 0.
    """
    measures = [c for c in CLEAN_NUMERIC if c != "zipcode"]
    sums = taxes.where(F.col("zipcode").isNotNull()).groupBy("zipcode").agg(
        *[F.sum(c).alias(f"sum_{c}") for c in measures]
    )
    joined = sums.join(sites, sums["zipcode"] == sites["zip"], "full")
    return joined.select(
        F.coalesce(sums["zipcode"], sites["zip"]).alias("zipcode"),
        F.coalesce(F.col("count"), F.lit(0.0)).alias("count"),
        *[
            F.coalesce(F.col(c), F.lit(0).cast(sums.schema[c].dataType)).alias(c)
            for c in FEATURE_SUMS
        ],
    )


def area_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal area: summed tax measures and market count (zero-filled)."""
    return area_features(cleaned_taxes(spark, data_dir), market_sites_per_area(spark, data_dir))


AREA_FEATURE_TABLE_SQL = f"""
WITH t AS ({TAX_RETURNS_CLEAN_SQL}),
s AS (
  SELECT zipcode, sum(single_returns) AS a, sum(joint_returns) AS b, sum(numdep) AS c,
         sum(total_income_amount) AS d, sum(taxable_interest_amount) AS e,
         sum(net_capital_gains) AS f, sum(biz_net_income) AS g
  FROM t WHERE zipcode IS NOT NULL GROUP BY zipcode
),
m AS ({MARKET_SITES_PER_AREA_SQL})
SELECT coalesce(s.zipcode, m.zip) AS zipcode, coalesce(m.count, 0) AS count,
       CAST(coalesce(a, 0) AS BIGINT) AS sum_single_returns, CAST(coalesce(b, 0) AS BIGINT) AS sum_joint_returns,
       CAST(coalesce(c, 0) AS BIGINT) AS sum_numdep, coalesce(d, 0) AS sum_total_income_amount,
       coalesce(e, 0) AS sum_taxable_interest_amount, coalesce(f, 0) AS sum_net_capital_gains,
       coalesce(g, 0) AS sum_biz_net_income
FROM s FULL OUTER JOIN m ON s.zipcode = m.zip
"""

SPLIT_SEED = 42


def _split_features(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """The area feature rows with a split label and a feature vector, written
    once, so that fitting and scoring do not read the raw tables again.

    There is one row per postal area, and areas have at most four digits.  So
    they are always one partition in order of area: bagging depends on both,
    and the fitted model is then the same on every cluster.
    """
    table = area_feature_table(spark, data_dir)
    rows = assemble_features(keyed_split(table, "zipcode", 0.7, seed), FEATURE_SUMS)
    path = fresh_dir(spark, "area-rows")
    rows.repartition(1).sortWithinPartitions("zipcode").write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def market_count_linear_model(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Least-squares line predicting markets per area from the seven tax
    sums, fitted on about 70% of areas; every area is scored and labelled
    'train' or 'test'.  The split is a repeatable draw on the area."""
    rows = _split_features(spark, data_dir, seed)
    model = fit_least_squares(rows.where(F.col("split") == "train"), "count")
    scored = score_rows(model, rows, "count")
    return scored.select("zipcode", "split", "raw_prediction", "prediction", "count", "equal")


def market_count_linear_metrics(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Hold-out metrics of the least-squares line on the test areas, over
    the rounded prediction: exact-match rate, MSE, MAE, RMSE, R-squared and
    explained variance."""
    scored = market_count_linear_model(spark, data_dir, seed)
    return regression_metrics(scored.where(F.col("split") == "test"), "count")


def market_count_forest_tuning(
    spark: SparkSession,
    data_dir: str,
    seed: int = SPLIT_SEED,
    depths: tuple[int, ...] = (5, 10),
    trees: tuple[int, ...] = (20, 60),
    folds: int = 3,
) -> DataFrame:
    """Random forest of markets per area tuned by cross-validated grid search
    on the train areas; the refitted best setting scores the test areas."""
    rows = _split_features(spark, data_dir, seed)
    # folds are drawn by area too
    fold = F.floor(keyed_uniform("zipcode", f"fold-{seed}") * folds).cast("int")
    train = rows.where(F.col("split") == "train").withColumn("fold", fold)
    test = rows.where(F.col("split") == "test")
    cv = tune_forest(train, "count", depths, trees, folds, seed, fold="fold")
    best = cv.bestModel
    depth = int(best.getOrDefault("maxDepth"))
    n_trees = int(best.getNumTrees)
    scored = score_rows(best, test, "count")
    return scored.select(
        "zipcode",
        "raw_prediction",
        "prediction",
        "count",
        "equal",
        F.lit(depth).alias("best_depth"),
        F.lit(n_trees).alias("best_trees"),
    )


def market_count_forest_metrics(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Hold-out metrics of the tuned forest on the test areas."""
    return regression_metrics(market_count_forest_tuning(spark, data_dir, seed), "count")


MARKET_CSV_INFERRED_SQL = """
SELECT CAST(fmid AS INTEGER) AS fmid, market_name, street, city, county, state, zip,
       CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y, season1_date, update_time
FROM farmers_markets
"""
