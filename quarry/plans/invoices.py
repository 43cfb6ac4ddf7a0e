"""Invoice reporting: filters, bands, per-customer and per-country sums,
monthly revenue, top spenders, quantiles and a repeatable keyed sample.

Rows with the same invoice_id are copies of one invoice (a second load).
Jobs that must count an invoice once drop copies by invoice_id first: that
shuffle is keyed by a unique id, so it is evenly spread even when one
customer owns a large share of the invoices.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import full_name, utc_month
from quarry.operators.relational import (
    group_having,
    keyed_sample,
    sorted_list,
    top_k,
)
from quarry.sources.tables import read_table

_ALL = (
    "invoice_id",
    "customer_id",
    "invoice_date",
    "billing_city",
    "billing_country",
    "invoice_amount",
    "discount",
    "total",
)


def _invoices(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices", *(columns or _ALL))


def _one_per_invoice(df: DataFrame) -> DataFrame:
    """A second load repeats whole rows, so equal rows are one invoice."""
    return df.distinct()


def invoice_net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount after discount, exact in decimal, for every invoice row."""
    i = _invoices(spark, data_dir, "invoice_id", "invoice_date", "invoice_amount", "discount")
    return i.select(
        "invoice_id",
        "invoice_date",
        (F.col("invoice_amount") - F.col("discount")).alias("total_amount"),
    )


INVOICE_NET_AMOUNTS_SQL = """
SELECT invoice_id, invoice_date, invoice_amount - discount AS total_amount FROM invoices
"""


def small_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with NOT total > 10 AND total <> 0.99 (NOT binds to the first
    test only), i.e. total at most 10 and not 0.99; NULL totals never pass."""
    i = _invoices(spark, data_dir)
    return i.where(~(F.col("total") > 10) & (F.col("total") != F.lit(Decimal("0.99"))))


SMALL_INVOICES_SQL = "SELECT * FROM invoices WHERE NOT total > 10 AND total <> 0.99"


def invoices_total_between(
    spark: SparkSession, data_dir: str, lo: float = 0, hi: float = 1
) -> DataFrame:
    """Customer and total of invoices with lo <= total <= hi."""
    i = _invoices(spark, data_dir, "customer_id", "total")
    return i.where(F.col("total").between(F.lit(Decimal(str(lo))), F.lit(Decimal(str(hi)))))


INVOICES_TOTAL_BETWEEN_SQL = "SELECT customer_id, total FROM invoices WHERE total BETWEEN 0 AND 1"


def invoice_spend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend band per invoice row: 'high' above 10, 'low' below 5, else
    'middle' (also for exactly 5, exactly 10 and NULL)."""
    i = _invoices(spark, data_dir, "invoice_id", "total")
    band = (
        F.when(F.col("total") > 10, "high").when(F.col("total") < 5, "low").otherwise("middle")
    )
    return i.select("invoice_id", "total", band.alias("band"))


INVOICE_SPEND_BANDS_SQL = """
SELECT invoice_id, total,
       CASE WHEN total > 10 THEN 'high' WHEN total < 5 THEN 'low' ELSE 'middle' END AS band
FROM invoices
"""


def frequent_big_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than five invoices above 1 that sum to more than 40."""
    i = _invoices(spark, data_dir, "customer_id", "total")
    return group_having(
        i, ["customer_id"], "total", where=F.col("total") > 1, min_sum=40, min_count=5
    )


FREQUENT_BIG_SPENDERS_SQL = """
SELECT customer_id FROM invoices WHERE total > 1
GROUP BY customer_id HAVING sum(total) > 40 AND count(*) > 5
"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue and distinct invoices per billing country, each invoice once."""
    i = _one_per_invoice(_invoices(spark, data_dir, "invoice_id", "billing_country", "total"))
    return i.groupBy("billing_country").agg(
        F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("invoices")
    )


REVENUE_BY_COUNTRY_SQL = """
SELECT billing_country, CAST(sum(total) AS DECIMAL(20,2)) AS revenue, count(DISTINCT invoice_id) AS invoices
FROM (SELECT DISTINCT * FROM invoices) GROUP BY billing_country
"""


def customer_spend_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, sum and count of totals in one pass, and their mean.

    Both partial aggregates are combined map-side before the shuffle; the
    mean is derived from them afterwards.
    """
    i = _invoices(spark, data_dir, "customer_id", "total")
    agg = i.groupBy("customer_id").agg(
        F.sum("total").alias("total_sum"), F.count("total").alias("total_count")
    )
    return agg.withColumn(
        "mean_total", F.try_divide(F.col("total_sum"), F.col("total_count")).cast("double")
    )


CUSTOMER_SPEND_MEAN_SQL = """
SELECT customer_id, CAST(sum(total) AS DECIMAL(20,2)) AS total_sum, count(total) AS total_count,
       CAST(sum(total) AS DOUBLE) / nullif(count(total), 0) AS mean_total
FROM invoices GROUP BY customer_id
"""


def invoice_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC calendar month: distinct invoices, exact revenue and distinct
    customers, each invoice counted once."""
    i = _one_per_invoice(_invoices(spark, data_dir, "invoice_id", "customer_id", "invoice_date", "total"))
    return i.groupBy(utc_month("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


INVOICE_MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', invoice_date)) AS DATE) AS month,
       count(*) AS invoices, CAST(sum(total) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM invoices) GROUP BY 1
"""


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest spend over distinct invoices,
    with name and country.

    Only the k winners are joined to the customer table, so that join
    handles k rows whatever the table sizes.
    """
    i = _one_per_invoice(_invoices(spark, data_dir, "invoice_id", "customer_id", "total"))
    spend = i.groupBy("customer_id").agg(F.sum("total").alias("spend"))
    order = [F.col("spend").desc_nulls_last(), F.col("customer_id").asc()]
    best = top_k(spend, k, *order)
    customers = read_table(
        spark, data_dir, "store_customers", "customer_id", "first_name", "last_name", "country"
    )
    # keep only the winners' customer rows with a broadcast semi join (k ids,
    # a bound given by the caller), so the customer table is filtered where
    # it is read instead of being shuffled for the outer join
    winners = customers.join(F.broadcast(best.select("customer_id")), "customer_id", "left_semi")
    return (
        best.join(winners, "customer_id", "left")
        .select(
            "customer_id",
            full_name("first_name", "last_name").alias("full_name"),
            "country",
            "spend",
        )
        .orderBy(*order)
    )


TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH s AS (
  SELECT customer_id, CAST(sum(total) AS DECIMAL(20,2)) AS spend
  FROM (SELECT DISTINCT * FROM invoices) GROUP BY customer_id
  ORDER BY spend DESC NULLS LAST, customer_id LIMIT 10
)
SELECT s.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.country, s.spend
FROM s LEFT JOIN store_customers c ON c.customer_id = s.customer_id
ORDER BY s.spend DESC NULLS LAST, s.customer_id
"""


def first_invoices(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` invoice rows by invoice id (a bounded top-n)."""
    i = _invoices(spark, data_dir, "invoice_id", "customer_id", "invoice_date", "total")
    return top_k(i, n, F.col("invoice_id").asc())


FIRST_INVOICES_SQL = """
SELECT invoice_id, customer_id, invoice_date, total FROM invoices ORDER BY invoice_id LIMIT 10
"""


def invoice_keyed_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """About ``fraction`` of invoice ids, each kept or dropped as a whole by
    a repeatable draw on (seed, invoice_id); kept rows are returned as they are."""
    return keyed_sample(_invoices(spark, data_dir), "invoice_id", fraction, seed)


INVOICE_KEYED_SAMPLE_SQL = """
SELECT * FROM invoices
WHERE CAST(('0x' || substr(md5('42:' || CAST(invoice_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.3
"""


def customer_invoice_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the ascending list of invoice ids over all rows
    (copies appear twice) and its length."""
    i = _invoices(spark, data_dir, "customer_id", "invoice_id")
    lists = sorted_list(i, ["customer_id"], "invoice_id", "invoice_ids")
    return lists.withColumn("invoice_count", F.size("invoice_ids").cast("bigint"))


CUSTOMER_INVOICE_LISTS_SQL = """
SELECT customer_id, list_sort(list(invoice_id)) AS invoice_ids, count(*) AS invoice_count
FROM invoices GROUP BY customer_id
"""


def invoice_total_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billing country, the exact number of non-NULL totals over distinct
    invoices and approximate median and 90th percentile (actual totals,
    rank error at most 0.01% of n)."""
    i = _one_per_invoice(_invoices(spark, data_dir, "invoice_id", "billing_country", "total"))
    i = i.where(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9], 10_000)
    return i.groupBy("billing_country").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "billing_country",
        "n",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again later.

    A customer's months are few, so one row per customer and month is all
    that leaves the first aggregate; repeated invoices change nothing."""
    i = _invoices(spark, data_dir, "customer_id", "invoice_date").na.drop()
    months = i.select("customer_id", utc_month("invoice_date").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    number = (F.months_between("month", "cohort")).cast("int")
    active = months.join(first, "customer_id").groupBy("cohort", number.alias("month_number"))
    active = active.agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.where("month_number = 0").select("cohort", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        "cohort",
        "month_number",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', timezone('UTC', invoice_date))::DATE AS month
  FROM invoices WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
a AS (SELECT cohort, datediff('month', cohort, month) AS n, count(*) AS active FROM m JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT a.cohort, a.n AS month_number, z.active AS cohort_size, a.active AS active_customers, a.active / z.active AS retention
FROM a JOIN a AS z ON z.cohort = a.cohort AND z.n = 0
"""
