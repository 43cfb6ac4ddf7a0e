"""A fact table of ad impressions with their clicks, loaded day by day.

Each delivery day brings impressions and clicks, some of them for days that
were loaded before.  A load rewrites only the impression days that it changes.
Clicks are kept in a table of their own, whether or not their impression has
come, so a click counts as soon as both are there, in whatever order they came.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import utc_day
from quarry.sources.day_table import DayTable
from quarry.sources.scratch import fresh_dir
from quarry.sources.tables import read_table

FACTS = "ad_id long, impression_time timestamp, campaign_id long, publisher string, clicks long, first_click_time timestamp"
CLICKS = "ad_id long, click_time timestamp"
WITHIN = "INTERVAL 1 minute"
DAY = dt.timedelta(days=1)


def fact_tables(spark: SparkSession, folder: str) -> tuple[DayTable, DayTable]:
    """The facts by impression day, and all clicks by click day."""
    return DayTable(spark, f"{folder}/facts", FACTS), DayTable(spark, f"{folder}/clicks", CLICKS)


def delivery_days(*deliveries: DataFrame) -> list[dt.date]:
    """The UTC days on which any of the tables got rows, in order."""
    days = {r[0] for d in deliveries for r in d.select(utc_day("arrived_at")).distinct().collect()}
    return sorted(days - {None})


def _delivered(rows: DataFrame, day: dt.date) -> DataFrame:
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return rows.where((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(start + DAY)))


def load_delivery(facts: DayTable, clicks: DayTable, new_impressions: DataFrame, new_clicks: DataFrame) -> None:
    """Add one delivery to the two tables.  Loading it again changes nothing.

    Clicks of an ad are reduced to different times before they are joined, and
    counted per ad afterwards, so a much-clicked ad does not fill one task."""
    arrived = new_impressions.where("ad_id is not null").select(*facts.schema.names[:4], utc_day("impression_time").alias("day"))
    came = new_clicks.where("ad_id is not null").select("ad_id", "click_time", utc_day("click_time").alias("day"))
    # a click belongs to an impression of its own day or of the minute before
    touched = came.select("day", utc_day(F.col("click_time") - F.expr(WITHIN)).alias("before"))
    touched = touched.union(arrived.select(F.lit(None), "day")).distinct().collect()
    click_days = {r["day"] for r in touched} - {None}
    days = click_days | {r["before"] for r in touched} - {None}
    if click_days:
        clicks.replace(clicks.read(click_days).unionByName(came.where("day is not null")).distinct(), click_days)
    if not days:
        return
    impressions = facts.read(days).select(*arrived.columns).unionByName(arrived.where("day is not null"))
    impressions = impressions.dropDuplicates(["ad_id"])
    near = clicks.read(days | {d + DAY for d in days}).select(F.col("ad_id").alias("clicked"), "click_time")
    fits = (F.col("clicked") == F.col("ad_id")) & F.col("click_time").between(F.col("impression_time"), F.col("impression_time") + F.expr(WITHIN))
    counted = near.join(impressions.select("ad_id", "impression_time"), fits).groupBy("ad_id").agg(
        F.count("click_time").alias("clicks"), F.min("click_time").alias("first_click_time")
    )
    rows = impressions.join(counted, "ad_id", "left").select(
        *arrived.columns[:4], F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"), "first_click_time", "day"
    )
    facts.replace(rows, days)


def waiting_clicks(facts: DayTable, clicks: DayTable) -> DataFrame:
    """Clicks whose impression has not been delivered yet."""
    return clicks.read().drop("day").join(facts.read().select("ad_id"), "ad_id", "left_anti")


def load_ad_facts(spark: SparkSession, data_dir: str, folder: str, name: str | None = None, days: list[dt.date] | None = None) -> DataFrame:
    """Load the deliveries of ``days`` (by default all) in order into the tables
    at ``folder``.  Returns the facts, which can be queried as ``name`` too."""
    impressions = read_table(spark, data_dir, "ad_impressions", "ad_id", "impression_time", "campaign_id", "publisher", "arrived_at")
    clicked = read_table(spark, data_dir, "ad_clicks", "ad_id", "click_time", "arrived_at")
    facts, clicks = fact_tables(spark, folder)
    for day in delivery_days(impressions, clicked) if days is None else days:
        load_delivery(facts, clicks, _delivered(impressions, day), _delivered(clicked, day))
    if name:
        facts.publish(name)
    return facts.read().select("ad_id", F.col("day").alias("impression_day"), *facts.schema.names[1:6])


def ad_impression_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per impression with its clicks within a minute, loaded delivery
    day by delivery day into a new table named ``ad_impression_facts``."""
    return load_ad_facts(spark, data_dir, fresh_dir(spark, "ad-facts"), "ad_impression_facts")


AD_IMPRESSION_FACTS_SQL = """
WITH i AS (SELECT DISTINCT ad_id, impression_time, campaign_id, publisher FROM ad_impressions)
SELECT i.ad_id, CAST(timezone('UTC', i.impression_time) AS DATE) AS impression_day, i.impression_time, i.campaign_id,
       i.publisher, count(DISTINCT c.click_time) AS clicks, min(c.click_time) AS first_click_time
FROM i LEFT JOIN ad_clicks c ON c.ad_id = i.ad_id
 AND c.click_time BETWEEN i.impression_time AND i.impression_time + INTERVAL 1 minute
GROUP BY ALL
"""
