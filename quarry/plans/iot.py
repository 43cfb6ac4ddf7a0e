"""IoT device reports: counts by kind and country, colours, latest
reports, correlations, an independence test and sketch-based distinct
counts.

A device's kind is its lower-cased name without the numeric suffix; its
country is the country name with surrounding blanks removed.  Devices
re-send reports (a later ts_ms) and some rows are exact repeats, so device
counts are always distinct counts of device_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import device_kind, read_decimal, strip_blanks
from quarry.operators.classification import classify, fit_class_forest, match_rate
from quarry.operators.events import window_columns
from quarry.operators.nearest import nearest_places
from quarry.operators.regression import FEATURES, assemble_features
from quarry.operators.relational import exact_distinct_count, keyed_split, latest_per_key, sketch_distinct_count, top_k
from quarry.operators.stats import chi_square_independence, pairwise_correlation
from quarry.sources.catalog import replace_table
from quarry.sources.files import scan_json_inferred
from quarry.sources.scratch import fresh_dir, saved
from quarry.sources.tables import read_table, stream_table
from quarry.streaming.sessions import stream_session
from quarry.streaming.sinks import drain_complete, read_versioned

READINGS = ("temp", "humidity", "c02_level", "battery_level")
LATEST_COLUMNS = (
    "device_id",
    "device_name",
    "cn",
    "temp",
    "humidity",
    "battery_level",
    "c02_level",
    "lcd",
    "ts_ms",
)


def _kind_country(df: DataFrame) -> DataFrame:
    return df.withColumn("kind", device_kind("device_name")).withColumn("country", strip_blanks("cn"))


def sensor_pads_in_country(
    spark: SparkSession, data_dir: str, kind: str = "sensor-pad", country: str = "Poland"
) -> DataFrame:
    """Distinct devices of ``kind`` reported from ``country``; one row."""
    d = _kind_country(read_table(spark, data_dir, "iot_devices", "device_id", "device_name", "cn"))
    hits = d.where((F.col("kind") == kind) & (F.col("country") == country))
    return hits.select("device_id").distinct().agg(F.count(F.lit(1)).alias("devices"))


SENSOR_PADS_IN_COUNTRY_SQL = """
SELECT count(DISTINCT device_id) AS devices FROM iot_devices
WHERE regexp_replace(lower(device_name), '-[^-]*$', '') = 'sensor-pad' AND trim(cn) = 'Poland'
"""


def lcd_color_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-NULL display colours; one row."""
    d = read_table(spark, data_dir, "iot_devices", "lcd")
    return d.where(F.col("lcd").isNotNull()).distinct().agg(F.count(F.lit(1)).alias("colors"))


LCD_COLOR_COUNT_SQL = "SELECT count(DISTINCT lcd) AS colors FROM iot_devices"


def top_mac_countries(
    spark: SparkSession, data_dir: str, kind: str = "device-mac", k: int = 5
) -> DataFrame:
    """The ``k`` countries with the most distinct devices of ``kind``."""
    d = _kind_country(read_table(spark, data_dir, "iot_devices", "device_id", "device_name", "cn"))
    d = d.where((F.col("kind") == kind) & F.col("country").isNotNull())
    counts = exact_distinct_count(d, ["country"], "device_id", "devices")
    return top_k(counts, k, F.col("devices").desc(), F.col("country").asc())


TOP_MAC_COUNTRIES_SQL = """
SELECT trim(cn) AS country, count(DISTINCT device_id) AS devices FROM iot_devices
WHERE regexp_replace(lower(device_name), '-[^-]*$', '') = 'device-mac' AND cn IS NOT NULL
GROUP BY 1 ORDER BY devices DESC, country LIMIT 5
"""


def iot_reading_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of readings over distinct reports."""
    d = read_table(spark, data_dir, "iot_devices", "device_id", "ts_ms", *READINGS)
    return pairwise_correlation(d.dropDuplicates(["device_id", "ts_ms"]), READINGS)


IOT_READING_CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count({a} + {b}) AS n,
       CASE WHEN stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0
             AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN corr({a}, {b}) END AS corr
FROM (SELECT DISTINCT * FROM iot_devices)"""
    for i, a in enumerate(READINGS)
    for b in READINGS[i + 1 :]
)


def iot_kind_lcd_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of device kind against display colour over distinct
    (device, kind, colour) observations."""
    d = read_table(spark, data_dir, "iot_devices", "device_id", "device_name", "lcd")
    obs = d.select("device_id", device_kind("device_name").alias("kind"), "lcd")
    obs = obs.where(F.col("lcd").isNotNull()).distinct()
    return chi_square_independence(obs, "kind", "lcd")


def iot_latest_device_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's latest report (greatest ts_ms), all columns copied."""
    d = read_table(spark, data_dir, "iot_devices", *LATEST_COLUMNS)
    return latest_per_key(d, "device_id", "ts_ms", LATEST_COLUMNS).select(*LATEST_COLUMNS)


IOT_LATEST_DEVICE_REPORTS_SQL = """
SELECT DISTINCT device_id, device_name, cn, temp, humidity, battery_level, c02_level, lcd, ts_ms
FROM iot_devices d
WHERE ts_ms = (SELECT max(ts_ms) FROM iot_devices x WHERE x.device_id = d.device_id)
"""


def iot_country_reading_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country over latest reports: devices, mean readings and the share
    of devices with battery level below 2."""
    latest = iot_latest_device_reports(spark, data_dir)
    return latest.groupBy(strip_blanks("cn").alias("country")).agg(
        F.count(F.lit(1)).alias("devices"),
        F.avg("temp").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("c02_level").alias("avg_c02"),
        F.avg((F.col("battery_level") < 2).cast("double")).alias("low_battery_share"),
    )


IOT_COUNTRY_READING_SUMMARY_SQL = f"""
SELECT trim(cn) AS country, count(*) AS devices, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity,
       avg(c02_level) AS avg_c02, avg(CASE WHEN battery_level < 2 THEN 1.0 ELSE 0.0 END) AS low_battery_share
FROM ({IOT_LATEST_DEVICE_REPORTS_SQL}) GROUP BY 1
"""


def iot_lcd_classifier(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Predict each device's display colour from its latest readings, with a
    random forest that learns from about 70% of the devices."""
    latest = iot_latest_device_reports(spark, data_dir).where("lcd is not null and temp is not null")
    rows = keyed_split(latest.select("device_id", "lcd", *READINGS), "device_id", 0.7, seed)
    rows = assemble_features(saved(rows, "lcd-readings"), READINGS)
    train = rows.where("split = 'train'")
    if train.isEmpty():
        return rows.select("device_id", "split", "lcd", F.lit(None).cast("string").alias("predicted_lcd"), F.lit(0).alias("equal"))
    scored = classify(*fit_class_forest(train.select("lcd", FEATURES), "lcd"), rows, "lcd", "predicted_lcd")
    return scored.select("device_id", "split", "lcd", "predicted_lcd", "equal")


def iot_lcd_match_rate(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """How often ``iot_lcd_classifier`` is right on held-out devices, beside the
    share of the commonest colour."""
    return match_rate(iot_lcd_classifier(spark, data_dir, seed).where("split = 'test'"), "lcd")


def iot_distinct_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per (country, kind) from theta
    sketches; small groups are counted exactly by the sketch."""
    d = _kind_country(read_table(spark, data_dir, "iot_devices", "device_id", "device_name", "cn"))
    return sketch_distinct_count(d, ["country", "kind"], "device_id", "devices")


IOT_DISTINCT_DEVICES_EXACT_SQL = """
SELECT trim(cn) AS country, regexp_replace(lower(device_name), '-[^-]*$', '') AS kind,
       count(DISTINCT device_id) AS devices
FROM iot_devices GROUP BY 1, 2
"""


def hourly_kind_readings(reports: DataFrame) -> DataFrame:
    """Reports and mean temperature per device kind and UTC hour of ts_ms."""
    t = F.timestamp_millis(F.col("ts_ms"))
    return (
        reports.groupBy(device_kind("device_name").alias("kind"), F.window(t, "1 hour").alias("window"))
        .agg(F.count(F.lit(1)).alias("reports"), F.avg("temp").alias("avg_temp"))
        .select("kind", window_columns()[0], "reports", "avg_temp")
    )


def stream_hourly_readings(
    spark: SparkSession, data_dir: str, table_dir: str, checkpoint: str, name: str | None = None
) -> DataFrame:
    """Stream the device reports and keep per-kind hourly counts and mean
    temperature in a Parquet table (complete mode, no watermark, so late
    reports still count).  A restart with the same table and checkpoint adds
    new files only.  Returns the table after all reports are read; it can be
    queried as ``name`` too if one is given."""
    reports = stream_table(stream_session(spark), data_dir, "iot_devices", "device_name", "temp", "ts_ms")
    counts = hourly_kind_readings(reports)
    drain_complete(counts, table_dir, checkpoint, name)
    return read_versioned(spark, table_dir, counts.schema)


def iot_reading_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``stream_hourly_readings`` into a new table, which can be queried under
    the name ``iot_hourly_readings``."""
    out, ckpt = fresh_dir(spark, "iot-hourly"), fresh_dir(spark, "iot-hourly-ckpt")
    return stream_hourly_readings(spark, data_dir, out, ckpt, "iot_hourly_readings")


IOT_READING_HOURLY_SQL = """
SELECT regexp_replace(lower(device_name), '-[^-]*$', '') AS kind,
       time_bucket(INTERVAL 1 hour, make_timestamp(ts_ms * 1000)) AS window_start,
       count(*) AS reports, avg(temp) AS avg_temp
FROM iot_devices GROUP BY 1, 2
"""


def load_devices_inferred(spark: SparkSession, json_path: str, table: str = "iot_devices_raw") -> DataFrame:
    """Import device-report JSON lines with inferred types and store them as
    ``table`` (replacing an earlier version); returns the stored table."""
    return replace_table(scan_json_inferred(spark, json_path), table)


IOT_DEVICE_ROWS_SQL = """
SELECT battery_level, c02_level, cca2, cca3, cn, device_id, device_name, humidity, ip,
       latitude, lcd, longitude, scale, temp, ts_ms
FROM iot_devices
"""


def device_nearest_markets(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` farmers' markets nearest to each device's latest position,
    with their great-circle distance."""
    columns = ("device_id", "latitude", "longitude", "ts_ms")
    devices = latest_per_key(read_table(spark, data_dir, "iot_devices", *columns), "device_id", "ts_ms", columns)
    markets = read_table(spark, data_dir, "farmers_markets", "fmid", "market_name", "x", "y").select(
        "fmid",
        "market_name",
        read_decimal("y").cast("double").alias("latitude"),
        read_decimal("x").cast("double").alias("longitude"),
    )
    found = nearest_places(devices, markets, "device_id", "fmid", k)
    return found.select("device_id", "rank", "fmid", "market_name", "distance_km")


DEVICE_NEAREST_MARKETS_SQL = """
WITH d AS (
  SELECT device_id, arg_max(latitude, ts_ms) AS lat, arg_max(longitude, ts_ms) AS lon FROM iot_devices GROUP BY device_id
),
m AS (SELECT fmid, market_name, TRY_CAST(y AS DOUBLE) AS mlat, TRY_CAST(x AS DOUBLE) AS mlon FROM farmers_markets),
pairs AS (
  SELECT device_id, fmid, market_name,
         2 * 6371 * asin(least(1, sqrt(pow(sin(radians(mlat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(mlat)) * pow(sin(radians(mlon - lon) / 2), 2)))) AS distance_km
  FROM d, m
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND mlat BETWEEN -90 AND 90 AND mlon BETWEEN -180 AND 180
)
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY distance_km, fmid) AS rank,
       fmid, market_name, distance_km
FROM pairs QUALIFY rank <= 3
"""
