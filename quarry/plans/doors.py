"""Door-action events: hourly counts in batch and as a stream, timelines,
totals, open/close balance, daily active doors, hot-door share, JSON
ingestion and archiving.

Events carry an event time (``time``, sometimes NULL) and a delivery time
(``arrived_at``); files arrive in delivery order, so some events are late.
One door produces a large share of all rows: every keyed step here either
groups by something other than the door or aggregates partially before the
shuffle, so that door never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quarry.functions.columns import strip_blanks, utc_day
from quarry.operators.events import open_spans, running_total, timeline, tumbling_counts, window_columns, window_totals
from quarry.operators.relational import sketch_distinct_count, top_k
from quarry.sources.catalog import replace_table
from quarry.sources.files import file_inventory, parse_json_lines, scan_json_permissive, scan_text
from quarry.sources.tables import read_table
from quarry.streaming.sessions import stream_session
from quarry.streaming.sinks import drain_append, drain_changes, drain_complete, read_changes, read_sink, read_versioned

# Declared schema of delivered door-action JSON lines.
ACTION_SCHEMA = StructType(
    [
        StructField("device_id", LongType()),
        StructField("time", TimestampType()),
        StructField("action", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

# Descriptions attached to door-action totals (exact, case-sensitive match).
ACTION_LABELS = [("Open", "door opened"), ("Close", "door closed")]


def _events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "action_events", *columns)


def hourly_action_counts(events: DataFrame) -> DataFrame:
    """Rows per action value and UTC hour; works on batches and streams."""
    return tumbling_counts(events, "time", ["action"], "1 hour")


def action_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Door actions per action value (as stored) and one-hour window."""
    return hourly_action_counts(_events(spark, data_dir, "time", "action"))


ACTION_HOURLY_COUNTS_SQL = """
SELECT action, time_bucket(INTERVAL 1 hour, timezone('UTC', time)) AS window_start,
       time_bucket(INTERVAL 1 hour, timezone('UTC', time)) + INTERVAL 1 hour AS window_end,
       count(*) AS count
FROM action_events WHERE time IS NOT NULL GROUP BY 1, 2
"""


def action_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts labelled 'Mon-dd HH:mm' by window end, in time order."""
    return timeline(action_hourly_counts(spark, data_dir), ["action"])


ACTION_TIMELINE_SQL = f"""
SELECT action, strftime(window_end, '%b-%d %H:%M') AS time_label, window_end, count
FROM ({ACTION_HOURLY_COUNTS_SQL}) ORDER BY window_end, action ASC NULLS FIRST
"""


def action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total actions per action value, summed over the hourly windows."""
    totals = window_totals(action_hourly_counts(spark, data_dir), ["action"], "total_count")
    return totals.orderBy(F.col("action").asc_nulls_first())


ACTION_TOTALS_SQL = """
SELECT action, count(*) AS total_count FROM action_events WHERE time IS NOT NULL
GROUP BY action ORDER BY action ASC NULLS FIRST
"""


def inline_action_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action totals with a description from a two-row literal table.

    The literal side has a fixed size, so it is broadcast.
    """
    labels = spark.createDataFrame(ACTION_LABELS, "action STRING, label STRING")
    totals = action_totals(spark, data_dir)
    return totals.join(F.broadcast(labels), "action", "left").select("action", "total_count", "label")


INLINE_ACTION_LABELS_SQL = f"""
SELECT t.action, t.total_count, l.label
FROM ({ACTION_TOTALS_SQL}) t
LEFT JOIN (VALUES ('Open', 'door opened'), ('Close', 'door closed')) l(action, label) ON t.action = l.action
"""


def hourly_open_close_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens and closes per UTC hour (case and blanks ignored), their
    difference, and the running number of doors left open."""
    e = _events(spark, data_dir, "time", "action")
    kind = F.lower(strip_blanks("action"))
    e = e.where(F.col("time").isNotNull() & kind.isin("open", "close")).select(
        "time", kind.alias("kind")
    )
    per_hour = (
        e.groupBy(F.window("time", "1 hour").alias("window"))
        .agg(
            F.count(F.when(F.col("kind") == "open", 1)).alias("opens"),
            F.count(F.when(F.col("kind") == "close", 1)).alias("closes"),
        )
        .select(window_columns()[0], "opens", "closes")
        .withColumn("net", F.col("opens") - F.col("closes"))
    )
    by_day = utc_day("window_start")
    return running_total(per_hour, "window_start", "net", "running_net", block=by_day).select(
        "window_start", "opens", "closes", "net", F.col("running_net").cast("bigint").alias("running_net")
    )


HOURLY_OPEN_CLOSE_BALANCE_SQL = """
WITH h AS (
  SELECT time_bucket(INTERVAL 1 hour, timezone('UTC', time)) AS window_start,
         count(*) FILTER (WHERE lower(trim(action)) = 'open') AS opens,
         count(*) FILTER (WHERE lower(trim(action)) = 'close') AS closes
  FROM action_events WHERE time IS NOT NULL AND lower(trim(action)) IN ('open', 'close')
  GROUP BY 1
)
SELECT window_start, opens, closes, opens - closes AS net,
       CAST(sum(opens - closes) OVER (ORDER BY window_start) AS BIGINT) AS running_net
FROM h
"""


def daily_active_doors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct doors with any action per UTC day (theta sketches)."""
    e = _events(spark, data_dir, "device_id", "time").where(F.col("time").isNotNull())
    return sketch_distinct_count(
        e.withColumn("day", utc_day("time")), ["day"], "device_id", "active_doors"
    )


DAILY_ACTIVE_DOORS_EXACT_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(DISTINCT device_id) AS active_doors
FROM action_events WHERE time IS NOT NULL GROUP BY 1
"""


def door_action_hot_device_share(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` doors with the most rows and their share of all rows.

    Per-door counts are combined map-side, so the hot door costs one row
    per task in the shuffle; the table total is a scalar subquery, not a
    join.
    """
    e = _events(spark, data_dir, "device_id")
    total = e.select(F.count(F.lit(1))).scalar()
    counts = e.groupBy("device_id").agg(F.count(F.lit(1)).alias("rows"))
    best = top_k(counts, k, F.col("rows").desc(), F.col("device_id").asc())
    return best.select("device_id", "rows", (F.col("rows") / total).alias("share"))


DOOR_ACTION_HOT_DEVICE_SHARE_SQL = """
SELECT device_id, count(*) AS rows, count(*) / (SELECT count(*) FROM action_events) AS share
FROM action_events GROUP BY device_id ORDER BY rows DESC, device_id LIMIT 20
"""


def door_open_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans during which each door stood open, with their length in
    seconds (case and blanks of an action ignored).  A door still open has a
    span without an end.  The busy door's days are worked on in parallel."""
    e = _events(spark, data_dir, "device_id", "time", "action")
    kind = F.lower(strip_blanks("action"))
    opens = F.when(kind == "open", True).when(kind == "close", False)
    spans = open_spans(e, "device_id", "time", opens, utc_day("time"))
    seconds = (F.unix_micros("closed_at") - F.unix_micros("opened_at")) / F.lit(1e6)
    return spans.withColumn("open_seconds", seconds)


DOOR_OPEN_SPANS_SQL = """
WITH e AS (
  SELECT device_id, time, lower(trim(action)) = 'open' AS opens
  FROM action_events WHERE time IS NOT NULL AND lower(trim(action)) IN ('open', 'close')
),
turns AS (
  SELECT * FROM (
    SELECT *, lag(opens, 1, false) OVER (PARTITION BY device_id ORDER BY time, NOT opens) AS before FROM e
  ) WHERE opens <> before
),
spans AS (
  SELECT device_id, time AS opened_at, opens,
         lead(time) OVER (PARTITION BY device_id ORDER BY time, NOT opens) AS closed_at
  FROM turns
)
SELECT device_id, opened_at, closed_at, (epoch_us(closed_at) - epoch_us(opened_at)) / 1e6 AS open_seconds
FROM spans WHERE opens
"""


# ---------------------------------------------------------------- files and streams

def load_action_json(
    spark: SparkSession, json_path: str, table: str = "action_events_loaded", rejects: str | None = None
) -> DataFrame:
    """Read delivered door-action JSON lines with the declared schema, store
    the parsed rows as ``table`` and, when ``rejects`` is given, the raw
    text of malformed lines as that table.  Returns the parsed table."""
    parsed, malformed = scan_json_permissive(spark, json_path, ACTION_SCHEMA)
    if rejects:
        replace_table(malformed, rejects)
    return replace_table(parsed, table)


def raw_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw text lines of staged event files (``value``)."""
    return scan_text(spark, path)


def staged_files(spark: SparkSession, path: str) -> DataFrame:
    """Files of a staged dataset: path, length and modification time."""
    return file_inventory(spark, path)


def _stream_action_lines(
    spark: SparkSession, path: str, files_per_trigger: int, state_partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    session = stream_session(spark, state_partitions)
    lines = session.readStream.option("maxFilesPerTrigger", files_per_trigger).text(path)
    return parse_json_lines(lines, ACTION_SCHEMA)


def stream_action_files(
    spark: SparkSession, path: str, files_per_trigger: int = 1, state_partitions: int | None = None
) -> DataFrame:
    """Door-action JSON files read as a stream with the declared schema,
    ``files_per_trigger`` files per micro-batch, in arrival order, in a
    session scoped to this stream (see ``stream_session``).  Malformed lines
    are left out, as in the batch load."""
    return _stream_action_lines(spark, path, files_per_trigger, state_partitions)[0]


def action_hourly_counts_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str, files_per_trigger: int = 1, name: str | None = None
) -> DataFrame:
    """Hourly action counts kept up to date from a folder of JSON files.

    Complete mode without a watermark: every batch writes the full counts
    as a new version of the table, so late rows always count.  Restarting
    with the same checkpoint and table continues from the last committed
    file.  Returns the newest version, which can be queried as ``name`` too.
    """
    counts = hourly_action_counts(stream_action_files(spark, source, files_per_trigger))
    drain_complete(counts, table_dir, checkpoint, name)
    return read_versioned(spark, table_dir, counts.schema)


CURRENT_HOURLY_COUNTS = """
SELECT action, window_start, window_start + INTERVAL 1 hour AS window_end, max_by(count, batch) AS count
FROM {changes} WHERE window_start IS NOT NULL GROUP BY action, window_start
"""
HOURLY_CHANGES = "action string, window_start timestamp, count long, day date"


def update_hourly_counts(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str, name: str | None = None
) -> DataFrame:
    """Hourly action counts from a folder of JSON files, of which each batch
    (one file) writes only the windows that it changed.

    There is no watermark, so late rows always count.  Restarting with the same
    table and checkpoint counts new files only.  Returns the current counts,
    which can be queried as ``name`` too."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("time") / 3600) * 3600)
    events = stream_action_files(spark, source)
    # rows without a time have no window, but tell that there was a delivery
    counts = events.groupBy("action", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("count"), F.max(utc_day("arrived_at")).alias("day")
    )
    drain_changes(counts, lambda batch: batch, table_dir, checkpoint, mode="update")
    return read_changes(spark, table_dir, HOURLY_CHANGES, CURRENT_HOURLY_COUNTS, name)


def totals_per_delivery(spark: SparkSession, table_dir: str) -> DataFrame:
    """From the table of ``update_hourly_counts``, how each action's total stood
    after every delivery day, and how many of its windows the day changed."""
    changes = read_changes(spark, table_dir, HOURLY_CHANGES, "SELECT * FROM {changes} changes")
    days = changes.select(F.sort_array(F.collect_set("day"))).scalar()
    window = Window.partitionBy("action", "window_start").orderBy("batch")
    gains = changes.where("window_start is not null").withColumn("gain", F.col("count") - F.lag("count", 1, 0).over(window))
    daily = gains.groupBy("action", "day").agg(
        F.sum("gain").alias("gain"), F.count_distinct("window_start").alias("changed_windows")
    )
    # an action has a row for every delivery day from its first one on
    since = daily.groupBy("action").agg(F.min("day").alias("first"), days.alias("days"))
    since = since.select(F.col("action").alias("_action"), F.explode(F.filter("days", lambda d: d >= F.col("first"))).alias("delivery_day"))
    same = F.col("_action").eqNullSafe(F.col("action")) & (F.col("delivery_day") == F.col("day"))
    so_far = Window.partitionBy("_action").orderBy("delivery_day")
    return since.join(daily, same, "left").select(
        "delivery_day",
        F.col("_action").alias("action"),
        F.sum("gain").over(so_far).alias("total_count"),
        F.coalesce("changed_windows", F.lit(0)).alias("changed_windows"),
    )


TOTALS_PER_DELIVERY_SQL = """
WITH e AS (SELECT *, CAST(timezone('UTC', arrived_at) AS DATE) AS day FROM action_events),
days AS (SELECT DISTINCT day FROM e)
SELECT d.day AS delivery_day, e.action, count(*) AS total_count,
       count(DISTINCT time_bucket(INTERVAL 1 hour, timezone('UTC', e.time))) FILTER (WHERE e.day = d.day) AS changed_windows
FROM days d JOIN e ON e.day <= d.day WHERE e.time IS NOT NULL GROUP BY 1, 2
"""


def action_events_archive(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str, files_per_trigger: int = 1, name: str | None = None
) -> DataFrame:
    """Append every delivered row, unchanged, to a Parquet table by a
    checkpointed stream; each file lands exactly once across restarts.
    Malformed lines go to a table of their own, ``table_dir``-rejected."""
    parsed, malformed = _stream_action_lines(spark, source, files_per_trigger)
    drain_append(parsed, table_dir, checkpoint)
    drain_append(malformed, f"{table_dir}-rejected", f"{checkpoint}-rejected")
    return read_sink(spark, table_dir, ACTION_SCHEMA, name)


def action_counts_watermarked(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    delay: str = "2 hours",
    files_per_trigger: int = 1,
    name: str | None = None,
) -> DataFrame:
    """Final hourly action counts in append mode.

    A window is written once the watermark (latest event time less
    ``delay``) passes its end; events arriving after that are dropped, so
    state stays bounded.  Windows the watermark has not yet passed when the
    input runs out are not written.
    """
    events = stream_action_files(spark, source, files_per_trigger)
    events = events.where(F.col("time").isNotNull()).withWatermark("time", delay)
    counts = (
        events.groupBy("action", F.window("time", "1 hour").alias("window"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("action", *window_columns(), "count")
    )
    drain_append(counts, table_dir, checkpoint)
    return read_sink(spark, table_dir, counts.schema, name)


# The parsed-table, archive and raw-load results are the delivered rows unchanged.
ACTION_EVENTS_ROWS_SQL = "SELECT device_id, time, action, arrived_at FROM action_events"
