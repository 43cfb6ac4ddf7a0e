"""Streams over small files written by the tests: restarts, late rows,
watermarked joins and de-duplicating ingest."""

import os
import time

from pyspark.sql import functions as F

from quarry.operators.events import timeline, tumbling_counts, window_totals
from quarry.plans.doors import (
    action_counts_watermarked,
    action_events_archive,
    action_hourly_counts_stream,
    hourly_action_counts,
)
from quarry.plans.doors import ACTION_SCHEMA
from quarry.plans.iot import stream_hourly_readings
from quarry.sources.files import scan_json


def _line(device, time_text, action, arrived):
    t = "null" if time_text is None else f'"{time_text}"'
    a = "null" if action is None else f'"{action}"'
    return f'{{"device_id": {device}, "time": {t}, "action": {a}, "arrived_at": "{arrived}"}}\n'


def _deliver(folder, name, lines, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.writelines(lines)
    os.utime(path, (stamp, stamp))


# Made-up door events: two deliveries in arrival order and one late row.
FIRST = [
    _line(1, "2025-12-31T23:10:00.000000Z", "Open", "2025-12-31T23:10:01.000000Z"),
    _line(1, "2025-12-31T23:20:00.000000Z", "Close", "2025-12-31T23:20:01.000000Z"),
    _line(2, None, "Open", "2025-12-31T23:30:00.000000Z"),
]
SECOND = [
    _line(42, "2026-01-01T00:00:00.000000Z", "Open", "2026-01-01T00:00:01.000000Z"),
    _line(42, "2026-01-01T00:00:00.000000Z", "Open", "2026-01-01T00:00:01.000000Z"),
    _line(42, "2026-01-01T05:00:00.000000Z", None, "2026-01-01T05:00:01.000000Z"),
]
LATE = [_line(7, "2025-12-31T23:50:00.000000Z", "Open", "2026-01-01T06:00:00.000000Z")]


def _rows(df):
    return sorted((r.action or "", str(r.window_start), r["count"]) for r in df.collect())


def test_hourly_counts_stream_resumes_and_equals_batch(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "table", "ckpt"))
    now = time.time()
    _deliver(src, "f1.json", FIRST, now)
    _deliver(src, "f2.json", SECOND, now + 1)
    first = action_hourly_counts_stream(spark, src, table, ckpt)
    batch = hourly_action_counts(scan_json(spark, src, ACTION_SCHEMA))
    assert _rows(first) == _rows(batch)
    _deliver(src, "f3.json", LATE, now + 2)
    again = action_hourly_counts_stream(spark, src, table, ckpt)
    batch = hourly_action_counts(scan_json(spark, src, ACTION_SCHEMA))
    assert _rows(again) == _rows(batch)
    assert ("Open", "2025-12-31 23:00:00", 2) in _rows(again)


def test_archive_lands_each_file_once_across_restarts(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "table", "ckpt"))
    now = time.time()
    _deliver(src, "f1.json", FIRST, now)
    assert action_events_archive(spark, src, table, ckpt).count() == 3
    assert action_events_archive(spark, src, table, ckpt).count() == 3
    _deliver(src, "f2.json", SECOND, now + 1)
    out = action_events_archive(spark, src, table, ckpt, name="archived_actions")
    assert out.count() == spark.table("archived_actions").count() == 6
    spark.sql("DROP VIEW archived_actions")
    assert out.where(F.col("device_id") == 42).count() == 3


def test_watermarked_counts_drop_rows_later_than_the_watermark(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "table", "ckpt"))
    now = time.time()
    _deliver(src, "f1.json", FIRST, now)
    _deliver(src, "f2.json", SECOND, now + 1)
    _deliver(src, "f3.json", [_line(3, "2026-01-01T06:30:00.000000Z", "Open", "2026-01-01T06:30:01.000000Z")], now + 2)
    _deliver(src, "f4.json", LATE, now + 3)
    out = action_counts_watermarked(spark, src, table, ckpt, delay="1 hour")
    got = _rows(out)
    # the watermark passed the 23:00 window (events reached 05:00 and 06:30)
    # before the late 23:50 open arrived, so that open is dropped
    assert ("Open", "2025-12-31 23:00:00", 1) in got
    assert ("Close", "2025-12-31 23:00:00", 1) in got
    assert ("Open", "2026-01-01 00:00:00", 2) in got
    assert all(w != "2026-01-01 06:00:00" for _, w, _ in got)


def _ad_tables(spark, folder):
    imps = spark.sql(
        "SELECT * FROM VALUES"
        " (1, TIMESTAMP'2025-01-01 10:00:00+00:00'), (2, TIMESTAMP'2025-01-01 10:00:00+00:00'),"
        " (3, TIMESTAMP'2025-01-01 10:05:00+00:00'), (4, TIMESTAMP'2025-01-01 11:00:00+00:00')"
        " AS t(ad_id, impression_time)"
    )
    clicks = spark.sql(
        "SELECT * FROM VALUES"
        " (1, TIMESTAMP'2025-01-01 10:01:00+00:00'), (2, TIMESTAMP'2025-01-01 10:01:01+00:00'),"
        " (3, TIMESTAMP'2025-01-01 10:04:59+00:00'), (9, TIMESTAMP'2025-01-01 10:30:00+00:00'),"
        " (4, TIMESTAMP'2025-01-01 11:00:05+00:00') AS t(ad_id, click_time)"
    )
    imps.write.parquet(os.path.join(folder, "imps"))
    clicks.write.parquet(os.path.join(folder, "clicks"))
    return imps.schema, clicks.schema


def test_stream_and_batch_counts_agree_on_late_rows(spark, scratch):
    src = os.path.join(scratch, "src")
    now = time.time()
    _deliver(src, "f1.json", SECOND, now)
    _deliver(src, "f2.json", LATE + FIRST, now + 1)
    batch = tumbling_counts(scan_json(spark, src, ACTION_SCHEMA), "time", ["action"])
    streamed = action_hourly_counts_stream(spark, src, os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    assert _rows(streamed) == _rows(batch)


def _state_rows(query):
    return sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"])


def test_timeline_and_totals_over_the_stream_table_equal_batch(spark, scratch):
    src = os.path.join(scratch, "src")
    now = time.time()
    _deliver(src, "f1.json", FIRST, now)
    _deliver(src, "f2.json", SECOND + LATE, now + 1)
    table = action_hourly_counts_stream(spark, src, os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    batch = hourly_action_counts(scan_json(spark, src, ACTION_SCHEMA))
    assert [tuple(r) for r in timeline(table, ["action"]).collect()] == [tuple(r) for r in timeline(batch, ["action"]).collect()]
    got = sorted((r.action or "", r.total_count) for r in window_totals(table, ["action"]).collect())
    assert got == [("", 1), ("Close", 1), ("Open", 4)]


def test_a_stream_with_no_rows_gives_an_empty_table(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    out = action_hourly_counts_stream(spark, src, os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    assert out.count() == 0 and out.columns == ["action", "window_start", "window_end", "count"]
    archived = action_events_archive(spark, src, os.path.join(scratch, "a"), os.path.join(scratch, "ac"))
    assert archived.count() == 0 and archived.schema == ACTION_SCHEMA


def test_complete_results_are_versions_and_nothing_is_rewritten(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "table", "ckpt"))
    now = time.time()
    _deliver(src, "f1.json", FIRST, now)
    action_hourly_counts_stream(spark, src, table, ckpt)
    before = {os.path.join(d, f) for d, _, fs in os.walk(table) for f in fs if f.endswith(".parquet")}
    _deliver(src, "f2.json", SECOND, now + 1)
    newest = action_hourly_counts_stream(spark, src, table, ckpt)
    after = {os.path.join(d, f) for d, _, fs in os.walk(table) for f in fs if f.endswith(".parquet")}
    assert before < after
    versions = [d for d in os.listdir(table) if d.startswith("version=")]
    assert len(versions) >= 2
    assert _rows(newest) == _rows(hourly_action_counts(scan_json(spark, src, ACTION_SCHEMA)))


def test_stream_session_sets_partitions_without_touching_the_caller(spark):
    from quarry.streaming.sessions import stream_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    scoped = stream_session(spark, 3)
    assert scoped.conf.get("spark.sql.shuffle.partitions") == "3"
    assert scoped.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert stream_session(spark).conf.get("spark.sql.shuffle.partitions") == before


def test_stream_jobs_keep_the_partition_number_that_the_caller_set(spark, scratch):
    import json

    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "table", "ckpt"))
    _deliver(src, "f1.json", FIRST, time.time())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        action_hourly_counts_stream(spark, src, table, ckpt)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    with open(os.path.join(ckpt, "offsets", "0")) as f:
        metadata = json.loads(f.read().splitlines()[1])
    assert metadata["conf"]["spark.sql.shuffle.partitions"] == "3"


def test_a_new_checkpoint_on_an_old_table_shows_its_own_result(spark, scratch):
    src, table = os.path.join(scratch, "src"), os.path.join(scratch, "table")
    now = time.time()
    for i, lines in enumerate((FIRST, SECOND)):
        _deliver(src, f"f{i}.json", lines, now + i)
    action_hourly_counts_stream(spark, src, table, os.path.join(scratch, "c1"))
    _deliver(src, "f3.json", LATE, now + 2)
    out = action_hourly_counts_stream(spark, src, table, os.path.join(scratch, "c2"), files_per_trigger=3)
    assert _rows(out) == _rows(hourly_action_counts(scan_json(spark, src, ACTION_SCHEMA)))
    assert len({os.path.dirname(f) for f in out.inputFiles()}) == 1


def _add_rows(spark, folder, name, rows, schema):
    spark.sql(f"SELECT * FROM VALUES {rows} AS t({schema})").write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_hourly_readings_restart_and_can_be_read_by_name(spark, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for n in (1, 2):
        _add_rows(spark, scratch, "iot_devices", "('sensor-pad-1', 20L, 1000L)", "device_name, temp, ts_ms")
        for _ in range(2):
            table = stream_hourly_readings(spark, scratch, out, ckpt, "hourly_readings")
            assert [(r.kind, r.reports) for r in table.collect()] == [("sensor-pad", n)]
            assert spark.table("hourly_readings").collect() == table.collect()
    spark.sql("DROP VIEW hourly_readings")
