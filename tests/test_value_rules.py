"""Boundary cases of reading and labelling values, with expected rows
written by hand."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.functions.columns import read_decimal, strip_blanks, time_label, truncate_to_int
from quarry.operators.relational import sketch_distinct_count
from quarry.plans.doors import ACTION_SCHEMA, action_events_archive
from quarry.sources.files import scan_csv_inferred, scan_json_permissive

# made-up deliveries: good lines in several time formats, then broken ones
GOOD = [
    '{"device_id": 1, "time": "2025-12-24T10:00:00Z", "action": "Open"}',
    '{"device_id": 2, "time": "2025-12-24T10:00:00.000001+00:00", "action": "Open"}',
    '{"device_id": 3, "time": "2025-12-24T12:00:00+02:00", "action": "Close"}',
]
BROKEN = ['{"device_id": 3}{"device_id": 4}', '{"device_id": 5} trailing', "[1]", '{"device_id": "x"}']


def test_json_lines_are_read_or_set_aside_alike_in_batch_and_stream(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.mkdir(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write("\n".join([*GOOD, "", *BROKEN]))
    parsed, malformed = scan_json_permissive(spark, folder, ACTION_SCHEMA)
    ten = dt.datetime(2025, 12, 24, 10)
    want = [(1, ten), (2, ten + dt.timedelta(microseconds=1)), (3, ten)]
    assert sorted((r.device_id, r.time) for r in parsed.collect()) == want
    assert sorted(r.raw for r in malformed.collect()) == sorted(BROKEN)
    table = os.path.join(scratch, "table")
    archive = action_events_archive(spark, folder, table, os.path.join(scratch, "ckpt"))
    assert sorted((r.device_id, r.time) for r in archive.collect()) == want
    assert sorted(r.raw for r in spark.read.parquet(f"{table}-rejected").collect()) == sorted(BROKEN)


def test_inferred_csv_keeps_dates_and_truth_values_as_text(spark, scratch):
    path = os.path.join(scratch, "a.csv")
    with open(path, "w") as f:
        f.write("a,b,c,d,e,f\n1,5000000000,1.5,2025-01-02,true,2025-01-02 03:04:05\n")
    types = [t for _, t in scan_csv_inferred(spark, path).dtypes]
    assert types == ["int", "bigint", "double", "string", "string", "string"]


def test_numbers_blanks_and_labels(spark):
    row = spark.range(1).select(
        truncate_to_int(read_decimal(F.lit("7.9999999"))).alias("whole"),
        strip_blanks(F.lit(" \t x y  ")).alias("text"),
    )
    assert row.first() == (7, "x y")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        times = [dt.datetime(2025, 11, 2, h, 30, tzinfo=dt.timezone.utc) for h in (8, 9, 10)]
        labels = spark.createDataFrame([(t,) for t in times], "t timestamp").select(time_label("t")).collect()
        assert [r[0] for r in labels] == ["Nov-02 08:30", "Nov-02 09:30", "Nov-02 10:30"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_small_groups_are_counted_exactly(spark):
    rows = spark.range(2_000_000).select((F.col("id") % 20_000).alias("k"), F.xxhash64("id").alias("v"))
    counts = sketch_distinct_count(rows, ["k"], "v", "n")
    assert counts.where("n <> 100").count() == 0
