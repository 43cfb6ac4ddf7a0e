"""File formats and catalog tables, on small files written by the tests."""

import os

from pyspark.sql import functions as F

from quarry.plans.doors import ACTION_SCHEMA, load_action_json
from quarry.sources.catalog import replace_table, sql_over_views, table_listed
from quarry.sources.files import file_inventory, scan_csv_inferred, scan_csv_text, scan_text, write_csv


def _write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_text_keeps_leading_zeros_and_inferred_types(spark, scratch):
    _write(scratch, "m.csv", "fmid,zip,x,name\n1,02139,-71.1,A\n2,n/a,-70.5, B \n3,,1,\n")
    text = scan_csv_text(spark, scratch).collect()
    assert [r.zip for r in text] == ["02139", "n/a", None]
    inferred = scan_csv_inferred(spark, scratch)
    types = dict(inferred.dtypes)
    assert types["fmid"] == "int" and types["zip"] == "string" and types["x"] == "double"


def test_csv_round_trip_keeps_blanks(spark, scratch):
    df = spark.createDataFrame([(" a ", None), ("b", "00123")], "s string, z string")
    out = os.path.join(scratch, "out")
    write_csv(df, out)
    assert sorted(tuple(r) for r in scan_csv_text(spark, out).collect()) == [(" a ", None), ("b", "00123")]


def test_json_load_sets_malformed_lines_aside(spark, scratch):
    # made-up delivery with deliberately broken lines
    src = os.path.join(scratch, "src")
    _write(
        src,
        "part-1.json",
        '{"device_id": 1, "time": "2025-12-24T10:00:00.123456Z", "action": "Open", "arrived_at": "2025-12-24T10:00:01.000000Z"}\n'
        '{"device_id": 1, "time": null, "action": "open", "arrived_at": "2025-12-24T10:00:02.000000Z"}\n'
        "\n"
        "not json at all\n"
        '{"device_id": "x1", "action": "Close", "arrived_at": "2025-12-24T10:00:03.000000Z"}\n'
        '{"device_id": 1, "time": "2025-12-24T10:00:00.123456Z", "action": "Open", "arrived_at": "2025-12-24T10:00:01.000000Z"}\n',
    )
    table = load_action_json(spark, src, "t_actions", "t_rejects")
    rows = table.collect()
    assert len(rows) == 3
    assert sorted(r.action for r in rows) == ["Open", "Open", "open"]
    first = [r for r in rows if r.time is not None][0]
    assert first.time.microsecond == 123456
    rejects = sorted(r.raw for r in spark.table("t_rejects").collect())
    assert len(rejects) == 2 and rejects[0] == "not json at all"
    assert rejects[1].startswith('{"device_id": "x1"')
    assert table.schema == ACTION_SCHEMA


def test_text_lines_and_inventory(spark, scratch):
    _write(scratch, "a.json", "one\n\n  two  \n")
    _write(scratch, "_SUCCESS", "")
    _write(scratch, ".hidden", "x")
    assert [r.value for r in scan_text(spark, scratch).collect()] == ["one", "", "  two  "]
    inv = file_inventory(spark, scratch).collect()
    assert len(inv) == 1 and inv[0].path.endswith("a.json") and inv[0].length == os.path.getsize(os.path.join(scratch, "a.json"))


def test_replace_table_twice_keeps_one_copy(spark):
    df = spark.range(5)
    replace_table(df, "t_twice")
    replace_table(df, "t_twice")
    assert table_listed(spark, "t_twice")
    assert spark.table("t_twice").count() == 5


def test_sql_over_named_frames(spark):
    a = spark.range(10)
    first = sql_over_views(spark, "SELECT id FROM {a} WHERE id % 2 = 0", a=a)
    second = sql_over_views(spark, "SELECT sum(id) AS s FROM {b}", b=first)
    assert second.first().s == 20
    assert first.select(F.max("id")).first()[0] == 8


def test_scratch_space_follows_the_checkpoint_setting(spark):
    from quarry.sources.scratch import fresh_dir, work_root

    root = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == root.rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
