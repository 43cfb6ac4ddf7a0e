"""Operators on small hand-built tables that include NULLs, repeats,
ties and other awkward rows."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import device_kind, full_name, keyed_uniform, time_label, utc_day
from quarry.operators.events import open_spans, running_total, timeline, tumbling_counts, window_totals
from quarry.operators.hierarchy import chains_to_top, manager_pairs, reporting_lines, subtree_sums
from quarry.operators.relational import (
    child_counts,
    exact_distinct_count,
    group_having,
    keyed_sample,
    keyed_split,
    latest_per_key,
    left_join_split,
    sample_rows,
    split_rows,
    like_any,
    ordered_concat,
    sketch_distinct_count,
    sorted_list,
    top_k,
)
from quarry.operators.stats import chi_square_independence, describe_columns, pairwise_correlation, parse_report


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Bo", None), (None, "X")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ann Lee", None, None]


def test_device_kind_drops_only_the_last_part(spark):
    df = spark.createDataFrame([("SENSOR-PAD-123",), ("device-mac-9",), ("plain",)], "n string")
    assert [r[0] for r in df.select(device_kind("n")).collect()] == ["sensor-pad", "device-mac", "plain"]


def test_calendar_is_utc_whatever_the_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2025-12-31 23:30:00+00:00' AS t")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(utc_day("t").alias("d"), time_label("t").alias("l")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert str(row["d"]) == "2025-12-31" and row["l"] == "Dec-31 23:30"


def test_like_any_ignores_case_and_never_matches_null(spark):
    df = spark.createDataFrame([("Blue Sky",), ("BLAND",), ("x the y",), ("sky ",), (None,)], "n string")
    got = [r[0] for r in df.where(like_any("n", ["bl%", "%y", "% the %"])).collect()]
    assert got == ["Blue Sky", "BLAND", "x the y"]


def test_group_having_uses_strict_thresholds(spark):
    rows = [(1, 10.0)] * 6 + [(2, 50.0)] * 5 + [(3, 6.0)] * 6 + [(4, None)] * 9
    df = spark.createDataFrame(rows, "k long, v double")
    got = group_having(df, ["k"], "v", where=F.col("v") > 1, min_sum=40, min_count=5).collect()
    assert [r.k for r in got] == [1]


def test_child_counts_keeps_namesakes_apart_and_drops_childless(spark):
    parents = spark.createDataFrame([(1, "Live"), (2, "Live"), (3, "Empty")], "id long, title string")
    kids = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    got = sorted(tuple(r) for r in child_counts(parents, kids, "id", "title", "n").collect())
    assert got == [(1, "Live", 2), (2, "Live", 1)]


def test_top_k_orders_nulls_last_and_breaks_ties(spark):
    df = spark.createDataFrame([(3, None), (1, 5.0), (2, 5.0), (4, 9.0)], "id long, v double")
    got = [r.id for r in top_k(df, 3, F.col("v").desc_nulls_last(), F.col("id")).collect()]
    assert got == [4, 1, 2]


def test_keyed_sample_is_stable_and_keeps_copies_together(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("k"))
    df = df.unionAll(df.where(F.col("k") < 500))
    a = keyed_sample(df, "k", 0.3, seed=7)
    b = keyed_sample(df.repartition(13), "k", 0.3, seed=7)
    ka = sorted(r.k for r in a.collect())
    assert ka == sorted(r.k for r in b.collect())
    kept = {k for k in ka}
    n = 20000
    assert abs(len(kept) - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7)
    copies = [k for k in ka if k < 500]
    assert len(copies) == 2 * len({k for k in copies})


def test_keyed_split_is_disjoint_and_complete(spark):
    df = keyed_split(spark.range(0, 5000).select(F.col("id").alias("k")), "k", 0.7, seed=3)
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == 5000
    assert abs(counts["train"] - 3500) < 4 * math.sqrt(5000 * 0.21)


def test_keyed_uniform_is_in_unit_interval(spark):
    r = spark.range(0, 2000).select(keyed_uniform("id", 1).alias("u")).agg(F.min("u"), F.max("u")).first()
    assert 0 <= r[0] and r[1] < 1


def test_lists_and_ordered_text(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, " b "), (2, 9, "z"), (1, 3, "c")], "k long, o long, v string")
    lists = {r.k: r.vals for r in sorted_list(df, ["k"], "o", "vals").collect()}
    assert lists == {1: [1, 2, 3, 3], 2: [9]}
    text = {r.k: r.t for r in ordered_concat(df.dropDuplicates(), ["k"], "v", "o", " / ", "t").collect()}
    assert text == {1: "a /  b  / c", 2: "z"}


def test_latest_per_key_takes_the_greatest_order(spark):
    df = spark.createDataFrame(
        [(1, 10, "old"), (1, 20, "new"), (1, 20, "new"), (2, 5, None), (3, 7, "x")], "k long, ts long, v string"
    )
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "ts", ["k", "ts", "v"]).collect())
    assert got == [(1, "new", 20), (2, None, 5), (3, "x", 7)]


def test_sketch_counts_are_exact_for_small_groups_and_close_for_large(spark):
    small = spark.createDataFrame([(g, i % 37) for g in ("a", "b") for i in range(300)], "g string, d long")
    big = spark.range(0, 200000).select(F.lit("c").alias("g"), (F.col("id") % 150000).alias("d"))
    df = small.unionAll(big)
    exact = {r.g: r.n for r in exact_distinct_count(df, ["g"], "d", "n").collect()}
    approx = {r.g: r.n for r in sketch_distinct_count(df, ["g"], "d", "n").collect()}
    assert approx["a"] == exact["a"] == 37 and approx["b"] == 37
    assert abs(approx["c"] - exact["c"]) <= 0.05 * exact["c"]


def _staff(spark):
    rows = [
        (1, "Root", "One", None),
        (2, "Mid", "Two", 1),
        (3, "Low", None, 2),
        (4, "Lost", "Four", 99),
        (5, "Under", "Lost", 4),
        (6, "Cy", "A", 7),
        (7, "Cy", "B", 6),
    ]
    return spark.createDataFrame(rows, "id long, first string, last string, boss long")


def test_manager_pairs_and_reporting_lines(spark):
    s = _staff(spark)
    pairs = {r.id: r.manager for r in manager_pairs(s, "id", "boss", "first", "last").collect()}
    assert pairs == {2: "Root One", 3: "Mid Two", 5: "Lost Four", 6: "Cy B", 7: "Cy A"}
    lines = {r.id: r.manager for r in reporting_lines(s, "id", "boss", "first", "last", 1, " is the root").collect()}
    assert lines[1] == "Root One is the root" and lines[3] == "Mid Two" and lines[4] is None


def test_chains_to_top_handles_dangling_managers_and_cycles(spark):
    got = {r.id: (r.depth, r.top_id, r.reaches_root) for r in chains_to_top(_staff(spark), "id", "boss").collect()}
    assert got[1] == (0, 1, True)
    assert got[3] == (2, 1, True)
    assert got[4] == (0, 4, False)
    assert got[5] == (1, 4, False)
    # 6 and 7 report to each other: each walk returns to its start
    assert got[6] == (2, 6, False) and got[7] == (2, 7, False)


def test_chains_to_top_on_a_long_chain(spark):
    n = 300
    rows = [(i, i - 1 if i > 0 else None) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, boss long")
    got = {r.id: (r.depth, r.top_id) for r in chains_to_top(df, "id", "boss").collect()}
    assert all(got[i] == (i, 0) for i in range(n))


def test_tumbling_counts_are_half_open_and_skip_null_time(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (TIMESTAMP'2025-01-01 10:00:00+00:00', 'Open'),"
        " (TIMESTAMP'2025-01-01 10:59:59.999999+00:00', 'Open'),"
        " (TIMESTAMP'2025-01-01 11:00:00+00:00', 'Open'),"
        " (CAST(NULL AS TIMESTAMP), 'Open'), (TIMESTAMP'2025-01-01 10:30:00+00:00', NULL) AS t(time, action)"
    )
    counts = tumbling_counts(df, "time", ["action"])
    got = sorted((r.action or "", r.window_start.hour, r["count"]) for r in counts.collect())
    assert got == [("", 10, 1), ("Open", 10, 2), ("Open", 11, 1)]
    totals = {r.action: r.total_count for r in window_totals(counts, ["action"]).collect()}
    assert totals == {"Open": 3, None: 1}
    tl = timeline(counts, ["action"]).collect()
    assert [r.time_label for r in tl] == ["Jan-01 11:00", "Jan-01 11:00", "Jan-01 12:00"]
    assert tl[0].action is None


def test_running_total(spark):
    df = spark.createDataFrame([(3, -1), (1, 2), (2, 5)], "t long, v long")
    assert [r.r for r in running_total(df, "t", "v", "r").orderBy("t").collect()] == [2, 7, 6]


def test_describe_and_parse_report(spark):
    df = spark.createDataFrame([("1", 1.0), ("2", None), ("*", 3.0), (None, 5.0), (" 7.90", None)], "a string, b double")
    rep = {r.column_name: (r.rows, r.nulls, r.unreadable) for r in parse_report(df, ["a"]).collect()}
    assert rep == {"a": (5, 1, 1)}
    desc = {r.column_name: r for r in describe_columns(df, ["b"]).collect()}["b"]
    assert desc["count"] == 3 and desc["mean"] == 3.0 and desc["stddev"] == 2.0
    assert desc["min"] == 1.0 and desc["max"] == 5.0
    one = describe_columns(df.where(F.col("b") == 1.0), ["b"]).first()
    assert one["count"] == 1 and one["stddev"] is None


def test_pairwise_correlation_nulls_and_constants(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (None, 1.0, 5.0)], "x double, y double, c double"
    )
    got = {(r.col_a, r.col_b): (r.n, r.corr) for r in pairwise_correlation(df, ["x", "y", "c"]).collect()}
    import numpy as np

    assert got[("x", "y")][0] == 3
    assert got[("x", "y")][1] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1])
    assert got[("x", "c")][1] is None and got[("y", "c")][1] is None


def test_chi_square_matches_a_direct_computation(spark):
    cells = {("a", "red"): 30, ("a", "green"): 10, ("b", "red"): 15, ("b", "green"): 25, ("c", "red"): 5, ("c", "green"): 15}
    rows = [(k, c) for (k, c), n in cells.items() for _ in range(n)] + [("a", None)]
    df = spark.createDataFrame(rows, "kind string, lcd string")
    got = chi_square_independence(df, "kind", "lcd").first()
    total = sum(cells.values())
    row_t = {k: sum(n for (kk, _), n in cells.items() if kk == k) for k in "abc"}
    col_t = {c: sum(n for (_, cc), n in cells.items() if cc == c) for c in ("red", "green")}
    stat = sum((n - row_t[k] * col_t[c] / total) ** 2 / (row_t[k] * col_t[c] / total) for (k, c), n in cells.items())
    assert got.statistic == pytest.approx(stat)
    assert got.degrees_of_freedom == 2
    assert got.p_value == pytest.approx(math.exp(-stat / 2))


def test_left_join_split_equals_left_outer_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n"), (3, "c"), (3, "c")], "k long, l string")
    right = spark.createDataFrame([(1, 10), (1, 11), (3, 30), (4, 40), (None, 0)], "k long, r long")
    expected = sorted((tuple(r) for r in left.join(right, "k", "left").collect()), key=repr)
    got = sorted((tuple(r) for r in left_join_split(left, right, "k").select("k", "l", "r").collect()), key=repr)
    assert got == expected


def test_chains_to_top_stops_at_the_first_repeated_row(spark):
    # 10 -> 11 -> 12 -> 13 -> 11 (a cycle of three entered after one step);
    # 20 -> 10; 30 reports to itself; 1 is a root
    rows = [(10, 11), (11, 12), (12, 13), (13, 11), (20, 10), (30, 30), (1, None), (2, 1)]
    df = spark.createDataFrame(rows, "id long, boss long")
    got = {r.id: (r.depth, r.top_id, r.reaches_root) for r in chains_to_top(df, "id", "boss").collect()}
    assert got[11] == (3, 11, False) and got[12] == (3, 12, False) and got[13] == (3, 13, False)
    assert got[10] == (4, 11, False)
    assert got[20] == (5, 11, False)
    assert got[30] == (1, 30, False)
    assert got[1] == (0, 1, True) and got[2] == (1, 1, True)


def test_blocked_running_total_equals_the_single_window(spark):
    import random

    rng = random.Random(3)
    rows = [(t, rng.randint(-5, 9)) for t in rng.sample(range(0, 5000), 700)]
    df = spark.createDataFrame(rows, "t long, v long")
    single = {r.t: r.r for r in running_total(df, "t", "v", "r").collect()}
    blocked = {r.t: r.r for r in running_total(df, "t", "v", "r", block=F.floor(F.col("t") / 97)).collect()}
    assert blocked == single


def test_word_counts_count_repeats_and_tracks(spark, scratch):
    from quarry.plans.music import track_title_word_counts

    rows = [(1, "Song Light Heart Song  "), (2, "  song"), (3, "LIGHT light"), (4, "heart-beat, Song")]
    spark.createDataFrame(rows, "track_id long, name string").write.parquet(f"{scratch}/tracks.parquet")
    got = {r.word: (r.occurrences, r.tracks) for r in track_title_word_counts(spark, scratch).collect()}
    assert got == {
        "song": (4, 3),
        "light": (3, 2),
        "heart": (1, 1),
        "heart-beat,": (1, 1),
    }


def test_chi_square_with_a_single_category(spark):
    df = spark.createDataFrame([("a", "red"), ("a", "green"), ("a", "red")], "kind string, lcd string")
    got = chi_square_independence(df, "kind", "lcd").first()
    assert (got.statistic, got.degrees_of_freedom, got.p_value) == (0.0, 0, 1.0)


def test_unkeyed_sampling_and_splits(spark):
    df = spark.range(0, 20000)
    sample = sample_rows(df, 0.3, seed=5)
    n = sample.count()
    assert abs(n - 6000) <= 4 * math.sqrt(20000 * 0.21)
    assert sample.subtract(df).count() == 0
    parts = split_rows(df, [0.7, 0.3], seed=5)
    a, b = (set(r.id for r in p.collect()) for p in parts)
    assert a.isdisjoint(b) and len(a) + len(b) == 20000
    keyed = sample_rows(df.withColumnRenamed("id", "k"), 0.3, seed=7, key="k")
    assert keyed.count() == keyed_sample(df.withColumnRenamed("id", "k"), "k", 0.3, 7).count()

def test_subtree_sums_on_a_long_chain_cycles_and_a_wide_tree(spark):
    rng = random.Random(4)
    parents = {i: i - 1 for i in range(1, 70)} | {0: None}  # a chain
    parents |= {100: 102, 101: 100, 102: 101, 103: 101, 104: 103}  # a cycle of three with a tail
    parents |= {200: 200, 201: 200, 300: 999}  # a row above itself, an unknown parent
    parents |= {i: rng.choice([400, *range(400, i)]) if i > 400 else None for i in range(400, 500)}
    value = {i: rng.randint(0, 9) for i in parents}
    below = {i: set() for i in parents}
    for i in parents:
        at = i
        while at in parents and i not in below[at]:
            below[at].add(i)
            at = parents[at]
    rows = [(i, p, value[i], Decimal(value[i]) / 4) for i, p in parents.items()]
    df = spark.createDataFrame(rows, "id long, above long, n long, money decimal(20,2)")
    got = {r.id: (r.n, r.money) for r in subtree_sums(df, "id", "above", ["n", "money"]).collect()}
    assert got == {i: (s := sum(value[j] for j in below[i]), Decimal(s) / 4) for i in parents}


def test_open_spans_follow_the_events_of_each_door_across_blocks(spark):
    # door, minute, opens
    events = [
        (1, 5, True), (1, 6, True), (1, 9, False), (1, 9, False),  # repeats change nothing
        (1, 25, False), (1, 27, True), (1, 55, False),  # open over several blocks
        (1, 60, False), (1, 60, True), (1, 61, True),  # at one instant opens come first
        (2, 1, False), (2, 31, True),  # closed first, never closed again
        (3, 4, None), (3, None, True), (None, 12, True), (None, 33, False),
    ]
    df = spark.createDataFrame(events, "door int, minute int, opens boolean").withColumn("at", F.timestamp_seconds(F.col("minute") * 60))
    spans = open_spans(df, "door", "at", F.col("opens"), F.floor(F.col("minute") / 10))
    minute = lambda c: (F.unix_seconds(c) / 60).cast("int")
    got = [tuple(r) for r in spans.select("door", minute("opened_at"), minute("closed_at")).collect()]
    assert sorted(got, key=str) == sorted([(1, 5, 9), (1, 27, 55), (1, 60, 60), (1, 61, None), (2, 31, None), (None, 12, 33)], key=str)
