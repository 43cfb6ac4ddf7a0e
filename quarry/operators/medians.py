"""Exact medians of many columns in a few passes, without sorting them.

Each pass counts a column's values in some thousands of buckets, in order of
size, and goes on inside the one that holds the middle.  The first buckets are
powers of two, the later ones equal parts of a bucket's range; at some 4096
parts a pass, the 53 bits of a DOUBLE are told apart after at most six.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.scratch import saved

PARTS = 4096


def _magnitude(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises: its power of two."""
    power = F.floor(F.least(F.log2(F.abs(value)), F.lit(2000.0))) + 2000
    return F.when(value == 0, F.lit(0)).when(value > 0, power).otherwise(-power).cast("long")


def _part(value: Column, low: float, high: float) -> Column:
    """Which equal part of [low, high] a value lies in; NULL outside of it."""
    return F.when(value.between(low, high), F.floor((value - low) / (high - low) * PARTS)).cast("long")


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``count`` of its values, and their
    ``median``, the mean of the two middle values if the count is even.  NULL
    and NaN are no values; without any, the median is NULL."""
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    values = saved(df.select([number(c).alias(c) for c in columns]), "measures")
    counts, medians = dict.fromkeys(columns, 0), dict.fromkeys(columns)
    parts = {c: _magnitude(F.col(c)) for c in columns}
    middle: dict[str, tuple[int, int]] = {}  # ranks of the middle values in the range looked at
    while parts:
        rows = [F.struct(F.lit(c).alias("name"), F.col(c).alias("value"), part.alias("part")) for c, part in parts.items()]
        found = values.select(F.inline(F.array(*rows))).where("value is not null and part is not null")
        # a few thousand rows a column, whatever the number of values
        buckets = found.groupBy("name", "part").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        by_column: dict[str, list] = {c: [] for c in parts}
        for row in buckets.collect():
            by_column[row["name"]].append(row)
        parts = {}
        for c, listed in by_column.items():
            if c not in middle:
                counts[c] = sum(b["n"] for b in listed)
                middle[c] = ((counts[c] - 1) // 2, counts[c] // 2)
            first, second = middle[c]
            before, lower = 0, None
            for b in sorted(listed, key=lambda b: b["part"]):
                after = before + b["n"]
                if before <= first < after:
                    if second < after and b["low"] < b["high"]:
                        middle[c] = (first - before, second - before)
                        parts[c] = _part(F.col(c), b["low"], b["high"])
                        break
                    lower = b["high"]  # the last of its bucket, or equal to all of it
                if before <= second < after:
                    medians[c] = lower if lower == b["low"] else lower / 2 + b["low"] / 2
                    break
                before = after
    result = [(c, counts[c], medians[c]) for c in columns]
    return df.sparkSession.createDataFrame(result, "column_name string, count long, median double")
