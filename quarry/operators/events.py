"""Event-time operators: tumbling-window counts, timelines, totals and
running balances.  The same window expressions serve batch DataFrames and
streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import time_label


def window_columns(window: str = "window") -> list[Column]:
    """Flatten a ``window`` struct into window_start and window_end."""
    return [
        F.col(f"{window}.start").alias("window_start"),
        F.col(f"{window}.end").alias("window_end"),
    ]


def tumbling_counts(
    df: DataFrame, time: str, keys: Sequence[str], size: str = "1 hour"
) -> DataFrame:
    """Rows per key and half-open tumbling window [start, start + size).

    Windows are aligned to the epoch, so hourly windows are whole UTC hours.
    Rows with a NULL time are not counted; empty windows give no row.
    """
    return (
        df.where(F.col(time).isNotNull())
        .groupBy(*keys, F.window(time, size).alias("window"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(*keys, *window_columns(), "count")
    )


def window_totals(counts: DataFrame, keys: Sequence[str], name: str = "total_count") -> DataFrame:
    """Sum windowed counts into per-key totals."""
    return counts.groupBy(*keys).agg(F.sum("count").cast("bigint").alias(name))


def timeline(counts: DataFrame, keys: Sequence[str], pattern: str = "MMM-dd HH:mm") -> DataFrame:
    """Windowed counts labelled by their window end as UTC text.

    Ordered by the real window end (then the keys, NULL first), so labels of
    different months or years never interleave by text order.
    """
    return counts.select(
        *keys,
        time_label("window_end", pattern).alias("time_label"),
        "window_end",
        "count",
    ).orderBy("window_end", *[F.col(k).asc_nulls_first() for k in keys])


def running_total(
    df: DataFrame, order: str, value: str, name: str, block: Column | None = None
) -> DataFrame:
    """Cumulative sum of ``value`` in ``order``.

    Without ``block`` the ordered frame runs in a single task, which suits
    small aggregated tables.  With ``block`` (a coarser key that orders the
    same way as ``order``, such as the day of an hourly window) the sum is
    computed in two levels: running sums within each block in parallel,
    plus the total of all earlier blocks, so only one row per block is
    ordered globally.
    """
    if block is None:
        frame = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(name, F.sum(value).over(frame))
    blocked = df.withColumn("_block", block)
    within = Window.partitionBy("_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    blocked = blocked.withColumn("_within", F.sum(value).over(within))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocked.groupBy("_block")
        .agg(F.sum(value).alias("_block_total"))
        .withColumn("_offset", F.coalesce(F.sum("_block_total").over(earlier), F.lit(0)))
        .select("_block", "_offset")
    )
    return (
        blocked.join(offsets, "_block")
        .withColumn(name, F.col("_within") + F.col("_offset"))
        .drop("_block", "_within", "_offset")
    )


def open_spans(events: DataFrame, key: str, time: str, opens: Column, block: Column) -> DataFrame:
    """The spans during which each ``key`` was open, from events that open it
    (``opens`` is true) or close it (false).

    Events follow each other by ``time``, at one instant opens first.  A span
    runs from the first open after a close to the next close; other events
    change nothing, and a span that no close ends has a NULL end.  Events
    without a time or with a NULL ``opens`` are left out.

    Each ``block`` (a coarser time, such as the day) of a key is worked on by
    itself, so a key with very many events is spread over tasks.  What a block
    must know of the others is the last event before it and the first close
    after it, which come from one small row per block.

    Output columns: key, opened_at, closed_at.
    """
    e = events.select(key, F.col(time).alias("at"), opens.alias("opens"), block.alias("block"))
    e = e.where(F.col("at").isNotNull() & F.col("opens").isNotNull())
    close = F.when(~F.col("opens"), F.col("at"))
    blocks = e.groupBy(key, "block").agg(
        F.max_by("opens", F.struct("at", ~F.col("opens"))).alias("last"), F.min(close).alias("first_close")
    )
    # what follows is read in reverse order, as frames up to the end are slow
    by_block = Window.partitionBy(key).orderBy("block")
    later_blocks = Window.partitionBy(key).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col(key).alias("_key"),
        F.col("block").alias("_block"),
        F.lag("last", 1, False).over(by_block).alias("open_before"),
        F.min("first_close").over(later_blocks).alias("close_after"),
    )
    inside = Window.partitionBy(key, "block").orderBy("at", F.desc("opens"))
    later = Window.partitionBy(key, "block").orderBy(F.desc("at"), "opens").rowsBetween(Window.unboundedPreceding, -1)
    e = e.select(
        key,
        "block",
        "at",
        "opens",
        F.lag("opens").over(inside).alias("before"),
        F.min(close).over(later).alias("closed"),
    ).where("opens and not coalesce(before, false)")
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("block") == F.col("_block"))
    return e.join(blocks, same).where(~F.coalesce("before", "open_before")).select(
        key, F.col("at").alias("opened_at"), F.coalesce("closed", "close_after").alias("closed_at")
    )
