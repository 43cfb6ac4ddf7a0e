"""Stream-stream joins of an impression-like and a click-like stream.

* unbounded: equal keys, no time condition; both sides are kept in state
  for ever, so state grows with the input.
* within a range: equal keys and the right event from 0 to ``within`` after
  the left one.  Watermarks on both sides let Spark evict state that can no
  longer match, and release unmatched outer rows once the watermark passes.
* same window: equal keys and equal tumbling event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.events import window_columns


def join_unbounded(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every pair of rows with equal ``key``; no watermark, unbounded state."""
    return left.join(right, key, "inner")


def join_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    within: str = "1 minute",
    left_delay: str = "10 seconds",
    right_delay: str = "20 seconds",
    how: str = "inner",
) -> DataFrame:
    """Pairs with equal ``key`` and left_time <= right_time <= left_time +
    ``within`` (both ends inclusive), under watermarks of ``left_delay`` and
    ``right_delay``.  ``how`` may be inner, leftOuter or rightOuter; outer
    rows are emitted once the watermark shows no match can come.

    Output columns: key, left_time, right_time.
    """
    rk = f"_{key}_r"
    lhs = left.select(key, left_time).withWatermark(left_time, left_delay)
    rhs = right.select(F.col(key).alias(rk), right_time).withWatermark(right_time, right_delay)
    cond = (
        (F.col(key) == F.col(rk))
        & (F.col(right_time) >= F.col(left_time))
        & (F.col(right_time) <= F.col(left_time) + F.expr(f"INTERVAL {within}"))
    )
    joined = lhs.join(rhs, cond, how)
    out_key = F.coalesce(F.col(key), F.col(rk)) if how.lower().startswith("right") else F.col(key)
    return joined.select(out_key.alias(key), left_time, right_time)


def join_same_window(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    size: str = "1 hour",
) -> DataFrame:
    """Pairs with equal ``key`` whose event times fall in the same tumbling
    window.  Each side carries only its window, not the raw time, so the
    window is the one event-time column of each side.

    Output columns: key, window_start, window_end.
    """
    rk = f"_{key}_r"
    lhs = left.select(key, F.window(left_time, size).alias("lw"))
    rhs = right.select(F.col(key).alias(rk), F.window(right_time, size).alias("rw"))
    joined = lhs.join(rhs, (F.col(key) == F.col(rk)) & (F.col("lw") == F.col("rw")), "inner")
    return joined.select(key, *window_columns("lw"))
