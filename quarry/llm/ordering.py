"""Rows in order within groups of any size.

Rows are sorted by range, so a large group spans several partitions instead of
filling one task.  Its rows are then numbered from how many rows the earlier
partitions hold of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import saved


def in_order(rows: DataFrame, group: str, *by: Column) -> DataFrame:
    """``rows`` with ``row``, a number that rises with ``group``, then with
    ``by`` (nulls first).  They are stored, so that a row keeps its number."""
    order = [F.col(group), *by]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(placed.withColumn("row", F.monotonically_increasing_id()), "rows-in-order")


def places(ordered: DataFrame, group: str, *columns: str) -> DataFrame:
    """For each row of ``in_order``: ``row``, the group's first row as
    ``first``, its place ``n`` in the group from 0 on, and ``columns``."""
    part = F.shiftright("row", 33)  # the partition that numbered it
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(group, part.alias("part")).agg(F.min("row").alias("start"), F.count("*").alias("many"))
    parts = parts.select(
        F.col(group).alias("_group"),
        "part",
        F.min("start").over(whole).alias("first"),
        (F.coalesce(F.sum("many").over(earlier), F.lit(0)) - F.col("start")).alias("shift"),
    )
    rows = ordered.select(group, "row", part.alias("_part"), *columns)
    joined = rows.join(parts, (F.col("_part") == F.col("part")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.select("row", "first", (F.col("row") + F.col("shift")).alias("n"), *columns)
