"""Gapless numbers within groups, with no group in one task.

Rows are numbered within (input partition, group) first; how many rows the
earlier partitions have of a group is then added.  A group of any size is
thus numbered in parts no larger than an input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import saved


def numbered_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2, ... within each value of ``group``
    (nulls are a group of their own).  ``rows`` are written to shared storage
    once, so that every later step sees the same partitions."""
    placed = saved(
        rows.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "numbered"
    )
    here = Window.partitionBy("_part", group).orderBy("_row")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_part", group).count()
    offsets = counts.select(
        F.col("_part").alias("_p"), F.col(group).alias("_g"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")
    )
    local = placed.withColumn("_at", F.row_number().over(here) - 1)
    joined = local.join(offsets, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")))
    return joined.withColumn(name, F.col("_at") + F.col("_before")).drop("_part", "_row", "_at", "_p", "_g", "_before")
