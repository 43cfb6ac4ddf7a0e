"""A stored table that is replaced day by day.

Rows lie in one folder per day.  Replacing some days writes them to a new part
of the table; then one small list entry makes that part the current one for
these days.  Readers open the current part of each day only, so a load that
breaks off changes nothing, and days that a load does not touch are neither
read nor written.

The library deletes no part.  Parts that hold no current day may be removed by
a clean-up job once no query still reads them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ENTRIES = "number long, day date, part string"


class DayTable:
    """The table at ``folder`` with the columns of ``schema`` (DDL, without
    ``day``), and with ``day`` as its last column."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.entries = f"{self.folder}-parts"
        self.schema = StructType.fromDDL(schema).add("part", "string").add("day", "date")
        # the first, empty part makes the table readable before any load
        empty = spark.createDataFrame([], self.schema).drop("part", "day")
        empty.write.mode("ignore").parquet(f"{self.folder}/part=none/day=1970-01-01")
        spark.createDataFrame([], ENTRIES).write.mode("ignore").parquet(self.entries)
        listed = spark.read.schema(ENTRIES).parquet(self.entries)
        newest = listed.groupBy("day").agg(F.max(F.struct("number", "part")).alias("newest")).collect()
        self.parts = {r["day"]: r["newest"]["part"] for r in newest}
        self.number = max((r["newest"]["number"] for r in newest), default=0)

    def _current(self, days: Iterable[dt.date]) -> Column:
        by_part: dict[str, list[dt.date]] = {}
        for day in days:
            if day in self.parts:
                by_part.setdefault(self.parts[day], []).append(day)
        found = F.lit(False)
        for part, held in by_part.items():
            found |= (F.col("part") == part) & F.col("day").isin(held)
        return found

    def read(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """The rows of ``days``, or all.  Other folders are not opened."""
        rows = self.spark.read.schema(self.schema).parquet(self.folder)
        return rows.where(self._current(self.parts if days is None else days)).drop("part")

    def replace(self, rows: DataFrame, days: Iterable[dt.date]) -> None:
        """Make ``rows`` the only ones of ``days``; each row's ``day`` is one of
        them.  Loads of one table must not run at the same time."""
        part = f"p{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy("day").parquet(f"{self.folder}/part={part}")
        self.number += 1
        entries = [(self.number, day, part) for day in days]
        self.spark.createDataFrame(entries, ENTRIES).coalesce(1).write.mode("append").parquet(self.entries)
        self.parts |= {day: part for _, day, part in entries}

    def publish(self, name: str) -> None:
        """Let every session query the table as it is now under ``name``."""
        tests = [f"(part = '{part}' AND day = DATE'{day}')" for day, part in self.parts.items()]
        columns = ", ".join(f for f in self.schema.names if f != "part")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{self.folder}` WHERE {' OR '.join(tests) or 'false'}"
        )
