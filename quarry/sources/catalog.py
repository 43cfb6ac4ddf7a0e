"""Named tables in the session catalog and SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.scratch import fresh_dir


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the Parquet table ``name``, replacing any table of
    that name, and return the stored table read back by name.

    The rows are written first to a fresh folder under the shared work
    root; only then is the old table dropped and the name pointed at the new
    folder, so readers never see a half-written table, and running a job
    twice leaves one table with one copy of the rows.
    """
    spark = df.sparkSession
    location = fresh_dir(spark, f"table-{name.replace('.', '-')}")
    df.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored table by plain or database-qualified name."""
    return spark.table(name)


def table_listed(spark: SparkSession, name: str) -> bool:
    """Whether the catalog lists ``name`` (optionally ``db.name``)."""
    return spark.catalog.tableExists(name)


def sql_over_views(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL with each keyword DataFrame visible under its name.

    The frames are passed as named parameters of the statement, so no
    session-wide view is created or left behind; a result can be handed to
    the next call the same way.
    """
    return spark.sql(text, **tables)
