"""File formats the jobs ingest and emit: headed CSV, JSON lines, raw text.

CSV and JSON are ingestion formats only; everything a job keeps is stored as
Parquet.  Declared schemas are preferred everywhere a schema is known,
because inference costs an extra pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt_record"

# Text layout of timestamps written to JSON and CSV files (any ISO 8601 time
# and epoch seconds are read):
# ISO 8601 with microseconds and the UTC offset, so no precision is lost.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def scan_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with every column read as text, so leading zeros survive."""
    return spark.read.option("header", True).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with column types inferred from the values.

    Whole numbers become INT (or BIGINT when wider), other numbers DOUBLE and
    everything else STRING: dates, times and truth values stay text.
    """
    inferred = spark.read.option("header", True).option("inferSchema", True).csv(path).schema
    kinds = {"int": IntegerType(), "bigint": LongType(), "double": DoubleType()}

    def kind(field: StructField) -> DataType:
        name = field.dataType.simpleString()
        return DoubleType() if name.startswith("decimal") else kinds.get(name, StringType())

    schema = StructType([StructField(f.name, kind(f)) for f in inferred])
    return spark.read.option("header", True).schema(schema).csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines read with a declared schema; no inference pass."""
    return spark.read.schema(schema).json(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from every line's fields."""
    return spark.read.option("prefersDecimal", False).json(path)


def parse_json_lines(lines: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Text lines (``value``) under a declared schema, split into parsed and
    malformed; works on batches and on streams.

    Returns ``(parsed, malformed)``: ``parsed`` has the declared columns for
    every well-formed line; ``malformed`` has one ``raw`` text column for
    each line that is not exactly one JSON object or whose fields do not read
    as their declared types.  Blank lines are skipped, as the JSON reader
    does.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    lines = lines.where(F.trim(F.col("value")) != "")
    # the parser stops after one object; as an array, the line shows its rest
    objects = F.coalesce(F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))), F.lit(0))
    rows = lines.select("value", objects.alias("objects"), F.from_json("value", with_corrupt, options).alias("r"))
    bad = (F.col("objects") != 1) | F.col("r").isNull() | F.col(f"r.{CORRUPT_COLUMN}").isNotNull()
    parsed = rows.where(~bad).select(*[F.col(f"r.{c}").alias(c) for c in schema.fieldNames()])
    malformed = rows.where(bad).select(F.col("value").alias("raw"))
    return parsed, malformed


def scan_json_permissive(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """JSON files as ``(parsed, malformed)``; see ``parse_json_lines``."""
    return parse_json_lines(scan_text(spark, path), schema)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files, one ``value`` row per line, empty lines kept."""
    return spark.read.option("recursiveFileLookup", True).text(path)


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """One row per regular file under ``path``: URI, size and modification time.

    Uses the binary-file source with the content column pruned away, so no
    file is opened; the listing itself is distributed for large folders.
    Hidden files (names starting with '.' or '_') are skipped by Spark.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(
            F.col("path"),
            F.col("length"),
            F.col("modificationTime").alias("modified"),
        )
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON lines, timestamps as ISO 8601 text with microseconds."""
    (
        df.write.mode("errorifexists")
        .option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
        .option("ignoreNullFields", True)
        .json(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV; NULL becomes an empty field and blanks around
    values are kept (Spark's CSV writer trims them by default)."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
