"""Column functions on hand-built values, including awkward ones."""

from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions.columns import keyed_uniform, read_decimal, strip_blanks, truncate_to_int, utc_month


def test_read_decimal_and_truncate(spark):
    df = spark.createDataFrame([("7.90",), (" -120 ",), ("*",), ("",), (None,), ("n/a",), ("02139",)], "t string")
    got = [tuple(r) for r in df.select(read_decimal("t").alias("d"), truncate_to_int(read_decimal("t")).alias("i")).collect()]
    assert got == [
        (Decimal("7.900000"), 7),
        (Decimal("-120.000000"), -120),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (Decimal("2139.000000"), 2139),
    ]
    neg = spark.createDataFrame([("-7.90",)], "t string").select(truncate_to_int(read_decimal("t"))).first()[0]
    assert neg == -7


def test_strip_blanks_and_utc_month(spark):
    df = spark.sql("SELECT '  Poland \\t' AS cn, TIMESTAMP'2026-01-01 00:30:00+00:00' AS t")
    row = df.select(strip_blanks("cn").alias("c"), utc_month("t").alias("m")).first()
    assert row.c == "Poland" and str(row.m) == "2026-01-01"


def test_keyed_uniform_depends_only_on_key_and_seed(spark):
    df = spark.range(0, 50).select(F.col("id").alias("k"))
    a = [r.u for r in df.select(keyed_uniform("k", 3).alias("u")).orderBy("k").collect()]
    b = [r.u for r in df.repartition(7).select("k", keyed_uniform("k", 3).alias("u")).orderBy("k").collect()]
    c = [r.u for r in df.select(keyed_uniform("k", 4).alias("u")).orderBy("k").collect()]
    assert a == b and a != c
