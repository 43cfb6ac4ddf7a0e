"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
generated code; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def strip_blanks(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def device_kind(device_name: ColumnOrName) -> Column:
    """Device kind: the lower-cased name without its last '-' and suffix.

    'SENSOR-PAD-123' gives 'sensor-pad'; a name without '-' is kept whole.
    """
    return F.regexp_replace(F.lower(_col(device_name)), r"-[^-]*$", "")


def utc_wall_clock(ts: ColumnOrName) -> Column:
    """The UTC wall-clock reading of a timestamp, as TIMESTAMP_NTZ.

    Calendar functions applied to the result (dates, months, text formats)
    are UTC whatever the session time zone is.
    """
    # counted from the epoch: local wall-clock time repeats an hour each autumn
    micros = F.make_dt_interval(secs=(F.unix_micros(_col(ts)) / F.lit(1_000_000).cast("decimal(20,0)")).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + micros


def utc_day(ts: ColumnOrName) -> Column:
    """UTC calendar day of a timestamp, as DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: ColumnOrName) -> Column:
    """First day of the UTC calendar month of a timestamp, as DATE."""
    return F.trunc(utc_day(ts), "month")


def time_label(ts: ColumnOrName, pattern: str = "MMM-dd HH:mm") -> Column:
    """A timestamp written as UTC text, by default like 'Jan-01 00:00'."""
    return F.date_format(utc_wall_clock(ts), pattern)


def read_decimal(text: ColumnOrName, precision: int = 38, scale: int = 18) -> Column:
    """Text read as a decimal number, NULL when it is not one ('*', 'n/a', '')."""
    return _col(text).try_cast(f"decimal({precision},{scale})")


def truncate_to_int(number: Column) -> Column:
    """A number truncated toward zero to INT, NULL on overflow."""
    return number.try_cast("int")


def keyed_uniform(key: ColumnOrName, seed: int | str = 0) -> Column:
    """A repeatable draw in [0, 1) that depends only on ``key`` and ``seed``.

    The first eight hex digits of md5('<seed>:<key>') read as an unsigned
    32-bit number and divided by 2**32.  The value does not change with
    partitioning, ordering or re-execution, so a sample or split built on it
    is stable across runs and executor loss.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))
