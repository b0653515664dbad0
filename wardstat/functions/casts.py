"""Text-to-type casts that turn malformed input into NULL instead of failing the job.

All of them are built-in Catalyst expressions, so they run inside whole-stage codegen
and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_int(c: Column | str) -> Column:
    """Plain or exponent decimal text to bigint, rounded half away from zero; NULL otherwise.

    Going through decimal(38,0) makes '4.0', '4.5' and '1e2' give 4, 5 and 100, where a
    direct integer cast would reject them. Surrounding white space is ignored.
    """
    return F.trim(_col(c)).try_cast("decimal(38,0)").try_cast("bigint")


def safe_decimal(c: Column | str, precision: int = 5, scale: int = 2) -> Column:
    """Decimal text rounded half up to `scale` places; NULL on bad text or overflow."""
    return F.trim(_col(c)).try_cast(f"decimal({precision},{scale})")


def safe_date(c: Column | str, pattern: str = "M/d/yyyy", guard: str = MDY_PATTERN) -> Column:
    """Text in exactly `guard` shape and a valid calendar date, parsed with `pattern`; else NULL."""
    c = _col(c)
    return F.when(c.rlike(guard), F.try_to_date(c, pattern))


def date_key(c: Column | str) -> Column:
    """Date as the integer YYYYMMDD (NULL stays NULL); computed from date parts, not formatting."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """Start of the whole hour holding a timestamp_ntz, computed without any time zone.

    `date_trunc` returns a zoned timestamp and would move instants that fall into a
    daylight-saving gap of the session zone.
    """
    s = _col(ts).cast("string")
    return F.concat(F.substring(s, 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
