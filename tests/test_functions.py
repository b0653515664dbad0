"""Casts, keys and classification rules on hand-made values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardstat.functions.casts import date_key, safe_date, safe_decimal, safe_int
from wardstat.functions.keys import composite_key, stamp_text, surrogate_key, version_key
from wardstat.plans.staging import measure_domain, measure_type


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_safe_int_rounds_half_away_and_rejects_grouping(spark):
    got = _one_col(spark, ["4", "4.0", "4.5", "1,234", "abc", " 85", "1e2", "-0.5", None], safe_int)
    assert got == [4, 4, 5, None, None, 85, 100, -1, None]


def test_safe_decimal_rounds_and_overflows(spark):
    got = _one_col(spark, ["85.555", "999.995", "1000", "-1", "N/A"], safe_decimal)
    assert got == [Decimal("85.56"), None, None, Decimal("-1.00"), None]


def test_safe_date_accepts_only_month_day_year(spark):
    got = _one_col(spark, ["01/05/2024", "1/5/2024", "02/30/2024", "2024-01-05", "001/05/2024", " 1/5/2024"], safe_date)
    d = dt.date(2024, 1, 5)
    assert got == [d, d, None, None, None, None]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 2),), (None,)], "d date")
    assert [r[0] for r in df.select(date_key("d")).collect()] == [20230102, None]


def test_composite_key_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([("AL", "Lake", "35000"), ("AL", None, "35000")], "a string, b string, c string")
    got = [r[0] for r in df.select(composite_key(["a", "b", "c"])).collect()]
    import hashlib

    assert got == [hashlib.md5(b"AL|Lake|35000").hexdigest(), None]


def test_surrogate_key_writes_null_as_text(spark):
    df = spark.createDataFrame([("x", None), ("x", "NULL")], "a string, b string")
    got = [r[0] for r in df.select(surrogate_key(["a", "b"])).collect()]
    import hashlib

    assert got[0] == got[1] == hashlib.md5(b"x|NULL").hexdigest()


def test_stamp_text_is_zone_free_and_millisecond_truncated(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2022, 3, 13, 2, 30, 0),), (dt.datetime(2022, 1, 20, 1, 12, 49, 701590),)], "t timestamp_ntz"
        )
        got = [r[0] for r in df.select(stamp_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2022-03-13 02:30:00.000", "2022-01-20 01:12:49.701"]
    df = spark.createDataFrame([("f1", dt.datetime(2024, 1, 28))], "i string, t timestamp_ntz")
    import hashlib

    assert df.select(version_key("i", "t")).first()[0] == hashlib.md5(b"f1|2024-01-28 00:00:00.000").hexdigest()


def test_domain_and_type_rules(spark):
    ids = ["H_COMP_7_SA", "H_COMP_10", "HxCLEAN_HSP_A_P", None, "H_STAR_RATING", "H_COMP_1_LINEAR_SCORE", "H_QUIET_STAR_RATING"]
    df = spark.createDataFrame([(i,) for i in ids], "m string")
    got = [(r[0], r[1]) for r in df.select(measure_domain("m"), measure_type("m")).collect()]
    assert got == [
        ("Other", "PERCENT"),
        ("Nurse Communication", "PERCENT"),
        ("Cleanliness", "PERCENT"),
        ("Other", "PERCENT"),
        ("Overall Star Rating", "STAR_RATING"),
        ("Nurse Communication", "LINEAR_SCORE"),
        ("Quietness", "STAR_RATING"),
    ]
