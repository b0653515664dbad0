"""Properties: results ignore input order and partitioning; casts round-trip numbers."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import normalize
from wardstat.functions.casts import safe_decimal, safe_int
from wardstat.plans import marts, staging
from wardstat.sources.tables import read_landing


def _rows(df):
    return normalize(tuple(r) for r in df.collect())


def test_models_ignore_order_and_partitioning(spark, data_root):
    landing = read_landing(spark, f"{data_root}/odd")
    shuffled = landing.repartition(13, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    for build in (staging.staging_hospitals, staging.staging_survey_responses, marts.hospital_history_scd2):
        assert _rows(build(landing)) == _rows(build(shuffled)), build.__name__


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=20))
def test_integers_round_trip(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "s string")
    assert [r[0] for r in df.select(safe_int("s")).collect()] == values


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=-999, max_value=999, places=3, allow_nan=False), min_size=1, max_size=20))
def test_decimals_round_half_up(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "s string")
    want = [v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]
    want = [w if abs(w) < 1000 else None for w in want]
    assert [r[0] for r in df.select(safe_decimal("s")).collect()] == want
