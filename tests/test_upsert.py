"""Bucketed tables: their size decides the buckets, and merges keep to them."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from builders import T1, T2, landing, row
from wardstat.operators.latest import newest_only
from wardstat.plans import staging
from wardstat.streaming.monitor import hourly_counts, monitor_batch, read_monitor, state_of_dates
from wardstat.spec import LOAD_STAMP, RESPONSE_KEYS


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_rows_of_earlier_loads_are_left_out_before_ranking(spark):
    """Also where ids or stamps are missing, and where the newest stamp of a key comes twice."""
    rows = [row(survey_measure_id=f"M{i}", _loaded_at=T1 + dt.timedelta(days=d)) for i in range(100) for d in range(20)]
    rows += [row(facility_id=None, _loaded_at=T1), row(facility_id=None, _loaded_at=T2), row(survey_measure_id=None, _loaded_at=None)]
    rows += [row(survey_measure_id="M7", star_rating="5", _loaded_at=T1 + dt.timedelta(days=19))]
    log = landing(spark, rows)
    left = newest_only(log, RESPONSE_KEYS, LOAD_STAMP)
    assert 103 <= left.count() < 500
    assert _rows(staging.latest_raw_responses(left)) == _rows(staging.latest_raw_responses(log))


def test_monitor_reads_only_the_dates_of_a_batch(spark, scratch):
    first, second = [row(), row(facility_id=None)], [row(_loaded_at=T2), row(facility_id="2", _loaded_at=T2)]
    monitor_batch(landing(spark, first), 0, scratch)
    monitor_batch(landing(spark, second), 1, scratch)
    monitor_batch(landing(spark, second), 1, scratch)
    monitor_batch(landing(spark, []), 2, scratch)
    assert _rows(read_monitor(spark, scratch)) == _rows(hourly_counts(landing(spark, first + second)))
    state = state_of_dates(spark, scratch, [T1.date()])
    assert state.select("window_start").distinct().count() == 1
    assert read_monitor(spark, f"{scratch}/none").count() == 0
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        state.agg(F.count("kind")).explain("formatted")
    assert "PartitionFilters: [isnotnull(load_date" in plan.getvalue()
