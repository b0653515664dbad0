"""Landing streams give the batch answer whatever the batching, order or restarts."""

import os

import pytest

from oracle import normalize
from wardstat.sources.tables import read_landing
from wardstat.streaming.alerts import range_alerts, stream_alerts
from wardstat.streaming.maintain import maintain_history, maintain_latest_responses
from wardstat.streaming.monitor import hourly_counts, read_monitor, run_load_monitor
from wardstat.streaming.sources import landing_stream


def _rows(df):
    return normalize(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landing_parts(spark, data_root, tmp_path_factory):
    """The odd landing table split into six files whose modification times are in reverse
    load order, so late rows and older stamps arrive after newer ones."""
    src = str(tmp_path_factory.mktemp("landing_parts")) + "/files"
    landing = read_landing(spark, f"{data_root}/odd")
    landing.repartitionByRange(6, "_loaded_at").write.parquet(src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    for i, f in enumerate(reversed(files)):
        os.utime(os.path.join(src, f), (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return src, landing, files


def test_load_monitor_stream(spark, landing_parts, scratch):
    src, landing, _ = landing_parts
    run_load_monitor(landing_stream(spark, src, max_files_per_trigger=2), scratch, f"{scratch}/c")
    assert _rows(read_monitor(spark, scratch)) == _rows(hourly_counts(landing))


def test_alert_stream(spark, landing_parts, scratch):
    src, landing, _ = landing_parts
    stream_alerts(landing_stream(spark, src, max_files_per_trigger=3), f"{scratch}/a", f"{scratch}/c")
    assert _rows(spark.read.parquet(f"{scratch}/a")) == _rows(range_alerts(landing))


def test_continuous_trigger(spark, landing_parts, scratch):
    src, landing, _ = landing_parts
    query = stream_alerts(landing_stream(spark, src, max_files_per_trigger=2), f"{scratch}/a", f"{scratch}/c",
                          every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert _rows(spark.read.parquet(f"{scratch}/a")) == _rows(range_alerts(landing))
