"""Tables stored as one file or as a folder, odd drop files, and open history intervals."""

import csv
import io

import pytest
from builders import landing, row

from wardstat import jobs
from wardstat.plans.marts import hospital_history_scd2


@pytest.fixture(scope="module")
def as_folders(spark, data_root, tmp_path_factory):
    """The sf0.001 tables with each one stored as a folder of part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for table in ("survey_landing", "survey_files", "load_history", "state_regions"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{out}/{table}.parquet")
    return out


@pytest.mark.parametrize("job", [
    jobs.streaming_latest_responses, jobs.streaming_hospital_history, jobs.streaming_load_monitor,
    jobs.streaming_quality_alerts, jobs.drop_stream_ingest,
])
def test_streams_read_folders_like_files(spark, data_root, as_folders, job):
    one, many = job(spark, f"{data_root}/sf0.001"), job(spark, as_folders)
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()


def test_a_version_before_an_unstamped_one_stays_open(spark):
    rows = [row(facility_name="A"), row(facility_name="B", _loaded_at=None)]
    found = {r.facility_name: r for r in hospital_history_scd2(landing(spark, rows)).collect()}
    assert found["A"].valid_to.year == found["B"].valid_to.year == 9999
    assert (found["A"].is_current, found["B"].is_current) == (False, True)
