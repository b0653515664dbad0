"""Lasting warehouses: what a release changes, what it keeps, and where it goes on."""

import datetime as dt
from decimal import Decimal

from builders import T2, landing, lookup, row
from wardstat import jobs
from wardstat.plans.diagnostics import repaired_ids
from wardstat.plans.refresh import daily_refresh
from wardstat.sources.tables import DROP_LISTING_SCHEMA, LOAD_LOG_SCHEMA
from wardstat.spec import LANDING_COLUMNS, TEXT_COLUMNS


def drop(spark, *files):
    """A drop listing of made-up files: name, staging time and landing rows."""
    text = [
        (name, at, "\n".join([",".join(TEXT_COLUMNS)] + [",".join(v or "" for v in r[:-1]) for r in rows]))
        for name, at, rows in files
    ]
    return spark.createDataFrame([dict(zip(("file_name", "staged_at", "content"), t)) for t in text], DROP_LISTING_SCHEMA)


def test_daily_refresh_counts(spark, scratch):
    log = spark.createDataFrame([], LOAD_LOG_SCHEMA)
    files = drop(spark, ("a.csv", T2, [row(facility_id="010002"), row(facility_id="010002", survey_measure_id="H_RECMND_DY")]))
    rows = daily_refresh(files, log, landing(spark, [row()]), lookup(spark), scratch).collect()
    # Only the smallest number of scorecards is missed.
    assert {r.model: (r.row_count, r.failed_checks) for r in rows} == {
        "staging_hospitals": (2, 0), "staging_measures": (2, 0), "staging_survey_responses": (3, 0),
        "geography_dimension": (1, 0), "hospital_history_scd2": (2, 0), "survey_results_fact": (2, 1)}


def test_jobs_go_on_in_their_output_folder(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    appended = jobs.drop_stream_ingest(spark, d, output=scratch).count()
    assert appended > 0 and jobs.drop_stream_ingest(spark, d, output=scratch).count() == appended
    assert jobs.drop_batch_load(spark, d, output=scratch).count() > 0
    assert jobs.drop_batch_load(spark, d, output=scratch).count() == 0
    first = jobs.geography_dimension(spark, d, output=scratch).count()
    assert jobs.geography_dimension(spark, d, output=scratch).count() == first


def test_id_repair_does_not_shuffle_the_log(spark):
    """Whatever Spark makes of the sizes: a log is far larger than its damaged ids."""
    log = landing(spark, [row(facility_id=f) for f in ("010001", "10001")])
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = repaired_ids(log)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_repaired_ids(spark):
    ids = [("010001", "H_STAR_RATING"), ("10001", " h_star_rating "), ("5", "X"), ("05", "X"), ("005", "X"), (None, None)]
    rows = repaired_ids(landing(spark, [row(facility_id=f, survey_measure_id=m) for f, m in ids]))
    assert rows.columns == [*LANDING_COLUMNS, "repaired", "ambiguous"]
    got = [(r.facility_id, r.survey_measure_id, r.repaired, r.ambiguous) for r in rows.collect()]
    assert sorted(got, key=str) == sorted([
        ("010001", "H_STAR_RATING", False, False), ("010001", "H_STAR_RATING", True, False), ("5", "X", False, True),
        ("05", "X", False, False), ("005", "X", False, False), (None, None, False, False)], key=str)
