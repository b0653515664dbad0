"""The plain folder reader: quoting, ragged rows, NULL tokens, stamps and width failure."""

import csv
import os

import pytest
from pyspark.errors import PySparkException

from wardstat.sources.csv_files import append_load, csv_scan
from wardstat.spec import TEXT_COLUMNS


def _write(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(TEXT_COLUMNS)
        w.writerows(rows)


def _record(**over):
    base = {c: "x" for c in TEXT_COLUMNS}
    base.update(over)
    return [base[c] for c in TEXT_COLUMNS]


def test_folder_load_appends_and_keeps_text(spark, scratch):
    # Made-up hospital rows.
    drop = f"{scratch}/drop"
    _write(drop, "a.csv", [
        _record(facility_id="010001", facility_name='Saint "A", Inc.', address="1 Elm\nUnit 2"),
        _record(facility_id="010002", star_rating="Not Available", city=""),
        _record()[:20],
    ])
    rows = append_load(spark, drop, f"{scratch}/landing")
    got = sorted(rows.collect(), key=lambda r: (r.facility_id is None, r.facility_id))
    assert [r.facility_id for r in got] == ["010001", "010002", "x"]
    assert got[0].facility_name == 'Saint "A", Inc.' and got[0].address == "1 Elm\nUnit 2"
    assert got[1].star_rating is None and got[1].city is None
    assert got[2].start_date is None and got[2].end_date is None
    assert all(r._loaded_at is not None for r in got)
    append_load(spark, drop, f"{scratch}/landing")
    assert spark.read.parquet(f"{scratch}/landing").count() == 6


def test_over_wide_field_fails_the_load(spark, scratch):
    drop = f"{scratch}/drop"
    _write(drop, "b.csv", [_record(facility_id="00000000012")])
    with pytest.raises(PySparkException):
        append_load(spark, drop, f"{scratch}/landing")


def test_scan_reads_extra_fields_away(spark, scratch):
    drop = f"{scratch}/drop"
    _write(drop, "c.csv", [_record() + ["extra1", "extra2"]])
    assert csv_scan(spark, drop).first().end_date == "x"
