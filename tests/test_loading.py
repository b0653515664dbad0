"""Drop-file parsing, whole-file rejection, idempotent loads and the ingest stream."""

import csv
import datetime as dt
import io

import duckdb
import pytest
from wardstat.sources.tables import DROP_LISTING_SCHEMA, LOAD_LOG_SCHEMA, read_drop_listing, read_load_log
from wardstat.spec import NULL_TOKENS, TEXT_COLUMNS
from wardstat.streaming.ingest import ingest_drop_stream

HEADER = ",".join(TEXT_COLUMNS)


def _fields(**over):
    base = {c: f"v_{c}"[:5] for c in TEXT_COLUMNS}
    base.update(facility_id="010001", state="AL", survey_measure_id="H_STAR_RATING", star_rating="3")
    base.update(over)
    return [base[c] for c in TEXT_COLUMNS]


def _csv_line(values):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(values)
    return out.getvalue()


def _python_records(content):
    recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r != []][1:]
    return [tuple(None if v in NULL_TOKENS else v for v in (r + [None] * 22)[:22]) for r in recs]


def _files(spark, *items):
    return spark.createDataFrame(list(items), DROP_LISTING_SCHEMA)


def _content(*records):
    return "\n".join([HEADER] + [_csv_line(r) for r in records]) + "\n"


def _empty_log(spark):
    return spark.createDataFrame([], LOAD_LOG_SCHEMA)


def test_outcomes_match_a_python_reading_of_the_files(spark, data_root, scratch):
    from wardstat import jobs

    data_dir = f"{data_root}/sf0.001"
    got = {r.file_name: (r.outcome, r.rows_loaded) for r in jobs.drop_load_outcomes(spark, data_dir).collect()}
    loaded = {r[0] for r in duckdb.sql(
        f"SELECT file_name FROM '{data_dir}/load_history.parquet' WHERE status = 'LOADED'").fetchall()}
    widths = dict(zip(TEXT_COLUMNS, [10, 200, 300, 100, 5, 10, 100, 20, 50, 500, 500, 20, 50, 20, 50, 20, 20, 50, 20, 50, 20, 20]))
    for name, content in duckdb.sql(f"SELECT file_name, content FROM '{data_dir}/survey_files.parquet'").fetchall():
        recs = _python_records(content)
        wide = any(v is not None and len(v) > widths[c] for r in recs for c, v in zip(TEXT_COLUMNS, r))
        want = ("SKIPPED", 0) if name in loaded else ("LOAD_FAILED", 0) if wide else ("LOADED", len(recs))
        assert got[name] == want, name
