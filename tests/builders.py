"""Small hand-made landing rows for unit tests. Names, ids and places are made up."""

from __future__ import annotations

import datetime as dt

from wardstat.spec import LANDING_COLUMNS, LANDING_SCHEMA

T1 = dt.datetime(2024, 1, 28)
T2 = dt.datetime(2024, 2, 28)
T3 = dt.datetime(2024, 3, 28)

BASE = {
    "facility_id": "010001",
    "facility_name": "Alpha General",
    "address": "1 Main St",
    "city": "Springfield",
    "state": "AL",
    "zip_code": "35000",
    "county_parish": "Lake",
    "telephone_number": "555-0101",
    "survey_measure_id": "H_STAR_RATING",
    "survey_question": "Question",
    "survey_answer_desc": "Answer",
    "star_rating": "3",
    "star_rating_footnote": None,
    "answer_percent": None,
    "answer_percent_footnote": None,
    "linear_mean_value": None,
    "completed_surveys": "300",
    "completed_surveys_fn": None,
    "response_rate_pct": "25",
    "response_rate_pct_fn": None,
    "start_date": "01/01/2023",
    "end_date": "12/31/2023",
    "_loaded_at": T1,
}


def row(**over) -> tuple:
    r = dict(BASE)
    r.update(over)
    return tuple(r[c] for c in LANDING_COLUMNS)


def landing(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def lookup(spark, rows=(("AL", "Alabama", "Southeast"), ("CA", "California", "West"))):
    return spark.createDataFrame(list(rows), "state string, state_name string, region string")
