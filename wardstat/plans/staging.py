"""Staging models: latest hospitals, classified measures, latest typed responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.casts import safe_date, safe_decimal, safe_int
from wardstat.functions.rules import classify_measure_type, classify_with_rules
from wardstat.operators.latest import latest_per_key, stored_latest
from wardstat.spec import (
    DEFAULT_TYPE,
    DOMAIN_RULES,
    HOSPITAL_ATTRIBUTES,
    HOSPITAL_COLUMNS,
    LOAD_STAMP,
    OTHER_DOMAIN,
    OVERALL_STAR_DOMAIN,
    OVERALL_STAR_ID,
    RESPONSE_KEYS,
    RESPONSE_TIEBREAK,
    TYPE_RULES,
)


def staging_hospitals(landing: DataFrame) -> DataFrame:
    """Each facility's newest landing row, as its eight hospital columns.

    Newest means the latest stamp (NULL lowest), then the attribute columns descending
    with NULL last. All NULL ids form one facility. No facility is ever dropped.

    A load repeats the attributes on every measure row, so equal ones are put together first:
    only the few distinct tuples of a facility are sorted.
    """
    tuples = landing.groupBy(*HOSPITAL_COLUMNS).agg(F.max(LOAD_STAMP).alias(LOAD_STAMP))
    latest = latest_per_key(tuples, ["facility_id"], [LOAD_STAMP] + HOSPITAL_ATTRIBUTES)
    return latest.select(*HOSPITAL_COLUMNS)


def measure_domain(c: Column | str) -> Column:
    """Survey domain of a measure id by the first matching rule, else 'Other'."""
    return classify_with_rules(c, DOMAIN_RULES, OTHER_DOMAIN, exact=[(OVERALL_STAR_ID, OVERALL_STAR_DOMAIN)])


def measure_type(c: Column | str) -> Column:
    """Value type of a measure id from its suffix: LINEAR_SCORE, STAR_RATING or PERCENT."""
    return classify_measure_type(c, TYPE_RULES, DEFAULT_TYPE)


def staging_measures(landing: DataFrame) -> DataFrame:
    """Distinct (measure id, question, answer) over all loads with domain and value type.

    Deduplicates before labelling: the labels depend only on the id, so classifying
    after the distinct does the string matching once per distinct text, not per row.
    """
    distinct = landing.select(
        F.col("survey_measure_id").alias("measure_id"),
        F.col("survey_question").alias("question_text"),
        F.col("survey_answer_desc").alias("answer_description"),
    ).distinct()
    return distinct.select(
        "measure_id",
        "question_text",
        "answer_description",
        measure_domain("measure_id").alias("measure_domain"),
        measure_type("measure_id").alias("measure_type"),
    )


def typed_values(df: DataFrame) -> list[Column]:
    """The staging casts of the five value columns and the two survey dates."""
    return [
        safe_int("star_rating").alias("star_rating"),
        safe_decimal("answer_percent").alias("answer_percent"),
        safe_decimal("linear_mean_value").alias("linear_mean_value"),
        safe_int("completed_surveys").alias("completed_surveys"),
        safe_decimal("response_rate_pct").alias("response_rate_pct"),
        safe_date("start_date").alias("survey_start_date"),
        safe_date("end_date").alias("survey_end_date"),
    ]


RESPONSE_COLUMNS = [
    "facility_id",
    "survey_measure_id",
    "star_rating",
    "answer_percent",
    "linear_mean_value",
    "completed_surveys",
    "response_rate_pct",
    "survey_start_date",
    "survey_end_date",
    LOAD_STAMP,
]


def typed_responses(landing: DataFrame) -> DataFrame:
    """Every landing row with its values and dates typed by the staging rules."""
    return landing.select("facility_id", "survey_measure_id", *typed_values(landing), LOAD_STAMP)


def latest_raw_responses(landing: DataFrame) -> DataFrame:
    """The landing row kept per (facility, measure): latest stamp, then the other text
    columns descending, NULL last. The last load wins even with an older period."""
    return latest_per_key(landing, RESPONSE_KEYS, [LOAD_STAMP] + RESPONSE_TIEBREAK)


def staging_survey_responses(landing: DataFrame) -> DataFrame:
    """Newest landing row per (facility, measure), NULL keys equal, with typed values."""
    return typed_responses(latest_raw_responses(landing))


def stored_responses(landing: DataFrame) -> DataFrame:
    """The rows of `staging_survey_responses`, computed now and stored for the models that read them."""
    values = dict(zip(RESPONSE_COLUMNS[2:-1], typed_values(landing)))
    return stored_latest(landing, RESPONSE_KEYS, LOAD_STAMP, RESPONSE_TIEBREAK, values).select(*RESPONSE_COLUMNS)
