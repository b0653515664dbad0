"""Marts: geography dimension, type-2 hospital history and the wide scorecard fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.casts import date_key
from wardstat.functions.keys import composite_key, hash_key
from wardstat.operators.history import type2_history
from wardstat.operators.pivot import pivot_measures
from wardstat.operators.relational import join_lookup, small_side
from wardstat.spec import (
    FACT_COLUMNS,
    HOSPITAL_ATTRIBUTES,
    LOAD_STAMP,
    OPEN_END,
    PIVOT_MAP,
    UNKNOWN_REGION,
)

# Upper bound on the state lookup's rows for it to be broadcast to every task.
LOOKUP_BROADCAST_ROWS = 100_000

LOCATION = ["state", "county_parish", "zip_code"]


def location_key(prefix: str = "") -> F.Column:
    """Hashed location: MD5 of state|county|zip, NULL when any part is NULL."""
    return composite_key([F.col(f"{prefix}{c}") for c in LOCATION])


def geography_dimension(hospitals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct locations of the latest hospital rows with key, state name and region.

    An unknown (or differently cased) state keeps its code as its name and gets region
    'Unknown'. The lookup is broadcast only after its size is checked.
    """
    locations = hospitals.select(*LOCATION).distinct()
    lk = small_side(lookup.select("state", "state_name", "region"), LOOKUP_BROADCAST_ROWS)
    joined = join_lookup(
        locations, lk, "state", {"state_name": F.col("state"), "region": F.lit(UNKNOWN_REGION)}
    )
    return joined.select(
        location_key().alias("geo_key"), "state", "state_name", "region", "county_parish", "zip_code"
    )


def hospital_history_scd2(landing: DataFrame) -> DataFrame:
    """Type-2 hospital history rebuilt from the whole landing log.

    One version per distinct tuple of the eight hospital columns; it starts at the
    tuple's earliest stamp and ends where the facility's next version starts. A return to
    an earlier tuple (A, B, A) is still one version, so B stays current.
    """
    return type2_history(
        landing,
        "facility_id",
        HOSPITAL_ATTRIBUTES,
        LOAD_STAMP,
        F.lit(OPEN_END).cast("timestamp_ntz"),
    )


def scorecard_pivot(responses: DataFrame) -> DataFrame:
    """One row per facility: the 73 mapped measure cells plus survey metadata over all measures."""
    return pivot_measures(
        responses.where(F.col("facility_id").isNotNull()),
        ["facility_id"],
        "survey_measure_id",
        PIVOT_MAP,
        extra=[
            F.max("completed_surveys").alias("completed_surveys"),
            F.max("response_rate_pct").alias("response_rate_pct"),
            F.min("survey_start_date").alias("survey_start_date"),
            F.max("survey_end_date").alias("survey_end_date"),
        ],
    )


def survey_results_fact(responses: DataFrame, hospitals: DataFrame, geography: DataFrame) -> DataFrame:
    """The wide scorecard: one row per facility with a latest hospital row.

    Pivots first (on facility_id) and joins afterwards; both sides come out of
    aggregations on facility_id, so the inner join reuses their partitioning. The
    geography is reached through the hashed location of the hospital row; a NULL key
    matches nothing, leaving state name and region NULL.
    """
    pivot = scorecard_pivot(responses)
    h = hospitals.where(F.col("facility_id").isNotNull()).select(
        "facility_id", "facility_name", "city", "state", location_key().alias("geo_key")
    )
    g = geography.select("geo_key", "state_name", "region")
    fact = pivot.join(h, "facility_id", "inner").join(g, "geo_key", "left")
    return fact.select(
        hash_key("facility_id").alias("hospital_key"),
        date_key("survey_start_date").alias("date_key"),
        *[c for c in FACT_COLUMNS if c not in ("hospital_key", "date_key")],
    )
