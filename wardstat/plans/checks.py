"""Data-quality assertions on the six models, and reports that show what breaks them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.keys import surrogate_key
from wardstat.functions.rules import out_of_range
from wardstat.operators.quality import check_unique
from wardstat.spec import HOSPITAL_COLUMNS, MEASURE_COLUMNS, MEASURE_TYPES, MIN_FACT_ROWS, PERCENT_GROUPS

PERCENT_CHECK_COLUMNS = ["nurse_comm_always_pct", "doctor_comm_always_pct", "cleanliness_always_pct"]

# The uniqueness assertions as (model, column).
UNIQUE_CHECKS = [
    ("staging_hospitals", "facility_id"),
    ("geography_dimension", "geo_key"),
    ("hospital_history_scd2", "hospital_version_key"),
    ("survey_results_fact", "facility_id"),
]

# The not-NULL assertions per model.
NOT_NULL_CHECKS = {
    "staging_hospitals": ["facility_id", "facility_name", "state"],
    "staging_measures": ["measure_id", "measure_domain", "measure_type"],
    "staging_survey_responses": ["facility_id", "survey_measure_id"],
    "geography_dimension": ["geo_key", "state", "region"],
    "hospital_history_scd2": ["hospital_version_key", "facility_id", "is_current"],
    "survey_results_fact": ["facility_id"],
}


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _row_checks(df: DataFrame, model: str, checks: list[tuple[str, str | None, Column]]) -> DataFrame:
    """Evaluate several row-level counts of one model in a single aggregate, one row per check."""
    one = df.agg(*[agg.alias(f"c{i}") for i, (_, _, agg) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(model).alias("model"),
                F.lit(check).alias("check"),
                F.lit(col).cast("string").alias("column_name"),
                F.col(f"c{i}").cast("bigint").alias("failures"),
            )
            for i, (check, col, _) in enumerate(checks)
        ]
    )
    return one.select(F.explode(rows).alias("r")).select("r.*")


def _unique_failures(df: DataFrame, model: str, col: str) -> DataFrame:
    """Number of distinct non-NULL values of `col` occurring more than once."""
    return check_unique(df, col).agg(
        F.lit(model).alias("model"),
        F.lit("unique").alias("check"),
        F.lit(col).alias("column_name"),
        F.count(F.lit(1)).cast("bigint").alias("failures"),
    )


def data_quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """All 23 assertions (those of the given models): model, check, column, failures and whether it passed.

    Row-level checks of a model share one aggregate pass; each uniqueness check is one
    grouped pass with map-side partial counts.
    """
    parts: list[DataFrame] = []
    for model, cols in ((m, c) for m, c in NOT_NULL_CHECKS.items() if m in models):
        df = models[model]
        checks: list[tuple[str, str | None, Column]] = [("not_null", c, _count_if(F.col(c).isNull())) for c in cols]
        if model == "staging_measures":
            bad = F.when(F.col("measure_type").isNotNull() & ~F.col("measure_type").isin(*MEASURE_TYPES),
                         F.col("measure_type"))
            checks.append(("accepted_values", "measure_type", F.count_distinct(bad)))
        if model == "survey_results_fact":
            checks.append(("star_range", "overall_star_rating", _count_if(out_of_range("overall_star_rating", 1, 5))))
            pct = reduce(lambda a, b: a | b, [out_of_range(c, 0, 100) for c in PERCENT_CHECK_COLUMNS])
            checks.append(("percent_range", ",".join(PERCENT_CHECK_COLUMNS), _count_if(pct)))
            checks.append(
                ("min_rows", None, F.when(F.count(F.lit(1)) < MIN_FACT_ROWS, F.lit(1)).otherwise(F.lit(0)))
            )
        parts.append(_row_checks(df, model, checks))
    for model, col in ((m, c) for m, c in UNIQUE_CHECKS if m in models):
        parts.append(_unique_failures(models[model], model, col))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.withColumn("passed", F.col("failures") == 0)


def duplicate_key_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-NULL values behind the four uniqueness assertions, with their counts."""
    parts = [
        check_unique(models[model], col).select(
            F.lit(model).alias("model"),
            F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
        )
        for model, col in UNIQUE_CHECKS
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def star_range_violations(fact: DataFrame) -> DataFrame:
    """Scorecards whose overall star rating is outside 1..5 (NULL passes)."""
    return fact.where(out_of_range("overall_star_rating", 1, 5)).select("facility_id", "overall_star_rating")


def percent_range_violations(fact: DataFrame) -> DataFrame:
    """Scorecards with a nurse, doctor or cleanliness 'always' percent outside 0..100."""
    cond = reduce(lambda a, b: a | b, [out_of_range(c, 0, 100) for c in PERCENT_CHECK_COLUMNS])
    return fact.where(cond).select("facility_id", *PERCENT_CHECK_COLUMNS)


def fact_dimension_orphans(fact: DataFrame, geography: DataFrame, history: DataFrame) -> DataFrame:
    """Scorecards that miss their geography row or their current hospital version.

    Reasons: geo_key_null, geo_key_unmatched, no_current_version and current_differs
    (name, city or state of the current version differ, NULL equal to NULL).
    """
    f = fact.select("facility_id", "geo_key", "facility_name", "city", "state")
    geo_null = f.where(F.col("geo_key").isNull()).select("facility_id", F.lit("geo_key_null").alias("reason"))
    geo_keys = geography.select("geo_key").where(F.col("geo_key").isNotNull()).distinct()
    geo_unmatched = (
        f.where(F.col("geo_key").isNotNull())
        .join(geo_keys, "geo_key", "left_anti")
        .select("facility_id", F.lit("geo_key_unmatched").alias("reason"))
    )
    # `found` marks a match explicitly: a current version may have three NULL attributes.
    current = history.where(F.col("is_current")).select(
        "facility_id",
        F.col("facility_name").alias("h_name"),
        F.col("city").alias("h_city"),
        F.col("state").alias("h_state"),
        F.lit(True).alias("found"),
    )
    with_flag = f.join(current, "facility_id", "left")
    no_current = with_flag.where(F.col("found").isNull()).select(
        "facility_id", F.lit("no_current_version").alias("reason")
    )
    differs = (
        with_flag.where(F.col("found").isNotNull())
        .where(
            ~(
                F.col("facility_name").eqNullSafe(F.col("h_name"))
                & F.col("city").eqNullSafe(F.col("h_city"))
                & F.col("state").eqNullSafe(F.col("h_state"))
            )
        )
        .select("facility_id", F.lit("current_differs").alias("reason"))
        .distinct()
    )
    return geo_null.unionByName(geo_unmatched).unionByName(no_current).unionByName(differs)


def scd2_integrity_check(history: DataFrame) -> DataFrame:
    """Facilities whose history breaks interval rules: current_count, zero_length, shared_key.

    One grouped pass: a key is shared when the non-NULL keys outnumber their distinct values.
    """
    per = history.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("versions"),
        _count_if(F.col("is_current")).alias("currents"),
        _count_if(F.col("valid_from") == F.col("valid_to")).alias("zero_len"),
        (F.count("hospital_version_key") - F.count_distinct("hospital_version_key")).alias("repeats"),
    )
    issues = F.array(
        F.when(F.col("currents") != 1, F.lit("current_count")),
        F.when(F.col("zero_len") > 0, F.lit("zero_length")),
        F.when(F.col("repeats") > 0, F.lit("shared_key")),
    )
    return per.select(
        "facility_id",
        F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
        F.col("versions").cast("bigint"),
    )


def hospital_surrogate_keys(hospitals: DataFrame) -> DataFrame:
    """NULL-safe surrogate key of each latest hospital row over its eight columns."""
    return hospitals.select("facility_id", surrogate_key(HOSPITAL_COLUMNS).alias("surrogate_key"))


def pivot_coverage(fact: DataFrame) -> DataFrame:
    """Filled and missing measure cells per scorecard, and the first missing column."""
    filled = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in MEASURE_COLUMNS])
    first_missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in MEASURE_COLUMNS])
    n = len(MEASURE_COLUMNS)
    return fact.select(
        "facility_id",
        filled.cast("int").alias("filled"),
        (F.lit(n) - filled).cast("int").alias("missing"),
        first_missing.alias("first_missing"),
    )


def percent_composite_sum_check(fact: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Answer-percent groups of a scorecard, all members present, summing outside 100 +/- tolerance."""
    entries = []
    for name, cols in PERCENT_GROUPS:
        total = reduce(lambda a, b: a + b, [F.col(c) for c in cols]).cast("decimal(8,2)")
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        entries.append(
            F.when(complete & (F.abs(total - F.lit(100)) > F.lit(tolerance)),
                   F.struct(F.lit(name).alias("group_name"), total.alias("total")))
        )
    return fact.select(
        "facility_id", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("g")
    ).select("facility_id", "g.group_name", "g.total")


def lookup_unmatched_states(hospitals: DataFrame, lookup: DataFrame) -> DataFrame:
    """State values of the latest hospital rows that the lookup does not know (NULL included)."""
    known = lookup.select("state").where(F.col("state").isNotNull()).distinct()
    unmatched = hospitals.join(known, "state", "left_anti")
    return unmatched.groupBy("state").agg(
        F.count(F.lit(1)).alias("hospitals"), F.min("facility_id").alias("sample_facility")
    )


def hospital_location_moves(history: DataFrame) -> DataFrame:
    """Facilities whose (state, county, zip) changed across their type-2 versions."""
    v = history.where(F.col("facility_id").isNotNull())
    return (
        v.groupBy("facility_id")
        .agg(
            F.count_distinct(F.struct("state", "county_parish", "zip_code")).alias("locations"),
            F.max(F.when(F.col("is_current"), F.col("zip_code"))).alias("current_zip"),
        )
        .where(F.col("locations") > 1)
    )
