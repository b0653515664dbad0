"""Scorecards and hospital history kept current load by load, without ranking the whole log again.

Three tables only ever grow between merges:

* `responses`: of each load, the newest landing rows per facility and measure, ranked when they are read,
* `hospital_tuples`: of each load, every distinct set of hospital columns with its first and last stamp,
* `survey_results_fact`: the scorecards of the facilities that a load touched.

The models follow from them exactly as from the landing log, late and repeated loads included.
A load ranks its own rows and what is stored for its facilities, and writes rows for those only.
Merging now and then folds the tables together, so that reads stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.keys import version_key
from wardstat.operators.history import validity_interval
from wardstat.operators.latest import latest_per_key, newest_only
from wardstat.operators.relational import BROADCAST_ROWS, small_side
from wardstat.plans.marts import geography_dimension, survey_results_fact
from wardstat.plans.staging import latest_raw_responses, stored_responses, typed_responses
from wardstat.session import settled
from wardstat.sources.versions import Change, is_stored, newest_rows, read_stored
from wardstat.spec import HOSPITAL_ATTRIBUTES, HOSPITAL_COLUMNS, LANDING_COLUMNS, LOAD_STAMP, OPEN_END, RESPONSE_KEYS

RESPONSES, TUPLES, FACT = "responses", "hospital_tuples", "survey_results_fact"


def hospital_tuples(landing: DataFrame) -> DataFrame:
    """Every distinct set of the eight hospital columns with the first and last stamp it came with."""
    return landing.groupBy(*HOSPITAL_COLUMNS).agg(F.min(LOAD_STAMP).alias("first_seen"), F.max(LOAD_STAMP).alias("last_seen"))


def _joined_tuples(tuples: DataFrame) -> DataFrame:
    return tuples.groupBy(*HOSPITAL_COLUMNS).agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def latest_hospitals(tuples: DataFrame) -> DataFrame:
    """The newest hospital columns of each facility."""
    return latest_per_key(tuples, ["facility_id"], ["last_seen", *HOSPITAL_ATTRIBUTES]).select(*HOSPITAL_COLUMNS)


def _with_stored(fresh: DataFrame, root: str, name: str, touched: DataFrame) -> DataFrame:
    """`fresh` rows and those stored in table `name` for the facilities `touched`."""
    spark = fresh.sparkSession
    if not is_stored(spark, root, name):
        return fresh
    stored = read_stored(spark, root, name).join(touched, "facility_id", "left_semi")
    return stored.select(*fresh.columns).unionByName(fresh)


def take_in_load(rows: DataFrame, lookup: DataFrame, root: str) -> DataFrame:
    """Bring the tables below `root` up to date with landing `rows`; returns the scorecards that were built anew.

    The order of loads doesn't matter, and taking in the same rows again changes nothing. Region and
    state name come from `lookup` when a scorecard is built; after a change of the lookup, build all anew
    by taking the whole log into a new root.
    """
    change = Change(rows.sparkSession, root, replaces=False)
    responses = change.write(RESPONSES, newest_only(rows, RESPONSE_KEYS, LOAD_STAMP).select(*LANDING_COLUMNS))
    tuples = change.write(TUPLES, hospital_tuples(rows))
    touched = small_side(settled(tuples.where("facility_id IS NOT NULL").select("facility_id").distinct()), BROADCAST_ROWS)
    hospitals = settled(latest_hospitals(_with_stored(tuples, root, TUPLES, touched)))
    latest = stored_responses(_with_stored(responses, root, RESPONSES, touched))
    fact = survey_results_fact(latest, hospitals, geography_dimension(hospitals, lookup))
    built = change.write(FACT, fact.withColumn("version", F.lit(change.version)))
    change.publish()
    return built.drop("version")


def merge_loads(spark: SparkSession, root: str) -> None:
    """Fold what all loads added into one set of tables that replaces them; every model stays the same."""
    responses, tuples, fact = (read_stored(spark, root, name) for name in (RESPONSES, TUPLES, FACT))
    change = Change(spark, root)
    change.write(RESPONSES, latest_raw_responses(responses).select(*LANDING_COLUMNS))
    change.write(TUPLES, _joined_tuples(tuples))
    change.write(FACT, newest_rows(fact, "facility_id").withColumn("version", F.lit(change.version)))
    change.publish()


def current_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard fact after all loads taken in below `root`."""
    return newest_rows(read_stored(spark, root, FACT), "facility_id")


def current_responses(spark: SparkSession, root: str) -> DataFrame:
    """The latest typed response per facility and measure after all loads."""
    return typed_responses(latest_raw_responses(read_stored(spark, root, RESPONSES)))


def _history(tuples: DataFrame) -> DataFrame:
    versions = tuples.groupBy(*HOSPITAL_COLUMNS).agg(F.min("first_seen").alias("valid_from"))
    intervals = validity_interval(versions, "facility_id", "valid_from", HOSPITAL_ATTRIBUTES, F.lit(OPEN_END).cast("timestamp_ntz"))
    key = version_key("facility_id", "valid_from").alias("hospital_version_key")
    return intervals.select(key, *HOSPITAL_COLUMNS, "valid_from", "valid_to", "is_current")


def current_history(spark: SparkSession, root: str) -> DataFrame:
    """The type-2 hospital history after all loads; intervals follow from the stored tuples on reading."""
    return _history(read_stored(spark, root, TUPLES))


def add_to_history(rows: DataFrame, root: str) -> None:
    """Add the hospital columns of landing `rows` to the history below `root`, which is all that is written.

    Intervals are worked out on reading, so no row of another facility, nor an earlier version, is rewritten.
    """
    change = Change(rows.sparkSession, root, replaces=False)
    change.write(TUPLES, hospital_tuples(rows))
    change.publish()
