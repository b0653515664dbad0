"""Full warehouse refresh: staging views and mart tables rebuilt from landing and lookup."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.plans import marts, staging
from wardstat.plans.checks import data_quality_report
from wardstat.plans.loading import LoadRun, load_new_files, read_appended_landing
from wardstat.session import settled
from wardstat.sources.sinks import layer_root, materialize_view
from wardstat.sources.versions import Change, replace_table

MODEL_ORDER = [
    "staging_hospitals",
    "staging_measures",
    "staging_survey_responses",
    "geography_dimension",
    "hospital_history_scd2",
    "survey_results_fact",
]


@dataclass
class Warehouse:
    """The six published models of one refresh."""

    models: dict[str, DataFrame]

    def row_counts(self) -> DataFrame:
        """One row per model with its row count (each a lazy count over the published model)."""
        parts = [
            df.agg(F.lit(name).alias("model"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
            for name, df in self.models.items()
        ]
        return reduce(lambda a, b: a.unionByName(b), parts)


def refresh_warehouse(landing: DataFrame, lookup: DataFrame, root: str) -> Warehouse:
    """Rebuild every model from the landing table and the lookup.

    The three staging models are published as views (recomputed on each read); the
    three marts are written under `root` in the `marts` layer by full replacement, so
    nothing of an earlier refresh survives. Readers find the earlier marts until all three are
    written, then the new ones together. The log is ranked once for each model: the marts, row counts
    and checks read what that gave.
    """
    views = {
        "staging_hospitals": staging.staging_hospitals(landing),
        "staging_measures": staging.staging_measures(landing),
        "staging_survey_responses": staging.staging_survey_responses(landing),
    }
    published = {name: materialize_view(df, name) for name, df in views.items()}
    staged = {name: settled(published[name]) for name in ("staging_hospitals", "staging_measures")}
    staged["staging_survey_responses"] = staging.stored_responses(landing)
    change = Change(landing.sparkSession, layer_root(root, "marts"))
    stored = write_marts(change, landing, lookup, staged["staging_hospitals"], staged["staging_survey_responses"])
    change.publish()
    return Warehouse(staged | stored)


def write_marts(change: Change, landing: DataFrame, lookup: DataFrame, hospitals: DataFrame, responses: DataFrame) -> dict[str, DataFrame]:
    """Write the three marts as part of `change` and read them back. Geography comes first, as the fact reads it."""
    geography = change.write("geography_dimension", marts.geography_dimension(hospitals, lookup))
    return {
        "geography_dimension": geography,
        "hospital_history_scd2": change.write("hospital_history_scd2", marts.hospital_history_scd2(landing)),
        "survey_results_fact": change.write("survey_results_fact", marts.survey_results_fact(responses, hospitals, geography)),
    }


def compute_models(landing: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """The six models, without publishing anything.

    The latest hospitals and responses feed further models and are ranked once.
    """
    hospitals = settled(staging.staging_hospitals(landing))
    responses = staging.stored_responses(landing)
    geography = marts.geography_dimension(hospitals, lookup)
    return {
        "staging_hospitals": hospitals,
        "staging_measures": staging.staging_measures(landing),
        "staging_survey_responses": responses,
        "geography_dimension": geography,
        "hospital_history_scd2": marts.hospital_history_scd2(landing),
        "survey_results_fact": marts.survey_results_fact(responses, hospitals, geography),
    }


def compute_fact(landing: DataFrame, lookup: DataFrame, responses: DataFrame | None = None) -> DataFrame:
    """The scorecard fact alone, without publishing anything; from the latest `responses` where they are at hand."""
    hospitals = settled(staging.staging_hospitals(landing))
    geography = marts.geography_dimension(hospitals, lookup)
    return marts.survey_results_fact(staging.stored_responses(landing) if responses is None else responses, hospitals, geography)


def refresh_summary(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """Rows per model and the number of its failed assertions, of which `report` keeps the full list."""
    failed = report.groupBy("model").agg(F.count(F.when(~F.col("passed"), F.lit(1))).cast("int").alias("failed_checks"))
    return warehouse.row_counts().join(failed, "model", "left").select(
        "model", "row_count", F.coalesce(F.col("failed_checks"), F.lit(0)).cast("int").alias("failed_checks")
    )


def take_in(files: DataFrame, load_log: DataFrame, landing: DataFrame, lookup: DataFrame,
            root: str) -> tuple[LoadRun, Warehouse]:
    """Load the new drop files below `root`, then rebuild every model in `root/warehouse`.

    New rows go to `root/landing` and outcomes to `root/load_log`; the log read for skipping
    is `load_log` plus those outcomes, so a second run over the same files appends nothing.
    The models are built from `landing` plus everything appended under `root`.
    """
    run = load_new_files(files, load_log, root)
    all_landing = landing.unionByName(read_appended_landing(files.sparkSession, f"{root}/landing"))
    return run, refresh_warehouse(all_landing, lookup, f"{root}/warehouse")


def daily_refresh(files: DataFrame, load_log: DataFrame, landing: DataFrame, lookup: DataFrame, root: str) -> DataFrame:
    """End to end: take in new drop files, run the assertions, summarise each model.

    The assertion report of the latest run stays as table `quality_report` in `root/checks`.
    """
    warehouse = take_in(files, load_log, landing, lookup, root)[1]
    report = replace_table(data_quality_report(warehouse.models), f"{root}/checks", "quality_report")
    return refresh_summary(warehouse, report)
