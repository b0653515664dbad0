"""Runnable jobs: each takes a session and the folder holding the stored tables.

A job reads the tables it needs (`survey_landing`, `state_regions`, `survey_files`,
`load_history`) from `data_dir`, runs one model or report and returns its result as a
DataFrame. Jobs that publish tables return what they wrote, read back from storage. Given an
`output` folder they keep their tables there: the next run replaces them or goes on from them.
Without one they write to a fresh folder below the session's checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardstat.plans import (
    analytics,
    catalog,
    checks,
    compaction,
    diagnostics,
    history,
    incremental,
    learning,
    loading,
    maintained,
    marts,
    refresh,
    releases,
    staging,
)
from wardstat.session import settled, work_folder
from wardstat.sources import drop_files, tables
from wardstat.sources.sinks import materialize_table, materialize_view
from wardstat.sources.tables import read_landing, seed_load, table_path
from wardstat.sources.versions import is_stored, read_stored
from wardstat.streaming import alerts, ingest, maintain, monitor
from wardstat.streaming import sources as stream_sources


def _place(spark: SparkSession, name: str, output: str | None) -> str:
    """The lasting folder `name` below `output`, or a fresh one."""
    return f"{output.rstrip('/')}/{name}" if output else work_folder(spark, name)


def landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table stored in `data_dir`."""
    return read_landing(spark, data_dir)


def lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state lookup stored in `data_dir`, read with an explicit text schema."""
    return seed_load(spark, table_path(data_dir, "state_regions"))


def state_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the state lookup as the reusable view `state_regions`."""
    return materialize_view(lookup_table(spark, data_dir), "state_regions")


def staging_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest hospital attributes per facility, published as a view."""
    return materialize_view(staging.staging_hospitals(landing_table(spark, data_dir)), "staging_hospitals")


def staging_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct classified measure texts, published as a view."""
    return materialize_view(staging.staging_measures(landing_table(spark, data_dir)), "staging_measures")


def staging_survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest typed response per facility and measure, published as a view."""
    return materialize_view(
        staging.staging_survey_responses(landing_table(spark, data_dir)), "staging_survey_responses"
    )


def typed_response_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every landing row typed by the staging rules, written partitioned by load date."""
    return history.write_typed_history(landing_table(spark, data_dir), _place(spark, "typed_response_history", output))


def geography_dimension(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The geography dimension, written as a table and read back."""
    landing = landing_table(spark, data_dir)
    geo = marts.geography_dimension(staging.staging_hospitals(landing), lookup_table(spark, data_dir))
    return materialize_table(geo, _place(spark, "warehouse", output), "geography_dimension", "marts")


def hospital_history_scd2(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The type-2 hospital history rebuilt from the whole log, written as a table."""
    hist = marts.hospital_history_scd2(landing_table(spark, data_dir))
    return materialize_table(hist, _place(spark, "warehouse", output), "hospital_history_scd2", "marts")


def survey_results_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide scorecard fact (one row per hospital)."""
    return _fact(spark, data_dir)


def _models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six models over the stored tables, as lazy DataFrames."""
    return refresh.compute_models(landing_table(spark, data_dir), lookup_table(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard fact over the stored tables."""
    return refresh.compute_fact(landing_table(spark, data_dir), lookup_table(spark, data_dir))


def _published_models(spark: SparkSession, data_dir: str, output: str | None) -> refresh.Warehouse:
    """All six models, rebuilt and published under their layer names."""
    return catalog.refresh_catalog(
        spark, table_path(data_dir, "survey_landing"), lookup_table(spark, data_dir), _place(spark, "warehouse", output)
    )


def warehouse_full_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rebuild all views and mart tables and publish them as `staging.<name>` and `marts.<name>`; rows per model."""
    return _published_models(spark, data_dir, output).row_counts()


def warehouse_catalog(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish every model by name for later sessions; type, rows, NULLs and distinct values of each column."""
    return catalog.catalog_report(_published_models(spark, data_dir, output).models)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 assertions over the six models with failures and pass/fail."""
    models = _models(spark, data_dir)
    # Several assertions read the scorecard.
    return checks.data_quality_report(models | {"survey_results_fact": settled(models["survey_results_fact"])})


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values behind the four uniqueness assertions."""
    return checks.duplicate_key_violations(_models(spark, data_dir))


def star_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards with an overall star rating outside one to five."""
    return checks.star_range_violations(_fact(spark, data_dir))


def percent_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards with an 'always' percent outside 0 to 100."""
    return checks.percent_range_violations(_fact(spark, data_dir))


def fact_dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards that miss their geography row or current hospital version."""
    m = _models(spark, data_dir)
    return checks.fact_dimension_orphans(m["survey_results_fact"], m["geography_dimension"], m["hospital_history_scd2"])


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities whose type-2 history breaks interval rules."""
    return checks.scd2_integrity_check(marts.hospital_history_scd2(landing_table(spark, data_dir)))


def hospital_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL-safe surrogate key of every latest hospital row."""
    return checks.hospital_surrogate_keys(staging.staging_hospitals(landing_table(spark, data_dir)))


def pivot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled and missing measure cells per scorecard."""
    return checks.pivot_coverage(_fact(spark, data_dir))


def percent_composite_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer-percent groups that do not add up to about 100."""
    return checks.percent_composite_sum_check(_fact(spark, data_dir))


def lookup_unmatched_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """State codes of latest hospital rows that the lookup does not know."""
    return checks.lookup_unmatched_states(staging.staging_hospitals(landing_table(spark, data_dir)), lookup_table(spark, data_dir))


def hospital_location_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities whose location changed across their type-2 history."""
    return checks.hospital_location_moves(marts.hospital_history_scd2(landing_table(spark, data_dir)))


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed column, non-NULL texts that fail the staging cast, across all loads."""
    return diagnostics.cast_failure_profile(landing_table(spark, data_dir))


def landing_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows repeated with every column equal."""
    return diagnostics.landing_exact_duplicates(landing_table(spark, data_dir))


def facility_id_zero_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility ids that are another id without its leading zeros."""
    return diagnostics.facility_id_zero_variants(landing_table(spark, data_dir))


def facility_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility names that differ only in case or white space."""
    return diagnostics.facility_name_variants(landing_table(spark, data_dir))


def measure_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw measure ids that miss the pivot only by case or white space."""
    return diagnostics.measure_id_variants(landing_table(spark, data_dir))


def measure_question_rewordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ids seen with more than one question or answer text."""
    landing = landing_table(spark, data_dir)
    return diagnostics.measure_question_rewordings(staging.staging_measures(landing), landing)


def unlisted_measure_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-response measures that no scorecard column maps."""
    return diagnostics.unlisted_measure_usage(staging.stored_responses(landing_table(spark, data_dir)))


def footnote_suppression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footnoted suppressions by measure type and footnote over the latest raw rows."""
    return diagnostics.footnote_suppression_summary(landing_table(spark, data_dir))


def release_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities, loads and rows per survey period found in landing."""
    return diagnostics.release_summary(landing_table(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader's per-file row counts against the landing rows per load instant."""
    return diagnostics.load_reconciliation(tables.read_load_log(spark, data_dir), landing_table(spark, data_dir))


def facility_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute changes of each facility between consecutive loads."""
    return history.facility_change_log(landing_table(spark, data_dir))


def reverted_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities whose name went back to an earlier value."""
    landing = landing_table(spark, data_dir)
    return history.reverted_facilities(landing, staging.staging_hospitals(landing), marts.hospital_history_scd2(landing))


def responses_as_of(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Staging responses as of a load instant (default: the latest load in the table)."""
    return history.responses_as_of(landing_table(spark, data_dir), as_of)


def hospital_version_at_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latest response with the hospital version valid when it was loaded."""
    landing = landing_table(spark, data_dir)
    return history.hospital_version_at_load(staging.stored_responses(landing), marts.hospital_history_scd2(landing))


def stale_reload_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest responses that came from a late load of an older survey period."""
    return history.stale_reload_overrides(landing_table(spark, data_dir))


def mixed_period_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards whose measures come from more than one survey period."""
    landing = landing_table(spark, data_dir)
    responses = staging.stored_responses(landing)
    return history.mixed_period_scorecards(responses, refresh.compute_fact(landing, lookup_table(spark, data_dir), responses))


def score_change_between_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each linear score between the two most recent survey periods."""
    return history.score_change_between_periods(landing_table(spark, data_dir))


def domain_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean linear score of each survey domain per survey period, over every load."""
    return history.domain_score_trend(landing_table(spark, data_dir))


def star_rating_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals whose overall star rating changed between their two latest periods."""
    return history.star_rating_movers(landing_table(spark, data_dir))


def _load_run(spark: SparkSession, data_dir: str, root: str) -> loading.LoadRun:
    """Load the stored drop listing against the stored load log, writing under `root`."""
    return loading.load_new_files(tables.read_drop_listing(spark, data_dir), tables.read_load_log(spark, data_dir), root)


def drop_batch_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parse the drop files not yet loaded and append their rows; returns the appended rows."""
    return _load_run(spark, data_dir, output or work_folder(spark, "drop_load")).appended


def drop_load_outcomes(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load the drop files and report per file whether it was skipped, rejected or loaded."""
    return _load_run(spark, data_dir, output or work_folder(spark, "drop_load")).outcomes


def width_violation_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every over-wide field of the unloaded drop files, written to a quarantine folder."""
    return loading.quarantine_violations(
        tables.read_drop_listing(spark, data_dir), tables.read_load_log(spark, data_dir), _place(spark, "quarantine", output)
    )


def daily_drop_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load new drop files, rebuild every model, run the assertions; rows and failed checks per model."""
    return refresh.daily_refresh(
        tables.read_drop_listing(spark, data_dir),
        tables.read_load_log(spark, data_dir),
        landing_table(spark, data_dir),
        lookup_table(spark, data_dir),
        output or work_folder(spark, "daily_refresh"),
    )


def drop_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard values that the waiting drop files would change; nothing stored is touched."""
    trial = _load_run(spark, data_dir, work_folder(spark, "drop_preview"))
    return releases.scorecard_changes(landing_table(spark, data_dir), trial.appended)


def warehouse_release_runs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bring one warehouse up to date in three runs (no drop files, the older half, all); what each run changed."""
    root = output or work_folder(spark, "releases")
    files, log = tables.read_drop_listing(spark, data_dir), tables.read_load_log(spark, data_dir)
    landing, lookup = landing_table(spark, data_dir), lookup_table(spark, data_dir)
    arrivals = [files.limit(0), drop_files.older_half(files), files]
    runs = [releases.release(n, f, log, landing, lookup, root) for n, f in enumerate(arrivals, start=1)]
    return reduce(DataFrame.unionByName, runs)


def gated_mart_release(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Release marts that include the new drop files, unless they break a check; the assertions behind that."""
    return releases.gated_release(
        tables.read_drop_listing(spark, data_dir), tables.read_load_log(spark, data_dir),
        landing_table(spark, data_dir), lookup_table(spark, data_dir), output or work_folder(spark, "gated_release"),
    )


def hospital_comparison_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every published value beside its state's, region's and national mean, from the stored scorecards.

    With an `output` folder, scorecards that a refresh stored there are read as they are.
    """
    root = _place(spark, "warehouse", output)
    if not is_stored(spark, f"{root}/marts", "survey_results_fact"):
        materialize_table(_fact(spark, data_dir), root, "survey_results_fact", "marts")
    return analytics.hospital_comparison(read_stored(spark, f"{root}/marts", "survey_results_fact"))


def landing_log_compaction(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The landing rows that the models still need, written as a table of their own; the others are archived."""
    return compaction.compact_landing(landing_table(spark, data_dir), _place(spark, "compacted_landing", output))


def landing_id_repair(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The landing log with damaged facility and measure ids restored, written as a table of its own."""
    return diagnostics.write_repaired(landing_table(spark, data_dir), _place(spark, "repaired_landing", output))


def restated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published values that a later load changed for the same survey period."""
    return history.restated_values(landing_table(spark, data_dir))


def drop_stream_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream the stored drop listing into a landing target of its own until caught up."""
    root = _place(spark, "drop_stream", output)
    listing = drop_files.listing_stream(spark, table_path(data_dir, "survey_files"))
    ingest.ingest_drop_stream(listing, tables.read_load_log(spark, data_dir), f"{root}/target", f"{root}/checkpoint")
    return ingest.ingested_rows(listing, f"{root}/target")


def region_state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital counts and mean scores per region and state."""
    return analytics.region_state_scorecard(_fact(spark, data_dir))


def domain_scores_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min and max linear score of each domain per region."""
    return analytics.domain_scores_by_region(_fact(spark, data_dir))


def star_distribution_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals at each overall star level per region."""
    return analytics.star_distribution_by_region(_fact(spark, data_dir))


def top_hospitals_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best hospitals per state by recommendation score."""
    return analytics.top_hospitals_per_state(_fact(spark, data_dir))


def hospital_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """National percentile rank of each hospital's overall-rating linear score."""
    return analytics.hospital_percentile_rank(_fact(spark, data_dir))


def survey_volume_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey volume and response rates per state."""
    return analytics.survey_volume_by_state(_fact(spark, data_dir))


def linear_score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlation of the nine domain linear scores."""
    return analytics.linear_score_correlations(_fact(spark, data_dir))


def state_outlier_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals more than three standard deviations from their state's mean."""
    return analytics.state_outlier_hospitals(_fact(spark, data_dir))


def approx_distinct_facilities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct facility ids per state over the whole landing log."""
    return analytics.approx_distinct_facilities_by_state(landing_table(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each domain linear score."""
    return analytics.approx_score_quantiles(_fact(spark, data_dir))


def heavy_hitter_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility ids that hold more than 1% of the landing log."""
    return analytics.heavy_hitter_facilities(landing_table(spark, data_dir))


def stratified_facility_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible region-stratified 10% sample of scorecards."""
    return analytics.stratified_facility_sample(_fact(spark, data_dir))


def scorecard_partitioned_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export the scorecards partitioned by region and state; rows per partition."""
    return analytics.export_partitioned(_fact(spark, data_dir), _place(spark, "scorecard_export", output))


# Load instant that splits landing into an already-stored part and newly arrived rows.
CUTOFF = "2025-01-01 00:00:00"


def scd2_incremental_merge(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Store the history of rows before `cutoff`, add the later rows to it, return it."""
    root = work_folder(spark, "hospital_history")
    for rows in incremental.split_at(landing_table(spark, data_dir), cutoff):
        maintained.add_to_history(rows, root)
    return maintained.current_history(spark, root)


def scorecard_incremental_refresh(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Build the scorecards of rows before `cutoff`, then only those that later rows touch; return all."""
    root = work_folder(spark, "maintained_warehouse")
    for rows in incremental.split_at(landing_table(spark, data_dir), cutoff):
        maintained.take_in_load(rows, lookup_table(spark, data_dir), root)
    return maintained.current_scorecards(spark, root)


def responses_incremental_upsert(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Store the latest responses of rows before `cutoff`, upsert the later rows, return them."""
    path = work_folder(spark, "latest_responses")
    old, new = incremental.split_at(landing_table(spark, data_dir), cutoff)
    incremental.write_responses(old, path)
    incremental.merge_responses(new, path)
    return incremental.read_responses(spark, path)


def _landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored landing table read as a stream."""
    return stream_sources.landing_stream(spark, table_path(data_dir, "survey_landing"))


def streaming_latest_responses(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Keep the latest typed response per key current from the landing stream."""
    root = _place(spark, "latest_responses", output)
    maintain.maintain_latest_responses(_landing_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return incremental.read_responses(spark, f"{root}/table")


def streaming_hospital_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Maintain the type-2 hospital history from the landing stream."""
    root = _place(spark, "hospital_history", output)
    maintain.maintain_history(_landing_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return incremental.read_history(spark, f"{root}/table")


def streaming_load_monitor(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Hourly landing rows, facilities and measures, maintained from the landing stream."""
    root = _place(spark, "load_monitor", output)
    monitor.run_load_monitor(_landing_stream(spark, data_dir), root, f"{root}/checkpoint")
    return monitor.read_monitor(spark, root)


def streaming_quality_alerts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed values outside their range, appended to an alert table as rows stream in."""
    root = _place(spark, "quality_alerts", output)
    alerts.stream_alerts(_landing_stream(spark, data_dir), f"{root}/alerts", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/alerts")


def star_rating_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict overall star ratings of held-out hospitals from their other measures."""
    return learning.star_rating_classifier(_fact(spark, data_dir))


def hospital_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer clusters of hospitals with similar domain-score profiles."""
    return learning.peer_clusters(_fact(spark, data_dir))


def missing_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill every missing scorecard measure cell, with the method used."""
    fact = settled(_fact(spark, data_dir))
    return learning.impute_missing_scores(fact, learning.peer_clusters(fact))


def score_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score and reasons per hospital from its scorecard and period changes."""
    landing = landing_table(spark, data_dir)
    cells = marts.scorecard_pivot(staging.stored_responses(landing))
    return learning.score_anomalies(cells, history.score_change_between_periods(landing))


def facility_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility ids grouped into probable hospitals through shared phones or addresses."""
    return diagnostics.facility_entity_resolution(landing_table(spark, data_dir))
