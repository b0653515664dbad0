"""Physical plans of every job: no row-at-a-time Python, no cartesian products, no
nested-loop joins, and only the bounded rank table is ordered without a partition key."""

import contextlib
import io
import re

import pytest

from wardstat import jobs

JOBS = [
    "staging_hospitals", "staging_measures", "staging_survey_responses", "geography_dimension",
    "hospital_history_scd2", "survey_results_fact", "data_quality_report", "duplicate_key_violations",
    "fact_dimension_orphans", "scd2_integrity_check", "pivot_coverage", "percent_composite_sum_check",
    "cast_failure_profile", "landing_exact_duplicates", "facility_id_zero_variants", "facility_name_variants",
    "measure_id_variants", "measure_question_rewordings", "unlisted_measure_usage",
    "footnote_suppression_summary", "release_summary", "load_reconciliation", "facility_change_log",
    "reverted_facilities", "responses_as_of", "hospital_version_at_load", "stale_reload_overrides",
    "mixed_period_scorecards", "score_change_between_periods", "star_rating_movers",
    "region_state_scorecard", "domain_scores_by_region", "star_distribution_by_region",
    "top_hospitals_per_state", "survey_volume_by_state", "linear_score_correlations",
    "state_outlier_hospitals", "approx_distinct_facilities_by_state", "approx_score_quantiles",
    "stratified_facility_sample", "hospital_location_moves", "lookup_unmatched_states",
    "hospital_surrogate_keys",
]


def _bracket_groups(text: str) -> int:
    """Number of top-level [...] groups in a plan node's text."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            depth += 1
            groups += depth == 1
        elif ch == "]":
            depth -= 1
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes printed without a partition list: `Window [exprs], [order]`, where the
    second group holds sort orders (a window without order prints `[exprs], [partition]`)."""
    nodes = [line[line.index("Window ["):] for line in plan.splitlines() if "Window [" in line]
    out = []
    for n in nodes:
        groups = _bracket_groups(n)
        last = n[n.rindex("], [") + 4:] if "], [" in n else ""
        if groups == 1 or (groups == 2 and (" ASC" in last or " DESC" in last)):
            out.append(n)
    return out


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    assert not unpartitioned_windows(plan)


def test_scans_prune_columns(spark, data_root):
    plan = _plan(jobs.staging_measures(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert schema.count(":") == 3


def test_the_detector_sees_the_bounded_rank_window(spark, data_root):
    plan = _plan(jobs.hospital_percentile_rank(spark, f"{data_root}/sf0.001"))
    assert len(unpartitioned_windows(plan)) == 1


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.top_hospitals_per_state(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan
