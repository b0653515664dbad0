"""Staging and mart semantics on hand-made landing rows."""

import datetime as dt

from builders import T1, T2, T3, landing, lookup, row
from wardstat.operators import latest
from wardstat.plans import diagnostics, marts, staging
from wardstat.plans.checks import data_quality_report, scd2_integrity_check
from wardstat.plans.refresh import compute_models

OPEN = dt.datetime(9999, 12, 31)


def test_reload_and_newer_null_win(spark):
    lan = landing(spark, [
        row(star_rating="3", _loaded_at=T1),
        row(star_rating="4", _loaded_at=T2),
        row(survey_measure_id="H_COMP_1_A_P", star_rating=None, answer_percent="80", _loaded_at=T1),
        row(survey_measure_id="H_COMP_1_A_P", star_rating=None, answer_percent=None, _loaded_at=T2),
    ])
    got = {r.survey_measure_id: r for r in staging.staging_survey_responses(lan).collect()}
    assert got["H_STAR_RATING"].star_rating == 4
    assert got["H_COMP_1_A_P"].answer_percent is None


def test_null_stamp_ranks_last(spark):
    lan = landing(spark, [row(facility_name="Old", _loaded_at=T1), row(facility_name="Zed", _loaded_at=None)])
    assert staging.staging_hospitals(lan).first().facility_name == "Old"


def test_rename_gives_two_versions(spark):
    lan = landing(spark, [row(facility_name="A", _loaded_at=T1), row(facility_name="B", _loaded_at=T2)])
    h = sorted(marts.hospital_history_scd2(lan).collect(), key=lambda r: r.valid_from)
    assert [(r.facility_name, r.valid_from, r.valid_to, r.is_current) for r in h] == [
        ("A", T1, T2, False),
        ("B", T2, OPEN, True),
    ]


def test_revert_keeps_b_current_while_staging_shows_a(spark):
    lan = landing(spark, [
        row(facility_name="A", _loaded_at=T1),
        row(facility_name="B", _loaded_at=T2),
        row(facility_name="A", _loaded_at=T3),
    ])
    h = marts.hospital_history_scd2(lan).collect()
    assert len(h) == 2
    assert [r.facility_name for r in h if r.is_current] == ["B"]
    assert staging.staging_hospitals(lan).first().facility_name == "A"


def test_tie_at_one_stamp(spark):
    lan = landing(spark, [row(facility_name="A", _loaded_at=T1), row(facility_name="B", _loaded_at=T1)])
    assert staging.staging_hospitals(lan).first().facility_name == "B"
    hist = marts.hospital_history_scd2(lan)
    rows = {r.facility_name: r for r in hist.collect()}
    assert rows["B"].is_current and not rows["A"].is_current
    assert rows["A"].valid_from == rows["A"].valid_to
    assert rows["A"].hospital_version_key == rows["B"].hospital_version_key
    issues = {r.issue for r in scd2_integrity_check(hist).collect()}
    assert issues == {"zero_length", "shared_key"}


def test_unknown_state_and_null_county(spark):
    lan = landing(spark, [
        row(facility_id="F1", state="ZZ"),
        row(facility_id="F2", state="AL", county_parish=None),
    ])
    hospitals = staging.staging_hospitals(lan)
    geo = {r.state: r for r in marts.geography_dimension(hospitals, lookup(spark)).collect()}
    assert (geo["ZZ"].state_name, geo["ZZ"].region) == ("ZZ", "Unknown")
    assert geo["AL"].geo_key is None and geo["AL"].region == "Southeast"
    fact = {
        r.facility_id: r
        for r in marts.survey_results_fact(staging.staging_survey_responses(lan), hospitals,
                                           marts.geography_dimension(hospitals, lookup(spark))).collect()
    }
    assert fact["F2"].geo_key is None and fact["F2"].state_name is None and fact["F2"].region is None
    assert fact["F1"].region == "Unknown"


def test_null_facility_kept_in_staging_but_not_in_fact(spark):
    lan = landing(spark, [row(facility_id=None), row(facility_id="F1")])
    assert staging.staging_hospitals(lan).count() == 2
    m = compute_models(lan, lookup(spark))
    assert [r.facility_id for r in m["survey_results_fact"].collect()] == ["F1"]
    report = {(r.model, r.check, r.column_name): r for r in data_quality_report(m).collect()}
    assert len(report) == 23
    assert report[("staging_hospitals", "not_null", "facility_id")].failures == 1
    assert report[("survey_results_fact", "min_rows", None)].failures == 1


def test_unlisted_measure_gives_empty_cells_with_metadata(spark):
    lan = landing(spark, [row(survey_measure_id="X_UNLISTED", completed_surveys="120")])
    m = compute_models(lan, lookup(spark))
    f = m["survey_results_fact"].first()
    assert f.overall_star_rating is None and f.completed_surveys == 120 and f.date_key == 20230101


def test_carry_over_uses_earliest_start(spark):
    lan = landing(spark, [
        row(survey_measure_id="H_COMP_1_A_P", answer_percent="70", start_date="01/01/2022", _loaded_at=T1),
        row(survey_measure_id="H_STAR_RATING", start_date="01/01/2023", _loaded_at=T2),
    ])
    f = compute_models(lan, lookup(spark))["survey_results_fact"].first()
    assert f.nurse_comm_always_pct is not None and f.date_key == 20220101


def test_reworded_question_gives_two_measure_rows(spark):
    lan = landing(spark, [row(survey_question="Q1"), row(survey_question="Q2", _loaded_at=T2)])
    assert staging.staging_measures(lan).count() == 2


def test_range_checks_catch_planted_values(spark):
    from wardstat.plans.checks import percent_range_violations, star_range_violations

    lan = landing(spark, [
        row(facility_id=f"F{s}", star_rating=s) for s in ["0", "1", "5", "6"]
    ] + [
        row(facility_id=f"P{i}", survey_measure_id="H_COMP_1_A_P", star_rating=None, answer_percent=p)
        for i, p in enumerate(["-0.01", "0", "100", "100.01"])
    ])
    fact = compute_models(lan, lookup(spark))["survey_results_fact"]
    assert sorted(r.facility_id for r in star_range_violations(fact).collect()) == ["F0", "F6"]
    assert sorted(r.facility_id for r in percent_range_violations(fact).collect()) == ["P0", "P3"]


def test_stored_responses_settle_draws_by_all_columns(spark, monkeypatch):
    """The same rows as the view, whether draws are looked up again or the whole log is ranked."""
    log = landing(spark, [
        row(star_rating="1", _loaded_at=T2),
        row(star_rating="5", _loaded_at=T1),
        row(star_rating="4", facility_name="Beta", _loaded_at=T2),
        row(facility_id=None, star_rating="2", _loaded_at=None),
        row(facility_id=None, star_rating="3", _loaded_at=None),
        row(survey_measure_id="OTHER", star_rating=None),
    ])
    want = sorted(map(str, staging.staging_survey_responses(log).collect()))
    assert sorted(map(str, staging.stored_responses(log).collect())) == want
    assert {r.star_rating for r in staging.stored_responses(log).collect()} == {4, 3, None}
    monkeypatch.setattr(latest, "BROADCAST_ROWS", 0)
    assert sorted(map(str, staging.stored_responses(log).collect())) == want


def test_the_log_is_not_sorted_for_the_newest_responses(spark, monkeypatch):
    """Nor for their footnotes: an aggregate by hash takes them, which needs no disk for sorting."""
    plans = []
    monkeypatch.setattr(latest, "settled", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df.cache())
    log = landing(spark, [row(star_rating="1"), row(star_rating="2", star_rating_footnote="Few", _loaded_at=T2)])
    assert [r.star_rating for r in staging.stored_responses(log).collect()] == [2]
    assert [r.footnote for r in diagnostics.footnote_suppression_summary(log).collect()] == ["Few"]
    assert len(plans) == 2 and all("HashAggregate" in p and "Sort" not in p for p in plans)


def test_exact_duplicates_are_compared_in_full(spark, monkeypatch):
    log = landing(spark, [row(), row(), row(), row(city="Elsewhere"), row(facility_id=None), row(facility_id=None)])
    found = lambda: {(r.facility_id, r.copies) for r in diagnostics.landing_exact_duplicates(log).collect()}
    assert found() == {("010001", 3), (None, 2)}
    monkeypatch.setattr(diagnostics, "BROADCAST_ROWS", 0)
    assert found() == {("010001", 3), (None, 2)}


def test_hospital_rows_are_put_together_before_they_are_ranked(spark):
    """A load repeats a hospital's attributes on each of its measure rows; these are not sorted one by one."""
    log = landing(spark, [row(survey_measure_id=str(n)) for n in range(50)] + [row(city="Later", _loaded_at=T2)])
    plan = staging.staging_hospitals(log)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Window"):]
    assert [r.city for r in staging.staging_hospitals(log).collect()] == ["Later"]


def test_each_contact_of_a_facility_is_cleaned_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(diagnostics, "settled", lambda df: stored.append(df) or df)
    log = landing(spark, [row(survey_measure_id=str(n)) for n in range(50)] + [row(facility_id="2", address=None)])
    keys = {tuple(r) for r in diagnostics.facility_link_keys(log).collect()}
    assert keys == {("010001", "P|5550101"), ("010001", "A|1 MAIN ST|35000"), ("2", "P|5550101")}
    assert stored[0].count() == 2
