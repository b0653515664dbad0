"""Fixed facts about the patient-survey data: landing layout, widths, measures and rules.

Everything here is data, so the operators elsewhere stay generic and take these
values as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landing columns in CSV order with their declared maximum widths in characters.
LANDING_WIDTHS: list[tuple[str, int]] = [
    ("facility_id", 10),
    ("facility_name", 200),
    ("address", 300),
    ("city", 100),
    ("state", 5),
    ("zip_code", 10),
    ("county_parish", 100),
    ("telephone_number", 20),
    ("survey_measure_id", 50),
    ("survey_question", 500),
    ("survey_answer_desc", 500),
    ("star_rating", 20),
    ("star_rating_footnote", 50),
    ("answer_percent", 20),
    ("answer_percent_footnote", 50),
    ("linear_mean_value", 20),
    ("completed_surveys", 20),
    ("completed_surveys_fn", 50),
    ("response_rate_pct", 20),
    ("response_rate_pct_fn", 50),
    ("start_date", 20),
    ("end_date", 20),
]

TEXT_COLUMNS: list[str] = [name for name, _ in LANDING_WIDTHS]
LOAD_STAMP = "_loaded_at"
LANDING_COLUMNS: list[str] = TEXT_COLUMNS + [LOAD_STAMP]

# The 22 text fields of a drop file, read by position as strings.
DROP_FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS])

LANDING_SCHEMA = T.StructType(
    DROP_FILE_SCHEMA.fields + [T.StructField(LOAD_STAMP, T.TimestampNTZType(), True)]
)

# Field texts that the loader turns into NULL (exact match, no trimming or case folding).
NULL_TOKENS: list[str] = ["Not Available", "Not Applicable", ""]

# The eight hospital attribute columns, in landing order.
HOSPITAL_COLUMNS: list[str] = [
    "facility_id",
    "facility_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county_parish",
    "telephone_number",
]
HOSPITAL_ATTRIBUTES: list[str] = HOSPITAL_COLUMNS[1:]

RESPONSE_KEYS: list[str] = ["facility_id", "survey_measure_id"]
# Tie-break columns for the newest response: every text column except the key, in landing order.
RESPONSE_TIEBREAK: list[str] = [c for c in TEXT_COLUMNS if c not in RESPONSE_KEYS]

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType(), True),
        T.StructField("state_name", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
    ]
)
UNKNOWN_REGION = "Unknown"

# Open end of the newest hospital version.
OPEN_END = "9999-12-31 00:00:00"
# Text layout of a load stamp inside the hospital version key.
VERSION_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Domain rules: first match wins; patterns are SQL LIKE patterns matched case-sensitively.
DOMAIN_RULES: list[tuple[list[str], str]] = [
    (["H_COMP_1%", "H_NURSE%"], "Nurse Communication"),
    (["H_COMP_2%", "H_DOCTOR%"], "Doctor Communication"),
    (["H_COMP_5%"], "Staff Responsiveness"),
    (["H_COMP_6%", "H_MED_FOR%", "H_SIDE_EFFECTS%"], "Medicine Communication"),
    (["H_CLEAN%"], "Cleanliness"),
    (["H_QUIET%"], "Quietness"),
    (["H_HSP_RATING%"], "Overall Rating"),
    (["H_RECMND%"], "Recommendation"),
    (["H_DISCH%", "H_SYMPTOMS%"], "Discharge Information"),
]
# Checked after the pattern rules, as an exact match.
OVERALL_STAR_ID = "H_STAR_RATING"
OVERALL_STAR_DOMAIN = "Overall Star Rating"
OTHER_DOMAIN = "Other"

# Value-type rules: suffix patterns, first match wins, else PERCENT.
TYPE_RULES: list[tuple[str, str]] = [
    ("%LINEAR_SCORE", "LINEAR_SCORE"),
    ("%STAR_RATING", "STAR_RATING"),
]
DEFAULT_TYPE = "PERCENT"
MEASURE_TYPES: list[str] = ["PERCENT", "LINEAR_SCORE", "STAR_RATING"]

# Scorecard pivot map in output order: (measure id, typed value column, scorecard column).
# 54 percents, 9 linear scores and 10 star ratings.
PIVOT_MAP: list[tuple[str, str, str]] = [
    ("H_STAR_RATING", "star_rating", "overall_star_rating"),
    ("H_COMP_1_A_P", "answer_percent", "nurse_comm_always_pct"),
    ("H_COMP_1_U_P", "answer_percent", "nurse_comm_usually_pct"),
    ("H_COMP_1_SN_P", "answer_percent", "nurse_comm_sometimes_never_pct"),
    ("H_COMP_1_LINEAR_SCORE", "linear_mean_value", "nurse_comm_linear_score"),
    ("H_COMP_1_STAR_RATING", "star_rating", "nurse_comm_star_rating"),
    ("H_NURSE_RESPECT_A_P", "answer_percent", "nurse_respect_always_pct"),
    ("H_NURSE_RESPECT_U_P", "answer_percent", "nurse_respect_usually_pct"),
    ("H_NURSE_RESPECT_SN_P", "answer_percent", "nurse_respect_sometimes_never_pct"),
    ("H_NURSE_LISTEN_A_P", "answer_percent", "nurse_listen_always_pct"),
    ("H_NURSE_LISTEN_U_P", "answer_percent", "nurse_listen_usually_pct"),
    ("H_NURSE_LISTEN_SN_P", "answer_percent", "nurse_listen_sometimes_never_pct"),
    ("H_NURSE_EXPLAIN_A_P", "answer_percent", "nurse_explain_always_pct"),
    ("H_NURSE_EXPLAIN_U_P", "answer_percent", "nurse_explain_usually_pct"),
    ("H_NURSE_EXPLAIN_SN_P", "answer_percent", "nurse_explain_sometimes_never_pct"),
    ("H_COMP_2_A_P", "answer_percent", "doctor_comm_always_pct"),
    ("H_COMP_2_U_P", "answer_percent", "doctor_comm_usually_pct"),
    ("H_COMP_2_SN_P", "answer_percent", "doctor_comm_sometimes_never_pct"),
    ("H_COMP_2_LINEAR_SCORE", "linear_mean_value", "doctor_comm_linear_score"),
    ("H_COMP_2_STAR_RATING", "star_rating", "doctor_comm_star_rating"),
    ("H_DOCTOR_RESPECT_A_P", "answer_percent", "doctor_respect_always_pct"),
    ("H_DOCTOR_RESPECT_U_P", "answer_percent", "doctor_respect_usually_pct"),
    ("H_DOCTOR_RESPECT_SN_P", "answer_percent", "doctor_respect_sometimes_never_pct"),
    ("H_DOCTOR_LISTEN_A_P", "answer_percent", "doctor_listen_always_pct"),
    ("H_DOCTOR_LISTEN_U_P", "answer_percent", "doctor_listen_usually_pct"),
    ("H_DOCTOR_LISTEN_SN_P", "answer_percent", "doctor_listen_sometimes_never_pct"),
    ("H_DOCTOR_EXPLAIN_A_P", "answer_percent", "doctor_explain_always_pct"),
    ("H_DOCTOR_EXPLAIN_U_P", "answer_percent", "doctor_explain_usually_pct"),
    ("H_DOCTOR_EXPLAIN_SN_P", "answer_percent", "doctor_explain_sometimes_never_pct"),
    ("H_COMP_5_A_P", "answer_percent", "staff_responsive_always_pct"),
    ("H_COMP_5_U_P", "answer_percent", "staff_responsive_usually_pct"),
    ("H_COMP_5_SN_P", "answer_percent", "staff_responsive_sometimes_never_pct"),
    ("H_COMP_5_LINEAR_SCORE", "linear_mean_value", "staff_responsive_linear_score"),
    ("H_COMP_5_STAR_RATING", "star_rating", "staff_responsive_star_rating"),
    ("H_COMP_6_Y_P", "answer_percent", "med_comm_yes_pct"),
    ("H_COMP_6_N_P", "answer_percent", "med_comm_no_pct"),
    ("H_COMP_6_LINEAR_SCORE", "linear_mean_value", "med_comm_linear_score"),
    ("H_COMP_6_STAR_RATING", "star_rating", "med_comm_star_rating"),
    ("H_MED_FOR_A_P", "answer_percent", "med_purpose_always_pct"),
    ("H_MED_FOR_U_P", "answer_percent", "med_purpose_usually_pct"),
    ("H_MED_FOR_SN_P", "answer_percent", "med_purpose_sometimes_never_pct"),
    ("H_SIDE_EFFECTS_A_P", "answer_percent", "side_effects_always_pct"),
    ("H_SIDE_EFFECTS_U_P", "answer_percent", "side_effects_usually_pct"),
    ("H_SIDE_EFFECTS_SN_P", "answer_percent", "side_effects_sometimes_never_pct"),
    ("H_CLEAN_HSP_A_P", "answer_percent", "cleanliness_always_pct"),
    ("H_CLEAN_HSP_U_P", "answer_percent", "cleanliness_usually_pct"),
    ("H_CLEAN_HSP_SN_P", "answer_percent", "cleanliness_sometimes_never_pct"),
    ("H_CLEAN_LINEAR_SCORE", "linear_mean_value", "cleanliness_linear_score"),
    ("H_CLEAN_STAR_RATING", "star_rating", "cleanliness_star_rating"),
    ("H_QUIET_HSP_A_P", "answer_percent", "quietness_always_pct"),
    ("H_QUIET_HSP_U_P", "answer_percent", "quietness_usually_pct"),
    ("H_QUIET_HSP_SN_P", "answer_percent", "quietness_sometimes_never_pct"),
    ("H_QUIET_LINEAR_SCORE", "linear_mean_value", "quietness_linear_score"),
    ("H_QUIET_STAR_RATING", "star_rating", "quietness_star_rating"),
    ("H_DISCH_A_P", "answer_percent", "discharge_agree_pct"),
    ("H_DISCH_SN_P", "answer_percent", "discharge_disagree_pct"),
    ("H_COMP_7_SA", "answer_percent", "discharge_strongly_agree_pct"),
    ("H_COMP_7_D_SD", "answer_percent", "discharge_disagree_strongly_pct"),
    ("H_COMP_7_LINEAR_SCORE", "linear_mean_value", "discharge_linear_score"),
    ("H_COMP_7_STAR_RATING", "star_rating", "discharge_star_rating"),
    ("H_SYMPTOMS_A_P", "answer_percent", "symptoms_always_pct"),
    ("H_SYMPTOMS_U_P", "answer_percent", "symptoms_usually_pct"),
    ("H_SYMPTOMS_SN_P", "answer_percent", "symptoms_sometimes_never_pct"),
    ("H_HSP_RATING_9_10", "answer_percent", "overall_rating_9_10_pct"),
    ("H_HSP_RATING_7_8", "answer_percent", "overall_rating_7_8_pct"),
    ("H_HSP_RATING_0_6", "answer_percent", "overall_rating_0_6_pct"),
    ("H_HSP_RATING_LINEAR_SCORE", "linear_mean_value", "overall_rating_linear_score"),
    ("H_HSP_RATING_STAR_RATING", "star_rating", "overall_rating_star"),
    ("H_RECMND_DY", "answer_percent", "recommend_definitely_pct"),
    ("H_RECMND_PY", "answer_percent", "recommend_probably_pct"),
    ("H_RECMND_DN", "answer_percent", "recommend_no_pct"),
    ("H_RECMND_LINEAR_SCORE", "linear_mean_value", "recommend_linear_score"),
    ("H_RECMND_STAR_RATING", "star_rating", "recommend_star_rating"),
]

PIVOT_IDS: list[str] = [m for m, _, _ in PIVOT_MAP]
MEASURE_COLUMNS: list[str] = [out for _, _, out in PIVOT_MAP]
STAR_COLUMNS: list[str] = [out for _, v, out in PIVOT_MAP if v == "star_rating"]
LINEAR_SCORE_COLUMNS: list[str] = [out for _, v, out in PIVOT_MAP if v == "linear_mean_value"]

# Domain of each of the nine linear-score scorecard columns.
LINEAR_SCORE_DOMAINS: list[tuple[str, str]] = [
    ("Nurse Communication", "nurse_comm_linear_score"),
    ("Doctor Communication", "doctor_comm_linear_score"),
    ("Staff Responsiveness", "staff_responsive_linear_score"),
    ("Medicine Communication", "med_comm_linear_score"),
    ("Cleanliness", "cleanliness_linear_score"),
    ("Quietness", "quietness_linear_score"),
    ("Discharge Information", "discharge_linear_score"),
    ("Overall Rating", "overall_rating_linear_score"),
    ("Recommendation", "recommend_linear_score"),
]

# Answer-percent groups that should add up to about 100, by group name: every
# always/usually/sometimes-never triple of the scorecard, then the four other answer sets.
PERCENT_GROUPS: list[tuple[str, list[str]]] = [
    (c[: -len("_always_pct")], [c, c.replace("_always_pct", "_usually_pct"), c.replace("_always_pct", "_sometimes_never_pct")])
    for c in MEASURE_COLUMNS
    if c.endswith("_always_pct")
] + [
    ("med_comm", ["med_comm_yes_pct", "med_comm_no_pct"]),
    ("overall_rating", ["overall_rating_9_10_pct", "overall_rating_7_8_pct", "overall_rating_0_6_pct"]),
    ("recommend", ["recommend_definitely_pct", "recommend_probably_pct", "recommend_no_pct"]),
    ("discharge", ["discharge_agree_pct", "discharge_disagree_pct"]),
]

# Fact descriptor columns ahead of the measures, and the survey metadata behind them.
FACT_KEYS: list[str] = [
    "hospital_key",
    "date_key",
    "geo_key",
    "facility_id",
    "facility_name",
    "city",
    "state",
    "state_name",
    "region",
]
FACT_METADATA: list[str] = ["completed_surveys", "response_rate_pct", "survey_start_date", "survey_end_date"]
FACT_COLUMNS: list[str] = FACT_KEYS + MEASURE_COLUMNS + FACT_METADATA

# Smallest scorecard table the quality checks accept.
MIN_FACT_ROWS = 4000
