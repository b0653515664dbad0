"""DuckDB reference SQL for the models and reports, one `.sql` file per query beside its code.

Each statement reads the stored tables registered as views under their own names
(`survey_landing`, `state_regions`, `survey_files`, `load_history`) and states what the
matching Spark job returns; the test suite compares the two. A statement may name one of
the six models as if it were a table: the model's own statement is then put in front of
it as a common table expression, so every returned text runs on the stored tables alone.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

# Models that other statements may read by name, in dependency order.
MODELS = [
    "staging_hospitals",
    "staging_measures",
    "staging_survey_responses",
    "geography_dimension",
    "hospital_history_scd2",
    "survey_results_fact",
]


# Jobs that keep a model current some other way return exactly what the model's statement does.
SAME_RESULT = {
    "scorecard_incremental_refresh": "survey_results_fact",
    "scd2_incremental_merge": "hospital_history_scd2",
    "streaming_hospital_history": "hospital_history_scd2",
    "responses_incremental_upsert": "staging_survey_responses",
    "streaming_latest_responses": "staging_survey_responses",
}


def _text(name: str) -> str:
    return (SQL_DIR / f"{SAME_RESULT.get(name, name)}.sql").read_text()


def _body(sql: str) -> str:
    """The statement without its leading comment lines."""
    lines = sql.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def reference_sql(name: str) -> str:
    """The self-contained reference SQL for query `name`."""
    body = _body(_text(name))
    used = [m for m in MODELS if m != name and re.search(rf"\b{m}\b", body)]
    if not used:
        return body + "\n"
    ctes = ",\n".join(f"{m} AS (\n{_body(_text(m))}\n)" for m in used)
    lead = re.match(r"(?is)^\s*WITH\b", body)
    if lead:
        return f"WITH {ctes},\n{body[lead.end():]}\n"
    return f"WITH {ctes}\n{body}\n"


def all_reference_sql() -> dict[str, str]:
    """Every reference statement by query name."""
    names = sorted([*SAME_RESULT, *(p.stem for p in SQL_DIR.glob("*.sql"))])
    return {name: reference_sql(name) for name in names}
