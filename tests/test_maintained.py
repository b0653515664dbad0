"""Tables kept current load by load equal a full rebuild, and changes show all at once or not at all."""

import pytest
from pyspark.sql import functions as F

from builders import T2, landing, lookup, row
from oracle import normalize
from wardstat.plans import maintained, marts, refresh, staging
from wardstat.sources.tables import read_landing, seed_load, table_path


def _rows(df):
    return normalize(tuple(r) for r in df.collect())


def test_every_load_equals_a_rebuild(spark, data_root, scratch):
    log = read_landing(spark, f"{data_root}/odd")
    states = seed_load(spark, table_path(f"{data_root}/odd", "state_regions"))
    # Loads out of order: the latest part first, then rows without a stamp and old ones, then the rest.
    late = F.coalesce(F.col("_loaded_at") >= F.lit("2025-01-01").cast("timestamp_ntz"), F.lit(False))
    odd = F.pmod(F.xxhash64("facility_id"), F.lit(3)) == 0
    seen = None
    for n, load in enumerate([log.where(late), log.where(~late & odd), log.where(~late & ~odd)]):
        maintained.take_in_load(load, states, scratch)
        seen = load if seen is None else seen.unionByName(load)
        assert _rows(maintained.current_scorecards(spark, scratch)) == _rows(refresh.compute_fact(seen, states))
        if n == 1:
            maintained.merge_loads(spark, scratch)
    assert _rows(maintained.current_responses(spark, scratch)) == _rows(staging.staging_survey_responses(log))
    assert _rows(maintained.current_history(spark, scratch)) == _rows(marts.hospital_history_scd2(log))
    before = _rows(maintained.current_scorecards(spark, scratch))
    maintained.take_in_load(log.where(odd), states, scratch)
    assert _rows(maintained.current_scorecards(spark, scratch)) == before


def test_only_touched_facilities_are_ranked(spark, scratch, monkeypatch):
    maintained.take_in_load(landing(spark, [row(), row(facility_id="010002")]), lookup(spark), scratch)
    ranked = []
    for name in ("newest_only", "stored_responses"):
        monkeypatch.setattr(maintained, name, lambda df, *by, plain=getattr(maintained, name): ranked.append({r.facility_id for r in df.collect()}) or plain(df, *by))
    built = maintained.take_in_load(landing(spark, [row(star_rating="5", _loaded_at=T2), row(facility_id=None)]), lookup(spark), scratch)
    assert ranked == [{"010001", None}, {"010001", None}]
    assert [(r.facility_id, r.overall_star_rating) for r in built.collect()] == [("010001", 5)]
    assert maintained.current_scorecards(spark, scratch).count() == 2
