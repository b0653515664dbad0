"""Entity resolution against a plain union-find over the same links."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from wardstat.operators.graph import linked_components
from wardstat.plans.diagnostics import facility_entity_resolution, facility_link_keys
from wardstat.sources.tables import read_landing


def _union_find(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        g = min(members)
        for m in members:
            out[m] = (g, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    landing = read_landing(spark, f"{data_root}/{folder}")
    ids = [r[0] for r in landing.where("facility_id IS NOT NULL").select("facility_id").distinct().collect()]
    by_key = {}
    for r in facility_link_keys(landing).collect():
        by_key.setdefault(r.key, []).append(r.facility_id)
    pairs = [(m[0], x) for m in by_key.values() for x in m[1:]]
    want = _union_find(ids, pairs)
    got = {r.facility_id: (r.group_id, r.group_size) for r in facility_entity_resolution(landing).collect()}
    assert got == want


def test_key_rules(spark):
    from builders import landing, row

    # Made-up phone numbers and addresses.
    lan = landing(spark, [
        row(facility_id="A", telephone_number="(555) 010-1234", address="1 Main  St", zip_code="35000-1234"),
        row(facility_id="B", telephone_number="555.010.1234", address="9 Oak St", zip_code="35000"),
        row(facility_id="C", telephone_number="12345", address=" 1 main st ", zip_code="35000"),
        row(facility_id="D", telephone_number="12345", address="7 Pine St", zip_code="99999"),
    ])
    got = {r.facility_id: (r.group_id, r.group_size) for r in facility_entity_resolution(lan).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1)}


def test_components_are_joined_without_broadcasts(spark, monkeypatch):
    """A broadcast would hold a whole table of links in the driver."""
    hints = []
    plain = DataFrame.join
    monkeypatch.setattr(DataFrame, "join", lambda left, right, *a, **k: hints.append(right._jdf.queryExecution().logical().toString()) or plain(left, right, *a, **k))
    links = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a long, b long")
    assert {tuple(r) for r in linked_components(links).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}
    assert hints and all("merge" in h for h in hints)
