"""Embedding search and dedup against brute force, and web archives against their pages."""

import gzip
import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm import vector_dedup, warc
from wardstat.session import work_folder

VECTORS = "vec_id long, embedding array<float>, label int, id long, copies string"


def made_up_vectors(count=400, width=16):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(count, width))
    base[100:160] = base[0] + rng.normal(scale=0.08, size=(60, width))  # near copies
    base[160:200] = base[1]  # equal rows
    return base.astype(np.float32).tolist()


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(n, v, n % 2 if n >= 200 else 0, 1, "x") for n, v in enumerate(made_up_vectors())]
    width = len(rows[0][1])
    odd = [None, [0.0] * width, [float("nan")] * width, [None] * width, [float("inf")] * width, [1.0], [], rows[0][1]]
    rows += [(1000 + n, v, 0, 1, "x") for n, v in enumerate(odd)] + [(1100, rows[0][1], None, None, None)]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def usable(row):
    return row.embedding and all(x is not None and np.isfinite(x) for x in row.embedding)


def test_vector_groups(vectors):
    rows = vectors.collect()
    zero = lambda r: not any(r.embedding)
    good = [r for r in rows if usable(r) and r.label is not None and not zero(r)]
    links = {r.vec_id: set() for r in rows}
    for a in good:
        for b in good:
            if a.vec_id != b.vec_id and a.label == b.label and len(a.embedding) == len(b.embedding):
                x, y = np.array(a.embedding, float), np.array(b.embedding, float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                    links[a.vec_id].add(b.vec_id)
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(vectors).collect()}
    assert set(found) == set(links)
    assert all(found[i].n_links <= len(links[i]) for i in links)
    assert sum(r.n_links for r in found.values()) >= 0.9 * sum(map(len, links.values()))
    assert found[1001].n_links == 0 and found[1100].component_id == 1100
    assert found[199].component_id == 1 and not found[199].kept
    assert vector_dedup.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_all_links_are_found_across_many_lists(spark, monkeypatch):
    # Made-up vectors around a few directions, spread so that many pairs are just close enough to link.
    monkeypatch.setattr(vector_dedup, "LIST_ROWS", 8)
    rng = np.random.default_rng(2)
    points = (np.repeat(rng.normal(size=(4, 12)), 400, axis=0) + rng.normal(scale=0.25, size=(1600, 12))).astype(np.float32)
    unit = vector_dedup.unit(points)
    near = unit @ unit.T >= 0.93
    rows = spark.createDataFrame([(n, v, 0) for n, v in enumerate(points.tolist())], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(rows).collect()}
    assert [found[n].n_links for n in range(1600)] == (near.sum(1) - 1).tolist()
    group = np.arange(1600)
    for _ in range(50):
        group = np.where(near, group, 1600).min(1)
    assert [found[n].component_id for n in range(1600)] == group.tolist()


def test_recall_on_stored_vectors(spark, data_root):
    path = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{path}/embeddings.parquet").where("embedding IS NOT NULL AND label IS NOT NULL").collect()
    ids, labels = np.array([r.vec_id for r in rows]), np.array([r.label for r in rows])
    unit = vector_dedup.unit(np.array([r.embedding for r in rows]))
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    found = {r.vec_id: r.n_links for r in vector_dedup.embedding_groups(spark, path).collect()}
    want = dict(zip(ids.tolist(), (near.sum(1) - 1).tolist()))
    assert all(found[i] <= n for i, n in want.items())
    assert sum(found.values()) >= 0.9 * sum(want.values())


# Made-up pages: copies above and below 100 bytes, null fields, an address with spaces and line breaks.
PAGES = [(3, "http://a.example/3", "é" * 60), (1, "http://a.example/1", "é" * 60), (2, None, "é" * 60), (4, "http://a.example/x y\r\nz", None),
         (5, "", ""), (6, "u", "short"), (7, "u", "short"), (8, "u", "long " * 300_000), (None, "u", "é" * 60)]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("own"))
    folder = work_folder(spark, "archives")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == payload
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {2: 1, 3: 1}
    empty = work_folder(spark, "archives")
    assert warc.read_archives(warc.write_archives(pages.limit(0), empty), empty).count() == 0


def test_damaged_archives_are_noticed():
    record = warc.warc_record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"payload\r\n", b"pay1oad\r\n"))
    with pytest.raises(ValueError):
        list(warc.read_members(io.BytesIO(gzip.compress(record)[:-9])))
