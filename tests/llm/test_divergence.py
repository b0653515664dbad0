"""Distances of sources and their marked terms against a plain count over small made-up documents."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wardstat.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {n: n + 32 for n in range(65, 91)}
DOCUMENTS = "lang string, source string, text string, term string, rank int"


def plain(rows, least, top):
    holders, uses, found = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        uses[lang, source].update(terms)
        holders[lang].update(set(terms))
    for lang in {lang for lang, _ in uses}:
        kept = [t for t, n in holders[lang].items() if n >= least]
        counts = {source: c for (at, source), c in uses.items() if at == lang}
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for source in counts:
            apart = [(-sum(abs(p[source][t] - p[o][t]) for t in kept), o.encode()) for o in counts if o != source]
            marked = [(q[t] - p[source][t], t.encode()) for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(apart)), ("term", sorted(marked)[:top])):
                found += [(lang, source, part, item.decode(), -value, n) for n, (value, item) in enumerate(items, 1)]
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    words = ["the", "The", "ÉTÉ", "été", "naïve", "\U0001f600x", "￮", "don't", "a1b", "x" * 300, "日本", "of", "zu"]
    text = lambda: " ".join(rng.choice(words, rng.integers(0, 30)))
    found = [(lang, source, text()) for lang in ("en", "de") for source in ("a", "b", "c") for _ in range(15)]
    # A hot source, odd ones, sources without terms, and a language that keeps none.
    found += [("en", "hot", text()) for _ in range(60)] + [("en", None, text()), ("en", "", None), ("en", "mute", "123 ..."), (None, None, "the"), (None, "b", "")]
    return found + found[:3]


def test_divergence_equals_plain_counts(spark, rows):
    documents = spark.createDataFrame([(*r, "t", 1) for r in rows], DOCUMENTS).repartition(5)
    found = divergence.source_divergence(documents, least_documents=5, top_terms=4)
    assert Counter(map(tuple, found.collect())) == Counter(plain(rows, 5, 4))
    assert divergence.source_divergence(documents.limit(0)).count() == 0


def test_many_sources_are_compared_in_parts(spark):
    index = spark.createDataFrame([("en", "x", list("abd"), [5, 1, 7]), ("en", "y", ["e"], [3])], "lang string, term string, sources array<string>, counts array<long>")
    groups = {"en": (list("abcde"), np.array([15, 11, 10, 17, 13]))}
    whole, parts = ({tuple(r) for r in divergence.pair_corrections(index, groups, side).collect() if r.value} for side in (512, 2))
    assert whole == parts and len(whole) > 10


def test_small_blocks_merge_to_the_same_counts(rows, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 700)
    lang, source, text = ([r[c] or "" for r in rows] for c in range(3))
    batch = pa.RecordBatch.from_pydict({"lang": lang, "source": source, "text": text})
    runs = list(divergence.build_runs(iter([batch.slice(0, 40), batch.slice(40)])))
    assert len(runs) > 10
    met, places = {}, defaultdict(list)
    for place, first, run in divergence.read_runs(iter(runs)):
        places[place].append((first, run))
    for (_, at), some in places.items():
        for term, uses in divergence.merge_runs(iter(sorted(some, key=lambda r: r[0])), 1):
            assert (at, term) not in met
            met[at, term] = uses
    want = defaultdict(Counter)
    for at, s, t in zip(lang, source, text):
        for term in TERM.findall(t):
            want[at, term.translate(LOWER)][s] += 1
    assert met == want


def test_shares_are_exact():
    rng = np.random.default_rng(6)
    for total in rng.integers(1, 9 * 10**15, 200).tolist():
        count = int(rng.integers(0, total + 1))
        assert divergence.share(count, total) == 1 + 10**9 * count // total
