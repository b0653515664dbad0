"""How differently the sources of a language use its terms.

The index is built in one pass. Each task collects the postings of a block of documents until
its share of memory is full, and hands the block on as runs in term order, one for each hash
shard of the terms. Each shard then merges its runs with a heap, reading them as they come, into
the frequencies of its terms. The distance of two sources starts from the value it would have if
neither used any term; every term that occurs corrects the pairs it concerns.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.tables import read_table
from wardstat.llm.windows import SPREAD
from wardstat.session import checkpoint_root

#: Bytes of text in a block (one text more at most), and hash shards of the terms.
BLOCK_BYTES, SHARDS = 1 << 24, 1024
#: Sources on each side of the pairs that are corrected together.
SIDE = 512
SCALE = 1_000_000_000
SMOOTHING = 5

#: ASCII letters in lower case; every other ASCII character parts terms, all further ones belong to them.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def share(count: np.ndarray | int, total: np.ndarray | int) -> np.ndarray | int:
    """1 + floor(10^9 * count / total), exact for counts up to `total` and totals below 9 * 10^15."""
    found, rest = 0, count
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // total, rest % total
    return found + 1


def _lists(values: pa.Array, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), values)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    return np.flatnonzero(np.diff(keys, prepend=-1))


def term_shards(terms: pa.StringArray) -> np.ndarray:
    """The hash shard of each term (none is empty), from its bytes and their places."""
    ends = np.frombuffer(terms.buffers()[1], np.int32)[terms.offset : terms.offset + len(terms) + 1].astype(np.int64)
    data = np.frombuffer(terms.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    lengths, starts = np.diff(ends), ends[:-1] - ends[0]
    powers = np.cumprod(np.full(lengths.max(), SPREAD))
    return (np.add.reduceat(data * powers[np.arange(len(data)) - np.repeat(starts, lengths)], starts) >> np.uint64(40)).astype(np.int64) % SHARDS


def block_runs(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> pa.RecordBatch | None:
    """The postings of some documents: one row for each language and shard, with its terms in order."""
    words = pc.ascii_split_whitespace(texts)
    found, of = pc.list_flatten(words), pc.list_parent_indices(words)
    there = pc.greater(pc.binary_length(found), 0)
    coded, of = found.filter(there).dictionary_encode(), of.filter(there).to_numpy()
    if not len(coded):
        return None
    shard = term_shards(coded.dictionary)
    order = pc.sort_indices(pa.table([pa.array(shard), coded.dictionary], ["shard", "term"]), [("shard", "ascending"), ("term", "ascending")]).to_numpy()
    terms, shard = coded.dictionary.take(pa.array(order)), shard[order]
    place = np.argsort(order)[coded.indices.to_numpy()]

    lang, source = langs.dictionary_encode(), sources.dictionary_encode()
    in_document, times = np.unique(of * len(terms) + place, return_counts=True)
    document, place = np.divmod(in_document, len(terms))
    key = (lang.indices.to_numpy()[document] * len(terms) + place) * len(source.dictionary) + source.indices.to_numpy()[document]
    by_key = np.argsort(key, kind="stable")
    key = key[by_key]
    posting = _starts(key)
    counts, documents = np.add.reduceat(times[by_key], posting), np.diff(np.append(posting, len(key)))
    entry_key, source_at = np.divmod(key[posting], len(source.dictionary))
    entry = _starts(entry_key)
    lang_at, place = np.divmod(entry_key[entry], len(terms))
    row = _starts(lang_at * SHARDS + shard[place])
    return pa.RecordBatch.from_pydict({
        "shard": pa.array(shard[place[row]], pa.int32()), "lang": lang.dictionary.take(pa.array(lang_at[row])), "first": terms.take(pa.array(place[row])),
        "terms": _lists(terms.take(pa.array(place)), row), "documents": _lists(pa.array(np.add.reduceat(documents, entry)), row),
        "widths": _lists(pa.array(np.diff(np.append(entry, len(posting))), pa.int32()), row),
        "sources": _lists(source.dictionary.take(pa.array(source_at)), entry[row]), "counts": _lists(pa.array(counts), entry[row]),
    })


def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of (lang, source, text) rows, a block at a time."""
    parts: list[pa.Table] = []
    size = 0

    def block() -> Iterator[pa.RecordBatch]:
        if parts:
            columns = pa.concat_tables(parts).combine_chunks()
            found = block_runs(*(pa.concat_arrays(columns[c].chunks) for c in ("lang", "source", "text")))
            parts.clear()
            if found:
                yield found

    for batch in batches:
        text = batch.column("text")
        ends = np.cumsum(pc.binary_length(text).to_numpy())
        # Every byte is replaced by one byte, so the texts keep their places.
        clean = pa.py_buffer(text.buffers()[2].to_pybytes().translate(LETTERS)) if text.buffers()[2] else None
        text = pa.Array.from_buffers(text.type, len(text), [None, text.buffers()[1], clean], offset=text.offset)
        whole = pa.table([batch.column("lang"), batch.column("source"), text], ["lang", "source", "text"])
        at = 0
        while at < len(text):
            before = int(ends[at - 1]) if at else 0
            stop = min(len(text), int(np.searchsorted(ends, before + BLOCK_BYTES - size)) + 1)
            parts.append(whole.slice(at, stop - at))
            size += int(ends[stop - 1]) - before
            at = stop
            if size >= BLOCK_BYTES:
                yield from block()
                size = 0
    yield from block()


class Run:
    """One sorted run: its terms with the documents that hold them, and the postings behind each."""

    def __init__(self, terms: list[str], documents: list[int], widths: list[int], sources: list[str], counts: list[int]):
        self.entries = zip(terms, documents, range(len(terms)))
        self.ends = [0, *accumulate(widths)]
        self.sources, self.counts = sources, counts

    def uses(self, at: int) -> Iterator[tuple[str, int]]:
        """Each source that uses the term at this place, with its count."""
        span = slice(self.ends[at], self.ends[at + 1])
        return zip(self.sources[span], self.counts[span])


def merge_runs(runs: Iterator[tuple[str, Run]], least_documents: int) -> Iterator[tuple[str, Counter]]:
    """Each term in at least `least_documents` documents with its count by source.

    Runs come by ascending first term. So terms below the next run's first one are complete, and
    only runs that overlap are held at the same time.
    """
    heap: list[tuple[str, int, int, int]] = []
    held: dict[int, Run] = {}

    def complete(before: str | None) -> Iterator[tuple[str, Counter]]:
        while heap and (before is None or heap[0][0] < before):
            term, total, met = heap[0][0], 0, []
            while heap and heap[0][0] == term:
                _, n, documents, at = heap[0]
                total += documents
                met.append((held[n], at))
                following = next(held[n].entries, None)
                if following:
                    heapq.heapreplace(heap, (following[0], n, *following[1:]))
                else:
                    heapq.heappop(heap)
                    del held[n]
            if total >= least_documents:
                uses: Counter = Counter()
                for run, at in met:
                    for source, count in run.uses(at):
                        uses[source] += count
                yield term, uses

    for n, (first, run) in enumerate(runs):
        yield from complete(first)
        held[n] = run
        _, *entry = next(run.entries)
        heapq.heappush(heap, (first, n, *entry))
    yield from complete(None)


def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, str], str, Run]]:
    """The place (shard and language), first term and run of each row."""
    names = "terms", "documents", "widths", "sources", "counts"
    for batch in batches:
        values = [batch.column(c).values.to_numpy(zero_copy_only=False).tolist() for c in names]
        ends = [batch.column(c).offsets.to_pylist() for c in names]
        for n, place in enumerate(zip(batch.column("shard").to_pylist(), batch.column("lang").to_pylist())):
            run = [v[e[n] : e[n + 1]] for v, e in zip(values, ends)]
            yield place, run[0][0], Run(*run)


def term_index(documents: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, sources, counts) of the terms in at least `least_documents` documents of their language."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, lang), runs in groupby(read_runs(batches), key=itemgetter(0)):
            found = merge_runs(((first, run) for _, first, run in runs), least_documents)
            kept = [(term, [*uses], [*uses.values()]) for term, uses in found]
            if kept:
                terms, sources, counts = zip(*kept)
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(kept), "term": terms, "sources": sources, "counts": pa.array(counts, pa.list_(pa.int64())),
                })

    run = "shard int, lang string, first string, terms array<string>, documents array<long>, widths array<int>, sources array<string>, counts array<long>"
    runs = documents.select("lang", "source", "text").mapInArrow(build_runs, run)
    return runs.repartition("shard").sortWithinPartitions("shard", "lang", "first").mapInArrow(
        merge, "lang string, term string, sources array<string>, counts array<long>"
    )


def pair_corrections(index: DataFrame, groups: dict[str, tuple[list[str], np.ndarray]], side: int = SIDE) -> DataFrame:
    """(lang, source, item, value): what the terms of `index` add to the distance of two sources.

    `groups` holds each language's sources and the total of each with smoothing. A table of sums covers
    `side` sources each way; a language with more sources has several.
    """
    shared = index.sparkSession.sparkContext.broadcast(groups)

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = {lang: {s: n for n, s in enumerate(names)} for lang, (names, _) in shared.value.items()}
        none = {lang: share(np.full(len(totals), SMOOTHING), totals) for lang, (_, totals) in shared.value.items()}
        sums: dict[tuple[str, int, int], np.ndarray] = {}

        def results() -> Iterator[pa.RecordBatch]:
            for (lang, left, right), values in sums.items():
                names = pa.array(shared.value[lang][0], pa.string())
                a, b = np.nonzero(values)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(a), pa.string()), "source": names.take(pa.array(a + left * side)), "item": names.take(pa.array(b + right * side)),
                    "value": pa.array(values[a, b]),
                })
            sums.clear()

        for batch in batches:
            for lang, left, right, sources, counts in zip(*(batch.column(c).to_pylist() for c in ("lang", "left", "right", "sources", "counts"))):
                base = none[lang]
                here = np.array([at[lang][s] for s in sources])
                used = base.copy()
                used[here] = share(np.array(counts) + SMOOTHING, shared.value[lang][1][here])
                if (lang, left, right) not in sums:
                    if len(sums) >= 16:
                        yield from results()
                    sums[lang, left, right] = np.zeros((len(base[left * side :][:side]), len(base[right * side :][:side])), np.int64)
                used_right, base_right = (x[right * side :][:side] for x in (used, base))
                rows = here[here // side == left]
                values = sums[lang, left, right]
                values[rows - left * side] += np.abs(used[rows, None] - used_right) - np.abs(base[rows, None] - base_right)
                # Sources without the term, against those with it.
                others = np.setdiff1d(np.arange(left * side, left * side + len(values)), here)
                columns = here[here // side == right]
                change = np.abs(base[others, None] - used[columns]) - np.abs(base[others, None] - base[columns])
                values[np.ix_(others - left * side, columns - right * side)] += change
        yield from results()

    sides = F.create_map(*(x for lang, (names, _) in groups.items() for x in (F.lit(lang), F.lit((len(names) - 1) // side)))) if groups else F.lit(None).cast("map<string,int>")
    each = F.explode(F.sequence(F.lit(0), sides[F.col("lang")]))
    parts = index.select("*", each.alias("left")).select("*", each.alias("right"))
    return parts.mapInArrow(correct, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of each language apart.

    A term is a run of letters and characters beyond ASCII, with A-Z in lower case. Each language
    keeps those in at least `least_documents` of its `documents` (lang, source, text). A source's
    share of a term is 1 + floor(10^9 * (count + 5) / total), with 5 added for every kept term. Part
    `pair` gives the summed difference of shares to each other source, part `term` the `top_terms`
    terms that a source uses most beyond their share in the whole language. Ranks go by
    descending value, then by item.

    Null texts, languages and sources count as empty. Repeated rows count each. A source without
    terms is compared all the same; in a language that keeps no term all distances are 0. Other
    columns are left out.

    The driver holds one short entry for each source of a language, far fewer than the pairs returned.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    index = term_index(rows, least_documents).checkpoint()
    uses = index.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("use")).select("lang", "term", "use.sources", "use.counts").toDF("lang", "term", "source", "count")
    occurring = rows.select("lang", "source").distinct()
    kept = index.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = occurring.join(uses.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").join(kept, "lang", "left")
    totals = totals.na.fill(0, ["total", "kept"]).withColumn("total", F.col("total") + SMOOTHING * F.col("kept")).checkpoint()

    by_lang = totals.where("kept > 0").orderBy("lang", "source").toPandas().groupby("lang")
    groups = {lang: (some["source"].tolist(), some["total"].to_numpy(np.int64)) for lang, some in by_lang}
    without = lambda total: F.expr(f"coalesce(1 + ({SCALE}BD * {SMOOTHING}) div nullif({total}, 0), 0)")
    other = totals.select("lang", F.col("source").alias("item"), F.col("total").alias("other"))
    pairs = totals.join(other, "lang").where("source != item").join(pair_corrections(index, groups), ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item",
                         (F.col("kept") * F.abs(without("total") - without("other")) + F.coalesce("value", F.lit(0))).alias("value"))

    whole = totals.groupBy("lang").agg(F.sum("total").alias("sources_total"), F.count("*").alias("sources"), F.first("kept").alias("kept"))
    whole = whole.select("lang", (F.col("sources_total") - SMOOTHING * F.col("kept") * (F.col("sources") - 1)).alias("lang_total"))
    in_lang = index.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("lang_count"), F.explode(F.arrays_zip("sources", "counts")).alias("use"))
    terms = in_lang.select("lang", "term", "lang_count", F.col("use.sources").alias("source"), F.col("use.counts").alias("count"))
    portion = lambda count, total: F.expr(f"1 + ({SCALE}BD * ({count} + {SMOOTHING})) div {total}")
    terms = terms.join(totals.select("lang", "source", "total"), ["lang", "source"]).join(whole, "lang").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (portion("count", "total") - portion("lang_count", "lang_total")).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = terms.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(top)


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each of them."""
    return source_divergence(read_table(spark, data_dir, "documents"))
