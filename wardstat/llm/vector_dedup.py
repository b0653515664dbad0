"""Near-duplicate embeddings by product quantisation.

Unit vectors fall into coarse inverted lists. What a vector differs from its list's centre is
stored as one short code for each subspace. A vector looks into every list that can hold a
neighbour of it, where tables of its distances to all codewords give the approximate distance to
each entry. As every entry also stores its coding error, the triangle inequality keeps each true
neighbour of a list among the candidates, and these are compared exactly. So no link is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import finite_vector, read_table
from wardstat.operators.graph import linked_components
from wardstat.session import checkpoint_root

#: The index is fitted on this many vectors at most, with one list for so many rows of a label.
SAMPLE, LIST_ROWS, MOST_LISTS = 16384, 4096, 4096
SUBSPACES, CODEWORDS = 8, 64
#: Rows of an inverted list, and vectors looking into it, that one task compares at a time.
BLOCK, ASKING = 4096, 16384


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows in double precision at length 1."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each row of `a` to each row of `b`."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means centres, starting from points picked with a fixed seed."""
    found = points[np.random.default_rng(0).permutation(len(points))[:count]]
    for _ in range(rounds):
        nearest = squared_distances(points, found).argmin(1)
        sizes = np.bincount(nearest, minlength=len(found))
        order = np.argsort(nearest, kind="stable")
        sums = np.add.reduceat(points[order], np.minimum(np.cumsum(sizes) - sizes, len(points) - 1))
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


class Quantiser:
    """Coarse centres and the codewords of residuals for vectors of one length."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.coarse = centres(sample, lists)
        rest = sample - self.coarse[squared_distances(sample, self.coarse).argmin(1)]
        self.spaces = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.words = [centres(rest[:, s], CODEWORDS) for s in self.spaces]

    def probes(self, vectors: np.ndarray, reach: float) -> list[list[int]]:
        """The lists that each vector looks into for others within `reach`: its own, then later ones.

        Entries of another list lie beyond the plane halfway between both centres, so a list whose
        plane is out of reach holds no neighbour. Of two lists, the vectors of the earlier one
        look into the later one, hence each pair is met.
        """
        found = []
        for start in range(0, len(vectors), 1024):
            away = squared_distances(vectors[start : start + 1024], self.coarse)
            home = away.argmin(1)
            apart = np.sqrt(squared_distances(self.coarse[home], self.coarse))
            # The small addend covers rounding where two centres nearly coincide.
            near = away - away.min(1)[:, None] <= 2 * apart * reach + 1e-9
            found += [[h, *(np.flatnonzero(n[h + 1 :]) + h + 1).tolist()] for h, n in zip(home.tolist(), near)]
        return found

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of residuals and the length of what the codes leave out."""
        codes = np.stack([squared_distances(rest[:, s], w).argmin(1) for s, w in zip(self.spaces, self.words)], axis=1)
        coded = np.concatenate([w[codes[:, n]] for n, w in enumerate(self.words)], axis=1)
        return codes, np.linalg.norm(rest - coded, axis=1)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each residual to each coded entry, summed from one table a subspace."""
        tables = (squared_distances(rest[:, s], w) for s, w in zip(self.spaces, self.words))
        return np.sqrt(sum(table[:, codes[:, n]] for n, table in enumerate(tables)))


def link_reach(least: float) -> float:
    """The distance of unit vectors whose cosine is `least`, with room for rounding."""
    return np.sqrt(max(0, 2 - 2 * least)) + 1e-6


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of `count` nodes over the links (a, b)."""
    label = np.arange(count)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def _compare(quantisers: dict[int, Quantiser], least: float):
    reach = link_reach(least)

    def compare(key: tuple, asking: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        """Links found in one block of a list: what they add to each row's count, and its group there."""
        empty = pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        if asking.empty or listed.empty:
            return empty
        at = int(key[2])
        quantiser = quantisers[int(key[0])]
        queries, entries = (unit(np.stack(t["embedding"].to_numpy())) for t in (asking, listed))
        codes, left_out = quantiser.encode(entries - quantiser.coarse[at])
        query_ids, entry_ids = asking["id"].to_numpy(), listed["id"].to_numpy()
        ids, where = np.unique(np.concatenate([query_ids, entry_ids]), return_inverse=True)
        query_at, entry_at = where[: len(query_ids)], where[len(query_ids) :]
        # Entries don't look into the lists before their own, so they won't find these links themselves.
        query_copies = asking["copies"].to_numpy() * (asking["home"].to_numpy() != at)
        entry_copies = listed["copies"].to_numpy()
        links, root = np.zeros(len(ids)), np.arange(len(ids))
        for start in range(0, len(queries), 256):
            some = queries[start : start + 256]
            near = quantiser.distances(some - quantiser.coarse[at], codes) <= reach + left_out
            q, e = np.nonzero(near & (query_ids[start : start + 256, None] != entry_ids))
            for n in range(0, len(q), 1 << 16):
                i, j = q[n : n + (1 << 16)], e[n : n + (1 << 16)]
                linked = np.einsum("ij,ij->i", some[i], entries[j]) >= least
                i, j = i[linked] + start, j[linked]
                if len(i):
                    a, b = query_at[i], entry_at[j]
                    links += np.bincount(a, entry_copies[j], len(ids)) + np.bincount(b, query_copies[i], len(ids))
                    root = _roots(len(ids), root[a], root[b])[root]
        met = (links > 0) | (root != np.arange(len(ids)))
        return pd.DataFrame({"id": ids[met], "links": links[met].astype("int64"), "root": ids[root[met]]})

    return compare


def _fit(distinct: DataFrame, rows: int) -> dict[int, Quantiser]:
    """A quantiser for each length of vector, fitted on a sample of at most `SAMPLE` vectors.

    `rows` is the number of vectors of the largest label, as each label has its own entries in a list.
    Lengths that the sample misses are rare; their vectors share one list and are compared all the same.
    """
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).toPandas()["embedding"]
    lists = max(1, min(MOST_LISTS, -(-rows // LIST_ROWS)))
    by_width = {w: unit(np.stack(v.to_numpy())) for w, v in sample.groupby(sample.map(len))}
    missed = distinct.select(F.size("embedding").alias("w")).distinct().where(~F.col("w").isin(list(by_width) or [0]))
    return {w: Quantiser(v, lists) for w, v in by_width.items()} | {r.w: Quantiser(np.ones((1, r.w)), 1) for r in missed.collect()}


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `vectors` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine in double precision is at least
    `least_cosine`. Every link is found. `n_links` counts the other rows linked directly, `component_id` is the smallest vec_id reachable, itself included, and `kept` marks
    the rows that carry their component's id. Vectors that are null, zero, or hold null or
    non-finite components, and rows with a null label or vec_id, link with nothing. Vectors of
    different length don't link. Other columns are left out.

    Equal vectors are compared once and weighted by their copies. Lists are split into blocks
    of bounded size, and a block returns counts and groups, not pairs.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select("vec_id", "label", "embedding")
    usable = rows.where(
        finite_vector(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    )
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    quantisers = spark.sparkContext.broadcast(_fit(distinct, largest))
    reach = link_reach(least_cosine)

    @F.pandas_udf("array<int>")
    def probes(embedding: pd.Series) -> pd.Series:
        widths, out = embedding.map(len).to_numpy(), [None] * len(embedding)
        for width in set(widths.tolist()):
            at = np.flatnonzero(widths == width)
            for i, found in zip(at.tolist(), quantisers.value[width].probes(unit(np.stack(embedding.to_numpy()[at])), reach)):
                out[i] = found
        return pd.Series(out, dtype=object)

    listed = distinct.select("*", F.size("embedding").alias("width"), probes("embedding").alias("probes")).withColumn("home", F.col("probes")[0])
    listed = listed.checkpoint()
    lists = ["width", "label", "list"]
    blocks = listed.select("width", "label", "home", F.explode("probes").alias("list")).groupBy(*lists).agg(
        F.ceil(F.count_if(F.col("list") == F.col("home")) / BLOCK).alias("entry_blocks"), F.ceil(F.count("*") / ASKING).alias("query_blocks")
    ).where("entry_blocks > 0")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    key = [*lists, "entry_block", "query_block"]
    entries = listed.withColumn("list", F.col("home")).join(blocks, lists).select("*", own("entry_blocks").alias("entry_block"), every("query_blocks").alias("query_block"))
    asking = listed.withColumn("list", F.explode("probes")).join(blocks, lists).select("*", own("query_blocks").alias("query_block"), every("entry_blocks").alias("entry_block"))

    def compare(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _compare(quantisers.value, least_cosine)(key, a, b)

    # Aliases tell the columns of the two sides apart, which come from one table.
    columns = [F.col(c).alias(c) for c in (*key, "id", "copies", "embedding", "home")]
    found = (
        asking.select(columns).groupBy(*key).cogroup(entries.select(columns).groupBy(*key))
        .applyInPandas(compare, "id long, links long, root long").checkpoint()
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = linked_components(found, "id", "root").withColumnRenamed("node", "id")
    classes = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = usable.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.join(usable.select("vec_id").distinct(), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and near-duplicate group of every embedding, at a cosine of 0.93 and more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least_cosine=0.93)
