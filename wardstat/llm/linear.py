"""Linear text classifiers over hashed byte n-grams, fitted on a bounded sample.

A text is the set of its hashed windows of a few bytes in lower case, which covers word stems
in any language. Fitting keeps the n-grams that tell the classes apart best and weighs them by
ridge logistic regression; classifying a text then costs one table look-up a byte.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.windows import byte_windows

BUCKET_BITS = 22
#: N-grams a model keeps, and the ridge penalty.
KEPT, RIDGE = 400, 1.0
#: Labelled rows a model is fitted on at most, for each combination of labels.
SAMPLE = 2500
#: Parts in which the labels of one combination are cut down to a sample.
SHARES = 64

Model = TypeVar("Model")


def grams(text: str | None, widths: tuple[int, ...]) -> np.ndarray:
    """The hashed n-grams of `widths` bytes at each place of a text."""
    data = b" " + (text or "").encode().lower().replace(b"\n", b" ")
    return np.concatenate([(byte_windows(data, w) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for w in widths])


class LinearModel:
    """Weights of the kept n-grams, of further numeric inputs, and a constant."""

    def __init__(self, texts: list[np.ndarray], extra: np.ndarray, labels: np.ndarray):
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for text, side in zip(texts, labels):
            counts[int(side), text] += 1
        # N-grams of fewer than 3 texts say little. Others are ranked by the squared difference of
        # their rates in the two classes, in standard errors.
        common = np.flatnonzero(counts.sum(0) >= 3)
        sizes = np.maximum(np.bincount(labels, minlength=2), 1)
        rates = counts[:, common] / sizes[:, None]
        shared = counts[:, common].sum(0) / sizes.sum()
        strength = (rates[1] - rates[0]) ** 2 / (shared * (1 - shared) + 1e-3)
        self.kept = common[np.argsort(-strength, kind="stable")[:KEPT]]
        self.weights = self._fit(self._inputs(texts, extra), labels.astype(float))

    @cached_property
    def column(self) -> np.ndarray:
        """The input of each n-gram, -1 for those not kept."""
        column = np.full(1 << BUCKET_BITS, -1, np.int16)
        column[self.kept] = np.arange(len(self.kept))
        return column

    def __getstate__(self) -> dict:
        """A model travels without its look-up table, which the receiver builds when it first needs it."""
        return {"kept": self.kept, "weights": self.weights}

    def _inputs(self, texts: list[np.ndarray], extra: np.ndarray) -> np.ndarray:
        out = np.zeros((len(texts), KEPT + extra.shape[1] + 1))
        for row, text in zip(out, texts):
            found = self.column[text]
            row[found[found >= 0]] = 1
        out[:, KEPT:-1] = extra
        out[:, -1] = 1
        return out

    @staticmethod
    def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Newton steps on the penalised likelihood; the constant is hardly penalised."""
        penalty = np.full(x.shape[1], RIDGE)
        penalty[-1] = 1e-3
        weights = np.zeros(x.shape[1])
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (y - p) - penalty * weights
            step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope)
            weights += step
            if np.abs(step).max() < 1e-4:
                break
        return weights

    def probabilities(self, texts: list[np.ndarray], extra: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self._inputs(texts, extra) @ self.weights, -30, 30)))


def fitted_on_sample(documents: DataFrame, labels: DataFrame, names: list[str], widths: tuple[int, ...],
                     fit: Callable[[list[np.ndarray], list[tuple]], Model], most: int = SAMPLE) -> Model:
    """What `fit` makes of the distinct n-grams and label values of at most `most` documents for each combination of labels.

    `labels` has doc_id and the columns `names`; rows with a null label are left out. Documents are
    picked by a hash of their id, so the same table gives the same sample. Its size is bounded, so one
    task fits the model; the driver gets the model only.
    """
    known = labels.select("doc_id", *names).dropna().distinct()
    # Each combination is first cut down in SHARES parts, so that the task which picks from the rest
    # sees at most SHARES * most narrow rows, however many labels there are.
    picked = known.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    for parts in ([*names, "_part"], names):
        order = Window.partitionBy(*parts).orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = picked.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most).drop("_n")
    picked = picked.drop("_part")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.unique(grams(t.as_py(), widths)).tobytes() for t in batch.column("text")], pa.binary()), *(batch.column(n) for n in ("_place", *names))],
                ["grams", "_place", *names],
            )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, values = [], []
        for batch in batches:
            texts += [np.frombuffer(g.as_buffer(), np.int32) for g in batch.column("grams")]
            values += zip(*(batch.column(n).to_pylist() for n in names))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts, values))], pa.binary())], ["model"])

    # The sample has a fixed size for each combination of labels, so it can go to every task.
    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", F.monotonically_increasing_id().alias("_place"), *names)
    kinds = ", ".join(f"`{n}` {rows.schema[n].dataType.simpleString()}" for n in names)
    sample = rows.mapInArrow(measure, f"grams binary, _place long, {kinds}").repartition(1).sortWithinPartitions("_place")
    found = sample.mapInArrow(train, "model binary").first()
    # Without any row there may be no task either.
    return pickle.loads(found.model) if found else fit([], [])
