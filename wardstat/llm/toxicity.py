"""Toxic documents found by a classifier chain.

The chain predicts one category after another. Each linear model also sees the probabilities
of the categories before it. For its training these come from models that did not see the
row in question, so later models learn how far earlier predictions can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.linear import LinearModel, fitted_on_sample, grams
from wardstat.llm.tables import read_table

#: Bytes of the n-grams: word stems, and whole beginnings of words.
WIDTHS = (5, 8)
FOLDS = 3


class ClassifierChain:
    """Models of the categories in order; a category with a single class gets its constant rate."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray):
        self.models: list[LinearModel | float] = []
        earlier = np.zeros((len(texts), 0))
        fold = np.arange(len(texts)) % FOLDS
        for n in range(labels.shape[1]):
            y = labels[:, n]
            self.models.append(self._model(texts, earlier, y))
            if n + 1 < labels.shape[1]:
                held_out = np.zeros(len(texts))
                for f in range(FOLDS):
                    rest, own = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                    model = self._model([texts[i] for i in rest], earlier[rest], y[rest])
                    held_out[own] = self._predict(model, [texts[i] for i in own], earlier[own])
                earlier = np.column_stack([earlier, held_out])

    @staticmethod
    def _model(texts: list[np.ndarray], earlier: np.ndarray, y: np.ndarray) -> LinearModel | float:
        return LinearModel(texts, earlier, y) if len(set(y.tolist())) > 1 else float(y.mean()) if len(y) else 0.0

    @staticmethod
    def _predict(model: LinearModel | float, texts: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        return np.full(len(texts), model) if isinstance(model, float) else model.probabilities(texts, earlier)

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One row a text, one column a category."""
        seen, found = [grams(t, WIDTHS) for t in texts], np.zeros((len(texts), 0))
        for model in self.models:
            found = np.column_stack([found, self._predict(model, seen, found)])
        return found


def fit_chain(documents: DataFrame, labels: DataFrame, categories: list[str]) -> ClassifierChain:
    """A chain over `categories`, the 0/1 columns of `labels` (doc_id, ...), in that order.

    Fitted on a bounded sample of labelled documents; without any, all probabilities are 0.
    """

    def fit(texts: list[np.ndarray], values: list[tuple]) -> ClassifierChain:
        order = np.random.default_rng(0).permutation(len(texts))
        rows = np.array(values, np.int64).reshape(len(texts), len(categories))
        return ClassifierChain([texts[i] for i in order], rows[order])

    return fitted_on_sample(documents, labels, categories, WIDTHS, fit)


def category_probabilities(spark: SparkSession, chain: ClassifierChain, text: str = "text") -> Column:
    """The probability of each category for the text column, as an array; null texts count as empty."""
    shared = spark.sparkContext.broadcast(chain)

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = [shared.value.probabilities(texts.iloc[at : at + 256].tolist()) for at in range(0, len(texts), 256)]
            yield pd.Series([p for r in rows for p in r], dtype=object)

    return score(text)


def label_categories(labels: DataFrame) -> DataFrame:
    """The labels as categories: whether a text is poor, which tells much about toxicity, and toxic."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")


def toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """The chain fitted on the stored labels: poor texts first, then toxic ones."""
    labels = label_categories(read_table(spark, data_dir, "labels"))
    return fit_chain(read_table(spark, data_dir, "documents"), labels, ["poor", "toxic"])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its category probabilities and whether it counts as toxic (0.5 or more)."""
    chance = category_probabilities(spark, toxicity_chain(spark, data_dir))
    scored = read_table(spark, data_dir, "documents").select("doc_id", chance.alias("chance"))
    return scored.select("doc_id", F.col("chance")[0].alias("poor"), F.col("chance")[1].alias("toxic"), (F.col("chance")[1] >= 0.5).alias("is_toxic"))
