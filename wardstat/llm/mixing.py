"""Mixing documents so that domains reach target weights, with soft membership.

A classifier fitted on labelled documents gives each document a share in every domain.
Projected-gradient least squares then finds how often each document is to be read, so that the
expected tokens of each domain meet their targets with the least change for any token. A step
needs only a few sums for each domain from all documents, and a document's rate follows from its
own shares and the steps so far. So no rates are stored or exchanged between steps.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.linear import LinearModel, fitted_on_sample, grams
from wardstat.llm.tables import read_table
from wardstat.session import checkpoint_root

#: Share of all tokens each language is to have.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
#: Bytes of the n-grams that tell languages apart.
WIDTHS = (5,)
#: Labelled documents of each domain that the classifier is fitted on at most.
SAMPLE = 1000
#: Steps at most, and the part of all tokens by which a domain may miss its target.
STEPS, TOLERANCE = 60, 1e-4
#: Steps without a smaller miss after which targets count as out of reach.
PATIENCE = 5
#: Targets are out of reach, too, once they would take this many times the tokens that clearly told domains need.
MOST_GROWTH = 10
#: Lengths tried for each step. Documents held at the least rate don't follow, so the others may have far to go.
LENGTHS = (1, 4, 16, 64)


class DomainClassifier:
    """One linear model for each domain; a text's shares are their probabilities scaled to sum to 1."""

    def __init__(self, texts: list[np.ndarray], domains: list[str]):
        own = np.array(domains, object)
        nothing = np.zeros((len(texts), 0))
        self.names = sorted(set(domains)) or ["all"]
        self.models = [LinearModel(texts, nothing, (own == n).astype(int)) for n in self.names] if len(self.names) > 1 else []

    @cached_property
    def weighed(self) -> np.ndarray:
        """Whether any of the models weighs an n-gram; the others are left out before the models look."""
        return np.any([m.column >= 0 for m in self.models], axis=0)

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """One row a text, one column a domain."""
        if not self.models:
            return np.ones((len(texts), 1))
        every, nothing = (grams(t, WIDTHS) for t in texts), np.zeros((len(texts), 0))
        seen = [g[self.weighed[g]] for g in every]
        found = np.column_stack([m.probabilities(seen, nothing) for m in self.models]) + 1e-9
        return found / found.sum(1, keepdims=True)


@dataclass
class Mix:
    """The domains, their classifier, the least rate allowed, and the gradient steps found so far.

    `miss` is the largest part of all tokens by which a domain still misses its target.
    """

    domains: list[str]
    classifier: DomainClassifier
    least_rate: float
    steps: list[np.ndarray] = field(default_factory=list)
    miss: float = 0.0


def reading_rates(shares: np.ndarray, steps: list[np.ndarray], least_rate: float) -> np.ndarray:
    """How often each document is read: start at once, follow each step, stay above the least rate."""
    rate = np.ones(len(shares))
    for step in steps:
        rate = np.maximum(least_rate, rate - shares @ step)
    return rate


def document_shares(spark: SparkSession, mix: Mix, text: str = "text") -> Column:
    """The text's words and its share in each domain, as struct<tokens, shares>; a null text has no words."""
    classifier = spark.sparkContext.broadcast(mix.classifier)

    @F.pandas_udf("tokens long, shares array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            values = texts.tolist()
            shares = [row for at in range(0, len(values), 256) for row in classifier.value.shares(values[at : at + 256])]
            yield pd.DataFrame({"tokens": [len((t or "").split()) for t in values], "shares": pd.Series(shares, dtype=object)})

    return measure(text)


def document_rate(mix: Mix, shares: str | Column) -> Column:
    """The reading rate that follows from a document's shares."""
    steps, least_rate = list(mix.steps), mix.least_rate

    @F.pandas_udf("double")
    def rate(values: pd.Series) -> pd.Series:
        return pd.Series(reading_rates(np.stack(values.to_numpy()), steps, least_rate) if len(values) else [], dtype=float)

    return rate(shares)


def text_rate(spark: SparkSession, mix: Mix, text: str = "text") -> Column:
    """The reading rate of the text, whose shares are found on the way.

    One function instead of two in a row: each of those would hold a Python worker of its own.
    """
    classifier = spark.sparkContext.broadcast(mix.classifier)
    steps, least_rate = list(mix.steps), mix.least_rate

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = (texts.iloc[at : at + 256].tolist() for at in range(0, len(texts), 256))
            yield pd.Series([r for p in parts for r in reading_rates(classifier.value.shares(p), steps, least_rate)], dtype=float)

    return rate(text)


def copies(rate: Column, key: Column) -> Column:
    """A whole number of readings whose mean over many documents is `rate`; `key` decides the rounding."""
    return F.floor(rate + F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20)).cast("int")


def fit_mix(documents: DataFrame, labels: DataFrame, weights: dict[str, float], least_rate: float = 1.0) -> tuple[Mix, DataFrame]:
    """The mix that gives the domains of `weights` their share of all tokens, and what it was fitted on.

    `documents` has doc_id and text, `labels` doc_id and domain; labelled rows of other domains are
    ignored, and domains without any row drop out, the weights of the others growing in
    proportion. With a `least_rate` of 1 no document is lost: the total grows until the domain
    that is most over its weight fits, and the others are read more often. With 0 the total stays.

    Where no rates give every domain its share, as with few documents that the classifier can't tell apart, the
    closest ones found are kept, with a warning; `Mix.miss` says how far off they are.

    The second result holds (doc_id, measured.tokens, measured.shares) for each row. Without
    labelled documents there is one domain and every rate is 1.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    fit = lambda texts, values: DomainClassifier(texts, [d for (d,) in values])
    classifier = fitted_on_sample(documents, labels.where(F.col("domain").isin(list(weights))), ["domain"], WIDTHS, fit, SAMPLE)
    names = classifier.names
    mix = Mix(names, classifier, least_rate)
    measured = documents.select("doc_id", document_shares(spark, mix).alias("measured")).checkpoint()
    tokens, share = F.col("measured.tokens"), [F.col("measured.shares")[d] for d in range(len(names))]

    def totals(*values: Column) -> np.ndarray:
        return np.array([v or 0.0 for v in measured.agg(*(F.sum(v) for v in values)).first()], float)

    now = totals(*(tokens * s for s in share))
    if now.sum() == 0 or len(names) == 1:
        return mix, measured
    part = np.array([weights[n] for n in names]) / sum(weights[n] for n in names)
    target = part * (max(now / part) if least_rate >= 1 else now.sum())
    # Steps are measured against how much all documents together move each domain.
    reach = totals(*(tokens * a * b for a in share for b in share)).reshape(len(names), -1)
    reach += np.eye(len(names)) * 1e-9 * np.trace(reach)

    def totals_after(steps: list[np.ndarray]) -> np.ndarray:
        """The tokens of each domain once each of `steps` is taken, one row a step, in one pass."""
        rates = [document_rate(replace(mix, steps=[*mix.steps, s]), F.col("measured.shares")).alias(f"rate_{n}") for n, s in enumerate(steps)]
        sums = [F.sum(tokens * s * F.col(f"rate_{n}")) for n in range(len(steps)) for s in share]
        return np.array(measured.select("measured", *rates).agg(*sums).first(), float).reshape(len(steps), -1)

    miss = lambda: np.abs(now - target).max() / target.sum()
    mix.miss, reached, most = miss(), 0, MOST_GROWTH * target.sum()
    while mix.miss > TOLERANCE and len(mix.steps) < min(STEPS, reached + PATIENCE):
        steps = [n * np.linalg.solve(reach, now - target) for n in LENGTHS]
        after = totals_after(steps)
        best = np.argmin([left @ np.linalg.solve(reach, left) for left in after - target])
        if not after[best].sum() <= most:
            break
        mix.steps.append(steps[best])
        now = after[best]
        if least_rate >= 1:
            # Reading some documents more often adds to every domain they have a share in, and nothing can be taken back.
            target = part * max(now / part)
        if miss() < mix.miss:
            mix.miss, reached = miss(), len(mix.steps)
    # Steps that came no closer don't count.
    del mix.steps[reached:]
    if mix.miss > TOLERANCE:
        warnings.warn(f"the documents cannot be mixed to their targets: a domain misses its own by {mix.miss:.2%} of all tokens", stacklevel=2)
    return mix, measured


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document that the stored labels call good, as its domain."""
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    return read_table(spark, data_dir, "documents").select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, share in each language, reading rate and whole number of readings."""
    mix, measured = fit_mix(read_table(spark, data_dir, "documents"), language_labels(spark, data_dir), LANGUAGE_WEIGHTS)
    shares = F.struct(*(F.col("measured.shares")[n].alias(d) for n, d in enumerate(mix.domains)))
    rated = measured.select("doc_id", F.col("measured.tokens").alias("n_tokens"), shares.alias("shares"), document_rate(mix, F.col("measured.shares")).alias("rate"))
    return rated.withColumn("copies", copies(F.col("rate"), F.col("doc_id")))
