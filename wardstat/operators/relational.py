"""Lookups in small tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Most rows of short keys that are sent to every task to pick rows of a far larger table.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark `df` for broadcast only after proving it holds at most `max_rows` rows.

    The check reads at most `max_rows + 1` rows. Past the bound the frame is returned
    unhinted, and Spark's size-based join selection (and AQE) picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    defaults: dict[str, Column],
) -> DataFrame:
    """Left lookup on one key; each looked-up column falls back to its default when unmatched.

    `lookup` must be unique on `on`. Default expressions may refer to columns of `df`.
    """
    names = [c for c in lookup.columns if c != on]
    renamed = lookup.select(F.col(on).alias("__lk"), *[F.col(c).alias(f"__lk_{c}") for c in names])
    joined = df.join(renamed, df[on] == renamed["__lk"], "left")
    out = [F.col(c) for c in df.columns if c not in defaults]
    for c in names:
        fallback = defaults.get(c)
        val = F.col(f"__lk_{c}")
        out.append((F.coalesce(val, fallback) if fallback is not None else val).alias(c))
    return joined.select(*out)
