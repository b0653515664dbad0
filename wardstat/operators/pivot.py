"""Long-to-wide pivot with conditional aggregates (one shuffle, map-side combine)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_cells(id_col: str, spec: list[tuple[str, str, str]]) -> list[Column]:
    """One `max(value if id = m)` per (measure id, value column, output column) of `spec`."""
    return [F.max(F.when(F.col(id_col) == F.lit(m), F.col(v))).alias(out) for m, v, out in spec]


def pivot_measures(
    df: DataFrame,
    keys: list[str],
    id_col: str,
    spec: list[tuple[str, str, str]],
    extra: list[Column] | None = None,
) -> DataFrame:
    """Long rows to one wide row per `keys`; a measure that is missing gives NULL.

    Unlike `GroupedData.pivot`, which needs an extra pass to find pivot values, this is
    a single hash aggregate with a partial step before the shuffle. `extra` aggregates
    (for example survey metadata over all measures) ride along in the same pass.
    """
    return df.groupBy(*keys).agg(*pivot_cells(id_col, spec), *(extra or []))
