"""Type-2 history: one version per distinct attribute tuple with a validity interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.keys import version_key
from wardstat.operators.sequence import neighbour


def validity_interval(df: DataFrame, id_col: str, start: str, attrs: list[str], open_end: Column,
                      end: str = "valid_to", current: str = "is_current") -> DataFrame:
    """Add `end` (the next version's start, or `open_end` where there is none) and `current`.

    A next version without a start leaves the interval open; only the last one is current.

    Versions are ordered by start (NULL last), then by the attributes ascending with NULL
    first. The next version is found per (id, day of start) with a hand-off across days
    (`operators.sequence`), so an id with very many versions is not ordered by one task.
    """
    order = F.struct(F.col(start).isNull().alias("n"), F.col(start).alias("s"),
                     *[F.col(a).alias(f"a{i}") for i, a in enumerate(attrs)])
    bucket = F.struct(F.col(start).isNull().alias("n"), F.col(start).cast("date").alias("d"))
    nxt = F.struct(F.col(start).alias("s"))
    out = neighbour(df, id_col, order, bucket, nxt, "next", "__next")
    return (
        out.withColumn(end, F.coalesce(F.col("__next.s"), open_end))
        .withColumn(current, F.col("__next").isNull())
        .drop("__next")
    )


def type2_history(
    df: DataFrame,
    id_col: str,
    attrs: list[str],
    ts: str,
    open_end: Column,
    key: str = "hospital_version_key",
) -> DataFrame:
    """Rebuild the type-2 history of `id_col` from a full change log.

    Each distinct (id, attrs...) tuple is one version, starting at its earliest non-NULL
    stamp. A tuple that returns after a change is still one version. The grouping is a
    partial aggregate, so a re-sent id costs one row per map task before the shuffle; the
    window afterwards only sees the (few) versions of each id.
    """
    cols = [id_col] + attrs
    versions = df.groupBy(*cols).agg(F.min(ts).alias("valid_from"))
    versions = validity_interval(versions, id_col, "valid_from", attrs, open_end)
    return versions.select(
        version_key(id_col, "valid_from").alias(key), *cols, "valid_from", "valid_to", "is_current"
    )
