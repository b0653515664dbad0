"""Neighbour lookups and as-of fills along each key's ordered rows, balanced for hot keys.

A plain `lag() OVER (PARTITION BY key ORDER BY ts)` sends every row of a key to one task,
so a facility that is re-sent thousands of times would be sorted by a single task.
Here rows are windowed per (key, bucket) instead, where the bucket is a coarse function
of the order (the calendar day of a stamp). Only the first or last row of a bucket has
to look across the bucket edge, and it does so through a small per-bucket summary
(one row per key and bucket) that is windowed per key.

The bucket must never decrease as the order increases. The input is used twice, for the rows and
for the summary, so it is computed and stored first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.session import settled


def day_bucket(ts: str) -> Column:
    """Default bucket: the calendar day of a timestamp."""
    return F.col(ts).cast("date")


def _join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on (key, bucket) with NULL keys matching each other."""
    r = right.withColumnRenamed(key, "__rk").withColumnRenamed("__b", "__rb")
    cond = left[key].eqNullSafe(r["__rk"]) & (left["__b"] == r["__rb"])
    return left.join(r, cond, "left").drop("__rk", "__rb")


def neighbour(
    df: DataFrame,
    key: str,
    order: Column,
    bucket: Column,
    payload: Column,
    direction: str,
    out: str,
) -> DataFrame:
    """Add `out`: the `payload` of the row just before (direction 'previous') or just after
    ('next') each row of the same key in `order`; NULL at the key's first or last row.

    `order` must be unique within a key.
    """
    b = settled(df).withColumn("__b", bucket).withColumn("__o", order).withColumn("__p", payload)
    w = Window.partitionBy(key, "__b").orderBy("__o")
    step = F.lag("__p") if direction == "previous" else F.lead("__p")
    inside = b.withColumn("__in", step.over(w))
    pick = F.max if direction == "previous" else F.min
    edge = b.groupBy(key, "__b").agg(pick(F.struct(F.col("__o").alias("o"), F.col("__p").alias("p"))).alias("__e"))
    wb = Window.partitionBy(key).orderBy("__b")
    across = F.lag("__e.p") if direction == "previous" else F.lead("__e.p")
    edge = edge.select(key, "__b", across.over(wb).alias("__x"))
    joined = _join_on_key(inside, edge, key)
    return joined.withColumn(out, F.coalesce(F.col("__in"), F.col("__x"))).drop("__b", "__o", "__p", "__in", "__x")


def with_previous(
    df: DataFrame,
    key: str,
    ts: str,
    cols: list[str],
    bucket: Column | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add `prev_<ts>` and `prev_<col>` from the row of the same key with the next lower `ts`.

    `df` must have at most one row per (key, ts) and no NULL `ts`.
    """
    payload = F.struct(F.col(ts).alias("t"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)])
    out = neighbour(df, key, F.col(ts), day_bucket(ts) if bucket is None else bucket, payload, "previous", "__prev")
    out = out.withColumn(f"{prefix}{ts}", F.col("__prev.t"))
    for i, c in enumerate(cols):
        out = out.withColumn(f"{prefix}{c}", F.col(f"__prev.c{i}"))
    return out.drop("__prev")


def fill_forward(df: DataFrame, key: str, order: Column, bucket: Column, value: Column, out: str) -> DataFrame:
    """Add `out`: the last non-NULL `value` at or before each row of the same key in `order`."""
    b = settled(df).withColumn("__b", bucket).withColumn("__o", order).withColumn("__v", value)
    w = Window.partitionBy(key, "__b").orderBy("__o").rowsBetween(Window.unboundedPreceding, 0)
    inside = b.withColumn("__in", F.last("__v", ignorenulls=True).over(w))
    last = b.groupBy(key, "__b").agg(
        F.max(F.when(F.col("__v").isNotNull(), F.struct(F.col("__o").alias("o"), F.col("__v").alias("v")))).alias("__e")
    )
    before = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    edge = last.select(key, "__b", F.last("__e.v", ignorenulls=True).over(before).alias("__x"))
    joined = _join_on_key(inside, edge, key)
    return joined.withColumn(out, F.coalesce(F.col("__in"), F.col("__x"))).drop("__b", "__o", "__v", "__in", "__x")
