"""Newest row per key.

A row number that is only compared with 1 lets Spark keep one row per key in every task before
the shuffle. So a key that holds a large share of all rows (a runaway re-sender) never lands
whole in one task, and rows that can't win are not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.operators.relational import BROADCAST_ROWS
from wardstat.session import settled

#: More than the number of any row.
ROWS = 10**18
#: Keys that share a word of 64 bits when newest rows are told from others, and the most words sent to a task (about 0.5 GB).
WORD_KEYS, MOST_WORDS = 8, 8_000_000
#: What a missing stamp counts as: earlier than any other.
NO_STAMP = "-9999-01-01 00:00:00"


def best_struct(order: list[str], payload: list[str]) -> Column:
    """Struct whose maximum is the best row: `order` fields first, then the payload."""
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"p{i}") for i, c in enumerate(payload)]
    return F.struct(*fields)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None = None) -> DataFrame:
    """Keep, per distinct `keys` (NULL equal to NULL), the row with the greatest `order` tuple.

    `order` lists the ranking columns, most significant first, each compared descending
    with NULL last; the payload breaks what ties remain in the same way. Returns `keys` plus
    the `order` and `payload` columns of the kept row.
    """
    columns = order + [c for c in (payload or []) if c not in order and c not in keys]
    best = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in columns])
    ranked = df.select(*keys, *columns, F.row_number().over(best).alias("__rank"))
    return ranked.where("__rank = 1").drop("__rank")


def stored_latest(df: DataFrame, keys: list[str], stamp: str, ties: list[str], values: dict[str, Column]) -> DataFrame:
    """`keys`, `stamp` and `values` of the rows that `latest_per_key` keeps in the order (stamp, *ties), stored now.

    The many tie-break columns of a log matter only where the newest stamp of a key comes more than once.
    So one aggregate takes the values of a newest row, and only the keys with such a draw are ranked by all
    columns. Values of fixed width (numbers, dates) keep it a hash aggregate, which neither sorts the log nor
    shuffles more than a short row for each key and task.
    """
    columns = [*keys, stamp, *values]
    named = [v.alias(c) for c, v in values.items()]
    at = F.coalesce(stamp, F.lit(NO_STAMP).cast("timestamp_ntz")).alias("__at")
    row = F.monotonically_increasing_id().cast("decimal(18,0)").alias("__row")
    # Stamp and row number as one number: the last and the first row of the newest stamp differ in a draw.
    seconds = F.expr("CAST(CAST(__at - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    place = (seconds * 1_000_000).cast("decimal(18,0)") * F.lit(ROWS).cast("decimal(19,0)")
    rows = df.select(*keys, stamp, *named, at, row).withColumn("__place", place)
    last, first = F.max(F.col("__place") + F.col("__row")), F.max(F.col("__place") - F.col("__row"))
    newest = settled(rows.groupBy(*keys).agg(
        F.max(stamp).alias(stamp), *[F.max_by(c, "__at").alias(c) for c in values],
        ((last + first) % F.lit(ROWS).cast("decimal(19,0)") != 0).alias("__draw"),
    ))
    contested = newest.where("__draw").select(*[F.col(k).alias(f"__{k}") for k in keys])
    count = contested.count()
    if not count:
        return newest.select(*columns)
    if count > BROADCAST_ROWS:
        return settled(latest_per_key(df, keys, [stamp], ties).select(*keys, stamp, *named))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    again = latest_per_key(df.join(F.broadcast(contested), same, "left_semi"), keys, [stamp], ties)
    return newest.where("NOT __draw").select(*columns).unionByName(settled(again.select(*keys, stamp, *named)))


def newest_only(df: DataFrame, keys: list[str], stamp: str) -> DataFrame:
    """The rows of `df` with the greatest `stamp` of their `keys`, all of them, and a few of the others.

    For ranking wide rows: those of earlier loads need neither be sorted nor shuffled to lose. The newest stamps
    are found from the keys alone and sent to every task as a Bloom filter: one word of bits for `WORD_KEYS` keys.
    Rows that it can't tell from newest ones stay as well, so what is left must still be ranked.
    """
    newest = settled(df.groupBy(*keys).agg(F.max(stamp).alias(stamp)).select(F.xxhash64(*keys, stamp).alias("__mark")))
    words = F.lit(min(MOST_WORDS, newest.count() // WORD_KEYS + 1)).cast("long")
    # Three bits of the word, each placed by six bits of a second hash.
    spread = F.xxhash64("__mark")
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(spread, n).bitwiseAND(63).cast("int")) for n in (0, 6, 12)]
    marked = lambda rows: rows.withColumn("__word", F.pmod("__mark", words)).withColumn("__bits", reduce(Column.bitwiseOR, bits))
    known = marked(newest).groupBy("__word").agg(F.bit_or("__bits").alias("__known"))
    rows = marked(df.withColumn("__mark", F.xxhash64(*keys, stamp))).join(F.broadcast(known), "__word")
    return rows.where(F.col("__known").bitwiseAND(F.col("__bits")) == F.col("__bits")).select(*df.columns)


def best_of_few(df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None = None) -> DataFrame:
    """`latest_per_key` in one aggregate, for inputs with only a few rows per key (such as a
    stored winner and one new candidate), where keeping one row per task before the shuffle would not pay off."""
    payload = [c for c in (payload or []) if c not in order and c not in keys]
    best = df.groupBy(*keys).agg(F.max(best_struct(order, payload)).alias("__best"))
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"__best.o{i}").alias(c) for i, c in enumerate(order)]
    cols += [F.col(f"__best.p{i}").alias(c) for i, c in enumerate(payload)]
    return best.select(*cols)
