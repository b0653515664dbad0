"""Hourly ingest monitor maintained from the landing stream.

Exact distinct counts are not available as a streaming aggregate, and keying state by
hour would put a whole quarterly load (a large share of all rows) into one task. The state is
therefore a table partitioned by load date: row counts per hour and batch, and the distinct
(hour, facility) and (hour, measure) pairs, all reduced with partial aggregation. A micro-batch
reads and replaces only the load dates it touches, in the state and in the hourly result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardstat.functions.casts import hour_start
from wardstat.session import settled
from wardstat.spec import LOAD_STAMP
from wardstat.streaming.maintain import run_foreach_batch

MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("facilities", T.LongType(), True),
        T.StructField("measures", T.LongType(), True),
        T.StructField("null_ids", T.LongType(), True),
    ]
)


def hourly_counts(landing: DataFrame) -> DataFrame:
    """The monitor computed in one batch pass over landing rows (NULL stamps ignored)."""
    rows = landing.where(F.col(LOAD_STAMP).isNotNull()).withColumn("window_start", hour_start(LOAD_STAMP))
    return rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("facility_id").alias("facilities"),
        F.count_distinct("survey_measure_id").alias("measures"),
        F.count(F.when(F.col("facility_id").isNull(), F.lit(1))).alias("null_ids"),
    )


# What each hour has seen: its batches with their row counts, its facilities and its measures.
STATE_SCHEMA = "window_start timestamp_ntz, kind string, value string, rows bigint, null_ids bigint, load_date date"


def _seen(batch: DataFrame, batch_id: int) -> DataFrame:
    """The state rows of one micro-batch, in a single pass over it."""
    kinds = {"batch": F.lit(str(batch_id)), "facility": F.col("facility_id"), "measure": F.col("survey_measure_id")}
    seen = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in kinds.items()])
    return (
        batch.where(F.col(LOAD_STAMP).isNotNull())
        .select(hour_start(LOAD_STAMP).alias("window_start"), F.col("facility_id").isNull().alias("no_id"),
                F.explode(seen).alias("seen"))
        .where("seen.value IS NOT NULL")
        .groupBy("window_start", "seen.kind", "seen.value")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("no_id").alias("null_ids"))
        .withColumn("load_date", F.col("window_start").cast("date"))
    )


def _replace_dates(df: DataFrame, path: str) -> None:
    """Replace the load dates present in `df`, keeping all others."""
    (
        df.hint("rebalance", "load_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(path)
    )


def _stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at `path`; empty when nothing is stored."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def state_of_dates(spark: SparkSession, root: str, dates: list) -> DataFrame:
    """The stored state of some load dates; other dates' folders are not read."""
    return _stored(spark, f"{root}/state", STATE_SCHEMA).where(F.col("load_date").isin(dates))


def monitor_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one micro-batch into the monitor state under `root` and refresh the hours of its load dates.

    A replayed batch brings the rows it brought before, which changes nothing.
    """
    spark = batch.sparkSession
    new = settled(_seen(batch, batch_id))
    # One value per calendar day.
    dates = [r.load_date for r in new.select("load_date").distinct().collect()]
    state = settled(
        state_of_dates(spark, root, dates).unionByName(new)
        .groupBy("load_date", "window_start", "kind", "value")
        .agg(F.max("rows").alias("rows"), F.max("null_ids").alias("null_ids"))
    )
    _replace_dates(state, f"{root}/state")
    of_batch = F.col("kind") == "batch"
    hours = state.groupBy("load_date", "window_start").agg(
        F.sum(F.when(of_batch, F.col("rows"))).alias("rows"),
        F.count_if(F.col("kind") == "facility").alias("facilities"),
        F.count_if(F.col("kind") == "measure").alias("measures"),
        F.sum(F.when(of_batch, F.col("null_ids"))).alias("null_ids"),
    )
    _replace_dates(hours, f"{root}/hourly")


def run_load_monitor(stream: DataFrame, root: str, checkpoint: str, wait: bool = True,
                     every: str | None = None) -> StreamingQuery:
    """Maintain the hourly monitor under `root/hourly` from a landing stream."""
    return run_foreach_batch(stream, lambda batch, bid: monitor_batch(batch, bid, root), checkpoint, wait, every)


def read_monitor(spark: SparkSession, root: str) -> DataFrame:
    """The hourly monitor table maintained under `root`."""
    return _stored(spark, f"{root}/hourly", MONITOR_SCHEMA).select(*MONITOR_SCHEMA.names)
