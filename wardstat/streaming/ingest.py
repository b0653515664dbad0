"""On-demand streaming ingest of drop files into a landing target of its own.

The stream runs with `availableNow`, processes what has arrived and stops. Progress is
durable in two places: the checkpoint (which files the source has delivered) and the
load log under the target (which file names were processed). Each micro-batch is handled
by the same idempotent per-file loader as the batch job, so replaying a batch after a
crash rewrites that batch's files instead of appending them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstat.plans.loading import (
    load_drop_files,
    prepare_load_targets,
    read_appended_landing,
    read_load_entries,
)
from wardstat.streaming.maintain import with_trigger


def ingest_drop_stream(
    listing: DataFrame,
    initial_log: DataFrame,
    target: str,
    checkpoint: str,
    wait: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Run the drop-file stream `listing` into `target/landing`, logging to `target/load_log`.

    Files named LOADED in `initial_log` count as already seen. A file name is processed at
    most once, whatever its content later; a late file is still read. By default the
    stream runs until it has caught up and stops; `every` keeps it running on that interval.
    """
    spark = listing.sparkSession
    landing_dir, log_dir = f"{target}/landing", f"{target}/load_log"
    prepare_load_targets(spark, landing_dir, log_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        first = (
            batch.withColumn("__n", F.row_number().over(Window.partitionBy("file_name").orderBy("staged_at")))
            .where(F.col("__n") == 1)
            .drop("__n")
        )
        seen = read_load_entries(batch.sparkSession, log_dir).select("file_name")
        load_drop_files(first, initial_log, landing_dir, log_dir, seen=seen)

    writer = listing.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    query = with_trigger(writer, every).start()
    if wait and every is None:
        query.awaitTermination()
    return query


def ingested_rows(listing: DataFrame, target: str) -> DataFrame:
    """Landing rows the stream has appended so far under `target`."""
    return read_appended_landing(listing.sparkSession, f"{target}/landing")
