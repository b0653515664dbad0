"""Streams that keep stored tables current: latest responses and the type-2 history.

Each micro-batch is merged into a bucketed table by key (see `operators.upsert`). The
merges are order-free (best-ranked row wins, earliest stamp starts a version) and
idempotent, so the stored result does not depend on arrival order, batching, replays
after a failure, or stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardstat.plans.incremental import merge_history, merge_responses


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Run on demand until caught up (`every` None), or continuously every `every` (e.g. '5 minutes')."""
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def run_foreach_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    wait: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Run `handle` on every micro-batch of `stream`: until caught up, or every `every`.

    With `wait`, an on-demand run blocks until it has caught up and stopped.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = with_trigger(writer, every).start()
    if wait and every is None:
        query.awaitTermination()
    return query


def maintain_latest_responses(stream: DataFrame, table: str, checkpoint: str, buckets: int | None = None,
                              wait: bool = True, every: str | None = None) -> StreamingQuery:
    """Keep the latest raw response per (facility, measure) at `table` as landing rows stream in."""
    return run_foreach_batch(stream, lambda batch, _id: merge_responses(batch, table, buckets), checkpoint, wait, every)


def maintain_history(stream: DataFrame, table: str, checkpoint: str, buckets: int | None = None,
                     wait: bool = True, every: str | None = None) -> StreamingQuery:
    """Keep the type-2 hospital history at `table` current as landing rows stream in, late rows included."""
    return run_foreach_batch(stream, lambda batch, _id: merge_history(batch, table, buckets), checkpoint, wait, every)
