"""Streaming reads of the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.sources.tables import table_stream
from wardstat.spec import LANDING_SCHEMA


def landing_stream(
    spark: SparkSession, path: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landing table at `path`, one Parquet file or a folder of them (matching `glob`), as a stream.

    New files are picked up in the order they appear; each file is read once, tracked by
    the query's checkpoint.
    """
    return table_stream(spark, path, LANDING_SCHEMA, glob, max_files_per_trigger)
