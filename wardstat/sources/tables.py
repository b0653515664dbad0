"""Typed reads of the stored tables. Schemas are always explicit, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardstat.spec import LANDING_SCHEMA, LOOKUP_SCHEMA

DROP_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("staged_at", T.TimestampNTZType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)

# A thousand years: a stream would otherwise skip files much older than the newest one.
ANY_AGE = "365000d"

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("last_load_time", T.TimestampNTZType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("row_parsed", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("first_error", T.StringType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table `name` in `data_dir` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table by name, with an explicit schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_stream(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table at `path` as a stream: a folder of part files matching `glob`, or one file.

    File streams read folders only, so a table stored as one file is read from its parent
    folder by its name.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        path, glob = place.getParent().toString(), place.getName()
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_landing(spark: SparkSession, data_dir: str, name: str = "survey_landing") -> DataFrame:
    """The append-only landing table: 22 text fields and the load stamp."""
    return table_scan(spark, data_dir, name, LANDING_SCHEMA)


def read_drop_listing(spark: SparkSession, data_dir: str, name: str = "survey_files") -> DataFrame:
    """A stored drop-zone listing: file name, staging time and whole-file text."""
    return table_scan(spark, data_dir, name, DROP_LISTING_SCHEMA)


def read_load_log(spark: SparkSession, data_dir: str, name: str = "load_history") -> DataFrame:
    """The loader's per-file log of load attempts."""
    return table_scan(spark, data_dir, name, LOAD_LOG_SCHEMA)


def seed_load(spark: SparkSession, path: str, schema: T.StructType = LOOKUP_SCHEMA) -> DataFrame:
    """Load the state lookup from CSV (with a header line) or Parquet, as text, unchanged."""
    if path.lower().endswith(".csv"):
        return spark.read.schema(schema).csv(path, header=True, quote='"', escape='"')
    return spark.read.schema(schema).parquet(path)
