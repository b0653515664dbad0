"""Reading a folder of drop CSV files with Spark's CSV reader, and appending it to landing.

This is the plain file-reader path: one `spark.read.csv` over the folder, NULL tokens
and load stamps applied in a single projection, widths enforced by failing the load. It
suits deployments where the drop zone is a folder and an over-wide field should stop the
whole load; `sources.drop_files` gives per-file rejection and record numbers instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.text import null_sentinels
from wardstat.spec import DROP_FILE_SCHEMA, LANDING_COLUMNS, LANDING_WIDTHS, LOAD_STAMP, NULL_TOKENS


def csv_scan(spark: SparkSession, path: str, schema: T.StructType = DROP_FILE_SCHEMA, multi_line: bool = True) -> DataFrame:
    """Read CSV files by position as text with one header line.

    Fields may be double-quoted with doubled quotes inside; short records are padded with
    NULL and extra fields dropped (PERMISSIVE mode with an explicit schema). `multi_line`
    keeps quoted line breaks inside their field; it also keeps each file in one task.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def apply_null_tokens(df: DataFrame, tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Turn the NULL tokens into NULL in every column, in one projection."""
    return df.select(*[null_sentinels(c, tokens).alias(c) for c in df.columns])


def stamp_load_time(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Add the load stamp: `at` if given, else each source file's modification time.

    Stamping by file keeps files of one load apart; a single `current_timestamp()` would
    give every file of a run the same stamp.
    """
    stamp = at if at is not None else F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return df.withColumn(LOAD_STAMP, stamp)


def enforce_widths(df: DataFrame, widths: list[tuple[str, int]] = LANDING_WIDTHS) -> DataFrame:
    """Fail the job when a field is longer than its declared width (a cast to a shorter
    text type would not check anything)."""
    checked = []
    for c, w in widths:
        msg = F.concat(F.lit(f"{c} is longer than {w} characters: "), F.col(c))
        checked.append(F.when(F.length(c) > w, F.raise_error(msg)).otherwise(F.col(c)).alias(c))
    rest = [F.col(c) for c in df.columns if c not in dict(widths)]
    return df.select(*checked, *rest)


def append_load(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Append every CSV file under `path` to the landing Parquet table at `target`.

    NULL tokens, the per-file load stamp and the width check are one projection over the
    scan, so the load is a single pass with no shuffle. Earlier loads in `target` stay.
    Returns the loaded rows.
    """
    scanned = csv_scan(spark, path)
    rows = enforce_widths(
        stamp_load_time(apply_null_tokens(scanned).select("*", scanned["_metadata"])).drop("_metadata")
    ).select(*LANDING_COLUMNS)
    rows.write.mode("append").parquet(target)
    return rows
