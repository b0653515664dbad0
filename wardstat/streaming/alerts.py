"""Range alerts on typed landing values, appended as rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstat.functions.casts import safe_decimal, safe_int
from wardstat.spec import LOAD_STAMP
from wardstat.streaming.maintain import with_trigger

# Allowed ranges (inclusive) of the typed values; None leaves that side open.
ALERT_RULES = [
    ("star_rating", safe_int, 1, 5),
    ("answer_percent", safe_decimal, 0, 100),
    ("linear_mean_value", safe_decimal, 0, 100),
    ("response_rate_pct", safe_decimal, 0, 100),
    ("completed_surveys", safe_int, 0, None),
]


def range_alerts(landing: DataFrame) -> DataFrame:
    """One alert per landing row and typed value outside its range; NULL never alerts.

    Stateless and row-local, so the same function serves batch and streaming reads.
    """
    entries = []
    for col, cast, lo, hi in ALERT_RULES:
        v = cast(col)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (v < F.lit(lo))
        if hi is not None:
            bad = bad | (v > F.lit(hi))
        entries.append(
            F.when(
                v.isNotNull() & bad,
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.col(col).alias("raw_value"),
                    v.try_cast("decimal(20,2)").alias("value"),
                ),
            )
        )
    return landing.select(
        "facility_id", "survey_measure_id", LOAD_STAMP,
        F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("a"),
    ).select("facility_id", "survey_measure_id", LOAD_STAMP, "a.column_name", "a.raw_value", "a.value")


def stream_alerts(stream: DataFrame, path: str, checkpoint: str, wait: bool = True,
                  every: str | None = None) -> StreamingQuery:
    """Append the alerts of a landing stream to the Parquet table at `path` (exactly once)."""
    writer = (
        range_alerts(stream)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = with_trigger(writer, every).start()
    if wait and every is None:
        query.awaitTermination()
    return query
