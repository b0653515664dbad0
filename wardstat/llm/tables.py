"""Reading the stored text, page and embedding tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table `name` in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def finite_vector(vector: Column) -> Column:
    """True for vectors that are there and hold no null, NaN or infinite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))
