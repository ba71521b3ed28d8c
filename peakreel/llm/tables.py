"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table for broadcast if it has at most ``max_rows`` rows; leave it to the planner otherwise.

    Counting runs the plan once, so pass a checkpointed table.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
