"""Inputs shared by the jobs: the day's on-demand rows and the default day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.functions.logfile import folder_matches, log_date
from peakreel.operators.audience import on_demand
from peakreel.sources import tables


def latest_day(log: DataFrame) -> str:
    """The latest day folder present in the log (the default day of the daily jobs).

    Only the file-name column is read; the answer is one short string.
    """
    row = log.select(F.max(log_date("log_file")).alias("d")).first()
    if row is None or row["d"] is None:
        raise FileNotFoundError("the log holds no rows")
    return row["d"]


def resolve_day(spark: SparkSession, root: str, day: str | None) -> str:
    """``day``, or else the log's latest day; a log stored by day names it without being read."""
    if day is not None:
        return day
    days = tables.log_days(spark, root)
    return days[-1] if days else latest_day(tables.bookmarks(spark, root))


def on_demand_day(spark: SparkSession, root: str, day: str | None) -> tuple[DataFrame, str]:
    """On-demand rows of the day folder ``day`` (or a day pattern), and the day used."""
    day = resolve_day(spark, root, day)
    return on_demand(tables.bookmarks(spark, root, day).where(folder_matches(day))), day
