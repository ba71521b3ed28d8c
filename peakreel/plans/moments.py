"""Find highlights over all days of the log: peak moments, best reels and standout minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakreel.functions.mediatime import position_seconds
from peakreel.operators import moments as M
from peakreel.operators.audience import on_demand
from peakreel.sources import tables


def _positions(spark: SparkSession, root: str) -> DataFrame:
    rows = on_demand(tables.bookmarks(spark, root)).where("content_id IS NOT NULL")
    return rows.select("content_id", "user_id", position_seconds("media_time").alias("pos_sec")).where("pos_sec IS NOT NULL")


def peak_moments(spark: SparkSession, root: str) -> DataFrame:
    """The three minutes of each title that most viewers watched, starting at any second."""
    return M.peak_moments(_positions(spark, root).where("user_id != ''"))


def best_reel_clips(spark: SparkSession, root: str) -> DataFrame:
    """For each title, one to three clips of any length that hold the most plays within three minutes."""
    return M.best_reels(_positions(spark, root).select("content_id", "pos_sec"))


def standout_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The minutes of each title with more viewers than their place in it explains."""
    return M.standout_minutes(_positions(spark, root).where("user_id != ''"))
