"""Approximate audience and position figures with fixed memory per group.

These jobs answer the exact jobs' questions when exact distinct counts are too
costly at catalogue scale. Their results are estimates, so they have no
expected-result SQL; tests check them against exact figures within the stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.functions.logfile import log_date, log_hour
from peakreel.functions.mediatime import clip_bounds
from peakreel.operators import histogram as H
from peakreel.operators import sketches as S
from peakreel.operators.audience import on_demand
from peakreel.plans.common import on_demand_day
from peakreel.sources import tables


def approx_program_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct on-demand viewers per day and program (HLL sketches per title, merged)."""
    rows = on_demand(tables.bookmarks(spark, root)).withColumn("log_date", log_date("log_file"))
    return S.program_viewer_estimates(rows, tables.vod(spark, root), ["log_date"]).select(
        "log_date", "program_id", "viewers_est")


def approx_title_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Plays and estimated distinct viewers per title over the whole log span.

    Daily sketches are built first and merged across days, the way stored daily
    sketches would be combined for any span.
    """
    rows = on_demand(tables.bookmarks(spark, root)).withColumn("log_date", log_date("log_file"))
    daily = S.title_sketches(rows, ["log_date"])
    return S.merge_sketches(daily, ["content_id"]).select("content_id", "plays", "viewers_est")


def approx_median_position(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Per title: number of positioned rows of a day and the approximate median position."""
    rows, _ = on_demand_day(spark, root, day)
    positioned = H.with_positions(rows).where(F.col("content_id").isNotNull() & F.col("pos_sec").isNotNull())
    return S.median_positions(positioned)


def approx_peak_minutes(spark: SparkSession, root: str, day: str | None = None, k: int = H.DEFAULT_K) -> DataFrame:
    """Each title's k most played minutes of a day from a fixed-size frequency sketch per title.

    Memory per title is fixed (``operators.sketches.TRACKED_MINUTES``), instead of one counter per
    distinct minute; equal counts may order differently from an exact ranking.
    """
    rows, _ = on_demand_day(spark, root, day)
    positioned = H.with_positions(rows).where(F.col("content_id").isNotNull() & F.col("start_sec").isNotNull())
    minutes = positioned.select("content_id", (F.col("start_sec") / 60).cast("bigint").alias("minute"))
    heavy = S.heavy_minutes(minutes, k)
    start = F.col("minute") * 60
    start_time, end_time = clip_bounds(start)
    return heavy.select("content_id", "clip_index", start.alias("start_sec"), (start + 60).alias("end_sec"),
                        start_time.alias("start_time"), end_time.alias("end_time"), "est_count")


def hourly_title_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Per day, hourly log file and on-demand title: plays and a HyperLogLog sketch of its viewers.

    Stored as a table, these sketches answer distinct-viewer questions for any
    span of hours or days by merging (``operators.sketches.merge_sketches``)
    without reading the log again.
    """
    rows = on_demand(tables.bookmarks(spark, root)).withColumn("log_date", log_date("log_file")).withColumn(
        "log_hour", log_hour("log_file"))
    return S.title_sketches(rows, ["log_date", "log_hour"])


def title_hour_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Plays and estimated distinct viewers per day, hourly file and on-demand title, from hourly sketches."""
    sketches = hourly_title_sketches(spark, root)
    return sketches.select("log_date", "log_hour", "content_id", "plays",
                           F.hll_sketch_estimate("sketch").cast("double").alias("viewers_est"))
