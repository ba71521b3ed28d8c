"""Playback histograms over media time and the peak minutes that become clips.

Counting happens before any ranking: a title's window partition then holds one
row per minute of media time (bounded by the video length), never one row per
log line, so even a title with a third of all rows ranks cheaply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakreel.functions.mediatime import bucket_start, clip_bounds, position_seconds
from peakreel.operators.ranking import first_rows

DEFAULT_K = 3
DEFAULT_BUCKET_SEC = 60


def with_positions(rows: DataFrame, bucket_sec: int = DEFAULT_BUCKET_SEC) -> DataFrame:
    """Add ``pos_sec`` (parsed media time) and ``start_sec`` (its bucket start)."""
    return (rows.withColumn("pos_sec", position_seconds("media_time"))
            .withColumn("start_sec", bucket_start("pos_sec", bucket_sec)))


def playback_histogram(rows: DataFrame, by: Sequence[str] = (), bucket_sec: int = DEFAULT_BUCKET_SEC) -> DataFrame:
    """Log rows per (by..., content_id, start_sec); rows, not viewers, are counted.

    Rows without a title or a parsable position are left out; empty buckets have
    no row. Map-side partial counts make the shuffle one row per bucket and task.
    """
    positioned = with_positions(rows, bucket_sec)
    valid = positioned.where(F.col("content_id").isNotNull() & F.col("start_sec").isNotNull())
    return valid.groupBy(*by, "content_id", "start_sec").agg(F.count(F.lit(1)).alias("log_count"))


def bucket_order():
    return [F.col("log_count").desc(), F.col("start_sec").asc()]


def minute_ranks(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``bucket_rank``: 1-based order of a title's buckets by count desc, start asc."""
    from pyspark.sql import Window
    w = Window.partitionBy(*by, "content_id").orderBy(*bucket_order())
    return histogram.withColumn("bucket_rank", F.row_number().over(w))


def peak_minutes(histogram: DataFrame, k: int = DEFAULT_K, by: Sequence[str] = (),
                 clip_sec: int = DEFAULT_BUCKET_SEC) -> DataFrame:
    """Each title's first ``k`` buckets as numbered clips (clip_index 0-based, rank order).

    Adjacent minutes are not merged, there is no minimum count, and titles with
    fewer buckets get fewer clips.
    """
    top = first_rows(histogram, [*by, "content_id"], bucket_order(), k, rank_col="_rank")
    start_time, end_time = clip_bounds("start_sec", clip_sec)
    return top.select(*by, "content_id", (F.col("_rank") - 1).cast("int").alias("clip_index"), "start_sec",
                      (F.col("start_sec") + clip_sec).alias("end_sec"), start_time.alias("start_time"),
                      end_time.alias("end_time"), "log_count")


def build_manifests(clips: DataFrame, k: int = DEFAULT_K, by: Sequence[str] = ()) -> DataFrame:
    """Nest each title's clips in rank order beside ``clip_number = k``.

    ``clip_number`` stays k even when a title has fewer clips. Groups hold at
    most k clips, so the collected arrays are bounded.
    """
    ordered = F.array_sort(F.collect_list(F.struct("clip_index", "start_time", "end_time")))
    nested = F.transform(ordered, lambda c: F.struct(c["start_time"].alias("start_time"),
                                                       c["end_time"].alias("end_time")))
    return clips.groupBy(*by, "content_id").agg(nested.alias("clips")).select(
        *by, "content_id", F.lit(k).cast("int").alias("clip_number"), "clips")
