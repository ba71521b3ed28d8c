"""Clip manifests as tables: the current file per path, its clips, and checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakreel.functions import manifest as M
from peakreel.functions.mediatime import position_seconds
from peakreel.operators.ranking import first_rows, span_buckets


def current_manifests(files: DataFrame) -> DataFrame:
    """The current file of every path: greatest written_at, ties by greatest body.

    Adds ``content_id`` (file name minus '.json'), ``is_object`` (the body is a
    JSON object) and ``clip_count`` (length of its clips array, null if none).
    """
    latest = first_rows(files, ["path"], [F.col("written_at").desc(), F.col("body").desc()], 1).drop("_rank")
    return latest.select("path", M.content_id_from_path(F.col("path")).alias("content_id"), "written_at", "body",
                         M.is_json_object(F.col("body")).alias("is_object"),
                         M.clips_length(F.col("body")).alias("clip_count"))


def manifest_clips(current: DataFrame) -> DataFrame:
    """One row per element of a current object manifest's clips array.

    Columns: content_id, written_at, clip_number, clip_index (0-based), start_time,
    end_time (element text, null when absent) and their parsed seconds.
    """
    objs = current.where(F.col("is_object"))
    exploded = objs.select("content_id", "written_at", M.clip_number(F.col("body")).alias("clip_number"),
                           F.posexplode(M.clip_texts(F.col("body"))).alias("clip_index", "element"))
    start = M.element_field(F.col("element"), "start_time")
    end = M.element_field(F.col("element"), "end_time")
    return exploded.select("content_id", "written_at", "clip_number", F.col("clip_index").cast("int"),
                           start.alias("start_time"), end.alias("end_time"),
                           position_seconds(start).alias("start_sec"), position_seconds(end).alias("end_sec"))


def nested_manifests(current: DataFrame) -> DataFrame:
    """One row per current object manifest: content_id, clip_number and clips in file order."""
    objs = current.where(F.col("is_object"))
    clips = F.transform(M.clip_texts(F.col("body")), lambda e: F.struct(
        M.element_field(e, "start_time").alias("start_time"), M.element_field(e, "end_time").alias("end_time")))
    return objs.select("content_id", M.clip_number(F.col("body")).alias("clip_number"), clips.alias("clips"))


def clip_problems(clips: DataFrame, bucket_sec: int = 60) -> DataFrame:
    """Flag each clip with its first problem: bad_time, not_positive, not_one_minute,
    overlap (with a valid clip of smaller index) or beyond_count.

    Overlaps are found with an interval join keyed on (content_id, minute): two
    clips are compared only when they cover a common minute, so no manifest ever
    expands into all of its clip pairs.
    """
    valid = clips.where(F.col("start_sec").isNotNull() & F.col("end_sec").isNotNull()
                        & (F.col("end_sec") > F.col("start_sec")))
    spans = valid.select("content_id", "clip_index", "start_sec", "end_sec",
                         span_buckets(F.col("start_sec"), F.col("end_sec"), bucket_sec).alias("_b"))
    a, b = spans.alias("a"), spans.alias("b")
    overlaps = (a.join(b, (F.col("a.content_id") == F.col("b.content_id")) & (F.col("a._b") == F.col("b._b"))
                       & (F.col("b.clip_index") < F.col("a.clip_index"))
                       & (F.col("b.start_sec") < F.col("a.end_sec"))
                       & (F.col("a.start_sec") < F.col("b.end_sec")), "left_semi")
                .select("content_id", "clip_index").distinct().withColumn("overlaps", F.lit(True)))
    flagged = clips.join(overlaps, ["content_id", "clip_index"], "left")
    s, e = F.col("start_sec"), F.col("end_sec")
    problem = (F.when(s.isNull() | e.isNull(), "bad_time")
               .when(e <= s, "not_positive")
               .when(e - s != 60, "not_one_minute")
               .when(F.coalesce(F.col("overlaps"), F.lit(False)), "overlap")
               .when(F.col("clip_number").isNotNull() & (F.col("clip_index") >= F.col("clip_number")),
                     "beyond_count"))
    return flagged.select("content_id", "clip_index", "start_sec", "end_sec", problem.alias("problem"))


def reel_summary(clips: DataFrame) -> DataFrame:
    """Per manifest with a valid clip: count, total length, span and whether starts ascend."""
    from pyspark.sql import Window
    valid = clips.where(F.col("start_sec").isNotNull() & F.col("end_sec").isNotNull()
                        & (F.col("end_sec") > F.col("start_sec")))
    w = Window.partitionBy("content_id").orderBy("clip_index")
    stepped = valid.withColumn("_down", F.coalesce(F.lag("start_sec").over(w) > F.col("start_sec"), F.lit(False)))
    return stepped.groupBy("content_id").agg(
        F.count(F.lit(1)).cast("int").alias("valid_clips"),
        F.sum(F.col("end_sec") - F.col("start_sec")).alias("reel_sec"),
        F.min("start_sec").alias("first_start_sec"),
        F.max("end_sec").alias("last_end_sec"),
        (~F.max("_down")).alias("in_time_order"))
