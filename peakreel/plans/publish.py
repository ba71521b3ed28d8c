"""What becomes of highlights: the feed a site publishes, and a test of how long clips hold up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakreel.functions.logfile import log_date
from peakreel.functions.paths import artifact_name, dotted
from peakreel.operators import histogram as H
from peakreel.operators.audience import on_demand
from peakreel.operators.ranking import ordered_rank
from peakreel.operators.render import OUT_DIR, title_videos
from peakreel.plans.sqlparts import TITLE_MANIFESTS_CTE, pos_sql
from peakreel.plans.timeline import newest_clips
from peakreel.session import job_dir
from peakreel.sources import tables
from peakreel.sources.sinks import write_named_files, write_table

DAY = ["log_date"]


def highlight_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every title with a video and a valid clip, most watched first, with its reel and thumbnails.

    Writes one document per title to ``<out>/feed/<content_id>.json``, and the feed as a table to ``<out>/table``.
    """
    clips = newest_clips(spark, root).where("end_sec > start_sec").groupBy("content_id").agg(
        F.sum(F.col("end_sec") - F.col("start_sec")).alias("reel_sec"), F.array_sort(F.collect_list("clip_index")).alias("clips"))
    names = tables.vod(spark, root).groupBy("content_id").agg(F.min(F.trim("title")).alias("title"), F.min("program_id").alias("program_id"))
    viewers = on_demand(tables.bookmarks(spark, root)).where("user_id != ''").groupBy("content_id").agg(F.count_distinct("user_id").alias("viewers"))
    stem, suffix = F.col("stem"), dotted(F.col("ext"))
    found = clips.join(title_videos(tables.read_table(spark, root, "media_file")), "content_id").join(names, "content_id", "left").join(
        viewers, "content_id", "left").select(
        "content_id", "title", "program_id", F.coalesce("viewers", F.lit(0)).alias("viewers"), "reel_sec",
        artifact_name(OUT_DIR, stem, "highlight", None, suffix).alias("reel_path"),
        F.transform("clips", lambda i: artifact_name(OUT_DIR, stem, "thumbnail", i, F.lit(".jpg"))).alias("thumbnail_paths")).persist()
    # Ranking reads the titles twice: to find the bounds of its ranges and to sort them. Its result is stored, so they can go.
    ranked = ordered_rank(found, [F.desc("viewers"), F.asc("content_id")], rank_col="feed_rank")
    found.unpersist()
    out = job_dir(spark, "highlight_feed", out_dir, root)
    feed = write_table(ranked.select("feed_rank", *found.columns), f"{out}/table")
    write_named_files(feed.select(F.concat("content_id", F.lit(".json")).alias("file"), F.to_json(F.struct("*")).alias("value")), f"{out}/feed")
    return feed


HIGHLIGHT_FEED_SQL = f"""WITH {TITLE_MANIFESTS_CTE},
c AS (SELECT content_id, clip_index, {pos_sql('end_time')} - {pos_sql('start_time')} AS sec FROM clip_rows),
r AS (SELECT content_id, CAST(sum(sec) AS BIGINT) AS reel_sec, list(clip_index ORDER BY clip_index) AS clips FROM c WHERE sec > 0 GROUP BY content_id),
m AS (SELECT content_id, regexp_replace(min(trim(path)), '^.*/', '') AS base FROM media_file WHERE path IS NOT NULL GROUP BY content_id),
f AS (SELECT content_id, base, regexp_replace(base, '\\.[^.]*$', '') AS stem FROM m),
n AS (SELECT content_id, min(trim(title)) AS title, min(program_id) AS program_id FROM vod GROUP BY content_id),
v AS (SELECT content_id, count(DISTINCT user_id) AS viewers FROM bookmark WHERE channel_type = 'V' AND user_id <> '' GROUP BY content_id)
SELECT CAST(row_number() OVER (ORDER BY coalesce(viewers, 0) DESC, content_id) AS INTEGER) AS feed_rank, content_id, title, program_id,
    coalesce(viewers, 0) AS viewers, reel_sec, './clips/' || stem || '_highlight' || substr(base, length(stem) + 1) AS reel_path,
    list_transform(clips, lambda i: './clips/' || stem || '_thumbnail_' || i || '.jpg') AS thumbnail_paths
FROM r JOIN f USING (content_id) LEFT JOIN n USING (content_id) LEFT JOIN v USING (content_id)"""


def highlight_backtest(spark: SparkSession, root: str, k: int = H.DEFAULT_K) -> DataFrame:
    """How much of a title's peak viewing on the log's next day falls into the minutes that were its clips the day before."""
    log = tables.bookmarks(spark, root).withColumn("log_date", log_date("log_file"))
    minutes = H.minute_ranks(H.playback_histogram(on_demand(log), DAY), DAY).checkpoint()
    tests = log.select("log_date").distinct().select("log_date", F.lead("log_date").over(Window.orderBy("log_date")).alias("test_date"))  # a row a day
    plays = F.col("log_count")
    tested = minutes.groupBy(F.col("log_date").alias("test_date"), "content_id").agg(
        F.sum(plays).alias("test_rows"), F.sum(F.when(F.col("bucket_rank") <= k, plays)).alias("best_rows"))
    later = minutes.select(F.col("log_date").alias("test_date"), "content_id", "start_sec", plays.alias("kept"))
    kept = minutes.where(F.col("bucket_rank") <= k).select("log_date", "content_id", "start_sec").join(tests, "log_date").join(
        later, ["test_date", "content_id", "start_sec"], "left").groupBy("log_date", "test_date", "content_id").agg(F.coalesce(F.sum("kept"), F.lit(0)).alias("kept_rows"))
    return kept.join(tested, ["test_date", "content_id"]).select(
        "log_date", "test_date", "content_id", "test_rows", "kept_rows", "best_rows", (F.col("kept_rows") / F.col("best_rows")).alias("kept_share"))


HIGHLIGHT_BACKTEST_SQL = f"""WITH d AS (SELECT log_date, lead(log_date) OVER (ORDER BY log_date) AS test_date FROM (SELECT DISTINCT substr(log_file, 1, 8) AS log_date FROM bookmark)),
h AS (SELECT log_date, content_id, pos // 60 AS minute, count(*) AS n
    FROM (SELECT substr(log_file, 1, 8) AS log_date, content_id, {pos_sql('media_time')} AS pos FROM bookmark WHERE channel_type = 'V' AND content_id IS NOT NULL)
    WHERE pos IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY log_date, content_id ORDER BY n DESC, minute) <= {H.DEFAULT_K} AS clip FROM h),
t AS (SELECT r.*, d.log_date AS before FROM r JOIN d ON r.log_date = d.test_date)
SELECT t.before AS log_date, t.log_date AS test_date, t.content_id, CAST(sum(n) AS BIGINT) AS test_rows,
    CAST(coalesce(sum(n) FILTER (EXISTS (SELECT 1 FROM r c WHERE c.clip AND c.log_date = t.before AND c.content_id = t.content_id AND c.minute = t.minute)), 0) AS BIGINT) AS kept_rows,
    CAST(sum(n) FILTER (clip) AS BIGINT) AS best_rows, kept_rows / best_rows AS kept_share
FROM t WHERE EXISTS (SELECT 1 FROM r c WHERE c.log_date = t.before AND c.content_id = t.content_id) GROUP BY ALL"""
