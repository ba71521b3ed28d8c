"""Manifest and render jobs: read current manifests, check them, and plan every output file.

The render step of a highlight run cuts clips, thumbnails and previews from a
title's video and joins the clips into a reel. Here that step is a table: one
row per output file with its source, bounds and name, for all titles at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.functions.mediatime import preview_end
from peakreel.operators import histogram as H
from peakreel.operators import manifests as MF
from peakreel.operators import render as R
from peakreel.plans.common import on_demand_day
from peakreel.plans.sqlparts import CURRENT_MANIFESTS_CTE, DAY_ROWS_CTE, hms_sql, histogram_cte, pos_sql
from peakreel.session import job_dir
from peakreel.sources import tables
from peakreel.sources.sinks import write_table


def current(spark: SparkSession, root: str) -> DataFrame:
    return MF.current_manifests(tables.read_table(spark, root, "manifest_file"))


def clips(spark: SparkSession, root: str) -> DataFrame:
    """One row per clip of the current manifests, with parsed bounds."""
    return MF.manifest_clips(current(spark, root))


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """The current manifest of every title as nested rows, clips in file order."""
    return MF.nested_manifests(current(spark, root))


READ_MANIFESTS_SQL = f"""WITH {CURRENT_MANIFESTS_CTE}
SELECT c.content_id, TRY_CAST(json_extract_string(c.body, '$.clip_number') AS INTEGER) AS clip_number,
    CASE WHEN json_type(c.body, '$.clips') = 'ARRAY' THEN
        COALESCE((SELECT list({{'start_time': r.start_time, 'end_time': r.end_time}} ORDER BY r.clip_index)
                  FROM clip_rows r WHERE r.content_id = c.content_id), []) END AS clips
FROM cur c WHERE c.is_object"""


def explode_clips(spark: SparkSession, root: str) -> DataFrame:
    """One row per clip of the current manifests with its index and parsed bounds."""
    return clips(spark, root).select("content_id", "clip_index", "start_time", "end_time", "start_sec", "end_sec")


_CLIPS_CTE = f"""clips AS (SELECT content_id, clip_index, start_time, end_time, {pos_sql('start_time')} AS start_sec,
    {pos_sql('end_time')} AS end_sec FROM clip_rows)"""

EXPLODE_CLIPS_SQL = f"""WITH {CURRENT_MANIFESTS_CTE}, {_CLIPS_CTE}
SELECT content_id, clip_index, start_time, end_time, start_sec, end_sec FROM clips"""


def preview_end_time(spark: SparkSession, root: str, seconds: int = 10) -> DataFrame:
    """Each clip's preview end: ``seconds`` after its start, as padded unwrapped text."""
    return clips(spark, root).select("content_id", "clip_index", "start_time",
                                     preview_end(F.col("start_sec"), seconds).alias("preview_end"))


PREVIEW_END_TIME_SQL = f"""WITH {CURRENT_MANIFESTS_CTE}, {_CLIPS_CTE}
SELECT content_id, clip_index, start_time, {hms_sql('start_sec + 10')} AS preview_end FROM clips"""


def manifest_clip_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every clip of the current manifests with its first problem (null when sound)."""
    return MF.clip_problems(clips(spark, root))


MANIFEST_CLIP_CHECKS_SQL = f"""WITH {CURRENT_MANIFESTS_CTE}, {_CLIPS_CTE},
numbered AS (SELECT c.*, TRY_CAST(json_extract_string(m.body, '$.clip_number') AS INTEGER) AS clip_number
             FROM clips c JOIN cur m ON c.content_id = m.content_id)
SELECT a.content_id, a.clip_index, a.start_sec, a.end_sec,
    CASE WHEN a.start_sec IS NULL OR a.end_sec IS NULL THEN 'bad_time'
         WHEN a.end_sec <= a.start_sec THEN 'not_positive'
         WHEN a.end_sec - a.start_sec <> 60 THEN 'not_one_minute'
         WHEN EXISTS (SELECT 1 FROM clips b WHERE b.content_id = a.content_id AND b.clip_index < a.clip_index
                      AND b.start_sec IS NOT NULL AND b.end_sec IS NOT NULL AND b.end_sec > b.start_sec
                      AND b.start_sec < a.end_sec AND a.start_sec < b.end_sec) THEN 'overlap'
         WHEN a.clip_number IS NOT NULL AND a.clip_index >= a.clip_number THEN 'beyond_count' END AS problem
FROM numbered a"""


def reel_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per current manifest with a valid clip: clip count, reel length, span and time order."""
    return MF.reel_summary(clips(spark, root))


REEL_DURATIONS_SQL = f"""WITH {CURRENT_MANIFESTS_CTE}, {_CLIPS_CTE},
v AS (SELECT *, lag(start_sec) OVER (PARTITION BY content_id ORDER BY clip_index) AS prev_start FROM clips
      WHERE start_sec IS NOT NULL AND end_sec IS NOT NULL AND end_sec > start_sec)
SELECT content_id, CAST(count(*) AS INTEGER) AS valid_clips, sum(end_sec - start_sec) AS reel_sec,
    min(start_sec) AS first_start_sec, max(end_sec) AS last_end_sec,
    NOT bool_or(COALESCE(prev_start > start_sec, false)) AS in_time_order
FROM v GROUP BY content_id"""


def content_paths(spark: SparkSession, root: str) -> DataFrame:
    """Conventional video and manifest paths of every catalogue title."""
    return R.content_paths(tables.vod(spark, root))


CONTENT_PATHS_SQL = """SELECT DISTINCT content_id, './videos/' || content_id || '.mp4' AS video_path,
    './json/' || content_id || '.json' AS manifest_path FROM vod"""


def split_media_path(spark: SparkSession, root: str) -> DataFrame:
    """Every video file path split into base-name stem and extension."""
    files = tables.read_table(spark, root, "media_file")
    return R.split_media_path(files).select("content_id", "path", "stem", "ext")


def _stem_sql(path: str) -> str:
    base = f"regexp_replace({path}, '^.*/', '')"
    return f"(CASE WHEN strpos({base}, '.') > 0 THEN regexp_replace({base}, '\\.[^.]*$', '') ELSE {base} END)"


def _ext_sql(path: str) -> str:
    base = f"regexp_replace({path}, '^.*/', '')"
    return f"(CASE WHEN strpos({base}, '.') > 0 THEN regexp_extract({base}, '\\.([^.]*)$', 1) END)"


SPLIT_MEDIA_PATH_SQL = f"""SELECT content_id, path, {_stem_sql('path')} AS stem, {_ext_sql('path')} AS ext
FROM media_file"""


def title_video_choice(spark: SparkSession, root: str) -> DataFrame:
    """One source video per title (smallest trimmed path) with the number of alternatives."""
    return R.title_videos(tables.read_table(spark, root, "media_file"))


_VIDEOS_CTE = f"""videos AS (
    SELECT content_id, min(path) AS chosen_path, count(DISTINCT path) - 1 AS alternatives,
        {_stem_sql('min(path)')} AS stem, {_ext_sql('min(path)')} AS ext
    FROM (SELECT content_id, trim(path, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS path FROM media_file) WHERE path IS NOT NULL GROUP BY content_id)"""

TITLE_VIDEO_CHOICE_SQL = f"""WITH {_VIDEOS_CTE} SELECT * FROM videos"""


def artifact_paths(spark: SparkSession, root: str, out_dir: str = R.OUT_DIR) -> DataFrame:
    """Every file the renderer would write for each clip of each current manifest."""
    videos = R.title_videos(tables.read_table(spark, root, "media_file"))
    return R.artifact_paths(clips(spark, root), videos, out_dir)


def _name_sql(label: str, index: bool, suffix: str) -> str:
    idx = " || '_' || c.clip_index" if index else ""
    return f"(CASE WHEN v.stem IS NOT NULL THEN './clips/' || v.stem || '_{label}'{idx} || {suffix} END)"


_DOT_EXT = "COALESCE('.' || v.ext, '')"

ARTIFACT_PATHS_SQL = f"""WITH {CURRENT_MANIFESTS_CTE}, {_VIDEOS_CTE}
SELECT c.content_id, c.clip_index, {_name_sql('clip', True, _DOT_EXT)} AS clip_path,
    {_name_sql('thumbnail', True, "'.jpg'")} AS thumbnail_path, {_name_sql('gif', True, "'.gif'")} AS preview_path,
    {_name_sql('highlight', False, _DOT_EXT)} AS reel_path
FROM clip_rows c LEFT JOIN videos v ON c.content_id = v.content_id"""


def render_plan_rows(spark: SparkSession, root: str) -> DataFrame:
    """The render plan of the current manifests (not written)."""
    return R.render_plan(clips(spark, root), R.chosen_videos(tables.read_table(spark, root, "media_file")))


def highlight_render_plan(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Expand the current manifests into the render plan, write it, and report unusable manifests.

    The plan goes to ``<out>/plan``; manifests that are no JSON object or hold
    no clips go to ``<out>/unparsable`` with their path and reason.
    """
    out = job_dir(spark, "highlight_render_plan", out_dir, root)
    cur = current(spark, root)
    reason = (F.when(~F.col("is_object"), "not_json_object")
              .when(F.coalesce(F.col("clip_count"), F.lit(0)) == 0, "no_clips"))
    report = cur.select("content_id", "path", "written_at", reason.alias("reason")).where(F.col("reason").isNotNull())
    write_table(report, f"{out}/unparsable")
    return write_table(render_plan_rows(spark, root), f"{out}/plan")


HIGHLIGHT_RENDER_PLAN_SQL = f"""WITH {CURRENT_MANIFESTS_CTE}, {_VIDEOS_CTE},
c AS (SELECT r.*, v.chosen_path AS source_path, v.stem, v.ext,
        {hms_sql(pos_sql('r.start_time') + ' + 10')} AS preview_end
      FROM clip_rows r LEFT JOIN videos v ON r.content_id = v.content_id)
SELECT content_id, 'clip' AS kind, clip_index, source_path, start_time, end_time,
    {_name_sql('clip', True, _DOT_EXT).replace('c.clip_index', 'clip_index').replace('v.', '')} AS output_path FROM c
UNION ALL SELECT content_id, 'thumbnail', clip_index, source_path, start_time, NULL,
    {_name_sql('thumbnail', True, "'.jpg'").replace('c.clip_index', 'clip_index').replace('v.', '')} FROM c
UNION ALL SELECT content_id, 'preview', clip_index, source_path, start_time, preview_end,
    {_name_sql('gif', True, "'.gif'").replace('c.clip_index', 'clip_index').replace('v.', '')} FROM c
UNION ALL SELECT DISTINCT content_id, 'reel', NULL, source_path, NULL, NULL,
    {_name_sql('highlight', False, _DOT_EXT).replace('v.', '')} FROM c"""


def render_plan_from_manifests(spark: SparkSession, manifest_path: str, flat_files: bool = False,
                               video_dir: str = R.VIDEO_DIR, out_dir: str = R.OUT_DIR) -> DataFrame:
    """The render plan of manifests on disk, each title's video being ``video_dir/<id>.mp4``.

    ``manifest_path`` is a store written by the daily job (``content_id=<id>/``
    folders) or, with ``flat_files``, a folder or glob of ``<id>.json`` files.
    """
    from peakreel.sources.sinks import read_manifest_files, read_manifest_store
    nested = read_manifest_files(spark, manifest_path) if flat_files else read_manifest_store(spark, manifest_path)
    exploded = nested.select("content_id", F.posexplode("clips").alias("clip_index", "clip")).select(
        "content_id", F.col("clip_index").cast("int"), F.col("clip.start_time").alias("start_time"),
        F.col("clip.end_time").alias("end_time"))
    return R.render_plan(exploded, R.conventional_videos(exploded, video_dir), out_dir)


def stale_manifests(spark: SparkSession, root: str, day: str | None = None, k: int = H.DEFAULT_K) -> DataFrame:
    """Current manifests whose clip starts differ from the top minutes a day's logs now give."""
    cur = current(spark, root).where(F.col("is_object"))
    from peakreel.functions.manifest import clip_texts, element_field
    stored = cur.select("content_id", F.coalesce(
        F.transform(clip_texts(F.col("body")), lambda e: element_field(e, "start_time")),
        F.array().cast("array<string>")).alias("stored_starts"))
    rows, _ = on_demand_day(spark, root, day)
    fresh_clips = H.peak_minutes(restrict_to_titles_any(H.playback_histogram(rows), stored), k)
    fresh = fresh_clips.groupBy("content_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("clip_index", "start_time"))),
                    lambda c: c["start_time"]).alias("fresh_starts"))
    return stored.join(fresh, "content_id").select(
        "content_id", "stored_starts", "fresh_starts",
        (F.col("stored_starts") != F.col("fresh_starts")).alias("is_stale"))


def restrict_to_titles_any(rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Rows of the given titles (a semi join; the title list is not assumed small)."""
    return rows.join(titles.select("content_id").distinct(), "content_id", "left_semi")


STALE_MANIFESTS_SQL = f"""WITH {CURRENT_MANIFESTS_CTE}, {DAY_ROWS_CTE}, {histogram_cte()},
stored AS (SELECT c.content_id,
    CASE WHEN json_type(c.body, '$.clips') = 'ARRAY' THEN
        COALESCE((SELECT list(r.start_time ORDER BY r.clip_index) FROM clip_rows r WHERE r.content_id = c.content_id), [])
    ELSE [] END AS stored_starts FROM cur c WHERE c.is_object),
fresh AS (SELECT content_id, list({hms_sql('start_sec')} ORDER BY bucket_rank) AS fresh_starts
          FROM hist_ranked WHERE bucket_rank <= 3 GROUP BY content_id)
SELECT s.content_id, s.stored_starts, f.fresh_starts, s.stored_starts <> f.fresh_starts AS is_stale
FROM stored s JOIN fresh f ON s.content_id = f.content_id"""
