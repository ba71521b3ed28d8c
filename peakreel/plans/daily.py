"""The daily highlight job and its steps.

From one day's playback logs and the catalogue: rank on-demand programs by
distinct viewers, take the representative titles of the top N, count each
chosen title's log rows per minute of media time, and keep its k most played
minutes as one-minute clips, written as one JSON manifest per title.

The whole chain is one lazy plan: the log is scanned for the ranking and, for
the chosen titles only, for the histogram (a broadcast semi join with at most
N titles). Nothing is collected to the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.functions.paths import artifact_name
from peakreel.operators import audience as A
from peakreel.operators import histogram as H
from peakreel.operators.render import OUT_DIR
from peakreel.plans.common import on_demand_day, resolve_day
from peakreel.plans.sqlparts import DAY_ROWS_CTE, PROGRAMS_CTE, hms_sql, histogram_cte
from peakreel.session import job_dir
from peakreel.sources import tables
from peakreel.sources.schemas import MANIFEST_JSON
from peakreel.sources.sinks import folder_names, publish_manifests, read_manifest_files, write_manifest_files, write_table

DEFAULT_N = 1
REPORT_N = 5


def program_viewers(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Distinct on-demand viewers per program on a day, pooled over its titles."""
    rows, _ = on_demand_day(spark, root, day)
    return A.program_audience(rows, tables.vod(spark, root)).select("program_id", "viewers")


PROGRAM_VIEWERS_SQL = f"""WITH {DAY_ROWS_CTE}, {PROGRAMS_CTE}
SELECT program_id, viewers FROM programs"""


def representative_content(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The title standing for each program watched on a day: its smallest watched id."""
    rows, _ = on_demand_day(spark, root, day)
    return A.program_audience(rows, tables.vod(spark, root)).select("program_id", "content_id")


REPRESENTATIVE_CONTENT_SQL = f"""WITH {DAY_ROWS_CTE}, {PROGRAMS_CTE}
SELECT program_id, content_id FROM programs"""


def program_ranking(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """All programs of a day ranked by distinct viewers, each with its representative title."""
    rows, _ = on_demand_day(spark, root, day)
    ranked = A.rank_programs(A.program_audience(rows, tables.vod(spark, root)))
    return ranked.select("rank", "program_id", "content_id", "viewers")


PROGRAM_RANKING_SQL = f"""WITH {DAY_ROWS_CTE}, {PROGRAMS_CTE}
SELECT rank, program_id, content_id, viewers FROM ranked"""


def top_contents(spark: SparkSession, root: str, day: str | None = None, n: int = REPORT_N) -> DataFrame:
    """The representative titles of the N most watched programs (a title may take two places)."""
    rows, _ = on_demand_day(spark, root, day)
    top = A.top_programs(A.program_audience(rows, tables.vod(spark, root)), n)
    return top.select("rank", "program_id", "content_id")


TOP_CONTENTS_SQL = f"""WITH {DAY_ROWS_CTE}, {PROGRAMS_CTE}
SELECT rank, program_id, content_id FROM ranked WHERE rank <= {REPORT_N}"""


def _chosen(spark: SparkSession, root: str, day: str | None, n: int) -> tuple[DataFrame, DataFrame]:
    rows, _ = on_demand_day(spark, root, day)
    top = A.top_programs(A.program_audience(rows, tables.vod(spark, root)), n)
    return rows, A.chosen_titles(top)


def top_title_bookmarks(spark: SparkSession, root: str, day: str | None = None, n: int = REPORT_N) -> DataFrame:
    """The day's raw on-demand rows of the chosen titles, each exactly once."""
    rows, chosen = _chosen(spark, root, day, n)
    return A.restrict_to_titles(rows, chosen, at_most=n).select("log_id", "content_id", "user_id", "media_time")


TOP_TITLE_BOOKMARKS_SQL = f"""WITH {DAY_ROWS_CTE}, {PROGRAMS_CTE}
SELECT log_id, content_id, user_id, media_time FROM day_rows
WHERE content_id IN (SELECT content_id FROM ranked WHERE rank <= {REPORT_N})"""


def playback_histogram(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """A day's on-demand log rows per title and minute of media time."""
    rows, _ = on_demand_day(spark, root, day)
    return H.playback_histogram(rows)


PLAYBACK_HISTOGRAM_SQL = f"""WITH {DAY_ROWS_CTE}, {histogram_cte()}
SELECT content_id, start_sec, log_count FROM hist"""


def minute_ranks(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Every title's minutes of a day ordered by play count (1-based, gap-free)."""
    rows, _ = on_demand_day(spark, root, day)
    ranked = H.minute_ranks(H.playback_histogram(rows))
    return ranked.select("content_id", "start_sec", "log_count", F.col("bucket_rank").cast("int"))


MINUTE_RANKS_SQL = f"""WITH {DAY_ROWS_CTE}, {histogram_cte()}
SELECT content_id, start_sec, log_count, bucket_rank FROM hist_ranked"""


def peak_minutes(spark: SparkSession, root: str, day: str | None = None, k: int = H.DEFAULT_K) -> DataFrame:
    """Every title's k most played minutes of a day as numbered one-minute clips."""
    rows, _ = on_demand_day(spark, root, day)
    return H.peak_minutes(H.playback_histogram(rows), k)


PEAK_MINUTES_SQL = f"""WITH {DAY_ROWS_CTE}, {histogram_cte()}
SELECT content_id, bucket_rank - 1 AS clip_index, start_sec, start_sec + 60 AS end_sec,
    {hms_sql('start_sec')} AS start_time, {hms_sql('start_sec + 60')} AS end_time, log_count
FROM hist_ranked WHERE bucket_rank <= 3"""


def title_clip_manifests(spark: SparkSession, root: str, day: str | None = None, k: int = H.DEFAULT_K) -> DataFrame:
    """The clip manifest of every title played on a day (peak minutes in rank order)."""
    rows, _ = on_demand_day(spark, root, day)
    return H.build_manifests(H.peak_minutes(H.playback_histogram(rows), k), k)


_MANIFEST_ROWS = f"""SELECT content_id, CAST(3 AS INTEGER) AS clip_number,
    list({{'start_time': {hms_sql('start_sec')}, 'end_time': {hms_sql('start_sec + 60')}}}
         ORDER BY bucket_rank) AS clips"""

TITLE_CLIP_MANIFESTS_SQL = f"""WITH {DAY_ROWS_CTE}, {histogram_cte()}
{_MANIFEST_ROWS}
FROM hist_ranked WHERE bucket_rank <= 3 GROUP BY content_id"""


def day_highlights(rows: DataFrame, vod: DataFrame, n: int, k: int) -> DataFrame:
    """Clips of the chosen titles of one day: content_id, clip_index, bounds, log_count."""
    top = A.top_programs(A.program_audience(rows, vod), n)
    chosen = A.chosen_titles(top)
    return H.peak_minutes(H.playback_histogram(A.restrict_to_titles(rows, chosen, at_most=n)), k)


def daily_highlight_manifests(spark: SparkSession, root: str, day: str | None = None, n: int = DEFAULT_N,
                              k: int = H.DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """The daily job: write one clip manifest per chosen title and return the run's manifests.

    Manifests go to ``<out>/manifests/content_id=<id>/`` with dynamic partition
    overwrite, so a title's earlier manifest is replaced and other titles stay.
    The run's rows are first written to ``<out>/runs/day=<day>`` (replaced on
    rerun); publishing reads that table, so a rerun after a stop gives the same
    manifests and the logs are not read again.
    """
    if n < 0:
        raise ValueError("the number of titles must not be negative")
    rows, day = on_demand_day(spark, root, day)
    manifests = H.build_manifests(day_highlights(rows, tables.vod(spark, root), n, k), k)
    out = job_dir(spark, "daily_highlight_manifests", out_dir, root)
    run = write_table(manifests, f"{out}/runs/day={day}")
    publish_manifests(run, f"{out}/manifests")
    return run


def daily_highlight_manifests_from_csv(spark: SparkSession, log_root: str, catalog_csv: str, day: str,
                                       n: int = DEFAULT_N, k: int = H.DEFAULT_K,
                                       out_dir: str | None = None) -> DataFrame:
    """The daily job over the raw layout: ``<log_root>/<day>/<day>_*_bookmark.csv`` and a catalogue CSV.

    Same rules and outputs as ``daily_highlight_manifests``; only the readers differ
    (positional CSV columns with declared text schemas). ``day`` may be a pattern.
    """
    if n < 0:
        raise ValueError("the number of titles must not be negative")
    rows = A.on_demand(tables.scan_bookmark_csv(spark, log_root, day))
    vod = tables.scan_vod_csv(spark, catalog_csv)
    manifests = H.build_manifests(day_highlights(rows, vod, n, k), k)
    out = job_dir(spark, "daily_highlight_manifests_csv", out_dir, log_root)
    safe = day.replace("*", "_any_").replace("?", "_one_")
    run = write_table(manifests, f"{out}/runs/day={safe}")
    publish_manifests(run, f"{out}/manifests")
    return run


def raw_folder_run(spark: SparkSession, log_root: str, day: str | None = None, n: int = DEFAULT_N, k: int = H.DEFAULT_K) -> DataFrame:
    """The whole job inside one raw folder: logs and catalogue in, manifest files and planned clips out.

    Reads ``<log_root>/<day>/<day>_*_bookmark.csv`` of one day (default: the latest day folder; only names are
    listed to find it) and ``content/vod.csv``, writes ``json/<content_id>.json`` for each chosen title, and plans
    the clips from those files. One row per clip: its bounds, its file and its title's reel.
    """
    root = log_root.rstrip("/")
    day = day or max((d for d in folder_names(spark, root) if re.fullmatch(r"\d{8}", d)), default=None)
    if day is None:
        raise FileNotFoundError(f"no day folder under {root}")
    rows = A.on_demand(tables.scan_bookmark_csv(spark, root, day))
    vod = tables.scan_vod_csv(spark, f"{root}/content/vod.csv")
    written = write_manifest_files(H.build_manifests(day_highlights(rows, vod, n, k), k), f"{root}/json")
    manifests = read_manifest_files(spark, [f"{root}/json/{name}" for name in written]) if written else spark.createDataFrame([], MANIFEST_JSON)
    clips = manifests.select("content_id", F.posexplode("clips").alias("clip_index", "clip"))
    title = F.col("content_id")
    return clips.select(title, F.col("clip_index").cast("int").alias("clip_index"), "clip.start_time", "clip.end_time",
                        artifact_name(OUT_DIR, title, "clip", F.col("clip_index"), F.lit(".mp4")).alias("clip_path"),
                        artifact_name(OUT_DIR, title, "highlight", None, F.lit(".mp4")).alias("reel_path"))


DAILY_HIGHLIGHT_MANIFESTS_SQL = f"""WITH {DAY_ROWS_CTE}, {PROGRAMS_CTE},
chosen_rows AS (SELECT * FROM day_rows WHERE content_id IN (SELECT content_id FROM ranked WHERE rank <= {DEFAULT_N})),
{histogram_cte('chosen_rows')}
{_MANIFEST_ROWS}
FROM hist_ranked WHERE bucket_rank <= 3 GROUP BY content_id"""


def daily_highlight_run(spark: SparkSession, root: str, day: str | None = None, n: int = DEFAULT_N,
                        k: int = H.DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """The full daily run: manifests of the chosen titles plus the render plan of their videos.

    Each title's video is ``./videos/<id>.mp4``. The plan is written as a table
    ``<out>/render_plan/day=<day>`` and returned from there.
    """
    from peakreel.operators.render import conventional_videos, render_plan
    out = job_dir(spark, "daily_highlight_run", out_dir, root)
    day = resolve_day(spark, root, day)
    manifests = daily_highlight_manifests(spark, root, day, n, k, out_dir=out)
    clips = manifests.select("content_id", F.posexplode("clips").alias("clip_index", "clip")).select(
        "content_id", F.col("clip_index").cast("int"), F.col("clip.start_time").alias("start_time"),
        F.col("clip.end_time").alias("end_time"))
    plan = render_plan(clips, conventional_videos(clips))
    return write_table(plan, f"{out}/render_plan/day={day}")


DAILY_HIGHLIGHT_RUN_SQL = f"""WITH {DAY_ROWS_CTE}, {PROGRAMS_CTE},
chosen_rows AS (SELECT * FROM day_rows WHERE content_id IN (SELECT content_id FROM ranked WHERE rank <= {DEFAULT_N})),
{histogram_cte('chosen_rows')},
clips AS (SELECT content_id, bucket_rank - 1 AS clip_index, {hms_sql('start_sec')} AS start_time,
              {hms_sql('start_sec + 60')} AS end_time, {hms_sql('start_sec + 10')} AS preview_end
          FROM hist_ranked WHERE bucket_rank <= 3)
SELECT content_id, 'clip' AS kind, CAST(clip_index AS INTEGER) AS clip_index,
    './videos/' || content_id || '.mp4' AS source_path, start_time, end_time,
    './clips/' || content_id || '_clip_' || clip_index || '.mp4' AS output_path FROM clips
UNION ALL
SELECT content_id, 'thumbnail', CAST(clip_index AS INTEGER), './videos/' || content_id || '.mp4', start_time, NULL,
    './clips/' || content_id || '_thumbnail_' || clip_index || '.jpg' FROM clips
UNION ALL
SELECT content_id, 'preview', CAST(clip_index AS INTEGER), './videos/' || content_id || '.mp4', start_time,
    preview_end, './clips/' || content_id || '_gif_' || clip_index || '.gif' FROM clips
UNION ALL
SELECT DISTINCT content_id, 'reel', CAST(NULL AS INTEGER), './videos/' || content_id || '.mp4', NULL, NULL,
    './clips/' || content_id || '_highlight.mp4' FROM clips"""
