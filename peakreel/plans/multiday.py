"""Jobs over several days: per-day rankings, day-pattern spans, backfills and highlight reports.

Per-day work runs for all days in one plan, with ``log_date`` as an extra
grouping key, instead of one job per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.functions.logfile import log_date
from peakreel.operators import audience as A
from peakreel.operators import histogram as H
from peakreel.operators.ranking import first_rows
from peakreel.plans.common import on_demand_day
from peakreel.plans.daily import REPORT_N, day_highlights
from peakreel.plans.sqlparts import DAY_ROWS_CTE, PROGRAMS_CTE, hms_sql, histogram_cte, pos_sql
from peakreel.session import job_dir
from peakreel.sources import tables
from peakreel.sources.sinks import overwrite_partitions, publish_manifests, write_table, written_partitions

DAY = ["log_date"]


def _dated_on_demand(spark: SparkSession, root: str) -> DataFrame:
    return A.on_demand(tables.bookmarks(spark, root)).withColumn("log_date", log_date("log_file"))


def daily_program_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Programs ranked by distinct viewers separately for every log day."""
    rows = _dated_on_demand(spark, root)
    ranked = A.rank_programs(A.program_audience(rows, tables.vod(spark, root), DAY), DAY)
    return ranked.select("log_date", "rank", "program_id", "content_id", "viewers")


_DATED_CTE = f"""dated AS (SELECT substr(log_file, 1, 8) AS log_date, *, {pos_sql('media_time')} AS pos_sec
    FROM bookmark WHERE channel_type = 'V'),
dprog AS (SELECT r.log_date, v.program_id, min(r.content_id) AS content_id,
        count(DISTINCT NULLIF(r.user_id, '')) AS viewers
    FROM dated r JOIN (SELECT DISTINCT content_id, program_id FROM vod) v ON r.content_id = v.content_id
    GROUP BY r.log_date, v.program_id),
dranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY log_date ORDER BY viewers DESC, program_id ASC NULLS LAST)
        AS INTEGER) AS rank FROM dprog)"""

DAILY_PROGRAM_RANKING_SQL = f"""WITH {_DATED_CTE}
SELECT log_date, rank, program_id, content_id, viewers FROM dranked"""

def program_viewer_trend(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day audience of every program: viewers, the previous log day's viewers and the change.

    The previous day is the program's previous day with on-demand rows (null when
    none). A program's window holds one row per day, so it stays small however
    large the program's audience is.
    """
    from pyspark.sql import Window
    rows = _dated_on_demand(spark, root)
    audience = A.program_audience(rows, tables.vod(spark, root), DAY).select("log_date", "program_id", "viewers")
    w = Window.partitionBy("program_id").orderBy("log_date")
    prev = F.lag("viewers").over(w)
    return audience.select("log_date", "program_id", "viewers", prev.alias("prev_viewers"),
                           (F.col("viewers") - prev).alias("change"))


PROGRAM_VIEWER_TREND_SQL = f"""WITH {_DATED_CTE}
SELECT log_date, program_id, viewers, lag(viewers) OVER w AS prev_viewers, viewers - lag(viewers) OVER w AS change
FROM dprog WINDOW w AS (PARTITION BY program_id ORDER BY log_date)"""

RANKING_SPAN = "2023090?"
MANIFEST_SPAN = "2023090*"


def _like(pattern: str) -> str:
    """A day-folder pattern as an SQL LIKE pattern (for the expected-result SQL)."""
    return pattern.replace("*", "%").replace("?", "_")


def range_program_ranking(spark: SparkSession, root: str, pattern: str = RANKING_SPAN) -> DataFrame:
    """Programs ranked by distinct viewers over all days whose folder matches ``pattern``."""
    rows, _ = on_demand_day(spark, root, pattern)
    ranked = A.rank_programs(A.program_audience(rows, tables.vod(spark, root)))
    return ranked.select("rank", "program_id", "content_id", "viewers")


def _span_rows_cte(pattern: str) -> str:
    return DAY_ROWS_CTE.replace(
        "starts_with(log_file, (SELECT max(substr(log_file, 1, 8)) FROM bookmark) || '/')",
        f"split_part(log_file, '/', 1) LIKE '{_like(pattern)}'")


RANGE_PROGRAM_RANKING_SQL = f"""WITH {_span_rows_cte(RANKING_SPAN)}, {PROGRAMS_CTE}
SELECT rank, program_id, content_id, viewers FROM ranked"""


def range_highlight_manifests(spark: SparkSession, root: str, pattern: str = MANIFEST_SPAN, n: int = REPORT_N,
                              k: int = H.DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """Highlight manifests over all days matching a day-folder pattern, taken as one input.

    Writes one manifest per title (replacing earlier ones) and returns the run's rows.
    """
    rows, _ = on_demand_day(spark, root, pattern)
    manifests = H.build_manifests(day_highlights(rows, tables.vod(spark, root), n, k), k)
    out = job_dir(spark, "range_highlight_manifests", out_dir, root)
    safe = pattern.replace("*", "_any_").replace("?", "_one_")
    run = write_table(manifests, f"{out}/runs/span={safe}")
    publish_manifests(run, f"{out}/manifests")
    return run


_MANIFEST_ROWS = f"""SELECT content_id, CAST(3 AS INTEGER) AS clip_number,
    list({{'start_time': {hms_sql('start_sec')}, 'end_time': {hms_sql('start_sec + 60')}}} ORDER BY bucket_rank) AS clips"""

RANGE_HIGHLIGHT_MANIFESTS_SQL = f"""WITH {_span_rows_cte(MANIFEST_SPAN)}, {PROGRAMS_CTE},
chosen_rows AS (SELECT * FROM day_rows WHERE content_id IN (SELECT content_id FROM ranked WHERE rank <= {REPORT_N})),
{histogram_cte('chosen_rows')}
{_MANIFEST_ROWS}
FROM hist_ranked WHERE bucket_rank <= 3 GROUP BY content_id"""


def backfill_clips(rows: DataFrame, vod: DataFrame, n: int, k: int) -> DataFrame:
    """The chosen titles' clips of one day, with the best program rank each title holds.

    All ``rows`` have the same ``log_date``, so viewers are grouped without it: Spark doesn't recognise rows dealt out
    by a constant and other keys, and would shuffle all viewers again before each grouping.
    """
    top = A.top_programs(A.program_audience(rows, vod), n)
    ranked_rows = A.with_title_rank(rows, A.chosen_titles(top), at_most=n)
    hist = H.playback_histogram(ranked_rows, [*DAY, "program_rank"])
    peaks = H.peak_minutes(hist, k, [*DAY, "program_rank"])
    return peaks.select("log_date", F.col("program_rank").cast("int"), "content_id", "clip_index", "start_sec",
                        "start_time", "end_time", "log_count")


def highlights_backfill(spark: SparkSession, root: str, n: int = REPORT_N, k: int = H.DEFAULT_K,
                        out_dir: str | None = None) -> DataFrame:
    """Run the daily highlight rules for every log day not yet written, one partition per day.

    Each day is written with a commit of its own, and days already present under
    ``<out>/clips`` are skipped, so a stopped run keeps what it finished and resumes
    with the missing days, reading only their part of the log.
    """
    out = job_dir(spark, "highlights_backfill", out_dir, root)
    path = f"{out}/clips"
    days = set(tables.log_days(spark, root)) or {r[0] for r in tables.bookmarks(spark, root).select(log_date("log_file")).distinct().collect() if r[0]}
    vod = tables.vod(spark, root)
    for day in sorted(days - set(written_partitions(spark, path, "log_date"))):
        rows, _ = on_demand_day(spark, root, day)
        overwrite_partitions(backfill_clips(rows.withColumn("log_date", F.lit(day)), vod, n, k), path, ["log_date"])
    return spark.read.schema(
        "program_rank int, content_id string, clip_index int, start_sec bigint, start_time string, "
        "end_time string, log_count bigint, log_date string").parquet(path).select(
        "log_date", "program_rank", "content_id", "clip_index", "start_sec", "start_time", "end_time", "log_count")


HIGHLIGHTS_BACKFILL_SQL = f"""WITH {_DATED_CTE},
chosen AS (SELECT log_date, content_id, min(rank) AS program_rank FROM dranked WHERE rank <= {REPORT_N} GROUP BY ALL),
crow AS (SELECT d.*, c.program_rank FROM dated d JOIN chosen c ON d.log_date = c.log_date AND d.content_id = c.content_id),
{histogram_cte('crow', 'log_date, program_rank')}
SELECT log_date, program_rank, content_id, CAST(bucket_rank - 1 AS INTEGER) AS clip_index, start_sec,
    {hms_sql('start_sec')} AS start_time, {hms_sql('start_sec + 60')} AS end_time, log_count
FROM hist_ranked WHERE bucket_rank <= 3"""


def program_title_breakdown(spark: SparkSession, root: str, day: str | None = None, n: int = REPORT_N) -> DataFrame:
    """The day's top N programs broken down by title: viewers, plays, which title represents."""
    rows, _ = on_demand_day(spark, root, day)
    vod = tables.vod(spark, root)
    top = A.top_programs(A.program_audience(rows, vod), n).select(
        F.col("rank").alias("program_rank"), F.col("program_id").alias("_prog"), F.col("content_id").alias("_rep"))
    per_title = rows.where(F.col("content_id").isNotNull()).groupBy("content_id").agg(
        F.count_distinct(A.viewer()).alias("title_viewers"), F.count(F.lit(1)).alias("plays"))
    pairs = A.catalog_pairs(vod)
    members = pairs.join(A.few(top, n), F.col("program_id").eqNullSafe(F.col("_prog"))).select(
        "program_rank", "program_id", "content_id", "_rep")
    return members.join(per_title, "content_id").select(
        "program_rank", "program_id", "content_id", "title_viewers", "plays",
        (F.col("content_id") == F.col("_rep")).alias("is_representative"))


PROGRAM_TITLE_BREAKDOWN_SQL = f"""WITH {DAY_ROWS_CTE}, {PROGRAMS_CTE},
t AS (SELECT content_id, count(DISTINCT NULLIF(user_id, '')) AS title_viewers, count(*) AS plays
      FROM day_rows WHERE content_id IS NOT NULL GROUP BY content_id)
SELECT r.rank AS program_rank, r.program_id, t.content_id, t.title_viewers, t.plays,
    t.content_id = r.content_id AS is_representative
FROM ranked r JOIN (SELECT DISTINCT content_id, program_id FROM vod) v ON v.program_id IS NOT DISTINCT FROM r.program_id
    JOIN t ON t.content_id = v.content_id
WHERE r.rank <= {REPORT_N}"""


def highlight_coverage(spark: SparkSession, root: str, day: str | None = None, n: int = REPORT_N,
                       k: int = H.DEFAULT_K) -> DataFrame:
    """For each chosen title: how many of its positioned rows fall in its k clips."""
    rows, _ = on_demand_day(spark, root, day)
    top = A.top_programs(A.program_audience(rows, tables.vod(spark, root)), n)
    # At most N titles: cut lineage so the ranking runs once for both uses below.
    chosen = A.chosen_titles(top).select("content_id").checkpoint(eager=True)
    hist = H.playback_histogram(A.restrict_to_titles(rows, chosen, at_most=n))
    valid = hist.groupBy("content_id").agg(F.sum("log_count").alias("valid_rows"))
    clipped = H.peak_minutes(hist, k).groupBy("content_id").agg(F.sum("log_count").alias("clip_rows"))
    out = chosen.join(valid, "content_id", "left").join(clipped, "content_id", "left")
    return out.select("content_id", F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
                      F.coalesce("clip_rows", F.lit(0)).cast("bigint").alias("clip_rows"),
                      (F.col("clip_rows") / F.col("valid_rows")).alias("coverage"))


HIGHLIGHT_COVERAGE_SQL = f"""WITH {DAY_ROWS_CTE}, {PROGRAMS_CTE},
chosen AS (SELECT DISTINCT content_id FROM ranked WHERE rank <= {REPORT_N}),
chosen_rows AS (SELECT * FROM day_rows WHERE content_id IN (SELECT content_id FROM chosen)),
{histogram_cte('chosen_rows')},
v AS (SELECT content_id, sum(log_count) AS valid_rows FROM hist GROUP BY ALL),
c AS (SELECT content_id, sum(log_count) AS clip_rows FROM hist_ranked WHERE bucket_rank <= 3 GROUP BY ALL)
SELECT ch.content_id, CAST(COALESCE(v.valid_rows, 0) AS BIGINT) AS valid_rows,
    CAST(COALESCE(c.clip_rows, 0) AS BIGINT) AS clip_rows, c.clip_rows::DOUBLE / v.valid_rows AS coverage
FROM chosen ch LEFT JOIN v ON ch.content_id = v.content_id LEFT JOIN c ON ch.content_id = c.content_id"""


def peak_minute_viewers(spark: SparkSession, root: str, day: str | None = None, k: int = H.DEFAULT_K) -> DataFrame:
    """Each title's peak minutes with the distinct viewers and the heaviest single user behind them.

    Rows are first counted per (title, minute, viewer), so the per-minute figures
    come from one small aggregate instead of the raw rows.
    """
    rows, _ = on_demand_day(spark, root, day)
    positioned = H.with_positions(rows).where(F.col("content_id").isNotNull() & F.col("start_sec").isNotNull())
    per_user = positioned.groupBy("content_id", "start_sec", A.viewer().alias("viewer")).agg(
        F.count(F.lit(1)).alias("n"))
    per_minute = per_user.groupBy("content_id", "start_sec").agg(
        F.sum("n").alias("log_count"), F.count("viewer").alias("viewers"),
        F.coalesce(F.max(F.when(F.col("viewer").isNotNull(), F.col("n"))), F.lit(0)).alias("top_user_rows"))
    peaks = first_rows(per_minute, ["content_id"], H.bucket_order(), k, "_rank")
    return peaks.select("content_id", (F.col("_rank") - 1).cast("int").alias("clip_index"), "start_sec",
                        "log_count", "viewers", F.col("top_user_rows").cast("bigint"))


PEAK_MINUTE_VIEWERS_SQL = f"""WITH {DAY_ROWS_CTE},
m AS (SELECT content_id, pos_sec - pos_sec % 60 AS start_sec, count(*) AS log_count,
        count(DISTINCT NULLIF(user_id, '')) AS viewers FROM day_rows
      WHERE content_id IS NOT NULL AND pos_sec IS NOT NULL GROUP BY ALL),
u AS (SELECT content_id, pos_sec - pos_sec % 60 AS start_sec, NULLIF(user_id, '') AS viewer, count(*) AS n
      FROM day_rows WHERE content_id IS NOT NULL AND pos_sec IS NOT NULL GROUP BY ALL),
t AS (SELECT content_id, start_sec, COALESCE(max(n) FILTER (WHERE viewer IS NOT NULL), 0) AS top_user_rows
      FROM u GROUP BY ALL),
r AS (SELECT m.*, t.top_user_rows,
        row_number() OVER (PARTITION BY m.content_id ORDER BY m.log_count DESC, m.start_sec ASC) AS rk
      FROM m JOIN t ON m.content_id = t.content_id AND m.start_sec = t.start_sec)
SELECT content_id, CAST(rk - 1 AS INTEGER) AS clip_index, start_sec, log_count, viewers, top_user_rows
FROM r WHERE rk <= 3"""
