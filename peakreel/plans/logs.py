"""Log-level jobs: scans, filters, per-row parsing and playback reports.

Every report aggregates first and joins afterwards: per-title or per-user
partial counts are computed map-side, so a hot title or a crawler account
costs one row per task, never a task full of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.functions.logfile import file_hour_start, log_date, log_hour
from peakreel.functions.mediatime import bucket_start, position_seconds
from peakreel.functions.mediatime import clip_bounds as minute_bounds
from peakreel.operators.audience import catalog_join as join_catalog
from peakreel.operators.audience import filter_content, on_demand, viewer
from peakreel.operators.ranking import first_rows
from peakreel.operators.spread import spread
from peakreel.plans.common import resolve_day
from peakreel.plans.sqlparts import DEFAULT_DAY_SQL, hms_sql, pos_sql
from peakreel.sources import tables


def scan_bookmarks(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One day's hourly files (or a day-folder pattern) as one table of the four job columns."""
    day = resolve_day(spark, root, day)
    return tables.scan_bookmarks(spark, root, day)


SCAN_BOOKMARKS_SQL = f"""SELECT substr(log_file, 1, strpos(log_file, '/') - 1) AS log_date, user_id, channel_type,
    content_id, media_time
FROM bookmark WHERE starts_with(log_file, {DEFAULT_DAY_SQL} || '/')"""


def scan_vod(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue as (content_id, program_id), every row kept."""
    return tables.scan_vod(spark, root)


SCAN_VOD_SQL = "SELECT content_id, program_id FROM vod"


def scan_side_tables(spark: SparkSession, root: str) -> DataFrame:
    """Live channels, movies and subscribers as one (kind, source_key, label) listing."""
    return tables.scan_side_tables(spark, root)


SCAN_SIDE_TABLES_SQL = """SELECT 'live' AS kind, channel_id AS source_key, channel_name AS label FROM live_channel
UNION ALL SELECT 'movie', movie_id, title FROM movie
UNION ALL SELECT 'member', user_id, strftime(timezone('UTC', joined_at), '%Y-%m-%d %H:%M:%S') FROM subscriber"""


def playback_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the job's five SQL views and report each view's row count."""
    views = tables.register_views(spark, root)
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("view_name"), "row_count") for name in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


PLAYBACK_VIEWS_SQL = """SELECT 'bookmark' AS view_name, count(*) AS row_count FROM bookmark
UNION ALL SELECT 'content', count(*) FROM live_channel
UNION ALL SELECT 'movie', count(*) FROM movie
UNION ALL SELECT 'vod', count(*) FROM vod
UNION ALL SELECT 'member', count(*) FROM subscriber"""


def on_demand_bookmarks(spark: SparkSession, root: str) -> DataFrame:
    """The on-demand rows of the log, all columns, repeats kept."""
    return on_demand(tables.bookmarks(spark, root))


ON_DEMAND_BOOKMARKS_SQL = "SELECT * FROM bookmark WHERE channel_type = 'V'"

DEFAULT_TITLE = "C900000001"


def title_bookmarks(spark: SparkSession, root: str, content_id: str = DEFAULT_TITLE,
                    pattern: bool = False) -> DataFrame:
    """One title's on-demand rows, by exact id or (``pattern=True``) by LIKE pattern."""
    rows = filter_content(on_demand(tables.bookmarks(spark, root)), content_id, pattern)
    return rows.select("log_id", "content_id", "user_id", "media_time")


TITLE_BOOKMARKS_SQL = f"""SELECT log_id, content_id, user_id, media_time FROM bookmark
WHERE channel_type = 'V' AND content_id = '{DEFAULT_TITLE}'"""


def play_positions(spark: SparkSession, root: str) -> DataFrame:
    """On-demand rows projected to title, viewer and media time, repeats kept."""
    return on_demand(tables.bookmarks(spark, root)).select("content_id", "user_id", "media_time")


PLAY_POSITIONS_SQL = "SELECT content_id, user_id, media_time FROM bookmark WHERE channel_type = 'V'"


def catalog_join(spark: SparkSession, root: str) -> DataFrame:
    """On-demand rows with the catalogue's program; one row per matching catalogue row."""
    rows = on_demand(tables.bookmarks(spark, root))
    joined = join_catalog(rows, tables.vod(spark, root))
    return joined.select("log_id", "log_file", "user_id", "content_id", "program_id", "media_time")


CATALOG_JOIN_SQL = """SELECT b.log_id, b.log_file, b.user_id, b.content_id, v.program_id, b.media_time
FROM bookmark b JOIN vod v ON b.content_id = v.content_id WHERE b.channel_type = 'V'"""


def media_time_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every log row's media time parsed to seconds and its one-minute bucket."""
    log = tables.bookmarks(spark, root)
    pos = position_seconds("media_time")
    return log.select("log_id", "media_time", pos.alias("pos_sec"), bucket_start(pos).alias("start_sec"))


MEDIA_TIME_POSITIONS_SQL = f"""SELECT log_id, media_time, pos_sec, pos_sec - pos_sec % 60 AS start_sec
FROM (SELECT log_id, media_time, {pos_sql('media_time')} AS pos_sec FROM bookmark)"""


def clip_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Every observed minute bucket of on-demand rows with its clip start and end text."""
    rows = on_demand(tables.bookmarks(spark, root))
    starts = rows.select(bucket_start(position_seconds("media_time")).alias("start_sec")).distinct()
    start_time, end_time = minute_bounds("start_sec")
    return starts.select("start_sec", start_time.alias("start_time"), end_time.alias("end_time"))


CLIP_BOUNDS_SQL = f"""SELECT start_sec, {hms_sql('start_sec')} AS start_time, {hms_sql('start_sec + 60')} AS end_time
FROM (SELECT DISTINCT p - p % 60 AS start_sec
      FROM (SELECT {pos_sql('media_time')} AS p FROM bookmark WHERE channel_type = 'V'))"""


def _titled_on_demand(spark: SparkSession, root: str) -> DataFrame:
    rows = on_demand(tables.bookmarks(spark, root)).where(F.col("content_id").isNotNull())
    return rows.withColumn("log_date", log_date("log_file"))


def title_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct on-demand viewers and plays per title and day."""
    rows = _titled_on_demand(spark, root)
    return rows.groupBy("log_date", "content_id").agg(
        F.count_distinct(viewer()).alias("viewers"), F.count(F.lit(1)).alias("plays"))


TITLE_VIEWERS_SQL = """SELECT substr(log_file, 1, 8) AS log_date, content_id,
    count(DISTINCT NULLIF(user_id, '')) AS viewers, count(*) AS plays
FROM bookmark WHERE channel_type = 'V' AND content_id IS NOT NULL GROUP BY ALL"""


def unknown_titles(spark: SparkSession, root: str) -> DataFrame:
    """On-demand titles played but absent from the catalogue, with plays and viewers per day.

    Titles are aggregated first; only the per-day title table meets the catalogue.
    """
    rows = _titled_on_demand(spark, root).select("log_date", "content_id", viewer().alias("viewer"))
    per_viewer = spread(rows, "log_date", "content_id", "viewer").groupBy("log_date", "content_id", "viewer").agg(F.count(F.lit(1)).alias("n"))
    per_title = per_viewer.groupBy("log_date", "content_id").agg(F.sum("n").alias("plays"), F.count("viewer").alias("viewers"))
    # An anti join would be moved below the grouping, where it sorts every log row by title.
    known = tables.vod(spark, root).select("content_id").distinct().withColumn("known", F.lit(True))
    return per_title.join(known, "content_id", "left").where("known IS NULL").select("log_date", "content_id", "plays", "viewers")


UNKNOWN_TITLES_SQL = """SELECT substr(log_file, 1, 8) AS log_date, content_id, count(*) AS plays,
    count(DISTINCT NULLIF(user_id, '')) AS viewers
FROM bookmark WHERE channel_type = 'V' AND content_id IS NOT NULL
    AND content_id NOT IN (SELECT content_id FROM vod WHERE content_id IS NOT NULL)
GROUP BY ALL"""


def viewers_without_member(spark: SparkSession, root: str) -> DataFrame:
    """Per day: on-demand viewers, those with no subscriber record, and their share."""
    rows = on_demand(tables.bookmarks(spark, root))
    viewers = rows.select(log_date("log_file").alias("log_date"), viewer().alias("user_id")).where(
        F.col("user_id").isNotNull()).distinct()
    members = tables.read_table(spark, root, "subscriber").select("user_id").distinct().withColumn(
        "_member", F.lit(True))
    flagged = viewers.join(members, "user_id", "left")
    out = flagged.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("viewers"), F.count(F.when(F.col("_member").isNull(), 1)).alias("unmatched"))
    return out.withColumn("unmatched_share", F.col("unmatched") / F.col("viewers"))


VIEWERS_WITHOUT_MEMBER_SQL = """WITH v AS (
    SELECT DISTINCT substr(log_file, 1, 8) AS log_date, user_id FROM bookmark
    WHERE channel_type = 'V' AND user_id IS NOT NULL AND user_id <> '')
SELECT log_date, count(*) AS viewers,
    count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM subscriber WHERE user_id IS NOT NULL)) AS unmatched,
    (count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM subscriber WHERE user_id IS NOT NULL)))::DOUBLE
        / count(*) AS unmatched_share
FROM v GROUP BY log_date"""

TOP_USERS = 20


def heaviest_users(spark: SparkSession, root: str, top: int = TOP_USERS) -> DataFrame:
    """Per day, the accounts writing the most on-demand rows, with their share of the day."""
    rows = on_demand(tables.bookmarks(spark, root)).withColumn("log_date", log_date("log_file"))
    # Counted per title first, so the distinct titles of a user are rows to count, and each day's
    # total is summed from the same small table.
    rows = spread(rows.select("log_date", "user_id", "content_id"), "log_date", "user_id", "content_id")
    per_title = rows.groupBy("log_date", "user_id", "content_id").agg(F.count(F.lit(1)).alias("rows"))
    per_user = spread(per_title, "log_date", "user_id").groupBy("log_date", "user_id").agg(F.sum("rows").alias("rows"), F.count("content_id").alias("titles"))
    days = per_user.groupBy("log_date").agg(F.sum("rows").alias("day_rows"))
    ranked = first_rows(per_user.where("user_id <> ''"), ["log_date"], [F.col("rows").desc(), F.col("user_id").asc()], top, "user_rank")
    return ranked.join(days, "log_date").select(
        "log_date", F.col("user_rank").cast("int"), "user_id", "rows", "titles", (F.col("rows") / F.col("day_rows")).alias("share"))


HEAVIEST_USERS_SQL = f"""WITH r AS (SELECT substr(log_file, 1, 8) AS log_date, * FROM bookmark WHERE channel_type = 'V'),
t AS (SELECT log_date, count(*) AS n FROM r GROUP BY log_date),
u AS (SELECT log_date, user_id, count(*) AS rows, count(DISTINCT content_id) AS titles FROM r
      WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY log_date ORDER BY rows DESC, user_id ASC) AS INTEGER) AS user_rank
      FROM u)
SELECT k.log_date, user_rank, user_id, rows, titles, rows::DOUBLE / t.n AS share
FROM k JOIN t ON k.log_date = t.log_date WHERE user_rank <= {TOP_USERS}"""


def live_and_movie_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Daily plays and viewers of live channels ('L' rows) and movies ('M' rows), with names."""
    log = tables.bookmarks(spark, root)
    rows = log.where(F.col("channel_type").isin("L", "M") & F.col("content_id").isNotNull())
    kind = F.when(F.col("channel_type") == "L", "live").otherwise("movie")
    per_item = rows.groupBy(log_date("log_file").alias("log_date"), kind.alias("kind"),
                            F.col("content_id").alias("item_id")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(viewer()).alias("viewers"))
    names = tables.read_table(spark, root, "live_channel").select(
        F.lit("live").alias("kind"), F.col("channel_id").alias("item_id"), F.col("channel_name").alias("name")
    ).unionByName(tables.read_table(spark, root, "movie").select(
        F.lit("movie").alias("kind"), F.col("movie_id").alias("item_id"), F.col("title").alias("name")))
    return per_item.join(names, ["kind", "item_id"], "left").select(
        "log_date", "kind", "item_id", "name", "plays", "viewers")


LIVE_AND_MOVIE_VIEWERS_SQL = """WITH p AS (
    SELECT substr(log_file, 1, 8) AS log_date, CASE WHEN channel_type = 'L' THEN 'live' ELSE 'movie' END AS kind,
        content_id AS item_id, count(*) AS plays, count(DISTINCT NULLIF(user_id, '')) AS viewers
    FROM bookmark WHERE channel_type IN ('L', 'M') AND content_id IS NOT NULL GROUP BY ALL),
n AS (SELECT 'live' AS kind, channel_id AS item_id, channel_name AS name FROM live_channel
      UNION ALL SELECT 'movie', movie_id, title FROM movie)
SELECT p.log_date, p.kind, p.item_id, n.name, p.plays, p.viewers
FROM p LEFT JOIN n ON p.kind = n.kind AND p.item_id = n.item_id"""


def hourly_playback_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct log ids and viewers per day, hourly file and channel type as stored."""
    # Each row enters once with its log id and once with its viewer, so that distinct ones are rows to count.
    by = ["log_date", "log_hour", "channel_type"]
    entry = F.explode(F.array(F.struct(F.lit(1).alias("row"), "log_id", F.lit(None).cast("string").alias("viewer")),
                              F.struct(F.lit(0).alias("row"), F.lit(None).cast("bigint").alias("log_id"), viewer().alias("viewer"))))
    entries = tables.bookmarks(spark, root).select(log_date("log_file").alias("log_date"), log_hour("log_file").alias("log_hour"), "channel_type", entry.alias("entry"))
    entries = spread(entries.select(*by, "entry.*"), *by, "log_id", "viewer")
    return entries.groupBy(*by, "log_id", "viewer").agg(F.sum("row").alias("rows")).groupBy(*by).agg(
        F.sum("rows").alias("rows"), F.count("log_id").alias("distinct_ids"), F.count("viewer").alias("viewers"))


HOURLY_PLAYBACK_VOLUME_SQL = """SELECT substr(log_file, 1, 8) AS log_date,
    CAST(substr(split_part(log_file, '/', 2), strpos(split_part(log_file, '/', 2), '_') + 1, 2) AS INTEGER) AS log_hour,
    channel_type, count(*) AS rows, count(DISTINCT log_id) AS distinct_ids,
    count(DISTINCT NULLIF(user_id, '')) AS viewers
FROM bookmark GROUP BY ALL"""


def bookmark_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly file: re-sent, late, off-channel, title-less, unparsable and user-less rows."""
    log = tables.bookmarks(spark, root)
    is_v = F.coalesce(F.col("channel_type") == "V", F.lit(False))
    late = F.col("logged_at") < file_hour_start("log_file")
    defects = {"late_rows": late, "off_channel_rows": ~is_v, "null_content_rows": F.col("content_id").isNull(),
               "bad_position_rows": position_seconds("media_time").isNull(), "empty_user_rows": viewer().isNull()}
    rows = spread(log.select("log_file", "log_id", *(found.alias(name) for name, found in defects.items())), "log_file", "log_id")
    out = rows.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("log_id").alias("_ids"), *(F.count_if(name).alias(name) for name in defects))
    return out.select("log_file", "rows", (F.col("rows") - F.col("_ids")).alias("resent_rows"), "late_rows",
                      "off_channel_rows", "null_content_rows", "bad_position_rows", "empty_user_rows")


_FILE_HOUR_SQL = ("epoch(strptime(substr(log_file, 1, 8) || substr(split_part(log_file, '/', 2), "
                  "strpos(split_part(log_file, '/', 2), '_') + 1, 2), '%Y%m%d%H'))")

BOOKMARK_QUALITY_REPORT_SQL = f"""SELECT log_file, count(*) AS rows, count(*) - count(DISTINCT log_id) AS resent_rows,
    count(*) FILTER (WHERE epoch(logged_at) < {_FILE_HOUR_SQL}) AS late_rows,
    count(*) FILTER (WHERE channel_type IS NULL OR channel_type <> 'V') AS off_channel_rows,
    count(*) FILTER (WHERE content_id IS NULL) AS null_content_rows,
    count(*) FILTER (WHERE {pos_sql('media_time')} IS NULL) AS bad_position_rows,
    count(*) FILTER (WHERE user_id IS NULL OR user_id = '') AS empty_user_rows
FROM bookmark GROUP BY log_file"""


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue titles filed under more than one program (a null program counts as one)."""
    vod = tables.vod(spark, root)
    per_title = vod.groupBy("content_id").agg(
        F.array_sort(F.collect_set("program_id")).alias("program_ids"),
        F.max(F.col("program_id").isNull()).alias("has_null"),
        F.count(F.lit(1)).alias("catalogue_rows"))
    distinct_values = F.size("program_ids") + F.when(F.col("has_null"), 1).otherwise(0)
    return per_title.where(distinct_values > 1)


CATALOG_CONFLICTS_SQL = """SELECT content_id, list_sort(list(DISTINCT program_id) FILTER (WHERE program_id IS NOT NULL))
        AS program_ids,
    bool_or(program_id IS NULL) AS has_null, count(*) AS catalogue_rows
FROM vod GROUP BY content_id
HAVING count(DISTINCT program_id) + max(CASE WHEN program_id IS NULL THEN 1 ELSE 0 END) > 1"""
