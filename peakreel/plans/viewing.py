"""How viewers move through and between titles, and what their highlights talk about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakreel.operators.audience import on_demand, with_programs
from peakreel.operators.histogram import with_positions
from peakreel.operators.ranking import first_rows
from peakreel.operators.spread import spread
from peakreel.plans.sqlparts import pos_sql
from peakreel.plans.timeline import NEWEST_CLIP_CAPTIONS_SQL, newest_clip_captions
from peakreel.sources import tables

NEXT_TITLES = 10
KEYWORDS = 5


def _viewed(spark: SparkSession, root: str) -> DataFrame:
    """On-demand rows with a title and a viewer."""
    return on_demand(tables.bookmarks(spark, root)).where("content_id IS NOT NULL AND user_id <> ''")


def audience_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per title and minute: viewers who got no further, and the share who got at least that far.

    Viewers are reduced to their furthest minute first, so a title's window holds one row per minute.
    """
    furthest = with_positions(_viewed(spark, root)).where("start_sec IS NOT NULL").groupBy("content_id", "user_id").agg(F.max("start_sec").alias("start_sec"))
    minutes = furthest.groupBy("content_id", "start_sec").agg(F.count("*").alias("stopped"))
    later = Window.partitionBy("content_id").orderBy(F.desc("start_sec")).rowsBetween(Window.unboundedPreceding, 0)
    reached = minutes.withColumn("reached", F.sum("stopped").over(later))
    return reached.withColumn("retention", F.col("reached") / F.max("reached").over(Window.partitionBy("content_id")))


AUDIENCE_RETENTION_SQL = f"""WITH f AS (
    SELECT content_id, user_id, max(pos - pos % 60) AS start_sec
    FROM (SELECT *, {pos_sql('media_time')} AS pos FROM bookmark WHERE channel_type = 'V' AND content_id IS NOT NULL AND user_id <> '')
    WHERE pos IS NOT NULL GROUP BY ALL),
m AS (SELECT content_id, start_sec, count(*) AS stopped FROM f GROUP BY ALL)
SELECT a.content_id, a.start_sec, a.stopped, CAST(sum(b.stopped) FILTER (b.start_sec >= a.start_sec) AS BIGINT) AS reached,
    sum(b.stopped) FILTER (b.start_sec >= a.start_sec) / sum(b.stopped)::DOUBLE AS retention
FROM m a JOIN m b ON a.content_id = b.content_id GROUP BY a.content_id, a.start_sec, a.stopped"""


def next_titles(spark: SparkSession, root: str, top: int = NEXT_TITLES) -> DataFrame:
    """The titles that most viewers turn to right after each title.

    Each viewer's rows are ordered by client time; the window streams through them and spills, so one
    very active account costs time in its task, not memory.
    """
    rows = spread(_viewed(spark, root).select("user_id", "logged_at", "log_id", "content_id"), "log_id").dropDuplicates(["log_id"])
    following = F.lead("content_id").over(Window.partitionBy("user_id").orderBy("logged_at", "log_id"))
    moves = spread(rows, "user_id").withColumn("next_content_id", following).where("next_content_id <> content_id")
    per_viewer = moves.groupBy("content_id", "next_content_id", "user_id").agg(F.count("*").alias("moves"))
    pairs = spread(per_viewer, "content_id", "next_content_id").groupBy("content_id", "next_content_id").agg(F.count("*").alias("viewers"), F.sum("moves").alias("moves"))
    ranked = first_rows(pairs, ["content_id"], [F.desc("viewers"), F.asc("next_content_id")], top, "next_rank")
    return ranked.select("content_id", F.col("next_rank").cast("int"), "next_content_id", "viewers", "moves")


NEXT_TITLES_SQL = f"""WITH r AS (
    SELECT user_id, logged_at, log_id, content_id FROM bookmark
    WHERE channel_type = 'V' AND content_id IS NOT NULL AND user_id <> ''
    QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
m AS (SELECT *, lead(content_id) OVER (PARTITION BY user_id ORDER BY logged_at NULLS FIRST, log_id NULLS FIRST) AS next_content_id FROM r),
p AS (SELECT content_id, next_content_id, count(DISTINCT user_id) AS viewers, count(*) AS moves FROM m
      WHERE next_content_id <> content_id GROUP BY ALL)
SELECT content_id, CAST(row_number() OVER (PARTITION BY content_id ORDER BY viewers DESC, next_content_id) AS INTEGER) AS next_rank,
    next_content_id, viewers, moves
FROM p QUALIFY next_rank <= {NEXT_TITLES}"""


def viewing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each viewer's sittings: rows of any channel at most 30 minutes apart, with their length and number of titles.

    Set ``spark.sql.sessionWindow.merge.sessions.in.local.partition`` on a cluster, so that the rows of a very busy
    account are merged before they meet.
    """
    rows = tables.bookmarks(spark, root).where("user_id != ''").select("log_id", "user_id", "logged_at", "content_id").dropDuplicates(["log_id"])
    # A session window ends before its gap has passed; one microsecond more keeps rows exactly 30 minutes apart together.
    sitting = F.session_window("logged_at", "30 minutes 1 microsecond")
    found = rows.groupBy("user_id", sitting).agg(
        F.min("logged_at").alias("session_start"), F.max("logged_at").alias("session_end"), F.count("*").alias("log_rows"), F.collect_set("content_id").alias("seen"))
    length = F.expr("(unix_micros(session_end) - unix_micros(session_start)) div 1000000")
    return found.select("user_id", "session_start", "session_end", length.alias("length_sec"), "log_rows", F.size("seen").cast("bigint").alias("titles"))


VIEWING_SESSIONS_SQL = """WITH r AS (
    SELECT user_id, logged_at, content_id, log_id FROM bookmark WHERE user_id <> '' QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
s AS (SELECT *, logged_at - lag(logged_at) OVER w > INTERVAL 30 MINUTE AS opens FROM r WINDOW w AS (PARTITION BY user_id ORDER BY logged_at, log_id)),
n AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY logged_at, log_id) AS session FROM s)
SELECT user_id, min(logged_at) AS session_start, max(logged_at) AS session_end,
    (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) // 1000000 AS length_sec, count(*) AS log_rows, count(DISTINCT content_id) AS titles
FROM n GROUP BY user_id, session"""


def clip_caption_keywords(spark: SparkSession, root: str, top: int = KEYWORDS) -> DataFrame:
    """The most frequent caption words of each clip: runs of letters, marks and digits, in lower case."""
    captions = newest_clip_captions(spark, root).select("content_id", "clip_index", F.explode("captions").alias("caption"))
    words = captions.select("content_id", "clip_index", F.explode(F.regexp_extract_all(F.lower("caption"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))).alias("word"))
    counts = words.groupBy("content_id", "clip_index", "word").agg(F.count("*").alias("occurrences"))
    ranked = first_rows(counts, ["content_id", "clip_index"], [F.desc("occurrences"), F.asc("word")], top, "word_rank")
    return ranked.select("content_id", "clip_index", F.col("word_rank").cast("int"), "word", "occurrences")


CLIP_CAPTION_KEYWORDS_SQL = f"""WITH c AS ({NEWEST_CLIP_CAPTIONS_SQL}),
t AS (SELECT content_id, clip_index, unnest(captions) AS caption FROM c),
w AS (SELECT content_id, clip_index, unnest(regexp_extract_all(lower(caption), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS word FROM t),
n AS (SELECT content_id, clip_index, word, count(*) AS occurrences FROM w GROUP BY ALL)
SELECT content_id, clip_index, CAST(row_number() OVER (PARTITION BY content_id, clip_index ORDER BY occurrences DESC, word) AS INTEGER) AS word_rank,
    word, occurrences
FROM n QUALIFY word_rank <= {KEYWORDS}"""


def program_audience(spark: SparkSession, root: str) -> DataFrame:
    """Who watches each program: its viewers by plan, gender and decade of birth, and their share.

    A viewer with several values counts under each; one with none counts under null.
    """
    def clean(column: str) -> Column:
        return F.nullif(F.lower(F.trim(column)), F.lit(""))

    decade = (F.floor(F.col("birth_year") / 10) * 10).cast("string")
    members = tables.read_table(spark, root, "subscriber").groupBy("user_id").agg(
        F.collect_set(clean("plan")).alias("plan"), F.collect_set(clean("gender")).alias("gender"), F.collect_set(decade).alias("birth_decade"))
    titles = _viewed(spark, root).select("content_id", "user_id").distinct()
    viewers = with_programs(titles, tables.vod(spark, root)).select("program_id", "user_id").distinct()

    def entries(attribute: str) -> Column:
        values = F.when(F.size(attribute) > 0, F.col(attribute)).otherwise(F.array(F.lit(None).cast("string")))
        return F.transform(values, lambda v: F.struct(F.lit(attribute).alias("attribute"), v.alias("value")))

    # One more entry without an attribute counts all viewers of the program in the same pass.
    everyone = F.array(F.struct(F.lit(None).cast("string").alias("attribute"), F.lit(None).cast("string").alias("value")))
    entry = F.explode(F.concat(everyone, *map(entries, ("plan", "gender", "birth_decade"))))
    counts = viewers.join(members, "user_id", "left").select("program_id", entry.alias("entry")).groupBy(
        "program_id", "entry.attribute", "entry.value").agg(F.count("*").alias("viewers"))
    total = F.max(F.when(F.col("attribute").isNull(), F.col("viewers"))).over(Window.partitionBy("program_id"))
    return counts.withColumn("share", F.col("viewers") / total).where("attribute IS NOT NULL")


PROGRAM_AUDIENCE_SQL = """WITH p AS (
    SELECT DISTINCT v.program_id, b.user_id FROM bookmark b JOIN vod v ON b.content_id = v.content_id
    WHERE b.channel_type = 'V' AND b.user_id <> ''),
s AS (SELECT DISTINCT user_id, 'plan' AS attribute, lower(trim(plan)) AS value FROM subscriber WHERE trim(plan) <> ''
    UNION SELECT user_id, 'gender', lower(trim(gender)) FROM subscriber WHERE trim(gender) <> ''
    UNION SELECT user_id, 'birth_decade', CAST(CAST(floor(birth_year / 10.0) * 10 AS BIGINT) AS VARCHAR)
    FROM subscriber WHERE birth_year IS NOT NULL),
t AS (SELECT program_id, count(*) AS total FROM p GROUP BY ALL),
c AS (SELECT p.program_id, a.attribute, s.value, count(*) AS viewers
    FROM p CROSS JOIN (VALUES ('plan'), ('gender'), ('birth_decade')) a(attribute)
    LEFT JOIN s ON s.user_id = p.user_id AND s.attribute = a.attribute GROUP BY ALL)
SELECT c.program_id, c.attribute, c.value, c.viewers, c.viewers / t.total::DOUBLE AS share
FROM c JOIN t ON c.program_id IS NOT DISTINCT FROM t.program_id"""
