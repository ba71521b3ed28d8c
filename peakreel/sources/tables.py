"""Readers for the playback tables, all with declared schemas.

Tables live as ``<root>/<name>.parquet`` (a file or a folder of files). Every
reader returns a lazy DataFrame, so column pruning and filters reach the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.functions.logfile import folder_matches, log_folder
from peakreel.sources import schemas
from peakreel.sources.sinks import folder_names, path_exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the playback tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def log_days(spark: SparkSession, root: str) -> list[str]:
    """Days of a log stored by day, in order, taken from its folder names; empty for a log stored otherwise."""
    path = table_path(root, "bookmark")
    names = folder_names(spark, path) if path_exists(spark, path) else []
    return [name.removeprefix("log_date=") for name in names if name.startswith("log_date=")]


def bookmarks(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The playback log. With a ``day`` (or pattern), a log stored by day leaves other days' files unread."""
    if not log_days(spark, root):
        return read_table(spark, root, "bookmark")
    log = spark.read.schema(schemas.BOOKMARK_BY_DAY).parquet(table_path(root, "bookmark"))
    if day is not None:
        log = log.where(F.col("log_date").startswith(re.split(r"[*?]", day)[0][:8]))
    return log.drop("log_date")


def vod(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vod")


def day_rows(log: DataFrame, day: str) -> DataFrame:
    """Rows of the log files of one day folder (or a day-folder pattern)."""
    return log.where(folder_matches(day))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail loudly when ``df`` is empty: a scan that matches nothing is an error.

    The test reads at most one row (``limit(1)``), so filters push down and the
    scan stops at the first match.
    """
    if not df.limit(1).take(1):
        raise FileNotFoundError(f"no input matches {what}")
    return df


def scan_bookmarks(spark: SparkSession, root: str, day: str) -> DataFrame:
    """One day's hourly log files as one table with the four columns the jobs use.

    ``day`` is an 8-character day folder, possibly a pattern ('*' any run, '?' one
    character). A day that matches no file is an error, not an empty result.
    """
    log = bookmarks(spark, root, day)
    rows = log.where(folder_matches(day)).select(
        log_folder(F.col("log_file")).alias("log_date"), "user_id", "channel_type", "content_id", "media_time")
    return require_rows(rows, f"day {day!r}")


def scan_bookmark_csv(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The same table read from the raw log layout ``<root>/<day>/<day>_*_bookmark.csv``.

    The CSV files have no header; ten positional columns are declared as text,
    so short rows are padded with nulls. A day with no file raises
    ``PATH_NOT_FOUND``.
    """
    path = f"{root.rstrip('/')}/{day}/{day}_*_bookmark.csv"
    raw = spark.read.schema(schemas.BOOKMARK_CSV).options(**schemas.CSV_TEXT).csv(path)
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    cols = schemas.BOOKMARK_CSV_COLUMNS
    return raw.select(folder.alias("log_date"), *[F.col(src).alias(dst) for dst, src in cols.items()])


def scan_vod_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue from its raw CSV (no header): title in the second column, program in the fourth."""
    raw = spark.read.schema(schemas.VOD_CSV).options(**schemas.CSV_TEXT).csv(path)
    return raw.select(F.col("_c1").alias("content_id"), F.col("_c3").alias("program_id"))


def scan_vod(spark: SparkSession, root: str) -> DataFrame:
    """The on-demand catalogue as (content_id, program_id), every row kept."""
    return vod(spark, root).select("content_id", "program_id")


def scan_side_tables(spark: SparkSession, root: str) -> DataFrame:
    """Live channels, movies and subscribers as one keyed listing (kind, source_key, label).

    The label of a subscriber is its join time as 'yyyy-MM-dd HH:mm:ss' in UTC,
    whatever the session time zone.
    """
    live = read_table(spark, root, "live_channel").select(
        F.lit("live").alias("kind"), F.col("channel_id").alias("source_key"), F.col("channel_name").alias("label"))
    movie = read_table(spark, root, "movie").select(
        F.lit("movie").alias("kind"), F.col("movie_id").alias("source_key"), F.col("title").alias("label"))
    joined_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("joined_at").cast("timestamp_ntz"))
    member = read_table(spark, root, "subscriber").select(
        F.lit("member").alias("kind"), F.col("user_id").alias("source_key"),
        F.date_format(joined_utc, "yyyy-MM-dd HH:mm:ss").alias("label"))
    return live.unionByName(movie).unionByName(member)


# The side tables the daily job loads, by kind.
SIDE_TABLES = {"live": "live_channel", "movie": "movie", "member": "subscriber"}


def scan_side_table(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """One side table by kind: 'live' (live channels), 'movie' or 'member' (subscribers)."""
    return read_table(spark, root, SIDE_TABLES[kind])


# View names the daily job uses for its inputs, and the table behind each.
VIEW_TABLES = {"bookmark": "bookmark", "content": "live_channel", "movie": "movie", "vod": "vod",
               "member": "subscriber"}


def register_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Expose the log and the four catalogues to SQL under the job's view names."""
    views = {}
    for view, table in VIEW_TABLES.items():
        df = read_table(spark, root, table)
        df.createOrReplaceTempView(view)
        views[view] = df
    return views


# Raw layout of the side tables, relative to the data root, by view name.
CSV_SIDE_FILES = {"content": "content/live.csv", "movie": "content/movie.csv", "vod": "content/vod.csv",
                  "member": "member/member.csv"}


def read_positional_csv(spark: SparkSession, path: str, width: int = 10) -> DataFrame:
    """A header-less CSV as ``width`` text columns ``_c0 ...``; short rows are padded with nulls."""
    schema = ", ".join(f"_c{i} string" for i in range(width))
    return spark.read.schema(schema).option("header", "false").csv(path)


def register_csv_views(spark: SparkSession, root: str, day: str, width: int = 10) -> dict[str, DataFrame]:
    """Expose the raw CSV layout to SQL under the job's view names, with positional text columns.

    ``bookmark`` reads ``<root>/<day>/<day>_*_bookmark.csv`` (ten columns) and the
    four catalogues read ``content/live.csv`` (view ``content``), ``content/movie.csv``,
    ``content/vod.csv`` and ``member/member.csv``, each as ``width`` text columns.
    """
    bookmark_path = f"{root.rstrip('/')}/{day}/{day}_*_bookmark.csv"
    views = {"bookmark": spark.read.schema(schemas.BOOKMARK_CSV).option("header", "false").csv(bookmark_path)}
    for view, rel in CSV_SIDE_FILES.items():
        views[view] = read_positional_csv(spark, f"{root.rstrip('/')}/{rel}", width)
    for view, df in views.items():
        df.createOrReplaceTempView(view)
    return views
