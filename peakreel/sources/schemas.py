"""Declared schemas of every input table. Readers never infer a schema."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B, TS = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampType()

# One row per playback bookmark, as the hourly logs deliver it.
BOOKMARK = _schema(("log_id", L), ("log_file", S), ("logged_at", TS), ("device", S), ("user_id", S),
                   ("channel_type", S), ("channel_id", S), ("content_id", S), ("quality", S),
                   ("media_time", S))
# The same log stored by day, with the day of each row's file.
BOOKMARK_BY_DAY = StructType([*BOOKMARK.fields, StructField("log_date", S, True)])
# On-demand catalogue: titles and the program (series) they belong to.
VOD = _schema(("content_id", S), ("title", S), ("program_id", S), ("episode_no", I), ("duration_sec", I),
              ("genre", S), ("released_at", TS))
LIVE_CHANNEL = _schema(("channel_id", S), ("channel_name", S), ("genre", S), ("is_hd", B), ("started_at", TS))
MOVIE = _schema(("movie_id", S), ("title", S), ("runtime_min", I), ("rating", S), ("release_year", I))
SUBSCRIBER = _schema(("user_id", S), ("joined_at", TS), ("birth_year", I), ("gender", S), ("plan", S))
# Samples of a video indexed by media time (frames and caption cues).
TIMELINE = _schema(("row_id", L), ("content_id", S), ("pos_ms", L), ("kind", S), ("caption", S),
                   ("scene_score", D))
MEDIA_FILE = _schema(("content_id", S), ("path", S), ("size_bytes", L), ("uploaded_at", TS))
# Clip manifests as JSON text files.
MANIFEST_FILE = _schema(("path", S), ("written_at", TS), ("body", S))

TABLES = {
    "bookmark": BOOKMARK,
    "vod": VOD,
    "live_channel": LIVE_CHANNEL,
    "movie": MOVIE,
    "subscriber": SUBSCRIBER,
    "timeline": TIMELINE,
    "media_file": MEDIA_FILE,
    "manifest_file": MANIFEST_FILE,
}

# Raw CSV files: no header, quotes doubled inside quoted text, blanks kept, nothing between two commas for null.
CSV_TEXT = {"header": "false", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": ""}

# The raw hourly CSV log: ten positional text columns, no header.
BOOKMARK_CSV = StructType([StructField(f"_c{i}", S, True) for i in range(10)])
# Positions of the columns the jobs use in the raw CSV log.
BOOKMARK_CSV_COLUMNS = {"user_id": "_c4", "channel_type": "_c5", "content_id": "_c7", "media_time": "_c9"}

# The raw catalogue CSV: four positional text columns, no header.
VOD_CSV = StructType([StructField(f"_c{i}", S, True) for i in range(4)])

# A clip manifest as written by the jobs.
MANIFEST_JSON = "clip_number int, clips array<struct<start_time:string,end_time:string>>, content_id string"
