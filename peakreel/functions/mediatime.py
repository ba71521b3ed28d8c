"""Media time: parse playback positions into seconds and format seconds as clip text.

A playback position is an offset inside a video, written ``HH:MM:SS`` in the
logs, sometimes unpadded, with a fraction, a date prefix, or only hours and
minutes. Anything else is not a position. Parsing stays inside Spark's
expression engine (regex + arithmetic), so it runs in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted position text, after trimming blanks: an optional date prefix
# ('yyyy-MM-dd ' or 'yyyy-MM-ddT'), 1-3 hour digits, minutes 0-59, optional
# seconds 0-59 with an optional fraction. Groups: hours, minutes, seconds.
POSITION_PATTERN = r"^(?:\d{4}-\d\d-\d\d[ T])?(\d{1,3}):([0-5]?\d)(?::([0-5]?\d)(?:\.\d+)?)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def position_seconds(media_time: Column | str) -> Column:
    """Seconds from the start of the video, or null when the text is not a position.

    '01:02:03', '1:2:3', '01:02:03.5' and '2017-01-01 01:02:03' give 3723, '01:02'
    gives 3720 and '24:00:00' gives 86400; the fraction is dropped.

    The pattern only validates; fields are then cut with plain string functions
    (cheaper than one regex extraction per field). Valid text has at most one
    blank or 'T' (after the date) and one or two colons, so the cuts are exact.
    """
    text = F.trim(_c(media_time))
    clock = F.substring_index(F.substring_index(text, " ", -1), "T", -1)
    hours = F.substring_index(clock, ":", 1).cast("bigint")
    minutes = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).cast("bigint")
    colons = F.length(clock) - F.length(F.translate(clock, ":", ""))
    seconds = F.when(colons == 2, F.substring_index(F.substring_index(clock, ":", -1), ".", 1).cast("bigint")
                     ).otherwise(F.lit(0).cast("bigint"))
    return F.when(text.rlike(POSITION_PATTERN), hours * 3600 + minutes * 60 + seconds)


def bucket_start(pos_sec: Column | str, bucket_sec: int = 60) -> Column:
    """Start of the ``bucket_sec`` bucket holding a position (null stays null)."""
    pos = _c(pos_sec)
    return pos - pos % F.lit(bucket_sec)


def hms(seconds: Column | str) -> Column:
    """Seconds as zero-padded ``HH:MM:SS``; minutes carry into hours and hours never wrap.

    Null gives null (``format_string`` alone would print the text 'null').
    """
    s = _c(seconds).cast("bigint")
    text = F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)
    return F.when(s.isNotNull(), text)


def clip_bounds(start_sec: Column | str, clip_sec: int = 60) -> tuple[Column, Column]:
    """(start_time, end_time) text of a clip that starts at ``start_sec``."""
    start = _c(start_sec)
    return hms(start), hms(start + F.lit(clip_sec))


def preview_end(start_sec: Column | str, seconds: int = 10) -> Column:
    """End of a clip's animated preview: ``seconds`` after its start, as ``HH:MM:SS``."""
    return hms(_c(start_sec) + F.lit(seconds))
