"""Facts encoded in a log row's source file name ``yyyyMMdd/yyyyMMdd_HH_bookmark.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_date(log_file: Column | str = "log_file") -> Column:
    """The day folder: the first 8 characters of the file path."""
    col = F.col(log_file) if isinstance(log_file, str) else log_file
    return F.substring(col, 1, 8)


def log_folder(log_file: Column | str = "log_file") -> Column:
    """Text before the first '/', the folder a day pattern is matched against."""
    col = F.col(log_file) if isinstance(log_file, str) else log_file
    return F.substring_index(col, "/", 1)


def log_hour(log_file: Column | str = "log_file") -> Column:
    """The two digits after the first underscore of the file name, as int."""
    col = F.col(log_file) if isinstance(log_file, str) else log_file
    name = F.substring_index(col, "/", -1)
    digits = F.substring(name, F.instr(name, "_") + 1, 2)
    return F.when(digits.rlike(r"^\d\d$"), digits.cast("int"))


def file_hour_start(log_file: Column | str = "log_file") -> Column:
    """The instant at which the file's hour starts (UTC), independent of the session zone."""
    col = F.col(log_file) if isinstance(log_file, str) else log_file
    # Built from integer parts: cheaper per row than parsing the day with a date pattern.
    day = F.make_date(F.substring(col, 1, 4).try_cast("int"), F.substring(col, 5, 2).try_cast("int"),
                      F.substring(col, 7, 2).try_cast("int"))
    seconds = F.unix_date(day).cast("bigint") * 86400 + log_hour(col).cast("bigint") * 3600
    return F.timestamp_seconds(seconds)


def day_pattern_to_like(pattern: str) -> str:
    """Translate a day-folder pattern ('*' any run, '?' one character) to SQL LIKE."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def folder_matches(pattern: str, log_file: Column | str = "log_file") -> Column:
    """Rows whose day folder matches ``pattern``; a plain day becomes a prefix test."""
    col = F.col(log_file) if isinstance(log_file, str) else log_file
    if "*" not in pattern and "?" not in pattern:
        # An exact day: a prefix test that Parquet can prune on.
        return col.startswith(pattern + "/")
    cut = min(i for i in (pattern.find("*"), pattern.find("?")) if i >= 0)
    matches = log_folder(col).like(day_pattern_to_like(pattern))
    # The literal part before the first wildcard also reaches the scan as a prefix test.
    return col.startswith(pattern[:cut]) & matches if cut else matches
