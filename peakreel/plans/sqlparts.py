"""SQL fragments shared by the expected-result queries (DuckDB dialect) of the jobs.

Each job module keeps SQL stating what its jobs return as constants, built
from these fragments, so a test can state independently what a job returns.
"""

from __future__ import annotations

# Accepted playback position text (see peakreel.functions.mediatime).
POSITION_RE = r"^(?:\d{4}-\d\d-\d\d[ T])?(\d{1,3}):([0-5]?\d)(?::([0-5]?\d)(?:\.\d+)?)?$"


def pos_sql(col: str) -> str:
    """Seconds of a position text column, or NULL."""
    t = f"trim({col})"
    return (f"(CASE WHEN regexp_matches({t}, '{POSITION_RE}') THEN "
            f"CAST(regexp_extract({t}, '{POSITION_RE}', 1) AS BIGINT) * 3600 + "
            f"CAST(regexp_extract({t}, '{POSITION_RE}', 2) AS BIGINT) * 60 + "
            f"COALESCE(TRY_CAST(NULLIF(regexp_extract({t}, '{POSITION_RE}', 3), '') AS BIGINT), 0) END)")


def hms_sql(expr: str) -> str:
    """Zero-padded HH:MM:SS text of a seconds expression, NULL for NULL."""
    return (f"(CASE WHEN ({expr}) IS NOT NULL THEN printf('%02d:%02d:%02d', ({expr}) // 3600, "
            f"(({expr}) % 3600) // 60, ({expr}) % 60) END)")


# The default day of the daily jobs: the latest day folder in the log.
DEFAULT_DAY_SQL = "(SELECT max(substr(log_file, 1, 8)) FROM bookmark)"

# On-demand rows of the default day with parsed positions.
DAY_ROWS_CTE = f"""day_rows AS (
    SELECT *, {pos_sql('media_time')} AS pos_sec
    FROM bookmark
    WHERE starts_with(log_file, {DEFAULT_DAY_SQL} || '/') AND channel_type = 'V')"""

# Programs of the default day: viewers and representative title.
PROGRAMS_CTE = """programs AS (
    SELECT v.program_id, min(r.content_id) AS content_id, count(DISTINCT NULLIF(r.user_id, '')) AS viewers
    FROM day_rows r JOIN (SELECT DISTINCT content_id, program_id FROM vod) v ON r.content_id = v.content_id
    GROUP BY v.program_id),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY viewers DESC, program_id ASC NULLS LAST) AS INTEGER) AS rank
    FROM programs)"""


def histogram_cte(rows: str = "day_rows", by: str = "") -> str:
    """Per-minute counts of rows with a title and a position, ranked per title."""
    keys = f"{by}, content_id" if by else "content_id"
    return f"""hist AS (
    SELECT {keys}, pos_sec - pos_sec % 60 AS start_sec, count(*) AS log_count
    FROM {rows} WHERE content_id IS NOT NULL AND pos_sec IS NOT NULL
    GROUP BY ALL),
hist_ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY {keys} ORDER BY log_count DESC, start_sec ASC) AS INTEGER)
        AS bucket_rank
    FROM hist)"""


# Current manifest per path with its title and clips (DuckDB JSON functions).
CURRENT_MANIFESTS_CTE = """cur AS (
    SELECT path, written_at, body,
        regexp_replace(regexp_replace(path, '^.*/', ''), '\\.json$', '') AS content_id,
        CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY written_at DESC, body DESC) AS rn
          FROM manifest_file) WHERE rn = 1),
objs AS (SELECT *, json_type(body, '$.clips') AS clips_type FROM cur WHERE is_object),
clip_rows AS (
    SELECT c.content_id, c.written_at, c.body, CAST(u.i AS INTEGER) AS clip_index,
        json_extract_string(c.body, '$.clips[' || u.i || '].start_time') AS start_time,
        json_extract_string(c.body, '$.clips[' || u.i || '].end_time') AS end_time
    FROM objs c, LATERAL (SELECT unnest(range(0, CAST(json_array_length(c.body, '$.clips') AS BIGINT))) AS i) u
    WHERE c.clips_type = 'ARRAY')"""

# The same with one manifest per title, where several paths name it.
TITLE_MANIFESTS_CTE = CURRENT_MANIFESTS_CTE.replace("PARTITION BY path", "PARTITION BY regexp_extract(path, '([^/]*?)(\\.json)?$', 1)")
