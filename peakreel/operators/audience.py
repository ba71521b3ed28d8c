"""Who watched what: on-demand filters, the catalogue join and program rankings.

A program's audience is the set of distinct viewers over all its titles. Rows
are reduced to distinct (title, viewer) pairs *before* the catalogue join, so
a hot title costs one row per viewer rather than one per log line, and the
catalogue's repeated rows cannot inflate anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakreel.operators.ranking import first_rows, ordered_rank
from peakreel.operators.spread import PIECES, spread

ON_DEMAND = "V"
BROADCAST_TITLES = 100_000
GROUP_LIMIT = 1000  # up to here Spark cuts each task's rows to the first n; beyond, all would meet in one task


def on_demand(log: DataFrame, channel: str = ON_DEMAND) -> DataFrame:
    """Rows whose channel type equals ``channel`` exactly (case-sensitive, untrimmed)."""
    return log.where(F.col("channel_type") == F.lit(channel))


def filter_content(log: DataFrame, content_id: str, pattern: bool = False) -> DataFrame:
    """One title's rows by exact id, or by SQL LIKE pattern when ``pattern`` is true."""
    col = F.col("content_id")
    return log.where(col.like(content_id) if pattern else col == F.lit(content_id))


def viewer(user_id: Column | str = "user_id") -> Column:
    """The viewer key: the user id as exact text, with null and empty ids as null."""
    col = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.when(col != "", col)


def catalog_pairs(vod: DataFrame) -> DataFrame:
    """Distinct (content_id, program_id) pairs of the catalogue; a null program is kept."""
    return vod.select("content_id", "program_id").distinct()


def catalog_join(rows: DataFrame, vod: DataFrame) -> DataFrame:
    """Attach the catalogue's program to each row; every matching catalogue row counts."""
    return rows.join(vod.select("content_id", "program_id"), "content_id", "inner")


def title_viewer_pairs(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (by..., content_id, viewer) of the rows; a title watched only by unknown
    users keeps one pair with a null viewer, so it still counts as watched."""
    pairs = rows.where(F.col("content_id").isNotNull()).select(*by, "content_id", viewer().alias("viewer"))
    return spread(pairs, *by, "content_id", "viewer").distinct()


def with_programs(viewers: DataFrame, vod: DataFrame) -> DataFrame:
    """Attach each program of the title to rows of titles and viewers.

    One title can hold a tenth of all viewers. They are dealt to ``PIECES`` tasks, and each of these gets the title's
    programs. Once the catalogue is too large to broadcast, Spark would also sort both sides. A hash join holds only a
    task's part of the catalogue and lets the viewers pass.
    """
    piece = F.pmod(F.xxhash64(*[c for c in viewers.columns if c != "content_id"]), F.lit(PIECES)).cast("int")
    every_piece = F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1)))
    dealt = spread(viewers.withColumn("_piece", piece), "content_id", "_piece")
    programs = spread(catalog_pairs(vod).withColumn("_piece", every_piece), "content_id", "_piece")
    return dealt.join(programs.hint("shuffle_hash"), ["content_id", "_piece"], "inner").drop("_piece")


def program_audience(rows: DataFrame, vod: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (by..., program_id): distinct viewers and the representative title.

    The representative is the smallest watched title id (as text); a title filed
    under two programs counts for both. Null program ids form one group.
    """
    joined = with_programs(title_viewer_pairs(rows, by), vod)
    # One aggregate over distinct (title, viewer) pairs: a single pass over the log.
    # The string minimum makes it a sort-based aggregate, which spills gracefully.
    return spread(joined, *by, "program_id", "viewer").groupBy(*by, "program_id").agg(
        F.min("content_id").alias("content_id"), F.count_distinct("viewer").alias("viewers"))


def ranking_order() -> list[Column]:
    """Most viewers first; ties by program id, nulls last (program id is unique per group)."""
    return [F.col("viewers").desc(), F.col("program_id").asc_nulls_last()]


def rank_programs(audience: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a gap-free 1-based ``rank`` per (by...) group, distributed over all programs."""
    return ordered_rank(audience, ranking_order(), groups=by, rank_col="rank")


def top_programs(audience: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` programs of the ranking (per ``by`` group), with their rank."""
    if n < 0:
        raise ValueError("the number of programs must not be negative")
    if n == 0:
        return audience.limit(0).withColumn("rank", F.lit(0))
    if n > GROUP_LIMIT:
        return rank_programs(audience, by).where(F.col("rank") <= n)
    ranked = first_rows(audience, list(by), ranking_order(), n, rank_col="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def chosen_titles(top: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct representative titles of the top programs, with the best program rank."""
    return top.groupBy(*by, "content_id").agg(F.min("rank").alias("program_rank"))


def few(rows: DataFrame, at_most: int | None) -> DataFrame:
    """Mark rows for broadcast if their number has a small known bound; leave others to the planner."""
    return F.broadcast(rows) if at_most is not None and at_most <= BROADCAST_TITLES else rows


def with_title_rank(rows: DataFrame, titles: DataFrame, by: Sequence[str] = (), at_most: int | None = None) -> DataFrame:
    """Rows of the chosen titles with the title's best ``program_rank`` (an inner join).

    ``titles`` holds one row per (by..., content_id), so each row is kept exactly
    once. ``at_most`` is the most rows that ``titles`` can hold, if known.
    """
    keys = [*by, "content_id"]
    return rows.join(few(titles.select(*keys, "program_rank"), at_most), keys, "inner")


def restrict_to_titles(rows: DataFrame, titles: DataFrame, by: Sequence[str] = (), at_most: int | None = None) -> DataFrame:
    """Rows of the chosen titles, each exactly as often as in the input (a semi join).

    ``at_most`` is the most rows that ``titles`` can hold, if known.
    """
    keys = [*by, "content_id"]
    return rows.join(few(titles.select(*keys), at_most), keys, "left_semi")
