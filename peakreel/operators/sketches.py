"""Bounded-memory estimates with Spark's built-in mergeable sketches.

Distinct viewers use HyperLogLog sketches (``hll_sketch_agg``): a fixed few
kilobytes per group whatever the audience size. Sketches are built per
(day, title) next to the log and merged (``hll_union_agg``) per program or
across days, so no (title, viewer) pair is ever shuffled, and stored daily
sketches can be combined into any span later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakreel.operators.audience import catalog_pairs, viewer

# 2^14 registers: relative standard error about 0.8 %, about 16 KiB per group at most.
LG_CONFIG_K = 14


def title_sketches(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (by..., content_id): exact plays and a HLL sketch of its viewers."""
    return rows.where(F.col("content_id").isNotNull()).groupBy(*by, "content_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.hll_sketch_agg(viewer(), F.lit(LG_CONFIG_K)).alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union sketches per ``keys`` and estimate: adds ``viewers_est`` (double) and summed plays."""
    return sketches.groupBy(*keys).agg(
        F.sum("plays").alias("plays"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("viewers_est"))


def program_viewer_estimates(rows: DataFrame, vod: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimated distinct viewers per (by..., program_id) from per-title sketches."""
    per_title = title_sketches(rows, by)
    joined = per_title.join(catalog_pairs(vod), "content_id", "inner")
    return merge_sketches(joined, [*by, "program_id"]).drop("plays")


def median_positions(positioned: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per title: exact count of positions and an approximate median (a value of the data).

    ``percentile_approx`` keeps a bounded summary per group; the rank of the
    answer is within n / accuracy of the middle.
    """
    return positioned.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.percentile_approx("pos_sec", 0.5, accuracy).alias("median_pos_sec"))


# Minutes a title's summary can track: the memory per title, whatever its length or number of plays.
# With fewer distinct minutes the counts are exact; beyond, a count is off by at most plays / (0.75 * this).
TRACKED_MINUTES = 1024


def heavy_minutes(minutes: DataFrame, k: int, tracked: int = TRACKED_MINUTES) -> DataFrame:
    """Each title's k most frequent values of ``minute``: content_id, clip_index (0-based), minute, est_count."""
    top = minutes.groupBy("content_id").agg(F.expr(f"approx_top_k(minute, {k}, {tracked})").alias("top"))
    ordered = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("less"), t["item"].alias("minute"))))
    return top.select("content_id", F.posexplode(ordered).alias("clip_index", "t")).select(
        "content_id", "clip_index", "t.minute", (-F.col("t.less")).alias("est_count"))
