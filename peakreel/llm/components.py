"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(pairs: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of every node ``u`` to the smallest id around it."""
    around = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))) if upward else pairs
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = around.join(lowest, "u")
    if upward:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        lowest.select("u", F.col("m").alias("v")))


def components(links: DataFrame) -> DataFrame:
    """Map every id that occurs in ``links`` (columns ``u``, ``v``, long) to its component's smallest id.

    Alternates two steps, each linking a node's neighbours to the smallest id near it, until the
    links no longer change; then every node links straight to its root. Every step is written to
    the checkpoint folder, so a lost executor costs one step. Returns ``node`` and ``root``;
    links from an id to itself or to null are ignored.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()

    pairs = tidy(links)
    now, before = state(pairs), None
    while now[0] and now != before:
        pairs = tidy(_stars(_stars(pairs, True), False))
        now, before = state(pairs), now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
