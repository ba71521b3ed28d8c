"""Positions in a total order without moving every row into one task.

A window with no ``partitionBy`` sends all rows to a single task. Ranking all
programs of a catalogue that grows with the data needs a distributed rank:

1. range-partition the rows on the ordering and sort inside each partition;
2. number rows inside their partition (``monotonically_increasing_id`` carries
   the partition index in its upper bits and the row's position in the lower);
3. count rows per (partition, group) - a table bounded by partitions + groups;
4. prefix-sum those counts per group and join the offsets back.

The numbered rows are checkpointed (to the shared folder of
``spark.checkpoint.dir``) before they feed both branches. Spark samples the
range bounds with a seed tied to the plan, so two separately planned range
exchanges may cut the data at different places; reading one stored copy
makes the partition indexes and positions agree on both sides, and a lost
task reads the same numbers again. Ranked tables are aggregates (one row per
program), small next to the logs they summarise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id: partition index << 33 | row number


def ordered_rank(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (), rank_col: str = "rank",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its group under ``order``.

    ``order`` must be a total order inside each group (end it with a unique
    key), so that positions are unique and gap-free.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_rid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_rid", _ROW_BITS))
              .withColumn("_local", F.col("_rid").bitwiseAND((1 << _ROW_BITS) - 1))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]
    gkeys = [f"_g{i}" for i in range(len(groups))]
    before = Window.partitionBy(*gkeys).orderBy("_opid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_pid").alias("_opid"), *renamed, "_first", "_n")
    offsets = offsets.select("_opid", *gkeys, "_first",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if not groups:
        # One row per range partition: its size is bounded by the partition count.
        offsets = F.broadcast(offsets)
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, gkeys)]
    out = ranged.join(offsets, cond, "inner")
    rank = (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int")
    keep = [F.col(c) for c in df.columns]
    return out.select(*keep, rank.alias(rank_col))


def first_rows(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
               rank_col: str = "_rank") -> DataFrame:
    """The first ``k`` rows of every partition group, with their 1-based position.

    Written as ``row_number() <= k`` so that Spark plans a partial group limit
    before the shuffle: only k rows per group and task cross the network, which
    keeps hot groups cheap. With no partition columns (a global top-k) the
    final window sees at most k rows per task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def span_buckets(start: Column, end: Column, bucket: int) -> Column:
    """Explode a half-open span [start, end) into the ids of the buckets it touches.

    Interval joins use these ids as an equality key next to the range test, so
    rows are compared only inside shared buckets and a hot key is spread over
    many buckets. The number of ids per span is bounded by the span length.
    """
    first = F.floor(start / F.lit(bucket))
    last = F.floor((end - F.lit(1)) / F.lit(bucket))
    return F.explode(F.sequence(first, last))
