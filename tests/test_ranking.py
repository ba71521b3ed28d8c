"""The distributed rank equals a single-task row_number, for any partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from peakreel.operators.ranking import ordered_rank


@pytest.mark.parametrize("partitions", [1, 3, 7])
@pytest.mark.parametrize("grouped", [False, True])
def test_ordered_rank_matches_row_number(spark, partitions, grouped):
    rnd = random.Random(partitions)
    # Invented rows: many ties on the score, a hot group, and null group keys.
    # Enough rows that Spark samples (rather than reads all) keys to set range bounds.
    rows = [(rnd.choice(["g1", "g1", "g1", "g2", None]), f"k{i:05d}", rnd.randint(0, 50)) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, key string, score int").repartition(5)
    order = [F.col("score").desc(), F.col("key").asc()]
    groups = ["g"] if grouped else []
    got = ordered_rank(df, order, groups, num_partitions=partitions)
    w = Window.partitionBy(*groups).orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w))
    def key(r):
        return (r["g"] or "", r["key"], r["score"], r["rank"])
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))
